"""Parse collector lifecycle logs into typed events, and format log lines.

The format is ``[yyyy-MM-dd HH:mm:ss] [LEVEL] provider | symbol | FeedType | Mode | message``. Older
collectors omit the mode. All transformations are stateless, so they work on streaming DataFrames.
"""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    initcap,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    timestamp_micros,
    translate,
    unix_micros,
    when,
)

from tapeworks.functions.times import MINUTE, to_micros
from tapeworks.scaling.rows import with_costly_columns
from tapeworks.schemas import FEED_KEY, FEED_TYPES, LOG_ORDER, MODES

# Maps each event type to its log level and message regex.
_EVENTS = {
    "started": ("INFO", "started"),
    "stopped": ("INFO", "stopped"),
    "error": ("ERROR", ".*"),
    "reconnecting": ("WARN", r"reconnecting attempt (\d{1,9})/(\d{1,9})"),
    "reconnected": ("WARN", "reconnected"),
    "reconnect_failed": ("WARN", "reconnect failed"),
}
_UP_EVENTS = ["started", "reconnected"]

_FIELDS = ["clock", "level", "provider", "symbol", "feed_type", "mode", "message"]
_LINE_PREFIX_PATTERN = (
    r"\A\[(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\] \[(INFO|WARN|ERROR)\] ([^|]+) \| ([^|]+) \| "
    rf"({'|'.join(map(str.capitalize, FEED_TYPES))}) \| "
    rf"(?:({'|'.join(map(str.capitalize, MODES))}) \| )?"
)


def _split_line() -> Column:
    """Split a line into ``_FIELDS``, all of which are empty if it does not match the format.

    Only the message can contain a pipe, so one regex match and one split extract every field.
    """
    delimited = regexp_replace(
        "line", rf"(?s){_LINE_PREFIX_PATTERN}|\A.*", "$1|$2|$3|$4|$5|$6|"
    )
    return split(delimited, r"\|", len(_FIELDS))


def _field(name: str) -> Column:
    return get("_fields", _FIELDS.index(name))


@cache
def _time_and_event() -> dict[str, Column]:
    """Return the UTC timestamp and event type of a split line, each null if unparseable."""
    local_us = unix_micros(concat(_field("clock"), lit("Z")).try_cast("timestamp"))
    ts = timestamp_micros(
        local_us - col("utc_offset_min").cast("bigint") * to_micros(MINUTE)
    )
    event_cases = [
        when(
            (_field("level") == level) & _field("message").rlike(rf"(?s)\A{pattern}\z"),
            name,
        )
        for name, (level, pattern) in _EVENTS.items()
    ]
    return {"ts": ts, "_event": coalesce(*event_cases)}


@cache
def _event_columns() -> dict[str, Column]:
    event = col("_event")
    message = _field("message")

    def extract_attempt_number(group: int) -> Column:
        number = regexp_extract(message, _EVENTS["reconnecting"][1], group).try_cast(
            "int"
        )
        return when(event == "reconnecting", number)

    return {
        "level": _field("level"),
        "provider": lower(_field("provider")),
        "symbol": _field("symbol"),
        "feed_type": lower(_field("feed_type")),
        "mode": when(_field("mode") != "", lower(_field("mode"))),
        "event": when(isnotnull("ts"), event),
        "attempt": extract_attempt_number(1),
        "max_attempts": extract_attempt_number(2),
        "reason": when(event == "error", message),
    }


def _read_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed fields of each log line. ``event`` is null for unparseable lines."""
    split_lines = with_costly_columns(lines, _fields=_split_line())
    timestamped = with_costly_columns(split_lines, **_time_and_event())
    return timestamped.withColumns(_event_columns()).drop("_fields", "_event")


def parse_log_events(lines: DataFrame) -> DataFrame:
    """Return the parseable lines as typed events with UTC timestamps. Duplicates are kept."""
    return _read_lines(lines).filter(isnotnull("event")).drop("utc_offset_min", "line")


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Return every line with its event fields, which are null for unparseable lines."""
    fields = ["ts", *_event_columns()]
    masked_fields = {name: when(isnotnull("event"), col(name)) for name in fields}
    return _read_lines(lines).withColumns(masked_fields).drop("utc_offset_min")


def find_unparseable_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cannot be parsed as events, unchanged."""
    return _read_lines(lines).filter(isnull("event")).select(*lines.columns)


def is_up(event_col: str = "event") -> Column:
    """Return whether a feed is running after the given state event."""
    return col(event_col).isin(_UP_EVENTS)


def parse_state_events(lines: DataFrame) -> DataFrame:
    """Parse the events that mark a feed up or down (all except errors). Duplicates are kept."""
    return (
        parse_log_events(lines)
        .filter(col("event") != "error")
        .select(*FEED_KEY, *LOG_ORDER, "event")
    )


def format_log_line(timestamp: datetime, level: str, message: str) -> Column:
    """Format a log line for each row's feed and mode, replacing line breaks with spaces."""
    fields = ["provider", "symbol", initcap("feed_type"), initcap("mode"), lit(message)]
    text = translate(concat_ws(" | ", *fields), "\r\n", "  ")
    return concat(lit(f"[{timestamp:%Y-%m-%d %H:%M:%S}] [{level}] "), text)


def strip_timestamp(line: Column | str) -> Column:
    """Remove the leading timestamp from a log line."""
    return regexp_replace(line, r"\A\[[^]]*\] ", "")
