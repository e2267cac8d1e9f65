"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    left,
    lit,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

from tapeworks.functions.numbers import ColumnOrName, as_column, floor_div

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_PROVIDER_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)


def to_micros(length: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return length // MICROSECOND


def epoch_micros(moment: datetime) -> int:
    """Return microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    return to_micros(
        (moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)) - _EPOCH
    )


def instant(moment: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    return timestamp_micros(lit(epoch_micros(moment)))


def shift_timestamp(ts: ColumnOrName, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration."""
    return timestamp_micros(unix_micros(ts) + to_micros(offset))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def period_index(ts: ColumnOrName, length: timedelta) -> Column:
    """Return the index of the half-open period containing ``ts``, counted from the Unix epoch."""
    if length < MICROSECOND:
        raise ValueError(f"a period must have a positive length, got {length}")
    return floor_div(unix_micros(ts), to_micros(length))


def period_start(index: ColumnOrName, length: timedelta) -> Column:
    """Return the start timestamp of the period with the given ``period_index``."""
    return timestamp_micros(as_column(index).cast("bigint") * to_micros(length))


def floor_time(ts: ColumnOrName, length: timedelta) -> Column:
    """Truncate a timestamp to the start of its period."""
    return period_start(period_index(ts, length), length)


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def parse_provider_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with a time zone, truncated to microseconds, or return null.

    The offset is applied manually because Java rejects offsets beyond 18 hours.
    """
    text = as_column(text)
    local_ts = concat(left(text, F.length(text) - 6), lit("Z")).try_cast("timestamp")
    minutes = substring(text, -5, 2).cast("bigint") * 60 + substring(text, -2, 2).cast(
        "bigint"
    )
    offset_micros = (
        when(substring(text, -6, 1) == "-", -1).otherwise(1)
        * minutes
        * to_micros(MINUTE)
    )
    return (
        when(~text.rlike(_PROVIDER_TIMESTAMP_PATTERN), None)
        .when(text.endswith("Z"), text.try_cast("timestamp"))
        .otherwise(timestamp_micros(unix_micros(local_ts) - offset_micros))
    )
