"""Decode valid messages into typed records and report rejection reasons for invalid ones.

``validate_messages`` parses each message once. ``extract_records`` and ``rejects`` then split its
result into disjoint sets. All operations are stateless and shuffle-free, so they support streaming.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from tapeworks.functions.payloads import check_envelope, compact_trade
from tapeworks.functions.times import parse_provider_time
from tapeworks.operators.entries import explode_sides
from tapeworks.scaling.rows import with_costly_columns
from tapeworks.schemas import FEED_KEY, FEED_TYPES, MESSAGE_ROW_KEY

# Payload fields that become record columns, for feed types without bid and ask arrays.
_VALUE_FIELDS = {
    "trades": ["price", "qty"],
    "candles": ["open", "high", "low", "close", "volume"],
    "ticks": "ask ask_qty bid bid_qty change change_pct high last low volume vwap".split(),
}
# Column aliases for fields whose names are SQL keywords.
_COLUMN_NAMES = {
    "change": "price_change",
    "close": "close_price",
    "last": "last_price",
    "open": "open_price",
}
_SOURCE_COLUMNS = ["provider", "feed_symbol", "seq", "data_pos"]
_HEADER_COLUMNS = ["symbol", "msg_type", "ts", "ts_raw"]
_SIDES = ["bids", "asks"]


def validate_messages(
    messages: DataFrame,
    feed_types: Sequence[str] = tuple(FEED_TYPES),
    compact: bool = True,
    skipped: Column | bool = False,
) -> DataFrame:
    """Parse and validate each message against the schema of its feed type.

    Adds ``reason`` (null for valid messages), ``msg_type``, and a column named after each feed
    type that holds the data elements of its valid messages. Messages of any other feed type are
    marked malformed. With ``compact``, trade messages that fail envelope validation fall back to
    the compact format: one element with no timestamp or ``msg_type``. Messages matching
    ``skipped`` are not parsed and have neither a reason nor elements.
    """
    feed_type = when(~lit(skipped), col("feed_type"))
    parse_results = {
        name: when(feed_type == name, check_envelope(name)) for name in feed_types
    }
    unknown_type_reason = when(~feed_type.isin(*feed_types), "malformed")
    checked = with_costly_columns(messages, **parse_results).withColumns(
        {
            "reason": coalesce(
                *[f"{name}.reason" for name in feed_types], unknown_type_reason
            ),
            "msg_type": coalesce(*[f"{name}.msg_type" for name in feed_types]),
            **{name: col(f"{name}.data") for name in feed_types},
        }
    )
    return (
        _accept_compact_trades(checked)
        if compact and "trades" in feed_types
        else checked
    )


def _accept_compact_trades(checked: DataFrame) -> DataFrame:
    is_rejected_trade = (col("feed_type") == "trades") & col("reason").isNotNull()
    reparsed = with_costly_columns(
        checked, compact=when(is_rejected_trade, compact_trade())
    )
    is_compact = col("compact").isNotNull()
    null_timestamp = lit(None).cast("string").alias("timestamp")
    element = struct("symbol", null_timestamp, "compact.price", "compact.qty")
    return reparsed.withColumns(
        {
            "trades": when(is_compact, array(element)).otherwise(col("trades")),
            "reason": when(~is_compact, col("reason")),
        }
    ).drop("compact")


def rejects(checked: DataFrame, *carried: str) -> DataFrame:
    """Return messages that failed validation, with their raw text and rejection ``reason``."""
    invalid_messages = checked.filter(isnotnull("reason"))
    return invalid_messages.select(
        *FEED_KEY, "seq", "recv_ts", "reason", "raw", *carried
    )


def is_compact_record() -> Column:
    """Return whether a trade record came from a compact message instead of an envelope."""
    return col("ts_raw").isNull()


@cache
def _record_time() -> Column:
    return when(is_compact_record(), col("recv_ts")).otherwise(
        parse_provider_time("ts_raw")
    )


def _explode_elements(checked: DataFrame, feed_type: str, *carried: str) -> DataFrame:
    elements = (
        checked.withColumnRenamed("symbol", "feed_symbol")
        .select("*", posexplode(feed_type).alias("data_pos", "element"))
        .select(*_SOURCE_COLUMNS, "msg_type", "recv_ts", "element.*", *carried)
        .withColumnRenamed("timestamp", "ts_raw")
    )
    return with_costly_columns(elements, ts=_record_time())


def _values(feed_type: str) -> list[Column]:
    return [
        col(name).alias(_COLUMN_NAMES.get(name, name))
        for name in _VALUE_FIELDS[feed_type]
    ]


def _parse_order_timestamp(entry: Column) -> Column:
    order_ts = parse_provider_time(entry["timestamp"])
    return entry.withField("order_ts", order_ts).dropFields("timestamp")


def extract_records(checked: DataFrame, feed_type: str, *carried: str) -> DataFrame:
    """Extract a feed type's typed records: one row per element, or per bid and ask within it.

    ``feed_symbol`` and ``recv_ts`` come from the frame; ``symbol`` and ``ts`` come from the element.
    ``ts`` is null if ``ts_raw`` cannot be parsed. Compact trades use the frame's receive time.
    ``carried`` lists additional message columns to pass through to the records.
    """
    elements = _explode_elements(checked, feed_type, *carried)
    trailing_columns = ["recv_ts", *carried]
    if feed_type in _VALUE_FIELDS:
        return elements.select(
            *_SOURCE_COLUMNS, *_HEADER_COLUMNS, *_values(feed_type), *trailing_columns
        )
    entries = explode_sides(elements)
    if feed_type == "orders":
        entries = entries.withColumn("entry", _parse_order_timestamp(col("entry")))
    return entries.select(
        *_SOURCE_COLUMNS,
        "side",
        "level_pos",
        *_HEADER_COLUMNS,
        "entry.*",
        "checksum",
        *trailing_columns,
    )


def validate_feed(messages: DataFrame, feed_type: str) -> DataFrame:
    """Filter messages to one feed type and apply ``validate_messages``."""
    return validate_messages(
        messages.filter(col("feed_type") == feed_type), [feed_type]
    )


def decode(messages: DataFrame, feed_type: str) -> DataFrame:
    """Decode the valid messages of one feed type into typed records."""
    return extract_records(validate_feed(messages, feed_type), feed_type)


def filter_matching_symbols(decoded: DataFrame) -> DataFrame:
    """Keep only records whose symbol matches the symbol of their source feed."""
    return decoded.filter(col("symbol") == col("feed_symbol"))


def decode_as_stored(messages: DataFrame, feed_type: str) -> DataFrame:
    """Validate the messages of one feed type and convert the valid ones with ``to_stored_rows``."""
    return to_stored_rows(validate_feed(messages, feed_type), feed_type)


def to_stored_rows(checked: DataFrame, feed_type: str) -> DataFrame:
    """Convert a feed type to its table schema: one row per element matching the feed's symbol.

    Bids and asks remain arrays, so empty snapshots are preserved and order books can be replayed.
    """
    header = [*MESSAGE_ROW_KEY, "msg_type", "ts"]
    elements = filter_matching_symbols(_explode_elements(checked, feed_type))
    if feed_type in _VALUE_FIELDS:
        return elements.select(*header, *_values(feed_type))
    if feed_type == "orders":
        elements = elements.withColumns(
            {side: transform(side, _parse_order_timestamp) for side in _SIDES}
        )
    return elements.select(*header, *_SIDES, "checksum")
