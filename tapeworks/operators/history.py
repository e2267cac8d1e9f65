"""Union all kinds of stored records into one table and replay them in a global order."""

from collections.abc import Mapping
from datetime import datetime

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from tapeworks.functions.times import (
    HOUR,
    MICROSECOND,
    MILLISECOND,
    SECOND,
    instant,
    to_micros,
    period_index,
)
from tapeworks.operators.entries import explode_sides
from tapeworks.scaling.lookup import Lookup
from tapeworks.scaling.rows import union_all
from tapeworks.scaling.running import row_count
from tapeworks.scaling.slices import Slices
from tapeworks.schemas import MESSAGE_ROW_KEY
from tapeworks.session import checkpoint

# Table name for each record kind.
KIND_TABLES = {
    "tick": "ticks",
    "book": "book_messages",
    "order": "order_messages",
    "trade": "trades",
    "candle": "candles",
}
# Record kinds included at each provider replay level, and the supported timestamp resolutions.
REPLAY_LEVELS = {
    "None": [],
    "CandlesOnly": ["candle"],
    "TickOnly": ["tick"],
    "TickAndBook": ["tick", "book"],
    "TickBookAndTrade": ["tick", "book", "trade"],
    "TickBookTradeAndOrder": ["tick", "book", "trade", "order"],
}
RESOLUTIONS = {"Second": SECOND, "Millisecond": MILLISECOND, "Microsecond": MICROSECOND}

_TAGGED_COLUMNS = """
    kind provider symbol seq data_pos msg_type ts side level_pos price qty order_id order_ts
    checksum ask ask_qty bid bid_qty price_change change_pct last_price vwap open_price high low
    close_price volume
""".split()
_REPLAY_ORDER = [
    "ts",
    "provider",
    "symbol",
    "kind",
    "seq",
    "data_pos",
    "side",
    "level_pos",
]


def _flatten_records(kind: str, table: DataFrame) -> DataFrame:
    table = table.withColumn("kind", lit(kind))
    if kind not in ("book", "order"):
        return table.withColumn("level_pos", lit(0))
    return (
        explode_sides(table)
        .filter(isnotnull("entry"))
        .select("*", "entry.*")
        .drop("entry")
        .withColumnsRenamed({"limit_price": "price", "order_qty": "qty"})
    )


def union_tagged_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the five stored tables, keyed by kind, with one row per message or per bid and ask.

    Records are not filtered or deduplicated. Columns that do not apply to a kind are null.
    """
    combined = union_all(_flatten_records(kind, tables[kind]) for kind in KIND_TABLES)
    return combined.select(*_TAGGED_COLUMNS)


def _map_values(column: str, mapping: Mapping[str, object]) -> Column:
    return coalesce(
        *[when(col(column) == key, lit(value)) for key, value in mapping.items()]
    )


def replay(
    tables: Mapping[str, DataFrame],
    capabilities: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return records in ``[start, end)`` that their provider can replay, numbered by ``replay_pos``.

    Timestamps are truncated to the provider's resolution. Ticks and candles use their last or
    closing price as ``price`` and their volume as ``qty``.
    """
    resolution_micros = {name: to_micros(unit) for name, unit in RESOLUTIONS.items()}
    kinds = _map_values("replay_level", REPLAY_LEVELS)
    unit = _map_values("resolution", resolution_micros)
    capability_lookup = Lookup(
        capabilities.withColumns({"kinds": kinds, "unit": unit}), ["provider"]
    )
    in_range = (col("ts") >= instant(start)) & (col("ts") < instant(end))
    truncated_ts = timestamp_micros(unix_micros("ts") - pmod(unix_micros("ts"), "unit"))

    def get_replayable_records(kind: str) -> DataFrame:
        return (
            capability_lookup.join(tables[kind].filter(in_range))
            .filter(array_contains("kinds", kind) & isnotnull("unit"))
            .withColumn("ts", truncated_ts)
            .dropDuplicates(MESSAGE_ROW_KEY)
        )

    price = coalesce("price", "last_price", "close_price")
    qty = coalesce("qty", "volume")
    records = union_tagged_records(
        {kind: get_replayable_records(kind) for kind in tables}
    )
    normalized = records.withColumns({"price": price, "qty": qty})
    return _number_by_time(
        checkpoint(normalized.select(*_REPLAY_ORDER, "price", "qty"))
    )


def _number_by_time(records: DataFrame) -> DataFrame:
    """Assign global row numbers starting at 1, processing hours in parallel.

    Only one count per hour of the requested range is collected to the driver and broadcast.
    """
    with_hour = records.withColumn("hour", period_index("ts", HOUR))
    counts = with_hour.groupBy("hour").count().toArrow().sort_by("hour")
    preceding_counts = pc.subtract(pc.cumulative_sum(counts["count"]), counts["count"])
    offsets = records.sparkSession.createDataFrame(
        counts.append_column("earlier", preceding_counts)
    )
    return (
        Slices(with_hour, ["hour"], _REPLAY_ORDER)
        .scan(with_hour, place=row_count())
        .join(broadcast(offsets), "hour")
        .select((col("earlier") + col("place")).alias("replay_pos"), *records.columns)
    )
