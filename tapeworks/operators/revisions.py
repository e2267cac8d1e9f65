"""Apply revisions from newly ingested frames to stored trades and candles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from tapeworks.functions.times import MINUTE, floor_time
from tapeworks.operators.cleaning import CANDLE_KEY, CANDLE_VALUES
from tapeworks.schemas import ARRIVAL_ORDER, INSTRUMENT_KEY, MESSAGE_ROW_KEY

_CANDLE_VERSION_ORDER = [*ARRIVAL_ORDER, "is_landed", *CANDLE_VALUES]


def merge_trade_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming trades into the stored trades, returning one row per trade.

    ``action`` records the outcome for each row: inserted, kept, updated or unchanged.
    """

    def prepare_for_merge(trades: DataFrame, alias: str) -> DataFrame:
        values = struct("msg_type", "ts", "price", "qty")
        return trades.dropDuplicates(MESSAGE_ROW_KEY).select(
            *MESSAGE_ROW_KEY, values.alias(alias)
        )

    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        prepare_for_merge(stored, "old")
        .join(prepare_for_merge(incoming, "new"), MESSAGE_ROW_KEY, "full")
        .withColumn("winner", coalesce(new, old))
        .select(*MESSAGE_ROW_KEY, "winner.*", action.alias("action"))
    )


def to_candle_versions(candles: DataFrame, is_landed: bool) -> DataFrame:
    """Return candles with a non-null timestamp, keyed by minute and flagged incoming or stored."""
    return candles.filter(isnotnull("ts")).select(
        *INSTRUMENT_KEY,
        floor_time("ts", MINUTE).alias("minute_start"),
        *ARRIVAL_ORDER,
        lit(is_landed).alias("is_landed"),
        *CANDLE_VALUES,
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return each candle's latest version, preferring incoming over stored for the same message."""
    latest_version = F.max(struct(*_CANDLE_VERSION_ORDER)).alias("newest")
    return (
        versions.groupBy(*CANDLE_KEY)
        .agg(latest_version)
        .select(*CANDLE_KEY, "newest.*")
    )
