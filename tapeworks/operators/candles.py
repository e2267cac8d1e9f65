"""Build OHLCV candles from trades, and resample, gap-fill and reconcile provider candles."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tapeworks.functions.numbers import ColumnOrName
from tapeworks.functions.times import MINUTE, floor_time, period_index, period_start
from tapeworks.operators.cleaning import (
    CANDLE_KEY,
    CANDLE_VALUES,
    get_valid_candles,
    filter_valid_trades,
)
from tapeworks.scaling.lookup import Lookup
from tapeworks.scaling.running import following
from tapeworks.scaling.slices import Slices
from tapeworks.schemas import EVENT_ORDER, INSTRUMENT_KEY


def summarize_trades(trades: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate deduplicated trades per key into summaries that ``merge_summaries`` can combine.

    ``first`` and ``last`` hold the ``ts`` and ``price`` of the opening and closing trades.
    """
    trade = struct(*EVENT_ORDER, "price")
    return trades.groupBy(*keys).agg(
        F.min(trade).alias("first"),
        F.max(trade).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("qty").alias("volume"),
        F.sum(col("price") * col("qty")).alias("turnover"),
        count("*").alias("n_trades"),
    )


def merge_summaries(summaries: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Merge summaries of disjoint sets of trades into one row per key."""
    return summaries.groupBy(*keys).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        *[F.sum(name).alias(name) for name in ("volume", "turnover", "n_trades")],
    )


def candle_columns() -> list[ColumnOrName]:
    """Return the OHLCV columns of a trade summary."""
    return [
        col("first.price").alias("open_price"),
        "high",
        "low",
        col("last.price").alias("close_price"),
        "volume",
    ]


def trade_candles(trades: DataFrame, interval: timedelta = MINUTE) -> DataFrame:
    """Build one candle per instrument and interval with trades, starting at ``minute_start``."""
    interval_start = floor_time("ts", interval).alias("minute_start")
    vwap = col("turnover") / col("volume")
    return summarize_trades(
        filter_valid_trades(trades).distinct(), *INSTRUMENT_KEY, interval_start
    ).select(*CANDLE_KEY, *candle_columns(), vwap.alias("vwap"), "n_trades")


def resample_candles(
    candles: DataFrame, widths: Sequence[int] = (5, 60, 1440)
) -> DataFrame:
    """Resample valid one-minute candles to each interval in ``widths``, given in minutes."""
    periods = [
        struct(
            lit(width).alias("width_minutes"),
            floor_time("minute_start", width * MINUTE).alias("period_start"),
        )
        for width in sorted(set(widths))
    ]
    return (
        get_valid_candles(candles)
        .select("*", inline(array(*periods)))
        .groupBy(*INSTRUMENT_KEY, "width_minutes", "period_start")
        .agg(
            min_by("open_price", "minute_start").alias("open_price"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close_price", "minute_start").alias("close_price"),
            F.sum("volume").alias("volume"),
            count("*").alias("n_minutes"),
        )
    )


def build_minute_slices(candles: DataFrame) -> Slices:
    """Build slices for scanning each instrument's valid candles in time order."""
    minutes = candles.select(
        *INSTRUMENT_KEY, floor_time("ts", MINUTE).alias("minute_start")
    )
    return Slices(minutes, INSTRUMENT_KEY, ["minute_start"])


def fill_gaps(candles: DataFrame, max_gap: timedelta = 60 * MINUTE) -> DataFrame:
    """Return valid candles, forward-filling between those that start at most ``max_gap`` apart.

    Filled candles use the previous close for every price and have zero volume.
    """
    minute = period_index("minute_start", MINUTE)
    next_minute = period_index("next.minute_start", MINUTE)
    end_minute = when(
        next_minute - minute <= max_gap // MINUTE, next_minute - 1
    ).otherwise(minute)
    is_filled = col("step") > 0
    fill_values = {name: col("close_price") for name in CANDLE_VALUES} | {
        "volume": lit(0.0)
    }
    return (
        build_minute_slices(candles)
        .scan(get_valid_candles(candles), next=following("minute_start"))
        .select("*", posexplode(sequence(minute, end_minute)).alias("step", "minute"))
        .select(
            *INSTRUMENT_KEY,
            period_start("minute", MINUTE).alias("minute_start"),
            *[
                when(is_filled, fill_values[name]).otherwise(col(name)).alias(name)
                for name in fill_values
            ],
            is_filled.alias("is_filled"),
        )
    )


def reconcile(candles: DataFrame, trades: DataFrame) -> DataFrame:
    """Reconcile candles with trades per minute, for instruments present in both inputs."""
    valid_candles = get_valid_candles(candles)
    trades = filter_valid_trades(trades)
    trade_stats = (
        trades.distinct()
        .groupBy(*INSTRUMENT_KEY, floor_time("ts", MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("n_trades"),
            F.sum("qty").alias("trade_volume"),
            F.max("price").alias("trade_high"),
            F.min("price").alias("trade_low"),
        )
    )
    common_keys = (
        valid_candles.select(*INSTRUMENT_KEY)
        .distinct()
        .intersect(trades.select(*INSTRUMENT_KEY).distinct())
    )
    is_out_of_range = (col("trade_high") > col("high")) | (
        col("trade_low") < col("low")
    )
    status = (
        when(isnull("volume"), "no_candle")
        .when(isnull("trade_volume"), "no_trades")
        .when(is_out_of_range, "outside")
        .otherwise("inside")
    )
    return (
        Lookup(common_keys, INSTRUMENT_KEY)
        .join(
            trade_stats.join(valid_candles, CANDLE_KEY, "full"),
            spread_by="minute_start",
        )
        .select(
            *CANDLE_KEY,
            zeroifnull("n_trades").alias("n_trades"),
            "trade_volume",
            col("volume").alias("candle_volume"),
            status.alias("status"),
        )
    )
