"""Per-instrument trade statistics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    get,
    isnotnull,
    size,
    sort_array,
    struct,
    when,
)

from tapeworks.functions.numbers import floor_div
from tapeworks.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    utc_date,
)
from tapeworks.operators.candles import (
    candle_columns,
    merge_summaries,
    summarize_trades,
)
from tapeworks.operators.cleaning import filter_valid_trades
from tapeworks.scaling.rows import top_n_per_key, with_costly_columns
from tapeworks.scaling.running import (
    FrameBounds,
    highest,
    lowest,
    previous,
    recent,
    total,
)
from tapeworks.scaling.slices import Slices, deduplicate_and_scan
from tapeworks.scaling.timeline import join_window_aggregates
from tapeworks.schemas import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    INSTRUMENT_KEY,
    MESSAGE_ROW_KEY,
)

_QTY_SCALE = 10**8


def build_volume_bars(trades: DataFrame, bar_size: int = 50) -> DataFrame:
    """Build bars that close at each multiple of ``bar_size`` in volume. Trades are never split.

    Quantities are summed in fixed point (units of 1e-8), so bar boundaries do not depend on
    partitioning. Bars whose number overflows a bigint remain separate, with a null ``bar_no``.
    """
    if not 0 < bar_size < 2**31:
        raise ValueError(f"bar size must be above 0 and below 2**31, got {bar_size}")
    # If a single quantity overflows the bigint bar number, sum only its remainder and count it.
    qty = col("qty")
    bar_units = bar_size * _QTY_SCALE
    is_overflow = qty >= 2.0**63 * bar_size
    running_totals = deduplicate_and_scan(
        filter_valid_trades(trades),
        INSTRUMENT_KEY,
        EVENT_ORDER,
        earlier=total(
            _to_fixed_point(when(is_overflow, qty % bar_size).otherwise(qty)),
            FrameBounds.BEFORE,
        ),
        n_vast=total(is_overflow.cast("int"), FrameBounds.BEFORE),
    )
    bar_index = (col("earlier") - col("earlier") % bar_units) / bar_units
    return summarize_trades(
        running_totals, *INSTRUMENT_KEY, "n_vast", bar_index.alias("bar")
    ).select(
        *INSTRUMENT_KEY,
        when(col("n_vast") == 0, col("bar").try_cast("bigint")).alias("bar_no"),
        col("first.seq").alias("start_seq"),
        col("first.data_pos").alias("start_pos"),
        col("first.ts").alias("start_ts"),
        col("last.ts").alias("end_ts"),
        *candle_columns(),
        "n_trades",
    )


def _to_fixed_point(qty: Column) -> Column:
    """Convert a quantity below 2**94 to units of 1e-8. A plain cast would keep only 17 digits."""
    high = floor(qty / 2.0**32).cast("decimal(19, 0)")
    low = (qty % 2.0**32).cast("bigint")
    small = qty.cast("decimal(24, 8)") * _QTY_SCALE
    large = (high * 2**32 + low) * _QTY_SCALE
    return when(qty < 2.0**53, small.cast("decimal(38, 0)")).otherwise(large)


def compute_trailing_stats(trades: DataFrame, length: timedelta = DAY) -> DataFrame:
    """Compute ticker statistics per trade over a trailing ``length`` window that includes its ts."""
    trades = filter_valid_trades(trades)
    price, qty = col("price"), col("qty")
    aggregates = {
        "high": (highest, price),
        "low": (lowest, price),
        "volume": (total, qty),
        "turnover": (total, price * qty),
        "first": (lowest, struct(*EVENT_ORDER, "price")),
    }
    stats = join_window_aggregates(
        trades, trades, INSTRUMENT_KEY, -length, timedelta(0), aggregates
    )
    change = price - col("first.price")
    return stats.select(
        *MESSAGE_ROW_KEY,
        "ts",
        "price",
        "high",
        "low",
        "volume",
        (col("turnover") / col("volume")).alias("vwap"),
        change.alias("price_change"),
        (100 * change / col("first.price")).alias("change_pct"),
    )


def find_top_movers(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` symbols per provider and day by absolute open-to-close return."""
    daily = summarize_trades(
        filter_valid_trades(trades).distinct(),
        *INSTRUMENT_KEY,
        utc_date("ts").alias("day"),
    )
    open_price = col("first.price")
    close_price = col("last.price")
    daily_returns = daily.withColumn(
        "day_return", (close_price - open_price) / open_price
    )
    order_by = [F.abs("day_return").desc(), "symbol"]
    return top_n_per_key(
        daily_returns, ["provider", "day"], order_by, top_n, "mover_rank"
    ).select(
        "provider",
        "day",
        "mover_rank",
        "symbol",
        open_price.alias("open_price"),
        close_price.alias("close_price"),
        "day_return",
        "turnover",
        "n_trades",
    )


def find_spikes(
    trades: DataFrame, lookback: int = 20, min_history: int = 5, tolerance: float = 0.05
) -> DataFrame:
    """Find trades deviating more than ``tolerance`` from the lower median of recent prior prices."""
    history = recent("price", lookback)
    median = get(sort_array("history"), floor_div(size("history") - 1, 2).cast("int"))
    prices = filter_valid_trades(trades).drop("qty")
    with_history = deduplicate_and_scan(
        prices, INSTRUMENT_KEY, EVENT_ORDER, history=history
    ).filter(size("history") >= min_history)
    return (
        with_costly_columns(with_history, ref_price=median)
        .drop("history")
        .withColumn("ratio", col("price") / col("ref_price"))
        .filter(~col("ratio").between(1 - tolerance, 1 + tolerance))
    )


def compute_arrival_lateness(trades: DataFrame) -> DataFrame:
    """Summarize trade lateness per instrument, relative to the maximum event time seen so far."""
    event_times = trades.filter(isnotnull("ts")).select(*MESSAGE_ROW_KEY, "ts")
    lateness_us = micros_between("ts", "newest")
    return (
        deduplicate_and_scan(
            event_times, INSTRUMENT_KEY, ARRIVAL_ORDER, newest=highest("ts")
        )
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            count("*").alias("n_trades"),
            count_if(lateness_us > 0).alias("n_late"),
            count_if(lateness_us > to_micros(MINUTE)).alias("n_over_minute"),
            count_if(lateness_us > to_micros(HOUR)).alias("n_over_hour"),
            F.max(lateness_us).alias("max_late_us"),
        )
    )


def sessionize_bursts(summaries: DataFrame, gap: timedelta = MINUTE) -> DataFrame:
    """Sessionize trades into bursts, starting a new burst after inactivity longer than ``gap``.

    Expects trade summaries per instrument and ``minute_start``. A burst cannot be split within a
    minute, so only the gaps between summaries matter.
    """
    if gap < MINUTE:
        raise ValueError(f"the gap between bursts must be at least a minute, got {gap}")
    slices = Slices(summaries, INSTRUMENT_KEY, ["minute_start"])
    is_same_burst = micros_between("prior.ts", "first.ts") <= to_micros(gap)
    with_prior = slices.scan(summaries, prior=previous("last.ts"))
    sessionized = slices.scan(
        with_prior, burst=total(when(is_same_burst, 0).otherwise(1))
    )
    return merge_summaries(sessionized, *INSTRUMENT_KEY, "burst").select(
        *INSTRUMENT_KEY,
        col("first.ts").alias("start_ts"),
        col("last.ts").alias("end_ts"),
        "n_trades",
        "volume",
        "high",
        "low",
    )


def get_largest_daily_trades(trades: DataFrame) -> DataFrame:
    """Return each instrument's largest valid trade per day by quantity, breaking ties by arrival."""
    sort_key = struct(-col("qty"), "seq", "data_pos", "ts", "price", "qty")
    daily = (
        filter_valid_trades(trades)
        .groupBy(*INSTRUMENT_KEY, utc_date("ts"))
        .agg(F.min(sort_key).alias("top"))
    )
    return daily.select(
        *INSTRUMENT_KEY, "top.seq", "top.data_pos", "top.ts", "top.price", "top.qty"
    )
