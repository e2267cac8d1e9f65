"""Statistics over best bids and asks."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lag,
    least,
    ln,
    max_by,
    sqrt,
    struct,
)

from tapeworks.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    period_index,
    shift_timestamp,
    utc_date,
)
from tapeworks.operators.cleaning import good_quotes, mid_price
from tapeworks.scaling.lookup import Lookup
from tapeworks.scaling.rows import split_at_periods
from tapeworks.scaling.running import following, highest
from tapeworks.scaling.slices import deduplicate_and_scan
from tapeworks.scaling.timeline import join_as_of
from tapeworks.schemas import EVENT_ORDER, INSTRUMENT_KEY
from tapeworks.session import checkpoint


def compute_hourly_spreads(
    ticks: DataFrame, max_age: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute the time-weighted average spread and mid price per instrument and hour."""
    quotes = good_quotes(ticks, "bid", "ask")
    intervals = deduplicate_and_scan(
        quotes, INSTRUMENT_KEY, EVENT_ORDER, next=following("ts")
    ).withColumn("until", least("next.ts", shift_timestamp("ts", max_age)))

    def time_weighted_avg(value: Column) -> Column:
        return F.sum(value * col("piece_us")) / F.sum("piece_us")

    return (
        split_at_periods(intervals, "ts", "until", HOUR)
        .groupBy(*INSTRUMENT_KEY, col("period_start").alias("hour_start"))
        .agg(
            F.sum("piece_us").alias("covered_us"),
            time_weighted_avg(col("ask") - col("bid")).alias("mean_spread"),
            time_weighted_avg(mid_price()).alias("mean_mid"),
        )
    )


def consolidate(ticks: DataFrame, max_age: timedelta = MINUTE) -> DataFrame:
    """Compute the best bid and ask across providers at each of a symbol's quote timestamps.

    The as-of join looks up the latest quote only for providers that quoted the symbol in the same
    or the previous time bucket of length ``max_age``.
    """
    quotes = good_quotes(ticks, "bid", "ask")
    period = period_index("ts", max_age)
    periods = explode(array(period, period + 1)).alias("period")
    active_providers = Lookup(
        quotes.select(*INSTRUMENT_KEY, periods).distinct(), ["symbol", "period"]
    )
    quote_times = quotes.select("symbol", "ts").distinct().withColumn("period", period)
    lookup_keys = checkpoint(
        active_providers.join(quote_times, spread_by="ts").drop("period")
    )

    highest_bid = F.min(struct((-col("quote.bid")).alias("negated"), "provider"))
    lowest_ask = F.min(struct("quote.ask", "provider"))
    return (
        join_as_of(lookup_keys, quotes, INSTRUMENT_KEY, quote=timedelta(0))
        .filter(micros_between("quote.ts", "ts") <= to_micros(max_age))
        .groupBy("symbol", "ts")
        .agg(
            count("*").cast("int").alias("n_providers"),
            F.max("quote.bid").alias("best_bid"),
            highest_bid["provider"].alias("bid_provider"),
            F.min("quote.ask").alias("best_ask"),
            lowest_ask["provider"].alias("ask_provider"),
        )
        .withColumn("is_crossed", col("best_bid") > col("best_ask"))
    )


def compute_daily_volatility(
    ticks: DataFrame, step: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute realized volatility and maximum drawdown per instrument and day.

    Volatility uses the last mid price in each time bucket of length ``step``.
    """
    day_key = [*INSTRUMENT_KEY, "day"]
    mid_prices = good_quotes(
        ticks, mid_price().alias("mid"), utc_date("ts").alias("day")
    )
    buckets = (
        deduplicate_and_scan(mid_prices, day_key, EVENT_ORDER, peak=highest("mid"))
        .groupBy(*day_key, period_index("ts", step).alias("step"))
        .agg(
            max_by("mid", struct(*EVENT_ORDER)).alias("close"),
            F.max((col("peak") - col("mid")) / col("peak")).alias("drawdown"),
        )
    )
    day_window = Window.partitionBy(*day_key).orderBy("step")
    return (
        buckets.withColumn(
            "log_return", ln(col("close") / lag("close").over(day_window))
        )
        .groupBy(*day_key)
        .agg(
            count("log_return").alias("n_returns"),
            sqrt(F.sum(col("log_return") ** 2)).alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )
