"""Analyze trade executions against surrounding quotes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tapeworks.functions.times import (
    MICROSECOND,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    utc_date,
)
from tapeworks.operators.cleaning import good_quotes, filter_valid_trades, mid_price
from tapeworks.scaling.running import highest, lowest, total
from tapeworks.scaling.timeline import join_as_of, join_window_aggregates
from tapeworks.schemas import INSTRUMENT_KEY, MESSAGE_ROW_KEY

# Quotes older than this at trade time are considered stale.
MAX_QUOTE_AGE = 5 * MINUTE
# Quotes within this interval before or after a trade are used to validate its price.
QUOTE_TOLERANCE = 10 * SECOND


def _is_fresh(max_age: timedelta) -> Column:
    return micros_between("quote.ts", "ts") <= to_micros(max_age)


def attach_quotes(
    trades: DataFrame, ticks: DataFrame, max_age: timedelta = MAX_QUOTE_AGE
) -> DataFrame:
    """Join valid trades to the prevailing quote and classify them: buy above the mid, sell below."""
    quotes = good_quotes(ticks, "bid", "ask")
    price = col("price")
    side = (
        when(price > mid_price(), "buy")
        .when(price < mid_price(), "sell")
        .otherwise("unknown")
    )
    quote_ts = col("quote.ts").alias("quote_ts")
    return (
        join_as_of(
            filter_valid_trades(trades), quotes, INSTRUMENT_KEY, quote=timedelta(0)
        )
        .withColumn("quote", when(_is_fresh(max_age), col("quote")))
        .select(
            *MESSAGE_ROW_KEY, "ts", "price", "qty", quote_ts, "quote.bid", "quote.ask"
        )
        .withColumn("trade_side", side)
    )


def compute_daily_execution_costs(
    trades: DataFrame,
    ticks: DataFrame,
    horizon: timedelta = MINUTE,
    max_age: timedelta = MAX_QUOTE_AGE,
) -> DataFrame:
    """Compute the effective spread and the price impact after ``horizon``, per instrument and day.

    Both are in basis points of the mid price and weighted by quantity. Trades without a fresh quote,
    or at the mid, have no direction and are excluded.
    """
    mid_prices = good_quotes(ticks, mid_price().alias("mid"))
    price = col("price")
    qty = col("qty")
    mid = col("quote.mid")
    is_buy = price > mid

    def weighted_spread_bps(value: Column) -> Column:
        signed_bps = 20_000 * when(is_buy, 1).otherwise(-1) * (value - mid) / mid
        return F.sum(qty * signed_bps) / F.sum(qty)

    return (
        join_as_of(
            filter_valid_trades(trades),
            mid_prices,
            INSTRUMENT_KEY,
            quote=timedelta(0),
            later=horizon,
        )
        .filter(_is_fresh(max_age) & (price != mid))
        .groupBy(*INSTRUMENT_KEY, utc_date("ts").alias("day"))
        .agg(
            count("*").alias("n_trades"),
            F.sum(when(is_buy, qty).otherwise(0.0)).alias("buy_qty"),
            F.sum(when(~is_buy, qty).otherwise(0.0)).alias("sell_qty"),
            weighted_spread_bps(price).alias("effective_bps"),
            weighted_spread_bps(col("later.mid")).alias("impact_bps"),
        )
    )


def check_against_quotes(
    trades: DataFrame, quotes: DataFrame, tolerance: timedelta = QUOTE_TOLERANCE
) -> DataFrame:
    """Flag trades priced outside the combined bid-ask range of the quotes within ``tolerance``."""
    aggregates = {
        "n_quotes": (total, lit(1)),
        "low_bid": (lowest, col("bid")),
        "high_ask": (highest, col("ask")),
    }
    start_offset = -tolerance - MICROSECOND
    matched = join_window_aggregates(
        trades, quotes, INSTRUMENT_KEY, start_offset, tolerance, aggregates
    )
    is_inside = col("price").between(col("low_bid"), col("high_ask"))
    return matched.withColumn("is_outside", ~is_inside)
