"""Mid-price impact of top-of-book order flow imbalance (Cont, Kukanov and Stoikov, 2014)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from tapeworks.functions.times import MINUTE, period_index
from tapeworks.operators.cleaning import good_quotes, mid_price
from tapeworks.scaling.running import previous
from tapeworks.scaling.slices import deduplicate_and_scan
from tapeworks.schemas import EVENT_ORDER, INSTRUMENT_KEY

# Round sums to this many decimal places so that offsetting flows come to exactly 0.
_DECIMALS = 8
_TOP_OF_BOOK_COLUMNS = ["bid", "bid_qty", "ask", "ask_qty"]


def _order_flow_imbalance() -> Column:
    """Return the net quantity added at the best bid minus that added at the best ask."""

    def qty_or_zero(condition: Column, qty_column: str) -> Column:
        return when(condition, col(qty_column)).otherwise(0.0)

    bid, ask, prev_bid, prev_ask = map(col, ["bid", "ask", "prior.bid", "prior.ask"])
    return (
        qty_or_zero(bid >= prev_bid, "bid_qty")
        - qty_or_zero(bid <= prev_bid, "prior.bid_qty")
        - qty_or_zero(ask <= prev_ask, "ask_qty")
        + qty_or_zero(ask >= prev_ask, "prior.ask_qty")
    )


def fit_price_impact(ticks: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Fit an OLS regression of minute returns (basis points) on order flow per instrument."""
    prev_quote = previous(*_TOP_OF_BOOK_COLUMNS, mid_price().alias("mid"))
    log_return_bps = 10_000 * ln(mid_price() / col("prior.mid"))
    minute_totals = (
        deduplicate_and_scan(
            good_quotes(ticks, *_TOP_OF_BOOK_COLUMNS),
            INSTRUMENT_KEY,
            EVENT_ORDER,
            prior=prev_quote,
        )
        .filter(isnotnull("prior"))
        .groupBy(*INSTRUMENT_KEY, period_index("ts", MINUTE))
        .agg(
            F.round(F.sum(log_return_bps), _DECIMALS).alias("move"),
            F.round(F.sum(_order_flow_imbalance()), _DECIMALS).alias("flow"),
        )
    )
    return (
        minute_totals.groupBy(*INSTRUMENT_KEY)
        .agg(
            count("*").alias("n_minutes"),
            regr_slope("move", "flow").alias("slope"),
            regr_intercept("move", "flow").alias("intercept"),
            when(F.min("move") < F.max("move"), regr_r2("move", "flow")).alias(
                "r_squared"
            ),
            (F.min("flow") < F.max("flow")).alias("flow_varies"),
        )
        .filter((col("n_minutes") >= min_minutes) & col("flow_varies"))
        .drop("flow_varies")
    )
