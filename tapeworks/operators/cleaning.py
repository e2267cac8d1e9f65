"""Data quality filters for stored trades, ticks and candles.

``filter_valid_trades`` and ``good_quotes`` do not deduplicate. Callers can deduplicate after
narrowing the rows, or skip that step when duplicates cannot affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, max_by, struct

from tapeworks.functions.logic import all_of
from tapeworks.functions.numbers import ColumnOrName, is_finite, is_positive
from tapeworks.functions.times import MINUTE, floor_time
from tapeworks.schemas import ARRIVAL_ORDER, INSTRUMENT_KEY, MESSAGE_ROW_KEY

CANDLE_KEY = [*INSTRUMENT_KEY, "minute_start"]
CANDLE_VALUES = ["open_price", "high", "low", "close_price", "volume"]


def filter_valid_trades(trades: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Return trades with a timestamp and a finite, positive price and quantity.

    Selects the row key, ``ts``, ``price``, ``qty`` and any ``extra_columns``.
    """
    is_valid = isnotnull("ts") & is_positive("price") & is_positive("qty")
    return trades.filter(is_valid).select(
        *MESSAGE_ROW_KEY, "ts", "price", "qty", *extra_columns
    )


def good_quotes(ticks: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select the row key, timestamp and given columns from ticks that are valid quotes.

    A valid quote has a timestamp, finite prices with ``0 < bid <= ask``, and finite,
    non-negative sizes.
    """
    has_valid_prices = (col("bid") > 0) & (col("bid") <= col("ask")) & is_finite("ask")
    has_valid_sizes = all_of(
        (col(size) >= 0) & is_finite(size) for size in ("bid_qty", "ask_qty")
    )
    is_valid = isnotnull("ts") & has_valid_prices & has_valid_sizes
    return ticks.filter(is_valid).select(*MESSAGE_ROW_KEY, "ts", *columns)


def mid_price() -> Column:
    """Return the midpoint of a quote's bid and ask."""
    return (col("bid") + col("ask")) / 2


def last_mid() -> Column:
    """Return an aggregate expression for the latest quote's mid price across providers."""
    return max_by(mid_price(), struct("ts", "provider", *ARRIVAL_ORDER))


def get_valid_candles(candles: DataFrame) -> DataFrame:
    """Return the latest revision per instrument and minute, leaving a gap if it is invalid."""
    latest_revision = max_by(struct(*CANDLE_VALUES), struct(*ARRIVAL_ORDER))
    low, high = col("low"), col("high")
    validity_checks = [
        *map(is_finite, CANDLE_VALUES),
        col("volume") >= 0,
        low > 0,
        col("open_price").between(low, high),
        col("close_price").between(low, high),
    ]
    return (
        candles.filter(isnotnull("ts"))
        .groupBy(*INSTRUMENT_KEY, floor_time("ts", MINUTE).alias("minute_start"))
        .agg(latest_revision.alias("last"))
        .select(*CANDLE_KEY, "last.*")
        .filter(all_of(validity_checks))
    )
