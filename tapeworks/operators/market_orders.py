"""Simulate the cost of a market order of each trade's size against the recorded order book."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, struct

from tapeworks.operators.book_replay import fill_against_books
from tapeworks.operators.cleaning import filter_valid_trades
from tapeworks.scaling.lookup import Lookup
from tapeworks.scaling.rows import union_all
from tapeworks.scaling.timeline import join_as_of
from tapeworks.schemas import INSTRUMENT_KEY, MESSAGE_ROW_KEY
from tapeworks.storage.scratch import stage

# Multiplier applied to the book depth on each successive replay.
_DEPTH_GROWTH_FACTOR = 16


def simulate_fills(
    trades: DataFrame, messages: DataFrame, first_depth: int = 128
) -> DataFrame:
    """Simulate a buy and a sell of each valid trade's ``qty`` against the prevailing level 2 book.

    The book is taken just after the last message timestamped at or before the trade, identified by
    ``book_seq``. Fills have no depth limit and do not modify the book. Each reports the filled
    quantity and average price, or 0 and null for an empty side.

    Each slice of a high-volume book is replayed with only its top ``first_depth`` unchanged levels.
    The few orders that exhaust them are retried with more, so the depth never affects the result.
    """
    trades = filter_valid_trades(trades)
    message_times = messages.filter(isnotnull("ts")).select(*MESSAGE_ROW_KEY, "ts")
    orders = stage(
        join_as_of(trades, message_times, INSTRUMENT_KEY, book=timedelta(0)).select(
            *INSTRUMENT_KEY,
            "book.seq",
            "book.data_pos",
            struct(*trades.columns).alias("order")
        )
    )
    results = [orders.filter(isnull("seq"))]
    depth = first_depth
    orders = orders.filter(isnotnull("seq"))
    while True:
        fills = stage(fill_against_books(messages, orders, depth))
        results.append(fills.filter("is_certain"))
        orders = fills.filter("NOT is_certain").select(*orders.columns)
        depth = depth * _DEPTH_GROWTH_FACTOR
        if orders.isEmpty():
            break
        pending_instruments = Lookup(
            orders.select(*INSTRUMENT_KEY).distinct(), INSTRUMENT_KEY
        )
        messages = pending_instruments.join(messages, "left_semi")
    return (
        union_all(results)
        .withColumnRenamed("seq", "book_seq")
        .select("order.*", "book_seq", "buy_qty", "buy_price", "sell_qty", "sell_price")
        .fillna(0.0, ["buy_qty", "sell_qty"])
    )
