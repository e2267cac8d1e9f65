"""Audit rebuilt order books against provider quotes, without requiring snapshots or checksums."""

from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from tapeworks.functions.times import MINUTE, shift_timestamp
from tapeworks.operators.book_replay import replay_books
from tapeworks.operators.cleaning import good_quotes
from tapeworks.scaling.lookup import Lookup
from tapeworks.scaling.timeline import join_as_of
from tapeworks.schemas import INSTRUMENT_KEY, MESSAGE_ROW_KEY
from tapeworks.session import checkpoint
from tapeworks.tasks.ladder import best_prices

_BEST_PRICES_SCHEMA = pa.schema({"book_bid": pa.float64(), "book_ask": pa.float64()})


def check_against_quotes(
    messages: DataFrame, ticks: DataFrame, max_age: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compare each quote with the top of book at its timestamp, for instruments that have a book.

    ``messages`` are level 2 messages, or level 3 messages converted with ``as_placements``. They
    are replayed in ``seq`` order, and each quote is as-of joined to the book state after the latest
    message at most ``max_age`` before it. The status is ``no_book`` if there is no such message,
    ``equal`` if both best prices match the quote, ``crossed`` if the book's bid is above the quoted
    ask or its ask is below the quoted bid, and ``differs`` otherwise.
    """
    book_tops = checkpoint(
        replay_books(messages, best_prices, _BEST_PRICES_SCHEMA).drop("checksum")
    )
    book_instruments = Lookup(
        book_tops.select(*INSTRUMENT_KEY).distinct(), INSTRUMENT_KEY
    )
    quotes = book_instruments.join(good_quotes(ticks, "bid", "ask"), "left_semi")
    joined = join_as_of(
        quotes, book_tops.filter(isnotnull("ts")), INSTRUMENT_KEY, top=timedelta(0)
    )
    top = when(col("top.ts") >= shift_timestamp("ts", -max_age), col("top"))
    bid, ask = col("bid"), col("ask")
    status = (
        when(top.isNull(), "no_book")
        .when((top["book_bid"] == bid) & (top["book_ask"] == ask), "equal")
        .when((top["book_bid"] > ask) | (top["book_ask"] < bid), "crossed")
        .otherwise("differs")
    )
    book_cols = [
        top["seq"].alias("book_seq"),
        *[top[name].alias(name) for name in _BEST_PRICES_SCHEMA.names],
    ]
    return joined.select(
        *MESSAGE_ROW_KEY, "ts", bid, ask, *book_cols, status.alias("status")
    )
