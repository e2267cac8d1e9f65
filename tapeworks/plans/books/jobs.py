"""Jobs that rebuild level 2 and level 3 order books from stored messages."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tapeworks.functions.times import HOUR, MINUTE, instant
from tapeworks.operators import book_history, checksums, order_history, sketches
from tapeworks.operators.book_state import LEVELS, ORDERS
from tapeworks.operators.depth import DEFAULT_DEPTH, get_top_levels, get_top_orders
from tapeworks.operators.market_orders import simulate_fills
from tapeworks.operators.ticker_audit import check_against_quotes
from tapeworks.operators.trades import get_largest_daily_trades
from tapeworks.scaling.rows import union_all
from tapeworks.schemas import (
    INSTRUMENT_KEY,
    MESSAGE_ROW_KEY,
    OPTIONAL_TABLES,
    STORED_TABLES,
)
from tapeworks.session import checkpoint, resolve_output_folder, run_concurrently
from tapeworks.sinks.keyframes import BookHistory
from tapeworks.sources.tables import read_table, read_with_optional, unread_rows
from tapeworks.storage.growing import build_partition_filter
from tapeworks.storage.table import Table

# Fixed defaults rather than wall-clock times, so runs are reproducible. Pass your own timestamps.
AS_OF = datetime(2025, 3, 29, 12)
HISTORY_TIMES = tuple(
    datetime(2025, 3, 26, 3, 30) + step * 8 * HOUR for step in range(12)
)

# Maps each ``kind`` label in the output to its order book feed type.
_KINDS = {"book": "book", "order": "orders"}


def _read_until(
    spark: SparkSession, data_dir: str, table: str, as_of: datetime
) -> DataFrame:
    return read_table(spark, data_dir, table).filter(col("ts") <= instant(as_of))


def _run_for_both_kinds(
    spark: SparkSession, job: Callable[[str, str], DataFrame]
) -> DataFrame:
    return union_all(
        run_concurrently(spark, *[partial(job, *args) for args in _KINDS.items()])
    )


def _as_levels(messages: DataFrame, feed_type: str) -> DataFrame:
    """Convert stored messages to a form that can be replayed by price level."""
    return (
        messages
        if feed_type == "book"
        else checkpoint(order_history.as_placements(messages))
    )


def book_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rebuild every level 2 book from messages timestamped at or before ``as_of``."""
    return LEVELS.resting(_read_until(spark, data_dir, "book_messages", as_of))


def order_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rebuild the resting level 3 orders from messages timestamped at or before ``as_of``."""
    return ORDERS.resting(_read_until(spark, data_dir, "order_messages", as_of))


def _update_history_store(
    spark: SparkSession, data_dir: str, folder: str, feed_type: str, interval: timedelta
) -> BookHistory:
    history = BookHistory(spark, f"{folder}/{feed_type}", feed_type, interval)
    with unread_rows(spark, data_dir, STORED_TABLES[feed_type], folder) as messages:
        history.extend(messages)
    return history


def extend_book_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: timedelta = HOUR,
) -> DataFrame:
    """Load new message files into the keyframe store and return its coverage per book."""
    folder = resolve_output_folder(spark, "book-history", output_dir)

    def update_store(kind: str, feed_type: str) -> DataFrame:
        history = _update_history_store(spark, data_dir, folder, feed_type, interval)
        return history.coverage().select(lit(kind).alias("kind"), "*")

    return _run_for_both_kinds(spark, update_store)


def serve_book_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    times: Sequence[datetime] = HISTORY_TIMES,
    interval: timedelta = HOUR,
) -> DataFrame:
    """Update the keyframe store and return every book as of each timestamp in ``times``."""
    folder = resolve_output_folder(spark, "book-history", output_dir)
    return _query_history_stores(
        spark, data_dir, folder, interval, lambda history: history.books_at(times)
    )


def books_at_largest_trades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: timedelta = HOUR,
) -> DataFrame:
    """Return the full books as of each instrument's largest trade of each day.

    Updates the keyframe store first, then reads the books from it.
    """
    folder = resolve_output_folder(spark, "book-history", output_dir)
    renames = {"seq": "trade_seq", "price": "trade_price", "qty": "trade_qty"}
    largest_trades = get_largest_daily_trades(read_table(spark, data_dir, "trades"))
    trades = checkpoint(largest_trades.withColumnsRenamed({"ts": "as_of", **renames}))
    books = _query_history_stores(
        spark, data_dir, folder, interval, lambda history: history.books_for(trades)
    )
    return books.join(trades, [*INSTRUMENT_KEY, "as_of"]).select(
        *books.columns, *renames.values()
    )


def _query_history_stores(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    interval: timedelta,
    ask: Callable[[BookHistory], DataFrame],
) -> DataFrame:
    """Update the level 2 and level 3 stores, query each with ``ask`` and union the results."""

    def query_store(kind: str, feed_type: str) -> DataFrame:
        history = _update_history_store(spark, data_dir, folder, feed_type, interval)
        books = ask(history).withColumn("kind", lit(kind))
        return books.withColumnsRenamed({"limit_price": "price", "order_qty": "qty"})

    books = _run_for_both_kinds(spark, query_store)
    entry_cols = ["side", "price", "order_id", "qty", "last_seq"]
    return books.fillna("", "order_id").select(
        "kind", *INSTRUMENT_KEY, "as_of", *entry_cols
    )


def book_depth(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """List the best levels on each side of every rebuilt book, with their cumulative size."""
    return get_top_levels(_read_until(spark, data_dir, "book_messages", as_of), depth)


def order_depth(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """List all orders at the best prices on each side, with their queue positions."""
    return get_top_orders(_read_until(spark, data_dir, "order_messages", as_of), depth)


def top_of_book_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the full history of best bids and asks from the level 2 messages."""
    return book_history.find_top_of_book_changes(
        read_table(spark, data_dir, "book_messages")
    )


def crossed_book_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a rebuilt book is crossed or locked, a sign of lost updates."""
    return book_history.find_crossed_book_episodes(
        read_table(spark, data_dir, "book_messages")
    )


def book_liquidity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's depth and imbalance at the end of every hour that has messages."""
    return book_history.compute_hourly_liquidity(
        read_table(spark, data_dir, "book_messages")
    )


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the recorded updates by comparing each rebuilt book with the next snapshot."""
    return book_history.compute_snapshot_drift(
        read_table(spark, data_dir, "book_messages")
    )


def book_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive level 2 updates from the level 3 messages."""
    return order_history.derive_level_updates(
        read_table(spark, data_dir, "order_messages")
    )


def order_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track every order from its first appearance in the book to its removal."""
    return order_history.compute_order_lifecycles(
        read_table(spark, data_dir, "order_messages")
    )


def simulate_market_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a market buy and sell of each trade's size against the book as of that trade."""
    trades, messages = (
        read_table(spark, data_dir, name) for name in ("trades", "book_messages")
    )
    return simulate_fills(trades, messages)


def check_books_against_ticker(
    spark: SparkSession, data_dir: str, max_age: timedelta = 5 * MINUTE
) -> DataFrame:
    """Audit the rebuilt level 2 and level 3 books against the provider's own level 1 quotes."""
    ticks = read_table(spark, data_dir, "ticks")

    def audit_books(kind: str, feed_type: str) -> DataFrame:
        messages = _as_levels(
            read_table(spark, data_dir, STORED_TABLES[feed_type]), feed_type
        )
        return check_against_quotes(messages, ticks, max_age).select(
            lit(kind).alias("kind"), "*"
        )

    return _run_for_both_kinds(spark, audit_books)


def verify_book_checksums(
    spark: SparkSession,
    data_dir: str,
    depth: int = 10,
    price_decimals: int = 10,
    qty_decimals: int = 8,
) -> DataFrame:
    """Verify each level 2 and level 3 message's checksum against the book rebuilt up to it.

    Each table is replayed independently and identified by ``source``. Only the optional
    ``checked_*`` tables use this checksum spec, so ``is_match`` is null for the others.
    """
    spec = checksums.ChecksumSpec(depth, price_decimals, qty_decimals)

    def verify_source(feed_type: str, source: str, messages: DataFrame) -> DataFrame:
        is_match = when(
            lit(source in OPTIONAL_TABLES), col("checksum") == col("computed")
        )
        return checksums.compute_checksums(
            _as_levels(messages, feed_type), spec
        ).select(
            lit(source).alias("source"),
            *MESSAGE_ROW_KEY,
            "ts",
            "checksum",
            col("computed").alias("computed_checksum"),
            is_match.alias("is_match"),
        )

    tasks = [
        partial(verify_source, feed_type, *source_args)
        for feed_type in _KINDS.values()
        for source_args in read_with_optional(
            spark, data_dir, STORED_TABLES[feed_type]
        ).items()
    ]
    return union_all(run_concurrently(spark, *tasks))


def approx_distinct_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the per-provider daily sketches and estimate distinct orders from the full store."""
    messages = read_table(spark, data_dir, "order_messages")
    folder = resolve_output_folder(spark, "order-sketches", output_dir)
    bitmap_table = Table(
        spark, f"{folder}/marks", ["day"], merge=sketches.merge_entry_marks
    )
    bitmap_table.append(
        sketches.build_entry_bitmaps(messages), bitmap_table.parts.next_load()
    )
    affected_bitmaps = bitmap_table.read().filter(
        build_partition_filter(bitmap_table.read_last_load(), ["day"])
    )
    daily_sketches = sketches.build_daily_order_sketches(messages, affected_bitmaps)
    sketch_table = Table(
        spark, f"{folder}/sketches", merge=sketches.merge_order_sketches
    )
    existing = [sketch_table.read()] if sketch_table.exists() else []
    return sketches.estimate_daily_orders(
        sketch_table.replace(union_all([daily_sketches, *existing]))
    )


def approx_busiest_levels(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the heavy-hitter price levels that account for a large share of each book's updates."""
    return sketches.find_heavy_hitter_levels(
        read_table(spark, data_dir, "book_messages"), share
    )
