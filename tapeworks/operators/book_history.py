"""Level 2 order book history and capture completeness audits."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnotnull,
    max_by,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tapeworks.functions.times import HOUR, floor_time
from tapeworks.operators.book_replay import replay_books
from tapeworks.operators.entries import explode_sides, is_snapshot, is_usable_level
from tapeworks.scaling.running import FrameBounds, lowest, total
from tapeworks.scaling.slices import scan_derived, deduplicate_and_scan
from tapeworks.schemas import ARRIVAL_ORDER, INSTRUMENT_KEY, MESSAGE_ROW_KEY
from tapeworks.tasks import ladder

_DOUBLE, _BIGINT = pa.float64(), pa.int64()
_TOP_OF_BOOK_SCHEMA = pa.schema(
    {"bid": _DOUBLE, "bid_qty": _DOUBLE, "ask": _DOUBLE, "ask_qty": _DOUBLE}
)
_CROSSED_BOOK_SCHEMA = pa.schema({"overlap": _DOUBLE, "was_crossed": pa.bool_()})
_LIQUIDITY_SCHEMA = pa.schema(
    {
        "best_bid": _DOUBLE,
        "best_ask": _DOUBLE,
        "bid_levels": _BIGINT,
        "ask_levels": _BIGINT,
        "bid_depth": _DOUBLE,
        "ask_depth": _DOUBLE,
    }
)


def find_top_of_book_changes(messages: DataFrame) -> DataFrame:
    """Return the messages that changed a top-of-book price or size, with the new values."""
    return replay_books(messages, ladder.changed_top, _TOP_OF_BOOK_SCHEMA).drop(
        "checksum"
    )


def find_crossed_book_episodes(messages: DataFrame) -> DataFrame:
    """Find episodes of consecutive messages that left the best bid at or above the best ask.

    Each episode has its first message (``start_*``), message count, maximum bid-ask overlap, and
    the message that uncrossed the book (``end_*``, null while it is still crossed).
    """
    crossing_events = replay_books(
        messages, ladder.crossing, _CROSSED_BOOK_SCHEMA
    ).drop("checksum")
    is_start = ~col("was_crossed")
    is_end = col("overlap").isNull()
    return (
        scan_derived(
            crossing_events,
            INSTRUMENT_KEY,
            ARRIVAL_ORDER,
            episode=total(is_start.cast("int")),
        )
        .groupBy(*INSTRUMENT_KEY, "episode")
        .agg(
            F.max(when(is_start, col("seq"))).alias("start_seq"),
            F.max(when(is_start, col("data_pos"))).alias("start_pos"),
            F.max(when(is_start, col("ts"))).alias("start_ts"),
            count("overlap").alias("n_messages"),
            F.max("overlap").alias("max_overlap"),
            F.max(when(is_end, col("seq"))).alias("end_seq"),
            F.max(when(is_end, col("ts"))).alias("end_ts"),
        )
        .drop("episode")
    )


def compute_hourly_liquidity(messages: DataFrame, depth: int = 10) -> DataFrame:
    """Compute each book's liquidity after the last-arriving message of each event-time hour.

    Each side reports its best price, total level count, and quantity in the top ``depth`` levels.
    ``bid_share`` is the bid side's fraction of the two quantities combined.
    """
    hour_start = floor_time("ts", HOUR)
    closing_book = max_by(struct(*_LIQUIDITY_SCHEMA.names), struct(*ARRIVAL_ORDER))
    bid_share = try_divide("bid_depth", col("bid_depth") + col("ask_depth"))
    return (
        replay_books(
            messages, ladder.liquidity, _LIQUIDITY_SCHEMA, depth, last_of=hour_start
        )
        .filter(isnotnull("ts"))
        .groupBy(*INSTRUMENT_KEY, hour_start.alias("hour_start"))
        .agg(closing_book.alias("book"))
        .select(*INSTRUMENT_KEY, "hour_start", "book.*")
        .withColumn("bid_share", bid_share)
    )


def compute_snapshot_drift(messages: DataFrame) -> DataFrame:
    """Reconcile each snapshot against the book rebuilt from the preceding messages.

    Levels are counted as unchanged, changed in quantity, missing from the rebuilt book, or stale in
    it. A complete capture has only unchanged levels. A book's first message is not compared.

    An entry contributes to the book *before* the next snapshot and, if it is in a snapshot, to the
    book *after* that one. This lets one aggregation per snapshot and level replace a replay.
    """
    position = struct(*ARRIVAL_ORDER)
    next_snapshot = lowest(when(is_snapshot(), position), FrameBounds.AFTER)
    annotated_df = deduplicate_and_scan(
        messages, INSTRUMENT_KEY, ARRIVAL_ORDER, next_snapshot=next_snapshot
    )
    target_snapshots = array("next_snapshot", when(is_snapshot(), position))
    level_update = struct(*ARRIVAL_ORDER, "entry_no", "entry.qty")
    qty_before, qty_after = (
        F.max(when(col("role") == role, level_update))["qty"] for role in range(2)
    )
    levels = (
        explode_sides(
            annotated_df.select(
                "*", posexplode(target_snapshots).alias("role", "snapshot")
            )
        )
        .filter(isnotnull("snapshot") & is_usable_level(col("entry")))
        .groupBy(*INSTRUMENT_KEY, "snapshot", "side", "entry.price")
        .agg(
            zeroifnull(qty_before).alias("before"), zeroifnull(qty_after).alias("after")
        )
    )
    in_rebuilt_book = col("before") > 0
    in_snapshot = col("after") > 0
    qty_matches = col("before") == col("after")
    drift = levels.groupBy(*INSTRUMENT_KEY, "snapshot.seq", "snapshot.data_pos").agg(
        count_if(in_rebuilt_book & qty_matches).alias("n_same"),
        count_if(in_rebuilt_book & in_snapshot & ~qty_matches).alias("n_changed"),
        count_if(~in_rebuilt_book & in_snapshot).alias("n_missing"),
        count_if(in_rebuilt_book & ~in_snapshot).alias("n_stale"),
    )
    return (
        _get_non_initial_snapshots(messages)
        .join(drift, MESSAGE_ROW_KEY, "left")
        .fillna(0)
    )


def _get_non_initial_snapshots(messages: DataFrame) -> DataFrame:
    """Return deduplicated snapshots, excluding any that is its book's first message."""
    first_position = F.min(struct(*ARRIVAL_ORDER)).alias("first")
    first_rows = (
        messages.groupBy(*INSTRUMENT_KEY)
        .agg(first_position)
        .select(*INSTRUMENT_KEY, "first.*")
    )
    snapshots = messages.filter(is_snapshot()).select(*MESSAGE_ROW_KEY, "ts")
    return snapshots.dropDuplicates(MESSAGE_ROW_KEY).join(
        first_rows, MESSAGE_ROW_KEY, "left_anti"
    )
