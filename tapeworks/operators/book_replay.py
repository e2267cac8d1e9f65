"""Replay level 2 order books message by message, distributing high-volume books across tasks.

A high-volume book is split into slices. Aggregations compute the resting levels at the start of
each slice, then all slices replay in parallel. A slice receives only the levels it updates and the
top few unchanged levels, so its size is independent of the book's total depth.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    dense_rank,
    explode,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tapeworks.operators.entries import (
    price_priority_key,
    explode_sides,
    is_snapshot,
    is_usable_level,
)
from tapeworks.scaling.rows import union_all
from tapeworks.scaling.running import Ordering, FrameBounds
from tapeworks.scaling.slices import UNSLICED, Slices
from tapeworks.schemas import ARRIVAL_ORDER, INSTRUMENT_KEY, MESSAGE_ROW_KEY
from tapeworks.session import checkpoint
from tapeworks.tasks.ladder import FILLS_SCHEMA, Measure, fill_orders, replay_slices

_SLICE_KEY = [*INSTRUMENT_KEY, "slice"]
_SIDE_KEY = [*INSTRUMENT_KEY, "side"]
_STEP_ORDER = [*ARRIVAL_ORDER, "turn"]


def replay_books(
    messages: DataFrame,
    measure: Measure,
    measured: pa.Schema,
    depth: int = 1,
    last_of: Column | None = None,
) -> DataFrame:
    """Replay deduplicated messages and compute book metrics after each one.

    Args:
        messages: level 2 messages in the stored layout, or level 3 messages ``as_placements``.
        measure: function from ``tapeworks.tasks.ladder`` that computes the book metrics.
        measured: schema of the metrics. They are returned alongside the message's key columns,
            ``ts`` and ``checksum``.
        depth: number of top levels per side that ``measure`` reads.
        last_of: only measure the last of a slice's consecutive messages that share this value.
    """
    should_measure = isnotnull("seq")
    if last_of is not None:
        should_measure &= ~lead(last_of).over(_slice_window()).eqNullSafe(last_of)
    message_schema = messages.select(*MESSAGE_ROW_KEY, "ts", "checksum").schema
    output_schema = StructType(
        [*message_schema, *from_arrow_schema(measured)]
    ).toNullable()
    replay = partial(replay_slices, measure=measure, depth=depth, measured=measured)
    return _build_replay_steps(messages, None, should_measure, depth).mapInArrow(
        replay, output_schema
    )


def fill_against_books(messages: DataFrame, orders: DataFrame, depth: int) -> DataFrame:
    """Fill each ``order``, a struct with a ``qty``, just after the message its row references.

    A fill that goes beyond the top ``depth`` levels of a sliced book may be inexact.
    """
    output_schema = StructType(
        [*orders.schema, *from_arrow_schema(FILLS_SCHEMA)]
    ).toNullable()
    steps = _build_replay_steps(
        messages.drop("ts", "checksum"), orders, isnotnull("order"), depth
    )
    return steps.mapInArrow(partial(fill_orders, depth=depth), output_schema)


def _slice_window() -> WindowSpec:
    return Ordering(_SLICE_KEY, _STEP_ORDER).forwards()


def _build_replay_steps(
    messages: DataFrame, orders: DataFrame | None, should_emit: Column, depth: int
) -> DataFrame:
    """Partition rows by slice and sort them: the opening book first, then messages and orders.

    Deduplication reuses the same sort. ``turn`` is a tiebreaker that sorts an order after its
    message and allows a slice boundary to fall between orders that follow the same message.
    """
    events = messages.withColumn("turn", lit(None).cast("bigint"))
    if orders is not None:
        events = union_all([events, orders.withColumn("turn", xxhash64("order"))])
    slices = Slices(events, INSTRUMENT_KEY, _STEP_ORDER)
    sliced_df = slices.assign(slices.thin_copies(events)).withColumnRenamed(
        slices.column, "slice"
    )
    steps = sliced_df.withColumns({"more_bids": lit(0), "more_asks": lit(0)})
    if slices.has_cuts:
        steps = union_all(
            [
                steps,
                _build_opening_book_rows(
                    sliced_df.where(col("slice") != UNSLICED), depth
                ),
            ]
        )
    position = when(isnotnull("seq") & isnull("turn"), struct(*ARRIVAL_ORDER))
    is_duplicate = coalesce(
        lead(position).over(_slice_window()) == position, lit(False)
    )
    return (
        steps.withColumns(
            {"clears": is_snapshot(), "wanted": should_emit, "is_copy": is_duplicate}
        )
        .where("NOT is_copy")
        .drop("msg_type")
        .sortWithinPartitions(*_SLICE_KEY, *_STEP_ORDER)
    )


def _entry_key(messages: DataFrame) -> list[str]:
    """Return the fields that identify an entry within a side: price and, if present, order id."""
    return [
        name
        for name in messages.schema["bids"].dataType.elementType.names
        if name != "qty"
    ]


def _get_surviving_levels(sliced_df: DataFrame) -> DataFrame:
    """Return the levels that each slice sets and leaves resting, with their validity range.

    ``until`` is the last slice that opens with the level in place, and ``is_reused`` flags whether
    that slice has an entry for it. The broadcast has one row per slice, so its size is bounded.
    """
    position = struct(*ARRIVAL_ORDER)
    following_window = Ordering(INSTRUMENT_KEY, ["slice"]).frame(FrameBounds.AFTER)
    next_reset_slice = F.min(when(isnotnull("reset"), col("slice"))).over(
        following_window
    )
    slice_metadata = (
        sliced_df.groupBy(*_SLICE_KEY)
        .agg(F.max(when(is_snapshot(), position)).alias("reset"))
        .withColumn(
            "horizon",
            coalesce(next_reset_slice, F.max("slice").over(following_window), "slice"),
        )
    )
    entry_key = _entry_key(sliced_df)
    next_entry_slice = lead("slice").over(
        Window.partitionBy(*_SIDE_KEY, *entry_key).orderBy("slice")
    )
    return (
        explode_sides(sliced_df)
        .where(is_usable_level(col("entry")))
        .groupBy(*_SLICE_KEY, "side", *[f"entry.{name}" for name in entry_key])
        .agg(F.max(struct(*ARRIVAL_ORDER, "entry_no", "entry.qty")).alias("last"))
        .select(
            *_SLICE_KEY,
            "side",
            *entry_key,
            "last.*",
            next_entry_slice.alias("next_entry"),
        )
        .join(broadcast(slice_metadata), _SLICE_KEY)
        .where((col("qty") > 0) & (isnull("reset") | (position >= col("reset"))))
        .withColumn("until", least("next_entry", "horizon"))
        .withColumn("is_reused", col("until").eqNullSafe(col("next_entry")))
        .select(*_SLICE_KEY, "side", *entry_key, "qty", "until", "is_reused")
    )


def _get_unchanged_levels(resting_levels: DataFrame, depth: int) -> DataFrame:
    """Return the top ``depth`` levels per side that remain unchanged throughout each slice.

    Rows with a null price hold the count of omitted levels in ``n_more``. Levels unchanged over
    the same range of slices are pruned before being replicated to each slice in that range.
    """
    range_key = [*_SIDE_KEY, "first", "last"]
    unchanged_levels = resting_levels.withColumns(
        {"first": col("slice") + 1, "last": col("until") - col("is_reused").cast("int")}
    ).where(col("first") <= col("last"))
    exploded_slices = explode(sequence("first", "last"))

    def filter_top_levels(levels: DataFrame, partition_keys: list[str]) -> DataFrame:
        rank = dense_rank().over(
            Window.partitionBy(*partition_keys).orderBy(price_priority_key())
        )
        return levels.withColumn("rank", rank).where(col("rank") <= depth)

    candidates = filter_top_levels(unchanged_levels, range_key).withColumn(
        "slice", exploded_slices
    )
    omitted_counts = (
        unchanged_levels.groupBy(*range_key)
        .count()
        .withColumn("slice", exploded_slices)
        .groupBy(*_SLICE_KEY, "side")
        .agg((F.sum("count") - depth).alias("n_more"))
        .where(col("n_more") > 0)
    )
    return union_all(
        [filter_top_levels(candidates, [*_SLICE_KEY, "side"]), omitted_counts]
    )


def _build_opening_book_rows(sliced_df: DataFrame, depth: int) -> DataFrame:
    """Build each slice's opening book as synthetic messages whose null ``seq`` sorts first."""
    resting_levels = checkpoint(_get_surviving_levels(sliced_df))
    updated_levels = resting_levels.where("is_reused").withColumn("slice", col("until"))
    entry_array = array(struct(*sliced_df.schema["bids"].dataType.elementType.names))
    side_columns = {}
    for side in ("bid", "ask"):
        matches_side = col("side") == side
        side_columns[f"{side}s"] = when(matches_side, entry_array)
        side_columns[f"more_{side}s"] = zeroifnull(when(matches_side, col("n_more")))
    levels = union_all([updated_levels, _get_unchanged_levels(resting_levels, depth)])
    return levels.withColumns(side_columns).select(*_SLICE_KEY, *side_columns)
