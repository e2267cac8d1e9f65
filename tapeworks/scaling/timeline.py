"""As-of and time-window joins that avoid materializing matching row pairs.

A range join of trades with quotes produces one row per matching pair, which is quadratic in a
symbol's message rate. Here both sides are unioned into one timeline per key and scanned in slices,
so the work stays linear. Rows and events need the key columns and ``ts``; ties are broken by
``seq`` and ``data_pos``, which events must have. Both sides are deduplicated.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, posexplode, struct, when

from tapeworks.functions.times import period_index, shift_timestamp
from tapeworks.scaling.rows import union_all
from tapeworks.scaling.running import FrameBounds, RunningAggregate, latest
from tapeworks.scaling.slices import deduplicate_and_scan

# On equal timestamps, events sort before the rows they are joined to.
_TIMELINE_ORDER = ["_instant", "_lane", "seq", "data_pos"]

# The aggregate function (``total``, ``highest`` or ``lowest``) and the event value to aggregate.
WindowAggregate = tuple[Callable[[Column, FrameBounds], RunningAggregate], Column]


def _interleave(
    rows: DataFrame, events: DataFrame, shifts: Sequence[timedelta]
) -> DataFrame:
    """Union one copy of the events per time shift with the rows, tagged by ``_lane`` (rows last)."""
    shifted_timestamps = array(*[shift_timestamp("ts", shift) for shift in shifts])
    return union_all(
        [
            events.select(
                "*", posexplode(shifted_timestamps).alias("_lane", "_instant")
            ),
            rows.withColumns({"_lane": lit(len(shifts)), "_instant": col("ts")}),
        ]
    )


def join_as_of(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], **offsets: timedelta
) -> DataFrame:
    """Join each row to the latest event at or before its ``ts`` plus an offset.

    Each named offset adds a struct column with the event's columns, or null if no event matches.
    """
    shifts = [-offset for offset in offsets.values()]
    event = struct(*[name for name in events.columns if name not in keys])
    latest_events = {
        name: latest(when(col("_lane") == tag, event))
        for tag, name in enumerate(offsets)
    }
    return (
        deduplicate_and_scan(
            _interleave(rows, events, shifts), keys, _TIMELINE_ORDER, **latest_events
        )
        .filter(col("_lane") == len(shifts))
        .select(*rows.columns, *offsets)
    )


def join_window_aggregates(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start_offset: timedelta,
    end_offset: timedelta,
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Add aggregates over the events in ``(ts + start_offset, ts + end_offset]`` to each row.

    Time is divided into blocks of the window's length, so each window is a suffix of one block
    plus a prefix of the next (van Herk, 1992). Each event is emitted when it enters the window and
    again when it exits. A row then combines the earlier entries and the later exits in its block.
    Nothing is subtracted, so min and max are supported and sums lose no precision.
    """
    timeline = _interleave(rows, events, [-end_offset, -start_offset]).withColumn(
        "_block", period_index("_instant", end_offset - start_offset)
    )
    is_entry, is_exit, is_row = (col("_lane") == tag for tag in range(3))
    partial_aggs, result_cols = {}, []
    for name, (agg_fn, value) in aggregates.items():
        entry_col = f"_entered_{name}"
        exit_col = f"_leaving_{name}"
        partial_aggs[entry_col] = agg_fn(when(is_entry, value), FrameBounds.THROUGH)
        partial_aggs[exit_col] = agg_fn(when(is_exit, value), FrameBounds.AFTER)
        result_cols.append(
            partial_aggs[entry_col].stitch(col(entry_col), col(exit_col)).alias(name)
        )
    return (
        deduplicate_and_scan(
            timeline, [*keys, "_block"], _TIMELINE_ORDER, **partial_aggs
        )
        .filter(is_row)
        .select(*rows.columns, *result_cols)
    )
