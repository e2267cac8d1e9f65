"""Running aggregates: window functions that can be computed per slice and then merged.

Each factory function defines one output column of ``Slices.scan``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    collect_list,
    concat,
    desc,
    flatten,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    reverse,
    size,
    struct,
    when,
    zeroifnull,
)

from tapeworks.functions.numbers import ColumnOrName, as_column


class FrameBounds(Enum):
    """The window frame of a running aggregate within a key, relative to the current row."""

    BEFORE = "all earlier rows"
    THROUGH = "all earlier rows and this one"
    AFTER = "all later rows"


@dataclass(frozen=True)
class Ordering:
    """The partition keys and sort columns of a window."""

    keys: Sequence[str]
    order: Sequence[str]

    def forwards(self) -> WindowSpec:
        """Return the window spec in ascending order, without a frame."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def frame(self, reach: FrameBounds) -> WindowSpec:
        """Return the window spec with the frame given by ``reach``.

        A frame over following rows uses a descending sort: Spark evaluates a growing frame in
        linear time, but a shrinking one in quadratic time.
        """
        direction = desc if reach is FrameBounds.AFTER else asc
        window = Window.partitionBy(*self.keys).orderBy(*map(direction, self.order))
        return window.rowsBetween(
            Window.unboundedPreceding, 0 if reach is FrameBounds.THROUGH else -1
        )


@dataclass(frozen=True)
class RunningAggregate:
    """The four steps that compute a running aggregate across slices.

    Attributes:
        local: computes the value within one slice, given the ordering of its rows.
        summary: aggregates a whole slice, given each row's local value and sort key.
        carry: computes the value carried into a slice, given the summaries and the slice ordering.
        stitch: merges the local and carried values into the final result. Either may be null.
    """

    local: Callable[[Ordering], Column]
    summary: Callable[[Column, Column], Column]
    carry: Callable[[Column, Ordering], Column]
    stitch: Callable[[Column, Column], Column]


def _aggregate(
    value: ColumnOrName,
    reach: FrameBounds,
    agg_fn: Callable[[ColumnOrName], Column],
    merge_fn: Callable[[Column, Column], Column],
) -> RunningAggregate:
    carry_bounds = (
        FrameBounds.AFTER if reach is FrameBounds.AFTER else FrameBounds.BEFORE
    )
    return RunningAggregate(
        local=lambda row_order: agg_fn(value).over(row_order.frame(reach)),
        summary=lambda _local, _sort_key: agg_fn(value),
        carry=lambda summary, slice_order: agg_fn(summary).over(
            slice_order.frame(carry_bounds)
        ),
        stitch=merge_fn,
    )


def total(
    value: ColumnOrName, reach: FrameBounds = FrameBounds.THROUGH
) -> RunningAggregate:
    """Return the running sum, or 0 if the frame has no non-null values."""
    return _aggregate(value, reach, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def row_count(reach: FrameBounds = FrameBounds.THROUGH) -> RunningAggregate:
    """Return the number of rows in the frame."""
    return total(lit(1), reach)


def highest(
    value: ColumnOrName, reach: FrameBounds = FrameBounds.THROUGH
) -> RunningAggregate:
    """Return the running maximum."""
    return _aggregate(value, reach, F.max, greatest)


def lowest(
    value: ColumnOrName, reach: FrameBounds = FrameBounds.THROUGH
) -> RunningAggregate:
    """Return the running minimum."""
    return _aggregate(value, reach, F.min, least)


def latest(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value up to and including the current row (forward fill)."""
    is_not_null = as_column(value).isNotNull()
    return RunningAggregate(
        local=lambda row_order: last(value, ignorenulls=True).over(
            row_order.frame(FrameBounds.THROUGH)
        ),
        summary=lambda _local, sort_key: max_by(value, when(is_not_null, sort_key)),
        carry=lambda summary, slice_order: last(summary, True).over(
            slice_order.frame(FrameBounds.BEFORE)
        ),
        stitch=coalesce,
    )


def _neighbour(
    row: Column, offset_fn: Callable[..., Column], boundary_fn: Callable[..., Column]
) -> RunningAggregate:
    return RunningAggregate(
        local=lambda row_order: offset_fn(row).over(row_order.forwards()),
        summary=lambda _local, sort_key: boundary_fn(row, sort_key),
        carry=lambda summary, slice_order: offset_fn(summary).over(
            slice_order.forwards()
        ),
        stitch=coalesce,
    )


def previous(*columns: ColumnOrName) -> RunningAggregate:
    """Return the given columns of the previous row as a struct; null for a key's first row."""
    return _neighbour(struct(*columns), lag, max_by)


def following(*columns: ColumnOrName) -> RunningAggregate:
    """Return the given columns of the next row as a struct; null for a key's last row."""
    return _neighbour(struct(*columns), lead, min_by)


def recent(value: ColumnOrName, n_rows: int) -> RunningAggregate:
    """Collect the values of up to ``n_rows`` preceding rows, oldest first. They must be non-null."""

    def lookback_window(ordering: Ordering) -> WindowSpec:
        return ordering.forwards().rowsBetween(-n_rows, -1)

    def tail(values: Column) -> Column:
        return reverse(F.slice(reverse(values), 1, n_rows))

    def carry(summary: Column, slice_order: Ordering) -> Column:
        return tail(flatten(collect_list(summary).over(lookback_window(slice_order))))

    def merge(local: Column, carried: Column) -> Column:
        return coalesce(when(size(local) < n_rows, tail(concat(carried, local))), local)

    return RunningAggregate(
        local=lambda row_order: collect_list(value).over(lookback_window(row_order)),
        summary=lambda local, sort_key: max_by(concat(local, array(value)), sort_key),
        carry=carry,
        stitch=merge,
    )
