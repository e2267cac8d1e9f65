"""Skew-tolerant window functions that split large keys into slices processed in parallel.

``Window.partitionBy(key)`` sorts all rows of a key in one task. This module range-partitions a
skewed key into slices of roughly equal size. The window runs per slice, and the values carried
over from other slices come from a table with one row per slice. If no key is skewed, this reduces
to a plain window.

Slice boundaries adapt to the data, so the distribution over time or sequence numbers does not
matter; even rows that share a timestamp can be split. As in Spark's range partitioning, the
boundaries come from a sample. They only affect load balancing: every row is processed, and any
boundaries give the same result.

A task sorts all the groups in its partition, so the sample also determines the partition count.
This keeps per-task memory from growing with the input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from tapeworks.functions.numbers import floor_div
from tapeworks.scaling.rows import exceeds_row_count
from tapeworks.scaling.running import Ordering, RunningAggregate
from tapeworks.session import SLICE_ROWS, checkpoint, estimate_partitions

# Slice ID for rows whose key is small enough not to be split.
UNSLICED = -1

# Slicing requires a second pass. It is skipped if the whole input fits in this many slices, or if
# the largest key does and is no more than one core's share of the input.
_SKEW_THRESHOLD_SLICES = 8
# Beyond this count, slices get larger instead. This bounds the data collected and broadcast here.
_MAX_SLICES = 262_144
# A boundary at every 16th sampled sort key keeps slice sizes within about 25% of each other.
_SAMPLES_PER_SLICE = 16
# Slices are assigned level by level, coarse to fine, so no row is joined to a long boundary list.
_FAN_OUT = 16
_STRIDES = tuple(_FAN_OUT**power for power in (4, 3, 2, 1, 0))


def _build_binary_search_sql(low: int, high: int) -> str:
    """Build SQL that counts the sorted boundaries in ``_cuts`` at or before ``_position``.

    The count must lie in ``[low, high)``. The binary search is unrolled into nested conditionals,
    because Spark generates code for those but interprets higher-order array functions.
    """
    if high - low == 1:
        return str(low)
    middle = (low + high) // 2
    upper = _build_binary_search_sql(middle, high)
    lower = _build_binary_search_sql(low, middle)
    return f"if(get(_cuts, {middle - 1}) <= _position, {upper}, {lower})"


class Slices:
    """A range partitioner that splits a table's skewed keys into ordered slices.

    Args:
        source: rows to sample the slice boundaries from. It is read eagerly, so pass something
            cheap to compute, such as the table before deduplication.
        keys: grouping columns. They must not be null.
        order: sort columns that give the distinct rows of a group a strict ascending order.
        row_cost: per-row cost relative to a plain window; higher values give smaller slices.

    Attributes:
        column: the name of the slice ID column.
    """

    def __init__(
        self,
        source: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_cost: int = 1,
    ) -> None:
        self._keys, self._order = list(keys), list(order)
        self.column = "_".join(["_slice", *keys, *order])
        self._cuts: dict[int, DataFrame] = {}
        self._copies_fill_a_slice = False
        self._n_tasks: int | None = None
        rows_per_slice = max(1, SLICE_ROWS.get(source.sparkSession) // row_cost)
        if exceeds_row_count(source, _SKEW_THRESHOLD_SLICES * rows_per_slice):
            self._plan(source, rows_per_slice)

    @property
    def has_cuts(self) -> bool:
        """Whether any key is large enough to be split into slices."""
        return bool(self._cuts)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``self.column``: the row's zero-based slice ID within its key, or ``UNSLICED``."""
        if self.column in rows.columns:
            return rows
        if not self.has_cuts:
            return rows.withColumn(self.column, lit(UNSLICED))
        rows = rows.withColumns(
            {self.column: lit(0), "_position": struct(*self._order)}
        )
        for stride, boundaries in self._cuts.items():
            slice_id = col(self.column) + stride * expr(
                _build_binary_search_sql(0, _FAN_OUT)
            )
            if stride == 1:
                is_sliced = (col(self.column) > 0) | col("_cuts").isNotNull()
                slice_id = when(is_sliced, slice_id).otherwise(UNSLICED)
            rows = (
                rows.join(broadcast(boundaries), [*self._keys, self.column], "left")
                .withColumn(self.column, slice_id)
                .drop("_cuts")
            )
        return rows.drop("_position")

    def thin_copies(self, rows: DataFrame) -> DataFrame:
        """Deduplicate with a map-side combine, only if one row's duplicates would fill a slice."""
        return rows.distinct() if self._copies_fill_a_slice else rows

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate the source's rows, sharing the shuffle and sort with the next scan.

        Duplicates of a row always fall in the same slice. If there are enough of them to fill it,
        they are first combined on the map side, at the cost of a second shuffle.
        """
        if self._copies_fill_a_slice:
            return rows.distinct()
        rows, group_cols = self._grouped(rows)
        row = struct(*[name for name in rows.columns if name not in group_cols])
        previous_row = lag(row).over(Ordering(group_cols, self._order).forwards())
        return (
            rows.withColumn("_new", ~row.eqNullSafe(previous_row))
            .filter("_new")
            .drop("_new")
        )

    def scan(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate, computed in order over all rows of each key.

        The result may also include ``self.column``, so a subsequent scan can reuse the shuffle.
        """
        rows, group_cols = self._grouped(rows)
        row_order = Ordering(group_cols, self._order)
        partials = rows.withColumns(
            {name: agg.local(row_order) for name, agg in aggregates.items()}
        )
        if self.has_cuts:
            carry_table = broadcast(self._inheritance(partials, aggregates))
            partials = partials.join(
                carry_table, struct(*group_cols) == col("_heir"), "left"
            )
        else:
            partials = partials.withColumn(
                "_inherited", lit(None).cast(partials.select(*aggregates).schema)
            )
        merged_cols = {
            name: agg.stitch(col(name), col("_inherited")[name])
            for name, agg in aggregates.items()
        }
        return partials.withColumns(merged_cols).drop("_heir", "_inherited")

    def _grouped(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Slice and repartition the rows as needed, and return them with their grouping columns."""
        group_cols = self._keys
        if self.has_cuts:
            rows = self.assign(rows)
            group_cols = [*group_cols, self.column]
        if self._n_tasks:
            rows = rows.repartition(self._n_tasks, *group_cols)
        return rows, group_cols

    def _inheritance(
        self, partials: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Return one row per slice, with the values carried over from its key's other slices.

        Unsliced keys are filtered out on an aggregate, and the join key is a struct. Otherwise
        Spark would push a filter below the shuffle and could no longer reuse the scan's exchange.
        """
        group_cols = [*self._keys, self.column]
        sort_key = struct(*self._order)
        slice_order = Ordering(self._keys, [self.column])
        summaries = [
            agg.summary(col(name), sort_key).alias(name)
            for name, agg in aggregates.items()
        ]
        carried = [
            agg.carry(col(name), slice_order).alias(name)
            for name, agg in aggregates.items()
        ]
        return (
            partials.groupBy(*group_cols)
            .agg(*summaries, count_if(col(self.column) != UNSLICED).alias("_cut_rows"))
            .filter(col("_cut_rows") > 0)
            .select(
                struct(*group_cols).alias("_heir"), struct(*carried).alias("_inherited")
            )
        )

    def _plan(self, source: DataFrame, rows_per_slice: int) -> None:
        """Sample the source's key and sort columns in one pass and choose the slice boundaries."""
        samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
        sample = checkpoint(
            source.sample(fraction=samples_per_slice / rows_per_slice, seed=0)
            .groupBy(*self._keys, struct(*self._order).alias("_position"))
            .agg(count("*").alias("_copies"))
        )
        key_stats = sample.groupBy(*self._keys).agg(
            count("*").alias("_size"), F.max("_copies").alias("_copies")
        )
        stats = key_stats.agg(F.sum("_size"), F.max("_size"), F.max("_copies")).first()
        sample_size, max_key_size, max_duplicates = (stat or 0 for stat in stats)
        self._copies_fill_a_slice = max_duplicates > samples_per_slice
        self._n_tasks = estimate_partitions(
            source.sparkSession, sample_size * rows_per_slice // samples_per_slice
        )

        samples_per_core = (
            sample_size / source.sparkSession.sparkContext.defaultParallelism
        )
        if max_key_size > min(
            samples_per_core, _SKEW_THRESHOLD_SLICES * samples_per_slice
        ):
            subsample = sample.sample(
                fraction=min(1.0, samples_per_slice * _MAX_SLICES / sample_size), seed=0
            )
            self._cuts = self._choose_cuts(subsample, samples_per_slice)

    def _choose_cuts(
        self, sample: DataFrame, samples_per_slice: int
    ) -> dict[int, DataFrame]:
        """Return a boundary table per stride in use, indexed by key and the slice ID so far.

        Boundary n starts slice n. It is stored under the largest stride that divides n, and applies
        to the rows that the coarser strides assigned to their last boundary before n.
        """
        rank = row_number().over(Ordering(self._keys, ["_position"]).forwards())
        boundary_id = floor_div("_rank", samples_per_slice).cast("int")
        parent_ids = [
            lit(0),
            *[
                boundary_id - boundary_id % parent_stride
                for parent_stride in _STRIDES[:-1]
            ],
        ]
        level_cases = [
            when(
                boundary_id % stride == 0,
                struct(lit(stride).alias("stride"), parent_id.alias("at")),
            )
            for stride, parent_id in zip(_STRIDES, parent_ids, strict=True)
        ]
        arrow_table = (
            sample.withColumn("_rank", rank)
            .filter(col("_rank") % samples_per_slice == 0)
            .groupBy(*self._keys, coalesce(*level_cases).alias("_step"))
            .agg(sort_array(collect_list("_position")).alias("_cuts"))
            .select(
                *self._keys, col("_step.at").alias(self.column), "_cuts", "_step.stride"
            )
            .toArrow()
        )
        boundaries = sample.sparkSession.createDataFrame(arrow_table)
        return {
            stride: boundaries.filter(col("stride") == stride).drop("stride")
            for stride in sorted(set(arrow_table["stride"].to_pylist()), reverse=True)
        }


def deduplicate_and_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Deduplicate rows read directly from a stored table and add running aggregates."""
    slices = Slices(rows, keys, order)
    return slices.scan(slices.distinct(rows), **aggregates).drop(slices.column)


def scan_derived(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to distinct rows, checkpointing them to avoid costly recomputation."""
    rows = checkpoint(rows)
    slices = Slices(rows, keys, order)
    return slices.scan(rows, **aggregates).drop(slices.column)
