"""Scalable implementations of common DataFrame operations."""

from collections.abc import Iterable, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    row_number,
    sequence,
    struct,
)

from tapeworks.functions.numbers import ColumnOrName
from tapeworks.functions.times import (
    MICROSECOND,
    micros_between,
    period_index,
    period_start,
    shift_timestamp,
)


def exceeds_row_count(rows: DataFrame, threshold: int) -> bool:
    """Return whether the row count exceeds ``threshold``, stopping the scan as soon as it does."""
    return bool(rows.select().offset(threshold).take(1))


def ensure_min_parallelism(source: DataFrame) -> DataFrame:
    """Repartition an input with fewer partitions than cores, ahead of expensive per-row work.

    A large table already has enough partitions and is not shuffled.
    """
    parallelism = source.sparkSession.sparkContext.defaultParallelism
    return (
        source.repartition(parallelism)
        if source.rdd.getNumPartitions() < parallelism
        else source
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def with_costly_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated exactly once per row.

    Catalyst inlines a projected expression into every filter on it, which would parse a message
    several times. Wrapping the expressions in a generator prevents this.
    """
    values = struct(*[expr.alias(name) for name, expr in columns.items()])
    return rows.select("*", inline(array(values)))


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each key, numbered from 1 in the column ``rank_col``.

    For ``n`` up to 1000, Spark also applies the limit on the map side, so large groups are
    truncated before the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= n
    )


def split_at_periods(
    rows: DataFrame, start: str, end: str, length: timedelta
) -> DataFrame:
    """Split each row's time interval ``[start, end)`` at period boundaries.

    Returns one row per overlapping period, with its ``period_start`` and the overlap duration
    ``piece_us``. Empty intervals produce no rows.
    """
    periods = sequence(
        period_index(start, length),
        period_index(shift_timestamp(end, -MICROSECOND), length),
    )
    period_ts = period_start("_period", length)
    overlap_us = micros_between(
        greatest(start, period_ts), least(end, shift_timestamp(period_ts, length))
    )
    return (
        rows.filter(col(end) > col(start))
        .withColumn("_period", explode(periods))
        .withColumns({"period_start": period_ts, "piece_us": overlap_us})
        .drop("_period")
    )
