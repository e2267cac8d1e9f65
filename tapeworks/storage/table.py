"""Parquet tables with atomic replace and append operations that are safe to retry."""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate, takewhile

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tapeworks.session import FILE_BYTES, LOAD_BYTES
from tapeworks.storage.folder import OwnFolder
from tapeworks.storage.parts import Part, Parts, Save

MAX_ROWS_PER_FILE = 2_000_000

# Tiered compaction: compact the last 8 loads every 8 loads, the last 64 every 64, and so on.
_COMPACTION_FACTOR = 8


def parquet_writer(
    df: DataFrame,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    in_ranges: bool = False,
) -> DataFrameWriter:
    """Return a writer for files of bounded size, partitioned and sorted as described in ``Table``.

    Set ``in_ranges`` if ``df`` is already roughly range-partitioned by those columns, to sort
    within partitions without a shuffle.
    """
    if sort_by:
        sort_columns = [*partition_by, *sort_by]
        range_partitioned = df if in_ranges else df.repartitionByRange(*sort_columns)
        df = range_partitioned.sortWithinPartitions(*sort_columns)
    writer = df.write.format("parquet").partitionBy(list(partition_by))
    return writer.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)


def scan_parts(
    spark: SparkSession, parts: Sequence[Part], schema: StructType
) -> DataFrame:
    """Read any number of parts that share a schema into one DataFrame."""
    reader = spark.read.schema(schema).option("ignoreInvalidPartitionPaths", True)
    return reader.parquet(*[part.path for part in parts]).select(*schema.names)


class Table:
    """A Parquet table stored in a dedicated folder.

    Args:
        partition_by: low-cardinality columns, which become partition subfolders.
        sort_by: columns used to range-partition rows across files and sort within them, enabling
            data skipping through Parquet statistics. Range partitioning also splits a hot feed
            across many tasks.
        merge: reduces rows to one per key, preserving the schema. It must be commutative and
            associative. Setting it makes the table merge-on-read: each load appends its changes
            without rewriting existing data, and reads return the merged rows.
        frugal: keep roughly one copy of each row on disk. This instance then compacts only the
            parts that it wrote, and deletes the superseded ones at its next compaction, giving
            readers a grace period of several loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        merge: Callable[[DataFrame], DataFrame] | None = None,
        frugal: bool = False,
    ) -> None:
        self.path, self.parts = path, Parts(spark, path)
        self._spark, self._merge = spark, merge
        self._partition_by = partition_by
        self._sort_by = sort_by
        self._frugal = frugal
        self._own: dict[str, OwnFolder] = {}
        self._hidden: list[OwnFolder] = []

    def exists(self, before: float = math.inf) -> bool:
        """Check whether any load with an ID below ``before`` has been committed."""
        return any(self.parts.current(before))

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the table's current snapshot, or the snapshot before the given load ID."""
        parts = list(self.parts.current(before))
        if not parts:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        df = self._scan(parts)
        return self._merge(df) if self._merge and len(parts) > 1 else df

    def read_last_load(self) -> DataFrame:
        """Read the rows added by the last ``append``."""
        return self._scan([self.parts.newest()])

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``, and return the rows read back from storage."""
        self.parts.replace(*self._prepare(df))
        return self.read()

    def append(self, df: DataFrame, load_id: int, in_ranges: bool = False) -> bool:
        """Append a load, and return whether it was new.

        Replaying the last load is a no-op, which a stream relies on to recover from a crash.
        Small earlier loads are compacted periodically to limit the number of parts.
        For ``in_ranges``, see ``parquet_writer``.
        """
        if self._has(load_id):
            return False
        self.adopt(*self._prepare(df, in_ranges), load_id)
        return True

    def adopt(self, save: Save, schema: StructType, load_id: int) -> None:
        """Like ``append``, but ``save`` puts files already in the table's layout at a given path."""
        if not self._has(load_id):
            self._fold(load_id)
            self._add(save, schema, load_id, load_id)

    def supersede(self, df: DataFrame, load_id: int) -> None:
        """Like ``append``, but the load replaces all earlier loads."""
        if not self._has(load_id):
            self.parts.add(*self._prepare(df), 0, load_id)

    def _has(self, load_id: int) -> bool:
        latest_part = next(self.parts.current(), None)
        if latest_part is None or latest_part.last < load_id:
            return False
        if latest_part.last > load_id or latest_part.is_replacement:
            raise ValueError(
                f"{self.path} has been written past load {load_id} by another job"
            )
        self.parts.announce()
        return True

    def _add(
        self, save: Save, schema: StructType, first_load_id: int, last_load_id: int
    ) -> None:
        part_folder = self.parts.add(save, schema, first_load_id, last_load_id)
        if self._frugal:
            self._own[part_folder.path] = part_folder

    def _fold(self, load_id: int) -> None:
        if load_id % _COMPACTION_FACTOR:
            return
        while self._hidden:
            self._hidden.pop().remove()
        if len(to_compact := self._parts_to_fold(load_id)) > 1:
            self._add(
                *self._prepare(self._scan(to_compact)),
                to_compact[-1].first,
                to_compact[0].last,
            )
            self._hidden = [
                self._own.pop(part.path) for part in to_compact if self._frugal
            ]

    def _parts_to_fold(self, load_id: int) -> list[Part]:
        """Select the newest parts of the compaction span that just ended, up to a total size limit."""
        span = 1
        while load_id and load_id % (span * _COMPACTION_FACTOR) == 0:
            span *= _COMPACTION_FACTOR
        parts = list(
            takewhile(lambda part: part.last >= load_id - span, self.parts.current())
        )
        if self._frugal:
            parts = list(takewhile(lambda part: part.path in self._own, parts))
        max_bytes = (FILE_BYTES if self._frugal else LOAD_BYTES).get(self._spark)
        cumulative_sizes = accumulate(map(self.parts.size, parts))
        return [
            part for part, size in zip(parts, cumulative_sizes) if size <= max_bytes
        ]

    def _scan(self, parts: list[Part]) -> DataFrame:
        return scan_parts(self._spark, parts, self.parts.schema(parts[0]))

    def _prepare(
        self, df: DataFrame, in_ranges: bool = False
    ) -> tuple[Save, StructType]:
        """Return a callback that saves ``df`` as a part, along with the part's schema."""
        merged = self._merge(df) if self._merge else df
        writer = parquet_writer(merged, self._partition_by, self._sort_by, in_ranges)
        return writer.save, merged.schema
