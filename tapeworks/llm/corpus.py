"""Shared utilities for text operators: document keys and Arrow batch processing with NumPy.

Operators read only the ``doc_id`` and ``text`` columns, so extra input columns never collide with
their internal columns. Unless an operator documents otherwise:

- Null text is treated as empty text.
- A document is a distinct (id, text) pair. Duplicate rows are counted once, and every duplicate
  gets the same result.
- A null id is treated as a regular id and sorts last.
- Empty input produces empty output.
- Texts are never split. A task holds about 1 MB of text at a time, or a single longer text.
"""

import ctypes
import platform
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapeworks.llm.arrays import changes, lengths_to_offsets

# Composite key that identifies a document. Neither column is ever null.
DOC_KEY = ["doc_no", "text_key"]

# Maps a column to (input row index of each output row, new columns). None means a 1:1 row mapping.
Kernel = Callable[[pa.Array], tuple[np.ndarray | None, Sequence]]

# A kernel needs about 50x its input size in memory. At this size that still fits in the CPU cache.
DEFAULT_BATCH_SIZE = 2**18

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def doc_key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` column expressions, derived from ``doc_id`` and ``text``."""
    doc_no = coalesce(F.col("doc_id").cast("long"), lit(2**63 - 1))
    return [
        doc_no.alias("doc_no"),
        xxhash64(to_utf8_bytes(), isnull("doc_id")).alias("text_key"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and ``text`` as binary."""
    return docs.select(*doc_key_columns(), to_utf8_bytes().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and a ``row`` struct containing all original columns."""
    return docs.select(*doc_key_columns(), struct("*").alias("row"))


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on large rows, using 1 MiB batches unless the session sets a size."""
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, str(2**20))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def _release_memory() -> None:
    """Return freed memory to the OS so idle workers don't stay at peak usage in later stages."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_column(
    df: DataFrame,
    kernel: Kernel,
    output_ddl: str,
    column: str = "text",
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Replace a binary or array column with the columns that a kernel computes from it.

    ``output_ddl`` is the DDL schema of the new columns. The kernel receives about ``batch_size``
    bytes or elements per call. All other columns are passed through.
    """
    passthrough_fields = df.drop(column).schema.fields
    schema = StructType([*passthrough_fields, *StructType.fromDDL(output_ddl).fields])
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in split_batch(batch, column, batch_size):
                row_indices, new_cols = kernel(sub_batch[column])
                passthrough_cols = sub_batch.drop_columns(column).columns
                if row_indices is not None:
                    passthrough_cols = [
                        col.take(row_indices) for col in passthrough_cols
                    ]
                yield pa.RecordBatch.from_arrays(
                    [*passthrough_cols, *new_cols], schema=arrow_schema
                )

    return map_batches(df, apply_kernel, schema)


def split_batch(
    batch: pa.RecordBatch, column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into row slices with about ``target_size`` bytes or elements in ``column``."""
    values = batch[column]
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).to_numpy())[:-1]
    for start, end in pairwise(
        [*np.flatnonzero(changes(offsets // target_size)), len(batch)]
    ):
        yield batch.slice(start, end - start)
