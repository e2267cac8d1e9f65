"""Broadcast and salted joins of a lookup table (few rows per key) onto a possibly skewed table."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tapeworks.session import (
    BROADCAST_BYTES,
    BROADCAST_ROWS,
    SLICE_ROWS,
    checkpoint,
    coalesce_by_row_count,
    get_shuffle_partitions,
)

# A stream cannot be counted in advance, so every key gets this many salts.
_STREAM_SALTS = 8
# Rows are counted per hash bucket, which bounds the collected counts regardless of key cardinality.
_BUCKETS_PER_PARTITION = 16


class Lookup:
    """A narrow lookup table, such as per-feed settings, prepared for joining onto large tables.

    Such a table grows with the number of feeds, so its row count and byte size are measured first.
    A small table is broadcast to avoid shuffling the large side. Otherwise the join is salted.

    The table is checkpointed, so a stream joins the same rows in every micro-batch. ``strategy``
    is the join hint used when the table is too large to broadcast.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], strategy: str = "merge"
    ) -> None:
        spark = table.sparkSession
        checkpointed = checkpoint(table)
        row_bytes = _estimate_variable_bytes(checkpointed, checkpointed.schema)
        n_rows, n_bytes = checkpointed.agg(
            count("*"), zeroifnull(F.sum(lit(row_bytes)))
        ).first()
        self.table = coalesce_by_row_count(checkpointed, n_rows)
        self.keys = list(keys)
        within_row_limit = n_rows <= BROADCAST_ROWS.get(spark)
        self.is_small = within_row_limit and n_bytes <= BROADCAST_BYTES.get(spark)
        self._strategy = strategy

    def join(
        self, rows: DataFrame, how: str = "inner", spread_by: str = "seq"
    ) -> DataFrame:
        """Join the lookup table onto ``rows`` with an inner, left, left semi or left anti join.

        ``spread_by`` is the column of ``rows`` hashed into the salt. It should vary within a key.
        """
        if self.is_small:
            return rows.join(broadcast(self.table), self.keys, how)
        return salted_join(rows, self.table, self.keys, how, spread_by, self._strategy)


def _estimate_variable_bytes(
    value: DataFrame | Column, data_type: DataType
) -> Column | int:
    """Estimate the size in bytes of the variable-length fields of a row or value."""
    if isinstance(data_type, StructType):
        return sum(
            _estimate_variable_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, StringType | BinaryType | ArrayType | MapType):
        return zeroifnull(octet_length(value.cast("string")))
    return 0


def salted_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str,
    strategy: str = "merge",
) -> DataFrame:
    """Run a shuffle join, salting each skewed key of ``rows`` in proportion to its row count.

    Lookup rows are replicated once per salt of their key, so keys that are not skewed add almost
    no overhead. ``rows`` is read twice, the first time only to measure its key distribution.
    """
    key_types = {key: rows.schema[key].dataType.simpleString() for key in keys}
    n_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    bucket = pmod(
        xxhash64(*[col(key).try_cast(key_types[key]) for key in keys]), n_buckets
    )
    n_salts = lit(_STREAM_SALTS) if rows.isStreaming else _salt_counts(rows, bucket)
    rows = rows.withColumn("_salt", pmod(xxhash64(spread_by), n_salts).cast("int"))
    lookup_table = lookup_table.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return rows.join(lookup_table.hint(strategy), [*keys, "_salt"], how).drop("_salt")


def _salt_counts(rows: DataFrame, bucket: Column) -> Column:
    """Return a power-of-two salt count per key bucket, so that no salt exceeds half a partition."""
    spark = rows.sparkSession
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    rows_per_salt = max(
        SLICE_ROWS.get(spark),
        sum(bucket_sizes.values()) // (2 * get_shuffle_partitions(spark)),
    )
    skewed_buckets = defaultdict(list)
    for bucket_id, n_rows in bucket_sizes.items():
        if n_rows > rows_per_salt:
            skewed_buckets[2 ** math.ceil(math.log2(n_rows / rows_per_salt))].append(
                bucket_id
            )
    cases = [
        when(bucket.isin(bucket_ids), n_salts)
        for n_salts, bucket_ids in skewed_buckets.items()
    ]
    return coalesce(*cases, lit(1))
