"""Append-only, plain Parquet folders that any tool can read directly."""

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from tapeworks.scaling.lookup import Lookup
from tapeworks.storage.folder import Folder
from tapeworks.storage.table import parquet_writer

# Above this many partitions, skip partition pruning and fall back to a full scan.
_MAX_LISTED_PARTITIONS = 20_000


def build_partition_filter(df: DataFrame, partition_by: Sequence[str]) -> Column:
    """Build a predicate that prunes a scan to the partitions present in ``df``.

    Empty and null values share a partition folder, so they are treated as equal.
    """
    values = [coalesce(col(name).cast("string"), lit("")) for name in partition_by]
    partition_key = concat_ws("/", *values)
    affected_partitions = (
        df.select(partition_key).distinct().take(_MAX_LISTED_PARTITIONS + 1)
    )
    if len(affected_partitions) > _MAX_LISTED_PARTITIONS:
        return lit(True)
    return partition_key.isin([key for (key,) in affected_partitions])


def append_missing_rows(
    df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    """Append the distinct rows whose keys are not yet stored, and return the folder's contents.

    The append is idempotent: each run checks the existing keys, so a rerun completes an
    interrupted write without creating duplicates. Rows with equal keys must be identical. The
    check reads only key columns, and only from affected partitions and unpartitioned files.
    Full rows are not shuffled for partitions that have no missing keys.
    """
    reader = df.sparkSession.read.schema(df.schema)
    missing_rows = df
    if (folder := Folder(df.sparkSession, path)).exists():
        existing_rows = reader.parquet(path).filter(
            build_partition_filter(df, partition_by)
        )
        if folder.has_match("*.parquet"):
            existing_rows = existing_rows.unionByName(
                reader.parquet(f"{path}/*.parquet")
            )
        missing_rows = find_missing_rows(df, existing_rows, keys, partition_by)
    append_rows(missing_rows.distinct(), path, partition_by, keys)
    return reader.parquet(path).select(*df.columns)


def find_missing_rows(
    df: DataFrame,
    existing_rows: DataFrame,
    keys: Sequence[str],
    partition_by: Sequence[str],
) -> DataFrame:
    """Return the rows of ``df`` whose keys are not in ``existing_rows``.

    The keys are anti-joined first, then full rows are fetched from the affected partitions only.
    """
    incoming_keys = df.select(*keys, *partition_by).distinct()
    missing_keys = Lookup(
        incoming_keys.join(existing_rows, list(keys), "left_anti"), keys
    )
    candidate_rows = df.filter(build_partition_filter(missing_keys.table, partition_by))
    return missing_keys.join(candidate_rows, "left_semi").select(*df.columns)


def append_rows(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    in_ranges: bool = False,
) -> None:
    """Append rows to the folder as a small number of zstd-compressed files.

    The job uses a random application attempt ID. With the default ID, Hadoop would also commit
    pending files left by a killed job. For ``in_ranges``, see ``parquet_writer``.
    """
    attempt_conf = {
        "mapreduce.job.application.attempt.id": random.SystemRandom().getrandbits(31)
    }
    writer = parquet_writer(df, partition_by, sort_by, in_ranges).mode("append")
    writer.options(compression="zstd", **attempt_conf).save(path)
