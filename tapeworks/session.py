"""Spark session setup, library settings, and the shared folder for intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


class Setting(NamedTuple):
    """An integer tuning parameter in the session's configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's value, or the default."""
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum number of rows of one key that justifies a separate task.
SLICE_ROWS = Setting("spark.tapeworks.sliceRows", 16_384)
# Approximate maximum number of rows sorted per task. Larger inputs use more tasks.
TASK_ROWS = Setting("spark.tapeworks.taskRows", 125_000)
# Maximum row count for broadcasting a lookup table.
BROADCAST_ROWS = Setting("spark.tapeworks.broadcastRows", 500_000)
# Maximum total bytes of variable-length fields for broadcasting a lookup table.
BROADCAST_BYTES = Setting("spark.tapeworks.broadcastBytes", 2**27)
# Number of symbols along each side of a correlation matrix tile.
TILE_SYMBOLS = Setting("spark.tapeworks.tileSymbols", 512)
# Approximate micro-batch size when streaming a backlog. Bounds the work repeated after a failure.
LOAD_BYTES = Setting("spark.tapeworks.loadBytes", 64 * 2**30)
# Store part files and archive packs are compacted only while below this size.
FILE_BYTES = Setting("spark.tapeworks.fileBytes", 2**29)

# Approximate number of narrow rows that justifies a separate read task.
_ROWS_PER_READER = 50_000

# Spark reads these only at startup.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
# Defaults that apply unless overridden by the caller or the cluster.
_PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for this library's jobs. The tuning does not affect their results."""
    builder = SparkSession.builder.appName("tapeworks")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _PREFERRED_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Return a partition count that bounds the rows per task, or None to let Spark choose.

    Spark never exceeds the configured shuffle partitions, and coalesces them by compressed size.
    """
    required = math.ceil(n_rows / TASK_ROWS.get(spark))
    configured = get_shuffle_partitions(spark)
    if required <= min(configured, spark.sparkContext.defaultParallelism):
        return None
    return max(required, configured)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tapeworks-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(
    spark: SparkSession, job_name: str, output_folder: str | None = None
) -> str:
    """Return ``output_folder`` if given, otherwise a unique path under the shared folder."""
    return (
        output_folder
        or f"{get_shared_folder(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the shared folder, so they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint and count narrow rows, coalescing the result to avoid near-empty partitions."""
    checkpointed = checkpoint(rows)
    n_rows = checkpointed.count()
    return coalesce_by_row_count(checkpointed, n_rows), n_rows


def coalesce_by_row_count(rows: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce narrow rows to a number of partitions suited to their known row count."""
    return rows.coalesce(n_rows // _ROWS_PER_READER + 2)


def force_evaluation(rows: DataFrame) -> None:
    """Execute the full plan for its side effects and discard the output."""
    rows.write.format("noop").mode("append").save()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for reuse across actions. Blocks on a lost executor are recomputed.

    The cache is materialized eagerly; otherwise concurrent actions would each compute the rows.
    """
    try:
        force_evaluation(rows.persist().select())
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results. Raise if any fails."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
