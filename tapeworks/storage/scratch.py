"""Stage large intermediate results as Parquet in the shared folder."""

import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tapeworks.session import get_shared_folder
from tapeworks.storage.folder import OwnFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session reference count of writes using this setting. The last one to finish unsets it.
_writers: Counter[SparkSession] = Counter()
_writers_lock = threading.Lock()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize the rows in a scratch folder that is deleted when the application exits.

    The result survives executor loss. Unlike a checkpoint, it is compressed and supports column
    pruning. Spark cleans up the upstream shuffle files as soon as the write completes.
    """
    folder = scratch_folder(rows.sparkSession)
    rows = stage_in(folder, rows)
    folder.remove_at_exit()
    return rows


@contextmanager
def staged(rows: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Stage the rows until the ``with`` block exits. ``partition_by`` enables partition pruning."""
    with scratch_folder(rows.sparkSession) as folder:
        yield stage_in(folder, rows, partition_by)


def scratch_folder(spark: SparkSession) -> OwnFolder:
    """Return a uniquely named scratch folder under the shared folder."""
    return OwnFolder(spark, f"{get_shared_folder(spark).rstrip('/')}/scratch")


def stage_in(
    folder: OwnFolder, rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Stage the rows in ``folder``. The caller deletes it once the rows are no longer needed."""
    with _enable_shuffle_cleanup(rows.sparkSession):
        rows.write.partitionBy(*partition_by).mode("errorifexists").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless explicitly configured."""
    with _writers_lock:
        if (
            owns_conf := spark in _writers
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        ):
            _writers[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _writers_lock:
            if owns_conf and _writers[spark] == 1:
                del _writers[spark]
                spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
            elif owns_conf:
                _writers[spark] -= 1
