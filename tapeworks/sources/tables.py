"""Readers for a data folder's input tables, each a ``<name>.parquet`` file or folder."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tapeworks.operators.frames import text_frames
from tapeworks.scaling.rows import ensure_min_parallelism
from tapeworks.schemas import OPTIONAL_TABLES, TABLE_SCHEMAS
from tapeworks.session import LOAD_BYTES, checkpoint
from tapeworks.storage.folder import Folder
from tapeworks.storage.table import Table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    reader = spark.read.schema(TABLE_SCHEMAS[OPTIONAL_TABLES.get(name, name)])
    return reader.options(**_layout(spark, data_dir, name)).parquet(
        f"{data_dir}/{name}.parquet"
    )


def _layout(spark: SparkSession, data_dir: str, name: str) -> dict[str, bool]:
    """Return reader options that enable recursive lookup if the table has ``day=`` subfolders.

    Partition discovery would add a column and skip older, unpartitioned files in the table root.
    """
    return {
        "recursiveFileLookup": Folder(spark, data_dir).has_match(
            f"{name}.parquet/day=*"
        )
    }


@contextmanager
def unread_rows(
    spark: SparkSession, data_dir: str, name: str, folder: str
) -> Iterator[DataFrame]:
    """Yield the rows from input table files that the job in ``folder`` has not yet processed.

    Files are identified by path, size and modification time. They are marked as processed only
    when the block exits without an error, so the job must be idempotent.
    """
    processed_files = Table(spark, f"{folder}/files_read/{name}")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(f"{data_dir}/{name}.parquet").drop("content")
    if processed_files.exists():
        files = files.join(processed_files.read(), files.columns, "left_anti")
    files = checkpoint(files)
    paths = [path for (path,) in files.select("path").collect()]
    yield spark.read.schema(TABLE_SCHEMAS[name]).parquet(*paths)
    processed_files.append(files, processed_files.parts.next_load())


def read_with_optional(
    spark: SparkSession, data_dir: str, name: str
) -> dict[str, DataFrame]:
    """Read an input table and any existing optional tables that share its schema."""
    folder = Folder(spark, data_dir)
    optional_names = [
        table for table, schema_name in OPTIONAL_TABLES.items() if schema_name == name
    ]
    table_names = [
        name,
        *(table for table in optional_names if folder.exists(f"{table}.parquet")),
    ]
    return {table: read_table(spark, data_dir, table) for table in table_names}


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the frames that carry a message, including duplicates."""
    return text_frames(read_table(spark, data_dir, "frames"))


def read_messages_to_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read messages with enough parallelism for jobs that parse first and shuffle the result."""
    return ensure_min_parallelism(read_messages(spark, data_dir))


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lifecycle log lines, including duplicates, with enough parallelism for parsing."""
    return ensure_min_parallelism(read_table(spark, data_dir, "log_lines"))


def table_files(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a glob for the table. Unlike a plain path, it lets a stream read a single file."""
    if not Folder(spark, data_dir).exists(f"{name}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no table {name}.parquet")
    return f"{data_dir}/{{{name}.parquet}}"


def file_stream(spark: SparkSession, whole_loads: bool = False) -> DataStreamReader:
    """Return a stream reader for files of any age. By default, Spark skips those over a week old.

    A backlog is split by file into loads (micro-batches) of bounded size. This does not preserve
    frame order, so streams that number frames set ``whole_loads`` to read all available files in
    a single load.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader
        if whole_loads
        else reader.option("maxBytesPerTrigger", LOAD_BYTES.get(spark))
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, whole_loads: bool = False
) -> DataFrame:
    """Read an input table as a stream, with its declared schema."""
    reader = file_stream(spark, whole_loads).options(**_layout(spark, data_dir, name))
    return reader.schema(TABLE_SCHEMAS[name]).parquet(
        table_files(spark, data_dir, name)
    )
