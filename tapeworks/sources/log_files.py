"""Read a folder of collector log files as numbered lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64

from tapeworks.scaling.running import row_count
from tapeworks.scaling.slices import scan_derived


def read_log_files(
    spark: SparkSession, folder: str, utc_offset_min: Column | int = 0
) -> DataFrame:
    """Read all files under a folder using the ``log_lines`` schema.

    ``log_id`` is a hash of the file path. Logs are written in local time, so the caller supplies
    the offset in minutes ahead of UTC, as a number or as an expression over the ``file_path``
    column. Large files are read and numbered in parallel across tasks.
    """
    lines = spark.read.text(folder, recursiveFileLookup=True).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    enriched_lines = lines.withColumns(
        {
            "log_id": xxhash64("file_path"),
            "utc_offset_min": lit(utc_offset_min).cast("int"),
        }
    ).drop("file_path")
    order_by = ["file_block_start", "place"]
    numbered_lines = scan_derived(
        enriched_lines, ["log_id"], order_by, line_no=row_count()
    )
    return numbered_lines.select("log_id", "line_no", "utc_offset_min", "line")
