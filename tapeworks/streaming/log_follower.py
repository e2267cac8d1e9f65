"""Tail the log files that collectors append to."""

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tapeworks.operators.log_events import parse_log_lines
from tapeworks.operators.metrics import summarize_log
from tapeworks.scaling.rows import union_all
from tapeworks.scaling.running import Ordering, FrameBounds
from tapeworks.session import run_concurrently
from tapeworks.storage.folder import Folder
from tapeworks.storage.scratch import staged
from tapeworks.storage.table import Table
from tapeworks.streaming.health import current_status, status_table
from tapeworks.streaming.loads import for_each_load, has_unfinished_load
from tapeworks.tasks.growing_files import GrowingFiles


def stream_appended_bytes(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    task_bytes: int = 2**25,
    rotated_suffix: str | None = None,
) -> DataFrame:
    """Stream bytes appended to the files under a folder, including files created later.

    Rows are line fragments with their ``byte_offset`` and a ``file_path`` relative to the folder.
    A large backlog in one file is split across tasks. Source files are never modified.

    ``rotated_suffix`` is a regular expression for the suffix added by log rotation, such as
    ``[.][0-9]+``. When set, a file is identified by its first line, and ``file_path`` consists of
    the active log's name, ``@`` and a digest of that line. A file that is renamed, or copied and
    truncated, then resumes from its last offset, while a new file with the old name is read from
    the start regardless of size. Each generation of a log must have a distinct first line, as
    timestamped logs do. This setting must not change for the lifetime of the stream's checkpoint.
    """
    # Spark rejects a data source name registered by another session, so use one per stream.
    source = type(f"GrowingFiles{uuid.uuid4().hex}", (GrowingFiles,), {})
    spark.dataSource.register(source)
    root_uri = Folder(spark, folder).uri().rstrip("/")
    reader = spark.readStream.format(source.name()).option(
        "rotated_suffix", rotated_suffix or ""
    )
    return reader.load(root_uri=root_uri, pattern=pattern, task_bytes=task_bytes)


class LogFollower:
    """Writes each complete log line once to a table in its folder and keeps feed status current.

    Only a line feed terminates a line. Partial lines are buffered in a table to avoid rereading
    them from the file. Invalid UTF-8 bytes are replaced with U+FFFD.

    Args:
        log_id: an expression over ``file_path`` that identifies a log. Defaults to a hash.
        utc_offset_min: minutes the log's clock is ahead of UTC, as a number or an expression over
            ``file_path``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        log_id: Column | None = None,
        utc_offset_min: Column | int = 0,
    ) -> None:
        self._spark, self._folder = spark, folder
        self._about_file = {
            "log_id": (xxhash64("file_path") if log_id is None else log_id).cast(
                "bigint"
            ),
            "utc_offset_min": lit(utc_offset_min).cast("int"),
        }
        self._lines = Table(spark, f"{folder}/lines", frugal=True)
        self._waiting = Table(spark, f"{folder}/waiting")
        self._status = status_table(spark, folder)

    def start(self, fragments: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming ``stream_appended_bytes`` output. Without ``every``, run one batch."""
        return for_each_load(fragments, self._folder, self._deliver, every)

    def run(self, fragments: DataFrame, every: str | None = None) -> None:
        """Process the data appended so far and stop; with ``every``, run until stopped."""
        if not every and has_unfinished_load(self._spark, self._folder):
            self.start(fragments).awaitTermination()
        self.start(fragments, every).awaitTermination()

    def lines(self) -> DataFrame:
        """Return every ingested line with its file path, byte offset and any parsed event fields."""
        return self._lines.read()

    def status(self) -> DataFrame:
        """Return each feed's latest state event, up/down status and reconnect attempts."""
        return current_status(self._spark, self._folder)

    def _deliver(self, batch: DataFrame, load_id: int) -> None:
        with staged(batch, ["is_whole"]) as fragments:
            partial_lines = [
                fragments.filter("NOT is_whole").withColumn("is_new", lit(True))
            ]
            if self._waiting.exists(before=load_id):
                partial_lines.append(
                    self._waiting.read(before=load_id).withColumn("is_new", lit(False))
                )
            reassembled = _reassemble_lines(union_all(partial_lines))
            complete_lines = union_all(
                [fragments.filter("is_whole"), reassembled.filter("ends_line")]
            )
            run_concurrently(
                batch.sparkSession,
                partial(self._lines.append, self._read_lines(complete_lines), load_id),
                partial(
                    self._waiting.supersede,
                    reassembled.filter("NOT ends_line"),
                    load_id,
                ),
            )
        state_events = self._lines.read_last_load().filter(col("event") != "error")
        summaries = summarize_log(
            state_events.withColumnRenamed("byte_offset", "line_no")
        )
        self._status.append(summaries, load_id)

    def _read_lines(self, complete_lines: DataFrame) -> DataFrame:
        line = make_valid_utf8(col("content").cast("string")).alias("line")
        lines = complete_lines.select("file_path", "byte_offset", line)
        return parse_log_lines(lines.withColumns(self._about_file))


def _reassemble_lines(fragments: DataFrame) -> DataFrame:
    """Concatenate consecutive fragments up to each line feed.

    A file has two fragments per task that read it. If a file restarts from offset 0, its buffered
    fragments can never be completed and are dropped.
    """
    is_file_start = col("is_new") & (col("byte_offset") == 0)
    preceding_window = Ordering(["file_path"], ["byte_offset"]).frame(
        FrameBounds.BEFORE
    )
    sorted_contents = sort_array(collect_list(struct("byte_offset", "content")))[
        "content"
    ]
    line_content = aggregate(
        sorted_contents, lit(b""), lambda acc, fragment: concat(acc, fragment)
    )
    return (
        fragments.withColumn(
            "restarted", bool_or(is_file_start).over(Window.partitionBy("file_path"))
        )
        .filter("is_new OR NOT restarted")
        .withColumn("line_no", count_if("ends_line").over(preceding_window))
        .groupBy("file_path", "line_no")
        .agg(
            F.min("byte_offset").alias("byte_offset"),
            line_content.alias("content"),
            bool_or("ends_line").alias("ends_line"),
        )
        .drop("line_no")
    )
