"""Writing messages as binary capture files, for tools that read the collectors' own format."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_millis
from pyspark.sql.pandas.types import from_arrow_schema

from tapeworks.operators.segments import with_segment_position, number_messages
from tapeworks.operators.subscriptions import (
    DEFAULT_CAPACITY,
    DEFAULT_TRIGGER,
    flush_threshold,
)
from tapeworks.schemas import FEED_KEY
from tapeworks.sources.captures import capture_manifest
from tapeworks.storage.folder import Folder
from tapeworks.tasks.capture_files import MANIFEST_SCHEMA, write_segment


def write_captures(
    messages: DataFrame,
    folder: str,
    capacity: int = DEFAULT_CAPACITY,
    trigger: float = DEFAULT_TRIGGER,
) -> DataFrame:
    """Write a file per segment under ``files``, and return the ``manifest`` that lists them.

    The tasks write the files, so a failed write fails the job before the manifest changes. A rerun
    leaves each file once. A segment that has gained messages since gets a new file; the manifest
    then no longer lists the old one, and ``read_capture_folder`` goes by the manifest.
    """
    threshold = lit(flush_threshold(capacity, trigger))
    numbered = number_messages(messages.select(*FEED_KEY, "seq", "recv_ts", "raw"))
    written = write_files(
        with_segment_position(numbered.withColumn("threshold", threshold)), folder
    )
    return capture_manifest(messages.sparkSession, folder).replace(written)


def write_files(segments: DataFrame, folder: str) -> DataFrame:
    """The manifest rows for messages with a ``segment_no``. Computing them writes the files."""
    root_uri = Folder(segments.sparkSession, f"{folder}/files").uri()
    recv_ms = unix_millis("recv_ts").alias("recv_ms")
    raw = col("raw").cast("binary")
    return (
        segments.select(*FEED_KEY, "segment_no", "seq", recv_ms, raw)
        .groupBy(*FEED_KEY, "segment_no")
        .applyInArrow(
            lambda segment: write_segment(segment, root_uri),
            from_arrow_schema(MANIFEST_SCHEMA),
        )
    )
