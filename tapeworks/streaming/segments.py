"""Split live feeds into segments, numbered continuously across micro-batches and restarts.

Each batch's messages are numbered in ``seq`` order, continuing from earlier batches. A message that
arrives after a higher ``seq`` is numbered on arrival, as in a collector's buffer. Files that land
together may contain frames in any order, so these streams must be read with ``whole_loads``. For
inputs too large for a single batch, see ``backlog``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tapeworks.functions.numbers import count_bits_below
from tapeworks.operators.frames import text_frames
from tapeworks.operators.segments import with_segment_position
from tapeworks.operators.subscriptions import Subscriptions, flush_threshold
from tapeworks.scaling.bitmaps import BitmapWordLookup, build_bitmaps
from tapeworks.scaling.lookup import Lookup
from tapeworks.scaling.rows import union_all
from tapeworks.scaling.running import FrameBounds, total
from tapeworks.scaling.slices import Slices
from tapeworks.schemas import FEED_KEY
from tapeworks.session import checkpoint, run_concurrently
from tapeworks.sinks.captures import write_files
from tapeworks.sinks.stores import raw_store, with_day
from tapeworks.sources.captures import capture_manifest
from tapeworks.storage.scratch import staged
from tapeworks.storage.table import Table
from tapeworks.streaming.loads import FRAME_DEDUPLICATOR


class MessageCounter:
    """Tracks message counts across micro-batches, per feed or by finer-grained ``keys``.

    Counts are stored in a table because per-key streaming state would send all of a high-volume
    feed through a single task.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str] = FEED_KEY
    ) -> None:
        self._keys, self._counts = keys, Table(
            spark, f"{folder}/counts", merge=self._add_up
        )

    def number(
        self, messages: DataFrame, batch_id: int, size: Column | int = 1
    ) -> DataFrame:
        """Add ``message_no`` to a deduplicated batch where each row covers ``size`` messages."""
        slices = Slices(messages, self._keys, ["seq"])
        numbered = slices.scan(
            messages, message_no=total(lit(size), FrameBounds.BEFORE)
        )
        if self._counts.exists(before=batch_id):
            numbered = (
                Lookup(self._counts.read(before=batch_id), self._keys)
                .join(numbered, "left")
                .withColumn("message_no", col("message_no") + zeroifnull("n_earlier"))
            )
        return numbered.select(*messages.columns, "message_no")

    def number_in_ranges(
        self, messages: DataFrame, batch_id: int, range_cols: Sequence[str]
    ) -> DataFrame:
        """Like ``number``, but keep the messages range-partitioned by ``range_cols``.

        Only the bitmaps of their sequence numbers are ranked.
        """
        bitmaps = build_bitmaps(messages, self._keys, "seq").withColumnRenamed(
            "_low", "seq"
        )
        bitmaps = checkpoint(bitmaps.select(*self._keys, "seq", "_word", "_bits"))
        ranked = self.number(bitmaps, batch_id, size=bit_count("_bits"))
        rank_lookup = BitmapWordLookup(ranked.drop("seq"), self._keys, "seq")
        message_no = (col("message_no") + count_bits_below("_bits", "seq")).alias(
            "message_no"
        )
        numbered = rank_lookup.join(messages).select(*messages.columns, message_no)
        return (
            numbered
            if rank_lookup.is_small
            else numbered.repartitionByRange(*range_cols)
        )

    def count(self, messages: DataFrame, batch_id: int) -> None:
        """Persist a batch's message counts so that the next batch continues the numbering."""
        self._counts.append(messages.withColumn("n_earlier", lit(1)), batch_id)

    def _add_up(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self._keys).agg(F.sum("n_earlier").alias("n_earlier"))


def assign_segments(numbered: DataFrame, subscriptions: Subscriptions) -> DataFrame:
    """Add the segment number, segment position and day columns required by the raw store."""
    return with_day(
        with_segment_position(subscriptions.with_threshold(numbered)).drop("threshold")
    )


def start_segments_stream(
    frames: DataFrame,
    subscriptions: Subscriptions,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends messages to the raw store with their segment and position."""
    spark = frames.sparkSession
    store = raw_store(spark, folder)
    counter = MessageCounter(spark, folder)

    def number_and_store(messages: DataFrame, batch_id: int) -> None:
        store.append(
            assign_segments(counter.number(messages, batch_id), subscriptions), batch_id
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as staged_df:
            steps = (number_and_store, counter.count)
            run_concurrently(
                staged_df.sparkSession,
                *[partial(step, staged_df, batch_id) for step in steps],
            )

    return FRAME_DEDUPLICATOR.for_each_load(
        text_frames(frames), folder, process_batch, trigger_interval
    )


def current_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages stored by ``start_segments_stream``, including incomplete segments."""
    return raw_store(spark, folder).read()


def _waiting(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/waiting")


def start_capture_files_stream(
    messages: DataFrame,
    folder: str,
    capacity: int,
    flush_ratio: float,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that writes a capture file as each segment fills and buffers the rest."""
    spark = messages.sparkSession
    threshold = lit(flush_threshold(capacity, flush_ratio))
    counter = MessageCounter(spark, folder)
    pending = _waiting(spark, folder)
    manifest = capture_manifest(spark, folder)

    def flush_full_segments(batch_df: DataFrame, batch_id: int) -> None:
        segmented = with_segment_position(
            counter.number(batch_df, batch_id).withColumn("threshold", threshold)
        )
        segmented = segmented.select(*FEED_KEY, "seq", "recv_ts", "raw", "segment_no")
        if pending.exists(before=batch_id):
            segmented = segmented.union(pending.read(before=batch_id))
        is_full = (
            F.count("*").over(Window.partitionBy(*FEED_KEY, "segment_no")) == threshold
        )
        with staged(segmented.withColumn("is_full", is_full), ["is_full"]) as segments:
            manifest.append(write_files(segments.filter("is_full"), folder), batch_id)
            pending.supersede(segments.filter("NOT is_full").drop("is_full"), batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as staged_df:
            steps = (flush_full_segments, counter.count)
            run_concurrently(
                staged_df.sparkSession,
                *[partial(step, staged_df, batch_id) for step in steps],
            )

    return FRAME_DEDUPLICATOR.for_each_load(
        messages, folder, process_batch, trigger_interval
    )


def current_capture_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``start_capture_files_stream`` segment. Pending segments have no file."""
    pending = (
        _waiting(spark, folder)
        .read()
        .groupBy(*FEED_KEY, "segment_no")
        .agg(
            F.count("*").alias("n_messages"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            lit(False).alias("is_flushed"),
        )
    )
    flushed = capture_manifest(spark, folder).read().withColumn("is_flushed", lit(True))
    return union_all([pending, flushed])
