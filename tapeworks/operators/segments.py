"""Split each feed into segments: consecutive batches of ``threshold`` messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, octet_length, when

from tapeworks.functions.numbers import floor_div
from tapeworks.operators.subscriptions import Subscriptions
from tapeworks.scaling.running import FrameBounds, row_count
from tapeworks.scaling.slices import deduplicate_and_scan
from tapeworks.schemas import FEED_KEY


def number_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and add ``message_no``, a 0-based index per feed in ``seq`` order."""
    return deduplicate_and_scan(
        messages, FEED_KEY, ["seq"], message_no=row_count(FrameBounds.BEFORE)
    )


def with_segment_position(numbered_messages: DataFrame) -> DataFrame:
    """Replace ``message_no`` with ``segment_no`` and ``segment_pos``, based on ``threshold``."""
    message_no = col("message_no")
    threshold = col("threshold")
    return numbered_messages.withColumns(
        {
            "segment_no": floor_div(message_no, threshold),
            "segment_pos": message_no % threshold,
        }
    ).drop("message_no")


def place_in_segments(messages: DataFrame, subscriptions: Subscriptions) -> DataFrame:
    """Deduplicate messages and add the feed's ``threshold`` and the segment number and position."""
    return with_segment_position(
        subscriptions.with_threshold(number_messages(messages))
    )


def _summarize_segments(messages: DataFrame, subscriptions: Subscriptions) -> DataFrame:
    """Summarize each full or partial segment, shuffling payload sizes instead of raw payloads."""
    message_sizes = messages.select(
        *FEED_KEY, "seq", "recv_ts", octet_length("raw").alias("size")
    )
    return (
        place_in_segments(message_sizes, subscriptions)
        .groupBy(*FEED_KEY, "threshold", "segment_no")
        .agg(
            count("*").alias("n_messages"),
            F.min("seq").alias("first_seq"),
            min_by("recv_ts", "seq").alias("opened_ts"),
            F.max("seq").alias("last_seq"),
            max_by("recv_ts", "seq").alias("flushed_ts"),
            F.sum("size").alias("raw_bytes"),
            F.min("recv_ts").alias("oldest_ts"),
        )
    )


def get_full_segments(messages: DataFrame, subscriptions: Subscriptions) -> DataFrame:
    """Return the sequence range, timestamps and size of each segment that reached its threshold."""
    segments = _summarize_segments(messages, subscriptions)
    return segments.filter(col("n_messages") == col("threshold")).drop(
        "threshold", "oldest_ts"
    )


def summarize_unflushed_messages(
    messages: DataFrame, subscriptions: Subscriptions
) -> DataFrame:
    """Return one row per feed summarizing the messages after its last full segment."""
    is_open = col("n_messages") < col("threshold")
    return (
        _summarize_segments(messages, subscriptions)
        .groupBy(*FEED_KEY, "threshold")
        .agg(
            F.sum(when(is_open, col("n_messages")).otherwise(0)).alias("n_pending"),
            F.sum(when(is_open, col("raw_bytes")).otherwise(0)).alias("pending_bytes"),
            F.min(when(is_open, col("first_seq"))).alias("first_pending_seq"),
            F.min(when(is_open, col("oldest_ts"))).alias("oldest_recv_ts"),
        )
    )
