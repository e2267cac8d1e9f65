"""Live health tables: message counters, feed states and traffic rates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, octet_length, when
from pyspark.sql.streaming import StreamingQuery

from tapeworks.functions.times import MINUTE, floor_time, shift_timestamp
from tapeworks.operators import metrics
from tapeworks.operators.frames import is_text, text_frames
from tapeworks.operators.log_events import parse_state_events
from tapeworks.operators.subscriptions import Subscriptions
from tapeworks.schemas import FEED_KEY
from tapeworks.storage.table import Table
from tapeworks.streaming.loads import FRAME_DEDUPLICATOR, LOG_EVENT_DEDUPLICATOR

_RATES = ["n_messages", "raw_bytes", "n_errors"]


def _counter_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/counters", merge=metrics.merge_message_counts)


def start_counters_stream(
    frames: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start counting each feed's messages as they arrive."""
    table = _counter_table(frames.sparkSession, folder)

    def append_counts(messages: DataFrame, load_id: int) -> None:
        table.append(metrics.count_messages(messages), load_id)

    return FRAME_DEDUPLICATOR.for_each_load(
        text_frames(frames).drop("raw"), folder, append_counts, every
    )


def current_counters(
    spark: SparkSession, folder: str, subscriptions: Subscriptions
) -> DataFrame:
    """Return each feed's message count, buffer swap count and last receive time."""
    counters = metrics.with_buffer_swaps(
        _counter_table(spark, folder).read(), subscriptions
    )
    return counters.select(
        *FEED_KEY, "messages_total", "buffer_swaps_total", "last_recv_ts"
    )


def status_table(spark: SparkSession, folder: str) -> Table:
    """Return the table under ``folder`` that stores each batch's ``summarize_log`` output."""
    return Table(spark, f"{folder}/status", merge=metrics.merge_log_summaries)


def start_status_stream(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Track feed status from the lifecycle log. A late line never overrides a newer one."""
    table = status_table(lines.sparkSession, folder)

    def append_status(events: DataFrame, load_id: int) -> None:
        table.append(metrics.summarize_log(events), load_id)

    return LOG_EVENT_DEDUPLICATOR.for_each_load(
        parse_state_events(lines), folder, append_status, every
    )


def current_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's latest state event, up/down status and reconnect attempts."""
    return metrics.derive_feed_states(status_table(spark, folder).read())


def _sum_rates(rates: DataFrame) -> DataFrame:
    return rates.groupBy("provider", "feed_type", "window_start").agg(
        *[F.sum(name).alias(name) for name in _RATES]
    )


def _rate_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/rates", merge=_sum_rates)


def start_rates_stream(
    frames: DataFrame,
    folder: str,
    length: timedelta = 5 * MINUTE,
    every: str | None = None,
) -> StreamingQuery:
    """Count messages, bytes and read errors in sliding windows that start every minute.

    Frames are pre-aggregated by minute, so only the totals are replicated to each window.
    """
    if length < MINUTE or length % MINUTE:
        raise ValueError(f"a window must be a whole number of minutes, got {length}")
    table = _rate_table(frames.sparkSession, folder)
    window_starts = array(
        *[
            shift_timestamp("window_start", -offset * MINUTE)
            for offset in range(length // MINUTE)
        ]
    )

    def append_rates(new_frames: DataFrame, load_id: int) -> None:
        by_minute = new_frames.withColumn("window_start", floor_time("recv_ts", MINUTE))
        windows = _sum_rates(by_minute).withColumn(
            "window_start", explode(window_starts)
        )
        table.append(windows, load_id)

    frame_metrics = frames.select(
        *FEED_KEY,
        "seq",
        "recv_ts",
        is_text().cast("int").alias("n_messages"),
        when(is_text(), octet_length("raw")).otherwise(0).alias("raw_bytes"),
        (col("frame_kind") == "error").cast("int").alias("n_errors"),
    )
    return FRAME_DEDUPLICATOR.for_each_load(frame_metrics, folder, append_rates, every)


def current_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per provider, feed type and window with at least one frame of any kind."""
    return _rate_table(spark, folder).read()
