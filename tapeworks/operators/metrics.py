"""The recorder's health metrics: three counters and two gauges.

Counters are exact even with duplicate rows. Each frame or log line sets one bit of a 64-bit bitmap
word, so rows are deduplicated map-side and only the words are shuffled.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, struct, when, zeroifnull

from tapeworks.functions.numbers import (
    bitmap_word_index,
    count_distinct_in_word,
    floor_div,
)
from tapeworks.functions.times import HOUR, shift_timestamp
from tapeworks.operators.log_events import is_up, parse_log_events
from tapeworks.operators.subscriptions import Subscriptions
from tapeworks.schemas import FEED_KEY, LOG_ORDER
from tapeworks.session import checkpoint


def merge_message_counts(counts: DataFrame) -> DataFrame:
    """Merge ``count_messages`` results from disjoint sets of messages."""
    return counts.groupBy(*FEED_KEY).agg(
        F.sum("messages_total").alias("messages_total"),
        F.max("last_recv_ts").alias("last_recv_ts"),
    )


def count_messages(messages: DataFrame) -> DataFrame:
    """Compute the deduplicated ``messages_total`` and the ``last_recv_ts`` of each feed."""
    partial_counts = messages.groupBy(*FEED_KEY, bitmap_word_index("seq")).agg(
        count_distinct_in_word("seq").alias("messages_total"),
        F.max("recv_ts").alias("last_recv_ts"),
    )
    return merge_message_counts(partial_counts)


def with_buffer_swaps(counts: DataFrame, subscriptions: Subscriptions) -> DataFrame:
    """Add ``buffer_swaps_total``, the number of full segments implied by the message count."""
    swaps = floor_div("messages_total", col("threshold"))
    counts_with_threshold = subscriptions.with_threshold(counts, spread_by="symbol")
    return counts_with_threshold.withColumn("buffer_swaps_total", swaps).drop(
        "threshold"
    )


def merge_log_summaries(summaries: DataFrame) -> DataFrame:
    """Merge ``summarize_log`` results from disjoint sets of events."""
    return summaries.groupBy(*FEED_KEY).agg(
        F.sum("attempts").alias("attempts"), F.max("state").alias("state")
    )


def summarize_log(events: DataFrame) -> DataFrame:
    """Return each feed's number of reconnect ``attempts`` and latest ``state`` event."""
    event = col("event")
    partial_summaries = events.groupBy(
        *FEED_KEY, "log_id", bitmap_word_index("line_no")
    ).agg(
        count_distinct_in_word(when(event == "reconnecting", col("line_no"))).alias(
            "attempts"
        ),
        F.max(when(event != "error", struct(*LOG_ORDER, event))).alias("state"),
    )
    return merge_log_summaries(partial_summaries)


def derive_feed_states(summaries: DataFrame) -> DataFrame:
    """Derive each feed's latest state event, ``feed_up`` and reconnect attempts from summaries."""
    return summaries.select(
        *FEED_KEY,
        col("state.event").alias("last_event"),
        col("state.ts").alias("last_ts"),
        when(is_up("state.event"), 1).otherwise(0).alias("feed_up"),
        col("attempts").alias("reconnect_attempts_total"),
    )


def get_feed_states_from_logs(lines: DataFrame) -> DataFrame:
    """Return the ``derive_feed_states`` row of every feed with an event in the log lines."""
    return derive_feed_states(summarize_log(parse_log_events(lines)))


def running_feed_count() -> Column:
    """Return an aggregate expression over feed states that counts the running feeds."""
    return count_if(col("feed_up") == 1).alias("feeds_running")


def compute_health_metrics(
    messages: DataFrame, lines: DataFrame, subscriptions: Subscriptions
) -> DataFrame:
    """Compute all five metrics, with one row per feed that has a message or a log event."""
    counts = with_buffer_swaps(count_messages(messages), subscriptions)
    metrics = [
        "messages_total",
        "buffer_swaps_total",
        "reconnect_attempts_total",
        "feed_up",
    ]
    feeds = checkpoint(
        counts.join(get_feed_states_from_logs(lines), FEED_KEY, "full")
        .select(*FEED_KEY, *metrics)
        .fillna(0)
    )
    return feeds.withColumn("feeds_running", feeds.agg(running_feed_count()).scalar())


def coverage(
    messages: DataFrame, subscribed_feeds: DataFrame, stale_after: timedelta = 6 * HOUR
) -> DataFrame:
    """Classify each feed as ``live``, ``stale``, ``silent`` or ``unsubscribed``.

    Staleness is measured against the latest message across all feeds, not the wall clock.
    """
    counts = checkpoint(count_messages(messages))
    max_recv_ts = counts.agg(F.max("last_recv_ts")).scalar()
    status = (
        when(isnull("is_subscribed"), "unsubscribed")
        .when(isnull("last_recv_ts"), "silent")
        .when(shift_timestamp("last_recv_ts", stale_after) < max_recv_ts, "stale")
        .otherwise("live")
    )
    subscribed = subscribed_feeds.select(*FEED_KEY, lit(True).alias("is_subscribed"))
    return counts.join(subscribed, FEED_KEY, "full").select(
        *FEED_KEY,
        zeroifnull("messages_total").alias("n_messages"),
        "last_recv_ts",
        status.alias("status"),
    )
