"""Jobs that monitor feed health."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapeworks.operators import availability, delivery, metrics, sketches
from tapeworks.operators.log_events import parse_log_events, find_unparseable_lines
from tapeworks.operators.subscriptions import resolve_feed_settings
from tapeworks.operators.trades import compute_arrival_lateness
from tapeworks.plans.live.jobs import publish_closed_candles
from tapeworks.schemas import FEED_KEY
from tapeworks.session import resolve_output_folder, run_concurrently
from tapeworks.sinks.metrics_text import write_metrics_text
from tapeworks.sinks.stores import quarantine
from tapeworks.sources.configs import read_configs, read_subscriptions
from tapeworks.sources.log_files import read_log_files
from tapeworks.sources.tables import (
    read_log_lines,
    read_messages,
    read_messages_to_parse,
    read_table,
)
from tapeworks.storage.table import Table
from tapeworks.streaming.closed_candles import CandlePublisher
from tapeworks.streaming.log_follower import LogFollower, stream_appended_bytes


def read_feed_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
    utc_offset_min: int = 0,
) -> DataFrame:
    """Parse collector logs into a table of typed events and quarantine unparseable lines.

    Reads the ``log_lines`` table, or the files in ``log_dir``, whose timestamps are
    ``utc_offset_min`` minutes ahead of UTC.
    """
    if log_dir:
        lines = read_log_files(spark, log_dir, utc_offset_min)
    else:
        lines = read_log_lines(spark, data_dir)
    folder = resolve_output_folder(spark, "feed-log", output_dir)
    events_table = Table(spark, f"{folder}/events")
    run_concurrently(
        spark,
        partial(events_table.replace, parse_log_events(lines).distinct()),
        partial(
            quarantine(spark, folder).replace, find_unparseable_lines(lines).distinct()
        ),
    )
    return events_table.read()


def follow_growing_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
    pattern: str = "*",
    utc_offset_min: int = 0,
    every: str | None = None,
    rotated_suffix: str | None = None,
) -> DataFrame:
    """Tail log files, ingest each complete line exactly once, and update feed status.

    Reads files matching ``pattern`` in ``log_dir``, which defaults to ``<data_dir>/logs``.
    If ``every`` is set, the job runs until stopped. Set ``rotated_suffix`` to a regular
    expression such as ``[.][0-9]+`` to track files across log rotation.
    """
    folder = resolve_output_folder(spark, "followed-logs", output_dir)
    follower = LogFollower(spark, folder, utc_offset_min=utc_offset_min)
    source_dir = log_dir or f"{data_dir}/logs"
    follower.run(
        stream_appended_bytes(
            spark, source_dir, pattern, rotated_suffix=rotated_suffix
        ),
        every,
    )
    return follower.lines().select(
        "log_id", "byte_offset", "line", "ts", *FEED_KEY, "event"
    )


def _load_health_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_messages(spark, data_dir)
    lines = read_log_lines(spark, data_dir)
    return metrics.compute_health_metrics(
        messages, lines, read_subscriptions(spark, data_dir)
    )


def feed_health_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all five health metrics to a table, labelled by feed."""
    folder = resolve_output_folder(spark, "health", output_dir)
    return Table(spark, f"{folder}/metrics").replace(
        _load_health_metrics(spark, data_dir)
    )


def export_metrics_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = "tapeworks_",
) -> DataFrame:
    """Write the five health metrics in the Prometheus text format, and return the lines."""
    folder = resolve_output_folder(spark, "metrics-text", output_dir)
    return write_metrics_text(_load_health_metrics(spark, data_dir), folder, prefix)


def messages_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received messages per feed."""
    return metrics.count_messages(read_messages(spark, data_dir)).select(
        *FEED_KEY, "messages_total"
    )


def buffer_swaps_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buffer swaps (completed segments) per feed."""
    counts = messages_total(spark, data_dir)
    subscriptions = read_subscriptions(spark, data_dir)
    return metrics.with_buffer_swaps(counts, subscriptions).select(
        *FEED_KEY, "buffer_swaps_total"
    )


def _load_feed_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.get_feed_states_from_logs(read_log_lines(spark, data_dir))


def reconnect_attempts_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged reconnect attempts per feed."""
    return _load_feed_states(spark, data_dir).select(
        *FEED_KEY, "reconnect_attempts_total"
    )


def feed_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each feed in the logs: 1 if running, otherwise 0."""
    return _load_feed_states(spark, data_dir).select(*FEED_KEY, "feed_up")


def feeds_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count running feeds across all collectors."""
    return _load_feed_states(spark, data_dir).agg(metrics.running_feed_count())


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify feeds as live, stale, silent or unsubscribed by comparing configs with messages."""
    feed_settings = resolve_feed_settings(*read_configs(spark, data_dir))
    return metrics.coverage(read_messages(spark, data_dir), feed_settings)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's outages with their start time, cause and recovery details."""
    return availability.find_outages(read_log_lines(spark, data_dir))


def feed_uptime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's availability per day."""
    return availability.compute_daily_uptime(read_log_lines(spark, data_dir))


def feeds_running_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track running feed counts per provider over time to reveal simultaneous failures."""
    return availability.compute_feed_status_history(read_log_lines(spark, data_dir))


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long message gaps in each feed and measure their overlap with logged outages."""
    return availability.find_message_gaps(
        read_messages(spark, data_dir), read_log_lines(spark, data_dir)
    )


def reconnect_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feeds whose collectors retry more often or sooner than their config allows."""
    subscriptions = read_subscriptions(spark, data_dir)
    return availability.audit_reconnects(read_log_lines(spark, data_dir), subscriptions)


def error_reason_ranking(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Group logged errors by pattern and return the most frequent patterns per provider."""
    return availability.get_top_errors(read_log_lines(spark, data_dir), count)


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of collector sequence numbers missing from the landed frames."""
    return delivery.find_sequence_gaps(read_table(spark, data_dir, "frames"))


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payloads resent by a provider, to avoid double counting."""
    return delivery.find_resent_messages(read_messages(spark, data_dir))


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute provider-to-collector message latency per feed and day."""
    return delivery.compute_daily_latency(read_messages_to_parse(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per provider and feed type, and per provider overall."""
    return sketches.estimate_latency_quantiles(read_messages_to_parse(spark, data_dir))


def trade_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order trades, which shows how long a candle can change."""
    return compute_arrival_lateness(read_table(spark, data_dir, "trades"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payload fields missing from the schemas and report when they appeared."""
    return delivery.find_unknown_fields(read_messages_to_parse(spark, data_dir))


def closed_candle_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish closed candles and report state, evictions and watermark per micro-batch."""
    folder = resolve_output_folder(spark, "closed-candles", output_dir)
    publish_closed_candles(spark, data_dir, folder)
    return CandlePublisher(spark, folder).loads()
