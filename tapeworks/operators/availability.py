"""Feed availability, outage and error reports derived from the lifecycle log."""

import string
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    max_by,
    regexp_replace,
    struct,
    translate,
    trim,
    unix_seconds,
    when,
    zeroifnull,
)

from tapeworks.functions.numbers import floor_div
from tapeworks.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    period_index,
    utc_date,
)
from tapeworks.operators.log_events import is_up, parse_log_events, parse_state_events
from tapeworks.operators.subscriptions import Subscriptions
from tapeworks.scaling.rows import split_at_periods, top_n_per_key, union_all
from tapeworks.scaling.running import following, latest, previous, total
from tapeworks.scaling.slices import Slices, scan_derived
from tapeworks.schemas import FEED_KEY, LOG_ORDER
from tapeworks.session import checkpoint


def find_outages(log_lines: DataFrame) -> DataFrame:
    """Group each feed's consecutive down events into outages, with the recovery event, if any.

    ``cause`` is the outage's first event, and ``gave_up`` flags a permanent reconnect failure.
    """
    events = checkpoint(parse_state_events(log_lines).distinct())
    slices = Slices(events, FEED_KEY, LOG_ORDER)
    was_up = coalesce(is_up("prior.event"), lit(True))
    is_start, is_end = was_up & ~is_up(), is_up()
    outage_events = slices.scan(events, prior=previous("event")).filter(
        ~(was_up & is_up())
    )
    event, ts = col("event"), col("ts")
    return (
        slices.scan(outage_events, outage_no=total(is_start.cast("int")))
        .groupBy(*FEED_KEY, "outage_no")
        .agg(
            F.max(when(is_start, ts)).alias("start_ts"),
            F.max(when(is_start, event)).alias("cause"),
            count_if(event == "reconnecting").alias("n_attempts"),
            bool_or(event == "reconnect_failed").alias("gave_up"),
            F.max(when(is_end, ts)).alias("end_ts"),
            F.max(when(is_end, event)).alias("ended_by"),
        )
        .withColumn("down_secs", unix_seconds("end_ts") - unix_seconds("start_ts"))
    )


def compute_daily_uptime(log_lines: DataFrame) -> DataFrame:
    """Compute each feed's daily uptime ratio, from its first event to the end of the log."""
    events = checkpoint(
        parse_log_events(log_lines).select(*FEED_KEY, *LOG_ORDER, "event").distinct()
    )
    log_end_ts = events.agg(F.max("ts")).scalar()
    state_events = events.filter(col("event") != "error")
    state_intervals = (
        Slices(state_events, FEED_KEY, LOG_ORDER)
        .scan(state_events, next=following("ts"))
        .withColumn("until", coalesce("next.ts", log_end_ts))
    )
    duration_secs = floor_div("piece_us", to_micros(SECOND))
    return (
        split_at_periods(state_intervals, "ts", "until", DAY)
        .groupBy(*FEED_KEY, utc_date("period_start").alias("day"))
        .agg(
            F.sum(duration_secs).alias("observed_secs"),
            F.sum(when(is_up(), duration_secs).otherwise(0)).alias("up_secs"),
        )
        .withColumn("availability", col("up_secs") / col("observed_secs"))
    )


def compute_feed_status_history(log_lines: DataFrame) -> DataFrame:
    """Count each provider's up and down feeds at the end of every second with a state event.

    ``went_down`` counts the feeds that were up before that second and down after it.
    """
    status_per_second = (
        parse_state_events(log_lines)
        .groupBy(*FEED_KEY, "ts")
        .agg(max_by(is_up().cast("int"), struct(*LOG_ORDER)).alias("up"))
        .withColumn("down", 1 - col("up"))
    )
    status_deltas = (
        scan_derived(status_per_second, FEED_KEY, ["ts"], prior=previous("up", "down"))
        .groupBy("provider", "ts")
        .agg(
            F.sum(col("up") - zeroifnull("prior.up")).alias("more_up"),
            F.sum(col("down") - zeroifnull("prior.down")).alias("more_down"),
            count_if(col("prior.up") > col("up")).alias("went_down"),
        )
    )
    return scan_derived(
        status_deltas,
        ["provider"],
        ["ts"],
        feeds_up=total("more_up"),
        feeds_down=total("more_down"),
    ).select("provider", "ts", "feeds_up", "feeds_down", "went_down")


def find_message_gaps(
    messages: DataFrame, log_lines: DataFrame, gap_threshold: timedelta = 30 * MINUTE
) -> DataFrame:
    """Find message gaps longer than ``gap_threshold``, with the feed's downtime during each.

    Such a gap cannot fit within a time bucket of size ``gap_threshold``, so only the first and last
    message of each bucket can bound one. Pre-aggregating to those reduces the data to sort.
    """
    boundary_timestamps = (
        messages.groupBy(*FEED_KEY, period_index("recv_ts", gap_threshold))
        .agg(array_distinct(array(F.min("recv_ts"), F.max("recv_ts"))).alias("times"))
        .select(*FEED_KEY, explode("times").alias("ts"))
    )
    is_message = isnull("event")
    timeline = scan_derived(
        union_all([parse_state_events(log_lines).distinct(), boundary_timestamps]),
        FEED_KEY,
        LOG_ORDER,
        start_ts=latest(when(is_message, col("ts"))),
        is_down=latest(~is_up()),
        next=following("ts", is_message.alias("is_message")),
    )
    down_us = when(col("is_down"), micros_between("ts", "next.ts")).otherwise(0)
    gap_us = micros_between("start_ts", "end_ts")
    return (
        timeline.groupBy(*FEED_KEY, "start_ts")
        .agg(
            F.max(when(col("next.is_message"), col("next.ts"))).alias("end_ts"),
            F.sum(down_us).alias("down_us"),
        )
        .filter(gap_us > to_micros(gap_threshold))
        .select(*FEED_KEY, "start_ts", "end_ts", gap_us.alias("silent_us"), "down_us")
    )


def audit_reconnects(log_lines: DataFrame, subscriptions: Subscriptions) -> DataFrame:
    """Count reconnect policy violations for each subscribed feed that has tried to reconnect.

    An attempt may exceed the retry limit, occur before the retry delay has elapsed, or report a
    different limit, which indicates a collector running on a stale config. Each collector and mode
    has its own connection, so attempts are only compared within a connection. A line with the same
    attempt number and timestamp as the previous attempt is a duplicate and is ignored.
    """
    policy_columns = ["max_reconnect_attempts", "reconnect_delay_secs"]
    connection_key = [*FEED_KEY, "log_id", "mode"]
    events = (
        parse_log_events(log_lines)
        .filter(col("event") != "error")
        .drop("level", "reason")
    )
    prev_event = previous("event", "ts", "attempt")
    events_with_prev = scan_derived(
        events.fillna("", "mode").distinct(),
        connection_key,
        ["line_no"],
        prior=prev_event,
    )
    retry_limit, retry_delay = map(col, policy_columns)
    elapsed_secs = unix_seconds("ts") - unix_seconds("prior.ts")
    is_too_soon = (col("prior.event") == "reconnecting") & (elapsed_secs < retry_delay)
    is_duplicate = col("prior").eqNullSafe(struct("event", "ts", "attempt"))
    attempts = events_with_prev.filter((col("event") == "reconnecting") & ~is_duplicate)
    return (
        subscriptions.keep(attempts, *policy_columns, spread_by="line_no")
        .groupBy(*FEED_KEY, *policy_columns)
        .agg(
            count("*").alias("n_attempts"),
            count_if(col("attempt") > retry_limit).alias("n_over_limit"),
            count_if(is_too_soon).alias("n_too_soon"),
            count_if(col("max_attempts") != retry_limit).alias("n_other_limit"),
        )
    )


def get_top_errors(log_lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each provider's most frequent errors, ignoring case, numbers and whitespace."""
    lowercase_reason = translate(
        "reason", string.ascii_uppercase, string.ascii_lowercase
    )
    pattern = trim(
        regexp_replace(regexp_replace(lowercase_reason, "[0-9]+", "#"), "[ \t]+", " ")
    )
    pattern_stats = (
        parse_log_events(log_lines.filter(col("line").contains("[ERROR]")))
        .filter(col("event") == "error")
        .select(*FEED_KEY, *LOG_ORDER, pattern.alias("reason_pattern"))
        .distinct()
        .groupBy("provider", "reason_pattern")
        .agg(
            count("*").alias("n_errors"),
            count_distinct("symbol", "feed_type").alias("n_feeds"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    sort_order = [desc("n_errors"), "reason_pattern"]
    return top_n_per_key(
        pattern_stats, ["provider"], sort_order, top_n, "reason_rank"
    ).select(
        "provider",
        "reason_rank",
        "reason_pattern",
        "n_errors",
        "n_feeds",
        "first_ts",
        "last_ts",
    )
