"""Detect anomalous hours in each feed using robust z-scores against the feed's own history.

A signal's baseline is its median over the feed's hours, and its scale is the median absolute
deviation (MAD), so that neither is distorted by the outliers being detected.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    concat,
    count_distinct,
    count_if,
    exp,
    explode,
    expm1,
    expr,
    greatest,
    isnotnull,
    lead,
    lit,
    log1p,
    nullifzero,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    signum,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from tapeworks.functions.times import (
    HOUR,
    floor_time,
    micros_between,
    parse_provider_time,
    period_index,
    period_start,
    shift_timestamp,
)
from tapeworks.operators.decode import validate_messages
from tapeworks.operators.delivery import sent_times
from tapeworks.operators.log_events import parse_log_events
from tapeworks.scaling.lookup import Lookup
from tapeworks.scaling.rows import union_all
from tapeworks.scaling.running import FrameBounds, total
from tapeworks.scaling.slices import scan_derived
from tapeworks.schemas import FEED_KEY, LOG_ORDER
from tapeworks.session import checkpoint

# Modified z-score above which a value is an outlier (Iglewicz and Hoaglin, 1993).
OUTLIER_THRESHOLD = 3.5

_FEED_HOUR_KEY = [*FEED_KEY, "hour_start"]
_COUNT_COLUMNS = ["n_messages", "n_errors"]
# Ratio of the standard deviation to the MAD for normally distributed values.
_MAD_SCALE_FACTOR = 1.4826
_MEDIAN_ACCURACY = 1000
_MIN_MESSAGES = 5


def _aggregate_hourly_traffic(messages: DataFrame) -> DataFrame:
    """Aggregate message count, median size, median latency and reject rate per feed and hour.

    Latency is measured per data element, and the other metrics per message. Medians are exact lower
    medians, computed from histograms to avoid collecting a whole hour in one task.
    """
    hour = floor_time("recv_ts", HOUR).alias("hour_start")
    sent_timestamps = transform(sent_times(), parse_provider_time)
    latencies = transform(sent_timestamps, lambda ts: micros_between(ts, "recv_ts"))
    values = concat(array(octet_length("raw")), coalesce(latencies, array()))
    histogram = (
        validate_messages(messages)
        .select(
            *FEED_KEY,
            "seq",
            hour,
            isnotnull("reason").alias("rejected"),
            values.alias("values"),
        )
        .distinct()
        .select("*", posexplode("values").alias("place", "value"))
        .filter(isnotnull("value"))
        .groupBy(*_FEED_HOUR_KEY, (F.col("place") == 0).alias("is_size"), "value")
        .agg(F.count("*").alias("n"), count_if("rejected").alias("n_rejected"))
    )
    running_counts = {"n_through": total("n"), "n_above": total("n", FrameBounds.AFTER)}
    cumulative = scan_derived(
        histogram, [*_FEED_HOUR_KEY, "is_size"], ["value"], **running_counts
    )
    is_size = F.col("is_size")
    upper_half = when(expr("n_through >= n_above"), F.col("value"))
    n_messages, n_rejected = (
        F.sum(when(is_size, F.col(name))) for name in ("n", "n_rejected")
    )
    return cumulative.groupBy(*_FEED_HOUR_KEY).agg(
        n_messages.alias("n_messages"),
        F.min(when(is_size, upper_half)).alias("median_bytes"),
        F.min(when(~is_size, upper_half)).alias("median_latency_us"),
        (n_rejected / n_messages).alias("reject_share"),
    )


def _find_traffic_gaps(traffic: DataFrame) -> DataFrame:
    """Return the start and length of each run of empty hours, up to the last message overall."""
    end = shift_timestamp(traffic.agg(F.max("hour_start")).scalar(), HOUR)
    next_active = lead("hour_start").over(
        Window.partitionBy(*FEED_KEY).orderBy("hour_start")
    )
    n_hours = (
        period_index(coalesce("resumes", end), HOUR)
        - period_index("hour_start", HOUR)
        - 1
    )
    return (
        traffic.withColumn("resumes", next_active)
        .select(
            *FEED_KEY,
            shift_timestamp("hour_start", HOUR).alias("hour_start"),
            n_hours.alias("n_hours"),
        )
        .filter(F.col("n_hours") > 0)
    )


def count_hourly_errors(log_lines: DataFrame) -> DataFrame:
    """Count logged errors per feed and hour."""
    errors = parse_log_events(log_lines).filter(F.col("event") == "error")
    grouped = errors.groupBy(*FEED_KEY, floor_time("ts", HOUR).alias("hour_start"))
    return grouped.agg(count_distinct(*LOG_ORDER).alias("n_errors"))


def build_hourly_profile(messages: DataFrame, errors: DataFrame) -> DataFrame:
    """Return one row per feed and hour that has messages or starts a traffic gap.

    ``n_hours`` is the gap length for gap rows, and 1 for all other rows.
    """
    traffic = checkpoint(_aggregate_hourly_traffic(messages))
    profile = union_all([traffic, _find_traffic_gaps(traffic)]).join(
        errors, _FEED_HOUR_KEY, "left"
    )
    return profile.fillna(0, _COUNT_COLUMNS).fillna(1, "n_hours")


def expand_gaps_to_hours(profile: DataFrame, errors: DataFrame) -> DataFrame:
    """Explode each gap in a scored or unscored profile into one row per hour."""
    start = period_index("hour_start", HOUR)
    return (
        profile.withColumn(
            "hour", explode(sequence(start, start + F.col("n_hours") - 1))
        )
        .withColumn("hour_start", period_start("hour", HOUR))
        .drop("hour", "n_hours", "n_errors")
        .join(errors, _FEED_HOUR_KEY, "left")
        .fillna(0, "n_errors")
    )


def _median(value: Column) -> Column:
    return percentile_approx(value, 0.5, _MEDIAN_ACCURACY)


def _signals() -> dict[str, tuple[Column, Column]]:
    """Return each signal's variance-stabilized value and noise floor.

    The noise floor decreases with the message count and prevents false positives on very stable
    feeds. Hours with fewer than ``_MIN_MESSAGES`` are not scored on size, latency or rejects.
    """
    count = F.col("n_messages")
    latency_ms = F.col("median_latency_us") / 1000
    has_min_count = count >= _MIN_MESSAGES
    std_error = 1 / sqrt(nullifzero(count))
    log_latency = signum(latency_ms) * log1p(F.abs(latency_ms))
    return {
        "rate": (log1p(count), 0.25 + 1 / sqrt(exp("rate_normal"))),
        "size": (when(has_min_count, log1p("median_bytes")), 0.1 + std_error),
        "latency": (when(has_min_count, log_latency), 0.25 + std_error),
        "rejects": (
            when(has_min_count, asin(sqrt("reject_share"))),
            0.05 + std_error / 2,
        ),
        "trouble": (sqrt("n_errors"), lit(1.0)),
    }


def score_hours(profile: DataFrame) -> DataFrame:
    """Add a z-score per signal, the largest absolute z-score as ``score``, and its signal name."""
    signals = _signals()
    hours = checkpoint(profile).withColumns(
        {name: value for name, (value, _) in signals.items()}
    )

    def with_medians(df: DataFrame, values: dict[str, Column]) -> DataFrame:
        medians = df.groupBy(*FEED_KEY).agg(
            *[_median(col).alias(name) for name, col in values.items()]
        )
        return Lookup(medians, FEED_KEY).join(df, spread_by="hour_start")

    residuals = {name: F.col(name) - F.col(f"{name}_normal") for name in signals}
    hours = with_medians(hours, {f"{name}_normal": F.col(name) for name in signals})
    hours = with_medians(
        hours, {f"{name}_deviation": F.abs(residuals[name]) for name in signals}
    )
    # Compare a gap with the expected message count over its entire duration.
    residuals["rate"] = F.col("rate") - log1p(expm1("rate_normal") * F.col("n_hours"))
    z_scores = {}
    for name, (_, noise_floor) in signals.items():
        scale = greatest(_MAD_SCALE_FACTOR * F.col(f"{name}_deviation"), noise_floor)
        z_scores[f"{name}_z"] = zeroifnull(residuals[name] / scale)
    top_score = greatest(
        *[
            struct(F.abs(f"{name}_z").alias("z"), lit(name).alias("signal"))
            for name in signals
        ]
    )
    return hours.withColumns(z_scores).select(
        *profile.columns,
        *z_scores,
        top_score["z"].alias("score"),
        when(top_score["z"] > 0, top_score["signal"]).alias("top_signal"),
        (top_score["z"] > OUTLIER_THRESHOLD).alias("is_anomaly"),
    )
