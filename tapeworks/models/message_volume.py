"""Forecast each feed's next-hour message volume with ridge regression on log counts."""

from datetime import datetime, timedelta

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    explode,
    expm1,
    first,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    log1p,
    nullifzero,
    sequence,
    when,
    zeroifnull,
)

from tapeworks.functions.numbers import bitmap_word_index, count_distinct_in_word
from tapeworks.functions.times import DAY, HOUR, instant, period_index, period_start
from tapeworks.models.store import (
    Features,
    feature_vector,
    resolve_model_path,
    save_model,
)
from tapeworks.scaling.lookup import Lookup
from tapeworks.scaling.running import FrameBounds, total
from tapeworks.scaling.slices import scan_derived
from tapeworks.schemas import FEED_KEY
from tapeworks.session import checkpoint

_HOURS_PER_DAY = DAY // HOUR


def _features() -> Features:
    """Return lagged features. A surprise is a log count minus the feed's historical mean."""
    baseline = col("usual")
    fleet_baseline = col("fleet_usual")
    return {
        "usual": baseline,
        "surprise_last_hour": col("last_hour") - baseline,
        "surprise_yesterday": col("yesterday") - baseline,
        "surprise_recently": col("recently") - baseline,
        "fleet_surprise_last_hour": (col("fleet_last_hour") - fleet_baseline)
        * baseline,
        "fleet_surprise_yesterday": when(
            isnotnull("yesterday"), (col("fleet_yesterday") - fleet_baseline) * baseline
        ),
    }


def _build_sparse_hourly_counts(
    messages: DataFrame, start: datetime, horizon: timedelta
) -> DataFrame:
    """Count messages per hour, zero-filling the forecast hours and the 25 hours after a message.

    The remaining hours of a long gap are omitted, as their counts and lags are all zero.
    """
    counts = (
        messages.groupBy(
            *FEED_KEY,
            period_index("recv_ts", HOUR).alias("sent"),
            bitmap_word_index("seq"),
        )
        .agg(count_distinct_in_word("seq").alias("count"))
        .groupBy(*FEED_KEY, "sent")
        .agg(F.sum("count").alias("count"))
    )
    message_hour = col("sent")
    start_hour = period_index(instant(start), HOUR)
    end_hour = start_hour + horizon // HOUR - 1
    padded_hours = sequence(
        message_hour, least(message_hour + _HOURS_PER_DAY + 1, end_hour)
    )
    first_row_hours = when(
        message_hour == col("first"),
        array_union(padded_hours, sequence(start_hour, end_hour)),
    )
    return (
        counts.withColumn(
            "first", F.min(message_hour).over(Window.partitionBy(*FEED_KEY))
        )
        .filter((col("first") < start_hour) & (message_hour <= end_hour))
        .withColumn("hour", explode(coalesce(first_row_hours, padded_hours)))
        .groupBy(*FEED_KEY, "first", "hour")
        .agg(
            F.sum(when(message_hour == col("hour"), col("count")).otherwise(0)).alias(
                "n_messages"
            )
        )
    )


def build_volume_examples(
    messages: DataFrame, start: datetime, horizon: timedelta = DAY
) -> DataFrame:
    """Build hourly examples per feed with the actual ``n_messages`` and lagged ``features``.

    The hours run from the feed's first message, however old, to ``horizon`` after ``start``.
    Consecutive empty hours in a long gap collapse into one row, whose ``weight`` is their count.
    """
    feed_window = Window.partitionBy(*FEED_KEY).orderBy("hour")
    age_hours = col("hour") - col("first")

    def sum_over_lags(max_lag: int, min_lag: int) -> Column:
        lagged_sum = F.sum("own").over(feed_window.rangeBetween(-max_lag, -min_lag))
        return when(age_hours >= min_lag, zeroifnull(lagged_sum))

    hourly_df = checkpoint(
        _build_sparse_hourly_counts(messages, start, horizon)
        .withColumn("own", log1p("n_messages"))
        .withColumns(
            {
                "n_hours": coalesce(
                    lead("hour").over(feed_window) - col("hour"), lit(1)
                ),
                "so_far": F.sum("own").over(
                    feed_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "recently": sum_over_lags(4, 1) / nullifzero(least(age_hours, lit(4))),
                "last_hour": sum_over_lags(1, 1),
                "yesterday": sum_over_lags(_HOURS_PER_DAY, _HOURS_PER_DAY),
            }
        )
    )
    mean_age = nullifzero(age_hours + (col("n_hours") - 1) / 2)
    fleet_running_sum = col("fleet_so_far") - first("fleet_so_far").over(feed_window)
    return (
        Lookup(_compute_fleet_averages(hourly_df), ["hour"])
        .join(hourly_df, spread_by="symbol")
        .withColumn("usual", col("so_far") / mean_age)
        .withColumn("fleet_usual", fleet_running_sum / mean_age)
        .select(
            *FEED_KEY,
            period_start("hour", HOUR).alias("hour_start"),
            "n_messages",
            (col("n_hours") * least(age_hours / _HOURS_PER_DAY, lit(1.0))).alias(
                "weight"
            ),
            feature_vector(_features()).alias("features"),
        )
    )


def _compute_fleet_averages(hourly_df: DataFrame) -> DataFrame:
    """Compute 1-hour and 1-day lags and a running sum of the mean log count across all feeds."""
    n_feeds = max(1, hourly_df.filter(col("hour") == col("first")).count())
    log_count_columns = ("own", "last_hour", "yesterday")
    hourly_means = hourly_df.groupBy(lit("all").alias("feeds"), "hour").agg(
        *[(F.sum(name) / n_feeds).alias(f"fleet_{name}") for name in log_count_columns]
    )
    return scan_derived(
        hourly_means,
        ["feeds"],
        ["hour"],
        fleet_so_far=total("fleet_own", FrameBounds.BEFORE),
    )


def train(examples: DataFrame, cutoff: datetime, model_dir: str) -> None:
    """Fit and save a model on the hours before ``cutoff``.

    Hours with less than a day of history are down-weighted. One all-zero example is added as a
    prior, so that a model can be fitted even without any history.
    """
    spark = examples.sparkSession
    features = _features()
    training_df = examples.filter(col("hour_start") < instant(cutoff))
    labelled_df = training_df.select(
        log1p("n_messages").alias("label"), "weight", "features"
    )
    zero_vector = feature_vector({name: lit(0.0) for name in features})
    prior_df = spark.range(0, 1, numPartitions=1).select(
        lit(0.0), lit(1.0), zero_vector
    )
    ridge = LinearRegression(regParam=1e-2, solver="normal", weightCol="weight")
    save_model(spark, model_dir, ridge.fit(labelled_df.union(prior_df)), features)


def score(examples: DataFrame, model_dir: str) -> DataFrame:
    """Return the saved model's message count ``forecast`` for each feed and hour."""
    model = LinearRegressionModel.load(
        resolve_model_path(examples.sparkSession, model_dir, _features())
    )
    forecast = greatest(expm1("prediction"), lit(0.0)).alias("forecast")
    return model.transform(examples).select(
        *FEED_KEY, "hour_start", "n_messages", forecast
    )
