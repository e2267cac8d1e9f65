"""Model training jobs. Predictive models train on data before ``cutoff`` and score from it on."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapeworks.functions.times import instant
from tapeworks.models import (
    anomalies,
    liquidity,
    message_volume,
    next_move,
    price_impact,
)
from tapeworks.operators.frames import text_frames
from tapeworks.scaling.rows import ensure_min_parallelism, union_all
from tapeworks.session import checkpoint, resolve_output_folder, run_concurrently
from tapeworks.sources.tables import (
    read_log_lines,
    read_messages,
    read_table,
    read_with_optional,
)

# Fixed defaults instead of wall-clock times keep runs reproducible. Override them for your data.
MOVE_CUTOFF = datetime(2025, 3, 29)
VOLUME_CUTOFF = datetime(2025, 4, 1)


def price_impact_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress mid-price changes on top-of-book order flow for each instrument."""
    return price_impact.fit_price_impact(read_table(spark, data_dir, "ticks"))


def next_move_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = MOVE_CUTOFF,
) -> DataFrame:
    """Train and save a classifier for the next mid-price direction, then score later quotes."""
    model_path = f"{resolve_output_folder(spark, 'next-move', output_dir)}/model"
    examples = checkpoint(
        next_move.build_move_examples(read_table(spark, data_dir, "ticks"))
    )
    next_move.train(examples, cutoff, model_path)
    return next_move.score(examples.filter(col("ts") >= instant(cutoff)), model_path)


def message_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = VOLUME_CUTOFF,
) -> DataFrame:
    """Train and save a model of message volume per feed, then forecast one day hour by hour."""
    model_path = f"{resolve_output_folder(spark, 'message-volume', output_dir)}/model"
    examples = checkpoint(
        message_volume.build_volume_examples(read_messages(spark, data_dir), cutoff)
    )
    message_volume.train(examples, cutoff, model_path)
    return message_volume.score(
        examples.filter(col("hour_start") >= instant(cutoff)), model_path
    )


def liquidity_clusters(spark: SparkSession, data_dir: str, tiers: int = 4) -> DataFrame:
    """Cluster all quoted instruments into liquidity tiers by activity, spread and size."""
    return liquidity.assign_liquidity_tiers(read_table(spark, data_dir, "ticks"), tiers)


def feed_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly anomaly scores per feed from rate, size, latency, rejects and errors.

    If ``data_dir`` contains ``watched_frames``, that table is also scored as a separate ``source``.
    """
    hourly_errors = checkpoint(
        anomalies.count_hourly_errors(read_log_lines(spark, data_dir))
    )

    def score_source(source: str, frames: DataFrame) -> DataFrame:
        profile = anomalies.build_hourly_profile(
            ensure_min_parallelism(text_frames(frames)), hourly_errors
        )
        columns = [*profile.drop("n_hours").columns, "score", "is_anomaly"]
        hourly_scores = anomalies.expand_gaps_to_hours(
            anomalies.score_hours(profile), hourly_errors
        )
        return hourly_scores.select(lit(source).alias("source"), *columns)

    tables = read_with_optional(spark, data_dir, "frames")
    return union_all(
        run_concurrently(
            spark, *[partial(score_source, *item) for item in tables.items()]
        )
    )
