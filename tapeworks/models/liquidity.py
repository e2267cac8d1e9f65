"""Liquidity tiers: k-means over each instrument's activity, spread and quoted size."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    ln,
    log1p,
    stddev_pop,
    try_divide,
)

from tapeworks.models.store import feature_vector
from tapeworks.operators.cleaning import good_quotes, mid_price
from tapeworks.schemas import INSTRUMENT_KEY
from tapeworks.session import checkpoint

_FEATURE_COLUMNS = ["log_quotes", "log_spread", "log_size"]
_MAX_FIT_ATTEMPTS = 10


def compute_liquidity_features(ticks: DataFrame) -> DataFrame:
    """Compute log-scaled quote count, mean spread (basis points) and mean size per instrument."""
    spread_bps = 10_000 * (col("ask") - col("bid")) / mid_price()
    quoted_size = col("bid_qty") + col("ask_qty")
    return (
        good_quotes(ticks, spread_bps.alias("spread"), quoted_size.alias("size"))
        .distinct()
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            ln(count("*")).alias("log_quotes"),
            log1p(avg("spread")).alias("log_spread"),
            log1p(avg("size")).alias("log_size"),
        )
    )


def _standardize_features(instruments: DataFrame) -> Column:
    """Return a vector of feature z-scores, using 0 for features with zero variance."""
    stats_df = instruments.agg(
        *[array(avg(name), stddev_pop(name)) for name in _FEATURE_COLUMNS]
    )
    return feature_vector(
        {
            name: try_divide(col(name) - mean, lit(stddev))
            for name, (mean, stddev) in zip(_FEATURE_COLUMNS, stats_df.first())
        }
    )


def _fit_without_empty_tiers(features_df: DataFrame, n_tiers: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if the initialization leaves a cluster empty."""
    expected_clusters = len(features_df.select("features").distinct().take(n_tiers))
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=n_tiers, seed=seed, initSteps=2 + seed, maxIter=200, tol=1e-6
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == expected_clusters:
            break
    return model


def assign_liquidity_tiers(ticks: DataFrame, n_tiers: int = 4) -> DataFrame:
    """Return each instrument's features and ``cluster_id``, where 0 is the most liquid tier."""
    instruments = checkpoint(compute_liquidity_features(ticks))
    if instruments.isEmpty():
        return instruments.withColumn("cluster_id", lit(0))
    features_df = instruments.withColumn("features", _standardize_features(instruments))
    model = _fit_without_empty_tiers(features_df, n_tiers)
    liquidity_scores = [
        quotes - spread + size for quotes, spread, size in model.clusterCenters()
    ]
    ranked_clusters = sorted(
        range(len(liquidity_scores)), key=liquidity_scores.__getitem__, reverse=True
    )
    tier = array_position(lit(ranked_clusters), col("prediction")) - 1
    return model.transform(features_df).select(
        *INSTRUMENT_KEY, *_FEATURE_COLUMNS, tier.cast("int").alias("cluster_id")
    )
