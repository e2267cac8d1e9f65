"""Predict the next mid-price move's direction with logistic regression on the current quote."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, signum, try_divide

from tapeworks.functions.times import instant
from tapeworks.models.store import (
    Features,
    feature_vector,
    resolve_model_path,
    save_model,
)
from tapeworks.operators.cleaning import good_quotes, mid_price
from tapeworks.scaling.running import following, previous
from tapeworks.scaling.slices import deduplicate_and_scan
from tapeworks.schemas import EVENT_ORDER, INSTRUMENT_KEY, MESSAGE_ROW_KEY


def _quote_imbalance() -> Column:
    bid_qty = col("bid_qty")
    ask_qty = col("ask_qty")
    return try_divide(bid_qty - ask_qty, bid_qty + ask_qty)


def _features() -> Features:
    """Return current and previous quote features, in [-1, 1] so instruments can share a model."""
    return {
        "imbalance": col("imbalance"),
        "imbalance_cubed": col("imbalance") ** 3,
        "prior_imbalance": col("prior.imbalance"),
        "last_move": signum(col("mid") - col("prior.mid")),
        "last_trade_side": signum(col("last_price") - col("mid")),
    }


def build_move_examples(ticks: DataFrame) -> DataFrame:
    """Build ``features`` and a ``went_up`` label for each quote just before a mid-price change."""
    quotes = good_quotes(
        ticks,
        mid_price().alias("mid"),
        _quote_imbalance().alias("imbalance"),
        "last_price",
    )
    adjacent_quotes = {
        "prior": previous("mid", "imbalance"),
        "next": following("ts", "mid"),
    }
    return (
        deduplicate_and_scan(quotes, INSTRUMENT_KEY, EVENT_ORDER, **adjacent_quotes)
        .filter(col("next.mid") != col("mid"))
        .select(
            *MESSAGE_ROW_KEY,
            "ts",
            col("next.ts").alias("known_ts"),
            (col("next.mid") > col("mid")).alias("went_up"),
            feature_vector(_features()).alias("features"),
        )
    )


def train(examples: DataFrame, cutoff: datetime, model_dir: str) -> None:
    """Fit and save a model on the examples whose label was known before ``cutoff``.

    One example per class with all-zero features is added as a prior, so that an empty or
    single-class training set still gives sensible probabilities.
    """
    spark = examples.sparkSession
    features = _features()
    training_df = examples.filter(col("known_ts") < instant(cutoff))
    labelled_df = training_df.select(
        col("went_up").cast("double").alias("label"), "features"
    )
    zero_vector = feature_vector({name: lit(0.0) for name in features})
    prior_df = spark.range(0, 2, numPartitions=1).select(
        col("id").cast("double"), zero_vector
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(labelled_df.union(prior_df))
    save_model(spark, model_dir, model, features)


def score(examples: DataFrame, model_dir: str) -> DataFrame:
    """Return ``p_up``, the saved model's probability of an upward move, for each example."""
    model = LogisticRegressionModel.load(
        resolve_model_path(examples.sparkSession, model_dir, _features())
    )
    p_up = vector_to_array(col("probability"))[1]
    return model.transform(examples).select(
        *MESSAGE_ROW_KEY, "ts", "went_up", p_up.alias("p_up")
    )
