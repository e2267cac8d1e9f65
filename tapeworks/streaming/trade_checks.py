"""Check streaming trades against quotes close in time, regardless of arrival order.

Spark's stream-stream join needs a watermark to emit unmatched trades, which would drop late rows,
and it produces one row per matching pair. Instead, each micro-batch stores its trades and quotes
and rechecks only the trades close in time to those events.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    max_by,
    sequence,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tapeworks.functions.times import HOUR, period_index, shift_timestamp
from tapeworks.operators.cleaning import good_quotes, filter_valid_trades
from tapeworks.operators.executions import QUOTE_TOLERANCE, check_against_quotes
from tapeworks.scaling.lookup import Lookup
from tapeworks.scaling.rows import union_all
from tapeworks.schemas import INSTRUMENT_KEY, MESSAGE_ROW_KEY
from tapeworks.session import checkpoint, run_concurrently
from tapeworks.storage.table import Table
from tapeworks.streaming.loads import for_each_load, prune_to_load_hours


def _distinct_by_hour(events: DataFrame) -> DataFrame:
    return events.distinct().sortWithinPartitions("_hour")


def _get_latest_checks(checks: DataFrame) -> DataFrame:
    """Return each trade's check with the most quotes, which is the latest as matches only grow."""
    latest_check = max_by(struct(*checks.columns), "n_quotes").alias("check")
    return checks.groupBy(*MESSAGE_ROW_KEY).agg(latest_check).select("check.*")


def _check_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/checks", merge=_get_latest_checks)


def _filter_nearby_events(
    events: DataFrame, batch_df: DataFrame, radius: int
) -> DataFrame:
    """Return events within ``radius`` time buckets (``QUOTE_TOLERANCE`` wide) of a batch event."""
    bucket = period_index("ts", QUOTE_TOLERANCE)
    batch_buckets = batch_df.select(*INSTRUMENT_KEY, bucket.alias("cell")).distinct()
    nearby_buckets = sequence(col("cell") - radius, col("cell") + radius)
    bucket_lookup = Lookup(
        batch_buckets.withColumn("cell", explode(nearby_buckets)),
        [*INSTRUMENT_KEY, "cell"],
    )
    return bucket_lookup.join(events.withColumn("cell", bucket), "left_semi")


def start_trade_checks_stream(
    trades: DataFrame,
    ticks: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that matches trades with ticks, updating checks as more quotes arrive."""
    spark = trades.sparkSession
    history = Table(spark, f"{folder}/events", merge=_distinct_by_hour)
    checks = _check_table(spark, folder)

    def check_trades(batch_df: DataFrame, batch_id: int) -> None:
        affected = candidates = batch_df
        if history.exists(before=batch_id):
            bounds = [
                shift_timestamp("ts", sign * 3 * QUOTE_TOLERANCE) for sign in (-1, 1)
            ]
            timestamps = batch_df.select(explode(array(*bounds)).alias("ts"))
            prior_events = prune_to_load_hours(
                history.read(before=batch_id), timestamps, "ts"
            )
            candidates = checkpoint(
                batch_df.unionByName(
                    _filter_nearby_events(prior_events, batch_df, 2).drop("cell")
                )
            )
            affected = checkpoint(_filter_nearby_events(candidates, batch_df, 1))
        affected_trades = affected.filter(isnotnull("price")).select(
            *MESSAGE_ROW_KEY, "ts", "price"
        )
        quotes = candidates.filter(isnotnull("bid")).select(
            *MESSAGE_ROW_KEY, "ts", "bid", "ask"
        )
        checks.append(check_against_quotes(affected_trades, quotes), batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        actions = [
            partial(action, batch_df, batch_id)
            for action in (history.append, check_trades)
        ]
        run_concurrently(batch_df.sparkSession, *actions)

    events = union_all(
        [filter_valid_trades(trades).drop("qty"), good_quotes(ticks, "bid", "ask")]
    )
    return for_each_load(
        events.withColumn("_hour", period_index("ts", HOUR)),
        folder,
        process_batch,
        trigger_interval,
    )


def current_trade_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per valid trade, with its quote matches so far."""
    return _check_table(spark, folder).read()
