"""Per-batch recorder metrics, persisted so that reports never need to scan a store."""

import json
import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from tapeworks.functions.times import micros_between, utc_date
from tapeworks.scaling.rows import union_all
from tapeworks.schemas import FEED_KEY, FEED_TYPES
from tapeworks.storage.folder import Folder
from tapeworks.storage.table import Table

# Identifies a subscription within one config version.
VERSION_KEY = ["edition", *FEED_KEY, "mode"]
COUNTS = ["n_frames", "n_stored", "n_rejected", "n_segments"]

_COUNTS_SCHEMA = """
    edition int, provider string, symbol string, feed_type string, mode string, day date,
    n_frames bigint, n_stored bigint, n_rejected bigint, n_segments bigint, last_seq bigint,
    last_segment struct<edition int, segment_no bigint, seq bigint>
"""
_LOAD_COUNTS = ["load_id", "n_frames", "n_rejected", "n_misfits"]
_LOAD_TIMES = ["oldest_recv_ts", "newest_recv_ts", "stored_ts"]


def merge_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate counts into one row per key."""
    return counts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in COUNTS],
        *[F.max(name).alias(name) for name in ("last_seq", "last_segment")],
    )


class SubscriptionCounts:
    """Tracks routed and stored row counts per subscription version and ``day`` of receipt."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, keys = spark, [*VERSION_KEY, "day"]
        self._table = Table(
            spark, f"{folder}/tallies", merge=lambda df: merge_counts(df, *keys)
        )

    def read(self) -> DataFrame:
        """Return the accumulated counts. A count is null if no rows contributed to it."""
        if self._table.exists():
            return self._table.read()
        return self._spark.createDataFrame([], _COUNTS_SCHEMA).limit(0)

    def add(
        self, routed: DataFrame, stored: Mapping[str, DataFrame], batch_id: int
    ) -> None:
        """Append counts of a batch's routed frames and the rows read back from each store table."""
        is_segment_start = col("segment_pos") == 0
        one = lit(1)
        raw = stored["raw"].withColumn("mode", lit("raw"))
        day = utc_date("recv_ts").alias("day")
        normalized_cols = {"mode": lit("normalized")}
        typed_cols = {**normalized_cols, "symbol": col("feed_symbol"), "n_stored": one}
        metric_dfs = [
            routed.withColumns({"n_frames": one, "last_seq": col("seq")}),
            raw.withColumns(
                {"n_stored": one, "n_segments": is_segment_start.cast("int")}
            ),
            stored["quarantine"].withColumns({**normalized_cols, "n_rejected": one}),
            *[
                stored[feed_type].withColumns(
                    {**typed_cols, "feed_type": lit(feed_type)}
                )
                for feed_type in FEED_TYPES
            ],
        ]
        selected_cols = {*VERSION_KEY, *COUNTS, "recv_ts", "last_seq"}
        combined = union_all(
            df.select(*filter(selected_cols.__contains__, df.columns))
            for df in metric_dfs
        )
        # max() on a struct requires a sort, so only each segment's first row feeds last_segment.
        sums = [F.sum(name).alias(name) for name in COUNTS]
        counts = combined.groupBy(*VERSION_KEY, day).agg(
            *sums, F.max("last_seq").alias("last_seq")
        )
        segment = struct("edition", "segment_no", "seq").alias("last_segment")
        segments = raw.filter(is_segment_start).select(*VERSION_KEY, day, segment)
        self._table.append(union_all([counts, segments]), batch_id)


class LoadJournal:
    """Stores one JSON line per micro-batch, with the metrics Spark observes while staging it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, f"{folder}/loads")

    @staticmethod
    def observe(routed: DataFrame) -> tuple[DataFrame, Observation]:
        """Attach an observation that collects metrics during the first action on the batch."""
        observation = Observation()
        target_table = col("shelf")
        metrics = [
            count("mode").alias("n_frames"),
            count_if(target_table == "quarantine").alias("n_rejected"),
            count_if(target_table == "misfits").alias("n_misfits"),
            unix_micros(F.min("recv_ts")).alias("oldest_recv_ts"),
            unix_micros(F.max("recv_ts")).alias("newest_recv_ts"),
        ]
        return routed.observe(observation, *metrics), observation

    def note(self, observation: Observation, batch_id: int) -> None:
        """Write the entry for a stored batch. A replayed batch keeps its original entry."""
        entry = {
            "load_id": batch_id,
            **observation.get,
            "stored_ts": time.time_ns() // 1000,
        }
        self._folder.settle(f"{batch_id:012d}.json", json.dumps(entry) + "\n")

    def read(self) -> DataFrame:
        """Return one row per batch. ``lag_us`` is its latest frame's receipt-to-storage latency."""
        schema = ", ".join(f"{name} bigint" for name in [*_LOAD_COUNTS, *_LOAD_TIMES])
        entries = self._spark.read.json(
            [self._folder.path] if self._folder.exists() else [], schema
        )
        batches = entries.withColumns(
            {name: timestamp_micros(name) for name in _LOAD_TIMES}
        )
        return batches.withColumn(
            "lag_us", micros_between("newest_recv_ts", "stored_ts")
        )
