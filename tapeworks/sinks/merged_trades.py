"""A merge-on-read trades table, where the cost of an upsert scales with the affected rows.

Each merge appends only its own rows, partitioned by day, and readers filter out the few that a
later merge superseded. A small index of sequence number ranges per instrument and day lets a merge
prune the partitions it reads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tapeworks.functions.times import utc_date
from tapeworks.operators.revisions import merge_trade_rows
from tapeworks.schemas import INSTRUMENT_KEY, MESSAGE_ROW_KEY
from tapeworks.session import checkpoint
from tapeworks.storage.growing import build_partition_filter
from tapeworks.storage.table import Table

_VALUES = ["msg_type", "ts", "price", "qty"]


class MergedTrades:
    """The merged trades table and its index under an output folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._versions = Table(
            spark, f"{folder}/trades", ["day"], [*INSTRUMENT_KEY, "seq"]
        )
        self._index = Table(spark, f"{folder}/index", merge=_merge_daily_ranges)

    def merge(self, stored: DataFrame, landed: DataFrame) -> None:
        """Insert the stored trades that are not yet in the table, and upsert the landed trades.

        The index is written first, so a failure after that only makes the next merge read more.
        """
        incoming = stored.select(*MESSAGE_ROW_KEY, "ts").union(
            landed.select(*MESSAGE_ROW_KEY, "ts")
        )
        range_columns = {"day": utc_date("ts"), "low": col("seq"), "high": col("seq")}
        version = self._index.parts.next_load()
        ranges = checkpoint(_merge_daily_ranges(incoming.withColumns(range_columns)))
        if self._versions.exists():
            existing = _get_latest_versions(
                self._versions.read().filter(self._days_meeting(ranges))
            )
            matched = existing.join(landed, MESSAGE_ROW_KEY, "left_semi").select(
                *stored.columns
            )
            stored = stored.join(existing, MESSAGE_ROW_KEY, "left_anti").unionByName(
                matched
            )
        self._index.append(ranges, version)
        metadata_columns = {"day": utc_date("ts"), "version": lit(version)}
        self._versions.append(
            merge_trade_rows(stored, landed).withColumns(metadata_columns), version
        )

    def read(self) -> DataFrame:
        """Return one row per trade, with the ``action`` that the latest merge applied to it."""
        in_latest_merge = col("version") == self._versions.parts.newest().last
        action = when(in_latest_merge, col("action")).otherwise("kept").alias("action")
        return _get_latest_versions(self._versions.read()).select(
            *MESSAGE_ROW_KEY, *_VALUES, action
        )

    def _days_meeting(self, ranges: DataFrame) -> Column:
        seq_bounds = ranges.groupBy(*INSTRUMENT_KEY).agg(
            F.min("low").alias("first"), F.max("high").alias("last")
        )
        overlapping = (
            self._index.read()
            .join(seq_bounds, INSTRUMENT_KEY)
            .filter("low <= last AND first <= high")
        )
        return build_partition_filter(overlapping, ["day"])


def _merge_daily_ranges(ranges: DataFrame) -> DataFrame:
    low = F.min("low").alias("low")
    high = F.max("high").alias("high")
    return ranges.groupBy(*INSTRUMENT_KEY, "day").agg(low, high)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Drop rows superseded by a later merge. Trades have few versions, so there is no key skew."""
    matched = versions.filter(col("action").isin("updated", "unchanged"))
    latest = matched.groupBy(*MESSAGE_ROW_KEY).agg(F.max("version").alias("last"))
    return versions.join(latest, MESSAGE_ROW_KEY, "left").filter(
        "last IS NULL OR version = last"
    )
