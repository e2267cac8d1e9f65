"""Parquet archive of each feed's closed daily, weekly or monthly periods.

Messages are stored under ``frames/bucket=<bucket>/period_start=<date>/pack=<pack>``, so each bucket
folder can be synced directly to cold storage. A run appends one *pack* (a subpartition) to each
period with new messages. When late messages leave a period with many small packs, they are
compacted into one. Storage is append-only, and the manifest tracks which packs are active.
"""

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    lit,
    octet_length,
    sequence,
    trunc,
    weekday,
    when,
)

from tapeworks.functions.times import MICROSECOND, instant, utc_date
from tapeworks.scaling.bitmaps import (
    build_bitmaps,
    new_bit_count,
    range_partition_new_rows,
    with_existing_bits,
)
from tapeworks.scaling.lookup import Lookup
from tapeworks.scaling.rows import union_all
from tapeworks.schemas import FEED_KEY, TABLE_SCHEMAS
from tapeworks.session import FILE_BYTES, checkpoint
from tapeworks.sinks.stores import with_day
from tapeworks.storage.folder import Folder
from tapeworks.storage.growing import (
    append_missing_rows,
    append_rows,
    build_partition_filter,
)
from tapeworks.storage.table import Table

# Maximum number of packs below the target file size in a period partition before it is compacted.
MAX_SMALL_PACKS = 4

_FRAME_KEY = [*FEED_KEY, "seq"]
_PARTITION_COLUMNS = ["bucket", "period_start"]
_PACK_KEY = [*_PARTITION_COLUMNS, "pack"]
_PERIOD_KEY = [*FEED_KEY, "period_start", "period_end", "bucket", "schedule"]
_MANIFEST_KEY = [*_PERIOD_KEY, "edition", "pack"]
_MANIFEST_AGGREGATES = {
    "n_messages": F.sum,
    "first_seq": F.min,
    "last_seq": F.max,
    "raw_bytes": F.sum,
}
_ARCHIVE_SCHEMA = f"""
    {TABLE_SCHEMAS["frames"]}, raw_bytes int, edition int, schedule string, period_end date,
    bucket string, period_start date, pack string
"""


class CorruptArchiveError(Exception):
    """Raised when an archived period does not match the manifest."""


def period_bounds(day: Column) -> dict[str, Column]:
    """Return the start and exclusive end of the period containing ``day``, per ``schedule``."""
    schedule = col("schedule")
    monday = date_sub(day, weekday(day))
    first_of_month = trunc(day, "month")
    periods = {
        "daily": (day, date_add(day, 1)),
        "weekly": (monday, date_add(monday, 7)),
        "monthly": (first_of_month, add_months(first_of_month, 1)),
    }
    return {
        column: coalesce(
            *[when(schedule == name, bounds[i]) for name, bounds in periods.items()]
        )
        for i, column in enumerate(["period_start", "period_end"])
    }


class Archive:
    """A message archive and its manifest, stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._frames = Folder(spark, f"{folder}/frames")
        self._entries = Table(spark, f"{folder}/manifest", merge=_merge_entries)

    def add_closed_periods(self, messages: DataFrame, as_of: datetime) -> None:
        """Archive the messages whose period ends at or before ``as_of``.

        Messages need a ``bucket`` and a ``schedule``; ``edition`` is optional. Messages already
        archived under any bucket or schedule are skipped. Late messages are therefore added to
        their period, config changes create no duplicates, and an interrupted run is completed by
        the next one. Packs that cannot contain any of the messages are not read.
        """
        version = self._entries.parts.next_load()
        pack_columns = {**period_bounds(utc_date("recv_ts")), "pack": lit(str(version))}
        eligible = messages.withColumns(
            {**pack_columns, "raw_bytes": octet_length("raw")}
        )
        eligible = eligible.filter(col("period_end") <= utc_date(instant(as_of)))
        append_rows(
            self._missing(eligible, str(version)),
            self._frames.path,
            _PACK_KEY,
            _FRAME_KEY,
            in_ranges=True,
        )
        self._entries.append(_build_manifest_entries(self._pack(str(version))), version)
        if version >= MAX_SMALL_PACKS:
            self._repack(version + 1)

    def manifest(self, *extra_keys: str) -> DataFrame:
        """Return one row per feed and archived period, optionally per ``edition`` or ``pack``."""
        aggregates = [
            agg_func(name).alias(name)
            for name, agg_func in _MANIFEST_AGGREGATES.items()
        ]
        return self._in_force().groupBy(*_PERIOD_KEY, *extra_keys).agg(*aggregates)

    def obsolete_packs(self) -> DataFrame:
        """Return the packs superseded by compaction, whose folders a retention job may delete."""
        return self._entries.read().filter("is_repacked").select(*_PACK_KEY).distinct()

    def restore(self, start: datetime, end: datetime, data_dir: str) -> DataFrame:
        """Copy the frames received in ``[start, end)`` to the ``frames`` table in ``data_dir``.

        Every period that overlaps the range is first validated against the manifest. Previously
        restored frames are not duplicated. Returns all restored frames with bucket and period.
        """
        first_day = utc_date(instant(start))
        last_day = utc_date(instant(end - MICROSECOND))
        overlaps = (col("period_start") <= last_day) & (col("period_end") > first_day)
        frames = self._verified(self._in_force().filter(overlaps), overlaps)
        recv_ts = col("recv_ts")
        frames_in_range = frames.filter(
            (recv_ts >= instant(start)) & (recv_ts < instant(end))
        ).select(
            *_FRAME_KEY,
            "recv_ts",
            lit("text").alias("frame_kind"),
            "raw",
            *_PARTITION_COLUMNS,
        )
        restored = append_missing_rows(
            with_day(frames_in_range), f"{data_dir}/frames.parquet", _FRAME_KEY, ["day"]
        )
        return restored.drop("day")

    def _in_force(self) -> DataFrame:
        return self._entries.read().filter("NOT is_repacked")

    def _all_rows(self) -> DataFrame:
        """Read all frames, restoring empty bucket names, which Spark reads back as null."""
        return (
            self._spark.read.schema(_ARCHIVE_SCHEMA)
            .parquet(self._frames.path)
            .fillna("", "bucket")
        )

    def _pack(self, name: str) -> DataFrame:
        return self._all_rows().filter(col("pack") == name)

    def _packs_of(self, entries: DataFrame) -> DataFrame:
        packs = Lookup(entries.select(*_PACK_KEY).distinct(), _PACK_KEY)
        return packs.join(
            self._all_rows().filter(build_partition_filter(packs.table, _PACK_KEY)),
            "left_semi",
        )

    def _missing(self, messages: DataFrame, uncommitted_pack: str) -> DataFrame:
        """Return the messages not yet archived, range-partitioned to match the archive layout."""
        bitmaps = checkpoint(
            build_bitmaps(
                with_day(messages), [*_PARTITION_COLUMNS, *FEED_KEY, "day"], "seq"
            )
        )
        if self._frames.exists():
            existing_bitmaps = build_bitmaps(
                self._possible_copies(bitmaps, uncommitted_pack), FEED_KEY, "seq"
            )
            bitmaps = checkpoint(
                with_existing_bits(bitmaps, existing_bitmaps, FEED_KEY)
            )
            has_new_messages = build_partition_filter(
                bitmaps.filter(new_bit_count() > 0), _PARTITION_COLUMNS
            )
            messages = messages.filter(has_new_messages)
            bitmaps = bitmaps.filter(has_new_messages)
        else:
            bitmaps = with_existing_bits(bitmaps, None, FEED_KEY)
        return range_partition_new_rows(
            messages, bitmaps, FEED_KEY, "seq", [*_PARTITION_COLUMNS, *_FRAME_KEY]
        )

    def _possible_copies(self, bitmaps: DataFrame, uncommitted_pack: str) -> DataFrame:
        """Return frame keys from an interrupted run and from packs overlapping the bitmap ranges."""
        candidates = [self._pack(uncommitted_pack)]
        if self._entries.exists():
            bounds = F.min("_low").alias("low"), F.max("_high").alias("high")
            ranges = bitmaps.groupBy(*FEED_KEY, "day").agg(*bounds)
            days = explode(sequence("period_start", date_sub("period_end", 1)))
            matched_entries = (
                self._in_force()
                .withColumn("day", days)
                .join(ranges, [*FEED_KEY, "day"])
            )
            candidates.append(
                self._packs_of(
                    matched_entries.filter("first_seq <= high AND low <= last_seq")
                )
            )
        return union_all(candidates).select(*_FRAME_KEY)

    def _verified(self, entries: DataFrame, predicate: Column) -> DataFrame:
        """Read the entries' packs filtered by ``predicate``, and validate against the entries."""
        frames = self._packs_of(entries).filter(predicate)
        frames = frames.withColumn("raw_bytes", octet_length("raw"))
        expected_and_actual = entries.unionByName(_build_manifest_entries(frames))
        unmatched = (
            expected_and_actual.groupBy(*_MANIFEST_KEY, *_MANIFEST_AGGREGATES)
            .count()
            .filter("count = 1")
        )
        if period := unmatched.select(*_PERIOD_KEY).orderBy(*_PERIOD_KEY).first():
            period_label = ", ".join(
                f"{name}={value}" for name, value in period.asDict().items()
            )
            error_message = f"this period differs from the manifest of {self._folder}: {period_label}"
            raise CorruptArchiveError(error_message)
        return frames

    def _repack(self, version: int) -> None:
        """Compact small packs in partitions with too many. One commit swaps old packs for new."""
        sizes = (
            self._in_force().groupBy(*_PACK_KEY).agg(F.sum("raw_bytes").alias("size"))
        )
        packs_to_compact = (
            sizes.filter(col("size") < FILE_BYTES.get(self._spark))
            .withColumn(
                "n_small", count("*").over(Window.partitionBy(*_PARTITION_COLUMNS))
            )
            .filter(col("n_small") > MAX_SMALL_PACKS)
        )
        old_entries = checkpoint(
            self._in_force().join(packs_to_compact, _PACK_KEY, "left_semi")
        )
        if old_entries.isEmpty():
            return
        pack_name = f"{version}-{uuid.uuid4().hex[:12]}"
        frames = self._verified(old_entries, lit(True)).drop("frame_kind")
        append_rows(
            frames.withColumn("pack", lit(pack_name)),
            self._frames.path,
            _PACK_KEY,
            _FRAME_KEY,
        )
        tombstones = old_entries.withColumn("is_repacked", lit(True))
        self._entries.append(
            tombstones.unionByName(_build_manifest_entries(self._pack(pack_name))),
            version,
        )


def _build_manifest_entries(frames: DataFrame) -> DataFrame:
    return frames.groupBy(*_MANIFEST_KEY).agg(
        count("*").alias("n_messages"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.sum("raw_bytes").alias("raw_bytes"),
        lit(False).alias("is_repacked"),
    )


def _merge_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*_MANIFEST_KEY, *_MANIFEST_AGGREGATES).agg(
        bool_or("is_repacked").alias("is_repacked")
    )
