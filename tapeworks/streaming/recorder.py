"""Ingest subscribed feeds from the landing folder into their stores and archives."""

import logging
from datetime import datetime, timezone
from functools import partial
from itertools import chain

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, regexp_extract
from pyspark.sql.streaming import StreamingQuery

from tapeworks.operators.frames import text_frames
from tapeworks.operators.log_events import format_log_line, strip_timestamp
from tapeworks.operators.segments import with_segment_position
from tapeworks.operators.subscriptions import validate_configs
from tapeworks.scaling.rows import union_all
from tapeworks.schemas import FEED_KEY
from tapeworks.session import checkpoint, run_concurrently
from tapeworks.sinks.archive import Archive, period_bounds
from tapeworks.sinks.destinations import (
    SingleStore,
    StorePerLocation,
    location_folder_name,
)
from tapeworks.sinks.stores import (
    LAYOUTS,
    filter_by_target_table,
    quarantine,
    route_messages,
    typed_table_builders,
    with_day,
)
from tapeworks.sources.landing import Landing, read_landing
from tapeworks.storage.scratch import staged
from tapeworks.storage.table import Table
from tapeworks.streaming.editions import SubscriptionHistory, explode_modes
from tapeworks.streaming.loads import FRAME_DEDUPLICATOR, for_each_load
from tapeworks.streaming.progress import ProgressJournal
from tapeworks.streaming.segments import MessageCounter
from tapeworks.streaming.tallies import (
    COUNTS,
    VERSION_KEY,
    LoadJournal,
    SubscriptionCounts,
    merge_counts,
)

_log = logging.getLogger(__name__)

_SUBSCRIPTION_KEY = [*FEED_KEY, "mode"]


class Recorder:
    """Records feeds into one output folder and reports on the stored data.

    ``raw`` subscriptions are written verbatim to the raw store, in segments of their buffer size.
    ``normalized`` subscriptions are written to the typed tables or quarantined. Unsubscribed frames
    are dropped. With ``by_destination``, each ``db_location`` gets its own store and each
    ``log_location`` its own log.

    Configs may change between runs or while recording. Each stored row carries the config version
    (``edition``) that routed it and is never moved or stored again. A feed's segment numbering
    continues as long as its store and ``threshold`` are unchanged.

    Attributes:
        history: the version history of subscriptions and their settings.
        archive: the closed periods compacted by ``archive_closed_periods``.
        journal: row counts, reject counts and lag for each micro-batch.
        misfits: malformed input lines that could not be parsed as frames.
        invalid_configs: the most recently rejected configs, with their validation results.
        log_folder: the recorder's lifecycle log, in the collectors' format with UTC timestamps.
    """

    def __init__(
        self, spark: SparkSession, folder: str, by_destination: bool = False
    ) -> None:
        self._spark, self._folder = spark, folder
        self._places = ["place"] if by_destination else []
        self._layout = [*self._places, *chain(*LAYOUTS["raw"])]
        self._stores = (StorePerLocation if by_destination else SingleStore)(
            spark, folder
        )
        self.history = SubscriptionHistory(spark, folder)
        self.archive = Archive(spark, f"{folder}/archive")
        self.journal = LoadJournal(spark, folder)
        self.misfits = quarantine(spark, f"{folder}/misfits")
        self.invalid_configs = Table(spark, f"{folder}/invalid_configs")
        self.log_folder = f"{folder}/log"
        self._counter = MessageCounter(
            spark, folder, [*FEED_KEY, "threshold", *self._places]
        )
        self._tallies = SubscriptionCounts(spark, folder)
        self._progress = ProgressJournal(spark, folder)

    def configure(
        self,
        configs: DataFrame,
        capabilities: DataFrame,
        effective_from: datetime | None = None,
    ) -> None:
        """Validate and activate a config version, then log the start of its subscriptions.

        It applies to frames received from ``effective_from`` on, or by default to all unrecorded
        frames. A recorder running on this folder, in any session, picks it up in its next batch.
        """
        _, config_version = run_concurrently(
            self._spark,
            partial(self._report_invalid, validate_configs(configs, capabilities)),
            partial(self.history.adopt, configs, capabilities, effective_from),
        )
        if self._places:
            self._stores.open(self._locations())
        self.announce("INFO", "started", config_version)

    def start(
        self, landing: Landing, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start recording a landing stream using the active configs."""
        return for_each_load(landing.rows, self._folder, self._record, trigger_interval)

    def run(self, landing: Landing, trigger_interval: str | None = None) -> None:
        """Record the available data and stop, or run until stopped with ``trigger_interval``."""
        query = self.start(landing, trigger_interval)
        try:
            with self._progress.following(recorder=query):
                query.awaitTermination()
        except StreamingQueryException as error:
            self.announce("ERROR", str(error).splitlines()[0])
            raise
        finally:
            query.stop()
            self.announce("INFO", "stopped")

    def archive_closed_periods(self, frames: DataFrame, as_of: datetime) -> None:
        """Archive each landed frame once, using the bucket and schedule of its config version."""
        subscribed = self.history.keep(text_frames(frames), "bucket", "schedule")
        self.archive.add_closed_periods(subscribed, as_of)

    def announce(
        self, level: str, message: str, config_version: int | None = None
    ) -> None:
        """Write a log line for each subscription in a config version (the latest by default)."""
        line = format_log_line(datetime.now(timezone.utc), level, message)
        lines = self._with_log_places(config_version).select(
            line.alias("line"), *self._places
        )
        if self._places:
            num_partitions = self._spark.sparkContext.defaultParallelism
            lines = lines.repartitionByRange(num_partitions, "place", "line")
        lines.write.partitionBy(self._places).mode("append").text(self.log_folder)

    def store_folders(self) -> dict[str, str]:
        """Map each ``db_location`` in any config version to its store folder."""
        resolve_folder = (
            self._stores.folder_of if self._places else lambda _: self._folder
        )
        return {
            location: resolve_folder(folder_name)
            for location, folder_name in self._locations()
        }

    def report(self) -> DataFrame:
        """Return frame, stored and rejected counts per subscription in the latest configs."""
        counts = merge_counts(self._tallies.read(), *_SUBSCRIPTION_KEY)
        summary = (
            self.history.subscriptions()
            .join(counts, _SUBSCRIPTION_KEY, "left")
            .fillna(0, COUNTS)
        )
        return summary.select(
            *_SUBSCRIPTION_KEY, "n_frames", "last_seq", "n_stored", "n_rejected"
        )

    def loads(self) -> DataFrame:
        """Return the journal, with ``started_ts`` and ``duration_ms`` if ``run`` captured them."""
        timings = self._progress.read().select("load_id", "started_ts", "duration_ms")
        return self.journal.read().join(timings, "load_id", "left")

    def destinations(self) -> DataFrame:
        """Return each subscription's current destination, counts there and startup log status."""
        destination_key = [*_SUBSCRIPTION_KEY, "db_location"]
        folder_name = regexp_extract(
            "_metadata.file_path", r"/place=([^/]+)/[^/]+\z", 1
        )
        log = self._spark.read.text(self.log_folder, recursiveFileLookup=True)
        entries = log.select(
            folder_name.alias("place"), strip_timestamp("value").alias("entry")
        )
        entry_counts = entries.groupBy(*self._places, "entry").count()
        start_entry = strip_timestamp(
            format_log_line(datetime.now(timezone.utc), "INFO", "started")
        )
        return (
            self._with_log_places()
            .join(
                merge_counts(self._tallies_with_settings(), *destination_key),
                destination_key,
                "left",
            )
            .fillna(0, COUNTS)
            .withColumn("entry", start_entry)
            .join(entry_counts, [*self._places, "entry"], "left")
            .select(
                *_SUBSCRIPTION_KEY,
                *["config_id", "db_location", "log_location", "n_stored", "n_segments"],
                col("last_segment.seq").alias("last_segment_seq"),
                isnotnull("count").alias("logged"),
            )
        )

    def periods(self) -> DataFrame:
        """Return settings and counts per config version, subscription and archive period."""
        period_key = ["edition", *FEED_KEY, "period_start"]
        group_cols = [
            *VERSION_KEY,
            "period_start",
            "config_id",
            "db_location",
            "bucket",
            "schedule",
        ]
        daily_counts = self._tallies_with_settings().withColumns(
            period_bounds(col("day"))
        )
        archived = self.archive.manifest("edition").select(*period_key, "n_messages")
        return (
            merge_counts(daily_counts, *group_cols)
            .join(archived, period_key, "left")
            .fillna(0, [*COUNTS, "n_messages"])
            .select(
                *group_cols,
                "n_frames",
                "n_stored",
                col("n_messages").alias("n_archived"),
            )
        )

    def _locations(self) -> list[tuple[str, str]]:
        locations = self.history.versions().select("db_location").distinct()
        return locations.select("*", location_folder_name("db_location")).collect()

    def _with_log_places(self, config_version: int | None = None) -> DataFrame:
        return self.history.subscriptions(config_version).withColumn(
            "place", location_folder_name("log_location")
        )

    def _tallies_with_settings(self) -> DataFrame:
        return self._tallies.read().join(self.history.versions(), VERSION_KEY)

    def _report_invalid(self, validated: DataFrame) -> None:
        n_invalid = self.invalid_configs.replace(
            validated.filter(col("verdict") != "valid")
        ).count()
        if n_invalid:
            _log.warning(
                "skipping %d invalid configs, see %s",
                n_invalid,
                self.invalid_configs.path,
            )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Route and decode a batch's new frames, then stage them once, partitioned by target table.

        Rows are staged in the stores' sort order so that table writers avoid another shuffle.
        """
        batch = Landing(batch_df)
        setting_cols = ["modes", "threshold", *self._places]
        batch_summary = checkpoint(
            FRAME_DEDUPLICATOR.outline(batch_df.select("fits", "frame.*"), "fits")
        )
        subscribed = with_day(
            self.history.keep(
                text_frames(batch.frames), *setting_cols, load_id=batch_id
            )
        )
        deduplicated = FRAME_DEDUPLICATOR.unseen_in_ranges(
            subscribed, batch_summary, self._layout, self._folder, batch_id
        )
        routed = route_messages(
            explode_modes(deduplicated), verbatim=col("mode") == "raw"
        )
        has_malformed = not batch_summary.filter("NOT fits").isEmpty()
        malformed = batch.misfits.filter(lit(has_malformed)).withColumn(
            "shelf", lit("misfits")
        )
        observed, observation = self.journal.observe(union_all([routed, malformed]))
        with staged(observed, ["shelf"]) as staged_df:
            frames = staged_df.filter(col("shelf") != "misfits")
            malformed = filter_by_target_table(staged_df, "misfits").select(
                *batch.misfits.columns
            )
            run_concurrently(
                batch_df.sparkSession,
                partial(self._store, frames, batch_id),
                partial(
                    self._counter.count, filter_by_target_table(frames, "raw"), batch_id
                ),
                partial(FRAME_DEDUPLICATOR.note, frames, self._folder, batch_id),
                partial(self.misfits.append, malformed, batch_id),
            )
        self.journal.note(observation, batch_id)

    def _store(self, frames: DataFrame, batch_id: int) -> None:
        passthrough_cols = ["edition", *self._places]
        numbered = self._counter.number_in_ranges(
            filter_by_target_table(frames, "raw"), batch_id, self._layout
        )
        segmented = with_segment_position(numbered)
        raw_cols = [
            *FEED_KEY,
            "seq",
            "recv_ts",
            "raw",
            "threshold",
            "segment_no",
            "segment_pos",
        ]
        builders = {
            "raw": lambda: with_day(segmented.select(*raw_cols, *passthrough_cols)),
            **typed_table_builders(frames, *passthrough_cols),
        }

        def write_table(name: str) -> DataFrame:
            return self._stores.append(name, builders[name](), batch_id, in_ranges=True)

        stored = run_concurrently(
            frames.sparkSession, *[partial(write_table, name) for name in builders]
        )
        self._tallies.add(frames, dict(zip(builders, stored)), batch_id)


def record_feeds(
    configs: DataFrame,
    capabilities: DataFrame,
    input_folder: str,
    output_folder: str,
    input_format: str = "parquet",
    trigger_interval: str | None = None,
) -> DataFrame:
    """Record the data available in the input folder and return the recorder's report.

    If ``trigger_interval`` is set, keep recording until the stream is stopped.
    """
    recorder = Recorder(configs.sparkSession, output_folder)
    landing = read_landing(
        configs.sparkSession, input_folder, input_format, stream=True
    )
    recorder.configure(configs, capabilities)
    recorder.run(landing, trigger_interval)
    return recorder.report()


def record_config_version(
    configs: DataFrame,
    capabilities: DataFrame,
    input_folder: str,
    output_folder: str,
    effective_from: datetime | None,
    as_of: datetime,
) -> DataFrame:
    """Restart with configs active from ``effective_from``; record, archive and report by period."""
    spark = configs.sparkSession
    recorder = Recorder(spark, output_folder, by_destination=True)
    recorder.configure(configs, capabilities, effective_from)
    landed = read_landing(spark, input_folder, "parquet")
    run_concurrently(
        spark,
        partial(
            recorder.run, read_landing(spark, input_folder, "parquet", stream=True)
        ),
        partial(recorder.archive_closed_periods, landed.frames, as_of),
    )
    return recorder.periods()
