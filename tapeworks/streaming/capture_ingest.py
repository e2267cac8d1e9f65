"""Ingest capture files as collectors flush them, storing each capture's messages exactly once.

A *capture* is identified by provider, file name and content hash. Copies in other folders count as
additional files of the same capture. A partially written file is treated as a corrupt capture until
it grows. It is then reassigned to the capture matching its new content, and the corrupt capture is
retracted.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    octet_length,
    posexplode,
    struct,
    timestamp_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tapeworks.functions.times import HOUR, period_index
from tapeworks.scaling.rows import union_all
from tapeworks.schemas import FEED_KEY, FEED_TYPES
from tapeworks.session import checkpoint, run_concurrently
from tapeworks.sinks.destinations import SingleStore
from tapeworks.sinks.stores import (
    filter_by_target_table,
    route_messages,
    typed_table_builders,
    with_day,
)
from tapeworks.sources.captures import CaptureFolder, SymbolResolver, decode_captures
from tapeworks.storage.scratch import staged
from tapeworks.storage.table import Table
from tapeworks.streaming.loads import for_each_load, prune_to_load_hours

CAPTURE_KEY = ["provider", "file_name", "sha256"]

_FILE_KEY = ["provider", "file_path"]
_METADATA_COLUMNS = ["status", "symbol", "feed_type", "recv_ts"]
_COUNTS = ["n_messages", "raw_bytes", "n_records", "n_rejected"]


class CaptureIngest:
    """Ingests capture files into the raw store and typed tables under an output folder.

    Stored rows include their capture key, and ``seq`` is the message's zero-based position in the
    capture. Rejected messages are quarantined. File metadata is keyed by the hour in the file name,
    so a batch reads only the hours it covers. Each output folder takes its input from either a
    stream of files or a single watched folder.

    Args:
        known_symbols: a ``symbol`` column used to restore the slash omitted from file names.
    """

    def __init__(
        self, spark: SparkSession, folder: str, known_symbols: DataFrame
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._store = SingleStore(spark, folder)
        self._spellings = SymbolResolver(known_symbols)
        self._arrivals = Table(spark, f"{folder}/arrivals")
        self._files = Table(spark, f"{folder}/files", merge=_get_latest_file_states)
        self._captures = Table(spark, f"{folder}/captures", merge=_add_up)

    def start(self, files: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start ingesting a stream of ``file_path``, ``provider`` and ``file_bytes``, in any order."""
        return for_each_load(files, self._folder, self._ingest, every)

    def poll(self, source_folder: str, provider: Column | str) -> None:
        """Ingest files that are new or have changed size, without opening any others.

        The file listing is persisted first, so an interrupted poll is retried with the same files
        and sizes before the folder is listed again.
        """
        source = CaptureFolder(self._spark, source_folder)

        def ingest_arrivals(load_id: int) -> None:
            self._ingest(
                source.read(self._arrivals.read_last_load(), provider), load_id
            )

        if (
            load_id := self._arrivals.parts.next_load()
        ) > self._captures.parts.next_load():
            ingest_arrivals(load_id - 1)
        pending_files = source.list_files()
        if load_id:
            pending_files = checkpoint(
                pending_files.join(
                    self._arrivals.read(), pending_files.columns, "left_anti"
                )
            )
        if not (load_id and pending_files.isEmpty()):
            self._arrivals.append(pending_files, load_id)
            ingest_arrivals(load_id)

    def watch(
        self, source_folder: str, provider: Column | str, every: str
    ) -> StreamingQuery:
        """Start polling a folder at an interval such as "30 seconds"."""
        rate_stream = self._spark.readStream.format("rate").load()
        return for_each_load(
            rate_stream,
            self._folder,
            lambda *_: self.poll(source_folder, provider),
            every,
        )

    def captures(self) -> DataFrame:
        """Return one row per capture with its file count, status and ingestion counts."""
        captures = self._captures.read().filter("n_files > 0 OR status = 'imported'")
        return captures.fillna(0, _COUNTS).select(
            *CAPTURE_KEY, "n_files", *_METADATA_COLUMNS, *_COUNTS
        )

    def quarantined_files(self) -> DataFrame:
        """Return the files whose latest version failed to import, with the ``reason``."""
        return (
            self._files.read()
            .filter(isnotnull("reason"))
            .select(*_FILE_KEY, "sha256", "reason")
        )

    def _ingest(self, files: DataFrame, load_id: int) -> None:
        flush_ts = coalesce("recv_ts", timestamp_micros(lit(0)))
        decoded = decode_captures(files).withColumns(
            {"flushed": flush_ts, "load_id": lit(load_id)}
        )
        with staged(
            decoded.withColumn("_hour", period_index("flushed", HOUR))
        ) as batch:
            batch = self._spellings.restore(batch)
            file_states = checkpoint(
                _get_latest_file_states(batch.withColumns(_file_metadata_columns()))
            )
            new_captures = batch.filter(isnull("reason")).dropDuplicates(CAPTURE_KEY)
            changes = [file_states.withColumn("n_files", lit(1))]
            if load_id:
                known_files, known_captures = (
                    prune_to_load_hours(table.read(before=load_id), batch, "flushed")
                    for table in (self._files, self._captures)
                )
                new_captures = new_captures.join(
                    known_captures, CAPTURE_KEY, "left_anti"
                )
                changes.append(_retract_previous_captures(known_files, file_states))
            changes += self._import(new_captures, load_id)
        self._files.append(file_states, load_id)
        self._captures.append(union_all(changes), load_id)

    def _import(self, captures: DataFrame, load_id: int) -> list[DataFrame]:
        """Write the captures' messages and records, and return the stored rows' keys and counts."""
        lineage_columns = ["file_name", "sha256"]
        messages = captures.select(
            *FEED_KEY,
            "recv_ts",
            *lineage_columns,
            posexplode("messages").alias("seq", "raw"),
        )
        message_copies = messages.withColumn("verbatim", explode(lit([True, False])))
        routed = route_messages(
            message_copies.withColumn("seq", col("seq").cast("long")), col("verbatim")
        )
        with staged(routed, ["shelf"]) as staged_rows:
            table_builders = {
                "raw": lambda: with_day(
                    filter_by_target_table(staged_rows, "raw").select(*messages.columns)
                ),
                **typed_table_builders(staged_rows, *lineage_columns),
            }
            count_columns = {
                "raw": {"n_messages": lit(1), "raw_bytes": octet_length("raw")},
                "quarantine": {"n_rejected": lit(1)},
                **dict.fromkeys(FEED_TYPES, {"n_records": lit(1)}),
            }

            def write_table(name: str) -> DataFrame:
                stats_columns = {
                    **count_columns[name],
                    "_hour": period_index("recv_ts", HOUR),
                }
                stored = self._store.append(name, table_builders[name](), load_id)
                return stored.withColumns(stats_columns).select(
                    *CAPTURE_KEY, *stats_columns
                )

            return run_concurrently(
                captures.sparkSession,
                *[partial(write_table, name) for name in table_builders],
            )


def _file_metadata_columns() -> dict[str, Column]:
    """Build columns for a file's status and, if it is valid, the metadata parsed from its name."""
    reason = col("reason")
    status = when(reason.isNull(), "imported").when(reason == "bad_name", reason)
    parsed_columns = {
        name: when(reason.isNull(), col(name)) for name in _METADATA_COLUMNS[1:]
    }
    return {"status": status.otherwise("bad_content"), **parsed_columns}


def _retract_previous_captures(
    previous_files: DataFrame, current_files: DataFrame
) -> DataFrame:
    """Return rows that decrement ``n_files`` for each reprocessed file's previous capture."""
    return previous_files.join(current_files, _FILE_KEY, "left_semi").withColumn(
        "n_files", lit(-1)
    )


def _get_latest_file_states(files: DataFrame) -> DataFrame:
    """Return each file's latest state, preferring a valid state to a corrupt one within a batch."""
    state = struct("load_id", "file_name", "sha256", "reason", *_METADATA_COLUMNS)
    latest_state = max_by(state, struct("load_id", isnull("reason"), "sha256")).alias(
        "last"
    )
    return (
        files.groupBy("_hour", *_FILE_KEY)
        .agg(latest_state)
        .select("_hour", *_FILE_KEY, "last.*")
    )


def _add_up(changes: DataFrame) -> DataFrame:
    return changes.groupBy("_hour", *CAPTURE_KEY).agg(
        *[F.max(name).alias(name) for name in _METADATA_COLUMNS],
        *[F.sum(name).alias(name) for name in ("n_files", *_COUNTS)],
    )
