"""Jobs that write stores, archives and exports, then read the output back to report on it."""

import uuid
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    octet_length,
)

from tapeworks.functions.times import instant
from tapeworks.operators.config_changes import with_message_counts
from tapeworks.operators.decode import (
    validate_feed,
    filter_matching_symbols,
    extract_records,
)
from tapeworks.operators.frames import filter_raw_feed
from tapeworks.operators.segments import place_in_segments
from tapeworks.operators.subscriptions import DEFAULT_CAPACITY, DEFAULT_TRIGGER
from tapeworks.scaling.rows import union_all
from tapeworks.schemas import FEED_KEY, INSTRUMENT_KEY, MESSAGE_ROW_KEY, STORED_TABLES
from tapeworks.session import (
    resolve_output_folder,
    run_concurrently,
    get_shuffle_partitions,
)
from tapeworks.sinks.archive import Archive
from tapeworks.sinks.captures import write_captures
from tapeworks.sinks.catalog_tables import BUCKET_KEY, CatalogTables
from tapeworks.sinks.history import append_history, keep_rejects
from tapeworks.sinks.merged_trades import MergedTrades
from tapeworks.sinks.stores import TypedTables, quarantine, raw_store, with_day
from tapeworks.sinks.text_export import export_text
from tapeworks.sources import captures
from tapeworks.sources.configs import read_config_files, read_subscriptions
from tapeworks.sources.landing import read_landing
from tapeworks.sources.tables import (
    read_messages,
    read_table,
    stream_table,
    table_files,
    unread_rows,
)
from tapeworks.storage.scratch import staged
from tapeworks.storage.table import Table
from tapeworks.streaming.capture_ingest import CaptureIngest
from tapeworks.streaming.editions import SubscriptionHistory
from tapeworks.streaming.recorder import Recorder, record_config_version, record_feeds

# Fixed defaults instead of wall-clock times keep runs reproducible. Override them for your data.
ARCHIVE_AS_OF = datetime(2025, 4, 1)
RESTORE_START = datetime(2025, 3, 30, 12)
RESTORE_END = datetime(2025, 3, 31, 12)


def _read_configs(
    spark: SparkSession, data_dir: str, config_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read feed configs (from YAML files if given, else their table) and provider capabilities."""
    capabilities = read_table(spark, data_dir, "capabilities")
    if config_dir:
        return read_config_files(spark, config_dir), capabilities
    return read_table(spark, data_dir, "feed_configs"), capabilities


def _read_configured_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    configs = read_table(spark, data_dir, "feed_configs")
    return configs.select(explode("symbols.symbol").alias("symbol"))


def _validate_capture_source(capture_dir: str | None, provider: str | None) -> None:
    if bool(capture_dir) != bool(provider):
        raise ValueError("give both a capture folder and its provider, or neither")


def run_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config_dir: str | None = None,
    json_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run the recorder end to end and summarize the stored data per subscription.

    Reads configs and frames from the input tables, or from YAML files in ``config_dir`` and JSON
    Lines files in ``json_dir``. If ``every`` is set (e.g. "30 seconds"), runs until stopped.
    """
    configs, capabilities = _read_configs(spark, data_dir, config_dir)
    landing_path = json_dir or table_files(spark, data_dir, "frames")
    folder = resolve_output_folder(spark, "recorder", output_dir)
    file_format = "json" if json_dir else "parquet"
    return record_feeds(configs, capabilities, landing_path, folder, file_format, every)


def record_to_destinations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Record each subscription to the store and log specified in its config."""
    landing_stream = read_landing(
        spark, table_files(spark, data_dir, "frames"), "parquet", stream=True
    )
    folder = resolve_output_folder(spark, "destinations", output_dir)
    recorder = Recorder(spark, folder, by_destination=True)
    recorder.configure(*_read_configs(spark, data_dir))
    recorder.run(landing_stream, every)
    return recorder.destinations()


def record_across_config_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config_dir: str | None = None,
    since: datetime | None = None,
    as_of: datetime = ARCHIVE_AS_OF,
) -> DataFrame:
    """Resume recording and archiving with updated configs, and report periods per config version.

    The configs apply to frames received at or after ``since``. Earlier frames, even late arrivals,
    use the store, bucket and schedule set for their receive time by prior runs on ``output_dir``.
    """
    configs, capabilities = _read_configs(spark, data_dir, config_dir)
    folder = resolve_output_folder(spark, "editions", output_dir)
    landing_path = table_files(spark, data_dir, "frames")
    return record_config_version(
        configs, capabilities, landing_path, folder, since, as_of
    )


def preview_config_change(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """List the subscriptions that a restart with these configs would add, remove or update.

    This is a dry run: the recorder in ``output_dir`` is not modified. Each row includes its feed's
    landed message count, limited to messages received at or after ``since`` if given.
    """
    history = SubscriptionHistory(
        spark, resolve_output_folder(spark, "editions", output_dir)
    )
    messages = read_messages(spark, data_dir)
    if since:
        messages = messages.filter(col("recv_ts") >= instant(since))
    changes = history.preview(*_read_configs(spark, data_dir, config_dir), since)
    return with_message_counts(changes, messages)


def recorder_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record available input and report frames, rejects, lag and duration for each batch so far."""
    folder = resolve_output_folder(spark, "recorder", output_dir)
    run_feeds(spark, data_dir, folder)
    return Recorder(spark, folder).loads()


def record_book_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    capacity: int = DEFAULT_CAPACITY,
    trigger: float = DEFAULT_TRIGGER,
) -> DataFrame:
    """Write the level 2 feeds as binary capture files, one per segment, and list the files."""
    messages = filter_raw_feed(read_table(spark, data_dir, "frames"), "book")
    folder = resolve_output_folder(spark, "captures", output_dir)
    return write_captures(messages, folder, capacity, trigger).drop(
        "feed_type", "relative_path"
    )


def export_order_frames(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export level 3 feeds as text in arrival order, partitioned by provider, symbol and day."""
    messages = filter_raw_feed(read_table(spark, data_dir, "frames"), "orders")
    return export_text(
        messages, resolve_output_folder(spark, "order-export", output_dir)
    )


def write_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store raw-mode feeds verbatim, using each subscription's segment size."""
    subscriptions = read_subscriptions(spark, data_dir)
    routed_messages = subscriptions.route(read_messages(spark, data_dir))
    segmented_messages = place_in_segments(
        routed_messages.filter(col("mode") == "raw").drop("mode"), subscriptions
    )
    store = raw_store(spark, resolve_output_folder(spark, "segments", output_dir))
    return (
        store.replace(with_day(segmented_messages.drop("threshold")))
        .groupBy(*FEED_KEY, "day")
        .agg(
            count("*").alias("n_messages"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min("segment_no").alias("first_segment"),
            F.max("segment_no").alias("last_segment"),
            F.sum(octet_length("raw")).alias("raw_bytes"),
        )
    )


def write_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode all messages into five typed tables and register them as ``decoded_*`` SQL views."""
    tables = TypedTables(spark, resolve_output_folder(spark, "tables", output_dir))
    tables.replace(read_messages(spark, data_dir).distinct())
    tables.create_views()
    return (
        tables.read_all(*INSTRUMENT_KEY, "day", "ts")
        .groupBy("feed_type", *INSTRUMENT_KEY, "day")
        .agg(
            count("*").alias("n_records"),
            count_if(isnull("ts")).alias("n_without_ts"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
        )
    )


def write_catalog_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Decode all messages into bucketed catalog tables and join per-minute trade and tick stats.

    Tables are named ``<prefix>trades`` and so on; the default prefix is unique to the run.
    Bucketing avoids a shuffle for both the aggregations and the join.
    """
    tables = CatalogTables(
        spark, resolve_output_folder(spark, "catalog-tables", output_dir)
    )
    tables.replace(
        read_messages(spark, data_dir).distinct(),
        buckets or get_shuffle_partitions(spark),
    )
    prefix = prefix or f"run_{uuid.uuid4().hex[:8]}_"
    tables.register(prefix)
    trades, ticks = (
        spark.table(prefix + name).groupBy(*BUCKET_KEY) for name in ("trades", "ticks")
    )
    trade_stats = trades.agg(count("*").alias("n_trades"), F.max("price").alias("high"))
    tick_stats = ticks.agg(
        count("*").alias("n_ticks"), F.max("ask").alias("highest_ask")
    )
    return trade_stats.join(tick_stats.hint("merge"), BUCKET_KEY, "left").fillna(
        0, "n_ticks"
    )


def store_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append landed messages to history tables in ``output_dir``, usable as a ``data_dir``."""
    folder = resolve_output_folder(spark, "history", output_dir)
    append_history(read_messages(spark, data_dir).distinct(), folder)
    stored_records = union_all(
        read_table(spark, folder, table).select(
            *MESSAGE_ROW_KEY, "ts", lit(feed_type).alias("feed_type")
        )
        for feed_type, table in STORED_TABLES.items()
    )
    return stored_records.groupBy(*FEED_KEY).agg(
        count("*").alias("n_rows"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.max("ts").alias("last_ts"),
    )


def archive_periods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = ARCHIVE_AS_OF,
) -> DataFrame:
    """Archive each feed's closed days, weeks or months in its bucket, and return the manifest."""
    messages = read_messages(spark, data_dir)
    subscriptions = read_subscriptions(spark, data_dir)
    archive = Archive(spark, resolve_output_folder(spark, "archive", output_dir))
    archive.add_closed_periods(
        subscriptions.keep(messages, "bucket", "schedule"), as_of
    )
    return archive.manifest()


def restore_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime = RESTORE_START,
    end: datetime = RESTORE_END,
) -> DataFrame:
    """Restore a time range from the archive in ``data_dir``, validating it against the manifest.

    ``output_dir`` becomes a data folder whose ``frames`` can be decoded again.
    """
    folder = resolve_output_folder(spark, "restored", output_dir)
    return Archive(spark, data_dir).restore(start, end, folder).drop("frame_kind")


def import_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    capture_dir: str | None = None,
    provider: str | None = None,
    symbols: Sequence[str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Load binary capture files into a frames table and quarantine corrupt files.

    Reads the ``segment_files`` table, or a single ``provider``'s ``capture_dir``. The ``symbols``
    and flush time range filters are applied to file names before any file is opened.
    """
    _validate_capture_source(capture_dir, provider)
    path_filter = partial(captures.is_named_for, symbols=symbols, start=start, end=end)
    if capture_dir:
        source = captures.CaptureFolder(spark, capture_dir)
        files = source.read(
            source.list_files().filter(path_filter("relative_path")), provider
        )
    else:
        files = read_table(spark, data_dir, "segment_files").filter(
            path_filter("file_path")
        )
    known_symbols = _read_configured_symbols(spark, data_dir)
    folder = resolve_output_folder(spark, "import", output_dir)
    frames_table = Table(spark, f"{folder}/frames")
    with staged(captures.decode_captures(files)) as decoded_captures:
        run_concurrently(
            spark,
            partial(
                quarantine(spark, folder).replace,
                captures.get_rejected_captures(decoded_captures),
            ),
            lambda: frames_table.replace(
                captures.extract_frames(decoded_captures, known_symbols)
            ),
        )
    return frames_table.read().drop("frame_kind")


def ingest_capture_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    capture_dir: str | None = None,
    provider: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each new capture file once into the raw store and typed tables, and list all files.

    Reads the ``segment_files`` table, or the ``capture_dir`` that a single ``provider``'s
    collectors flush to. If ``every`` is set, the job watches for new files until stopped.
    """
    _validate_capture_source(capture_dir, provider)
    folder = resolve_output_folder(spark, "ingest", output_dir)
    ingest = CaptureIngest(spark, folder, _read_configured_symbols(spark, data_dir))
    if not capture_dir:
        ingest.start(
            stream_table(spark, data_dir, "segment_files"), every
        ).awaitTermination()
    elif every:
        ingest.watch(capture_dir, provider, every).awaitTermination()
    else:
        ingest.poll(capture_dir, provider)
    return ingest.captures()


def merge_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge stored trades with landed corrections and new trades into a separate table.

    Later runs with the same ``output_dir`` upsert into that table, so old frames need not be
    retained. Only new files are read from the stored trades table.
    """
    folder = resolve_output_folder(spark, "merged-trades", output_dir)
    merged_trades = MergedTrades(spark, folder)
    with (
        unread_rows(spark, data_dir, "trades", folder) as stored_trades,
        staged(
            validate_feed(read_messages(spark, data_dir), "trades")
        ) as validated_messages,
    ):
        run_concurrently(
            spark,
            partial(keep_rejects, validated_messages, folder),
            partial(
                merged_trades.merge,
                stored_trades,
                filter_matching_symbols(extract_records(validated_messages, "trades")),
            ),
        )
    return merged_trades.read()
