"""Jobs that validate configs, filter raw feeds and split them into segments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapeworks.operators import frames, segments, subscriptions
from tapeworks.scaling.rows import union_all
from tapeworks.schemas import FEED_KEY
from tapeworks.session import resolve_output_folder
from tapeworks.sinks.stores import quarantine
from tapeworks.sources.configs import read_configs, read_subscriptions
from tapeworks.sources.landing import read_landing
from tapeworks.sources.tables import read_messages, read_table
from tapeworks.storage.table import Table

Symbols = Sequence[str] | None


def validate_feed_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each config against the recorder's startup rules and report the first violation."""
    return subscriptions.validate_configs(*read_configs(spark, data_dir))


def expand_subscriptions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the subscriptions table: one row per feed and mode, with its effective settings."""
    subscriptions_df = subscriptions.explode_subscriptions(
        subscriptions.resolve_feed_settings(*read_configs(spark, data_dir))
    )
    folder = resolve_output_folder(spark, "subscriptions", output_dir)
    return Table(spark, f"{folder}/subscriptions").replace(subscriptions_df)


def route_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages from subscribed feeds, with one row per message and recording mode."""
    return read_subscriptions(spark, data_dir).route(
        read_messages(spark, data_dir).distinct()
    )


def unsupported_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frames whose provider is unknown or does not support their feed type."""
    frames_df, capabilities = (
        read_table(spark, data_dir, name) for name in ("frames", "capabilities")
    )
    return frames.find_unsupported(frames_df, capabilities).distinct()


def read_frames(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "json",
) -> DataFrame:
    """Read ``data_dir`` as a collector's landing directory and quarantine malformed lines."""
    landing = read_landing(spark, data_dir, file_format)
    quarantine(spark, resolve_output_folder(spark, "landing", output_dir)).replace(
        landing.misfits
    )
    return landing.frames


def text_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated messages, excluding ping, close and binary frames and read errors."""
    return read_messages(spark, data_dir).distinct()


def _read_raw_feed(
    spark: SparkSession, data_dir: str, feed_type: str, symbols: Symbols | DataFrame
) -> DataFrame:
    return frames.filter_raw_feed(
        read_table(spark, data_dir, "frames"), feed_type, symbols
    ).distinct()


def book_raw_feed(
    spark: SparkSession, data_dir: str, symbols: Symbols = None
) -> DataFrame:
    """Return raw level 2 messages, optionally filtered to ``symbols``."""
    return _read_raw_feed(spark, data_dir, "book", symbols)


def tick_raw_feed(
    spark: SparkSession, data_dir: str, symbols: Symbols = None
) -> DataFrame:
    """Return raw level 1 messages, optionally filtered to ``symbols``."""
    return _read_raw_feed(spark, data_dir, "ticks", symbols)


def orders_raw_feed(
    spark: SparkSession, data_dir: str, symbols: Symbols = None
) -> DataFrame:
    """Return raw level 3 messages, optionally filtered to ``symbols``."""
    return _read_raw_feed(spark, data_dir, "orders", symbols)


def trade_raw_feed(
    spark: SparkSession, data_dir: str, symbols: Symbols = None
) -> DataFrame:
    """Return raw trade messages, optionally filtered to ``symbols``."""
    return _read_raw_feed(spark, data_dir, "trades", symbols)


def candle_raw_feed(
    spark: SparkSession, data_dir: str, symbols: Symbols = None
) -> DataFrame:
    """Return raw candle messages, optionally filtered to ``symbols``."""
    return _read_raw_feed(spark, data_dir, "candles", symbols)


def trade_and_candle_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all providers' raw trades and candles for symbols with any raw-mode subscription."""
    feed_subscriptions = read_subscriptions(spark, data_dir)
    return union_all(
        _read_raw_feed(
            spark, data_dir, feed_type, feed_subscriptions.symbols(feed_type, "raw")
        )
        for feed_type in ("trades", "candles")
    )


def updates_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return book, order and tick messages, excluding snapshots."""
    messages = read_messages(spark, data_dir)
    incremental = messages.filter(messages["feed_type"].isin("book", "orders", "ticks"))
    return frames.drop_snapshots(incremental).distinct()


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message a segment number and a position within that segment."""
    message_keys = read_messages(spark, data_dir).select(*FEED_KEY, "seq")
    assignments = segments.place_in_segments(
        message_keys, read_subscriptions(spark, data_dir)
    )
    return assignments.drop("threshold")


def segment_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the full segments of every feed, with their ranges, timestamps and sizes."""
    messages = read_messages(spark, data_dir)
    return segments.get_full_segments(messages, read_subscriptions(spark, data_dir))


def pending_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed's unflushed messages, which would be lost if the collector crashed."""
    messages = read_messages(spark, data_dir)
    return segments.summarize_unflushed_messages(
        messages, read_subscriptions(spark, data_dir)
    )
