"""Jobs that stream all available input into a table and return that table.

When rerun with the same ``output_dir``, a job resumes and reads only new files.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tapeworks.functions.times import MINUTE
from tapeworks.operators.frames import filter_raw_feed, text_frames
from tapeworks.operators.subscriptions import DEFAULT_CAPACITY, DEFAULT_TRIGGER
from tapeworks.schemas import FEED_KEY
from tapeworks.session import resolve_output_folder
from tapeworks.sources.configs import read_subscriptions
from tapeworks.sources.tables import read_table, stream_table
from tapeworks.storage.table import Table
from tapeworks.streaming import books, health, markets, segments, trade_checks
from tapeworks.streaming.backlog import process_backlog
from tapeworks.streaming.closed_candles import CandlePublisher
from tapeworks.streaming.forwarding import forward_messages


def _forward_to_table(messages: DataFrame, folder: str) -> DataFrame:
    sink_table = Table(messages.sparkSession, f"{folder}/delivered")
    forward_messages(messages, folder, sink_table.append).awaitTermination()
    return sink_table.read()


def forward_frames(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forward messages from all feeds to a sink table exactly once."""
    messages = text_frames(stream_table(spark, data_dir, "frames"))
    return _forward_to_table(
        messages, resolve_output_folder(spark, "forwarded", output_dir)
    )


def forward_tick_frames(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forward level 1 messages from subscribed feeds to a sink table exactly once."""
    ticks = filter_raw_feed(stream_table(spark, data_dir, "frames"), "ticks")
    subscribed_ticks = read_subscriptions(spark, data_dir).keep(ticks)
    folder = resolve_output_folder(spark, "forwarded-ticks", output_dir)
    return _forward_to_table(subscribed_ticks, folder).drop("feed_type")


def stream_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Store messages in segments numbered consecutively across micro-batches and restarts.

    The backlog is processed in bounded batches. If ``every`` is set, the job then keeps running.
    """
    folder = resolve_output_folder(spark, "live-segments", output_dir)
    subscriptions = read_subscriptions(spark, data_dir)
    process_backlog(stream_table(spark, data_dir, "frames"), subscriptions, folder)
    if every:
        frames = stream_table(spark, data_dir, "frames", whole_loads=True)
        segments.start_segments_stream(
            frames, subscriptions, folder, every
        ).awaitTermination()
    stored_messages = segments.current_segments(spark, folder)
    return stored_messages.select(*FEED_KEY, "seq", "segment_no", "segment_pos")


def stream_capture_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    capacity: int = DEFAULT_CAPACITY,
    trigger: float = DEFAULT_TRIGGER,
    every: str | None = None,
) -> DataFrame:
    """Flush the level 2 feeds to capture files as their segments fill, and list the segments."""
    folder = resolve_output_folder(spark, "live-captures", output_dir)
    messages = filter_raw_feed(
        stream_table(spark, data_dir, "frames", whole_loads=True), "book"
    )
    segments.start_capture_files_stream(
        messages, folder, capacity, trigger, every
    ).awaitTermination()
    return segments.current_capture_files(spark, folder).drop(
        "feed_type", "relative_path"
    )


def stream_feed_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running counts of messages and completed segments per feed."""
    folder = resolve_output_folder(spark, "live-counters", output_dir)
    query = health.start_counters_stream(
        stream_table(spark, data_dir, "frames"), folder
    )
    subscriptions = read_subscriptions(spark, data_dir)
    query.awaitTermination()
    return health.current_counters(spark, folder, subscriptions)


def stream_feed_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the lifecycle logs and update each feed's up/down status."""
    folder = resolve_output_folder(spark, "live-status", output_dir)
    health.start_status_stream(
        stream_table(spark, data_dir, "log_lines"), folder
    ).awaitTermination()
    return health.current_status(spark, folder)


def stream_message_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count messages, bytes and read errors over five-minute sliding windows."""
    folder = resolve_output_folder(spark, "live-rates", output_dir)
    health.start_rates_stream(
        stream_table(spark, data_dir, "frames"), folder
    ).awaitTermination()
    return health.current_rates(spark, folder)


def stream_book_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain level 2 order books directly from the raw frames."""
    folder = resolve_output_folder(spark, "live-books", output_dir)
    books.start_levels_stream(
        stream_table(spark, data_dir, "frames"), folder
    ).awaitTermination()
    return books.current_levels(spark, folder)


def stream_resting_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the table of resting level 3 orders."""
    folder = resolve_output_folder(spark, "live-orders", output_dir)
    books.start_orders_stream(
        stream_table(spark, data_dir, "order_messages"), folder
    ).awaitTermination()
    return books.current_orders(spark, folder)


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest quote per instrument."""
    folder = resolve_output_folder(spark, "live-quotes", output_dir)
    markets.start_quotes_stream(
        stream_table(spark, data_dir, "ticks"), folder
    ).awaitTermination()
    return markets.current_quotes(spark, folder)


def stream_candles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one-minute candles from raw trade frames, updating them as late trades arrive."""
    folder = resolve_output_folder(spark, "live-candles", output_dir)
    markets.start_trade_candles_stream(
        stream_table(spark, data_dir, "frames"), folder
    ).awaitTermination()
    return markets.current_trade_candles(spark, folder)


def publish_closed_candles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: timedelta = MINUTE,
    grace: timedelta = 2 * MINUTE,
    every: str | None = None,
) -> DataFrame:
    """Publish each one-minute candle once on close, and count late or clock-skewed trades.

    A trade is excluded if its event time and receive time differ by more than ``tolerance``.
    A window closes once a trade within tolerance has an event time ``grace`` past the window end.
    """
    folder = resolve_output_folder(spark, "closed-candles", output_dir)
    publisher = CandlePublisher(spark, folder, tolerance, grace)
    publisher.run(stream_table(spark, data_dir, "frames", whole_loads=True), every)
    return publisher.report()


def upsert_candles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert provider candles, keeping the latest revision for each minute."""
    folder = resolve_output_folder(spark, "provider-candles", output_dir)
    stored_candles = read_table(spark, data_dir, "candles")
    frames = stream_table(spark, data_dir, "frames")
    markets.start_provider_candles_stream(
        stored_candles, frames, folder
    ).awaitTermination()
    return markets.current_provider_candles(spark, folder)


def stream_trade_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize trades into bursts separated by gaps of more than one minute."""
    folder = resolve_output_folder(spark, "live-bursts", output_dir)
    markets.start_trade_minutes_stream(
        stream_table(spark, data_dir, "trades"), folder
    ).awaitTermination()
    return markets.current_bursts(spark, folder)


def stream_trade_quote_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join trades to quotes within ten seconds and flag trades priced outside the quoted range."""
    folder = resolve_output_folder(spark, "live-trade-checks", output_dir)
    trades, ticks = (
        stream_table(spark, data_dir, name) for name in ("trades", "ticks")
    )
    trade_checks.start_trade_checks_stream(trades, ticks, folder).awaitTermination()
    return trade_checks.current_trade_checks(spark, folder)
