"""Live market tables: quotes, candles and trading bursts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from tapeworks.functions.times import MINUTE, floor_time
from tapeworks.operators.candles import (
    candle_columns,
    merge_summaries,
    summarize_trades,
)
from tapeworks.operators.cleaning import (
    CANDLE_KEY,
    CANDLE_VALUES,
    good_quotes,
    filter_valid_trades,
)
from tapeworks.operators.decode import decode, filter_matching_symbols
from tapeworks.operators.frames import filter_raw_feed
from tapeworks.operators.revisions import to_candle_versions, newest_versions
from tapeworks.operators.trades import sessionize_bursts
from tapeworks.schemas import EVENT_ORDER, INSTRUMENT_KEY
from tapeworks.storage.table import Table
from tapeworks.streaming.loads import (
    FRAME_DEDUPLICATOR,
    MESSAGE_ROW_DEDUPLICATOR,
    for_each_load,
    start_aggregate_stream,
)

_QUOTE_VALUES = ["bid", "bid_qty", "ask", "ask_qty", "last_price"]


def _get_latest_quotes(quotes: DataFrame) -> DataFrame:
    latest_quote = F.max(struct(*EVENT_ORDER, *_QUOTE_VALUES)).alias("last")
    return (
        quotes.groupBy(*INSTRUMENT_KEY)
        .agg(latest_quote)
        .select(*INSTRUMENT_KEY, "last.*")
    )


def _quote_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/quotes", merge=_get_latest_quotes)


def start_quotes_stream(
    ticks: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Track each instrument's latest quote by event time, with one state row per instrument."""
    latest_quotes = _get_latest_quotes(good_quotes(ticks, *_QUOTE_VALUES))
    return start_aggregate_stream(
        latest_quotes, folder, _quote_table(ticks.sparkSession, folder), every
    )


def current_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest quote for each instrument."""
    return _quote_table(spark, folder).read().drop("data_pos")


def _minute_table(spark: SparkSession, folder: str) -> Table:
    return Table(
        spark,
        f"{folder}/minutes",
        merge=lambda rows: merge_summaries(rows, *CANDLE_KEY),
    )


def _append_trade_summaries(table: Table, trades: DataFrame, load_id: int) -> None:
    minute = floor_time("ts", MINUTE).alias("minute_start")
    table.append(summarize_trades(trades, *INSTRUMENT_KEY, minute), load_id)


def start_trade_candles_stream(
    frames: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate raw trade frames by minute. A late trade updates its event-time minute."""
    table = _minute_table(frames.sparkSession, folder)

    def append_summaries(messages: DataFrame, load_id: int) -> None:
        _append_trade_summaries(
            table,
            filter_valid_trades(filter_matching_symbols(decode(messages, "trades"))),
            load_id,
        )

    return FRAME_DEDUPLICATOR.for_each_load(
        filter_raw_feed(frames, "trades"), folder, append_summaries, every
    )


def start_trade_minutes_stream(
    trades: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Like ``start_trade_candles_stream``, for trades that are already decoded."""
    table = _minute_table(trades.sparkSession, folder)

    def append_summaries(new_trades: DataFrame, load_id: int) -> None:
        _append_trade_summaries(table, new_trades, load_id)

    return MESSAGE_ROW_DEDUPLICATOR.for_each_load(
        filter_valid_trades(trades), folder, append_summaries, every
    )


def current_trade_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Return a candle for every minute with trades, including the minute in progress."""
    return (
        _minute_table(spark, folder)
        .read()
        .select(*CANDLE_KEY, *candle_columns(), "n_trades")
    )


def current_bursts(
    spark: SparkSession, folder: str, gap: timedelta = MINUTE
) -> DataFrame:
    """Sessionize the minute summaries into trading bursts. A late trade can merge two bursts."""
    return sessionize_bursts(_minute_table(spark, folder).read(), gap)


def _version_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/candles", merge=newest_versions)


def start_provider_candles_stream(
    stored_candles: DataFrame, frames: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Seed the table with the stored candles, then upsert revisions from each batch of frames."""
    table = _version_table(stored_candles.sparkSession, folder)
    if not table.exists():
        table.append(to_candle_versions(stored_candles, is_landed=False), 0)
    landed_candles = filter_matching_symbols(
        decode(filter_raw_feed(frames, "candles"), "candles")
    )

    def append_versions(versions: DataFrame, load_id: int) -> None:
        table.append(versions, load_id + 1)

    return for_each_load(
        to_candle_versions(landed_candles, is_landed=True),
        folder,
        append_versions,
        every,
    )


def current_provider_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each minute's latest candle, unvalidated, with ``origin``: ``stored`` or ``landed``."""
    origin = when(col("is_landed"), "landed").otherwise("stored").alias("origin")
    return (
        _version_table(spark, folder)
        .read()
        .select(*CANDLE_KEY, "seq", *CANDLE_VALUES, origin)
    )
