"""Append-only one-minute candles for consumers that cannot handle revisions.

This is the only stream with a watermark. Provider clocks can be skewed by days, and a single
future-dated trade would close every open window. Therefore only *timely* trades, whose event time
is close to their receive time, advance the watermark or contribute to a candle. The rest go to a
separate table, so no trade is silently dropped.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    unix_micros,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tapeworks.functions.numbers import bit_mask, bitmap_word_index
from tapeworks.functions.times import (
    MILLISECOND,
    MINUTE,
    floor_time,
    to_micros,
    micros_between,
    shift_timestamp,
)
from tapeworks.operators.candles import candle_columns, summarize_trades
from tapeworks.operators.cleaning import CANDLE_KEY, filter_valid_trades
from tapeworks.operators.decode import decode, filter_matching_symbols
from tapeworks.operators.frames import filter_raw_feed
from tapeworks.schemas import INSTRUMENT_KEY, MESSAGE_ROW_KEY
from tapeworks.session import run_concurrently
from tapeworks.storage.scratch import staged
from tapeworks.storage.table import Table
from tapeworks.streaming.loads import (
    MESSAGE_ROW_DEDUPLICATOR,
    await_all,
    for_each_load,
    start_aggregate_stream,
)
from tapeworks.streaming.progress import ProgressJournal

# Spark's watermark starts in 1970. Shift event times 2000 years ahead so none starts out late.
_CLOCK_AHEAD = timedelta(days=730_485)


class CandlePublisher:
    """Publishes closed candles to a table in its folder and audits the trades excluded from them.

    Args:
        tolerance: maximum absolute difference between a timely trade's event and receive times.
        grace: watermark delay. A window closes once a timely trade from any feed is this far past
            its end. At twice the tolerance, frames that arrive in receive order are never late.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance: timedelta = MINUTE,
        grace: timedelta = 2 * MINUTE,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._tolerance = tolerance
        self._grace = grace
        self._candles = Table(spark, f"{folder}/candles", frugal=True)
        self._set_aside = Table(spark, f"{folder}/set_aside", frugal=True)
        self._receipts = Table(spark, f"{folder}/audit/receipts", merge=_merge_receipts)
        self._journal = ProgressJournal(spark, folder)

    def start(
        self, frames: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the candle and audit queries.

        The candle query keeps a summary and trade keys in state for open windows only. Both queries
        must receive whole batches, because splitting a backlog by file breaks its ordering.
        """
        records = filter_matching_symbols(
            decode(filter_raw_feed(frames, "trades"), "trades")
        )
        is_timely = F.abs(micros_between("ts", "recv_ts")) <= to_micros(self._tolerance)
        trades = filter_valid_trades(records, "recv_ts", is_timely.alias("is_timely"))
        return [
            start_aggregate_stream(
                self._closed(trades), self._folder, self._candles, every, "append"
            ),
            for_each_load(trades, f"{self._folder}/audit", self._account_for, every),
        ]

    def run(self, frames: DataFrame, every: str | None = None) -> None:
        """Publish candles closed by the available frames; with ``every``, run until stopped."""
        candle_query, audit_query = self.start(frames, every)
        with self._journal.following(candles=candle_query, audit=audit_query):
            await_all(self._spark, [candle_query, audit_query])

    def loads(self) -> DataFrame:
        """Return the ``ProgressJournal`` metrics for each batch completed by ``run``.

        A batch publishes the windows that end at or before its ``watermark_ts``. The watermark is
        null until the first timely trade, and always null for the ``audit`` query.
        """
        has_advanced = unix_micros("watermark_ts") > 0
        watermark = when(has_advanced, shift_timestamp("watermark_ts", -_CLOCK_AHEAD))
        return self._journal.read().withColumn("watermark_ts", watermark)

    def candles(self) -> DataFrame:
        """Return the published candles."""
        return self._candles.read()

    def set_aside(self) -> DataFrame:
        """Return the deduplicated trades that exceeded the clock skew tolerance."""
        return self._set_aside.read()

    def report(self) -> DataFrame:
        """Return every minute with a published candle or a trade excluded for clock skew."""
        minute = floor_time("ts", MINUTE).alias("minute_start")
        counts = self.set_aside().groupBy(*INSTRUMENT_KEY, minute).count()
        minutes = (
            self.candles()
            .join(counts, CANDLE_KEY, "full")
            .fillna(0, ["n_trades", "count"])
        )
        return minutes.withColumnRenamed("count", "n_set_aside")

    def late_trades(self) -> DataFrame:
        """Count late trades per minute as ``n_late``, up to the last published minute.

        These are timely trades whose frames arrived after the window closed. Duplicates of trades
        already counted in a candle are excluded.
        """
        candles = self.candles()
        n_timely = F.sum(bit_count("bits")).alias("n_timely")
        return (
            self._receipts.read()
            .filter(col("minute_start") <= candles.agg(F.max("minute_start")).scalar())
            .groupBy(*CANDLE_KEY)
            .agg(n_timely)
            .join(candles, CANDLE_KEY, "left")
            .select(
                *CANDLE_KEY, (col("n_timely") - zeroifnull("n_trades")).alias("n_late")
            )
            .filter(col("n_late") > 0)
        )

    def _closed(self, trades: DataFrame) -> DataFrame:
        """Build candles, deduplicating per window so keys are evicted exactly when it closes."""
        timely_trades = (
            trades.filter("is_timely")
            .withColumn("clock", shift_timestamp("ts", _CLOCK_AHEAD))
            .withWatermark("clock", f"{self._grace // MILLISECOND} milliseconds")
            .select(window("clock", "1 minute"), *MESSAGE_ROW_KEY, "ts", "price", "qty")
            .dropDuplicates(["window", *MESSAGE_ROW_KEY])
        )
        minute_start = shift_timestamp("window.start", -_CLOCK_AHEAD).alias(
            "minute_start"
        )
        summaries = summarize_trades(timely_trades, *INSTRUMENT_KEY, "window")
        return summaries.select(
            *INSTRUMENT_KEY, minute_start, *candle_columns(), "n_trades"
        )

    def _account_for(self, batch: DataFrame, load_id: int) -> None:
        """Store untimely trades and record timely ones in the audit bitmaps."""
        write_untimely = MESSAGE_ROW_DEDUPLICATOR.only_unseen(
            f"{self._folder}/audit", self._set_aside.append
        )
        bitmap_keys = {
            "minute_start": floor_time("ts", MINUTE),
            "word": bitmap_word_index("seq"),
        }
        with staged(batch, ["is_timely"]) as trades:
            receipts = trades.filter("is_timely").withColumns(
                {**bitmap_keys, "bits": bit_mask("seq")}
            )
            run_concurrently(
                batch.sparkSession,
                partial(
                    write_untimely,
                    trades.filter("NOT is_timely").drop("is_timely"),
                    load_id,
                ),
                partial(self._receipts.append, receipts, load_id),
            )


def _merge_receipts(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy(*CANDLE_KEY, "data_pos", "word").agg(
        bit_or("bits").alias("bits")
    )
