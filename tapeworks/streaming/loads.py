"""Process streams in micro-batches (*loads*) with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tapeworks.functions.numbers import bit_mask, bitmap_word_index
from tapeworks.functions.times import HOUR, floor_time, period_index
from tapeworks.scaling.bitmaps import (
    build_bitmaps,
    range_partition_new_rows,
    with_existing_bits,
)
from tapeworks.schemas import FEED_KEY, INSTRUMENT_KEY
from tapeworks.session import checkpoint, force_evaluation, run_concurrently
from tapeworks.storage.folder import Folder
from tapeworks.storage.table import Table

# Called with a batch's rows and ID. After a crash, the last batch is replayed unchanged.
LoadHandler = Callable[[DataFrame, int], object]

# A batch spanning more hours than this scans the full history instead of using an IN filter.
_MAX_LISTED_HOURS = 1000


def for_each_load(
    stream: DataFrame,
    folder: str,
    handler: LoadHandler,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` for each batch and checkpoints under ``folder``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


def has_unfinished_load(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder's checkpoint has an uncommitted batch to replay on restart."""
    checkpoint_folder = Folder(spark, f"{folder}/progress")
    last_started, last_committed = (
        max(map(int, filter(str.isdecimal, checkpoint_folder.names(log))), default=-1)
        for log in ("offsets", "commits")
    )
    return last_started > last_committed


def await_all(spark: SparkSession, queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""

    def await_query(query: StreamingQuery) -> None:
        try:
            query.awaitTermination()
        except StreamingQueryException:
            for other in queries:
                other.stop()
            raise

    run_concurrently(spark, *[partial(await_query, query) for query in queries])


def start_aggregate_stream(
    aggregate: DataFrame,
    folder: str,
    table: Table,
    every: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Append a streaming aggregation's updated or finalized rows to a table on each batch."""

    def write_batch(batch: DataFrame, load_id: int) -> None:
        if not table.append(batch, load_id):
            # Spark commits the aggregation state only if the batch is fully evaluated.
            force_evaluation(batch)

    return for_each_load(aggregate, folder, write_batch, every, output_mode)


def prune_to_load_hours(
    history: DataFrame, batch: DataFrame, time_column: str
) -> DataFrame:
    """Filter ``history`` on ``_hour`` so the scan can skip hours absent from the batch."""
    hours = (
        batch.select(period_index(time_column, HOUR))
        .distinct()
        .take(_MAX_LISTED_HOURS + 1)
    )
    if len(hours) > _MAX_LISTED_HOURS:
        return history
    return history.filter(col("_hour").isin([hour for (hour,) in hours]))


@dataclass(frozen=True)
class BitmapDeduplicator:
    """Deduplicates a stream across its entire history, using about one bit per row.

    ``dropDuplicates`` would keep a state entry per row, or evict rows behind a watermark. This
    class stores bitmaps of sequence numbers in a table instead. Duplicates share a timestamp, so
    the bitmaps are keyed by hour and a batch reads only the hours it covers.

    Attributes:
        keys: the columns that, together with the sequence number, identify a row.
        number: an integer sequence column whose values are mostly consecutive within a key.
        time: a non-null timestamp column.
    """

    keys: Sequence[str]
    number: str
    time: str

    def for_each_load(
        self,
        stream: DataFrame,
        folder: str,
        handler: LoadHandler,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each batch's distinct, unseen rows."""
        return for_each_load(stream, folder, self.only_unseen(folder, handler), every)

    def only_unseen(self, folder: str, handler: LoadHandler) -> LoadHandler:
        """Wrap a handler so it receives each row once. State is stored under ``folder``."""

        def handle_unseen(rows: DataFrame, load_id: int) -> None:
            run_concurrently(
                rows.sparkSession,
                partial(handler, self.unseen(rows, folder, load_id), load_id),
                partial(self.note, rows, folder, load_id),
            )

        return handle_unseen

    def unseen(self, rows: DataFrame, folder: str, load_id: int) -> DataFrame:
        """Return a batch's distinct rows that were not seen in an earlier batch."""
        state_table = self._table(rows.sparkSession, folder)
        if not state_table.exists(before=load_id):
            return rows.distinct()
        seen_bitmaps = prune_to_load_hours(
            state_table.read(before=load_id), rows, self.time
        )
        return self._without(rows.distinct(), seen_bitmaps)

    def outline(self, rows: DataFrame, *extra_keys: str) -> DataFrame:
        """Summarize a batch's rows per key and hour with ``build_bitmaps``."""
        hour = floor_time(self.time, HOUR).alias(self.time)
        return build_bitmaps(rows, [*extra_keys, hour, *self.keys], self.number)

    def unseen_in_ranges(
        self,
        rows: DataFrame,
        batch_bitmaps: DataFrame,
        range_columns: Sequence[str],
        folder: str,
        load_id: int,
    ) -> DataFrame:
        """Like ``unseen`` for large rows: one shuffle also range-partitions by ``range_columns``.

        ``batch_bitmaps`` must be a materialized ``outline`` result covering at least these rows.
        """
        state_table = self._table(rows.sparkSession, folder)
        keys = ["_hour", *self.keys]
        bitmaps = batch_bitmaps.withColumn("_hour", period_index(self.time, HOUR))
        if state_table.exists(before=load_id):
            seen_bitmaps = prune_to_load_hours(
                state_table.read(before=load_id), batch_bitmaps, self.time
            )
            bitmaps = checkpoint(with_existing_bits(bitmaps, seen_bitmaps, keys))
        else:
            bitmaps = with_existing_bits(bitmaps, None, keys)
        return range_partition_new_rows(
            rows, bitmaps, self.keys, self.number, range_columns
        )

    def note(self, rows: DataFrame, folder: str, load_id: int) -> None:
        """Mark a batch's rows as seen."""
        self._table(rows.sparkSession, folder).append(self._marked(rows), load_id)

    def _table(self, spark: SparkSession, folder: str) -> Table:
        return Table(spark, f"{folder}/seen", merge=self._merge)

    def _marked(self, rows: DataFrame) -> DataFrame:
        hour = period_index(self.time, HOUR)
        word_index = bitmap_word_index(self.number)
        mask = bit_mask(self.number)
        return rows.withColumns({"_hour": hour, "_word": word_index, "_bits": mask})

    def _merge(self, bitmaps: DataFrame) -> DataFrame:
        merged = bitmaps.groupBy("_hour", *self.keys, "_word").agg(
            bit_or("_bits").alias("_bits")
        )
        return merged.sortWithinPartitions("_hour")

    def _without(self, rows: DataFrame, seen_bitmaps: DataFrame) -> DataFrame:
        return (
            self._marked(rows)
            .join(
                seen_bitmaps.withColumnRenamed("_bits", "_seen"),
                ["_hour", *self.keys, "_word"],
                "left",
            )
            .filter(zeroifnull("_seen").bitwiseAND(col("_bits")) == 0)
            .select(*rows.columns)
        )


FRAME_DEDUPLICATOR = BitmapDeduplicator(FEED_KEY, "seq", "recv_ts")
LOG_EVENT_DEDUPLICATOR = BitmapDeduplicator(["log_id"], "line_no", "ts")
MESSAGE_ROW_DEDUPLICATOR = BitmapDeduplicator(
    [*INSTRUMENT_KEY, "data_pos"], "seq", "ts"
)
