"""Live level 2 and level 3 order books, tolerant of out-of-order and duplicate messages.

Each load appends only the levels or orders that it changes. Rows superseded by a snapshot are
dropped during table compaction.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapeworks.operators.book_state import LEVELS, ORDERS, BookKind
from tapeworks.operators.decode import decode_as_stored
from tapeworks.operators.frames import filter_raw_feed
from tapeworks.scaling.rows import ensure_min_parallelism
from tapeworks.session import cached
from tapeworks.storage.table import Table
from tapeworks.streaming.loads import for_each_load


def _change_table(kind: BookKind, spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/books", merge=kind.merge_changes)


def _append_book_changes(
    kind: BookKind, messages: DataFrame, folder: str, load_id: int
) -> None:
    with cached(messages.drop("ts", "checksum")) as batch:
        _change_table(kind, batch.sparkSession, folder).append(
            kind.changes(batch), load_id
        )


def start_levels_stream(
    frames: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains level 2 order books from raw frames."""

    def process_batch(messages: DataFrame, load_id: int) -> None:
        _append_book_changes(
            LEVELS,
            decode_as_stored(ensure_min_parallelism(messages), "book"),
            folder,
            load_id,
        )

    return for_each_load(filter_raw_feed(frames, "book"), folder, process_batch, every)


def current_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per resting price level, with the ``last_seq`` of its latest update."""
    return LEVELS.still_resting(_change_table(LEVELS, spark, folder).read())


def start_orders_stream(
    order_messages: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains level 3 order books from decoded messages."""

    def process_batch(messages: DataFrame, load_id: int) -> None:
        _append_book_changes(ORDERS, messages, folder, load_id)

    return for_each_load(order_messages, folder, process_batch, every)


def current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per resting order, with the ``last_seq`` of its latest update."""
    return ORDERS.still_resting(_change_table(ORDERS, spark, folder).read())
