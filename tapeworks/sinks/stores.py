"""The recorder's two stores: raw messages, and messages decoded into typed tables.

Both are partitioned by day and sorted by provider and symbol. Also partitioning by symbol would
create millions of small files, and Parquet statistics already allow data skipping on symbol.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from tapeworks.functions.times import utc_date
from tapeworks.operators.decode import validate_messages, extract_records, rejects
from tapeworks.scaling.rows import union_all
from tapeworks.schemas import FEED_TYPES, INSTRUMENT_KEY
from tapeworks.session import run_concurrently
from tapeworks.storage.scratch import staged
from tapeworks.storage.table import Table

# The partition columns and sort columns of each table in a store.
LAYOUTS = {
    "raw": (["feed_type", "day"], [*INSTRUMENT_KEY, "seq"]),
    **dict.fromkeys(FEED_TYPES, (["day"], [*INSTRUMENT_KEY, "seq"])),
    "quarantine": ([], []),
}


def store_table(spark: SparkSession, folder: str, name: str) -> Table:
    """Return the named table of the store in ``folder``."""
    return Table(spark, f"{folder}/{name}", *LAYOUTS[name], frugal=True)


def raw_store(spark: SparkSession, folder: str) -> Table:
    """Return the raw message table in ``folder``. Apply ``with_day`` to rows before writing."""
    return store_table(spark, folder, "raw")


def with_day(messages: DataFrame) -> DataFrame:
    """Add ``day``, the UTC date on which each message was received."""
    return messages.withColumn("day", utc_date("recv_ts"))


def quarantine(spark: SparkSession, folder: str) -> Table:
    """Return the quarantine table in ``folder``, which holds a job's rejected input."""
    return store_table(spark, folder, "quarantine")


def route_messages(messages: DataFrame, verbatim: Column | bool = False) -> DataFrame:
    """Validate messages, and add a ``shelf`` column with each message's target table.

    Messages matching ``verbatim`` are not parsed. Staging the result partitioned by ``shelf``
    ensures the others are parsed only once and each table's writer scans only its own partition.
    """
    raw_target = when(lit(verbatim), "raw").when(isnotnull("reason"), "quarantine")
    raw = when(raw_target.isNotNull(), col("raw"))
    target_table = coalesce(raw_target, "feed_type")
    return validate_messages(messages, skipped=verbatim).withColumns(
        {"raw": raw, "shelf": target_table}
    )


def filter_by_target_table(routed: DataFrame, name: str) -> DataFrame:
    """Return the messages routed to the named table."""
    return routed.filter(col("shelf") == name)


def typed_table_builders(
    routed: DataFrame, *passthrough_columns: str
) -> dict[str, Callable[[], DataFrame]]:
    """Map each typed table and the quarantine to a function that builds its rows from ``routed``.

    A record's ``day`` is the date of its ``ts``, or of ``recv_ts`` if ``ts`` is unparseable.
    """

    def build_records(feed_type: str) -> DataFrame:
        rows = extract_records(
            filter_by_target_table(routed, feed_type), feed_type, *passthrough_columns
        )
        return rows.withColumn("day", utc_date(coalesce("ts", "recv_ts")))

    build_rejects = partial(
        rejects, filter_by_target_table(routed, "quarantine"), *passthrough_columns
    )
    return {
        **{name: partial(build_records, name) for name in FEED_TYPES},
        "quarantine": build_rejects,
    }


@contextmanager
def sorted_out(messages: DataFrame) -> Iterator[tuple[dict[str, DataFrame], DataFrame]]:
    """Parse messages once, and yield the valid messages by feed type and the rejected messages."""
    with staged(route_messages(messages), ["shelf"]) as routed:
        valid_by_feed_type = {
            name: filter_by_target_table(routed, name) for name in FEED_TYPES
        }
        yield valid_by_feed_type, filter_by_target_table(routed, "quarantine")


class TypedTables:
    """One table of decoded records per feed type under an output folder, plus a quarantine table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = partial(store_table, spark, folder)

    def replace(self, messages: DataFrame) -> None:
        """Decode already deduplicated messages and overwrite the tables with them."""
        with staged(route_messages(messages), ["shelf"]) as routed:
            builders = typed_table_builders(routed)

            def write_table(name: str) -> None:
                self._table(name).replace(builders[name]())

            run_concurrently(
                messages.sparkSession,
                *[partial(write_table, name) for name in builders],
            )

    def read(self, feed_type: str) -> DataFrame:
        """Read the records of one feed type."""
        return self._table(feed_type).read()

    def read_all(self, *columns: str) -> DataFrame:
        """Union all typed tables, selecting ``feed_type`` and the given shared columns."""
        return union_all(
            self.read(name).select(lit(name).alias("feed_type"), *columns)
            for name in FEED_TYPES
        )

    def create_views(self, prefix: str = "decoded_") -> None:
        """Register each table's current version as a temporary view, e.g. ``decoded_trades``."""
        for feed_type in FEED_TYPES:
            self.read(feed_type).createOrReplaceTempView(prefix + feed_type)
