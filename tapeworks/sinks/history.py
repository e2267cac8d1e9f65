"""Load landed messages into the history tables that the book and market jobs read."""

from functools import partial

from pyspark.sql import DataFrame

from tapeworks.functions.times import utc_date
from tapeworks.operators.decode import rejects, to_stored_rows
from tapeworks.schemas import FEED_KEY, MESSAGE_ROW_KEY, STORED_TABLES
from tapeworks.session import run_concurrently
from tapeworks.sinks.stores import sorted_out, with_day
from tapeworks.storage.growing import append_missing_rows


def append_history(messages: DataFrame, data_dir: str) -> None:
    """Decode messages and append them to the five stored tables, partitioned by date of ``ts``.

    Existing rows are left unchanged, and day partitions without a new row are not read.
    Rejected messages go to a separate table in ``data_dir``. Stray elements produce no rows.
    """

    def append_feed_type(checked: DataFrame, feed_type: str) -> None:
        rows = to_stored_rows(checked, feed_type).withColumn("day", utc_date("ts"))
        append_missing_rows(
            rows,
            f"{data_dir}/{STORED_TABLES[feed_type]}.parquet",
            MESSAGE_ROW_KEY,
            ["day"],
        )

    with sorted_out(messages) as (valid_by_feed_type, rejected):
        run_concurrently(
            messages.sparkSession,
            partial(keep_rejects, rejected, data_dir),
            *[
                partial(append_feed_type, checked, feed_type)
                for feed_type, checked in valid_by_feed_type.items()
            ],
        )


def keep_rejects(checked: DataFrame, folder: str) -> None:
    """Append rejected messages, with their reasons, to the folder's ``rejected_frames`` table."""
    path = f"{folder}/rejected_frames.parquet"
    append_missing_rows(with_day(rejects(checked)), path, [*FEED_KEY, "seq"], ["day"])
