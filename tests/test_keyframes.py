"""Test that order books rebuilt from keyframes match a full replay, regardless of batching."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tapeworks.schemas import STORED_TABLES
from tapeworks.sinks.keyframes import BookHistory
from tests.support import replays
from tests.support.compare import assert_same_rows
from tests.support.tables import at, read_rows, spark_table, stored, unreadable

HOUR = 3600


def bid(seq, seconds, price, qty=1.0, **overrides):
    bids = [{"price": price, "qty": qty}]
    return stored(seq, seconds, msg_type="update", bids=bids, asks=[], **overrides)


def reference_books_as_of(rows, times):
    for as_of in times:
        rows_as_of = [row for row in rows if row["ts"] and row["ts"] <= as_of]
        for *_, (row, _, book) in replays.books(rows_as_of):
            yield from (
                (row["provider"], row["symbol"], as_of, *entry)
                for entry in book.values()
            )


def query_books_as_of(history, times, instruments=None):
    books = history.books_at(times, instruments)
    return books.drop("order_id", "order_ts", "last_seq")


@pytest.mark.parametrize(
    ("session", "feed_type", "order", "max_late"),
    [
        ("spark", "book", "seq", 999),
        ("spark", "orders", "seq", 20),
        ("strained", "orders", "", 0),
    ],
)
def test_books_match_replay_with_out_of_order_timestamps_across_batches(
    request, odd_dir, tmp_path, session, feed_type, order, max_late
):
    spark = request.getfixturevalue(session)
    table = STORED_TABLES[feed_type]
    rows = read_rows(odd_dir, table)
    rng = random.Random(1)
    rows.sort(key=lambda row: row.get(order, 0) + 30 * rng.random())
    history = BookHistory(spark, str(tmp_path), feed_type, timedelta(hours=5), max_late)
    for batch in (rows[:250], rows[200:500], rows[450:]):
        history.extend(spark_table(spark, table, batch))
    times = {at(-hours * HOUR) for hours in range(0, 80, 3)} | {at(-(10**10))}
    times |= {row["ts"] for row in rows[:20] if row["ts"]}
    assert_same_rows(
        query_books_as_of(history, [*times, *times]), reference_books_as_of(rows, times)
    )


def test_late_entry_does_not_restore_level_deleted_before_keyframe(spark, tmp_path):
    rows = [bid(10, 0, 5.0), bid(20, 1, 5.0, 0.0), bid(30, 2, 6.0), bid(40, HOUR, 7.0)]
    history = BookHistory(spark, str(tmp_path), "book")
    times = [at(n * HOUR) for n in range(5)]
    history.extend(spark_table(spark, "book_messages", rows))
    assert min(pq.read_table(tmp_path / "keyframes")["qty"].to_pylist()) > 0
    rows.append(bid(15, 2 * HOUR, 5.0, 9.0))
    history.extend(spark_table(spark, "book_messages", rows))
    assert_same_rows(
        query_books_as_of(history, times), reference_books_as_of(rows, times)
    )


def test_reads_only_one_keyframe_and_its_deltas_and_rerun_is_idempotent(
    spark, tmp_path
):
    def extend_history(*batch):
        BookHistory(spark, str(tmp_path), "book").extend(
            spark_table(spark, "book_messages", batch)
        )

    rows = [
        bid(1, 0, 1.0),
        bid(2, HOUR, 2.0),
        bid(3, 2 * HOUR, 3.0),
        bid(4, -(10**9), 1.0, 0.0),
    ]
    extend_history(rows[0], bid(1, 0, 1.0, symbol="IDLE/ZUD"))
    old_files = [
        *tmp_path.glob("entries/*/*.parquet"),
        *tmp_path.glob("keyframes/*/*.parquet"),
    ]
    extend_history(rows[1])
    with unreadable(old_files):
        extend_history(*rows[1:])
        extend_history(*rows[1:])
        history = BookHistory(spark, str(tmp_path), "book", interval=timedelta(days=7))
        times = [at(2 * HOUR), at(9 * HOUR)]
        instruments = spark_table(spark, "book_messages", rows)
        assert_same_rows(
            query_books_as_of(history, times, instruments),
            reference_books_as_of(rows, times),
        )
    assert len(pq.read_table(tmp_path / "entries")) == 5


def test_returns_as_of_book_per_request_including_late_entries(spark, tmp_path):
    on_time = [bid(10, 0, 1.0), bid(20, HOUR, 2.0), bid(30, 5 * HOUR, 3.0)]
    late = [bid(40, 1, 1.0, 0.0), bid(50, 2, 4.0)]
    other = [bid(1, 0, 9.0, symbol="BBB/ZUD")]
    history = BookHistory(spark, str(tmp_path), "book")
    for batch in (on_time + other, late):
        history.extend(spark_table(spark, "book_messages", batch))

    times = [
        at(seconds) for seconds in (-1, 0, 1, HOUR - 1e-6, HOUR, 3 * HOUR, 99 * HOUR)
    ]
    requests = [("north", "AAA/ZUD", as_of, 7) for as_of in [*times, *times, None]]
    requests += [
        ("north", symbol, at(7), 7) for symbol in ("BBB/ZUD", "NEVER/ZUD", None)
    ]
    schema = "provider string, symbol string, as_of timestamp, period int"
    books = history.books_for(spark.createDataFrame(requests, schema)).drop("last_seq")
    assert_same_rows(
        books,
        [
            *reference_books_as_of(on_time + late, times),
            *reference_books_as_of(other, [at(7)]),
        ],
    )
