"""Tests comparing the order book jobs with a sequential reference replay of each book."""

import zlib

import pytest

from tapeworks.operators.book_history import (
    compute_hourly_liquidity,
    find_top_of_book_changes,
)
from tapeworks.operators.checksums import verify_level_checksums, verify_order_checksums
from tapeworks.operators.depth import get_top_levels, get_top_orders
from tapeworks.operators.market_orders import simulate_fills
from tapeworks.operators.order_history import derive_level_updates
from tapeworks.plans.books import jobs
from tests.support import replays
from tests.support.compare import assert_same_rows
from tests.support.tables import at, read_rows, spark_table, stored, write_tables


def message(seq, bids=(), asks=(), msg_type="update"):
    def make_entries(side):
        fields_by_length = {
            2: ("price", "qty"),
            3: ("order_id", "limit_price", "order_qty"),
        }
        return [dict(zip(fields_by_length[len(entry)], entry)) for entry in side]

    header = {
        "provider": "north",
        "symbol": "AAA/ZUD",
        "seq": seq,
        "data_pos": 0,
        "checksum": 0,
    }
    sides = {"bids": make_entries(bids), "asks": make_entries(asks)}
    return {**header, "msg_type": msg_type, "ts": at(600 * seq), **sides}


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("top_of_book_changes", "book_messages"),
        ("crossed_book_episodes", "book_messages"),
        ("book_liquidity_hourly", "book_messages"),
        ("snapshot_drift", "book_messages"),
        ("book_from_orders", "order_messages"),
        ("order_lifetimes", "order_messages"),
    ],
)
def test_job_matches_reference_replay(inputs, name, table):
    spark, data_dir = inputs
    expected = list(getattr(replays, name)(read_rows(data_dir, table)))
    assert expected
    assert_same_rows(getattr(jobs, name)(spark, data_dir), expected)


def test_levels_from_earlier_slices_become_top_of_book_after_deletes(strained):
    prices = range(1, 81)
    rows = [
        message(price, bids=[(price, 1.0)], asks=[(200 - price, 2.0)])
        for price in prices
    ]
    rows += [message(200 - price, bids=[(price, 0.0)]) for price in prices]
    messages_df = spark_table(strained, "book_messages", rows)
    assert_same_rows(
        find_top_of_book_changes(messages_df), replays.top_of_book_changes(rows)
    )
    assert_same_rows(
        compute_hourly_liquidity(messages_df), replays.book_liquidity_hourly(rows)
    )


def test_level_qty_keeps_precision_after_huge_order_is_cancelled(spark):
    orders = [
        ("small", 0.1),
        ("large", 1e9),
        ("absurd", 1e300),
        ("absurd", 0.0),
        ("large", 0.0),
    ]
    rows = [
        message(seq, bids=[(order_id, 5.0, qty)])
        for seq, (order_id, qty) in enumerate(orders)
    ]
    updates_df = derive_level_updates(spark_table(spark, "order_messages", rows))
    assert_same_rows(updates_df, replays.book_from_orders(rows))


def test_depth_keeps_top_price_levels_and_all_their_orders(spark):
    levels = [message(1, bids=[(price, 1.0) for price in range(30)])]
    orders = [
        message(
            1,
            asks=[
                (f"{prefix}-{price}", price, 1.0)
                for price in range(30)
                for prefix in "ab"
            ],
        )
    ]
    top_levels = get_top_levels(
        spark_table(spark, "book_messages", levels), 25
    ).collect()
    top_orders = get_top_orders(
        spark_table(spark, "order_messages", orders), 10
    ).collect()
    assert sorted(row.price for row in top_levels) == list(range(5, 30))
    assert sorted(row.limit_price for row in top_orders) == sorted(2 * list(range(10)))


@pytest.mark.parametrize(
    ("job", "depth"), [(jobs.book_depth, 50), (jobs.order_depth, 25)]
)
def test_rejects_unsupported_depth(spark, sample_dir, job, depth):
    with pytest.raises(ValueError, match="depth must be one of"):
        job(spark, sample_dir, depth=depth)


def with_valid_checksums(rows):
    def format_entries(book, side):
        for price, _ in replays.ladder(book, side)[:10]:
            for key in sorted(key for key in book if book[key][:2] == (side, price)):
                id_prefix = f"{key}:" if isinstance(key, str) else ""
                yield f"{id_prefix}{round(price * 1e10)}:{round(book[key][2] * 1e8)}"

    for steps in replays.books(rows):
        for row, _, book in steps:
            text = "|".join(
                ",".join(format_entries(book, side)) for side in ("ask", "bid")
            )
            yield {**row, "checksum": zlib.crc32(text.encode())}


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_all_checksums_match_for_complete_capture(request, session, odd_dir, tmp_path):
    spark = request.getfixturevalue(session)
    tables = {
        name: list(with_valid_checksums(read_rows(odd_dir, name)))
        for name in ("book_messages", "order_messages")
    }
    checked_tables = {f"checked_{name}": rows for name, rows in tables.items()}
    data_dir = write_tables(
        tmp_path, book_messages=[message(1)], order_messages=[], **checked_tables
    )
    match_counts_df = (
        jobs.verify_book_checksums(spark, data_dir)
        .groupBy("source", "is_match")
        .count()
    )
    expected = [(name, True, len(rows)) for name, rows in checked_tables.items()]
    assert_same_rows(match_counts_df, [*expected, ("book_messages", None, 1)])


def test_checksums_detect_dropped_message_until_next_snapshot(spark, tmp_path):
    sent = [
        message(1, bids=[(9.0, 1.0)]),
        message(2, bids=[(8.0, 1.0)]),
        message(3, bids=[(9.0, 1.0)], msg_type="snapshot"),
        message(4, asks=[(10.5, 0.25)]),
        message(5, bids=[(9.0, 3.0)]),
        message(6, asks=[(11.0, 1.0)], msg_type="snapshot"),
    ]
    captured = [row for row in with_valid_checksums(sent) if row["seq"] not in (1, 4)]
    verified_df = verify_level_checksums(spark_table(spark, "book_messages", captured))
    expected = [(2, "unconfirmed"), (3, "match"), (5, "mismatch"), (6, "match")]
    assert_same_rows(verified_df.select("seq", "status"), expected)


def test_checksums_detect_shifted_decimal_point_and_swapped_order_ids(spark, tmp_path):
    levels = [message(1, bids=[(9.0, 1.5)]), message(2, bids=[(9.0, 15.0)]), message(3)]
    first, _, third = with_valid_checksums(levels)
    original, swapped = (
        [(a, 1.4, 2.0), (b, 1.4, 1.0)] for a, b in (("B2", "A7"), ("A7", "B2"))
    )
    checksum = zlib.crc32(b"|A7:14000000000:100000000,B2:14000000000:200000000")
    orders = [
        {**message(seq, bids), "checksum": checksum}
        for seq, bids in ((1, original), (3, swapped))
    ]
    level_checks_df = verify_level_checksums(
        spark_table(spark, "book_messages", [first, third])
    )
    order_checks_df = verify_order_checksums(
        spark_table(spark, "order_messages", orders)
    )
    statuses_df = level_checks_df.union(order_checks_df).select("seq", "status")
    assert_same_rows(statuses_df, [(1, "match"), (3, "mismatch")] * 2)


def test_simulated_fills_match_reference_replay(inputs):
    spark, data_dir = inputs
    tables = [read_rows(data_dir, name) for name in ("trades", "book_messages")]
    assert_same_rows(
        jobs.simulate_market_orders(spark, data_dir), replays.market_fills(*tables)
    )


def test_fill_consumes_deep_levels_from_earlier_slices(strained):
    rows = [message(n, bids=[(n, 1.0)], asks=[(200 - n, 2.0)]) for n in range(1, 81)]
    qty_by_time = {0: 1.0, 600: 2.5, 600 * 79: 1.5, 600 * 80: 50.5, 10**7: 1e9}
    trades = [
        stored(seconds, seconds, price=1.0, qty=qty)
        for seconds, qty in qty_by_time.items()
    ]
    tables = spark_table(strained, "trades", trades), spark_table(
        strained, "book_messages", rows
    )
    fills_df = simulate_fills(*tables, first_depth=1)
    assert_same_rows(fills_df, replays.market_fills(trades, rows))
    assert fills_df.filter("qty = 1.5").first()[7:] == pytest.approx(
        (79, 1.5, 121, 1.5, 118 / 1.5)
    )
