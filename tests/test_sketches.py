"""Tests that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from tapeworks.operators.sketches import (
    find_heavy_hitter_levels,
    estimate_orders_between,
)
from tapeworks.plans.books.jobs import approx_busiest_levels, approx_distinct_orders
from tapeworks.plans.catalog import load_sql_definition
from tapeworks.plans.health.jobs import approx_latency_quantiles
from tapeworks.storage.table import Table
from tests.support.compare import run_sql
from tests.support.tables import at, spark_table, write_tables

HEADER = {
    "provider": "north",
    "symbol": "AAA/ZUD",
    "data_pos": 0,
    "asks": [],
    "checksum": 0,
}


def distinct_rows(definition_name, condition, data_dir):
    statement = f"SELECT DISTINCT * FROM ({load_sql_definition(definition_name)}) WHERE {condition}"
    return run_sql(statement, data_dir).to_pylist()


def test_latency_quantile_rank_error_is_within_half_a_percent(inputs):
    groups = defaultdict(list)
    for row in run_sql(load_sql_definition("latencies"), inputs[1]).to_pylist():
        for feed_type in (row["feed_type"], "all"):
            groups[row["provider"], feed_type].append(row["latency_us"])
    estimates = approx_latency_quantiles(*inputs).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = sorted(groups[row.provider, row.feed_type])
        assert row.n_elements == len(values)
        for percentile in (50, 90, 99):
            min_rank = max(1, math.floor((percentile - 0.5) / 100 * len(values)))
            max_rank = min(
                len(values), math.ceil((percentile + 0.5) / 100 * len(values))
            )
            assert (
                values[min_rank - 1] <= row[f"p{percentile}_us"] <= values[max_rank - 1]
            )


def test_sketches_from_multiple_runs_estimate_distinct_orders_for_date_range(
    spark, tmp_path
):
    def make_message(day):
        bids = [
            {"order_id": str(number)}
            for number in range(20_000 * day, 20_000 * day + 30_000)
        ]
        return {**HEADER, "seq": day, "ts": at(86_400 * day), "bids": bids}

    rows = [make_message(day) for day in range(4)]
    for run, messages in enumerate([rows[:2], rows[1:]]):
        data_dir = write_tables(tmp_path / str(run), order_messages=messages)
        daily_df = approx_distinct_orders(spark, data_dir, str(tmp_path))
    assert [row.n_entries for row in daily_df.collect()] == [30_000] * 4
    sketches = Table(spark, f"{tmp_path}/sketches").read()
    estimate = estimate_orders_between(
        sketches, rows[1]["ts"].date(), rows[2]["ts"].date()
    ).first()
    assert estimate.n_orders == pytest.approx(50_000, rel=0.05)


def test_reports_heavy_hitters_and_omits_infrequent_levels(inputs):
    update_filter = "msg_type IS DISTINCT FROM 'snapshot' AND isfinite(entry.price)"
    levels = [
        (row["provider"], row["symbol"], row["side"], row["entry"]["price"])
        for row in distinct_rows("stored_levels", update_filter, inputs[1])
    ]
    counts = Counter(levels)
    totals = Counter(level[:2] for level in levels)
    reported = {row[:4]: row for row in approx_busiest_levels(*inputs).collect()}
    assert {
        level for level in counts if counts[level] > totals[level[:2]] / 100
    } <= set(reported)
    for level, row in reported.items():
        assert row.n_entries == totals[level[:2]]
        assert (
            abs(row.est_updates - counts[level]) <= row.n_entries / 200 <= counts[level]
        )


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    def make_entries(seq):
        unique_entries = [{"price": 1000.0 + 98 * seq + offset} for offset in range(98)]
        return [{"price": 1.0}, *unique_entries, *[{"price": 2.0}] * (seq % 3 == 0)]

    rows = [{**HEADER, "seq": seq, "bids": make_entries(seq)} for seq in range(1000)]
    (heavy_hitter,) = find_heavy_hitter_levels(
        spark_table(spark, "book_messages", rows)
    ).collect()
    assert heavy_hitter.price == 1.0
    assert 1000 <= heavy_hitter.est_updates <= 1000 + heavy_hitter.n_entries / 200


def test_entry_counts_are_exact_across_partially_overlapping_runs(spark, tmp_path):
    rows = [
        {**HEADER, "seq": n, "ts": at(n), "bids": [{"order_id": str(n)}]}
        for n in range(5)
    ]
    for run, messages in enumerate([rows[:3], rows[2:]]):
        data_dir = write_tables(tmp_path / str(run), order_messages=messages)
        daily_df = approx_distinct_orders(spark, data_dir, str(tmp_path / "output"))
    assert [row[2:] for row in daily_df.collect()] == [(5, 5, 5)]
