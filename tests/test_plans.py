"""Tests for physical plans: pushdown, JSON parsing, shuffles and broadcast joins."""

import contextlib
import io
import re

import pytest

from tapeworks.plans.catalog import get_all_jobs
from tapeworks.session import BROADCAST_BYTES


def executed_plan(spark, data_dir, job_name):
    result = get_all_jobs()[job_name](spark, data_dir)
    result.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        result.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def count_shuffles(plan):
    return len(re.findall(r"[+:]- Exchange ", plan))


@pytest.mark.parametrize("feed_type", ["ticks", "book", "orders", "trades", "candles"])
def test_decoding_pushes_down_filter_and_parses_json_once(spark, sample_dir, feed_type):
    plan = executed_plan(spark, sample_dir, f"normalize_{feed_type}")
    assert f"EqualTo(feed_type,{feed_type})" in plan
    assert plan.count("from_json") == 1
    assert count_shuffles(plan) == 1


def test_jobs_prune_columns_and_push_down_time_filters(spark, sample_dir):
    assert "raw:string" not in executed_plan(spark, sample_dir, "sequence_gaps")
    snapshot_plan = executed_plan(spark, sample_dir, "book_snapshot")
    assert "LessThanOrEqual(ts," in snapshot_plan
    assert "checksum" not in snapshot_plan


@pytest.mark.parametrize(
    "name", ["assign_segments", "trades_with_quotes", "rolling_ticker_stats"]
)
def test_deduplication_and_scan_share_one_shuffle(spark, sample_dir, name):
    assert count_shuffles(executed_plan(spark, sample_dir, name)) == 1


@pytest.mark.parametrize(
    "name", ["sequence_gaps", "trades_with_quotes", "rolling_ticker_stats"]
)
def test_sliced_scan_reuses_shuffle_exchange(strained, sample_dir, name):
    plan = executed_plan(strained, sample_dir, name)
    assert re.search(r"ReusedExchange .*hashpartitioning\([^)]*_slice", plan)
    assert not re.search("SinglePartition|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(
    "name", ["book_depth", "daily_top_movers", "error_reason_ranking"]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", executed_plan(spark, sample_dir, name)
    )


def test_lookup_is_broadcast_only_when_small(spark, strained, sample_dir):
    assert "BroadcastHashJoin" in executed_plan(
        spark, sample_dir, "route_subscriptions"
    )
    assert "Broadcast" not in executed_plan(strained, sample_dir, "route_subscriptions")


def test_lookup_over_byte_threshold_is_not_broadcast(spark, sample_dir):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, "100")
    assert "Broadcast" not in executed_plan(session, sample_dir, "route_subscriptions")


def test_bucketed_tables_are_aggregated_and_joined_without_shuffle(spark, sample_dir):
    assert "Exchange" not in executed_plan(spark, sample_dir, "write_catalog_tables")
