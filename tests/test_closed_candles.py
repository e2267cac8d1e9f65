"""Test that each candle is published once when its window closes and its state is evicted."""

from tapeworks.sources.tables import stream_table
from tapeworks.streaming.closed_candles import CandlePublisher
from tapeworks.streaming.loads import await_all
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    at,
    simulate_crash_before_commit,
    trade_frame,
    write_tables,
)


def trade(seq, event_s, recv_s=None):
    return trade_frame(
        seq, at(event_s), recv_ts=at(event_s if recv_s is None else recv_s)
    )


def land_and_restart(spark, tmp_path, *frames):
    """Append frames and restart the publisher; return it and its sorted state row counts."""
    publisher = CandlePublisher(spark, str(tmp_path / "output"))
    data_dir = write_tables(tmp_path, frames=frames)
    queries = publisher.start(stream_table(spark, data_dir, "frames", whole_loads=True))
    await_all(spark, queries)
    return publisher, sorted(
        op.numRowsTotal for op in queries[0].lastProgress.stateOperators
    )


def test_window_closes_exactly_at_watermark_and_evicts_state(spark, tmp_path):
    batch = [trade(1, 0), trade(2, 179.999999, 119.999999)]
    publisher, state_counts = land_and_restart(spark, tmp_path, *batch)
    assert publisher.candles().isEmpty() and state_counts == [2, 2]

    edge_trade = trade(3, 59.999999, 119.999999)
    publisher, state_counts = land_and_restart(
        spark, tmp_path, *batch, edge_trade, trade(4, 180)
    )
    assert_same_rows(
        publisher.candles().select("minute_start", "n_trades"), [(at(0), 2)]
    )
    assert state_counts == [2, 2]


def test_out_of_tolerance_and_late_trades_are_counted_once_without_revisions(
    spark, tmp_path
):
    batch = [trade(1, 0), trade(2, 1, 61.000001), trade(3, 10**6, 70), trade(4, 600)]
    land_and_restart(spark, tmp_path, *batch)
    publisher, _ = land_and_restart(
        spark, tmp_path, *batch, trade(5, 30), trade(6, 590)
    )
    report = publisher.report().select(
        "minute_start", "volume", "n_trades", "n_set_aside"
    )
    assert_same_rows(report, [(at(0), 1.0, 1, 1), (at(999_960), None, 0, 1)])
    assert_same_rows(publisher.set_aside().select("seq"), [(2,), (3,)])
    assert_same_rows(
        publisher.late_trades().select("minute_start", "n_late"), [(at(0), 1)]
    )


def test_batches_replayed_after_crash_publish_no_duplicates(spark, tmp_path):
    land_and_restart(spark, tmp_path, trade(1, 0), trade(2, 1, 100), trade(3, 600))
    simulate_crash_before_commit(tmp_path / "output", 1)
    simulate_crash_before_commit(tmp_path / "output" / "audit", 0)
    publisher, _ = land_and_restart(
        spark, tmp_path, trade(3, 600), trade(4, 601), trade(5, 1200)
    )
    report = publisher.report().select("minute_start", "n_trades", "n_set_aside")
    assert_same_rows(report, [(at(0), 1, 1), (at(600), 2, 0)])
    assert publisher.late_trades().isEmpty()
