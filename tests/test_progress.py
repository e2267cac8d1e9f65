"""A monitored query's completed micro-batches are recorded once, with state and watermark."""

import time

from tapeworks.plans.health.jobs import closed_candle_loads
from tapeworks.session import force_evaluation
from tapeworks.sources.tables import stream_table
from tapeworks.streaming.loads import for_each_load
from tapeworks.streaming.progress import ProgressJournal
from tests.support.compare import assert_same_rows
from tests.support.tables import at, frame, write_tables
from tests.test_closed_candles import trade


def test_records_batches_of_running_query_and_ignores_idle_triggers(spark, tmp_path):
    def start_query(name, interval=None):
        frames = stream_table(spark, str(tmp_path), "frames")
        return for_each_load(
            frames, str(tmp_path / name), lambda df, _: force_evaluation(df), interval
        )

    journal = ProgressJournal(spark, str(tmp_path))
    assert journal.read().isEmpty()
    write_tables(tmp_path, frames=[frame(1, "a")])
    for _ in range(2):
        (finished_query := start_query("ours")).awaitTermination()
        with journal.following(ours=finished_query):
            assert journal.read().count() == 1

    active_query = start_query("ours", "100 milliseconds")
    deadline = time.monotonic() + 120
    try:
        with journal.following(ours=active_query):
            start_query("theirs").awaitTermination()
            write_tables(tmp_path, frames=[frame(2, "a"), frame(3, "a")])
            while journal.read().count() < 2:
                assert time.monotonic() < deadline
    finally:
        active_query.stop()
    has_timing = "started_ts IS NOT NULL AND duration_ms > 0"
    batches = journal.read().selectExpr(
        "stream", "load_id", "n_input_rows", "watermark_ts", has_timing
    )
    assert_same_rows(batches, [("ours", 0, 1, None, True), ("ours", 1, 2, None, True)])


def test_publisher_progress_reports_evictions_and_late_trades_across_restart(
    spark, tmp_path
):
    for frames in ([trade(1, 0), trade(2, 1), trade(3, 600)], [trade(4, 30)]):
        data_dir = write_tables(tmp_path, frames=frames)
        batches = closed_candle_loads(spark, data_dir, str(tmp_path / "output"))
    metrics = [
        "load_id",
        "n_input_rows",
        "n_state_rows",
        "n_evicted_rows",
        "n_late_rows",
    ]
    candle_batches = batches.filter("stream = 'candles'").select(
        *metrics, "watermark_ts"
    )
    # State holds one row per trade and one per minute. The no-data batch closes the first minute.
    expected = [
        (0, 3, 5, 0, 0, None),
        (1, 0, 2, 3, 0, at(480)),
        (2, 1, 2, 0, 1, at(480)),
    ]
    assert_same_rows(candle_batches, expected)
    assert_same_rows(batches.filter("stream = 'audit'").select("load_id"), [(0,), (1,)])
