"""Test that each frame is routed to one store and one archive period across config changes."""

import shutil
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tapeworks.plans.recording import jobs
from tapeworks.sinks.stores import TypedTables, quarantine, raw_store
from tapeworks.sources.landing import read_landing
from tapeworks.streaming.editions import SubscriptionHistory
from tapeworks.streaming.recorder import Recorder
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    at,
    capability,
    config,
    frame,
    spark_table,
    trade_frame,
    write_tables,
)

DAY = 86_400
SUNDAY = date(2025, 3, 30)
MONDAY = date(2025, 3, 31)


def edition(spark, *configs):
    capabilities = spark_table(spark, "capabilities", [capability()])
    return spark_table(spark, "feed_configs", configs), capabilities


def stored_seqs(spark, recorder):
    return {
        location: sorted(
            row.seq for row in raw_store(spark, store_dir).read().collect()
        )
        for location, store_dir in recorder.store_folders().items()
    }


def test_version_is_valid_until_superseded_by_later_edition(strained, tmp_path):
    history = SubscriptionHistory(strained, str(tmp_path))
    starts = {1: None, 2: at(100), 3: at(300), 4: at(200)}
    editions = [
        history.adopt(*edition(strained, config(n)), starts[n])
        for n in (1, 2, 2, 1, 3, 4)
    ]
    assert editions == [0, 1, 1, 0, 2, 3]
    assert history.adopt(*edition(strained, config(5, buffer_capacity=0)), at(400)) == 4
    intervals = history.versions().select(
        "config_id", "valid_from", "valid_to", "is_withdrawn"
    )
    effective = [(1, None, at(100)), (2, at(100), at(200)), (4, at(200), at(400))]
    assert_same_rows(
        intervals, [*[(*row, False) for row in effective], (3, at(300), at(200), True)]
    )
    frames = spark_table(
        strained, "frames", [frame(n, "a") for n in (-5, 99, 100, 200, 399, 400)]
    )
    routed = history.route(frames, "config_id").select("seq", "config_id")
    assert_same_rows(routed, [(-5, 1), (99, 1), (100, 2), (200, 4), (399, 4)])


def test_late_frames_are_routed_to_store_and_period_by_timestamp(spark, tmp_path):
    output = tmp_path / "output"
    feeds = ["trades raw", "trades normalized"]
    old = config(1, feeds, db_location="old", r2_bucket="a", r2_upload_schedule="daily")
    new = config(
        2, feeds, db_location="new", r2_bucket="b", r2_upload_schedule="weekly"
    )
    batch = [trade_frame(1, at(1), at(1)), frame(2, "{", "trades")]
    data_dir = write_tables(
        tmp_path, frames=batch, feed_configs=[old], capabilities=[capability()]
    )
    jobs.record_across_config_changes(spark, data_dir, str(output))
    old_files = set(output.glob("stores/**/*.parquet")) | set(
        output.glob("archive/**/*.parquet")
    )

    next_batch = [*batch, *(trade_frame(seq, at(seq)) for seq in (99, 100, DAY))]
    write_tables(tmp_path, frames=next_batch, feed_configs=[new])
    periods = jobs.record_across_config_changes(
        spark, data_dir, str(output), since=at(100)
    )
    assert all(path.exists() for path in old_files)
    columns = [
        "edition",
        "period_start",
        "db_location",
        "n_frames",
        "n_stored",
        "n_archived",
    ]
    expected = [
        (0, SUNDAY, "old", 3, 3, 3),
        (1, date(2025, 3, 24), "new", 1, 1, 1),
        (1, MONDAY, "new", 1, 1, 0),
    ]
    assert_same_rows(periods.select(*columns), 2 * expected)

    recorder = Recorder(spark, str(output), by_destination=True)
    assert stored_seqs(spark, recorder) == {"old": [1, 2, 99], "new": [100, DAY]}
    restored = recorder.archive.restore(at(0), at(DAY), str(tmp_path / "restored"))
    assert_same_rows(
        restored.select("seq", "bucket"), [(1, "a"), (2, "a"), (99, "a"), (100, "b")]
    )
    copy_dir = str(tmp_path / "handed over")
    session = spark.newSession()
    shutil.copytree(recorder.store_folders()["old"], copy_dir)
    assert_same_rows(
        TypedTables(session, copy_dir).read_all("seq"), zip(["trades"] * 3, [1, 1, 99])
    )
    assert_same_rows(
        quarantine(session, copy_dir).read().select("reason"), [("malformed",)]
    )


def test_running_recorder_uses_configs_applied_by_another_session(spark, tmp_path):
    output = str(tmp_path / "output")
    landing = str(tmp_path / "frames.parquet")
    recorder = Recorder(spark, output, by_destination=True)
    recorder.configure(*edition(spark, config(db_location="old")))
    write_tables(tmp_path, frames=[frame(1, "a"), frame(2, "a")])
    query = recorder.start(
        read_landing(spark, landing, "parquet", stream=True), "0 seconds"
    )
    try:
        query.processAllAvailable()
        other = Recorder(session := spark.newSession(), output, by_destination=True)
        other.configure(*edition(session, config(db_location="new", buffer_capacity=1)))
        assert_same_rows(
            other.destinations().select("db_location", "n_stored"), [("new", 0)]
        )
        write_tables(tmp_path, frames=[frame(2, "a"), frame(3, "a"), frame(4, "a")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert stored_seqs(spark, recorder) == {"old": [1, 2], "new": [3, 4]}
    actual = recorder.destinations().select(
        "n_stored", "n_segments", "last_segment_seq", "logged"
    )
    assert_same_rows(actual, [(2, 2, 4, True)])


def test_failed_batch_is_retried_with_its_original_configs(spark, tmp_path):
    output = tmp_path / "output"
    landing = f"{write_tables(tmp_path, frames=[frame(1, 'a')])}/frames.parquet"

    def restart_recorder(location):
        recorder = Recorder(spark, str(output), by_destination=True)
        recorder.configure(*edition(spark, config(db_location=location)))
        recorder.run(read_landing(spark, landing, "parquet", stream=True))
        return recorder

    output.mkdir()
    (output / "seen").write_text("a file where the ledger should be")
    with pytest.raises(StreamingQueryException):
        restart_recorder("old")
    (output / "seen").unlink()
    write_tables(tmp_path, frames=[frame(1, "a"), frame(2, "a")])
    assert stored_seqs(spark, restart_recorder("new")) == {"old": [1], "new": [2]}


def test_batch_metrics_report_frames_rejects_and_lag(spark, tmp_path):
    configs = [config(feeds=["trades normalized"])]
    data_dir = write_tables(tmp_path, feed_configs=configs, capabilities=[capability()])
    first_batch = [
        trade_frame(1, at(1)),
        frame(5, "{", "trades"),
        frame(6, "a", provider=None),
    ]
    for frames in (first_batch, first_batch[:1]):
        write_tables(tmp_path, frames=frames)
        batches = jobs.recorder_loads(spark, data_dir, str(tmp_path / "output"))
    metrics = batches.selectExpr(*batches.columns[:6], "lag_us > 0")
    assert_same_rows(
        metrics, [(0, 2, 1, 1, at(1), at(5), True), (1, 0, 0, 0, None, None, None)]
    )
    assert batches.filter("started_ts <= stored_ts AND duration_ms > 0").count() == 2
