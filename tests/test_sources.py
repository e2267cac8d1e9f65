"""Tests for reading landing folders and log files. The truncated lines are synthetic."""

import pytest

from tapeworks.plans.feeds.jobs import read_frames
from tapeworks.plans.health.jobs import read_feed_log
from tapeworks.sinks.stores import quarantine
from tapeworks.sources.landing import FORMATS, land_frames, read_landing
from tapeworks.sources.log_files import read_log_files
from tapeworks.sources.tables import read_table
from tapeworks.storage.table import Table
from tapeworks.streaming.loads import for_each_load
from tests.support.compare import assert_same_rows
from tests.support.tables import at, frame, spark_table


@pytest.mark.parametrize("file_format", FORMATS)
def test_landed_frames_round_trip_in_batch_and_streaming(
    spark, odd_dir, tmp_path, file_format
):
    frames = read_table(spark, odd_dir, "frames")
    folder = str(tmp_path / "landing")
    land_frames(frames.repartition(3), folder, file_format)
    assert_same_rows(read_landing(spark, folder, file_format).frames, frames)

    sink = Table(spark, str(tmp_path / "streamed"))
    stream = read_landing(spark, folder, file_format, stream=True).frames
    for_each_load(stream, str(tmp_path), sink.append).awaitTermination()
    assert_same_rows(sink.read(), frames)


def test_malformed_lines_are_quarantined(spark, tmp_path):
    folder = tmp_path / "landing"
    land_frames(spark_table(spark, "frames", [frame(1, "a")]), str(folder))
    valid = next(folder.glob("*.json")).read_text().strip()
    malformed = [
        "",
        valid[:40],
        valid + valid,
        valid.replace(":1,", ':"one",'),
        '{"raw":"a"}',
    ]
    (folder / "torn.json").write_text("\n".join(malformed))
    assert read_frames(spark, str(folder), str(tmp_path)).count() == 1
    assert_same_rows(
        quarantine(spark, str(tmp_path)).read().select("line"), zip(malformed)
    )


def test_parses_both_log_formats_into_events(spark, tmp_path):
    lines = [
        "[2025-03-30 01:00:00] [INFO] North | AAA/ZUD | Book | started",
        "[2025-03-30 01:00:01] [WARN] north | AAA",
        "[2025-03-30 01:00:02] [WARN] north | AAA/ZUD | Book | Raw | reconnecting attempt 2/5",
        "[2025-03-30 01:00:03] [ERROR] north | AAA/ZUD | Book | Normalized | closed | by peer",
    ]
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "north.log").write_text("\n".join(lines))
    events = read_feed_log(
        spark, str(tmp_path), str(tmp_path), str(tmp_path / "logs"), 60
    )
    assert_same_rows(
        events.select(
            "line_no", "ts", "provider", "mode", "event", "attempt", "reason"
        ),
        [
            (1, at(0), "north", None, "started", None, None),
            (3, at(2), "north", "raw", "reconnecting", 2, None),
            (4, at(3), "north", "normalized", "error", None, "closed | by peer"),
        ],
    )
    assert_same_rows(
        quarantine(spark, str(tmp_path)).read().select("line"), [(lines[1],)]
    )


def test_line_numbers_are_correct_when_file_spans_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    for name in ("a.log", "b.log"):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 1001))
        )
    lines = read_log_files(session, str(tmp_path)).select("line_no", "line")
    assert_same_rows(lines, 2 * [(line_no, str(line_no)) for line_no in range(1, 1001)])
