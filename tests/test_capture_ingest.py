"""Tests for incremental, exactly-once capture file ingestion. Corrupt files are synthetic."""

import hashlib
import re
from collections import Counter

import pytest

from tapeworks.plans.recording.jobs import ingest_capture_files
from tapeworks.sinks.stores import TypedTables, quarantine, raw_store
from tapeworks.streaming.capture_ingest import CaptureIngest
from tapeworks.tasks.capture_files import decode, encode
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    at,
    config,
    simulate_crash_before_commit,
    read_rows,
    trade_frame,
    unreadable,
    write_tables,
)

TRADES = encode(
    [trade_frame(1, at(0), at(1))["raw"].encode(), b"", b'{"p":"2","q":"3"}']
)


def reference_captures(files):
    keys = [
        (row["provider"], row["file_path"].split("/")[-1], row["file_bytes"])
        for row in files
    ]
    for (provider, name, content), n_files in Counter(keys).items():
        messages, decode_error = decode(content)
        status = "bad_content" if decode_error else "imported"
        if not re.fullmatch(
            r"(trades|book|candles|orders|ticks)_.+_\d{1,13}\.bin", name
        ):
            messages, status = None, "bad_name"
        sizes = [len(message.encode()) for message in messages or []]
        digest = hashlib.sha256(content).hexdigest()
        yield provider, name, digest, n_files, status, len(sizes), sum(sizes)


def test_incremental_ingest_matches_reference_after_crash_and_restart(inputs, tmp_path):
    (spark, source_dir), output = inputs, tmp_path / "output"
    files = read_rows(source_dir, "segment_files")
    data_dir = write_tables(
        tmp_path, feed_configs=read_rows(source_dir, "feed_configs")
    )
    for batch_id, batch in enumerate([files[::2], files[:5] + files[1::2]]):
        write_tables(tmp_path, segment_files=batch)
        captures = ingest_capture_files(spark, data_dir, str(output))
        simulate_crash_before_commit(output, batch_id)
    actual = captures.select(*captures.columns[:5], "n_messages", "raw_bytes")
    assert_same_rows(actual, reference_captures(files))
    assert captures.filter("(status = 'imported') <> (symbol IS NOT NULL)").isEmpty()


def test_imports_partial_file_once_complete_without_rereading_ingested_files(
    spark, tmp_path
):
    landing = tmp_path / "flushed"
    output = str(tmp_path / "output")
    (landing / "copies").mkdir(parents=True)
    first = landing / "trades_AAAZUD_1000.bin"
    second = landing / "trades_AAAZUD_2000.bin"
    first.write_bytes(TRADES)
    second.write_bytes(TRADES[:30])
    ingest = CaptureIngest(spark, output, spark.sql("SELECT 'AAA/ZUD' AS symbol"))
    ingest.poll(str(landing), "north")
    assert_same_rows(ingest.quarantined_files().select("reason"), [("truncated",)])

    second.write_bytes(TRADES)
    (landing / "copies" / first.name).write_bytes(TRADES)
    with unreadable([first]):
        ingest.poll(str(landing), "north")
        ingest.poll(str(landing), "north")
    counts = ingest.captures().select(
        "symbol", "n_files", "n_messages", "n_records", "n_rejected"
    )
    assert_same_rows(counts, [("AAA/ZUD", 2, 3, 3, 1), ("AAA/ZUD", 1, 3, 3, 1)])
    assert ingest.quarantined_files().isEmpty()
    records = (
        TypedTables(spark, output).read("trades").select("file_name", "seq", "data_pos")
    )
    positions = [(0, 0), (0, 1), (2, 0)]
    assert_same_rows(
        records, [(path.name, *pos) for path in (first, second) for pos in positions]
    )
    rejects = quarantine(spark, output).read()
    assert_same_rows(rejects.select("seq", "reason"), [(1, "malformed")] * 2)


def test_failed_poll_is_resumed_before_ingesting_new_files(spark, tmp_path):
    landing = tmp_path / "flushed"
    output = tmp_path / "output"
    job_args = (
        write_tables(tmp_path, feed_configs=[config()]),
        str(output),
        str(landing),
        "north",
    )
    landing.mkdir()
    output.mkdir()
    (landing / "trades_AAAZUD_1.bin").write_bytes(TRADES)
    (output / "trades").write_text("a file where a table should be")
    with pytest.raises(Exception, match="trades"):
        ingest_capture_files(spark, *job_args)
    (output / "trades").unlink()
    (landing / "trades_AAAZUD_2.bin").write_bytes(TRADES)
    captures = ingest_capture_files(spark, *job_args)
    assert_same_rows(captures.select("n_messages", "n_records"), [(3, 3)] * 2)
    assert raw_store(spark, str(output)).read().count() == 6


def test_watcher_ingests_file_written_while_running(spark, tmp_path):
    landing = tmp_path / "flushed"
    output = tmp_path / "output"
    landing.mkdir()
    ingest = CaptureIngest(spark, str(output), spark.sql("SELECT 'AAA/ZUD' AS symbol"))
    query = ingest.watch(str(landing), "north", "1 second")
    try:
        (landing / "trades_AAAZUD_1.bin").write_bytes(TRADES)
        for _ in range(300):
            query.awaitTermination(1)
            if (
                output / "captures" / "_versions"
            ).exists() and ingest.captures().dropna().count():
                break
    finally:
        query.stop()
    assert_same_rows(ingest.captures().select("status", "n_records"), [("imported", 3)])
