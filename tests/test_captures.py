"""Tests for writing and importing binary capture files. Corrupt files are synthetic."""

import hashlib
import re
import struct
from collections import Counter
from datetime import datetime, timedelta, timezone
from io import BytesIO

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tapeworks.operators.frames import text_frames
from tapeworks.plans.recording.jobs import import_segments
from tapeworks.sinks.captures import write_captures
from tapeworks.sinks.stores import quarantine
from tapeworks.tasks.capture_files import decode, encode
from tests.support.compare import assert_same_rows
from tests.support.tables import at, config, frame, read_rows, spark_table, write_tables

THREE_MESSAGES = bytes.fromhex(
    "0300000000000000 0100000000000000 61 0200000000000000 c3a9 0000000000000000"
)


def test_encode_produces_expected_binary_layout():
    assert encode([b"a", "é".encode(), b""]) == THREE_MESSAGES


@given(st.lists(st.text()))
def test_encode_decode_round_trip(messages):
    assert decode(encode([message.encode() for message in messages])) == (
        messages,
        None,
    )


def test_decode_reports_corruption_reason():
    for length in range(len(THREE_MESSAGES)):
        assert decode(THREE_MESSAGES[:length]) == (None, "truncated")
    assert decode(b"\xff" * 16) == (None, "truncated")
    assert decode(THREE_MESSAGES + b"\0") == (None, "trailing_bytes")
    assert decode(encode([b"\xc3"])) == (None, "bad_utf8")


def reference_decode(content):
    """Read length-prefixed strings until EOF; return [] unless they re-encode to the input."""
    stream, messages = BytesIO(content[8:]), []
    while len(length_prefix := stream.read(8)) == 8:
        messages.append(
            stream.read(min(*struct.unpack("<Q", length_prefix), len(content)))
        )
    texts = [message.decode(errors="replace") for message in messages]
    return texts if encode([text.encode() for text in texts]) == content else []


def reference_import(data_dir):
    configs = read_rows(data_dir, "feed_configs")
    symbols = {
        item["symbol"] for row in configs for item in row["symbols"] or [] if item
    } - {None}
    files = {}
    for row in sorted(
        read_rows(data_dir, "segment_files"), key=lambda row: row["file_path"]
    ):
        name = row["file_path"].split("/")[-1]
        if match := re.fullmatch(
            r"(trades|book|candles|orders|ticks)_(.+)_(\d{1,13})\.bin", name
        ):
            symbol = min(
                (s for s in symbols if s.replace("/", "") == match[2]), default=match[2]
            )
            meta = int(match[3]), row["file_path"], (row["provider"], symbol, match[1])
            files.setdefault(
                (row["provider"], name, row["file_bytes"]), (*meta, row["file_bytes"])
            )
    counts = Counter()
    for flush_ms, path, feed, content in sorted(files.values()):
        flush_ts = datetime.fromtimestamp(0, timezone.utc) + timedelta(
            milliseconds=flush_ms
        )
        for message in reference_decode(content):
            counts[feed] += 1
            yield *feed, counts[feed], flush_ts, message, path


def test_import_matches_reference_after_rerun(inputs, tmp_path):
    spark, data_dir = inputs
    import_segments(spark, data_dir, str(tmp_path))
    assert_same_rows(
        import_segments(spark, data_dir, str(tmp_path)), reference_import(data_dir)
    )


def test_write_import_round_trip_preserves_messages(spark, tmp_path):
    rows = [frame(seq, f"message\n{seq} é") for seq in range(1, 12)]
    capture_dir = tmp_path / "with space"
    write_captures(
        text_frames(spark_table(spark, "frames", rows)), str(capture_dir), 4, 1.0
    )
    (capture_dir / "files" / "book_AAAZUD_1.bin").write_bytes(THREE_MESSAGES[:-1])
    (capture_dir / "files" / "notes.txt").write_text("not a capture")

    data_dir = write_tables(tmp_path, feed_configs=[config()])
    output = str(tmp_path / "imported")
    imported = import_segments(
        spark, data_dir, output, str(capture_dir / "files"), "north"
    )
    expected = [(row["symbol"], row["seq"], row["raw"]) for row in rows]
    assert_same_rows(imported.select("symbol", "seq", "raw"), expected)
    reasons = quarantine(spark, output).read().select("reason")
    assert_same_rows(reasons, [("truncated",), ("bad_name",)])


@pytest.mark.parametrize("subfolder", ["", "files"])
def test_overlapping_recordings_import_without_duplicates(spark, tmp_path, subfolder):
    capture_dir = tmp_path / "captures"
    output = str(tmp_path / "imported")
    for seqs in ([2, 3, 4, 5, 6], range(1, 10)):
        messages = text_frames(
            spark_table(spark, "frames", [frame(n, str(n)) for n in seqs])
        )
        write_captures(messages, str(capture_dir), 4, 1.0)
    (capture_dir / "files" / "book_AAAZUD_1.bin").touch()
    (capture_dir / "files" / ".hidden").write_bytes(THREE_MESSAGES)

    data_dir = write_tables(tmp_path, feed_configs=[config()])
    imported = import_segments(
        spark, data_dir, output, str(capture_dir / subfolder), "north"
    )
    assert_same_rows(imported.select("seq", "raw"), [(n, str(n)) for n in range(1, 10)])
    reasons = quarantine(spark, output).read().select("reason")
    assert_same_rows(reasons, [("truncated",), ("bad_name",)])


def test_write_preserves_files_with_colliding_names_and_is_idempotent(spark, tmp_path):
    rows = [frame(seq, str(seq), recv_ts=at(0)) for seq in range(5)]
    messages = text_frames(spark_table(spark, "frames", rows))
    for _ in range(2):
        manifest = write_captures(messages, str(tmp_path), 2, 1.0).collect()
    files = [path for path in (tmp_path / "files").rglob("*") if path.is_file()]
    assert len(files) == 3 and len({path.name for path in files}) == 1
    for row in manifest:
        content = (tmp_path / "files" / row.relative_path).read_bytes()
        assert hashlib.sha256(content).hexdigest() == row.sha256


def test_write_error_fails_job(spark, tmp_path):
    (tmp_path / "files").write_text("a file where the folder should be")
    with pytest.raises(Exception, match="directory"):
        write_captures(
            text_frames(spark_table(spark, "frames", [frame(1, "a")])), str(tmp_path)
        )


def test_import_prunes_files_by_symbol_and_time_range(spark, tmp_path):
    files_dir = tmp_path / "files"
    output = str(tmp_path / "output")
    midnight = 1_743_292_800_000
    files_dir.mkdir()
    (files_dir / f"book_AAAZUD_{midnight}.bin").write_bytes(THREE_MESSAGES)
    for name in (
        f"AAAZUD_{midnight - 1}",
        f"AAAZUD_{midnight + 86_400_000}",
        f"BZUD_{midnight}",
    ):
        (files_dir / f"book_{name}.bin").write_bytes(b"would be quarantined")
    job_args = (
        write_tables(tmp_path, feed_configs=[config()]),
        output,
        str(files_dir),
        "north",
    )
    assert (
        import_segments(spark, *job_args, ["AAA/ZUD"], at(0), at(86_400)).count() == 3
    )
    assert quarantine(spark, output).read().isEmpty()
