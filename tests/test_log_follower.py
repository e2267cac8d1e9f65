"""Log tailing emits complete lines regardless of read boundaries. All logs are synthetic."""

from collections import defaultdict
from itertools import accumulate, chain

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeworks.plans.health.jobs import follow_growing_logs
from tapeworks.streaming.log_follower import LogFollower, stream_appended_bytes
from tapeworks.tasks.growing_files import GrowingFiles
from tests.support.compare import assert_same_rows
from tests.support.tables import at, simulate_crash_before_commit, log


def append(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("ab") as file:
        file.write(content)


def complete_lines(name, content):
    lines = content.split(b"\n")[:-1]
    offsets = accumulate((len(line) + 1 for line in lines), initial=0)
    return [
        (name, offset, line.decode(errors="replace"))
        for offset, line in zip(offsets, lines)
    ]


def make_log_line(seconds, message):
    return log((seconds, message))[0]["line"].encode()


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(0, 50)), max_size=80),
    st.integers(1, 60),
)
def test_partitions_cover_exactly_the_appended_bytes(files, task_bytes):
    options = {"root_uri": "file:///logs", "pattern": "*", "task_bytes": task_bytes}
    start = {str(index): size for index, (size, _) in enumerate(files)}
    end = {str(index): size + appended for index, (size, appended) in enumerate(files)}
    partitions = [
        p.value for p in GrowingFiles(options).streamReader(None).partitions(start, end)
    ]
    covered = [
        (path, offset + n)
        for path, offset, size in chain(*partitions)
        for n in range(size)
    ]
    assert covered == [
        (path, offset) for path in end for offset in range(start[path], end[path])
    ]
    assert all(
        sum(size for *_, size in partition) <= task_bytes for partition in partitions
    )


def test_handles_split_lines_split_characters_and_crash_without_rereading(
    spark, tmp_path
):
    log_dir = tmp_path / "log files"
    output = tmp_path / "output"
    first = "é🙂\n\n\nsame\r\nsame\r\n".encode() + b"x" * 40 + b"\xff\nnever finished"
    contents = {"a.log": first, "later/b.log": b"\none\ntwo\n"}
    offsets = {"a.log": [0, 4, 30, 99], "later/b.log": [0, 0, 5, 99]}
    append(log_dir / ".hidden", b"skipped\n")
    for batch_id in range(3):
        for name, content in contents.items():
            if chunk := content[offsets[name][batch_id] : offsets[name][batch_id + 1]]:
                append(log_dir / name, chunk)
        follower = LogFollower(spark, str(output))
        follower.run(stream_appended_bytes(spark, str(log_dir), task_bytes=16))
        if batch_id == 0:
            assert follower.lines().isEmpty()
            (log_dir / "a.log").write_bytes(b"\n" * 4)
        if batch_id == 1:
            assert follower.lines().count() == 7
            simulate_crash_before_commit(output, batch_id)
    expected = [
        line for name in contents for line in complete_lines(name, contents[name])
    ]
    assert_same_rows(
        follower.lines().select("file_path", "byte_offset", "line"), expected
    )
    assert (log_dir / "later/b.log").read_bytes() == contents["later/b.log"]


def test_running_follower_updates_status_and_resets_offset_on_file_replacement(
    spark, tmp_path
):
    path = tmp_path / "logs" / "north.log"
    follower = LogFollower(spark, str(tmp_path / "output"))
    append(
        path,
        make_log_line(0, "started")
        + b"\n"
        + make_log_line(5, "reconnecting attempt 1/5"),
    )
    query = follower.start(stream_appended_bytes(spark, str(path.parent)), "1 second")

    def get_status():
        query.processAllAvailable()
        return tuple(
            follower.status().select("last_event", "reconnect_attempts_total").first()
        )

    try:
        assert get_status() == ("started", 0)
        append(path, b"\ntorn")
        assert get_status() == ("reconnecting", 1)
        append(path.with_name(".new"), make_log_line(9, "reconnected") + b"\n")
        path.with_name(".new").replace(path)
        assert get_status() == ("reconnected", 1)
    finally:
        query.stop()


def test_job_applies_utc_offset_and_nulls_fields_of_unrecognized_lines(spark, tmp_path):
    unknown = make_log_line(0, "started").replace(b"INFO", b"WARN")
    append(
        tmp_path / "logs" / "north.log",
        make_log_line(3600, "stopped") + b"\n" + unknown + b"\n",
    )
    lines = follow_growing_logs(spark, str(tmp_path), utc_offset_min=60)
    expected = [(at(0), "north", "stopped"), (None, None, None)]
    assert_same_rows(lines.select("ts", "provider", "event"), expected)


def rotate(path, by_copy=False):
    """Rotate by rename or copytruncate, incrementing backup suffixes and leaving an empty log."""
    for index in range(len(list(path.parent.glob(f"{path.name}.*"))), 0, -1):
        path.with_name(f"{path.name}.{index}").rename(f"{path}.{index + 1}")
    if by_copy:
        append(path.with_name(f"{path.name}.1"), path.read_bytes())
    else:
        path.rename(f"{path}.1")
    path.write_bytes(b"")


def make_rotating_reader(log_dir):
    options = {"root_uri": log_dir.as_uri(), "pattern": "*.log", "task_bytes": 7}
    return GrowingFiles({**options, "rotated_suffix": "[.][0-9]+"}).streamReader(None)


def read_load(reader, start, end):
    batches = chain.from_iterable(map(reader.read, reader.partitions(start, end)))
    return [chunk for batch in batches for chunk in batch.to_pylist()]


@settings(deadline=None, database=None)
@given(
    steps=st.lists(
        st.sampled_from(["write", "rename", "copy", "list", "read"]), max_size=40
    )
)
def test_rotation_never_loses_or_duplicates_bytes(tmp_path_factory, steps):
    path = tmp_path_factory.mktemp("logs") / "a.log"
    path.touch()
    reader = make_rotating_reader(path.parent)
    start = {}
    end = {}
    written, delivered = [b""], defaultdict(bytes)
    for index, step in enumerate([*steps, "list", "read"]):
        if step == "write":
            append(path, line := b"line %d\ntorn " % index)
            written[-1] += line
        elif step == "list":
            end = reader.latestOffset()
        elif step == "read":
            for chunk in read_load(reader, start, end):
                assert chunk["byte_offset"] == len(delivered[chunk["file_path"]])
                delivered[chunk["file_path"]] += (
                    chunk["content"] + b"\n" * chunk["ends_line"]
                )
            start = end
        else:
            rotate(path, by_copy=step == "copy")
            written.append(b"")
    assert sorted(delivered.values()) == sorted(filter(None, written))


def test_batch_fails_when_listed_file_is_overwritten_before_read(tmp_path):
    append(tmp_path / "a.log", b"first\n")
    reader = make_rotating_reader(tmp_path)
    end_offset = reader.latestOffset()
    (tmp_path / "a.log").write_bytes(b"another, longer one\n")
    with pytest.raises(FileNotFoundError, match="before it was read"):
        read_load(reader, {}, end_offset)


def test_job_recovers_when_log_rotates_between_crash_and_restart(spark, tmp_path):
    path = tmp_path / "logs" / "north.log"
    output = tmp_path / "output"
    attempts = [f"reconnecting attempt {attempt}/5" for attempt in (1, 2, 3)]
    lines = [
        make_log_line(*event)
        for event in enumerate(["started", *attempts, "reconnected"])
    ]

    def run_job():
        return follow_growing_logs(
            spark, str(tmp_path), str(output), rotated_suffix="[.][0-9]+"
        )

    append(path, lines[0] + b"\n" + lines[1][:9])
    assert run_job().count() == 1
    simulate_crash_before_commit(output, 0)
    append(path, lines[1][9:] + b"\n")
    rotate(path)
    append(path, b"\n".join([*lines[2:], b""]))
    assert_same_rows(run_job().select("line"), [(line.decode(),) for line in lines])
    status = LogFollower(spark, str(output)).status()
    assert_same_rows(
        status.select("last_event", "reconnect_attempts_total"), [("reconnected", 3)]
    )
