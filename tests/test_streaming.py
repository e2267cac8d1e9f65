"""Tests that streaming results match batch results across micro-batch splits and restarts."""

import os
import random
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tapeworks.operators.frames import filter_raw_feed, text_frames
from tapeworks.operators.log_events import parse_log_events
from tapeworks.plans.catalog import get_all_jobs, load_sql_definition
from tapeworks.schemas import FEED_KEY, TABLE_SCHEMAS
from tapeworks.session import LOAD_BYTES
from tapeworks.sinks.destinations import location_folder_name
from tapeworks.sinks.stores import quarantine, raw_store
from tapeworks.sources.configs import read_subscriptions
from tapeworks.sources.landing import land_frames
from tapeworks.sources.log_files import read_log_files
from tapeworks.sources.tables import read_table, stream_table
from tapeworks.storage.table import Table
from tapeworks.streaming import health
from tapeworks.streaming.backlog import process_backlog
from tapeworks.streaming.forwarding import forward_messages, show_on_console
from tapeworks.streaming.recorder import Recorder, record_feeds
from tapeworks.streaming.segments import start_segments_stream
from tests.support.compare import assert_same_rows, run_sql
from tests.support.parallel import prefetch_results
from tests.support.tables import (
    capability,
    config,
    simulate_crash_before_commit,
    frame,
    read_rows,
    spark_table,
    unreadable,
    write_tables,
)

STREAMED_TABLES = ["frames", "log_lines", "trades", "ticks", "order_messages"]
NUMBERING_JOBS = ["stream_segments", "stream_capture_files", "record_to_destinations"]
# Sort column for each job that requires its loads to arrive in order.
LANDING_ORDER = {
    **dict.fromkeys(NUMBERING_JOBS, "seq"),
    "publish_closed_candles": "recv_ts",
}


def split_into_loads(rows, num_loads, sort_column=None):
    """Split rows into loads, adding to each some duplicate rows from earlier loads."""
    rows = sorted(rows, key=lambda row: row.get(sort_column, 0))
    boundaries = [len(rows) * i // num_loads for i in range(num_loads + 1)]
    return [
        rows[start:end] + random.Random(start).sample(rows[:start], start // 10)
        for start, end in zip(boundaries, boundaries[1:])
    ]


def run_in_three_loads(spark, odd_dir, tmp_path, job_name):
    tables = {table: read_rows(odd_dir, table) for table in TABLE_SCHEMAS}
    loads = {
        table: split_into_loads(tables.pop(table), 3, LANDING_ORDER.get(job_name))
        for table in STREAMED_TABLES
    }
    data_dir = write_tables(tmp_path, **tables)
    output = tmp_path / "output"
    for load_index in range(3):
        write_tables(tmp_path, **{table: loads[table][load_index] for table in loads})
        result = get_all_jobs()[job_name](spark, data_dir, str(output))
        if load_index == 1:
            last_batch_id = max(
                int(path.name) for path in output.glob("progress/commits/[0-9]*")
            )
            simulate_crash_before_commit(output, last_batch_id)
    return result


@pytest.fixture(scope="module")
def results(request, spark, odd_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("loads")
    yield from prefetch_results(
        request, lambda job: run_in_three_loads(spark, odd_dir, root / job, job)
    )


def test_running_stream_updates_table_after_each_load(spark, odd_dir, tmp_path):
    data_dir = write_tables(tmp_path, frames=[])
    output = str(tmp_path / "output")
    query = health.start_rates_stream(
        stream_table(spark, data_dir, "frames"), output, every="0 seconds"
    )
    try:
        for load in split_into_loads(read_rows(odd_dir, "frames"), 10):
            write_tables(tmp_path, frames=load)
            query.processAllAvailable()
            expected = run_sql(load_sql_definition("stream_message_rates"), data_dir)
            assert_same_rows(health.current_rates(spark, output), expected)
    finally:
        query.stop()


def test_backlog_is_read_in_bounded_batches_regardless_of_file_age(spark, tmp_path):
    session = spark.newSession()
    output = str(tmp_path / "output")
    session.conf.set(LOAD_BYTES.key, "1")
    for seq in range(3):
        data_dir = write_tables(tmp_path, frames=[frame(seq, "a")])
    get_all_jobs()["forward_frames"](session, data_dir, output)
    assert Table(spark, f"{output}/delivered").parts.next_load() == 3

    write_tables(tmp_path, frames=[frame(3, "restored from a backup")])
    os.utime(max((tmp_path / "frames.parquet").iterdir()), (1000, 1000))
    assert get_all_jobs()["forward_frames"](session, data_dir, output).count() == 4


@pytest.mark.parametrize("job", ["stream_segments", "run_feeds"])
def test_segments_are_ordered_by_seq_across_input_files(spark, tmp_path, job):
    session = spark.newSession()
    output = tmp_path / "output"
    session.conf.set(LOAD_BYTES.key, "1")
    configs = [config(buffer_capacity=7, buffer_swap_trigger=1.0)]
    data_dir = write_tables(tmp_path, feed_configs=configs, capabilities=[capability()])
    for start in (0, 30):
        for file_index in reversed(range(5)):
            write_tables(
                tmp_path,
                frames=[frame(start + n, "a") for n in range(file_index, 30, 5)],
            )
        get_all_jobs()[job](session, data_dir, str(output))
    positions_df = (
        raw_store(spark, str(output)).read().select("seq", "segment_no", "segment_pos")
    )
    assert_same_rows(positions_df, [(seq, *divmod(seq, 7)) for seq in range(60)])


def test_backlog_retries_only_failed_chunk_and_live_stream_resumes(spark, tmp_path):
    session = spark.newSession()
    output = tmp_path / "output"
    session.conf.set(LOAD_BYTES.key, "1")
    configs = [config(buffer_capacity=2, buffer_swap_trigger=1.0)]
    data_dir = write_tables(tmp_path, feed_configs=configs, capabilities=[capability()])
    for seqs in ([63, 200], [-1, 63], [64, 0]):
        write_tables(tmp_path, frames=[frame(seq, "a") for seq in seqs])
    subscriptions = read_subscriptions(session, data_dir)
    attempts = iter([subscriptions.with_threshold])
    failing_stub = SimpleNamespace(with_threshold=lambda df: next(attempts)(df))
    with pytest.raises(StopIteration):
        process_backlog(
            stream_table(session, data_dir, "frames"), failing_stub, str(output)
        )
    processed_files = [
        *output.glob("raw/**/*.parquet"),
        *tmp_path.glob("frames.parquet/*"),
    ]
    with unreadable(processed_files):
        process_backlog(
            stream_table(session, data_dir, "frames"), subscriptions, str(output)
        )
    write_tables(tmp_path, frames=[frame(201, "a")])
    live_stream = stream_table(session, data_dir, "frames", whole_loads=True)
    start_segments_stream(live_stream, subscriptions, str(output)).awaitTermination()
    positions_df = (
        raw_store(spark, str(output)).read().select("seq", "segment_no", "segment_pos")
    )
    indexed_seqs = enumerate([-1, 0, 63, 64, 200, 201])
    assert_same_rows(
        positions_df, [(seq, *divmod(index, 2)) for index, seq in indexed_seqs]
    )


def test_capture_files_are_flushed_once_and_round_trip_through_import(spark, tmp_path):
    output, mtimes = tmp_path / "output", {}
    for batch_id, seqs in enumerate([range(1, 6), range(4, 8), range(8, 15)]):
        data_dir = write_tables(
            tmp_path, frames=[frame(n, str(n)) for n in seqs], feed_configs=[]
        )
        segments = get_all_jobs()["stream_capture_files"](
            spark, data_dir, str(output), 4, 1.0
        )
        simulate_crash_before_commit(output, batch_id)
        for path in output.rglob("*.bin"):
            assert (
                mtimes.setdefault(path, path.stat().st_mtime_ns)
                == path.stat().st_mtime_ns
            )
        assert len(mtimes) == seqs[-1] // 4
    expected = [(1, 4, True), (5, 4, True), (9, 4, True), (13, 2, False)]
    assert_same_rows(segments.select("first_seq", "n_messages", "is_flushed"), expected)
    imported = get_all_jobs()["import_segments"](
        spark, data_dir, None, str(output), "north"
    )
    assert_same_rows(imported.select("seq", "raw"), [(n, str(n)) for n in range(1, 13)])


def test_feeds_are_routed_by_destination_and_reports_do_not_scan_stores(
    spark, tmp_path
):
    locations = {"book": "../a", "ticks": "/a", "trades": ""}
    configs = [
        config(index, [f"{feed_type} raw"], db_location=location, log_location=location)
        for index, (feed_type, location) in enumerate(locations.items())
    ]
    frames = [frame(1, "a", feed_type) for feed_type in locations]
    output = tmp_path / "output"
    write_tables(
        tmp_path, frames=frames, feed_configs=configs, capabilities=[capability()]
    )
    get_all_jobs()["record_to_destinations"](spark, str(tmp_path), str(output))

    recorder = Recorder(spark, str(output), by_destination=True)
    for feed_type, location in locations.items():
        partition = (
            spark.range(1).select(location_folder_name(lit(location))).first()[0]
        )
        store = raw_store(spark, f"{output}/stores/place={partition}")
        assert_same_rows(store.read().select("feed_type"), [(feed_type,)])
        events = parse_log_events(
            read_log_files(spark, f"{recorder.log_folder}/place={partition}")
        )
        assert_same_rows(events.select("feed_type").distinct(), [(feed_type,)])
    with unreadable((output / "stores").rglob("*.parquet")):
        assert_same_rows(
            recorder.destinations().select("n_stored", "logged"), [(1, True)] * 3
        )
        assert_same_rows(recorder.report().select("n_stored"), [(1,)] * 3)


def test_consumer_failure_stops_stream_and_batch_is_redelivered(spark, tmp_path):
    seqs_by_batch = {}

    def run_stream(consumer):
        messages = text_frames(stream_table(spark, str(tmp_path), "frames"))
        forward_messages(
            messages, str(tmp_path / "output"), consumer
        ).awaitTermination()

    def collect_batch(messages, batch_id):
        seqs_by_batch[batch_id] = sorted(row.seq for row in messages.collect())

    def fail_batch(_messages, _batch_id):
        raise ConnectionError("the consumer has gone")

    write_tables(tmp_path, frames=[frame(1, "a"), frame(1, "a")])
    run_stream(collect_batch)
    write_tables(tmp_path, frames=[frame(1, "a"), frame(2, "a"), frame(0, "late")])
    with pytest.raises(StreamingQueryException, match="the consumer has gone"):
        run_stream(fail_batch)
    run_stream(collect_batch)
    assert seqs_by_batch == {0: [1], 1: [0, 2]}


def test_console_consumer_prints_messages(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path, frames=[frame(1, "hello there")])
    messages = text_frames(stream_table(spark, data_dir, "frames"))
    forward_messages(
        messages, str(tmp_path / "output"), show_on_console
    ).awaitTermination()
    assert "hello there" in capsys.readouterr().out


def test_recorder_reports_invalid_configs_and_logs_start_events(
    spark, odd_dir, tmp_path, caplog
):
    report = get_all_jobs()["run_feeds"](spark, odd_dir, str(tmp_path))
    recorder = Recorder(spark, str(tmp_path))
    validation_sql = load_sql_definition("validate_feed_configs")
    invalid = run_sql(
        f"SELECT * FROM ({validation_sql}) WHERE verdict <> 'valid'", odd_dir
    )
    assert_same_rows(recorder.invalid_configs.read(), invalid)
    assert f"skipping {len(invalid)} invalid configs" in caplog.text

    started = parse_log_events(read_log_files(spark, recorder.log_folder)).filter(
        "event = 'started'"
    )
    loggable = report.filter("symbol <> ''")
    assert_same_rows(
        started.select(*FEED_KEY, "mode"), loggable.select(*FEED_KEY, "mode")
    )


def test_recorder_ingests_json_lines_from_initially_empty_folder(spark, tmp_path):
    landing = tmp_path / "landing"
    output = str(tmp_path / "output")
    configs = spark_table(
        spark, "feed_configs", [config(feeds=["book raw", "book normalized"])]
    )
    capabilities = spark_table(spark, "capabilities", [capability()])

    def run_recorder():
        return record_feeds(configs, capabilities, str(landing), output, "json").drop(
            *FEED_KEY
        )

    landing.mkdir()
    assert_same_rows(
        run_recorder(), [("raw", 0, None, 0, 0), ("normalized", 0, None, 0, 0)]
    )
    land_frames(spark_table(spark, "frames", [frame(7, "{}")]), str(landing))
    # Synthetic truncated JSON line.
    (landing / "torn.json").write_text('{"provider":"nor')
    assert_same_rows(run_recorder(), [("raw", 1, 7, 1, 0), ("normalized", 1, 7, 0, 1)])
    assert quarantine(spark, f"{output}/misfits").read().count() == 1


def test_recorder_logs_error_and_stops_on_write_failure(spark, tmp_path):
    tables = {
        "frames": [frame(1, "a")],
        "feed_configs": [config()],
        "capabilities": [capability()],
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    (tmp_path / "raw").write_text("a file where the store should be")
    with pytest.raises(StreamingQueryException):
        get_all_jobs()["run_feeds"](spark, data_dir, str(tmp_path))
    events = parse_log_events(
        read_log_files(spark, Recorder(spark, str(tmp_path)).log_folder)
    )
    assert_same_rows(events.select("event"), zip(["started", "error", "stopped"]))
    assert not spark.streams.active


def test_filter_raw_feed_streaming_result_matches_batch(spark, odd_dir, tmp_path):
    symbols = spark.sql("SELECT 'AAA/ZUD' AS symbol")
    sink = Table(spark, f"{tmp_path}/served")
    stream_df = filter_raw_feed(
        stream_table(spark, odd_dir, "frames"), "trades", symbols
    )
    forward_messages(stream_df, str(tmp_path), sink.append).awaitTermination()
    batch_df = filter_raw_feed(
        read_table(spark, odd_dir, "frames"), "trades", ["AAA/ZUD"]
    )
    assert_same_rows(sink.read(), batch_df.distinct())
