"""Tests for the on-disk output of batch jobs and their behavior on reruns."""

import shutil
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from tapeworks.operators.frames import text_frames
from tapeworks.plans.catalog import load_sql_definition
from tapeworks.plans.health.jobs import export_metrics_text
from tapeworks.plans.recording import jobs
from tapeworks.sinks.archive import MAX_SMALL_PACKS, Archive, CorruptArchiveError
from tapeworks.sinks.catalog_tables import BUCKET_KEY, CatalogTables
from tapeworks.sinks.history import append_history
from tapeworks.sinks.merged_trades import MergedTrades
from tapeworks.sinks.stores import quarantine, raw_store
from tapeworks.sinks.text_export import export_text
from tapeworks.sources.tables import read_table
from tapeworks.storage.parts import Parts
from tapeworks.storage.table import Table
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import (
    at,
    capability,
    config,
    frame,
    read_rows,
    spark_table,
    stored,
    trade_frame,
    unreadable,
    write_tables,
)

DAY = 86_400


@pytest.mark.parametrize(
    "name", ["write_segments", "export_order_frames", "store_history"]
)
def test_rerun_is_idempotent(spark, odd_dir, tmp_path, name):
    for _ in range(2):
        result = getattr(jobs, name)(spark, odd_dir, str(tmp_path))
    assert_same_rows(result, run_sql(load_sql_definition(name), odd_dir))


def test_merge_trades_is_incremental_and_idempotent(spark, sample_dir, tmp_path):
    frames, trades = (read_rows(sample_dir, name) for name in ("frames", "trades"))
    for day, batch in enumerate([frames[::2], frames[1::2], frames[1::2]]):
        data_dir = write_tables(tmp_path / str(day), frames=batch, trades=trades)
        merged = jobs.merge_trades(spark, data_dir, str(tmp_path / "output"))
    expected = run_sql(load_sql_definition("merge_trades"), sample_dir).drop_columns(
        "action"
    )
    assert_same_rows(merged.drop("action"), expected)
    assert_same_rows(merged.select("action").distinct(), [("kept",), ("unchanged",)])


def test_raw_store_preserves_frames_sorted_by_feed_and_seq(spark, odd_dir, tmp_path):
    jobs.write_segments(spark, odd_dir, str(tmp_path))
    routed = load_sql_definition("route_subscriptions")
    expected = run_sql(
        f"SELECT * EXCLUDE (mode) FROM ({routed}) WHERE mode = 'raw'", odd_dir
    )
    stored_df = raw_store(spark, str(tmp_path)).read()
    assert_same_rows(stored_df.select(*expected.column_names), expected)
    for path in tmp_path.rglob("*.parquet"):
        rows = pq.ParquetFile(path).read().to_pylist()
        keys = [(row["provider"], row["symbol"], row["seq"]) for row in rows]
        assert keys == sorted(keys)


def test_typed_tables_are_queryable_and_rejects_are_quarantined(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        jobs.write_tables(spark, odd_dir, str(tmp_path))
    orders = spark.sql("SELECT * EXCEPT (recv_ts, day) FROM decoded_orders")
    assert_same_rows(orders, run_sql(load_sql_definition("normalize_orders"), odd_dir))
    rejected = quarantine(spark, str(tmp_path)).read()
    assert_same_rows(rejected, run_sql(load_sql_definition("rejected_frames"), odd_dir))


def test_exported_text_files_sorted_by_name_are_in_seq_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [frame(seq, f"\ufeff{seq}\r\né", "orders") for seq in range(500)]
    export_text(text_frames(spark_table(session, "frames", rows[:3])), str(tmp_path))
    export_text(
        text_frames(spark_table(session, "frames", rows[::-1] + rows)), str(tmp_path)
    )
    files = sorted(
        (tmp_path / Parts(spark, str(tmp_path)).newest().name).rglob("*.txt")
    )
    assert len(files) > 1
    exported_text = b"".join(path.read_bytes() for path in files).decode()
    assert exported_text == "".join(row["raw"] + "\n" for row in rows)


def test_archive_appends_late_frames_and_new_periods(spark, odd_dir, tmp_path):
    frames = read_rows(odd_dir, "frames")
    archive = tmp_path / "archive"
    configs = {
        name: read_rows(odd_dir, name) for name in ("feed_configs", "capabilities")
    }
    data_dir = write_tables(tmp_path, frames=frames[::2], **configs)
    initial = jobs.archive_periods(
        spark, data_dir, str(archive), datetime(2025, 3, 31, 23, 59)
    )
    assert max(row.period_end for row in initial.collect()) <= date(2025, 3, 31)

    write_tables(tmp_path, frames=frames[1::2])
    jobs.archive_periods(spark, data_dir, str(archive))
    files = set((archive / "frames").rglob("*.parquet"))
    manifest = jobs.archive_periods(spark, data_dir, str(archive))
    assert set((archive / "frames").rglob("*.parquet")) == files
    assert_same_rows(manifest, run_sql(load_sql_definition("archive_periods"), odd_dir))


def test_exported_metrics_are_grouped_under_their_headers(spark, odd_dir, tmp_path):
    export_metrics_text(spark, odd_dir, str(tmp_path))
    files = sorted((tmp_path / Parts(spark, str(tmp_path)).newest().name).glob("*.txt"))
    preamble, *sections = "".join(path.read_text() for path in files).split("# HELP ")
    assert preamble == "" and len(sections) == 5
    for header, declaration, *samples in map(str.splitlines, sections):
        assert declaration.startswith(f"# TYPE {header.split()[0]} ")
        assert samples and all(
            sample.startswith(header.split()[0]) for sample in samples
        )


def daily_archive_input(folder, *seqs):
    frames = [frame(seq, f"é{seq}") for seq in seqs]
    configs = [config(r2_upload_schedule="daily")]
    return write_tables(
        folder, frames=frames, feed_configs=configs, capabilities=[capability()]
    )


def first_day_files(folder):
    return set(folder.rglob("*=2025-03-30/**/*.parquet"))


def test_archive_does_not_read_or_rewrite_unaffected_partitions(spark, tmp_path):
    archive = tmp_path / "archive"
    jobs.archive_periods(
        spark, daily_archive_input(tmp_path / "1", 0, 1, DAY), str(archive)
    )
    next_data_dir = daily_archive_input(tmp_path / "2", -9 * DAY, DAY, DAY + 1)
    original_files = first_day_files(archive)
    with unreadable(original_files):
        manifest = jobs.archive_periods(spark, next_data_dir, str(archive))
        expected = [(-9 * DAY, 1), (0, 2), (DAY, 2)]
        assert_same_rows(manifest.select("first_seq", "n_messages"), expected)
    assert first_day_files(archive) == original_files


def test_next_run_backfills_manifest_after_failed_append(spark, tmp_path, monkeypatch):
    archive = str(tmp_path / "archive")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "append", lambda *_: 1 / 0)
        jobs.archive_periods(spark, daily_archive_input(tmp_path / "1", 0), archive)
    manifest = jobs.archive_periods(
        spark, daily_archive_input(tmp_path / "2", DAY), archive
    )
    assert_same_rows(manifest.select("first_seq"), [(0,), (DAY,)])


def test_schedule_or_bucket_change_does_not_rearchive_frames(spark, tmp_path):
    archive = str(tmp_path / "archive")
    data_dir = daily_archive_input(tmp_path, 1, 2, 4)
    jobs.archive_periods(spark, data_dir, archive)
    write_tables(
        tmp_path, frames=[frame(3, "late")], feed_configs=[config(2, r2_bucket="")]
    )
    manifest = jobs.archive_periods(spark, data_dir, archive)
    assert_same_rows(
        manifest.select("schedule", "n_messages"), [("daily", 3), ("weekly", 1)]
    )
    restored = jobs.restore_archive(spark, archive, None, at(0), at(DAY)).select(
        "seq", "bucket"
    )
    assert_same_rows(restored, [(1, "cold"), (2, "cold"), (3, ""), (4, "cold")])


def test_archive_compacts_small_files_from_late_frames(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    seqs = range(2 * MAX_SMALL_PACKS + 2)
    for seq in seqs:
        late = text_frames(
            spark_table(spark, "frames", [frame(0, "a"), frame(seq, "a")])
        )
        archive.add_closed_periods(
            late.selectExpr("*", "'b' bucket", "'daily' schedule"), at(DAY)
        )
    for pack in archive.obsolete_packs().collect():
        shutil.rmtree(
            tmp_path / "frames/bucket=b/period_start=2025-03-30" / f"pack={pack.pack}"
        )
    assert len(first_day_files(tmp_path)) == 2
    assert_same_rows(
        archive.restore(at(0), at(DAY), f"{tmp_path}/back").select("seq"), zip(seqs)
    )


def test_reregistered_bucketed_tables_join_without_shuffle(spark, sample_dir, tmp_path):
    folder = str(tmp_path / "it's here")
    jobs.write_catalog_tables(spark, sample_dir, folder, "first_", buckets=3)
    session = spark.newSession()
    for _ in range(2):
        CatalogTables(session, folder).register("again_")
    trades, ticks = map(session.table, ["again_trades", "again_ticks"])
    joined = trades.join(ticks.hint("merge"), BUCKET_KEY)
    assert joined.collect()
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    orders = session.sql(
        "SELECT * EXCEPT (recv_ts, minute_start, day) FROM again_orders"
    )
    assert_same_rows(
        orders, run_sql(load_sql_definition("normalize_orders"), sample_dir)
    )


def test_restore_unions_overlapping_ranges_and_reports_corrupt_period(spark, tmp_path):
    archive = tmp_path / "archive"
    output = str(tmp_path / "restored")
    data_dir = daily_archive_input(tmp_path, 4, 5, 5, 9, DAY, DAY + 1)
    jobs.archive_periods(spark, data_dir, str(archive))
    jobs.restore_archive(spark, str(archive), output, at(5), at(DAY))
    jobs.restore_archive(spark, str(archive), output, at(9), at(DAY + 1))
    expected = spark_table(
        spark, "frames", [frame(seq, f"é{seq}") for seq in (5, 9, DAY)]
    )
    assert_same_rows(read_table(spark, output, "frames"), expected)

    (file,) = first_day_files(archive)
    file.with_name("doubled.parquet").write_bytes(file.read_bytes())
    jobs.restore_archive(spark, str(archive), output, at(DAY), at(2 * DAY))
    with pytest.raises(
        CorruptArchiveError, match="symbol=AAA/ZUD.*period_start=2025-03-30"
    ):
        jobs.restore_archive(spark, str(archive), output, at(DAY - 1), at(DAY))


def test_history_skips_unaffected_partitions_and_stores_rejects(spark, tmp_path):
    history = tmp_path / "history"
    frames = [trade_frame(n, at(n)) for n in (0, DAY, DAY + 1)]
    jobs.store_history(
        spark, write_tables(tmp_path / "1", frames=frames[:2]), str(history)
    )
    incoming_df = spark_table(spark, "frames", [*frames[1:], frame(DAY, "{")])
    original_files = first_day_files(history)
    with unreadable(original_files):
        append_history(text_frames(incoming_df), str(history))
    assert first_day_files(history) == original_files
    trades = read_table(spark, str(history), "trades")
    assert_same_rows(trades.select("seq"), zip([0, DAY, DAY + 1]))
    rejected = spark.read.parquet(f"{history}/rejected_frames.parquet")
    assert_same_rows(rejected.select("raw", "reason"), [("{", "malformed")])


def test_history_appends_to_table_with_unpartitioned_files(spark, tmp_path):
    frames = [trade_frame(seq, at(seq)) for seq in (1, 2)]
    data_dir = write_tables(
        tmp_path, frames=frames, trades=[stored(1, 1, price=1.0, qty=9.0)]
    )
    jobs.store_history(spark, data_dir, data_dir)
    assert_same_rows(
        read_table(spark, data_dir, "trades").select("seq", "qty"), [(1, 9), (2, 1)]
    )


def test_merge_does_not_read_or_rewrite_unaffected_partitions(spark, tmp_path):
    def make_trades_df(*rows):
        values = [
            stored(seq, seconds, price=1.0, qty=qty) for seq, seconds, qty in rows
        ]
        return spark_table(spark, "trades", values)

    merged = MergedTrades(spark, str(tmp_path))
    merged.merge(
        make_trades_df((1, 0, 1.0), (2, DAY, 1.0)), make_trades_df((3, DAY, 1.0))
    )
    original_files = first_day_files(tmp_path)
    with unreadable(original_files):
        merged.merge(make_trades_df(), make_trades_df((2, 2 * DAY, 5.0)))
        merged.merge(
            make_trades_df((2, DAY, 1.0)), make_trades_df((3, DAY, 7.0), (4, DAY, 1.0))
        )
    assert first_day_files(tmp_path) == original_files
    expected = [
        (1, 1.0, "kept"),
        (2, 5.0, "kept"),
        (3, 7.0, "updated"),
        (4, 1.0, "inserted"),
    ]
    assert_same_rows(merged.read().select("seq", "qty", "action"), expected)


def test_merge_job_skips_processed_files_and_unaffected_partitions(spark, tmp_path):
    output = tmp_path / "output"
    trades = [stored(1, 0, price=1.0, qty=1.0)]
    data_dir = write_tables(tmp_path / "data folder", trades=trades, frames=[])
    jobs.merge_trades(spark, data_dir, str(output))
    write_tables(tmp_path / "data folder", frames=[trade_frame(DAY, at(DAY))])
    with unreadable(first_day_files(output)):
        merged = jobs.merge_trades(spark, data_dir, str(output))
    assert_same_rows(merged.select("seq", "action"), [(1, "kept"), (DAY, "inserted")])
