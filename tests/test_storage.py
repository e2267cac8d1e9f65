"""Tests that table writes are atomic, idempotent and safe to retry after a failure."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from tapeworks.session import LOAD_BYTES
from tapeworks.storage.scratch import staged
from tapeworks.storage.table import Table
from tests.support.compare import assert_same_rows


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("id").alias("id"))


def make_keyed_df(spark, *bounds):
    return spark.range(*bounds, numPartitions=1).select(
        (col("id") % 2).alias("key"), "id"
    )


def test_replace_overwrites_rows_without_affecting_existing_readers(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    snapshot_df = table.replace(make_keyed_df(spark, 3))
    assert_same_rows(table.replace(snapshot_df.filter("id > 0")), [(1, 1), (0, 2)])
    assert snapshot_df.count() == 3


def test_failed_write_preserves_previous_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(make_keyed_df(spark, 2))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            make_keyed_df(spark, 5).withColumn(
                "id", raise_error("disk full").cast("bigint")
            )
        )
    assert_same_rows(table.read(), [(0, 0), (1, 1)])
    assert table.replace(make_keyed_df(spark, 4)).count() == 4


def test_append_skips_replayed_load_and_rejects_older_load(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=["key"], sort_by=["id"])
    appended = [
        table.append(make_keyed_df(spark, load, load + 1), load) for load in (0, 1, 1)
    ]
    assert appended == [True, True, False]
    assert_same_rows(table.read(), [(0, 0), (1, 1)])
    assert_same_rows(table.read(before=1), [(0, 0)])
    with pytest.raises(ValueError, match="past load 0"):
        table.append(make_keyed_df(spark, 1), 0)


def test_streaming_append_rejects_table_written_by_batch_job(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(make_keyed_df(spark, 1))
    with pytest.raises(ValueError, match="by another job"):
        table.append(make_keyed_df(spark, 2), 0)


def test_table_with_merge_function_compacts_loads(spark, tmp_path):
    table = Table(spark, str(tmp_path), merge=add_up)
    for load in range(17):
        table.append(make_keyed_df(spark, load, load + 1), load)
    assert_same_rows(table.read(), add_up(make_keyed_df(spark, 17)))
    assert_same_rows(table.read(before=15), add_up(make_keyed_df(spark, 15)))
    ranges = [(part.first, part.last) for part in table.parts.current()]
    assert ranges == [(16, 16), (8, 15), (0, 7)]
    assert len(table.parts.obsolete()) == 16
    assert all(Path(part.path).exists() for part in table.parts.obsolete())


def test_default_table_bounds_part_count_and_lists_parts_in_manifest(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for load in range(100):
        table.append(make_keyed_df(spark, load, load + 1), load)
        assert len(list(table.parts.current())) <= 16
    assert_same_rows(table.read(), make_keyed_df(spark, 100))
    assert_same_rows(table.read_last_load(), [(1, 99)])
    names = max(tmp_path.glob("_versions/*.txt")).read_text().split()
    assert_same_rows(
        spark.read.parquet(*[f"{tmp_path}/{name}" for name in names]),
        make_keyed_df(spark, 100),
    )


def test_compaction_cleanup_deletes_only_parts_from_current_run(spark, tmp_path):
    Table(spark, str(tmp_path), frugal=True).append(make_keyed_df(spark, 1), 0)
    table = Table(spark, str(tmp_path), frugal=True)
    for load in range(1, 26):
        table.append(make_keyed_df(spark, load, load + 1), load)
    assert_same_rows(table.read(), make_keyed_df(spark, 26))
    assert [part.first for part in table.parts.current()] == [25, 24, 16, 8, 1, 0]
    assert sorted(part.first for part in table.parts.obsolete()) == list(range(16, 24))


def test_compaction_skips_large_parts(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(LOAD_BYTES.key, "1")
    table = Table(session, str(tmp_path))
    for load in range(9):
        table.append(make_keyed_df(session, load, load + 1), load)
    assert table.parts.obsolete() == []


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(make_keyed_df(spark, 4), ["key"]) as staged_df:
        assert_same_rows(staged_df.filter("key = 1").select("id"), [(1,), (3,)])
        files = [Path(urlparse(uri).path) for uri in staged_df.inputFiles()]
    assert files and not any(path.exists() for path in files)


def test_reads_all_loads_with_sparse_ids(spark, tmp_path):
    table = Table(spark, str(tmp_path), merge=add_up)
    loads = [0, 300, 511, 512, 3000]
    for load in loads:
        table.append(make_keyed_df(spark, load, load + 1), load)
    assert [part.first for part in table.parts.current()] == [3000, 512, 0]
    assert_same_rows(table.read(), [(0, 3812), (1, 511)])
    assert_same_rows(table.read(before=511), [(0, 300)])


def test_empty_table_preserves_columns(spark, tmp_path):
    table = Table(spark, str(tmp_path / "with space"), partition_by=["key"])
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.replace(make_keyed_df(spark, 0)).columns == ["key", "id"]
