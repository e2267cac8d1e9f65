"""Tests that bitmaps detect and number new frames, with raw payloads shuffled once per sink."""

import pytest
from pyspark.sql.functions import pmod

from tapeworks.scaling.bitmaps import (
    build_bitmaps,
    range_partition_new_rows,
    with_existing_bits,
)
from tapeworks.session import BROADCAST_ROWS, SLICE_ROWS, TASK_ROWS
from tapeworks.sinks.stores import raw_store
from tapeworks.sources.landing import read_landing
from tapeworks.streaming.recorder import Recorder
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    at,
    capability,
    config,
    frame,
    spark_table,
    write_tables,
)
from tests.support.work import count_plan_operators, written_plans


@pytest.mark.parametrize("limits", [{}, {BROADCAST_ROWS: 0, SLICE_ROWS: 7}])
def test_new_rows_are_deduplicated_into_bounded_range_partitions(spark, limits):
    session = spark.newSession()
    for setting, value in {TASK_ROWS: 300, **limits}.items():
        session.conf.set(setting.key, str(value))
    boundary_df = session.createDataFrame([(-(2**63),), (2**63 - 1,)], "id bigint")
    df = session.range(-5000, 5000).union(boundary_df).withColumn("key", pmod("id", 2))
    incoming_df = df.union(df)
    existing_df = df.filter("id % 3 = 0")
    bitmaps_df = with_existing_bits(
        *(
            build_bitmaps(source_df, ["key"], "id")
            for source_df in (incoming_df, existing_df)
        ),
        ["key"],
    )
    new_df = range_partition_new_rows(
        incoming_df, bitmaps_df, ["key"], "id", ["key", "id"]
    )
    partitions = new_df.select("key", "id").rdd.glom().collect()
    assert sum(partitions, []) == sorted(
        df.filter("id % 3 != 0").select("key", "id").collect()
    )
    assert max(map(len, partitions)) < 2 * 300


def test_restart_shuffles_new_payloads_once_each_for_store_and_archive(spark, tmp_path):
    configs = [config(feeds=["book raw", "book normalized"], buffer_capacity=10)]
    tables = {"feed_configs": configs, "capabilities": [capability()]}
    landing_dir = f"{tmp_path}/frames.parquet"
    output_dir = str(tmp_path / "output")

    def run_recorder(seqs):
        write_tables(tmp_path, frames=[frame(seq, "a") for seq in seqs])
        recorder = Recorder(spark, output_dir)
        recorder.configure(*(spark_table(spark, *table) for table in tables.items()))
        with written_plans() as plans:
            recorder.run(read_landing(spark, landing_dir, "parquet", stream=True))
            landing_batch = read_landing(spark, landing_dir, "parquet")
            recorder.archive_closed_periods(landing_batch.frames, at(86_400))
        return recorder, plans

    run_recorder(range(0, 1000, 2))
    recorder, plans = run_recorder(range(1000))
    assert count_plan_operators(plans, "Exchange", "raw") == 2
    assert count_plan_operators(plans, "Exchange", "price") == 0
    positions_df = (
        raw_store(spark, output_dir).read().select("seq", "segment_no", "segment_pos")
    )
    arrival_order = enumerate([*range(0, 1000, 2), *range(1, 1000, 2)])
    assert_same_rows(
        positions_df, [(seq, *divmod(index, 8)) for index, seq in arrival_order]
    )
    assert_same_rows(
        recorder.periods().select("n_frames", "n_archived"), 2 * [(1000, 1000)]
    )
