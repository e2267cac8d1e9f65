"""Test that row counts and feed logs add little overhead to writing a batch."""

from tapeworks.plans.recording import jobs
from tapeworks.streaming.recorder import Recorder
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    at,
    capability,
    config,
    spark_table,
    trade_frame,
    write_tables,
)
from tests.support.work import count_plan_operators, written_plans


def test_stored_row_counts_use_hash_aggregation(spark, tmp_path):
    configs = [config(feeds=["trades raw", "trades normalized"], buffer_capacity=5)]
    frames = [trade_frame(seq, at(seq), at(seq)) for seq in range(10)]
    write_tables(
        tmp_path, frames=frames, feed_configs=configs, capabilities=[capability()]
    )
    with written_plans() as plans:
        recorded = jobs.record_to_destinations(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert count_plan_operators(plans, "HashAggregate", "n_stored") == 1
    actual = recorded.select("mode", "n_stored", "n_segments", "last_segment_seq")
    assert_same_rows(actual, [("raw", 10, 3, 8), ("normalized", 20, 0, None)])


def test_log_writes_are_parallelized_across_all_cores(spark, tmp_path):
    feeds = [{"feed_type": "book", "mode": "raw"}]
    n_cores = spark.sparkContext.defaultParallelism
    configs = [
        config(
            n, log_location=f"{n}.log", symbols=[{"symbol": f"A{n}/ZUD", "data": feeds}]
        )
        for n in range(2 * n_cores)
    ]
    recorder = Recorder(spark, str(tmp_path), by_destination=True)
    capabilities = spark_table(spark, "capabilities", [capability()])
    recorder.configure(spark_table(spark, "feed_configs", configs), capabilities)
    files = list(tmp_path.glob("log/*/part-*"))
    assert len(files) == len(configs)
    assert len({file.name.split("-")[1] for file in files}) == n_cores
    assert_same_rows(recorder.destinations().select("logged"), [(True,)] * len(configs))
