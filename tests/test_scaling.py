"""Correctness and skew tests for sliced scans, salted joins and connected components."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    desc,
    explode,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tapeworks.plans.markets.jobs import rolling_ticker_stats
from tapeworks.scaling import running
from tapeworks.scaling.components import find_connected_components
from tapeworks.scaling.lookup import Lookup, salted_join
from tapeworks.scaling.rows import exceeds_row_count
from tapeworks.scaling.running import FrameBounds
from tapeworks.scaling.slices import UNSLICED, Slices
from tapeworks.session import SLICE_ROWS, TASK_ROWS
from tests.support.compare import assert_same_rows
from tests.support.tables import stored, write_tables


def make_skewed_df(spark, n_rows):
    """Build rows where a third share a key and half of those share a time. Most values are null."""
    row_id = col("id")
    return spark.range(n_rows).select(
        when(row_id % 3 == 0, 0).otherwise(1 + row_id % 1000).alias("key"),
        when(row_id % 2 == 0, 0).otherwise(F.hash(row_id)).alias("time"),
        row_id,
        when(F.hash(row_id) % 20 == 0, F.hash(row_id) % 999).alias("value"),
    )


def test_sliced_scan_matches_native_window_functions(strained):
    df = make_skewed_df(strained, 90_000)
    slices = Slices(df, ["key"], ["time", "id"])
    window = Window.partitionBy("key").orderBy("time", "id")
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    after = before.orderBy(desc("time"), desc("id"))
    expr_pairs = {
        "n": (running.row_count(FrameBounds.BEFORE), count("*").over(before)),
        "sum": (running.total("value"), zeroifnull(F.sum("value").over(window))),
        "max": (
            running.highest("value", FrameBounds.BEFORE),
            F.max("value").over(before),
        ),
        "min": (running.lowest("value", FrameBounds.AFTER), F.min("value").over(after)),
        "last": (running.latest("value"), last("value", True).over(window)),
        "lag": (running.previous("value"), lag(struct("value")).over(window)),
        "lead": (running.following("value"), lead(struct("value")).over(window)),
        "tail": (
            running.recent("id", 20),
            collect_list("id").over(before.rowsBetween(-20, -1)),
        ),
    }
    scanned = slices.scan(
        df, **{name: sliced for name, (sliced, _) in expr_pairs.items()}
    )
    expected = df.withColumns(
        {name: native for name, (_, native) in expr_pairs.items()}
    )
    assert scanned.agg(F.max(slices.column)).first()[0] > 4096
    assert scanned.select(*expected.columns).exceptAll(expected).isEmpty()
    assert scanned.count() == 90_000


def test_hot_key_is_sliced_evenly_despite_tied_timestamps(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS.key, "2000")
    df = make_skewed_df(session, 300_000)
    slices = Slices(df, ["key"], ["time", "id"])
    sizes = slices.assign(df).groupBy("key", slices.column).count().collect()
    assert max(size for _, _, size in sizes) < 2 * 2000
    assert {key for key, slice_id, _ in sizes if slice_id != UNSLICED} == {0}


@pytest.mark.parametrize("extra_copies", [1, 5000])
def test_deduplicates_and_preaggregates_heavily_duplicated_rows(
    strained, capsys, extra_copies
):
    df = make_skewed_df(strained, 10_000)
    duplicates = make_skewed_df(strained, 1).withColumn(
        "n", explode(array_repeat(lit(0), extra_copies))
    )
    input_df = df.union(df).union(duplicates.drop("n"))
    deduplicated = Slices(input_df, ["key"], ["time", "id"]).distinct(input_df)
    deduplicated.explain()
    assert ("HashAggregate" in capsys.readouterr().out) == (extra_copies > 1)
    assert_same_rows(deduplicated.select(*df.columns), df)


@pytest.mark.parametrize("n_symbols", [1, 500])
def test_partition_size_stays_bounded_for_large_inputs(
    spark, tmp_path, capsys, n_symbols
):
    trades = [
        stored(n, n, str(n % n_symbols), price=1.0 + n % 7, qty=1.0)
        for n in range(20_000)
    ]
    session = spark.newSession()
    data_dir = write_tables(tmp_path, trades=trades)
    session.conf.set(SLICE_ROWS.key, "100")
    session.conf.set(TASK_ROWS.key, "1000")
    stats = rolling_ticker_stats(session, data_dir)
    assert (
        stats.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1500
    )
    assert_same_rows(stats, rolling_ticker_stats(spark, data_dir))
    stats.collect()
    stats.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len(re.findall(r"- Exchange .*REPARTITION_BY_NUM", plan)) == 1


def test_small_inputs_are_not_sliced(spark):
    assert not Slices(make_skewed_df(spark, 1000), ["key"], ["id"]).has_cuts
    assert exceeds_row_count(spark.range(5), 4) and not exceeds_row_count(
        spark.range(5), 5
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(strained, how):
    df = make_skewed_df(strained, 3000)
    lookup_df = strained.range(900).select(
        (col("id") % 500).alias("key"), col("id").alias("extra")
    )
    joined = Lookup(lookup_df, ["key"]).join(df, how, spread_by="id")
    assert_same_rows(joined, df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(SLICE_ROWS.key, "500")
    lookup_df = session.range(1000).select(col("id").cast("int").alias("key"))
    df = make_skewed_df(session, 192_000)
    joined = salted_join(df, lookup_df, ["key"], "inner", spread_by="id")
    sizes = [size for _, size in joined.groupBy(spark_partition_id()).count().collect()]
    assert sum(sizes) == df.join(lookup_df, "key").count()
    assert max(sizes) < 3 * sum(sizes) / 64


def test_connected_components_handle_long_chain_star_and_cycles(spark):
    chain = random.Random(1).sample(range(200), 200)
    star_edges = [(leaf, 999) for leaf in range(500, 600)]
    edges = [*zip(chain, chain[1:]), *star_edges, (700, 700), (801, 800), (800, 801)]
    roots = find_connected_components(
        spark.createDataFrame(edges, "node bigint, neighbour bigint")
    )
    expected = [(node, 0) for node in range(1, 200)]
    expected += [(node, 500) for node in [*range(501, 600), 999]]
    assert_same_rows(roots, [*expected, (801, 800)])
