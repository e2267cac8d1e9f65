"""Asset graph operations, where assets are nodes and each ``BASE/QUOTE`` symbol is an edge."""

from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    substring_index,
    when,
)

from tapeworks.functions.times import MINUTE, floor_time
from tapeworks.operators.cleaning import good_quotes, last_mid
from tapeworks.scaling.lookup import Lookup, salted_join
from tapeworks.scaling.rows import union_all
from tapeworks.session import SLICE_ROWS, checkpoint

CASH_ASSET = "ZUD"

_CHECKPOINT_INTERVAL_HOPS = 4
# Union and checkpoint the results of completed search rounds once this many accumulate.
_MAX_BRANCHES = 8


def _get_latest_pair_rates(ticks: DataFrame, *group_columns: Column) -> DataFrame:
    """Return the latest mid price, as ``rate``, of each symbol that pairs two distinct assets."""
    base = substring_index("symbol", "/", 1)
    quote = substring_index("symbol", "/", -1)
    return (
        good_quotes(ticks, "bid", "ask")
        .filter(col("symbol").rlike(r"\A[^/]+/[^/]+\z") & (base != quote))
        .groupBy("symbol", *group_columns)
        .agg(last_mid().alias("rate"))
        .withColumns({"base": base, "quote": quote})
    )


def _to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Explode each pair into two ``asset`` to ``other`` edges; ``is_base`` gives the direction."""
    edges = [
        struct(
            lit(src == "base").alias("is_base"),
            col(src).alias("asset"),
            col(dst).alias("other"),
        )
        for src, dst in (("base", "quote"), ("quote", "base"))
    ]
    return pairs.select("*", inline(array(*edges)))


def compute_triangular_deviations(ticks: DataFrame) -> DataFrame:
    """Compare each direct rate A/C with the cross rate implied by A/B and B/C, per minute.

    Joining all symbols through a hub such as the cash asset would amount to a cross join.
    Instead, each direct symbol searches for B among the neighbours of its lower-degree asset,
    which bounds the work for m symbols by m ** 1.5.
    """
    pairs = checkpoint(
        _get_latest_pair_rates(ticks, floor_time("ts", MINUTE).alias("minute_start"))
    )
    join_keys = ["minute_start", "asset", "is_base"]
    edges = _to_bidirectional_edges(pairs)
    min_degree_endpoints = (
        salted_join(
            edges,
            edges.groupBy(*join_keys).count(),
            join_keys,
            "inner",
            spread_by="other",
        )
        .groupBy("minute_start", "base", "quote", col("rate").alias("direct_rate"))
        .agg(F.min(struct("count", "asset", "is_base")).alias("end"))
        .select("*", "end.asset", "end.is_base")
    )
    first_legs = edges.select(
        *join_keys, col("other").alias("via"), col("rate").alias("near_rate")
    )
    second_leg_symbol = when(col("is_base"), concat_ws("/", "via", "quote")).otherwise(
        concat_ws("/", "base", "via")
    )
    implied_rate = col("near_rate") * col("rate")
    paths = salted_join(
        first_legs, min_degree_endpoints, join_keys, "inner", spread_by="via"
    )
    return (
        Lookup(
            pairs.select("minute_start", "symbol", "rate"), ["minute_start", "symbol"]
        )
        .join(paths.withColumn("symbol", second_leg_symbol), spread_by="asset")
        .select(
            "minute_start",
            col("base").alias("base_asset"),
            col("via").alias("via_asset"),
            col("quote").alias("quote_asset"),
            "direct_rate",
            implied_rate.alias("implied_rate"),
            (implied_rate / col("direct_rate")).alias("ratio"),
        )
    )


def compute_cash_values(ticks: DataFrame, cash_asset: str = CASH_ASSET) -> DataFrame:
    """Value each asset in ``cash_asset`` along the shortest conversion path; null if unreachable.

    ``hops`` is the path length and ``via_symbol`` its first edge, with ties broken by the smallest
    symbol. Each conversion uses the symbol's latest mid price.

    Runs a breadth-first search with no depth limit, in rounds of several hops. Each round prunes
    the edges into visited assets, so later rounds are cheaper.
    """
    edges = _salt_edges(
        checkpoint(_to_bidirectional_edges(_get_latest_pair_rates(ticks)))
    )
    assets = edges.select("target.asset", "target.salts").distinct()
    frontier = assets.filter(col("asset") == cash_asset).withColumns(
        {"hops": lit(0), "via_symbol": lit(None).cast("string"), "cash_value": lit(1.0)}
    )
    round_results = []
    for start_hop in count(0, _CHECKPOINT_INTERVAL_HOPS):
        end_hop = start_hop + _CHECKPOINT_INTERVAL_HOPS
        reached = checkpoint(
            reduce(
                partial(_expand_frontier, edges), range(start_hop, end_hop), frontier
            )
        )
        round_results.append(reached.filter(col("hops") < end_hop))
        frontier = reached.filter(col("hops") == end_hop)
        if frontier.isEmpty():
            break
        visited = Lookup(
            reached.select(struct("asset", "salts").alias("target")), ["target"]
        )
        edges = checkpoint(visited.join(edges, "left_anti", spread_by="symbol"))
        if len(round_results) == _MAX_BRANCHES:
            round_results = [checkpoint(union_all(round_results))]
    return assets.join(union_all(round_results), "asset", "left").drop("salts")


def _salt_edges(edges: DataFrame) -> DataFrame:
    """Build edges from ``other`` to ``target``, salted to avoid skew on high-degree assets."""
    n_salts = (
        ceil(F.count("*") / SLICE_ROWS.get(edges.sparkSession))
        .cast("int")
        .alias("salts")
    )
    salt_counts = Lookup(edges.groupBy("asset").agg(n_salts), ["asset"])
    edges_with_target = salt_counts.join(edges, spread_by="symbol").withColumn(
        "target", struct("asset", "salts")
    )
    edges_by_source = edges_with_target.withColumn("asset", col("other")).drop("salts")
    return checkpoint(
        salt_counts.join(edges_by_source, spread_by="symbol")
        .withColumn("salt", pmod(F.hash("symbol"), "salts"))
        .select("other", "salt", "target", "symbol", "rate", "is_base")
    )


def _expand_frontier(links: DataFrame, reached: DataFrame, hops: int) -> DataFrame:
    """Add the neighbours of assets at depth ``hops``. Salt -1 matches no edge, keeping the row."""
    max_salt = when(col("hops") == hops, col("salts") - 1).otherwise(-1)
    salted_df = reached.withColumn("salt", explode(sequence(lit(-1), max_salt)))
    cash_value = col("cash_value")
    rate = col("rate")
    current_path = struct("hops", "via_symbol", "cash_value", "asset", "salts")
    extended_path = struct(
        lit(hops + 1).alias("hops"),
        col("symbol").alias("via_symbol"),
        when(col("is_base"), cash_value * rate)
        .otherwise(cash_value / rate)
        .alias("cash_value"),
        "target.asset",
        "target.salts",
    )
    return (
        salted_df.withColumn("other", col("asset"))
        .join(links, ["other", "salt"], "left")
        .select(
            when(isnull("target"), current_path).otherwise(extended_path).alias("chain")
        )
        .groupBy("chain.asset")
        .agg(F.min("chain").alias("best"))
        .select("best.*")
    )
