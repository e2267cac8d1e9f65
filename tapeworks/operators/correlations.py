"""Find symbols with correlated returns.

Exact results require an all-pairs comparison, but the pairs are never materialized as rows. Symbols
are partitioned into blocks by time range. Each pair of overlapping blocks (a tile) is computed as
one matrix product in a task of bounded size, which emits only a few rows per symbol.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    ln,
    max_by,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tapeworks.functions.numbers import floor_div
from tapeworks.functions.times import HOUR, period_index
from tapeworks.operators.cleaning import good_quotes, last_mid
from tapeworks.scaling.components import find_connected_components
from tapeworks.scaling.lookup import Lookup
from tapeworks.scaling.rows import top_n_per_key
from tapeworks.scaling.running import FrameBounds, total
from tapeworks.scaling.slices import scan_derived
from tapeworks.session import TILE_SYMBOLS, checkpoint
from tapeworks.tasks.tiles import (
    EDGES_SCHEMA,
    PEERS_SCHEMA,
    find_top_peers,
    find_spanning_edges,
)

# Return horizon in hours. Quotes are forward-filled for up to the same number of hours.
RETURN_HOURS = 6
# Minimum number of overlapping hours required to correlate two symbols.
MIN_SHARED_HOURS = 24

# A series uses one slot in its block per this many hours, so blocks hold fewer long series.
_HOURS_PER_PLACE = 4096
_TILE_KEY = ["left_block", "right_block"]


def compute_hourly_returns(ticks: DataFrame) -> DataFrame:
    """Compute the ``log_return`` over the trailing ``RETURN_HOURS`` per symbol and ``hour``."""
    hourly_closes = (
        good_quotes(ticks, "bid", "ask")
        .groupBy("symbol", period_index("ts", HOUR).alias("quoted"))
        .agg(last_mid().alias("mid"))
    )
    # Each hourly close is a candidate end price for RETURN_HOURS, then a candidate start price.
    hours = sequence(col("quoted") + 1, col("quoted") + 2 * RETURN_HOURS)
    is_end = col("hour") - col("quoted") <= RETURN_HOURS
    end_price, start_price = (
        max_by("mid", when(condition, col("quoted"))) for condition in (is_end, ~is_end)
    )
    return (
        hourly_closes.withColumn("hour", explode(hours))
        .groupBy("symbol", "hour")
        .agg(ln(end_price / start_price).alias("log_return"))
        .dropna()
    )


def _blocks(ticks: DataFrame) -> DataFrame:
    """Build each symbol's return series and assign it a ``block`` in order of start time."""
    points = collect_list(struct("hour", "log_return"))
    series = (
        compute_hourly_returns(ticks)
        .groupBy(lit("all").alias("market"), "symbol")
        .agg(
            points["hour"].alias("hours"),
            points["log_return"].alias("returns"),
            F.min("hour").alias("begins"),
        )
        .where(size("hours") >= MIN_SHARED_HOURS)
    )
    slot_offset = total(ceil(size("hours") / _HOURS_PER_PLACE), FrameBounds.BEFORE)
    with_offsets = scan_derived(
        series, ["market"], ["begins", "symbol"], place=slot_offset
    )
    block = floor_div("place", TILE_SYMBOLS.get(ticks.sparkSession)).alias("block")
    return checkpoint(with_offsets.select("symbol", "hours", "returns", block))


def _find_overlapping_blocks(series: DataFrame) -> DataFrame:
    """Return tiles on or above the diagonal whose blocks overlap by at least ``MIN_SHARED_HOURS``."""
    first_hour = F.min(array_min("hours"))
    last_hour = F.max(array_max("hours"))
    time_ranges = series.groupBy("block").agg(
        struct(first_hour.alias("first"), last_hour.alias("last"))
    )
    overlap_hours = (
        least("left.last", "right.last") - greatest("left.first", "right.first") + 1
    )
    return (
        time_ranges.toDF("right_block", "right")
        .withColumn("left_block", explode(sequence(lit(0), "right_block")))
        .join(time_ranges.toDF("left_block", "left"), "left_block")
        .where(overlap_hours >= MIN_SHARED_HOURS)
        .select(*_TILE_KEY)
    )


def _group_by_tile(ticks: DataFrame) -> GroupedData:
    """Replicate each return series to every tile that includes its block, then group by tile."""
    series, block = _blocks(ticks), col("block")
    tile_blocks = explode(array_distinct(array(*_TILE_KEY)))
    tiles = Lookup(
        _find_overlapping_blocks(series).withColumn("block", tile_blocks), ["block"]
    )
    side_flags = {
        "is_left": block == col("left_block"),
        "is_right": block == col("right_block"),
    }
    return (
        tiles.join(series, spread_by="symbol")
        .withColumns(side_flags)
        .groupBy(*_TILE_KEY)
    )


def find_most_correlated_peers(ticks: DataFrame, n_peers: int = 5) -> DataFrame:
    """Return each symbol's top ``n_peers`` peers by return correlation."""
    candidates = _group_by_tile(ticks).applyInArrow(
        lambda tile: find_top_peers(tile, MIN_SHARED_HOURS, n_peers),
        from_arrow_schema(PEERS_SCHEMA),
    )
    top_peers = top_n_per_key(
        candidates, ["symbol"], [desc("correlation"), "peer"], n_peers, "peer_rank"
    )
    return top_peers.select("symbol", "peer_rank", "peer", "correlation", "n_hours")


def find_correlated_groups(ticks: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Group quoted symbols into connected components, linked by correlation >= ``threshold``."""
    edges = _group_by_tile(ticks).applyInArrow(
        lambda tile: find_spanning_edges(tile, MIN_SHARED_HOURS, threshold),
        from_arrow_schema(EDGES_SCHEMA),
    )
    members = find_connected_components(edges).toDF("symbol", "group_symbol")
    member_counts = Lookup(members.groupBy("group_symbol").count(), ["group_symbol"])
    symbols = (
        good_quotes(ticks)
        .select("symbol")
        .distinct()
        .join(members, "symbol", "left")
        .withColumn("group_symbol", coalesce("group_symbol", "symbol"))
    )
    return member_counts.join(symbols, "left", spread_by="symbol").select(
        "symbol", "group_symbol", (zeroifnull("count") + 1).alias("group_size")
    )
