"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter, and
the edge count never grows. Neighbourhoods are aggregated and never collected into lists.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from tapeworks.scaling.lookup import Lookup
from tapeworks.session import checkpoint_and_count

_EDGE_COLUMNS = ["node", "neighbour"]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node of its component. Root nodes are omitted.

    ``edges`` has the columns ``node`` and ``neighbour`` and is treated as undirected.
    """
    edges, edge_count = checkpoint_and_count(_canonicalize_edges(edges))
    while edge_count and not _is_star_forest(edges):
        edges, edge_count = checkpoint_and_count(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("neighbour", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger node to its smaller, and deduplicate."""
    non_loops = edges.filter(col("node") != col("neighbour"))
    return (
        non_loops.select(greatest(*_EDGE_COLUMNS), least(*_EDGE_COLUMNS))
        .toDF(*_EDGE_COLUMNS)
        .distinct()
    )


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select("neighbour", "node").toDF(*_EDGE_COLUMNS)


def _build_min_neighbour_lookup(edges: DataFrame) -> Lookup:
    min_node = least(F.min("neighbour"), col("node")).alias("least")
    return Lookup(edges.groupBy("node").agg(min_node), ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = _reverse_edges(edges)
    joined = _build_min_neighbour_lookup(edges.union(reversed_edges)).join(
        reversed_edges, spread_by="neighbour"
    )
    return joined.select("neighbour", "least").toDF(*_EDGE_COLUMNS)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = _build_min_neighbour_lookup(edges).join(edges, spread_by="neighbour")
    return _canonicalize_edges(
        joined.select(explode(array(*_EDGE_COLUMNS)), "least").toDF(*_EDGE_COLUMNS)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        edges.union(_reverse_edges(edges))
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return node_stats.filter(
        (col("least") < col("node")) & (col("degree") > 1)
    ).isEmpty()
