"""Near-duplicate document clustering using MinHash LSH and star-shaped candidate edges.

1. Documents with identical shingle sets collapse into one node, keyed by the first document.
2. Each node is assigned to one bucket per band of its signature.
3. Bucket members are compared only with the bucket's hub, so n members need n - 1 comparisons.
4. A star can miss an edge between two of its spokes. When a bucket's spokes end up in
   different components, an exact prefix filter finds the remaining edges between them.

Every edge is verified on the full shingle sets. Only pairs that share no bucket can be missed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    bit_xor,
    bool_or,
    coalesce,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from tapeworks.llm.arrays import to_list_array, mix64, prefix_sums
from tapeworks.llm.corpus import (
    DOC_KEY,
    doc_key_columns,
    select_keyed_rows,
    select_keyed_texts,
    map_column,
    to_utf8_bytes,
)
from tapeworks.llm.minhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from tapeworks.scaling.components import find_connected_components
from tapeworks.scaling.lookup import Lookup
from tapeworks.session import checkpoint_and_count, get_shuffle_partitions
from tapeworks.storage.scratch import stage

# A 128-bit digest of a shingle set.
_SET_DIGEST_COLUMNS = ["set_high", "set_low"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their ``shingle_words``-word shingle sets is
    at least ``percent`` / 100. A pair with similarity J shares no bucket with probability
    ``(1 - J ** band_size) ** bands``: by default 3 in a million at 0.8, and 1 in 10**12 at 0.9.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_size: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive, and percent from 1 to 100")

    def holds(self, overlap: Column, total_size: Column) -> Column:
        """Check the Jaccard threshold, given the intersection size and the sum of the set sizes."""
        return (
            overlap.cast("long") * 100
            >= (total_size.cast("long") - overlap) * self.percent
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. Words are split on ASCII whitespace, and A to Z are lowercased. A text
    shorter than one shingle has a single shingle. A null or blank text has none and never matches.
    Duplicate rows get the same result. ``component_id`` is null only if all ids in the group are.
    """
    is_representative = F.col("doc_id").eqNullSafe(F.col("leader.doc_id"))
    return _with_representatives(docs, similarity).select(
        "doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate group, preserving all columns.

    Duplicate rows are reduced to one. Null and blank texts each form their own group.
    """
    representatives = _with_representatives(docs, similarity).filter(
        struct(*DOC_KEY, "doc_id") == F.col("leader")
    )
    rows = select_keyed_rows(docs).dropDuplicates(DOC_KEY)
    return rows.join(representatives.select(*DOC_KEY), DOC_KEY, "left_semi").select(
        "row.*"
    )


def _with_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key, id and set size, and its representative's key and id as ``leader``."""
    signatures = stage(
        map_column(
            docs.select("doc_id", *doc_key_columns(), to_utf8_bytes().alias("text")),
            partial(_minhash_kernel, similarity=similarity),
            "n_shingles long, set_high long, set_low long, buckets array<long>",
        )
    )
    node_key = struct(*DOC_KEY, "doc_id")
    nodes = stage(
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy(*_SET_DIGEST_COLUMNS)
        .agg(
            F.min(node_key).alias("node"),
            count("*").alias("n_rows"),
            any_value("buckets").alias("buckets"),
        )
    )
    labeled_nodes = _with_component(
        nodes.drop("buckets"), _find_component_roots(docs, nodes, similarity)
    )
    duplicate_sets = labeled_nodes.filter("n_rows > 1 OR component != node").select(
        *_SET_DIGEST_COLUMNS, "component"
    )
    rows = Lookup(duplicate_sets, _SET_DIGEST_COLUMNS).join(
        signatures.drop("buckets"), "left", spread_by="doc_no"
    )
    return rows.withColumn("leader", coalesce("component", node_key))


def _minhash_kernel(
    column: pa.Array, similarity: SimilarityConfig
) -> tuple[None, list]:
    offsets, hashes = compute_shingle_sets(column, similarity.shingle_words)
    digest = [
        np.diff(prefix_sums(part)[offsets]).view(np.int64)
        for part in (hashes, mix64(hashes))
    ]
    signatures = compute_minhash_signatures(
        offsets, hashes, similarity.bands * similarity.band_size
    )
    band_keys = compute_band_keys(signatures, similarity.bands).ravel().view(np.int64)
    buckets = to_list_array(np.arange(len(offsets)) * similarity.bands, band_keys)
    return None, [np.diff(offsets), *digest, buckets]


def _list_shingles(column: pa.Array, width: int) -> tuple[None, list]:
    offsets, hashes = compute_shingle_sets(column, width)
    return None, [to_list_array(offsets, hashes.view(np.int64))]


def _find_component_roots(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each matched ``node`` to the ``root`` of its connected component."""
    star_edges = stage(_build_star_edges(nodes))
    edges, _ = checkpoint_and_count(star_edges.select("node", "neighbour").distinct())
    endpoints = edges.select(
        explode(array("node", "neighbour")).alias("node")
    ).distinct()
    endpoint_lookup = Lookup(
        endpoints.select("node", "node.doc_no", "node.text_key"), DOC_KEY
    )
    texts = endpoint_lookup.join(select_keyed_texts(docs), spread_by="doc_no").select(
        "node", "text"
    )
    kernel = partial(_list_shingles, width=similarity.shingle_words)
    shingle_sets = stage(
        map_column(texts, kernel, "shingles array<long>").dropDuplicates(["node"])
    )

    roots = find_connected_components(_verify_edges(edges, shingle_sets, similarity))
    unresolved, n_unresolved = checkpoint_and_count(
        _find_unresolved_edges(_with_component(star_edges, roots))
    )
    if not n_unresolved:
        return roots
    candidates, _ = checkpoint_and_count(
        _find_candidate_pairs(unresolved, shingle_sets, similarity)
    )
    return find_connected_components(
        _verify_edges(candidates, shingle_sets, similarity).union(roots)
    )


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Return the non-hub members of each ``bucket``, with the hub as their ``neighbour``.

    The hub is the member with the most bucket collisions across all bands. It is the closest to the
    centre of a duplicate cluster and tends to be the same in every band, so few edges are distinct.
    """
    members = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = Lookup(
        members.groupBy("bucket").count().filter(F.col("count") > 1), ["bucket"]
    )
    n_collisions = F.sum(F.col("count") - 1).over(Window.partitionBy("node"))
    members = stage(
        shared_buckets.join(members, spread_by="node").withColumn("mates", n_collisions)
    )
    hub = min_by("node", struct(-F.col("mates"), "node")).alias("neighbour")
    edges = Lookup(members.groupBy("bucket").agg(hub), ["bucket"]).join(
        members, spread_by="node"
    )
    return edges.filter(F.col("node") != F.col("neighbour")).select(
        "bucket", "node", "neighbour"
    )


def _verify_edges(
    edges: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter edges by exact Jaccard similarity. Hub sets are replicated per salt to avoid skew."""
    salt = pmod(xxhash64("node"), get_shuffle_partitions(shingle_sets.sparkSession))
    edges = edges.withColumn("salt", salt)
    neighbour_sets = shingle_sets.select(
        F.col("node").alias("neighbour"), F.col("shingles").alias("theirs")
    )
    salted_sets = (
        edges.select("neighbour", "salt").distinct().join(neighbour_sets, "neighbour")
    )
    overlap = size(array_intersect("shingles", "theirs"))
    return (
        edges.join(shingle_sets, "node")
        .join(salted_sets.hint("merge"), ["neighbour", "salt"])
        .filter(similarity.holds(overlap, size("shingles") + size("theirs")))
        .select("node", "neighbour")
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node."""
    joined = df.join(roots, "node", "left")
    return joined.withColumn("component", coalesce("root", "node")).drop("root")


def _find_unresolved_edges(star_edges: DataFrame) -> DataFrame:
    """Return the spokes that share a bucket with a spoke from another component."""
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    mixed_buckets = Lookup(
        star_edges.groupBy("bucket").agg(is_mixed).filter("is_mixed"), ["bucket"]
    )
    return (
        mixed_buckets.join(star_edges, spread_by="node")
        .select("node", "component")
        .distinct()
    )


def _find_candidate_pairs(
    nodes: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the cross-component node pairs that exact overlap bounds cannot prune.

    The largest component containing a shingle does not probe for it, which avoids a self-join
    within a large cluster. The smaller node of a matching pair must also have enough overlap to
    match a node of its own size, which prunes pages whose shared template is too small for that.
    """
    prefixes = stage(
        _select_prefix_shingles(nodes.join(shingle_sets, "node"), similarity)
    )
    equivalent_nodes, _ = checkpoint_and_count(_find_equivalent_nodes(prefixes))
    prefixes = prefixes.drop("profile").join(equivalent_nodes, "node", "left_anti")
    any_sufficient_overlap = bool_or("is_ample").alias("is_ample")
    component_counts = prefixes.groupBy("shingle", "component").agg(
        count("*").alias("count"), any_sufficient_overlap
    )
    largest_component = max_by("component", struct("count", "component")).alias(
        "largest"
    )
    is_candidate = ((count("*") > 1) & bool_or("is_ample")).alias("is_contested")
    candidate_shingles = (
        component_counts.groupBy("shingle")
        .agg(largest_component, is_candidate)
        .filter("is_contested")
    )
    prefixes = Lookup(candidate_shingles, ["shingle"]).join(prefixes, spread_by="node")
    compatible_flags = explode(
        when(F.col("is_ample"), lit([True, False])).otherwise(lit([True]))
    )
    probes = prefixes.filter(F.col("component") != F.col("largest")).select(
        "shingle",
        compatible_flags.alias("is_ample"),
        struct("node", "component", "size", "most_common").alias("probe"),
    )
    max_overlap = least("most_common", "probe.most_common")
    return (
        Lookup(probes, ["shingle", "is_ample"])
        .join(prefixes, spread_by="node")
        .filter("component = largest OR component > probe.component")
        .filter(similarity.holds(max_overlap, F.col("size") + F.col("probe.size")))
        .select("node", F.col("probe.node").alias("neighbour"))
        .distinct()
        .union(equivalent_nodes)
    )


def _find_equivalent_nodes(prefixes: DataFrame) -> DataFrame:
    """Map each redundant node to the representative of its equivalence class, as ``neighbour``.

    Nodes with the same size and cross-component shingles have the same edges to other components.
    Searching from just one is enough if the nodes are in the same component or match each other.
    """
    component_scope = when(~F.col("is_ample"), F.col("component")).alias("within")
    class_key = struct("size", "profile", component_scope)
    nodes = prefixes.filter(isnotnull("profile")).select("node", class_key.alias("kin"))
    classes = nodes.groupBy("kin").agg(
        F.min("node").alias("neighbour"), count("*").alias("size")
    )
    members = Lookup(classes.filter("size > 1"), ["kin"]).join(nodes, spread_by="node")
    return members.filter("node != neighbour").select("node", "neighbour")


def _select_prefix_shingles(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select the shingles that could be the rarest a node shares with a match in another component.

    The overlap of such a pair is limited to that shingle and the node's more frequent ones, whose
    count is ``most_common``. Shingles that occur in only one component are ignored.
    ``is_ample`` is true if that overlap is enough to match a node of the same size. Each node's
    rarest shingle carries its ``profile``, a digest of all its cross-component shingles.
    """
    sized_nodes = nodes.withColumn("size", size("shingles"))
    postings = sized_nodes.select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    is_cross_component = (F.min("component") != F.max("component")).alias("crosses")
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(count("*").alias("uses"), is_cross_component)
        .filter("crosses")
    )
    node_window = Window.partitionBy("node")
    max_overlap = F.col("most_common")
    frequency_window = node_window.orderBy(desc("uses"), "shingle")
    digest = array(
        *(bit_xor(col).over(node_window) for col in ("shingle", xxhash64("shingle")))
    )
    return (
        Lookup(shared_shingles, ["shingle"])
        .join(postings, spread_by="node")
        .withColumn("most_common", row_number().over(frequency_window))
        .withColumn(
            "profile", when(max_overlap == count("*").over(node_window), digest)
        )
        .withColumn("is_ample", similarity.holds(max_overlap, 2 * F.col("size")))
        .filter(similarity.holds(max_overlap, F.col("size") + max_overlap))
        .select(
            "shingle", "node", "component", "size", "most_common", "is_ample", "profile"
        )
    )
