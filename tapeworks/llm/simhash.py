"""Group near-duplicate documents by SimHash fingerprint using binary trie self-joins.

A trie of the whole corpus does not fit in one task, so it is partitioned without losing any match.
The bits are split into ``max_distance + 1`` disjoint masks, so two matching fingerprints must agree
on all bits of at least one mask. With those bits as the trie prefix, they fall in the same
*subtrie*, which one task can self-join. Oversized subtries are split again on their varying bits.

Fingerprints are deduplicated first, and each task emits only a spanning forest of its edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tapeworks.functions.numbers import bit_mask
from tapeworks.llm.arrays import (
    as_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)
from tapeworks.llm.bit_trie import find_hamming_components
from tapeworks.llm.corpus import (
    DOC_KEY,
    doc_key_columns,
    select_keyed_rows,
    map_batches,
    map_column,
    to_utf8_bytes,
)
from tapeworks.scaling.components import find_connected_components
from tapeworks.scaling.lookup import Lookup
from tapeworks.scaling.rows import union_all
from tapeworks.storage.scratch import stage

_BITS, _SEED = 64, 42


def compute_simhashes(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Return the ``doc_id`` and 64-bit ``simhash`` of each row.

    A bit is 1 if it is set in the XXH64 hashes (seed 42) of over half the text's shingles, counting
    duplicates. Words are split on ASCII whitespace, A-Z are lowercased, and a shingle's words are
    joined by spaces. A text with fewer than ``shingle_words`` words is a single shingle. Null and
    blank texts hash to 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, got {shingle_words}")
    texts = docs.select("doc_id", to_utf8_bytes().alias("text"))
    return map_column(
        texts, partial(_simhash_kernel, width=shingle_words), "simhash long"
    )


def group_by_simhash(
    docs: DataFrame, shingle_words: int = 5, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``simhash``, ``component_id`` and ``kept`` for each row.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the minimum id in the connected component; ``kept`` flags rows with that id.

    Texts are never truncated. Null and blank texts have fingerprint 0, which matches like any
    other. Duplicate rows get the same result, and ``component_id`` is null only if every id in the
    component is null. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = stage(compute_simhashes(docs, shingle_words))
    roots = find_connected_components(
        find_hamming_edges(fingerprints, max_distance)
    ).toDF("simhash", "root")
    with_roots = Lookup(roots, ["simhash"]).join(
        fingerprints, "left", spread_by="doc_id"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "simhash"))
    groups = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("least"), count("*").alias("size")
    )
    rows = Lookup(groups.filter("size > 1"), ["root"]).join(
        with_roots, "left", spread_by="doc_id"
    )
    min_doc_id = coalesce("least", "doc_id")
    is_representative = min_doc_id.eqNullSafe(col("doc_id"))
    return rows.select(
        "doc_id",
        "simhash",
        min_doc_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_simhash_duplicates(
    docs: DataFrame, shingle_words: int = 5, max_distance: int = 4
) -> DataFrame:
    """Deduplicate to exactly one row per ``group_by_simhash`` group, preserving all columns.

    The row with the minimum id is kept, with nulls ordered last. Different texts that share an id
    are treated separately, and ties are broken by hash. Exact duplicate rows are deduplicated too.
    Null and blank texts share a fingerprint, so only one is kept. Empty input produces empty output.
    """
    keyed_docs = docs.select(struct(*doc_key_columns()).alias("doc_id"), "text")
    representative_keys = (
        group_by_simhash(keyed_docs, shingle_words, max_distance)
        .filter("kept")
        .select("doc_id.*")
    )
    return (
        select_keyed_rows(docs)
        .dropDuplicates(DOC_KEY)
        .join(representative_keys, DOC_KEY, "left_semi")
        .select("row.*")
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, trie_size: int = 1024
) -> DataFrame:
    """Return edges (``node``, ``neighbour``) connecting ``simhash`` values within ``max_distance``.

    ``trie_size`` caps the leaves per subtrie. It affects the query plan but never the components.
    """
    if max_distance < 0 or trie_size < 2**max_distance:
        raise ValueError("need max_distance >= 0 and trie_size >= 2 ** max_distance")
    leaves = stage(fingerprints.select(lit(0).alias("subtrie"), "simhash").distinct())
    small_subtries = []
    while not (
        oversized := _find_oversized_subtries(leaves, trie_size, max_distance + 1)
    ).table.isEmpty():
        small_subtries.append(oversized.join(leaves, "left_anti", spread_by="simhash"))
        leaves = stage(_split_subtries(oversized.join(leaves, spread_by="simhash")))
    by_subtrie = (
        union_all([leaves, *small_subtries])
        .repartition("subtrie")
        .sortWithinPartitions("subtrie")
    )
    join_fn = partial(_self_join, budget=max_distance)
    return map_batches(by_subtrie, join_fn, "node long, neighbour long")


def _find_oversized_subtries(leaves: DataFrame, trie_size: int, n_masks: int) -> Lookup:
    """Return subtries larger than ``trie_size``, with masks (``hands``) of their varying bits."""
    varying_bits = bit_or("simhash").bitwiseXOR(bit_and("simhash"))
    sizes = leaves.groupBy("subtrie").agg(
        count("*").alias("size"), varying_bits.alias("varying")
    )
    masks = _split_bits_round_robin(col("varying"), n_masks).alias("hands")
    return Lookup(
        sizes.filter(col("size") > trie_size).select("subtrie", masks), ["subtrie"]
    )


def _split_bits_round_robin(bits: Column, n_masks: int) -> Column:
    """Distribute the set bits round-robin across ``n_masks`` masks."""

    def assign_bit(masks: Column, position: Column) -> Column:
        bit = bits.bitwiseAND(bit_mask(position))
        rotated = array_append(F.slice(masks, 2, n_masks), masks[0].bitwiseOR(bit))
        return when(bit != 0, rotated).otherwise(masks)

    empty_masks = array_repeat(lit(0), n_masks).cast("array<long>")
    return aggregate(sequence(lit(0), lit(_BITS - 1)), empty_masks, assign_bit)


def _split_subtries(leaves: DataFrame) -> DataFrame:
    """Emit each fingerprint once per mask, with a new ``subtrie`` key based on its masked bits."""
    subtrie = xxhash64("subtrie", "hand", col("simhash").bitwiseAND(col("hand")))
    return leaves.withColumn("hand", explode("hands")).select(
        subtrie.alias("subtrie"), "simhash"
    )


def _self_join(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_subtrie(batches):
        subtries = batch["subtrie"].to_numpy()
        keys = batch["simhash"].to_numpy()
        keys = keys[np.lexsort([keys.view(np.uint64), subtries])]
        roots = keys[find_hamming_components(keys.view(np.uint64), subtries, budget)]
        yield pa.record_batch(
            [keys[keys != roots], roots[keys != roots]], ["node", "neighbour"]
        )


def _rebatch_by_subtrie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted leaves so that no subtrie spans multiple batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        subtries = batch["subtrie"].to_numpy()
        split_index = np.searchsorted(subtries, subtries[-1])
        yield batch.slice(0, split_index)
        pending = [batch.slice(split_index)]
    yield from pending


def _simhash_kernel(column: pa.Array, width: int) -> tuple[None, list]:
    counts, hashes = _hash_shingles(column, width)
    nonempty_rows = np.flatnonzero(counts)
    starts = lengths_to_offsets(counts)[nonempty_rows]
    fingerprints = np.zeros(len(counts), np.uint64)
    for bit in range(_BITS):
        set_bit_counts = np.add.reduceat(hashes >> bit & 1, starts)
        fingerprints[nonempty_rows] |= (
            2 * set_bit_counts > counts[nonempty_rows]
        ).astype(np.uint64) << bit
    return None, [fingerprints.view(np.int64)]


def _hash_shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle count of each text and a flat array of all shingle hashes."""
    normalized = [b" ".join(text.lower().split()) for text in column.to_pylist()]
    texts = as_bytes(pa.array(normalized, pa.binary()))
    starts, ends = find_true_runs(
        (texts.units != ord(" ")) & (texts.units != ord("\n"))
    )
    offsets = np.searchsorted(starts, texts.offsets)
    n_words = np.diff(offsets)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    first_words = concat_ranges(offsets[:-1], counts)
    last_words = first_words + np.repeat(np.minimum(n_words, width), counts) - 1
    spans = map(slice, starts[first_words].tolist(), ends[last_words].tolist())
    shingles = map(texts.units.tobytes().__getitem__, spans)
    return counts, np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
