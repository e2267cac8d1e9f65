"""Shingling and one-permutation MinHash signatures. These functions run on executors.

A single hash per shingle determines both its bin and its rank within the bin (Li, Owen and Zhang,
2012). Empty bins are filled by optimal densification (Shrivastava, 2017).
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tapeworks.llm.arrays import (
    SpanHasher,
    as_bytes,
    changes,
    mix64,
    lengths_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    split_on_whitespace,
)


def compute_shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and sorted distinct hashes of each text's ``width``-word shingles.

    A text shorter than ``width`` words has one shingle, and a text with no words has none.
    """
    words = split_on_whitespace(as_bytes(column))
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    offsets = lengths_to_offsets(n_shingles)
    row_ids = offsets_to_group_ids(offsets)
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    hashes = SpanHasher(words.hashes).between(
        starts, starts + np.minimum(n_words, width)[row_ids]
    )
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_distinct = changes(hashes) | changes(row_ids)
    return lengths_to_offsets(is_distinct)[offsets], hashes[is_distinct]


def compute_minhash_signatures(
    offsets: np.ndarray, hashes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return ``n_bins`` values per sorted set. Their match rate estimates Jaccard similarity."""
    bin_ids = offsets_to_group_ids(offsets) * n_bins + (
        (hashes >> 32) * n_bins >> 32
    ).astype(np.int64)
    is_min = changes(bin_ids)
    signatures = np.zeros((len(offsets) - 1, n_bins), np.uint64)
    is_filled = np.zeros(signatures.shape, bool)
    signatures.ravel()[bin_ids[is_min]], is_filled.ravel()[bin_ids[is_min]] = (
        hashes[is_min],
        True,
    )
    _densify(signatures, is_filled)
    return signatures


def _densify(signatures: np.ndarray, is_filled: np.ndarray) -> None:
    """Fill each empty bin from the first non-empty bin in a probe sequence shared by all sets."""
    n_bins = signatures.shape[1]
    attempts = np.arange(1, 9)
    rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    while len(rows):
        probes = (
            mix64(attempts * n_bins + np.arange(n_bins)[:, None]) % n_bins
        ).astype(np.int32)
        hits = is_filled[rows[:, None], probes[empty_bins]]
        found = hits.any(axis=1)
        source_bins = probes[empty_bins[found], hits[found].argmax(axis=1)]
        signatures[rows[found], empty_bins[found]] = signatures[
            rows[found], source_bins
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
        attempts = attempts + len(attempts)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of each signature, together with its position, to an LSH bucket key."""
    positional_hashes = mix64(
        signatures + np.arange(1, signatures.shape[1] + 1, dtype=np.uint64)
    )
    return positional_hashes.reshape(len(signatures), n_bands, -1).sum(axis=2)
