"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash of the last few characters determines chunk boundaries, so an edit changes only the
chunks it touches. Each chunk contributes one signature character. Fingerprints have the format
``block:fine:coarse``: the block size (mean chunk length), the signature at that block size and the
signature at twice that size.

On repetitive text the hash triggers either constantly or never. Chunks therefore have a minimum
and maximum length, which bounds the signature length and gives its characters similar weight.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, levenshtein, lit, split, try_divide, when
from pyspark.sql.types import StringType, StructField, StructType

from tapeworks.llm.arrays import (
    SpanHasher,
    TextBatch,
    as_code_points,
    changes,
    lengths_to_offsets,
    concat_ranges,
)
from tapeworks.llm.corpus import (
    DEFAULT_BATCH_SIZE,
    map_batches,
    split_batch,
    to_utf8_bytes,
)

_BASE64_ALPHABET = np.frombuffer(
    f"{ascii_uppercase}{ascii_lowercase}{digits}+/".encode(), np.uint8
)
# Rolling hash window size, in characters.
_ROLLING_WINDOW_SIZE = 7
# The block size is the smallest power of two that yields at most this many chunks on average.
_TARGET_SIGNATURE_LENGTH = 64
# Chunk lengths stay within this factor of the block size. Triggers too close to the previous one
# are ignored, and oversized chunks are split into block-sized pieces.
_SPREAD = 4


def fingerprint_texts(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Replace text columns with fingerprints, using a mapping like ``{"text": "fingerprint"}``.

    Text is not normalized, and identical texts get identical fingerprints. Null and empty texts map
    to ``2::``. Rows are processed independently, so duplicates and null ids are preserved. Other
    columns are passed through unless they share a name with an output column.
    """
    input_cols = list(column_mapping)
    output_cols = list(column_mapping.values())
    passthrough_schema = df.drop(*input_cols, *output_cols).schema
    schema = StructType(
        [
            *passthrough_schema,
            *(StructField(name, StringType()) for name in output_cols),
        ]
    )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in split_batch(batch, input_cols[0], DEFAULT_BATCH_SIZE):
                fingerprints = [
                    _compute_fingerprints(sub_batch[col]) for col in input_cols
                ]
                yield pa.record_batch(
                    [
                        *sub_batch.select(passthrough_schema.names).columns,
                        *fingerprints,
                    ],
                    schema.names,
                )

    encoded_df = df.withColumns({col: to_utf8_bytes(col) for col in input_cols})
    return map_batches(encoded_df, fingerprint_batches, schema)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null.

    The score is one minus the length-normalized edit distance of the signatures that share a block
    size, so longer signatures carry more weight. Identical fingerprints score 1, and fingerprints
    with no common block size score 0. Unrelated texts score about 0.05 because individual
    characters match by chance.
    """
    left_parts = split(left, ":")
    right_parts = split(right, ":")
    block_ratio = try_divide(left_parts[0].cast("long"), right_parts[0].cast("long"))
    return (
        when(
            block_ratio == 1,
            _edit_similarity(
                (left_parts[1], right_parts[1]), (left_parts[2], right_parts[2])
            ),
        )
        .when(block_ratio == 2, _edit_similarity((left_parts[1], right_parts[2])))
        .when(block_ratio == 0.5, _edit_similarity((left_parts[2], right_parts[1])))
        .when(block_ratio.isNotNull(), 0.0)
    )


def _edit_similarity(*pairs: tuple[Column, Column]) -> Column:
    distance = sum(levenshtein(*pair) for pair in pairs)
    length = sum(greatest(*map(F.length, pair)) for pair in pairs)
    return 1 - distance / greatest(length, lit(1))


def _compute_fingerprints(column: pa.Array) -> pa.Array:
    texts = as_code_points(column)
    hasher = SpanHasher(texts.units)
    rolling_hashes = hasher.rolling(_ROLLING_WINDOW_SIZE).astype(np.uint32)
    block_sizes = 2 ** np.ceil(
        np.log2(np.maximum(texts.lengths / _TARGET_SIGNATURE_LENGTH, 2))
    ).astype(np.int64)
    fine, coarse = (
        _compute_signatures(texts, hasher, rolling_hashes, sizes)
        for sizes in (block_sizes, 2 * block_sizes)
    )
    return pa.array(
        map("{}:{}:{}".format, block_sizes.tolist(), fine, coarse), pa.string()
    )


def _cuts(
    texts: TextBatch, rolling_hashes: np.ndarray, block_sizes: np.ndarray
) -> np.ndarray:
    """Return chunk boundaries: the ends of interior windows whose hash is divisible by block size.

    Triggers too close to the previous trigger are skipped.
    """
    masks = np.repeat((block_sizes - 1).astype(np.uint32), np.diff(texts.offsets))[
        : len(rolling_hashes)
    ]
    positions = np.flatnonzero(rolling_hashes & masks == 0)
    text_idx, starts = texts.locate(positions)
    has_min_gap = changes(text_idx) | (
        np.diff(positions, prepend=0) * _SPREAD >= block_sizes[text_idx]
    )
    return (
        positions[
            has_min_gap & (starts + _ROLLING_WINDOW_SIZE < texts.lengths[text_idx])
        ]
        + _ROLLING_WINDOW_SIZE
    )


def _compute_signatures(
    texts: TextBatch,
    hasher: SpanHasher,
    rolling_hashes: np.ndarray,
    block_sizes: np.ndarray,
) -> list[str]:
    """Compute each text's signature, with one character per piece of a chunk.

    Each character hashes the chunk prefix ending at that piece, so identical pieces still vary.
    """
    boundaries = _cuts(texts, rolling_hashes, block_sizes)
    starts = np.sort(np.concatenate([texts.offsets[:-1], boundaries]))
    ends = np.sort(np.concatenate([boundaries, texts.offsets[1:] - 1]))
    lengths = ends - starts
    block_size = block_sizes[texts.locate(starts)[0]]
    piece_sizes = np.where(
        lengths > _SPREAD * block_size, block_size, _SPREAD * block_size
    )
    piece_counts = -(-lengths // piece_sizes)
    chunk_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_ends = np.minimum(
        starts[chunk_idx] + concat_ranges(1, piece_counts) * piece_sizes[chunk_idx],
        ends[chunk_idx],
    )
    signature_chars = (
        _BASE64_ALPHABET[hasher.between(starts[chunk_idx], piece_ends) >> 58]
        .tobytes()
        .decode()
    )
    signature_offsets = lengths_to_offsets(piece_counts)[
        np.searchsorted(starts, texts.offsets)
    ].tolist()
    return [signature_chars[start:end] for start, end in pairwise(signature_offsets)]
