"""Byte-pair encoding and decoding of a corpus, with merges vectorized across words."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8, rtrim

from tapeworks.llm.arrays import (
    changes,
    join_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    find_true_runs,
)
from tapeworks.llm.corpus import Kernel, map_column, to_utf8_bytes
from tapeworks.llm.vocabulary import NO_MERGE, Vocabulary

# Larger batches deduplicate more words, but a batch needs about 40 times its size in memory.
_BATCH_BYTES = 2**19
# Sentinel rank for pairs changed by a merge. Only these ranks are looked up again.
_STALE_RANK = -1


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the ``doc_id`` and the token ``ids`` of the full text for each row.

    No special tokens are added, and there is no truncation or padding. A special token already in
    the text maps to its own id. Null, empty and blank texts produce no ids. Rows are encoded
    independently, so duplicates and null document ids are preserved.
    """
    return _map_texts(
        docs, _make_encoder(docs.sparkSession, vocabulary), "ids array<int>"
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, readable: bool = False
) -> DataFrame:
    """Replace the ``ids`` column with ``decoded``, overwriting any existing column of that name.

    By default, ``decoded`` contains the raw vocabulary tokens joined by spaces. With ``readable``,
    it contains the normalized text, with a space between words. Null and unknown ids are skipped,
    and a null array is treated as empty.
    """
    decoder = _make_decoder(encoded.sparkSession, vocabulary, readable)
    df = encoded.drop("decoded").withColumn("ids", coalesce("ids", array()))
    return _cast_decoded_to_text(
        map_column(df, decoder, "decoded binary", column="ids"), readable
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, readable: bool = False
) -> DataFrame:
    """Run ``encode`` and add the output of ``decode``, using one Python worker instead of two."""
    encoder = _make_encoder(docs.sparkSession, vocabulary)
    decoder = _make_decoder(docs.sparkSession, vocabulary, readable)

    def encode_and_decode(column: pa.Array) -> tuple[None, list]:
        _, (ids,) = encoder(column)
        return None, [ids, *decoder(ids)[1]]

    return _cast_decoded_to_text(
        _map_texts(docs, encode_and_decode, "ids array<int>, decoded binary"), readable
    )


def apply_bpe_merges(
    offsets: np.ndarray, symbols: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to the symbols of concatenated words until no mergeable pair remains.

    Each iteration merges all occurrences of the lowest-ranked pair in each word. Finished words are
    removed from the array, so they are not reprocessed while a long word is still merging.
    """
    word_ids = offsets_to_group_ids(offsets)
    symbols = symbols.copy()
    ranks = vocabulary.rank(symbols, np.roll(symbols, -1))
    finished = [(word_ids[:0], symbols[:0])]
    while len(symbols):
        word_starts = np.flatnonzero(changes(word_ids))
        ranks[word_starts - 1] = NO_MERGE
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, word_starts),
            np.diff(word_starts, append=len(ranks)),
        )
        is_active = min_ranks != NO_MERGE
        finished.append((word_ids[~is_active], symbols[~is_active]))
        # Pairs overlap in a run of identical symbols, so merge every other pair from the left.
        starts, ends = find_true_runs(is_active & (ranks == min_ranks))
        counts = (ends - starts + 1) // 2
        merge_idx = np.repeat(starts, counts) + 2 * concat_ranges(0, counts)
        symbols[merge_idx], is_active[merge_idx + 1] = (
            vocabulary.merged[ranks[merge_idx]],
            False,
        )
        ranks[merge_idx] = ranks[merge_idx - 1] = _STALE_RANK
        word_ids = word_ids[is_active]
        symbols = symbols[is_active]
        ranks = ranks[is_active]
        stale_idx = np.flatnonzero(ranks[:-1] == _STALE_RANK)
        ranks[stale_idx] = vocabulary.rank(symbols[stale_idx], symbols[stale_idx + 1])
    word_ids, symbols = map(np.concatenate, zip(*finished))
    counts = np.bincount(word_ids, minlength=len(offsets) - 1)
    return lengths_to_offsets(counts), symbols[np.argsort(word_ids, kind="stable")]


def _map_texts(docs: DataFrame, kernel: Kernel, output_schema: str) -> DataFrame:
    texts = docs.select("doc_id", to_utf8_bytes().alias("text"))
    return map_column(texts, kernel, output_schema, batch_size=_BATCH_BYTES)


def _make_encoder(spark: SparkSession, vocabulary: Vocabulary) -> Kernel:
    return partial(_encode_texts, shared=spark.sparkContext.broadcast(vocabulary))


def _make_decoder(
    spark: SparkSession, vocabulary: Vocabulary, readable: bool
) -> Kernel:
    token_bytes = (
        vocabulary.contents()
        if readable
        else [token.encode() for token in vocabulary.tokens]
    )
    broadcast_tokens = spark.sparkContext.broadcast(pa.array(token_bytes, pa.binary()))
    return partial(_spell, shared=broadcast_tokens, separator=b"" if readable else b" ")


def _cast_decoded_to_text(df: DataFrame, readable: bool) -> DataFrame:
    text = col("decoded").cast("string")
    return df.withColumn("decoded", rtrim(make_valid_utf8(text)) if readable else text)


def _encode_texts(column: pa.Array, shared: Broadcast) -> tuple[None, list]:
    """Encode a batch of texts as token ids.

    Words never span whitespace, so each distinct whitespace-delimited chunk is encoded only once.
    """
    vocabulary = shared.value
    chunks = pc.ascii_split_whitespace(column.cast(pa.binary()).view(pa.string()))
    distinct_chunks = chunks.flatten().dictionary_encode()
    lines = join_bytes(distinct_chunks.dictionary.view(pa.binary()), b"\n") + b"\n"
    pretokens = pa.array(vocabulary.words(lines.decode(errors="replace")), pa.string())
    is_word = pc.not_equal(pretokens, "\n").to_numpy(zero_copy_only=False)
    words = pretokens.filter(is_word).dictionary_encode()
    ids = apply_bpe_merges(*vocabulary.symbols(words.dictionary), vocabulary)
    ids = _concat_id_lists(
        *ids, words.indices, np.append(0, np.cumsum(is_word)[~is_word])
    )
    return None, [
        to_list_array(
            *_concat_id_lists(*ids, distinct_chunks.indices, chunks.offsets.to_numpy())
        )
    ]


def _concat_id_lists(
    offsets: np.ndarray, ids: np.ndarray, indices: pa.Array, group_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the id lists selected by ``indices`` into one list per group."""
    indices = indices.to_numpy()
    lengths = np.diff(offsets)[indices]
    return (
        lengths_to_offsets(lengths)[group_offsets],
        ids[concat_ranges(offsets[indices], lengths)],
    )


def _spell(column: pa.Array, shared: Broadcast, separator: bytes) -> tuple[None, list]:
    token_bytes = shared.value
    ids = column.flatten().fill_null(-1).to_numpy()
    in_vocabulary = (ids >= 0) & (ids < len(token_bytes))
    offsets = lengths_to_offsets(in_vocabulary)[
        lengths_to_offsets(column.value_lengths().to_numpy())
    ]
    return None, [
        pc.binary_join(
            to_list_array(offsets, token_bytes.take(ids[in_vocabulary])), separator
        )
    ]
