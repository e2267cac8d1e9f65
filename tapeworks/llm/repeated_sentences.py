"""Substring deduplication: remove sentence sequences that occur earlier in the corpus."""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, struct

from tapeworks.llm.arrays import (
    SpanHasher,
    TextBatch,
    WordBatch,
    as_bytes,
    changes,
    mix64,
    concat_ranges,
    split_on_whitespace,
)
from tapeworks.llm.corpus import DOC_KEY, select_keyed_texts, map_column
from tapeworks.llm.spans import remove_spans
from tapeworks.scaling.lookup import salted_join
from tapeworks.storage.scratch import stage

_IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


def remove_repeated_sentences(
    docs: DataFrame,
    sentences: int = 3,
    min_words: int = 1,
    ample_words: int = 25,
    passage_words: int = 51,
) -> DataFrame:
    """Remove every sentence within a span that occurs earlier in the corpus.

    Every run of ``sentences`` consecutive sentences is a span. To keep short runs that repeat by
    chance, such as "Yes. No. Why?", raise ``min_words``: each run is then extended by whole
    sentences until it has that many words.

    A long passage may contain no such run, so two kinds of *passage* spans are added: runs of fewer
    sentences that reach ``ample_words`` words, and four fifths of any ``passage_words``-word window
    that contains no long span. A duplicated passage of that length always has a span removed.

    A sentence ends at a line feed, or at a word with ".", "!" or "?" after its last ASCII letter
    or digit. Spans are compared by a 96-bit hash of their words, ignoring whitespace and ASCII
    case. The first occurrence, ordered by id and then position, does not trigger a removal.

    Returns, for each row, ``doc_id``, the remaining ``text``, ``n_removed`` (bytes), ``removed``
    (maximal byte spans, including trailing whitespace) and ``n_passage_bytes`` (removed bytes
    covered only by passage spans). Null texts become empty strings. Duplicate rows count as one
    document, so they do not match each other. Null ids sort last.
    """
    if sentences < 1 or not 1 <= min_words <= ample_words < passage_words:
        raise ValueError(
            "need sentences >= 1 and 1 <= min_words <= ample_words < passage_words"
        )
    kernel = partial(
        _hash_spans,
        sentences=sentences,
        word_range=(min_words, ample_words),
        passage=passage_words,
    )
    schema = "start int, end int, high long, low int, is_run boolean"
    spans = stage(map_column(select_keyed_texts(docs), kernel, schema))
    repeated_hashes = (
        spans.groupBy("high").count().filter(col("count") > 1).select("high")
    )
    spans = stage(salted_join(spans, repeated_hashes, ["high"], "left_semi", "doc_no"))

    location = struct(*DOC_KEY, "start")
    content_key = ["high", "low"]
    first_occurrences = spans.groupBy(*content_key).agg(F.min(location).alias("first"))
    duplicates = salted_join(
        spans, first_occurrences, content_key, "inner", "doc_no"
    ).filter(location != col("first"))
    n_removed = col("n_bytes") - length("kept")
    return remove_spans(docs, duplicates, counted=col("is_run")).select(
        "doc_id",
        col("kept").cast("string").alias("text"),
        n_removed.alias("n_removed"),
        "removed",
        (n_removed - col("n_counted")).alias("n_passage_bytes"),
    )


def _hash_spans(
    column: pa.Array, sentences: int, word_range: tuple[int, int], passage: int
) -> tuple[np.ndarray, list]:
    texts = as_bytes(column)
    words = split_on_whitespace(texts)
    hashers = [SpanHasher(hashes) for hashes in (words.hashes, mix64(words.hashes))]
    runs, resized_runs = _sentence_spans(texts, words, sentences, word_range)
    truncated_runs = resized_runs[:2, resized_runs[2] == 1]
    fallback_spans = _select_fallback_spans(words, hashers, resized_runs[:2], passage)
    spans = np.hstack([runs[[0, 1, 1]], truncated_runs[[0, 1, 1]], fallback_spans])
    order = np.argsort(spans[0], kind="stable")
    span_starts, span_ends, removal_ends = spans[:, order]

    row_ids, byte_starts = texts.locate(words.starts[span_starts])
    next_word_starts = np.append(words.starts, len(texts.units))[removal_ends]
    byte_ends = np.minimum(
        next_word_starts - texts.offsets[row_ids], texts.lengths[row_ids]
    )
    high, low = (
        hasher.between(span_starts, span_ends).view(np.int64) for hasher in hashers
    )
    return row_ids, [
        byte_starts,
        byte_ends,
        high,
        low.astype(np.int32),
        order < runs.shape[1],
    ]


def _sentence_spans(
    texts: TextBatch, words: WordBatch, sentences: int, word_range: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence runs, and the same runs resized to about ``word_range[1]`` words.

    The rows of each array hold the start and exclusive end word indices of its spans. The second
    array has a third row that flags truncated spans.
    """
    bounds = _sentence_bounds(texts, words)
    starts = bounds[:-1]
    row_ids, _ = texts.locate(words.starts[starts])
    min_ends, max_ends = (
        np.searchsorted(bounds, starts + n_words) for n_words in word_range
    )
    doc_ends = np.searchsorted(bounds, words.offsets[1:])[row_ids]
    run_ends = np.maximum(np.arange(len(starts)) + sentences, min_ends)
    resized_ends = np.clip(
        run_ends, np.searchsorted(bounds, starts + word_range[1] * 4 // 5), max_ends
    )
    runs = np.stack([starts, bounds.take(run_ends, mode="clip")])
    resized_runs = np.stack(
        [starts, bounds.take(resized_ends, mode="clip"), resized_ends < run_ends]
    )
    return runs[:, run_ends <= doc_ends], resized_runs[:, resized_ends <= doc_ends]


def _select_fallback_spans(
    words: WordBatch, hashers: list[SpanHasher], resized_runs: np.ndarray, passage: int
) -> np.ndarray:
    """Select a span in every ``passage``-word window that contains none of ``resized_runs``.

    The span with the smallest hash is selected, so all copies of a passage select the same span and
    overlapping passages usually do too (winnowing: Schleimer, Wilkerson and Aiken, 2003).

    Repetitive text such as "la la la" would produce one span per word. In a run of identical
    overlapping spans, all but the first are always removed, so the second represents them and its
    removal range extends to the end of the run. Returns the word indices of each span's start, its
    exclusive end and the exclusive end of its removal range.
    """
    starts, ends = resized_runs
    n_words = len(words.hashes)
    width = passage * 4 // 5
    next_end = np.repeat(
        np.append(ends, n_words), np.diff(starts, prepend=0, append=n_words)
    )
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - passage + 1, 0)
    )
    uncovered = window_starts[next_end[window_starts] >= window_starts + passage]
    if not len(uncovered):
        return np.empty((3, 0), resized_runs.dtype)
    hashes = hashers[0].rolling(width)
    selected = np.unique(
        uncovered
        + sliding_window_view(hashes, passage - width + 1)[uncovered].argmin(axis=1)
    )
    high, low = (hasher.between(selected, selected + width) for hasher in hashers)
    is_run_start = (
        changes(high) | changes(low) | (np.diff(selected, prepend=0) >= width)
    )
    emit_mask = is_run_start | np.roll(is_run_start, 1)
    return np.stack(
        [
            selected[emit_mask],
            selected[emit_mask] + width,
            selected[np.roll(emit_mask, -1)] + width,
        ]
    )


def _sentence_bounds(texts: TextBatch, words: WordBatch) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    terminators = np.flatnonzero(_IS_SENTENCE_TERMINATOR[texts.units])
    terminator_words = np.searchsorted(words.ends, terminators, side="right")
    alnum_counts = np.cumsum(_IS_ALPHANUMERIC[texts.units], dtype=np.int32)
    is_boundary = np.arange(len(words.starts) + 1) == 0
    is_boundary[
        terminator_words[
            alnum_counts[terminators] == alnum_counts[words.ends[terminator_words]]
        ]
        + 1
    ] = True
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(texts.units == ord("\n")))
    ] = True
    return np.flatnonzero(is_boundary)
