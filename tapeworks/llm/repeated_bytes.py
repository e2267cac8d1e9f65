"""Suffix-array deduplication: remove every long byte string that occurs more than once in a corpus.

A single task cannot index the whole corpus, so windows (substrings of the minimum length) are
partitioned by content. A window's *anchor* is its minimizer: the smallest hash among its substrings
of a shorter, fixed length. Equal windows have equal anchors, so one small index per block of
anchors finds every duplicate. Adjacent windows usually share an anchor and are shuffled together as
one *segment* of text.

- A segment whose anchor occurs only once has no duplicates, so its bytes are never shuffled.
- Identical segments are aggregated by anchor and 64-bit digest. Two copies are indexed, and the
  result applies to all of them.
- Segments of a skewed anchor, one too frequent for a single block, are split again with longer
  anchors. At the last level an anchor is a whole window, leaving one distinct segment per anchor.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    lit,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from tapeworks.functions.logic import let
from tapeworks.llm.arrays import (
    SpanHasher,
    as_bytes,
    changes,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)
from tapeworks.llm.bwt import MAX_SYMBOLS, repeated_starts
from tapeworks.llm.corpus import DOC_KEY, select_keyed_texts, map_batches, map_column
from tapeworks.llm.spans import remove_spans
from tapeworks.scaling.lookup import Lookup, salted_join
from tapeworks.storage.scratch import stage

# Anchors share an index up to about this many symbols, so that it still fits in the CPU cache.
_BLOCK_SYMBOLS = 2**18
# Identifies a text being split by its document key and its start offset in that document.
_SOURCE_KEY = [*DOC_KEY, "origin"]
_VARIANT_COLUMNS = ["anchor", "digest", "n_indexed", "is_crowded"]


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 200, anchor_bytes: int = 2**20
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs elsewhere.

    All occurrences are removed, including the first, overlapping ones and those within a single
    document. Matches never cross document boundaries. ``anchor_bytes`` limits the text per anchor
    in one index; it affects the execution plan but never the result.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal byte spans) and ``kept`` for each row.
    ``kept`` is binary because a span boundary may split a character. Null, empty and short texts
    have nothing removed. Duplicate rows count as one document, so they do not match each other.
    Null ids are treated like any other id.
    """
    if (
        min_length < 1
        or not 4 * min_length <= anchor_bytes <= MAX_SYMBOLS - _BLOCK_SYMBOLS
    ):
        raise ValueError(
            "min_length must be positive, and anchor_bytes must fit one index"
        )
    anchor_lengths = sorted(
        {max(min_length // 4, 1), max(min_length * 7 // 8, 1), min_length}
    )
    texts = select_keyed_texts(docs).select(*DOC_KEY, lit(0).alias("origin"), "text")
    spans = stage(_find_repeated_spans(texts, min_length, anchor_lengths, anchor_bytes))
    return remove_spans(docs, spans).drop("n_counted")


def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_lengths: Sequence[int], anchor_bytes: int
) -> DataFrame:
    """Return document spans whose union covers exactly the repeated windows in ``texts``."""
    kernel = partial(_split_by_anchor, length=length, anchor_length=anchor_lengths[0])
    schema = "start int, size int, anchor long, digest long, uses int"
    segments = stage(map_column(texts, kernel, schema))
    repeated_anchors = (
        segments.groupBy("anchor").agg(_is_repeated()).filter("recurs").select("anchor")
    )
    segments = stage(
        salted_join(segments, repeated_anchors, ["anchor"], "left_semi", "doc_no")
    )

    location = struct(*_SOURCE_KEY, "start", "size")
    content_key = ["anchor", "digest"]
    n_indexed = (
        when(F.min(location) == F.max(location), 1).otherwise(2).alias("n_indexed")
    )
    variants = segments.groupBy(*content_key).agg(
        F.min(location).alias("first"), n_indexed
    )
    variants = stage(variants.select(*content_key, "n_indexed", "first.*"))
    variants = stage(
        _materialize_segments(_flag_skewed_anchors(variants, anchor_bytes), texts)
    )

    needs_resplit = col("is_crowded") & lit(len(anchor_lengths) > 1)
    to_index = variants.filter(~needs_resplit | (col("n_indexed") > 1))
    group_key = when(needs_resplit, col("digest")).otherwise(col("anchor"))
    repeated_runs = _find_repeated_runs(to_index.withColumn("group", group_key), length)
    start = col("origin") + col("start")
    spans = salted_join(segments, repeated_runs, content_key, "inner", "doc_no").select(
        *DOC_KEY,
        (start + col("first")).alias("start"),
        (start + col("stop")).alias("end"),
    )
    skewed_texts = variants.filter(needs_resplit).select(*_SOURCE_KEY, "text")
    if skewed_texts.isEmpty():
        return spans
    return spans.union(
        _find_repeated_spans(skewed_texts, length, anchor_lengths[1:], anchor_bytes)
    )


def _find_repeated_runs(variants: DataFrame, length: int) -> DataFrame:
    """Find the runs of repeated windows in each distinct segment, indexing by ``group``."""
    partitioned = variants.select(
        "group", "anchor", "digest", "n_indexed", "text"
    ).repartition("group")
    copy_number = explode(sequence(lit(1), "n_indexed"))
    occurrences = partitioned.sortWithinPartitions("group").withColumn(
        "copy", copy_number
    )
    schema = "anchor long, digest long, copy int, first int, stop int"
    return map_batches(
        occurrences, partial(_search_repeated_windows, length=length), schema
    ).filter("copy = 1")


def _is_repeated() -> Column:
    return (F.sum("uses") > 1).alias("recurs")


def _split_by_anchor(
    column: pa.Array, length: int, anchor_length: int
) -> tuple[np.ndarray, list]:
    """Split texts into segments of at most ``length`` consecutive windows that share an anchor.

    ``uses`` is an upper bound on the anchor's count in the segment, which may have internal repeats.
    """
    texts = as_bytes(column)
    hashes = SpanHasher(texts.units).rolling(anchor_length)
    anchors = _rolling_minimum(hashes, length - anchor_length + 1)
    n_windows = np.maximum(texts.lengths - length + 1, 0)
    bounds = np.union1d(np.flatnonzero(changes(anchors)), texts.offsets)
    row_ids, starts = texts.locate(bounds[:-1])
    run_lengths = np.clip(n_windows[row_ids] - starts, 0, np.diff(bounds))

    n_segments = -(-run_lengths // length)
    run_ids = np.repeat(np.arange(len(n_segments)), n_segments)
    run_offsets = concat_ranges(0, n_segments) * length
    positions = bounds[run_ids] + run_offsets
    sizes = np.minimum(run_lengths[run_ids] - run_offsets, length) + length - 1
    data = texts.units.tobytes()
    spans = zip(positions.tolist(), (positions + sizes).tolist())
    digests = np.array(
        [xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans], np.uint64
    )
    anchors = anchors[positions]
    scan_width = 2 * length - anchor_length
    nearby_hashes = sliding_window_view(
        np.pad(hashes.astype(np.uint32), (0, scan_width)), scan_width
    )[positions]
    anchor_counts = np.count_nonzero(
        nearby_hashes == anchors.astype(np.uint32)[:, None], axis=1
    )
    keys = [anchors.view(np.int64), digests.view(np.int64)]
    return row_ids[run_ids], [
        starts[run_ids] + run_offsets,
        sizes,
        *keys,
        anchor_counts,
    ]


def _rolling_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _flag_skewed_anchors(variants: DataFrame, anchor_bytes: int) -> DataFrame:
    """Flag the distinct segments whose anchor has too much text for a single index."""
    n_symbols = F.sum((col("size") + 1) * col("n_indexed"))
    is_skewed = (n_symbols > anchor_bytes).alias("is_crowded")
    skewed_anchors = Lookup(
        variants.groupBy("anchor").agg(is_skewed).filter("is_crowded"), ["anchor"]
    )
    return skewed_anchors.join(variants, "left", spread_by="digest").fillna(
        False, "is_crowded"
    )


def _materialize_segments(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each segment's text. Each source is joined once, regardless of its segment count."""

    def extract_segment(text: Column, segment: Column) -> Column:
        return struct(
            (col("origin") + segment["start"]).alias("origin"),
            substring(text, segment["start"] + 1, segment["size"]).alias("text"),
            *[segment[name].alias(name) for name in _VARIANT_COLUMNS],
        )

    segment_list = collect_list(struct("start", "size", *_VARIANT_COLUMNS)).alias(
        "pieces"
    )
    sources = texts.dropDuplicates(_SOURCE_KEY).join(
        segments.groupBy(*_SOURCE_KEY).agg(segment_list), _SOURCE_KEY
    )
    extracted = let(
        col("text"),
        lambda text: transform(
            "pieces", lambda segment: extract_segment(text, segment)
        ),
    )
    return sources.select(*DOC_KEY, inline(extracted))


def _search_repeated_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Index segments block by block and emit a span for each run of repeated windows."""
    for block in _blocks(batches):
        texts = as_bytes(block["text"])
        run_starts, run_ends = find_true_runs(
            repeated_starts(texts, length, block["copy"].to_numpy() > 1)
        )
        row_ids, starts = texts.locate(run_starts)
        matches = block.select(["anchor", "digest", "copy"]).take(row_ids)
        matches = matches.append_column("first", pa.array(starts, pa.int32()))
        yield matches.append_column(
            "stop", pa.array(starts + run_ends - run_starts + length - 1, pa.int32())
        )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by group into blocks, without splitting any group."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)
        group_starts = np.flatnonzero(changes(batch["group"].to_numpy()))
        block_starts = group_starts[changes(offsets[group_starts] // _BLOCK_SYMBOLS)]
        yield from (
            batch.slice(start, size)
            for start, size in zip(block_starts, np.diff(block_starts))
        )
        pending = [batch.slice(start) for start in block_starts[-1:]]
    yield from pending
