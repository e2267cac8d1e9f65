"""Detect benchmark contamination in a corpus, including items with altered numbers, names or units.

Token windows from benchmark item templates are hash-joined with document windows. A bounded-size
Bloom filter drops almost all non-matching windows before the join, with no false negatives.

An all-numeric window would match any list of numbers at any position. Only windows with some
literal words therefore *seed* a match; the item's remaining windows are checked at the same offset.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    flatten,
    isnotnull,
    least,
    lit,
    min_by,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tapeworks.llm.corpus import (
    DOC_KEY,
    doc_key_columns,
    select_keyed_rows,
    select_keyed_texts,
    map_column,
    to_utf8_bytes,
)
from tapeworks.llm.templates import (
    VERBATIM_VIEW,
    WINDOW_SCHEMA,
    item_windows,
    extract_filtered_windows,
)
from tapeworks.scaling.lookup import Lookup
from tapeworks.storage.scratch import stage

# The Bloom filter has at most 2**21 64-bit words (16 MiB). The top bits of a hash select the word,
# and the 6-bit groups at these shifts select the bits within it.
_MAX_FILTER_BITS, _PROBES = 21, (0, 6, 12, 18)
# Minimum literals in a seed window, capped at the highest count among the item's windows.
_MIN_SEED_LITERALS = 3
_WINDOW_JOIN_KEY = ["window", "view", "width"]
_TEMPLATE_COLUMNS = ["item", "view", "n_tokens", "n_literals"]


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover ``min_tokens`` of the item, or the whole item
    if it is shorter. They must also cover more than half that many literals, or all of the item's
    literals if it has fewer. Windows count only if their slots are consistent: the document repeats
    a value wherever the item does, and vice versa. ``min_consistency`` is the minimum fraction of
    slot bindings that must be one-to-one.

    A template like "Who is NAME" is too generic to identify an item, so items with fewer than
    ``template_tokens`` tokens or ``template_literals`` literals are only matched verbatim.
    """

    window: int = 8
    min_tokens: int = 13
    min_consistency: float = 0.8
    template_tokens: int = 5
    template_literals: int = 3


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Flag each row that contains an item from ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``contaminated`` and ``n_items``, plus details of the item with the highest
    coverage (ties broken by lowest id): ``item_id``, ``coverage`` (0 to 1), ``start`` and ``end``
    (code points), ``reparameterised``, and ``is_short``, which marks items short enough to match by
    chance. The details are null for clean documents.

    Matching ignores case, whitespace and non-arithmetic punctuation. Null and empty texts never
    match, on either side. Duplicate rows are counted once and get the same result. Null ids are
    treated as regular ids.
    """
    doc_keys = docs.select("doc_id", *doc_key_columns())
    return (
        _build_contamination_lookup(docs, benchmark, rule)
        .join(doc_keys, "left", spread_by="doc_no")
        .select(
            "doc_id",
            isnotnull("n_items").alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.*",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all input columns."""
    contaminated = _build_contamination_lookup(docs, benchmark, rule)
    return contaminated.join(
        select_keyed_rows(docs), "left_anti", spread_by="doc_no"
    ).select("row.*")


def _build_contamination_lookup(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> Lookup:
    """Build a lookup of the item count and highest-coverage item per contaminated document."""
    coverage_aggs = [
        size(_collect_array_union(name)).alias(name) for name in ("covered", "literals")
    ]
    item_matches = (
        _align_matches(_match_windows(docs, benchmark, rule))
        .filter(col("consistency") >= rule.min_consistency)
        .groupBy(*DOC_KEY, *_TEMPLATE_COLUMNS)
        .agg(
            *coverage_aggs, *_span_bounds(), bool_or("changed").alias("reparameterised")
        )
        .filter(col("covered") >= least("n_tokens", lit(rule.min_tokens)))
        .filter(col("literals") >= least("n_literals", lit(rule.min_tokens // 2 + 1)))
        .withColumn("coverage", col("covered") / col("n_tokens"))
        .withColumn("is_short", col("n_tokens") < rule.template_tokens)
    )
    details = struct(
        "item.item_id", "coverage", "start", "end", "reparameterised", "is_short"
    )
    sort_key = struct(-col("coverage"), "item", "reparameterised", "view")
    best_match = min_by(details, sort_key).alias("best")
    return Lookup(
        item_matches.groupBy(*DOC_KEY).agg(
            count_distinct("item").alias("n_items"), best_match
        ),
        DOC_KEY,
    )


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Extract the windows of each item's templates and flag the seed windows."""
    item_key = struct("item_id", xxhash64(to_utf8_bytes()).alias("text_key")).alias(
        "item"
    )
    items = benchmark.select(item_key, to_utf8_bytes().alias("text")).distinct()
    is_distinctive = col("n_tokens") >= rule.template_tokens
    is_distinctive &= col("n_literals") >= rule.template_literals
    literal_count = col("width") - size(array_compact("slots"))
    max_literal_count = F.max(literal_count).over(Window.partitionBy("item", "view"))
    return (
        map_column(items, partial(item_windows, width=rule.window), WINDOW_SCHEMA)
        .filter(is_distinctive | (col("view") == VERBATIM_VIEW))
        .withColumn(
            "is_seed",
            literal_count >= least(max_literal_count, lit(_MIN_SEED_LITERALS)),
        )
        .withColumn("theirs", struct("position", "slots"))
        .drop("position", "slots", "start", "end")
    )


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Join document windows to matching benchmark windows. ``theirs`` holds the benchmark side."""
    benchmark_windows = stage(_build_benchmark_windows(benchmark, rule))
    agg_exprs = count("*"), count_if("is_seed"), collect_set("width")
    n_windows, n_seeds, widths = benchmark_windows.agg(*agg_exprs).first()
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_windows, n_windows)
    )
    prefilter = partial(
        _prefilter_windows, widths=widths or [rule.window], shared=bloom_broadcast
    )
    doc_windows = stage(
        map_column(select_keyed_texts(docs), prefilter, WINDOW_SCHEMA).drop(
            "n_tokens", "n_literals"
        )
    )
    seed_matches = Lookup(benchmark_windows.filter("is_seed"), _WINDOW_JOIN_KEY).join(
        doc_windows, spread_by="doc_no"
    )
    if n_seeds == n_windows:
        return seed_matches
    offset = (col("position") - col("theirs.position")).alias("offset")
    candidates = (
        Lookup(benchmark_windows.filter("NOT is_seed"), ["item", "view"])
        .join(
            seed_matches.select(*DOC_KEY, "item", "view", offset).distinct(),
            spread_by="doc_no",
        )
        .withColumn("position", col("offset") + col("theirs.position"))
    )
    return seed_matches.unionByName(
        candidates.join(doc_windows, [*DOC_KEY, "position", *_WINDOW_JOIN_KEY]).drop(
            "offset"
        )
    )


def _align_matches(matches: DataFrame) -> DataFrame:
    """Group matches by document, item template and offset, and compute their slot consistency.

    Group size is bounded by the length of the item.
    """
    item_pos = col("theirs.position")
    slots = map(array_compact, ["theirs.slots", "slots"])
    bindings = zip_with(
        *slots, lambda old, new: struct(old.alias("old"), new.alias("new"))
    )
    literal_positions = transform(
        "slots", lambda slot, i: when(slot.isNull(), item_pos + i)
    )
    distinct_counts = [
        size(array_distinct(f"bindings.{side}")) for side in ("old", "new")
    ]
    consistency = try_divide(least(*distinct_counts), size("bindings"))
    return (
        matches.groupBy(*DOC_KEY, *_TEMPLATE_COLUMNS, col("position") - item_pos)
        .agg(
            _collect_array_union(sequence(item_pos, item_pos + col("width") - 1)).alias(
                "covered"
            ),
            _collect_array_union(array_compact(literal_positions)).alias("literals"),
            _collect_array_union(bindings).alias("bindings"),
            *_span_bounds(),
        )
        .withColumn("consistency", coalesce(consistency, lit(1.0)))
        .withColumn("changed", col("bindings.old") != col("bindings.new"))
    )


def _collect_array_union(arrays: Column | str) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _span_bounds() -> list[Column]:
    return [F.min("start").alias("start"), F.max("end").alias("end")]


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    index_bits = min((4 * n_windows + 2).bit_length(), _MAX_FILTER_BITS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(window, {shift}) & 63))" for shift in _PROBES
    )
    word_index = shiftrightunsigned("window", 64 - index_bits).alias("word")
    word_masks = (
        windows.groupBy(word_index).agg(bit_or(expr(mask_sql)).alias("mask")).toArrow()
    )
    bitset = np.zeros(2**index_bits, np.int64)
    bitset[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
    return bitset.view(np.uint64)


def _prefilter_windows(
    column: pa.Array, widths: list[int], shared: Broadcast
) -> tuple[np.ndarray, list]:
    bitset = shared.value

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        word = bitset[(hashes >> 65 - len(bitset).bit_length()).astype(np.intp)]
        return (
            np.bitwise_and.reduce([word >> (hashes >> shift & 63) for shift in _PROBES])
            & 1
        )

    return extract_filtered_windows(column, widths, might_contain)
