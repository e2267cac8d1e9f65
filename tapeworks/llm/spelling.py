"""Group misspelled words under their canonical form using an asymmetric chunk-gram similarity join.

For each pair of words, the shorter yields two disjoint *chunks* of half its length, and the other
yields positional *grams* of that length. A single edit changes at most one chunk and shifts the
other by at most one position, so an equi-join finds all words one edit apart (Qin, Wang, Lu, Xiao
and Lin, 2011).

A chunk such as "inter" is a hot key shared by thousands of words, so these are not joined directly.
Their edit must lie outside the chunk, so the remainders are split into chunks and grams again.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    left,
    length,
    levenshtein,
    lit,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    stack,
    struct,
    substring,
    translate,
    try_multiply,
    when,
    zeroifnull,
)

from tapeworks.scaling.lookup import Lookup, salted_join
from tapeworks.scaling.rows import union_all, with_costly_columns
from tapeworks.storage.scratch import stage

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
# Edit distance is only computed for strings up to this length. Longer ones are split again first.
_MAX_COMPARED_LENGTH = 256


def split_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Letters are A-Z, a-z and U+00C0 to U+00FF; only A-Z are lowercased. Null and empty texts produce
    no rows, duplicate rows produce duplicate words, and other columns are ignored.
    """
    token = col("run")
    tokens = regexp_extract_all("text", lit(f"{LETTER_PATTERN}{{{min_length},}}+"), 0)
    word = when(
        token.rlike("[A-Z]"), translate(token, ascii_uppercase, ascii_lowercase)
    )
    exploded = docs.select("doc_id", explode(tokens).alias("run"))
    return with_costly_columns(exploded, word=word.otherwise(token)).drop("run")


def count_words(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its row count ``n``."""
    long_words = words.filter(length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )


def group_variants(counts: DataFrame, ratio: int = 10, crowd: int = 32) -> DataFrame:
    """Return each ``word`` with its ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are neighbours if they differ by one inserted, deleted or substituted code point. ``form``
    is a word's most frequent neighbour (the lexicographically smallest on ties), provided it is at
    least ``ratio`` times as frequent as the word; otherwise ``form`` and ``form_n`` are null.
    ``root`` is found by following ``form`` transitively.

    ``counts`` holds a ``word`` and its count ``n``, which is summed per word. Rows with a null word
    or without a positive count are ignored, as are other columns. Words may be empty or of any
    length, and empty input produces empty output. ``crowd`` is passed to ``find_one_edit_pairs``.
    """
    if ratio < 2:
        raise ValueError(
            f"a form must be at least twice as frequent as its variant, got {ratio}"
        )
    valid_counts = counts.filter(isnotnull("word") & (col("n") > 0))
    counts = stage(valid_counts.groupBy("word").agg(F.sum("n").alias("n")))
    symmetric_pairs = stack(lit(2), "left", "right", "right", "left").alias(
        "one", "other"
    )
    best_neighbour = F.min(struct((-col("other.n")).alias("rarity"), "other.word"))
    neighbours = (
        find_one_edit_pairs(counts, crowd)
        .select(symmetric_pairs)
        .groupBy("one.word")
        .agg(count("*").alias("n_near"), best_neighbour.alias("best"))
    )
    best_count = -col("best.rarity")
    meets_ratio = best_count >= try_multiply("n", lit(ratio))
    words = stage(
        counts.join(neighbours, "word", "left").select(
            "word",
            when(meets_ratio, col("best.word")).alias("form"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            when(meets_ratio, best_count).alias("form_n"),
        )
    )
    root = coalesce("root", "word").alias("root")
    with_roots = words.join(_resolve_roots(words, ratio), "word", "left")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def find_one_edit_pairs(words: DataFrame, crowd: int = 32) -> DataFrame:
    """Return row pairs (``left``, ``right``) whose distinct ``word`` values are one edit apart.

    Each gram is joined with at most ``crowd`` chunks, unless their words differ in a single letter.
    This limit affects the query plan but never the result.
    """
    join_sides = _expand_join_sides(words)
    pair_dfs = []
    while True:
        segments = _filter_shared_segments(stage(_explode_segments(join_sides)), crowd)
        pair_dfs.append(_verified(segments.filter(~col("is_crowded"))))
        oversized = segments.filter("is_crowded AND is_flush")
        if oversized.isEmpty():
            return union_all(pair_dfs).distinct()
        join_sides = _strip_shared_segment(oversized)


def _expand_join_sides(words: DataFrame) -> DataFrame:
    """Emit one chunk-side row and two gram-side rows per word.

    The gram-side rows match words of equal length and words one letter shorter. ``size`` is the
    length of the chunk side, ``shared`` is the join key (what matching words are known to have in
    common), and ``rest`` is the part of the word where they may differ.
    """
    roles = [(True, 0), (False, 0), (False, 1)]
    role = inline(array(*(struct(*map(lit, role)) for role in roles)))
    size = length("entry.word") - col("surplus")
    return words.select(
        struct("*").alias("entry"), role.alias("is_chunk", "surplus")
    ).select(
        "entry",
        "is_chunk",
        size.alias("size"),
        size.cast("string").alias("shared"),
        col("entry.word").alias("rest"),
    )


def _explode_segments(join_sides: DataFrame) -> DataFrame:
    """Emit both chunks, or the grams within one position of them, appending each to ``shared``."""
    width = shiftright("size", 1)
    position = col("position")
    is_first = col("is_first")
    last_position = length("rest") - width
    chunk_start = when(is_first, 0).otherwise(col("size") - width)
    max_shift = when(col("is_chunk"), 0).otherwise(1)
    segment = concat(
        when(is_first, "<").otherwise(">"), substring("rest", position + 1, width)
    )
    return (
        join_sides.filter(col("size") >= 0)
        .withColumn("is_first", explode(lit([True, False])))
        .withColumn(
            "position",
            explode(sequence(chunk_start - max_shift, chunk_start + max_shift)),
        )
        .filter(position.between(0, last_position))
        .withColumn("shared", concat("shared", segment))
        .withColumn("is_flush", position == when(is_first, 0).otherwise(last_position))
        .drop("position")
    )


def _filter_shared_segments(segments: DataFrame, crowd: int) -> DataFrame:
    """Keep segments shared with another word, and flag groups too large to join directly."""
    n_chunks = count_if("is_chunk")
    n_grams = count_if(~col("is_chunk"))
    size = F.max("size")
    is_oversized = ((n_chunks > crowd) & (size > 2)) | (size > _MAX_COMPARED_LENGTH)
    # Each chunk is also a gram of its own word, so a pair requires at least two grams.
    has_pair = (n_chunks > 0) & (n_grams > 1)
    groups = segments.groupBy("shared").agg(
        when(has_pair, is_oversized).alias("is_crowded")
    )
    return stage(
        salted_join(segments, groups.dropna(), ["shared"], "inner", spread_by="rest")
    )


def _verified(pieces: DataFrame) -> DataFrame:
    """Join chunks to matching grams and keep the word pairs with an edit distance of 1."""
    chunks = pieces.filter("is_chunk").select(
        "shared", struct("entry", "rest").alias("chunk")
    )
    grams = pieces.filter("NOT is_chunk").select("shared", "entry", "rest")
    chunk_rest = col("chunk.rest")
    gram_rest = col("rest")
    is_ordered = struct(length(chunk_rest), chunk_rest) < struct(
        length(gram_rest), gram_rest
    )
    return (
        salted_join(grams, chunks, ["shared"], "inner", spread_by="rest")
        .filter(is_ordered & (levenshtein(chunk_rest, gram_rest, 1) == 1))
        .select(col("chunk.entry").alias("left"), col("entry").alias("right"))
    )


def _strip_shared_segment(pieces: DataFrame) -> DataFrame:
    """Strip the shared prefix or suffix from ``rest``."""
    width = shiftright("size", 1)
    remaining_length = length("rest") - width
    rest = when(col("is_first"), right("rest", remaining_length)).otherwise(
        left("rest", remaining_length)
    )
    size = col("size") - width
    return pieces.select(
        "entry", "is_chunk", size.alias("size"), "shared", rest.alias("rest")
    )


def _resolve_roots(words: DataFrame, ratio: int) -> DataFrame:
    """Resolve the ``root`` of each word that has a ``form``, using pointer doubling.

    Counts grow by a factor of at least ``ratio`` per step, which bounds the chain length.
    """
    variants = words.filter(isnotnull("form"))
    (max_growth,) = variants.agg(zeroifnull(F.max("form_n") / F.min("n"))).first()
    roots = variants.select("word", col("form").alias("root"))
    steps = 1
    while ratio**steps < max_growth:
        ancestor_lookup = Lookup(roots.toDF("root", "further"), ["root"])
        joined = ancestor_lookup.join(
            ancestor_lookup.table.toDF("word", "root"), "left", spread_by="word"
        )
        roots = joined.select("word", coalesce("further", "root").alias("root"))
        steps = 2 * steps
    return roots
