"""Spelling normalization: replace variants with the canonical forms found by ``spelling``.

Words are exploded with their positions and joined to the variants, so only matches are aggregated
per document. Each text is then rebuilt in a single pass, regardless of how many words change.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    collect_set,
    concat_ws,
    isnull,
    length,
    overlay,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substring,
    translate,
    when,
    zip_with,
)

from tapeworks.functions.logic import let
from tapeworks.llm.corpus import DOC_KEY, doc_key_columns, select_keyed_rows
from tapeworks.llm.spelling import LETTER_PATTERN
from tapeworks.scaling.lookup import Lookup

_WORD_BOUNDARY = f"(?<={LETTER_PATTERN})(?!{LETTER_PATTERN})|(?<!{LETTER_PATTERN})(?={LETTER_PATTERN})"


def normalize_spelling(docs: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace each variant ``word`` in the texts with its ``root``, preserving rows and columns.

    Words are tokenized as in ``split_words``, and the text between them is unchanged. Replacements
    preserve all-caps and initial capitalization; only A to Z change case. They are not applied
    recursively. Filter the variants first to protect valid rare words, such as dictionary entries.

    Texts of any length are processed in full. Null and empty texts are unchanged, duplicate rows
    and null ids are treated like any other, and empty input gives empty output. Variants containing
    a null are ignored. If a word has several roots other than itself, the smallest is used.
    """
    corrections = variants.filter(col("word") != col("root"))
    root_lookup = Lookup(
        corrections.groupBy("word").agg(F.min("root").alias("root")), ["word"]
    )
    (min_word_length,) = root_lookup.table.agg(F.min(length("word"))).first()
    if min_word_length is None:
        return docs

    words = (
        docs.select(*doc_key_columns(), "text")
        .select(
            *DOC_KEY, posexplode(split("text", _WORD_BOUNDARY)).alias("place", "run")
        )
        .filter(length("run") >= min_word_length)
        .withColumn("word", translate("run", ascii_uppercase, ascii_lowercase))
    )
    replacement = struct("place", _match_case(col("run"), col("root")).alias("run"))
    matches = root_lookup.join(words, spread_by="doc_no")
    replacements = matches.groupBy(*DOC_KEY).agg(
        sort_array(collect_set(replacement)).alias("swaps")
    )

    normalized = let(
        split("row.text", _WORD_BOUNDARY),
        lambda tokens: _apply_replacements(tokens, col("swaps")),
    )
    text = when(isnull("swaps"), col("row.text")).otherwise(normalized)
    rows = Lookup(replacements, DOC_KEY).join(
        select_keyed_rows(docs), "left", spread_by="doc_no"
    )
    return rows.select(col("row").withField("text", text).alias("row")).select("row.*")


def _match_case(token: Column, root: Column) -> Column:
    upper_root = translate(root, ascii_lowercase, ascii_uppercase)
    return (
        when(token.rlike("[A-Z]") & ~token.rlike("[a-z]"), upper_root)
        .when(token.rlike(r"\A[A-Z]"), overlay(root, substring(upper_root, 1, 1), 1))
        .otherwise(root)
    )


def _apply_replacements(tokens: Column, replacements: Column) -> Column:
    """Concatenate the tokens, substituting ``replacements``, which must be sorted by position."""
    gaps = zip_with(
        array_prepend(replacements["place"], -1),
        array_append(replacements["place"], size(tokens)),
        lambda prev_pos, pos: array_join(
            F.slice(tokens, prev_pos + 2, pos - prev_pos - 1), ""
        ),
    )
    segments = zip_with(
        gaps, replacements["run"], lambda gap, token: concat_ws("", gap, token)
    )
    return array_join(segments, "")
