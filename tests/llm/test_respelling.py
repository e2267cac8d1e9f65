"""Test spelling normalization against a regex substitution. The typos are synthetic."""

import re

import pytest

from tapeworks.llm import jobs
from tapeworks.llm.respelling import normalize_spelling
from tests.llm.support import (
    assert_extra_columns_unchanged,
    documents,
    random_text,
    uses_python_udf,
)
from tests.support.compare import assert_same_rows


def make_variants(spark, pairs):
    return spark.createDataFrame(list(pairs), "word string, root string").coalesce(2)


def test_preserves_case_and_keeps_null_empty_and_duplicate_rows(spark):
    pairs = [
        ("recive", "receive"),
        ("recive", "recipe"),
        ("receive", "receive"),
        ("cafè", "café"),
    ]
    variants_df = make_variants(spark, [*pairs, (None, "x"), ("x", None)])
    cases = [
        (
            1,
            "Recive,\tRECIVE 𝒳recive2 recives\n",
            "Receive,\tRECEIVE 𝒳receive2 recives\n",
        ),
        (1, "recive", "receive"),
        (1, "recive", "receive"),
        (None, " x Cafè receive", " x Café receive"),
        (2, None, None),
        (3, "", ""),
        (4, "recive it " * 50_000, "receive it " * 50_000),
    ]
    docs_df = documents(spark, [(doc_id, text) for doc_id, text, _ in cases])
    normalized_df = normalize_spelling(docs_df, variants_df)
    assert_same_rows(
        normalized_df.select("doc_id", "text"), [(row[0], row[2]) for row in cases]
    )
    assert_extra_columns_unchanged(normalized_df)
    assert not uses_python_udf(normalized_df)
    assert normalize_spelling(docs_df.limit(0), variants_df).isEmpty()
    assert_same_rows(normalize_spelling(docs_df, variants_df.limit(0)), docs_df)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_matches_single_regex_substitution_on_random_texts(request, session):
    spark = request.getfixturevalue(session)
    word_pattern = re.compile("[a-zé]+")
    texts = {doc_id: random_text(doc_id % 7, 10 * doc_id) for doc_id in range(30)}
    words = sorted(
        {word for text in texts.values() for word in word_pattern.findall(text)}
    )
    replacements = dict(zip(words[::3], words[::2]))
    expected = [
        (
            n,
            word_pattern.sub(
                lambda match: replacements.get(match[0], match[0]), texts[n]
            ),
        )
        for n in texts
    ]
    normalized_df = normalize_spelling(
        documents(spark, texts), make_variants(spark, replacements.items())
    )
    assert_same_rows(normalized_df.select("doc_id", "text"), expected)


def test_job_replaces_rare_variants_with_dominant_spelling(spark, tmp_path):
    texts = {1: "separate " * 20, 2: "Seperate, seperate desperate desperate"}
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    normalized_df = jobs.respelled_documents(spark, str(tmp_path)).select(
        "doc_id", "text"
    )
    assert_same_rows(
        normalized_df, {**texts, 2: "Separate, separate desperate desperate"}.items()
    )
