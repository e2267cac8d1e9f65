"""Test spelling variant grouping against a brute-force comparison of all word pairs."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from tapeworks.llm import jobs, spelling
from tapeworks.llm.spelling import (
    count_words,
    group_variants,
    find_one_edit_pairs,
    split_words,
)
from tests.llm import plain
from tests.llm.support import documents, with_colliding_columns
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows


def make_vocabulary(spark, counts):
    rows = list(counts.items() if isinstance(counts, dict) else counts)
    return spark.createDataFrame(rows, "word string, n long").coalesce(3)


@pytest.mark.parametrize(
    ("session", "crowd"), [("spark", 10_000), ("spark", 4), ("strained", 1)]
)
def test_dense_vocabulary_matches_brute_force_for_any_bucket_size_limit(
    request, session, crowd
):
    rng = random.Random(crowd)
    words = {"".join(rng.choices("aé𝒳", k=rng.randint(0, 9))) for _ in range(900)}
    counts = {
        word: rng.choice([1, 2, 10, 20, 100, 1000, 10_000]) for word in sorted(words)
    }
    vocabulary_df = make_vocabulary(request.getfixturevalue(session), counts)
    neighbors = {
        word: [other for other in counts if plain.is_one_edit(word, other)]
        for word in counts
    }
    assert_same_rows(
        group_variants(vocabulary_df, crowd=crowd),
        plain.spelling_variants(counts, neighbors),
    )


def test_breaks_ties_applies_frequency_ratio_and_resolves_variant_chains(spark):
    chain = {"x" * (20 + step): 10**step for step in range(12)}
    counts = {"receive": 50, "deceive": 50, "eceive": 5, "beceive": 6, **chain}
    rows_by_word = {
        row.word: row
        for row in group_variants(make_vocabulary(spark, counts)).collect()
    }
    assert rows_by_word["eceive"][1:] == ("deceive", "deceive", 5, 3, 50)
    assert rows_by_word["beceive"][1:] == (None, "beceive", 6, 3, None)
    assert {rows_by_word[word].root for word in chain} == {"x" * 31}


def test_shared_chunk_does_not_cause_join_explosion(spark, monkeypatch):
    suffixes = [
        "".join(letter * 2 for letter in letters)
        for letters in product("abcdefgh", repeat=4)
    ]
    vocabulary_df = make_vocabulary(
        spark, {f"internat{suffix}": 2 for suffix in suffixes}
    )
    pair_counts = []
    original_verified = spelling._verified

    def count_pairs(substrings_df):
        key_counts_df = (
            substrings_df.groupBy("shared")
            .pivot("is_chunk", [True, False])
            .count()
            .dropna()
        )
        pair_counts.extend(
            n_chunks * n_grams for _, n_chunks, n_grams in key_counts_df.collect()
        )
        return original_verified(substrings_df)

    monkeypatch.setattr(spelling, "_verified", count_pairs)
    assert find_one_edit_pairs(vocabulary_df).isEmpty()
    assert sum(pair_counts) < 100 * len(suffixes)


def test_handles_invalid_rows_long_words_empty_input_and_invalid_ratio(spark):
    long_word = "".join(random.Random(1).choices("abc", k=3000))
    typo = long_word[:2000] + long_word[2001:]
    rows = [(None, 5), ("word", None), ("ward", 0), ("", 1), ("a", 5), ("a", 5)]
    vocabulary_df = with_colliding_columns(
        make_vocabulary(spark, [*rows, (long_word, 2**62), (typo, 2**61)])
    )
    expected = [
        ("", "a", "a", 1, 1, 10),
        ("a", None, "a", 10, 1, None),
        (long_word, None, long_word, 2**62, 1, None),
        (typo, None, typo, 2**61, 1, None),
    ]
    assert_same_rows(group_variants(vocabulary_df), expected)
    assert group_variants(vocabulary_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="twice as frequent"):
        group_variants(vocabulary_df, ratio=1)


def test_splits_words_into_maximal_runs_and_lowercases_only_ascii(spark):
    text = "ÉCOLE-maternelle 4×4Drive, Maternelle\nāb"
    docs_df = documents(
        spark, [(1, text), (1, text), (2, None), (3, ""), (None, "x" * 100_000)]
    )
    counts_df = count_words(split_words(docs_df), min_length=1, min_count=1)
    expected = {
        "École": 2,
        "maternelle": 4,
        "×": 2,
        "drive": 2,
        "b": 2,
        "x" * 100_000: 1,
    }
    assert_same_rows(counts_df, expected.items())
    assert_same_rows(count_words(split_words(docs_df, 7)), [("maternelle", 4)])


def test_job_matches_reference_on_sample_corpus(spark, sample_dir):
    texts = (
        row["text"].encode().lower().decode()
        for row in read_rows(sample_dir, "documents")
    )
    all_counts = Counter(
        word for text in texts for word in re.findall("[a-zÀ-ÿ]{7,}", text)
    )
    counts = {word: n for word, n in all_counts.items() if n > 1}
    expected = plain.spelling_variants(counts, plain.near_words_by_wildcard(counts))
    assert any(correction for _, correction, *_ in expected)
    assert_same_rows(jobs.spelling_variants(spark, sample_dir), expected)
