"""Test SimHash grouping against a reference using per-bit voting and all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeworks.llm import jobs
from tapeworks.llm.bit_trie import TrieForest, find_hamming_components
from tapeworks.llm.simhash import (
    drop_simhash_duplicates,
    find_hamming_edges,
    group_by_simhash,
)
from tapeworks.scaling.components import find_connected_components
from tests.llm import plain
from tests.llm.support import assert_extra_columns_unchanged, documents, random_text
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows


def families(seed, count):
    """Generate keys by flipping a few bits of earlier ones, so many pairs are near any Hamming threshold."""
    rng, keys = random.Random(seed), [0, 2**64 - 1]
    while len(keys) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        parent = rng.choice(keys) if rng.random() < 0.97 else rng.getrandbits(64)
        keys.append(parent ^ flip_mask)
    return sorted(set(keys))


def to_signed_int64(key):
    return key - 2**64 * (key >> 63)


@settings(deadline=None, database=None)
@given(st.integers(0, 1000), st.integers(0, 6))
def test_trie_join_components_match_brute_force(seed, max_distance):
    keys = families(seed, 60)
    repeated_keys = np.array(keys * 2, np.uint64)
    group_ids = np.repeat([0, 1], len(keys))
    expected = list(plain.hamming_groups(dict(enumerate(keys)), max_distance).values())
    expected_shifted = [root + len(keys) for root in expected]
    assert (
        find_hamming_components(repeated_keys, group_ids, max_distance).tolist()
        == expected + expected_shifted
    )


def test_clique_produces_linear_number_of_edges():
    edges = TrieForest(np.arange(16, dtype=np.uint64), np.zeros(16)).links(4)
    assert sum(len(left) for left, _ in edges) == 15


@pytest.mark.parametrize(
    ("session", "budget", "trie_size"),
    [("spark", 4, 5000), ("spark", 4, 40), ("strained", 2, 30)],
)
def test_components_match_brute_force_for_any_subtrie_size(
    request, session, budget, trie_size
):
    keys = {to_signed_int64(key): key for key in families(budget, 1500)}
    fingerprints_df = request.getfixturevalue(session).createDataFrame(
        zip([*keys] * 2), "simhash long"
    )
    components_df = find_connected_components(
        find_hamming_edges(fingerprints_df, budget, trie_size)
    )
    expected = plain.hamming_groups(keys, budget)
    assert_same_rows(
        components_df, [(key, root) for key, root in expected.items() if key != root]
    )


def test_grouping_handles_duplicates_nulls_and_long_text(spark):
    long_text = random_text(1, 60_000)
    texts = {
        1: long_text,
        2: long_text.replace(" ", " \t\x0b\x0c\r\n", 50) + " more",
        3: None,
        4: " \n",
        5: "Two  WORDS",
        6: "two words",
        7: "two words",
        8: "É b c d e",
        9: "é b c d e",
        10: "la " * 50 + "and then some other words",
        11: "la la la la",
    }
    fingerprints = {doc_id: plain.simhash(text, 4) for doc_id, text in texts.items()}
    groups = plain.hamming_groups(fingerprints, 4)
    assert list(groups.values()) == [1, 1, 3, 3, 5, 5, 7, 8, 9, 10, 10]
    expected = [
        (
            doc_id,
            to_signed_int64(fingerprints[doc_id]),
            groups[doc_id],
            doc_id == groups[doc_id],
        )
        for doc_id in [*texts, 6]
    ]
    singleton_fingerprint = to_signed_int64(plain.simhash("alone", 4))
    expected += [
        (None, to_signed_int64(fingerprints[5]), 5, False),
        (None, singleton_fingerprint, None, True),
    ]
    docs_df = documents(
        spark, [*texts.items(), (6, texts[6]), (None, texts[5]), (None, "alone")]
    )
    assert_same_rows(group_by_simhash(docs_df, shingle_words=4), expected)
    assert_same_rows(group_by_simhash(documents(spark, {1: None})), [(1, 0, 1, True)])
    assert group_by_simhash(docs_df.limit(0)).collect() == []


def test_job_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    fingerprints = {row["doc_id"]: plain.simhash(row["text"], 4) for row in rows}
    groups = plain.hamming_groups(fingerprints, 4)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root, doc_id == root)
        for doc_id, root in groups.items()
    ]
    assert_same_rows(jobs.simhash_duplicates(spark, sample_dir), expected)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    long_text = random_text(1, 20_000)
    second_text = random_text(2, 60)
    third_text = random_text(3, 60)
    null_id_text = random_text(4, 60)
    expected = [
        (1, long_text),
        (3, second_text),
        (3, third_text),
        (None, null_id_text),
        (5, None),
    ]
    duplicates = [
        (2, f"{long_text} indeed"),
        (3, long_text),
        (3, second_text),
        (None, third_text),
        (6, " \n"),
        (7, ""),
    ]
    deduplicated_df = drop_simhash_duplicates(documents(spark, duplicates + expected))
    assert_extra_columns_unchanged(deduplicated_df)
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert drop_simhash_duplicates(documents(spark, [])).isEmpty()
