import random

import numpy as np
import pyarrow as pa
import pytest

from tapeworks.llm import inputs, jobs
from tapeworks.llm.minhash import compute_shingle_sets, compute_minhash_signatures
from tapeworks.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm import plain
from tests.llm.support import (
    assert_extra_columns_unchanged,
    collect_by_id,
    documents,
    random_text,
)


def family(seed: int, size: int) -> list[str]:
    """Generate near-duplicates by mutating earlier texts, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    variants = [random_text(seed, 90).split()]
    while len(variants) < size:
        words = list(rng.choice(variants))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"w{rng.random()}"
        variants.append(words)
    return [" ".join(words) for words in variants]


def collect_groups(df) -> dict:
    return {
        doc_id: (row.n_shingles, row.component_id)
        for doc_id, row in collect_by_id(df).items()
    }


def test_groups_match_brute_force_including_edges_between_non_hub_documents(strained):
    passage = random_text(7, 60)
    texts = [
        *family(1, 150),
        *family(2, 30),
        *(f"{passage} {random_text(n, n)}" for n in range(8, 40)),
    ]
    texts += [
        passage,
        "A b",
        "a\tB",
        "É b",
        "é b",
        "a b c d",
        "a b c d e",
        "",
        " \n",
        None,
        None,
    ]
    random.Random(0).shuffle(texts)
    texts = dict(enumerate(texts))
    groups_df = group_near_duplicates(
        documents(strained, texts), SimilarityConfig(shingle_words=4)
    )
    assert collect_groups(groups_df) == plain.near_duplicate_groups(texts, 4)


def test_templated_pages_are_grouped_only_when_unique_content_is_short(spark):
    template = random_text(0, 103)
    texts = {n: f"{template} {random_text(n, 11 + n % 7)}" for n in range(1, 400)}
    expected = plain.near_duplicate_groups(texts, 4)
    assert 100 < len(set(expected.values())) < 300
    groups_df = group_near_duplicates(
        documents(spark, texts), SimilarityConfig(shingle_words=4)
    )
    assert collect_groups(groups_df) == expected


def test_thue_morse_word_and_complement_have_different_shingle_hashes():
    words = [
        "".join(letters[n.bit_count() % 2] for n in range(2048))
        for letters in ("ab", "ba")
    ]
    _, (first, second) = compute_shingle_sets(pa.array(words, pa.binary()), 4)
    assert first != second


def test_job_matches_brute_force_on_sample_corpus(spark, sample_dir):
    texts = dict(
        inputs.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    expected = plain.near_duplicate_groups(texts, 4)
    assert collect_groups(jobs.near_duplicates(spark, sample_dir)) == expected


def test_keeps_one_row_per_group_with_duplicate_rows_null_ids_and_long_texts(spark):
    long_text = random_text(1, 300_000)
    short_text = random_text(2, 50)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (None, long_text),
        (8, short_text),
        (8, short_text),
        (9, None),
    ]
    docs_df = documents(spark, [*rows, (10, None), (None, random_text(3, 20))])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "10",
        "3",
        "8",
        "9",
        "None",
    ]
    assert_extra_columns_unchanged(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [5, 20, 2000])
def test_minhash_estimates_jaccard_similarity_even_when_most_bins_are_empty(size):
    texts = []
    for seed in range(200):
        words = [f"{seed}-{i}" for i in range(size)]
        texts += [" ".join(words), " ".join(words[: size * 4 // 5])]
    signatures = compute_minhash_signatures(
        *compute_shingle_sets(pa.array(texts, pa.binary()), 1), 160
    )
    assert signatures.all()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.8, abs=0.01)


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
