"""Test that mined triples are joined to their content, with negatives ordered by rank."""

from collections import defaultdict

import pytest

from tapeworks.llm import jobs
from tapeworks.llm.training_examples import build_training_examples
from tests.llm import plain
from tests.llm.support import with_colliding_columns
from tests.support.tables import read_rows

TRIPLE_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long"


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_handles_skewed_negative_id_nulls_duplicates_and_unmatched_ids(
    request, session
):
    spark = request.getfixturevalue(session)
    long_text = "hub " * 50_000
    rows = [(anchor, 1, 1, 2) for anchor in range(10, 40)]
    rows += [(0, 1, 2, 2), (0, 1, 1, 9), (0, 1, 1, 9), (0, 1, 1, 3), (None, 1, 1, 2)]
    triples_df = with_colliding_columns(
        spark.createDataFrame(rows, TRIPLE_SCHEMA).coalesce(2)
    )
    texts = [
        (0, "b"),
        (0, "a"),
        (0, None),
        (1, ""),
        (2, long_text),
        (2, long_text),
        (3, "c"),
        (None, "x"),
    ]
    items_df = with_colliding_columns(
        spark.createDataFrame(texts, "vec_id int, place string").coalesce(2)
    )

    expected = [(0, 1, [3, 9, 2], "a", "", ["c", None, long_text])]
    expected += [(anchor, 1, [2], None, "", [long_text]) for anchor in range(10, 40)]
    assert (
        sorted(
            map(tuple, build_training_examples(triples_df, items_df, "place").collect())
        )
        == expected
    )
    assert build_training_examples(triples_df.limit(0), items_df, "place").isEmpty()


def test_job_matches_reference_on_sample_embeddings(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "embeddings")]
    vectors = {row[0]: row[1] for row in rows}
    negatives_by_pair = defaultdict(list)
    for anchor, positive, _, negative, *_ in sorted(plain.hard_negatives(rows, 10)):
        negatives_by_pair[anchor, positive].append(negative)
    expected = [
        (
            *pair,
            negative_ids,
            *map(vectors.get, pair),
            [vectors[vec_id] for vec_id in negative_ids],
        )
        for pair, negative_ids in negatives_by_pair.items()
    ]
    examples_df = jobs.contrastive_examples(spark, sample_dir, anchor_every=10)
    assert expected and sorted(map(tuple, examples_df.collect())) == expected
