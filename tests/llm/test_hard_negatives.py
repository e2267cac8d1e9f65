"""Test hard negative mining against a reference using Python integers and a full sort per anchor."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tapeworks.llm import jobs
from tapeworks.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tapeworks.llm.residues import INT64_MAX, ResidueProduct
from tests.llm import plain
from tests.llm.support import with_colliding_columns
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows


def run_mining(spark, rows, anchor_every=5, **options):
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label string"
    )
    colliding_df = with_colliding_columns(embeddings_df).withColumns(
        dict.fromkeys(["is_anchor", "rank"], lit("x"))
    )
    return mine_hard_negatives(
        colliding_df, col("vec_id") % anchor_every == 0, MiningConfig(**options)
    )


@pytest.mark.parametrize("width", [0, 1, 64, 129, 3000])
@pytest.mark.parametrize("bits", [1, 8, 20, 28, 32, 52])
def test_residue_products_are_exact_or_clamped_to_int64(width, bits):
    left, right = np.random.default_rng(bits).integers(
        -(2**bits), 2**bits, (2, 9, width)
    )
    left[0] = right[0] = 254
    right[1] = -left[1]
    expected = (left.astype(object) @ right.astype(object).T).clip(
        -INT64_MAX, INT64_MAX
    )
    product = ResidueProduct(left.astype(float), right.astype(float))
    assert product.scores(slice(None)).tolist() == expected.tolist()


def test_unit_vectors_need_only_two_primes():
    vectors = np.full((1, 64), 32.0)
    assert len(ResidueProduct(vectors, vectors).primes) == 2


@pytest.mark.parametrize(
    ("block_values", "size"), [(2**22, 1 / 256), (640, 1 / 256), (5000, 1e6)]
)
def test_handles_ties_and_label_skew_for_any_block_size(spark, block_values, size):
    rng = random.Random(block_values)
    rows = [
        (
            vec_id,
            [size * rng.randint(-2, 3) for _ in range(4)],
            rng.choice("aaaabcdefgh"),
        )
        for vec_id in range(-20, 180)
    ]
    rows += [
        (200, [size] * 4, "alone"),
        (205, [size] * 4, "pair"),
        (206, [2 * size] * 4, "pair"),
    ]
    expected = plain.hard_negatives(rows, 5)
    assert len(expected) > 300
    assert_same_rows(
        run_mining(spark, rows + rows[:50], block_values=block_values), expected
    )


def test_score_range_is_inclusive_and_invalid_rows_are_ignored(spark):
    def make_row(vec_id, score, label="b"):
        return vec_id, [score / 256], label

    rows = [
        make_row(0, 1, "a"),
        make_row(1, 100, "a"),
        make_row(2, -8, "a"),
        (3, [], "a"),
    ]
    rows += [
        make_row(6, 96),
        make_row(7, 95.9),
        make_row(8, 50),
        make_row(9, 49.9),
        make_row(11, -5),
        (12, [0.0, 9.0], "b"),
    ]
    rows += [
        make_row(7, 99),
        make_row(None, 70),
        make_row(13, 70, None),
        (14, None, "b"),
    ]
    rows += [
        (15 + n, [70 / 256, invalid], "b")
        for n, invalid in enumerate([None, math.nan, -math.inf])
    ]
    expected = [(0, 1, 1, 7, 100, 95), (0, 1, 2, 8, 100, 50), (0, 3, 1, 12, 0, 0)]
    assert_same_rows(run_mining(spark, rows), expected)


def test_handles_empty_input_no_anchors_overflow_and_invalid_config(spark):
    assert run_mining(spark, []).collect() == []
    assert run_mining(spark, [(1, [1.0], "a")]).collect() == []
    rows = [(0, [1.0], "a"), (1, [1e300], "a"), (2, [2.0**46], "b"), (3, [-1e300], "b")]
    assert_same_rows(run_mining(spark, rows), [(0, 1, 1, 2, INT64_MAX, 2**62)])
    with pytest.raises(ValueError, match="min_percent"):
        MiningConfig(min_percent=96)


def test_job_matches_reference_on_sample_embeddings(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "embeddings")]
    expected = plain.hard_negatives(rows, 10)
    assert expected
    assert_same_rows(jobs.hard_negatives(spark, sample_dir, anchor_every=10), expected)
