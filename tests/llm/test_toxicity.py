import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tapeworks.llm import inputs, jobs
from tapeworks.llm.crf import LinearChainCrf
from tapeworks.llm.toxicity import (
    SPANS_SCHEMA,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
)
from tapeworks.llm.toxicity_training import fit_tagger, fit_toxicity
from tests.llm.support import (
    assert_extra_columns_unchanged,
    collect_by_id,
    documents,
    random_text,
)

# Made-up insults.
INSULTS = ["zorblat", "kwimzy", "vexxum"]


def make_toxic_text(seed: int) -> str:
    words = random_text(seed, 60).split() + random.Random(seed).choices(INSULTS, k=3)
    random.Random(seed).shuffle(words)
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    texts = {
        seed: random_text(seed, 60) if seed % 5 else make_toxic_text(seed)
        for seed in range(300)
    }
    label_rows = [(seed, int(seed % 5 == 0)) for seed in texts] + [
        (0, 0),
        (1, None),
        (None, 1),
        (-1, 1),
    ]
    return fit_toxicity(
        documents(spark, {**texts, -1: None, None: "x"}), labels(spark, label_rows)
    )


def test_crf_marginals_match_sum_over_all_tag_sequences():
    rng = np.random.default_rng(1)
    lengths = [1, 7, 2, 1, 10]
    crf = LinearChainCrf(rng.normal(0, 2, 20), -0.5, rng.normal(0, 1.5, (2, 2)))
    features = rng.integers(0, 20, (3, sum(lengths)))
    expected = []
    for emissions in np.split(
        crf.weights[features].sum(axis=0) + crf.bias, np.cumsum(lengths)[:-1]
    ):
        paths = np.array(list(product([0, 1], repeat=len(emissions))))
        transition_scores = [
            sum(crf.transitions[pair] for pair in pairwise(path)) for path in paths
        ]
        expected += list(
            np.average(
                paths, axis=0, weights=np.exp(paths @ emissions + transition_scores)
            )
        )
    is_sequence_start = np.concatenate([np.arange(length) == 0 for length in lengths])
    assert crf.marginals(features, is_sequence_start) == pytest.approx(expected)


def test_scores_unseen_texts_and_locates_toxic_spans(spark, model):
    long_text = random_text(1000, 300_000)
    texts = {
        1: f"🙂 {make_toxic_text(1001)}",
        2: long_text,
        3: long_text + " ZORBLAT kwimzy",
        4: "",
        None: None,
    }
    rows_by_id = collect_by_id(
        score_toxicity(documents(spark, [*texts.items(), (1, texts[1])]), model)
    )
    toxic_spans = {
        doc_id: [texts[doc_id][start:end] for start, end in row.spans]
        for doc_id, row in rows_by_id.items()
    }
    assert " ".join(toxic_spans[1]).split() == [
        word for word in texts[1].split() if word in INSULTS
    ]
    assert (toxic_spans[2], toxic_spans[3]) == ([], ["ZORBLAT kwimzy"])
    assert rows_by_id[1].score > 0.8 and rows_by_id[2].score < 0.05
    assert rows_by_id[4].score == rows_by_id[None].score == 0


def test_drops_toxic_rows_and_preserves_extra_columns(spark, model):
    docs_df = documents(
        spark,
        [(1, make_toxic_text(2000)), (2, random_text(2001, 60)), (3, None), (3, None)],
    )
    filtered_df = drop_toxic(docs_df, model, 0.3)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [2, 3, 3]
    assert_extra_columns_unchanged(filtered_df)


def test_tagger_learns_context_from_labeled_spans(spark):
    rows = [(f"you blorp {random_text(seed, 5)}", [(4, 9)]) for seed in range(40)]
    rows += [(f"the blorp {random_text(seed, 5)}", []) for seed in range(40, 80)] + [
        (None, None)
    ]
    crf = fit_tagger(spark.createDataFrame(rows, f"text string, spans {SPANS_SCHEMA}"))
    docs_df = documents(spark, {1: "oh you blorp", 2: "oh the blorp"})
    rows_by_id = collect_by_id(score_toxicity(docs_df, ToxicityModel(crf)))
    assert ([*map(tuple, rows_by_id[1].spans)], rows_by_id[2].spans) == ([(7, 12)], [])


def test_model_fitted_on_empty_data_predicts_non_toxic(spark):
    model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert (
        score_toxicity(documents(spark, {1: make_toxic_text(1)}), model).first().score
        < 1e-6
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_job_meets_precision_and_recall_targets_on_held_out_labels(spark, sample_dir):
    labels_df = inputs.read_corpus_table(spark, sample_dir, "labels")
    held_out_df = (
        jobs.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives = F.sum(col("toxic") * col("predicted"))
    precision, recall = held_out_df.agg(
        true_positives / F.sum("predicted"), true_positives / F.sum("toxic")
    ).first()
    assert precision >= 0.9 and recall >= 0.8
