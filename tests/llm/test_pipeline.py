import pytest

import corpus_pipeline
from tapeworks.llm import inputs
from tapeworks.storage.scratch import stage
from tests.llm.support import (
    assert_extra_columns_unchanged,
    collect_by_id,
    documents,
    random_text,
)


@pytest.fixture(scope="module")
def stages(spark, sample_dir):
    """Yield the pipeline stages with a shared toxicity model, so it is fitted only once."""
    model = inputs.toxicity_model(spark, sample_dir)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(inputs, "toxicity_model", lambda *_: model)
        yield corpus_pipeline.STAGES


def test_each_stage_affects_only_its_target_rows(spark, sample_dir, stages):
    benchmark_text = (
        inputs.read_corpus_table(spark, sample_dir, "benchmark").first().text
    )
    # The insults and the email address are synthetic test data.
    rows = [
        (1, f"{random_text(1, 30)} you stupid idiot, you worthless clown"),
        (2, random_text(2, 200_000)),
        (3, random_text(2, 200_000) + " again"),
        (4, f"{random_text(4, 40)} {benchmark_text}"),
        (5, "mail jo.doe@example.com"),
        (5, "mail jo.doe@example.com"),
        (6, ""),
        (None, None),
    ]
    docs_df, ids_per_stage = documents(spark, rows), []
    for stage_name, stage_fn in stages:
        docs_df = stage(stage_fn(spark, docs_df, sample_dir))
        ids_per_stage.append(
            "".join(sorted(str(row.doc_id or 0) for row in docs_df.collect()))
        )
        if stage_name != "tokens":
            assert_extra_columns_unchanged(docs_df)
    assert ids_per_stage == ["0234556", "02456", "0256", "0256", "0256"]
    tokens = collect_by_id(docs_df)
    assert tokens[5].decoded.startswith("mail ") and "doe" not in tokens[5].decoded
    assert tokens[6].ids == tokens[None].ids == [] and tokens[2].n_tokens > 200_000


def test_each_stage_handles_empty_input(spark, sample_dir, stages):
    for _, stage_fn in stages:
        assert stage_fn(spark, documents(spark, []), sample_dir).collect() == []


def test_pipeline_keeps_most_non_toxic_documents_and_drops_most_toxic_ones(
    spark, sample_dir, stages
):
    result_df = corpus_pipeline.run(spark, sample_dir)
    labels_df = inputs.read_corpus_table(spark, sample_dir, "labels")
    counts_before = dict(labels_df.groupBy("toxic").count().collect())
    counts_after = dict(
        labels_df.join(result_df, "doc_id").groupBy("toxic").count().collect()
    )
    assert (
        counts_after[0] > 0.8 * counts_before[0]
        and counts_after.get(1, 0) < 0.2 * counts_before[1]
    )
