"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes the Spark session, the output of the previous stage, and the data directory
containing ``labels`` and ``benchmark``. All stages except the last preserve their input columns,
regardless of name. Null and empty texts pass every filter and produce no tokens, null ids are
treated like any other id, and empty input produces empty output. The near-duplicate stage keeps one
copy of each duplicate row. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tapeworks.llm import bpe, inputs, jobs
from tapeworks.llm.decontamination import drop_contaminated
from tapeworks.llm.near_duplicates import drop_near_duplicates
from tapeworks.llm.surrogates import with_surrogates
from tapeworks.llm.toxicity import drop_toxic
from tapeworks.scaling.rows import ensure_min_parallelism
from tapeworks.storage.scratch import scratch_folder, stage_in


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled data in ``sf_dir``."""
    return drop_toxic(
        ensure_min_parallelism(docs),
        inputs.toxicity_model(spark, sf_dir),
        jobs.TOXICITY_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their 5-word shingles, keeping each group's lowest id."""
    return drop_near_duplicates(ensure_min_parallelism(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, even with different numbers, names or units."""
    return drop_contaminated(
        ensure_min_parallelism(docs),
        inputs.read_corpus_table(spark, sf_dir, "benchmark"),
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data (PII) with surrogate values and recompute ``n_chars``."""
    return with_surrogates(
        ensure_min_parallelism(docs), inputs.get_surrogate_secret(spark)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, token ``ids``, ``decoded`` text and ``n_tokens``."""
    tokens = bpe.round_trip(
        ensure_min_parallelism(docs), inputs.read_vocabulary(), readable=True
    )
    return tokens.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to Parquet and read back, then deleted once the next stage's
    output has been written.
    """
    docs = inputs.read_corpus_table(spark, sf_dir, "documents")
    staging_dirs = []
    for _, stage_fn in STAGES:
        staging_dirs.append(scratch_folder(spark))
        docs = stage_in(staging_dirs[-1], stage_fn(spark, docs, sf_dir))
        staging_dirs[-1].remove_at_exit()
        if len(staging_dirs) > 1:
            staging_dirs.pop(0).remove()
    return docs
