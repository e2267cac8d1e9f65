"""Load corpus job inputs from the data directory, environment variables and Spark config."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tapeworks.llm.toxicity import ToxicityModel
from tapeworks.llm.toxicity_training import fit_toxicity
from tapeworks.llm.vocabulary import Vocabulary
from tapeworks.scaling.rows import ensure_min_parallelism

_log = logging.getLogger(__name__)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table such as ``documents``, ``labels``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return ensure_min_parallelism(read_corpus_table(spark, data_dir, "documents"))


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a tokenizer file, defaulting to ``$TOKENIZER_DIR/word_bpe_49k.json``."""
    return Vocabulary.from_file(
        path or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return ``spark.tapeworks.surrogateSecret``. The fallback is public and for testing only."""
    if secret := spark.conf.get("spark.tapeworks.surrogateSecret", None):
        return secret
    _log.warning(
        "spark.tapeworks.surrogateSecret is not set, so anyone can test these surrogates"
    )
    return "trial"


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set used for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_documents(spark, data_dir), train_labels)
