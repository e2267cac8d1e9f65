"""Jobs that run the corpus operators on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
)

from tapeworks.llm import bpe
from tapeworks.llm.decontamination import detect_contamination
from tapeworks.llm.hard_negatives import mine_hard_negatives
from tapeworks.llm.inputs import (
    is_held_out,
    read_corpus_table,
    read_documents,
    read_vocabulary,
    get_surrogate_secret,
    toxicity_model,
)
from tapeworks.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tapeworks.llm.repeated_bytes import remove_repeated_bytes
from tapeworks.llm.repeated_sentences import remove_repeated_sentences
from tapeworks.llm.respelling import normalize_spelling
from tapeworks.llm.simhash import group_by_simhash
from tapeworks.llm.spelling import count_words, group_variants, split_words
from tapeworks.llm.surrogates import replace_personal_data
from tapeworks.llm.toxicity import score_toxicity
from tapeworks.llm.training_examples import build_training_examples
from tapeworks.llm.url_filter import classify_urls

# Documents scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.3
# Default URL rules as (host, path, blocked) tuples.
URL_RULES = (
    ("com", "/", False),
    ("example.com", "/en/", True),
    ("www.example.com", "/en/", False),
    ("net", "/es/", True),
    ("net", "/fr/", True),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity score and toxic spans of each document."""
    scored_df = score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "spans"
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: str | None = None
) -> DataFrame:
    """Allow or block each page URL using rules, falling back to a model of unwanted sites.

    ``rules`` is the path to a Parquet table with ``host``, ``path`` and ``blocked`` columns that
    replaces the default rules.
    """
    rule_structs = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    default_rules = spark.tvf.inline(rule_structs).toDF("host", "path", "blocked")
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(pages, spark.read.parquet(rules) if rules else default_rules)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or reparameterised."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return detect_contamination(read_documents(spark, data_dir), benchmark)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data (PII) in each document with surrogate values."""
    return replace_personal_data(
        read_documents(spark, data_dir), get_surrogate_secret(spark)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents that share at least 80% of their 4-word shingles."""
    return group_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHashes of 4-word shingles are within Hamming distance 4."""
    groups = group_by_simhash(
        read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    fingerprint = lpad(lower(F.hex("simhash")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id", "kept")


def spelling_variants(
    spark: SparkSession, data_dir: str, min_length: int = 7
) -> DataFrame:
    """Map each recurring word to a much more frequent word at edit distance 1, if one exists."""
    words = split_words(read_documents(spark, data_dir), min_length)
    return group_variants(count_words(words, min_length))


def respelled_documents(
    spark: SparkSession, data_dir: str, min_length: int = 7
) -> DataFrame:
    """Replace spelling variants in each document with their canonical form."""
    variants = spelling_variants(spark, data_dir, min_length)
    return normalize_spelling(read_documents(spark, data_dir), variants)


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_every: int = 50
) -> DataFrame:
    """Mine triplets from all embeddings, using ids divisible by ``anchor_every`` as anchors."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(embeddings, col("vec_id") % anchor_every == 0)


def contrastive_examples(
    spark: SparkSession, data_dir: str, anchor_every: int = 50
) -> DataFrame:
    """Return the embeddings of each (anchor, positive) pair and its hard negatives."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return build_training_examples(
        hard_negatives(spark, data_dir, anchor_every), embeddings, "embedding"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing repeated substrings of at least 200 bytes."""
    return remove_repeated_bytes(
        read_documents(spark, data_dir), min_length=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence sequences from each document that already appear earlier in the corpus."""
    return remove_repeated_sentences(read_documents(spark, data_dir))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    return bpe.round_trip(
        read_documents(spark, data_dir), read_vocabulary(tokenizer)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
