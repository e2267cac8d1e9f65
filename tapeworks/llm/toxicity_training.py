"""Train the toxicity model from span annotations or document-level labels."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    log,
    when,
    xxhash64,
)

from tapeworks.llm.arrays import (
    changes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
)
from tapeworks.llm.corpus import (
    DEFAULT_BATCH_SIZE,
    map_batches,
    map_column,
    split_batch,
    to_utf8_bytes,
)
from tapeworks.llm.crf import LinearChainCrf, fit_crf
from tapeworks.llm.minhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from tapeworks.llm.toxicity import (
    SPANS_SCHEMA,
    ToxicityModel,
    calibration_features,
    tag_texts,
    tokenize,
)
from tapeworks.storage.scratch import stage

# Maximum number of tokens per training excerpt.
_EXCERPT_TOKENS = 16
# A toxic marker (word or stem) needs this many toxic documents and this toxic-to-clean rate ratio.
_MIN_DOCUMENTS, _MIN_RATE_RATIO = 2, 10
# Minimum log-likelihood ratio for a marker. Few of 100,000 terms reach it by chance.
_MIN_MARKER_SCORE = 12
# A text gets one LSH bucket per band and is kept only if it has the smallest hash in all of them.
_LSH_BANDS = 4


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    sample_tokens: int = 300_000,
) -> ToxicityModel:
    """Fit a model to document-level ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Samples at most ``sample_size`` labelled documents by id hash and derives weak token labels: a
    token in a toxic document is toxic if its word or stem is far more frequent in toxic documents.
    The tagger is trained on up to ``sample_tokens`` of those tokens, and the score is then
    calibrated against the document labels.

    Null ids and null labels are ignored, and a document with conflicting labels is treated as
    toxic. Without toxic examples, every text scores close to 0.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    texts = docs.select("doc_id", to_utf8_bytes().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = _downsample_near_duplicates(texts.drop("doc_id"))
    annotated = map_column(
        sample.withColumn(
            "offending", when(col("toxic") == 1, col("text")).otherwise(b"")
        ),
        partial(_label_marker_spans, markers=_select_toxic_markers(sample)),
        f"spans {SPANS_SCHEMA}",
        column="offending",
    )
    crf = fit_tagger(stage(annotated), sample_tokens)
    calibration_data = (
        tag_texts(sample, crf).select("toxic", *calibration_features()).toArrow()
    )
    targets, *features = (column.to_numpy() for column in calibration_data.columns)
    return ToxicityModel(crf, _fit_logistic(np.column_stack(features), targets))


def fit_tagger(annotated: DataFrame, sample_tokens: int = 300_000) -> LinearChainCrf:
    """Fit the tagger to ``text`` and its toxic ``spans`` (start and end, in code points).

    Uses at most ``sample_tokens`` tokens, up to half each from excerpts with and without a span.
    """
    text = coalesce(col("text").cast("binary"), lit(b"")).alias("text")
    schema = "features array<int>, tags array<boolean>"
    excerpts = stage(
        map_batches(annotated.select(text, "spans"), _extract_excerpts, schema)
    )
    class_samples = [
        excerpts.filter(array_contains("tags", True) == has_span)
        .orderBy(xxhash64("features", "tags"))
        .limit(sample_tokens // (2 * _EXCERPT_TOKENS))
        .toArrow()
        for has_span in (True, False)
    ]
    sample = pa.concat_tables(class_samples)
    features, tags = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("features", "tags")
    )
    is_start = changes(
        offsets_to_group_ids(
            lengths_to_offsets(pc.list_value_length(sample["tags"]).to_numpy())
        )
    )
    return fit_crf(features.reshape(len(tags) or 1, -1).T, is_start, tags)


def _downsample_near_duplicates(sample: DataFrame) -> DataFrame:
    """Downsample near-duplicates so that their rare words are not mistaken for toxic markers."""
    keyed = sample.select("toxic", "text", col("text").alias("copy"))
    keyed = stage(
        map_column(keyed, _lsh_bucket_kernel, "families array<long>", column="copy")
    )
    keyed = keyed.withColumn("key", xxhash64("text", "toxic"))
    bucket_members = keyed.select("key", explode("families").alias("family"))
    min_keys = bucket_members.groupBy("family").agg(F.min("key").alias("key"))
    representatives = min_keys.groupBy("key").count().filter(col("count") == _LSH_BANDS)
    deduplicated = keyed.dropDuplicates(["key"]).join(
        representatives, "key", "left_semi"
    )
    return stage(deduplicated.select("toxic", "text"))


def _lsh_bucket_kernel(column: pa.Array, bands: int = _LSH_BANDS) -> tuple[None, list]:
    keys = compute_band_keys(
        compute_minhash_signatures(*compute_shingle_sets(column, 3), 2 * bands), bands
    )
    return None, [
        to_list_array(np.arange(len(column) + 1) * bands, keys.ravel().view(np.int64))
    ]


def _select_toxic_markers(sample: DataFrame) -> np.ndarray:
    """Return the hashes of terms overrepresented in toxic documents, adjusted for document size."""
    counts = stage(
        map_column(sample, _extract_terms, "cue long, uses long")
        .groupBy("cue")
        .agg(
            F.sum("uses").alias("uses"),
            F.sum(col("uses") * col("toxic")).alias("toxic_uses"),
            F.sum("toxic").alias("documents"),
        )
    )
    n_toxic, n_total = counts.agg(F.sum("toxic_uses"), F.sum("uses")).first()
    base_rate = ((n_toxic or 0) + 1) / ((n_total or 0) + 2)
    toxic_rate = col("toxic_uses") / col("uses")
    kl_divergence = sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in (
            (toxic_rate, base_rate),
            (1 - toxic_rate, 1 - base_rate),
        )
    )
    markers = (
        counts.filter(
            toxic_rate / base_rate
            >= _MIN_RATE_RATIO * (1 - toxic_rate) / (1 - base_rate)
        )
        .withColumn("surprise", col("uses") * kl_divergence)
        .filter(
            (col("surprise") >= _MIN_MARKER_SCORE)
            & (col("documents") >= _MIN_DOCUMENTS)
        )
    )
    return markers.select("cue").toArrow()["cue"].to_numpy().view(np.uint64)


def _extract_terms(column: pa.Array) -> tuple[np.ndarray, list]:
    """Return each text's word and stem hashes, with the number of distinct words sharing each."""
    tokens = tokenize(column)
    row_ids = offsets_to_group_ids(tokens.words.offsets)
    _, word_indices = np.unique(tokens.words.hashes + mix64(row_ids), return_index=True)
    terms = tokens.cues[:, word_indices].ravel()
    row_ids = np.tile(row_ids[word_indices], len(tokens.cues))
    _, term_indices, counts = np.unique(
        terms + mix64(row_ids), return_index=True, return_counts=True
    )
    return row_ids[term_indices], [terms[term_indices].view(np.int64), counts]


def _label_marker_spans(column: pa.Array, markers: np.ndarray) -> tuple[None, list]:
    tokens = tokenize(column)
    return None, [tokens.spans(np.isin(tokens.cues, markers).any(axis=0))]


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        chunk
        for batch in batches
        for chunk in split_batch(batch, "text", DEFAULT_BATCH_SIZE)
    ):
        tokens, spans = tokenize(chunk["text"]), chunk["spans"]
        row_ids = pc.list_parent_indices(spans).to_numpy()
        text_offsets, lengths = (
            tokens.texts.offsets[row_ids],
            tokens.texts.lengths[row_ids],
        )
        starts, ends = (
            np.sort(
                text_offsets
                + np.clip(spans.flatten().field(name).to_numpy(), 0, lengths)
            )
            for name in ("start", "end")
        )
        n_spans_started = np.searchsorted(starts, tokens.words.ends)
        tags = n_spans_started > np.searchsorted(
            ends, tokens.words.starts, side="right"
        )
        positions = concat_ranges(0, np.diff(tokens.words.offsets))
        features = tokens.features()
        bounds = np.append(np.flatnonzero(positions % _EXCERPT_TOKENS == 0), len(tags))
        feature_lists = to_list_array(
            bounds * len(features), features.T.astype(np.int32).ravel()
        )
        yield pa.record_batch(
            [feature_lists, to_list_array(bounds, tags)], ["features", "tags"]
        )


def _fit_logistic(
    inputs: np.ndarray, labels: np.ndarray, ridge: float = 0.5
) -> tuple[float, ...]:
    """Fit an L2-regularized logistic regression using Newton's method."""
    weights = np.zeros(inputs.shape[1])
    penalty = ridge * np.eye(inputs.shape[1])
    for _ in range(25):
        predicted = (1 + np.tanh(inputs @ weights / 2)) / 2
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + penalty
        weights -= np.linalg.solve(
            hessian, inputs.T @ (predicted - labels) + penalty @ weights
        )
    return tuple(weights.round(6).tolist())
