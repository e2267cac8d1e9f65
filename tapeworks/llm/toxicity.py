"""Tag toxic spans with a conditional random field (CRF) and score documents for toxicity."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, log1p, struct

from tapeworks.llm.arrays import (
    TextBatch,
    WordBatch,
    as_code_points,
    changes,
    split_alphanumeric,
    to_list_array,
    mix64,
    offsets_to_group_ids,
)
from tapeworks.llm.corpus import map_column, to_utf8_bytes
from tapeworks.llm.crf import FEATURE_BITS, LinearChainCrf

SPANS_SCHEMA = "array<struct<start: long, end: long>>"
# Prefixes of these lengths act as stems, so the tagger generalizes to unseen word forms.
_STEM_LENGTHS = (4, 5, 7)


class ToxicityModel(NamedTuple):
    """A CRF tagger with the intercept and weights of a document-level logistic calibration."""

    chain: LinearChainCrf
    calibration: tuple[float, ...] = (3.0, 0.0, 0.0)


class TokenBatch(NamedTuple):
    """A batch of tokenized texts.

    ``cues`` has one row of word hashes and one row of stem hashes per stem length. ``opens`` marks
    the first token of each text.
    """

    texts: TextBatch
    words: WordBatch
    cues: np.ndarray
    opens: np.ndarray

    def features(self) -> np.ndarray:
        """Return each token's hashed features: its word, its stems and the adjacent words."""
        prev_hashes = np.where(self.opens, 0, np.roll(self.words.hashes, 1))
        next_hashes = np.roll(np.where(self.opens, 0, self.words.hashes), -1)
        hashes = np.vstack([self.cues, mix64(prev_hashes + 1), mix64(next_hashes + 2)])
        return (hashes >> 64 - FEATURE_BITS).astype(np.intp)

    def spans(self, tagged: np.ndarray) -> pa.Array:
        """Return each text's runs of tagged tokens as half-open code point ranges."""
        is_continuation = tagged & np.roll(tagged, 1) & ~self.opens
        start_indices = np.flatnonzero(tagged & ~is_continuation)
        _, starts = self.texts.locate(self.words.starts[start_indices])
        _, ends = self.texts.locate(
            self.words.ends[tagged & ~np.roll(is_continuation, -1)]
        )
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        return to_list_array(np.searchsorted(start_indices, self.words.offsets), spans)


def tokenize(column: pa.Array) -> TokenBatch:
    """Split texts into lowercase alphanumeric tokens."""
    texts = as_code_points(column)
    words, hashes = split_alphanumeric(texts)
    stems = [
        mix64(
            hashes.between(words.starts, np.minimum(words.starts + length, words.ends))
            + length
        )
        for length in _STEM_LENGTHS
    ]
    return TokenBatch(
        texts,
        words,
        np.stack([words.hashes, *stems]),
        changes(offsets_to_group_ids(words.offsets)),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1 and the toxic ``spans`` for each row.

    A span is a run of tokens with a marginal probability above 0.5. The score depends only on the
    text. Null texts and texts without tokens score 0. Duplicate rows and null ids are preserved.
    """
    tagged = tag_texts(
        docs.select("doc_id", to_utf8_bytes().alias("text")), model.chain
    )
    return tagged.select("doc_id", _calibrated_score(model).alias("score"), "spans")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep the rows that score below the threshold, with all their columns."""
    tagged = tag_texts(
        docs.select(struct("*").alias("row"), to_utf8_bytes().alias("text")),
        model.chain,
    )
    return tagged.filter(_calibrated_score(model) < threshold).select("row.*")


def tag_texts(df: DataFrame, crf: LinearChainCrf) -> DataFrame:
    """Replace the binary ``text`` column with ``spans`` and aggregates of the token marginals.

    ``peak`` is the maximum marginal and ``mass`` is the sum of squared marginals. Squaring keeps
    the small probabilities of many harmless tokens from adding up to a high score.
    """
    kernel = partial(
        _tagging_kernel, shared=df.sparkSession.sparkContext.broadcast(crf)
    )
    return map_column(
        df, kernel, f"n_tokens long, mass double, peak double, spans {SPANS_SCHEMA}"
    )


def calibration_features() -> list[Column]:
    """Return the calibration features: intercept, log toxicity mass and log token count."""
    return [lit(1.0), log1p("mass"), log1p("n_tokens")]


def _calibrated_score(model: ToxicityModel) -> Column:
    """Return the calibrated document score, which never exceeds the maximum token marginal."""
    logit = sum(
        weight * value
        for weight, value in zip(model.calibration, calibration_features())
    )
    return col("peak") / (1 + exp(-logit))


def _tagging_kernel(column: pa.Array, shared: Broadcast) -> tuple[None, list]:
    tokens = tokenize(column)
    marginals = shared.value.marginals(tokens.features(), tokens.opens)
    row_ids = offsets_to_group_ids(tokens.words.offsets)
    peak = np.zeros(len(column))
    np.maximum.at(peak, row_ids, marginals)
    mass = np.bincount(row_ids, marginals**2, len(column))
    return None, [
        np.diff(tokens.words.offsets),
        mass,
        peak,
        tokens.spans(marginals > 0.5),
    ]
