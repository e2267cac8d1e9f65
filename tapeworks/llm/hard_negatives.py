"""Hard negative mining for contrastive training, using exact inner product search over all rows.

Anchors and candidate rows are each hash-partitioned into bounded-size blocks, regardless of label.
A task scores a *tile* (one anchor block against one row block) and emits only the top-k candidates
per anchor. The first pass finds the positives. Their scores define the ranges in which the second
pass searches for negatives: similar enough to be hard, but not so similar that they are likely
mislabeled.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tapeworks.functions.numbers import is_finite
from tapeworks.llm.residues import INT64_MAX, ResidueProduct
from tapeworks.scaling.rows import top_n_per_key
from tapeworks.storage.scratch import stage

# Tile output columns: candidates for an anchor, or for the anchor's positive at index ``slot``.
_CANDIDATE_COLUMNS = ["anchor_id", "slot", "vec_id", "score"]
# A tile's score matrix is computed in chunks of about this many cells.
_CELLS_PER_CHUNK = 2**19
_TASKS_PER_CORE = 16
_EXCLUDED_SCORE = -INT64_MAX - 1


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    Attributes:
        positives: number of top-scoring rows with the anchor's label to use, excluding the anchor.
        negatives: number of rows with a different label to select per (anchor, positive) pair.
        min_percent, max_percent: score range for negatives, in percent of the positive's score.
        scale: quantization factor. A component x is quantized to ``floor(scale * x)``.
        block_values: approximate number of vector components per block. Does not affect results.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256
    block_values: int = 2**22

    def __post_init__(self) -> None:
        sizes = (self.positives, self.negatives, self.scale, self.block_values)
        if min(sizes) < 1 or not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError(
                "sizes must be positive, and 0 <= min_percent <= max_percent <= 100"
            )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine training triplets from rows with ``vec_id`` (an integer), ``embedding`` and ``label``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score``
    and ``negative_score``. Scores are integer inner products with the anchor. Candidates are ranked
    by descending score, with ties broken by lowest id. A positive with no negatives in its score
    range produces no rows.

    Rows with a null id, label, vector or component, or a non-finite component, are dropped. Rows
    are deduplicated by id, keeping the smallest by label and vector. Shorter and empty vectors are
    zero-padded. Components and scores are clipped to the 64-bit range. Other columns are used only
    by ``is_anchor``. Empty input produces empty output.
    """
    valid_df = stage(_select_valid_embeddings(embeddings, is_anchor))
    tiling = _Tiling(valid_df, config)
    anchors = valid_df.filter("is_anchor")

    ranked_positives = tiling.best_rows(anchors, _Tile.positives, config.positives)
    positives_agg = sort_array(collect_list(struct("rank", "vec_id", "score"))).alias(
        "positives"
    )
    positives = stage(ranked_positives.groupBy("anchor_id").agg(positives_agg))
    positive_scores = positives.select(
        col("anchor_id").alias("vec_id"), "positives.score"
    )

    negatives = tiling.best_rows(
        anchors.join(positive_scores, "vec_id"), _Tile.negatives, config.negatives
    )
    positive = get("positives", col("slot").cast("int"))
    return negatives.join(positives, "anchor_id").select(
        "anchor_id",
        positive["vec_id"].alias("positive_id"),
        "rank",
        col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        col("score").alias("negative_score"),
    )


def _select_valid_embeddings(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    is_valid = isnotnull("vec_id") & isnotnull("label") & forall("embedding", is_finite)
    row = struct("label", "embedding", is_anchor.alias("is_anchor"))
    return (
        embeddings.filter(is_valid)
        .select(col("vec_id").cast("long"), row.alias("row"))
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.*")
    )


class _Tiling:
    """Partitions a table into blocks that fit in a task, with enough tiles to use all cores."""

    def __init__(self, rows: DataFrame, config: MiningConfig) -> None:
        self._rows, self._mining = rows, config
        agg_exprs = count("*"), count_if("is_anchor"), F.max(size("embedding"))
        n_rows, n_anchors, max_dim = rows.agg(*agg_exprs).first()
        rows_per_block = max(config.block_values // max(max_dim or 0, 64), 1)
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_anchor_blocks = n_anchors // rows_per_block + 1
        n_row_blocks = max(
            n_rows // rows_per_block + 1, math.ceil(2 * n_cores / n_anchor_blocks)
        )
        self._blocks = {"anchor_block": n_anchor_blocks, "row_block": n_row_blocks}
        # Tiles are small in bytes but compute-heavy, so set the partition count explicitly.
        self._tasks = min(n_anchor_blocks * n_row_blocks, _TASKS_PER_CORE * n_cores)

    def best_rows(
        self, anchors: DataFrame, search_fn: Callable, top_k: int
    ) -> DataFrame:
        """Search all tiles and return the ``top_k`` rows per anchor and slot, with a ``rank``."""
        config, block_counts = self._mining, self._blocks

        def search_tile(tile_anchors: pa.Table, tile_rows: pa.Table) -> pa.Table:
            candidates = [np.empty((len(_CANDIDATE_COLUMNS), 0), np.int64)]
            if len(tile_anchors) and len(tile_rows):
                candidates += search_fn(_Tile(tile_anchors, tile_rows, config))
            return pa.table(list(np.hstack(candidates)), _CANDIDATE_COLUMNS)

        candidates = (
            self._in_tiles(anchors, "anchor_block", "row_block")
            .groupBy(*block_counts)
            .cogroup(
                self._in_tiles(self._rows, "row_block", "anchor_block").groupBy(
                    *block_counts
                )
            )
            .applyInArrow(
                search_tile, ", ".join(f"{name} long" for name in _CANDIDATE_COLUMNS)
            )
        )
        return top_n_per_key(
            candidates, ["anchor_id", "slot"], [desc("score"), "vec_id"], top_k, "rank"
        )

    def _in_tiles(
        self, rows: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        """Replicate each row to every tile of its block and repartition by tile."""
        block_id = pmod(xxhash64("vec_id"), self._blocks[block_col]).cast("int")
        other_block_ids = explode(
            sequence(lit(0), lit(self._blocks[other_block_col] - 1))
        )
        # Both sides of the cogroup derive from one table, so alias the columns to avoid ambiguity.
        columns = [col(name).alias(name) for name in rows.columns]
        tiled_df = rows.select(
            *columns, block_id.alias(block_col), other_block_ids.alias(other_block_col)
        )
        return tiled_df.repartition(self._tasks, *self._blocks)


class _Tile:
    """Scores an anchor block against a row block within a task.

    The search methods yield arrays laid out as ``_CANDIDATE_COLUMNS``.
    """

    def __init__(self, anchors: pa.Table, rows: pa.Table, config: MiningConfig) -> None:
        self._anchors, rows = anchors.sort_by("label"), rows.sort_by("vec_id")
        self._anchor_ids, self._row_ids = (
            table["vec_id"].to_numpy() for table in (self._anchors, rows)
        )
        combined = pa.concat_tables(
            table.select(["label", "embedding"]) for table in (self._anchors, rows)
        )
        labels = pc.rank(combined["label"], tiebreaker="dense").to_numpy()
        self._anchor_labels, self._row_labels = np.split(labels, [len(anchors)])
        vectors = _quantize(combined["embedding"], config.scale)
        self._product = ResidueProduct(*np.split(vectors, [len(anchors)]))
        self._mining = config

    def positives(self) -> Iterator[np.ndarray]:
        """Yield each anchor's top-scoring rows with the same label, excluding the anchor itself.

        Each chunk of anchors is scored only against rows whose label occurs in that chunk.
        """
        for chunk in self._strips():
            labels = self._anchor_labels[chunk, None]
            row_indices = np.flatnonzero(np.isin(self._row_labels, labels))
            ids = self._row_ids[row_indices]
            is_positive = (labels == self._row_labels[row_indices]) & (
                self._anchor_ids[chunk, None] != ids
            )
            scores = np.where(
                is_positive, self._product.scores(chunk, row_indices), _EXCLUDED_SCORE
            )
            yield from self._take_best(scores, chunk, ids, 0, self._mining.positives)

    def negatives(self) -> Iterator[np.ndarray]:
        """Yield the top-scoring rows with a different label within each positive's score range."""
        config, (positive_scores, is_present) = self._mining, _pad_to_matrix(
            self._anchors["score"]
        )
        min_scores = np.where(
            is_present,
            -_scale_by_percent(-positive_scores, config.min_percent),
            INT64_MAX,
        )
        max_scores = _scale_by_percent(positive_scores, config.max_percent)
        for chunk in self._strips():
            is_negative = self._anchor_labels[chunk, None] != self._row_labels
            scores = np.where(is_negative, self._product.scores(chunk), _EXCLUDED_SCORE)
            for slot in range(positive_scores.shape[1]):
                low = min_scores[chunk, slot, None]
                high = max_scores[chunk, slot, None]
                in_range_scores = np.where(
                    (scores >= low) & (scores <= high), scores, _EXCLUDED_SCORE
                )
                yield from self._take_best(
                    in_range_scores, chunk, self._row_ids, slot, config.negatives
                )

    def _strips(self) -> Iterator[slice]:
        chunk_size = _CELLS_PER_CHUNK // len(self._row_ids) + 1
        return (
            slice(start, start + chunk_size)
            for start in range(0, len(self._anchor_ids), chunk_size)
        )

    def _take_best(
        self, scores: np.ndarray, chunk: slice, ids: np.ndarray, slot: int, top_k: int
    ) -> Iterator[np.ndarray]:
        """Yield each anchor's ``top_k`` candidates. Ids are sorted, so ties go to the lowest id."""
        anchor_indices = np.arange(len(scores))
        anchor_ids = self._anchor_ids[chunk]
        for _ in range(min(top_k, len(ids))):
            best_indices = scores.argmax(axis=1)
            best_scores = scores[anchor_indices, best_indices]
            scores[anchor_indices, best_indices] = _EXCLUDED_SCORE
            candidates = np.stack(
                [
                    anchor_ids,
                    np.full_like(best_scores, slot),
                    ids[best_indices],
                    best_scores,
                ]
            )
            yield candidates[:, best_scores != _EXCLUDED_SCORE]


def _pad_to_matrix(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lists as rows of a zero-padded matrix, and a mask of the non-padding cells."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    is_present = np.arange(lengths.max()) < lengths[:, None]
    matrix = np.zeros(is_present.shape, values.dtype)
    matrix[is_present] = values
    return matrix, is_present


def _quantize(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    components = _pad_to_matrix(vectors)[0].astype(np.float64)
    return np.floor(components.clip(-INT64_MAX / scale, INT64_MAX / scale) * scale)


def _scale_by_percent(scores: np.ndarray, percent: int) -> np.ndarray:
    """Compute ``floor(scores * percent / 100)`` without overflow."""
    quotient, remainder = np.divmod(scores, 100)
    return quotient * percent + remainder * percent // 100
