"""Compute one correlation matrix tile (a block of symbols against another) with matrix products.

A tile's rows hold ``symbol``, its ``hours`` and ``returns`` as lists, and the flags ``is_left`` and
``is_right``. In diagonal tiles, every symbol has both flags set.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

DECIMALS = 9

# Below this ratio of centered to raw sum of squares, cancellation loses too much precision.
_ILL_CONDITIONED = 1e-4
# Sums are accumulated in chunks, so dense matrix sizes do not grow with the history length.
_CHUNK_HOURS, _CHUNK_PAIRS = 1024, 1024

PEERS_SCHEMA = pa.schema(
    {
        "symbol": pa.string(),
        "peer": pa.string(),
        "correlation": pa.float64(),
        "n_hours": pa.int64(),
    }
)
EDGES_SCHEMA = pa.schema({"node": pa.string(), "neighbour": pa.string()})


def _dense_chunks(tile: pa.Table) -> Iterator[np.ndarray]:
    """Yield returns centered on each symbol's mean, in chunks of hours, with NaN where missing."""
    hours = tile["hours"].combine_chunks()
    returns = tile["returns"].combine_chunks()
    rows = hours.value_parent_indices().to_numpy()
    values = returns.flatten().to_numpy()
    values = values - (np.bincount(rows, values) / np.bincount(rows))[rows]
    unique_hours, columns = np.unique(hours.flatten().to_numpy(), return_inverse=True)
    for start in range(0, len(unique_hours), _CHUNK_HOURS):
        in_chunk = (columns >= start) & (columns < start + _CHUNK_HOURS)
        chunk = np.full(
            (len(tile), min(_CHUNK_HOURS, len(unique_hours) - start)), np.nan
        )
        chunk[rows[in_chunk], columns[in_chunk] - start] = values[in_chunk]
        yield chunk


def _compute_pairwise_sums(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum 1, x, y, x * x, y * y and x * y over each pair's overlapping hours."""
    has_x = (~np.isnan(left)).astype(float)
    has_y = (~np.isnan(right)).astype(float).T
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    return np.stack(
        [has_x @ has_y, x @ has_y, has_x @ y, (x * x) @ has_y, has_x @ (y * y), x @ y]
    )


def _compute_stable_sums(tile: pa.Table, pairs: np.ndarray) -> np.ndarray:
    """Compute sums for ``pairs``, shifting each series by an observation to limit cancellation."""
    sums = np.zeros((6, pairs.shape[1]))
    shifts = np.full(pairs.shape, np.nan)
    for chunk in _dense_chunks(tile):
        for start in range(0, pairs.shape[1], _CHUNK_PAIRS):
            batch = slice(start, start + _CHUNK_PAIRS)
            pair_returns = chunk[pairs[:, batch]]
            overlap = ~np.isnan(pair_returns).any(axis=0)
            pair_returns[:, ~overlap] = np.nan
            batch_shifts = shifts[:, batch]
            batch_shifts[:] = np.where(
                np.isnan(batch_shifts),
                np.fmax.reduce(pair_returns, axis=2),
                batch_shifts,
            )
            x, y = np.nan_to_num(pair_returns - batch_shifts[:, :, None])
            sums[:, batch] += [
                term.sum(axis=1) for term in (overlap, x, y, x * x, y * y, x * y)
            ]
    return sums


def _correlations_from_sums(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the correlations (NaN for a constant series) and a mask of ill-conditioned pairs."""
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums
    with np.errstate(divide="ignore", invalid="ignore"):
        centered_xx = sum_xx - sum_x**2 / n
        centered_yy = sum_yy - sum_y**2 / n
        result = (sum_xy - sum_x * sum_y / n) / np.sqrt(centered_xx * centered_yy)
    ill_conditioned = (centered_xx < _ILL_CONDITIONED * sum_xx) | (
        centered_yy < _ILL_CONDITIONED * sum_yy
    )
    return np.where((sum_xx > 0) & (sum_yy > 0), result, np.nan), ill_conditioned


def _pearson(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, min_hours: int
) -> tuple:
    """Return each pair's correlation over its overlapping hours (or NaN) and the hour count."""
    sums = sum(
        _compute_pairwise_sums(chunk[left], chunk[right])
        for chunk in _dense_chunks(tile)
    )
    (result, ill_conditioned), has_min_hours = (
        _correlations_from_sums(sums),
        sums[0] >= min_hours,
    )
    i, j = np.nonzero(ill_conditioned & has_min_hours)
    if len(i):
        result[i, j], _ = _correlations_from_sums(
            _compute_stable_sums(tile, np.stack([left[i], right[j]]))
        )
    return np.where(has_min_hours, result.round(DECIMALS), np.nan), sums[0]


def _correlate(
    tile: pa.Table, min_hours: int
) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray]:
    """Return the sorted symbols and symmetric matrices of correlations and overlap counts."""
    tile = tile.sort_by("symbol")
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    matrices = np.full((2, len(tile), len(tile)), np.nan)
    matrices[:, left[:, None], right] = _pearson(tile, left, right, min_hours)
    correlations, overlap_counts = np.fmax(matrices, matrices.transpose(0, 2, 1))
    np.fill_diagonal(correlations, np.nan)
    return tile["symbol"], correlations, overlap_counts


def find_top_peers(tile: pa.Table, min_hours: int, top_k: int) -> pa.Table:
    """Return each symbol's ``top_k`` most correlated peers in the tile, breaking ties by name."""
    symbols, correlations, overlap_counts = _correlate(tile, min_hours)
    top_indices = np.argsort(-correlations, axis=1, kind="stable")[:, :top_k]
    symbol_idx, rank = np.nonzero(
        ~np.isnan(np.take_along_axis(correlations, top_indices, axis=1))
    )
    peer_idx = top_indices[symbol_idx, rank]
    n_hours = overlap_counts[symbol_idx, peer_idx].astype(np.int64)
    columns = [
        symbols.take(symbol_idx),
        symbols.take(peer_idx),
        correlations[symbol_idx, peer_idx],
        n_hours,
    ]
    return pa.table(columns, schema=PEERS_SCHEMA)


def find_spanning_edges(tile: pa.Table, min_hours: int, threshold: float) -> pa.Table:
    """Return at most one edge per symbol, preserving the connected components at ``threshold``."""
    symbols, correlations, _ = _correlate(tile, min_hours)
    adjacency = correlations >= threshold
    nodes = np.arange(len(symbols))
    roots, next_roots = None, nodes
    while not np.array_equal(roots, next_roots):
        roots = next_roots
        next_roots = roots[np.where(adjacency, roots, roots[:, None]).min(axis=1)]
    non_roots = nodes[roots != nodes]
    return pa.table(
        [symbols.take(non_roots), symbols.take(roots[non_roots])], schema=EDGES_SCHEMA
    )
