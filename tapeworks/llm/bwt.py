"""Find long repeated substrings in a block of short texts using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) lengths are computed by breadth-first backward extension (Beller, Gog,
Ohlebusch and Schnattinger, 2013), which finds them in increasing order and can stop at a threshold.
"""

import numpy as np

from tapeworks.llm.arrays import TextBatch, changes, concat_ranges

# Two ranks and a position have to fit into one 64-bit sort key.
MAX_SYMBOLS = 2**21 - 1


def repeated_starts(
    texts: TextBatch, length: int, is_duplicate: np.ndarray | bool = False
) -> np.ndarray:
    """Mark positions whose next ``length`` bytes are within one text and also occur elsewhere.

    ``is_duplicate`` may flag the second of two consecutive identical texts to skip sorting it. This
    does not affect the result.
    """
    if len(texts.units) > MAX_SYMBOLS:
        raise ValueError(f"a block holds at most {MAX_SYMBOLS} symbols")
    symbols = texts.units + np.uint16(1)
    sizes = np.diff(texts.offsets)
    symbols[texts.offsets[1:] - 1] = 0
    suffix_array = _suffix_array_with_duplicates(
        symbols, sizes, np.broadcast_to(is_duplicate, sizes.shape)
    )
    is_match = build_lcp_array(symbols[suffix_array - 1], length) == length
    is_repeated = np.empty(len(suffix_array), bool)
    is_repeated[suffix_array] = is_match[:-1] | is_match[1:]
    return is_repeated


def _suffix_array_with_duplicates(
    symbols: np.ndarray, sizes: np.ndarray, is_duplicate: np.ndarray
) -> np.ndarray:
    """Build the suffix array of all texts, placing each duplicate suffix right after its original."""
    original_positions = np.flatnonzero(np.repeat(~is_duplicate, sizes))
    original_sizes = sizes[~is_duplicate]
    terminators = np.repeat(np.cumsum(original_sizes) - 1, original_sizes)
    suffix_array = original_positions[
        build_suffix_array(symbols[original_positions], terminators)
    ]
    duplicate_offsets = np.repeat(sizes * np.roll(is_duplicate, -1), sizes)[
        suffix_array
    ]
    interleaved = np.column_stack(
        [
            suffix_array,
            np.where(duplicate_offsets, suffix_array + duplicate_offsets, -1),
        ]
    ).ravel()
    return interleaved[interleaved >= 0]


def build_suffix_array(symbols: np.ndarray, terminators: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, breaking ties by position. Each ends at its terminator.

    Each iteration sorts only the ``active_slots``, whose suffixes are still tied and have symbols
    left to compare.
    """
    suffix_array = np.arange(len(symbols))
    active_slots = np.arange(len(symbols))
    ranks = symbols.astype(np.uint32)
    prefix_length = 1
    position_bits = len(symbols).bit_length()
    positions, ends = suffix_array.copy(), terminators
    while len(active_slots):
        rank_bits = max(int(ranks.max()).bit_length(), 9)
        ranks_per_key = (63 - position_bits) // rank_bits
        keys = ranks[positions].astype(np.int64)
        for i in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= ranks[np.minimum(positions + i * prefix_length, ends)]
        keys <<= position_bits
        keys |= positions
        keys.sort()
        suffix_array[active_slots] = positions = keys & (2**position_bits - 1)
        is_group_start = changes(keys >> position_bits)
        ends = terminators[positions]
        prefix_length *= ranks_per_key
        ranks[positions] = np.maximum.accumulate(active_slots * is_group_start)
        tied = np.flatnonzero(
            ~(is_group_start & np.roll(is_group_start, -1))
            & (ends - positions >= prefix_length)
        )
        active_slots = active_slots[tied]
        positions = positions[tied]
        ends = ends[tied]
    return suffix_array


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the LCP length of each sorted suffix and its predecessor, capped at ``limit``.

    Iteration k processes the intervals of a subset of the strings of length k + 1. If an interval
    ends at an unvisited boundary, the suffixes on either side have an LCP of exactly k. Only those
    intervals are extended. Terminators are 0 and never match. The result has a trailing 0.
    """
    index = _RunLengthIndex(bwt)
    counts = np.bincount(bwt)
    bounds = np.union1d(np.arange(counts[0]), np.cumsum(counts))
    lcp = np.full(len(bwt) + 1, limit, np.int32)
    lcp[bounds] = 0
    lows, highs = bounds[:-1], bounds[1:]
    for prefix_length in range(1, limit):
        lows, highs = index.extend(lows, highs)
        is_unvisited = lcp[highs] == limit
        if not is_unvisited.any():
            break
        lows = lows[is_unvisited]
        highs = highs[is_unvisited]
        lcp[highs] = prefix_length
    return lcp


class _RunLengthIndex:
    """Run-length index of a BWT for backward search."""

    def __init__(self, bwt: np.ndarray) -> None:
        self._n_terminators = np.count_nonzero(bwt == 0)
        self._step_back = np.empty(len(bwt), np.int32)
        self._step_back[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
        is_run_start = changes(bwt)
        self._run_at = np.cumsum(is_run_start, dtype=np.int32) - 1
        self._bounds = np.append(np.flatnonzero(is_run_start), len(bwt))
        symbols = bwt[is_run_start]
        sorted_runs = np.argsort(symbols, kind="stable")
        is_same_symbol = ~changes(symbols[sorted_runs])[1:]
        prev_runs = sorted_runs[:-1][is_same_symbol]
        next_runs = sorted_runs[1:][is_same_symbol]
        self._previous = np.full(len(symbols), -1)
        self._next = np.full(len(symbols), len(symbols))
        self._previous[next_runs], self._next[prev_runs] = prev_runs, next_runs
        # Link each terminator run to itself so that it never starts or ends an interval.
        terminator_runs = np.flatnonzero(symbols == 0)
        self._previous[terminator_runs] = self._next[terminator_runs] = terminator_runs

    def extend(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given disjoint intervals of strings w, return those of all left extensions cw that occur.

        Most intervals lie within one run and have a single extension of the same width.
        """
        is_multi_run = self._run_at[lows] != self._run_at[highs - 1]
        starts = self._step_back[lows]
        single_run_idx = np.flatnonzero(~is_multi_run & (starts >= self._n_terminators))
        multi_run_idx = np.flatnonzero(is_multi_run)
        single_run_extensions = (
            starts[single_run_idx],
            (starts + highs - lows)[single_run_idx],
        )
        return tuple(
            map(
                np.concatenate,
                zip(
                    single_run_extensions,
                    self._branches(lows[multi_run_idx], highs[multi_run_idx]),
                ),
            )
        )

    def _branches(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        first_runs = self._run_at[lows]
        last_runs = self._run_at[highs - 1]
        counts = last_runs - first_runs + 1
        runs = concat_ranges(first_runs, counts)
        parents = np.repeat(np.arange(len(lows)), counts)
        is_start = self._previous[runs] < first_runs[parents]
        is_end = self._next[runs] > last_runs[parents]
        starts = np.maximum(self._bounds[runs], lows[parents])[is_start]
        ends = np.minimum(self._bounds[runs + 1], highs[parents])[is_end]
        return np.sort(self._step_back[starts]), np.sort(self._step_back[ends - 1]) + 1
