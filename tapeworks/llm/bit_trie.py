"""Binary tries for Hamming-distance self-joins on 64-bit keys. Runs on the executors."""

from collections.abc import Iterator

import numpy as np

# Node pairs are traversed depth-first in batches of this size to bound the join's memory use.
_PAIRS_PER_STEP = 2**15


class TrieForest:
    """One path-compressed trie per group. Keys must be distinct and ascending within each group.

    Node i is the leaf for key i, and node n + i is the branch node between keys i and i + 1. Each
    node stores masks of the bits that are 1, and the bits that are 0, in every key of its subtree.
    These include the node's prefix.
    """

    def __init__(self, keys: np.ndarray, groups: np.ndarray) -> None:
        n_keys = len(keys)
        heights = np.where(
            groups[1:] == groups[:-1], _bit_lengths(keys[1:] ^ keys[:-1]), 0
        )
        self._heights = np.concatenate([np.zeros(n_keys, heights.dtype), heights])
        self._ones = np.tile(keys, 2)
        self._zeros = np.tile(~keys, 2)
        self._children = np.zeros((2, 2 * n_keys), np.intp)
        self._first = np.arange(2 * n_keys)
        last_leaf = np.arange(2 * n_keys)
        subtree_roots = np.arange(n_keys)
        for height in np.unique(heights[heights > 0]):
            splits = np.flatnonzero(heights == height)
            parents = n_keys + splits
            left = subtree_roots[splits]
            right = subtree_roots[splits + 1]
            self._children[:, parents] = left, right
            self._ones[parents] = self._ones[left] & self._ones[right]
            self._zeros[parents] = self._zeros[left] & self._zeros[right]
            self._first[parents], last_leaf[parents] = (
                self._first[left],
                last_leaf[right],
            )
            subtree_roots[self._first[parents]] = subtree_roots[last_leaf[parents]] = (
                parents
            )

    def links(self, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield enough leaf pairs within Hamming distance ``budget`` to connect all such pairs.

        The two subtrees of each branch node are traversed together. A node pair is pruned when its
        lower distance bound exceeds the budget. If its upper bound is within the budget, all leaves
        below it are connected, so only one representative edge is emitted.
        """
        stack = [self._children[:, np.flatnonzero(self._heights)]]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIRS_PER_STEP:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            ones = self._ones[pairs]
            zeros = self._zeros[pairs]
            min_distance = np.bitwise_count(ones[0] & zeros[1] | zeros[0] & ones[1])
            is_match = (
                np.bitwise_count(~(ones[0] & ones[1] | zeros[0] & zeros[1])) <= budget
            )
            if is_match.any():
                yield tuple(self._first[pairs[:, is_match]])
            if (is_candidate := (min_distance <= budget) & ~is_match).any():
                stack.append(self._descend(*pairs[:, is_candidate]))

    def _descend(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Pair the lower node of each pair with both children of the higher node."""
        higher = np.where(self._heights[left] >= self._heights[right], left, right)
        return np.stack(
            [self._children[:, higher].ravel(), np.tile(left + right - higher, 2)]
        )


def find_hamming_components(
    keys: np.ndarray, groups: np.ndarray, budget: int
) -> np.ndarray:
    """Label each key with the lowest key index in its connected component, within its group."""
    roots = np.arange(len(keys))
    for left, right in TrieForest(keys, groups).links(budget):
        while (needs_union := roots[left] != roots[right]).any():
            left = roots[left[needs_union]]
            right = roots[right[needs_union]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((ancestors := roots[roots]) != roots).any():
                roots = ancestors
    return roots


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.searchsorted(
        np.uint64(1) << np.arange(64, dtype=np.uint64), values, side="right"
    )
