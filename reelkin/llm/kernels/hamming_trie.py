"""Self-join 64-bit fingerprints by Hamming distance using path-compressed binary tries.

Many small tries are stored in shared arrays and traversed together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Maximum node pairs expanded per step. Depth-first traversal leaves at most about 128 batches pending.
STEP_PAIRS = 1 << 16


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> np.uint64(shift)
    return np.bitwise_count(values)


class TrieForest:
    """One trie per group of distinct `fingerprints`, each sorted as signed or unsigned integers.

    `same_group` indicates, for each fingerprint after the first, whether it is in the same group as the
    previous one. Leaves share their fingerprint's index, and the internal node between leaves i and
    i + 1 has index ``n + i``. Each node stores masks of the bits that are one, or zero, in all its leaves.
    """

    def __init__(self, fingerprints: np.ndarray, same_group: np.ndarray):
        bits = fingerprints.view(np.uint64)
        n = len(bits)
        branch_heights = np.where(same_group, _bit_lengths(bits[:-1] ^ bits[1:]), 0)
        self.height = np.concatenate(
            [np.zeros(n, branch_heights.dtype), branch_heights]
        )
        self.ones, self.zeros = np.resize(bits, len(self.height)), np.resize(
            ~bits, len(self.height)
        )
        self.left, self.right = np.zeros((2, len(self.height)), np.int64)

        first_leaf = np.arange(len(self.height))
        last_leaf = np.arange(len(self.height))
        root_by_first_leaf = np.arange(n)
        root_by_last_leaf = np.arange(n)
        for height in np.unique(branch_heights[branch_heights > 0]):
            splits = np.flatnonzero(branch_heights == height)
            nodes = n + splits
            left = root_by_last_leaf[splits]
            right = root_by_first_leaf[splits + 1]
            self.left[nodes], self.right[nodes] = left, right
            self.ones[nodes] = self.ones[left] & self.ones[right]
            self.zeros[nodes] = self.zeros[left] & self.zeros[right]
            first_leaf[nodes], last_leaf[nodes] = first_leaf[left], last_leaf[right]
            root_by_first_leaf[first_leaf[nodes]] = root_by_last_leaf[
                last_leaf[nodes]
            ] = nodes

    def close_pairs(self, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of each trie's leaf pairs within Hamming distance `budget`, without duplicates.

        Traversal starts from the two children of each internal node. A pair is pruned once the bits
        fixed in both subtrees differ in more than `budget` positions; otherwise its taller node is expanded.
        """
        internal_nodes = np.flatnonzero(self.height)
        stack = [(self.left[internal_nodes], self.right[internal_nodes])]
        while stack:
            a, b = stack.pop()
            if len(a) > STEP_PAIRS:
                stack.append((a[STEP_PAIRS:], b[STEP_PAIRS:]))
                a, b = a[:STEP_PAIRS], b[:STEP_PAIRS]
            differing_bits = self.ones[a] & self.zeros[b] | self.zeros[a] & self.ones[b]
            is_candidate = np.bitwise_count(differing_bits) <= budget
            a, b = a[is_candidate], b[is_candidate]
            swap = self.height[a] < self.height[b]
            taller = np.where(swap, b, a)
            shorter = np.where(swap, a, b)
            is_leaf_pair = self.height[taller] == 0
            if is_leaf_pair.any():
                yield taller[is_leaf_pair], shorter[is_leaf_pair]
            if not is_leaf_pair.all():
                taller = taller[~is_leaf_pair]
                shorter = shorter[~is_leaf_pair]
                stack.append(
                    (
                        np.concatenate([self.left[taller], self.right[taller]]),
                        np.tile(shorter, 2),
                    )
                )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of each pair, compressing paths so every element points to its set's minimum."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def find_spanning_edges(
    fingerprints: np.ndarray, same_group: np.ndarray, budget: int
) -> list[np.ndarray]:
    """Return at most one edge per fingerprint, preserving the connected components of the close pairs."""
    roots = np.arange(len(fingerprints))
    for a, b in TrieForest(fingerprints, same_group).close_pairs(budget):
        roots = _union_sets(roots, a, b)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return [fingerprints[roots[non_roots]], fingerprints[non_roots]]
