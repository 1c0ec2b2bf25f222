"""A suffix array and wavelet tree for finding the next occurrence of a block.

The suffixes that start with a block form a contiguous range of the suffix array. Finding the block's
first occurrence at or after a position is a range successor query: the smallest value in that range
that is at least the position. Construction and queries are vectorized over many blocks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reelkin.llm.kernels.arrays import lengths_to_offsets


class Blocks(NamedTuple):
    """Blocks of a sequence, each with the suffix array range [`low`, `high`) of its occurrences."""

    start: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray | slice) -> Blocks:
        return Blocks(*(column[indices] for column in self))


def sort_suffixes(
    symbols: np.ndarray, min_block_size: int = 1
) -> tuple[np.ndarray, Blocks]:
    """Return the suffix array and the repeated dyadic blocks of at least `min_block_size` symbols.

    A dyadic block has a power-of-two size and starts at a multiple of that size. Suffixes are sorted
    by prefix doubling (Manber and Myers, 1993), and each iteration only sorts those still tied.
    The ties remaining after an iteration are exactly the ranges of the blocks of that size.
    """
    n = len(symbols)
    suffix_array = np.arange(n, dtype=np.int32)
    pending = np.arange(n, dtype=np.int32)
    ranks = np.full(n + 1, -1, np.int32)
    blocks = [np.empty((4, 0), np.int32)]
    keys = symbols
    size = 1
    while len(pending):
        sort_order = np.argsort(keys)
        keys = keys.take(sort_order)
        suffixes = suffix_array.take(pending).take(sort_order)
        suffix_array[pending] = suffixes
        group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        counts = np.diff(group_starts, append=len(keys)).astype(np.int32)
        ranks[suffixes] = np.repeat(pending.take(group_starts), counts)

        group_sizes = np.repeat(counts, counts)
        tied = np.flatnonzero(group_sizes > 1)
        pending = pending.take(tied)
        suffixes = suffixes.take(tied)
        if size >= min_block_size:
            dyadic = np.flatnonzero(suffixes & (size - 1) == 0)
            starts = suffixes.take(dyadic)
            lows = ranks.take(starts)
            blocks.append(
                np.stack(
                    [
                        starts,
                        np.full_like(starts, size),
                        lows,
                        lows + group_sizes[tied[dyadic]],
                    ]
                )
            )
        keys = ranks.take(suffixes) * np.int64(n + 1) + ranks.take(suffixes + size)
        size *= 2
    return suffix_array, Blocks(*np.concatenate(blocks, axis=1))


class _Level:
    """A packed bit vector holding one bit of every value, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self._n_zeros = len(bits) - self._ones_before[-1]

    def children(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map `positions` into the 0-bit and 1-bit partitions of the next level."""
        word_indices = positions >> 6
        prefix_masks = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        n_ones = self._ones_before.take(word_indices) + np.bitwise_count(
            self._words.take(word_indices) & prefix_masks
        )
        return positions - n_ones, self._n_zeros + n_ones


class WaveletTree:
    """A pointerless wavelet tree over a permutation, one level per bit (Claude, Navarro and Ordóñez, 2015)."""

    def __init__(self, values: np.ndarray):
        self._n_values = len(values)
        self._levels: list[tuple[int, _Level]] = []
        for bit in (1 << shift for shift in reversed(range(len(values).bit_length()))):
            is_set = values & bit != 0
            self._levels.append((bit, _Level(is_set)))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def successors(
        self,
        low: np.ndarray,
        high: np.ndarray,
        min_values: np.ndarray,
        max_values: np.ndarray,
    ) -> np.ndarray:
        """Return the smallest value within [`min_values`, `max_values`] in each index range, or -1 if none."""
        ranges = np.stack([low, high]).astype(np.int64)
        n_smaller = self._count_below(ranges, np.minimum(min_values, self._n_values))
        matched = np.flatnonzero(n_smaller < high - low)
        values = np.full(len(low), -1)
        values[matched] = self._nth_smallest(ranges[:, matched], n_smaller[matched])
        return np.where(values <= max_values, values, -1)

    def _count_below(self, ranges: np.ndarray, limits: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(limits), np.int64)
        for bit, level in self._levels:
            zero_ranges, one_ranges = level.children(ranges)
            is_set = limits & bit != 0
            counts += (zero_ranges[1] - zero_ranges[0]) * is_set
            ranges = np.where(is_set, one_ranges, zero_ranges)
        return counts

    def _nth_smallest(self, ranges: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        values = np.zeros(len(ranks), np.int64)
        for bit, level in self._levels:
            zero_ranges, one_ranges = level.children(ranges)
            n_zeros = zero_ranges[1] - zero_ranges[0]
            is_set = ranks >= n_zeros
            ranks = ranks - n_zeros * is_set
            values += bit * is_set
            ranges = np.where(is_set, one_ranges, zero_ranges)
        return values
