"""Find all runs by internal pattern matching (Kociumaka, Radoszewski, Rytter and Waleń, 2015).

A run is long relative to its period, so it contains a dyadic block of about the period's size and a
copy of that block one period later. The window next to each block is therefore searched for occurrences
of it. These form a few arithmetic progressions, each giving at most three candidate periods.
Each candidate is then extended in both directions to check whether it is a run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from reelkin.llm.kernels.suffix_index import Blocks, WaveletTree, sort_suffixes

# Batch sizes for block lookups and symbol comparisons.
_BLOCKS_AT_ONCE = 1 << 16
_SYMBOLS_AT_ONCE = 1 << 19


@dataclass(frozen=True)
class RunRule:
    """Run thresholds: at least `min_length` symbols and `min_repeats` repeats of the smallest period."""

    min_length: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError("A run must repeat its period at least three times.")

    @property
    def smallest_block(self) -> int:
        """The largest size at which every run is guaranteed to contain a dyadic block and its copy."""
        min_overlap = max(
            self.min_length - self.min_length // self.min_repeats, self.min_repeats - 1
        )
        return 1 << ((min_overlap + 1).bit_length() - 2)

    def periods_of(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each size, return the min and max period at which a run need not contain a larger block."""
        sizes = sizes.astype(np.int64)
        extra_repeats = self.min_repeats - 1
        min_periods = np.where(
            sizes == self.smallest_block, 1, (2 * sizes - 2) // extra_repeats + 1
        )
        return min_periods, (4 * sizes - 2) // extra_repeats


class _RunFinder:
    """Finds runs in a sequence of non-negative symbols using a suffix index."""

    def __init__(self, symbols: np.ndarray, rule: RunRule):
        suffix_array, self._blocks = sort_suffixes(symbols, rule.smallest_block)
        self._tree = WaveletTree(suffix_array)
        self._rule = rule
        self._fenced = np.pad(symbols, 1, constant_values=-1)

    def repetitions(self) -> Iterator[np.ndarray]:
        """Yield ``start, length, period`` rows for all runs. Some recur with multiples of their period."""
        for pos in range(0, len(self._blocks.start), _BLOCKS_AT_ONCE):
            for blocks, periods in self._candidates(
                self._blocks.take(slice(pos, pos + _BLOCKS_AT_ONCE))
            ):
                yield self._extended(blocks, periods)

    def _candidates(self, blocks: Blocks) -> Iterator[tuple[Blocks, np.ndarray]]:
        """Scan each block's window for candidate periods, one progression of occurrences at a time."""
        cursor, limit = (
            blocks.start + period for period in self._rule.periods_of(blocks.size)
        )
        while len(cursor):
            first = self._tree.successors(blocks.low, blocks.high, cursor, limit)
            found = first >= 0
            blocks, first, limit = blocks.take(found), first[found], limit[found]
            yield blocks, first - blocks.start

            cursor = self._tree.successors(blocks.low, blocks.high, first + 1, limit)
            adjacent = np.flatnonzero((cursor >= 0) & (cursor - first <= blocks.size))
            periodic = blocks.take(adjacent)
            last, periods = self._progression(
                periodic, first[adjacent], cursor[adjacent], limit[adjacent]
            )
            yield from ((periodic, aligned_periods) for aligned_periods in periods)
            cursor[adjacent] = last + 1
            active = (cursor >= 0) & (cursor <= limit)
            blocks, cursor, limit = blocks.take(active), cursor[active], limit[active]

    def _progression(
        self, blocks: Blocks, first: np.ndarray, second: np.ndarray, limit: np.ndarray
    ) -> tuple:
        """Return the last term and two candidate periods of each arithmetic progression.

        A progression starts with two adjacent or overlapping occurrences. Its terms lie in one region
        whose period is their step, and the block lies in another. A run with a longer period contains
        one end of the block's region and maps it to the same end of the other.
        """
        step = second - first
        max_len = limit - blocks.start + blocks.size
        forward, block_forward = (
            self._agreeing(pos, step, max_len, 1) for pos in (first, blocks.start)
        )
        backward, block_backward = (
            self._agreeing(pos - 1, step, max_len, -1) for pos in (first, blocks.start)
        )
        distance = first - blocks.start
        last = second + (forward - blocks.size) // step * step
        return last, (
            distance + forward - block_forward,
            distance - backward + block_backward,
        )

    def _extended(self, blocks: Blocks, periods: np.ndarray) -> np.ndarray:
        """Extend candidates into runs, using only each run's first block so a long run is scanned once."""
        min_periods, max_periods = self._rule.periods_of(blocks.size)
        in_range = (periods >= min_periods) & (periods <= max_periods)
        starts = blocks.start[in_range]
        sizes = blocks.size[in_range]
        periods = periods[in_range]
        backward = self._agreeing(starts - 1, periods, sizes, -1)
        is_first_block = backward < sizes
        starts = (starts - backward)[is_first_block]
        periods = periods[is_first_block]
        lengths = periods + self._agreeing(
            starts, periods, np.full(len(starts), len(self._fenced)), 1
        )
        is_long_enough = lengths >= np.maximum(
            self._rule.min_length, self._rule.min_repeats * periods
        )
        return np.stack([starts, lengths, periods], axis=1)[is_long_enough]

    def _agreeing(
        self,
        starts: np.ndarray,
        shifts: np.ndarray,
        max_len: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Count consecutive symbols in `direction` that match the symbol `shifts` later, up to `max_len`."""
        counts, active, width = (
            np.zeros(len(starts), np.int64),
            np.arange(len(starts)),
            1,
        )
        while len(active):
            width = max(2, min(4 * width, _SYMBOLS_AT_ONCE // len(active)))
            positions = (
                1
                + starts[active, None]
                + direction * (counts[active, None] + np.arange(width))
            )
            left, right = (
                self._fenced.take(pos, mode="clip")
                for pos in (positions, positions + shifts[active, None])
            )
            matches = left == right
            all_match = matches.all(axis=1)
            counts[active] += np.where(all_match, width, matches.argmin(axis=1))
            active = active[all_match & (counts[active] < max_len[active])]
        return np.minimum(counts, max_len)


def find_runs(
    symbols: np.ndarray, rule: RunRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and smallest period of each maximal run, sorted by start, then period."""
    runs = np.concatenate(
        [np.empty((0, 3), np.int64), *_RunFinder(symbols, rule).repetitions()]
    )
    runs = runs[np.lexsort(runs.T[::-1])]
    starts, lengths, periods = runs[
        np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)
    ].T
    order = np.lexsort((periods, starts))
    return starts[order], lengths[order], periods[order]
