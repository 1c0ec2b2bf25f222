"""Spaced seeds: hashes of word windows with some positions masked out (Ma, Tromp and Li, 2002)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa

from reelkin.llm.kernels import characters
from reelkin.llm.kernels.arrays import flatten_bytes, offsets_to_segment_ids
from reelkin.llm.kernels.sections import section, section_ends

# Hiragana, katakana and the unified ideographs are written without spaces, so each character counts as a word.
_CJK_RANGE = (0x3040, 0xA000)

_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

# Offsets of the 6-bit fields in a seed that select its bits within one 64-bit Bloom filter word.
FILTER_SHIFTS = (36, 30, 24, 18, 12, 6)


def _mix(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ values >> np.uint64(32)) * np.uint64(_GOLDEN_RATIO_64)
    return values ^ values >> np.uint64(29)


@dataclass(frozen=True)
class SeedScheme:
    """Overlap criteria and the seed masks guaranteed to detect a matching overlap.

    An overlap is `window` consecutive words with at most `max_substitutions` mismatches. Positions
    are assigned round-robin to `n_groups` groups. There is one mask for each way to ignore
    `max_substitutions` groups, so at least one mask ignores all the substitutions.

    An item shorter than the window must match over its full length and uses masks for that length.
    Its substitution limit is scaled proportionally and rounded down. Set `shortest_item` for benchmarks
    with trivial items such as "yes"; otherwise every text containing one is flagged.
    """

    window: int = 13
    max_substitutions: int = 2
    n_groups: int = 5
    shortest_item: int = 1

    def __post_init__(self):
        if not 0 <= self.max_substitutions < self.n_groups <= self.window:
            raise ValueError(
                "There must be more groups than substitutions, and no more than words."
            )
        if not 0 < self.shortest_item <= self.window:
            raise ValueError("shortest_item must lie from 1 to the window.")

    def narrowed(self, n_words: int) -> SeedScheme:
        """Return this scheme scaled to a window of `n_words`, which may be smaller than `window`."""
        n_substitutions = self.max_substitutions * n_words // self.window
        return SeedScheme(n_words, n_substitutions, min(self.n_groups, n_words))

    @property
    def groups(self) -> list[range]:
        return [
            range(start, self.window, self.n_groups) for start in range(self.n_groups)
        ]

    @property
    def masks(self) -> list[tuple[int, ...]]:
        """The indices of the groups included in each mask."""
        return list(
            combinations(range(self.n_groups), self.n_groups - self.max_substitutions)
        )


class Words:
    """The flattened words of a text column, where a word is a lowercased run of letters and numbers.

    When the input is a section, only the first `n_settled` words have their full window within it.
    `words_before` and `chars_before` hold the per-row word and character counts of earlier sections.
    """

    def __init__(self, texts: pa.Array):
        code_points, self.text_starts = characters.code_points(texts)
        self._folded = characters.folding(keep_numbers=True).take(code_points)
        is_word_char = self._folded != 0
        is_joinable = is_word_char & (
            code_points - np.uint32(_CJK_RANGE[0]) >= _CJK_RANGE[1] - _CJK_RANGE[0]
        )
        continues_word = np.zeros(len(code_points) + 1, bool)
        continues_word[1:-1] = is_joinable[1:] & is_joinable[:-1]
        continues_word[self.text_starts] = False
        self.starts = np.flatnonzero(is_word_char & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_char & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.texts = offsets_to_segment_ids(self.offsets)
        self.n_left = self.offsets[self.texts + 1] - np.arange(len(self.starts))
        self.n_settled = len(self.starts)
        self.words_before, self.chars_before = np.zeros((2, len(texts)), np.int64)

    @classmethod
    def in_sections(cls, texts: pa.Array, window: int) -> Iterator[Words]:
        """Yield words in sections of bounded size. Words past `n_settled` carry over to the next section."""
        data, offsets = flatten_bytes(texts)
        start = 0
        prior_counts = np.zeros((2, len(texts)), np.int64)
        for end in section_ends(data, offsets):
            words = cls(section(data, offsets, start, end))
            words.words_before, words.chars_before = prior_counts
            n_chars = words.text_starts[-1]
            last_row = np.searchsorted(offsets, end) - 1
            if end < offsets[last_row + 1] and words.offsets[last_row] < len(
                words.starts
            ):
                words.n_settled = max(
                    words.offsets[last_row], len(words.starts) - window
                )
                n_chars = words.starts[words.n_settled]
                end = start + characters.character_starts(data[start:end])[n_chars]
            yield words
            consumed_offsets = [
                words.offsets.clip(max=words.n_settled),
                words.text_starts.clip(max=n_chars),
            ]
            start = end
            prior_counts = prior_counts + np.diff(consumed_offsets)

    @cached_property
    def _hashes(self) -> np.ndarray:
        """Polynomial word hashes, computed over the whole column and divided by each word's starting power."""
        powers = np.full(len(self._folded), _GOLDEN_RATIO_64, np.uint64).cumprod()
        sums = np.add.reduceat(powers * self._folded, self.starts)
        return _mix(
            sums
            * powers[::-1][self.starts]
            * np.uint64(pow(_GOLDEN_RATIO_64, -len(powers), 1 << 64))
        )

    def seeds_at(self, positions: range) -> np.ndarray:
        """For each word, hash the words at the given relative `positions`. The hashes are additive."""
        factors = _mix(np.array(positions, np.uint64) + np.uint64(1)) | np.uint64(1)
        seeds = np.zeros(len(self.starts), np.uint64)
        for position, factor in zip(positions, factors):
            shifted_hashes = self._hashes[position:]
            seeds[: len(shifted_hashes)] += shifted_hashes * factor
        return seeds

    def masked_seeds(self, scheme: SeedScheme) -> Iterator[np.ndarray]:
        """For each mask, yield the seeds of the windows starting at each word, including partial windows."""
        group_seeds = [self.seeds_at(group) for group in scheme.groups]
        return (sum(group_seeds[group] for group in mask) for mask in scheme.masks)

    def spell(self, start_indices: np.ndarray, lengths: np.ndarray) -> list[str]:
        """Return each run of words as a space-separated string."""
        text = characters.to_string(self._folded)
        runs = (
            slice(index, index + length)
            for index, length in zip(start_indices.tolist(), lengths.tolist())
        )
        spans = (
            zip(self.starts[run].tolist(), self.ends[run].tolist()) for run in runs
        )
        return [" ".join([text[start:end] for start, end in run]) for run in spans]


def probe_bloom_filter(seeds: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter.

    A seed's high bits select a filter word, in which all bits selected by `FILTER_SHIFTS` must be set.
    """
    words = bitmap.take(
        (seeds >> np.uint64(65 - len(bitmap).bit_length())).view(np.int64)
    )
    candidates = np.flatnonzero(words != 0)
    for shift in FILTER_SHIFTS:
        bits = words.take(candidates) >> (
            seeds.take(candidates) >> np.uint64(shift) & np.uint64(63)
        )
        candidates = candidates[bits & np.uint64(1) != 0]
    return candidates
