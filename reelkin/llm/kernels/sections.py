"""Chunked processing of arbitrarily long texts in sections of bounded size.

A section is a column with the same number of rows as the input. Each row holds the part of its text
that falls within the section, so per-row counts can be summed across sections and flattened results
can be concatenated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelkin.llm.kernels.arrays import binary_column, flatten_bytes

SECTION_BYTES = 1 << 19

WHITE_SPACE = " \t\r\n"

_SEARCH_BYTES = 1 << 12


def _find_next_boundary(data: np.ndarray, start: int, end: int, before: str) -> int:
    """Return the first offset after `start` where a character in `before` follows a word, or `end` if none."""
    pattern = re.compile(rf"\S(?=[{before}])")
    for offset in range(start, end, _SEARCH_BYTES):
        # Windows overlap by a character because partial UTF-8 sequences at their edges are dropped.
        window = data[offset : min(offset + _SEARCH_BYTES + 8, end)]
        n_skipped = int((window & 0xC0 != 0x80).argmax())
        text = window[n_skipped:].tobytes().decode(errors="ignore")
        if match := pattern.search(text):
            return offset + n_skipped + len(text[: match.end()].encode())
    return end


def section_ends(
    data: np.ndarray, offsets: np.ndarray, before: str = WHITE_SPACE
) -> Iterator[int]:
    """Yield the end offset of each section in the flattened bytes. Always yields at least one offset.

    A text is only split between a word and one of the whitespace characters in `before`, so a split
    never falls inside a word or, for typical tokenizers, inside a token.
    """
    end = 0
    while len(data) - end > 1.5 * SECTION_BYTES:
        min_end = end + SECTION_BYTES
        end = _find_next_boundary(
            data, min_end, offsets[np.searchsorted(offsets, min_end)], before
        )
        if end < len(data):
            yield end
    yield len(data)


def section(data: np.ndarray, offsets: np.ndarray, start: int, end: int) -> pa.Array:
    """Return the part of each text within the range [`start`, `end`) of the flattened bytes."""
    return binary_column(data, offsets.clip(start, end)).view(pa.large_string())


def split_sections(texts: pa.Array, before: str = WHITE_SPACE) -> Iterator[pa.Array]:
    """Split a non-null text column into sections of roughly `SECTION_BYTES`."""
    data, offsets = flatten_bytes(texts)
    return (
        section(data, offsets, *span)
        for span in pairwise([0, *section_ends(data, offsets, before)])
    )


class SectionAccumulator:
    """Combines per-section results into flattened values and row offsets for the full texts.

    The buffer is preallocated for up to `capacity` values. Unused capacity takes no physical memory.
    """

    def __init__(self, dtype: np.dtype, capacity: int):
        self._values = np.empty(capacity, dtype)
        self._offsets = np.zeros(1, np.int64)

    def add(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self._values[self._offsets[-1] :][: len(values)] = values
        self._offsets = self._offsets + offsets

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        return self._values[: self._offsets[-1]], self._offsets
