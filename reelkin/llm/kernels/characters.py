"""Conversions between text and code point arrays, and Unicode lookup tables indexed by code point."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.llm.kernels.arrays import binary_column, flatten_bytes, lengths_to_offsets

_SURROGATES = slice(0xD800, 0xE000)

# Control characters that Arrow treats as whitespace but Unicode does not.
_INFORMATION_SEPARATORS = slice(0x1C, 0x20)


def to_string(codepoints: np.ndarray) -> str:
    """Decode an array of code points into a string."""
    return codepoints.astype("<u4", copy=False).tobytes().decode("utf-32-le")


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-text offsets of a string column without nulls."""
    data, _ = flatten_bytes(texts)
    codepoints = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return codepoints, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def character_starts(utf8: np.ndarray) -> np.ndarray:
    """Return the offset of each character's first byte."""
    return np.flatnonzero(utf8 & 0xC0 != 0x80)


def _all_characters() -> pa.Array:
    codepoints = np.arange(sys.maxunicode + 1)
    codepoints[_SURROGATES] = ord("\N{REPLACEMENT CHARACTER}")
    utf8 = np.frombuffer(to_string(codepoints).encode(), np.uint8)
    return binary_column(utf8, np.append(character_starts(utf8), len(utf8))).cast(
        pa.large_string()
    )


@cache
def is_letter() -> np.ndarray:
    """Return a boolean lookup table for Unicode general category L."""
    return pc.utf8_is_alpha(_all_characters()).to_numpy(zero_copy_only=False)


@cache
def is_number() -> np.ndarray:
    """Return a boolean lookup table for Unicode general category N."""
    return pc.utf8_is_numeric(_all_characters()).to_numpy(zero_copy_only=False)


@cache
def is_white_space() -> np.ndarray:
    """Return a boolean lookup table for the Unicode White_Space property."""
    table = pc.utf8_is_space(_all_characters()).to_numpy(zero_copy_only=False)
    table[_INFORMATION_SEPARATORS] = False
    return table


@cache
def folding(keep_numbers: bool) -> np.ndarray:
    """Return a lookup table that lowercases letters (and numbers if `keep_numbers`) and zeroes the rest."""
    lower, _ = code_points(pc.utf8_lower(_all_characters()))
    return np.where(
        is_letter() | is_number() if keep_numbers else is_letter(), lower, 0
    )
