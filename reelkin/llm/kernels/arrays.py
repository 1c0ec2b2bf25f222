"""Mostly zero-copy conversions between Arrow columns and flat NumPy arrays with offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target input size per kernel call. A kernel's working memory is a fixed multiple of this.
SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(
    offsets: np.ndarray, dtype: np.dtype = np.int64
) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=dtype), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-value offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list column into values and per-list offsets, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column with one row per segment of `values`."""
    buffers = [offsets.astype(np.int64) * values.itemsize, np.ascontiguousarray(values)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list column with one row per segment of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return 8 + 4 * column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    if column.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return 8 + pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    return np.full(len(column), 8)


def iter_slices(*columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Yield row-aligned column slices of at most `SLICE_BYTES`, plus the row that crosses the limit."""
    slice_ids = lengths_to_offsets(sum(map(_row_bytes, columns)))[:-1] // SLICE_BYTES
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(slice_ids)]
    ):
        yield [column[start:end] for column in columns]
