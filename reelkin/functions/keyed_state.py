"""Executor-side logic for maintaining the top-k rows per key in Spark's streaming state store.

Rows are int64 matrices, serialized to bytes for the shuffle and the state store. This module has no
imports from the package and is pickled by value to the executors.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

# Maximum number of Arrow batches that a task pre-aggregates at once before the shuffle.
MAX_CONCURRENT_BATCHES = 32


class StateChange(NamedTuple):
    """A key's state change in one micro-batch: its current, added and retracted rows."""

    key: tuple[int, ...]
    held: np.ndarray
    added: np.ndarray
    retracted: np.ndarray


class Highest(NamedTuple):
    """Keeps the top `k` rows per key and group, grouping on the first `n_grouped` of `n_values` columns."""

    n_keys: int
    n_values: int
    n_grouped: int
    k: int

    def _places(self, rows: np.ndarray, n_group_cols: int) -> np.ndarray:
        """Return the indices of each group's top-k rows, highest first. Keep the first of any duplicates."""
        order = np.lexsort(~rows.T[::-1])
        differs = np.ones(rows.shape, bool)
        differs[1:] = rows[order[1:]] != rows[order[:-1]]
        is_distinct = differs.any(axis=1)
        is_group_start = differs[is_distinct, :n_group_cols].any(axis=1)
        positions = np.arange(len(is_group_start))
        return order[is_distinct][
            positions - np.maximum.accumulate(positions * is_group_start) < self.k
        ]

    def thin_out(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate batches to one row per key, with its top-k candidates serialized in ``packed``.

        Floating-point values are reinterpreted as int64, so only the last column may hold them.
        """
        batches = filter(len, batches)
        while chunk := list(islice(batches, MAX_CONCURRENT_BATCHES)):
            table = pa.Table.from_batches(chunk)
            rows = np.stack(
                [column.to_numpy().view(np.int64) for column in table.columns], axis=1
            )
            keys, values = np.hsplit(
                rows[self._places(rows, self.n_keys + self.n_grouped)], [self.n_keys]
            )
            key_starts = np.flatnonzero(
                np.append(True, (keys[1:] != keys[:-1]).any(axis=1))
            )
            packed = pa.array(
                [group.tobytes() for group in np.split(values, key_starts[1:])],
                pa.binary(),
            )
            yield pa.record_batch(
                [*keys[key_starts].T, packed],
                [*table.column_names[: self.n_keys], "packed"],
            )

    def update(
        self,
        build_row: Callable[[StateChange], dict],
        key: tuple,
        batches: Iterator[pd.DataFrame],
        state: GroupState,
    ) -> Iterator[pd.DataFrame]:
        """Merge a key's incoming rows into its state. If the state changes, yield one row from `build_row`."""
        previous = self._unpacked(state.get[0] if state.exists else b"")
        rows = previous
        state_indices = np.arange(len(previous))
        for batch in batches:
            incoming = self._unpacked(b"".join(batch["packed"]))
            rows = np.concatenate([rows, incoming])
            state_indices = np.append(state_indices, np.full(len(incoming), -1))
            top_indices = self._places(rows, self.n_grouped)
            rows = rows[top_indices]
            state_indices = state_indices[top_indices]
        if (is_new := state_indices < 0).any():
            state.update((rows.tobytes(),))
            row = build_row(
                StateChange(
                    key,
                    rows,
                    rows[is_new],
                    np.delete(previous, state_indices[~is_new], axis=0),
                )
            )
            yield pd.DataFrame(
                np.fromiter(row.values(), object)[None], columns=list(row), dtype=object
            )

    def _unpacked(self, packed: bytes) -> np.ndarray:
        return np.frombuffer(packed, np.int64).reshape(-1, self.n_values)


def listed_events(change: StateChange) -> dict:
    """Return the user id and the events currently in that user's state, as three parallel arrays."""
    return dict(
        zip(("user_id", "ts", "movie_id", "event_id"), (*change.key, *change.held.T))
    )


def signed_ratings(change: StateChange) -> dict:
    """Return the movie ids and ratings of changed rows, with sign 1 if added and -1 if retracted."""
    rows = np.concatenate([change.added, change.retracted])
    signs = np.repeat([1, -1], [len(change.added), len(change.retracted)])
    return {
        "movie_id": rows[:, 0],
        "sign": signs,
        "rating": rows[:, -1].view(np.float64),
    }


cloudpickle.register_pickle_by_value(sys.modules[__name__])
