"""Exact inner-product search with a table of distances to pivots (Micó, Oncina and Vidal, 1994).

By the triangle inequality ``d(q, x) >= |d(q, p) - d(x, p)|`` for every pivot p, and the largest of
these is the tightest lower bound. Since ``2 q.x = |q|^2 + |x|^2 - d(q, x)^2``, it gives an upper bound
on the score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelkin.llm.kernels.arrays import flatten_values

# Bounds are relaxed by this fraction of the largest distance, several times the float32 rounding error.
ROUNDING_TOLERANCE = 1e-6

# Below these limits, integer dot products are exact in float32 and float64 respectively.
_EXACT_FLOAT32, _EXACT_FLOAT64 = 1 << 24, 1 << 52

_to_python_ints = np.frompyfunc(int, 1, 1)

_FIRST_STEP = 32

NO_LOWER_BOUND = np.iinfo(np.int64).min


def to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert integer vectors to matrix rows, right-padded with zeros to `width`."""
    values, offsets = flatten_values(vectors)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def _distances(matrix: np.ndarray, point: np.ndarray) -> np.ndarray:
    diffs = matrix - point
    return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))


def _order_by_nearest_neighbor(points: np.ndarray) -> np.ndarray:
    """Order the points so that each is followed by its nearest unvisited neighbor."""
    path = [0]
    while len(path) < len(points):
        distances = _distances(points, points[path[-1]])
        distances[path] = np.inf
        path.append(distances.argmin())
    return points[path]


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots from `sample` by farthest-first traversal and return them in nearest-neighbor order."""
    selected = []
    min_distances = np.full(len(sample), np.inf)
    while len(selected) < n_pivots and min_distances.max() > 0:
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _distances(sample, sample[selected[-1]])
        )
    return _order_by_nearest_neighbor(sample[selected])


def pivot_distances(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the pivot distance table, with one row per vector and one column per pivot.

    Distances are clipped to the float32 maximum. That only shrinks their differences, so bounds stay valid.
    """
    table = np.stack([_distances(matrix, pivot) for pivot in pivots], axis=1)
    return table.clip(max=np.finfo(np.float32).max).astype(np.float32)


def pivot_cells(table: np.ndarray, depth: int = 6) -> np.ndarray:
    """Return a cell id for each row of `table`, whose digits are its `depth` nearest pivots in order."""
    nearest = np.argsort(table, axis=1, kind="stable")[:, :depth]
    return nearest @ table.shape[1] ** np.arange(nearest.shape[1])[::-1]


def squared_lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64)


class Matches(NamedTuple):
    """A query's top-k results in descending score order, and the number of candidates scored."""

    ids: np.ndarray
    scores: np.ndarray
    n_scored: int


class Shard:
    """Candidate vectors and their pivot distances, prepared for repeated queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids = ids
        self.norms = squared_lengths(vectors)
        self.vectors = vectors.astype(
            np.float32 if self.norms.max() < _EXACT_FLOAT32 else np.float64
        )
        self.by_pivot = np.ascontiguousarray(distances.T)
        self.largest_norm = self.norms.max()
        self.farthest = float(distances.max())

    def _score_caps(self, sq_norm: float, distances: np.ndarray) -> np.ndarray:
        bounds, diffs = np.zeros((2, len(self.ids)), np.float32)
        for column, distance in zip(self.by_pivot, distances):
            np.maximum(
                bounds,
                np.abs(np.subtract(column, distance, out=diffs), out=diffs),
                out=bounds,
            )
        tolerance = ROUNDING_TOLERANCE * max(self.farthest, float(distances.max()))
        bounds = np.maximum(bounds.astype(np.float64) - tolerance, 0)
        return ((sq_norm + self.norms) * (1 + ROUNDING_TOLERANCE**2) - bounds**2) / 2

    def _scores(
        self, rows: np.ndarray, query: np.ndarray, sq_norm: float
    ) -> np.ndarray:
        """Compute exact inner products using the narrowest numeric type that the vector norms allow."""
        vectors = self.vectors.take(rows, axis=0)
        max_sq_norm = max(sq_norm, self.largest_norm)
        if max_sq_norm < _EXACT_FLOAT32:
            return (vectors @ query.astype(np.float32)).astype(np.int64)
        if max(sq_norm, self.norms.take(rows).max()) < _EXACT_FLOAT64:
            return (vectors @ query.astype(np.float64)).astype(np.int64)
        return _to_python_ints(vectors) @ _to_python_ints(query)

    def search(
        self,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        skip_id: int | None,
        min_score: int = NO_LOWER_BOUND,
    ) -> Matches:
        """Return the top `k` matches for `query`.

        Candidates are scored by descending upper bound, in batches that double in size, until no
        remaining bound reaches the k-th score. `min_score` is a k-th score known from other shards;
        nothing below it is returned.
        """
        [sq_norm], min_score = squared_lengths(query[None]), (
            -np.inf if min_score == NO_LOWER_BOUND else min_score
        )
        upper_bounds = self._score_caps(sq_norm, distances)
        candidates = np.flatnonzero(upper_bounds >= min_score)
        order = candidates[np.argsort(-upper_bounds[candidates])]
        if skip_id is not None:
            order = order[self.ids[order] != skip_id]

        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        n_scored = 0
        while n_scored < len(order) and upper_bounds[order[n_scored]] >= float(
            min_score
        ):
            batch = order[n_scored : 2 * n_scored + _FIRST_STEP]
            n_scored += len(batch)
            batch_scores = self._scores(batch, query, sq_norm)
            eligible = batch_scores >= min_score
            ids = np.append(ids, self.ids[batch[eligible]])
            scores = np.append(scores, batch_scores[eligible])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(ids) == k:
                min_score = int(scores[-1])
        return Matches(ids, scores, n_scored)
