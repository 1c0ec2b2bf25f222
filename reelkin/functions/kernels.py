"""Dense numerical kernels that run on Arrow batches. Spark partitions the work and merges the results.

This module imports nothing from the package and is pickled by value with each task, so executors
need only NumPy and PyArrow.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

Batches = Iterator[pa.RecordBatch]

# Sorted ids and a matrix with one vector per id. If ids is None, vectors are looked up by row index.
VectorTable = tuple[np.ndarray | None, np.ndarray]

# Buckets of (ids, vectors, maximum norm), in descending order of norm.
NormBuckets = list[tuple[np.ndarray, np.ndarray, float]]

# Size of the first norm bucket, and the maximum bucket size.
FIRST_TIER = 512
WIDEST_TIER = 4_096

# Safety factor on the Cauchy-Schwarz bound, so that it holds despite floating-point rounding.
LENGTH_MARGIN = 1.001

# Elements held in memory per block of scores or counts, of linear systems, and of key matches.
BLOCK_CELLS = 1 << 22
SYSTEM_CELLS = 1 << 20
MATCH_CELLS = 1 << 15

# Approximate limit on vector elements per batched multiplication of equal-length histories.
STACK_CELLS = 1 << 15

# Block pivoting iterations before falling back to single pivots, which guarantee termination.
_BLOCK_PIVOTS = 12

# Coordinate descent passes used to estimate the free set. Pivoting corrects a wrong estimate.
_GUESS_PASSES = 9

# Gradient steps used to estimate the free set from a short history's links.
_GUESS_STEPS = 14

# Single-precision dot products are fastest when the vector length is a multiple of this.
_DOT_LANES = 32

# At rank >= SHORT_RANK, a history is short if it has at most SHORT_LINKS links per factor.
SHORT_RANK = 32
SHORT_LINKS = 2
SHORT_CELLS = 1 << 19  # Approximate number of elements per batch of short histories.

# Minimum systems for the vectorised solver, then cache-friendly batch sizes for transposing and solving.
_MANY_SYSTEMS = 100
_TURNED_SYSTEMS = 64
_SOLVED_SYSTEMS = 512

# Before the last sweep, conjugate gradient stops at a step size below this, as in Spark ML's fit.
_MIN_STEP = 1e-7

# Bit layout of a code in a bundle of join keys: movie hash in the high bits, index in the low bits.
CODE_HASH_BITS = 20
CODE_INDEX_BITS = 11

# Approximate limits on the bundles a task buffers before serialising, and matches per batch.
PACKED_BUNDLES = 1 << 20
MATCH_BUNDLES = 1 << 12

# Approximate limit on the links a task buffers before partitioning them by block.
DEALT_LINKS = 1 << 19

_SYSTEM_COLUMNS = ["labels", "weights", "targets", "sums"]


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the offsets that delimit each list."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), np.concatenate(
        [[0], lengths.cumsum()]
    )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _with_columns(
    batch: pa.RecordBatch, drop: list[str], **columns: pa.Array
) -> pa.RecordBatch:
    retained = {name: batch[name] for name in batch.schema.names if name not in drop}
    return pa.RecordBatch.from_pydict(retained | columns)


def _to_list_array(rows, value_type: pa.DataType) -> pa.Array:
    return pa.array(list(rows), pa.list_(value_type))


def _split_by_lengths(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split flat values into a list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, lengths.cumsum()), pa.int32()), values
    )


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))


def bucket_by_norm(ids: pa.ChunkedArray, vectors: pa.ChunkedArray) -> NormBuckets:
    """Bucket non-empty columns of unique ids and vectors by descending norm for `score_top_k_movies`."""
    ids, vectors = build_vector_table(ids, vectors)
    norms = _lengths(vectors)
    order = np.argsort(-norms, kind="stable")
    buckets = []
    start = 0
    while start < len(ids):
        rows = np.sort(order[start : start + min(max(start, FIRST_TIER), WIDEST_TIER)])
        buckets.append((ids[rows], vectors[rows], norms[order[start]]))
        start += len(rows)
    return buckets


def _round_scores(scores: np.ndarray, decimals: int | None) -> np.ndarray:
    return scores if decimals is None else scores.round(decimals)


def _find_top_k_candidates(
    queries: pa.RecordBatch, buckets: NormBuckets, k: int, decimals: int | None
) -> list[np.ndarray]:
    """Return the row, id and score of each query's top `k` movies plus some ties, sorted by row."""
    query_vectors = to_matrix(queries["vector"])
    excluded, offsets = _flatten_lists(queries["excluded"])
    query_rows = np.repeat(np.arange(len(query_vectors)), np.diff(offsets))
    limits = np.finfo(query_vectors.dtype)
    tolerance = 0 if decimals is None else 10.0**-decimals
    norm_bounds = _lengths(query_vectors) * LENGTH_MARGIN
    top_scores = np.full(
        (len(query_vectors), k),
        limits.min,
        np.result_type(query_vectors, buckets[0][1]),
    )
    if "_floor" in queries.schema.names:
        top_scores[:] = queries["_floor"].fill_null(limits.min).to_numpy()[:, None]
    thresholds = top_scores[:, 0] - tolerance
    candidates = [(query_rows[:0], buckets[0][0][:0], top_scores[:0, 0])]
    for ids, vectors, max_norm in buckets:
        is_active = ~(norm_bounds * max_norm + limits.tiny < thresholds)
        rows = np.flatnonzero(is_active)
        if not len(rows):
            break
        scores = query_vectors[rows] @ vectors.T
        slots = pc.index_in(excluded, pa.array(ids)).fill_null(-1).to_numpy()
        masked = np.flatnonzero((slots >= 0) & is_active[query_rows])
        scores[(is_active.cumsum() - 1)[query_rows[masked]], slots[masked]] = -np.inf
        if (below_threshold := scores.max(axis=1) < thresholds[rows]).any():
            rows = rows[~below_threshold]
            scores = scores[~below_threshold]
        merged = np.hstack([scores, top_scores[rows]])
        merged.partition(len(ids), axis=1)
        top_scores[rows], thresholds[rows] = (
            merged[:, len(ids) :],
            merged[:, len(ids)] - tolerance,
        )
        is_candidate = scores >= thresholds[rows, None]
        tied = is_candidate.sum(axis=1, dtype=np.int32) > k
        is_candidate[tied] &= _top_k_mask(_round_scores(scores[tied], decimals), k)
        cells = np.flatnonzero(is_candidate)
        candidates.append(
            (rows[cells // len(ids)], ids[cells % len(ids)], scores.ravel()[cells])
        )
    rows, ids, scores = map(np.concatenate, zip(*candidates))
    selected = np.flatnonzero(scores >= thresholds[rows])
    selected = selected[np.argsort(rows[selected], kind="stable")]
    return [rows[selected], ids[selected], scores[selected]]


def _top_k_indices(
    rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the top `k` scores per row, lower ids first on ties. `rows` must be sorted."""
    sizes = np.bincount(rows)
    starts = sizes.cumsum() - sizes
    valid = np.arange(sizes.max(initial=0)) < sizes[:, None]
    sort_keys = np.full(valid.shape, np.inf, scores.dtype)
    padded_ids = np.zeros(valid.shape, ids.dtype)
    sort_keys[valid], padded_ids[valid] = -scores, ids
    order = np.argsort(sort_keys, axis=1)
    ranked = np.take_along_axis(sort_keys, order, axis=1)
    tied = ((ranked[:, 1:] == ranked[:, :-1]) & valid[:, 1:]).any(axis=1)
    order[tied] = np.lexsort((padded_ids[tied], sort_keys[tied]))
    return (starts[:, None] + order[:, :k])[valid[:, :k]]


def score_top_k_movies(
    queries: pa.RecordBatch, buckets: NormBuckets, k: int, decimals: int | None
) -> pa.RecordBatch:
    """Replace ``vector, excluded`` with the top `k` ``movie_ids`` and their dot-product ``scores``.

    Ties, after rounding to `decimals` places if given, go to the lower id. A score is bounded by the
    product of the two norms, so a query stops at the first bucket that cannot reach its `k`-th best score.
    The optional ``_floor`` is a score that `k` movies elsewhere already reach; lower scores are dropped.
    """
    step = BLOCK_CELLS // WIDEST_TIER
    score_type = queries["vector"].type.value_type
    id_chunks = [_to_list_array([], pa.int64())]
    score_chunks = [_to_list_array([], score_type)]
    for block in (
        queries[start : start + step] for start in range(0, len(queries), step)
    ):
        rows, ids, scores = _find_top_k_candidates(block, buckets, k, decimals)
        top_k = _top_k_indices(rows, ids, _round_scores(scores, decimals), k)
        lengths = np.bincount(rows[top_k], minlength=len(block))
        id_chunks.append(_split_by_lengths(pa.array(ids[top_k], pa.int64()), lengths))
        score_chunks.append(
            _split_by_lengths(pa.array(scores[top_k], score_type), lengths)
        )
    columns = {
        "movie_ids": pa.concat_arrays(id_chunks),
        "scores": pa.concat_arrays(score_chunks),
    }
    return _with_columns(queries, ["vector", "excluded", "_floor"], **columns)


def count_tile(batches: Batches, width: int) -> Batches:
    """Count co-occurrences in one matrix tile from each user's ``slots1`` and ``slots2``.

    Yields the tile's non-zero rows: ``block1, block2, slot1`` and the packed 32-bit ``counts``.
    """
    counts = np.zeros(width * width, np.int32)
    step = max(BLOCK_CELLS // width, 1)
    blocks = {}
    for batch in batches:
        blocks = {name: batch[name][0] for name in ("block1", "block2")}
        (rows, row_offsets), (columns, column_offsets) = _flatten_lists(
            batch["slots1"]
        ), _flatten_lists(batch["slots2"])
        user_indices = np.repeat(np.arange(len(batch)), np.diff(row_offsets))
        for start in range(0, len(rows), step):
            users = user_indices[start : start + step]
            ends = column_offsets[users + 1]
            lengths = ends - column_offsets[users]
            pair_columns = columns[
                np.arange(lengths.sum()) + np.repeat(ends - lengths.cumsum(), lengths)
            ]
            np.add.at(
                counts,
                np.repeat(rows[start : start + step] * width, lengths) + pair_columns,
                np.int32(1),
            )
    counts = counts.reshape(width, width)
    nonzero_rows = np.flatnonzero(counts.any(axis=1)).astype(np.int32)
    for start in range(0, len(nonzero_rows), step):
        slots = nonzero_rows[start : start + step]
        tile = {name: pa.repeat(block, len(slots)) for name, block in blocks.items()}
        packed = [counts[slot].tobytes() for slot in slots]
        yield pa.RecordBatch.from_pydict(tile | {"slot1": slots, "counts": packed})


def sum_tile_counts(batches: Batches, width: int, min_count: int) -> Batches:
    """Sum the partial counts from `count_tile`. The input must be grouped by tile.

    Yields the cells (``block1, block2, slot1, slot2, n_common``) with a count of at least `min_count`.
    """
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for blocks, tile_rows in groupby(rows, lambda row: row[:2]):
        counts = np.zeros((width, width), np.int32)
        for *_, slot, packed in tile_rows:
            counts[slot] += np.frombuffer(packed, np.int32)
        cells = np.flatnonzero(counts >= min_count).astype(np.int32)
        for start in range(0, len(cells), BLOCK_CELLS):
            chunk = cells[start : start + BLOCK_CELLS]
            tile = {
                f"block{n}": np.full(len(chunk), block, np.int32)
                for n, block in enumerate(blocks, 1)
            }
            values = {
                "slot1": chunk // width,
                "slot2": chunk % width,
                "n_common": counts.ravel()[chunk],
            }
            yield pa.RecordBatch.from_pydict(tile | values)


def filter_top_k_cells(
    cells: pa.RecordBatch, audiences: np.ndarray, k: int
) -> pa.RecordBatch:
    """Keep the cells of a fully aggregated tile whose Jaccard is in the top `k` of their row or column.

    Ties are kept. `audiences` holds the movies' audience sizes, indexed by slot and block.
    """
    block1, block2, slot1, slot2, n_common = (
        column.to_numpy() for column in cells.columns
    )
    similarity = n_common / (
        audiences[slot1, block1] + audiences[slot2, block2] - n_common
    )

    def is_top_k(slots: np.ndarray) -> np.ndarray:
        # Similarity is at most 1, so one sort orders the cells by slot and then by descending similarity.
        keys = slots - similarity / 2
        sizes = np.bincount(slots)
        return (
            keys
            <= np.sort(keys)[sizes.cumsum() - sizes + np.minimum(sizes, k) - 1][slots]
        )

    return cells.filter(is_top_k(slot1) | is_top_k(slot2))


def _build_membership_matrix(
    movies: np.ndarray, offsets: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Build a binary matrix with a row per set and a column per movie in the sorted `columns`."""
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    mask = np.isin(movies, columns)
    membership = np.zeros((len(offsets) - 1, len(columns)), np.float32)
    membership[rows[mask], np.searchsorted(columns, movies[mask])] = 1
    return membership


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the top `k` scores in each row, preferring the leftmost on ties."""
    kth = max(scores.shape[1] - k, 0)
    threshold = np.partition(scores, kth, axis=1)[:, [kth]]
    above = scores > threshold
    tied = scores == threshold
    return above | (
        tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
    )


def _score_chunk_pairs(batches: Batches, ratio: Fraction):
    """Yield each chunk pair's row, sets, intersection sizes and Jaccard matrix (zeroed below `ratio`)."""
    for batch in batches:
        for index in range(len(batch)):
            row = {name: batch[name][index] for name in batch.schema.names}
            sets1, sets2 = (
                _flatten_lists(row[name].values) for name in ("sets1", "sets2")
            )
            shared = np.intersect1d(sets1[0], sets2[0])
            n_common = (
                _build_membership_matrix(*sets1, shared)
                @ _build_membership_matrix(*sets2, shared).T
            ).astype(np.int64)
            n_union = np.diff(sets1[1])[:, None] + np.diff(sets2[1]) - n_common
            is_similar = n_common * ratio.denominator >= n_union * ratio.numerator
            yield row, (sets1, sets2), n_common, np.where(
                is_similar, n_common / n_union, 0
            )


def compare_chunks(batches: Batches, ratio: Fraction, best: int | None) -> Batches:
    """Yield the set pairs with Jaccard >= `ratio` in each chunk pair. Each chunk's ``ids`` must be sorted.

    If `best` is given, keep only the pairs that rank in the top `best` for either of their sets.
    """
    for row, _, n_common, similarity in _score_chunk_pairs(batches, ratio):
        ids1, ids2 = (row[name].values.to_numpy() for name in ("ids1", "ids2"))
        mask = similarity > 0
        if best is not None:
            # Take one extra to allow for self-matches.
            mask &= (
                _top_k_mask(similarity, best + 1)
                | _top_k_mask(similarity.T, best + 1).T
            )
        left, right = np.nonzero(np.triu(mask, 1) if ids1[0] == ids2[0] else mask)
        pairs = {
            "group1": ids1[left],
            "group2": ids2[right],
            "n_common": n_common[left, right],
        }
        yield pa.RecordBatch.from_pydict(pairs)


def _compute_neighbor_votes(
    ids: np.ndarray,
    query_sets: tuple,
    neighbor_sets: tuple,
    weights: np.ndarray,
    similarity: np.ndarray,
) -> Batches:
    """Yield the votes from `neighbor_sets` (columns of `similarity`) for `query_sets` (its rows)."""
    query_movies, set_counts = np.unique(query_sets[0], return_counts=True)
    candidates = np.flatnonzero(
        ~np.isin(neighbor_sets[0], query_movies[set_counts == len(ids)])
    )
    candidates = candidates[np.argsort(neighbor_sets[0][candidates])]
    neighbors = np.searchsorted(neighbor_sets[1], candidates, side="right") - 1
    movies, movie_starts = np.unique(neighbor_sets[0][candidates], return_index=True)
    step = max(BLOCK_CELLS // max(len(candidates), 1), 1)
    for start in range(0, len(ids) if len(candidates) else 0, step):
        offsets = query_sets[1][start : start + step + 1]
        jaccard = similarity[start : start + step].take(neighbors, axis=1)
        max_jaccard = np.maximum.reduceat(jaccard, movie_starts, axis=1)
        votes = np.add.reduceat(
            (jaccard > 0) * weights[neighbors], movie_starts, axis=1
        )
        seen = _build_membership_matrix(
            query_sets[0][offsets[0] : offsets[-1]], offsets - offsets[0], movies
        )
        cells = np.nonzero((max_jaccard > 0) & (seen == 0))
        key_columns = {"group_id": ids[start + cells[0]], "movie_id": movies[cells[1]]}
        yield pa.RecordBatch.from_pydict(
            key_columns | {"votes": votes[cells], "jaccard": max_jaccard[cells]}
        )


def vote_in_chunks(batches: Batches, ratio: Fraction) -> Batches:
    """For each chunk pair, score each set's unseen movies by the ``weights`` of similar sets containing them.

    Yields ``group_id, movie_id``, the summed weights as ``votes``, and the maximum ``jaccard`` of those sets.
    """
    for row, sets, _, similarity in _score_chunk_pairs(batches, ratio):
        ids, weights = (
            [row[f"{name}{n}"].values.to_numpy() for n in (1, 2)]
            for name in ("ids", "weights")
        )
        yield from _compute_neighbor_votes(ids[0], *sets, weights[1], similarity)
        if ids[0][0] != ids[1][0]:
            yield from _compute_neighbor_votes(
                ids[1], *sets[::-1], weights[0], np.ascontiguousarray(similarity.T)
            )


def _rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input that is sorted by `key` so that no key spans multiple batches."""
    buffer = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or (buffer and buffer[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffer, batch[:last_key_start]])
            buffer = []
        buffer.append(batch[last_key_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _find_key_matches(
    bundles: pa.RecordBatch, level: int, ratio: Fraction
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a pair of row indices per shared prefix key. `bundles` must be of one level and sorted by size."""
    anchors, sizes, depths, own_depths = (
        bundles[name].to_numpy().astype(np.int64)
        for name in ("anchor", "size", "depth", "own_depth")
    )
    codes, offsets = _flatten_lists(bundles["codes"])
    rows = np.repeat(np.arange(len(bundles)), np.diff(offsets))
    hashes = codes >> CODE_INDEX_BITS
    positions = codes & (1 << CODE_INDEX_BITS) - 1
    in_class = (hashes ^ anchors[rows]) & (1 << min(level, CODE_HASH_BITS)) - 1 == 0
    selected = np.flatnonzero(in_class & (positions < depths[rows]))
    rows = rows[selected]
    hashes = hashes[selected]
    positions = positions[selected]
    keys = (
        np.unique(anchors, return_inverse=True)[1][rows] << CODE_HASH_BITS | hashes
    ) * len(bundles) + rows
    order = np.argsort(keys)
    keys = keys[order]
    rows = rows[order]
    positions = positions[order]

    # Positional filter: the movies remaining after a key bound the overlap, and so the other set's size.
    max_overlaps = sizes[rows] - np.maximum(positions + 1 - (2 << level), 0)
    max_sizes = (
        max_overlaps * ratio.denominator // ratio.numerator + max_overlaps - sizes[rows]
    )
    row_limits = np.bincount(sizes).cumsum()[max_sizes.clip(0, sizes[-1])]
    probes = np.flatnonzero(positions < own_depths[rows])
    ends = np.searchsorted(keys, keys[probes] - rows[probes] + row_limits[probes])
    match_counts = np.maximum(ends - probes - 1, 0)
    splits = np.flatnonzero(np.diff(match_counts.cumsum() // MATCH_CELLS)) + 1
    for chunk, lengths in zip(np.split(probes, splits), np.split(match_counts, splits)):
        matches = np.arange(lengths.sum()) + np.repeat(
            chunk + 1 + lengths - lengths.cumsum(), lengths
        )
        left = np.repeat(rows[chunk], lengths)
        valid = np.flatnonzero(left < row_limits[matches])
        yield left[valid], rows[matches[valid]]


def match_bundles(batches: Batches, ratio: Fraction, carried: list[str]) -> Batches:
    """Yield a row per key shared by two bundles of one ``anchor``, pruning pairs that cannot reach `ratio`.

    The input must be sorted by anchor. The `carried` columns get the suffix 1 for the smaller set
    and 2 for the larger. Each ``bitmap`` is XOR-folded to the ``n_words`` of the ``level``.
    """
    for batch in _rebatch_by_key(batches, "anchor"):
        levels = batch["level"].to_numpy()
        order = np.lexsort((batch["group_id"].to_numpy(), batch["size"].to_numpy()))
        for level in np.unique(levels).tolist():
            bundles = batch.take(order[levels[order] == level])
            sizes = bundles["size"].to_numpy().astype(np.int64)
            n_words = bundles["n_words"][0].as_py()
            words, offsets = _flatten_lists(bundles["bitmap"])
            words = words.view(np.uint64).reshape(-1, n_words)
            words = np.bitwise_xor.reduceat(words, offsets[:-1] // n_words).T.copy()
            for left, right in _find_key_matches(bundles, level, ratio):
                hamming = np.zeros(len(left), np.int64)
                for word in words:
                    hamming += np.bitwise_count(word[left] ^ word[right])
                total = sizes[left] + sizes[right]
                is_candidate = (total - hamming) * ratio.denominator >= (
                    total + hamming
                ) * ratio.numerator
                if is_candidate.any():
                    sides = enumerate((left[is_candidate], right[is_candidate]), 1)
                    pairs = {
                        f"{name}{n}": bundles[name].take(rows)
                        for n, rows in sides
                        for name in carried
                    }
                    yield pa.RecordBatch.from_pydict(pairs)


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts + lengths - lengths.cumsum(), lengths
    )


def _build_bitmaps(sets: pa.RecordBatch) -> pa.Array:
    """Build a bitmap of ``n_words`` words per set, toggling one bit for each hash in ``bits``."""
    (bits, offsets), n_words = _flatten_lists(sets["bits"]), sets["n_words"].to_numpy()
    bits = bits % np.repeat(64 * n_words, np.diff(offsets))
    words = np.zeros(n_words.sum(), np.int64)
    starts = np.repeat(n_words.cumsum() - n_words, np.diff(offsets))
    np.bitwise_xor.at(words, starts + (bits >> 6), np.int64(1) << (bits & 63))
    return _split_by_lengths(words, n_words)


def _split_codes(codes: np.ndarray) -> pa.StructArray:
    """Split codes into one column per byte, delta-encoding the lowest byte.

    Indices do not compress when interleaved with hash bits.
    """
    columns = codes.view(np.uint8).reshape(-1, 4).T.copy()
    columns[0, 1:] = np.diff(columns[0])
    return pa.StructArray.from_arrays(list(columns), list("abcd"))


def _merge_codes(lists: pa.ListArray) -> pa.Array:
    """Decode byte columns back into lists of codes. `lists` must cover one entire `_split_codes` result."""
    deltas, *high_bytes = (column.to_numpy() for column in lists.flatten().flatten())
    codes = np.column_stack([deltas.cumsum(dtype=np.uint8), *high_bytes]).view(np.int32)
    return _split_by_lengths(codes.ravel(), lists.value_lengths().to_numpy())


def _bundles_by_shard(
    sets: pa.RecordBatch, n_shards: int, skipped: np.ndarray
) -> Iterator[tuple]:
    """Yield each shard and its bundles: a row per set and anchor, with the ``codes`` that complete its keys.

    The codes are the later movies in the anchor's hash class at the lowest level, or the anchor itself if
    it is rare. A code holds a truncated hash and a capped index; both can add false positives, but never
    false negatives.
    """
    anchors, offsets = _flatten_lists(sets["anchors"])
    set_rows = np.repeat(np.arange(len(sets)), np.diff(offsets))
    positions = np.arange(len(anchors)) - offsets[set_rows]
    n_classes = sets["n_classes"].to_numpy()
    is_rare = positions < sets["n_rare"].to_numpy()[set_rows]
    classes = set_rows * (n_classes.max() + 1) + np.where(
        is_rare, 0, (anchors & n_classes[set_rows] - 1) + 1
    )
    order = np.argsort(classes, kind="stable")
    anchors = anchors[order]
    positions = positions[order]
    classes = classes[order]
    codes = (anchors & (1 << CODE_HASH_BITS) - 1) << CODE_INDEX_BITS
    codes = (codes | positions.clip(max=(1 << CODE_INDEX_BITS) - 1)).astype(np.int32)
    starts = np.arange(len(anchors)) + ~is_rare
    lengths = np.where(
        is_rare, 1, np.searchsorted(classes, classes, side="right") - starts
    )

    shards = (anchors >> CODE_HASH_BITS) % n_shards
    selected = np.flatnonzero((lengths > 0) & ~np.isin(anchors, skipped))
    selected = selected[
        np.argsort(shards[selected] << 32 | anchors[selected] & 0xFFFFFFFF)
    ]
    sets = _with_columns(
        sets,
        ["anchors", "bits", "n_rare", "n_classes", "n_words"],
        bitmap=_build_bitmaps(sets),
    )
    for rows in filter(
        len, np.split(selected, np.flatnonzero(np.diff(shards[selected])) + 1)
    ):
        suffixes = _split_by_lengths(
            _split_codes(codes[_spans(starts[rows], lengths[rows])]), lengths[rows]
        )
        yield shards[rows[0]], _with_columns(
            sets.take(set_rows[rows]), [], anchor=anchors[rows], codes=suffixes
        )


def _compress_batch(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _decompress_batches(payloads: pa.Array | pa.ChunkedArray) -> Batches:
    """Lazily deserialise batches written by `_compress_batch`."""
    return (
        pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
        for payload in payloads
    )


def packed_bundles(batches: Batches, n_shards: int, skipped: np.ndarray) -> Batches:
    """Convert sets to rows of a ``shard`` and its compressed ``bundles``, excluding `skipped` anchors."""
    buffer, n_buffered = [], 0
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        buffer = [*buffer, batch]
        n_buffered = n_buffered + len(batch["anchors"].flatten())
        if next_batch is None or n_buffered >= PACKED_BUNDLES:
            shards, payloads = [], []
            for shard, bundles in _bundles_by_shard(
                pa.concat_batches(buffer), n_shards, skipped
            ):
                shards.append(shard)
                payloads.append(_compress_batch(bundles))
            if shards:
                yield pa.record_batch(
                    {"shard": pa.array(shards, pa.int32()), "bundles": payloads}
                )
            buffer, n_buffered = [], 0


def _explode_by_level(
    bundles: pa.RecordBatch, ratio: Fraction, floors: np.ndarray, words: np.ndarray
) -> pa.RecordBatch:
    """Explode each bundle into a row per ``level`` that a smaller match can have, adding its prefix depths."""
    sizes = bundles["size"].to_numpy().astype(np.int64)
    min_sizes = -(-sizes * ratio.numerator // ratio.denominator)
    min_level, max_level = (
        np.searchsorted(floors, size, side="right") - 1 for size in (min_sizes, sizes)
    )
    rows = np.repeat(np.arange(len(sizes)), max_level - min_level + 1)
    levels = _spans(min_level, max_level - min_level + 1)

    def compute_depths(other_sizes: np.ndarray) -> np.ndarray:
        min_overlap = -(
            -(sizes[rows] + other_sizes)
            * ratio.numerator
            // (ratio.numerator + ratio.denominator)
        )
        return sizes[rows] - min_overlap + (2 << levels)

    return _with_columns(
        bundles.take(rows),
        [],
        level=levels.astype(np.int32),
        n_words=words[levels],
        depth=compute_depths(np.maximum(min_sizes[rows], floors[levels])),
        own_depth=np.where(levels == max_level[rows], compute_depths(sizes[rows]), 0),
    )


def match_packed(
    batches: Batches,
    ratio: Fraction,
    carried: list[str],
    floors: np.ndarray,
    words: np.ndarray,
) -> Batches:
    """Run `match_bundles` on the output of `packed_bundles`, which must be sorted by shard.

    `floors` holds the minimum set size at each level, and `words` the level's bitmap width.
    """
    for batch in _rebatch_by_key(batches, "shard"):
        splits = np.flatnonzero(np.diff(batch["shard"].to_numpy())) + 1
        for start, end in pairwise([0, *splits.tolist(), len(batch)]):
            decompressed = _decompress_batches(batch["bundles"][start:end])
            decoded = (
                _with_columns(encoded, [], codes=_merge_codes(encoded["codes"]))
                for encoded in decompressed
            )
            bundles = pa.concat_batches(list(decoded))
            by_anchor = np.argsort(bundles["anchor"].to_numpy())
            chunks = np.array_split(by_anchor, len(bundles) // MATCH_BUNDLES + 1)
            by_level = (
                _explode_by_level(bundles.take(chunk), ratio, floors, words)
                for chunk in chunks
            )
            yield from match_bundles(by_level, ratio, carried)


def gram_sums(batches: Batches) -> Batches:
    """Yield the flattened Gram matrix of each batch's ``vector`` column."""
    for batch in batches:
        vectors = to_matrix(batch["vector"]).astype(np.float64)
        yield pa.RecordBatch.from_pydict(
            {"sums": _to_list_array([(vectors.T @ vectors).ravel()], pa.float64())}
        )


def build_vector_table(ids: pa.ChunkedArray, vectors: pa.ChunkedArray) -> VectorTable:
    """Build a lookup table, sorted by id, from columns of unique ids and their vectors."""
    ids = ids.to_numpy()
    order = np.argsort(ids)
    return ids[order], (
        to_matrix(vectors.combine_chunks())[order] if len(ids) else np.empty((0, 0))
    )


def _ranks(values: pa.Array) -> tuple[np.ndarray, int]:
    """Return each value's zero-based dense rank and the distinct count, treating null as a value."""
    encoded = values.dictionary_encode(null_encoding="encode")
    ranks = pc.rank(encoded.dictionary).to_numpy().astype(np.int64) - 1
    return ranks.take(encoded.indices.to_numpy()), len(ranks)


def gathered_links(batches: Batches, row: list[str], listed: list[str]) -> Batches:
    """Group a partition's links by the `row` columns into lists sorted by the first `listed` column."""
    if not (batches := list(filter(len, batches))):
        return
    links = pa.concat_batches(batches)
    group_ids = 0
    n_groups = 1
    for name in row:
        ranks, n_ranks = _ranks(links[name])
        group_ids = group_ids * n_ranks + ranks
        n_groups = n_groups * n_ranks
        if n_groups > len(links):
            group_ids, n_groups = _ranks(pa.array(group_ids))
    ranks, n_ranks = _ranks(links[listed[0]])
    order, lengths = np.argsort(group_ids * n_ranks + ranks), np.bincount(group_ids)
    lengths = lengths[lengths > 0]
    lists = {
        name: _split_by_lengths(links[name].take(order), lengths) for name in listed
    }
    yield _with_columns(links.take(order[lengths.cumsum() - 1]), listed, **lists)


def run_in_block(
    kernel: Callable, schema: pa.Schema, links: pa.Table, routed: pa.Table
) -> pa.Table:
    """Apply a kernel to the rows of one ``block``, with the ids and vectors that were routed to it."""
    table = build_vector_table(*routed.drop_columns("block").columns)
    results = list(kernel(links.drop_columns("block").to_batches(), table))
    # Spark rejects non-nullable nested fields where the schema declares them nullable.
    return (
        pa.Table.from_batches(results).cast(schema) if results else schema.empty_table()
    )


def _iter_observations(batch: pa.RecordBatch, table: VectorTable) -> Iterator[tuple]:
    """Yield each slice of equal-length rows with its stacked label vectors, weights and targets."""
    (weights, offsets), (targets, _), (ids, vectors) = (
        _flatten_lists(batch["weights"]),
        _flatten_lists(batch["targets"]),
        table,
    )
    labels = _flatten_lists(batch["labels"])[0]
    lengths = np.diff(offsets)
    slots = labels if ids is None else np.searchsorted(ids, labels)
    splits = (
        np.flatnonzero(
            np.diff(lengths) | np.diff(offsets[:-1] * vectors.shape[1] // STACK_CELLS)
        )
        + 1
    )
    for start, end in pairwise([0, *splits.tolist(), len(batch)]):
        cells = slice(offsets[start], offsets[end])
        shape = (end - start, lengths[start])
        features = vectors.take(slots[cells].reshape(shape), axis=0).astype(np.float64)
        yield slice(start, end), features, weights[cells].reshape(shape), targets[
            cells
        ].reshape(shape)


def _packed_indices(rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices stored in ``sums``: the symmetric matrix's lower triangle and the right-hand side."""
    return np.tril_indices(rank + 1, m=rank)


def _normal_sums(
    batch: pa.RecordBatch, table: VectorTable | None, rank: int, ridge_per_row: float
) -> np.ndarray:
    """Build each row's normal equations: `rank` matrix rows followed by the right-hand side."""
    if "sums" in batch.schema.names:
        (rows, columns), sums = _packed_indices(rank), np.empty(
            (len(batch), rank + 1, rank + 1)
        )
        sums[:, rows, columns] = sums[:, columns, rows] = to_matrix(batch["sums"])
        return sums[:, :, :rank]
    sums = np.empty((len(batch), rank + 1, rank))
    for rows, features, weights, targets in _iter_observations(batch, table):
        np.matmul((features * weights[..., None]).mT, features, out=sums[rows, :rank])
        np.matmul(targets[:, None], features, out=sums[rows, rank:])
    diagonal = np.arange(rank)
    sums[:, diagonal, diagonal] += (
        ridge_per_row * batch["weights"].value_lengths().to_numpy()[:, None]
    )
    return sums


def _blocks(batches: Batches, rank: int) -> Batches:
    """Split batches into blocks with a bounded number of systems, keeping equal-length rows adjacent."""
    step = max(SYSTEM_CELLS // rank**2, 1)
    for batch in batches:
        if "labels" in batch.schema.names:
            batch = batch.take(
                np.argsort(batch["labels"].value_lengths().to_numpy(), kind="stable")
            )
        yield from (batch[start : start + step] for start in range(0, len(batch), step))


def partial_systems(
    batches: Batches, table: VectorTable, prior: np.ndarray, ridge_per_row: float
) -> Batches:
    """Replace each row's observations with partial ``sums`` of its key's normal equations."""
    for block in _blocks(batches, len(prior)):
        sums = _normal_sums(block, table, len(prior), ridge_per_row)[
            :, *_packed_indices(len(prior))
        ]
        yield _with_columns(
            block, _SYSTEM_COLUMNS, sums=_to_list_array(sums, pa.float64())
        )


def added_up(batches: Batches) -> Batches:
    """Aggregate ``sums`` element-wise over consecutive rows with the same key."""
    buffer = []
    for batch in filter(len, batches):
        keys, sums = pa.concat_batches([*buffer, batch]).columns
        group_starts = np.flatnonzero(
            np.append(True, keys.to_numpy()[1:] != keys.to_numpy()[:-1])
        )
        totals = _to_list_array(
            np.add.reduceat(to_matrix(sums), group_starts), pa.float64()
        )
        totals = pa.record_batch([keys.take(group_starts), totals], schema=batch.schema)
        if len(totals) > 1:
            yield totals[:-1]
        buffer = [totals[-1:]]
    yield from buffer


def solve_systems(
    batches: Batches,
    table: VectorTable | None,
    prior: np.ndarray,
    ridge_per_row: float,
    nonnegative: bool,
) -> Batches:
    """Replace each row's observations, or its aggregated ``sums``, with the least-squares ``solution``."""
    rank = len(prior)
    for block in _blocks(batches, rank):
        sums = _normal_sums(block, table, rank, ridge_per_row)
        solve = solve_nonnegative if nonnegative else _solve
        solutions = solve(sums[:, :rank] + prior, sums[:, rank]).astype(np.float32)
        lists = _split_by_lengths(solutions.ravel(), np.full(len(block), rank))
        yield _with_columns(block, _SYSTEM_COLUMNS, solution=lists)


def _solve(matrices: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.linalg.solve(matrices, targets[..., None])[..., 0]


def _group_free_columns(free: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group systems by their number of `free` variables, yielding each group's rows and free columns."""
    sizes = free.sum(axis=1)
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        yield rows[:, None], np.nonzero(free[rows])[1].reshape(-1, size)


def _iter_free_submatrices(
    matrices: np.ndarray, free: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each group from `_group_free_columns` with its submatrices."""
    for rows, columns in _group_free_columns(free):
        yield rows, columns, matrices[
            rows[..., None], columns[:, :, None], columns[:, None, :]
        ]


def _estimate_free_set(matrices: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Estimate which variables are positive by coordinate descent. Single precision is sufficient.

    The rows that one step reads are stored contiguously. Rows that are too short for a fast dot product
    are interleaved, so that loops vectorise across systems.
    """
    n, rank = targets.shape
    if rank < _DOT_LANES:
        buffer = np.zeros((rank + 1, rank, n), np.float32).mT
        dot = partial(np.einsum, "nj,nj->n")
    else:
        buffer = np.zeros((rank + 1, n, rank + -rank % _DOT_LANES), np.float32)
        dot = np.vecdot
    rows, estimate, (step, zeros) = (
        buffer[:rank],
        buffer[rank],
        np.zeros((2, n), np.float32),
    )
    with np.errstate(all="ignore"):
        for start in range(0, n, _TURNED_SYSTEMS):
            rows[:, start : start + _TURNED_SYSTEMS, :rank] = matrices[
                start : start + _TURNED_SYSTEMS
            ].swapaxes(0, 1)
        diagonals = np.einsum("ini->in", rows[:, :, :rank])
        steps = list(
            zip(
                rows, targets.T.astype(np.float32, order="C"), 1 / diagonals, estimate.T
            )
        )
        diagonals[:] = 0
        for row, target, scale, coordinate in steps * _GUESS_PASSES:
            np.subtract(target, dot(row, estimate, out=step), out=step)
            np.multiply(np.maximum(step, zeros, out=step), scale, out=coordinate)
    return np.ascontiguousarray(estimate[:, :rank] > 0)


def _solve_ldl_batched(augmented: np.ndarray) -> np.ndarray:
    """Solve positive definite systems, stacked along the last axis, by in-place LDL' factorisation.

    `augmented` holds the lower triangle of the matrix, with the right-hand side as an extra row.
    """
    size = augmented.shape[1]
    pivots = np.einsum("iin->in", augmented[:size])
    x = augmented[size]
    for j in range(size):
        augmented[j:, j] -= np.einsum(
            "ikn,kn->in", augmented[j:, :j], augmented[j, :j] / pivots[:j]
        )
        if not pivots[j].all():
            raise np.linalg.LinAlgError("Singular matrix")
    for j in reversed(range(size)):
        x[j] /= pivots[j]
        x[:j] -= augmented[j, :j] * x[j]
    return x


def _solve_free(
    matrices: np.ndarray, targets: np.ndarray, free: np.ndarray
) -> np.ndarray:
    """Solve systems for their `free` variables, with all others fixed at 0.

    Large inputs are batched by similar free-set size, which avoids one LAPACK call per system.
    """
    x = np.zeros_like(targets)
    sizes = free.sum(axis=1)
    if len(x) < _MANY_SYSTEMS:
        for rows, columns, submatrices in _iter_free_submatrices(matrices, free):
            x[rows, columns] = _solve(submatrices, targets[rows, columns])
        return x
    values = matrices.ravel()
    rank = x.shape[1]
    free_first = np.argsort(~free, axis=1, kind="stable")
    for rows in np.array_split(
        np.argsort(sizes, kind="stable"), len(x) // _SOLVED_SYSTEMS + 1
    ):
        size = sizes[rows[-1]]
        columns = free_first[rows, :size].T.copy()
        valid = np.arange(size)[:, None] < sizes[rows]
        starts = (rows * rank + columns) * rank
        augmented = np.empty((size + 1, size, len(rows)))
        for i in range(size):
            np.multiply(
                values.take(starts[i] + columns[: i + 1]),
                valid[i],
                out=augmented[i, : i + 1],
            )
        np.einsum("iin->in", augmented[:size])[~valid] = 1
        augmented[size] = targets[rows, columns] * valid
        x[rows, columns] = _solve_ldl_batched(augmented)
    return np.where(free, x, 0)


def _solve_block_pivoting(
    free: np.ndarray, targets: np.ndarray, solve_subproblem: Callable
) -> np.ndarray:
    """Run block principal pivoting (Kim and Park, 2011) from an initial estimate of the `free` set.

    `solve_subproblem` takes system indices and their free sets, and returns solutions and left-hand sides.
    """
    solutions = np.zeros_like(targets)
    tolerance = 1e-10 * np.abs(targets).max(axis=1, keepdims=True)
    pending = np.arange(len(targets))
    n_pivots = 0
    while len(pending):
        mask = free[pending]
        x, lhs = solve_subproblem(pending if n_pivots else slice(None), mask)
        violated = np.where(mask, x < 0, lhs - targets[pending] < -tolerance[pending])
        if n_pivots >= _BLOCK_PIVOTS:
            violated &= violated.cumsum(axis=1) == 1
        solutions[pending] = x
        free[pending] ^= violated
        pending = pending[violated.any(axis=1)]
        n_pivots += 1
    return solutions


def solve_nonnegative(matrices: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimise ``x'Ax / 2 - b'x`` over ``x >= 0`` for a stack of positive definite systems.

    Only the submatrices of the free variables are factorised.
    """

    def solve_subproblem(
        systems: np.ndarray | slice, free: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        a = matrices[systems]
        x = _solve_free(a, targets[systems], free)
        return x, (a @ x[..., None])[..., 0]

    return _solve_block_pivoting(
        _estimate_free_set(matrices, targets), targets, solve_subproblem
    )


def _estimate_free_set_from_links(
    features: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    ridges: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Estimate the free set by float32 projected gradient descent with Barzilai-Borwein (1988) step sizes."""
    with np.errstate(all="ignore"):
        inputs = weights[:, None], prior, ridges[:, None], targets
        weights, prior, ridges, targets = (array.astype(np.float32) for array in inputs)
        ridges = np.repeat(ridges, len(prior), axis=1)
        diagonals = (weights @ np.square(features))[:, 0] + prior.diagonal() + ridges
        estimate, residuals, scales, step_size = (
            np.zeros_like(targets),
            targets,
            1 / diagonals,
            np.float32(0.1),
        )
        for _ in range(_GUESS_STEPS):
            delta = np.maximum(residuals * scales * step_size, -estimate)
            data_term = ((features @ delta[..., None]).mT * weights) @ features
            grad_delta = data_term[:, 0] + delta @ prior + ridges * delta
            estimate, residuals = estimate + delta, residuals - grad_delta
            step_size = (
                np.vecdot(delta, grad_delta)
                / (np.vecdot(grad_delta * scales, grad_delta) + 1e-30)
            )[:, None]
    return estimate > 0


def _solve_from_links(
    features: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    ridges: np.ndarray,
    rhs_weights: np.ndarray,
) -> np.ndarray:
    """Solve the same problem as `solve_nonnegative` without materialising the full matrices.

    Here ``A = prior + ridge * I + sum(weight * f f')`` and ``b = sum(rhs_weight * f)``. A short history
    has fewer elements than its matrix, so only the submatrices of the free variables are built.
    """
    features_t = features.mT.astype(np.float64, order="C")
    targets = (features_t @ rhs_weights[..., None])[..., 0]

    def solve_subproblem(
        systems: np.ndarray | slice, free: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        f, w, ridge, b = (
            array[systems] for array in (features_t, weights, ridges, targets)
        )
        x = np.zeros_like(b)
        for rows, columns in _group_free_columns(free):
            f_free = f[rows, columns]
            submatrices = (f_free * w[rows]) @ f_free.mT + prior.take(
                columns[..., None] * len(prior) + columns[:, None]
            )
            np.einsum("nii->ni", submatrices)[:] += ridge[rows]
            x[rows, columns] = _solve(submatrices, b[rows, columns])
        return (
            x,
            x @ prior
            + ridge[:, None] * x
            + (f @ (x[:, None] @ f * w[:, None]).mT)[..., 0],
        )

    return _solve_block_pivoting(
        _estimate_free_set_from_links(features, weights, prior, ridges, targets),
        targets,
        solve_subproblem,
    )


class SweepParams(NamedTuple):
    """The model hyperparameters for one ALS sweep, and whether it is the last sweep."""

    rank: int
    reg: float
    alpha: float
    implicit: bool
    is_last: bool


def _pack_messages(receivers: list[int], sender: int, payloads) -> pa.Table:
    packed = pa.array(
        [pickle.dumps(payload, pickle.HIGHEST_PROTOCOL) for payload in payloads],
        pa.binary(),
    )
    senders = np.full(len(receivers), sender, np.int64)
    return pa.table(
        {
            "receiver": pa.array(receivers, pa.int64()),
            "sender": senders,
            "content": packed,
        }
    )


def _unpack_messages(messages: pa.Table | pa.RecordBatch) -> Iterator:
    """Yield message payloads sorted by sender, so that sums do not depend on arrival order."""
    for i in np.argsort(messages["sender"].to_numpy(), kind="stable").tolist():
        yield pickle.loads(messages["content"][i].as_buffer())


def _pack_sparse(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode vectors as a bitmask and their non-zero values, since non-negative factors are sparse."""
    is_nonzero = vectors.ravel() != 0
    return np.packbits(is_nonzero), vectors.ravel().take(np.flatnonzero(is_nonzero))


def _unpack_sparse(
    packed: tuple[np.ndarray, np.ndarray], out: np.ndarray
) -> np.ndarray:
    """Decode the result of `_pack_sparse` into `out`, which must be contiguous and zero-filled."""
    out.ravel()[np.flatnonzero(np.unpackbits(packed[0]).view(bool))] = packed[1]
    return out


def _indices_by_shard(ids: np.ndarray, n_shards: int) -> list[np.ndarray]:
    """Hash-partition `ids` and return each shard's indices in ascending order."""
    hashes = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    shards = (hashes * np.uint64(n_shards) >> np.uint64(32)).astype(np.int32)
    return np.split(
        np.argsort(shards, kind="stable"),
        np.bincount(shards, minlength=n_shards).cumsum()[:-1],
    )


def dealt_links(batches: Batches) -> Batches:
    """Partition links by ``block``, yielding rows of a block and a compressed batch of its ``links``."""
    buffer, n_buffered = [], 0
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        buffer = [*buffer, batch]
        n_buffered = n_buffered + len(batch)
        if next_batch is None or n_buffered >= DEALT_LINKS:
            links = pa.concat_batches(buffer)
            blocks = links["block"].dictionary_encode()
            codes = blocks.indices.to_numpy().astype(
                np.min_scalar_type(len(blocks.dictionary))
            )
            links = links.drop_columns("block").take(np.argsort(codes, kind="stable"))
            payloads = [
                _compress_batch(links[start:end])
                for start, end in pairwise([0, *np.bincount(codes).cumsum()])
            ]
            yield pa.record_batch({"block": blocks.dictionary, "links": payloads})
            buffer, n_buffered = [], 0


def packed_links(dealt: pa.Table, n_shards: int) -> pa.Table:
    """Serialise a block into one row: its labels by shard, then its unsplit and split keys with label indices.

    Each link from `dealt_links` has a key, a piece number (negative if unsplit), a label and a strength.
    """
    links = pa.concat_batches(list(_decompress_batches(dealt["links"])))
    links = links.rename_columns(["key", "piece", "label", "strength"])
    ranks = _ranks(links["label"])[0]
    labels = links["label"].to_numpy()
    unique_labels = np.empty(ranks.max() + 1, labels.dtype)
    unique_labels[ranks] = labels
    shard_indices = _indices_by_shard(unique_labels, n_shards)
    slots = np.empty(len(unique_labels), np.min_scalar_type(len(unique_labels)))
    slots[np.concatenate(shard_indices)] = np.arange(len(unique_labels))
    encoded = links["strength"].dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    unique_strengths = encoded.dictionary.to_numpy(zero_copy_only=False)

    pieces = links["piece"].to_numpy()
    rows = _ranks(links["key"])[0]
    if pieces.max() > 0:
        rows = _ranks(pa.array(rows * (pieces.max() + 2) + pieces))[0]
    by_row = np.argsort(rows * len(unique_labels) + ranks)
    lengths = np.bincount(rows)
    starts = lengths.cumsum() - lengths
    first_links = by_row[starts]
    keys = links["key"].take(first_links).to_numpy().astype(np.int64)
    order = np.lexsort((ranks[first_links], keys, lengths))
    is_unsplit = pieces[first_links] < 0
    parts = []
    for selected in (order[is_unsplit[order]], order[~is_unsplit[order]]):
        cells = by_row.take(_spans(starts[selected], lengths[selected]))
        parts.append(
            (
                keys[selected],
                lengths[selected],
                slots.take(ranks.take(cells)),
                unique_strengths,
                codes.take(cells),
            )
        )
    payload = pickle.dumps(
        ([unique_labels[indices] for indices in shard_indices], *parts),
        pickle.HIGHEST_PROTOCOL,
    )
    return pa.table({"block": dealt["block"][:1], "content": [payload]})


def build_vector_requests(batches: Batches, shards: list[int]) -> Batches:
    """For each block from `packed_links`, yield a message per shard listing the labels it needs from it."""
    for batch in batches:
        for block, (labels_by_shard, *_) in zip(
            sorted(batch["sender"].to_pylist()), _unpack_messages(batch)
        ):
            yield from _pack_messages(shards, block, labels_by_shard).to_batches()


def partition_vectors(batches: Batches, shards: list[int]) -> Batches:
    """Partition (id, vector) rows by shard, in the message format `solve_block` uses for unsplit keys."""
    for batch in filter(len, batches):
        ids, vectors = batch[0].to_numpy().astype(np.int64), to_matrix(batch[1])
        shard_indices = _indices_by_shard(ids, len(shards))
        payloads = (
            (ids[rows], _pack_sparse(vectors[rows]), ids[:0], None, None)
            for rows in shard_indices
        )
        yield from _pack_messages(shards, 0, payloads).to_batches()


def _solve_projected_cg(matrices: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Run projected conjugate gradient (Polyak, 1969) from 0 until convergence or a step below `_MIN_STEP`."""
    x = np.zeros_like(targets)
    direction = np.zeros_like(targets)
    is_running = np.ones(len(x), bool)
    last_norm = np.ones(len(x))
    last_bound_iteration = np.zeros(len(x))

    def line_search(
        search_dir: np.ndarray, residuals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        step = np.vecdot(search_dir, residuals) / (
            np.vecdot(search_dir, np.vecdot(matrices, search_dir[:, None])) + 1e-20
        )
        return step, (step >= _MIN_STEP) & (
            np.vecdot(search_dir, search_dir)
            >= np.maximum(1e-12 * np.vecdot(x, x), 1e-32)
        )

    for iteration in range(max(400, 20 * x.shape[1])):
        residuals = np.vecdot(matrices, x[:, None]) - targets
        gradient = np.where((residuals > 0) & (x == 0), 0, residuals)
        norm = np.maximum(np.vecdot(gradient, gradient), 1e-32)
        cg_direction = gradient + (norm / last_norm)[:, None] * direction
        (step, can_descend), (cg_step, use_cg) = line_search(
            gradient, residuals
        ), line_search(cg_direction, residuals)
        use_cg &= iteration > last_bound_iteration + 1
        is_running &= use_cg | can_descend
        if not is_running.any():
            break
        direction = (
            np.where(use_cg[:, None], cg_direction, gradient) * is_running[:, None]
        )
        last_norm = norm
        max_step = np.divide(
            x, direction, out=np.full_like(x, np.inf), where=direction > 0
        ).min(axis=1)
        delta = (
            np.minimum(np.where(use_cg, cg_step, step), max_step)[:, None] * direction
        )
        at_bound = delta > x * (1 - 1e-14)
        x[:], last_bound_iteration[at_bound.any(axis=1)] = (
            np.where(at_bound, 0, x - delta),
            iteration,
        )
    return x


def _solve_factors(
    sums: np.ndarray, prior: np.ndarray, params: SweepParams
) -> np.ndarray:
    """Solve the normal equations for the factors.

    Solutions are exact, except that implicit systems with a very large trace use projected
    conjugate gradient before the last sweep.
    """
    matrices = sums[:, : params.rank] + prior
    targets = sums[:, params.rank].copy()
    if not params.implicit:
        return _solve(matrices, targets).astype(np.float32)
    solutions = solve_nonnegative(matrices, targets)
    if (
        not params.is_last
        and (has_large_trace := np.einsum("nii->n", matrices) * _MIN_STEP > 1).any()
    ):
        solutions[has_large_trace] = _solve_projected_cg(
            matrices[has_large_trace], targets[has_large_trace]
        )
    return solutions.astype(np.float32)


def _build_normal_equations(
    packed_rows: tuple, vectors: np.ndarray, params: SweepParams
) -> Iterator[np.ndarray]:
    """Yield the normal equations of packed rows in batches of bounded size."""
    _, lengths, slots, unique_strengths, codes = packed_rows
    offsets = np.append(0, lengths.cumsum())
    step = max(SYSTEM_CELLS // params.rank**2, 1)
    for start in range(0, len(lengths), step):
        cells = slice(offsets[start], offsets[min(start + step, len(lengths))])
        strengths = unique_strengths.take(codes[cells])
        weights = (
            params.alpha * strengths if params.implicit else np.ones_like(strengths)
        )
        columns = slots[cells], weights, 1 + weights if params.implicit else strengths
        batch = pa.record_batch(
            [
                _split_by_lengths(column, lengths[start : start + step])
                for column in columns
            ],
            _SYSTEM_COLUMNS[:3],
        )
        yield _normal_sums(batch, (None, vectors), params.rank, params.reg)


def _solve_unsplit_keys(
    packed_rows: tuple, vectors: np.ndarray, prior: np.ndarray, params: SweepParams
) -> np.ndarray:
    """Solve for the factors of unsplit keys, which must be sorted by history length.

    Short histories are solved directly from their links.
    """
    keys, lengths, slots, unique_strengths, codes = packed_rows
    starts = lengths.cumsum() - lengths
    factors = np.empty((len(keys), params.rank), np.float32)
    is_short = (lengths <= SHORT_LINKS * params.rank) & (
        params.implicit and params.rank >= SHORT_RANK
    )
    splits = np.flatnonzero(np.diff(starts[is_short] * params.rank // SHORT_CELLS)) + 1
    for rows in filter(len, np.split(np.flatnonzero(is_short), splits)):
        positions = np.arange(lengths[rows[-1]])
        ridges = params.reg * lengths[rows]
        valid = positions < lengths[rows, None]
        cells = starts[rows, None] + positions * valid
        features = vectors.take(slots[cells], axis=0)
        weights = params.alpha * unique_strengths.take(codes[cells]) * valid
        factors[rows] = _solve_from_links(
            features, weights, prior, ridges, weights + valid
        )
        # Fall back to `_solve_factors` for systems whose trace may exceed its threshold.
        traces = (
            np.vecdot(weights, np.vecdot(features, features))
            + prior.trace()
            + params.rank * ridges
        )
        is_short[rows] = params.is_last | (traces * _MIN_STEP * LENGTH_MARGIN < 1)
    remaining = np.flatnonzero(~is_short)
    cells = _spans(starts[remaining], lengths[remaining])
    sums = _build_normal_equations(
        (
            keys[remaining],
            lengths[remaining],
            slots[cells],
            unique_strengths,
            codes[cells],
        ),
        vectors,
        params,
    )
    factors[remaining] = np.concatenate(
        [factors[:0], *(_solve_factors(chunk, prior, params) for chunk in sums)]
    )
    return factors


def solve_block(
    links: pa.Table,
    messages: pa.Table,
    params: SweepParams,
    shards: list[int],
    first: int,
) -> pa.Table:
    """Return a message per shard with the factors of unsplit keys and the partial sums of split keys.

    The inputs come from `packed_links` and `send_vectors`. The `first` block also sends the shards
    the prior, which is the term that all equations share.
    """
    [(labels_by_shard, unsplit, split)], rank = _unpack_messages(links), params.rank
    offsets = np.cumsum([0, *map(len, labels_by_shard)])
    lower = np.tril_indices(rank)
    vectors = np.zeros((offsets[-1], rank), np.float32)
    prior = np.zeros((rank, rank))
    for (start, end), (packed, gram) in zip(
        pairwise(offsets), _unpack_messages(messages), strict=True
    ):
        _unpack_sparse(packed, vectors[start:end])
        prior[lower] += gram
    prior += np.tril(prior, -1).T

    factors = _solve_unsplit_keys(unsplit, vectors, prior, params)
    cells = np.ravel_multi_index(_packed_indices(rank), (rank + 1, rank))
    sums = [
        chunk.reshape(len(chunk), -1).take(cells, axis=1)
        for chunk in _build_normal_equations(split, vectors, params)
    ]
    sums = np.concatenate([np.empty((0, len(cells))), *sums])
    block = links["receiver"][0].as_py()
    shared_prior = prior if block == first else None
    payloads = (
        (
            unsplit[0][unsplit_rows],
            _pack_sparse(factors[unsplit_rows]),
            split[0][split_rows],
            sums[split_rows],
            shared_prior,
        )
        for unsplit_rows, split_rows in zip(
            _indices_by_shard(unsplit[0], len(shards)),
            _indices_by_shard(split[0], len(shards)),
        )
    )
    return _pack_messages(shards, block, payloads)


def _assemble_shard_vectors(messages: pa.Table, params: SweepParams) -> VectorTable:
    """Build a shard's vector table from the received factors, solving split keys from their partial sums."""
    rank, totals, prior = params.rank, {}, None
    ids = [np.empty(0, np.int64)]
    vectors = [np.empty((0, rank), np.float32)]
    for unsplit_keys, packed, split_keys, sums, shared_prior in _unpack_messages(
        messages
    ):
        ids.append(unsplit_keys)
        vectors.append(
            _unpack_sparse(packed, np.zeros((len(unsplit_keys), rank), np.float32))
        )
        for i, key in enumerate(split_keys.tolist()):
            totals[key] = totals.get(key, 0) + sums[i]
        prior = prior if shared_prior is None else shared_prior
    for block in _blocks(
        [pa.record_batch({"sums": _to_list_array(totals.values(), pa.float64())})], rank
    ):
        vectors.append(
            _solve_factors(_normal_sums(block, None, rank, params.reg), prior, params)
        )
    ids = np.concatenate([*ids, np.fromiter(totals, np.int64)])
    order = np.argsort(ids)
    return ids[order], np.concatenate(vectors)[order]


def send_vectors(
    requests: pa.Table, messages: pa.Table, params: SweepParams
) -> pa.Table:
    """Return a message per block with the vectors it requested and this shard's partial Gram matrix."""
    ids, vectors = _assemble_shard_vectors(messages, params)
    gram_vectors = (vectors if params.implicit else vectors[:0]).astype(np.float64)
    gram = (gram_vectors.T @ gram_vectors)[np.tril_indices(params.rank)]
    requested = (
        vectors.take(np.searchsorted(ids, labels), axis=0)
        for labels in _unpack_messages(requests)
    )
    blocks = sorted(requests["sender"].to_pylist())
    shard = requests["receiver"][0].as_py()
    return _pack_messages(
        blocks,
        shard,
        ((_pack_sparse(block_vectors), gram) for block_vectors in requested),
    )


def build_factor_rows(messages: pa.Table, params: SweepParams, key: str) -> pa.Table:
    """Return a row for each `key` in a shard with its ``factors``."""
    ids, vectors = _assemble_shard_vectors(messages, params)
    return pa.table(
        {
            key: ids,
            "factors": _split_by_lengths(
                vectors.ravel(), np.full(len(ids), params.rank)
            ),
        }
    )


def _solve_candidate_systems(
    block: pa.RecordBatch,
    table: VectorTable,
    systems: np.ndarray,
    candidate_mask: np.ndarray,
) -> np.ndarray:
    """Solve each row's system, restricted to its positive ``factors``, for each candidate's vector."""
    solutions, (ids, vectors) = (
        np.zeros((*candidate_mask.shape, systems.shape[1])),
        table,
    )
    if "candidates" in block.schema.names:
        solutions[candidate_mask] = to_matrix(block["candidates"].flatten())
    else:
        solutions[candidate_mask] = vectors[
            np.searchsorted(ids, block["offers"].flatten().field("movie_id").to_numpy())
        ]
    free = to_matrix(block["factors"]) > 0
    for rows, columns, submatrices in _iter_free_submatrices(systems, free):
        solutions.mT[rows, columns] = np.linalg.solve(
            submatrices, solutions.mT[rows, columns]
        )
    return np.where(free[:, None], solutions, 0)


def explain_scores(
    batches: Batches,
    table: VectorTable,
    prior: np.ndarray,
    ridge_per_row: float,
    k: int,
) -> Batches:
    """Decompose the score of each candidate in a row's ``offers`` into one contribution per observation.

    A solution is linear in its targets once its set of positive ``factors`` is fixed. Candidate
    vectors are read from the ``candidates`` column if present; otherwise `table` must contain them all.
    Yields the top `k` ``contributions`` per candidate and their labels (``because_of``).
    """
    rank = len(prior)
    for block in _blocks(batches, rank):
        n_candidates, (labels, offsets) = block[
            "offers"
        ].value_lengths().to_numpy(), _flatten_lists(block["labels"])
        candidate_mask = np.arange(n_candidates.max()) < n_candidates[:, None]
        systems = _normal_sums(block, table, rank, ridge_per_row)[:, :rank] + prior
        solutions = _solve_candidate_systems(block, table, systems, candidate_mask)
        results = []
        for rows, features, _, targets in _iter_observations(block, table):
            terms = (solutions[rows] @ features.mT * targets[:, None])[
                candidate_mask[rows]
            ]
            top_k = np.argsort(-terms, axis=1, kind="stable")[:, :k]
            starts = np.repeat(offsets[rows], n_candidates[rows])[:, None]
            results.append(
                (
                    labels[starts + top_k].ravel(),
                    np.take_along_axis(terms, top_k, axis=1).ravel(),
                )
            )
        n_reasons = np.repeat(np.minimum(np.diff(offsets), k), n_candidates)
        reasons, contributions = map(np.concatenate, zip(*results))
        yield _with_columns(
            block,
            ["factors", "candidates", *_SYSTEM_COLUMNS],
            because_of=_split_by_lengths(
                _split_by_lengths(reasons.astype(np.int64), n_reasons), n_candidates
            ),
            contributions=_split_by_lengths(
                _split_by_lengths(contributions, n_reasons), n_candidates
            ),
        )


def _pivot_source_ranks(
    ranked_lists: pa.RecordBatch, n_sources: int
) -> tuple[np.ndarray, ...]:
    """Return each candidate's user row index, movie id, label and rank in each ``source`` (0 if absent).

    The input must be sorted by user; the output is sorted by user and movie. A negative source holds the labels.
    """
    (movies, offsets), users = (
        _flatten_lists(ranked_lists["movie_ids"]),
        ranked_lists["user_id"].to_numpy(),
    )
    rows = np.repeat(np.arange(len(ranked_lists)), np.diff(offsets))
    ids, slots = np.unique(movies, return_inverse=True)
    pair_keys, candidates = np.unique(
        np.searchsorted(users, users)[rows] * len(ids) + slots, return_inverse=True
    )
    missing_rank = len(movies) + 1
    ranks = np.full((n_sources + 1) * len(pair_keys), missing_rank)
    cells = (ranked_lists["source"].to_numpy().astype(np.int64)[rows] + 1) * len(
        pair_keys
    ) + candidates
    np.minimum.at(ranks, cells, np.arange(1, missing_rank) - offsets[rows])
    ranks = np.where(ranks < missing_rank, ranks, 0).reshape(
        n_sources + 1, len(pair_keys)
    )
    is_ranked = ranks[1:].any(axis=0)
    rows, slots = np.divmod(pair_keys[is_ranked], len(ids))
    return rows, ids[slots], ranks[0, is_ranked] > 0, ranks[1:, is_ranked]


def placed_candidates(batches: Batches, names: list[str]) -> Batches:
    """Yield a row per user and candidate movie with its ``label`` and rank in each list (null if absent)."""
    for batch in _rebatch_by_key(batches, "user_id"):
        _, _, labels, ranks = _pivot_source_ranks(batch, len(names))
        columns = (
            pa.array(source_ranks.astype(np.int32), mask=source_ranks == 0)
            for source_ranks in ranks
        )
        yield pa.record_batch(
            [labels.astype(np.int32), *columns], names=["label", *names]
        )


def blended_lists(
    batches: Batches, intercept: float, weights: list[float], k: int
) -> Batches:
    """Yield each user's top `k` unlabelled candidates by logistic ``scores``, lower ids first on ties.

    `weights` holds the coefficients for membership in each list, then for the log-scaled rank in each.
    """
    for batch in _rebatch_by_key(batches, "user_id"):
        rows, movies, labels, ranks = _pivot_source_ranks(batch, len(weights) // 2)
        rows, movies, ranks = rows[~labels], movies[~labels], ranks[:, ~labels]
        rank_features = np.append(
            0, np.log((k + 1) / np.arange(1, ranks.max(initial=0) + 1))
        )[ranks]
        log_odds = sum(
            (
                weight * feature
                for weight, feature in zip(weights, [*(ranks > 0), *rank_features])
            ),
            intercept,
        )
        scores = 1 / (1 + np.exp(-log_odds))
        user_rows, sizes = np.unique(rows, return_counts=True)
        top_k = _top_k_indices(
            np.repeat(np.arange(len(sizes)), sizes), movies, scores, k
        )
        columns = (
            _split_by_lengths(values[top_k], np.minimum(sizes, k))
            for values in (movies, scores)
        )
        yield pa.record_batch(
            [batch["user_id"].take(user_rows), *columns],
            ["user_id", "movie_ids", "scores"],
        )


def bootstrap_means(
    batches: Batches, n_resamples: int, confidence: float, seed: int
) -> Batches:
    """Replace each histogram (``values, counts``) with a percentile bootstrap interval for its mean."""
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
    for batch in batches:
        (values, offsets), (counts, _) = _flatten_lists(
            batch["values"]
        ), _flatten_lists(batch["counts"])
        intervals = []
        for start, end in pairwise(offsets):
            n = counts[start:end].sum()
            draws = np.random.default_rng(seed).multinomial(
                n, counts[start:end] / n, n_resamples
            )
            intervals.append(np.quantile(draws @ values[start:end] / n, quantiles))
        low, high = np.transpose(intervals)
        yield _with_columns(
            batch, ["values", "counts"], ci_low=pa.array(low), ci_high=pa.array(high)
        )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
