"""Linear support vector machines on hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelkin.defaults import SEED
from reelkin.llm.kernels import characters
from reelkin.llm.kernels.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from reelkin.llm.kernels.sections import SECTION_BYTES, split_sections

# Each n-gram order has its own 2 ** ORDER_BITS hash buckets.
LONGEST_GRAM = 4
ORDER_BITS = 14
N_FEATURES = LONGEST_GRAM << ORDER_BITS

_GOLDEN = np.uint32(0x9E3779B1)


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def stacked(cls, matrices: tuple[SparseRows, ...]) -> SparseRows:
        """Stack several matrices vertically."""
        columns, values, offsets = zip(*matrices)
        row_nnz = np.concatenate([np.diff(row_offsets) for row_offsets in offsets])
        return cls(
            np.concatenate(columns), np.concatenate(values), lengths_to_offsets(row_nnz)
        )

    def take(self, row_mask: np.ndarray) -> SparseRows:
        """Select the rows where `row_mask` is true."""
        row_nnz = np.diff(self.offsets)
        mask = np.repeat(row_mask, row_nnz)
        return SparseRows(
            self.columns[mask],
            self.values[mask],
            np.append(0, row_nnz[row_mask].cumsum()),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights.take(self.columns) * self.values, self.offsets)


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letters, with one zero before, between and after words, and each text's offset."""
    code_points, offsets = characters.code_points(texts)
    boundaries = np.repeat(offsets, 2)[1:-1]
    folded = np.insert(
        characters.folding(keep_numbers=False).take(code_points), boundaries, 0
    )
    offsets = offsets + 2 * np.arange(len(offsets))
    is_redundant = folded == 0
    is_redundant[1:] &= is_redundant[:-1].copy()
    is_redundant[offsets[:-1]] = False
    return folded[~is_redundant], offsets - np.searchsorted(
        np.flatnonzero(is_redundant), offsets
    )


def _ngram_feature_indices(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram order, yield the hash bucket of the n-gram starting at each position."""
    hashes = np.zeros(len(letters), np.uint32)
    for order in range(LONGEST_GRAM):
        shifted = letters[order:]
        hashes[: len(shifted)] ^= shifted + np.uint32(1)
        hashes *= _GOLDEN
        yield hashes >> np.uint32(32 - ORDER_BITS)


def _featurize_long_text(text: pa.Array) -> Iterator[SparseRows]:
    """Featurize one long text in sections, overlapping them to count n-grams that span a boundary."""
    counts = np.zeros((LONGEST_GRAM, 1 << ORDER_BITS), np.int64)
    overlap = np.empty(0, np.uint32)
    for letters, _ in map(_normalize_letters, split_sections(text)):
        if len(letters) > 1:
            letters = np.concatenate([overlap[:-1], letters])
            for order, buckets in enumerate(_ngram_feature_indices(letters)):
                new_buckets = buckets[
                    max(len(overlap) - order, 0) : len(letters) - order
                ]
                counts[order] += np.bincount(new_buckets, minlength=1 << ORDER_BITS)
            overlap = letters[1 - LONGEST_GRAM :]
    for order, histogram in enumerate(counts):
        buckets = np.flatnonzero(histogram)
        values = np.sqrt(
            histogram[buckets].astype(np.float32)
            / np.float32(histogram.sum() * LONGEST_GRAM)
        )
        yield SparseRows(
            buckets | order << ORDER_BITS, values, np.array([0, len(buckets)])
        )


def _featurize_batch(texts: pa.Array) -> Iterator[SparseRows]:
    letters, offsets = _normalize_letters(texts)
    sizes = np.diff(offsets)
    row_keys = offsets_to_segment_ids(
        offsets, np.uint32 if len(texts) < 1 << 32 - ORDER_BITS else np.uint64
    )
    row_keys <<= ORDER_BITS
    sentinel = row_keys.dtype.type(len(texts) << ORDER_BITS)
    row_keys[offsets[:-1][sizes == 1]] = sentinel
    for order, buckets in enumerate(_ngram_feature_indices(letters)):
        keys = np.sort(row_keys | buckets)
        keys = keys[: np.searchsorted(keys, sentinel)]
        group_starts = np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1]))
        counts = np.diff(group_starts, append=len(keys)).astype(np.float32)
        keys = keys.take(group_starts)
        row_offsets = np.searchsorted(
            keys, np.arange(len(texts) + 1, dtype=keys.dtype) << ORDER_BITS
        )
        totals = np.repeat(
            ((sizes - order) * LONGEST_GRAM).astype(np.float32), np.diff(row_offsets)
        )
        columns = (keys & (1 << ORDER_BITS) - 1 | order << ORDER_BITS).astype(np.int64)
        yield SparseRows(columns, np.sqrt(counts / totals), row_offsets)
        # Mask positions where an n-gram of the next order would extend into the next text.
        row_keys[(offsets[1:] - order - 1)[sizes > order]] = sentinel


def gram_features(texts: pa.Array) -> Iterator[SparseRows]:
    """For each n-gram order, yield the square roots of the n-gram frequencies in each full text.

    A text's combined feature vector has an L2 norm of at most 1. A text without letters has no entries.
    Working memory does not grow with text length.
    """
    is_long = np.diff(flatten_bytes(texts)[1]) > SECTION_BYTES
    if not is_long.any():
        return _featurize_batch(texts)
    boundaries = np.flatnonzero(np.append(True, is_long) | np.append(is_long, True))
    parts = (
        (
            _featurize_long_text(texts[start:end])
            if is_long[start]
            else _featurize_batch(texts[start:end])
        )
        for start, end in pairwise(boundaries)
    )
    return map(SparseRows.stacked, zip(*parts))


def fit_svm(
    features: SparseRows, labels: np.ndarray, cost: float, epochs: int
) -> np.ndarray:
    """Fit linear SVM weights to +1/-1 `labels` with squared hinge loss and balanced class weights.

    Uses dual coordinate descent (Hsieh et al., 2008).
    """
    weights = np.zeros(N_FEATURES, np.float32)
    duals = [0.0] * len(labels)
    class_fractions = np.where(labels > 0, np.mean(labels > 0), np.mean(labels < 0))
    ridge_terms = class_fractions / cost
    hessian_diag = (
        segment_sums(features.values**2, features.offsets) + ridge_terms
    ).tolist()
    signed_values = features.values * np.repeat(
        labels.astype(np.float32), np.diff(features.offsets)
    )
    columns, values = (
        np.split(flat, features.offsets[1:-1])
        for flat in (features.columns, signed_values)
    )
    ridge_terms = ridge_terms.tolist()
    rng = np.random.default_rng(SEED)
    for _ in range(epochs):
        for row in rng.permutation(len(labels)).tolist():
            row_weights = weights.take(columns[row])
            gradient = (
                float(row_weights @ values[row]) - 1 + ridge_terms[row] * duals[row]
            )
            step = max(-duals[row], -gradient / hessian_diag[row])
            if step:
                duals[row] += step
                weights[columns[row]] = row_weights + step * values[row]
    return weights


def predict_one_vs_one(
    features: list[SparseRows], models: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's class by one-vs-one voting, and its minimum margin against the other classes.

    `models` holds the weights for each class pair in ``itertools.combinations`` order. A positive margin
    votes for the first class. Ties are broken by the larger minimum margin, then the lower class index.
    """
    n_rows = len(features[0].offsets) - 1
    votes = np.zeros((n_classes, n_rows))
    min_margins = np.full((n_classes, n_rows), np.inf)
    for pos_class, neg_class, weights in zip(*np.triu_indices(n_classes, 1), models):
        margins = sum(part.dot(weights) for part in features)
        for class_idx, class_margins in ((pos_class, margins), (neg_class, -margins)):
            votes[class_idx] += class_margins > 0
            np.minimum(
                min_margins[class_idx], class_margins, out=min_margins[class_idx]
            )
    predictions = np.where(votes == votes.max(axis=0), min_margins, -np.inf).argmax(
        axis=0
    )
    return predictions, min_margins[predictions, np.arange(n_rows)]
