"""Expressions for comparing sets and their MinHash signatures."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkin.defaults import NUM_HASHES, SIMILARITY_THRESHOLD

# Identifies the hash family used by `minhash`. Signatures are comparable only within one family.
HASH_FAMILY = "xxhash64(index, movie_id)"


def jaccard(n_common: str, size1: str, size2: str) -> Column:
    """Compute the Jaccard similarity of two sets from their sizes and the size of their intersection."""
    return F.expr(f"{n_common} / ({size1} + {size2} - {n_common})")


def intersection_size(set1: str, set2: str) -> Column:
    """Count the distinct values that two arrays have in common."""
    return F.expr(f"bigint(size(array_intersect({set1}, {set2})))")


def minhash(value: str, num_hashes: int = NUM_HASHES) -> Column:
    """Aggregate a group into a MinHash signature: the minimum of each of `num_hashes` fixed hash functions."""
    min_exprs = ", ".join(
        f"min(xxhash64({index}, bigint({value})))" for index in range(num_hashes)
    )
    return F.expr(f"array({min_exprs})")


def signature_agreement(signature1: str, signature2: str) -> Column:
    """Estimate Jaccard similarity as the fraction of positions at which two signatures match."""
    matches = (
        f"filter({signature1}, (value, position) -> value = {signature2}[position])"
    )
    return F.expr(f"size({matches}) / size({signature1})")


class Banding(NamedTuple):
    """LSH banding parameters: `n_bands` bands of `band_size` values from the start of a signature."""

    n_bands: int
    band_size: int

    @classmethod
    def for_threshold(
        cls, threshold: float = SIMILARITY_THRESHOLD, num_hashes: int = NUM_HASHES
    ) -> Banding:
        """Choose the banding whose collision curve is closest to a step function at `threshold`."""
        similarity = np.linspace(0, 1, 2001)
        step = similarity >= threshold
        candidates = (
            cls(n_bands, band_size)
            for band_size in range(1, num_hashes + 1)
            for n_bands in range(1, num_hashes // band_size + 1)
        )
        return min(
            candidates,
            key=lambda b: np.abs(collision_probability(similarity, *b) - step).sum(),
        )

    def buckets(self, signature: str) -> Column:
        """Return an array with one LSH bucket per band: a 64-bit hash of the band's index and values."""
        values = ", ".join(
            f"{signature}[band * {self.band_size} + {offset}]"
            for offset in range(self.band_size)
        )
        return F.expr(
            f"transform(sequence(0, {self.n_bands - 1}), band -> xxhash64(band, {values}))"
        )


def collision_probability(similarity, n_bands, band_size):
    """Return the probability that sets of this similarity share a bucket. Accepts scalars, arrays or columns."""
    return 1 - (1 - similarity**band_size) ** n_bands
