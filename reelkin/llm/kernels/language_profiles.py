"""Use mean n-gram frequency profiles to cluster related languages and detect text in no known language."""

from __future__ import annotations

import numpy as np

from reelkin.llm.kernels.linear_svm import N_FEATURES, SparseRows

# Additive smoothing for n-grams unseen in training, as a fraction of the uniform probability.
_UNSEEN_SMOOTHING = 0.01


def cluster_profiles(
    profiles: np.ndarray, known_families: list[list[int]]
) -> list[list[int]]:
    """Cluster the rows of `profiles` into families by average linkage, keeping `known_families` separate.

    Merging stops at the family count that minimizes the number of one-vs-one classifiers. No merge may
    produce a family larger than twice the mean size at that count.
    """
    n = len(profiles)
    assigned = {member for family in known_families for member in family}
    families = [
        *map(list, known_families),
        *([row] for row in range(n) if row not in assigned),
    ]
    n_target = max(1, round((n * n / 2) ** (1 / 3)))
    sqrt_profiles = np.sqrt(profiles)
    similarity = sqrt_profiles @ sqrt_profiles.T
    while len(families) > max(n_target, len(known_families)):
        sizes = np.array([len(family) for family in families])
        weights = (
            np.array([np.bincount(family, minlength=n) for family in families])
            / sizes[:, None]
        )
        can_merge = np.triu(sizes[:, None] + sizes <= 2 * n / n_target, 1)
        can_merge[:, : len(known_families)] = False
        if not can_merge.any():
            break
        i, j = divmod(
            np.where(can_merge, weights @ similarity @ weights.T, -1).argmax(),
            len(families),
        )
        families[i] += families.pop(j)
    return sorted(map(sorted, families))


def compute_ngram_weights(profiles: np.ndarray) -> np.ndarray:
    """Compute each language's n-gram log-likelihood ratios against a uniform distribution.

    Each profile is mixed equally with the mean of all profiles, since texts contain quotes and loanwords.
    """
    mixture = (profiles + profiles.sum(axis=0) / max(len(profiles), 1)) / 2
    return np.log(_UNSEEN_SMOOTHING + N_FEATURES * mixture).astype(np.float32)


def mean_log_likelihood_ratio(
    features: list[SparseRows], weights: np.ndarray
) -> np.ndarray:
    """Average one language's weights from `compute_ngram_weights` over each text's n-grams.

    The score is independent of text length.
    """
    return sum(part._replace(values=part.values**2).dot(weights) for part in features)
