"""Test that solving short histories directly from interactions gives the same factors as the full normal equations."""

import numpy as np
import pytest

from reelkin.functions import kernels


@pytest.mark.parametrize("is_last", [False, True])
def test_builds_full_normal_matrix_only_for_long_or_extreme_valued_histories(
    monkeypatch, is_last
):
    rng = np.random.default_rng(0)
    params = kernels.SweepParams(50, 0.1, 15.0, True, is_last)
    vectors = (rng.random((400, 50)) * (rng.random((400, 50)) < 0.3)).astype(np.float32)
    gram = vectors.T.astype(float) @ vectors
    lengths = np.array([*np.sort(rng.integers(1, 100, 600)), 101, 300])
    vector_indices = np.concatenate([rng.permutation(400)[:n] for n in lengths])
    rating_codes = np.append(3, rng.integers(0, 3, len(vector_indices) - 1))
    histories = (
        np.arange(len(lengths)),
        lengths,
        vector_indices,
        np.array([0.5, 3.0, 5.0, 1e6]),
        rating_codes,
    )
    normal_equations = kernels._build_normal_equations(histories, vectors, params)
    expected = np.concatenate(
        [kernels._solve_factors(sums, gram, params) for sums in normal_equations]
    )

    batch_sizes = []
    original_normal_sums = kernels._normal_sums
    monkeypatch.setattr(
        kernels,
        "_normal_sums",
        lambda *args: batch_sizes.append(len(args[0])) or original_normal_sums(*args),
    )
    interaction_messages = kernels._pack_messages(
        [0], 0, [([np.arange(400)], histories, tuple(array[:0] for array in histories))]
    )
    factor_messages = kernels._pack_messages(
        [0], 0, [(kernels._pack_sparse(vectors), gram[np.tril_indices(50)])]
    )
    actual = kernels.build_factor_rows(
        kernels.solve_block(interaction_messages, factor_messages, params, [0], 0),
        params,
        "user_id",
    )
    assert kernels.to_matrix(actual["factors"].combine_chunks()) == pytest.approx(
        expected, abs=1e-7
    )
    assert sum(batch_sizes) == (2 if is_last else 3)
