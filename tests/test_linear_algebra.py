"""Tests for top-k scoring and least squares against dense NumPy reference results."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from reelkin.functions import kernels
from reelkin.functions.kernels import solve_nonnegative
from reelkin.operators import scoring
from reelkin.operators.least_squares import gram_matrix, solve_per_key
from reelkin.operators.scoring import top_k_by_dot_product
from reelkin.sources.scratch import materialize
from tests.comparison import assert_same_rows, collect_rows

SMALL_NUMBERS = st.integers(-4, 4).map(float)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@settings(deadline=None, derandomize=True, database=None)
@given(
    arrays(float, (3, 4, 7), elements=SMALL_NUMBERS),
    arrays(float, (3, 7), elements=SMALL_NUMBERS),
)
def test_nonnegative_solutions_satisfy_kkt_conditions(features, targets):
    matrices = features.transpose(0, 2, 1) @ features + 0.01 * np.eye(7)
    solutions = solve_nonnegative(matrices, targets)
    gradients = np.einsum("nij,nj->ni", matrices, solutions) - targets
    assert (solutions >= 0).all()
    assert (gradients > -1e-6).all()
    assert np.abs(gradients[solutions > 0]).max(initial=0) < 1e-6


def test_top_k_matches_full_sort_with_ties_and_exclusions(spark, either_size):
    rng = np.random.default_rng(0)
    vectors = {
        2**40 - 7 * n: rng.integers(0, 3, 4).astype(float).tolist() for n in range(90)
    }
    exclusions = [
        None,
        [],
        [1, 2**50],
        list(vectors),
        list(vectors)[3:],
        list(vectors)[::2],
    ]
    queries = [
        (n, rng.integers(-1, 3, 4).astype(float).tolist(), exclusions[n % 6])
        for n in range(60)
    ]
    expected = []
    for user, vector, excluded in queries:
        scores = {
            m: float(np.dot(vector, v))
            for m, v in vectors.items()
            if m not in (excluded or [])
        }
        top_movies = sorted(scores, key=lambda movie: (-scores[movie], movie))[:5]
        expected.append((user, top_movies, [scores[movie] for movie in top_movies]))
    actual_df = top_k_by_dot_product(
        spark.createDataFrame(
            queries, "user_id long, vector array<double>, excluded array<long>"
        ),
        materialize(
            spark.createDataFrame(
                vectors.items(), "movie_id long, vector array<double>"
            )
        ),
        k=5,
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("decimals", [None, 0])
def test_norm_bucketed_top_k_matches_full_sort(monkeypatch, decimals):
    monkeypatch.setattr(kernels, "FIRST_TIER", 4)
    rng = np.random.default_rng(2)
    ids = rng.permutation(300)
    vectors = rng.integers(-1, 3, (300, 3)) / 2.0 ** rng.integers(0, 5, (300, 1))
    query_vectors = rng.integers(-1, 3, (200, 3)).astype(float)
    exclusions = [rng.permutation(300)[:n] for n in [0, 20, 297, 300] * 50]
    buckets = kernels.bucket_by_norm(
        *pa.table({"id": ids, "vector": list(vectors)}).columns
    )
    queries = pa.record_batch({"vector": list(query_vectors), "excluded": exclusions})
    actual = kernels.score_top_k_movies(queries, buckets, 7, decimals).to_pylist()
    for row, scores, excluded in zip(
        actual, query_vectors @ vectors.T, exclusions, strict=True
    ):
        order = np.lexsort(
            (ids, -scores if decimals is None else -scores.round(decimals))
        )
        top_indices = order[~np.isin(ids[order], excluded)][:7]
        assert row == {
            "movie_ids": ids[top_indices].tolist(),
            "scores": scores[top_indices].tolist(),
        }


def test_low_norm_buckets_are_pruned_before_scoring():
    movies = pa.table(
        {"id": range(50_000), "vector": [[1 / n, 2 / n] for n in range(1, 50_001)]}
    )
    head, *tail = kernels.bucket_by_norm(*movies.columns)
    tail_without_vectors = [(ids, None, max_norm) for ids, _, max_norm in tail]
    queries = pa.record_batch(
        {"vector": [[1.0, 0.0], [3.0, 4.0]], "excluded": [[1], None]}
    )
    actual = kernels.score_top_k_movies(queries, [head, *tail_without_vectors], 3, None)
    assert len(head[0]) < 1_000 and actual["movie_ids"].to_pylist() == [
        [0, 2, 3],
        [0, 1, 2],
    ]


def test_only_queries_needing_low_norm_vectors_search_all_blocks(spark, monkeypatch):
    captured_dfs = []
    search = scoring._search_in_blocks
    monkeypatch.setattr(scoring, "BLOCK_VALUES", 40)
    monkeypatch.setattr(
        scoring,
        "_search_in_blocks",
        lambda *args: captured_dfs.append(args[0]) or search(*args),
    )
    movies_df = materialize(
        spark.range(1, 100).selectExpr(
            "id AS movie_id", "array(1 / id, 1 / id) AS vector"
        )
    )
    queries_df = spark.range(30).selectExpr(
        "id AS user_id", "array(if(id = 0, -1D, 1D), 0D) AS vector"
    )
    seen_df = spark.range(1, 20).selectExpr("1L AS user_id", "id AS movie_id")
    actual_df = top_k_by_dot_product(queries_df, movies_df, 2, seen=seen_df).drop(
        "scores"
    )
    assert_same_rows(
        actual_df,
        [(0, [99, 98]), (1, [20, 21]), *((user, [1, 2]) for user in range(2, 30))],
    )
    assert_same_rows(captured_dfs[0].select("user_id"), [(0,), (1,)])


def test_solves_ridge_regression_per_key(spark, either_size):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 3))
    features_df = materialize(
        spark.createDataFrame(
            enumerate(vectors.tolist()), "movie_id long, features array<double>"
        )
    )
    problems = {size: rng.random((2, size)) for size in (1, 3, 40)}
    observations_df = spark.createDataFrame(
        [
            (size, n, *map(float, values[:, n]))
            for size, values in problems.items()
            for n in range(size)
        ],
        "user_id long, movie_id long, weight double, target double",
    )
    prior = gram_matrix(features_df, "features", 3)
    assert prior == pytest.approx(vectors.T @ vectors)
    solutions = dict(
        collect_rows(
            solve_per_key(
                observations_df, "user_id", features_df, prior, ridge_per_row=0.5
            )
        )
    )
    for size, (weights, targets) in problems.items():
        design_matrix = vectors[:size]
        system = (
            prior
            + design_matrix.T @ np.diag(weights) @ design_matrix
            + 0.5 * size * np.eye(3)
        )
        assert solutions[size] == pytest.approx(
            np.linalg.solve(system, design_matrix.T @ targets), rel=1e-5
        )


def test_sparse_solutions_avoid_factorising_full_systems(monkeypatch):
    rng = np.random.default_rng(3)
    features = rng.normal(size=(50, 120, 40))
    matrices = features.mT @ features
    expected = rng.random((50, 40)) * (rng.random((50, 40)) < 0.2)
    targets = np.einsum("nij,nj->ni", matrices, expected) - 20 * (expected == 0)
    element_counts, solve = [], kernels._solve
    monkeypatch.setattr(
        kernels,
        "_solve",
        lambda lhs, rhs: element_counts.append(lhs.size) or solve(lhs, rhs),
    )
    assert solve_nonnegative(matrices, targets) == pytest.approx(expected, abs=1e-10)
    assert sum(element_counts) < matrices.size / 4


def test_top_k_sort_is_batched_across_queries(monkeypatch):
    rng = np.random.default_rng(4)
    vectors = rng.random((60, 3))
    query_vectors = rng.random((500, 3))
    buckets = kernels.bucket_by_norm(
        *pa.table({"id": range(60), "vector": list(vectors)}).columns
    )
    queries = pa.record_batch({"vector": list(query_vectors), "excluded": [[-1]] * 500})
    sort_calls, lexsort = [], np.lexsort
    monkeypatch.setattr(
        np, "lexsort", lambda keys: sort_calls.append(keys) or lexsort(keys)
    )
    actual = kernels.score_top_k_movies(queries, buckets, 9, None)
    assert (
        actual["movie_ids"].to_pylist()
        == np.argsort(-query_vectors @ vectors.T)[:, :9].tolist()
    )
    assert len(sort_calls) <= 1


def test_block_returns_only_movies_at_or_above_score_threshold():
    movies = pa.table({"id": range(9), "vector": [[n / 2] for n in range(9)]})
    buckets = kernels.bucket_by_norm(*movies.columns)
    queries = pa.record_batch(
        {"vector": [[2.0]] * 3, "excluded": [[0]] * 3, "_floor": [None, 7.0, 9.0]}
    )
    assert kernels.score_top_k_movies(queries, buckets, 3, None)[
        "movie_ids"
    ].to_pylist() == [[8, 7, 6], [8, 7], []]
    assert kernels.score_top_k_movies(queries[2:], buckets, 3, None).to_pylist() == [
        {"movie_ids": [], "scores": []}
    ]


@pytest.mark.parametrize("share", [0.0, 0.4, 1.0])
def test_large_batch_of_small_systems_uses_vectorised_solver(monkeypatch, share):
    rng = np.random.default_rng(5)
    features = rng.normal(size=(1_500, 80, 20))
    matrices = features.mT @ features
    expected = rng.random((1_500, 20)) * (rng.random((1_500, 20)) < share)
    targets = np.einsum("nij,nj->ni", matrices, expected) - 20 * (expected == 0)
    fallback_counts, solve = [], kernels._solve
    monkeypatch.setattr(
        kernels,
        "_solve",
        lambda lhs, rhs: fallback_counts.append(len(lhs)) or solve(lhs, rhs),
    )
    assert solve_nonnegative(matrices, targets) == pytest.approx(expected, abs=1e-10)
    assert sum(fallback_counts) < 150


def test_batched_solver_raises_on_singular_system():
    with pytest.raises(np.linalg.LinAlgError):
        kernels._solve_free(
            np.ones((200, 2, 2)), np.ones((200, 2)), np.ones((200, 2), bool)
        )
