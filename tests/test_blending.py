"""Test recommendation blending against a pure Python reference implementation."""

import math
import random

import pytest

from reelkin.operators import blending
from reelkin.sources.scratch import materialize
from tests.comparison import assert_same_rows

INTERCEPT = -3.0
WEIGHTS = [0.5, -0.2, 0.7, 1.1]
K = 6


def expected_probability(ranks: list[int | None]) -> float:
    features = [
        *(bool(rank) for rank in ranks),
        *(math.log((K + 1) / (r or K + 1)) for r in ranks),
    ]
    return 1 / (
        1
        + math.exp(
            -INTERCEPT
            - sum(weight * feature for weight, feature in zip(WEIGHTS, features))
        )
    )


def test_blends_lists_without_materializing_a_row_per_candidate(spark, monkeypatch):
    rng = random.Random(5)
    movies = range(2**40, 2**40 + 12)
    source_recs = [
        {user: rng.choices(movies, k=user % (K + 1)) for user in range(n, 40)}
        for n in (0, 5)
    ]
    held_out = {user: rng.choice(movies) for user in range(3, 45)}
    examples, expected = [], []
    for user in range(40):
        user_recs, scores = [source.get(user, []) for source in source_recs], {}
        for movie in {*user_recs[0], *user_recs[1]}:
            ranks = [
                recs.index(movie) + 1 if movie in recs else None for recs in user_recs
            ]
            examples.append((int(movie == held_out.get(user)), *ranks))
            if movie != held_out.get(user):
                scores[movie] = expected_probability(ranks)
        if top_movies := sorted(scores, key=lambda movie: (-scores[movie], movie))[:K]:
            expected.append(
                (
                    user,
                    top_movies,
                    pytest.approx([scores[movie] for movie in top_movies], rel=1e-12),
                )
            )

    training_dfs = []
    materialized_dfs = []
    coefficients = (INTERCEPT, WEIGHTS)
    monkeypatch.setattr(
        blending,
        "_learn_weights",
        lambda df, _: training_dfs.append(df) or coefficients,
    )
    monkeypatch.setattr(
        blending,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    source_dfs = (
        spark.createDataFrame(user_recs.items(), "user_id long, movie_ids array<long>")
        for user_recs in source_recs
    )
    validation_df = spark.createDataFrame(
        [*held_out.items(), (None, 1), (4, None)], ["user_id", "movie_id"]
    )
    assert_same_rows(
        blending.blend(dict(zip("ab", source_dfs)), validation_df, K), expected
    )
    assert_same_rows(training_dfs[0], examples)
    assert all("movie_id" not in df.columns for df in materialized_dfs)
