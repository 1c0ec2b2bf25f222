"""Test factor models on small tables against dense NumPy computations."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.recommendation import ALS

from reelkin.operators import als, joins, link_blocks
from reelkin.operators.als import TrainingSet
from reelkin.operators.factor_model import (
    AlsSettings,
    FactorModel,
    solve_factors,
    initialize_factors,
)
from reelkin.plans import content, factors
from reelkin.plans.sql_views import LATEST_RATINGS_CTE
from reelkin.sources.scratch import materialize
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.costs import measure_shuffle_bytes

SETTINGS = AlsSettings(rank=6, reg=0.5, sweeps=4)
SCHEMA = "user_id long, movie_id long, strength double"
LARGE_ID = 2**40


def get_preference_group(entity_id: int) -> int:
    return entity_id % 3


@pytest.fixture(scope="module")
def links():
    """Three groups of users, each rating most of its own block of ten movies. IDs exceed 32 bits."""
    rng = np.random.default_rng(6)
    return [
        (user, movie, float(rng.integers(1, 6)))
        for user in range(LARGE_ID, LARGE_ID + 45)
        for movie in range(-LARGE_ID, -LARGE_ID + 30)
        if get_preference_group(user) == get_preference_group(movie)
        and rng.random() < 0.7
    ]


@pytest.fixture(scope="module")
def training(spark, links):
    return TrainingSet(spark.createDataFrame(links, SCHEMA))


@pytest.fixture(scope="module")
def model(training):
    return training.fit(SETTINGS)


def vectors(table) -> dict[int, np.ndarray]:
    return {key: np.array(values) for key, values in collect_rows(table)}


def assert_learns_preferences(model, n_users=45):
    recs = collect_rows(model.recommend(k=8))
    assert len(recs) == n_users
    assert all(
        get_preference_group(movie) == get_preference_group(user)
        for user, movies, _ in recs
        for movie in movies
    )
    assert all(
        min(vector) >= 0
        for factors_df in (model.users, model.movies)
        for _, vector in collect_rows(factors_df)
    )


def test_model_learns_synthetic_preferences(model):
    assert_learns_preferences(model)


def test_large_table_code_path_fits_same_factors(spark, links, model, as_if_large):
    large_model = TrainingSet(spark.createDataFrame(links, SCHEMA)).fit(SETTINGS)
    assert_learns_preferences(large_model)
    for key in ("user_id", "movie_id"):
        expected, actual = vectors(model.factors_of(key)), vectors(
            large_model.factors_of(key)
        )
        assert all(
            actual[entity] == pytest.approx(vector, abs=1e-3)
            for entity, vector in expected.items()
        )


def test_rejects_user_count_above_spark_ml_limit(spark, links, monkeypatch):
    monkeypatch.setattr(als, "MAX_ML_ENTITIES", 44)
    with pytest.raises(ValueError, match="not 45"):
        TrainingSet(spark.createDataFrame(links, SCHEMA))


def test_single_iteration_fits_explicit_ratings(spark):
    ratings = [
        (user, movie, (user - 2.5) * (movie - 1.5))
        for user in range(6)
        for movie in range(7)
    ]
    settings = AlsSettings(rank=2, reg=1e-4, sweeps=1, implicit=False)
    fitted_model = TrainingSet(spark.createDataFrame(ratings, SCHEMA)).fit(settings)
    user_factors = vectors(fitted_model.users)
    movie_factors = vectors(fitted_model.movies)
    assert (
        max(
            abs(user_factors[user] @ movie_factors[movie] - value)
            for user, movie, value in ratings
        )
        < 0.05
    )


def test_seeded_fit_is_reproducible(training, model):
    first = vectors(model.users)
    second = vectors(training.fit(SETTINGS).users)
    assert all(
        second[user] == pytest.approx(vector, abs=1e-5)
        for user, vector in first.items()
    )


def test_saved_model_serves_requested_known_users(spark, model, tmp_path):
    model.save(str(tmp_path))
    loaded_model = FactorModel.load(spark, str(tmp_path))
    assert loaded_model.settings == model.settings == SETTINGS
    requests_df = spark.createDataFrame(
        [(LARGE_ID,), (LARGE_ID,), (5,), (None,)], "user_id long"
    )
    [(user, movie_ids, scores)] = collect_rows(loaded_model.recommend(requests_df))
    user_vector = vectors(model.users)[user]
    expected_scores = {
        movie: vector @ user_vector for movie, vector in vectors(model.movies).items()
    }
    assert sorted(movie_ids) == sorted(expected_scores)
    assert scores == sorted(scores, reverse=True)
    assert scores == pytest.approx(
        [expected_scores[movie] for movie in movie_ids], abs=1e-5
    )


def test_failed_save_preserves_previous_model(spark, model, tmp_path):
    replace(model, chart=(1, 2)).save(str(tmp_path))
    failing_df = model.movies.where("assert_true(movie_id = 0, 'lost') IS NULL")
    with pytest.raises(PySparkException, match="lost"):
        replace(model, users=model.users.limit(1), movies=failing_df, chart=(3,)).save(
            str(tmp_path)
        )
    loaded_model = FactorModel.load(spark, str(tmp_path))
    assert loaded_model.chart == (1, 2)
    assert_same_rows(loaded_model.users, model.users)
    assert (
        replace(loaded_model, users=loaded_model.users.limit(1))
        .save(str(tmp_path))
        .users.count()
        == 1
    )


def test_unknown_users_fall_back_to_popular_movies(spark, model):
    requests_df = spark.createDataFrame(
        [(LARGE_ID,), (5,), (5,), (None,)], "user_id long"
    )
    responses = sorted(
        collect_rows(replace(model, chart=(LARGE_ID, 2, 3)).answer(requests_df, k=2))
    )
    [(_, *model_recs)] = collect_rows(model.recommend(requests_df, k=2))
    assert responses == [
        (5, "popularity", [LARGE_ID, 2], None),
        (LARGE_ID, "model", *model_recs),
    ]


@pytest.mark.parametrize("size", ["small", "large"])
def test_audiences_are_top_scoring_users_who_have_not_rated(
    training, model, links, size, request
):
    if size == "large":
        request.getfixturevalue("as_if_large")
    user_factors = vectors(model.users)
    movie_factors = vectors(model.movies)
    rated_pairs = {link[:2] for link in links}
    audiences = collect_rows(model.audiences(training.interactions, k=34))
    assert sorted(row[0] for row in audiences) == sorted(movie_factors)
    for movie, user_ids, scores in audiences:
        expected_scores = {
            user: vector @ movie_factors[movie]
            for user, vector in user_factors.items()
            if (user, movie) not in rated_pairs
        }
        assert scores == pytest.approx(
            sorted(expected_scores.values(), reverse=True)[:34], abs=1e-5
        )
        assert scores == pytest.approx(
            [expected_scores[user] for user in user_ids], abs=1e-5
        )


def test_solve_factors_reproduces_final_spark_ml_update(spark, links):
    small_ids_df = spark.createDataFrame(
        [
            (user - LARGE_ID, movie + LARGE_ID, strength)
            for user, movie, strength in links
        ],
        SCHEMA,
    )
    options = {
        "rank": SETTINGS.rank,
        "regParam": SETTINGS.reg,
        "alpha": SETTINGS.alpha,
        "maxIter": 2,
    }
    columns = {"userCol": "movie_id", "itemCol": "user_id", "ratingCol": "strength"}
    reference_model = ALS(
        implicitPrefs=True, nonnegative=True, seed=1, **options, **columns
    ).fit(small_ids_df)
    user_factors_df = materialize(
        reference_model.itemFactors.selectExpr(
            "bigint(id) AS user_id", "features AS factors"
        )
    )
    actual = vectors(solve_factors(small_ids_df, "movie_id", user_factors_df, SETTINGS))
    expected = vectors(reference_model.userFactors)
    assert all(
        actual[movie] == pytest.approx(vector, abs=1e-3)
        for movie, vector in expected.items()
    )


def test_learns_preferences_of_user_with_extreme_strengths(spark, links):
    guest, guest_only_movie = 3, 6
    group_movies = [
        movie
        for movie in range(-LARGE_ID, -LARGE_ID + 30)
        if get_preference_group(movie) == get_preference_group(guest)
    ]
    guest_links = [(guest, movie, 1e8) for movie in [*group_movies, guest_only_movie]]
    fitted_model = TrainingSet(spark.createDataFrame(links + guest_links, SCHEMA)).fit(
        SETTINGS
    )
    user_factors = vectors(fitted_model.users)
    movie_factors = vectors(fitted_model.movies)
    assert all(
        vector.any()
        for factors_by_id in (user_factors, movie_factors)
        for vector in factors_by_id.values()
    )
    assert (
        min(user_factors[guest] @ movie_factors[movie] for _, movie, _ in guest_links)
        > 0.5
    )


@pytest.mark.parametrize("piece_rows", [link_blocks.PIECE_ROWS, 6])
def test_full_history_contributions_sum_to_score(
    training, model, links, piece_rows, monkeypatch
):
    fold_in_model = model.fold_in(training.interactions)
    monkeypatch.setattr(link_blocks, "PIECE_ROWS", piece_rows)
    explanations = fold_in_model.explain(
        fold_in_model.recommend(k=2), training.interactions, n_reasons=30
    ).collect()
    assert len(explanations) == 90
    for row in explanations:
        assert sorted(row.because_of) == [
            movie for user, movie, _ in links if user == row.user_id
        ]
        assert row.contributions == sorted(row.contributions, reverse=True)
        assert sum(row.contributions) == pytest.approx(row.score, abs=1e-3)


def test_refresh_learns_new_users_and_movies_and_preserves_unaffected_users(
    spark, model, links
):
    new_user, new_movie = 3, 6
    group_movies = [
        movie
        for movie in range(-LARGE_ID, -LARGE_ID + 30)
        if get_preference_group(movie) == 0
    ]
    group_users = [
        user
        for user in range(LARGE_ID, LARGE_ID + 45)
        if get_preference_group(user) == 0
    ]
    new_links = [(new_user, movie, 4.0) for movie in group_movies[:5]] + [
        (user, new_movie, 5.0) for user in group_users[1:]
    ]
    refreshed_model = model.refreshed(
        materialize(spark.createDataFrame(links + new_links, SCHEMA)),
        spark.createDataFrame(new_links, SCHEMA),
    )
    assert_learns_preferences(refreshed_model, n_users=46)
    before = vectors(model.users)
    after = vectors(refreshed_model.users)
    assert all(
        (after[user] == vector).all()
        for user, vector in before.items()
        if user not in group_users[1:]
    )
    assert after[group_users[0]] @ vectors(refreshed_model.movies)[new_movie] > 0.5


@pytest.mark.parametrize("hot_rows", [joins.HOT_KEY_ROWS, 20])
def test_biases_match_ten_alternating_iterations(spark, odd_dir, hot_rows, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_rows)
    ratings_pdf = run_sql(f"WITH {LATEST_RATINGS_CTE} FROM latest", odd_dir).to_pandas()
    deviation = ratings_pdf.rating - ratings_pdf.rating.mean()
    bias = {"user": pd.Series(0.0, ratings_pdf.index)}
    for _ in range(10):
        for kind, other in (("movie", "user"), ("user", "movie")):
            groups = (deviation - bias[other]).groupby(ratings_pdf[f"{kind}_id"])
            bias[kind] = groups.transform("sum") / (groups.transform("size") + 10)
    expected = [
        (kind, int(entity), len(values), float(values.iloc[0]))
        for kind in bias
        for entity, values in bias[kind].groupby(ratings_pdf[f"{kind}_id"])
    ]
    assert_same_rows(factors.bias_baseline(spark, odd_dir), expected)


def test_taste_segments_are_independent_of_partition_count_and_table_size(
    spark, odd_dir, request
):
    expected = collect_rows(content.taste_segments(spark, odd_dir))
    assert len({segment for _, segment, _ in expected}) > 5
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 7)
    assert_same_rows(content.taste_segments(session, odd_dir), expected)
    request.getfixturevalue("as_if_large")
    assert_same_rows(content.taste_segments(spark, odd_dir), expected)


def test_saved_model_without_users_reports_null_metrics(spark, empty_dir):
    assert_same_rows(
        factors.evaluate_saved_model(spark, empty_dir), [(0, *[None] * 10)]
    )


@pytest.mark.parametrize(
    "query",
    [
        factors.als_target_audiences,
        factors.serve_saved_model,
        factors.als_fold_in_new_users,
        factors.als_rating_prediction,
        factors.blended_reranking,
        content.cold_movie_rating_prediction,
        content.taste_segments,
    ],
)
def test_empty_training_data_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_explanations_do_not_shuffle_broadcast_factors(spark, monkeypatch):
    settings = AlsSettings(rank=40)
    movie_factors_df = materialize(
        initialize_factors(spark.range(3_000).toDF("movie_id"), settings)
    )
    interactions_df = spark.range(900).selectExpr(
        "id % 300 AS user_id", "id AS movie_id", "1D + id % 7 AS strength"
    )
    fold_in_model = FactorModel(settings, movie_factors_df, movie_factors_df).fold_in(
        interactions_df
    )
    rec_exprs = (
        "sequence(10 * id + id % 2, 10 * id + 9) AS movie_ids",
        "array_repeat(1F, 9) AS scores",
    )
    recs_df = spark.range(300).selectExpr("id AS user_id", *rec_exprs)
    explanations_df = fold_in_model.explain(recs_df, interactions_df)
    assert measure_shuffle_bytes(spark, explanations_df.toArrow) < 60 * 3_000
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    flatten_exprs = (
        "user_id",
        "pos",
        "movie_id",
        "score",
        "inline(arrays_zip(because_of, contributions))",
    )
    assert_same_rows(
        *(
            df.selectExpr(*flatten_exprs)
            for df in (fold_in_model.explain(recs_df, interactions_df), explanations_df)
        )
    )
