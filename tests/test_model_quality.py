"""Test that trained models outperform simple baselines on held-out ratings from the sample tables."""

from collections import Counter
from itertools import combinations, product
from types import SimpleNamespace

import numpy as np
import pytest
from reelkin.plans import content, factors
from reelkin.plans.splits import SPLIT_RATINGS_SQL
from reelkin.plans.sql_views import (
    POPULARITY_CTE,
    RATING_EVENTS_CTE,
    MOVIE_SETS_CTE,
    SPLIT_CTE,
    USABLE_RATINGS_CTE,
)
from tests.comparison import assert_same_rows, collect_rows, run_sql

USABLE_EVENTS_CTE = f"""{USABLE_RATINGS_CTE}, {RATING_EVENTS_CTE}, events AS (
    FROM rated
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND rating BETWEEN 0.5 AND 5
)"""

MODELS = [
    factors.als_tune_and_evaluate,
    factors.recommender_study_end_to_end,
    factors.serve_saved_model,
    factors.evaluate_saved_model,
    factors.als_target_audiences,
    factors.als_factors,
    factors.als_recommendations,
    factors.als_unseen_recommendations,
    factors.blended_reranking,
    factors.als_fold_in_new_users,
    factors.als_similar_movies,
    factors.als_rating_prediction,
    content.cold_movie_rating_prediction,
    content.taste_segments,
    factors.als_warm_refresh,
    factors.als_recommendation_explanations,
]


@pytest.fixture(scope="module")
def result_of(side_by_side, sample_dir):
    def run_query(spark, query):
        return query(spark, sample_dir).toArrow()

    futures = {query: side_by_side(run_query, query) for query in MODELS}
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def sql(sample_dir):
    return lambda statement: collect_rows(run_sql(statement, sample_dir))


@pytest.fixture(scope="module")
def split(sql):
    test = dict(
        sql(
            f"WITH {SPLIT_CTE} SELECT user_id, movie_id FROM labelled WHERE split = 'test'"
        )
    )
    seen = sql(
        f"WITH {SPLIT_CTE} SELECT user_id, list(movie_id) FROM train GROUP BY user_id"
    )
    popular_movies = {
        movie
        for (movie,) in sql(
            f"WITH {SPLIT_CTE}, {POPULARITY_CTE} SELECT movie_id FROM chart"
        )
    }
    return SimpleNamespace(
        test=test,
        seen={user: set(movies) for user, movies in seen},
        chart=popular_movies,
    )


def lift_over_popularity(recs: dict, held_out: dict, popular_movies: set) -> float:
    hits = sum(held_out[user] in movies for user, movies in recs.items())
    return hits / sum(held_out[user] in popular_movies for user in recs)


def rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))


def test_factors_score_training_pairs_well_above_average(result_of, sql, split):
    rows = collect_rows(result_of(factors.als_factors))
    counts_sql = f"""WITH {SPLIT_CTE} SELECT 'user', user_id, count(*) FROM train GROUP BY ALL
        UNION ALL SELECT 'movie', movie_id, count(*) FROM train GROUP BY ALL"""
    assert_same_rows([row[:3] for row in rows], sql(counts_sql))
    assert all(len(vector) == 50 and min(vector) >= 0 for *_, vector in rows)
    users = {
        entity: np.array(vector) for kind, entity, _, vector in rows if kind == "user"
    }
    movies = {
        entity: np.array(vector) for kind, entity, _, vector in rows if kind == "movie"
    }
    mean_train_score = np.mean(
        [
            users[user] @ movies[movie]
            for user, seen in split.seen.items()
            for movie in seen
        ]
    )
    assert mean_train_score > 3 * np.mean([*users.values()], axis=0) @ np.mean(
        [*movies.values()], axis=0
    )
    assert all(
        vector.any() for vectors in (users, movies) for vector in vectors.values()
    )
    movie_ids = np.array([*movies])
    movie_matrix = np.array([*movies.values()])
    recs = {
        user: movie_ids[np.argsort(-(movie_matrix @ vector))[:100]]
        for user, vector in users.items()
    }
    assert lift_over_popularity(recs, split.test, split.chart) >= 0.8


def test_grid_search_validates_nine_configs_and_tests_only_the_best(
    result_of, sql, split
):
    results_pdf = (
        result_of(factors.als_tune_and_evaluate).to_pandas().sort_values("grid_index")
    )
    grid = [
        (n, *params)
        for n, params in enumerate(product((10, 20, 50), (0.01, 0.05, 0.1)), start=1)
    ]
    assert (
        list(zip(results_pdf.grid_index, results_pdf.n_factors, results_pdf.reg))
        == grid
    )
    assert list(results_pdf.index[results_pdf.is_best]) == [
        results_pdf.validation_map.idxmax()
    ]
    assert (
        results_pdf.filter(like="test_")
        .notna()
        .eq(results_pdf.is_best, axis=0)
        .all(axis=None)
    )
    warm = dict(
        sql(f"WITH {SPLIT_CTE} SELECT split, list(movie_id) FROM warm GROUP BY split")
    )
    assert set(zip(results_pdf.n_validation, results_pdf.n_test)) == {
        (len(warm["validation"]), len(warm["test"]))
    }
    best = results_pdf[results_pdf.is_best].iloc[0]
    assert (
        best.test_recall
        == pytest.approx(best.test_hit_rate)
        == 100 * best.test_precision
    )
    assert best.test_hit_rate >= 0.8 * np.mean(
        [movie in split.chart for movie in warm["test"]]
    )


def test_study_evaluates_both_models_on_same_users(result_of, sql):
    expected = sql(
        f"""WITH labelled AS ({SPLIT_RATINGS_SQL}), train AS (FROM labelled WHERE split = 'train'), {POPULARITY_CTE}
        SELECT split, count(*), avg((movie_id IN (SELECT movie_id FROM chart))::INT) FROM labelled
        WHERE split <> 'train' AND movie_id IN (SELECT movie_id FROM train) GROUP BY split"""
    )
    result = result_of(factors.recommender_study_end_to_end)
    assert_same_rows(result.select(["holdout", "n_users", "pop_hit_rate"]), expected)
    metrics_pdf = result.to_pandas().set_index("holdout")
    assert len(set(zip(metrics_pdf.n_factors, metrics_pdf.reg))) == 1
    assert metrics_pdf.als_hit_rate["test"] > 0


def test_every_request_is_served_by_saved_model_or_popularity_fallback(
    result_of, sql, split
):
    rows = collect_rows(result_of(factors.serve_saved_model))
    requested_users = sql(
        "SELECT DISTINCT user_id FROM served_lists WHERE user_id IS NOT NULL"
    )
    expected = [
        (user, "model" if user in split.seen else "popularity", 100)
        for (user,) in requested_users
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    fallback_recs = {
        (frozenset(movies), scores)
        for _, source, _, movies, scores in rows
        if source == "popularity"
    }
    assert fallback_recs == {(frozenset(split.chart), None)}
    model_recs = {
        user: movies for user, source, _, movies, _ in rows if source == "model"
    }
    assert lift_over_popularity(model_recs, split.test, split.chart) >= 0.8


def test_saved_model_is_evaluated_against_popularity_baseline_on_feed(
    result_of, sql, split
):
    ground_truth = sql(f"""WITH {SPLIT_CTE}, {RATING_EVENTS_CTE}, newest AS (
            FROM rated WHERE ts IS NOT NULL AND user_id IN (SELECT user_id FROM train)
                AND movie_id IN (SELECT movie_id FROM train)
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, movie_id DESC) <= 100)
        SELECT list(DISTINCT movie_id) FROM newest GROUP BY user_id""")
    [row] = result_of(factors.evaluate_saved_model).to_pylist()
    recalls = [
        len(split.chart.intersection(movies)) / len(movies)
        for (movies,) in ground_truth
    ]
    assert (row["n_users"], row["pop_recall"]) == (
        len(ground_truth),
        pytest.approx(np.mean(recalls)),
    )
    assert row["als_recall"] >= 0.8 * row["pop_recall"]


def test_target_audiences_get_more_holdout_hits_than_a_single_shared_audience(
    result_of, split
):
    rows = collect_rows(result_of(factors.als_target_audiences))
    rater_counts = Counter(movie for movies in split.seen.values() for movie in movies)
    assert_same_rows(
        [row[:3] for row in rows],
        [(m, len(split.seen) - n, 100) for m, n in rater_counts.items()],
    )
    targets = [(user, movie) for movie, _, _, users, _ in rows for user in users]
    assert not any(movie in split.seen[user] for user, movie in targets)
    assert sum(split.test[user] == movie for user, movie in targets) >= 150


def test_recommendations_for_requested_users_beat_popularity_baseline(
    result_of, sql, split
):
    rows = collect_rows(result_of(factors.als_recommendations))
    requested_users = {user for (user,) in sql("SELECT user_id FROM rating_feed")}
    assert sorted(row[0] for row in rows) == sorted(requested_users & set(split.seen))
    assert all(
        n == len(set(movies)) == len(scores) == 100 for _, n, movies, scores in rows
    )
    assert (
        lift_over_popularity({row[0]: row[2] for row in rows}, split.test, split.chart)
        > 1
    )


@pytest.mark.parametrize(
    "query", [factors.als_unseen_recommendations, factors.blended_reranking]
)
def test_unseen_recommendations_are_complete_personalized_and_beat_popularity_baseline(
    result_of, split, query
):
    recs = dict(collect_rows(result_of(query).select(["user_id", "movie_ids"])))
    assert set(recs) == set(split.seen)
    assert all(
        len(movies) == len(set(movies) - split.seen[user]) == 100
        for user, movies in recs.items()
    )
    assert max(Counter(movies[0] for movies in recs.values()).values()) < len(recs) / 2
    assert lift_over_popularity(recs, split.test, split.chart) > 1.1


def test_blending_ranks_test_movies_higher_than_als_alone(result_of, split):
    def sum_reciprocal_ranks(query) -> float:
        recs = collect_rows(result_of(query).select(["user_id", "movie_ids"]))
        return sum(
            1 / (ids.index(split.test[user]) + 1)
            for user, ids in recs
            if split.test[user] in ids
        )

    assert sum_reciprocal_ranks(factors.blended_reranking) > sum_reciprocal_ranks(
        factors.als_unseen_recommendations
    )


def test_fold_in_beats_popularity_baseline_for_new_users(result_of, sql, split):
    rows = collect_rows(result_of(factors.als_fold_in_new_users))
    new_users_sql = f"""WITH {USABLE_EVENTS_CTE}
        SELECT user_id, count(*) - 1, last(movie_id ORDER BY ts, event_id) FROM events
        WHERE movie_id IN (SELECT movie_id FROM usable) AND user_id NOT IN (SELECT user_id FROM usable)
        GROUP BY user_id HAVING count(*) >= 5"""
    assert_same_rows([row[:3] for row in rows], sql(new_users_sql))
    recs, held_out = ({row[0]: row[column] for row in rows} for column in (3, 2))
    assert lift_over_popularity(recs, held_out, split.chart) > 1


def test_similar_movies_in_factor_space_have_overlapping_audiences(result_of, sql):
    raters = sql(
        f"WITH {USABLE_RATINGS_CTE} SELECT movie_id, list(DISTINCT user_id) FROM usable GROUP BY ALL"
    )
    audiences = {
        movie: set(users) for movie, users in sorted(raters) if len(users) >= 5
    }

    def mean_jaccard(pairs) -> float:
        audience_pairs = (
            (audiences[movie_a], audiences[movie_b]) for movie_a, movie_b in pairs
        )
        return np.mean([len(a & b) / len(a | b) for a, b in audience_pairs])

    rows = sorted(collect_rows(result_of(factors.als_similar_movies)))
    assert [row[:2] for row in rows] == [
        (movie, pos) for movie in audiences for pos in range(1, 11)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    cosines = {(movie, neighbour): cosine for movie, _, neighbour, cosine in rows}
    for (movie, neighbour), cosine in cosines.items():
        assert movie != neighbour
        assert 0 <= cosine == cosines.get((neighbour, movie), cosine) <= 1
    assert mean_jaccard(cosines) > 2 * mean_jaccard(
        combinations([*audiences][:: len(audiences) // 300], 2)
    )


def test_predicted_ratings_beat_global_mean_baseline(result_of, sql):
    rows = collect_rows(result_of(factors.als_rating_prediction))
    expected = sql(
        f"WITH {SPLIT_CTE} SELECT user_id, movie_id, rating FROM warm WHERE split = 'test'"
    )
    assert_same_rows([row[:3] for row in rows], expected)
    *_, actual, predicted = zip(*rows)
    assert 0.5 <= min(predicted) <= max(predicted) <= 5
    [(train_mean,)] = sql(f"WITH {SPLIT_CTE} SELECT avg(rating) FROM train")
    assert rmse(actual, predicted) < 0.95 * rmse(actual, train_mean)


def test_content_model_beats_user_mean_baseline_on_cold_start_movies(result_of, sql):
    rows = collect_rows(result_of(content.cold_movie_rating_prediction))
    cold_start_sql = f"""WITH {USABLE_EVENTS_CTE} SELECT event_id, user_id, movie_id, rating FROM events
        WHERE user_id IN (SELECT user_id FROM usable) AND movie_id NOT IN (SELECT movie_id FROM usable)
          AND movie_id IN (SELECT movie_id FROM tag_relevance)"""
    assert_same_rows([row[:4] for row in rows], sql(cold_start_sql))
    user_means = dict(
        sql(
            f"WITH {USABLE_RATINGS_CTE} SELECT user_id, avg(rating) FROM usable GROUP BY user_id"
        )
    )
    _, users, _, actual, predicted = zip(*rows)
    assert rmse(actual, predicted) < 0.98 * rmse(
        actual, [user_means[user] for user in users]
    )


def test_taste_segments_have_low_inertia_and_are_numbered_by_min_user_id(
    result_of, sample_dir
):
    genre_counts = run_sql(
        f"""WITH {MOVIE_SETS_CTE}, genres AS (
            SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
        SELECT user_id, genre, count(*) AS n FROM links JOIN sets USING (user_id) JOIN genres USING (movie_id)
        WHERE genre <> '' GROUP BY ALL""",
        sample_dir,
    )
    profiles = (
        genre_counts.to_pandas()
        .pivot(index="user_id", columns="genre", values="n")
        .fillna(0)
    )
    profiles = profiles.div(profiles.sum(axis=1), axis=0)
    result = (
        result_of(content.taste_segments).to_pandas().set_index("user_id").sort_index()
    )
    assert result.index.equals(profiles.index)
    assert list(result.segment.unique()) == [*range(1, 11)]
    centroids = profiles.groupby(result.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert result.distance.to_numpy() == pytest.approx(
        distances[range(len(result)), result.segment - 1]
    )
    assert np.mean(distances.argmin(axis=1) + 1 == result.segment) > 0.98
    assert (result.distance**2).sum() < 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_warm_refresh_incorporates_new_ratings_and_keeps_other_recommendations_stable(
    result_of, sql
):
    result = result_of(factors.als_warm_refresh).to_pandas().set_index("user_id")
    new_ratings = sql(f"WITH {USABLE_EVENTS_CTE} SELECT user_id, movie_id FROM events")
    existing_users = {
        user for (user,) in sql(f"WITH {USABLE_RATINGS_CTE} SELECT user_id FROM usable")
    }
    assert set(result.index) == existing_users | {user for user, _ in new_ratings}
    assert set(result.index[result.kept_share.notna()]) == existing_users
    assert result.n_new_ratings.sum() == len(new_ratings)
    assert result.kept_share[result.n_new_ratings == 0].mean() > 0.7
    assert (
        np.mean([movie in result.movie_ids[user] for user, movie in new_ratings]) > 0.35
    )


def test_explanations_reference_movies_from_user_history(result_of, split):
    explanations_pdf = result_of(factors.als_recommendation_explanations).to_pandas()
    assert len(explanations_pdf) == 10 * len(split.seen)
    for row in explanations_pdf.itertuples():
        seen = split.seen[row.user_id]
        assert row.movie_id not in seen
        assert len(seen.intersection(row.because_of)) == min(3, len(seen))
