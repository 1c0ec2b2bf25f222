"""Queries that build and evaluate popularity-based recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.jobs.recommenders import score_popularity
from reelkin.operators import baselines, popularity
from reelkin.operators.evaluation import (
    build_holdout_ground_truth,
    ranking_summary,
    restrict_truth_to_list,
)
from reelkin.operators.ratings import deduplicate_ratings, movie_sets
from reelkin.operators.splitting import Split, label_by_test_fraction
from reelkin.plans.inputs import (
    build_history_split,
    write_history_split,
    load_valid_ratings,
)
from reelkin.plans.sql_views import (
    POPULARITY_CTE,
    LATEST_RATINGS_CTE,
    SPLIT_CTE,
    USABLE_RATINGS_CTE,
)
from reelkin.sources.scratch import materialize, new_scratch_path
from reelkin.sources.tables import read_table


def top_train_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most-rated movies in the train split, with their counts and mean ratings."""
    return popularity.top_movies(
        build_history_split(spark, data_dir).train_totals("movie_id")
    )


TOP_TRAIN_MOVIES_SQL = f"WITH {SPLIT_CTE}, {POPULARITY_CTE} SELECT * FROM chart"


def popularity_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the train split's 100 most popular movies to every user, counting those already seen."""
    return popularity.recommend_popular(build_history_split(spark, data_dir))


POPULARITY_RECOMMENDATIONS_SQL = f"""WITH {SPLIT_CTE}, {POPULARITY_CTE}
SELECT user_id, (SELECT list(movie_id ORDER BY pos) FROM chart) AS movie_ids,
    count(DISTINCT pos) AS n_seen
FROM train LEFT JOIN chart USING (movie_id) GROUP BY user_id"""


def popularity_baseline_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the splits and evaluate the popularity baseline on the validation and test splits."""
    splits_dir = write_history_split(spark, data_dir)
    return score_popularity(spark, splits_dir, new_scratch_path(spark, "popularity"))


POPULARITY_BASELINE_EVALUATION_SQL = f"""WITH {SPLIT_CTE}, {POPULARITY_CTE}, scopes(holdout, user_scope) AS (
    VALUES ('validation', 'all'), ('validation', 'restricted'),
        ('test', 'all'), ('test', 'restricted')
), scored AS (
    SELECT split, coalesce(1 / pos, 0) AS ap, coalesce(1 / log2(pos + 1), 0) AS gain,
        (pos IS NOT NULL)::INT AS hit
    FROM warm LEFT JOIN chart USING (movie_id)
)
SELECT holdout, user_scope, count(hit) AS n_users, avg(ap) AS mean_ap, avg(gain) AS ndcg,
    avg(hit) / 100 AS precision_at_k, avg(hit) AS recall_at_k, avg(hit) AS hit_rate
FROM scopes LEFT JOIN scored ON split = holdout AND (user_scope = 'all' OR hit = 1)
GROUP BY holdout, user_scope"""


def truth_within_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restrict the ground truth to the popularity baseline's movies, dropping users with no hits."""
    split = build_history_split(spark, data_dir)
    recs_with_truth = build_holdout_ground_truth(split).withColumn(
        "movie_ids", popularity.chart(split.train_movies)
    )
    return restrict_truth_to_list(recs_with_truth).drop("movie_ids")


TRUTH_WITHIN_CHART_SQL = f"""WITH {SPLIT_CTE}, {POPULARITY_CTE}
SELECT split AS holdout, user_id, count(*) AS n_true, list(movie_id) AS true_movie_ids
FROM warm JOIN chart USING (movie_id) GROUP BY split, user_id"""


def unseen_popularity_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user the 100 most popular movies they have not rated."""
    ratings = load_valid_ratings(spark, data_dir)
    user_movie_sets = movie_sets(ratings, min_movies=1)
    return popularity.recommend_popular_unseen(
        user_movie_sets, popularity.movie_totals(ratings)
    )


UNSEEN_POPULARITY_RECOMMENDATIONS_SQL = f"""WITH {USABLE_RATINGS_CTE}, ranking AS (
    SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, avg(rating) DESC, movie_id) AS pos
    FROM usable GROUP BY movie_id
), users AS (
    SELECT user_id, count(*) AS n_rows FROM usable GROUP BY user_id
), unseen AS (
    SELECT user_id, list(movie_id ORDER BY pos)[1:100] AS movie_ids
    FROM users JOIN ranking ON pos <= n_rows + 100 ANTI JOIN usable USING (user_id, movie_id)
    GROUP BY user_id
)
SELECT user_id, coalesce(movie_ids, []) AS movie_ids FROM users LEFT JOIN unseen USING (user_id)"""


def genre_popularity_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the 100 most popular movies in each user's most-rated genre."""
    movies = read_table(spark, data_dir, "movies")
    return popularity.recommend_by_genre(load_valid_ratings(spark, data_dir), movies)


GENRE_POPULARITY_RECOMMENDATIONS_SQL = f"""WITH {USABLE_RATINGS_CTE}, genres AS (
    SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
), counted AS (
    SELECT * FROM usable JOIN genres USING (movie_id) WHERE genre <> ''
), charts AS (
    SELECT genre, list(movie_id ORDER BY n DESC, mean DESC, movie_id)[1:100] AS movie_ids
    FROM (SELECT genre, movie_id, count(*) AS n, avg(rating) AS mean FROM counted GROUP BY ALL)
    GROUP BY genre
), favourites AS (
    SELECT user_id, genre FROM counted GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
)
SELECT user_id, genre, movie_ids FROM favourites JOIN charts USING (genre)"""


def damped_popularity_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the damping of a mean-rating ranking by validation MAP and evaluate the best on the test split."""
    return baselines.tune_damping(build_history_split(spark, data_dir))


DAMPED_POPULARITY_TUNING_SQL = f"""WITH {SPLIT_CTE}, dampings AS (
    SELECT unnest([0, 10, 100, 1000, 10000])::BIGINT AS damping
), charts AS (
    SELECT damping, movie_id, row_number() OVER (
        PARTITION BY damping ORDER BY sum(rating) / (count(*) + damping) DESC, movie_id) AS pos
    FROM dampings, train GROUP BY damping, movie_id QUALIFY pos <= 100
), scores AS (
    SELECT damping, avg(coalesce(1 / pos, 0)) FILTER (split = 'validation') AS validation_map,
        avg(coalesce(1 / pos, 0)) FILTER (split = 'test') AS on_test
    FROM dampings LEFT JOIN warm ON true LEFT JOIN charts USING (damping, movie_id)
    GROUP BY damping
)
SELECT damping, validation_map,
    row_number() OVER (ORDER BY round(validation_map, 9) DESC, damping) = 1 AS is_best,
    if(is_best, on_test, NULL) AS test_map
FROM scores"""


def proportional_split_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the popularity baseline, holding out the latest 20% of each user's ratings."""
    latest_ratings = deduplicate_ratings(load_valid_ratings(spark, data_dir)).drop(
        "n_rows"
    )
    split = Split.from_labelled(
        materialize(label_by_test_fraction(latest_ratings)), all_users_warm=True
    )
    recs_with_truth = build_holdout_ground_truth(split).withColumn(
        "movie_ids", popularity.chart(split.train_movies)
    )
    return ranking_summary(recs_with_truth)


PROPORTIONAL_SPLIT_EVALUATION_SQL = f"""WITH {LATEST_RATINGS_CTE}, aged AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n,
        row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, movie_id DESC) AS age
    FROM latest QUALIFY n >= 5
), train AS (SELECT * FROM aged WHERE age > n // 5), {POPULARITY_CTE}, truth AS (
    SELECT * FROM aged WHERE age <= n // 5 AND movie_id IN (SELECT movie_id FROM train)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY age) <= 100
), hits AS (
    SELECT user_id, pos, row_number() OVER (PARTITION BY user_id ORDER BY pos) AS nth
    FROM truth LEFT JOIN chart USING (movie_id)
), users AS (
    SELECT count(*) AS m, count(pos) AS n_hits, coalesce(sum(nth / pos), 0) AS precisions,
        coalesce(sum(1 / log2(pos + 1)), 0) / sum(1 / log2(nth + 1)) AS gain
    FROM hits GROUP BY user_id
)
SELECT count(*) AS n_users, avg(precisions / m) AS mean_ap, avg(gain) AS ndcg,
    avg(n_hits / 100) AS precision_at_k, avg(n_hits / m) AS recall_at_k,
    avg((n_hits > 0)::INT) AS hit_rate
FROM users"""


def split_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the popularity baseline on folds that hold out successively older ratings per user."""
    fold_metrics = baselines.evaluate_folds(load_valid_ratings(spark, data_dir))
    return fold_metrics.select("fold", "n_users", "mean_ap", "hit_rate")


SPLIT_STABILITY_SQL = f"""WITH {SPLIT_CTE}, folds AS (SELECT unnest(range(1, 5)) AS fold), ranked AS (
    SELECT fold, movie_id, row_number() OVER (
        PARTITION BY fold ORDER BY count(*) DESC, avg(rating) DESC, movie_id) AS pos
    FROM folds JOIN aged ON age > fold GROUP BY fold, movie_id
), scored AS (
    SELECT fold, pos FROM ranked JOIN aged USING (movie_id) WHERE age = fold
)
SELECT fold, count(pos) AS n_users, avg((pos <= 100)::INT / pos) AS mean_ap,
    avg((pos <= 100)::INT) AS hit_rate
FROM folds LEFT JOIN scored USING (fold) GROUP BY fold"""


def rolling_popularity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest all-time and previous-year popularity rankings against each year's ratings."""
    return baselines.backtest_by_year(load_valid_ratings(spark, data_dir))


ROLLING_POPULARITY_BACKTEST_SQL = f"""WITH {USABLE_RATINGS_CTE}, dated AS (
    SELECT *, year(DATE '1970-01-01' + (ts // 86400)::INT) AS year FROM usable
    WHERE ts >= 0 AND ts < epoch(DATE '2100-01-01')
), trials AS (
    SELECT DISTINCT year AS test_year, unnest(['all_time', 'last_year']) AS basis FROM dated
), charts AS (
    SELECT test_year, basis, movie_id, row_number() OVER (
        PARTITION BY test_year, basis ORDER BY count(*) DESC, avg(rating) DESC, movie_id) AS pos
    FROM trials JOIN dated ON year < test_year AND (basis = 'all_time' OR year = test_year - 1)
    GROUP BY test_year, basis, movie_id QUALIFY pos <= 100
), users AS (
    SELECT test_year, basis, count(pos) / count(*) AS recall
    FROM (SELECT DISTINCT year AS test_year, user_id, movie_id FROM dated)
        JOIN trials USING (test_year) LEFT JOIN charts USING (test_year, basis, movie_id)
    GROUP BY test_year, basis, user_id
)
SELECT test_year, basis, count(*) AS n_users, avg(recall) AS recall_at_k,
    avg((recall > 0)::INT) AS hit_rate
FROM users GROUP BY test_year, basis"""
