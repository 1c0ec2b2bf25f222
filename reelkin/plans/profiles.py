"""Queries that profile the rating history or filter it by activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import profiling
from reelkin.operators.graphs import compute_k_core
from reelkin.operators.popularity import rank_movies
from reelkin.operators.ratings import (
    distinct_keys,
    distinct_links,
    latest_rows_per_user,
    filter_by_active_users,
)
from reelkin.operators.reports import union_entities
from reelkin.operators.splitting import TIME_ORDER
from reelkin.plans.inputs import load_valid_ratings
from reelkin.plans.sql_views import USABLE_RATINGS_CTE
from reelkin.sources.tables import read_table


def ratings_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row counting nulls, invalid rating values, unknown movies and duplicates."""
    ratings, movies = (
        read_table(spark, data_dir, name) for name in ("ratings", "movies")
    )
    return profiling.count_defects(ratings, movies)


RATINGS_QUALITY_AUDIT_SQL = """
SELECT count(*) AS n_rows,
    count(*) - count(user_id) AS null_user, count(*) - count(movie_id) AS null_movie,
    count(*) - count(rating) AS null_rating, count(*) - count(ts) AS null_ts,
    count(*) FILTER (rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) AS off_scale,
    count(movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS unlisted_movie,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeated_rows,
    count(*) FILTER (keyed) - count(DISTINCT (user_id, movie_id)) FILTER (keyed) AS repeated_keys
FROM (SELECT *, user_id IS NOT NULL AND movie_id IS NOT NULL AS keyed FROM ratings)"""


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's row count, movie count, time range and flags for both activity thresholds."""
    return profiling.activity_profile(read_table(spark, data_dir, "ratings"))


USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies,
    min(ts) AS first_ts, max(ts) AS last_ts,
    n_rows >= 5 AS enough_rows, n_movies >= 5 AS enough_movies
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id"""


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rated movies by popularity, with title, rating count, distinct user count and mean rating."""
    return rank_movies(
        load_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )


MOVIE_STATS_SQL = f"""WITH {USABLE_RATINGS_CTE}
SELECT movie_id, title, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
    avg(rating) AS mean_rating,
    row_number() OVER (ORDER BY n_ratings DESC, mean_rating DESC, movie_id) AS pos
FROM usable LEFT JOIN movies USING (movie_id) GROUP BY movie_id, title"""


def approx_movie_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct user counts per movie and per genre."""
    ratings, movies = (
        read_table(spark, data_dir, name) for name in ("ratings", "movies")
    )
    return profiling.estimate_audiences(ratings, movies)


# The exact counts that `approx_movie_audience` estimates.
EXACT_AUDIENCES_SQL = """WITH rated AS (
    FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
), genres AS (
    SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
)
SELECT 'movie' AS group_kind, movie_id::VARCHAR AS group_name, count(*) AS n_rows,
    count(DISTINCT user_id) AS approx_users
FROM rated GROUP BY movie_id
UNION ALL
SELECT 'genre', genre, count(*), count(DISTINCT user_id)
FROM rated JOIN genres USING (movie_id) WHERE genre <> '' GROUP BY genre"""


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the row counts per user and per movie, for choosing activity thresholds."""
    return profiling.activity_quantiles(read_table(spark, data_dir, "ratings"))


def known_users_and_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user and movie IDs in the rating history."""
    ratings = read_table(spark, data_dir, "ratings")
    return union_entities(
        distinct_keys(ratings, "user_id"), distinct_keys(ratings, "movie_id")
    )


KNOWN_USERS_AND_MOVIES_SQL = """
SELECT 'user' AS entity_kind, user_id AS entity_id FROM ratings WHERE user_id IS NOT NULL
UNION SELECT 'movie', movie_id FROM ratings WHERE movie_id IS NOT NULL"""


def active_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ratings to users with at least five rows, counting duplicates."""
    return filter_by_active_users(read_table(spark, data_dir, "ratings"))


ACTIVE_USER_RATINGS_SQL = """
SELECT * FROM ratings WHERE user_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY user_id) >= 5"""


def recent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest 100 valid ratings, ranked newest first."""
    return latest_rows_per_user(load_valid_ratings(spark, data_dir), order=TIME_ORDER)


RECENT_RATINGS_SQL = f"""WITH {USABLE_RATINGS_CTE}
SELECT *, row_number() OVER (
    PARTITION BY user_id ORDER BY ts DESC, movie_id DESC, rating DESC) AS pos
FROM usable QUALIFY pos <= 100"""


def dense_core_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the user-movie graph's 5-core, where every node has at least five neighbours."""
    return compute_k_core(distinct_links(read_table(spark, data_dir, "ratings")))
