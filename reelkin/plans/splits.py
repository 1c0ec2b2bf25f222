"""Queries that split ratings for training and prepare holdouts for scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.jobs.recommenders import split_by_recency, split_by_time
from reelkin.jobs.updates import refresh_split
from reelkin.operators import split_reports, splitting
from reelkin.operators.evaluation import build_ground_truth, build_holdout_ground_truth
from reelkin.operators.popularity import most_frequent_movies
from reelkin.operators.ratings import drop_null_ids
from reelkin.plans.inputs import load_rating_events, build_history_split
from reelkin.plans.sql_views import (
    FIELDS_CTE,
    INTERACTIONS_CTE,
    RATING_EVENTS_CTE,
    RECENT_EVENTS_CTE,
    SPLIT_CTE,
    SPLIT_NAMES_CTE,
    USABLE_RATINGS_CTE,
)
from reelkin.sources.scratch import new_scratch_path
from reelkin.sources.tables import read_parquet, read_table, table_path


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw exports chronologically per user and write the train, validation and test sets."""
    return split_by_recency(
        spark, table_path(data_dir, "rating_lines"), new_scratch_path(spark, "splits")
    )


SPLIT_RATINGS_SQL = f"""WITH {FIELDS_CTE}
SELECT line_id, user_id, movie_id, rating, ts,
    CASE row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, line_id DESC)
        WHEN 1 THEN 'test' WHEN 2 THEN 'validation' ELSE 'train' END AS split
FROM accepted QUALIFY count(*) OVER (PARTITION BY user_id) >= 5"""


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the rating history like `split_ratings`, breaking timestamp ties by movie ID and rating."""
    return split_by_recency(
        spark, table_path(data_dir, "ratings"), new_scratch_path(spark, "splits")
    )


CHRONOLOGICAL_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT * FROM labelled"


def stored_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `split_ratings` test set, read directly from its partition directory."""
    splits_path = new_scratch_path(spark, "splits")
    split_by_recency(spark, table_path(data_dir, "rating_lines"), splits_path)
    return read_parquet(spark, f"{splits_path}/split=test", "ratings")


STORED_TEST_SPLIT_SQL = f"""
SELECT user_id, movie_id, rating, ts FROM ({SPLIT_RATINGS_SQL}) WHERE split = 'test'"""


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct users in each split written by `split_ratings`."""
    return split_reports.split_sizes(split_ratings(spark, data_dir))


SPLIT_SUMMARY_SQL = f"""WITH {SPLIT_NAMES_CTE}
SELECT split, count(user_id) AS n_rows, count(DISTINCT user_id) AS n_users
FROM names LEFT JOIN ({SPLIT_RATINGS_SQL}) USING (split) GROUP BY split"""


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rating history's splits, including cold-start rows and train leakage per holdout."""
    return split_reports.audit_split(build_history_split(spark, data_dir))


SPLIT_AUDIT_SQL = f"""WITH {SPLIT_CTE}, {SPLIT_NAMES_CTE}, marked AS (
    SELECT *, movie_id NOT IN (SELECT movie_id FROM train) AS cold,
        split <> 'train' AND EXISTS (
            FROM train t WHERE t.user_id = l.user_id AND t.movie_id = l.movie_id) AS leaked
    FROM labelled l
)
SELECT split, count(user_id) AS n_rows, count(DISTINCT user_id) AS n_users,
    count(DISTINCT movie_id) AS n_movies, count(*) FILTER (cold) AS n_cold,
    count(*) FILTER (leaked) AS n_leaked, avg(rating) AS mean_rating
FROM names LEFT JOIN marked USING (split) GROUP BY split"""


def time_cutoff_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and summarise a split that uses two global time cutoffs to prevent temporal leakage."""
    splits = split_by_time(
        spark, table_path(data_dir, "ratings"), new_scratch_path(spark, "splits")
    )
    return split_reports.describe_periods(splits)


TIME_CUTOFF_SPLIT_SQL = f"""WITH {USABLE_RATINGS_CTE}, {SPLIT_NAMES_CTE}, labelled AS (
    SELECT *, CASE WHEN rank() OVER by_time <= (8 * count(*) OVER () + 9) // 10 THEN 'train'
                   WHEN rank() OVER by_time <= (9 * count(*) OVER () + 9) // 10 THEN 'validation'
                   ELSE 'test' END AS split
    FROM usable WINDOW by_time AS (ORDER BY ts)
), train AS (SELECT * FROM labelled WHERE split = 'train')
SELECT split, count(ts) AS n_rows, count(DISTINCT user_id) AS n_users,
    count(*) FILTER (user_id IN (SELECT user_id FROM train)
                     AND movie_id IN (SELECT movie_id FROM train)) AS n_warm,
    min(ts) AS min_ts, max(ts) AS max_ts
FROM names LEFT JOIN labelled USING (split) GROUP BY split"""


def refresh_holdouts_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to the stored history split and report which users' held-out movies changed."""
    history_path = table_path(data_dir, "ratings")
    feed_path = table_path(data_dir, "rating_feed")
    return refresh_split(
        spark,
        history_path,
        feed_path,
        new_scratch_path(spark, "splits"),
        new_scratch_path(spark, "changes"),
    )


REFRESH_HOLDOUTS_FROM_FEED_SQL = f"""WITH {USABLE_RATINGS_CTE}, {RATING_EVENTS_CTE}, states AS (
    SELECT unnest(['old', 'new']) AS state, * FROM usable
    UNION ALL
    SELECT 'new', user_id, movie_id, rating, ts FROM rated
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
      AND rating BETWEEN 0.5 AND 5
), users AS (
    SELECT state, user_id, count(*) - 2 AS n_train,
        list(movie_id ORDER BY ts DESC, movie_id DESC)[1:2] AS newest
    FROM states GROUP BY state, user_id HAVING count(*) >= 5
)
SELECT n.user_id, n.n_train, n.newest[2] AS validation_movie_id, n.newest[1] AS test_movie_id,
    CASE WHEN o.user_id IS NULL THEN 'added' WHEN o.newest = n.newest THEN 'same'
         ELSE 'moved' END AS change_kind
FROM users n LEFT JOIN users o ON o.user_id = n.user_id AND o.state = 'old'
WHERE n.state = 'new'"""


def warm_start_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop cold-start feed ratings, keeping those whose user and movie are both in the training history."""
    train = drop_null_ids(read_table(spark, data_dir, "ratings"))
    return splitting.drop_cold_start_rows(load_rating_events(spark, data_dir), train)


WARM_START_FILTER_SQL = f"""WITH {INTERACTIONS_CTE}, {RATING_EVENTS_CTE}
SELECT event_id, user_id, movie_id, rating, ts FROM rated
WHERE user_id IN (SELECT user_id FROM links) AND movie_id IN (SELECT movie_id FROM links)"""


def shared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and movies present in both the feed and the history, with row counts for each side."""
    holdout = drop_null_ids(load_rating_events(spark, data_dir))
    return splitting.shared_key_counts(
        holdout, drop_null_ids(read_table(spark, data_dir, "ratings"))
    )


SHARED_KEYS_SQL = f"""WITH {RATING_EVENTS_CTE}, sides AS (
    SELECT user_id, movie_id, true AS in_train FROM ratings
    UNION ALL SELECT user_id, movie_id, false FROM rated
), keys AS (
    SELECT unnest(['user', 'movie']) AS key_kind, unnest([user_id, movie_id]) AS key_id, in_train
    FROM sides WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
)
SELECT key_kind, key_id, count(*) FILTER (in_train) AS train_rows,
    count(*) FILTER (NOT in_train) AS holdout_rows
FROM keys GROUP BY key_kind, key_id HAVING train_rows > 0 AND holdout_rows > 0"""


def split_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ground-truth movies for the history's validation and test sets."""
    return build_holdout_ground_truth(build_history_split(spark, data_dir))


SPLIT_GROUND_TRUTH_SQL = f"""WITH {SPLIT_CTE}
SELECT split AS holdout, user_id, count(*) AS n_true, list(movie_id) AS true_movie_ids
FROM warm GROUP BY split, user_id"""


def ground_truth_with_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ground truth from each existing user's latest 100 feed ratings, excluding the 100 most-rated movies."""
    ratings = read_table(spark, data_dir, "ratings")
    holdout = load_rating_events(spark, data_dir)
    return build_ground_truth(
        holdout, active_users=ratings, excluded=most_frequent_movies(ratings)
    )


GROUND_TRUTH_WITH_EXCLUSIONS_SQL = f"""WITH {RECENT_EVENTS_CTE}, blockbusters AS (
    SELECT movie_id FROM ratings WHERE movie_id IS NOT NULL
    GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 100
)
SELECT user_id, count(DISTINCT movie_id) AS n_true,
    list_sort(list(DISTINCT movie_id)) AS true_movie_ids
FROM recent
WHERE user_id IN (SELECT user_id FROM ratings) AND movie_id NOT IN (FROM blockbusters)
GROUP BY user_id"""
