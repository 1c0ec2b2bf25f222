"""Queries that load exports and feeds into clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.jobs.ingest import ingest_exports, merge_exports
from reelkin.jobs.updates import merge_feed
from reelkin.operators.ratings import deduplicate_ratings
from reelkin.plans.inputs import load_valid_ratings
from reelkin.plans.sql_views import FIELDS_CTE, USABLE_RATINGS_CTE
from reelkin.sources.ratings_csv import parse_ids
from reelkin.sources.scratch import new_scratch_path
from reelkin.sources.tables import read_table, table_path


def cast_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the user and movie IDs from each export line that starts with two well-formed IDs."""
    return parse_ids(read_table(spark, data_dir, "rating_lines"))


CAST_IDS_SQL = f"""WITH {FIELDS_CTE}
SELECT user_id, movie_id FROM typed WHERE user_id IS NOT NULL AND movie_id IS NOT NULL"""


def ingest_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports and return each line's parsed values or quarantine reason."""
    return ingest_exports(
        spark, table_path(data_dir, "rating_lines"), new_scratch_path(spark, "ingest")
    )


INGEST_RATINGS_CSV_SQL = f"""WITH {FIELDS_CTE}
SELECT line_id,
    CASE WHEN t.f = [''] THEN 'blank'
         WHEN t.f = ['userId', 'movieId', 'rating', 'timestamp'] THEN 'header'
         WHEN len(t.f) <> 4 THEN 'field_count'
         WHEN t.user_id IS NULL OR t.movie_id IS NULL THEN 'bad_id'
         WHEN t.rating IS NULL OR t.rating NOT BETWEEN 0.5 AND 5 THEN 'bad_rating'
         WHEN t.ts IS NULL THEN 'bad_ts'
         ELSE 'ok' END AS status,
    a.user_id, a.movie_id, a.rating, a.ts
FROM typed t LEFT JOIN accepted a USING (line_id)"""


def merge_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports by user and movie, keeping the last line read for each key."""
    return merge_exports(
        spark, table_path(data_dir, "rating_lines"), new_scratch_path(spark, "exports")
    )


MERGE_CSV_EXPORTS_SQL = f"""WITH {FIELDS_CTE}
SELECT user_id, movie_id, rating, ts, line_id, file_name FROM accepted
QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id, movie_id)"""


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per user and movie, with the valid row count before deduplication."""
    return deduplicate_ratings(load_valid_ratings(spark, data_dir))


LATEST_RATINGS_SQL = f"""WITH {USABLE_RATINGS_CTE}
SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n_rows FROM usable
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1"""


def merge_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current ratings after applying the feed's inserts, updates and deletes."""
    history_path = table_path(data_dir, "ratings")
    feed_path = table_path(data_dir, "rating_feed")
    return merge_feed(
        spark, history_path, feed_path, new_scratch_path(spark, "current")
    )


MERGE_RATING_FEED_SQL = f"""WITH {USABLE_RATINGS_CTE}, versions AS (
    SELECT user_id, movie_id, rating, ts, 'history' AS origin, 'rate' AS kind, 0 AS event_id
    FROM usable
    UNION ALL
    SELECT user_id, movie_id, rating, ts, 'feed', event_kind, event_id FROM rating_feed
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
      AND (event_kind = 'remove' OR event_kind = 'rate' AND rating BETWEEN 0.5 AND 5)
)
SELECT user_id, movie_id, rating, ts, origin FROM versions
QUALIFY kind = 'rate' AND 1 = row_number() OVER (PARTITION BY user_id, movie_id
    ORDER BY ts DESC, origin = 'feed' DESC, event_id DESC, rating DESC)"""
