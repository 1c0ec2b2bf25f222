"""Queries that replay stored tables through the streaming jobs and return the final results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.joins import choose_partition_count
from reelkin.plans.sql_views import RATING_EVENTS_CTE, RECENT_EVENTS_CTE, MOVIE_SETS_CTE
from reelkin.sources.scratch import new_scratch_path
from reelkin.sources.tables import read_table
from reelkin.streaming.charts import DailyTrending, TopMovies
from reelkin.streaming.landing import FeedLanding
from reelkin.streaming.list_hits import ListHits
from reelkin.streaming.runner import StreamJob, replay
from reelkin.streaming.users import RecentHistories, TwinMatches, UserSets


def _run_backfill(job: StreamJob, data_dir: str) -> DataFrame:
    streams = (replay(job.spark, data_dir, name) for name in job.inputs)
    n_partitions = max(
        choose_partition_count(read_table(job.spark, data_dir, name))
        for name in job.inputs
    )
    return job.catch_up(*streams, state_partitions=n_partitions)


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate the feed, quarantining invalid events and flagging early and late ones."""
    return _run_backfill(
        FeedLanding(spark, new_scratch_path(spark, "landing")), data_dir
    ).drop("arrived_ts")


STREAM_INGEST_FEED_SQL = """
SELECT DISTINCT event_id, user_id, movie_id, rating, ts, event_kind,
    CASE WHEN user_id IS NULL OR movie_id IS NULL OR ts IS NULL
           OR event_kind NOT IN ('rate', 'remove')
           OR event_kind = 'rate' AND (rating IS NULL OR rating NOT BETWEEN 0.5 AND 5)
         THEN 'invalid'
         WHEN ts > arrived_ts THEN 'early'
         WHEN arrived_ts::HUGEINT - ts > 86400 THEN 'late'
         ELSE 'ok' END AS status
FROM rating_feed"""


def stream_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 100 movies by rating count as ratings are inserted, updated and deleted."""
    return _run_backfill(
        TopMovies(spark, new_scratch_path(spark, "top-movies")), data_dir
    )


STREAM_TOP_MOVIES_SQL = """WITH deciding AS (
    SELECT * FROM rating_feed
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
      AND (event_kind = 'remove' OR event_kind = 'rate' AND rating BETWEEN 0.5 AND 5)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, event_id DESC) = 1
)
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
    row_number() OVER (ORDER BY n_ratings DESC, mean_rating DESC, movie_id) AS pos
FROM deciding WHERE event_kind = 'rate' GROUP BY movie_id QUALIFY pos <= 100"""


def stream_daily_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten movies by distinct raters, counting events that arrived within a day."""
    return _run_backfill(
        DailyTrending(spark, new_scratch_path(spark, "trending")), data_dir
    )


STREAM_DAILY_TRENDING_SQL = f"""WITH {RATING_EVENTS_CTE}
SELECT ts - (ts % 86400 + 86400) % 86400 AS day_start, movie_id,
    count(DISTINCT user_id) AS n_users,
    row_number() OVER (PARTITION BY day_start ORDER BY n_users DESC, movie_id) AS pos
FROM rated
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND arrived_ts::HUGEINT - ts BETWEEN 0 AND 86400
GROUP BY day_start, movie_id QUALIFY pos <= 10"""


def stream_user_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's set of rated movies as the history is replayed."""
    return _run_backfill(
        UserSets(spark, new_scratch_path(spark, "user-sets")), data_dir
    )


STREAM_USER_MOVIE_SETS_SQL = f"WITH {MOVIE_SETS_CTE} SELECT * FROM sets"


def stream_recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's latest 100 rating events from the feed."""
    return _run_backfill(
        RecentHistories(spark, new_scratch_path(spark, "histories")), data_dir
    )


STREAM_RECENT_HISTORY_SQL = (
    f"WITH {RECENT_EVENTS_CTE} SELECT user_id, pos, event_id, movie_id, ts FROM recent"
)


def stream_list_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies in each recommendation list that the user rated within a week of it being served."""
    return _run_backfill(
        ListHits(spark, new_scratch_path(spark, "list-hits")), data_dir
    )


STREAM_LIST_HITS_SQL = f"""WITH {RATING_EVENTS_CTE}, slots AS (
    SELECT list_id, user_id, served_ts, unnest(recs).movie_id AS movie_id,
        generate_subscripts(recs, 1) AS pos
    FROM served_lists
), matches AS (
    SELECT list_id, movie_id, pos, ts FROM slots JOIN rated USING (user_id, movie_id)
    WHERE pos <= 100 AND ts::HUGEINT - served_ts BETWEEN 0 AND 604799
)
SELECT list_id, model_name, count(DISTINCT movie_id) AS n_hits, min(pos) AS best_pos,
    min(ts) AS first_hit_ts
FROM served_lists LEFT JOIN matches USING (list_id) GROUP BY list_id, model_name"""


def stream_twin_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each new user in the feed to the most similar existing user."""
    job = TwinMatches(spark, new_scratch_path(spark, "twin-matches"))
    return _run_backfill(
        job.index_history(read_table(spark, data_dir, "ratings")), data_dir
    )
