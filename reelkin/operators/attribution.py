"""Attribute ratings to previously served recommendation lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.defaults import WEEK_SECONDS
from reelkin.operators.joins import lookup_join
from reelkin.operators.ratings import LINK_KEYS, distinct_links
from reelkin.sources.scratch import materialize

_IMPRESSION_KEYS = [*LINK_KEYS, "served_ts"]


def time_bucket_sql(ts_expr: str, bucket_seconds: int) -> str:
    """Return a SQL expression for the index of the fixed-width time bucket containing `ts_expr`."""
    return f"({ts_expr} div {bucket_seconds})"


def compute_list_outcomes(
    lists: DataFrame, events: DataFrame, window_seconds: int = WEEK_SECONDS
) -> DataFrame:
    """Compute hit metrics per list. A hit is a movie the user rated within `window_seconds` of serving.

    Returns ``list_id, model_name, n_hits, best_pos, first_hit_ts``. Joining lists directly to events
    would fan out, pairing every list of a highly active user with every repeated rating. Instead, each
    impression is matched only to the user's next rating of that movie.
    """
    ratings = events.select(*LINK_KEYS, "ts").dropna()
    impressions = lists.selectExpr(
        "list_id", "user_id", "served_ts", "posexplode(movie_ids) AS (index, movie_id)"
    )
    impressions = materialize(
        lookup_join(
            impressions, materialize(distinct_links(ratings)), LINK_KEYS, "left_semi"
        )
    )
    next_ratings = materialize(
        _find_next_rating(impressions.select(_IMPRESSION_KEYS), ratings, window_seconds)
    )
    hits = (
        lookup_join(impressions, next_ratings, _IMPRESSION_KEYS)
        .groupBy("list_id")
        .agg(
            F.expr("bigint(size(collect_set(movie_id))) AS n_hits"),
            F.expr("bigint(min(index) + 1) AS best_pos"),
            F.expr("min(next_ts) AS first_hit_ts"),
        )
    )
    return (
        lists.select("list_id", "model_name")
        .join(hits, "list_id", "left")
        .fillna(0, ["n_hits"])
    )


def _find_next_rating(
    impressions: DataFrame, ratings: DataFrame, window_seconds: int
) -> DataFrame:
    """Return ``next_ts`` for each distinct impression followed by a rating within the attribution window.

    Impressions and ratings are unioned and partitioned by user, movie and time bucket, with each rating
    also copied to the previous bucket. Deduplicating to one row per second bounds the partition size.
    """
    served_bucket = time_bucket_sql("served_ts", window_seconds)
    rating_bucket = time_bucket_sql("ts", window_seconds)
    timeline = impressions.selectExpr("*", f"{served_bucket} AS period").unionByName(
        ratings.selectExpr(
            "*", f"explode(array({rating_bucket}, {rating_bucket} - 1)) AS period"
        ),
        allowMissingColumns=True,
    )
    next_ts_sql = (
        "min(ts) OVER (PARTITION BY user_id, movie_id, period ORDER BY second DESC)"
    )
    return (
        timeline.groupBy(
            *LINK_KEYS, "period", F.coalesce("ts", "served_ts").alias("second")
        )
        .agg(F.max("served_ts").alias("served_ts"), F.max("ts").alias("ts"))
        .selectExpr(*_IMPRESSION_KEYS, f"{next_ts_sql} AS next_ts")
        .filter(f"next_ts - served_ts < {window_seconds}")
    )
