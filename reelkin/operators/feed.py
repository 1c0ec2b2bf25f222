"""Views of the change feed, which has at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.defaults import DAY_SECONDS
from reelkin.operators.ratings import is_rating_in_range


def filter_rating_events(feed: DataFrame) -> DataFrame:
    """Return rating events without deduplicating them, for idempotent consumers."""
    return feed.filter("event_kind = 'rate'").select(
        "event_id", "user_id", "movie_id", "rating", "ts"
    )


def distinct_rating_events(feed: DataFrame) -> DataFrame:
    """Return rating events deduplicated by ``event_id``. Redeliveries are identical in every column."""
    return filter_rating_events(feed).dropDuplicates(["event_id"])


def is_valid_change() -> Column:
    """Check whether an event is a removal or an in-range rating, with non-null ids and timestamp."""
    has_required_fields = F.expr(
        "user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL"
    )
    kind = F.col("event_kind")
    is_applicable = (kind == "remove") | ((kind == "rate") & is_rating_in_range())
    return F.coalesce(has_required_fields & is_applicable, F.lit(False))


def rating_changes(feed: DataFrame) -> DataFrame:
    """Return valid changes as ``user_id, movie_id, rating, ts, event_id``; removals have a null rating."""
    return feed.filter(is_valid_change()).selectExpr(
        "user_id",
        "movie_id",
        "if(event_kind = 'rate', rating, NULL) AS rating",
        "ts",
        "event_id",
    )


def with_status(feed: DataFrame, max_delay: int = DAY_SECONDS) -> DataFrame:
    """Add a ``status`` column: ``invalid``, ``early`` (event time after arrival), ``late`` or ``ok``."""
    status = (
        F.when(~is_valid_change(), "invalid")
        .when(F.col("ts") > F.col("arrived_ts"), "early")
        .when(is_on_time(max_delay), "ok")
        .otherwise("late")
    )
    return feed.withColumn("status", status)


def is_on_time(max_delay: int = DAY_SECONDS) -> Column:
    """Check whether an event arrived between 0 and `max_delay` seconds after its event time."""
    return F.try_subtract("arrived_ts", "ts").between(0, max_delay)
