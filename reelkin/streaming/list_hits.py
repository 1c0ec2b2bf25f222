"""Streaming hit rate: join served recommendation lists with subsequent ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.defaults import WEEK_SECONDS
from reelkin.operators.attribution import compute_list_outcomes, time_bucket_sql
from reelkin.operators.feed import filter_rating_events
from reelkin.operators.ratings import LINK_KEYS
from reelkin.operators.serving import truncate_served_lists
from reelkin.sources.keyed_table import KeyedTable
from reelkin.sources.scratch import materialize
from reelkin.streaming.runner import StreamJob

_LISTS_SCHEMA = (
    "period bigint, list_id bigint, user_id bigint, model_name string, served_ts bigint,"
    " movie_ids array<bigint>"
)
_EVENTS_SCHEMA = "period bigint, user_id bigint, movie_id bigint, ts bigint"


class ListHits(StreamJob):
    """Track hits per served list: recommended movies that the user rated within the attribution window.

    Lists and ratings can arrive in either order and arbitrarily far apart, so both are stored, sorted
    by period and user. Each micro-batch reads and recomputes only the affected users and periods.
    """

    inputs = ("served_lists", "rating_feed")

    def __init__(self, spark: SparkSession, path: str, window: int = WEEK_SECONDS):
        super().__init__(spark, path)
        self.window = window
        self.lists = KeyedTable(
            spark, f"{path}/lists", _LISTS_SCHEMA, ["period", "user_id", "list_id"]
        )
        self.events = KeyedTable(
            spark, f"{path}/events", _EVENTS_SCHEMA, ["period", *LINK_KEYS, "ts"]
        )
        self.outcomes = KeyedTable(
            spark,
            f"{path}/outcomes",
            "list_id bigint, model_name string, n_hits bigint, best_pos bigint, first_hit_ts bigint",
            ["list_id"],
        )

    def state_settings(self) -> dict:
        return {"window": self.window}

    def prepare(self, served_lists_df: DataFrame, feed_df: DataFrame) -> DataFrame:
        events_df = filter_rating_events(feed_df).select(*LINK_KEYS, "ts").dropna()
        return truncate_served_lists(served_lists_df).unionByName(
            events_df, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        period_sql = time_bucket_sql("coalesce(served_ts, ts)", self.window)
        batch_df = batch_df.selectExpr("*", f"{period_sql} AS period")
        new_lists_df = batch_df.filter("list_id IS NOT NULL").drop("movie_id", "ts")
        self.lists.upsert(new_lists_df, batch_id)
        self.events.upsert(
            batch_df.filter("list_id IS NULL").select("period", *LINK_KEYS, "ts"),
            batch_id,
        )

        # A list can match ratings from its own period and the next one.
        affected_periods_sql = (
            "explode(sequence(period - int(list_id IS NULL), period)) AS period"
        )
        affected_keys_df = materialize(
            batch_df.selectExpr("user_id", affected_periods_sql).distinct()
        )
        event_keys_df = affected_keys_df.selectExpr(
            "user_id", "explode(array(period, period + 1)) AS period"
        )
        lists_df = self.lists.read(
            before=batch_id, matching=affected_keys_df
        ).unionByName(new_lists_df)
        events_df = materialize(self.events.read(matching=event_keys_df))
        self.outcomes.upsert(
            compute_list_outcomes(lists_df, events_df, self.window), batch_id
        )

    def result(self) -> DataFrame:
        """Return ``list_id, model_name, n_hits, best_pos, first_hit_ts`` for every list processed so far."""
        return self.outcomes.read()
