"""A table of per-user movie sets, updated incrementally as ratings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.ratings import get_changed_sets, movie_sets
from reelkin.sources.artifacts import SETS_SCHEMA
from reelkin.sources.keyed_table import KeyedTable
from reelkin.sources.scratch import materialize


class SetsTable(KeyedTable):
    """Stores ``user_id, n_movies, movie_ids`` for every user, with no minimum movie count."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SETS_SCHEMA, ["user_id"])

    def grown_by(self, ratings_df: DataFrame) -> DataFrame:
        """Return the movie sets that `ratings_df` creates or extends, ready to be upserted."""
        incoming_df = materialize(movie_sets(ratings_df, min_movies=1))
        existing_df = self.read(matching=incoming_df.select("user_id"))
        return materialize(get_changed_sets(existing_df, incoming_df))
