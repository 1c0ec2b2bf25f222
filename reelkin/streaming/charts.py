"""Streaming top-k movie rankings computed from the live rating feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.defaults import DAY_SECONDS, DEFAULT_TOP_K, SMALL_TOP_K
from reelkin.operators.feed import is_on_time, filter_rating_events, rating_changes
from reelkin.operators.ordering import collect_ordered_list, top_per_group
from reelkin.operators.popularity import merge_movie_totals, top_movies
from reelkin.operators.ratings import LINK_KEYS, distinct_keys, drop_null_ids
from reelkin.sources.commits import CommitLog
from reelkin.sources.keyed_table import KeyedTable
from reelkin.sources.scratch import materialize
from reelkin.streaming.runner import StreamJob
from reelkin.streaming.state import RATING_STRIPES, compute_rating_deltas


class TopMovies(StreamJob):
    """Maintain the `k` most-rated movies as ratings are inserted, updated and deleted.

    A stateful operator converts each event into deltas to its movie's totals. Totals are therefore never
    recomputed from scratch, and a micro-batch reads only the ratings of the users it contains.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, k: int = DEFAULT_TOP_K):
        super().__init__(spark, path)
        self.k = k
        self.totals = CommitLog(
            spark,
            f"{path}/totals",
            "movie_id bigint, n_ratings bigint, rating_sum double",
        )
        self.chart = CommitLog(
            spark,
            f"{path}/chart",
            "movie_id bigint, n_ratings bigint, mean_rating double, pos bigint",
        )

    def state_settings(self) -> dict:
        return {"stripes": RATING_STRIPES}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return compute_rating_deltas(rating_changes(stream_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.append(
            merge_movie_totals(self.totals.latest(batch_id).unionByName(batch_df)),
            batch_id,
        )
        self.chart.append(top_movies(self.totals.latest(), self.k), batch_id)

    def result(self) -> DataFrame:
        """Return ``movie_id, n_ratings, mean_rating, pos`` as of the latest micro-batch."""
        return self.chart.latest()


class DailyTrending(StreamJob):
    """Maintain each day's top `k` movies by the number of distinct users who rated them on time.

    Counts never decrease, so a day's new top-k can be computed from its previous top-k and the
    updated counts alone.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, k: int = SMALL_TOP_K):
        super().__init__(spark, path)
        self.k = k
        schema = (
            "day_start bigint, movies array<struct<movie_id: bigint, n_users: bigint>>"
        )
        self.days = KeyedTable(spark, f"{path}/days", schema, ["day_start"])

    def state_settings(self) -> dict:
        return {"k": self.k}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        ratings_df = drop_null_ids(filter_rating_events(stream_df.filter(is_on_time())))
        return (
            ratings_df.selectExpr(
                f"ts - pmod(ts, {DAY_SECONDS}) AS day_start", *LINK_KEYS
            )
            .dropDuplicates()
            .groupBy("day_start", "movie_id")
            .agg(F.count("*").alias("n_users"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_top_df = materialize(self._best(batch_df).drop("pos"))
        previous_top_df = self.days.read(
            before=batch_id, matching=distinct_keys(batch_top_df, "day_start")
        )
        counts_df = (
            batch_top_df.unionByName(
                previous_top_df.selectExpr("day_start", "inline(movies)")
            )
            .groupBy("day_start", "movie_id")
            .agg(F.max("n_users").alias("n_users"))
        )
        ranked_movies = collect_ordered_list("struct(movie_id, n_users)").alias(
            "movies"
        )
        self.days.upsert(
            self._best(counts_df).groupBy("day_start").agg(ranked_movies),
            batch_id,
            one_per_key=True,
        )

    def _best(self, counts_df: DataFrame) -> DataFrame:
        return top_per_group(
            counts_df, ["day_start"], [F.desc("n_users"), "movie_id"], self.k
        )

    def result(self) -> DataFrame:
        """Return ``day_start, movie_id, n_users, pos`` for every day processed so far."""
        exploded_df = self.days.read().selectExpr(
            "day_start", "posexplode(movies) AS (index, entry)"
        )
        return exploded_df.selectExpr(
            "day_start", "entry.*", "bigint(index + 1) AS pos"
        )
