"""Streaming jobs that incrementally update per-user tables from incoming ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.defaults import DEFAULT_TOP_K, MIN_ACTIVITY, SIMILARITY_THRESHOLD
from reelkin.functions.similarity import (
    HASH_FAMILY,
    Banding,
    jaccard,
    intersection_size,
)
from reelkin.operators.copies import DuplicateGroups
from reelkin.operators.feed import filter_rating_events
from reelkin.operators.joins import lookup_join
from reelkin.operators.minhash import band_buckets, bucket_matches, signatures_of_sets
from reelkin.operators.ordering import top_per_group
from reelkin.operators.ratings import distinct_keys, movie_sets
from reelkin.sources.artifacts import INDEX_KEYS, INDEX_SCHEMA
from reelkin.sources.keyed_table import KeyedTable
from reelkin.sources.scratch import materialize, scratch_scope
from reelkin.sources.sets_table import SetsTable
from reelkin.streaming.runner import StreamJob
from reelkin.streaming.state import accumulate_movie_sets, track_latest_events

# LSH banding tuned for recall: finds a match with probability 0.79 at Jaccard 0.5, and 0.999 at 0.7.
MATCH_BANDING = Banding(24, 4)
MATCH_HASHES = MATCH_BANDING.n_bands * MATCH_BANDING.band_size


class UserSets(StreamJob):
    """Maintain each user's set of rated movies. A batch reads and writes only its own users' sets."""

    inputs = ("ratings",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.sets = SetsTable(spark, f"{path}/sets")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return accumulate_movie_sets(stream).filter(f"n_movies >= {MIN_ACTIVITY}")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.sets.upsert(batch, batch_id, one_per_key=True)

    def result(self) -> DataFrame:
        """Return ``user_id, n_movies, movie_ids`` for users with enough movies for a similarity search."""
        return self.sets.read()


class RecentHistories(StreamJob):
    """Maintain each user's latest rating events, inserting late arrivals in event-time order."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, k: int = DEFAULT_TOP_K):
        super().__init__(spark, path)
        self.k = k
        schema = "user_id bigint, events array<struct<ts: bigint, movie_id: bigint, event_id: bigint>>"
        self.histories = KeyedTable(spark, f"{path}/histories", schema, ["user_id"])

    def state_settings(self) -> dict:
        return {"k": self.k}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return track_latest_events(filter_rating_events(stream), self.k)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.histories.upsert(batch, batch_id, one_per_key=True)

    def result(self) -> DataFrame:
        """Return ``user_id, pos, event_id, movie_id, ts``, where ``pos`` 1 is the user's latest event."""
        exploded = self.histories.read().selectExpr(
            "user_id", "posexplode(events) AS (index, event)"
        )
        return exploded.selectExpr(
            "user_id",
            "bigint(index + 1) AS pos",
            "event.event_id",
            "event.movie_id",
            "event.ts",
        )


class TwinMatches(StreamJob):
    """Track the most similar existing user for each new user as ratings arrive.

    Call `index_history` once before the first start. Streamed movie sets accumulate in the state store.
    When a new user rates a movie, candidates are retrieved from the LSH index and scored by exact
    Jaccard similarity. Users, buckets and candidates are all looked up by key in sorted tables.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, path: str, threshold: float = SIMILARITY_THRESHOLD
    ):
        super().__init__(spark, path)
        self.threshold = threshold
        schema = "user_id bigint, n_movies bigint, twin_id bigint, jaccard double"
        self.matches = KeyedTable(spark, f"{path}/matches", schema, ["user_id"])
        self._known_sets = SetsTable(spark, f"{path}/established/sets")
        self._known_users = KeyedTable(
            spark, f"{path}/established/users", "user_id bigint", ["user_id"]
        )
        self._index = KeyedTable(
            spark, f"{path}/established/index", INDEX_SCHEMA, INDEX_KEYS
        )

    def index_history(self, ratings: DataFrame) -> TwinMatches:
        """Index existing users if not yet indexed, keeping only the first user per distinct movie set."""
        if not self._known_users.exists():
            with scratch_scope(self.spark):
                groups = DuplicateGroups(movie_sets(ratings)).groups
                representatives = groups.selectExpr(
                    "group_id AS user_id", "n_movies", "movie_ids"
                )
                self._known_sets.upsert(representatives, 0, one_per_key=True)
                signatures = signatures_of_sets(
                    self._known_sets.read().drop("n_movies"), MATCH_HASHES
                )
                self._index.upsert(
                    materialize(band_buckets(signatures, MATCH_BANDING)),
                    0,
                    one_per_key=True,
                )
                self._known_users.upsert(
                    distinct_keys(ratings, "user_id"), 0, one_per_key=True
                )
        return self

    def state_settings(self) -> dict:
        return {
            "threshold": self.threshold,
            "banding": MATCH_BANDING,
            "hash_family": HASH_FAMILY,
        }

    def prepare(self, stream: DataFrame) -> DataFrame:
        if not self._known_users.exists():
            raise RuntimeError(
                "Twin matches need the rating history before their first start."
            )
        return accumulate_movie_sets(filter_rating_events(stream)).filter(
            f"n_movies >= {MIN_ACTIVITY}"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        existing_users = materialize(
            self._known_users.read(matching=batch.select("user_id"))
        )
        new_users = materialize(
            lookup_join(batch, existing_users, "user_id", "left_anti")
        )
        self.matches.upsert(self._best_matches(new_users), batch_id, one_per_key=True)

    def _best_matches(self, user_sets: DataFrame) -> DataFrame:
        probes = band_buckets(
            signatures_of_sets(user_sets, MATCH_HASHES), MATCH_BANDING
        )
        probes = materialize(probes.select("user_id", "bucket"))
        index_entries = self._index.read(matching=distinct_keys(probes, "bucket"))
        candidate_pairs = materialize(bucket_matches(probes, index_entries))
        candidate_ids = distinct_keys(candidate_pairs, "match_id").toDF("user_id")
        candidate_sets = self._known_sets.read(matching=candidate_ids)
        candidate_sets = materialize(
            candidate_sets.toDF("match_id", "n_known", "known_ids")
        )
        similar_pairs = (
            lookup_join(
                lookup_join(candidate_pairs, candidate_sets, "match_id"),
                user_sets,
                "user_id",
            )
            .withColumn("n_common", intersection_size("movie_ids", "known_ids"))
            .withColumn("jaccard", jaccard("n_common", "n_movies", "n_known"))
            .filter(F.col("jaccard") >= self.threshold)
            .selectExpr("user_id", "match_id AS twin_id", "jaccard")
        )
        best_matches = top_per_group(
            similar_pairs, ["user_id"], [F.desc("jaccard"), "twin_id"], 1
        ).drop("pos")
        return user_sets.select("user_id", "n_movies").join(
            best_matches, "user_id", "left"
        )

    def result(self) -> DataFrame:
        """Return ``user_id, n_movies, twin_id, jaccard`` per new user, with nulls if there is no match."""
        return self.matches.read()
