"""Stateful streaming transformations backed by Spark's state store.

Each micro-batch reads, updates and emits state only for the keys it contains.
Tasks pre-aggregate before the shuffle, which limits skew even if one user has a third of all events.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from reelkin.defaults import DEFAULT_TOP_K
from reelkin.functions.keyed_state import Highest, listed_events, signed_ratings
from reelkin.operators.ratings import drop_null_ids

# Number of state shards per user, hashed by movie ID. Must not change for a job with existing state.
RATING_STRIPES = 4


def _track_top_rows_per_key(
    df: DataFrame, top_k: Highest, output_fn: Callable, output_schema: str
) -> DataFrame:
    key_cols = df.columns[: top_k.n_keys]
    packed_schema = ", ".join([*(f"{key} bigint" for key in key_cols), "packed binary"])
    grouped = df.mapInArrow(top_k.thin_out, packed_schema).groupBy(key_cols)
    update_fn = partial(top_k.update, output_fn)
    timeout = GroupStateTimeout.NoTimeout
    return grouped.applyInPandasWithState(
        update_fn, output_schema, "packed binary", "update", timeout
    )


def accumulate_movie_sets(ratings: DataFrame) -> DataFrame:
    """Return the cumulative movie set of each user in a batch as ``user_id, n_movies, movie_ids``."""
    movie_ids = F.sort_array(F.collect_set("movie_id")).alias("movie_ids")
    user_sets = drop_null_ids(ratings).groupBy("user_id").agg(movie_ids)
    return user_sets.selectExpr(
        "user_id", "bigint(size(movie_ids)) AS n_movies", "movie_ids"
    )


def track_latest_events(events: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Emit ``user_id, events`` whenever a user's latest `k` events (``ts, movie_id, event_id``) change.

    Only those events are kept in state. A redelivered event is either already there or too old to qualify.
    """
    valid_events = events.select("user_id", "ts", "movie_id", "event_id").dropna()
    schema = ", ".join(
        [
            "user_id bigint",
            *(f"{name} array<bigint>" for name in valid_events.columns[1:]),
        ]
    )
    latest = _track_top_rows_per_key(
        valid_events,
        Highest(n_keys=1, n_values=3, n_grouped=0, k=k),
        listed_events,
        schema,
    )
    return latest.select(
        "user_id", F.arrays_zip(*valid_events.columns[1:]).alias("events")
    )


def compute_rating_deltas(changes: DataFrame) -> DataFrame:
    """Convert each batch of `rating_changes` to deltas of movie totals: ``movie_id, n_ratings, rating_sum``.

    The state holds the latest event per user and movie. A newer event emits both a retraction of
    the old rating (as negative values) and the new rating. Stale events emit nothing.
    """
    sharded_changes = changes.selectExpr(
        *("user_id", f"pmod(xxhash64(movie_id), {RATING_STRIPES}) AS stripe"),
        *("movie_id", "ts", "coalesce(event_id, -1) AS event_id", "rating"),
    )
    schema = "movie_id array<bigint>, sign array<bigint>, rating array<double>"
    deltas = _track_top_rows_per_key(
        sharded_changes,
        Highest(n_keys=2, n_values=4, n_grouped=1, k=1),
        signed_ratings,
        schema,
    )
    return (
        deltas.selectExpr("inline(arrays_zip(movie_id, sign, rating))")
        .where("rating IS NOT NULL AND NOT isnan(rating)")
        .selectExpr("movie_id", "sign AS n_ratings", "sign * rating AS rating_sum")
    )
