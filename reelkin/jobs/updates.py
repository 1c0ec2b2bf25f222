"""Jobs that incrementally update stored ratings, splits and sets from a change feed batch.

Each job bootstraps its table from the history on the first run and does not read the history again.
Jobs are idempotent: replaying a feed or retrying after a failure gives the same table as one clean
run. The change report is written before the commit so that a failure cannot lose it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.defaults import SIMILARITY_THRESHOLD
from reelkin.operators.feed import (
    filter_rating_events,
    distinct_rating_events,
    rating_changes,
)
from reelkin.operators.ratings import (
    LINK_KEYS,
    count_rows_by_key,
    sets_of_stored,
    filter_valid_ratings,
)
from reelkin.operators.splitting import (
    HOLDOUTS,
    label_by_recency,
    relabel_incrementally,
)
from reelkin.operators.twins import diff_similar_pairs
from reelkin.sources.commits import CommitLog
from reelkin.sources.keyed_table import KeyedTable
from reelkin.sources.outputs import overwrite_parquet
from reelkin.sources.rating_source import HistorySource
from reelkin.sources.scratch import frees_scratch, materialize
from reelkin.sources.sets_table import SetsTable
from reelkin.sources.tables import SCHEMAS, read_parquet

# Sentinel ``source_file`` for feed rows, which use their event id as ``source_row``.
FEED_SOURCE = 0


def merge_feed(spark: SparkSession, history: str, feed: str, table: str) -> DataFrame:
    """Apply a feed of inserts, updates and deletes to a table of current ratings.

    The latest timestamp takes precedence; ties prefer the feed over the history, then the later
    event, then the higher rating. Deletes are stored as tombstones with a null rating so that a
    stale event cannot undo them. Returns the current ratings with their ``origin``.
    """
    schema = f"{SCHEMAS['ratings']}, event_id bigint"
    target = KeyedTable(
        spark, table, schema, LINK_KEYS, precedence=("ts", "event_id", "rating")
    )
    if not target.exists():
        ratings = filter_valid_ratings(read_parquet(spark, history, "ratings"))
        target.upsert(ratings.selectExpr("*", "bigint(NULL) AS event_id"))
    target.upsert(rating_changes(read_parquet(spark, feed, "rating_feed")))
    origin_expr = "if(event_id IS NULL, 'history', 'feed') AS origin"
    return (
        target.read()
        .filter("rating IS NOT NULL")
        .selectExpr(*LINK_KEYS, "rating", "ts", origin_expr)
    )


def _open_split_log(spark: SparkSession, table: str) -> CommitLog:
    schema = (
        f"{SCHEMAS['ratings']}, source_file bigint, source_row bigint, split string"
    )
    return CommitLog(spark, table, schema)


def read_refreshed_split(spark: SparkSession, table: str) -> DataFrame:
    """Read the rows maintained by `refresh_split` with their ``split`` labels, including pending rows."""
    commit_log = _open_split_log(spark, table)
    train = commit_log.read().drop("commit").filter("split = 'train'")
    return train.unionByName(commit_log.latest().filter("split <> 'train'"))


@frees_scratch
def refresh_split(
    spark: SparkSession, history: str, feed: str, table: str, changes: str
) -> DataFrame:
    """Add a feed's new ratings to a stored per-user split and report whose held-out movies changed.

    The training set is append-only, so each commit adds to it and replaces only the other rows.
    Writes to CHANGES, and returns, each user's ``n_train``, held-out movies and ``change_kind``
    (added, moved or same).
    """
    commit_log = _open_split_log(spark, table)
    if commit_log.last() is None:
        labelled = label_by_recency(
            HistorySource(spark, history).ratings, HistorySource.time_order
        )
        commit_log.append(labelled, partition_by="split")
    before = read_refreshed_split(spark, table)

    events = filter_valid_ratings(
        distinct_rating_events(read_parquet(spark, feed, "rating_feed"))
    )
    events_with_lineage = events.selectExpr(
        "*", f"{FEED_SOURCE}L AS source_file", "event_id AS source_row"
    )
    applied_events = before.filter(f"source_file = {FEED_SOURCE}")
    new_rows = materialize(
        events_with_lineage.drop("event_id").join(
            applied_events, "source_row", "left_anti"
        )
    )

    relabelled = materialize(
        relabel_incrementally(
            before.filter("split <> 'train'"), new_rows, HistorySource.time_order
        )
    )
    after = before.filter("split = 'train'").unionByName(relabelled)
    report = overwrite_parquet(_holdout_changes(before, after), changes)
    if not new_rows.isEmpty():
        commit_log.append(relabelled, partition_by="split")
    return report


def _holdout_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    def pivot_holdouts(df: DataFrame, alias: str) -> DataFrame:
        movie_exprs = (
            f"max(if(split = '{split}', movie_id, NULL)) AS {split}_movie_id"
            for split in HOLDOUTS
        )
        by_user = df.filter(F.col("split").isin(*HOLDOUTS)).groupBy("user_id")
        return by_user.agg(F.expr(f"struct({', '.join(movie_exprs)}) AS {alias}"))

    change_expr = (
        "CASE WHEN old IS NULL THEN 'added' WHEN old = new THEN 'same' ELSE 'moved' END"
    )
    return (
        count_rows_by_key(after.filter("split = 'train'"), "user_id", "n_train")
        .join(pivot_holdouts(after, "new"), "user_id")
        .join(pivot_holdouts(before, "old"), "user_id", "left")
        .selectExpr("user_id", "n_train", "new.*", f"{change_expr} AS change_kind")
    )


@frees_scratch
def update_twins(
    spark: SparkSession,
    history: str,
    feed: str,
    table: str,
    changes: str,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Add a feed's movies to a table of user sets and write the added and removed similar pairs to CHANGES."""
    sets_table = SetsTable(spark, table)
    if not sets_table.exists():
        sets_table.upsert(
            sets_of_stored(read_parquet(spark, history, "ratings"), min_movies=1),
            one_per_key=True,
        )
    updated_sets = sets_table.grown_by(
        filter_rating_events(read_parquet(spark, feed, "rating_feed"))
    )
    report = overwrite_parquet(
        diff_similar_pairs(sets_table.read(), updated_sets, threshold), changes
    )
    if not updated_sets.isEmpty():
        sets_table.upsert(updated_sets, one_per_key=True)
    return report
