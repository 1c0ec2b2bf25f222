"""Train, validation and test splits of a rating history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.defaults import MIN_ACTIVITY
from reelkin.operators.joins import SkewAwareLayout, lookup_join
from reelkin.operators.ordering import number_rows, exact_quantiles
from reelkin.operators.ratings import LINK_KEYS, latest_rows_per_user, semi_join
from reelkin.sources.scratch import materialize

HOLDOUTS = ("validation", "test")
SPLITS = ("train", *HOLDOUTS)

# Split label for users who do not have enough rows to be split yet.
WAITING = "waiting"

# Chronological sort order of a user's rows. Ratings arrive in bursts, so timestamps need tie-breakers.
TIME_ORDER = ("ts", "movie_id", "rating")

_HOLDOUT_PREDICATE = "split IN ('validation', 'test')"
_SPLIT_BY_POS = "CASE pos WHEN 1 THEN 'test' WHEN 2 THEN 'validation' ELSE 'train' END"


def label_latest_rows(
    ratings: DataFrame,
    order_cols: Sequence[str] = TIME_ORDER,
    min_rows: int = MIN_ACTIVITY,
) -> DataFrame:
    """Return each user's latest `min_rows` rows with their recency rank ``pos`` and ``split`` label.

    The latest row is test and the second latest is validation. For users with fewer than `min_rows`
    rows, all rows are returned and labelled waiting. Every row not returned is train, so the result
    defines the whole split without shuffling a user's full history into one partition.
    """
    if min_rows <= len(HOLDOUTS):
        raise ValueError("A user needs at least three rows to have one in each split.")
    split_sql = f"if(count(*) OVER (PARTITION BY user_id) < {min_rows}, '{WAITING}', {_SPLIT_BY_POS})"
    return latest_rows_per_user(ratings, min_rows, order_cols).withColumn(
        "split", F.expr(split_sql)
    )


def label_by_recency(
    ratings: DataFrame, order_cols: Sequence[str], min_rows: int = MIN_ACTIVITY
) -> DataFrame:
    """Add ``split`` to every row: train, validation, test or waiting (see `label_latest_rows`).

    `order_cols` must uniquely identify each of a user's rows. They are part of the join key, so
    hot users do not skew the join.
    """
    join_keys = ["user_id", *order_cols]
    latest_rows = label_latest_rows(ratings.select(join_keys), order_cols, min_rows)
    non_train_rows = materialize(latest_rows.filter("split <> 'train'").drop("pos"))
    labelled = ratings.join(non_train_rows, join_keys, "left").fillna(
        "train", ["split"]
    )
    return labelled.select(*ratings.columns, "split")


def relabel_incrementally(
    non_train_rows: DataFrame,
    new_rows: DataFrame,
    order_cols: Sequence[str],
    min_rows: int = MIN_ACTIVITY,
) -> DataFrame:
    """Label `new_rows` and the non-train rows of a previous split, matching a full recomputation.

    Adding rows can never move a row out of train, so the previous train rows are not needed.
    """
    join_keys = ["user_id", *order_cols]
    rows = non_train_rows.drop("split").unionByName(new_rows)
    # Previously split users already meet min_rows, even though their train rows are not included here.
    already_split_users = non_train_rows.filter("split = 'test'").selectExpr(
        "user_id", "true AS settled"
    )
    labels = (
        label_latest_rows(rows.select(join_keys), order_cols, min_rows)
        .join(already_split_users, "user_id", "left")
        .selectExpr(*join_keys, f"if(settled, {_SPLIT_BY_POS}, split) AS split")
    )
    return (
        rows.join(labels, join_keys, "left")
        .fillna("train", ["split"])
        .select(non_train_rows.columns)
    )


def label_by_time(
    ratings: DataFrame,
    train_fraction: Fraction = Fraction(8, 10),
    validation_fraction: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Add ``split`` using two exact global timestamp quantiles; equal timestamps get the same split."""
    train_end, validation_end = exact_quantiles(
        ratings, "ts", [train_fraction, train_fraction + validation_fraction]
    )
    split = (
        F.when(F.col("ts") <= F.lit(train_end), "train")
        .when(F.col("ts") <= F.lit(validation_end), "validation")
        .otherwise("test")
    )
    return ratings.withColumn("split", split)


def label_by_test_fraction(
    current_ratings: DataFrame,
    test_fraction: Fraction = Fraction(1, 5),
    min_movies: int = MIN_ACTIVITY,
) -> DataFrame:
    """Add ``split``: test for the latest `test_fraction` of each user's movies (rounded down), else train.

    `current_ratings` must have one row per user and movie. Users with fewer than `min_movies` are dropped.
    """
    newest_first = [F.desc("ts"), F.desc("movie_id")]
    recency_rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(*newest_first)
    )
    ranked = SkewAwareLayout.of(materialize(current_ratings), "user_id").map(
        lambda regular: regular.withColumn("pos", recency_rank),
        lambda hot: number_rows(hot, ["user_id", *newest_first]),
    )
    in_test = f"(pos - first + 1) * {test_fraction.denominator}L <= n_movies * {test_fraction.numerator}"
    return (
        ranked.with_totals(first=F.min("pos"), n_movies=F.count("*"))
        .filter(f"n_movies >= {min_movies}")
        .selectExpr(
            *current_ratings.columns, f"if({in_test}, 'test', 'train') AS split"
        )
    )


def drop_cold_start_rows(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Keep the `holdout` rows whose user and movie each appear in `train`."""
    return semi_join(semi_join(holdout, train, "movie_id"), train, "user_id")


def shared_key_counts(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Return ``key_kind, key_id, train_rows, holdout_rows`` for users and movies present in both inputs."""
    unpivot_sql = "stack(2, 'user', user_id, 'movie', movie_id) AS (key_kind, key_id)"
    return (
        train.selectExpr(unpivot_sql, "true AS in_train")
        .unionByName(holdout.selectExpr(unpivot_sql, "false AS in_train"))
        .groupBy("key_kind", "key_id")
        .agg(
            F.count_if("in_train").alias("train_rows"),
            F.count_if(~F.col("in_train")).alias("holdout_rows"),
        )
        .filter("key_id IS NOT NULL AND train_rows > 0 AND holdout_rows > 0")
    )


@dataclass(frozen=True)
class Split:
    """A dataset split that provides train aggregates and holdout rows to models.

    Train is represented as a ledger of ``user_id, movie_id, rating, weight``, where a row of weight -1
    retracts a matching row of weight 1. Totals that exclude a few rows then need one aggregation
    and no join. `all_users_warm` skips the user lookup when every holdout user has train rows, as in
    any per-user split. `untimed` lists the holdout splits that have no timestamps.
    """

    ledger: DataFrame
    holdouts: DataFrame
    all_users_warm: bool = False
    untimed: tuple[str, ...] = ()

    @classmethod
    def from_labelled(cls, df: DataFrame, all_users_warm: bool = False) -> Split:
        """Build a split from a DataFrame with a ``split`` column, such as a saved split."""
        return cls(
            _to_ledger_entries(df.filter("split = 'train'"), 1),
            df.filter(_HOLDOUT_PREDICATE),
            all_users_warm,
        )

    @classmethod
    def by_recency(cls, ratings: DataFrame, min_rows: int = MIN_ACTIVITY) -> Split:
        """Build the split defined by `label_latest_rows` without labelling or shuffling the full history."""
        non_train_rows = materialize(
            label_latest_rows(ratings, min_rows=min_rows).filter("split <> 'train'")
        )
        ledger = _to_ledger_entries(ratings, 1).unionByName(
            _to_ledger_entries(non_train_rows, -1)
        )
        return cls(
            ledger,
            non_train_rows.filter(_HOLDOUT_PREDICATE).drop("pos"),
            all_users_warm=True,
        )

    def train_totals(self, *keys: str | Column) -> DataFrame:
        """Aggregate train rows into ``n_ratings`` and ``rating_sum`` by user, movie or both."""
        return (
            self.ledger.groupBy(*keys)
            .agg(
                F.expr("sum(weight) AS n_ratings"),
                F.expr("sum(weight * rating) AS rating_sum"),
            )
            .filter("n_ratings > 0")
        )

    @cached_property
    def train_movies(self) -> DataFrame:
        """The materialized `train_totals` by movie."""
        return materialize(self.train_totals("movie_id"))

    def warm_holdouts(self) -> DataFrame:
        """Return the holdout rows that a model can score: those whose user and movie appear in train."""
        warm_rows = lookup_join(
            self.holdouts, self.train_movies, "movie_id", "left_semi"
        )
        if self.all_users_warm:
            return warm_rows
        return lookup_join(
            warm_rows, materialize(self.train_totals("user_id")), "user_id", "left_semi"
        )


def _to_ledger_entries(df: DataFrame, weight: int) -> DataFrame:
    return df.selectExpr(*LINK_KEYS, "rating", f"{weight} AS weight")
