"""Summary reports with one row each for the train, validation and test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.joins import lookup_join
from reelkin.operators.ratings import LINK_KEYS, distinct_keys
from reelkin.operators.reports import fill_missing_rows
from reelkin.operators.splitting import SPLITS, Split
from reelkin.sources.scratch import materialize


def split_sizes(labelled: DataFrame) -> DataFrame:
    """Return ``split, n_rows, n_users`` for each of the three splits."""
    sizes = labelled.groupBy("split").agg(
        F.count("*").alias("n_rows"), F.count_distinct("user_id").alias("n_users")
    )
    return fill_missing_rows(sizes, {"split": SPLITS}, zero=["n_rows", "n_users"])


def describe_periods(labelled: DataFrame) -> DataFrame:
    """Return each split's time range and counts of rows, users and warm rows (user and movie in train)."""
    train_movies = materialize(
        distinct_keys(labelled.filter("split = 'train'"), "movie_id")
    )
    flagged = lookup_join(
        labelled, train_movies.withColumn("known", F.lit(1)), "movie_id", "left"
    )
    per_user = flagged.groupBy("user_id", "split").agg(
        F.count("*").alias("n_rows"),
        F.count("known").alias("n_known"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )
    periods = (
        per_user.selectExpr(
            "*", "bool_or(split = 'train') OVER (PARTITION BY user_id) AS warm"
        )
        .groupBy("split")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_users"),
            F.expr("sum(if(warm, n_known, 0)) AS n_warm"),
            F.min("min_ts").alias("min_ts"),
            F.max("max_ts").alias("max_ts"),
        )
    )
    return fill_missing_rows(
        periods, {"split": SPLITS}, zero=["n_rows", "n_users", "n_warm"]
    )


def audit_split(split: Split) -> DataFrame:
    """Return each split's size, mean rating, and counts of cold-start and leaked rows.

    A holdout row is cold-start if its movie is missing from train, and leaked if the same
    user-movie pair also appears in train.
    """
    holdout_entries = split.holdouts.selectExpr(
        *LINK_KEYS, "rating", "1 AS weight", "split"
    )
    entries = split.ledger.withColumn("split", F.lit("train")).unionByName(
        holdout_entries
    )
    agg_exprs = [
        F.expr(f"sum(if(split = '{name}', {value_sql}, 0)) AS {name}_{suffix}")
        for name in SPLITS
        for suffix, value_sql in (("rows", "weight"), ("sum", "weight * rating"))
    ]
    stack_args = ", ".join(f"'{name}', {name}_rows, {name}_sum" for name in SPLITS)
    per_user_movie = materialize(
        entries.groupBy(LINK_KEYS)
        .agg(*agg_exprs)
        .selectExpr(
            *LINK_KEYS,
            "train_rows > 0 AS in_train",
            f"stack({len(SPLITS)}, {stack_args}) AS (split, n_rows, rating_sum)",
        )
        .filter("n_rows > 0")
    )
    per_movie = per_user_movie.groupBy("movie_id", "split").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("rating_sum").alias("rating_sum"),
        F.expr("sum(if(in_train AND split <> 'train', n_rows, 0)) AS n_leaked"),
    )
    movie_stats = (
        per_movie.selectExpr(
            "*", "bool_or(split = 'train') OVER (PARTITION BY movie_id) AS warm"
        )
        .groupBy("split")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("count(*) AS n_movies"),
            F.expr("sum(if(warm, 0, n_rows)) AS n_cold"),
            F.expr("sum(n_leaked) AS n_leaked"),
            F.expr("sum(rating_sum) / sum(n_rows) AS mean_rating"),
        )
    )
    user_counts = per_user_movie.groupBy("split").agg(
        F.count_distinct("user_id").alias("n_users")
    )
    count_cols = ["n_rows", "n_users", "n_movies", "n_cold", "n_leaked"]
    audit = movie_stats.join(user_counts, "split").select(
        "split", *count_cols, "mean_rating"
    )
    return fill_missing_rows(audit, {"split": SPLITS}, zero=count_cols)
