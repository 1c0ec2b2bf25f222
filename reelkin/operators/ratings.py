"""Common transformations of a rating history (``user_id, movie_id, rating, ts``) used by most jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.defaults import DEFAULT_TOP_K, MAX_RATING, MIN_ACTIVITY, MIN_RATING
from reelkin.operators.joins import SkewAwareLayout, choose_growth_factor, lookup_join
from reelkin.operators.ordering import top_per_group
from reelkin.sources.scratch import materialize

LINK_KEYS = ["user_id", "movie_id"]


def is_rating_in_range() -> Column:
    """Return whether ``rating`` is within the rating scale, or null for a null rating."""
    return F.expr(f"rating >= {MIN_RATING}D AND rating <= {MAX_RATING}D")


def clip_to_scale(rating: Column) -> Column:
    """Clip a predicted rating to the rating scale."""
    return F.least(F.greatest(rating, F.lit(MIN_RATING)), F.lit(MAX_RATING))


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a non-null user, movie and timestamp and an in-range rating. Does not deduplicate."""
    is_complete = "user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL"
    return ratings.filter(is_complete).filter(is_rating_in_range())


def drop_null_ids(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null user or movie id. Does not deduplicate or validate other columns."""
    return ratings.filter("user_id IS NOT NULL AND movie_id IS NOT NULL")


def distinct_links(ratings: DataFrame) -> DataFrame:
    """Return the distinct non-null ``user_id, movie_id`` pairs, ignoring rating and timestamp.

    This bounds each user's row count by the catalogue size. Operators collect a user's movies into
    an array or a window only after this step or `deduplicate_ratings`.
    """
    return drop_null_ids(ratings).select(LINK_KEYS).distinct()


def deduplicate_ratings(
    ratings: DataFrame, precedence: Sequence[str] = ("ts", "rating")
) -> DataFrame:
    """Keep the highest row by `precedence` per user and movie, with the original row count as ``n_rows``."""
    value_cols = [name for name in ratings.columns if name not in LINK_KEYS]
    sort_cols = [*precedence, *(name for name in value_cols if name not in precedence)]
    return (
        ratings.groupBy(LINK_KEYS)
        .agg(F.max(F.struct(*sort_cols)).alias("winner"), F.count("*").alias("n_rows"))
        .select(*LINK_KEYS, *(f"winner.{name}" for name in value_cols), "n_rows")
    )


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of `key`, such as a table's user or movie ids."""
    return df.select(key).filter(f"{key} IS NOT NULL").distinct()


def count_rows_by_key(df: DataFrame, key: str, count_col: str = "n_rows") -> DataFrame:
    """Count the rows for each non-null value of `key`."""
    return (
        df.filter(f"{key} IS NOT NULL").groupBy(key).agg(F.count("*").alias(count_col))
    )


def semi_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose `key` occurs at least once in `other`. Null keys never match."""
    other_keys = materialize(distinct_keys(other, key))
    return lookup_join(df, other_keys, key, "left_semi").select(df.columns)


def anti_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose `key` is null or absent from `other` (the complement of `semi_join`)."""
    other_keys = materialize(distinct_keys(other, key))
    return lookup_join(df, other_keys, key, "left_anti").select(df.columns)


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the rows whose user is in ``users.user_id``."""
    return semi_join(df, users, "user_id")


def filter_by_active_users(
    ratings: DataFrame, min_rows: int = MIN_ACTIVITY
) -> DataFrame:
    """Keep all rows of users with at least `min_rows` rows, counting duplicates."""
    return filter_by_users(
        ratings, count_rows_by_key(ratings, "user_id").filter(f"n_rows >= {min_rows}")
    )


def latest_rows_per_user(
    ratings: DataFrame,
    k: int = DEFAULT_TOP_K,
    order: Sequence[str] = ("ts", "movie_id"),
    per: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Return each user's latest `k` rows by `order`, with ``pos`` 1 for the most recent."""
    return top_per_group(ratings, per, [F.desc(name) for name in order], k)


def movie_sets(ratings: DataFrame, min_movies: int = MIN_ACTIVITY) -> DataFrame:
    """Return ``user_id, n_movies, movie_ids`` (ascending) for users with at least `min_movies` movies."""
    return (
        distinct_links(ratings)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_movies"),
            F.sort_array(F.collect_list("movie_id")).alias("movie_ids"),
        )
        .filter(f"n_movies >= {min_movies}")
    )


def sets_of_stored(ratings: DataFrame, min_movies: int = MIN_ACTIVITY) -> DataFrame:
    """Compute `movie_sets` for a materialized table, shuffling user-movie pairs once except for hot keys.

    Otherwise every task with a row for a user emits a partial set, so shuffle volume grows with task count.
    """
    links = drop_null_ids(ratings).select(LINK_KEYS)
    layout = SkewAwareLayout.of(
        links, "user_id", choose_growth_factor(links, ratings.count())
    )
    return layout.map(lambda df: movie_sets(df, min_movies)).rows


def get_changed_sets(existing_sets: DataFrame, additions: DataFrame) -> DataFrame:
    """Merge `additions` into `existing_sets` and return only the sets that are new or have grown.

    Both inputs and the result have the schema of `movie_sets`.
    """
    existing = existing_sets.select("user_id", F.col("movie_ids").alias("known"))
    merge_expr = (
        "sort_array(array_union(movie_ids, coalesce(known, array()))) AS movie_ids"
    )
    return (
        additions.join(existing, "user_id", "left")
        .selectExpr("user_id", merge_expr, "coalesce(array_size(known), 0) AS n_known")
        .filter("size(movie_ids) > n_known")
        .selectExpr("user_id", "bigint(size(movie_ids)) AS n_movies", "movie_ids")
    )
