"""Data profiling for a rating history: data quality, activity and audience size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.defaults import MAX_RATING, MIN_ACTIVITY, MIN_RATING
from reelkin.operators.popularity import explode_genres
from reelkin.operators.ratings import drop_null_ids

PERCENTILES = (10, 25, 50, 75, 90, 99)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Each theta sketch keeps 2^13 hashes: exact up to that many distinct users, about 1.1% error beyond.
SKETCH_BITS = 13


def count_defects(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row counting nulls, ratings off the half-star scale, unknown movies and duplicates.

    Aggregates in stages (by distinct row, by user-movie key, then by movie) so that the catalogue
    is joined to only one row per movie.
    """
    allowed_ratings = [
        half_stars / 2
        for half_stars in range(int(2 * MIN_RATING), int(2 * MAX_RATING) + 1)
    ]
    checks = {
        "null_user": F.isnull("user_id"),
        "null_movie": F.isnull("movie_id"),
        "null_rating": F.isnull("rating"),
        "null_ts": F.isnull("ts"),
        "off_scale": ~F.col("rating").isin(allowed_ratings),
    }
    row_counts = ratings.groupBy("user_id", "movie_id", "rating", "ts").count()
    key_counts = row_counts.groupBy("user_id", "movie_id").agg(
        F.sum("count").alias("n_rows"),
        *(
            F.sum(F.when(condition, F.col("count"))).alias(name)
            for name, condition in checks.items()
        ),
        F.expr("sum(count - 1) AS repeated_rows"),
        F.expr(
            "if(user_id IS NULL OR movie_id IS NULL, 0, sum(count) - 1) AS repeated_keys"
        ),
    )
    movie_counts = key_counts.groupBy("movie_id").agg(
        *(F.sum(name).alias(name) for name in key_counts.columns[2:])
    )
    joined = movie_counts.join(
        movies.selectExpr("movie_id", "1 AS listed"), "movie_id", "left"
    )
    joined = joined.selectExpr(
        "*", "if(movie_id IS NOT NULL AND listed IS NULL, n_rows, 0) AS unlisted_movie"
    )
    count_cols = ["n_rows", *checks, "unlisted_movie", "repeated_rows", "repeated_keys"]
    return joined.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in count_cols)
    )


def activity_profile(ratings: DataFrame, min_activity: int = MIN_ACTIVITY) -> DataFrame:
    """Return each user's row count, distinct movie count and time range, flagging counts >= `min_activity`."""
    return (
        ratings.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .selectExpr(
            "*",
            f"n_rows >= {min_activity} AS enough_rows",
            f"n_movies >= {min_activity} AS enough_movies",
        )
    )


def activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate quantiles of the row counts per user and per movie.

    Returns ``entity_kind, pct, n_entities, activity``.
    """
    entities = drop_null_ids(ratings).selectExpr(
        "stack(2, 'user', user_id, 'movie', movie_id) AS (entity_kind, entity_id)"
    )
    probabilities = [pct / 100 for pct in percentiles]
    return (
        entities.groupBy("entity_kind", "entity_id")
        .count()
        .groupBy("entity_kind")
        .agg(
            F.count("*").alias("n_entities"),
            F.percentile_approx("count", probabilities, QUANTILE_ACCURACY).alias(
                "activity"
            ),
        )
        .withColumn("pct", F.lit(list(percentiles)).cast("array<bigint>"))
        .selectExpr("entity_kind", "n_entities", "inline(arrays_zip(pct, activity))")
        .select("entity_kind", "pct", "n_entities", "activity")
    )


def estimate_audiences(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``group_kind, group_name, n_rows, approx_users`` for each rated movie and genre.

    Distinct users are estimated with one theta sketch per movie, and these are unioned per genre.
    A theta sketch depends only on the set of users, not on row order or duplicates.
    """
    by_movie = (
        drop_null_ids(ratings)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
    )
    by_genre = (
        by_movie.join(explode_genres(movies), "movie_id")
        .groupBy("genre")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.theta_union_agg("users", SKETCH_BITS).alias("users"),
        )
    )
    movie_estimates, genre_estimates = (
        sketches.selectExpr(
            f"'{kind}' AS group_kind",
            f"string({key_col}) AS group_name",
            "n_rows",
            "theta_sketch_estimate(users) AS approx_users",
        )
        for kind, key_col, sketches in (
            ("movie", "movie_id", by_movie),
            ("genre", "genre", by_genre),
        )
    )
    return movie_estimates.unionByName(genre_estimates)
