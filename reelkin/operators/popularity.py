"""Recommenders that rank movies by popularity (rating count)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.defaults import DEFAULT_TOP_K
from reelkin.functions.statistics import DECIMALS
from reelkin.functions.text import parse_genres
from reelkin.operators.joins import lookup_join, spread
from reelkin.operators.ordering import (
    Order,
    collect_ordered_list,
    number_rows,
    top_per_group,
    top_rows,
)
from reelkin.operators.ratings import LINK_KEYS, count_rows_by_key
from reelkin.operators.splitting import Split
from reelkin.sources.scratch import materialize

# A ranking prefix stored in a single row holds at most 2 ** HEAD_BITS - 1 movies.
HEAD_BITS = 15


def movie_totals(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``n_ratings`` and ``rating_sum`` per movie within each `by` group."""
    return ratings.groupBy(*by, "movie_id").agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


def merge_movie_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum partial `movie_totals`, which may be negative, and drop movies with no ratings left."""
    return (
        totals.groupBy(*by, "movie_id")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("rating_sum").alias("rating_sum"),
        )
        .filter("n_ratings > 0")
    )


def damped_mean(damping: str | int = 0) -> Column:
    """Compute the mean rating from movie totals, as if `damping` ratings of zero had been added.

    The sum is rounded first to remove floating-point error, so that equal means tie.
    """
    return F.expr(f"round(rating_sum, {DECIMALS}) / (n_ratings + {damping})")


def popularity_order() -> list[Column]:
    """Return the sort order for movie totals: rating count and mean descending, then id ascending."""
    return [F.desc("n_ratings"), damped_mean().desc(), F.asc("movie_id")]


def top_movies(totals: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return ``movie_id, n_ratings, mean_rating, pos`` for the `k` most popular movies."""
    top_k = top_rows(totals, popularity_order(), k)
    return top_k.select(
        "movie_id", "n_ratings", damped_mean().alias("mean_rating"), "pos"
    )


def most_frequent_movies(df: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return ``movie_id, n_rows, pos`` for the top `k` movies by row count, breaking ties by lowest id."""
    return top_rows(
        count_rows_by_key(df, "movie_id"), [F.desc("n_rows"), "movie_id"], k
    )


def top_movie_ids(totals: DataFrame, k: int = DEFAULT_TOP_K) -> tuple[int, ...]:
    """Collect the ids of the `k` most popular movies in rank order."""
    return tuple(
        movie_id
        for _, movie_id in sorted(
            top_movies(totals, k).select("pos", "movie_id").collect()
        )
    )


def id_array(ids: Sequence[int]) -> Column:
    """Convert a short list of ids to an array literal."""
    return F.expr(f"CAST(array({', '.join(map(str, ids))}) AS array<bigint>)")


def chart(totals: DataFrame, k: int = DEFAULT_TOP_K) -> Column:
    """Return `top_movie_ids` as an array literal."""
    return id_array(top_movie_ids(totals, k))


def top_movies_per_group(
    totals: DataFrame,
    by: Sequence[str],
    k: int = DEFAULT_TOP_K,
    order: Order | None = None,
) -> DataFrame:
    """Return a materialized table with the top `k` ``movie_ids`` for each `by` group."""
    top_k = top_per_group(totals, by, order or popularity_order(), k)
    return materialize(
        top_k.groupBy(*by).agg(collect_ordered_list("movie_id").alias("movie_ids"))
    )


def rank_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each rated movie's title, rating count, distinct user count, mean rating and popularity rank."""
    totals = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.sum("rating").alias("rating_sum"),
    )
    ranked = number_rows(totals, popularity_order()).withColumn(
        "mean_rating", damped_mean()
    )
    with_titles = ranked.join(movies.select("movie_id", "title"), "movie_id", "left")
    return with_titles.select(
        "movie_id", "title", "n_ratings", "n_users", "mean_rating", "pos"
    )


def recommend_popular(split: Split, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Recommend the `k` most popular movies in the training set to every training user.

    Returns ``user_id, movie_ids, n_seen``, where ``n_seen`` counts the recommended movies that the
    user has already rated in the training set.
    """
    movie_ids = chart(split.train_movies, k)
    recommended_id = F.when(
        F.array_contains(movie_ids, F.col("movie_id")), F.col("movie_id")
    )
    return (
        split.train_totals("user_id", recommended_id.alias("listed"))
        .groupBy("user_id")
        .agg(F.count("listed").alias("n_seen"))
        .select("user_id", movie_ids.alias("movie_ids"), "n_seen")
    )


def recommend_popular_unseen(
    sets: DataFrame, totals: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return ``user_id, movie_ids`` with the `k` most popular movies not in each user's movie set.

    A user with n movies needs only the top n + `k` of the ranking. The ranking is therefore stored
    as prefixes of doubling length, and each user is joined to the shortest sufficient prefix.
    The few users who need more than the longest prefix fall back to a row-level join on the ranking.
    """
    ranking = number_rows(totals, popularity_order()).select("pos", "movie_id")
    ranking_bits = ranking.count().bit_length()
    max_tier = min(ranking_bits, HEAD_BITS)

    def build_tier_expr(depth: str) -> str:
        return f"least(length(bin({depth})), {max_tier})"

    tiers_expr = f"explode(sequence({build_tier_expr(f'greatest(pos, {k})')}, {max_tier})) AS tier"
    prefixes = (
        ranking.filter(f"pos < {1 << max_tier}")
        .selectExpr("*", tiers_expr)
        .groupBy("tier")
    )
    prefixes = materialize(prefixes.agg(collect_ordered_list("movie_id").alias("head")))

    def recommend_from_prefixes(users: DataFrame) -> DataFrame:
        users = spread(users, "user_id").withColumn(
            "tier", F.expr(build_tier_expr(f"n_movies + {k}"))
        )
        return lookup_join(users, prefixes, "tier").selectExpr(
            "user_id", f"slice(array_except(head, movie_ids), 1, {k}) AS movie_ids"
        )

    if ranking_bits <= HEAD_BITS:
        return recommend_from_prefixes(sets)
    sets = materialize(sets)
    exceeds_prefix = F.col("n_movies") + k >= 1 << HEAD_BITS
    return recommend_from_prefixes(sets.filter(~exceeds_prefix)).unionByName(
        _top_unseen_movies(sets.filter(exceeds_prefix), ranking, k)
    )


def _top_unseen_movies(sets: DataFrame, ranking: DataFrame, k: int) -> DataFrame:
    seen = sets.selectExpr("user_id", "explode(movie_ids) AS movie_id")
    positions = sets.selectExpr(
        "user_id", f"explode(sequence(1L, n_movies + {k})) AS pos"
    )
    unseen = lookup_join(positions, ranking, "pos").join(
        seen.hint("merge"), LINK_KEYS, "left_anti"
    )
    lists = top_per_group(unseen, ["user_id"], ["pos"], k).groupBy("user_id")
    lists = sets.select("user_id").join(
        lists.agg(collect_ordered_list("movie_id").alias("ids")), "user_id", "left"
    )
    return lists.selectExpr("user_id", "coalesce(ids, array()) AS movie_ids")


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return one ``movie_id, genre`` row per distinct genre of each movie in the catalogue."""
    return movies.select("movie_id", F.explode(parse_genres("genres")).alias("genre"))


def recommend_by_genre(
    ratings: DataFrame, movies: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return ``user_id, genre, movie_ids`` with the `k` most popular movies in each user's most-rated genre."""
    genres = explode_genres(movies)
    top_by_genre = top_movies_per_group(
        movie_totals(ratings).join(genres, "movie_id"), ["genre"], k
    )
    user_genre_counts = (
        lookup_join(ratings, genres, "movie_id").groupBy("user_id", "genre").count()
    )
    favourite_genres = top_per_group(
        user_genre_counts, ["user_id"], [F.desc("count"), "genre"], 1
    )
    return lookup_join(favourite_genres, top_by_genre, "genre").select(
        "user_id", "genre", "movie_ids"
    )
