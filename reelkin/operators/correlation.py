"""Pearson correlation between pairs of users over their co-rated movies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.defaults import SMALL_TOP_K
from reelkin.functions.statistics import EPSILON, desc_rounded, pearson, snap_to_zero
from reelkin.operators.joins import attach_to_pairs, lookup_join, spread
from reelkin.operators.ordering import collect_ordered_list, number_rows, top_per_group
from reelkin.operators.pairs import (
    PAIR_KEYS,
    symmetrize_pairs,
    common_movies,
    distinct_pairs,
    distinct_pair_users,
)
from reelkin.operators.ratings import LINK_KEYS, deduplicate_ratings, filter_by_users
from reelkin.operators.reports import union_all
from reelkin.sources.scratch import materialize

# Page size: the number of ranked movies stored per row.
PAGE_MOVIES = 64


class PairedRatings:
    """Distinct user pairs together with the current ratings of their users.

    `ratings` must contain only valid rows. They are deduplicated per user and movie, keeping the
    row that sorts highest by `precedence`.
    """

    def __init__(
        self,
        pairs: DataFrame,
        ratings: DataFrame,
        precedence: Sequence[str] = ("ts", "rating"),
    ):
        self.pairs = distinct_pairs(pairs)
        deduplicated = deduplicate_ratings(
            filter_by_users(ratings, distinct_pair_users(pairs)), precedence
        )
        self.ratings = materialize(deduplicated.select(*LINK_KEYS, "rating"))
        self.users = materialize(
            self.ratings.groupBy("user_id").agg(
                F.count("*").alias("n_movies"), F.avg("rating").alias("mean_rating")
            )
        )

    def _with_sizes(self, pairs: DataFrame) -> DataFrame:
        return attach_to_pairs(pairs, self.users.select("user_id", "n_movies"))

    def aligned(self) -> DataFrame:
        """Return ``user1, user2, movie_id, rating1, rating2`` for each co-rated movie."""
        return common_movies(self._with_sizes(self.pairs), self.ratings)

    def correlations(self) -> DataFrame:
        """Return ``user1, user2, n_common, r`` for every pair; ``r`` is null where it is undefined."""
        pair_stats = self.aligned().groupBy(PAIR_KEYS)
        pair_stats = pair_stats.agg(
            F.count("*").alias("n_common"), pearson("rating1", "rating2").alias("r")
        )
        return self.pairs.join(pair_stats, PAIR_KEYS, "left").fillna(0, ["n_common"])

    def by_overlap(self, n_bins: int = 10) -> DataFrame:
        """Compute `correlation_aggregates` per ``jaccard_bin`` for pairs whose users both have ratings."""
        bin_expr = (
            f"{n_bins} * n_common div (n_movies1 + n_movies2 - n_common) AS jaccard_bin"
        )
        bins = self._with_sizes(self.correlations()).groupBy(F.expr(bin_expr))
        return bins.agg(*correlation_aggregates()).withColumn(
            "mean_r", snap_to_zero(F.col("mean_r"))
        )


def correlation_aggregates() -> list[Column]:
    """Return aggregate expressions for ``n_pairs``, ``n_valid`` (pairs with a non-null r) and ``mean_r``."""
    return [
        F.count("*").alias("n_pairs"),
        F.count("r").alias("n_valid"),
        F.avg("r").alias("mean_r"),
    ]


def with_correlations(
    pairs: DataFrame, ratings: DataFrame, precedence: Sequence[str] = ("ts", "rating")
) -> DataFrame:
    """Add ``n_common`` and ``r`` to pairs with ``user1 < user2``. Duplicate pairs are allowed."""
    pairs = materialize(pairs)
    correlations = materialize(PairedRatings(pairs, ratings, precedence).correlations())
    return lookup_join(pairs, correlations, PAIR_KEYS)


def compare_cohorts(correlations: DataFrame, control: str) -> DataFrame:
    """Compute `correlation_aggregates`, ``sd_r`` and Welch's t against `control` for each ``cohort``."""
    cohorts = materialize(
        correlations.groupBy("cohort").agg(
            *correlation_aggregates(), F.stddev_samp("r").alias("sd_r")
        )
    )
    is_control = F.col("cohort") == control
    variance = F.expr("try_divide(sd_r * sd_r, n_valid)")
    control_mean, control_variance = (
        cohorts.filter(is_control).select(value).scalar()
        for value in ("mean_r", variance)
    )
    std_error = F.sqrt(variance + control_variance)
    welch_t = F.when(
        ~is_control & (std_error >= EPSILON),
        F.try_divide(F.col("mean_r") - control_mean, std_error),
    )
    return cohorts.withColumn("welch_t", welch_t)


def recommend_from_neighbours(paired: PairedRatings, k: int = SMALL_TOP_K) -> DataFrame:
    """Recommend each user's top `k` unseen movies from their positively correlated neighbours.

    Returns ``user_id, movie_id, n_neighbours, predicted, pos``. The prediction is the user's mean
    rating plus the r-weighted mean of the neighbours' mean-centred ratings.

    To avoid replicating a high-degree user's long history for every neighbour, each user's main
    (most active) neighbour only contributes to the movies selected by `_candidates`.
    """
    positive_pairs = (
        paired.correlations().filter(f"r > {EPSILON}").select(*PAIR_KEYS, "r")
    )
    edges = symmetrize_pairs(positive_pairs, "user", ["own", "other"]).toDF(
        *PAIR_KEYS, "r"
    )
    edges = attach_to_pairs(edges, paired.users)
    edges = materialize(
        edges.withColumnsRenamed({"user1": "user_id", "user2": "neighbour"})
    )
    max_displaced = "max(n_movies1) + sum(n_movies2) - max(n_movies2)"
    main_edges = materialize(
        edges.groupBy("user_id")
        .agg(
            F.expr(
                "max(struct(n_movies2, neighbour, r, mean_rating1, mean_rating2)) AS main"
            ),
            F.expr(f"int(least({k} + {max_displaced}, max(n_movies2))) AS depth"),
        )
        .select("user_id", "depth", "main.*")
    )
    other_edges = edges.join(main_edges, ["user_id", "neighbour"], "left_anti")
    candidates = lookup_join(
        _candidates(paired.ratings, main_edges, other_edges).join(
            main_edges, "user_id"
        ),
        paired.ratings.withColumnRenamed("user_id", "neighbour"),
        ["neighbour", "movie_id"],
        "left",
        skewed_like=main_edges.select("neighbour"),
    )
    weighted_sum = "lift + coalesce(r * (rating - mean_rating2), 0)"
    total_weight = "weight + if(rating IS NULL, 0, r)"
    predictions = candidates.selectExpr(
        *LINK_KEYS,
        "n_votes + int(rating IS NOT NULL) AS n_neighbours",
        f"mean_rating1 + ({weighted_sum}) / ({total_weight}) AS predicted",
    )
    return top_per_group(
        predictions, ["user_id"], [desc_rounded("predicted"), "movie_id"], k
    )


def _top_movies_of_main_neighbours(
    neighbour_ratings: DataFrame, main_edges: DataFrame
) -> DataFrame:
    """Return ``user_id, movie_id`` for the ``depth`` top-rated movies of each user's main ``neighbour``.

    The rankings are concatenated and paginated, so no row or task holds a full history.
    """
    ranked = number_rows(neighbour_ratings, ["neighbour", F.desc("rating"), "movie_id"])
    page = F.expr(f"(pos - 1) div {PAGE_MOVIES} * {PAGE_MOVIES} AS page")
    pages = materialize(
        ranked.groupBy(page).agg(collect_ordered_list("movie_id").alias("movies"))
    )
    offsets = materialize(
        ranked.groupBy("neighbour").agg(F.expr("min(pos) - 1 AS start"))
    )
    page_range = (
        f"sequence(start - start % {PAGE_MOVIES}, start + depth - 1, {PAGE_MOVIES})"
    )
    page_requests = lookup_join(main_edges, offsets, "neighbour").selectExpr(
        "user_id", "start", "start + depth AS stop", f"explode({page_range}) AS page"
    )
    slice_expr = "filter(movies, (movie, place) -> page + place >= start AND page + place < stop)"
    user_pages = lookup_join(
        materialize(spread(page_requests, "user_id", "page")), pages, "page"
    )
    return user_pages.selectExpr("user_id", f"explode({slice_expr}) AS movie_id")


def _candidates(
    ratings: DataFrame, main_edges: DataFrame, other_edges: DataFrame
) -> DataFrame:
    """Return unseen movies that can reach a user's top k, with the non-main neighbours' vote totals.

    A movie that only the main neighbour rated is ranked by that rating alone, so that neighbour's
    top ``depth`` movies suffice: k, plus the number that the user's and the other neighbours'
    ratings could displace.
    """
    neighbour_ratings = ratings.withColumnRenamed("user_id", "neighbour")
    votes = lookup_join(
        spread(other_edges, "user_id", "neighbour"), neighbour_ratings, "neighbour"
    ).selectExpr(*LINK_KEYS, "r AS weight", "r * (rating - mean_rating2) AS lift")
    return (
        union_all(
            [
                votes,
                _top_movies_of_main_neighbours(neighbour_ratings, main_edges),
                ratings.selectExpr(*LINK_KEYS, "true AS seen"),
            ]
        )
        .groupBy(LINK_KEYS)
        .agg(
            F.expr("count(weight) AS n_votes"),
            F.expr("coalesce(sum(weight), 0) AS weight"),
            F.expr("coalesce(sum(lift), 0) AS lift"),
            F.expr("count(seen) AS n_seen"),
        )
        .filter("n_seen = 0")
    )
