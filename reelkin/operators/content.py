"""Tag-based and content-based movie features, and the recommenders built on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.defaults import SMALL_TOP_K
from reelkin.functions.statistics import DECIMALS, desc_rounded
from reelkin.functions.text import normalize_tag
from reelkin.functions.vectors import dot, l2_normalize, vector_sum
from reelkin.operators.biases import CENTRING_SWEEPS, SHRINKAGE, fit_biases
from reelkin.operators.joins import SkewAwareLayout, lookup_join
from reelkin.operators.least_squares import solve_per_key
from reelkin.operators.ordering import collect_ordered_list, number_rows, top_per_group
from reelkin.operators.ratings import (
    LINK_KEYS,
    clip_to_scale,
    distinct_keys,
    distinct_links,
    count_rows_by_key,
    filter_by_users,
    drop_null_ids,
)
from reelkin.operators.scoring import explode_ranked_lists, top_k_by_dot_product
from reelkin.sources.scratch import materialize

# Ridge penalties on the content feature weights, for the global and per-user regressions.
SHARED_RIDGE = 1.0
PERSONAL_RIDGE = 2.0


def top_tags_by_tfidf(movie_tags: DataFrame, k: int = SMALL_TOP_K) -> DataFrame:
    """Return each movie's top `k` tags by TF-IDF as ``movie_id, tag, n_users, weight, pos``.

    The weight is the number of users who applied the tag to the movie, times ln(N / d), where N is
    the number of tagged movies and d is the number of movies with this tag.
    """
    tagged = drop_null_ids(movie_tags).select(
        *LINK_KEYS, normalize_tag("tag_text").alias("tag")
    )
    counts = tagged.groupBy("movie_id", "tag").agg(
        F.count_distinct("user_id").alias("n_users")
    )
    counts = materialize(counts).filter("tag <> ''")
    n_tagged = counts.select(F.count_distinct("movie_id")).scalar()
    doc_freqs = materialize(count_rows_by_key(counts, "tag", "n_movies"))
    weight = F.col("n_users") * F.log(n_tagged / F.col("n_movies"))
    weighted = lookup_join(counts, doc_freqs, "tag").select(
        "movie_id", "tag", "n_users", weight.alias("weight")
    )
    return top_per_group(weighted, ["movie_id"], [desc_rounded("weight"), "tag"], k)


class ContentFeatures:
    """Materialized tag relevance features: one dense ``vector`` of `length` values per movie.

    Relevance values that are missing or outside [0, 1] are treated as 0.
    """

    def __init__(self, tag_relevance: DataFrame):
        tags = number_rows(distinct_keys(tag_relevance, "tag_id"), ["tag_id"])
        self.length = tags.count()
        values = lookup_join(
            tag_relevance.filter("relevance BETWEEN 0 AND 1"), tags, "tag_id"
        )
        cells = distinct_keys(tag_relevance, "movie_id").withColumn(
            "pos", F.expr(f"explode(sequence(1L, {self.length}))")
        )
        self.movies = materialize(
            cells.join(values, ["movie_id", "pos"], "left")
            .groupBy("movie_id")
            .agg(collect_ordered_list("coalesce(relevance, 0D)").alias("vector"))
        )

    def regressors(self) -> DataFrame:
        """Return materialized ``movie_id, features``: mean-centred vectors with an intercept term appended."""
        means = ", ".join(f"avg(vector[{index}])" for index in range(self.length))
        mean_vector = self.movies.selectExpr(
            f"CAST(array({means}) AS array<double>)"
        ).scalar()
        features = "array_append(zip_with(vector, centre, (value, mean) -> float(value - mean)), 1F)"
        centred = self.movies.withColumn("centre", mean_vector).selectExpr(
            "movie_id", f"{features} AS features"
        )
        return materialize(centred)


def recommend_by_content(
    ratings: DataFrame, content: ContentFeatures, k: int = SMALL_TOP_K
) -> DataFrame:
    """Recommend unseen movies by cosine similarity to the sum of each user's movie vectors.

    Returns ``user_id, movie_id, score, pos``.
    """
    movies = content.movies.filter("array_max(vector) > 0")
    links = materialize(
        distinct_links(lookup_join(ratings, movies, "movie_id", "left_semi"))
    )

    def sum_vectors_by_user(df: DataFrame) -> DataFrame:
        aggregates = (
            vector_sum("vector", content.length).alias("sum"),
            F.collect_list("movie_id").alias("excluded"),
        )
        return lookup_join(df, movies, "movie_id").groupBy("user_id").agg(*aggregates)

    sums = SkewAwareLayout.of(links, "user_id").map(sum_vectors_by_user).rows
    profiles = sums.select("user_id", l2_normalize("sum").alias("vector"), "excluded")
    candidates = movies.select("movie_id", l2_normalize("vector").alias("vector"))
    return explode_ranked_lists(top_k_by_dot_product(profiles, candidates, k, DECIMALS))


def predict_from_content(
    ratings: DataFrame, content: ContentFeatures, queries: DataFrame
) -> DataFrame:
    """Return the rows of `queries` whose movie has content features, with a ``predicted`` rating.

    Supports cold-start movies. Two ridge regressions are fitted on `ratings` (one per user and
    movie): a global one that predicts movie bias from content, and a per-user one that predicts
    the user's residuals from the baseline.
    """
    ratings = materialize(ratings)
    biases = fit_biases(ratings, CENTRING_SWEEPS)
    features = content.regressors()
    identity = np.eye(content.length + 1)

    # A shrunk bias is the movie's mean deviation times this weight, so it serves as the target.
    weight_expr = f"n_ratings / (n_ratings + {SHRINKAGE}) AS weight"
    bias_targets = materialize(
        biases.movies.selectExpr(
            "0L AS everyone", "movie_id", weight_expr, "bias AS target"
        )
    )
    global_weights = solve_per_key(
        bias_targets, "everyone", features, SHARED_RIDGE * identity
    )
    weighted = features.withColumn(
        "weights", global_weights.select("solution").scalar()
    )
    movies = materialize(
        weighted.select(
            "movie_id", "features", dot("features", "weights").alias("appeal")
        )
    )

    history = biases.with_baseline(filter_by_users(ratings, queries))
    residuals = materialize(
        history.selectExpr(*LINK_KEYS, "1D AS weight", "rating - baseline AS target")
    )
    user_weights = solve_per_key(
        residuals, "user_id", features, PERSONAL_RIDGE * identity
    )
    users = materialize(biases.users.join(user_weights, "user_id", "left"))

    joined = lookup_join(
        lookup_join(queries, movies, "movie_id"), users, "user_id", "left"
    )
    terms = (F.col("bias"), F.col("appeal"), dot("features", "solution"))
    predicted = sum(
        (F.coalesce(term, F.lit(0.0)) for term in terms), F.lit(biases.mean)
    )
    return joined.select(*queries.columns, clip_to_scale(predicted).alias("predicted"))
