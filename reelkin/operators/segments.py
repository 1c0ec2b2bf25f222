"""Clustering users by the genres they rate."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.defaults import MIN_ACTIVITY, SEED
from reelkin.functions.vectors import dot, vector_sum
from reelkin.operators.joins import SkewAwareLayout, lookup_join
from reelkin.operators.ordering import number_rows
from reelkin.operators.popularity import explode_genres
from reelkin.operators.ratings import distinct_keys
from reelkin.sources.scratch import materialize

N_SEGMENTS = 10

# K-means stops after this many iterations, or once no centroid moves further than the tolerance.
MAX_STEPS = 50
TOLERANCE = 1e-3

# Number of users sampled to fit the initial centroids. Later iterations use all users.
START_USERS = 20_000


def build_genre_profiles(
    links: DataFrame, movies: DataFrame, min_movies: int = MIN_ACTIVITY
) -> DataFrame:
    """Return ``user_id, profile`` with the genre distribution of each user's distinct movies.

    Genres are ordered by name. Users with fewer than `min_movies` movies, or none with a genre, are dropped.
    """
    genres = explode_genres(movies)
    genre_index = number_rows(distinct_keys(genres, "genre"), ["genre"])
    n_genres = genre_index.count()
    multi_hot_expr = f"transform(sequence(1L, {n_genres}), genre -> int(array_contains(own, genre))) AS flags"
    movie_features = materialize(
        lookup_join(genres, genre_index, "genre")
        .groupBy("movie_id")
        .agg(F.collect_list("pos").alias("own"))
        .selectExpr("movie_id", multi_hot_expr, "size(own) AS n_genres")
    )

    def count_genres_per_user(df: DataFrame) -> DataFrame:
        return (
            lookup_join(df, movie_features, "movie_id", "left")
            .groupBy("user_id")
            .agg(
                F.count("*").alias("n_movies"),
                F.sum("n_genres").alias("total"),
                vector_sum("flags", n_genres).alias("counts"),
            )
        )

    user_genre_counts = (
        SkewAwareLayout.of(materialize(links), "user_id")
        .map(count_genres_per_user)
        .rows
    )
    return user_genre_counts.filter(
        f"n_movies >= {min_movies} AND total > 0"
    ).selectExpr("user_id", "transform(counts, count -> count / total) AS profile")


def _initialize_centroids(profiles: DataFrame, k: int, seed: int) -> np.ndarray:
    """Fit the initial centroids on a deterministic sample of users.

    Spark ML's seeded initialization depends on partitioning and row order, so the sample is passed
    as a single sorted partition.
    """
    sample = profiles.orderBy(F.xxhash64(F.lit(seed), "user_id")).limit(START_USERS)
    sorted_sample = sample.coalesce(1).sortWithinPartitions("user_id")
    features = sorted_sample.select(array_to_vector("profile").alias("point"))
    model = KMeans(
        featuresCol="point", k=k, seed=seed, maxIter=MAX_STEPS, tol=TOLERANCE
    ).fit(features)
    return np.array(model.clusterCenters())


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the 1-based index of the centroid nearest to ``profile``.

    Centroids are rounded to remove floating-point differences caused by summation order.
    """
    cost_exprs = (
        " + ".join(
            f"{value!r}D * ({value / 2!r}D - profile[{dim}])"
            for dim, value in enumerate(centroid)
        )
        for centroid in centroids.round(9).tolist()
    )
    indexed_costs = ", ".join(
        f"struct({cost} AS cost, {n} AS n)"
        for n, cost in enumerate(cost_exprs, start=1)
    )
    return F.expr(f"array_min(array({indexed_costs})).n")


def cluster_profiles(
    profiles: DataFrame, k: int = N_SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Cluster users into at most `k` segments with k-means and return ``user_id, segment, distance``.

    Segments are numbered in order of their lowest user id. ``distance`` is the Euclidean distance from
    the user's profile to the segment centroid. The result is deterministic for given profiles and seed,
    regardless of partitioning or core count.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.selectExpr("user_id", "1L AS segment", "0D AS distance")
    centroids = _initialize_centroids(profiles, k, seed)
    for _ in range(MAX_STEPS):
        assignments = profiles.withColumn("cluster", _nearest_centroid(centroids))
        prev_centroids = centroids.copy()
        agg_exprs = (
            F.min("user_id"),
            F.count("*"),
            vector_sum("profile", centroids.shape[1]),
        )
        cluster_stats = assignments.groupBy("cluster").agg(*agg_exprs).collect()
        for cluster, _, n_users, sums in cluster_stats:
            centroids[cluster - 1] = np.divide(sums, n_users)
        if np.linalg.norm(centroids - prev_centroids, axis=1).max() <= TOLERANCE:
            break
    cluster_order = [
        cluster for cluster, *_ in sorted(cluster_stats, key=lambda row: row[1])
    ]
    centroid = F.element_at(F.lit(centroids.tolist()), F.col("cluster"))
    residuals = assignments.withColumn(
        "gap", F.zip_with("profile", centroid, lambda value, mean: value - mean)
    )
    segment = F.array_position(F.lit(cluster_order), F.col("cluster"))
    return residuals.select(
        "user_id", segment.alias("segment"), F.sqrt(dot("gap", "gap")).alias("distance")
    )
