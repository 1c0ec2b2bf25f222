"""Matrix factorization for implicit feedback (Hu, Koren and Volinsky, 2008): fitting and inference.

A model is trained on interactions: one ``user_id, movie_id, strength`` row per user and movie,
where the strength is the sum of the user's ratings of that movie. Ratings are not regression
targets. They increase the confidence, ``1 + alpha * strength``, that the user prefers the movie.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.defaults import DEFAULT_TOP_K, SEED, SMALL_TOP_K
from reelkin.functions import kernels
from reelkin.functions.statistics import DECIMALS
from reelkin.functions.vectors import l2_normalize
from reelkin.operators.joins import lookup_join
from reelkin.operators.least_squares import NormalEquations, build_blocks_with_vectors
from reelkin.operators.link_blocks import LinkBlocks
from reelkin.operators.ordering import collect_ordered_list, top_per_group
from reelkin.operators.popularity import id_array
from reelkin.operators.ratings import LINK_KEYS, distinct_keys
from reelkin.operators.scoring import explode_ranked_lists, top_k_by_dot_product
from reelkin.sources.outputs import publish, read_published
from reelkin.sources.scratch import materialize

# Initial norm of a new movie's factors. Kept small to limit their effect on user factors until fitted.
NEW_MOVIE_LENGTH = 0.1

_EXPLANATION_SCHEMA = """
    offers array<struct<pos: bigint, movie_id: bigint, score: float>>,
    because_of array<array<bigint>>,
    contributions array<array<double>>
"""


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for fitting a factor model with ALS.

    Attributes:
        rank: The number of latent factors.
        reg: The regularisation, which is scaled by each user's or movie's number of interactions.
        alpha: The rate at which confidence grows with strength.
        sweeps: The number of ALS iterations, each solving for the movies and the users in turn.
        seed: Determines the initial factors, together with `blocks`.
        implicit: Whether strengths are implicit feedback, fitted with non-negative factors. If
            not, the factors are unconstrained and their scores approximate the strengths.
        blocks: The number of movie blocks Spark ML uses to draw the initial factors. It is
            independent of cluster size, so models are reproducible across clusters.
    """

    rank: int = 50
    reg: float = 0.1
    alpha: float = 15.0
    sweeps: int = 10
    seed: int = SEED
    implicit: bool = True
    blocks: int = 8


def select_strengths(interactions: DataFrame) -> DataFrame:
    """Select the interaction columns used for training, casting ``strength`` to double."""
    return interactions.selectExpr(*LINK_KEYS, "double(strength) AS strength")


def _build_normal_equations(
    blocks: LinkBlocks, fixed_factors: DataFrame, settings: AlsSettings
) -> NormalEquations:
    """Build the ALS normal equations.

    With implicit feedback every user-movie pair has baseline confidence 1, so an observed
    interaction adds only the confidence above that.
    """
    extra_confidence = f"{settings.alpha}D * s"
    terms = (
        (extra_confidence, f"1 + {extra_confidence}")
        if settings.implicit
        else ("1D", "s")
    )
    weights, targets = (f"transform(strength, s -> {term})" for term in terms)
    features = fixed_factors.withColumnRenamed("factors", "features")
    zero_prior = np.zeros((settings.rank,) * 2)
    return NormalEquations(
        blocks, features, zero_prior, settings.reg, weights, targets, settings.implicit
    )


def run_als_sweep(
    blocks: LinkBlocks, fixed_factors: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Solve for each key's ``factors``, given the other side's materialized `fixed_factors`.

    `blocks` holds the output of `select_strengths` in block layout.
    """
    solved = _build_normal_equations(blocks, fixed_factors, settings).solve(
        nonnegative=settings.implicit
    )
    return materialize(solved.withColumnRenamed("solution", "factors"))


def solve_factors(
    interactions: DataFrame, key: str, fixed_factors: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Apply `run_als_sweep` once by `key`, over the interactions whose other side has `fixed_factors`."""
    return run_als_sweep(
        build_blocks_with_vectors(select_strengths(interactions), key, fixed_factors),
        fixed_factors,
        settings,
    )


def initialize_factors(
    movies: DataFrame, settings: AlsSettings, norm: float = 1.0
) -> DataFrame:
    """Generate random non-negative factors of roughly this `norm`, deterministic per movie and seed."""
    upper_bound = norm * math.sqrt(3 / settings.rank)
    value = f"float({upper_bound}D * pmod(xxhash64({settings.seed}, movie_id, i), 1000) / 1000)"
    return movies.selectExpr(
        "movie_id", f"transform(sequence(1, {settings.rank}), i -> {value}) AS factors"
    )


@dataclass(frozen=True)
class FactorModel:
    """Materialized ``factors`` by ``user_id`` and by ``movie_id``. Scores are their dot products.

    `chart` optionally holds the most popular movies in the training data, as a cold-start fallback.
    """

    settings: AlsSettings
    users: DataFrame
    movies: DataFrame
    chart: tuple[int, ...] = ()

    def save(self, path: str) -> FactorModel:
        """Write the model to a directory, atomically replacing any earlier one, and return the saved copy."""
        spark = self.users.sparkSession
        tables = {"users": self.users, "movies": self.movies}
        publish(spark, path, tables, asdict(self.settings) | {"chart": self.chart})
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load a model written by `save`."""
        tables, settings = read_published(spark, path)
        popular_movies = tuple(settings.pop("chart"))
        return cls(
            AlsSettings(**settings), tables["users"], tables["movies"], popular_movies
        )

    def recommend(
        self,
        users: DataFrame | None = None,
        k: int = DEFAULT_TOP_K,
        seen: DataFrame | None = None,
    ) -> DataFrame:
        """Return each user's top `k` movies as ``user_id, movie_ids, scores``, by descending score.

        If given, `users` restricts the result to those users; unknown users are skipped. Movies a
        user has already rated are only excluded if they are among the distinct links in `seen`.
        """
        queries = self.users.selectExpr("user_id", "factors AS vector")
        if users is not None:
            queries = queries.join(
                distinct_keys(users, "user_id"), "user_id", "left_semi"
            )
        return top_k_by_dot_product(
            queries,
            self.movies.selectExpr("movie_id", "factors AS vector"),
            k,
            seen=seen,
        )

    def answer(self, requests: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return ``user_id, source, movie_ids, scores`` for each distinct user in `requests`.

        Known users have source ``model``. Cold-start users fall back to `chart`, with source
        ``popularity`` and null scores.
        """
        user_ids = materialize(distinct_keys(requests, "user_id"))
        model_recs = self.recommend(user_ids, k).selectExpr(
            "user_id", "'model' AS source", "movie_ids", "scores"
        )
        fallback_recs = user_ids.join(self.users, "user_id", "left_anti").withColumns(
            {"source": F.lit("popularity"), "movie_ids": id_array(self.chart[:k])}
        )
        return model_recs.unionByName(fallback_recs, allowMissingColumns=True)

    def audiences(self, seen: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return each movie's top `k` users who have not `seen` it, as ``movie_id, user_ids, scores``."""
        renames = {
            "user_id": "movie_id",
            "movie_id": "user_id",
            "movie_ids": "user_ids",
        }

        def swap_id_columns(df: DataFrame) -> DataFrame:
            return df.toDF(*(renames.get(name, name) for name in df.columns))

        transposed = replace(
            self, users=swap_id_columns(self.movies), movies=swap_id_columns(self.users)
        )
        return swap_id_columns(transposed.recommend(k=k, seen=swap_id_columns(seen)))

    def similar_movies(self, eligible: DataFrame, k: int = SMALL_TOP_K) -> DataFrame:
        """Return the `k` nearest neighbours among `eligible` movies as ``movie_id, neighbour_id, cosine, pos``."""
        movies = self.movies.join(eligible, "movie_id", "left_semi")
        vectors = materialize(
            movies.select("movie_id", l2_normalize("factors").alias("vector"))
        )
        nearest = top_k_by_dot_product(
            vectors.withColumn("excluded", F.array("movie_id")), vectors, k, DECIMALS
        )
        neighbours = explode_ranked_lists(nearest, "neighbour_id", "cosine")
        return neighbours.withColumn("cosine", F.round("cosine", DECIMALS))

    def fold_in(self, interactions: DataFrame) -> FactorModel:
        """Return a model fitted for only the users in `interactions`, holding the movie factors fixed."""
        return replace(
            self,
            users=solve_factors(interactions, "user_id", self.movies, self.settings),
        )

    def factors_of(self, key: str) -> DataFrame:
        """Return the user factors for the key ``user_id``, or the movie factors for ``movie_id``."""
        return {"user_id": self.users, "movie_id": self.movies}[key]

    def solved_again(
        self, key: str, refit_ids: DataFrame, interactions: DataFrame
    ) -> FactorModel:
        """Refit the users or movies in the materialized `refit_ids`, holding the other side fixed."""
        fixed_factors = self.movies if key == "user_id" else self.users
        links = lookup_join(interactions, refit_ids.select(key), key, "left_semi")
        solved = solve_factors(links, key, fixed_factors, self.settings)
        updated = materialize(
            self.factors_of(key).join(solved, key, "left_anti").unionByName(solved)
        )
        return (
            replace(self, users=updated)
            if key == "user_id"
            else replace(self, movies=updated)
        )

    def refreshed(
        self, interactions: DataFrame, changes: DataFrame, sweeps: int = 1
    ) -> FactorModel:
        """Warm-start training from the current factors on the materialized `interactions`, old and new.

        Only the users and movies in `changes` are refitted. All other factors stay fixed, so the
        latent space does not rotate and recommendations change only as much as the data did.
        """
        users, movies = (materialize(distinct_keys(changes, key)) for key in LINK_KEYS)
        new_movies = movies.join(self.movies, "movie_id", "left_anti")
        initial_factors = initialize_factors(
            new_movies, self.settings, NEW_MOVIE_LENGTH
        )
        model = replace(
            self, movies=materialize(self.movies.unionByName(initial_factors))
        )
        model = model.solved_again("user_id", users, interactions)
        for _ in range(sweeps):
            model = model.solved_again("movie_id", movies, interactions)
            model = model.solved_again("user_id", users, interactions)
        return model

    def explain(
        self, recommendations: DataFrame, interactions: DataFrame, n_reasons: int = 3
    ) -> DataFrame:
        """Find the movies in a user's history that contribute most to each recommendation's score.

        A score decomposes into one term for each of the user's `interactions`. The decomposition is
        exact if the user factors were solved last, as they are by `fold_in` and `refreshed`.

        Returns ``user_id, pos, movie_id, score``, the `n_reasons` largest terms as
        ``contributions``, and the corresponding movies as ``because_of``.
        """
        if not self.settings.implicit:
            raise ValueError(
                "Only the scores of an implicit-feedback model can be explained."
            )
        blocks = build_blocks_with_vectors(
            select_strengths(interactions), "user_id", self.movies
        )
        equations = _build_normal_equations(blocks, self.movies, self.settings)
        vectors = (
            [collect_ordered_list("factors").alias("candidates")]
            if equations.is_routed
            else []
        )
        queries = (
            lookup_join(
                explode_ranked_lists(materialize(recommendations)),
                self.movies,
                "movie_id",
            )
            .groupBy("user_id")
            .agg(
                collect_ordered_list("struct(pos, movie_id, score)").alias("offers"),
                *vectors,
            )
            .join(self.users, "user_id")
        )

        def compute_reasons(histories: DataFrame, whole: bool = True) -> DataFrame:
            kernel = partial(kernels.explain_scores, k=n_reasons)
            explanations = equations.run(
                kernel, histories, _EXPLANATION_SCHEMA, whole=whole
            )
            return explanations.selectExpr(
                "user_id", "inline(arrays_zip(offers, because_of, contributions))"
            )

        if equations.pieces is None:
            reasons = compute_reasons(equations.whole.join(queries, "user_id"))
        else:
            queries = materialize(queries)
            chunked_queries = materialize(
                equations.summed_pieces().join(queries, "user_id")
            )
            partial_reasons = compute_reasons(
                lookup_join(equations.pieces, chunked_queries, "user_id"), whole=False
            )
            reasons = compute_reasons(equations.whole.join(queries, "user_id"))
            reasons = reasons.unionByName(
                _merge_top_reasons(partial_reasons, n_reasons)
            )
        return reasons.select("user_id", "offers.*", "because_of", "contributions")


def _merge_top_reasons(partial_reasons: DataFrame, n_reasons: int) -> DataFrame:
    """Merge the per-chunk results of a long history into the top `n_reasons` per recommendation."""
    group_keys = ["user_id", "offers"]
    terms = partial_reasons.selectExpr(
        *group_keys, "inline(arrays_zip(because_of, contributions)) AS (reason, term)"
    )
    top_terms = top_per_group(
        terms, group_keys, [F.desc("term"), "reason"], n_reasons
    ).groupBy(group_keys)
    reasons = collect_ordered_list("reason")
    terms = collect_ordered_list("term")
    return top_terms.agg(reasons.alias("because_of"), terms.alias("contributions"))
