"""Rating predictors built on user and movie biases (Koren, Bell and Volinsky, 2009)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.statistics import snap_to_zero
from reelkin.functions.vectors import dot
from reelkin.operators.als import TrainingSet
from reelkin.operators.factor_model import AlsSettings
from reelkin.operators.joins import clustered_by, lookup_join
from reelkin.operators.ratings import LINK_KEYS, clip_to_scale
from reelkin.operators.reports import union_entities
from reelkin.sources.scratch import loop_state, materialize

# Each bias is shrunk toward zero as if it had this many extra ratings with zero residual.
SHRINKAGE = 10

# Number of iterations after which the biases are accurate enough to center ratings for another model.
CENTRING_SWEEPS = 2

RESIDUAL_SETTINGS = AlsSettings(rank=10, reg=0.15, implicit=False)


@dataclass(frozen=True)
class Biases:
    """The global mean rating and materialized ``n_ratings, bias`` tables by ``user_id`` and ``movie_id``."""

    mean: float
    users: DataFrame
    movies: DataFrame

    def table(self) -> DataFrame:
        """Return the user and movie biases as ``entity_kind, entity_id, n_ratings, bias``."""
        return union_entities(self.users, self.movies).withColumn(
            "bias", snap_to_zero(F.col("bias"))
        )

    def with_baseline(self, df: DataFrame) -> DataFrame:
        """Add ``baseline``, the global mean plus both biases. Unknown users and movies have zero bias."""
        with_biases = df
        for key, table in zip(LINK_KEYS, (self.users, self.movies)):
            with_biases = lookup_join(
                with_biases, table.selectExpr(key, f"bias AS {key}_bias"), key, "left"
            )
        total_bias = F.expr("coalesce(user_id_bias, 0) + coalesce(movie_id_bias, 0)")
        return with_biases.select(
            *df.columns, (total_bias + self.mean).alias("baseline")
        )


def fit_biases(
    train_ratings: DataFrame, n_iterations: int = 10, shrinkage: float = SHRINKAGE
) -> Biases:
    """Alternately fit movie biases and user biases for `n_iterations`, starting from zero.

    `train_ratings` must be materialized, with one ``rating`` per user and movie. It is partitioned by
    user once, so each iteration computes user biases locally and shuffles only partial sums by movie.
    """

    def estimate_bias(df: DataFrame, key: str, residual: Column) -> DataFrame:
        bias = F.sum(residual) / (F.count("*") + shrinkage)
        return df.groupBy(key).agg(F.count("*").alias("n_ratings"), bias.alias("bias"))

    ratings = train_ratings.select(*LINK_KEYS, "rating")
    with clustered_by(ratings, "user_id") as by_user, loop_state(
        train_ratings.sparkSession
    ) as checkpoint:
        mean = by_user.rows.agg(F.avg("rating")).first()[0] or 0.0
        centered = by_user.map(
            lambda df: df.withColumn("rating", F.col("rating") - mean)
        )
        movies = estimate_bias(centered.rows, "movie_id", F.col("rating"))
        for _ in range(n_iterations - 1):
            with_bias = centered.map(
                partial(lookup_join, lookup=checkpoint(movies), on="movie_id")
            )
            with_totals = with_bias.with_totals(
                surplus=F.expr("sum(rating - bias)"), n_own=F.count("*")
            )
            movies = estimate_bias(
                with_totals,
                "movie_id",
                F.expr(f"rating - surplus / (n_own + {shrinkage}D)"),
            )
        movies = materialize(movies)
        with_bias = centered.map(partial(lookup_join, lookup=movies, on="movie_id"))
        users = materialize(
            with_bias.map(
                lambda df: estimate_bias(df, "user_id", F.expr("rating - bias"))
            ).rows
        )
    return Biases(mean, users, movies)


def mean_ratings(interactions: DataFrame) -> DataFrame:
    """Return the mean ``rating`` for each user-movie pair."""
    return interactions.selectExpr(*LINK_KEYS, "strength / n_ratings AS rating")


def predict_with_factors(
    train_ratings: DataFrame,
    pairs: DataFrame,
    settings: AlsSettings = RESIDUAL_SETTINGS,
) -> DataFrame:
    """Add a ``predicted`` rating to the user-movie `pairs`, training only on `train_ratings`.

    The prediction is the bias baseline plus a factor model fitted to the baseline's residuals.
    """
    train_ratings = materialize(train_ratings)
    biases = fit_biases(train_ratings, CENTRING_SWEEPS)
    residuals = biases.with_baseline(train_ratings).selectExpr(
        *LINK_KEYS, "rating - baseline AS strength"
    )
    model = TrainingSet(residuals).fit(settings)
    df = biases.with_baseline(pairs)
    for key, factors in zip(LINK_KEYS, (model.users, model.movies)):
        df = lookup_join(
            df, factors.withColumnRenamed("factors", f"{key}_factors"), key, "left"
        )
    predicted_residual = F.coalesce(
        dot("user_id_factors", "movie_id_factors"), F.lit(0.0)
    )
    return df.select(
        *pairs.columns,
        clip_to_scale(F.col("baseline") + predicted_residual).alias("predicted"),
    )
