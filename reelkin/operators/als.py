"""Fit factor models with alternating least squares (ALS), using the same schedule at any data size.

Spark ML initializes the factors, and every iteration except the last matches its results. As in Spark ML,
a user or movie whose non-negative least squares system has values above about 1e7 stays at or near zero
in those iterations. The last iteration solves all users and movies exactly. Interactions are partitioned
into blocks once by user and once by movie, then reused across fits.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from contextvars import copy_context
from dataclasses import replace
from threading import Lock

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.alternation import Alternation
from reelkin.operators.factor_model import AlsSettings, FactorModel, select_strengths
from reelkin.operators.joins import SkewAwareLayout, choose_growth_factor
from reelkin.operators.link_blocks import LinkBlocks
from reelkin.operators.ordering import number_rows
from reelkin.operators.ratings import LINK_KEYS, distinct_keys
from reelkin.operators.splitting import Split
from reelkin.sources.scratch import loop_state, materialize

# Spark ML uses 32-bit user and item ids.
MAX_ML_ENTITIES = 2**31 - 1

# Target number of tasks per half-iteration, subject to the block size limits.
SWEEP_BLOCKS = 20

# Number of iterations between checkpoints of the movie factors to shared storage.
CHECKPOINT_SWEEPS = 3


def _aggregate_partitioned_by_user(
    df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Partition materialized rows by user, then aggregate. Only hot users repeat enough to pre-aggregate.

    This also co-locates each user's interactions for downstream steps that count or collect them.
    """
    return (
        SkewAwareLayout.of(df, "user_id", choose_growth_factor(df, df.count()))
        .map(aggregate)
        .rows
    )


def aggregate_interactions(ratings: DataFrame) -> DataFrame:
    """Aggregate valid ratings by user and movie into ``user_id, movie_id, n_ratings, strength``."""
    agg_exprs = F.count("*").alias("n_ratings"), F.sum("rating").alias("strength")
    return _aggregate_partitioned_by_user(
        ratings, lambda df: df.groupBy(LINK_KEYS).agg(*agg_exprs)
    )


def aggregate_train_interactions(split: Split) -> DataFrame:
    """Aggregate a split's training rows in the same way as `aggregate_interactions`."""
    totals = _aggregate_partitioned_by_user(
        split.ledger, lambda df: replace(split, ledger=df).train_totals(*LINK_KEYS)
    )
    return totals.withColumnRenamed("rating_sum", "strength")


class TrainingSet:
    """Interactions materialized and partitioned once for reuse across fits. Supports 64-bit ids.

    Blocks are built lazily on the first fit, so a search whose models are all already saved builds none.
    """

    def __init__(self, interactions: DataFrame):
        self.interactions = materialize(interactions)
        self._n_links = self.interactions.count()
        if self._n_links > MAX_ML_ENTITIES:
            n_entities = max(
                distinct_keys(self.interactions, key).count() for key in LINK_KEYS
            )
            if n_entities > MAX_ML_ENTITIES:
                raise ValueError(
                    f"A model has at most {MAX_ML_ENTITIES} users or movies, not {n_entities}."
                )
        self._movies = number_rows(
            distinct_keys(self.interactions, "movie_id"), ["movie_id"]
        )
        self._layouts = None
        self._laying_out = Lock()
        self._scratch_context = copy_context()

    def fit(self, settings: AlsSettings) -> FactorModel:
        """Fit factors for every user and movie in the interactions."""
        if not self._n_links:
            empty_factors = (
                self.interactions.selectExpr(key, "array(0F) AS factors")
                for key in LINK_KEYS
            )
            return FactorModel(settings, *empty_factors)
        if settings.sweeps < 1:
            raise ValueError(f"A fit takes at least one sweep, not {settings.sweeps}.")
        solver = self._laid_out()
        steps = range(2 * settings.sweeps)
        stride = 2 * CHECKPOINT_SWEEPS
        with solver.held_in_place(), loop_state(
            self.interactions.sparkSession
        ) as checkpoint:
            movies = checkpoint(self._starting_movies(settings))
            while len(steps) > stride:
                movies, steps = (
                    checkpoint(solver.solved(movies, steps[:stride], settings)),
                    steps[stride:],
                )
            users = materialize(solver.solved(movies, steps[:-1], settings))
            return FactorModel(
                settings, users, materialize(solver.solved(users, steps[-1:], settings))
            )

    def held_in_place(self) -> AbstractContextManager[None]:
        """Keep interaction blocks cached across fits on the executors that first used them."""
        return self._laid_out().held_in_place() if self._n_links else nullcontext()

    def _laid_out(self) -> Alternation:
        """Build the blocks once, in the interactions' scratch scope, so they outlive any single fit."""

        def build_solver() -> Alternation:
            strengths = select_strengths(self.interactions)
            blocks = (
                LinkBlocks(strengths, *keys, SWEEP_BLOCKS)
                for keys in (LINK_KEYS, LINK_KEYS[::-1])
            )
            return Alternation(strengths.sparkSession, *blocks)

        with self._laying_out:
            self._layouts = self._layouts or self._scratch_context.run(build_solver)
        return self._layouts

    def _starting_movies(self, settings: AlsSettings) -> DataFrame:
        """Initialize the movie factors with Spark ML's seeded unit vectors.

        The vectors do not depend on the interactions, so one dummy row per movie is enough. With many
        more users than movies, initializing the users at unit length would inflate the normal
        equations of popular movies from the first iteration.
        """
        model = ALS(
            rank=settings.rank,
            regParam=settings.reg,
            alpha=settings.alpha,
            maxIter=0,
            seed=settings.seed,
            implicitPrefs=settings.implicit,
            nonnegative=settings.implicit,
            numUserBlocks=settings.blocks,
            numItemBlocks=settings.blocks,
        ).fit(
            self._movies.selectExpr(
                "int(pos) AS user", "int(pos) AS item", "1F AS rating"
            )
        )
        movies = model.userFactors.toDF("pos", "factors").join(self._movies, "pos")
        return movies.select("movie_id", "factors")
