"""Blend the ranked lists of several recommenders using weights learned on the validation set."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from reelkin.defaults import DEFAULT_TOP_K
from reelkin.functions import kernels
from reelkin.operators.joins import spread
from reelkin.operators.ratings import drop_null_ids
from reelkin.operators.reports import union_all
from reelkin.sources.scratch import materialize

# A small ridge penalty keeps the weights finite when few held-out movies are among the candidates.
RIDGE = 1e-5


def blend(
    sources: Mapping[str, DataFrame], validation: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top `k` candidates across all `sources` as ``user_id, movie_ids, scores``.

    Each source has one ``movie_ids`` list of up to `k` movies per user. A logistic regression uses a
    candidate's ranks in those lists to predict whether it is in the user's `validation` interactions,
    and the score is that probability. Validation movies are excluded because the user has seen them.

    Lists are materialized and shuffled as arrays, and exploded only in the task that processes the user.
    """
    source_names = list(sources)
    ranked_lists = union_all(
        source.selectExpr("user_id", "movie_ids", f"{index} AS source")
        for index, source in enumerate(sources.values())
    )
    positives = drop_null_ids(validation).selectExpr(
        "user_id", "array(movie_id) AS movie_ids", "-1 AS source"
    )
    combined = materialize(
        ranked_lists.unionByName(positives).filter("user_id IS NOT NULL")
    )
    by_user = spread(combined, "user_id").sortWithinPartitions("user_id")
    schema = StructType(
        [StructField(name, IntegerType()) for name in ("label", *source_names)]
    )
    candidate_ranks = by_user.mapInArrow(
        partial(kernels.placed_candidates, names=source_names), schema
    )
    # Each source contributes two features: a presence indicator and a log-scaled inverse rank.
    rank_features = [
        F.coalesce(F.log((k + 1) / F.col(name)), F.lit(0.0)) for name in source_names
    ]
    features = [
        *(F.col(name).isNotNull().cast("double") for name in source_names),
        *rank_features,
    ]

    intercept, weights = _learn_weights(candidate_ranks, features)
    merge = partial(kernels.blended_lists, intercept=intercept, weights=weights, k=k)
    return by_user.mapInArrow(
        merge, combined.selectExpr("user_id", "movie_ids", "array(0D) AS scores").schema
    )


def _learn_weights(
    candidate_ranks: DataFrame, features: list[Column]
) -> tuple[float, list[float]]:
    """Fit the intercept and feature weights, falling back to equal weights if all labels are the same.

    Candidates with the same label and the same ranks in all lists are aggregated into one weighted
    example. This is lossless and bounds the training set size regardless of the number of users.
    """
    examples = materialize(candidate_ranks.groupBy(candidate_ranks.columns).count())
    if examples.select("label").distinct().count() < 2:
        return -float(len(features)), [1 / len(features)] * len(features)
    feature_vector = array_to_vector(F.array(*features))
    regression = LogisticRegression(weightCol="count", regParam=RIDGE)
    model = regression.fit(examples.withColumn("features", feature_vector))
    return model.intercept, model.coefficients.toArray().tolist()
