"""Evaluation of ranked recommendation lists (``movie_ids``) against held-out ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.defaults import DEFAULT_TOP_K
from reelkin.functions.ranking import hit_positions, list_metrics
from reelkin.operators.ratings import (
    latest_rows_per_user,
    anti_join,
    filter_by_users,
    drop_null_ids,
)
from reelkin.operators.reports import union_all
from reelkin.operators.splitting import Split

# Summary metric columns, mapped to the short names used when several models share a row.
METRICS = {
    "mean_ap": "map",
    "ndcg": "ndcg",
    "precision_at_k": "precision",
    "recall_at_k": "recall",
    "hit_rate": "hit_rate",
}


def build_ground_truth(
    holdout: DataFrame,
    active_users: DataFrame | None = None,
    newest: int = DEFAULT_TOP_K,
    excluded: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct movies in each user's `newest` rows as ``user_id, n_true, true_movie_ids``.

    Any rating counts as relevant, and a holdout without a ``ts`` column is used in full. Movies in
    `excluded` are removed after the limit is applied, so older rows do not replace them. Users with
    no remaining movies, or missing from `active_users`, are dropped. Ground truth is built
    separately for each `by` group.
    """
    group_keys = [*by, "user_id"]
    df = drop_null_ids(holdout)
    if "ts" in df.columns:
        df = latest_rows_per_user(df.filter("ts IS NOT NULL"), newest, per=group_keys)
    df = df.select(*group_keys, "movie_id").distinct()
    if excluded is not None:
        df = anti_join(df, excluded, "movie_id")
    ground_truth = df.groupBy(group_keys).agg(
        F.count("*").alias("n_true"),
        F.sort_array(F.collect_list("movie_id")).alias("true_movie_ids"),
    )
    return (
        ground_truth
        if active_users is None
        else filter_by_users(ground_truth, active_users)
    )


def build_holdout_ground_truth(split: Split, newest: int = DEFAULT_TOP_K) -> DataFrame:
    """Apply `build_ground_truth` to a split's warm-start held-out rows, for each ``holdout``."""
    warm = split.warm_holdouts().withColumnRenamed("split", "holdout")
    is_untimed = F.col("holdout").isin(*split.untimed)
    parts = (
        [warm.filter(~is_untimed), warm.filter(is_untimed).drop("ts")]
        if split.untimed
        else [warm]
    )
    return union_all(
        build_ground_truth(part, newest=newest, by=["holdout"]) for part in parts
    )


def join_ground_truth(recommendations: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Join each user's recommendations to their ground truth, dropping users who lack either."""
    return recommendations.join(ground_truth, "user_id")


def restrict_truth_to_list(eval_df: DataFrame) -> DataFrame:
    """Restrict the ground truth to recommended movies and drop users with no hits.

    Recall and hit rate are then 1 by construction; the other metrics measure ranking quality for
    users with at least one hit.
    """
    return (
        eval_df.withColumn(
            "true_movie_ids", F.array_intersect("true_movie_ids", "movie_ids")
        )
        .withColumn("n_true", F.array_size("true_movie_ids").cast("long"))
        .filter("n_true > 0")
    )


def score_lists(eval_df: DataFrame, k: str | int = DEFAULT_TOP_K) -> DataFrame:
    """Add ``n_hits``, ``avg_precision``, ``ndcg``, ``precision_at_k`` and ``recall_at_k``.

    Each row of `eval_df` holds a ranked list and its ground truth. `k` is the cut-off, or the name
    of a column that holds it.
    """
    hits = eval_df.filter("n_true > 0").withColumn(
        "hits", hit_positions("movie_ids", "true_movie_ids")
    )
    return hits.withColumns(list_metrics("hits", "n_true", k)).drop("hits")


def ranking_summary(
    eval_df: DataFrame, by: Sequence[str] = (), k: str | int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute ``n_users`` and the unweighted means of the five `METRICS` in one pass.

    Without `by`, empty input returns 0 users and null metrics.
    """
    return (
        score_lists(eval_df, k)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_users"),
            F.avg("avg_precision").alias("mean_ap"),
            F.avg("ndcg").alias("ndcg"),
            F.avg("precision_at_k").alias("precision_at_k"),
            F.avg("recall_at_k").alias("recall_at_k"),
            F.expr("avg(int(n_hits > 0)) AS hit_rate"),
        )
    )


def prefixed_metrics(prefix: str) -> list[Column]:
    """Return the summary metric columns with prefixed aliases such as ``test_map``."""
    return [
        F.col(name).alias(f"{prefix}_{short_name}")
        for name, short_name in METRICS.items()
    ]
