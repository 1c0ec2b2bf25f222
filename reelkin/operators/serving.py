"""Evaluation reports for recommendation lists served in production."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.defaults import DEFAULT_TOP_K, SEED
from reelkin.functions import kernels
from reelkin.functions.statistics import EPSILON
from reelkin.operators.evaluation import ranking_summary, score_lists, join_ground_truth
from reelkin.operators.joins import lookup_join
from reelkin.operators.ordering import top_per_group, top_rows
from reelkin.operators.ratings import distinct_keys, count_rows_by_key
from reelkin.operators.reports import explode_literals
from reelkin.sources.scratch import materialize

CUTOFFS = (10, 20, 50, 100)

# Lower bounds of the activity buckets, in rating rows per user.
ACTIVITY_CLASSES = (0, 1, 5, 20, 100)


def truncate_served_lists(served: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Replace ``recs`` with ``movie_ids``, the ids of the first `k` entries of each served list."""
    return served.withColumn("movie_ids", F.slice("recs.movie_id", 1, k)).drop("recs")


def latest_lists(lists: DataFrame) -> DataFrame:
    """Return the latest served list for each model and non-null user."""
    newest_first = [F.desc("served_ts"), F.desc("list_id")]
    user_lists = lists.filter("user_id IS NOT NULL")
    return top_per_group(user_lists, ["user_id", "model_name"], newest_first, 1).drop(
        "pos"
    )


def score_every_list(
    lists: DataFrame, ground_truth: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute metrics for every list whose user has ground truth. A user may have any number of lists."""
    return score_lists(lookup_join(lists, materialize(ground_truth), "user_id"), k)


def score_latest_lists(
    lists: DataFrame, ground_truth: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute metrics on each model's latest list for each user with ground truth."""
    return score_lists(join_ground_truth(latest_lists(lists), ground_truth), k)


def report_by_cutoff(
    lists: DataFrame, ground_truth: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Compute `ranking_summary` per model and cutoff ``k``, including models with no evaluated users."""
    eval_lists = join_ground_truth(latest_lists(lists), ground_truth).withColumn(
        "k", explode_literals(cutoffs)
    )
    summary = ranking_summary(eval_lists, ["model_name", "k"], "k")
    grid = distinct_keys(lists, "model_name").withColumn("k", explode_literals(cutoffs))
    return grid.join(summary, ["model_name", "k"], "left").fillna(0, ["n_users"])


def report_by_activity(
    lists: DataFrame,
    ground_truth: DataFrame,
    ratings: DataFrame,
    bucket_bounds: Sequence[int] = ACTIVITY_CLASSES,
) -> DataFrame:
    """Compute `ranking_summary` per model and user activity bucket.

    Each bucket is identified by ``min_rows``, its lower bound on a user's rating row count.
    """
    eval_lists = join_ground_truth(latest_lists(lists), ground_truth)
    with_activity = eval_lists.join(
        count_rows_by_key(ratings, "user_id"), "user_id", "left"
    ).fillna(0, ["n_rows"])
    lower_bounds = F.filter(
        F.lit(list(bucket_bounds)), lambda bound: bound <= F.col("n_rows")
    )
    bucketed = with_activity.withColumn(
        "min_rows", F.array_max(lower_bounds).cast("long")
    )
    return ranking_summary(bucketed, ["model_name", "min_rows"])


def compare_models(scores: DataFrame, metric: str = "avg_precision") -> DataFrame:
    """Run a paired t-test on `metric` for each pair of models, over the users that both served.

    `scores` has one row per model and user, so the rows per join key are bounded by the number of models.
    """
    scores_a, scores_b = (
        scores.selectExpr(
            "user_id", f"model_name AS model_{side}", f"{metric} AS {side}"
        )
        for side in "ab"
    )
    stddev_expr = "stddev_samp(a - b)"
    t_stat_expr = f"if({stddev_expr} >= {EPSILON}, try_divide(avg(a - b), {stddev_expr} / sqrt(count(*))), NULL)"
    return (
        scores_a.join(scores_b, "user_id")
        .filter("model_a < model_b")
        .groupBy("model_a", "model_b")
        .agg(
            F.count("*").alias("n_users"),
            F.expr("avg(a - b) AS mean_diff"),
            F.expr(t_stat_expr).alias("t_stat"),
        )
    )


def bootstrap_intervals(
    scores: DataFrame,
    metric: str = "recall_at_k",
    n_resamples: int = 1_000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute each model's mean `metric` with a percentile bootstrap interval ``ci_low, ci_high``.

    A ratio of two small counts, such as recall, has at most a few thousand distinct values. Resampling
    users is equivalent to a multinomial draw over those values, so Spark aggregates each model's scores
    into a histogram and the resampling cost does not grow with the number of users.
    """
    histograms = (
        scores.groupBy("model_name", F.col(metric).alias("value"))
        .count()
        .groupBy("model_name")
        .agg(
            F.expr("sum(count) AS n_users"),
            F.expr(f"sum(value * count) / sum(count) AS {metric}"),
            F.expr("sort_array(collect_list(struct(value, count))) AS bins"),
        )
        .selectExpr(
            "model_name",
            "n_users",
            metric,
            "bins.value AS values",
            "bins.count AS counts",
        )
    )
    return histograms.mapInArrow(
        partial(
            kernels.bootstrap_means,
            n_resamples=n_resamples,
            confidence=confidence,
            seed=seed,
        ),
        f"model_name string, n_users bigint, {metric} double, ci_low double, ci_high double",
    )


def coverage_report(
    lists: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    head_size: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Report each model's catalogue coverage and the popularity of the movies it recommends."""
    popularity = materialize(count_rows_by_key(ratings, "movie_id", "popularity"))
    most_popular = top_rows(popularity, [F.desc("popularity"), "movie_id"], head_size)
    impressions = (
        lists.select("model_name", F.explode_outer("movie_ids").alias("movie_id"))
        .groupBy("model_name", "movie_id")
        .agg(F.count("movie_id").alias("slots"))
        .join(popularity, "movie_id", "left")
        .join(most_popular.select("movie_id", "pos"), "movie_id", "left")
        .join(movies.selectExpr("movie_id", "1 AS listed"), "movie_id", "left")
    )
    return impressions.groupBy("model_name").agg(
        F.expr("sum(slots) AS n_slots"),
        F.expr("count(listed) AS n_movies"),
        F.expr(f"try_divide(count(listed), {movies.count()}) AS coverage"),
        F.expr(
            "try_divide(sum(slots * coalesce(popularity, 0D)), sum(slots)) AS mean_popularity"
        ),
        F.expr("try_divide(sum(if(pos IS NULL, 0, slots)), sum(slots)) AS head_share"),
    )
