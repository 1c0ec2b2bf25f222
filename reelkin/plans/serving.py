"""Queries that evaluate served recommendation lists against the ratings in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import serving
from reelkin.operators.evaluation import build_ground_truth, join_ground_truth
from reelkin.plans.inputs import load_rating_events
from reelkin.plans.sql_views import RECENT_EVENTS_CTE
from reelkin.sources.tables import read_table

_SCORED = f"""{RECENT_EVENTS_CTE}, truth AS (
    SELECT user_id, count(DISTINCT movie_id) AS m, list_sort(list(DISTINCT movie_id)) AS movies
    FROM recent GROUP BY user_id
), lists AS (
    SELECT list_id, user_id, model_name, [entry.movie_id FOR entry IN recs[1:100]] AS movie_ids,
        1 = row_number() OVER (
            PARTITION BY model_name, user_id ORDER BY served_ts DESC, list_id DESC) AS is_latest
    FROM served_lists
), cutoffs AS (
    SELECT unnest([10, 20, 50, 100])::BIGINT AS k
), positions AS (
    SELECT list_id, user_id, model_name, is_latest, m, list_position(movie_ids, unnest(movies)) AS p
    FROM lists JOIN truth USING (user_id)
), scored AS (
    SELECT list_id, user_id, model_name, is_latest, k, count(*) FILTER (p <= k) AS n_hits,
        coalesce(sum(nth / p) FILTER (p <= k), 0) / m AS avg_precision,
        coalesce(sum(1 / log2(p + 1)) FILTER (p <= k), 0)
            / sum(1 / log2(nth + 1)) FILTER (nth <= k) AS ndcg,
        n_hits / k AS precision_at_k, n_hits / m AS recall_at_k
    FROM (SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY p) AS nth FROM positions),
        cutoffs
    GROUP BY list_id, user_id, model_name, is_latest, k, m
)"""


def _load_served_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.truncate_served_lists(read_table(spark, data_dir, "served_lists"))


def _load_lists_and_ground_truth(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _load_served_lists(spark, data_dir), build_ground_truth(
        load_rating_events(spark, data_dir)
    )


def lists_with_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest served list per model and user to the movies that user rated in the feed."""
    served_lists, ground_truth = _load_lists_and_ground_truth(spark, data_dir)
    recs_with_truth = join_ground_truth(
        serving.latest_lists(served_lists), ground_truth
    )
    return recs_with_truth.select(
        "model_name", "user_id", "movie_ids", "true_movie_ids"
    )


LISTS_WITH_TRUTH_SQL = f"""WITH {_SCORED}
SELECT model_name, user_id, movie_ids, movies AS true_movie_ids
FROM lists JOIN truth USING (user_id) WHERE is_latest"""


def list_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each served list against the movies in its user's latest 100 feed events."""
    return serving.score_every_list(
        *_load_lists_and_ground_truth(spark, data_dir)
    ).select(
        "list_id",
        "user_id",
        "n_hits",
        "avg_precision",
        "ndcg",
        "precision_at_k",
        "recall_at_k",
    )


LIST_RANKING_METRICS_SQL = f"""WITH {_SCORED}
SELECT * EXCLUDE (model_name, is_latest, k) FROM scored WHERE k = 100"""


def ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each serving model's five ranking metrics at k = 10, 20, 50 and 100."""
    return serving.report_by_cutoff(*_load_lists_and_ground_truth(spark, data_dir))


RANKING_REPORT_SQL = f"""WITH {_SCORED}
SELECT model_name, k, count(list_id) AS n_users, avg(avg_precision) AS mean_ap, avg(ndcg) AS ndcg,
    avg(precision_at_k) AS precision_at_k, avg(recall_at_k) AS recall_at_k,
    avg((n_hits > 0)::INT) AS hit_rate
FROM (SELECT DISTINCT model_name, k FROM served_lists, cutoffs)
    LEFT JOIN (FROM scored WHERE is_latest) USING (model_name, k)
GROUP BY model_name, k"""


def metrics_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each serving model's recall and hit rate by user activity bucket."""
    ratings = read_table(spark, data_dir, "ratings")
    report = serving.report_by_activity(
        *_load_lists_and_ground_truth(spark, data_dir), ratings
    )
    return report.select("model_name", "min_rows", "n_users", "recall_at_k", "hit_rate")


METRICS_BY_USER_ACTIVITY_SQL = f"""WITH {_SCORED}, activity AS (
    SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id
)
SELECT model_name,
    CASE WHEN n >= 100 THEN 100 WHEN n >= 20 THEN 20 WHEN n >= 5 THEN 5 WHEN n >= 1 THEN 1
         ELSE 0 END::BIGINT AS min_rows,
    count(*) AS n_users, avg(recall_at_k) AS recall_at_k, avg((n_hits > 0)::INT) AS hit_rate
FROM scored LEFT JOIN activity USING (user_id) WHERE is_latest AND k = 100
GROUP BY model_name, min_rows"""


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired t-test on average precision for each pair of models, over the users both served."""
    return serving.compare_models(
        serving.score_latest_lists(*_load_lists_and_ground_truth(spark, data_dir))
    )


PAIRED_MODEL_COMPARISON_SQL = f"""WITH {_SCORED}, latest AS (
    SELECT user_id, model_name, avg_precision AS ap FROM scored WHERE is_latest AND k = 100
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_users,
    avg(a.ap - b.ap) AS mean_diff,
    if(stddev_samp(a.ap - b.ap) >= 1e-9,
       mean_diff * sqrt(n_users) / stddev_samp(a.ap - b.ap), NULL) AS t_stat
FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.model_name < b.model_name
GROUP BY model_a, model_b"""


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each serving model's recall@100 with a 95% bootstrap confidence interval."""
    return serving.bootstrap_intervals(
        serving.score_latest_lists(*_load_lists_and_ground_truth(spark, data_dir))
    )


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each serving model's catalogue coverage and popularity bias."""
    ratings, movies = (
        read_table(spark, data_dir, name) for name in ("ratings", "movies")
    )
    return serving.coverage_report(_load_served_lists(spark, data_dir), ratings, movies)


CATALOGUE_COVERAGE_SQL = """WITH popularity AS (
    SELECT movie_id, count(*) AS n, row_number() OVER (ORDER BY n DESC, movie_id) AS pos
    FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
), slots AS (
    SELECT model_name, movie_id, coalesce(n, 0) AS n, coalesce(pos <= 100, false) AS in_head
    FROM (SELECT model_name, unnest(recs[1:100]).movie_id AS movie_id FROM served_lists)
        LEFT JOIN popularity USING (movie_id)
    WHERE movie_id IS NOT NULL
)
SELECT model_name, count(movie_id) AS n_slots,
    count(DISTINCT movie_id) FILTER (movie_id IN (SELECT movie_id FROM movies)) AS n_movies,
    n_movies / (SELECT nullif(count(*), 0) FROM movies) AS coverage,
    avg(n) AS mean_popularity, avg(in_head::INT) AS head_share
FROM (SELECT DISTINCT model_name FROM served_lists) LEFT JOIN slots USING (model_name)
GROUP BY model_name"""
