"""Queries on rating correlation between pairs of users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.defaults import TOP_PAIRS
from reelkin.jobs import twins
from reelkin.operators.correlation import (
    PairedRatings,
    compare_cohorts,
    correlation_aggregates,
    recommend_from_neighbours,
    with_correlations,
)
from reelkin.operators.ordering import top_per_group
from reelkin.operators.pairs import (
    PAIR_KEYS,
    sample_control_pairs,
    count_listings,
    distinct_pairs,
    sample_pairs,
    distinct_pair_users,
)
from reelkin.operators.ratings import distinct_keys, movie_sets, filter_by_users
from reelkin.operators.reports import union_all
from reelkin.operators.twins import SimilarUserSearch
from reelkin.plans.inputs import load_valid_ratings
from reelkin.plans.sql_views import LATEST_RATINGS_CTE
from reelkin.sources.artifacts import write_pairs_csv
from reelkin.sources.scratch import materialize, new_scratch_path
from reelkin.sources.tables import read_table, table_path

# Used as the control because the users in each of its pairs do not know each other.
CONTROL_COHORT = "referral"

BASELINE_DRAWS = 1_000

_CORRELATED = f"""{LATEST_RATINGS_CTE}, listed AS (
    SELECT least(user1, user2) AS user1, greatest(user1, user2) AS user2, cohort
    FROM user_pairs WHERE user1 <> user2
), pairs AS (
    SELECT DISTINCT user1, user2 FROM listed
), aligned AS (
    SELECT user1, user2, a.movie_id, a.rating AS rating1, b.rating AS rating2
    FROM pairs JOIN latest a ON a.user_id = user1
        JOIN latest b ON b.user_id = user2 AND b.movie_id = a.movie_id
), correlated AS (
    SELECT user1, user2, count(movie_id) AS n_common,
        CASE WHEN min(rating1) < max(rating1) AND min(rating2) < max(rating2)
             THEN if(abs(corr(rating1, rating2)) < 1e-9, 0, corr(rating1, rating2)) END AS r
    FROM pairs LEFT JOIN aligned USING (user1, user2) GROUP BY user1, user2
), raters AS (
    SELECT user_id, count(*) AS n_movies, avg(rating) AS mean FROM latest GROUP BY user_id
)"""


def _load_paired_ratings(spark: SparkSession, data_dir: str) -> PairedRatings:
    ratings = load_valid_ratings(spark, data_dir)
    return PairedRatings(read_table(spark, data_dir, "user_pairs"), ratings)


def canonical_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate user pairs, smaller ID first, and count each pair's occurrences and cohorts."""
    return count_listings(read_table(spark, data_dir, "user_pairs"))


CANONICAL_USER_PAIRS_SQL = """
SELECT least(user1, user2) AS user1, greatest(user1, user2) AS user2,
    count(*) AS n_listings, count(DISTINCT cohort) AS n_cohorts
FROM user_pairs WHERE user1 <> user2 GROUP BY 1, 2"""


def pair_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users from both user columns of ``user_pairs``."""
    return distinct_pair_users(read_table(spark, data_dir, "user_pairs"))


PAIR_USERS_SQL = """
SELECT user1 AS user_id FROM user_pairs WHERE user1 IS NOT NULL
UNION SELECT user2 FROM user_pairs WHERE user2 IS NOT NULL"""


def cohort_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw ratings for the users in ``user_pairs``."""
    return filter_by_users(
        read_table(spark, data_dir, "ratings"), pair_users(spark, data_dir)
    )


COHORT_RATINGS_SQL = f"SELECT * FROM ratings WHERE user_id IN ({PAIR_USERS_SQL})"


def co_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both users' latest ratings for each pair's co-rated movies."""
    return _load_paired_ratings(spark, data_dir).aligned()


CO_RATED_MOVIES_SQL = f"WITH {_CORRELATED} SELECT * FROM aligned"


def pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's co-rated movie count and, where defined, Pearson correlation."""
    return _load_paired_ratings(spark, data_dir).correlations()


PAIR_CORRELATIONS_SQL = f"WITH {_CORRELATED} SELECT * FROM correlated"


def cohort_correlation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's mean correlation and Welch's t-statistic against the control cohort."""
    cohort_pairs = read_table(spark, data_dir, "user_pairs").filter(
        "cohort IS NOT NULL"
    )
    ratings = load_valid_ratings(spark, data_dir)
    correlations = with_correlations(
        distinct_pairs(cohort_pairs, per=["cohort"]), ratings
    )
    return compare_cohorts(correlations, CONTROL_COHORT)


COHORT_CORRELATION_TEST_SQL = f"""WITH {_CORRELATED}, cohorts AS (
    SELECT cohort, count(*) AS n_pairs, count(r) AS n_valid, avg(r) AS mean_r,
        stddev_samp(r) AS sd_r
    FROM (SELECT DISTINCT * FROM listed WHERE cohort IS NOT NULL)
        JOIN correlated USING (user1, user2)
    GROUP BY cohort
), compared AS (
    SELECT c.*, c.mean_r - control.mean_r AS difference,
        sqrt(c.sd_r ^ 2 / c.n_valid + control.sd_r ^ 2 / control.n_valid) AS error
    FROM cohorts c LEFT JOIN cohorts control ON control.cohort = 'referral'
)
SELECT * EXCLUDE (difference, error),
    if(cohort <> 'referral' AND error >= 1e-9, difference / error, NULL) AS welch_t
FROM compared"""


def correlation_by_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean pair correlation per Jaccard similarity bin of width 0.1."""
    return _load_paired_ratings(spark, data_dir).by_overlap()


CORRELATION_BY_SIMILARITY_SQL = f"""WITH {_CORRELATED}
SELECT 10 * n_common // (a.n_movies + b.n_movies - n_common) AS jaccard_bin,
    count(*) AS n_pairs, count(r) AS n_valid, if(abs(avg(r)) < 1e-9, 0, avg(r)) AS mean_r
FROM correlated JOIN raters a ON a.user_id = user1 JOIN raters b ON b.user_id = user2
GROUP BY jaccard_bin"""


def random_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 100 control pairs from all users and 100 from those in ``user_pairs``."""
    all_users = materialize(
        distinct_keys(read_table(spark, data_dir, "ratings"), "user_id")
    )
    pools = {
        "all": all_users,
        "listed": all_users.intersect(pair_users(spark, data_dir)),
    }
    sampled_pairs = union_all(
        sample_control_pairs(users).selectExpr(f"'{pool}' AS pool", *PAIR_KEYS)
        for pool, users in pools.items()
    )
    return top_per_group(sampled_pairs, ["pool"], PAIR_KEYS, TOP_PAIRS).select(
        "pool", "pos", *PAIR_KEYS
    )


def random_correlation_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the null distribution of the mean correlation from 1,000 random control groups."""
    ratings = load_valid_ratings(spark, data_dir)
    correlations = with_correlations(
        sample_pairs(ratings, n_draws=BASELINE_DRAWS), ratings
    )
    draw_stats = correlations.groupBy("draw_no").agg(*correlation_aggregates())
    draws = spark.range(1, BASELINE_DRAWS + 1).toDF("draw_no")
    return draws.join(draw_stats, "draw_no", "left").fillna(0, ["n_pairs", "n_valid"])


# All defined pairwise user correlations: the population that the random draws sample from.
ALL_CORRELATIONS_SQL = f"""WITH {LATEST_RATINGS_CTE}
SELECT a.user_id AS user1, b.user_id AS user2, corr(a.rating, b.rating) AS r
FROM latest a JOIN latest b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY ALL HAVING min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)"""


def _validate_exact_twins(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    user_movie_sets = materialize(movie_sets(read_table(spark, data_dir, "ratings")))
    pairs_csv = f"{output}/top_pairs.csv"
    write_pairs_csv(SimilarUserSearch(user_movie_sets).top_pairs(), pairs_csv)
    return twins.validate_twins(
        spark, pairs_csv, table_path(data_dir, "ratings"), output
    )


def validate_twin_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rating correlation of the 100 most similar pairs with that of 100 random pairs."""
    return twins.summarize_cohorts(
        _validate_exact_twins(spark, data_dir, new_scratch_path(spark, "twins"))
    )


def twin_correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both report files for `validate_twin_correlation` and return their lines."""
    output = new_scratch_path(spark, "twins")
    _validate_exact_twins(spark, data_dir, output)
    report = spark.read.text([f"{output}/{name}" for name in twins.REPORT_FILES])
    return report.selectExpr("_metadata.file_name", "value AS line")


def correlated_neighbour_recommendations(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Predict each user's top 10 unseen movies from positively correlated neighbours in ``user_pairs``."""
    return recommend_from_neighbours(_load_paired_ratings(spark, data_dir))


CORRELATED_NEIGHBOUR_RECOMMENDATIONS_SQL = f"""WITH {_CORRELATED}, neighbours AS (
    SELECT unnest([user1, user2]) AS own, unnest([user2, user1]) AS other, r
    FROM correlated WHERE r > 1e-9
)
SELECT own AS user_id, v.movie_id, count(*) AS n_neighbours,
    a.mean + sum(r * (v.rating - b.mean)) / sum(r) AS predicted,
    row_number() OVER (PARTITION BY own ORDER BY round(predicted, 9) DESC, v.movie_id) AS pos
FROM neighbours JOIN latest v ON v.user_id = other
    JOIN raters a ON a.user_id = own JOIN raters b ON b.user_id = other
    ANTI JOIN latest seen ON seen.user_id = own AND seen.movie_id = v.movie_id
GROUP BY own, v.movie_id, a.mean QUALIFY pos <= 10"""
