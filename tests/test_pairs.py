"""Tests for random pair sampling and pairwise correlation."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from reelkin.functions.statistics import pearson
from reelkin.operators.correlation import compare_cohorts
from reelkin.operators.pairs import sample_control_pairs, sample_pairs
from reelkin.operators.serving import compare_models
from reelkin.plans import correlation
from reelkin.plans.similarity import TOP_EXACT_PAIRS_SQL
from reelkin.plans.sql_views import LATEST_RATINGS_CTE
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.made_up import write_tables


def make_users_df(spark, n_users: int):
    return spark.range(n_users).selectExpr("id * id - 5 AS user_id")


@pytest.mark.parametrize(
    ("n_users", "n_pairs"), [(0, 0), (1, 0), (2, 1), (14, 91), (15, 100), (46, 100)]
)
def test_sampled_pairs_are_distinct_and_capped_by_available_pairs(
    spark, n_users, n_pairs
):
    sampled_pairs = [
        row[1:] for row in collect_rows(sample_pairs(make_users_df(spark, n_users)))
    ]
    assert len(set(sampled_pairs)) == len(sampled_pairs) == n_pairs
    assert set(sampled_pairs) <= set(
        combinations([n * n - 5 for n in range(n_users)], 2)
    )


@pytest.mark.parametrize(
    ("n_users", "n_pairs"), [(1, 0), (14, 91), (199, 100), (200, 100), (999, 100)]
)
def test_control_pairs_are_distinct_and_capped_by_available_pairs(
    spark, n_users, n_pairs
):
    sampled_pairs = collect_rows(sample_control_pairs(make_users_df(spark, n_users)))
    assert len(set(sampled_pairs)) == len(sampled_pairs) == n_pairs
    assert set(sampled_pairs) <= set(
        combinations([n * n - 5 for n in range(n_users)], 2)
    )


@pytest.mark.parametrize("n_pairs", [2, 20], ids=["by attempts", "by shuffling"])
def test_pairs_are_sampled_uniformly(spark, n_pairs):
    counts = Counter(
        row[1:]
        for row in collect_rows(
            sample_pairs(make_users_df(spark, 12), n_pairs, n_draws=3_300)
        )
    )
    expected = 3_300 * n_pairs / 66
    assert len(counts) == 66
    assert sum((count - expected) ** 2 / expected for count in counts.values()) < 106


def test_sampling_is_independent_of_row_order_and_duplicates(
    spark, odd_dir, odd_tables, tmp_path
):
    sampled_pairs = collect_rows(correlation.random_user_pairs(spark, odd_dir))
    listed_users = {user for pair in odd_tables["user_pairs"] for user in pair[:2]}
    for pool in ("all", "listed"):
        rows = sorted(row[1:] for row in sampled_pairs if row[0] == pool)
        assert [row[0] for row in rows] == [*range(1, 101)]
        assert [row[1:] for row in rows] == sorted({row[1:] for row in rows})
    assert {user for row in rows for user in row[1:]} <= listed_users
    perturbed_tables = {
        name: odd_tables[name][::-1] * 2 for name in ("ratings", "user_pairs")
    }
    assert_same_rows(
        correlation.random_user_pairs(
            spark, write_tables(tmp_path, **perturbed_tables)
        ),
        sampled_pairs,
    )


def test_sampled_users_are_representative_by_id_and_activity(spark, sample_dir):
    counts_sql = "SELECT user_id, count(*) AS n_rows FROM ratings WHERE user_id IS NOT NULL GROUP BY ALL"
    percentiles = (
        run_sql(counts_sql, sample_dir)
        .to_pandas()
        .set_index("user_id", drop=False)
        .rank(pct=True)
    )
    sampled_pairs = collect_rows(
        correlation.random_user_pairs(spark, sample_dir).where("pool = 'all'")
    )
    assert (
        percentiles.loc[[user for row in sampled_pairs for user in row[2:]]]
        .mean()
        .between(0.4, 0.6)
        .all()
    )


def test_welch_t_statistic_matches_manual_calculation(spark):
    correlations_by_cohort = {
        "friend": [0.2, 0.5, 0.8, None],
        "stranger": [-0.1, 0.1],
        "club": [0.3],
    }
    rows = [
        (cohort, r)
        for cohort, correlations in correlations_by_cohort.items()
        for r in correlations
    ]
    cohorts_df = compare_cohorts(
        spark.createDataFrame(rows, "cohort string, r double"), "stranger"
    )
    expected = [
        ("friend", 0.5 / (0.09 / 3 + 0.02 / 2) ** 0.5),
        ("stranger", None),
        ("club", None),
    ]
    assert_same_rows(cohorts_df.select("cohort", "welch_t"), expected)


def test_paired_t_statistic_matches_manual_calculation(spark):
    scores_by_model = {"a": [0.5, 0.7, 0.3, 1.0], "b": [0.4, 0.5, 0.0]}
    rows = [
        (user, model, score)
        for model, scores in scores_by_model.items()
        for user, score in enumerate(scores)
    ]
    scores_df = spark.createDataFrame(
        rows, "user_id long, model_name string, avg_precision double"
    )
    assert_same_rows(
        compare_models(scores_df), [("a", "b", 3, 0.2, 0.2 / (0.1 / 3**0.5))]
    )


def test_random_baseline_converges_to_all_pairs_mean_correlation(spark, odd_dir):
    correlations = [
        r for *_, r in collect_rows(run_sql(correlation.ALL_CORRELATIONS_SQL, odd_dir))
    ]
    [(n_users,)] = collect_rows(
        run_sql(
            f"WITH {LATEST_RATINGS_CTE} SELECT count(DISTINCT user_id) FROM latest",
            odd_dir,
        )
    )
    draws = correlation.random_correlation_baseline(spark, odd_dir).toPandas()
    assert sorted(draws.draw_no) == [*range(1, 1_001)]
    assert set(draws.n_pairs) == {100}
    assert draws.n_valid.mean() / 100 == pytest.approx(
        2 * len(correlations) / n_users / (n_users - 1), abs=0.01
    )
    assert np.average(draws.mean_r, weights=draws.n_valid) == pytest.approx(
        np.mean(correlations), abs=0.02
    )


def test_random_baseline_reports_every_draw_for_empty_input(spark, empty_dir):
    draws_df = correlation.random_correlation_baseline(spark, empty_dir)
    assert_same_rows(draws_df, [(draw_no, 0, 0, None) for draw_no in range(1, 1_001)])


def test_pearson_is_null_for_constant_column_across_partitions(spark):
    df = spark.range(0, 200_000, 1, 7).selectExpr(
        "id % 999 AS pair", "pair / 997 AS x", "sin(id) AS y"
    )
    assert (
        df.groupBy("pair")
        .agg(pearson("x", "y").alias("r"))
        .where("r IS NOT NULL")
        .isEmpty()
    )


def test_similar_and_random_pair_means_exclude_undefined_correlations(spark, odd_dir):
    correlations = {
        (a, b): r
        for a, b, r in collect_rows(run_sql(correlation.ALL_CORRELATIONS_SQL, odd_dir))
    }
    summary = correlation.validate_twin_correlation(spark, odd_dir).first()
    cohorts = {
        "twin": {
            row[1:3] for row in collect_rows(run_sql(TOP_EXACT_PAIRS_SQL, odd_dir))
        },
        "random": {tuple(map(int, pair.split(":"))) for pair in summary.drawn_pairs},
    }
    for name, pairs in cohorts.items():
        values = [correlations[pair] for pair in pairs if pair in correlations]
        assert summary[f"{name}_pairs"] == len(pairs) == 100
        assert summary[f"{name}_valid"] == len(values)
        assert summary[f"{name}_mean_r"] == pytest.approx(np.mean(values))
