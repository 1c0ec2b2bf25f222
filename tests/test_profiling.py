"""Test that approximate profiling statistics are close to the exact values."""

from collections import Counter

import pytest

from reelkin.operators.profiling import estimate_audiences
from reelkin.plans.profiles import (
    EXACT_AUDIENCES_SQL,
    approx_activity_quantiles,
    approx_movie_audience,
)
from tests.comparison import assert_matches_sql, collect_rows


def test_small_audience_estimates_are_exact(spark, odd_dir):
    assert_matches_sql(
        approx_movie_audience(spark, odd_dir), EXACT_AUDIENCES_SQL, odd_dir
    )


def test_large_audience_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    ratings_df = spark.range(0, 150_000, 1, 1).selectExpr(
        "id % 100000 AS user_id", "id div 75000 AS movie_id"
    )
    movies_df = spark.createDataFrame(
        [(0, "Drama"), (1, "Drama")], "movie_id long, genres string"
    )
    estimates, estimates_with_duplicates = (
        {
            name: n_users
            for _, name, _, n_users in collect_rows(estimate_audiences(df, movies_df))
        }
        for df in (ratings_df, ratings_df.union(ratings_df).repartition(5))
    )
    assert estimates == estimates_with_duplicates
    assert estimates == pytest.approx(
        {"0": 75_000, "1": 75_000, "Drama": 100_000}, rel=0.04
    )


def test_activity_quantiles_are_observed_values_within_rank_tolerance(
    spark, odd_dir, odd_tables
):
    interactions = [row[:2] for row in odd_tables["ratings"] if None not in row[:2]]
    rows = collect_rows(approx_activity_quantiles(spark, odd_dir))
    assert len(rows) == 12
    for kind, pct, n_entities, activity in rows:
        activity_counts = sorted(
            Counter(
                interaction[kind == "movie"] for interaction in interactions
            ).values()
        )
        ranks = [
            rank
            for rank, value in enumerate(activity_counts, start=1)
            if value == activity
        ]
        assert n_entities == len(activity_counts)
        assert min(abs(rank - n_entities * pct / 100) for rank in ranks) <= 1


def test_empty_input_returns_no_quantiles(spark, empty_dir):
    assert approx_activity_quantiles(spark, empty_dir).isEmpty()
