"""Verify that each query with an SQL statement returns the same results as that statement."""

from concurrent.futures import wait
from itertools import product

import pytest

from reelkin.plans.catalog import all_queries, sql_statement
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if sql_statement(query)
}

# Together, these queries cover every code path that is only used for large tables.
SIZE_DEPENDENT_QUERIES = [
    "cohort_ratings",
    "content_recommendations",
    "correlated_neighbour_recommendations",
    "movie_based_recommendations",
    "proportional_split_evaluation",
    "similar_pairs_exact",
    "stream_top_movies",
    "twin_recommendations",
    "unseen_popularity_recommendations",
]

# These queries return a fixed set of rows or depend on input size, so empty input is an edge case.
EMPTY_SENSITIVE_QUERIES = [
    "catalogue_coverage",
    "content_recommendations",
    "damped_popularity_tuning",
    "incremental_twin_search",
    "movie_stats",
    "popularity_baseline_evaluation",
    "proportional_split_evaluation",
    "ratings_quality_audit",
    "refresh_holdouts_from_feed",
    "rolling_popularity_backtest",
    "similar_movies",
    "split_audit",
    "split_stability",
    "stream_top_movies",
    "time_cutoff_split",
    "twin_segments",
    "unseen_popularity_recommendations",
]


def check(spark, name, data_dir):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir),
        sql_statement(QUERIES_WITH_SQL[name]),
        data_dir,
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_table_code_paths_match_sql(spark, odd_dir, as_if_large, name):
    check(spark, name, odd_dir)


@pytest.fixture(scope="module")
def checks(request, side_by_side, odd_dir, empty_dir):
    """Run all selected `test_on_small_tables` cases concurrently and return their completed futures."""
    data_dirs = {"odd": odd_dir, "empty": empty_dir}
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_on_small_tables
    ]
    futures = {
        (case["name"], case["tables"]): side_by_side(
            check, case["name"], data_dirs[case["tables"]]
        )
        for case in cases
    }
    wait(futures.values())
    return futures


@pytest.mark.parametrize(
    ("name", "tables"),
    [*product(QUERIES_WITH_SQL, ["odd"]), *product(EMPTY_SENSITIVE_QUERIES, ["empty"])],
)
def test_on_small_tables(checks, name, tables):
    checks[name, tables].result()
