"""Tests for aggregating per-user movie sets from a materialized table."""

from reelkin.operators import joins
from reelkin.operators.ratings import movie_sets, sets_of_stored
from reelkin.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.costs import measure_shuffle_bytes


def test_unclustered_ratings_produce_same_sets_with_single_shuffle(spark, monkeypatch):
    exprs = (
        "nullif(least(id % 2003, 1800), 7) AS user_id",
        "nullif(pmod(xxhash64(id), 900), 1) AS movie_id",
    )
    ratings_df = materialize(spark.range(40_000).selectExpr(*exprs))
    optimized_bytes, baseline_bytes = (
        measure_shuffle_bytes(spark, build_sets(ratings_df).toArrow)
        for build_sets in (sets_of_stored, movie_sets)
    )
    assert 0 < optimized_bytes < 0.85 * baseline_bytes
    assert_same_rows(sets_of_stored(ratings_df, 20), movie_sets(ratings_df, 20))
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1_000)
    assert_same_rows(sets_of_stored(ratings_df, 20), movie_sets(ratings_df, 20))
