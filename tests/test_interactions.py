"""Test that rating aggregation partitions by user, co-locating each user's links for downstream steps."""

import pytest
from pyspark.sql import functions as F

from reelkin.operators import joins
from reelkin.operators.als import aggregate_interactions, aggregate_train_interactions
from reelkin.operators.ratings import LINK_KEYS
from reelkin.operators.splitting import Split
from reelkin.sources.scratch import materialize
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("of_train", [False, True])
def test_aggregation_scales_task_count_and_colocates_rows_by_user(
    spark, monkeypatch, of_train
):
    """Use synthetic ratings with duplicate (user, movie) pairs; user 300 has a quarter of the rows."""
    key_exprs = "least(id % 400, 300) AS user_id", "pmod(xxhash64(id), 90) AS movie_id"
    ratings_df = materialize(
        spark.range(12_000).selectExpr(
            *key_exprs, "(1 + id % 7) / 2 AS rating", "id AS ts"
        )
    )
    for name, value in {
        "TASK_ROWS": 1_000,
        "HOT_KEY_ROWS": 500,
        "PROFILE_SHARE": 1.0,
    }.items():
        monkeypatch.setattr(joins, name, value)
    if of_train:
        split = Split.by_recency(ratings_df)
        actual_df = aggregate_train_interactions(split)
        expected_df = split.train_totals(*LINK_KEYS)
    else:
        actual_df = aggregate_interactions(ratings_df)
        expected_df = ratings_df.groupBy(LINK_KEYS).agg(F.count("*"), F.sum("rating"))
    materialized_df = materialize(actual_df)
    assert_same_rows(materialized_df, expected_df)
    user_files_df = materialized_df.select(
        "user_id", F.input_file_name().alias("file")
    ).filter("user_id < 300")
    assert user_files_df.distinct().count() == 300
    assert (
        max(n_links for _, n_links in user_files_df.groupBy("file").count().collect())
        < 1_500
    )
