"""Test that skew-aware joins match plain joins and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from reelkin.operators import joins
from reelkin.operators.joins import (
    SkewAwareLayout,
    attach_to_pairs,
    fits_broadcast,
    lookup_join,
    tiled_join,
)
from reelkin.sources.outputs import overwrite_parquet
from reelkin.sources.scratch import materialize
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def facts(spark):
    """Skewed fact table with 600 rows in four files: a third are identical, and some have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 50 <> 1 THEN id div 4 END AS key"
    return materialize(
        spark.range(0, 600, 1, 4).selectExpr(key_expr, "if(id % 3 = 0, 0, id) AS fact")
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return materialize(
        spark.range(100).selectExpr("nullif(id, 9) AS key", "-id AS value")
    )


def largest_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_of_large_tables_matches_plain_join(
    facts, lookup, as_if_large, how
):
    assert_same_rows(
        lookup_join(facts, lookup, "key", how), facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_keys_with_too_many_lookup_rows_are_salted(
    facts, lookup, as_if_large, how, monkeypatch
):
    monkeypatch.setattr(joins, "EXPANDED_BYTES", 0)
    assert_same_rows(
        lookup_join(facts, lookup, "key", how), facts.join(lookup, "key", how)
    )


def test_small_files_with_large_uncompressed_size_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "EXPANDED_BYTES", 1 << 20)
    compressible_df = spark.range(200).selectExpr(
        "id", "sequence(1L, 1000) AS movies", "repeat('a', 9999) AS text"
    )
    compressible_df = materialize(compressible_df)
    assert fits_broadcast(compressible_df.select("id"))
    assert not fits_broadcast(compressible_df.drop("text")) and not fits_broadcast(
        compressible_df.drop("movies")
    )


def test_layout_adds_per_key_totals_and_keeps_hot_key_distributed(facts, as_if_large):
    non_null_df = facts.filter("key IS NOT NULL")
    with_totals_df = SkewAwareLayout.of(non_null_df, "key").with_totals(n=F.count("*"))
    assert_same_rows(
        with_totals_df, non_null_df.selectExpr("*", "count(*) OVER (PARTITION BY key)")
    )
    assert largest_partition_fraction(with_totals_df.filter("fact = 0")) < 0.5


def test_lookup_join_spreads_hot_key_across_partitions(facts, lookup, as_if_large):
    assert (
        largest_partition_fraction(
            facts.join(lookup.hint("merge"), "key").filter("fact = 0")
        )
        == 1
    )
    assert (
        largest_partition_fraction(lookup_join(facts, lookup, "key").filter("fact = 0"))
        < 0.5
    )


def test_only_materialized_tables_within_size_limit_are_broadcast(
    spark, lookup, monkeypatch, tmp_path
):
    assert fits_broadcast(lookup)
    assert fits_broadcast(overwrite_parquet(lookup, f"{tmp_path}/with space 100%"))
    assert not fits_broadcast(spark.range(10**12))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    assert not fits_broadcast(lookup)


def test_tiled_join_matches_plain_join_and_spreads_hot_key(spark, as_if_large):
    left_df = materialize(
        spark.range(90).selectExpr("if(id < 60, 0, nullif(id, 70)) AS key", "id AS a")
    )
    right_df = materialize(
        spark.range(80).selectExpr("if(id < 40, 0, least(id, 65)) AS key", "id AS b")
    )
    joined_df = tiled_join(left_df, right_df, "key")
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert largest_partition_fraction(joined_df.filter("a < 60")) < 0.5


def test_attach_to_pairs_drops_pairs_with_unmatched_key(spark, lookup, as_if_large):
    pairs_df = spark.createDataFrame(
        [(1, 2), (2, 1), (1, 9), (None, 3)], "user1 long, user2 long"
    )
    joined_df = attach_to_pairs(pairs_df, lookup, "key").select(
        "user1", "user2", "value1", "value2"
    )
    assert_same_rows(joined_df, [(1, 2, -1, -2), (2, 1, -2, -1)])
