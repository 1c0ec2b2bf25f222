"""Tests for routing vectors to link blocks. Neither routing nor core count should affect the model."""

import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

import reelkin
from reelkin.operators import joins, link_blocks
from reelkin.operators.least_squares import NormalEquations
from reelkin.operators.link_blocks import LinkBlocks
from reelkin.sources.scratch import materialize
from tests.comparison import assert_same_rows, collect_rows

N_USERS = 2_000


def make_interactions_df(spark, samples_per_user: int):
    """Generate synthetic interactions with long-tailed movie popularity. Every user rates movie 0."""
    movie_expr = f"if(id < {N_USERS}, 0, bigint(pow(300, pmod(xxhash64(id), 1000) / 1000))) AS movie_id"
    df = (
        spark.range(N_USERS * samples_per_user)
        .selectExpr(f"id % {N_USERS} AS user_id", movie_expr)
        .distinct()
    )
    return materialize(
        df.selectExpr(
            "*", "1D + user_id % 3 AS weight", "double(user_id % 7) AS target"
        )
    )


@pytest.fixture
def small_blocks(monkeypatch):
    for name, value in {
        "BLOCK_LINKS": 10_000,
        "BAND_KEYS": 200,
        "PIECE_ROWS": 500,
    }.items():
        monkeypatch.setattr(link_blocks, name, value)


def test_route_count_grows_sublinearly_with_interactions(spark, small_blocks):
    sizes = []
    for samples_per_user in (8, 120):
        interactions_df = make_interactions_df(spark, samples_per_user)
        blocks = LinkBlocks(interactions_df, "movie_id", "user_id")
        exploded_df = blocks.rows.selectExpr(
            "block", "movie_id", "inline(arrays_zip(labels, weight, target))"
        )
        assert_same_rows(
            exploded_df.select("labels", "movie_id", "weight", "target"),
            interactions_df,
        )
        expected_routes_df = exploded_df.select("block", "labels").distinct()
        assert_same_rows(blocks.routes.select("block", "user_id"), expected_routes_df)
        assert (
            exploded_df.groupBy("block").count().agg(F.max("count")).first()[0] < 12_000
        )
        assert blocks.rows.agg(F.max(F.size("labels"))).first()[0] < 600
        sizes.append((interactions_df.count(), blocks.routes.count()))
    interaction_growth, route_growth = np.divide(sizes[1], sizes[0])
    assert interaction_growth > 7 and route_growth < 1.5 and sizes[1][1] <= 4 * N_USERS


def test_unsplit_and_split_keys_receive_only_required_vectors(spark, small_blocks):
    blocks = LinkBlocks(make_interactions_df(spark, 8), "movie_id", "user_id")
    vectors_df = spark.range(N_USERS).selectExpr("id AS user_id", "-id AS features")
    for is_whole in (True, False):
        required_df = blocks.rows.where(F.col("is_whole") == is_whole).selectExpr(
            "block", "explode(labels) AS label"
        )
        assert 0 < required_df.distinct().count() < blocks.routes.count()
        assert_same_rows(
            blocks.routed(vectors_df, is_whole),
            required_df.distinct().selectExpr("*", "-label"),
        )


def test_solutions_from_routed_vectors_match_dense_solver(
    spark, small_blocks, monkeypatch
):
    interactions_df = make_interactions_df(spark, 30)
    vectors = np.random.default_rng(0).normal(size=(N_USERS, 4))
    features_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "user_id long, features array<double>"
    )
    blocks = LinkBlocks(interactions_df, "movie_id", "user_id")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with blocks.held_in_place():
        solutions_df = NormalEquations(
            blocks, materialize(features_df), np.eye(4), ridge_per_row=0.5
        ).solve()
        solutions = collect_rows(solutions_df)
    interactions_pdf = interactions_df.toPandas()
    assert (
        blocks.most_pieces > 1 and len(solutions) == interactions_pdf.movie_id.nunique()
    )
    for movie, solution in solutions:
        group = interactions_pdf[interactions_pdf.movie_id == movie]
        system = (vectors[group.user_id].T * group.weight.values) @ vectors[
            group.user_id
        ]
        system += (1 + 0.5 * len(group)) * np.eye(4)
        assert solution == pytest.approx(
            np.linalg.solve(system, group.target @ vectors[group.user_id]), rel=1e-5
        )


def test_cached_blocks_are_not_reshuffled(spark, monkeypatch, capsys):
    blocks = LinkBlocks(make_interactions_df(spark, 2), "movie_id", "user_id")
    features_df = materialize(
        spark.range(N_USERS).selectExpr("id AS user_id", "array(1D) AS features")
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with blocks.held_in_place():
        NormalEquations(blocks, features_df, np.eye(1)).solve().explain()
    downstream_plan, cache_scan, _ = capsys.readouterr().out.partition(
        "InMemoryTableScan"
    )
    assert (
        cache_scan
        and "CoGroups" in downstream_plan
        and "Exchange" not in downstream_plan
    )
    assert not blocks.by_block.is_cached


def test_packing_with_more_tasks_produces_same_rows(spark, small_blocks, monkeypatch):
    interactions_df = make_interactions_df(spark, 60)
    baseline_df = LinkBlocks(interactions_df, "movie_id", "user_id").rows
    monkeypatch.setattr(joins, "TASK_ROWS", 5_000)
    repartitioned_df = LinkBlocks(interactions_df, "movie_id", "user_id").rows
    assert len(repartitioned_df.inputFiles()) > 2 * len(baseline_df.inputFiles())
    assert repartitioned_df.where("labels <> sort_array(labels)").isEmpty()
    assert_same_rows(repartitioned_df, baseline_df)
