"""Tests that pivot-table search matches brute force and prunes candidates using distance bounds."""

import math
from operator import mul

import duckdb
import numpy as np
import pytest
from pyspark.errors import PySparkException

from reelkin.llm import pivot_search, queries
from reelkin.llm.kernels.pivots import Shard, choose_pivots, pivot_distances
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import assign_doc_ids, write_tables


def make_shard(vectors: np.ndarray) -> tuple[Shard, np.ndarray]:
    pivot_table = pivot_distances(vectors, choose_pivots(vectors[:500], 16))
    return Shard(np.arange(len(vectors)), vectors, pivot_table), pivot_table


@pytest.mark.parametrize(
    "spread", [2, 300, 10**8], ids=["many ties", "usual", "beyond floats"]
)
def test_shard_search_matches_brute_force(spread):
    vectors = np.random.default_rng(0).integers(-spread, spread, (900, 4))
    shard, pivot_table = make_shard(vectors)
    for query_id in range(60):
        ranked = sorted(
            (-int(score), n)
            for n, score in enumerate(vectors @ vectors[query_id])
            if n != query_id
        )
        result = shard.search(
            vectors[query_id], pivot_table[query_id], 5, skip_id=query_id
        )
        assert list(zip(-result.scores, result.ids)) == ranked[:5]


def test_bounds_prune_most_candidates_in_clustered_shard():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 32))[rng.integers(40, size=8_000)] + rng.normal(
        0, 0.05, (8_000, 32)
    )
    vectors = (256 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
        np.int64
    )
    shard, pivot_table = make_shard(vectors)
    assert (
        np.mean(
            [shard.search(vectors[n], pivot_table[n], 5, n).n_scored for n in range(50)]
        )
        < 800
    )


def test_edge_case_vectors_match_brute_force_across_tiles(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pivot_search, "TILE_ROWS", 40)
    rng = np.random.default_rng(2)
    valid_vectors = {n: (rng.integers(-2, 3, 3) / 4).tolist() for n in range(-100, 101)}
    valid_vectors |= {
        150: [],
        200: [0.5] * 7,
        2**62: [-0.001, 4096.0],
        201: [0.0, 0.0, 0.0],
        400: [2e7],
    }
    invalid_rows = [
        (250, None),
        (300, [1.0, None]),
        (350, [math.nan]),
        (7000, [math.inf]),
    ]
    duplicate_or_null_id_rows = [
        (0, valid_vectors[0]),
        (200, [9.0]),
        (None, [1.0, 1.0]),
    ]
    data_dir = write_tables(
        tmp_path,
        embeddings=[*valid_vectors.items(), *invalid_rows, *duplicate_or_null_id_rows],
    )

    vectors = {
        n: [math.floor(256 * x) for x in vector] for n, vector in valid_vectors.items()
    }
    expected = []
    for query_id in (n for n in vectors if n % 50 == 0):
        scores = (
            (-sum(map(mul, vectors[query_id], other)), n)
            for n, other in vectors.items()
            if n != query_id
        )
        expected += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:5], 1)
        ]
    assert_same_rows(queries.top_inner_products(spark, data_dir), expected)


def test_distant_cluster_tiles_are_pruned_before_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pivot_search, "TILE_ROWS", 30)
    original_filter = pivot_search._within_reach
    tile_counts = []

    def filter_spy(tiles, bounded):
        candidate_tiles = original_filter(tiles, bounded)
        tile_counts.extend([tiles.count(), candidate_tiles.count()])
        return candidate_tiles

    monkeypatch.setattr(pivot_search, "_within_reach", filter_spy)
    centroids = 200 * np.eye(6, dtype=int)
    vectors = centroids[np.arange(900) % 6] + np.random.default_rng(3).integers(
        3, size=(900, 6)
    )
    embeddings_df = corpus.table(
        spark, tmp_path, "embeddings", assign_doc_ids((vectors / 256).tolist())
    )
    index = pivot_search.PivotIndex.build(pivot_search.quantize(embeddings_df))
    result_df = index.search(index.table, 3, skip_own=False)

    expected = []
    for query_id, scores in enumerate((vectors @ vectors.T).tolist()):
        top_ids = sorted(range(len(scores)), key=lambda n: -scores[n])[:3]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)
        ]
    assert_same_rows(result_df, expected)
    assert 0 < tile_counts[1] < tile_counts[0] / 5


def test_returns_all_candidates_when_fewer_than_k(spark, tmp_path):
    data_dir = write_tables(tmp_path, embeddings=[(0, [1.0]), (1, [-1.0])])
    assert_same_rows(queries.top_inner_products(spark, data_dir), [(0, 1, 1, -65_536)])


def test_large_magnitude_vectors_raise_only_when_returned_score_overflows(
    spark, tmp_path
):
    large_value = 2.0**126
    rows = [
        (0, [1.0, 1.0, 1.0]),
        (1, [large_value, 1.0, -large_value]),
        (2, [2e7, 0.0, 0.0]),
        (3, [-large_value, 0.0, 0.0]),
    ]
    embeddings_df = corpus.table(spark, tmp_path, "embeddings", rows)
    index = pivot_search.PivotIndex.build(pivot_search.quantize(embeddings_df))
    query_df = index.table.filter("vec_id = 0")
    assert_same_rows(
        index.search(query_df, 2), [(0, 1, 2, 65_536 * 20_000_000), (0, 2, 1, 65_536)]
    )
    with pytest.raises(PySparkException, match="score of 3 for 0 does not fit"):
        index.search(query_df, 3).collect()


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
        )
        expected = connection.sql(queries.TOP_INNER_PRODUCTS_SQL).to_arrow_table()
    actual = queries.top_inner_products(spark, sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
