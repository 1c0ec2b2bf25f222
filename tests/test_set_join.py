"""Test that the exact similarity join finds every matching pair, regardless of join key type."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from reelkin.operators import crowds, joins, set_join
from reelkin.operators.copies import DuplicateGroups
from reelkin.operators.set_join import SetJoin
from reelkin.operators.twins import SimilarUserSearch
from reelkin.plans import similarity
from reelkin.sources.artifacts import SETS_SCHEMA
from reelkin.sources.scratch import materialize
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.costs import measure_shuffle_bytes
from tests.made_up import sets_to_ratings, write_tables


def make_near_threshold_sets(threshold: Fraction) -> list[set]:
    """Build set pairs at and just below the Jaccard threshold, on both sides of the size-level boundaries.

    The movies a pair does not share are globally unique, so they sort into each set's prefix.
    """
    rng = random.Random(3)
    unique_ids = iter(range(1_000, 10**6))
    sets = []
    for size in (5, 6, 7, 11, 12, 23, 24, 25, 47, 48, 49, 96, 190):
        for other_size in {
            size,
            size + 1,
            int(size / threshold),
            rng.randint(size, int(size / threshold)),
        }:
            min_overlap = -(-threshold * (size + other_size) // (1 + threshold))
            for overlap in {min(min_overlap, size), min_overlap - 1}:
                shared = set(rng.sample(range(2 * size), overlap))
                sets += [
                    shared | {next(unique_ids) for _ in range(n - overlap)}
                    for n in (size, other_size)
                ]
    return sets


@pytest.mark.parametrize(
    ("threshold", "rare_limit"),
    [("1/2", 10_000), ("1/2", 12), ("1/2", 0), ("1/8", 1), ("4/5", 1)],
)
def test_matches_brute_force_comparison(spark, monkeypatch, threshold, rare_limit):
    monkeypatch.setattr(set_join, "RARE_MOVIE_SETS", rare_limit)
    threshold = Fraction(threshold)
    sets = list(enumerate(make_near_threshold_sets(threshold)))
    expected = [
        (id_a, id_b, len(a & b))
        for (id_a, a), (id_b, b) in combinations(sets, 2)
        if len(a & b) >= threshold * len(a | b)
    ]
    groups_df = spark.createDataFrame(
        [(n, sorted(s)) for n, s in sets], "group_id long, movie_ids array<long>"
    )
    pairs_df = SetJoin(materialize(groups_df), float(threshold)).pairs()
    assert len(expected) > 25
    normalized_df = pairs_df.selectExpr(
        "least(group1, group2)", "greatest(group1, group2)", "n_common"
    )
    assert_same_rows(normalized_df, expected)


def test_rejects_threshold_too_low_for_filters(spark):
    with pytest.raises(ValueError, match="threshold"):
        SetJoin(spark.range(1), 0.05)


def test_large_duplicate_group_is_not_expanded_into_all_pairs(spark):
    """Enumerating all pairs of these 200,000 identical sets would produce 20 billion rows."""
    sets_df = spark.range(200_000).selectExpr(
        "id AS user_id", "5L AS n_movies", "sequence(1L, 5) AS movie_ids"
    )
    search = SimilarUserSearch(materialize(sets_df))
    assert_same_rows(search.top_pairs(3), [(pos, 0, pos, 1.0) for pos in (1, 2, 3)])
    nearest_df = (
        search.nearest(2)
        .filter("user_id IN (1, 199999)")
        .select("user_id", "neighbour_id", "pos")
    )
    assert_same_rows(
        nearest_df, [(1, 0, 1), (1, 2, 2), (199_999, 0, 1), (199_999, 1, 2)]
    )


def test_near_duplicate_clustering_preserves_results(
    spark, side_by_side, monkeypatch, tmp_path
):
    """Use three overlapping clusters whose members meet the similarity threshold with only some of the others."""
    monkeypatch.setattr(joins, "PROFILE_SHARE", 1.0)
    monkeypatch.setattr(joins, "TILE_ROWS", 10)
    monkeypatch.setattr(set_join, "RARE_MOVIE_SETS", 30)
    monkeypatch.setattr(crowds, "MIN_CROWD", 5)
    monkeypatch.setattr(crowds, "CHUNK_SETS", 30)
    rng = random.Random(8)
    sets = {
        user: {
            *rng.sample(range(start, start + 14), rng.randint(10, 14)),
            rng.randrange(100, 140),
        }
        for user, start in enumerate([0, 4, 50] * 70)
    }
    events = [
        (n, rng.randrange(210), rng.randrange(60), 3.0, 1, "rate", 1)
        for n in range(150)
    ]
    data_dir = write_tables(tmp_path, ratings=sets_to_ratings(sets), rating_feed=events)

    changes_future = side_by_side(similarity.incremental_twin_search, data_dir)
    sets_df = materialize(similarity.user_movie_sets(spark, data_dir))

    def count_pairs(_) -> list[int]:
        join = SetJoin(sets_df.withColumnRenamed("user_id", "group_id"))
        return [
            pairs_df.count()
            for pairs_df in (join.pairs(), join.pairs(best=1), join.links())
        ]

    counts_future = side_by_side(count_pairs)
    search = SimilarUserSearch(sets_df)
    assert_matches_sql(search.pairs(), similarity.SIMILAR_PAIRS_EXACT_SQL, data_dir)
    assert_matches_sql(search.top_pairs(), similarity.TOP_EXACT_PAIRS_SQL, data_dir)
    assert_matches_sql(search.nearest(), similarity.NEAREST_USERS_SQL, data_dir)
    assert_matches_sql(search.segments(), similarity.TWIN_SEGMENTS_SQL, data_dir)
    assert_matches_sql(
        search.recommendations(), similarity.TWIN_RECOMMENDATIONS_SQL, data_dir
    )
    assert_matches_sql(
        changes_future.result(), similarity.INCREMENTAL_TWIN_SEARCH_SQL, data_dir
    )
    n_pairs, n_nearest, n_edges = counts_future.result()
    assert max(n_nearest, n_edges) < n_pairs / 2


def test_top_pairs_include_cross_group_pairs_after_exact_duplicates(spark):
    base = [1, 2, 3, 4, 5]
    sets = {
        9: base,
        2: base,
        5: [*base, 6],
        1: [*base, 6],
        3: [*base, 7],
        4: [11, 12, 13, 14, 15],
    }
    sets_df = materialize(
        spark.createDataFrame([(u, len(s), s) for u, s in sets.items()], SETS_SCHEMA)
    )
    expected = [
        (1, 1, 5, 1.0),
        (2, 2, 9, 1.0),
        (3, 1, 2, 5 / 6),
        (4, 1, 9, 5 / 6),
        (5, 2, 3, 5 / 6),
    ]
    assert_same_rows(SimilarUserSearch(sets_df).top_pairs(5), expected)


def materialize_groups(spark, sets: list[set]):
    rows = [(n, sorted(movies)) for n, movies in enumerate(sets)]
    return materialize(
        spark.createDataFrame(rows, "group_id long, movie_ids array<long>")
    )


def assert_finds_all_pairs(spark, sets: list[set]) -> None:
    expected = [
        (m, n)
        for (m, a), (n, b) in combinations(enumerate(sets), 2)
        if 2 * len(a & b) >= len(a | b)
    ]
    pairs_df = SetJoin(materialize_groups(spark, sets)).pairs()
    assert expected
    assert_same_rows(
        pairs_df.selectExpr("least(group1, group2)", "greatest(group1, group2)"),
        expected,
    )


@pytest.mark.parametrize("anchor_bundles", [0, 8])
def test_bundled_and_tiled_join_keys_together_find_all_pairs(
    spark, monkeypatch, anchor_bundles
):
    monkeypatch.setattr(set_join, "RARE_MOVIE_SETS", 1)
    monkeypatch.setattr(set_join, "ANCHOR_BUNDLES", anchor_bundles)
    assert_finds_all_pairs(spark, make_near_threshold_sets(Fraction(1, 2)))


def test_matches_sets_exceeding_encoded_index_range(spark, monkeypatch):
    monkeypatch.setattr(set_join, "RARE_MOVIE_SETS", 1)
    assert_finds_all_pairs(
        spark, [set(range(start, start + 6_600)) for start in (0, 2_200, 4_401)]
    )


def test_join_keys_for_same_movie_are_shuffled_together(spark, monkeypatch):
    monkeypatch.setattr(set_join, "RARE_MOVIE_SETS", 0)
    rng = random.Random(5)
    groups_df = materialize_groups(
        spark, [set(rng.sample(range(3_000), 40)) for _ in range(1_000)]
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: SetJoin(groups_df).pairs().count())
        < 80 * 40_000
    )


def test_duplicate_detection_does_not_shuffle_unique_sets(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 50_000)
    monkeypatch.setattr(joins, "PROFILE_SHARE", 1.0)
    movie_ids_expr = (
        "transform(sequence(1, 50), n -> xxhash64(n, greatest(id, 1))) AS movie_ids"
    )
    groups = DuplicateGroups(
        materialize(spark.range(2_000).selectExpr("id AS user_id", movie_ids_expr))
    )

    def check_duplicates():
        assert_same_rows(
            groups.copies().select("user_id", "group_id"), [(0, 0), (1, 0)]
        )

    assert measure_shuffle_bytes(spark, check_duplicates) < 20_000


def test_shuffle_bytes_per_bundle_stay_bounded_with_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(set_join, "RARE_MOVIE_SETS", 0)
    monkeypatch.setattr(set_join, "TASK_BUNDLES", 3_000)
    rng = random.Random(6)
    join = SetJoin(
        materialize_groups(
            spark, [set(rng.sample(range(9_000), 40)) for _ in range(6_000)]
        )
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: join.pairs().count())
        < 65 * join._n_bundles
    )


def test_multiple_shards_per_task_produce_same_recommendations(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(set_join, "RARE_MOVIE_SETS", 3)
    monkeypatch.setattr(set_join, "SHARD_BUNDLES", 200)
    data_dir = write_tables(
        tmp_path,
        ratings=sets_to_ratings(
            dict(enumerate(make_near_threshold_sets(Fraction(1, 2))))
        ),
    )
    recs_df = similarity.twin_recommendations(spark, data_dir)
    assert_matches_sql(recs_df, similarity.TWIN_RECOMMENDATIONS_SQL, data_dir)


def test_frequency_sort_scales_partitions_with_interaction_count(spark, monkeypatch):
    rng = random.Random(7)
    groups_df = materialize_groups(
        spark, [set(rng.sample(range(500), 30)) for _ in range(400)]
    )
    baseline_df = set_join._sort_movies_by_frequency(groups_df, ())
    monkeypatch.setattr(joins, "TASK_ROWS", 1_000)
    repartitioned_df = set_join._sort_movies_by_frequency(groups_df, ())
    task_sizes_df = (
        repartitioned_df.selectExpr("spark_partition_id() AS task", "size")
        .groupBy("task")
        .sum("size")
    )
    assert max(n_interactions for _, n_interactions in task_sizes_df.collect()) < 2_000
    assert_same_rows(repartitioned_df, baseline_df)


def test_key_indexes_add_little_shuffle_overhead_relative_to_hashes(spark, monkeypatch):
    monkeypatch.setattr(set_join, "RARE_MOVIE_SETS", 0)
    rng = random.Random(9)
    join = SetJoin(
        materialize_groups(
            spark, [set(rng.sample(range(9_000), 46)) for _ in range(20_000)]
        )
    )
    monkeypatch.setattr(set_join, "SHARD_BUNDLES", join._n_bundles // 100)
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: join.pairs().count())
        < 64 * join._n_bundles
    )
