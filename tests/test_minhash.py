"""Tests for MinHash signatures, the banded LSH index and similarity search against brute-force results."""

from itertools import combinations
from statistics import mean

import numpy as np
import pytest
from reelkin.functions.similarity import Banding
from reelkin.plans import similarity
from reelkin.plans.sql_views import SIMILAR_USERS_CTE
from reelkin.sources.scratch import materialize
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.made_up import GUEST_USER_ID, ratings_to_sets


@pytest.fixture(scope="module")
def sets(odd_tables):
    return ratings_to_sets(odd_tables["ratings"])


@pytest.fixture(scope="module")
def stored(spark, odd_dir):
    return similarity.minhash_signatures(spark, odd_dir)


@pytest.fixture(scope="module")
def signatures(stored):
    return {user: np.array(signature) for user, _, signature in collect_rows(stored)}


def exact_jaccard(user_sets, user_a, user_b) -> float:
    return len(user_sets[user_a] & user_sets[user_b]) / len(
        user_sets[user_a] | user_sets[user_b]
    )


def matching_bands(signature_a, signature_b, banding=Banding(14, 4)) -> np.ndarray:
    return (
        (signature_a == signature_b)[: banding.n_bands * banding.band_size]
        .reshape(banding)
        .all(axis=1)
    )


def expected_candidates(signatures, banding=Banding(14, 4)) -> list[tuple]:
    return [
        (a, b, float(np.mean(signatures[a] == signatures[b])))
        for a, b in combinations(sorted(signatures), 2)
        if matching_bands(signatures[a], signatures[b], banding).any()
    ]


def test_banding_is_derived_from_similarity_threshold():
    assert Banding.for_threshold(0.5, 64) == (14, 4)
    assert (
        Banding.for_threshold(0.3).band_size < 4 < Banding.for_threshold(0.8).band_size
    )


def test_signatures_are_minimum_hashes_of_each_set(stored, signatures, sets):
    assert_same_rows(
        stored.drop("signature"), [(user, len(movies)) for user, movies in sets.items()]
    )
    assert {len(signature) for signature in signatures.values()} == {64}
    assert (signatures[50] == signatures[51]).all()
    assert all(
        (signatures[GUEST_USER_ID] <= signatures[user]).all()
        for user in sets
        if sets[user] <= sets[GUEST_USER_ID]
    )


def test_hot_key_handling_preserves_signatures(spark, odd_dir, stored, as_if_large):
    assert_same_rows(similarity.minhash_signatures(spark, odd_dir), stored)


def test_bucket_collision_rate_matches_jaccard_prediction(spark, sample_dir):
    similar_pairs = collect_rows(
        run_sql(
            f"WITH {SIMILAR_USERS_CTE} SELECT user1, user2, jaccard FROM twins",
            sample_dir,
        )
    )
    entries = collect_rows(similarity.lsh_bucket_index(spark, sample_dir))
    buckets = {(user, band): bucket_id for user, band, bucket_id, _ in entries}
    collision_rate = mean(
        buckets[a, band] == buckets[b, band]
        for a, b, _ in similar_pairs
        for band in range(14)
    )
    assert len(similar_pairs) >= 100 and collision_rate == pytest.approx(
        mean(row[2] ** 4 for row in similar_pairs), abs=0.08
    )


def test_buckets_group_users_with_matching_bands(spark, odd_dir, signatures):
    expected = []
    for user, user_sig in signatures.items():
        for band in range(14):
            members = [
                other
                for other, other_sig in signatures.items()
                if matching_bands(user_sig, other_sig)[band]
            ]
            expected.append((user, band, min(members), len(members)))
    assert_same_rows(similarity.lsh_bucket_index(spark, odd_dir), expected)


def test_candidates_are_pairs_with_matching_band(spark, odd_dir, signatures):
    assert_same_rows(
        similarity.lsh_candidate_pairs(spark, odd_dir), expected_candidates(signatures)
    )


def test_similar_users_are_top_candidates_by_estimated_jaccard(
    spark, odd_dir, signatures
):
    top_pairs = sorted(
        expected_candidates(signatures), key=lambda pair: (-pair[2], pair[:2])
    )[:100]
    assert top_pairs[-1][2] < 1
    expected = [(pos, *pair) for pos, pair in enumerate(top_pairs, start=1)]
    assert_same_rows(similarity.find_user_twins(spark, odd_dir), expected)


def test_input_pairs_get_exact_and_estimated_jaccard(
    spark, odd_dir, odd_tables, sets, signatures
):
    input_pairs = {
        tuple(sorted(pair[:2]))
        for pair in odd_tables["user_pairs"]
        if set(pair[:2]) <= set(sets)
    }
    expected = [
        (
            a,
            b,
            len(sets[a] & sets[b]),
            exact_jaccard(sets, a, b),
            float(np.mean(signatures[a] == signatures[b])),
        )
        for a, b in input_pairs
        if a != b
    ]
    assert_same_rows(similarity.pair_jaccard_estimates(spark, odd_dir), expected)


def test_index_has_high_recall_and_low_estimation_error(spark, sample_dir):
    similar_pairs = collect_rows(
        run_sql(
            f"WITH {SIMILAR_USERS_CTE} SELECT user1, user2, jaccard FROM twins",
            sample_dir,
        )
    )
    estimates = {
        (a, b): score
        for a, b, score in collect_rows(
            similarity.lsh_candidate_pairs(spark, sample_dir)
        )
    }
    assert (
        mean((a, b) in estimates for a, b, jaccard in similar_pairs if jaccard >= 0.7)
        >= 0.95
    )
    errors = [
        abs(estimates[a, b] - jaccard)
        for a, b, jaccard in similar_pairs
        if (a, b) in estimates
    ]
    assert mean(errors) <= 0.06
    assert np.quantile(errors, 0.99) <= 0.25


def test_active_user_lookup_has_high_recall_and_few_false_positives(spark, sample_dir):
    history = collect_rows(run_sql("SELECT user_id, movie_id FROM ratings", sample_dir))
    feed_sql = "SELECT user_id, movie_id FROM rating_feed WHERE event_kind = 'rate' AND movie_id IS NOT NULL"
    new_ratings = collect_rows(run_sql(feed_sql, sample_dir))
    indexed_sets = ratings_to_sets(history)
    active_users = dict(new_ratings)
    ground_truth = {
        (user, other): len(user_set & other_set)
        / (len(user_set) + len(other_set) - len(user_set & other_set))
        for user, user_set in ratings_to_sets(
            new_ratings + [row for row in history if row[0] in active_users]
        ).items()
        for other, other_set in indexed_sets.items()
        if other != user
    }
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(similarity.lsh_index_lookup(spark, sample_dir))
    }
    assert all(
        estimates[pair] == 1 for pair, jaccard in ground_truth.items() if jaccard == 1
    )
    assert (
        mean(
            pair in estimates
            for pair, jaccard in ground_truth.items()
            if jaccard >= 0.7
        )
        >= 0.9
    )
    assert (
        np.mean(
            [
                pair in estimates
                for pair, jaccard in ground_truth.items()
                if jaccard < 0.1
            ]
        )
        <= 0.01
    )
    assert (
        mean(
            abs(score - ground_truth[pair]) <= 0.25 for pair, score in estimates.items()
        )
        >= 0.99
    )


def make_bucketed_signatures(spark, bucket_size: int):
    """Generate 2,000 synthetic signatures that collide only in the first band, in groups of `bucket_size`."""
    signature_expr = f"transform(sequence(0, 63), i -> xxhash64(i, if(i < 4, id div {bucket_size}, id)))"
    return materialize(
        spark.range(2_000).selectExpr("id AS user_id", f"{signature_expr} AS signature")
    )
