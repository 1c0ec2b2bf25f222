"""Test the simple queries against hand-computed results on a small synthetic dataset."""

import pytest

from reelkin.plans import correlation, popularity, profiles, similarity, splits
from tests.comparison import assert_same_rows
from tests.made_up import write_tables

# The held-out movies are 10 and 14 for user 1, and 13 and 11 for user 2. User 3 has four valid rows.
RATINGS = [
    *[
        (1, 10, 4.0, 1),
        (1, 11, 3.0, 2),
        (1, 12, 5.0, 3),
        (1, 10, 2.0, 4),
        (1, 14, 1.0, 5),
    ],
    *[
        (2, 10, 2.0, 1),
        (2, 12, 4.0, 2),
        (2, 12, 4.0, 2),
        (2, 13, 3.0, 6),
        (2, 11, 3.0, 7),
    ],
    *[
        (3, 10, 1.0, 1),
        (3, 11, 1.0, 2),
        (3, 12, 1.0, 3),
        (3, 15, 1.0, 4),
        (None, 16, 1.0, 1),
    ],
]

EXPECTED = {
    profiles.active_user_ratings: RATINGS[:10],
    popularity.top_train_movies: [(12, 3, 13 / 3, 1), (10, 2, 3.0, 2), (11, 1, 3.0, 3)],
    splits.split_ground_truth: [("validation", 1, 1, [10]), ("test", 2, 1, [11])],
    popularity.truth_within_chart: [("validation", 1, 1, [10]), ("test", 2, 1, [11])],
    profiles.recent_ratings: [
        (*row, n) for row, n in zip(RATINGS, [5, 4, 3, 2, 1] * 2 + [4, 3, 2, 1])
    ],
    profiles.known_users_and_movies: [("user", n) for n in (1, 2, 3)]
    + [("movie", n) for n in range(10, 17)],
    splits.shared_keys: [("user", 1, 5, 2), ("movie", 12, 4, 2)],
    similarity.user_movie_sets: [],
    correlation.pair_users: [(1,), (2,), (3,)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    pairs = [(1, 2, "club"), (2, 1, "friend"), (3, None, None)]
    events = [
        (1, 1, 12, "rate"),
        (1, 1, 12, "rate"),
        (2, 9, 12, "rate"),
        (3, 1, 16, "rate"),
        (4, 2, 10, "x"),
    ]
    feed = [(*ids, 3.0, 9, kind, 9) for *ids, kind in events]
    tmp_dir = tmp_path_factory.mktemp("by_hand")
    return write_tables(tmp_dir, ratings=RATINGS, user_pairs=pairs, rating_feed=feed)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), EXPECTED[query])
