"""Queries that find users with similar sets of rated movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.functions.similarity import Banding
from reelkin.jobs import studies, twin_index, twins
from reelkin.jobs.updates import update_twins
from reelkin.operators import minhash
from reelkin.operators.copies import DuplicateGroups
from reelkin.operators.ratings import distinct_links, sets_of_stored
from reelkin.operators.twins import SimilarUserSearch
from reelkin.plans.sql_views import (
    FIELDS_CTE,
    INTERACTIONS_CTE,
    MOVIE_SETS_CTE,
    SIMILAR_USERS_CTE,
)
from reelkin.sources.artifacts import read_pairs_csv
from reelkin.sources.outputs import overwrite_parquet
from reelkin.sources.scratch import materialize, new_scratch_path
from reelkin.sources.tables import read_table, table_path


def user_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distinct movies in the rating history, for users with at least five."""
    return sets_of_stored(read_table(spark, data_dir, "ratings"))


USER_MOVIE_SETS_SQL = f"WITH {MOVIE_SETS_CTE} SELECT * FROM sets"


def build_user_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write a table of each user's rated movies from the raw exports."""
    return twins.build_sets(
        spark, table_path(data_dir, "rating_lines"), new_scratch_path(spark, "sets")
    )


BUILD_USER_MOVIE_SETS_SQL = f"""WITH {FIELDS_CTE}
SELECT user_id, count(DISTINCT movie_id) AS n_movies,
    list_sort(list(DISTINCT movie_id)) AS movie_ids
FROM typed WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY user_id HAVING n_movies >= 5"""


def _find_twins(spark: SparkSession, data_dir: str, pairs_csv: str) -> DataFrame:
    sets_path = new_scratch_path(spark, "sets")
    twins.build_sets(spark, table_path(data_dir, "ratings"), sets_path)
    return twins.find_twins(
        spark, sets_path, new_scratch_path(spark, "signatures"), pairs_csv
    )


def find_user_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 user pairs by MinHash-estimated Jaccard similarity."""
    return _find_twins(
        spark, data_dir, f"{new_scratch_path(spark, 'twins')}/top_pairs.csv"
    )


def published_twin_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `find_user_twins` pairs read back from CSV, as downstream jobs see them."""
    pairs_csv = f"{new_scratch_path(spark, 'twins')}/top_pairs.csv"
    _find_twins(spark, data_dir, pairs_csv)
    return read_pairs_csv(spark, pairs_csv)


def twin_study_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rating correlations of the most similar user pairs and random pairs in the raw exports."""
    output_path = new_scratch_path(spark, "twin-study")
    studies.twin_study(spark, table_path(data_dir, "rating_lines"), output_path)
    return studies.read_twin_study(spark, output_path)


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 64-value MinHash signature of each user's movie set for estimating Jaccard similarity."""
    interactions = distinct_links(read_table(spark, data_dir, "ratings"))
    return overwrite_parquet(
        minhash.signatures_of_links(interactions), new_scratch_path(spark, "signatures")
    )


def lsh_bucket_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an LSH index of users and summarise the bucket sizes for each user."""
    index = twin_index.build_index(
        spark, table_path(data_dir, "ratings"), new_scratch_path(spark, "index")
    )
    return minhash.describe_buckets(index.read("entries"))


def lsh_index_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an LSH index of the rating history and look up likely matches for the feed's users."""
    ratings_path = table_path(data_dir, "ratings")
    feed_path = table_path(data_dir, "rating_feed")
    index_path = new_scratch_path(spark, "index")
    twin_index.build_index(spark, ratings_path, index_path)
    return twin_index.look_up_active_users(
        spark, index_path, ratings_path, feed_path, new_scratch_path(spark, "matches")
    )


def lsh_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user pairs that share an LSH bucket, with their estimated similarity."""
    return minhash.candidate_pairs(
        minhash_signatures(spark, data_dir), Banding.for_threshold()
    )


def pair_jaccard_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exact and estimated Jaccard similarity of each pair in ``user_pairs``."""
    pairs, ratings = (
        read_table(spark, data_dir, name) for name in ("user_pairs", "ratings")
    )
    return minhash.estimate_listed_pairs(pairs, ratings)


def lsh_band_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four LSH banding configurations by recall and candidate count."""
    return minhash.compare_bandings(materialize(user_movie_sets(spark, data_dir)))


def _build_similar_user_search(spark: SparkSession, data_dir: str) -> SimilarUserSearch:
    return SimilarUserSearch(materialize(user_movie_sets(spark, data_dir)))


def similar_pairs_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user pairs whose movie sets have a Jaccard similarity of at least 0.5."""
    return _build_similar_user_search(spark, data_dir).pairs()


SIMILAR_PAIRS_EXACT_SQL = f"WITH {SIMILAR_USERS_CTE} SELECT * FROM twins"


def top_exact_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 pairs by exact Jaccard similarity, as a baseline for the estimated ranking."""
    return _build_similar_user_search(spark, data_dir).top_pairs()


TOP_EXACT_PAIRS_SQL = f"""WITH {SIMILAR_USERS_CTE}
SELECT row_number() OVER (ORDER BY jaccard DESC, user1, user2) AS pos, user1, user2, jaccard
FROM twins QUALIFY pos <= 100"""


def identical_set_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose movie set is identical to another user's, labelled by duplicate group."""
    groups = DuplicateGroups(materialize(user_movie_sets(spark, data_dir)))
    return groups.copies().select("user_id", "group_id", "group_size", "n_movies")


IDENTICAL_SET_GROUPS_SQL = f"""WITH {MOVIE_SETS_CTE}
SELECT user_id, min(user_id) OVER same AS group_id, count(*) OVER same AS group_size, n_movies
FROM sets WINDOW same AS (PARTITION BY movie_ids) QUALIFY group_size > 1"""


def nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten nearest neighbours per user, with a Jaccard similarity of at least 0.5."""
    return _build_similar_user_search(spark, data_dir).nearest()


NEAREST_USERS_SQL = f"""WITH {SIMILAR_USERS_CTE}
SELECT user_id, twin_id AS neighbour_id, jaccard,
    row_number() OVER (PARTITION BY user_id ORDER BY jaccard DESC, twin_id) AS pos
FROM twin_of QUALIFY pos <= 10"""


def twin_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users by the connected components of the similarity graph."""
    return _build_similar_user_search(spark, data_dir).segments()


TWIN_SEGMENTS_SQL = f"""WITH RECURSIVE {SIMILAR_USERS_CTE}, reaches(user_id, other) AS (
    SELECT user_id, user_id FROM sets
    UNION SELECT r.user_id, t.twin_id FROM reaches r JOIN twin_of t ON t.user_id = r.other
)
SELECT user_id, min(other) AS segment_id, count(*) AS segment_size FROM reaches GROUP BY user_id"""


def twin_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to 100 movies per user that similar users have rated and the user has not."""
    return _build_similar_user_search(spark, data_dir).recommendations()


TWIN_RECOMMENDATIONS_SQL = f"""WITH {SIMILAR_USERS_CTE}
SELECT t.user_id, l.movie_id, count(*) AS n_twins, max(jaccard) AS best_jaccard,
    row_number() OVER (
        PARTITION BY t.user_id ORDER BY n_twins DESC, best_jaccard DESC, l.movie_id) AS pos
FROM twin_of t JOIN links l ON l.user_id = t.twin_id
    ANTI JOIN links seen ON seen.user_id = t.user_id AND seen.movie_id = l.movie_id
GROUP BY t.user_id, l.movie_id QUALIFY pos <= 100"""


def incremental_twin_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs that cross the similarity threshold, in either direction, after applying the feed."""
    history_path = table_path(data_dir, "ratings")
    feed_path = table_path(data_dir, "rating_feed")
    return update_twins(
        spark,
        history_path,
        feed_path,
        new_scratch_path(spark, "sets"),
        new_scratch_path(spark, "changes"),
    )


INCREMENTAL_TWIN_SEARCH_SQL = f"""WITH {INTERACTIONS_CTE}, states AS (
    SELECT unnest(['old', 'new']) AS state, * FROM links
    UNION SELECT 'new', user_id, movie_id FROM rating_feed
    WHERE event_kind = 'rate' AND user_id IS NOT NULL AND movie_id IS NOT NULL
), members AS (
    SELECT *, count(*) OVER (PARTITION BY state, user_id) AS n FROM states QUALIFY n >= 5
), similarity AS (
    SELECT state, a.user_id AS user1, b.user_id AS user2, count(*) / (a.n + b.n - count(*)) AS j
    FROM members a JOIN members b USING (state, movie_id) WHERE a.user_id < b.user_id
    GROUP BY state, a.user_id, b.user_id, a.n, b.n
)
SELECT user1, user2, if(bool_or(state = 'new' AND j >= 0.5), 'gained', 'lost') AS change_kind,
    max(j) FILTER (state = 'new') AS jaccard
FROM similarity GROUP BY user1, user2 HAVING count(*) FILTER (j >= 0.5) = 1"""
