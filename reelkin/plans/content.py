"""Item-based and content-based queries over movie audiences, tags, features and genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.als import aggregate_interactions
from reelkin.operators.biases import mean_ratings
from reelkin.operators.content import (
    ContentFeatures,
    predict_from_content,
    recommend_by_content,
    top_tags_by_tfidf,
)
from reelkin.operators.movie_neighbours import nearest_movies, recommend_from_movies
from reelkin.operators.ratings import (
    distinct_links,
    semi_join,
    anti_join,
    filter_valid_ratings,
)
from reelkin.operators.segments import cluster_profiles, build_genre_profiles
from reelkin.plans.inputs import load_rating_events, load_valid_ratings
from reelkin.plans.sql_views import INTERACTIONS_CTE
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import read_table


def _materialize_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(distinct_links(read_table(spark, data_dir, "ratings")))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten nearest neighbours by Jaccard similarity of their raters."""
    return nearest_movies(_materialize_links(spark, data_dir))


SIMILAR_MOVIES_SQL = f"""WITH {INTERACTIONS_CTE}, raters AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience FROM links QUALIFY audience >= 5
)
SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_common,
    n_common / (a.audience + b.audience - n_common) AS jaccard,
    row_number() OVER (PARTITION BY a.movie_id ORDER BY jaccard DESC, b.movie_id) AS pos
FROM raters a JOIN raters b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
GROUP BY a.movie_id, b.movie_id, a.audience, b.audience HAVING n_common >= 5 QUALIFY pos <= 10"""


def movie_based_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top ten unseen movies using item-based collaborative filtering."""
    links = _materialize_links(spark, data_dir)
    return recommend_from_movies(links, nearest_movies(links))


MOVIE_BASED_RECOMMENDATIONS_SQL = f"""WITH {INTERACTIONS_CTE}
SELECT l.user_id, neighbour_id AS movie_id, sum(jaccard) AS score,
    row_number() OVER (PARTITION BY l.user_id ORDER BY round(score, 9) DESC, neighbour_id) AS pos
FROM links l JOIN (SELECT * EXCLUDE (pos) FROM ({SIMILAR_MOVIES_SQL})) USING (movie_id)
    ANTI JOIN links seen ON seen.user_id = l.user_id AND seen.movie_id = neighbour_id
GROUP BY l.user_id, neighbour_id QUALIFY pos <= 10"""


def movie_tag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top ten free-text tags by TF-IDF."""
    return top_tags_by_tfidf(read_table(spark, data_dir, "movie_tags"))


MOVIE_TAG_FEATURES_SQL = """WITH counts AS (
    SELECT movie_id, lower(trim(regexp_replace(tag_text, ' +', ' ', 'g'), ' ')) AS tag,
        count(DISTINCT user_id) AS n_users
    FROM movie_tags WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND tag <> ''
    GROUP BY movie_id, tag
), weighted AS (
    SELECT *, n_users * ln(
        count(DISTINCT movie_id) OVER () / count(*) OVER (PARTITION BY tag)) AS weight
    FROM counts
)
SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(weight, 9) DESC, tag) AS pos
FROM weighted QUALIFY pos <= 10"""


def content_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top ten unseen movies by content similarity, including cold-start movies."""
    features = ContentFeatures(read_table(spark, data_dir, "tag_relevance"))
    return recommend_by_content(read_table(spark, data_dir, "ratings"), features)


CONTENT_RECOMMENDATIONS_SQL = f"""WITH {INTERACTIONS_CTE}, cells AS (
    SELECT movie_id, tag_id, if(relevance BETWEEN 0 AND 1, relevance, 0) AS value
    FROM (SELECT DISTINCT movie_id FROM tag_relevance)
        JOIN (SELECT DISTINCT tag_id FROM tag_relevance) ON true
        LEFT JOIN tag_relevance USING (movie_id, tag_id)
    QUALIFY max(value) OVER (PARTITION BY movie_id) > 0
), vectors AS (
    SELECT movie_id, list(value ORDER BY tag_id) AS vector FROM cells GROUP BY movie_id
), profiles AS (
    SELECT user_id, list(total ORDER BY tag_id) AS profile
    FROM (SELECT user_id, tag_id, sum(value) AS total
          FROM links JOIN cells USING (movie_id) GROUP BY user_id, tag_id)
    GROUP BY user_id
), scored AS (
    SELECT user_id, movie_id, list_cosine_similarity(profile, vector) AS score
    FROM profiles, vectors
)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS pos
FROM scored ANTI JOIN links USING (user_id, movie_id) QUALIFY pos <= 10"""


def cold_movie_rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict known users' ratings of cold-start movies in the event feed from content features."""
    train = load_valid_ratings(spark, data_dir)
    events = filter_valid_ratings(load_rating_events(spark, data_dir)).drop("ts")
    cold_start_events = semi_join(
        anti_join(events, train, "movie_id"), train, "user_id"
    )
    features = ContentFeatures(read_table(spark, data_dir, "tag_relevance"))
    return predict_from_content(
        mean_ratings(aggregate_interactions(train)),
        features,
        materialize(cold_start_events),
    )


def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into ten segments by the genres of the movies they rate."""
    links = distinct_links(read_table(spark, data_dir, "ratings"))
    return cluster_profiles(
        build_genre_profiles(links, read_table(spark, data_dir, "movies"))
    )
