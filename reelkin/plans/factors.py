"""Queries that train, evaluate and serve matrix factorization models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.defaults import DEFAULT_TOP_K, MIN_ACTIVITY, SMALL_TOP_K
from reelkin.jobs import studies
from reelkin.jobs.recommenders import (
    evaluate_on_feed,
    refresh_factor_model,
    save_with_chart,
    serve_requests,
    tune_factor_model,
)
from reelkin.operators.als import (
    TrainingSet,
    aggregate_interactions,
    aggregate_train_interactions,
)
from reelkin.operators.biases import fit_biases, mean_ratings, predict_with_factors
from reelkin.operators.blending import blend
from reelkin.operators.evaluation import prefixed_metrics
from reelkin.operators.factor_model import AlsSettings, FactorModel
from reelkin.operators.movie_neighbours import nearest_movies, recommend_from_movies
from reelkin.operators.popularity import recommend_popular_unseen
from reelkin.operators.ratings import (
    LINK_KEYS,
    deduplicate_ratings,
    movie_sets,
    count_rows_by_key,
    semi_join,
    anti_join,
    filter_valid_ratings,
)
from reelkin.operators.reports import union_entities
from reelkin.operators.scoring import collect_ranked_lists
from reelkin.operators.splitting import WAITING, label_by_recency
from reelkin.plans.inputs import (
    load_rating_events,
    build_history_split,
    write_history_split,
    load_valid_ratings,
)
from reelkin.sources.outputs import overwrite_parquet
from reelkin.sources.scratch import materialize, new_scratch_path
from reelkin.sources.tables import read_table, table_path

# Best known hyperparameters for datasets with tens of millions of ratings.
FULL_MODEL = AlsSettings(rank=50, reg=0.1)

# Similar ranking quality at a fraction of the cost, for downstream jobs that need a model.
COMPACT_MODEL = AlsSettings(rank=20, reg=2.0, sweeps=6)


def _build_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet(
        aggregate_train_interactions(build_history_split(spark, data_dir))
    )


def _save_history_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the compact model on all valid ratings, save it and return its path."""
    path = new_scratch_path(spark, "model")
    TrainingSet(aggregate_interactions(load_valid_ratings(spark, data_dir))).fit(
        COMPACT_MODEL
    ).save(path)
    return path


def _save_full_model(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Fit the full model on the train split, save it and return its path and training interactions."""
    split = build_history_split(spark, data_dir)
    path = new_scratch_path(spark, "model")
    training_set = TrainingSet(aggregate_train_interactions(split))
    save_with_chart(training_set.fit(FULL_MODEL), split, path)
    return path, training_set.interactions


def _with_recommendation_count(recs: DataFrame) -> DataFrame:
    *key_cols, movie_ids_col, scores_col = recs.columns
    return recs.selectExpr(
        *key_cols, f"bigint(size({movie_ids_col})) AS n_recs", movie_ids_col, scores_col
    )


def als_tune_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search nine ALS configurations by validation MAP and evaluate the best on the test split."""
    trials = tune_factor_model(
        spark, write_history_split(spark, data_dir), new_scratch_path(spark, "als")
    )
    test_metrics = trials.filter("holdout = 'test'")
    grid = trials.filter("holdout = 'validation'").select(
        "grid_index",
        "n_factors",
        "reg",
        F.col("n_users").alias("n_validation"),
        test_metrics.select("n_users").scalar().alias("n_test"),
        F.col("mean_ap").alias("validation_map"),
        "is_best",
    )
    return grid.join(
        test_metrics.select("grid_index", *prefixed_metrics("test")),
        "grid_index",
        "left",
    )


def recommender_study_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw exports, evaluating popularity and tuned ALS on the same users."""
    output = new_scratch_path(spark, "recommender-study")
    studies.recommender_study(spark, table_path(data_dir, "rating_lines"), output)
    return studies.read_recommender_study(spark, output)


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full model on the train split, save it and return its user and movie factors."""
    path, interactions = _save_full_model(spark, data_dir)
    model = FactorModel.load(spark, path)
    entity_factors = (
        interactions.groupBy(key)
        .agg(F.sum("n_ratings").alias("n_rows"))
        .join(factors, key)
        for key, factors in zip(LINK_KEYS, (model.users, model.movies))
    )
    return union_entities(*entity_factors)


def als_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full model's top 100 movies and scores for each known user in the feed."""
    model = _build_training_set(spark, data_dir).fit(FULL_MODEL)
    return _with_recommendation_count(
        model.recommend(read_table(spark, data_dir, "rating_feed"))
    )


def serve_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the users in ``served_lists`` from the saved full model, falling back to popularity."""
    model_path, _ = _save_full_model(spark, data_dir)
    requests_path = table_path(data_dir, "served_lists")
    return _with_recommendation_count(
        serve_requests(
            spark, model_path, requests_path, new_scratch_path(spark, "lists")
        )
    )


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row comparing the saved full model with the popularity baseline on feed ratings."""
    model_path, _ = _save_full_model(spark, data_dir)
    feed_path = table_path(data_dir, "rating_feed")
    metrics = evaluate_on_feed(
        spark, model_path, feed_path, new_scratch_path(spark, "scores")
    )
    popularity_metrics, als_metrics = (
        metrics.filter(F.col("model") == name) for name in ("popularity", "als")
    )
    return popularity_metrics.select("n_users", *prefixed_metrics("pop")).join(
        als_metrics.select("n_users", *prefixed_metrics("als")), "n_users"
    )


def als_target_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie in the train split, return the 100 highest-scoring users who have not rated it."""
    training_set = _build_training_set(spark, data_dir)
    model = training_set.fit(FULL_MODEL)
    audiences = model.audiences(training_set.interactions)
    return audiences.join(
        count_rows_by_key(training_set.interactions, "movie_id"), "movie_id"
    ).selectExpr(
        "movie_id",
        f"{model.users.count()} - n_rows AS n_candidates",
        "bigint(size(user_ids)) AS n_targets",
        "user_ids",
        "scores",
    )


def als_unseen_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top 100 unseen movies for each user in the train split to Parquet for serving."""
    training_set = _build_training_set(spark, data_dir)
    recs = training_set.fit(COMPACT_MODEL).recommend(seen=training_set.interactions)
    return overwrite_parquet(
        _with_recommendation_count(recs).drop("scores"),
        new_scratch_path(spark, "lists"),
    )


def als_fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies to new feed users from saved movie factors, holding out their latest rating."""
    model = FactorModel.load(spark, _save_history_model(spark, data_dir))
    events = semi_join(
        filter_valid_ratings(load_rating_events(spark, data_dir)),
        model.movies,
        "movie_id",
    )
    events = materialize(anti_join(events, model.users, "user_id"))
    labelled = materialize(label_by_recency(events, ("ts", "event_id")))
    fold_in_ratings = labelled.filter(~F.col("split").isin("test", WAITING))
    held_out = labelled.filter("split = 'test'").selectExpr(
        "user_id", "movie_id AS held_out_movie_id"
    )
    recs = (
        model.fold_in(aggregate_interactions(fold_in_ratings))
        .recommend()
        .drop("scores")
    )
    return (
        count_rows_by_key(fold_in_ratings, "user_id", "n_used")
        .join(held_out, "user_id")
        .join(recs, "user_id")
    )


def als_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among movies with at least five raters, find each one's 10 nearest neighbours in factor space."""
    training_set = TrainingSet(
        aggregate_interactions(load_valid_ratings(spark, data_dir))
    )
    eligible_movies = count_rows_by_key(training_set.interactions, "movie_id").filter(
        f"n_rows >= {MIN_ACTIVITY}"
    )
    neighbours = training_set.fit(COMPACT_MODEL).similar_movies(eligible_movies)
    return neighbours.select("movie_id", "pos", "neighbour_id", "cosine")


def als_warm_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from a saved model, train with the feed and return refreshed recommendations.

    ``n_new_ratings`` counts the user's feed ratings. ``kept_share`` is the fraction of the new
    recommendations that were in the previous list, or null for users unknown to the old model.
    """
    old_model_path = _save_history_model(spark, data_dir)
    history_path = table_path(data_dir, "ratings")
    feed_path = table_path(data_dir, "rating_feed")
    new_model = refresh_factor_model(
        spark, old_model_path, history_path, feed_path, new_scratch_path(spark, "model")
    )
    old_recs = FactorModel.load(spark, old_model_path).recommend()
    return (
        new_model.recommend()
        .join(old_recs.selectExpr("user_id", "movie_ids AS old_ids"), "user_id", "left")
        .join(
            count_rows_by_key(
                filter_valid_ratings(load_rating_events(spark, data_dir)), "user_id"
            ),
            "user_id",
            "left",
        )
        .selectExpr(
            "user_id",
            "coalesce(n_rows, 0) AS n_new_ratings",
            "array_size(array_intersect(movie_ids, old_ids)) / size(movie_ids) AS kept_share",
            "movie_ids",
        )
    )


def als_recommendation_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 unseen movies and the three rated movies contributing most to each."""
    training_set = _build_training_set(spark, data_dir)
    model = training_set.fit(COMPACT_MODEL).fold_in(training_set.interactions)
    recs = model.recommend(k=SMALL_TOP_K, seen=training_set.interactions)
    return model.explain(recs, training_set.interactions)


def als_rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's test rating from biases and factors fitted on the train split."""
    split = build_history_split(spark, data_dir)
    test_ratings = (
        split.warm_holdouts().filter("split = 'test'").select(*LINK_KEYS, "rating")
    )
    return predict_with_factors(
        mean_ratings(aggregate_train_interactions(split)), test_ratings
    )


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit movie and user biases as offsets from the global mean rating."""
    return fit_biases(
        materialize(deduplicate_ratings(load_valid_ratings(spark, data_dir)))
    ).table()


def blended_reranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend popularity, item-based and ALS recommendations into one list of unseen movies per user.

    All three recommenders use only the train split. Blend weights are fitted on the validation split.
    """
    split = build_history_split(spark, data_dir)
    training_set = TrainingSet(aggregate_train_interactions(split))
    interactions = training_set.interactions.select(LINK_KEYS)
    recs_by_source = {
        "popularity": recommend_popular_unseen(
            movie_sets(interactions, min_movies=1), split.train_movies
        ),
        "neighbours": collect_ranked_lists(
            recommend_from_movies(
                interactions, nearest_movies(interactions), DEFAULT_TOP_K
            )
        ),
        "factors": training_set.fit(COMPACT_MODEL).recommend(seen=interactions),
    }
    return blend(recs_by_source, split.holdouts.filter("split = 'validation'"))
