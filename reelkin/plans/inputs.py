"""Input loaders shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.jobs.recommenders import split_by_recency
from reelkin.operators.feed import distinct_rating_events
from reelkin.operators.ratings import filter_valid_ratings
from reelkin.operators.splitting import Split
from reelkin.sources.scratch import new_scratch_path
from reelkin.sources.tables import read_table, table_path


def load_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating history, dropping rows with nulls or out-of-range ratings."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings"))


def load_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the feed events that set a rating, without validating their values."""
    return distinct_rating_events(read_table(spark, data_dir, "rating_feed"))


def build_history_split(spark: SparkSession, data_dir: str) -> Split:
    """Split valid ratings, holding out each user's latest for test and second latest for validation."""
    return Split.by_recency(load_valid_ratings(spark, data_dir))


def write_history_split(spark: SparkSession, data_dir: str) -> str:
    """Write the `build_history_split` rows to three Parquet directories and return the parent path."""
    splits_dir = new_scratch_path(spark, "splits")
    split_by_recency(spark, table_path(data_dir, "ratings"), splits_dir)
    return splits_dir
