"""Schemas and readers for the service's input tables. All timestamps are epoch seconds (UTC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.sources import filesystem

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint",
    "rating_lines": "line_id bigint, file_name string, raw_line string",
    "rating_feed": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint,"
        " event_kind string, arrived_ts bigint"
    ),
    "user_pairs": "user1 bigint, user2 bigint, cohort string",
    "served_lists": (
        "list_id bigint, user_id bigint, model_name string, served_ts bigint,"
        " recs array<struct<movie_id: bigint, score: float>>"
    ),
    "movie_tags": "user_id bigint, movie_id bigint, tag_text string, ts bigint",
    "movies": "movie_id bigint, title string, genres string",
    "tag_relevance": "movie_id bigint, tag_id bigint, relevance double",
}

ROW_ADDRESS = ("source_file", "source_row")


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory under `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"


def holds_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has a ``.parquet`` extension or is a directory containing such files."""
    return path.rstrip("/").endswith(".parquet") or filesystem.has_glob_match(
        spark, f"{path}/*.parquet"
    )


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at `path` with the schema declared for `table_name`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table `table_name` from `data_dir`."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name)


def with_row_address(scan_df: DataFrame) -> DataFrame:
    """Add the `ROW_ADDRESS` columns to a Parquet scan to distinguish exact duplicates.

    The values come from the file path and row index, so they are deterministic across task retries.
    """
    address_columns = [F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")]
    return scan_df.withColumns(dict(zip(ROW_ADDRESS, address_columns)))
