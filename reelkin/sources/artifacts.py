"""Artifacts shared between jobs: movie sets, signatures, ranked pairs, splits and reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.defaults import MIN_ACTIVITY
from reelkin.operators.splitting import SPLITS
from reelkin.sources import filesystem
from reelkin.sources.keyed_table import KeyedTable
from reelkin.sources.outputs import overwrite_parquet

log = logging.getLogger("reelkin")

SETS_SCHEMA = "user_id bigint, n_movies bigint, movie_ids array<bigint>"
SIGNATURES_SCHEMA = "user_id bigint, n_movies bigint, signature array<bigint>"
INDEX_SCHEMA = "user_id bigint, band int, bucket bigint"
INDEX_KEYS = ["bucket", "user_id"]

# Header columns of the similar-user pairs CSV.
PAIRS_COLUMNS = ("user1", "user2", "jaccard")
PAIRS_SCHEMA = "user1 bigint, user2 bigint, jaccard double"


def read_sets(spark: SparkSession, path: str) -> DataFrame:
    """Read users' movie sets from a Parquet directory, or from a `KeyedTable` filtered to active users."""
    if keyed_table := KeyedTable.found_at(spark, path):
        return (
            keyed_table.read()
            .select("user_id", "n_movies", "movie_ids")
            .filter(f"n_movies >= {MIN_ACTIVITY}")
        )
    return spark.read.schema(SETS_SCHEMA).parquet(path)


def read_signatures(spark: SparkSession, path: str) -> DataFrame:
    """Read users' MinHash signatures from a Parquet directory."""
    return spark.read.schema(SIGNATURES_SCHEMA).parquet(path)


def write_pairs_csv(top_pairs: DataFrame, path: str) -> None:
    """Write the top-k pairs to a single CSV file with a header, ordered by ``pos``."""
    ranked_rows = sorted(
        top_pairs.select("pos", F.to_csv(F.struct(*PAIRS_COLUMNS))).collect()
    )
    lines = [",".join(PAIRS_COLUMNS), *(line for _, line in ranked_rows)]
    filesystem.write_lines(top_pairs.sparkSession, path, lines)


def read_pairs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a similar-user pairs CSV, failing on a header mismatch or malformed line."""
    return spark.read.csv(
        path, PAIRS_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
    )


def write_splits(labelled_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the train, validation and test partitions in one pass and read them back.

    Each partition can be read directly from ``path/split=<name>``, even if it is empty.
    """
    written_df = overwrite_parquet(
        labelled_df.filter(F.col("split").isin(*SPLITS)), path, partition_by="split"
    )
    for partition_path in (f"{path}/split={name}" for name in SPLITS):
        if not filesystem.exists(labelled_df.sparkSession, partition_path):
            labelled_df.drop("split").limit(0).write.parquet(partition_path)
    return written_df


def write_report(spark: SparkSession, lines: list[str], *paths: str) -> None:
    """Log a short text report and write it to each of `paths`."""
    for line in lines:
        log.info(line)
    for path in paths:
        filesystem.write_lines(spark, path, lines)
