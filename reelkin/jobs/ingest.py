"""Jobs that load raw ratings exports into typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.ratings import LINK_KEYS
from reelkin.operators.reports import union_all
from reelkin.sources.keyed_table import KeyedTable
from reelkin.sources.outputs import overwrite_parquet
from reelkin.sources.rating_source import open_ratings
from reelkin.sources.ratings_csv import (
    RATING_COLUMNS,
    parse_ratings_with_lineage,
    parse_lines,
    read_lines,
)
from reelkin.sources.scratch import frees_scratch, materialize
from reelkin.sources.tables import SCHEMAS, holds_parquet


@frees_scratch
def ingest_exports(spark: SparkSession, exports: str, output: str) -> DataFrame:
    """Load exports into OUTPUT/ratings and write invalid lines to OUTPUT/quarantine.

    Every line keeps its file name; rejected lines also include the raw text and a ``reason``. A rerun
    overwrites both directories. Returns every line's ``line_id``, ``status`` and typed values.
    """
    parsed = parse_lines(read_lines(spark, exports))
    parsed = materialize(
        parsed.withColumn("raw_line", F.expr("if(status = 'ok', NULL, raw_line)"))
    )
    accepted = parsed.filter("status = 'ok'").select(
        "line_id", *RATING_COLUMNS, "file_name"
    )
    loaded = overwrite_parquet(accepted, f"{output}/ratings")
    rejected = overwrite_parquet(
        parsed.filter("status <> 'ok'").selectExpr(
            "line_id", "file_name", "raw_line", "status AS reason"
        ),
        f"{output}/quarantine",
    )
    return loaded.selectExpr("line_id", "'ok' AS status", *RATING_COLUMNS).unionByName(
        rejected.selectExpr("line_id", "reason AS status"), allowMissingColumns=True
    )


@frees_scratch
def merge_exports(spark: SparkSession, exports: str, table: str) -> DataFrame:
    """Upsert a batch of exports into a table with one rating per user and movie.

    The last line in source order takes precedence regardless of its batch, so loads are idempotent
    and can run in any order. Parquet input is ordered by ``line_id``; CSV input is ordered by file
    name, then by line number. Returns the merged table.
    """
    order_cols = (
        ["line_id"] if holds_parquet(spark, exports) else ["file_name", "line_id"]
    )
    schema = f"{SCHEMAS['ratings']}, line_id bigint, file_name string"
    target = KeyedTable(spark, table, schema, LINK_KEYS, order_cols)
    target.upsert(parse_ratings_with_lineage(read_lines(spark, exports)))
    return target.read()


@frees_scratch
def import_ratings(
    spark: SparkSession, output: str, sources: Sequence[str]
) -> DataFrame:
    """Load valid ratings from multiple sources into one typed table, overwriting existing output.

    A Parquet source may use either the history or the export column names, and ``origin`` records
    which. A source with a missing column is rejected. Rows are not deduplicated.
    """
    rating_sources = [open_ratings(spark, path) for path in sources]
    dfs = (
        source.ratings.select(F.lit(source.origin).alias("origin"), *RATING_COLUMNS)
        for source in rating_sources
    )
    return overwrite_parquet(union_all(dfs), output)
