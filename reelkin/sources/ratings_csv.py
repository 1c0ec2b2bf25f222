"""Raw ratings exports: CSV text with the header ``userId,movieId,rating,timestamp``.

Exports are handled as a table of lines (``line_id, file_name, raw_line``), so that a broken line
can be told apart, counted and quarantined instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkin.defaults import MAX_RATING, MIN_RATING
from reelkin.functions.csv_fields import HEADER, parse_decimal, parse_integer, get_field
from reelkin.operators.joins import lookup_join
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import holds_parquet, read_parquet

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")


def read_unnumbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``raw_line`` from a CSV file, directory or glob pattern, or from a Parquet table of lines."""
    if holds_parquet(spark, path):
        return read_parquet(spark, path, "rating_lines")
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "raw_line")


def _scan_order_columns() -> list[Column]:
    """Return columns that sort a text scan by file name, then by position within the file."""
    return [
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("serial"),
    ]


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like `read_lines`, but in a single pass. For CSV files, ``line_id`` is only a sort key.

    The key orders lines across files but is only stable within one evaluation, so materialize the
    result before reusing it.
    """
    lines_df = read_unnumbered_lines(spark, path)
    if "line_id" in lines_df.columns:
        return lines_df
    return lines_df.select(
        F.struct(*_scan_order_columns()).alias("line_id"),
        _scan_order_columns()[0],
        "raw_line",
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id, file_name, raw_line``. Tables keep their IDs; each CSV file is numbered from 1."""
    lines_df = read_unnumbered_lines(spark, path)
    return lines_df if "line_id" in lines_df.columns else _add_line_numbers(lines_df)


def _add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Number lines in two passes: count the lines per file block, then offset by the cumulative counts."""
    block_keys = ["file_name", "block_start"]
    lines_df = text_df.select(*_scan_order_columns(), "raw_line")
    block_stats_df = lines_df.groupBy(block_keys).agg(
        F.count("*").alias("n_lines"), F.max("serial").alias("last")
    )
    cumulative_count = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    line_id_sql = """if(last - serial BETWEEN 0 AND n_lines - 1, through - (last - serial),
        raise_error('The files, or the way they are split, changed while they were read.')) AS line_id"""
    offsets_df = materialize(block_stats_df.withColumn("through", cumulative_count))
    return lookup_join(lines_df, offsets_df, block_keys, "left").selectExpr(
        line_id_sql, "file_name", "raw_line"
    )


def _with_parsed_fields(lines_df: DataFrame) -> DataFrame:
    """Add ``n_fields``, ``blank``, ``header`` and the four typed rating columns (null if malformed)."""
    fields = F.split("raw_line", ",")
    user_id, movie_id, rating, timestamp = (
        get_field(fields, index) for index in range(len(HEADER))
    )
    return lines_df.withColumns(
        {
            "n_fields": F.size(fields),
            "blank": (F.size(fields) == 1) & (user_id == ""),
            "header": F.concat_ws(",", user_id, movie_id, rating, timestamp)
            == ",".join(HEADER),
            "user_id": parse_integer(user_id),
            "movie_id": parse_integer(movie_id),
            "rating": parse_decimal(rating),
            "ts": parse_integer(timestamp),
        }
    )


def _select_with_pushdown_barrier(df: DataFrame, names: list[str]) -> DataFrame:
    """Select `names` and block predicate pushdown, so downstream filters do not repeat the parsing."""
    return df.select(F.inline(F.array(F.struct(*names))))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``status`` and the four typed rating columns, which are null unless the status is ``ok``.

    A rejected line gets the first matching status among ``blank``, ``header``,
    ``field_count``, ``bad_id``, ``bad_rating`` (malformed or out of range) and ``bad_ts``.
    """
    status = F.expr(f"""CASE
            WHEN blank THEN 'blank'
            WHEN n_fields <> {len(HEADER)} THEN 'field_count'
            WHEN header THEN 'header'
            WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
            WHEN rating IS NULL OR rating < {MIN_RATING} OR rating > {MAX_RATING} THEN 'bad_rating'
            WHEN ts IS NULL THEN 'bad_ts'
            ELSE 'ok'
        END""")
    parsed_df = _with_parsed_fields(lines_df)
    classified_df = _select_with_pushdown_barrier(
        parsed_df, parsed_df.columns
    ).withColumn("status", status)
    value_exprs = [
        f"if(status = 'ok', {name}, NULL) AS {name}" for name in RATING_COLUMNS
    ]
    return classified_df.selectExpr(*lines_df.columns, "status", *value_exprs)


def parse_ratings_with_lineage(lines_df: DataFrame) -> DataFrame:
    """Return ``line_id``, the four rating columns and ``file_name`` for each valid line."""
    return (
        parse_lines(lines_df)
        .filter("status = 'ok'")
        .select("line_id", *RATING_COLUMNS, "file_name")
    )


def parse_ratings(lines_df: DataFrame) -> DataFrame:
    """Return the four rating columns for each valid line. The input does not need a ``line_id``."""
    return (
        parse_lines(lines_df.select("raw_line"))
        .filter("status = 'ok'")
        .select(*RATING_COLUMNS)
    )


def parse_ids(lines_df: DataFrame) -> DataFrame:
    """Return ``user_id, movie_id`` for each line that starts with two integers, ignoring other fields."""
    return _select_with_pushdown_barrier(
        _with_parsed_fields(lines_df), ["user_id", "movie_id"]
    ).dropna()
