"""A common interface for reading ratings from raw exports, a typed history table or a merged table."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions.csv_fields import HEADER
from reelkin.operators.ratings import LINK_KEYS, filter_valid_ratings, drop_null_ids
from reelkin.operators.reports import union_all
from reelkin.operators.splitting import HOLDOUTS, TIME_ORDER, Split
from reelkin.sources.keyed_table import KeyedTable
from reelkin.sources.ratings_csv import (
    RATING_COLUMNS,
    parse_ratings_with_lineage,
    read_ordered_lines,
    read_unnumbered_lines,
    parse_ids,
)
from reelkin.sources.scratch import materialize
from reelkin.sources.tables import ROW_ADDRESS, holds_parquet, with_row_address

EXPORT_NAMES = dict(zip(RATING_COLUMNS, HEADER))


class RatingSource:
    """Base class for a source of ratings and its tie-breaking rules.

    Attributes:
        origin: ``export`` if the source uses the export column names, otherwise ``history``.
        ids: ``user_id, movie_id`` for every row, including rows with an invalid rating or timestamp.
        ratings: The valid rating rows.
        users: Rows whose ``user_id`` values identify the users known to the source.
        time_order: Columns that sort a user's ratings chronologically, with no ties.
        precedence: Columns that rank a user's ratings of the same movie for deduplication; the
            highest is kept.
    """

    origin: str
    ids: DataFrame
    ratings: DataFrame
    users: DataFrame
    time_order: tuple[str, ...]
    precedence: tuple[str, ...]


class TypedTable:
    """A Parquet table whose columns are resolved by either their history or their export names.

    Columns may be in any order and of any numeric type. The time column may also be a timestamp.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self.scan = spark.read.parquet(path)
        self._types = {name.lower(): dtype for name, dtype in self.scan.dtypes}

    def stored_name(self, name: str) -> str | None:
        """Return this table's name for the history column `name`, or None if it is missing."""
        return next(
            (
                alias
                for alias in (name, EXPORT_NAMES[name])
                if alias.lower() in self._types
            ),
            None,
        )

    def column(self, name: str) -> Column:
        """Return a column cast and aliased to the history schema. Raises `ValueError` if it is missing."""
        source_name = self.stored_name(name)
        if source_name is None:
            raise ValueError(
                f"{self._path} has no column {name} (or {EXPORT_NAMES[name]})."
            )
        source_type = self._types[source_name.lower()]
        target_type = "double" if name == "rating" else "bigint"
        if source_type == "timestamp_ntz":
            return F.expr(
                f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', `{source_name}`) AS {name}"
            )
        return (
            F.col(source_name)
            if source_type == target_type
            else F.col(source_name).try_cast(target_type)
        ).alias(name)


class HistorySource(RatingSource):
    """Ratings from a `TypedTable`. Rows are unordered, so ties are broken by column values.

    A missing column raises an error. The time column is optional as long as only `ids` is used.
    """

    time_order = (*TIME_ORDER, *ROW_ADDRESS)
    precedence = ("ts", "rating")

    def __init__(self, spark: SparkSession, path: str):
        self._table = TypedTable(spark, path)
        self.origin = (
            "history" if self._table.stored_name("user_id") == "user_id" else "export"
        )
        self._values = [self._table.column(name) for name in (*LINK_KEYS, "rating")]
        self.ids = self.users = self._table.scan.select(self._values)

    @cached_property
    def ratings(self) -> DataFrame:
        df = with_row_address(self._table.scan)
        return filter_valid_ratings(
            df.select(*self._values, self._table.column("ts"), *ROW_ADDRESS)
        )


class ExportSource(RatingSource):
    """Ratings from CSV files or a Parquet table of raw CSV lines. Ties go to the last line read.

    Jobs read `ratings` more than once, so it is parsed once and materialized.
    """

    origin = "export"
    time_order = ("ts", "line_id")
    precedence = ("line_id",)

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    @cached_property
    def ids(self) -> DataFrame:
        return parse_ids(read_unnumbered_lines(self._spark, self._path))

    @cached_property
    def ratings(self) -> DataFrame:
        return materialize(
            parse_ratings_with_lineage(
                read_ordered_lines(self._spark, self._path)
            ).drop("file_name")
        )

    @property
    def users(self) -> DataFrame:
        return self.ratings


class MergedRatingsSource(RatingSource):
    """A snapshot, taken when opened, of a table maintained by merging exports or the feed.

    There is one row per user and movie, so ties are broken by movie ID. Deleted ratings are excluded
    from `ids`, `users` and `ratings`.
    """

    origin = "history"
    time_order = TIME_ORDER
    precedence = HistorySource.precedence

    def __init__(self, table: KeyedTable):
        active_df = table.read().select(*RATING_COLUMNS).filter("rating IS NOT NULL")
        # Jobs read ratings more than once, so resolve uncompacted changes once up front.
        self.ids = self.users = (
            materialize(active_df) if len(table.runs()) > 1 else active_df
        )
        self.ratings = filter_valid_ratings(self.ids)


def _is_typed(spark: SparkSession, path: str) -> bool:
    return (
        holds_parquet(spark, path)
        and "raw_line" not in spark.read.parquet(path).columns
    )


def open_ratings(spark: SparkSession, path: str) -> RatingSource:
    """Detect the format at `path` and return a `HistorySource`, `ExportSource` or `MergedRatingsSource`."""
    if merged_table := KeyedTable.found_at(spark, path):
        return MergedRatingsSource(merged_table)
    return (
        HistorySource(spark, path)
        if _is_typed(spark, path)
        else ExportSource(spark, path)
    )


def open_split_folder(
    spark: SparkSession, path: str, all_users_warm: bool = False
) -> Split:
    """Load a split in this library's output layout: a `TypedTable` partitioned by ``split``."""
    table = TypedTable(spark, path)
    return Split.from_labelled(
        table.scan.select(*map(table.column, RATING_COLUMNS), "split"), all_users_warm
    )


def open_split(
    spark: SparkSession, train_path: str, validation_path: str, test_path: str
) -> Split:
    """Load an external split from three `TypedTable`s, keeping duplicates and allowing any rating scale.

    The training set requires user, movie and rating columns; holdouts require user and movie columns.
    Only rows with a null ID and training rows without a positive, finite rating are dropped. A holdout
    without a time column cannot be limited to its latest rows, so all of its rows are used.
    """
    table = TypedTable(spark, train_path)
    train_df = table.scan.select(
        *map(table.column, (*LINK_KEYS, "rating")), F.lit("train").alias("split")
    )
    split_dfs = [train_df.filter("rating > 0 AND rating < double('inf')")]
    untimed_holdouts = []
    for name, path in zip(HOLDOUTS, (validation_path, test_path)):
        table = TypedTable(spark, path)
        ts_columns = [table.column("ts")] if table.stored_name("ts") else []
        split_dfs.append(
            table.scan.select(
                *map(table.column, LINK_KEYS), *ts_columns, F.lit(name).alias("split")
            )
        )
        untimed_holdouts += [] if ts_columns else [name]
    return replace(
        Split.from_labelled(drop_null_ids(union_all(split_dfs))),
        untimed=tuple(untimed_holdouts),
    )
