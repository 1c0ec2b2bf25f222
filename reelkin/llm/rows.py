"""Helpers for joining findings back to their source rows when ids may be null or duplicated.

Findings are computed on narrow tables keyed by `row_key`. They cover only the rows with a finding,
and are joined to the wide source rows once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.operators.joins import lookup_join


def sanitize_text(column: str) -> Column:
    """Prepare a text column for the kernels: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def row_key(id_column: str = "doc_id", *content_columns: str) -> Column:
    """Build a non-null join key from the id and hashes of `content_columns` (``text`` by default)."""
    hashes = (
        F.xxhash64(name).alias(f"{name}_hash") for name in content_columns or ["text"]
    )
    return F.struct(F.col(id_column).cast("long").alias("id"), *hashes).alias("row_key")


def join_findings(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Return every row's ``doc_id``, left-joined to the materialized `findings` on ``row_key``."""
    return lookup_join(
        documents.select("doc_id", row_key()), findings, "row_key", "left"
    ).drop("row_key")


def drop_rows_by_key(df: DataFrame, key: Column, listed: DataFrame) -> DataFrame:
    """Drop the rows of `df` whose `key` is in the materialized table `listed`, preserving all columns.

    `listed` has columns ``row_key, keep_one``. Where ``keep_one`` is true, one row with that key is
    kept, chosen deterministically.
    """
    key_column = unique_column_name(df, "row_key")
    rank_column = unique_column_name(df, "copy")
    keyed = df.withColumn(key_column, key)
    listed = listed.withColumnRenamed("row_key", key_column)
    result = lookup_join(keyed, listed.select(key_column), key_column, "left_anti")
    duplicate_keys = listed.filter("keep_one").select(key_column)
    if not duplicate_keys.isEmpty():
        dedup_window = Window.partitionBy(key_column).orderBy(
            F.xxhash64(F.to_json(F.struct("*")))
        )
        duplicates = lookup_join(keyed, duplicate_keys, key_column, "left_semi")
        duplicates = duplicates.withColumn(
            rank_column, F.row_number().over(dedup_window)
        )
        result = result.unionByName(
            duplicates.filter(F.col(rank_column) == 1).drop(rank_column)
        )
    return result.drop(key_column)
