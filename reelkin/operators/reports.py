"""Helpers for small summary tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_summary_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows held on the driver."""
    column_names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        pa.table([list(column) for column in zip(*rows)], column_names), schema
    )


def explode_literals(values: Iterable[str | int]) -> Column:
    """Explode a short list of literals into one row per value. Integers are cast to long."""
    literals = (
        F.lit(v).cast("long") if isinstance(v, int) else F.lit(v) for v in values
    )
    return F.explode(F.array(*literals))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fill_missing_rows(
    summary: DataFrame,
    dimensions: Mapping[str, Sequence[str | int]],
    zero: Sequence[str] = (),
) -> DataFrame:
    """Return `summary` with exactly one row for each combination of the values in `dimensions`.

    Added rows have 0 in the `zero` columns and null in the other value columns.
    """
    grid = summary.sparkSession.range(1, numPartitions=1).drop("id")
    for name, values in dimensions.items():
        grid = grid.withColumn(name, explode_literals(values))
    return grid.join(summary, list(dimensions), "left").fillna(0, list(zero))


def union_entities(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union tables keyed by ``user_id`` and ``movie_id`` into one keyed by ``entity_kind, entity_id``."""
    return union_all(
        df.selectExpr(f"'{kind}' AS entity_kind", f"{kind}_id AS entity_id", "*").drop(
            f"{kind}_id"
        )
        for kind, df in (("user", users), ("movie", movies))
    )
