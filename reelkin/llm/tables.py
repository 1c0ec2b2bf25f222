"""Corpus table schemas, and helpers for reading the tables and locating vocabulary files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelkin.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` with its stored schema. Raise ValueError if a declared column is missing."""
    df = spark.read.parquet(table_path(data_dir, name))
    missing_columns = {field.split()[0] for field in SCHEMAS[name].split(", ")} - set(
        df.columns
    )
    if missing_columns:
        raise ValueError(
            f"The table {name} lacks the columns {sorted(missing_columns)}."
        )
    return df


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)
