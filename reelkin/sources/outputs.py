"""Utilities for writing job output directories."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelkin.sources import filesystem

# File name prefixes found in a complete or partially written Spark output directory.
_SPARK_PREFIXES = ("part-", "_", ".")

_PINNED_SETTINGS_FILE = "_fixed.json"


def overwrite_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet directory at `path` with `df` and return a DataFrame that reads it back.

    Raises `FileExistsError` if the path contains anything other than Spark output, so a mistyped
    output path cannot cause data loss.
    """
    spark = df.sparkSession
    allowed_prefixes = (
        (*_SPARK_PREFIXES, f"{partition_by}=") if partition_by else _SPARK_PREFIXES
    )
    unexpected_name = filesystem.find_name_without_prefixes(
        spark, path, allowed_prefixes
    )
    if unexpected_name is not None:
        raise FileExistsError(
            f"{path} is not an earlier output: it holds {unexpected_name!r}."
        )
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def read_pinned_settings(spark: SparkSession, output_dir: str) -> dict | None:
    """Return the settings that `pin_settings` saved for `output_dir`, or None if there are none."""
    text = filesystem.is_folder(spark, output_dir) and filesystem.read_text(
        spark, f"{output_dir}/{_PINNED_SETTINGS_FILE}"
    )
    return json.loads(text) if text else None


def pin_settings(spark: SparkSession, output_dir: str, settings: Mapping) -> None:
    """Save an incremental output's settings on the first run; raise `ValueError` if they later differ."""
    settings_json = json.dumps(settings)
    if (pinned := read_pinned_settings(spark, output_dir)) is None:
        filesystem.write_lines(
            spark, f"{output_dir}/{_PINNED_SETTINGS_FILE}", [settings_json]
        )
    elif pinned != (requested := json.loads(settings_json)):
        changed_names = [
            name
            for name in pinned | requested
            if pinned.get(name) != requested.get(name)
        ]
        conflicts = "; ".join(
            f"{name} {pinned.get(name)}, not {requested.get(name)}"
            for name in changed_names
        )
        raise ValueError(
            f"{output_dir} was begun with {conflicts}. Keep to that, or use a new folder."
        )


def publish(
    spark: SparkSession, path: str, tables: Mapping[str, DataFrame], settings: Mapping
) -> None:
    """Atomically publish related tables, such as a model's user and item factors, with their `settings`.

    The tables are written to a new version directory, which becomes current only when ``settings.json``
    is replaced in the final step. Until then, readers see the complete previous version. Cleanup of old
    versions is left to retention policies.
    """
    version = f"version-{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.parquet(f"{path}/{version}/{name}")
    schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
    manifest_json = json.dumps(
        {"settings": settings, "version": version, "tables": schemas}
    )
    filesystem.write_lines(spark, f"{path}/settings.json", [manifest_json])


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether a `publish` call has completed at `path`."""
    return filesystem.exists(spark, f"{path}/settings.json")


def read_published(spark: SparkSession, path: str) -> tuple[dict[str, DataFrame], dict]:
    """Read the current version of the tables and settings written by `publish`."""
    manifest_json = filesystem.read_text(spark, f"{path}/settings.json")
    if manifest_json is None:
        raise FileNotFoundError(f"Nothing has been saved at {path}.")
    manifest = json.loads(manifest_json)
    version_dir = f"{path}/{manifest['version']}"
    tables = {
        name: spark.read.schema(StructType.fromJson(schema)).parquet(
            f"{version_dir}/{name}"
        )
        for name, schema in manifest["tables"].items()
    }
    return tables, manifest["settings"]
