"""Jobs that export and compact the keyed tables maintained by merge and streaming jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from reelkin.sources.keyed_table import KeyedTable
from reelkin.sources.outputs import overwrite_parquet
from reelkin.sources.scratch import frees_scratch

log = logging.getLogger("reelkin")


def _open(spark: SparkSession, table: str) -> KeyedTable:
    if (keyed_table := KeyedTable.found_at(spark, table)) is None:
        raise FileNotFoundError(f"No merge or streaming job keeps a table at {table}.")
    return keyed_table


@frees_scratch
def export_table(
    spark: SparkSession, table: str, output: str, since: int | None = None
) -> DataFrame:
    """Export a keyed table to plain Parquet, as a full snapshot or as incremental changes.

    Every export logs a commit number. Pass it as SINCE to export only the rows inserted or updated
    since then, each with its ``previous`` values. Safe to run while the table's writer is active.
    """
    source = _open(spark, table)
    end = source.next_number()
    exported = overwrite_parquet(
        source.read(before=end) if since is None else source.changes(since, end), output
    )
    log.info("For later changes of %s, export with --since %s.", table, end)
    return exported


def compact_table(spark: SparkSession, table: str) -> None:
    """Compact a table's recent changes into its shards so that later jobs can read it without a shuffle.

    The table's contents are unchanged. Stop the writer first; it can resume after compaction.
    """
    _open(spark, table).compact()
