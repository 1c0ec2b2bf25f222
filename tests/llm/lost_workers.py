"""Run the queries that write their own files, crashing each writer task once mid-write.

Usage: ``python -m tests.llm.lost_workers DATA_DIR OUTPUT``. Requires a session with task retries enabled.
"""

import os
import sys
from collections.abc import Callable
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import SparkSession

from reelkin.llm import queries, token_files, warc


def crash_on_first_attempt(write_fn: Callable, marker_dir: Path) -> Callable:
    """Wrap `write_fn` so that on a task's first attempt the worker exits without cleanup after one chunk."""
    marker_dir.mkdir(parents=True)

    def iter_until_crash(chunks):
        for chunk in chunks:
            yield chunk
            if TaskContext.get().attemptNumber() == 0:
                (marker_dir / str(TaskContext.get().partitionId())).touch()
                os._exit(1)

    return lambda *args: write_fn(*args[:-1], iter_until_crash(args[-1]))


def main(data_dir: str, output_dir: str) -> None:
    spark = (
        SparkSession.builder.master("local[3,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    token_files._write_file = crash_on_first_attempt(
        token_files._write_file, Path(output_dir, "deaths", "tokens")
    )
    warc._write_archive = crash_on_first_attempt(
        warc._write_archive, Path(output_dir, "deaths", "captures")
    )
    queries.token_file_round_trip(spark, data_dir).write.parquet(f"{output_dir}/tokens")
    queries.warc_round_trip(spark, data_dir).write.parquet(f"{output_dir}/captures")


if __name__ == "__main__":
    main(*sys.argv[1:])
