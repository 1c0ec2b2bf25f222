"""Helpers for measuring bytes read and shuffled by Spark jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

# Hadoop does not count Parquet's vectored reads. Small buffers approximate their exact byte ranges instead.
_READ_METRICS_CONF = {
    "parquet.hadoop.vectored.io.enabled": "false",
    "fs.file.impl.disable.cache": "true",
    "io.file.buffer.size": "512",
}


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of bytes a local session reads from table files while running `action`."""

    def get_total_bytes_read() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    bytes_before = get_total_bytes_read()
    for name, value in _READ_METRICS_CONF.items():
        spark.conf.set(name, value)
    try:
        action()
    finally:
        for name in _READ_METRICS_CONF:
            spark.conf.unset(name)
    return get_total_bytes_read() - bytes_before


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by the jobs that `action` submits from this thread."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = filter(tracker.getStageInfo, stages)
    return sum(
        status_store.lastStageAttempt(stage).shuffleWriteBytes()
        for stage in tracked_stages
    )


def get_parquet_size(directory: Path) -> int:
    """Return the total size in bytes of all Parquet files under `directory`."""
    return sum(file.stat().st_size for file in directory.rglob("*.parquet"))
