"""Streaming table readers and a base class for resumable streaming jobs."""

from __future__ import annotations

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelkin.sources.filesystem import count_input_files
from reelkin.sources.outputs import pin_settings
from reelkin.sources.scratch import materialize, new_scratch_path, scratch_scope
from reelkin.sources.tables import SCHEMAS, read_parquet, table_path

REPLAY_BATCHES = 3

# These jobs accept arbitrarily late data, so their state is unbounded and is kept on disk in RocksDB.
# Changelog checkpointing writes only each batch's changes. Session settings override these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = threading.Lock()


def read_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from `path` with the schema declared for `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def replay(
    spark: SparkSession, data_dir: str, table_name: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of about `n_batches` micro-batches, e.g. for a backfill.

    If the table has too few files, its rows are first copied unchanged into smaller scratch files.
    """
    path = table_path(data_dir, table_name)
    df = read_parquet(spark, path, table_name)
    if count_input_files(df) < n_batches:
        path = new_scratch_path(spark, table_name)
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            path
        )
        df = read_parquet(spark, path, table_name)
    return read_stream(
        spark, path, table_name, math.ceil(count_input_files(df) / n_batches)
    )


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings while a streaming query starts and copies them."""
    with _settings_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint under `path`.

    On restart, Spark replays the unfinished micro-batch with the same batch ID and the preceding state.
    A job reads its tables as they were before that ID and commits under it, which gives
    exactly-once semantics.
    """

    # Input table names, in the order `start` expects their streams.
    inputs: tuple[str, ...] = ("rating_feed",)
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def state_settings(self) -> dict:
        """Return the settings that affect persisted state. Restarting with different values fails."""
        return {}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Define the streaming transformations that run before `apply`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch, which is already materialized."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has committed so far."""

    def start(
        self,
        *streams: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query.

        With a trigger `interval` such as ``1 minute``, it runs indefinitely; otherwise it processes the
        available data and stops. The first start pins the `state_settings` and the number of state
        partitions, which defaults to the session's shuffle partition count.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(materialize(batch_df), batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        pin_settings(
            self.spark, self.path, {"job": type(self).__name__, **self.state_settings()}
        )
        settings = {
            name: self.spark.conf.get(name, value)
            for name, value in STATE_SETTINGS.items()
        }
        if state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with _override_session_settings(self.spark, settings):
            return writer.start()

    def catch_up(
        self, *streams: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available data and return the `result`."""
        self.start(*streams, state_partitions=state_partitions).awaitTermination()
        return self.result()
