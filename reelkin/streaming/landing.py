"""Ingest the live rating feed into a landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.feed import with_status
from reelkin.sources.commits import CommitLog
from reelkin.sources.tables import SCHEMAS
from reelkin.streaming.runner import StreamJob


class FeedLanding(StreamJob):
    """Deduplicate feed events and store them with their status, quarantining invalid events.

    An event can be redelivered at any time, so deduplication on event ID uses no watermark.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = f"{SCHEMAS['rating_feed']}, status string"
        self.events = CommitLog(spark, f"{path}/events", schema)
        self.quarantine = CommitLog(spark, f"{path}/quarantine", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_status(stream_df.dropDuplicates(["event_id"]))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.append(batch_df.filter("status <> 'invalid'"), batch_id)
        self.quarantine.append(batch_df.filter("status = 'invalid'"), batch_id)

    def result(self) -> DataFrame:
        """Return all events, including quarantined ones, with their ``status``."""
        return self.events.read().unionByName(self.quarantine.read()).drop("commit")
