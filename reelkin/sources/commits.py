"""Parquet tables with atomic, idempotent commits.

Each commit writes a new numbered directory, then publishes it by replacing a small pointer file
that identifies the latest commit. An interrupted commit therefore leaves the table unchanged.
Concurrent writers are not supported. Cleanup of superseded directories is left to the storage
retention policy.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelkin.sources import filesystem


class CommitEntry(NamedTuple):
    """A completed commit: its number, the previous commit's number and writer-supplied metadata."""

    number: int
    previous: int | None
    notes: object


class CommitLog:
    """An append-only table with a declared schema."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def last(self, before: int | None = None) -> CommitEntry | None:
        """Return the latest commit, or the latest numbered below `before`, without listing directories."""
        commit = self._read_commit(f"{self.path}/_latest.json")
        while commit and before is not None and commit.number >= before:
            commit = self._read_commit(f"{self.folder(commit.previous)}/_commit.json")
        return commit

    def numbers(self) -> list[int]:
        """Return the numbers of all completed commits in ascending order."""
        last_commit = self.last()
        markers = filesystem.glob(self.spark, f"{self.path}/commit=*/_commit.json")
        commit_numbers = (
            int(marker.split("/")[-2].removeprefix("commit=")) for marker in markers
        )
        return sorted(
            number
            for number in commit_numbers
            if last_commit and number <= last_commit.number
        )

    def commit(
        self, write_fn: Callable[[int], object], number: int | None = None
    ) -> None:
        """Run `write_fn` as commit `number` (by default the next) and store its result as metadata.

        Does nothing if `number` is at or below the latest commit number, so retries are idempotent.
        """
        previous_number = last_commit.number if (last_commit := self.last()) else None
        if number is None:
            number = previous_number + 1 if last_commit else 0
        if last_commit and number <= previous_number:
            return
        self._publish(CommitEntry(number, previous_number, write_fn(number)))

    def amend(self, rewrite_fn: Callable[[object], object]) -> None:
        """Update the latest commit's metadata with `rewrite_fn`, without allocating a commit number.

        Use this for operations that preserve the table's contents, such as compaction, so that a
        stream can resume with its next batch ID.
        """
        if last_commit := self.last():
            metadata = rewrite_fn(last_commit.notes)
            if self.last() != last_commit:
                raise RuntimeError(
                    f"{self.path} has changed meanwhile. Stop its writer, and try again."
                )
            self._publish(last_commit._replace(notes=metadata))

    def append(
        self, df: DataFrame, number: int | None = None, partition_by: str | None = None
    ) -> None:
        """Append `df` to the table in a single `commit`."""
        self.commit(
            lambda commit_number: df.write.parquet(
                self.folder(commit_number), "overwrite", partition_by
            ),
            number,
        )

    def read(self) -> DataFrame:
        """Read all committed rows, with their commit number in the ``commit`` column."""
        return self.read_folders(map(self.folder, self.numbers()))

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the rows of the `last` commit, or return an empty DataFrame if there is none."""
        commit = self.last(before)
        return self.read_folders([self.folder(commit.number)] if commit else []).drop(
            "commit"
        )

    def read_folders(self, paths: Iterable[str]) -> DataFrame:
        """Read the given commit directories or subdirectories, including the ``commit`` partition column."""
        paths = list(paths)
        reader = self.spark.read.schema(f"{self.schema}, commit bigint")
        return (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet()
        )

    def folder(self, number: int | None) -> str:
        return f"{self.path}/commit={number}"

    def _publish(self, commit: CommitEntry) -> None:
        json_lines = [json.dumps(commit._asdict())]
        filesystem.write_lines(
            self.spark, f"{self.folder(commit.number)}/_commit.json", json_lines
        )
        filesystem.write_lines(self.spark, f"{self.path}/_latest.json", json_lines)

    def _read_commit(self, path: str) -> CommitEntry | None:
        text = filesystem.read_text(self.spark, path)
        return CommitEntry(**json.loads(text)) if text else None
