"""A merge-on-read table with one row per key, whose shards split as it grows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.joins import fits_broadcast
from reelkin.operators.ordering import top_per_group
from reelkin.sources import shards
from reelkin.sources.commits import CommitLog
from reelkin.sources.outputs import pin_settings, read_pinned_settings
from reelkin.sources.scratch import materialize
from reelkin.sources.shards import Run, Shard, SortedRunStore, count_rows

# Maximum number of delta runs on top of the base run. An upsert that exceeds it compacts the newest runs.
MAX_OPEN_CHANGES = 8


def _count_runs_to_skip(runs: list[Run]) -> int:
    """Return how many of the oldest runs to exclude from compaction.

    An older run is included only if it is at most twice the combined size of the newer runs. A large
    run is therefore rewritten once the table has grown by half, rather than after every few changes.
    """
    n_skipped = MAX_OPEN_CHANGES // 2
    while n_skipped and count_rows(runs[n_skipped - 1]) <= 2 * count_rows(
        *runs[n_skipped:]
    ):
        n_skipped -= 1
    return n_skipped


def _find_non_overlapping_shards(runs: list[Run]) -> set[Shard]:
    """Return the shards whose key ranges overlap no other run's shards and so need no deduplication."""
    non_overlapping = set(chain(*runs))
    for index, run in enumerate(runs):
        other_shards = list(chain(*runs[:index], *runs[index + 1 :]))
        lower_bounds = (shard.low for shard in other_shards)
        upper_bounds = (shard.high for shard in other_shards)
        non_overlapping.difference_update(
            shards.find_overlapping_shards(run, lower_bounds, upper_bounds)
        )
    return non_overlapping


def _exclude_shards(runs: list[Run], excluded: set[Shard]) -> list[Run]:
    """Return `runs` without the `excluded` shards, dropping any run that becomes empty."""
    return [
        remaining
        for run in runs
        if (remaining := [shard for shard in run if shard not in excluded])
    ]


class KeyedTable:
    """A table with one row per key, where upsert and lookup costs scale with the data accessed.

    For each key, the row with the highest `precedence` values is kept, with ties going to the latest
    write. An upsert appends its rows as a run in `SortedRunStore` without reading existing rows, and
    periodically compacts the newest runs. Compaction repartitions their key ranges, so the number of
    shards scales with the table regardless of its initial size. Every commit lists the current runs.

    The first upsert pins the schema, keys and precedence, since they determine how rows are interpreted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
    ):
        self.keys = list(keys)
        self._highest = [F.desc(name) for name in (*precedence, "run")]
        self._log = CommitLog(spark, path, schema)
        self._files = SortedRunStore(spark, path, schema, keys)
        self._layout = {
            "schema": schema,
            "keys": self.keys,
            "precedence": list(precedence),
        }

    @staticmethod
    def found_at(spark: SparkSession, path: str) -> KeyedTable | None:
        """Open the keyed table at `path`, or return None if the path does not contain one."""
        settings = read_pinned_settings(spark, path)
        return (
            KeyedTable(spark, path, **settings)
            if settings and "keys" in settings
            else None
        )

    def next_number(self) -> int:
        """Return the next commit number. Pass it to `changes` as `since` to get subsequent changes."""
        return commit.number + 1 if (commit := self._log.last()) else 0

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._log.last() is not None

    def runs(self, before: int | None = None) -> list[Run]:
        """Return the runs, oldest first, in the current snapshot or the one preceding commit `before`."""
        commit = self._log.last(before)
        return [shards.as_run(run) for run in commit.notes] if commit else []

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding commit `before`.

        Only shards with overlapping key ranges need deduplication.

        `matching` is a materialized DataFrame of integer columns that includes the first key column.
        The result is semi-joined with it on all of those columns, and most other data is skipped.
        """
        runs = self.runs(before)
        non_overlapping = _find_non_overlapping_shards(runs)
        overlapping_runs = _exclude_shards(runs, non_overlapping)
        if matching is not None:
            df = self._files.read(runs, matching)
            return self._winners(df) if overlapping_runs else df.drop("run")
        df = self._files.read([sorted(non_overlapping)]).drop("run")
        return (
            df.unionByName(self._decided(overlapping_runs)) if overlapping_runs else df
        )

    def _decided(self, runs: list[Run]) -> DataFrame:
        df = self._files.read(runs)
        changed_keys = self._files.read(runs[1:]).select(self.keys)
        if not fits_broadcast(changed_keys):
            return self._winners(df)
        # Broadcast the small set of changed keys to avoid shuffling unchanged rows.
        changed_df = df.join(F.broadcast(changed_keys), self.keys, "left_semi")
        unchanged_df = self._files.read(runs[:1]).join(
            F.broadcast(changed_keys), self.keys, "left_anti"
        )
        return (
            unchanged_df.drop("run")
            .unionByName(self._winners(changed_df))
            .select(df.drop("run").columns)
        )

    def changes(self, since: int, before: int | None = None) -> DataFrame:
        """Return rows inserted or updated by commits from `since` (inclusive) to `before` (exclusive).

        The ``previous`` struct holds the replaced row, or null for an insert. Only keys in newer shards
        are looked up. Rows discarded by deduplication and no-op updates are omitted.
        """
        before = self.next_number() if before is None else before
        since = min(since, before)
        old_shards = set(chain(*self.runs(since)))
        delta_df = self._files.read(
            [[shard for shard in chain(*self.runs(before)) if shard not in old_shards]]
        )
        delta_keys = materialize(delta_df.select(self.keys).distinct())
        old_df = self.read(since, delta_keys)
        new_df = self.read(before, delta_keys)
        joined_df = new_df.join(
            old_df.select(*self.keys, F.struct(old_df.columns).alias("previous")),
            self.keys,
            "left",
        )
        return joined_df.filter(~F.struct(new_df.columns).eqNullSafe(F.col("previous")))

    def upsert(
        self, df: DataFrame, number: int | None = None, one_per_key: bool = False
    ) -> None:
        """Upsert `df` as commit `number` (by default the next). Retrying a completed commit is a no-op.

        Set `one_per_key` to skip the deduplication shuffle if `df` is materialized and has unique keys.
        """

        def write_runs(_: int) -> list[Run]:
            deduplicated_df = (
                df if one_per_key else self._winners(df.withColumn("run", F.lit(0)))
            )
            runs = [
                run for run in (*self.runs(), self._files.write(deduplicated_df)) if run
            ]
            if len(runs) <= 1 + MAX_OPEN_CHANGES:
                return runs
            n_skipped = _count_runs_to_skip(runs)
            return [*runs[:n_skipped], self._merged(runs[n_skipped:])]

        pin_settings(self._log.spark, self._log.path, self._layout)
        self._log.commit(write_runs, number)

    def compact(self) -> None:
        """Merge all runs so that a full read is a plain scan. The table's contents are unchanged."""
        self._log.amend(
            lambda runs: (
                runs if len(runs) < 2 else [self._merged([*map(shards.as_run, runs)])]
            )
        )

    def _merged(self, runs: list[Run]) -> Run:
        """Merge `runs` into one, rewriting only overlapping or small shards."""
        reused_shards = {
            shard
            for shard in _find_non_overlapping_shards(runs)
            if 16 * shard.n_rows >= shards.SHARD_ROWS
        }
        rewrite_df = self._files.read(_exclude_shards(runs, reused_shards))
        merged_shards = [*reused_shards, *self._files.write(self._winners(rewrite_df))]
        return sorted(merged_shards, key=lambda shard: (shard.low, shard.high))

    def _winners(self, df: DataFrame) -> DataFrame:
        return top_per_group(df, self.keys, self._highest, 1).drop("pos", "run")
