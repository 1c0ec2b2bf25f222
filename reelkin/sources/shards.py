"""Parquet storage sorted by key, so that point lookups read only a few pages.

A *run* is a list of shards: sorted Parquet files of bounded size, each covering one key range.
A lookup opens only the shards whose range contains a requested key. Within those, Spark's Parquet
reader skips row groups and pages using min/max statistics. The leading key must be a non-null integer.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.joins import lookup_join
from reelkin.operators.reports import union_all

# Maximum rows per shard, row group and page. A page is the smallest unit that can be read.
SHARD_ROWS = 4_000_000
ROW_GROUP_ROWS = 65_536
PAGE_ROWS = 256

# Maximum values per column pushed down in one scan. Longer lists of leading keys use multiple scans.
MAX_PUSHED_VALUES = 1_000

# Maximum leading key values for a page-level lookup. Larger lookups scan overlapping shards in full.
MAX_SOUGHT_KEYS = 32_000

# Pushing down one key costs about as much as reading this many rows. Extra scans must offset that cost.
ROWS_PER_SOUGHT_KEY = 16_000

# For IN lists longer than this, the Parquet reader would use only the minimum and maximum values.
_LIST_VALUES = 10


class Shard(NamedTuple):
    """File metadata: path relative to the table directory, row count and min/max of the leading key."""

    file: str
    n_rows: int
    low: int
    high: int


Run = list[Shard]


def as_run(described: Iterable[Sequence]) -> Run:
    """Build a run from shard metadata records, such as those deserialized from JSON."""
    return [Shard(*shard) for shard in described]


def count_rows(*runs: Run) -> int:
    """Return the total row count across `runs`."""
    return sum(shard.n_rows for run in runs for shard in run)


def find_overlapping_shards(
    shards: Run, lower_bounds: Iterable[int], upper_bounds: Iterable[int]
) -> Run:
    """Return the shards whose key range overlaps any of the given inclusive ranges."""
    lower_bounds, upper_bounds = sorted(lower_bounds), sorted(upper_bounds)
    return [
        shard
        for shard in shards
        if bisect_right(lower_bounds, shard.high) > bisect_left(upper_bounds, shard.low)
    ]


def _build_in_predicate(column: str, values: list[int]) -> str:
    return (
        f"{column} IN ({', '.join(f'{value}L' for value in values)})"
        if values
        else "false"
    )


def _build_chunked_in_predicate(column: str, values: list[int]) -> str:
    if len(values) <= _LIST_VALUES:
        return _build_in_predicate(column, values)
    mid = len(values) // 2
    return f"({_build_chunked_in_predicate(column, values[:mid])}) OR ({_build_chunked_in_predicate(column, values[mid:])})"


def _build_pushdown_predicate(column: str, values: list[int]) -> str:
    """Build a predicate that combines two equivalent forms of ``column IN (values)``.

    The OR tree of short IN lists lets the Parquet reader skip pages. The full list becomes a hash set,
    which filters out a page's non-matching rows before the tree is evaluated on them.
    """
    return f"{_build_in_predicate(column, values)} AND ({_build_chunked_in_predicate(column, values)})"


def _collect_distinct_if_small(
    df: DataFrame, column: str, max_values: int
) -> list[int] | None:
    """Collect a column's sorted distinct non-null values, or return None if there are over `max_values`."""
    rows = df.select(column).dropna().distinct().limit(max_values + 1).collect()
    return sorted(value for (value,) in rows) if len(rows) <= max_values else None


def _collect_min_per_range(
    df: DataFrame, column: str, lower_bounds: list[int]
) -> list[int]:
    """Bucket `column` by the ascending `lower_bounds` and collect the minimum of each non-empty bucket."""
    bounds_array = F.split(F.lit(" ".join(map(str, lower_bounds))), " ").cast(
        "array<bigint>"
    )
    steps = F.lit(
        [1 << shift for shift in reversed(range(len(lower_bounds).bit_length()))]
    )

    def binary_search_step(index, step):
        return F.when(
            F.get(bounds_array, index + step) <= F.col(column), index + step
        ).otherwise(index)

    by_range = (
        df.select(column)
        .dropna()
        .groupBy(F.aggregate(steps, F.lit(-1), binary_search_step))
    )
    return [value for _, value in by_range.agg(F.min(column)).collect()]


def _union_with_run_index(scans: Iterable[DataFrame]) -> DataFrame:
    return union_all(
        scan.withColumn("run", F.lit(index)) for index, scan in enumerate(scans)
    )


class SortedRunStore:
    """Reads and writes runs under a directory, with a declared `schema` and rows sorted by `keys`."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)

    def write(self, df: DataFrame) -> Run:
        """Write `df` as a run in a new subdirectory. Shard count and boundaries depend on the data."""
        run_dir = f"run-{uuid.uuid4().hex}"
        # Dictionary encoding would need a dictionary read for every page, and sorted keys compress
        # better with delta encoding.
        write_options = {
            "maxRecordsPerFile": SHARD_ROWS,
            "parquet.block.row.count.limit": ROW_GROUP_ROWS,
            "parquet.page.row.count.limit": PAGE_ROWS,
            "parquet.enable.dictionary": False,
            "parquet.writer.version": "v2",
        }
        df.orderBy(self._keys).write.options(**write_options).parquet(
            f"{self._path}/{run_dir}"
        )
        by_file = self._scan([run_dir]).groupBy(
            F.concat(F.lit(f"{run_dir}/"), "_metadata.file_name")
        )
        file_stats_df = by_file.agg(
            F.count("*"), F.min(self._keys[0]), F.max(self._keys[0])
        )
        return sorted(
            as_run(file_stats_df.collect()), key=lambda shard: (shard.low, shard.high)
        )

    def read(self, runs: Sequence[Run], matching: DataFrame | None = None) -> DataFrame:
        """Read `runs`, adding a ``run`` column with the index of each row's run.

        If given, `matching` must be a materialized DataFrame of integer columns, including the leading
        key. The result is then semi-joined with it on all of those columns.
        """
        if matching is None or not any(runs):
            return _union_with_run_index(
                self._scan(shard.file for shard in run) for run in runs or [[]]
            )
        leading_key = self._keys[0]
        n_rows = count_rows(*runs)
        # Pushing down more values than there are pages would prune almost nothing.
        pushdown_limit = min(MAX_PUSHED_VALUES, n_rows // PAGE_ROWS)
        seek_limit = min(
            MAX_SOUGHT_KEYS, max(pushdown_limit, n_rows // ROWS_PER_SOUGHT_KEY)
        )
        if (
            lookup_keys := _collect_distinct_if_small(matching, leading_key, seek_limit)
        ) is not None:
            df = _union_with_run_index(self._seek(run, lookup_keys) for run in runs)
        else:
            min_keys = _collect_min_per_range(
                matching, leading_key, sorted({shard.low for shard in chain(*runs)})
            )
            df = self.read(
                [find_overlapping_shards(run, min_keys, min_keys) for run in runs]
            )
        for column in matching.drop(leading_key).columns:
            if (
                values := _collect_distinct_if_small(matching, column, pushdown_limit)
            ) is not None:
                df = df.filter(_build_pushdown_predicate(column, values))
        return lookup_join(df, matching, matching.columns, "left_semi").select(
            df.columns
        )

    def _seek(self, run: Run, lookup_keys: list[int]) -> DataFrame:
        """Read a superset of the rows whose leading key is in the sorted `lookup_keys`, each row once.

        Keys are split into consecutive chunks, so each scan has a short predicate and opens only the
        shards it needs. If a shard's lookup keys exceed both `MAX_PUSHED_VALUES` and its page count,
        it is range-scanned from the first of those keys to the last instead.
        """
        scans, sparse_shards, sparse_keys = [], [], set()
        for shard in run:
            shard_keys = lookup_keys[
                bisect_left(lookup_keys, shard.low) : bisect_right(
                    lookup_keys, shard.high
                )
            ]
            if len(shard_keys) > max(MAX_PUSHED_VALUES, shard.n_rows // PAGE_ROWS):
                scans.append(
                    self._scan([shard.file]).filter(
                        F.col(self._keys[0]).between(shard_keys[0], shard_keys[-1])
                    )
                )
            elif shard_keys:
                sparse_shards.append(shard)
                sparse_keys.update(shard_keys)
        keys = sorted(sparse_keys)
        for start in range(0, len(keys), MAX_PUSHED_VALUES):
            chunk = keys[start : start + MAX_PUSHED_VALUES]
            files = (
                shard.file
                for shard in find_overlapping_shards(sparse_shards, chunk, chunk)
            )
            scans.append(
                self._scan(files).filter(
                    _build_pushdown_predicate(self._keys[0], chunk)
                )
            )
        return union_all(scans or [self._scan([])])

    def _scan(self, files: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._path}/{file}" for file in files)
        )
