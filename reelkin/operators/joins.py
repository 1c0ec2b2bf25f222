"""Skew-aware equi-joins and per-key partitioning.

All operations return exactly the same result as their plain equivalents. Sampling is only used to
detect hot keys and decide how to distribute the work.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from reelkin.defaults import SEED
from reelkin.sources import filesystem
from reelkin.sources.scratch import materialize

# Broadcast thresholds: compressed size on disk and uncompressed size in memory.
BROADCAST_BYTES = 10 << 20
EXPANDED_BYTES = 64 << 20

# Maximum number of salts for a hot key whose lookup rows are too large to broadcast.
MAX_SALTS = 256

# Keys with more rows than this bypass the shuffle, up to MAX_HOT_KEYS keys.
# Any key beyond that limit holds less than 1 / MAX_HOT_KEYS of the table.
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1_000

# Approximate maximum number of rows per key that a task joins from each side.
TILE_ROWS = 1_000

# Approximate maximum number of narrow rows a task can sort or group without spilling.
TASK_ROWS = 2_000_000

# Sampling fraction used to estimate key frequencies.
PROFILE_SHARE = 0.02


def choose_partition_count(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, capped at one per core for small file inputs."""
    spark = rows.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_cores = spark.sparkContext.defaultParallelism
    return (
        n_cores if n_cores < n_partitions and _small_file_bytes(rows) else n_partitions
    )


def spread(rows: DataFrame, *keys: str | Column, growth: int = 1) -> DataFrame:
    """Hash-partition rows into a fixed number of partitions before a compute-heavy step on small data.

    Spark sizes partitions by bytes and would otherwise run such a step in very few tasks. For steps
    that increase the row count, `growth` multiplies the partition count to keep partition sizes stable.
    """
    return rows.repartition(choose_partition_count(rows) * growth, *keys)


def choose_growth_factor(rows: DataFrame, n_rows: int) -> int:
    """Return the `growth` for `spread` that splits `n_rows` into at most about `TASK_ROWS` per task."""
    return max(math.ceil(n_rows / TASK_ROWS / choose_partition_count(rows)), 1)


def _small_file_bytes(table: DataFrame) -> int:
    """Return the total input file size of `table`, or 0 if it exceeds `BROADCAST_BYTES`."""
    total = 0
    for size in filesystem.input_file_sizes(table):
        total += size
        if total > BROADCAST_BYTES:
            return 0
    return total


def _estimate_value_bytes(value: Column, kind: DataType) -> Column | int:
    """Estimate a value's in-memory size in bytes. Fixed-width types return a constant."""
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            8,
        )
    if isinstance(kind, (StringType, BinaryType)):
        return 16 + F.coalesce(F.octet_length(value), F.lit(0)).cast("long")
    if isinstance(kind, ArrayType):
        if isinstance(
            item_bytes := _estimate_value_bytes(value[0], kind.elementType), int
        ):
            return 16 + item_bytes * F.coalesce(F.array_size(value), F.lit(0)).cast(
                "long"
            )
        overhead = F.lit(16).cast("long")
        total = F.aggregate(
            value,
            overhead,
            lambda acc, item: acc + _estimate_value_bytes(item, kind.elementType),
        )
        return F.coalesce(total, overhead)
    return 8


def _fits_memory(table: DataFrame, most_rows: int | None = None) -> bool:
    """Check whether `table` fits in `EXPANDED_BYTES`, skipping the scan if the `most_rows` bound guarantees it."""
    row_bytes = _estimate_value_bytes(F.struct("*"), table.schema)
    if (
        isinstance(row_bytes, int)
        and most_rows
        and most_rows * row_bytes <= EXPANDED_BYTES
    ):
        return True
    return (table.select(F.sum(F.lit(row_bytes))).first()[0] or 0) <= EXPANDED_BYTES


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether `table` is file-backed and within both `BROADCAST_BYTES` and `EXPANDED_BYTES`.

    Assumes mostly distinct rows: each takes at least one byte on disk, so file size bounds the row count.
    """
    file_bytes = _small_file_bytes(table)
    return file_bytes > 0 and _fits_memory(table, most_rows=file_bytes)


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _estimate_rows_per_key(
    rows: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    sample = rows.select(keys).sample(PROFILE_SHARE, seed=SEED).dropna()
    return sample.groupBy(keys).agg((F.count("*") / PROFILE_SHARE).alias(output_col))


def _find_hot_keys(rows: DataFrame) -> DataFrame:
    """Materialize up to `MAX_HOT_KEYS` keys that are too frequent for one task. All columns form the key."""
    hot_keys = _estimate_rows_per_key(rows, rows.columns, "_rows").filter(
        f"_rows > {HOT_KEY_ROWS}"
    )
    return materialize(
        hot_keys.orderBy(F.desc("_rows")).limit(MAX_HOT_KEYS).drop("_rows")
    )


@dataclass(frozen=True)
class SkewAwareLayout:
    """Rows split by key frequency: `usual` is partitioned by key, and `hot` keeps its input partitioning.

    Grouping by the key needs no further shuffle for regular keys, while hot keys are partially
    aggregated by every task that holds their rows.
    """

    key: str
    usual: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, key: str, growth: int = 1) -> SkewAwareLayout:
        """Build the layout for a materialized table. `growth` is passed to `spread`."""
        hot_keys = _find_hot_keys(rows.select(key))
        if hot_keys.isEmpty():
            return cls(key, spread(rows, key, growth=growth), None)
        regular, hot = (
            rows.join(F.broadcast(hot_keys), key, how)
            for how in ("left_anti", "left_semi")
        )
        return cls(key, spread(regular, key, growth=growth), hot)

    @property
    def rows(self) -> DataFrame:
        return self.usual if self.hot is None else self.usual.unionByName(self.hot)

    def map(
        self, func: Callable[[DataFrame], DataFrame], hot_func: Callable | None = None
    ) -> SkewAwareLayout:
        """Apply a per-key transformation, using `hot_func` instead for hot keys if provided."""
        hot = None if self.hot is None else (hot_func or func)(self.hot)
        return SkewAwareLayout(self.key, func(self.usual), hot)

    def with_totals(self, **aggregates: Column) -> DataFrame:
        """Return all rows with the given per-key aggregates added as columns."""
        key_window = Window.partitionBy(self.key)

        def join_aggregates(hot: DataFrame) -> DataFrame:
            per_key = hot.groupBy(self.key).agg(
                *(expr.alias(name) for name, expr in aggregates.items())
            )
            return hot.join(F.broadcast(materialize(per_key)), self.key)

        window_exprs = {
            name: expr.over(key_window) for name, expr in aggregates.items()
        }
        return self.map(
            lambda regular: regular.withColumns(window_exprs), join_aggregates
        ).rows


@contextmanager
def clustered_by(rows: DataFrame, key: str) -> Iterator[SkewAwareLayout]:
    """Cache the `SkewAwareLayout` of a materialized table for loops that group by `key` on every iteration."""
    cached = SkewAwareLayout.of(rows, key).map(
        lambda df: df.sortWithinPartitions(key).persist()
    )
    try:
        yield cached
    finally:
        cached.map(lambda df: df.unpersist())


def _join_hot_keys(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join hot-key rows with a broadcast join if `lookup` fits in memory, or a salted join otherwise."""
    lookup = materialize(lookup)
    if _fits_memory(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    n_salts = min(
        MAX_SALTS, 4 * int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    salt = F.pmod(F.hash(F.spark_partition_id(), F.struct("*")), F.lit(n_salts))
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return (
        facts.withColumn("_salt", salt)
        .join(salted_lookup.hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join `facts`, whose keys may be heavily skewed, to a table with a bounded number of rows per key.

    `lookup` should be materialized (see `materialize`), optionally projected or filtered, because its
    file size determines the join strategy. Small tables are broadcast; others use `skew_aware_join`.

    `how` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If `facts` is expensive to compute,
    pass a cheaper table with a subset of the join keys as `skewed_like` for hot-key detection.
    """
    keys = _as_list(on)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    return skew_aware_join(facts, lookup, keys, how, skewed_like)


def skew_aware_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join as in `lookup_join` when `lookup` is too large to broadcast or grows as fast as `facts`.

    Rows with hot or null keys bypass the shuffle on the join key. Hot-key rows are joined
    separately, against only their matching lookup rows.
    """
    keys = _as_list(on)
    hot_keys = _find_hot_keys(
        facts.select(keys) if skewed_like is None else skewed_like
    )
    non_null_facts = facts.dropna(subset=keys)
    # Force a sort-merge join so the planner does not auto-broadcast small files that are too large in memory.
    merge_lookup = lookup.hint("merge") if _small_file_bytes(lookup) else lookup
    if hot_keys.isEmpty():
        joined = non_null_facts.join(merge_lookup, keys, how)
    else:
        hot_facts, hot_lookup = (
            df.join(F.broadcast(hot_keys), hot_keys.columns, "left_semi")
            for df in (non_null_facts, lookup)
        )
        regular = non_null_facts.join(
            F.broadcast(hot_keys), hot_keys.columns, "left_anti"
        )
        joined = regular.join(merge_lookup, keys, how).unionByName(
            _join_hot_keys(hot_facts, hot_lookup, keys, how)
        )
    if how in ("left", "left_anti"):
        null_key_facts = facts.filter(" OR ".join(f"`{key}` IS NULL" for key in keys))
        joined = joined.unionByName(null_key_facts, allowMissingColumns=True)
    return joined


def with_suffix(rows: DataFrame, suffix: int, *shared_cols: str) -> DataFrame:
    """Append `suffix` to every column name except `shared_cols`, to prepare one side of a self-join."""
    return rows.toDF(
        *(name if name in shared_cols else f"{name}{suffix}" for name in rows.columns)
    )


def attach_to_pairs(
    pairs: DataFrame, table: DataFrame, key: str = "user_id", side: str = "user"
) -> DataFrame:
    """Join both members of each pair to a materialized table that has one row per `key`.

    The member columns are `side` + 1 and `side` + 2, and the table's other columns are added
    with the same suffixes. Pairs are dropped if either member is missing from the table.
    """
    member_cols = [f"{side}1", f"{side}2"]
    if not fits_broadcast(table):
        pairs = materialize(pairs)
        member_keys = pairs.select(
            F.explode(F.array(*member_cols)).alias(key)
        ).distinct()
        table = materialize(table.join(materialize(member_keys), key, "left_semi"))
    enriched = pairs
    for suffix, member_col in enumerate(member_cols, start=1):
        lookup = with_suffix(table, suffix, key).withColumnRenamed(key, member_col)
        enriched = lookup_join(
            enriched, lookup, member_col, skewed_like=pairs.select(member_col)
        )
    return enriched


def plan_tile_grids(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Materialize the tile grid dimensions for keys estimated to exceed `TILE_ROWS` rows on either side."""
    keys = _as_list(on)
    key_counts = _estimate_rows_per_key(left, keys, "_left").unionByName(
        _estimate_rows_per_key(right, keys, "_right"), allowMissingColumns=True
    )
    return materialize(
        key_counts.filter(F.greatest("_left", "_right") > TILE_ROWS)
        .groupBy(keys)
        .agg(
            *(
                F.ceil(F.max(side) / TILE_ROWS).alias(side)
                for side in ("_left", "_right")
            )
        )
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    grids: DataFrame | None = None,
) -> DataFrame:
    """Inner-join on keys that may be skewed on both sides, such as index buckets.

    Each hot key is split into a grid of tiles. Each left row is replicated across one grid row and each
    right row across one grid column, so every match is produced once and no task gets the entire key.
    Unless `grids` is provided, `plan_tile_grids` scans both sides an extra time to find the hot keys.
    """
    keys = _as_list(on)
    if grids is None:
        grids = plan_tile_grids(left, right, keys)

    def assign_tiles(rows: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_grid = lookup_join(rows, grids, keys, "left").fillna(
            1, [salt_col, replica_col]
        )
        salted = with_grid.withColumn(
            salt_col, F.pmod(F.xxhash64(*rows.columns), F.col(salt_col))
        )
        return salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )

    join_keys = keys
    if not grids.isEmpty():
        left = assign_tiles(left, "_left", "_right")
        right = assign_tiles(right, "_right", "_left")
        join_keys = [*keys, "_left", "_right"]
    # The planner underestimates the size of exploded rows, so prevent it from choosing a broadcast join.
    return (
        spread(left, *join_keys)
        .join(spread(right, *join_keys).hint("merge"), join_keys)
        .drop("_left", "_right")
    )


def tiled_self_join(
    rows: DataFrame, on: str | Sequence[str], grids: DataFrame
) -> DataFrame:
    """Self-join `rows` as in `tiled_join`, adding the suffixes 1 and 2 to non-key columns.

    Only the hot keys in `grids` are shuffled once per side; all other keys need a single shuffle.
    """
    keys = _as_list(on)

    def pair_within_groups(df: DataFrame) -> DataFrame:
        value_cols = df.drop(*keys).columns
        by_key = spread(df.dropna(subset=keys), *keys).groupBy(keys)
        pairs = by_key.agg(F.collect_list(F.struct(*value_cols)).alias("_rows"))
        for suffix in (1, 2):
            pairs = pairs.select(
                "*",
                F.inline("_rows").alias(*(f"{name}{suffix}" for name in value_cols)),
            )
        return pairs.drop("_rows")

    if grids.isEmpty():
        return pair_within_groups(rows)
    regular, hot = (
        lookup_join(rows, grids, keys, how) for how in ("left_anti", "left_semi")
    )
    hot_pairs = tiled_join(
        with_suffix(hot, 1, *keys), with_suffix(hot, 2, *keys), keys, grids
    )
    return pair_within_groups(regular).unionByName(hot_pairs)
