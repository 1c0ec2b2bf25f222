"""Exact top-k inner product search, using a pivot table to prune candidates.

Indexed vectors are partitioned into shards by their nearest pivots, and queries are partitioned into
blocks the same way. A task holds one (shard, block) pair, a *tile*, at a time, regardless of input size.

Each block is first searched against the shards in its own cell range, which gives every query a lower
bound on its k-th score. Other tiles are shuffled only if their pivot distance ranges allow such a score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm.kernels.arrays import flatten_values, list_column
from reelkin.llm.kernels.pivots import (
    NO_LOWER_BOUND,
    ROUNDING_TOLERANCE,
    Shard,
    choose_pivots,
    to_padded_matrix,
    pivot_cells,
    pivot_distances,
    squared_lengths,
)
from reelkin.llm.tasks import map_batches
from reelkin.operators.joins import lookup_join, spread
from reelkin.operators.ordering import number_rows, top_per_group
from reelkin.sources.outputs import publish, read_published
from reelkin.sources.scratch import materialize

# Per-tile limits on vector components and rows, applied to candidates and queries separately.
TILE_VALUES = 1 << 22
TILE_ROWS = 1 << 14

# A score that overflows 64 bits is clipped and flagged with an ``excess`` of 1 or -1.
_MATCHES = "query_id bigint, vec_id bigint, score bigint, excess bigint"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id, vector``, quantizing each component x of ``embedding`` to ``floor(scale * x)``.

    The integers are stored as doubles, which is exact at any magnitude. Rows are dropped only if they
    have a null id or vector, or a null or non-finite component. Other columns are ignored.
    """
    is_finite = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    scaled = f"transform(embedding, x -> double(x) * {scale})"
    return embeddings.filter(f"vec_id IS NOT NULL AND {is_finite}").selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform({scaled}, x -> rint(x) - int(rint(x) > x)) AS vector",
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return valid_vectors.groupBy("vec_id").agg(
        F.min(F.col("vector").cast("array<double>")).alias("vector")
    )


def _width(vectors: DataFrame) -> int:
    return vectors.agg(F.max(F.array_size("vector"))).first()[0] or 1


def _rows_per_tile(pivots: np.ndarray) -> int:
    return max(1, min(TILE_ROWS, TILE_VALUES // pivots.shape[1]))


def _assign_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Materialize vectors with ``distances``, squared ``norm``, ``cell`` and row number ``pos`` in cell order."""

    def compute_pivot_columns(ids: pa.Array, batch_vectors: pa.Array) -> list:
        matrix = to_padded_matrix(batch_vectors, pivots.shape[1])
        distance_matrix = pivot_distances(matrix, pivots)
        distances = list_column(
            distance_matrix.ravel(), np.arange(len(ids) + 1) * len(pivots)
        )
        return [
            ids,
            batch_vectors,
            distances,
            squared_lengths(matrix),
            pivot_cells(distance_matrix),
        ]

    # Truncate to the index dimension, since extra components cannot affect any score.
    truncated = vectors.select(
        "vec_id", F.slice("vector", 1, pivots.shape[1]).alias("vector")
    )
    schema = "vec_id bigint, vector array<double>, distances array<float>, norm double, cell bigint"
    return number_rows(
        map_batches(truncated, compute_pivot_columns, schema), ["cell", "vec_id"]
    )


def _assign_blocks(numbered: DataFrame, block_column: str, n_rows: int) -> DataFrame:
    return numbered.withColumn(block_column, F.expr(f"(pos - 1) div {n_rows}")).drop(
        "pos"
    )


def _compute_block_bounds(
    df: DataFrame, block_column: str, n_pivots: int, output_column: str
) -> DataFrame:
    """Return a struct per block with its cell range, distance range to each pivot and maximum ``norm``."""
    sort_key = F.struct("cell", "vec_id")
    distances = [F.col("distances")[i] for i in range(n_pivots)]
    bounds = F.struct(
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        F.array(*map(F.min, distances)).alias("lows"),
        F.array(*map(F.max, distances)).alias("highs"),
        F.max("norm").alias("norm"),
    )
    return df.groupBy(block_column).agg(bounds.alias(output_column))


def _tiles(
    table: DataFrame, queries: DataFrame, n_blocks: int, n_pivots: int
) -> DataFrame:
    """Return ``shard, block, is_home, remoteness`` for every tile.

    ``remoteness`` is a lower bound on ``d(q, x)^2 - |x|^2``. Only the shard and block bounds are
    materialized. Tiles are generated lazily, and most are filtered out within the same task.
    """
    shards = spread(
        materialize(_compute_block_bounds(table, "shard", n_pivots, "x")), "shard"
    )
    shards = shards.withColumn(
        "block", F.expr(f"explode(sequence(0L, {n_blocks - 1}))")
    )
    gaps = "zip_with(x.lows || q.lows, q.highs || x.highs, (low, high) -> double(low) - high)"
    max_gap = f"greatest(array_max({gaps}) - {ROUNDING_TOLERANCE}D * array_max(x.highs || q.highs), 0)"
    return lookup_join(
        shards,
        materialize(_compute_block_bounds(queries, "block", n_pivots, "q")),
        "block",
    ).selectExpr(
        *("shard", "block", "x.first <= q.last AND q.first <= x.last AS is_home"),
        f"pow({max_gap}, 2) - x.norm * (1 + {ROUNDING_TOLERANCE**2}D) AS remoteness",
    )


def _within_reach(tiles: DataFrame, queries: DataFrame) -> DataFrame:
    """Prune tiles in which no query can reach its score lower bound, ``floor``."""
    threshold = F.max(
        F.expr(f"norm * (1 + {ROUNDING_TOLERANCE**2}D) - 2D * floor")
    ).alias("reach")
    block_thresholds = materialize(queries.groupBy("block").agg(threshold))
    return materialize(
        lookup_join(tiles, block_thresholds, "block").filter("remoteness <= reach")
    )


def _to_numpy_arrays(
    table: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, vectors, distances = (
        table[name].combine_chunks() for name in ("vec_id", "vector", "distances")
    )
    return (
        ids.to_numpy(),
        to_padded_matrix(vectors, width),
        flatten_values(distances)[0].reshape(len(ids), -1),
    )


@dataclass(frozen=True)
class PivotIndex:
    """A search index whose materialized `table` holds every vector and its distances to the `pivots`.

    Input rows are ``vec_id, vector`` with integer components, as returned by `quantize`. Rows containing
    any null are ignored. Duplicate ids are deduplicated by keeping the smallest vector. Vectors of
    unequal length are compared as if padded with zeros.
    """

    pivots: np.ndarray
    table: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, n_pivots: int = 32, sample_rows: int = 2_048
    ) -> PivotIndex:
        """Index all `vectors`. Pivots are chosen from a sample of `sample_rows` and affect only speed."""
        vectors = materialize(_deduplicate_vectors(vectors))
        sample = (
            vectors.orderBy(F.xxhash64("vec_id")).limit(sample_rows).toArrow()["vector"]
        )
        matrix = to_padded_matrix(sample.combine_chunks(), _width(vectors))
        pivots = choose_pivots(matrix, n_pivots) if len(matrix) else np.zeros((1, 1))
        return cls(
            pivots,
            _assign_blocks(
                _assign_cells(vectors, pivots), "shard", _rows_per_tile(pivots)
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the index to a directory. An existing index stays in use until the write completes."""
        publish(spark, path, {"vectors": self.table}, {"pivots": self.pivots.tolist()})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PivotIndex:
        """Load an index written by `save`."""
        tables, settings = read_published(spark, path)
        return cls(np.array(settings["pivots"], np.float64), tables["vectors"])

    def search(self, queries: DataFrame, k: int, skip_own: bool = True) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for the exact top `k` inner products of each query.

        Ties go to the smaller ``vec_id``. With `skip_own`, the vector with the query's id is excluded.
        A query with fewer than `k` candidates returns one row per candidate, possibly none.
        Evaluating the result fails if one of its scores overflows 64 bits.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        queries = _assign_cells(_deduplicate_vectors(queries), self.pivots)
        n_queries = max(queries.count(), 1)
        tile_rows = _rows_per_tile(self.pivots)
        n_cores = queries.sparkSession.sparkContext.defaultParallelism
        n_shards = self.table.count() // tile_rows + 1
        n_blocks = math.ceil(max(n_queries / tile_rows, 2 * n_cores / n_shards))
        queries = _assign_blocks(queries, "block", math.ceil(n_queries / n_blocks))
        tiles = _tiles(self.table, queries, n_blocks, len(self.pivots))

        def select_top_k(matches: DataFrame) -> DataFrame:
            return top_per_group(
                matches, ["query_id"], [F.desc("excess"), F.desc("score"), "vec_id"], k
            )

        unbounded = queries.withColumn("floor", F.lit(NO_LOWER_BOUND))
        seeds = materialize(
            select_top_k(
                self._matches(
                    materialize(tiles.filter("is_home")), unbounded, k, skip_own
                )
            )
        )
        lower_bounds = seeds.filter(F.col("pos") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        bounded = queries.join(lower_bounds, "vec_id", "left")
        bounded = materialize(
            bounded.withColumn("floor", F.coalesce("floor", F.lit(NO_LOWER_BOUND)))
        )
        other_matches = self._matches(
            _within_reach(tiles.filter("NOT is_home"), bounded), bounded, k, skip_own
        )
        ranked = select_top_k(seeds.drop("pos").unionByName(other_matches))
        overflow_error = "raise_error(printf('The score of %d for %d does not fit 64 bits.', vec_id, query_id))"
        score = f"if(excess = 0, score, {overflow_error}) AS score"
        return ranked.selectExpr("query_id", "int(pos) AS rank", "vec_id", score)

    def _matches(
        self, tiles: DataFrame, queries: DataFrame, k: int, skip_own: bool
    ) -> DataFrame:
        """Search each of the materialized `tiles` for every query's top `k` matches scoring at least ``floor``."""
        width = self.pivots.shape[1]

        def search_tile(candidates: pa.Table, block: pa.Table) -> pa.Table:
            shard = Shard(*_to_numpy_arrays(candidates, width))
            results = []
            for query_id, vector, distances, floor in zip(
                *_to_numpy_arrays(block, width), block["floor"].to_pylist()
            ):
                matches = shard.search(
                    vector, distances, k, query_id if skip_own else None, floor
                )
                results.append(
                    (np.full(len(matches.ids), query_id), matches.ids, matches.scores)
                )
            query_ids, ids, exact_scores = map(np.concatenate, zip(*results))
            scores = exact_scores.clip(NO_LOWER_BOUND, ~NO_LOWER_BOUND)
            columns = [
                query_ids,
                ids,
                scores.astype(np.int64),
                np.sign(exact_scores - scores).astype(np.int64),
            ]
            return pa.table(columns, ["query_id", "vec_id", "score", "excess"])

        n_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_partitions, tile_keys = max(1, min(n_partitions, tiles.count())), [
            "shard",
            "block",
        ]
        shards, blocks = (
            lookup_join(df, tiles.select(tile_keys), join_key)
            .repartition(n_partitions, *tile_keys)
            .groupBy(tile_keys)
            for df, join_key in zip((self.table, queries), tile_keys)
        )
        return shards.cogroup(blocks).applyInArrow(search_tile, _MATCHES)
