"""Exact top-k search by dot product, without a cross join of queries and movies."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StructType

from reelkin.functions import kernels
from reelkin.functions.vectors import dot
from reelkin.operators.joins import spread
from reelkin.operators.ordering import collect_ordered_list, top_per_group
from reelkin.sources.scratch import materialize

# Maximum number of movie vector elements to broadcast or hold in one task.
BLOCK_VALUES = 8_000_000

# Number of queries that a task scores against one block when there are multiple blocks.
SHARD_QUERIES = 20_000


def top_k_by_dot_product(
    queries: DataFrame,
    movies: DataFrame,
    k: int,
    decimals: int | None = None,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return the `k` ``movie_ids`` with the highest dot product for each query, and their ``scores``.

    `queries` has a ``vector`` and key columns, which are passed through. `movies` is a materialized
    table of ``movie_id, vector``. Ties, after rounding to `decimals` places if given, are broken by
    lowest id. To exclude a few movies, add an ``excluded`` array to the query. To exclude any number,
    pass them instead as rows of `seen`, with the key columns and ``movie_id``.

    If all movies fit in one block, they are broadcast. Otherwise one block of the largest-norm vectors
    is broadcast, which resolves every query whose top k cannot include a smaller-norm vector. The
    remaining queries are sharded, and each shard is scored against each block of smaller-norm vectors,
    emitting only the candidates that can still enter the top k.
    """
    keys = [name for name in queries.columns if name not in ("vector", "excluded")]
    schema = (
        StructType([queries.schema[name] for name in keys])
        .add("movie_ids", ArrayType(LongType()))
        .add("scores", ArrayType(queries.schema["vector"].dataType.elementType))
    )
    n_values = movies.selectExpr("coalesce(sum(size(vector)), 0)").first()[0]
    if n_values == 0:
        return queries.selectExpr(
            *keys, "array() AS movie_ids", "array() AS scores"
        ).to(schema)
    if n_values <= BLOCK_VALUES:
        return _search_exhaustive(
            _with_excluded(queries, seen, keys), movies, schema, k, decimals
        )

    norm = F.sqrt(dot("vector", "vector"))
    threshold = _block_norm_threshold(movies)
    resolved, remaining = _search_largest_norms(
        queries, movies.where(norm > threshold), threshold, seen, schema, k, decimals
    )
    if remaining.isEmpty():
        return resolved
    seen = (
        None if seen is None else seen.join(remaining.select(keys), keys, "left_semi")
    )
    low_norm_movies = movies.where(norm <= threshold)
    n_blocks = math.ceil(n_values / BLOCK_VALUES)
    return resolved.unionByName(
        _search_in_blocks(
            remaining, low_norm_movies, seen, n_blocks, schema, k, decimals
        )
    )


def _block_norm_threshold(movies: DataFrame) -> float:
    """Return a norm threshold such that the vectors above it fit in one block."""
    vectors_per_block = BLOCK_VALUES // len(movies.first().vector)
    norms = movies.select(F.sqrt(dot("vector", "vector")).alias("length"))
    return (
        norms.orderBy(F.desc("length"))
        .limit(vectors_per_block + 1)
        .agg(F.min("length"))
        .first()[0]
    )


def _search_largest_norms(
    queries: DataFrame,
    high_norm_movies: DataFrame,
    threshold: float,
    seen: DataFrame | None,
    schema: StructType,
    k: int,
    decimals: int | None,
) -> tuple[DataFrame, DataFrame]:
    """Search the movies whose vector norm exceeds `threshold`.

    Returns the final results of the resolved queries, and the remaining queries with their partial results.
    """
    if high_norm_movies.isEmpty():
        empty_lists = {
            field.name: F.array().cast(field.dataType) for field in schema.fields[-2:]
        }
        return queries.sparkSession.createDataFrame([], schema), materialize(
            queries.withColumns(empty_lists)
        )

    packed_queries = _with_excluded(
        queries.withColumn("_query", F.struct("*")), seen, schema.names[:-2]
    )
    extended_schema = StructType(
        [*schema.fields[:-2], packed_queries.schema["_query"], *schema.fields[-2:]]
    )
    upper_bound = (
        F.sqrt(dot("_query.vector", "_query.vector"))
        * threshold
        * kernels.LENGTH_MARGIN
    )
    tolerance = (
        float(np.finfo(np.float32).tiny) if decimals is None else 10.0**-decimals
    )
    is_unresolved = (F.size("scores") < k) | (
        F.array_min("scores") <= upper_bound + tolerance
    )
    results = _search_exhaustive(
        packed_queries, high_norm_movies, extended_schema, k, decimals
    )
    results = materialize(
        results.withColumn("_query", F.when(is_unresolved, F.col("_query")))
    )
    remaining = results.where("_query IS NOT NULL").select(
        "_query.*", "movie_ids", "scores"
    )
    return results.where("_query IS NULL").drop("_query"), remaining


def _search_exhaustive(
    queries: DataFrame,
    movies: DataFrame,
    schema: StructType,
    k: int,
    decimals: int | None,
) -> DataFrame:
    norm_buckets = kernels.bucket_by_norm(
        *movies.select("movie_id", "vector").toArrow().columns
    )
    broadcast_buckets = movies.sparkSession.sparkContext.broadcast(norm_buckets)

    def score_batches(batches):
        for batch in batches:
            yield kernels.score_top_k_movies(
                batch, broadcast_buckets.value, k, decimals
            )

    return spread(queries, *schema.names[:-2]).mapInArrow(score_batches, schema)


def _with_excluded(
    queries: DataFrame, seen: DataFrame | None, keys: list[str]
) -> DataFrame:
    if seen is not None:
        excluded = seen.groupBy(keys).agg(F.collect_list("movie_id").alias("excluded"))
        return queries.join(excluded, keys, "left")
    if "excluded" in queries.columns:
        return queries
    return queries.withColumn("excluded", F.lit(None).cast("array<bigint>"))


def _search_in_blocks(
    queries: DataFrame,
    movies: DataFrame,
    seen: DataFrame | None,
    n_blocks: int,
    schema: StructType,
    k: int,
    decimals: int | None,
) -> DataFrame:
    keys = schema.names[:-2]
    n_shards = max(math.ceil(queries.count() / SHARD_QUERIES), 1)
    with_min_score = queries.withColumn(
        "_floor", F.when(F.size("scores") == k, F.array_min("scores"))
    )
    query_shards = with_min_score.drop("movie_ids", "scores").withColumn(
        "_shard", F.pmod(F.hash(*keys), n_shards)
    )
    query_shards = query_shards.withColumn(
        "_block", F.expr(f"explode(sequence(0, {n_blocks - 1}))")
    )
    block_id = F.expr(f"pmod(hash(movie_id), {n_blocks})")
    seen = None if seen is None else seen.withColumn("_block", block_id)
    query_shards = _with_excluded(query_shards, seen, [*keys, "_block"])
    movie_blocks = movies.selectExpr(
        "movie_id", "vector", f"explode(sequence(0, {n_shards - 1})) AS _shard"
    )
    movie_blocks = movie_blocks.withColumn("_block", block_id)
    empty_table = to_arrow_schema(schema).empty_table()

    def score_block(shard, block):
        if shard.num_rows == 0 or block.num_rows == 0:
            return empty_table
        norm_buckets = kernels.bucket_by_norm(block["movie_id"], block["vector"])
        batches = shard.drop_columns(["_shard", "_block"]).to_batches()
        results = (
            kernels.score_top_k_movies(batch, norm_buckets, k, decimals)
            for batch in batches
        )
        return pa.Table.from_batches(results)

    group_keys = ["_shard", "_block"]
    candidates = (
        query_shards.groupBy(group_keys)
        .cogroup(movie_blocks.groupBy(group_keys))
        .applyInArrow(score_block, schema)
    )
    candidates = candidates.where("size(scores) > 0").unionByName(
        queries.select(schema.names)
    )
    entries = candidates.selectExpr(
        *keys, "inline_outer(arrays_zip(movie_ids, scores)) AS (id, score)"
    )
    score = F.col("score") if decimals is None else F.round("score", decimals)
    top_k = top_per_group(entries, keys, [score.desc(), "id"], k).groupBy(keys)
    ids, scores = (
        F.array_compact(collect_ordered_list(name)) for name in ("id", "score")
    )
    return top_k.agg(ids.alias("movie_ids"), scores.alias("scores"))


def explode_ranked_lists(
    lists: DataFrame, movie: str = "movie_id", score: str = "score"
) -> DataFrame:
    """Explode ``movie_ids, scores`` into one row per entry, with the given column names and a 1-based ``pos``."""
    keys = [name for name in lists.columns if name not in ("movie_ids", "scores")]
    entries = lists.selectExpr(
        *keys, "posexplode(arrays_zip(movie_ids, scores)) AS (index, entry)"
    )
    return entries.selectExpr(
        *keys,
        f"entry.movie_ids AS {movie}",
        f"entry.scores AS {score}",
        "bigint(index + 1) AS pos",
    )


def collect_ranked_lists(ranked: DataFrame) -> DataFrame:
    """Aggregate top-k rows ``user_id, movie_id, score, pos`` into ``user_id, movie_ids, scores``."""
    return ranked.groupBy("user_id").agg(
        collect_ordered_list("movie_id").alias("movie_ids"),
        collect_ordered_list("score").alias("scores"),
    )
