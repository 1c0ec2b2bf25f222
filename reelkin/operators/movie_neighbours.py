"""Movie similarity by audience overlap, and item-based recommendations."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.defaults import MIN_ACTIVITY, SMALL_TOP_K
from reelkin.functions import kernels
from reelkin.functions.similarity import jaccard
from reelkin.functions.statistics import desc_rounded
from reelkin.operators.joins import (
    SkewAwareLayout,
    attach_to_pairs,
    lookup_join,
    spread,
)
from reelkin.operators.ordering import number_rows, top_per_group
from reelkin.operators.pairs import symmetrize_pairs
from reelkin.operators.ratings import count_rows_by_key
from reelkin.sources.scratch import materialize

# Maximum tile width in movies. Each task holds TILE_MOVIES ** 2 counts of 32 bits each.
TILE_MOVIES = 4_096

# Tiles with more links than this are sharded by user across multiple tasks.
SHARD_LINKS = 20_000_000

# Per-shard tile rows are summed in row ranges, each holding roughly this many tiles' worth of data.
SUMMED_TILES = 4

# Maximum number of movies whose audience sizes are sent to every task to prune cells during aggregation.
MAX_THINNED_MOVIES = 1_000_000

_ROW_SCHEMA = "block1 int, block2 int, slot1 int, counts binary"
_CELL_SCHEMA = "block1 int, block2 int, slot1 int, slot2 int, n_common int"


def nearest_movies(
    links: DataFrame, k: int = SMALL_TOP_K, min_common: int = MIN_ACTIVITY
) -> DataFrame:
    """Return each movie's `k` nearest neighbours by audience as ``movie_id, neighbour_id, n_common, jaccard, pos``.

    Neighbours share at least `min_common` users. `links` must be materialized and distinct. Exact
    co-occurrence counts come from a tiled product of the user-by-movie matrix with itself: movies
    are assigned to blocks, and each task computes the tile for one block pair and one user shard.
    A user's movie pairs are never expanded into rows, and task memory does not depend on user
    activity or movie popularity.
    """
    audiences = count_rows_by_key(links, "movie_id", "audience").filter(
        f"audience >= {min_common}"
    )
    movies = number_rows(audiences, [F.desc("audience"), "movie_id"], "number")
    n_movies, n_links = movies.selectExpr(
        "count(*)", "coalesce(sum(audience), 0)"
    ).first()
    n_blocks = max(math.ceil(n_movies / TILE_MOVIES), 1)
    n_shards = max(math.ceil(2 * n_links / n_blocks / SHARD_LINKS), 1)
    width = max(math.ceil(n_movies / n_blocks), 1)

    audience_sizes = None
    if n_movies <= MAX_THINNED_MOVIES:
        audience_sizes = (
            movies.select("number", "audience")
            .toArrow()
            .sort_by("number")["audience"]
            .to_numpy()
        )
        audience_sizes = np.resize(audience_sizes, (width, n_blocks))

    def sum_and_prune(tile_rows):
        # Keep k + 1 to account for the movie matching itself.
        for cells in kernels.sum_tile_counts(tile_rows, width, min_common):
            yield (
                cells
                if audience_sizes is None
                else kernels.filter_top_k_cells(cells, audience_sizes, k + 1)
            )

    inputs = _build_tile_inputs(links, movies, n_blocks, n_shards)
    count_tile = partial(kernels.count_tile, width=width)
    if n_shards == 1:
        cells = inputs.mapInArrow(
            lambda batches: sum_and_prune(count_tile(batches)), _CELL_SCHEMA
        )
    else:
        row_range = F.expr(f"slot1 div {math.ceil(SUMMED_TILES * width / n_shards)}")
        tile_rows = spread(
            inputs.mapInArrow(count_tile, _ROW_SCHEMA), "block1", "block2", row_range
        )
        cells = tile_rows.sortWithinPartitions("block1", "block2").mapInArrow(
            sum_and_prune, _CELL_SCHEMA
        )
    pairs = cells.filter("block1 < block2 OR slot1 < slot2").selectExpr(
        f"bigint(slot1) * {n_blocks} + block1 + 1 AS number1",
        f"bigint(slot2) * {n_blocks} + block2 + 1 AS number2",
        "bigint(n_common) AS n_common",
    )
    scored = attach_to_pairs(pairs, movies, "number", "number").select(
        "movie_id1",
        "movie_id2",
        "n_common",
        jaccard("n_common", "audience1", "audience2").alias("jaccard"),
    )
    directed = symmetrize_pairs(scored, "movie_id", ["movie_id", "neighbour_id"])
    return top_per_group(directed, ["movie_id"], [F.desc("jaccard"), "neighbour_id"], k)


def _build_tile_inputs(
    links: DataFrame, movies: DataFrame, n_blocks: int, n_shards: int
) -> DataFrame:
    """Collect each user's movie slots for every block pair they appear in, with one partition per tile and shard."""
    movie_slots = movies.selectExpr(
        "movie_id",
        f"int((number - 1) % {n_blocks}) AS block",
        f"int((number - 1) div {n_blocks}) AS slot",
    )
    tile_id = "int(block2 * (block2 + 1) div 2 + block1)"
    partition_id = F.expr(f"{tile_id} * {n_shards} + pmod(hash(user_id), {n_shards})")

    def collect_slots(rows: DataFrame) -> DataFrame:
        by_block = lookup_join(rows, movie_slots, "movie_id").groupBy(
            "user_id", "block"
        )
        return by_block.agg(F.collect_list("slot").alias("slots"))

    def pair_within_groups(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy("user_id")
            .agg(F.expr("collect_list(struct(block, slots)) AS strips"))
            .selectExpr("*", "inline(strips) AS (block1, slots1)")
            .selectExpr(
                "user_id", "block1", "slots1", "inline(strips) AS (block2, slots2)"
            )
            .filter("block1 <= block2")
        )

    def pair_across_tasks(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("other", F.expr(f"explode(sequence(0, {n_blocks - 1}))"))
            .withColumns(
                {
                    "block1": F.least("block", "other"),
                    "block2": F.greatest("block", "other"),
                }
            )
            .groupBy("user_id", "block1", "block2")
            .agg(
                *(
                    F.expr(f"max(if(block = block{n}, slots, NULL)) AS slots{n}")
                    for n in (1, 2)
                )
            )
            .dropna()
        )

    block_pairs = (
        SkewAwareLayout.of(links, "user_id")
        .map(collect_slots)
        .map(pair_within_groups, pair_across_tasks)
        .rows
    )
    n_partitions = n_blocks * (n_blocks + 1) // 2 * n_shards
    return block_pairs.repartitionById(n_partitions, partition_id).select(
        "block1", "block2", "slots1", "slots2"
    )


def recommend_from_movies(
    links: DataFrame, neighbours: DataFrame, k: int = SMALL_TOP_K
) -> DataFrame:
    """Return each user's top `k` unseen movies by summed similarity as ``user_id, movie_id, score, pos``.

    Each row of the materialized `links` also emits a null similarity for its own movie to mark it as seen.
    Scoring therefore stays partition-local for all but hot users, avoiding a shuffle of the candidates.
    """
    neighbour_lists = materialize(
        neighbours.groupBy("movie_id").agg(
            F.expr("collect_list(struct(neighbour_id, jaccard)) AS votes")
        )
    )
    seen_marker = "array(struct(movie_id AS neighbour_id, double(NULL) AS jaccard))"

    def rank_unseen_movies(user_links: DataFrame) -> DataFrame:
        scores = (
            lookup_join(user_links, neighbour_lists, "movie_id", "left")
            .sortWithinPartitions("user_id")
            .selectExpr(
                "user_id",
                f"inline(coalesce(concat(votes, {seen_marker}), {seen_marker}))",
            )
            .groupBy("user_id", F.col("neighbour_id").alias("movie_id"))
            .agg(
                F.sum("jaccard").alias("score"),
                F.expr("bool_or(jaccard IS NULL) AS seen"),
            )
            .filter("NOT seen")
            .drop("seen")
        )
        return top_per_group(
            scores, ["user_id"], [desc_rounded("score"), "movie_id"], k
        )

    return (
        SkewAwareLayout.of(links, "user_id", growth=SMALL_TOP_K)
        .map(rank_unseen_movies)
        .rows
    )
