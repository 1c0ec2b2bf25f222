"""Leader clustering: large clusters (``crowd``) of near-duplicate sets similar to one leader set.

Sets in a cluster share dozens of join keys, so a join would emit each of their pairs dozens of
times. Intra-cluster pairs are therefore excluded from the join and compared once, in dense tiles,
or skipped if only connectivity matters. Cluster assignment affects the cost, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.functions import kernels
from reelkin.operators.joins import (
    attach_to_pairs,
    lookup_join,
    spread,
    tiled_join,
    with_suffix,
)
from reelkin.operators.ordering import collect_ordered_list
from reelkin.operators.ratings import count_rows_by_key
from reelkin.sources.scratch import materialize

# Minimum cluster size. Smaller clusters are cheap enough for the regular join.
MIN_CROWD = 200

# Approximate maximum number of sets along one side of a tile.
CHUNK_SETS = 1_000


class LeaderClusters:
    """Clusters built from candidate pairs of a ``group_id`` and a similar ``leader``.

    Each set is assigned to its candidate leader with the lowest id. `members` is materialized, with
    ``group_id``, the assigned leader as ``crowd``, and ``crowd_size``.
    """

    def __init__(self, candidate_leaders: DataFrame):
        assignments = materialize(
            candidate_leaders.groupBy("group_id").agg(F.min("leader").alias("crowd"))
        )
        sizes = count_rows_by_key(assignments, "crowd", "crowd_size").filter(
            f"crowd_size >= {MIN_CROWD}"
        )
        self.members = materialize(
            lookup_join(assignments, materialize(sizes), "crowd")
        )

    def outside_matches(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join two tables of ``key, group_id`` on the key, excluding intra-cluster pairs.

        The other columns get the suffixes 1 and 2. A key's ``owner`` is the cluster with the most
        right rows for it. The owner's left rows are rekeyed to the key's bitwise complement, which
        only matches right rows from outside that cluster.
        """
        assignments = self.members.select("group_id", "crowd")
        counts = (
            lookup_join(right, assignments, "group_id").groupBy("key", "crowd").count()
        )
        owners = materialize(
            counts.groupBy("key").agg(F.max_by("crowd", "count").alias("owner"))
        )

        def rekey(df: DataFrame, key_expr: str) -> DataFrame:
            joined = lookup_join(
                lookup_join(df, assignments, "group_id", "left"), owners, "key", "left"
            )
            return joined.withColumn("key", F.expr(key_expr)).drop("owner")

        left = rekey(left, "if(crowd = owner, ~key, key)")
        right = rekey(
            right,
            "explode(if(owner IS NULL OR crowd = owner, array(key), array(key, ~key)))",
        )
        matches = tiled_join(
            with_suffix(left, 1, "key"), with_suffix(right, 2, "key"), "key"
        )
        return matches.filter("(crowd1 = crowd2) IS NOT TRUE")

    def inside_pairs(
        self,
        groups: DataFrame,
        ratio: Fraction,
        labels: Sequence[str],
        only: str,
        best: int | None,
    ) -> DataFrame:
        """Return ``group1, group2, n_common`` for the similar intra-cluster pairs that `SetJoin` requests."""
        return self._tiles(groups, labels, only).mapInArrow(
            partial(kernels.compare_chunks, ratio=ratio, best=best),
            "group1 bigint, group2 bigint, n_common bigint",
        )

    def inside_votes(
        self,
        groups: DataFrame,
        ratio: Fraction,
        labels: Sequence[str],
        only: str,
        weight: str,
    ) -> DataFrame:
        """Return the contribution of intra-cluster pairs to `SetJoin.votes`, pre-aggregated per tile."""
        return self._tiles(groups, labels, only, weights=weight).mapInArrow(
            partial(kernels.vote_in_chunks, ratio=ratio),
            "group_id bigint, movie_id bigint, votes bigint, jaccard double",
        )

    def _tiles(
        self, groups: DataFrame, labels: Sequence[str], only: str, **array_cols: str
    ) -> DataFrame:
        """Return each cluster's chunk pairs, with ``ids``, ``sets`` and any `array_cols` (alias=column)."""
        array_cols |= {"ids": "group_id", "sets": "movie_ids"}
        chunk = F.expr(f"pmod(xxhash64(group_id), ceil(crowd_size / {CHUNK_SETS}))")
        chunks = materialize(
            groups.join(self.members, "group_id")
            .groupBy("crowd", *labels, chunk)
            .agg(
                F.min("group_id").alias("chunk"),
                *(
                    collect_ordered_list(column, by="group_id").alias(name)
                    for name, column in array_cols.items()
                ),
            )
        )
        chunk_keys = chunks.select("crowd", "chunk", *labels)
        tiles = tiled_join(
            with_suffix(chunk_keys, 1, "crowd"),
            with_suffix(chunk_keys, 2, "crowd"),
            "crowd",
        )
        tiles = spread(
            tiles.filter("chunk1 <= chunk2").filter(only), "chunk1", "chunk2"
        )
        return attach_to_pairs(
            tiles, chunks.select("chunk", *array_cols), "chunk", "chunk"
        )
