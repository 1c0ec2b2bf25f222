"""Deduplication of users with identical sets or signatures.

Any number of accounts may be duplicates of one another. Similarity searches therefore run on one
representative per group, and the results are expanded to all members at the end.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.joins import fits_broadcast, lookup_join, spread
from reelkin.operators.ordering import top_per_group, top_rows
from reelkin.operators.pairs import PAIR_KEYS, normalize_pairs
from reelkin.sources.scratch import materialize

GROUP_PAIR = ["group1", "group2", "group_size1", "group_size2"]

# SQL expression for the number of user pairs that a group pair expands to.
N_USER_PAIRS = "if(group1 = group2, group_size1 * (group_size1 - 1) div 2, group_size1 * group_size2)"

# Approximate maximum number of group members collected into one row.
CHUNK_USERS = 500


class DuplicateGroups:
    """Users of a materialized table, grouped by all columns except ``user_id``. None may be null.

    `groups` has the grouping columns, ``group_id`` (the lowest user id) and ``group_size``. A group
    pair has the `GROUP_PAIR` columns; a self-pair represents the user pairs within that group.
    """

    def __init__(self, users: DataFrame):
        self._users = users
        self._content = [name for name in users.columns if name != "user_id"]
        self.groups = materialize(
            users.groupBy(self._content).agg(
                F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
            )
        )

    def copies(self) -> DataFrame:
        """Return the users that have at least one duplicate, with the columns of `groups`.

        If the join needs a shuffle, users are prefiltered by content hash to reduce the shuffled data.
        """
        users = self._users
        duplicate_groups = self.groups.filter("group_size > 1")
        if not fits_broadcast(duplicate_groups):
            digest = F.xxhash64(*self._content)
            digests = materialize(duplicate_groups.select(digest.alias("_digest")))
            if fits_broadcast(digests):
                users = users.join(
                    F.broadcast(digests), digest == F.col("_digest"), "left_semi"
                )
        return lookup_join(users, duplicate_groups, self._content)

    @cached_property
    def _copy_ids(self) -> DataFrame:
        return materialize(self.copies().select("user_id", "group_id", "group_size"))

    def members(self, first: int | None = None) -> DataFrame:
        """Return ``user_id, group_id`` for all users, or for the `first` lowest user ids per group."""
        duplicates = self._copy_ids
        if first is not None:
            duplicates = top_per_group(duplicates, ["group_id"], ["user_id"], first)
        singletons = self.groups.filter("group_size = 1").selectExpr(
            "group_id AS user_id", "group_id"
        )
        return singletons.unionByName(duplicates.select(singletons.columns))

    def for_members(self, group_results: DataFrame) -> DataFrame:
        """Expand group results to every member, keyed by ``user_id``. Expects few rows per group."""
        return lookup_join(self.members(), materialize(group_results), "group_id").drop(
            "group_id"
        )

    def inner_pairs(self, *extra_exprs: str) -> DataFrame:
        """Return a self-pair for each group of two or more, with ``jaccard`` 1 and any SQL `extra_exprs`."""
        return self.groups.filter("group_size > 1").selectExpr(
            "group_id AS group1",
            "group_id AS group2",
            "group_size AS group_size1",
            "group_size AS group_size2",
            "1D AS jaccard",
            *extra_exprs,
        )

    def user_pairs(self, group_pairs: DataFrame) -> DataFrame:
        """Expand distinct group pairs into user pairs with ``user1 < user2``, keeping other columns.

        Large groups are hash-partitioned into chunks, and each chunk pair is one unit of work, so
        expanding a single group is distributed across the cluster.
        """
        passthrough_cols = [
            name for name in group_pairs.columns if name not in GROUP_PAIR
        ]
        chunk = f"pmod(xxhash64(user_id), ceil(group_size / {CHUNK_USERS})) AS chunk"
        chunks = materialize(
            self.copies()
            .groupBy("group_id", F.expr(chunk))
            .agg(F.collect_list("user_id"))
        )
        pairs = group_pairs if fits_broadcast(chunks) else materialize(group_pairs)
        for n in "12":
            chunk_ids = f"explode(sequence(0, ceil(group_size{n} / {CHUNK_USERS}) - 1))"
            pairs = pairs.withColumn(f"chunk{n}", F.expr(chunk_ids))
        pairs = spread(pairs, "group1", "group2", "chunk1", "chunk2")
        for n in "12":
            join_keys = [f"group{n}", f"chunk{n}"]
            pairs = lookup_join(
                pairs, chunks.toDF(*join_keys, f"users{n}"), join_keys, "left"
            )
        for n in "12":
            members = f"if(group_size{n} = 1, array(group{n}), users{n})"
            pairs = pairs.selectExpr("*", f"explode({members}) AS user{n}")
        return _canonicalize_pairs(pairs).select(*PAIR_KEYS, *passthrough_cols)

    def top_user_pairs(self, search: Callable[[], DataFrame], k: int) -> DataFrame:
        """Return the `k` most similar pairs as ``pos, user1, user2, jaccard``, lower ids first on ties.

        `search` finds similar pairs of different groups. Those score below 1, so it is skipped if
        there are already `k` within-group pairs. No user pair outranks the top pair from the same
        two groups, so `k` group pairs and `k` + 1 members per group suffice.
        """
        group_pairs = self.inner_pairs()
        n_exact_matches = group_pairs.selectExpr(
            "sum(group_size1 / 2 * (group_size1 - 1))"
        ).first()[0]
        if (n_exact_matches or 0) < k:
            group_pairs = group_pairs.unionByName(search().select(group_pairs.columns))
        group_cols = ("group1", "group2")
        candidates = group_pairs.orderBy(
            F.desc("jaccard"), F.least(*group_cols), F.greatest(*group_cols)
        )
        candidates = materialize(candidates.limit(k))
        # Both broadcasts are bounded by k: at most 2k groups, with k + 1 members each.
        group_ids = candidates.select(F.explode(F.array(*group_cols)).alias("group_id"))
        members = self.members(first=k + 1).join(
            F.broadcast(group_ids), "group_id", "left_semi"
        )
        for n in "12":
            side = members.selectExpr(f"user_id AS user{n}", f"group_id AS group{n}")
            candidates = candidates.join(F.broadcast(side), f"group{n}")
        top_pairs = top_rows(
            _canonicalize_pairs(candidates), [F.desc("jaccard"), *PAIR_KEYS], k
        )
        return top_pairs.select("pos", *PAIR_KEYS, "jaccard")


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Order each pair's users and deduplicate within-group pairs, which are generated in both orders."""
    return normalize_pairs(pairs.filter("group1 <> group2 OR user1 < user2"))
