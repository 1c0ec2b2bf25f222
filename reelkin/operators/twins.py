"""Exact search for similar users ("twins"), whose sets of rated movies meet a Jaccard threshold."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.defaults import (
    DEFAULT_TOP_K,
    MIN_ACTIVITY,
    SMALL_TOP_K,
    TOP_PAIRS,
    SIMILARITY_THRESHOLD,
)
from reelkin.functions.similarity import jaccard, intersection_size
from reelkin.operators.copies import GROUP_PAIR, DuplicateGroups
from reelkin.operators.graphs import connected_components
from reelkin.operators.joins import attach_to_pairs, lookup_join
from reelkin.operators.ordering import top_per_group
from reelkin.operators.pairs import symmetrize_pairs
from reelkin.operators.set_join import SetJoin
from reelkin.sources.scratch import materialize


class SimilarUserSearch:
    """User similarity queries over materialized movie sets (``user_id, n_movies, movie_ids``)."""

    def __init__(self, sets: DataFrame, threshold: float = SIMILARITY_THRESHOLD):
        self._copies = DuplicateGroups(sets)
        self._threshold = threshold

    @cached_property
    def _join(self) -> SetJoin:
        return SetJoin(self._copies.groups, self._threshold)

    def pairs(self) -> DataFrame:
        """Return ``user1, user2, n_common, n_union, jaccard`` for every pair of similar users."""
        inter_group_pairs = self._join.pairs().selectExpr(
            *GROUP_PAIR,
            "n_common",
            "n_movies1 + n_movies2 - n_common AS n_union",
            "jaccard",
        )
        intra_group_pairs = self._copies.inner_pairs(
            "n_movies AS n_common", "n_movies AS n_union"
        )
        return self._copies.user_pairs(inter_group_pairs.unionByName(intra_group_pairs))

    def top_pairs(self, k: int = TOP_PAIRS) -> DataFrame:
        """Return ``pos, user1, user2, jaccard`` for the `k` most similar pairs, breaking ties by lower id."""
        return self._copies.top_user_pairs(lambda: self._join.pairs(best=k), k)

    def nearest(self, k: int = SMALL_TOP_K) -> DataFrame:
        """Return ``user_id, neighbour_id, jaccard, pos`` for each user's top `k` similar users.

        Users with identical sets share a list of `k` + 1 candidates, so each can drop their self-match.
        """
        similar_pairs = self._join.pairs(best=k + 1).select(
            "group1", "group2", "jaccard"
        )
        neighbour_groups = symmetrize_pairs(
            similar_pairs, "group", ["group_id", "other"]
        ).unionByName(
            self._copies.inner_pairs().selectExpr(
                "group1 AS group_id", "group2 AS other", "jaccard"
            )
        )
        neighbour_groups = materialize(
            top_per_group(
                neighbour_groups, ["group_id"], [F.desc("jaccard"), "other"], k + 1
            )
        )
        first_members = materialize(
            self._copies.members(first=k + 1).toDF("neighbour_id", "other")
        )
        order_cols = [F.desc("jaccard"), "neighbour_id"]
        group_candidates = top_per_group(
            lookup_join(neighbour_groups, first_members, "other"),
            ["group_id"],
            order_cols,
            k + 1,
        )
        user_candidates = self._copies.for_members(
            group_candidates.select("group_id", "neighbour_id", "jaccard")
        )
        return top_per_group(
            user_candidates.filter("user_id <> neighbour_id"),
            ["user_id"],
            order_cols,
            k,
        )

    def segments(self) -> DataFrame:
        """Return ``user_id, segment_id, segment_size``, where segments are connected components of similar users."""
        edges = self._join.links().toDF("node1", "node2")
        components = connected_components(edges).toDF("group_id", "component")
        group_components = self._copies.groups.join(
            components, "group_id", "left"
        ).selectExpr(
            "group_id", "group_size", "coalesce(component, group_id) AS component"
        )
        segments = group_components.groupBy("component").agg(
            F.min("group_id").alias("segment_id"),
            F.sum("group_size").alias("segment_size"),
        )
        labelled = lookup_join(group_components, materialize(segments), "component")
        return self._copies.for_members(
            labelled.select("group_id", "segment_id", "segment_size")
        )

    def recommendations(self, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Recommend each user's top `k` unseen movies, ranked by how many similar users rated them.

        Returns ``user_id, movie_id, n_twins, best_jaccard, pos``.
        """
        candidates = self._join.votes("group_size").toDF(
            "group_id", "movie_id", "n_twins", "best_jaccard"
        )
        order_cols = [F.desc("n_twins"), F.desc("best_jaccard"), "movie_id"]
        return self._copies.for_members(
            top_per_group(candidates, ["group_id"], order_cols, k)
        )


def diff_similar_pairs(
    old_sets: DataFrame,
    updated_sets: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    min_movies: int = MIN_ACTIVITY,
) -> DataFrame:
    """Return ``user1, user2, change_kind, jaccard`` for similar pairs ``gained`` or ``lost`` as sets grow.

    `old_sets` holds every user's previous set, of any size, and `updated_sets` replaces some of
    them. A single similarity join covers both versions and skips pairs where neither set changed.
    """
    before = old_sets.selectExpr("user_id", "movie_ids AS old_ids")
    after = updated_sets.selectExpr("user_id", "movie_ids AS new_ids")
    users = before.join(after, "user_id", "full").selectExpr(
        "user_id",
        "coalesce(old_ids, array()) AS old_ids",
        "coalesce(new_ids, old_ids) AS new_ids",
    )
    duplicates = DuplicateGroups(
        materialize(users.filter(f"size(new_ids) >= {min_movies}"))
    )

    # The state is -1 for a set's old version, 1 for its new version and 0 for an unchanged set.
    # A pair's state sum is therefore negative for a match before the update and positive for one after.
    states_sql = (
        "stack(2, -1, nullif(old_ids, new_ids), int(old_ids <> new_ids), new_ids)"
    )
    versions = materialize(
        duplicates.groups.selectExpr(
            "group_id AS owner", f"{states_sql} AS (state, movie_ids)"
        )
        .filter(f"size(movie_ids) >= {min_movies}")
        .withColumn("group_id", F.monotonically_increasing_id())
    )
    changed_pairs = (
        SetJoin(versions, threshold, labels=["state"], only="state1 + state2 <> 0")
        .pairs()
        .groupBy(
            F.expr("least(owner1, owner2) AS group1"),
            F.expr("greatest(owner1, owner2) AS group2"),
        )
        .agg(F.expr("sum(sign(state1 + state2)) AS balance"))
        .filter("balance <> 0")
    )
    inter_group_pairs = (
        attach_to_pairs(
            changed_pairs, duplicates.groups.drop("old_ids"), "group_id", "group"
        )
        .withColumn("n_common", intersection_size("new_ids1", "new_ids2"))
        .select(
            *GROUP_PAIR,
            F.expr("if(balance > 0, 'gained', 'lost') AS change_kind"),
            jaccard("n_common", "size(new_ids1)", "size(new_ids2)").alias("jaccard"),
        )
    )
    intra_group_pairs = duplicates.inner_pairs(
        "'gained' AS change_kind", f"size(old_ids) < {min_movies} AS is_new"
    )
    return duplicates.user_pairs(
        inter_group_pairs.unionByName(intra_group_pairs.filter("is_new").drop("is_new"))
    )
