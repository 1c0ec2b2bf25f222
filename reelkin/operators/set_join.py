"""Exact Jaccard similarity self-join that avoids comparing all sets, or all raters of a movie.

Candidates are pruned by three filters, none of which produces false negatives:

* Prefix filter (Chaudhuri, Ganti and Kaushik, 2006). With movies sorted by ascending frequency, two
  sets that must share ``a`` movies have their first ``s`` shared movies in the first ``n - a + s`` of each.
* Pigeonhole filter (Wang et al., 2016). A rare movie is a join key by itself. Frequent movies
  are hashed into ``c`` classes, and each pair within a class forms a key, which is far more
  selective. ``2c`` shared movies then guarantee at least ``c`` shared keys.
* Bitmap filter (Sandes, Teodoro and Melo, 2020). The Hamming distance between the hashed bitmaps of
  two sets is a lower bound on the size of their symmetric difference.

``c`` depends on the size level of the smaller set, which keeps a set's key count proportional to
its size. Candidate pairs are verified against the full sets. Large clusters of near-duplicates, which
no filter can prune, are handled outside the join by `LeaderClusters`.

A set has about ten keys per movie. To reduce shuffle size, keys with the same rarer movie (the *anchor*)
are shuffled as one *bundle* covering all levels, which the receiving task expands and matches. Only
hot anchors, which are too large for one task, use a tiled join on individual keys. The bundles for each
*shard* of anchors use a compressed columnar format, since rows compress worse as the partition count grows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkin.defaults import SIMILARITY_THRESHOLD
from reelkin.functions import kernels
from reelkin.functions.similarity import jaccard, intersection_size
from reelkin.operators.crowds import LeaderClusters
from reelkin.operators.joins import (
    attach_to_pairs,
    plan_tile_grids,
    choose_growth_factor,
    lookup_join,
    choose_partition_count,
    spread,
    tiled_join,
    with_suffix,
)
from reelkin.operators.ratings import count_rows_by_key
from reelkin.sources.scratch import materialize

# A movie in at most this many sets is a join key by itself.
RARE_MOVIE_SETS = 100

# Sets at level L have at least MOVIES_PER_CLASS * 2^L movies (no minimum at level 0) and use 2^L hash classes.
MOVIES_PER_CLASS = 12

# Columns holding the 64-bit words of a set's bitmap.
BITMAP = ("bits_a", "bits_b", "bits_c", "bits_d")

# In a bundle, a large set's bitmap has one word per hash class, up to this limit.
MAX_BITMAP_WORDS = 64

# An anchor is hot (too large for one task) if its bundle count or hot-key tile count exceeds these limits.
ANCHOR_BUNDLES = 250_000
ANCHOR_TILES = 200

# Approximate maximum number of bundles per task, and per shard (a task unpacks one shard at a time).
TASK_BUNDLES = 500_000
SHARD_BUNDLES = 200_000

# At or above this threshold, similar sets of five or more movies share at least 2c movies for c classes.
MIN_THRESHOLD = Fraction(1, 8)


class SetJoin:
    """Find pairs of distinct rows whose ``movie_ids`` have a Jaccard similarity of at least `threshold`.

    `groups` must be materialized, with a unique ``group_id`` and sets of five or more movies. `only`
    filters pairs with a symmetric SQL predicate on the `labels` columns, suffixed with 1 and 2.
    """

    def __init__(
        self,
        groups: DataFrame,
        threshold: float = SIMILARITY_THRESHOLD,
        labels: Sequence[str] = (),
        only: str = "true",
    ):
        self._ratio = Fraction(threshold).limit_denominator(1_000_000)
        if not MIN_THRESHOLD <= self._ratio <= 1:
            raise ValueError(f"The threshold must lie between {MIN_THRESHOLD} and 1.")
        self._groups = groups
        self._labels = labels
        self._only = only
        self._ordered = materialize(_sort_movies_by_frequency(groups, labels))
        self._smaller, self._larger = (
            _generate_join_keys(side, self._ratio, labels)
            for side in _build_join_sides(self._ordered, self._ratio)
        )
        grids = plan_tile_grids(self._smaller, self._larger, ["anchor", "key"])
        self._crowded_keys = grids.drop("anchor")
        self._crowds = None if grids.isEmpty() else self._find_crowds()
        self._heavy_anchors, self._n_bundles = _find_hot_anchors(
            self._ordered, self._ratio, grids
        )

    def pairs(self, best: int | None = None) -> DataFrame:
        """Return each similar pair once: ``group1, group2, n_common, jaccard`` plus suffixed input columns.

        If `best` is set, a pair is only guaranteed to be returned if it ranks in the top `best` by
        similarity for at least one of its sets, with ties broken by lower id.
        """
        candidates = self._candidates()
        if self._crowds:
            cluster_pairs = self._crowds.inside_pairs(
                self._groups, self._ratio, self._labels, self._only, best
            )
            candidates = candidates.unionByName(cluster_pairs)
        return self._verified(candidates)

    def links(self) -> DataFrame:
        """Return enough ``group1, group2`` edges to preserve the similarity graph's connected components."""
        if self._crowds is None or self._labels:
            return self.pairs().select("group1", "group2")
        inter_cluster_edges = self._verified(self._candidates()).select(
            "group1", "group2"
        )
        return inter_cluster_edges.union(
            self._crowds.members.select("group_id", "crowd")
        )

    def votes(self, weight_col: str) -> DataFrame:
        """Return ``group_id, movie_id, votes, jaccard`` for each movie that a set lacks but similar sets contain.

        ``votes`` is the sum of `weight_col` over those sets, and ``jaccard`` is their maximum similarity.
        """
        unseen_movies_sql = f"""stack(2,
            group1, {weight_col}2, array_except(movie_ids2, movie_ids1),
            group2, {weight_col}1, array_except(movie_ids1, movie_ids2)
        ) AS (group_id, votes, unseen)"""
        movie_votes = self._verified(self._candidates()).selectExpr(
            "jaccard", unseen_movies_sql
        )
        movie_votes = movie_votes.selectExpr(
            "group_id", "explode(unseen) AS movie_id", "votes", "jaccard"
        )
        if self._crowds:
            cluster_votes = self._crowds.inside_votes(
                self._groups, self._ratio, self._labels, self._only, weight_col
            )
            movie_votes = movie_votes.unionByName(cluster_votes)
        agg_exprs = F.sum("votes").alias("votes"), F.max("jaccard").alias("jaccard")
        return movie_votes.groupBy("group_id", "movie_id").agg(*agg_exprs)

    def _candidates(self) -> DataFrame:
        """Return the candidate pairs that pass all filters, excluding pairs within a cluster."""
        matches = self._matches_in_bundles()
        if not self._heavy_anchors.isEmpty():
            matches = matches.unionByName(
                self._matches_in_tiles().select(matches.columns)
            )
        return _to_candidate_pairs(
            matches.filter(self._only)
            .groupBy("group_id1", "group_id2")
            .agg(F.expr("count(*) >= shiftleft(1, min(level1)) AS enough_keys"))
            .filter("enough_keys")
        )

    def _matches_in_bundles(self) -> DataFrame:
        """Return one row per candidate pair and shared join key, excluding keys of hot anchors."""
        sets, labels = self._ordered, list(self._labels)
        if self._crowds:
            sets = lookup_join(
                sets,
                self._crowds.members.select("group_id", "crowd"),
                "group_id",
                "left",
            )
            labels.append("crowd")
        n_tasks = max(
            math.ceil(self._n_bundles / TASK_BUNDLES), choose_partition_count(sets)
        )
        n_shards = n_tasks * max(
            math.ceil(self._n_bundles / SHARD_BUNDLES / n_tasks), 1
        )
        # Safe to collect: each hot anchor accounts for many thousands of keys, so there are few of them.
        hot_anchors = np.array(
            [row.anchor for row in self._heavy_anchors.collect()], np.int64
        )
        pack = partial(kernels.packed_bundles, n_shards=n_shards, skipped=hot_anchors)
        packed_bundles = _hash_sets(sets, self._ratio, labels).mapInArrow(
            pack, "shard int, bundles binary"
        )

        passthrough_cols = ["group_id", "level", *labels]
        levels = np.arange(32)
        template = sets.withColumn("level", F.lit(0))[passthrough_cols]
        schema = StructType(
            [field for n in (1, 2) for field in with_suffix(template, n).schema]
        ).toNullable()
        min_sizes = np.where(levels == 0, 0, MOVIES_PER_CLASS << levels)
        n_words = (1 << levels).clip(len(BITMAP), MAX_BITMAP_WORDS)
        match = partial(
            kernels.match_packed,
            ratio=self._ratio,
            carried=passthrough_cols,
            floors=min_sizes,
            words=n_words,
        )
        by_shard = packed_bundles.repartitionById(
            n_tasks, "shard"
        ).sortWithinPartitions("shard")
        matches = by_shard.mapInArrow(match, schema)
        if self._crowds:
            return matches.filter("(crowd1 = crowd2) IS NOT TRUE").drop(
                "crowd1", "crowd2"
            )
        return matches

    def _matches_in_tiles(self) -> DataFrame:
        """Return one row per candidate pair and shared join key of a hot anchor, using a tiled join."""
        smaller, larger = (
            lookup_join(keys, self._heavy_anchors, "anchor", "left_semi").drop("anchor")
            for keys in (self._smaller, self._larger)
        )
        if self._crowds:
            matches = self._crowds.outside_matches(smaller, larger)
        else:
            sides = with_suffix(smaller, 1, "key"), with_suffix(larger, 2, "key")
            matches = tiled_join(*sides, "key", self._crowded_keys)
        return (
            matches.filter("size1 < size2 OR (size1 = size2 AND group_id1 < group_id2)")
            .filter(
                f"least(rest1, rest2) + shiftleft(2, level1) >= {_min_overlap_sql(self._ratio, 'size1', 'size2')}"
            )
            .filter(_candidate_filter_sql(self._ratio))
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs that meet the threshold, intersecting the sets where ``n_common`` is null."""
        sizes = ("size(movie_ids1)", "size(movie_ids2)")
        return (
            attach_to_pairs(pairs, self._groups, "group_id", "group")
            .withColumn(
                "n_common",
                F.coalesce("n_common", intersection_size("movie_ids1", "movie_ids2")),
            )
            .filter(f"n_common >= {_min_overlap_sql(self._ratio, *sizes)}")
            .withColumn("jaccard", jaccard("n_common", *sizes))
        )

    def _find_crowds(self) -> LeaderClusters | None:
        """Cluster similar sets that share a hot key, using its lowest ``group_id`` as the candidate leader."""
        hot_key_rows = lookup_join(self._larger, self._crowded_keys, "key", "left_semi")
        first_per_key = hot_key_rows.groupBy("key").agg(
            F.min(F.struct("group_id", "size", *BITMAP)).alias("first")
        )
        leaders = materialize(
            with_suffix(first_per_key.select("key", "first.*"), 2, "key")
        )
        candidates = lookup_join(
            with_suffix(hot_key_rows, 1, "key"), leaders, "key"
        ).filter(_candidate_filter_sql(self._ratio))
        similar_pairs = self._verified(
            _to_candidate_pairs(candidates.select("group_id1", "group_id2").distinct())
        )
        clusters = LeaderClusters(
            similar_pairs.selectExpr("group1 AS group_id", "group2 AS leader")
        )
        return None if clusters.members.isEmpty() else clusters


def _to_candidate_pairs(matches: DataFrame) -> DataFrame:
    """Convert distinct matches to pairs with a null ``n_common``, repartitioned for verification."""
    pairs = matches.selectExpr(
        "group_id1 AS group1", "group_id2 AS group2", "bigint(NULL) AS n_common"
    )
    return spread(pairs, "group1", "group2")


def _ceiling_sql(ratio: Fraction, expr: str) -> str:
    """Return SQL for ``ceil(ratio * expr)`` using integer arithmetic."""
    return f"(({ratio.numerator}L * ({expr}) + {ratio.denominator - 1}) div {ratio.denominator})"


def _min_overlap_sql(ratio: Fraction, size1: str, size2: str) -> str:
    """Return SQL for the minimum overlap that two sets of these sizes need to meet the threshold."""
    return _ceiling_sql(ratio / (1 + ratio), f"{size1} + {size2}")


def _candidate_filter_sql(ratio: Fraction) -> str:
    """Return a SQL predicate that applies the size and bitmap filters to a pair of sets."""
    hamming_distance = " + ".join(f"bit_count({word}1 ^ {word}2)" for word in BITMAP)
    max_distance = f"size1 + size2 - 2 * {_min_overlap_sql(ratio, 'size1', 'size2')}"
    return f"greatest(abs(size1 - size2), {hamming_distance}) <= {max_distance}"


def _level_sql(size: str) -> str:
    """Return SQL for the level of a set of the given size."""
    return f"(length(bin({size} div {MOVIES_PER_CLASS})) - 1)"


def _partner_levels_sql(ratio: Fraction) -> str:
    """Return SQL for the possible levels of a set's smaller join partners, in ascending order."""
    return f"sequence({_level_sql(_ceiling_sql(ratio, 'size'))}, {_level_sql('size')})"


def _min_partner_size_sql(ratio: Fraction) -> str:
    """Return SQL for the minimum size of a set's join partner at a given ``level``."""
    return f"greatest({_ceiling_sql(ratio, 'size')}, if(level = 0, 0, shiftleft({MOVIES_PER_CLASS}, level)))"


def _prefix_length_sql(ratio: Fraction, partner_size: str) -> str:
    """Return SQL for the prefix length: the number of rarest movies used for join keys at a ``level``."""
    return f"int(size - {_min_overlap_sql(ratio, 'size', partner_size)} + shiftleft(2, level))"


def _prefix_hashes_sql(ratio: Fraction) -> str:
    """Return SQL for the hashes of the ``movies`` in a set's longest prefix across all levels."""
    prefix_lengths = f"transform({_partner_levels_sql(ratio)}, level -> {_prefix_length_sql(ratio, _min_partner_size_sql(ratio))})"
    return f"transform(slice(movies, 1, array_max({prefix_lengths})), movie -> xxhash64(movie))"


def _bitmap_words_sql(level: str) -> str:
    """Return SQL for the number of bitmap words needed to distinguish sets at this level."""
    return f"least(greatest(shiftleft(1, {level}), {len(BITMAP)}), {MAX_BITMAP_WORDS})"


def _sort_movies_by_frequency(groups: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return each set's size, bitmap, rare movie count ``n_rare`` and ``movies`` by ascending frequency."""
    explode_sql = "explode(movie_ids) AS movie_id"
    movie_counts = materialize(
        count_rows_by_key(groups.selectExpr(explode_sql), "movie_id")
    )
    growth_factor = choose_growth_factor(
        groups, movie_counts.agg(F.sum("n_rows")).first()[0] or 0
    )
    group_movies = spread(groups, "group_id", growth=growth_factor).selectExpr(
        "group_id", *labels, explode_sql
    )
    bit_index = f"pmod(hash(movie_id), {64 * len(BITMAP)})"
    bitmap_words = (
        F.expr(
            f"bit_xor(if({bit_index} div 64 = {index}, shiftleft(1L, {bit_index} % 64), 0)) AS {word}"
        )
        for index, word in enumerate(BITMAP)
    )
    return (
        lookup_join(group_movies, movie_counts, "movie_id")
        .groupBy("group_id", *labels)
        .agg(
            F.expr("int(count(*)) AS size"),
            F.expr(f"int(count_if(n_rows <= {RARE_MOVIE_SETS})) AS n_rare"),
            F.expr(
                "sort_array(collect_list(struct(n_rows, movie_id))).movie_id AS movies"
            ),
            *bitmap_words,
        )
    )


def _build_join_sides(sets: DataFrame, ratio: Fraction) -> tuple[DataFrame, DataFrame]:
    """Build the smaller-set and larger-set sides of the join, each with ``level`` and ``partner_size``.

    The smaller set determines the level, so the larger side has one row per possible partner level.
    """
    smaller_side = sets.selectExpr(
        "*", f"{_level_sql('size')} AS level", "size AS partner_size"
    )
    by_level = sets.selectExpr("*", f"explode({_partner_levels_sql(ratio)}) AS level")
    return smaller_side, by_level.selectExpr(
        "*", f"{_min_partner_size_sql(ratio)} AS partner_size"
    )


def _generate_join_keys(
    sets: DataFrame, ratio: Fraction, labels: Sequence[str]
) -> DataFrame:
    """Generate the join keys that match each set to sets of at least ``partner_size`` at its ``level``.

    ``rest`` is the number of movies in the set that sort after those forming the ``key``.
    """
    passthrough_cols = ["group_id", "size", "level", *BITMAP, *labels]
    sets = sets.selectExpr("*", f"{_prefix_length_sql(ratio, 'partner_size')} AS depth")
    single_movie_keys = sets.selectExpr(
        *passthrough_cols,
        "posexplode(slice(movies, 1, least(depth, n_rare))) AS (index, movie)",
    ).selectExpr(
        "xxhash64(movie) AS anchor",
        "xxhash64(level, movie) AS key",
        "size - index - 1 AS rest",
        *passthrough_cols,
    )

    in_class = "index -> pmod(xxhash64(movies[index]), shiftleft(1, level)) = class"
    movie_pair_keys = (
        sets.filter("least(depth, size) >= n_rare + 2")
        .selectExpr("*", "sequence(n_rare, least(depth, size) - 1) AS widely_rated")
        .selectExpr(
            *passthrough_cols,
            f"""explode(transform(
                sequence(0, shiftleft(1, level) - 1),
                class -> transform(
                    filter(widely_rated, {in_class}), index -> struct(index, movies[index] AS movie))
            )) AS members""",
        )
        .selectExpr("*", "posexplode(members) AS (n_before, later)")
        .selectExpr(
            *passthrough_cols,
            "later",
            "explode(slice(members.movie, 1, n_before)) AS rarer",
        )
        .selectExpr(
            "xxhash64(rarer) AS anchor",
            "xxhash64(level, rarer, later.movie) AS key",
            "size - later.index - 1 AS rest",
            *passthrough_cols,
        )
    )
    return single_movie_keys.unionByName(movie_pair_keys)


def _find_hot_anchors(
    sets: DataFrame, ratio: Fraction, grids: DataFrame
) -> tuple[DataFrame, int]:
    """Return the materialized hot anchors and an upper bound on the total number of bundles."""
    bundle_counts = materialize(
        count_rows_by_key(
            sets.selectExpr(f"explode({_prefix_hashes_sql(ratio)}) AS anchor"), "anchor"
        )
    )
    tile_counts = (
        grids.fillna(1).groupBy("anchor").agg(F.expr("sum(_left * _right) AS n_tiles"))
    )
    over_bundle_limit = bundle_counts.filter(f"n_rows > {ANCHOR_BUNDLES}")
    over_tile_limit = tile_counts.filter(f"n_tiles > {ANCHOR_TILES}")
    hot_anchors = materialize(
        over_bundle_limit.select("anchor")
        .union(over_tile_limit.select("anchor"))
        .distinct()
    )
    return hot_anchors, bundle_counts.agg(F.sum("n_rows")).first()[0] or 0


def _hash_sets(sets: DataFrame, ratio: Fraction, labels: Sequence[str]) -> DataFrame:
    """Prepare sets for bundling by hashing all movies into ``bits`` and prefix movies into ``anchors``."""
    return sets.selectExpr(
        *("group_id", "size", "n_rare", *labels),
        f"{_bitmap_words_sql(_level_sql('size'))} AS n_words",
        f"shiftleft(1, {_level_sql(_ceiling_sql(ratio, 'size'))}) AS n_classes",
        "transform(movies, movie -> hash(movie)) AS bits",
        f"{_prefix_hashes_sql(ratio)} AS anchors",
    )
