"""Normalize, sample and join user pairs (``user1, user2``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.defaults import SEED, TOP_PAIRS
from reelkin.operators.joins import attach_to_pairs, fits_broadcast, lookup_join, spread
from reelkin.operators.ordering import number_rows, top_per_group, top_rows
from reelkin.operators.ratings import LINK_KEYS, distinct_keys
from reelkin.sources.scratch import materialize

PAIR_KEYS = ["user1", "user2"]

# Enumerate all possible pairs before sampling if there are at most this many times the requested number.
_SMALL_POOL_FACTOR = 10

# Extra attempts on top of twice the requested pairs. In larger pools at most a tenth of the attempts
# are duplicates, so the probability of sampling too few pairs is below 1e-30.
_SPARE_ATTEMPTS = 30


def normalize_pairs(pairs: DataFrame) -> DataFrame:
    """Sort the ids within each pair, dropping self-pairs and pairs with a null user."""
    ordered_ids = {"user1": F.least(*PAIR_KEYS), "user2": F.greatest(*PAIR_KEYS)}
    return pairs.filter("user1 <> user2").withColumns(ordered_ids)


def distinct_pairs(pairs: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Normalize and deduplicate unordered user pairs, optionally within each `per` group."""
    return normalize_pairs(pairs).select(*PAIR_KEYS, *per).distinct()


def count_listings(pairs: DataFrame) -> DataFrame:
    """Count the rows and distinct cohorts for each unordered pair."""
    return (
        normalize_pairs(pairs)
        .groupBy(PAIR_KEYS)
        .agg(
            F.count("*").alias("n_listings"),
            F.count_distinct("cohort").alias("n_cohorts"),
        )
    )


def distinct_pair_users(pairs: DataFrame) -> DataFrame:
    """Return the distinct users that appear on either side of a pair."""
    return distinct_keys(
        pairs.selectExpr("explode(array(user1, user2)) AS user_id"), "user_id"
    )


def symmetrize_pairs(pairs: DataFrame, prefix: str, names: Sequence[str]) -> DataFrame:
    """Emit each pair in both directions, replacing columns `prefix` + 1 and `prefix` + 2 with `names`."""
    first, second = f"{prefix}1", f"{prefix}2"
    stack_expr = (
        f"stack(2, {first}, {second}, {second}, {first}) AS ({', '.join(names)})"
    )
    return pairs.selectExpr(stack_expr, "*").drop(first, second)


def sample_pairs(
    users: DataFrame, n_pairs: int = TOP_PAIRS, n_draws: int = 1, seed: int = SEED
) -> DataFrame:
    """Return independent samples of `n_pairs` distinct pairs (all, if fewer exist) as ``draw_no, user1, user2``.

    Pairs are sampled uniformly from the distinct users in ``users.user_id``. Users are indexed in id
    order and pairs are sampled by index, so the result depends only on the set of users and `seed`.
    """
    indexed_users = number_rows(distinct_keys(users, "user_id"), ["user_id"], "number")
    n_users = indexed_users.count()
    if n_users * (n_users - 1) // 2 <= _SMALL_POOL_FACTOR * n_pairs:
        n_attempts = n_users * (n_users - 1)
        first_index = f"attempt % {n_users}"
        offset = f"attempt div {n_users}"
    else:
        n_attempts = 2 * n_pairs + _SPARE_ATTEMPTS
        first_index = f"pmod(xxhash64({seed}, draw_no, attempt, 1), {n_users})"
        offset = f"pmod(xxhash64({seed}, draw_no, attempt, 2), {n_users - 1})"
    candidates = (
        users.sparkSession.range(n_draws * n_attempts)
        .selectExpr(f"id % {n_draws} + 1 AS draw_no", f"id div {n_draws} AS attempt")
        .selectExpr(
            "draw_no",
            f"{first_index} AS one",
            f"({first_index} + 1 + {offset}) % {n_users} AS other",
        )
        .selectExpr(
            "draw_no",
            "least(one, other) + 1 AS number1",
            "greatest(one, other) + 1 AS number2",
        )
        .distinct()
    )
    random_order = F.expr(f"xxhash64({seed}, draw_no, number1, number2)")
    sampled_pairs = top_per_group(candidates, ["draw_no"], [random_order], n_pairs)
    return attach_to_pairs(sampled_pairs, indexed_users, "number", "number").selectExpr(
        "draw_no", "user_id1 AS user1", "user_id2 AS user2"
    )


def sample_control_pairs(
    users: DataFrame, n_pairs: int = TOP_PAIRS, seed: int = SEED
) -> DataFrame:
    """Return one ``user1, user2`` sample like `sample_pairs`, without sorting or materializing all users.

    The users with the smallest seeded hashes are paired in hash order, so no user is repeated unless
    there are too few users.
    """
    random_order = [F.xxhash64(F.lit(seed), "user_id"), "user_id"]
    sampled_users = materialize(
        top_rows(distinct_keys(users, "user_id"), random_order, 2 * n_pairs)
    )
    if sampled_users.count() < 2 * n_pairs:
        return sample_pairs(sampled_users, n_pairs, seed=seed).select(PAIR_KEYS)
    by_pair = sampled_users.groupBy(F.expr("(pos + 1) div 2"))
    return by_pair.agg(
        F.min("user_id").alias("user1"), F.max("user_id").alias("user2")
    ).select(PAIR_KEYS)


def common_movies(pairs_with_counts: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per pair and movie that both users have in the materialized `links`.

    `links` has one row per user and movie; its other columns are added with the suffixes 1 and 2.
    `pairs_with_counts` holds distinct pairs with ``n_movies1, n_movies2``. The user with fewer movies is
    the probe side, so the cost of a pair with a very active user is bounded by the other user's row count.
    """
    value_cols = [name for name in links.columns if name not in LINK_KEYS]

    def alias_links(role: str) -> DataFrame:
        renamed = (f"{name} AS {role}_{name}" for name in value_cols)
        return links.selectExpr(f"user_id AS {role}", "movie_id", *renamed)

    probes = pairs_with_counts.selectExpr(
        *PAIR_KEYS,
        "if(n_movies1 <= n_movies2, user1, user2) AS light",
        "if(n_movies1 <= n_movies2, user2, user1) AS heavy",
    )
    if not fits_broadcast(links):
        probes = materialize(probes)
    joined = spread(probes, *PAIR_KEYS)
    for role, join_keys in (("light", ["light"]), ("heavy", ["heavy", "movie_id"])):
        joined = lookup_join(
            joined, alias_links(role), join_keys, skewed_like=probes.select(role)
        )
    value_exprs = (
        f"if(light = user{suffix}, light_{name}, heavy_{name}) AS {name}{suffix}"
        for name in value_cols
        for suffix in "12"
    )
    return joined.selectExpr(*PAIR_KEYS, "movie_id", *value_exprs)
