"""Iterative graph operators. Each iteration is materialized to truncate lineage and preserve progress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.defaults import MIN_ACTIVITY
from reelkin.operators.joins import attach_to_pairs, clustered_by, lookup_join
from reelkin.operators.ratings import count_rows_by_key
from reelkin.sources.scratch import loop_state, materialize, materialize_in_scope


def compute_k_core(links: DataFrame, min_degree: int = MIN_ACTIVITY) -> DataFrame:
    """Return the largest subset of distinct `links` where every user and movie has degree >= `min_degree`.

    The columns are ``user_id, movie_id, user_degree, movie_degree``. The remaining movies determine
    the remaining users, so they are the only loop state: the links are partitioned by user once,
    and each iteration writes only a list of movies.
    """
    spark = links.sparkSession

    def filter_movies_by_degree(df: DataFrame) -> DataFrame:
        return count_rows_by_key(df, "movie_id", "movie_degree").filter(
            f"movie_degree >= {min_degree}"
        )

    with clustered_by(materialize(links), "user_id") as by_user, loop_state(
        spark
    ) as checkpoint:

        def prune_links(movies: DataFrame) -> DataFrame:
            remaining = by_user.map(lambda df: lookup_join(df, movies, "movie_id"))
            remaining = remaining.with_totals(user_degree=F.count("*")).filter(
                f"user_degree >= {min_degree}"
            )
            return remaining.select(
                "user_id", "movie_id", "user_degree", "movie_degree"
            )

        movies = checkpoint(filter_movies_by_degree(by_user.rows))
        n_previous, n_movies = None, movies.count()
        while n_movies != n_previous:
            movies = checkpoint(filter_movies_by_degree(prune_links(movies)))
            n_previous, n_movies = n_movies, movies.count()
        return materialize(prune_links(movies))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node in the undirected edges ``node1, node2``.

    A component is labelled with one of its nodes. Uses randomised contraction: each iteration maps
    every node to the member of its neighbourhood with the lowest freshly seeded hash, and the edges
    between the merged nodes form the next graph. This removes a constant fraction of the nodes on
    average, so even a long chain takes O(log n) iterations (Bögeholz, Brand and Todor, 2020).
    """
    return materialize_in_scope(
        edges.sparkSession, lambda: _resolve_component_labels(_contract_graph(edges))
    )


def _contract_graph(edges: DataFrame) -> list[DataFrame]:
    """Contract the graph and return each iteration's materialized ``node, component`` mapping."""
    mappings = []
    with loop_state(edges.sparkSession) as checkpoint:
        edges = checkpoint(edges.select("node1", "node2"))
        while not mappings or not edges.isEmpty():
            mapping = materialize(
                edges.selectExpr(
                    "explode(array(node1, node2)) AS node",
                    "array(node1, node2) AS ends",
                )
                .selectExpr("node", "explode(ends) AS near")
                .groupBy("node")
                .agg(
                    F.expr(
                        f"min_by(near, xxhash64({len(mappings)}, near)) AS component"
                    )
                )
            )
            mappings.append(mapping)
            contracted = attach_to_pairs(edges, mapping, "node", "node").filter(
                "component1 <> component2"
            )
            endpoints = (
                "least(component1, component2) AS node1",
                "greatest(component1, component2) AS node2",
            )
            edges = checkpoint(contracted.selectExpr(*endpoints).distinct())
    return mappings


def _resolve_component_labels(mappings: list[DataFrame]) -> DataFrame:
    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        resolved = labels if labels is mappings[-1] else materialize(labels)
        merged = lookup_join(
            mapping, resolved.toDF("component", "final"), "component", "left"
        )
        labels = merged.selectExpr("node", "coalesce(final, component) AS component")
    return labels
