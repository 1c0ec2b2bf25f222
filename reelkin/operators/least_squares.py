"""Solve one small least-squares problem per user or movie, in parallel."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelkin.functions import kernels
from reelkin.operators.joins import fits_broadcast, lookup_join
from reelkin.operators.link_blocks import LinkBlocks
from reelkin.operators.ordering import collect_ordered_list

# If a key has more pieces than this, pre-aggregate into this many salted groups so no task receives them all.
PARTIAL_TOTALS = 64


def gram_matrix(table: DataFrame, vector: str, rank: int) -> np.ndarray:
    """Compute the `rank` by `rank` Gram matrix (sum of outer products) of a vector column."""
    partials = table.selectExpr(f"{vector} AS vector").mapInArrow(
        kernels.gram_sums, "sums array<double>"
    )
    by_cell = partials.selectExpr("posexplode(sums) AS (pos, part)").groupBy("pos")
    [cells] = (
        by_cell.agg(F.sum("part").alias("cell"))
        .agg(collect_ordered_list("cell"))
        .first()
    )
    return np.reshape(cells, (rank, rank)) if cells else np.zeros((rank, rank))


def build_blocks_with_vectors(
    links: DataFrame, key: str, vectors: DataFrame
) -> LinkBlocks:
    """Build blocks from the links whose label appears in the first column of the materialized `vectors`."""
    label = vectors.columns[0]
    return LinkBlocks(
        lookup_join(links, vectors.select(label), label, "left_semi"), key, label
    )


class NormalEquations:
    """Per-key normal equations, built from each key's links.

    `features` is a materialized table mapping each label in `blocks` to its ``features`` vector. `weights`
    and `targets` are SQL array expressions over the block rows. For feature vectors f::

        (prior + sum(weight * f f' + ridge_per_row * I)) solution = sum(target * f)

    If `implicit` is set, every vector also contributes with weight 1, whether linked or not.

    If the vectors are small enough to broadcast, no shuffle is needed. Otherwise they are routed
    to the blocks. Both strategies compute the same sums in the same order.

    Attributes:
        whole: One row with the arrays ``labels, weights, targets`` for each unsplit key.
        pieces: Multiple such rows for each split key, or None if no key is split.
    """

    def __init__(
        self,
        blocks: LinkBlocks,
        features: DataFrame,
        prior: np.ndarray,
        ridge_per_row: float = 0.0,
        weights: str = "weight",
        targets: str = "target",
        implicit: bool = False,
    ):
        self._blocks = blocks
        self._features = features.select(blocks.label, "features")
        self._everywhere = None
        if fits_broadcast(features):
            table = kernels.build_vector_table(*self._features.toArrow().columns)
            self._everywhere = features.sparkSession.sparkContext.broadcast(table)
        effective_prior = prior + self._gram_matrix(len(prior)) if implicit else prior
        self._terms = {"prior": effective_prior, "ridge_per_row": ridge_per_row}
        rows = blocks.by_block if self._everywhere is None else blocks.rows
        columns = [
            "block",
            blocks.key,
            "labels",
            f"{weights} AS weights",
            f"{targets} AS targets",
        ]
        self.whole = rows.where("is_whole").selectExpr(*columns)
        self.pieces = (
            rows.where("NOT is_whole").selectExpr(*columns)
            if blocks.most_pieces > 1
            else None
        )

    @property
    def is_routed(self) -> bool:
        """Whether vectors are routed to the blocks that need them instead of being broadcast."""
        return self._everywhere is None

    def _gram_matrix(self, rank: int) -> np.ndarray:
        if self._everywhere is None:
            return gram_matrix(self._features, "features", rank)
        vectors = self._everywhere.value[1].reshape(-1, rank).astype(np.float64)
        return vectors.T @ vectors

    def run(
        self, kernel: Callable, rows: DataFrame, columns: str, *, whole: bool, **options
    ) -> DataFrame:
        """Run a kernel with the vectors, prior and ridge term. `whole` indicates that `rows` holds unsplit keys."""
        kernel, broadcast_vectors = (
            partial(kernel, **self._terms, **options),
            self._everywhere,
        )
        schema = StructType.fromDDL(f"{self._blocks.key} bigint, {columns}")
        if broadcast_vectors is not None:
            return rows.drop("block").mapInArrow(
                lambda batches: kernel(batches, broadcast_vectors.value), schema
            )
        vectors = self._blocks.routed(self._features, whole)
        block_kernel = partial(kernels.run_in_block, kernel, to_arrow_schema(schema))
        cogrouped = rows.groupBy("block").cogroup(vectors.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda links, block_vectors: block_kernel(links, block_vectors), schema
        )

    def summed_pieces(self) -> DataFrame:
        """Aggregate the partial ``sums`` of each split key in `pieces`."""
        key = self._blocks.key
        sums = self.run(
            kernels.partial_systems, self.pieces, "sums array<double>", whole=False
        )
        salted_keys = [key, F.pmod(F.hash("sums"), F.lit(PARTIAL_TOTALS))]
        for partition_keys in (
            [salted_keys, [key]]
            if self._blocks.most_pieces > PARTIAL_TOTALS
            else [[key]]
        ):
            sums = (
                sums.repartition(*partition_keys)
                .sortWithinPartitions(key)
                .mapInArrow(kernels.added_up, sums.schema)
            )
        return sums

    def solve(self, nonnegative: bool = False) -> DataFrame:
        """Solve the equations and return each key with its ``solution``."""
        kernel = partial(kernels.solve_systems, nonnegative=nonnegative)
        solutions = self.run(kernel, self.whole, "solution array<float>", whole=True)
        if self.pieces is None:
            return solutions
        solve_from_sums = partial(kernel, table=None, **self._terms)
        return solutions.unionByName(
            self.summed_pieces().mapInArrow(solve_from_sums, solutions.schema)
        )


def solve_per_key(
    observations: DataFrame,
    key: str,
    features: DataFrame,
    prior: np.ndarray,
    ridge_per_row: float = 0.0,
) -> DataFrame:
    """Solve `NormalEquations` for rows with a key, label, ``weight`` and ``target``; return ``key, solution``."""
    labels = features.drop("features")
    blocks = build_blocks_with_vectors(
        observations.select(key, *labels.columns, "weight", "target"), key, labels
    )
    return NormalEquations(blocks, features, prior, ridge_per_row).solve()
