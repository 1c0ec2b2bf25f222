"""Block-partitioned links, with a routing table that sends each vector once to each block that needs it.

Solving for a *key*, such as a movie, requires the vectors of all its *labels*, the users who rated it.
Joining a vector to every link would shuffle links * rank values. Instead, the narrow link rows are
partitioned into blocks once, and all keys in a block share the vectors sent to it.

Sharing requires many keys per block, regardless of how many links each has. Keys of similar popularity
are therefore grouped into bands, and a band too large for one block is split by label into stripes.
Each label's vector is then shuffled only once per band.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import cached_property, partial
from threading import Lock, RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.functions import kernels
from reelkin.operators.joins import choose_growth_factor, lookup_join, spread
from reelkin.operators.ratings import count_rows_by_key
from reelkin.sources.scratch import materialize

# Approximate maximum number of links per block, which also bounds the vectors held by its task.
BLOCK_LINKS = 500_000

# Number of keys in a striped band. Each key has its own partial sums in every stripe.
BAND_KEYS = 1_000

# Approximate maximum number of a key's links collected into a single row.
PIECE_ROWS = 20_000

# Bounds on the factor that scales block and band sizes toward a target block count.
MIN_SCALE = 0.2
MAX_SCALE = 3

# Maximum ratio between the link counts of keys in the same tier.
_TIER_FACTOR = 16

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_batch_config_lock = Lock()


@contextmanager
def _limit_batches_by_rows(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches by row count only. The per-row size check costs more than processing a narrow row."""
    with _batch_config_lock:
        previous_limit = spark.conf.get(_BATCH_BYTES)
        spark.conf.set(_BATCH_BYTES, 2**31 - 1)
        try:
            yield
        finally:
            spark.conf.set(_BATCH_BYTES, previous_limit)


def _lookup_by_tier(values: dict[int, int]) -> Column:
    return F.lit([values.get(tier, 1) for tier in range(max(values) + 1)])[
        F.col("tier")
    ]


class LinkBlocks:
    """Distinct links of `key`, `label` and value columns, materialized for reuse across iterations.

    The layout depends only on the links, not on the cluster or the vectors. If `target_blocks` is set,
    the block size is scaled, within bounds, to produce approximately that many blocks.

    Attributes:
        n_blocks: Upper bound on the number of blocks.
        most_pieces: Upper bound on the number of `rows` per key.
    """

    def __init__(
        self, links: DataFrame, key: str, label: str, target_blocks: int | None = None
    ):
        self.key = key
        self.label = label
        self._n_links = links.count()
        self._values = [name for name in links.columns if name not in (key, label)]
        scale = (
            min(max(self._n_links / target_blocks / BLOCK_LINKS, MIN_SCALE), MAX_SCALE)
            if target_blocks
            else 1
        )
        self._links, self.n_blocks, self.most_pieces = self._placed(
            links, self._n_links, scale
        )
        self._stored = {}
        self._storing = RLock()
        self._scratch_context = copy_context()

    def _stored_once(
        self, name: str, build_table: Callable[[], DataFrame]
    ) -> DataFrame:
        """Materialize a table on first use, in the original scratch context so it outlives the calling iteration."""
        with self._storing:
            if name not in self._stored:
                self._stored[name] = self._scratch_context.copy().run(build_table)
            return self._stored[name]

    @property
    def rows(self) -> DataFrame:
        """Grouped links: ``block``, the key, ``is_whole``, ascending ``labels`` and one array per value column.

        A split key has multiple rows, possibly in different blocks.
        """
        return self._stored_once("rows", self._gathered)

    def _gathered(self) -> DataFrame:
        group_cols = ["block", self.key, "is_whole"]
        array_cols = [self.label, *self._values]
        links = self._links.select(*group_cols, "piece", *array_cols)
        schema_template = links.select(
            *group_cols, "piece", *(F.array(name).alias(name) for name in array_cols)
        )
        collect_links = partial(
            kernels.gathered_links, row=[*group_cols, "piece"], listed=array_cols
        )
        partitioned = spread(
            links,
            *group_cols,
            "piece",
            growth=choose_growth_factor(links, self._n_links),
        )
        rows = partitioned.mapInArrow(
            collect_links, schema_template.schema.toNullable()
        )
        with _limit_batches_by_rows(rows.sparkSession):
            return materialize(
                rows.selectExpr(*group_cols, f"{self.label} AS labels", *self._values)
            )

    @cached_property
    def by_block(self) -> DataFrame:
        """The `rows`, partitioned and sorted by block."""
        n_partitions = int(
            self._links.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return self.rows.repartition(n_partitions, "block").sortWithinPartitions(
            "block"
        )

    def packed(self, value: str, n_shards: int) -> DataFrame:
        """Materialize one row per ``block``, with its ``content`` serialized by `kernels.packed_links`.

        Links are sent directly to their blocks in a single shuffle of compressed columns.
        """
        links = self._links.selectExpr(
            "block", self.key, "int(if(is_whole, -1, piece))", self.label, value
        )
        serialized = links.mapInArrow(kernels.dealt_links, "block bigint, links binary")
        pack = partial(kernels.packed_links, n_shards=n_shards)
        by_block = serialized.repartition(2 * self.n_blocks, "block").groupBy("block")
        with _limit_batches_by_rows(links.sparkSession):
            return materialize(
                by_block.applyInArrow(
                    lambda group: pack(group), "block bigint, content binary"
                )
            )

    def _placed(
        self, links: DataFrame, n_links: int, scale: float
    ) -> tuple[DataFrame, int, int]:
        """Return the links with ``block, piece, is_whole`` added, and upper bounds on blocks and pieces per key."""
        threshold = min(BLOCK_LINKS // BAND_KEYS, PIECE_ROWS)
        tier = F.expr(f"int(ceil(log({_TIER_FACTOR}, n_rows / {threshold})))")
        hot_keys = materialize(
            count_rows_by_key(links, self.key)
            .filter(f"n_rows > {threshold}")
            .withColumn("tier", tier)
        )
        tier_stats = (
            hot_keys.groupBy("tier")
            .agg(F.count("*"), F.sum("n_rows"), F.max("n_rows"))
            .collect()
        )

        n_regular_links = n_links - sum(
            n_tier_links for _, _, n_tier_links, _ in tier_stats
        )
        bands = {0: int(n_regular_links / (BLOCK_LINKS * scale)) + 1}
        stripes = {0: 1}
        for tier_id, n_keys, n_tier_links, _ in tier_stats:
            n_blocks = math.ceil(n_tier_links / (BLOCK_LINKS * scale))
            bands[tier_id] = min(n_blocks, math.ceil(n_keys / (BAND_KEYS * scale)))
            stripes[tier_id] = math.ceil(n_blocks / bands[tier_id])

        band = F.pmod(F.xxhash64(self.key), _lookup_by_tier(bands))
        stripe = F.pmod(F.xxhash64(self.label), _lookup_by_tier(stripes))
        n_pieces = F.ceil(F.col("n_rows") / _lookup_by_tier(stripes) / PIECE_ROWS)
        layout_exprs = {
            "block": F.xxhash64("tier", band, stripe),
            "piece": F.pmod(F.hash(self.label), n_pieces),
            "is_whole": n_pieces * _lookup_by_tier(stripes) == 1,
        }
        tiered = lookup_join(links, hot_keys, self.key, "left").fillna(
            {"n_rows": 1, "tier": 0}
        )
        piece_counts = (
            stripes[n] * math.ceil(max_links / stripes[n] / PIECE_ROWS)
            for n, _, _, max_links in tier_stats
        )
        return (
            tiered.withColumns(layout_exprs),
            sum(bands[n] * stripes[n] for n in bands),
            max(piece_counts, default=1),
        )

    @property
    def routes(self) -> DataFrame:
        """Routing table of distinct ``block`` and label pairs, with ``in_whole`` and ``in_pieces`` usage flags."""
        links = self.by_block.select(
            "block", "is_whole", F.explode("labels").alias(self.label)
        )
        usage_flags = F.max("is_whole").alias("in_whole"), (~F.min("is_whole")).alias(
            "in_pieces"
        )
        return self._stored_once(
            "routes",
            lambda: materialize(links.groupBy("block", self.label).agg(*usage_flags)),
        )

    def routed(self, vectors: DataFrame, whole: bool) -> DataFrame:
        """Replicate each label's row once per ``block`` that needs it, for unsplit keys if `whole`, else split keys."""
        routes = self.routes.filter("in_whole" if whole else "in_pieces").select(
            "block", self.label
        )
        return routes.join(vectors.hint("merge"), self.label).select(
            "block", *vectors.columns
        )

    @contextmanager
    def held_in_place(self) -> Iterator[None]:
        """Cache the blocks on first use so that later iterations shuffle only vectors."""
        self.by_block.persist()
        try:
            yield
        finally:
            self.by_block.unpersist()
