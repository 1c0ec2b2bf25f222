"""Near-duplicate detection with SimHash (Charikar, 2002), using a self-join of binary tries.

Fingerprints are deduplicated first. The trie is then partitioned into subtrees that tasks can join
independently: if the bits are split into ``max_distance + 1`` blocks, two fingerprints within that
distance match on at least one block, so using each block in turn as the trie prefix puts them under
the same node at least once. A subtree that is too large for a task is split again on the bits that
vary within it, so no match is lost at any scale.

Null and blank texts have no words. Their fingerprint is zero and is matched like any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.kernels.hamming_trie import find_spanning_edges
from reelkin.llm.kernels.sections import SECTION_BYTES
from reelkin.llm.rows import row_key, drop_rows_by_key
from reelkin.llm.tasks import Batches, map_partitions, map_batches
from reelkin.operators.graphs import connected_components
from reelkin.operators.joins import lookup_join, spread
from reelkin.operators.reports import union_all
from reelkin.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Maximum number of distinct fingerprints in a subtree joined by a single task.
SUBTREE_LEAVES = 1 << 15

# Number of shingles per batch when counting set bits.
_VOTES_AT_ONCE = (1 << 16) - 1

_WORD_END = re.compile(rb"\s|\Z")


def _shingles_by_section(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one section at a time, carrying trailing words over to the next section."""
    words, n_words, start = [], 0, 0
    while start < len(text):
        end = _WORD_END.search(text, start + SECTION_BYTES).end()
        new_words = text[start:end].lower().split()
        words = words[max(len(words) - shingle_words + 1, 0) :] + new_words
        n_words, start = n_words + len(new_words), end
        yield map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    if 0 < n_words < shingle_words:
        yield iter([b" ".join(words)])


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the unsigned SimHash of UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    Only A to Z are lower-cased, and only ASCII whitespace separates words. Every occurrence of a
    shingle is counted. A text with fewer than `shingle_words` words is one shingle. Working memory
    does not grow with the text length.
    """
    shingles = chain.from_iterable(_shingles_by_section(text, shingle_words))
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while hash_batch := b"".join(islice(hashes, _VOTES_AT_ONCE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes())


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``row_key`` and a signed 64-bit ``fingerprint`` for each ``doc_id, text`` row."""

    def fingerprint_batch(keys: pa.Array, texts: pa.Array) -> list:
        hashes = [
            compute_simhash(text or b"", shingle_words) for text in texts.to_pylist()
        ]
        return [keys, np.array(hashes, np.uint64).view(np.int64)]

    keyed = documents.select(row_key(), F.col("text").cast("binary"))
    return map_batches(
        keyed,
        fingerprint_batch,
        "row_key struct<id: bigint, text_hash: bigint>, fingerprint bigint",
    )


def _extend_paths(n_blocks: int) -> Column:
    """Split the ``varying`` bitmask into `n_blocks` blocks and return the ``path`` mask extended by each."""
    bits = "filter(transform(sequence(0, 63), n -> shiftleft(1L, n)), bit -> (varying & bit) <> 0)"
    block_bits = f"filter({bits}, (bit, index) -> index % {n_blocks} = block)"
    extended_path = f"aggregate({block_bits}, path, (mask, bit) -> mask | bit)"
    return F.expr(
        f"transform(sequence(0, {n_blocks - 1}), block -> {extended_path}) AS paths"
    )


def _leaves_by_path(df: DataFrame) -> DataFrame:
    exploded = df.selectExpr("fingerprint", "explode(paths) AS path")
    return exploded.selectExpr("path", "fingerprint & path AS node", "fingerprint")


def _build_subtrees(unique_hashes: DataFrame, max_distance: int) -> DataFrame:
    """Partition fingerprints into subtrees as ``path, node, fingerprint``, where ``node = fingerprint & path``.

    A subtree reached by two different sequences of splits appears twice.
    """
    # A subtree with at most max_distance varying bits cannot be split, so the limit must allow for its size.
    max_leaves = max(SUBTREE_LEAVES, 1 << max_distance)
    child_paths = _extend_paths(max_distance + 1)
    [root_paths] = (
        unique_hashes.sparkSession.sql("SELECT 0L AS path, -1L AS varying")
        .select(child_paths)
        .first()
    )
    leaves = _leaves_by_path(
        unique_hashes.withColumn("paths", F.lit(root_paths).cast("array<long>"))
    )
    levels = []
    while True:
        nodes = leaves.groupBy("path", "node").agg(
            F.count("*").alias("size"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        oversized_nodes = materialize(
            nodes.filter(F.col("size") > max_leaves).select("path", "node", child_paths)
        )
        if oversized_nodes.isEmpty():
            return union_all([*levels, leaves])
        with_child_paths = materialize(
            lookup_join(leaves, oversized_nodes, ["path", "node"], "left")
        )
        levels.append(with_child_paths.filter("paths IS NULL").drop("paths"))
        leaves = _leaves_by_path(with_child_paths).distinct()


def _join_subtrees(max_distance: int, parts: Batches) -> Iterator[list[np.ndarray]]:
    """Self-join each subtree of a sorted partition.

    The last subtree of each batch is buffered because it may continue in the next batch.
    """

    def same_subtree_as_next(rows: np.ndarray) -> np.ndarray:
        return (rows[:2, 1:] == rows[:2, :-1]).all(axis=0)

    pending = np.empty((3, 0), np.int64)
    for batch in parts:
        rows = np.hstack([pending, np.stack([column.to_numpy() for column in batch])])
        rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))]
        complete, pending = np.hsplit(
            rows, [np.flatnonzero(~same_subtree_as_next(rows)).max(initial=-1) + 1]
        )
        yield find_spanning_edges(
            complete[2].copy(), same_subtree_as_next(complete), max_distance
        )
    yield find_spanning_edges(
        pending[2].copy(), same_subtree_as_next(pending), max_distance
    )


def fingerprint_components(
    unique_hashes: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``fingerprint, component`` for fingerprints within Hamming distance `max_distance` of another.

    `unique_hashes` is a materialized table of distinct fingerprints. Each connected component is
    identified by one of its members.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must lie from 0 to 16.")
    leaves = spread(
        _build_subtrees(unique_hashes.select("fingerprint"), max_distance),
        "path",
        "node",
    )
    leaves = leaves.select("path", "node", "fingerprint").sortWithinPartitions(
        "path", "node", "fingerprint"
    )
    edges = map_partitions(
        leaves, partial(_join_subtrees, max_distance), "node1 bigint, node2 bigint"
    )
    return connected_components(edges.distinct()).withColumnRenamed(
        "node", "fingerprint"
    )


def _with_group_representatives(
    fingerprinted: DataFrame, max_distance: int
) -> DataFrame:
    """Add ``leader`` to the materialized fingerprints: the group's smallest row key, or null for a singleton."""
    min_key = F.min_by(
        "row_key", F.struct(F.col("row_key.id").isNull(), "row_key")
    ).alias("row_key")
    unique_hashes = materialize(
        fingerprinted.groupBy("fingerprint").agg(min_key, F.count("*").alias("n_rows"))
    )
    grouped = materialize(
        lookup_join(
            unique_hashes,
            fingerprint_components(unique_hashes, max_distance),
            "fingerprint",
            "left",
        )
        .filter("n_rows > 1 OR component IS NOT NULL")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = materialize(
        grouped.groupBy("component").agg(min_key).withColumnRenamed("row_key", "leader")
    )
    group_lookup = materialize(
        lookup_join(grouped, representatives, "component").select(
            "fingerprint", "leader"
        )
    )
    return lookup_join(fingerprinted, group_lookup, "fingerprint", "left")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each ``doc_id, text`` row, including duplicates.

    The fingerprint has 16 hex digits. ``component_id`` is the smallest id in the row's connected
    component, including its own; it is null only if all those ids are null. Other columns are ignored.
    """
    grouped = _with_group_representatives(
        materialize(fingerprints(documents, shingle_words)), max_distance
    )
    return grouped.select(
        F.col("row_key.id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.coalesce("leader", "row_key")["id"].alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group (smallest id, nulls last), preserving all columns."""
    grouped = _with_group_representatives(
        materialize(fingerprints(documents, shingle_words)), max_distance
    )
    duplicate_keys = (
        grouped.filter("leader IS NOT NULL")
        .groupBy("row_key", F.expr("row_key = leader AS keep_one"))
        .count()
        .filter("NOT keep_one OR count > 1")
    )
    return drop_rows_by_key(
        documents, row_key(), materialize(duplicate_keys.drop("count"))
    )
