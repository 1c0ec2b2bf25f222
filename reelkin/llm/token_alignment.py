"""Token alignment between two tokenizers, for projecting labels, scores or embeddings across them.

Both sides, A and B, encode the text with a leading space. A *link* is two token occurrences whose byte
ranges overlap, and the token boundaries shared by both sides split a document into *groups*. Alignment
needs no shuffle. Counting linked id pairs over a corpus shuffles only each task's distinct pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.llm.kernels.alignment import Alignment, Tokens
from reelkin.llm.kernels.arrays import (
    binary_column,
    flatten_bytes,
    list_column,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from reelkin.llm.kernels.token_values import POOLINGS, carried
from reelkin.llm.kernels.sections import SectionAccumulator, split_sections
from reelkin.llm.rows import unique_column_name, sanitize_text
from reelkin.llm.tasks import Batches, make_batch_udf, map_partitions, map_batches
from reelkin.llm.vocabularies import Vocabulary, VocabularyFile
from reelkin.operators.joins import lookup_join
from reelkin.sources.scratch import materialize

# A pair of token ids is packed into one integer, ``id_a << ID_BITS | id_b``.
ID_BITS = 21
_SPELLED_ID_BYTES = len(f"{1 << ID_BITS},")

# Number of most frequent pairs to broadcast, at 17 bytes each. The rest are looked up with a join.
FREQUENT_PAIRS = 1 << 20

# Number of pairs a task buffers before emitting partial counts.
_PAIRS_AT_ONCE = 1 << 22

_SUMMARY = (
    "doc_id bigint, is_aligned boolean, n_a bigint, n_b bigint, n_groups bigint, n_links bigint,"
    " groups string, pairs binary, pair_links binary"
)
_POSITIONS = ("ids_a", "ids_b", "ends_a", "ends_b", "links_a", "links_b")
_SCORES = "struct<n_best: bigint, count_sum: bigint, rare: array<struct<pair: bigint, n_links: int>>>"


def _encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> tuple[Tokens, np.ndarray]:
    """Return the tokens of `texts` and a mask of the texts that round-trip exactly."""
    ids, offsets = vocabulary.encode(texts)
    decoded, byte_offsets = flatten_bytes(vocabulary.token_bytes.take(ids))
    is_exact = pc.equal(
        binary_column(decoded, byte_offsets[offsets]), texts.cast(pa.large_binary())
    )
    return Tokens(
        ids, np.diff(byte_offsets).astype(np.uint16), offsets
    ), is_exact.to_numpy(zero_copy_only=False)


def _filter_tokens_by_text(tokens: Tokens, text_mask: np.ndarray) -> Tokens:
    if text_mask.all():
        return tokens
    counts = np.diff(tokens.offsets)
    token_mask = np.repeat(text_mask, counts)
    return Tokens(
        tokens.ids[token_mask],
        tokens.sizes[token_mask],
        lengths_to_offsets(counts * text_mask),
    )


def _count_linked_pairs(alignment: Alignment) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct packed (document index, id_a, id_b) keys and the link count of each."""
    keys = offsets_to_segment_ids(
        alignment.link_offsets
    ) << ID_BITS | alignment.a.ids.take(alignment.link_a)
    return np.unique(
        keys << ID_BITS | alignment.b.ids.take(alignment.link_b), return_counts=True
    )


def _pack_pairs(
    section_counts: list[tuple[np.ndarray, np.ndarray]], n_texts: int
) -> list[pa.Array]:
    keys, n_links = map(np.concatenate, zip(*section_counts))
    order = np.argsort(keys, kind="stable")
    keys = keys.take(order)
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    keys, n_links = keys.take(run_starts), np.add.reduceat(
        n_links.take(order), run_starts
    )
    offsets = np.searchsorted(keys, np.arange(n_texts + 1) << 2 * ID_BITS)
    return [
        binary_column(values, offsets)
        for values in (keys % (1 << 2 * ID_BITS), n_links.astype("<i4"))
    ]


def _build_position_columns(
    parts: list[Tokens], links: list[tuple[np.ndarray, np.ndarray]]
) -> list[pa.Array]:
    """Return one side's token ids, end byte offsets and linked token indices, relative to each text."""
    ids = np.concatenate([part.ids for part in parts])
    offsets = sum(part.offsets for part in parts)
    byte_offsets = lengths_to_offsets(np.concatenate([part.sizes for part in parts]))
    ends = byte_offsets[1:] - np.repeat(byte_offsets[offsets[:-1]], np.diff(offsets))
    section_offsets = lengths_to_offsets([len(part.ids) for part in parts])
    token_indices = np.concatenate(
        [indices + start for (indices, _), start in zip(links, section_offsets)]
    )
    link_offsets = sum(text_offsets for _, text_offsets in links)
    token_indices -= np.repeat(offsets[:-1], np.diff(link_offsets))
    columns = ((ids, offsets), (ends, offsets), (token_indices, link_offsets))
    return [
        list_column(values.astype(np.int32), text_offsets)
        for values, text_offsets in columns
    ]


def _align_batch(
    files: list[VocabularyFile], positions: bool, doc_ids: pa.Array, texts: pa.Array
) -> list:
    vocabularies = [file.open() for file in files]
    if any(len(vocabulary.token_bytes) > 1 << ID_BITS for vocabulary in vocabularies):
        raise ValueError(f"A vocabulary may have {1 << ID_BITS} ids at most.")
    sides = [
        [_encode_texts(vocabulary, part) for part in split_sections(texts, " ")]
        for vocabulary in vocabularies
    ]
    is_aligned = np.all([is_exact for side in sides for _, is_exact in side], axis=0)
    sides = [
        [_filter_tokens_by_text(tokens, is_aligned) for tokens, _ in side]
        for side in sides
    ]

    groups = SectionAccumulator(
        np.uint8,
        _SPELLED_ID_BYTES * sum(len(part.ids) for side in sides for part in side),
    )
    counts, pairs, links = 0, [], ([], [])
    for alignment in map(Alignment, *sides):
        counts += np.diff(
            [
                alignment.a.offsets,
                alignment.b.offsets,
                alignment.group_offsets,
                alignment.link_offsets,
            ]
        )
        groups.add(*alignment.spelled_groups())
        pairs.append(_count_linked_pairs(alignment))
        if positions:
            links[0].append((alignment.link_a, alignment.link_offsets))
            links[1].append((alignment.link_b, alignment.link_offsets))
    groups = pc.binary_slice(binary_column(*groups.result()), 0, -1)
    columns = [doc_ids, is_aligned, *counts, groups, *_pack_pairs(pairs, len(texts))]
    if positions:
        columns += [
            column
            for pair in zip(*map(_build_position_columns, sides, links))
            for column in pair
        ]
    return columns


def align_tokens(
    documents: DataFrame, path_a: str, path_b: str, positions: bool = True
) -> DataFrame:
    """Align each ``doc_id, text`` row using two local tokenizer files, byte-level ``.json`` or ``.model``.

    Returns ``doc_id``, the counts ``n_a, n_b, n_groups, n_links``, and:

    - ``groups``: the token ids of each group, A's and then B's, formatted as ``a1,a2|b1;a3|b2,b3``.
    - ``pairs, pair_links``: the distinct linked pairs and their link counts, packed as 64-bit and
      32-bit little-endian integers, for `count_pairs` and `score_links`.
    - With `positions`, for each side: ``ids``, their ``ends`` as byte offsets in the space-prefixed text,
      and ``links``, the zero-based index of that side's token in each link.

    ``is_aligned`` is false if either side's tokens do not decode to the exact text, as when a tokenizer
    normalises it. Such a text has no tokens, like a null or empty one. Special token strings are treated
    as plain text. Every input row produces a result, regardless of its id or length, including duplicates.
    Long texts are aligned in sections and use about 20 bytes of memory per input byte, including the result.
    Other columns are ignored, and an empty input returns no rows.
    """
    files = [VocabularyFile(documents.sparkSession, path) for path in (path_a, path_b)]
    texts = documents.select("doc_id", sanitize_text("text"))
    texts = texts.withColumn("text", F.expr("if(text = '', '', ' ' || text)"))
    schema = ", ".join(
        [_SUMMARY, *(f"{name} array<int>" for name in _POSITIONS if positions)]
    )
    return map_batches(texts, partial(_align_batch, files, positions), schema)


def project_token_values(
    aligned: DataFrame,
    column: str,
    pooling: Literal["sum", "mean", "max"] = "sum",
    target: Literal["a", "b"] = "b",
) -> DataFrame:
    """Project an array `column` of per-token values from one side onto the `target` side.

    `aligned` must have the position columns from `align_tokens`. Each target token pools the values of
    the source tokens it overlaps:

    - ``sum`` distributes each value over its token's bytes. This preserves every group's total, as
      required for log-probabilities.
    - ``mean`` averages over the target token's bytes, which suits scores and weights.
    - ``max`` takes the maximum, so that a mask or label covers every token it overlaps.

    The result is an array of doubles. It is null if the input array is null or its length differs from
    the token count. A null or NaN value produces NaN only for the tokens it overlaps. All rows and other
    columns are preserved, and nothing is shuffled.
    """
    if pooling not in POOLINGS or target not in ("a", "b"):
        raise ValueError(
            f"Values are carried to side a or b, by one of: {', '.join(POOLINGS)}."
        )
    position_columns = [
        f"{name}_{side}"
        for side in ("ab" if target == "b" else "ba")
        for name in ("ends", "links")
    ]
    project_udf = make_batch_udf(
        aligned.sparkSession, partial(carried, pooling), "array<double>"
    )
    return aligned.withColumn(
        column, project_udf(F.col(column).cast("array<double>"), *position_columns)
    )


def _unpacked(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _count_partition_pairs(parts: Batches) -> Iterator[list[pa.Array]]:
    buffer = []
    for (pairs,) in parts:
        buffer.append(_unpacked(pairs, "<i8")[0])
        if sum(map(len, buffer)) >= _PAIRS_AT_ONCE:
            yield pa.chunked_array(buffer).value_counts().flatten()
            buffer = []
    yield pa.chunked_array(buffer, pa.int64()).value_counts().flatten()


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Return ``pair, id_a, id_b, n_documents, is_best`` for each token id pair linked in `aligned`.

    ``n_documents`` counts the rows containing the pair, including duplicates. ``is_best`` marks the most
    frequent pair for each ``id_a``, including ties. The best pairs map vocabulary A to vocabulary B.
    """
    counts = map_partitions(
        aligned.select("pairs"),
        _count_partition_pairs,
        "pair bigint, n_documents bigint",
    )
    max_count = F.max("n_documents").over(Window.partitionBy("id_a"))
    id_exprs = (
        f"int(shiftright(pair, {ID_BITS})) AS id_a",
        f"int(pair % {1 << ID_BITS}) AS id_b",
    )
    return (
        counts.groupBy("pair")
        .agg(F.sum("n_documents").alias("n_documents"))
        .selectExpr("pair", *id_exprs, "n_documents")
        .withColumn("is_best", F.col("n_documents") == max_count)
    )


def _score_batch(
    frequent: Broadcast, packed_pairs: pa.Array, packed_links: pa.Array
) -> pa.Array:
    """Return each row's ``n_best`` and ``count_sum`` over its `frequent` pairs, and its other pairs as ``rare``."""
    pair_index, n_documents, is_best = frequent.value
    (pairs, offsets), (n_links, _) = _unpacked(packed_pairs, "<i8"), _unpacked(
        packed_links, "<i4"
    )
    indices = pair_index.get_indexer(pairs)
    weights = n_links.astype(np.int64)
    sums = [
        segment_sums(values.take(indices) * weights, offsets)
        for values in (is_best, n_documents)
    ]
    unmatched = np.flatnonzero(indices < 0)
    rare_pairs = pa.StructArray.from_arrays(
        [pairs[unmatched], n_links[unmatched]], ["pair", "n_links"]
    )
    rare_pairs = list_column(rare_pairs, np.searchsorted(unmatched, offsets))
    return pa.StructArray.from_arrays(
        [*sums, rare_pairs], ["n_best", "count_sum", "rare"]
    )


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each row's links by frequency, using materialized `count_pairs` output from any corpus.

    Replaces ``pairs, pair_links`` with ``n_best``, the number of links whose pair is marked ``is_best``,
    and ``count_sum``, the sum of the pair counts over all links. Pairs missing from `counts` contribute zero.

    The top `FREQUENT_PAIRS` pairs are broadcast. Only links of the remaining pairs are shuffled, and
    none of those pairs can be a hot key.
    """
    spark = aligned.sparkSession
    scores_column = unique_column_name(aligned, "scores")
    top_pairs = counts.orderBy(F.desc("n_documents"), "pair").limit(FREQUENT_PAIRS)
    top_pairs = top_pairs.select("pair", "n_documents", "is_best").toArrow()
    # A missing pair gets index -1, so append a zero to both value arrays.
    values = (np.pad(column.to_numpy(), (0, 1)) for column in top_pairs.columns[1:])
    frequent = spark.sparkContext.broadcast(
        (pd.Index(top_pairs["pair"].to_numpy()), *values)
    )
    scores = make_batch_udf(spark, partial(_score_batch, frequent), _SCORES)(
        "pairs", "pair_links"
    )
    scored = aligned.withColumn(scores_column, scores).drop("pairs", "pair_links")
    totals = {name: F.col(scores_column)[name] for name in ("n_best", "count_sum")}
    if len(top_pairs) < FREQUENT_PAIRS:
        return scored.withColumns(totals).drop(scores_column)

    id_column = unique_column_name(scored, "serial")
    rare_sums_column = unique_column_name(scored, "more")
    scored = materialize(scored.withColumn(id_column, F.monotonically_increasing_id()))
    rare_pairs = lookup_join(
        scored.select(id_column, F.inline(F.col(scores_column)["rare"])), counts, "pair"
    )
    sums = "struct(sum(if(is_best, n_links, 0)) AS n_best, sum(n_documents * n_links) AS count_sum)"
    scored = scored.join(
        rare_pairs.groupBy(id_column).agg(F.expr(sums).alias(rare_sums_column)),
        id_column,
        "left",
    )
    totals = {
        name: subtotal + F.coalesce(F.col(rare_sums_column)[name], F.lit(0))
        for name, subtotal in totals.items()
    }
    return scored.withColumns(totals).drop(scores_column, id_column, rare_sums_column)
