"""Detect benchmark passages in training documents, allowing for word substitutions.

Both sides are hashed with the same spaced seeds and joined on the hashes. Each candidate window is then
verified word by word, and adjacent or overlapping matches are merged into a single overlap.

Two optimizations keep the join small without losing matches. A size-bounded Bloom filter of the
benchmark seeds discards most windows during the scan. Windows are also deduplicated before the join,
so a passage repeated across many documents is verified only once.

Words are alphanumeric runs, compared case-insensitively. Null or empty text on either side has no
words. Long texts are processed in chunks to bound memory usage.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.llm.kernels.arrays import list_column, lengths_to_offsets
from reelkin.llm.kernels.spaced_seeds import (
    FILTER_SHIFTS,
    SeedScheme,
    Words,
    probe_bloom_filter,
)
from reelkin.llm.rows import row_key, sanitize_text, join_findings, drop_rows_by_key
from reelkin.llm.tasks import Batches, map_partitions, map_batches
from reelkin.operators.joins import lookup_join, tiled_join
from reelkin.sources.scratch import materialize

log = logging.getLogger("reelkin")

# Cap the Bloom filter at 2 ** 22 64-bit words. Overfilling it only sends more false positives to the join.
MAX_FILTER_BITS = 22

_ITEM_WINDOWS = "item_id bigint, item_words string, seeds array<bigint>"
_DOCUMENT_WINDOWS = (
    "row_key struct<id: bigint, text_hash: bigint>, first_word bigint, start bigint, ends array<bigint>,"
    " words string, seeds array<bigint>"
)


def _group_seeds_by_window(
    hits: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, pa.Array]:
    """Group (start word indices, seeds) pairs, returning the distinct starts and a seed list for each."""
    positions, seeds = map(np.concatenate, zip(*hits))
    starts, counts = np.unique(positions, return_counts=True)
    return starts, list_column(
        seeds[np.argsort(positions, kind="stable")].view(np.int64),
        lengths_to_offsets(counts),
    )


def _extract_item_windows(
    schemes: list[SeedScheme], item_ids: pa.Array, texts: pa.Array
) -> list:
    """Extract full-width windows from long items and one window per short item. The last scheme is the widest."""
    words = Words(texts)
    max_window = schemes[-1].window
    hits = []
    sizes = np.diff(words.offsets).clip(max=max_window)[words.texts]
    for scheme in schemes:
        positions = np.flatnonzero(
            (sizes == scheme.window) & (words.n_left >= scheme.window)
        )
        hits += [(positions, seeds[positions]) for seeds in words.masked_seeds(scheme)]
    starts, seeds = _group_seeds_by_window(hits)
    return [
        item_ids.take(words.texts[starts]),
        words.spell(starts, sizes[starts]),
        seeds,
    ]


def _filter_candidate_windows(
    words: Words, schemes: list[SeedScheme], bitmap: np.ndarray, keys: pa.Array
) -> list:
    max_window, hits = schemes[-1].window, []
    for scheme in schemes:
        for seeds in words.masked_seeds(scheme):
            positions = probe_bloom_filter(seeds[: words.n_settled], bitmap)
            positions = positions[words.n_left[positions] >= scheme.window]
            hits.append((positions, seeds[positions]))
    starts, seeds = _group_seeds_by_window(hits)
    doc_indices = words.texts[starts]
    sizes = np.minimum(words.n_left[starts], max_window)
    doc_offsets = words.text_starts[doc_indices] - words.chars_before[doc_indices]
    steps = np.arange(max_window)
    ends = words.ends[(starts[:, None] + steps)[steps < sizes[:, None]]] - np.repeat(
        doc_offsets, sizes
    )
    return [
        keys.take(doc_indices),
        starts - words.offsets[doc_indices] + words.words_before[doc_indices],
        words.starts[starts] - doc_offsets,
        list_column(ends, lengths_to_offsets(sizes)),
        words.spell(starts, sizes),
        seeds,
    ]


def _extract_document_windows(
    schemes: list[SeedScheme], bitmap: Broadcast, parts: Batches
) -> Iterator[list]:
    for keys, texts in parts:
        for words in Words.in_sections(texts, schemes[-1].window):
            yield _filter_candidate_windows(words, schemes, bitmap.value, keys)


def item_coverage(benchmark: DataFrame, scheme: SeedScheme = SeedScheme()) -> DataFrame:
    """Return ``item_id, n_words, is_tested`` per row. Only items shorter than ``shortest_item`` are skipped."""

    def count_words(item_ids: pa.Array, texts: pa.Array) -> list:
        return [item_ids, np.diff(Words(texts).offsets)]

    items = benchmark.select("item_id", sanitize_text("text"))
    word_counts = map_batches(items, count_words, "item_id bigint, n_words bigint")
    return word_counts.withColumn("is_tested", F.col("n_words") >= scheme.shortest_item)


def _schemes_by_length(benchmark: DataFrame, scheme: SeedScheme) -> list[SeedScheme]:
    """Return a scheme for each window length the benchmark needs, with the full-width scheme last."""
    length = F.when(F.col("is_tested"), F.least("n_words", F.lit(scheme.window)))
    counts_by_length = dict(
        item_coverage(benchmark, scheme).groupBy(length).count().collect()
    )
    if n_untested := counts_by_length.pop(None, 0):
        log.warning("%s benchmark items have too few words to be tested.", n_untested)
    return [
        scheme.narrowed(n_words)
        for n_words in sorted({*counts_by_length, scheme.window})
    ]


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter with at least four 64-bit words per ``seed``, up to the size cap."""
    n_bits = min(MAX_FILTER_BITS, item_seeds.count().bit_length() + 2)
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in FILTER_SHIFTS
    )
    blocks = item_seeds.groupBy(F.shiftrightunsigned("seed", 64 - n_bits)).agg(
        F.expr(f"bit_or({bitmask})")
    )
    indices, values = (column.to_numpy() for column in blocks.toArrow().columns)
    bitmap = np.zeros(1 << n_bits, np.uint64)
    bitmap[indices] = values.view(np.uint64)
    return bitmap


def _find_matching_windows(
    documents: DataFrame, benchmark: DataFrame, scheme: SeedScheme
) -> DataFrame:
    """Return each document window that matches the benchmark, along with its best-matching item."""
    items = benchmark.select("item_id", sanitize_text("text"))
    schemes = _schemes_by_length(benchmark, scheme)
    item_seeds = materialize(
        map_batches(items, partial(_extract_item_windows, schemes), _ITEM_WINDOWS)
        .groupBy("item_words", "seeds")
        .agg(F.min("item_id").alias("item_id"))
        .select("item_id", "item_words", F.explode("seeds").alias("seed"))
    )
    bitmap = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )
    texts = documents.select(row_key(), sanitize_text("text"))
    scan = partial(_extract_document_windows, schemes, bitmap)
    windows = materialize(map_partitions(texts, scan, _DOCUMENT_WINDOWS))
    distinct_windows = materialize(windows.select("words", "seeds").distinct())

    item_words = F.split("item_words", " ")
    n_words = F.array_size(item_words)
    word_matches = F.zip_with(
        F.split("words", " "), item_words, lambda left, right: left == right
    )
    n_matching = F.array_size(F.filter(word_matches, lambda is_match: is_match))
    max_substitutions = F.floor(scheme.max_substitutions * n_words / scheme.window)
    match = F.struct(
        "item_id",
        n_words.alias("n_words"),
        (n_words - n_matching).alias("substitutions"),
    )
    matches = materialize(
        tiled_join(
            distinct_windows.select("words", F.explode("seeds").alias("seed")),
            item_seeds,
            "seed",
        )
        .filter(n_words - n_matching <= max_substitutions)
        .groupBy("words")
        .agg(F.min_by(match, F.struct(-n_matching, "item_id", n_words)).alias("match"))
        .select("words", "match.*")
    )
    return lookup_join(windows.drop("seeds"), matches, "words")


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Return ``row_key, item_id, start, end, n_words, is_verbatim`` for each span matching a benchmark item.

    ``start`` and ``end`` are 0-based code point offsets. A window matching several items is assigned to the
    one with the most matching words, then the smallest id. Duplicate rows on either side count once.
    """
    windows = _find_matching_windows(documents, benchmark, scheme).selectExpr(
        *("row_key", "item_id", "first_word", "first_word + n_words AS end_word"),
        *("start", "ends[n_words - 1] AS end", "substitutions"),
    )
    window_spec = Window.partitionBy("row_key", "item_id").orderBy("first_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows.distinct()
        .withColumn("is_new", F.col("first_word") > prev_max_end)
        .withColumn("overlap", F.count_if("is_new").over(window_spec))
        .groupBy("row_key", "item_id", "overlap")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max("end_word") - F.min("first_word")).alias("n_words"),
            (F.max("substitutions") == 0).alias("is_verbatim"),
        )
        .drop("overlap")
    )


def build_contamination_report(
    documents: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Return ``doc_id, contaminated, overlaps`` per ``doc_id, text`` row, including duplicates and null ids.

    `benchmark` must have ``item_id, text``; extra columns in either input are ignored. ``overlaps`` lists
    the row's `find_benchmark_overlaps` results sorted by offset. An empty benchmark flags no documents.
    """
    overlap = F.struct("start", "end", "item_id", "n_words", "is_verbatim")
    overlaps = find_benchmark_overlaps(documents, benchmark, scheme).groupBy("row_key")
    overlaps = materialize(
        overlaps.agg(F.sort_array(F.collect_list(overlap)).alias("overlaps"))
    )
    return join_findings(documents, overlaps).select(
        "doc_id",
        F.col("overlaps").isNotNull().alias("contaminated"),
        F.coalesce("overlaps", F.array()).alias("overlaps"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Drop documents that overlap the benchmark, preserving all columns."""
    matched_keys = (
        _find_matching_windows(documents, benchmark, scheme)
        .select("row_key")
        .distinct()
    )
    return drop_rows_by_key(
        documents,
        row_key(),
        materialize(matched_keys).withColumn("keep_one", F.lit(False)),
    )
