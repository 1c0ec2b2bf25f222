"""Detect and collapse consecutive repetitions of a word or phrase.

These repetitions come from broken templates and generated text, and models trained on them learn to
repeat too. A *run* is a maximal periodic span of words, described by its smallest period, that is long
enough to satisfy a `RunRule`. Words are split on ASCII whitespace and compared exactly.

No shuffle is required. Each task indexes about a megabyte of text at a time. A longer text is indexed
in full because a period can be any length, which takes about 100 bytes per word.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm.kernels.arrays import (
    binary_column,
    flatten_bytes,
    list_column,
    offsets_to_segment_ids,
)
from reelkin.llm.kernels.periods import RunRule, find_runs
from reelkin.llm.rows import sanitize_text
from reelkin.llm.tasks import make_batch_udf, map_batches

RUN_FIELDS = ("start", "length", "period", "start_char", "end_char")

_RUN_TYPE = f"struct<{', '.join(f'{name}: bigint' for name in RUN_FIELDS)}>"
_REPORT_SCHEMA = f"doc_id bigint, n_words bigint, runs array<{_RUN_TYPE}>, n_dropped bigint, collapsed string"


def _uncovered_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true at positions outside all ``[start, end)`` intervals."""
    boundaries = np.concatenate([[0], starts, ends, [size]])
    order = np.argsort(boundaries, kind="stable")
    depths = np.repeat([0, 1, -1, 0], [1, len(starts), len(ends), 1])[order].cumsum()
    return np.repeat(depths[:-1] == 0, np.diff(boundaries[order]))


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the interleaved start and end byte offsets of the words in a flattened text buffer."""
    is_word_byte = (data != ord(" ")) & (
        data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    first_bytes, last_bytes = (
        np.flatnonzero(is_word_byte & ~mask)
        for mask in (continues_word[:-1], continues_word[1:])
    )
    return np.stack([first_bytes, last_bytes + 1], axis=1, dtype=np.int32).ravel()


def _encode_words(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Encode words as integer IDs. Each text uses a disjoint ID range, so runs cannot span texts."""
    encoded = words.dictionary_encode()
    dtype = np.int32 if len(offsets) * len(encoded.dictionary) < 1 << 31 else np.int64
    return (
        offsets_to_segment_ids(offsets, dtype) * len(encoded.dictionary)
        + encoded.indices.to_numpy()
    )


class _TextBatch:
    """A batch of texts tokenized into a flat word array, with the runs detected in it."""

    def __init__(self, texts: pa.Array, rule: RunRule):
        self._data, self._text_bytes = flatten_bytes(texts)
        boundaries = _find_word_boundaries(self._data, self._text_bytes)
        word_starts = boundaries[::2]
        word_ends = boundaries[1::2]
        self._words = binary_column(self._data, np.append(0, boundaries)).take(
            np.arange(1, len(boundaries), 2)
        )
        self.offsets = np.searchsorted(word_starts, self._text_bytes)

        self._starts, self._lengths, self._periods = find_runs(
            _encode_words(self._words, self.offsets), rule
        )
        self._owners = np.searchsorted(self.offsets, self._starts, side="right") - 1
        self._first_bytes = word_starts[self._starts]
        self._repeat_bytes = word_ends[self._starts + self._periods - 1]
        self._end_bytes = word_ends[self._starts + self._lengths - 1]
        self._kept = _uncovered_mask(
            self._starts + self._periods, self._starts + self._lengths, len(word_starts)
        )
        self.dropped_offsets = np.searchsorted(
            np.flatnonzero(~self._kept), self.offsets
        )

    def runs(self) -> pa.Array:
        continuation_offsets = np.flatnonzero(self._data & 0xC0 == 0x80)
        text_starts, start_chars, end_chars = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self._text_bytes[self._owners],
                self._first_bytes,
                self._end_bytes,
            )
        )
        starts = self._starts - self.offsets[self._owners]
        fields = [
            starts,
            self._lengths,
            self._periods,
            start_chars - text_starts,
            end_chars - text_starts,
        ]
        run_offsets = np.searchsorted(self._owners, np.arange(len(self.offsets)))
        return list_column(pa.StructArray.from_arrays(fields, RUN_FIELDS), run_offsets)

    def without_repeats(self) -> pa.Array:
        """Return the texts with each dropped word and its preceding whitespace removed."""
        keep_mask = _uncovered_mask(
            self._repeat_bytes, self._end_bytes, len(self._data)
        )
        offsets = self._text_bytes - np.searchsorted(
            np.flatnonzero(~keep_mask), self._text_bytes
        )
        return binary_column(self._data[keep_mask], offsets)

    def kept_words(self, separator: str) -> pa.Array:
        words = list_column(
            self._words.filter(self._kept), self.offsets - self.dropped_offsets
        )
        return pc.binary_join(words, pa.scalar(separator.encode(), pa.large_binary()))


def _report_batch(
    rule: RunRule, separator: str | None, doc_ids: pa.Array, column: pa.Array
) -> list:
    batch = _TextBatch(column, rule)
    collapsed = (
        batch.without_repeats() if separator is None else batch.kept_words(separator)
    )
    return [
        doc_ids,
        np.diff(batch.offsets),
        batch.runs(),
        np.diff(batch.dropped_offsets),
        collapsed,
    ]


def report_runs(
    documents: DataFrame, rule: RunRule = RunRule(), separator: str | None = None
) -> DataFrame:
    """Return ``doc_id, n_words, runs, n_dropped, collapsed`` for each ``doc_id, text`` row.

    ``runs`` lists every run in the text, including overlapping and nested ones, sorted by start and period.
    Each has ``start``, ``length`` and ``period`` in words, and ``start_char`` and ``end_char`` in
    code points. Positions are zero-based. A word is dropped if it falls in any run after that run's
    first period. ``collapsed`` is the text with those words and their preceding whitespace removed or,
    if `separator` is given, the remaining words joined by it.

    Null text is treated as empty and has no runs. Each input row produces one output row, including
    duplicates, regardless of ID or text length. Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select("doc_id", sanitize_text("text"))
    return map_batches(texts, partial(_report_batch, rule, separator), _REPORT_SCHEMA)


def collapse_runs(documents: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Collapse runs in ``text`` as in `report_runs`, preserving null texts and all other columns."""

    def collapse_batch(column: pa.Array) -> pa.Array:
        return _TextBatch(column, rule).without_repeats()

    collapsed = make_batch_udf(documents.sparkSession, collapse_batch, "string")(
        sanitize_text("text")
    )
    return documents.withColumn("text", F.when(F.col("text").isNotNull(), collapsed))
