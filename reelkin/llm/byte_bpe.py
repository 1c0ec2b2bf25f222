"""Byte-level BPE encoding and decoding from a ranks file, without a shuffle.

Texts are pre-tokenized with vectorized scans, and BPE merges run once per distinct piece. Each
token's starting byte offset is recorded so that any byte range can be decoded independently.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm.kernels.arrays import (
    binary_column,
    flatten_bytes,
    list_column,
    lengths_to_offsets,
)
from reelkin.llm.kernels.pair_merging import MergeTable
from reelkin.llm.kernels.piece_cache import ID_TYPE, PieceCache
from reelkin.llm.kernels.pretokenize import split_pieces
from reelkin.llm.kernels.sections import SectionAccumulator, split_sections
from reelkin.llm.rows import sanitize_text
from reelkin.llm.tasks import Batches, make_batch_udf, map_partitions

# The vocabulary is broadcast to every executor, so its size is capped.
MAX_TOKENS = 1 << 20

_UNKNOWN = "\N{REPLACEMENT CHARACTER}".encode()


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _decode_ids(vocab: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Decode each sequence of token ids, delimited by `offsets`, to bytes."""
    data, token_offsets = flatten_bytes(vocab.take(ids))
    return binary_column(data, token_offsets[offsets])


class ByteBpe:
    """A byte-level BPE tokenizer without special tokens. `ranks` maps each token's bytes to its id."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "The vocabulary must have a token for each of the 256 bytes."
            )
        if max(ranks.values()) >= MAX_TOKENS:
            raise ValueError(f"Ranks must be below {MAX_TOKENS}.")
        # The last entry is the fallback for out-of-vocabulary ids.
        vocab = [_UNKNOWN] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            vocab[rank] = token
        self._spark = spark
        self._tokens = spark.sparkContext.broadcast(pa.array(vocab, pa.large_binary()))
        self._merges = spark.sparkContext.broadcast(MergeTable(ranks))

    def encode(self, documents: DataFrame, round_trip: bool = False) -> DataFrame:
        """Tokenize each ``doc_id, text`` row into ``doc_id, ids, offsets``, regardless of its id or length.

        ``offsets`` holds each token's starting UTF-8 byte offset. Null or empty text produces no
        tokens, duplicate rows are preserved, and other columns are ignored. Long texts are processed
        in sections so that they need little memory beyond the output.

        `round_trip` adds ``packed`` (the ids as little-endian 32-bit integers) and ``decoded`` (the result
        of `decode` on them). Decoding here avoids the memory cost of a second Python worker per task.
        """
        vocab, merges = self._tokens, self._merges

        def encode_partition(batches: Batches) -> Iterator[list[pa.Array]]:
            cache = PieceCache(merges.value.merge)
            token_lengths = pc.binary_length(vocab.value).to_numpy()
            for doc_ids, texts in batches:
                n_bytes, bytes_consumed = len(flatten_bytes(texts)[0]), np.zeros(
                    len(texts), np.int64
                )
                all_ids, starts, decoded = (
                    SectionAccumulator(dtype, n_bytes)
                    for dtype in (ID_TYPE, np.int32, np.uint8)
                )
                for section in split_sections(texts):
                    ids, offsets = cache.ids(*split_pieces(section))
                    byte_offsets = lengths_to_offsets(token_lengths.take(ids))
                    shifts = np.repeat(
                        bytes_consumed - byte_offsets[offsets[:-1]], np.diff(offsets)
                    )
                    bytes_consumed += np.diff(byte_offsets[offsets])
                    all_ids.add(ids, offsets)
                    starts.add(byte_offsets[:-1] + shifts, offsets)
                    if round_trip:
                        decoded.add(
                            *flatten_bytes(_decode_ids(vocab.value, ids, offsets))
                        )
                round_trip_cols = [
                    binary_column(*acc.result())
                    for acc in (all_ids, decoded)
                    if round_trip
                ]
                yield [
                    doc_ids,
                    list_column(*all_ids.result()),
                    list_column(*starts.result()),
                    *round_trip_cols,
                ]

        schema = "doc_id bigint, ids array<int>, offsets array<int>"
        schema += ", packed binary, decoded binary" if round_trip else ""
        return map_partitions(
            documents.select("doc_id", sanitize_text("text")), encode_partition, schema
        )

    def decode(self, ids: Column | str = "ids") -> Column:
        """Decode token ids to bytes. A null array gives empty bytes; a null or unknown id gives U+FFFD."""
        vocab = self._tokens

        def decode_batch(batch: pa.Array) -> pa.Array:
            unknown_id = len(vocab.value) - 1
            flat_ids = batch.flatten().fill_null(unknown_id).to_numpy()
            flat_ids = np.where(
                (flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids
            )
            return _decode_ids(
                vocab.value,
                flat_ids,
                lengths_to_offsets(batch.value_lengths().fill_null(0).to_numpy()),
            )

        return make_batch_udf(self._spark, decode_batch, "binary")(ids)

    def decode_range(
        self, start: Column, end: Column, ids: str = "ids", offsets: str = "offsets"
    ) -> Column:
        """Return the zero-based byte range [`start`, `end`) of a text, decoding only overlapping tokens."""
        first_token = F.greatest(
            F.array_size(F.filter(offsets, lambda offset: offset <= start)), F.lit(1)
        )
        last_token = F.array_size(F.filter(offsets, lambda offset: offset < end))
        overlapping_ids = F.slice(
            ids, first_token, F.greatest(last_token - first_token + 1, F.lit(0))
        )
        bytes_to_skip = start - F.coalesce(
            F.try_element_at(offsets, first_token), F.lit(0)
        )
        return F.substring(self.decode(overlapping_ids), bytes_to_skip + 1, end - start)
