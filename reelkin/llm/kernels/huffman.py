"""Length-limited canonical Huffman codes with vectorized encoding and decoding.

Each document is byte-aligned, and its codes are packed most significant bit first. A checkpoint
stores the bit offset of each block of `IDS_PER_BLOCK` ids, so blocks can be decoded independently.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from reelkin.llm.kernels.arrays import lengths_to_offsets, offsets_to_segment_ids

IDS_PER_BLOCK = 256

# A code starting at any bit of a byte must fit in the 32-bit window read from that byte.
MAX_CODE_BITS = 24


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to `max_bits` using package-merge (Larmore and Hirschberg, 1990)."""
    if len(counts) > 1 << max_bits:
        raise ValueError(
            f"{len(counts)} different ids do not fit codes of {max_bits} bits."
        )
    if len(counts) <= 2:
        return np.ones(len(counts), np.uint8)
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.int64)[order]
    packages, leaf_flags = leaves[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        merge_order = np.argsort(weights, kind="stable")
        leaf_flags.append(merge_order < len(leaves))
        packages = (
            weights[merge_order[: len(merge_order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
        )
    lengths = np.zeros(len(leaves), np.uint8)
    n_selected = 2 * len(leaves) - 2
    for is_leaf in reversed(leaf_flags):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[order[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class BlockLayout(NamedTuple):
    """Per-document block offsets, plus each block's document index, first id offset and id count."""

    offsets: np.ndarray
    documents: np.ndarray
    first_ids: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, id_offsets: np.ndarray) -> BlockLayout:
        offsets = lengths_to_offsets(-(-np.diff(id_offsets) // IDS_PER_BLOCK))
        documents = offsets_to_segment_ids(offsets)
        first_ids = (
            id_offsets[documents]
            + (np.arange(offsets[-1]) - offsets[documents]) * IDS_PER_BLOCK
        )
        return cls(
            offsets, documents, first_ids, np.diff(first_ids, append=id_offsets[-1])
        )


class EncodedDocuments(NamedTuple):
    """Concatenated encoded documents, their byte offsets, and each block's bit offset in its document."""

    data: np.ndarray
    byte_offsets: np.ndarray
    checkpoints: np.ndarray


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code, defined by `symbols` (sorted by code length, then value) and `lengths`."""

    symbols: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_counts(
        cls, symbols: np.ndarray, counts: np.ndarray, max_bits: int
    ) -> HuffmanCode:
        value_order = np.argsort(symbols)
        lengths = limited_code_lengths(counts[value_order], max_bits)
        length_order = np.argsort(lengths, kind="stable")
        return cls(
            symbols[value_order][length_order].astype(np.int32), lengths[length_order]
        )

    @cached_property
    def _width(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _spans(self) -> np.ndarray:
        """The number of `_width`-bit patterns that have each code as a prefix."""
        return 1 << (self._width - self.lengths.astype(np.int64))

    @cached_property
    def _writing_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Encoding tables indexed by id: the code, left-aligned in 64 bits, and its length."""
        size = self.symbols.max(initial=0) + 1
        codes = np.zeros(size, np.uint64)
        lengths = np.zeros(size, np.uint8)
        codes[self.symbols] = lengths_to_offsets(self._spans)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._width)
        lengths[self.symbols] = self.lengths
        return codes, lengths

    @cached_property
    def _reading_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Decoding tables indexed by the next `_width` bits: the decoded id and its code length."""
        return np.repeat(self.symbols, self._spans), np.repeat(
            self.lengths, self._spans
        )

    def encode(self, ids: np.ndarray, id_offsets: np.ndarray) -> EncodedDocuments:
        """Encode the documents in `ids`, delimited by `id_offsets`."""
        codes, lengths = self._writing_tables
        bits = lengths_to_offsets(lengths.take(ids))
        byte_offsets = lengths_to_offsets((np.diff(bits[id_offsets]) + 7) >> 3)
        blocks = BlockLayout.of(id_offsets)
        checkpoints = bits[blocks.first_ids] - bits[id_offsets[blocks.documents]]

        bit_pos = bits[:-1] + np.repeat(
            8 * byte_offsets[:-1] - bits[id_offsets[:-1]], np.diff(id_offsets)
        )
        word_indices = bit_pos >> 5
        word_starts = np.flatnonzero(np.diff(word_indices, prepend=-1) > 0)
        # Codes that start in a 32-bit word can overflow into the next, so accumulate them in 64 bits.
        packed_codes = np.add.reduceat(
            codes.take(ids) >> (bit_pos & 31).view(np.uint64), word_starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices[word_starts]] = packed_codes >> np.uint64(32)
        words[word_indices[word_starts] + 1] |= packed_codes.astype(np.uint32)
        data = words.astype(">u4").view(np.uint8)[: byte_offsets[-1]]
        return EncodedDocuments(data, byte_offsets, checkpoints.astype("<u4"))

    def decode(self, encoded: EncodedDocuments, id_offsets: np.ndarray) -> np.ndarray:
        """Decode all documents and return their concatenated ids."""
        blocks = BlockLayout.of(id_offsets)
        start_bits = 8 * encoded.byte_offsets[blocks.documents] + encoded.checkpoints
        return self.decode_blocks(encoded.data, start_bits, blocks.sizes)

    def decode_blocks(
        self, data: np.ndarray, start_bits: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode arbitrary blocks in lockstep, one table lookup per step, and concatenate their ids."""
        symbols, lengths = self._reading_tables
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(data), ">u4", padded, strides=(1,)).astype(np.int64)
        offsets = lengths_to_offsets(sizes)
        ids = np.empty(offsets[-1], np.int32)
        longest_first = np.argsort(-sizes, kind="stable")
        bit_pos = start_bits[longest_first]
        output_offsets = offsets[longest_first]
        mask = (1 << self._width) - 1
        for step, n_active in enumerate(len(sizes) - np.bincount(sizes).cumsum()[:-1]):
            bit_pos = bit_pos[:n_active]
            lookahead = (
                windows.take(bit_pos >> 3) >> (32 - self._width - (bit_pos & 7)) & mask
            )
            ids[output_offsets[:n_active] + step] = symbols.take(lookahead)
            bit_pos += lengths.take(lookahead)
        return ids
