"""Rank-based BPE merging: the pair forming the lowest-ranked token merges first, leftmost on ties."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa

from reelkin.llm.kernels.arrays import binary_column, flatten_bytes, lengths_to_offsets
from reelkin.llm.kernels.piece_cache import ID_TYPE

# Vectorized merging is quadratic in the piece length, so longer pieces use a heap.
SHORT_PIECE_THRESHOLD = 48

_NO_MERGE = np.iinfo(ID_TYPE).max


class MergeTable:
    """Lookup table from each mergeable token pair to the merged token's id, which is also its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int64
        )
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        # A missing pair gets index -1, which selects the trailing sentinel.
        self._merged = np.array([*merges.values(), _NO_MERGE], np.int64)

    def merge(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece in a binary column as packed token ids."""
        data, offsets = flatten_bytes(pieces)
        counts = np.diff(offsets)
        ids = self._byte_ids[data]
        # Each piece's token ids are written starting at its byte offset. Unused slots stay -1.
        result = np.full(len(data), -1, ID_TYPE)
        long_pieces = np.flatnonzero(counts > SHORT_PIECE_THRESHOLD)
        for piece_indices, rows in list(self._merge_short(ids, offsets, counts)):
            result[offsets[piece_indices, None] + np.arange(rows.shape[1])] = rows
            counts[piece_indices] = rows.shape[1]
        for piece_idx in long_pieces:
            merged = self._merge_long(ids[offsets[piece_idx] : offsets[piece_idx + 1]])
            result[offsets[piece_idx] : offsets[piece_idx] + len(merged)] = merged
            counts[piece_idx] = len(merged)
        return binary_column(result[result >= 0], lengths_to_offsets(counts))

    def _ranks(self, ids: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each adjacent pair along the last axis."""
        pairs = ids[..., :-1] << 32 | ids[..., 1:]
        return self._merged[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)

    def _merge_short(self, ids: np.ndarray, offsets: np.ndarray, lengths: np.ndarray):
        """Yield the indices and token ids of fully merged pieces, batching pieces by token count."""
        max_width = int(min(SHORT_PIECE_THRESHOLD, lengths.max(initial=1)))
        piece_indices = np.empty(0, np.int64)
        rows = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            piece_indices = np.concatenate([piece_indices, new_indices])
            rows = np.concatenate(
                [rows, ids[offsets[new_indices, None] + np.arange(width)]]
            )
            if width == 1:
                yield piece_indices, rows
                return
            ranks = self._ranks(rows)
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(rows)), merge_pos]
            can_merge = merged != _NO_MERGE
            yield piece_indices[~can_merge], rows[~can_merge]
            piece_indices = piece_indices[can_merge]
            rows = rows[can_merge]
            merge_pos = merge_pos[can_merge]
            rows = np.where(
                np.arange(width - 1) < merge_pos[:, None], rows[:, :-1], rows[:, 1:]
            )
            rows[np.arange(len(rows)), merge_pos] = merged[can_merge]

    def _merge_long(self, piece: np.ndarray) -> list[int]:
        """Merge one piece using a linked list and a min-heap of pairs, skipping stale heap entries."""
        ids = piece.tolist()
        ranks = [*self._ranks(piece).tolist(), _NO_MERGE]
        end = len(piece)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = [rank << 32 | pos for pos, rank in enumerate(ranks) if rank != _NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos], ranks[removed_pos] = rank, -1, _NO_MERGE
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in (pos, prev_pos[pos]) if pos else (pos,):
                pair = (
                    ids[left] << 32 | ids[next_pos[left]]
                    if next_pos[left] < end
                    else -1
                )
                ranks[left] = _NO_MERGE
                if pair in self._pairs:
                    ranks[left] = int(self._merged[self._pairs.get_loc(pair)])
                    heapq.heappush(heap, ranks[left] << 32 | left)
        return [token for token in ids if token >= 0]
