"""Count the BPE tokens in every prefix of a piece using dynamic programming.

Removing the last token from an encoding gives the encoding of the remaining text (Berglund and van der
Merwe, 2023). A prefix's encoding is therefore determined by its last token: of the tokens that end there,
the only one compatible with the preceding token, meaning that no merge crosses their boundary. The
prefix's count is one more than the count before that token.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike

from reelkin.llm.kernels.arrays import (
    binary_column,
    flatten_bytes,
    lengths_to_offsets,
    iter_slices,
)
from reelkin.llm.kernels.piece_cache import ID_TYPE

# Counting is vectorized across pieces, one byte at a time. That only pays off while more than this many
# remain, so the longest pieces are processed sequentially, in blocks.
FEW_PIECES = 256
_BLOCK_BYTES = 1 << 16

# `_births` holds the rank of the merge that creates each token. These mark base and unreachable tokens.
_GIVEN, _NEVER = -1, np.iinfo(np.int32).max


class PrefixCoder:
    """Computes BPE token counts for the prefixes of pieces.

    `tokens` holds the bytes of each id, and `merges` holds a ``left, right, merged`` row for each rank.
    """

    def __init__(self, tokens: Sequence[bytes], merges: np.ndarray):
        self._sizes = np.array([len(token) for token in tokens])
        self._pairs = pd.Index(merges[:, 0] << 32 | merges[:, 1])
        self._births = np.where(self._sizes == 1, _GIVEN, _NEVER)
        self._heads, self._tails = np.zeros((2, len(tokens)), np.int64)
        self._find_births(*merges.T)
        self._index_endings(
            {
                tokens[token_id]: token_id
                for token_id in np.flatnonzero(self._births != _NEVER)
            }
        )

    def _find_births(
        self, left: np.ndarray, right: np.ndarray, merged: np.ndarray
    ) -> None:
        """Record the merge that creates each token. It applies only if no earlier merge spans its parts."""
        for size in np.unique(self._sizes[merged]):
            ranks = np.flatnonzero(self._sizes[merged] == size)
            max_part_ranks = np.maximum(
                self._births[left[ranks]], self._births[right[ranks]]
            )
            if ((max_part_ranks > ranks) & (max_part_ranks != _NEVER)).any():
                raise ValueError(
                    "Each merge must come after those that make its parts."
                )
            ranks = ranks[max_part_ranks < ranks]
            ranks = ranks[self._stay_apart(left[ranks], right[ranks], ranks)]
            new_ids = merged[ranks]
            self._births[new_ids], self._heads[new_ids], self._tails[new_ids] = (
                ranks,
                left[ranks],
                right[ranks],
            )

    def _index_endings(self, ids: dict[bytes, int]) -> None:
        """Build a trie of reversed tokens. Each node stores the longest token on its path from the root."""
        nodes, edges, longest = {b"": 0}, [], [-1]
        self._next_shorter = np.full(len(self._sizes), -1)
        for token, token_id in ids.items():
            for suffix in (token[start:] for start in reversed(range(len(token)))):
                if suffix not in nodes:
                    parent, nodes[suffix] = nodes[suffix[1:]], len(nodes)
                    edges.append(parent << 8 | suffix[0])
                    longest.append(ids.get(suffix, longest[parent]))
            self._next_shorter[token_id] = longest[nodes[token[1:]]]
        self._edges, self._longest_at_node = pd.Index(edges), np.array(longest)

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: ArrayLike = _NEVER
    ) -> np.ndarray:
        """Return whether each token pair is compatible: no merge below `rank_limit` crosses its boundary.

        The merges that created the tokens are undone, latest first. The parts at the boundary would have
        merged if their rank is lower than that of the merge just undone, or equal and to its left.
        """
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            ranks = self._pairs.get_indexer(left << 32 | right)
            can_merge = (ranks >= 0) & (ranks < rank_limit)
            compatible[pending[can_merge]] = False
            left_rank = self._births.take(left)
            right_rank = self._births.take(right)
            active = np.flatnonzero(
                ~can_merge & (np.maximum(left_rank, right_rank) != _GIVEN)
            )
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1).take(active)
            left = np.where(undo_left, self._tails.take(left), left).take(active)
            right = np.where(undo_left, right, self._heads.take(right)).take(active)
            pending = pending.take(active)
        return compatible

    @cached_property
    def _pair_stays_apart(self) -> Callable[[int, int], bool]:
        """A memoized scalar version of `_stay_apart`."""
        ranks = {pair: rank for rank, pair in enumerate(self._pairs)}
        token_ranks, heads, tails = (
            column.tolist() for column in (self._births, self._heads, self._tails)
        )

        @lru_cache(maxsize=1 << 16)
        def is_compatible(left: int, right: int, rank_limit: int = _NEVER) -> bool:
            while ranks.get(left << 32 | right, _NEVER) >= rank_limit:
                if token_ranks[left] > token_ranks[right]:
                    rank_limit, left = token_ranks[left], tails[left]
                elif token_ranks[right] != _GIVEN:
                    rank_limit = token_ranks[right] + 1
                    right = heads[right]
                else:
                    return True
            return False

        return is_compatible

    def _longest_tokens(self, data: np.ndarray, max_lookback: np.ndarray) -> np.ndarray:
        """Find the longest token ending at each byte that covers at most `max_lookback` earlier bytes."""
        deepest = np.zeros(len(data), np.int64)
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        while len(positions):
            children = (
                self._edges.get_indexer(nodes << 8 | data.take(positions - depth)) + 1
            )
            deepest[positions] = np.maximum(nodes, children)
            active = np.flatnonzero(
                (children > 0) & (max_lookback.take(positions) > depth)
            )
            positions = positions.take(active)
            nodes = children.take(active)
            depth = depth + 1
        return self._longest_at_node.take(deepest)

    def _count_side_by_side(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        starts = lengths_to_offsets(lengths)[:-1]
        last_tokens = self._longest_tokens(
            data, np.arange(len(data)) - np.repeat(starts, lengths)
        )
        counts = np.ones(len(data), ID_TYPE)
        for piece_pos in range(1, lengths.max(initial=0)):
            starts = starts[lengths > piece_pos]
            lengths = lengths[lengths > piece_pos]
            positions = starts + piece_pos
            positions = positions[self._sizes[last_tokens[positions]] <= piece_pos]
            while len(positions):
                prev_ends = positions - self._sizes[last_tokens[positions]]
                counts[positions] = counts[prev_ends] + 1
                positions = positions[
                    ~self._stay_apart(last_tokens[prev_ends], last_tokens[positions])
                ]
                last_tokens[positions] = self._next_shorter[last_tokens[positions]]
        return counts

    def _longest_in_blocks(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[Iterator[tuple]]:
        """Yield, block by block, each byte's position in its piece and the longest token ending there."""
        for start in range(0, len(data), _BLOCK_BYTES):
            overlap = min(start, self._sizes.max())
            positions = np.arange(start - overlap, min(start + _BLOCK_BYTES, len(data)))
            piece_pos = positions - offsets.take(
                np.searchsorted(offsets, positions, side="right") - 1
            )
            longest = self._longest_tokens(
                data.take(positions), np.minimum(piece_pos, positions - positions[0])
            )
            yield zip(piece_pos[overlap:].tolist(), longest[overlap:].tolist())

    def _count_in_turn(self, data: np.ndarray, lengths: np.ndarray) -> array:
        """Count the tokens in each prefix sequentially.

        Only one token is valid at each byte, so the last match in the same context is tried early.
        """
        sizes = memoryview(self._sizes)
        next_shorter = memoryview(self._next_shorter)
        last_tokens = array("i")
        counts = array("i")
        is_compatible = self._pair_stays_apart
        for block in self._longest_in_blocks(data, lengths_to_offsets(lengths)):
            match_cache = {}
            for piece_pos, token in block:
                if sizes[token] <= piece_pos and not is_compatible(
                    last_tokens[-sizes[token]], token
                ):
                    cache_key = (last_tokens[-1], token)
                    fallback = next_shorter[token]
                    token = match_cache.get(cache_key, fallback)
                    while not is_compatible(last_tokens[-sizes[token]], token):
                        token, fallback = fallback, next_shorter[fallback]
                    match_cache[cache_key] = token
                counts.append(
                    counts[-sizes[token]] + 1 if sizes[token] <= piece_pos else 1
                )
                last_tokens.append(token)
        return counts

    def steps(self, pieces: pa.Array) -> pa.Array:
        """Return the packed per-character token count deltas of each UTF-8 piece."""
        chunks = [self._steps_of_slice(*batch) for batch in iter_slices(pieces)]
        return pa.chunked_array(chunks, pa.large_binary()).combine_chunks()

    def _steps_of_slice(self, pieces: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(pieces)
        lengths = np.diff(offsets)
        counts = np.empty(len(data), ID_TYPE)
        is_short = lengths <= np.sort(lengths)[:-FEW_PIECES].max(initial=0)
        in_short_piece = np.repeat(is_short, lengths)
        counts[in_short_piece] = self._count_side_by_side(
            data[in_short_piece], lengths[is_short]
        )
        counts[~in_short_piece] = self._count_in_turn(
            data[~in_short_piece], lengths[~is_short]
        )

        mid_char_pos = np.flatnonzero(data & 0xC0 == 0x80) - 1
        counts = np.delete(counts, mid_char_pos)
        offsets = offsets - np.searchsorted(mid_char_pos, offsets)
        deltas = np.diff(counts, prepend=ID_TYPE.type(0))
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        return binary_column(deltas, offsets)
