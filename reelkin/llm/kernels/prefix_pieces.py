"""Token counts for every prefix of a text under a SentencePiece BPE model.

SentencePiece BPE merges characters rather than bytes. Adjacent tokens that form a vocabulary piece are
merged in descending score order, with ties going to the leftmost pair. A token sequence is a valid
encoding if and only if every adjacent pair is. The last token of a prefix is therefore the unique token
that forms a valid pair with its predecessor, so each count can be derived from that of a shorter prefix.
"""

from __future__ import annotations

import math
from array import array
from collections import deque
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.llm.kernels.arrays import binary_column, flatten_bytes
from reelkin.llm.kernels.piece_cache import PieceCache
from reelkin.llm.kernels.prefix_counts import running_counts

CACHED_PAIRS = 1 << 17


def apply_merges(text: str, scores: Mapping[str, float]) -> list[str]:
    """Tokenize a short text with BPE merges. Out-of-vocabulary characters remain separate tokens."""
    tokens = list(text)
    while len(tokens) > 1:
        pair_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(tokens)
        ]
        if (best_score := max(pair_scores)) == -math.inf:
            break
        index = pair_scores.index(best_score)
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return tokens


class PieceCounter:
    """Prefix token counter for a SentencePiece BPE vocabulary.

    Pieces in `scores` must use plain spaces and must not cross word boundaries. The model prepends a
    space to each text, treats `space_mark` as a space, and falls back to one token per byte for
    out-of-vocabulary characters.
    """

    def __init__(self, scores: Mapping[str, float], space_mark: str):
        self._scores = scores
        self._space_mark = space_mark
        piece_prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece))
        }
        self._longest = max(map(len, scores))
        self._cache = PieceCache(self._packed_steps)

        @lru_cache(CACHED_PAIRS)
        def is_valid_pair(prev_token: str, token: str) -> bool:
            return apply_merges(prev_token + token, scores) == (
                [prev_token, token] if prev_token else [token]
            )

        @lru_cache(CACHED_PAIRS)
        def match_suffixes(tail: str) -> tuple[str, tuple[str, ...]]:
            """Return the longest suffix that can extend to a piece, and all suffixes that are merged pieces."""
            suffixes = [tail[start:] for start in range(len(tail))]
            pieces = tuple(suffix for suffix in suffixes[:-1] if suffix in scores)
            return (
                next((suffix for suffix in suffixes if suffix in piece_prefixes), ""),
                pieces,
            )

        self._may_follow = is_valid_pair
        self._endings = match_suffixes

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token counts after each character, and row offsets. `texts` must have no nulls."""
        normalized = pc.utf8_replace_slice(
            pc.replace_substring(texts, self._space_mark, " "), 0, 0, " "
        )
        counts, offsets = running_counts(normalized, self._steps, cut_before=" ")
        return np.delete(counts, offsets[:-1]), offsets - np.arange(len(offsets))

    def _steps(self, texts: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(texts)
        is_space = data == ord(" ")
        starts = np.union1d(offsets, np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1)
        return self._cache.ids(
            binary_column(data, starts), np.searchsorted(starts, offsets)
        )[0]

    def _packed_steps(self, words: pa.Array) -> pa.Array:
        return pa.array(
            [self._word_steps(word.decode()) for word in words.to_pylist()],
            pa.large_binary(),
        )

    def _word_steps(self, word: str) -> bytes:
        """Return the token count delta per character. Prefix history is capped at the maximum token length."""
        prefixes = deque([("", 0)], self._longest)
        deltas = array("i")
        tail = ""
        for character in word:
            tail, pieces = self._endings(tail + character)
            for token in pieces:
                if self._may_follow(prefixes[-len(token)][0], token):
                    break
            else:
                token = character
            count = prefixes[-len(token)][1] + (
                1 if token in self._scores else len(token.encode())
            )
            deltas.append(count - prefixes[-1][1])
            prefixes.append((token, count))
        return deltas.tobytes()
