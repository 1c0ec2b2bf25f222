"""Count the tokens in every prefix of a text from the prefix counts of its pieces.

A prefix has the same pieces as the full text, with the last one truncated, so its count is a cumulative
sum. Three kinds of prefix split differently because the pre-tokenizer looks ahead: those that end at the
end of a whitespace run, inside a contraction, or inside a special token.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.llm.kernels import characters
from reelkin.llm.kernels.arrays import binary_column, flatten_bytes, lengths_to_offsets
from reelkin.llm.kernels.piece_cache import ID_TYPE, PieceCache
from reelkin.llm.kernels.prefix_bpe import PrefixCoder
from reelkin.llm.kernels.pretokenize import split_pieces
from reelkin.llm.kernels.sections import WHITE_SPACE, split_sections


def running_counts(
    texts: pa.Array,
    get_deltas: Callable[[pa.Array], np.ndarray],
    cut_before: str = WHITE_SPACE,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's cumulative per-character counts and its offset, calling `get_deltas` per section."""
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    counts = np.empty(offsets[-1], ID_TYPE)
    totals = np.zeros(len(texts), np.int64)
    pos = 0
    for section in split_sections(texts, cut_before):
        sums = lengths_to_offsets(get_deltas(section))
        bounds = offsets.clip(pos, pos + len(sums) - 1) - pos
        counts[pos : pos + bounds[-1]] = sums[1:] + np.repeat(
            totals - sums[bounds[:-1]], np.diff(bounds)
        )
        totals += np.diff(sums[bounds])
        pos += bounds[-1]
    return counts, offsets


def _replace_steps(
    deltas: np.ndarray, positions: np.ndarray, values: np.ndarray | int
) -> None:
    """Replace the deltas at `positions` in place, leaving later cumulative counts unchanged."""
    deltas[positions + 1] += deltas[positions] - values
    deltas[positions] = values


class PrefixCounter:
    """Counts prefix tokens using `coder`. Each occurrence of a string in `special_tokens` is one token."""

    def __init__(self, coder: PrefixCoder, special_tokens: Sequence[str] = ()):
        self._cache = PieceCache(coder.steps)
        self._special = (
            re.compile("|".join(map(re.escape, special_tokens)).encode())
            if special_tokens
            else None
        )

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token counts after each character, and each text's offset.

        `texts` must not contain nulls.
        """
        return running_counts(texts, self._steps)

    def _steps(self, texts: pa.Array) -> np.ndarray:
        """Compute per-character token count deltas, accounting for special tokens.

        A special token counts as plain text until its last character, and tokenization restarts after it.
        """
        data, offsets = flatten_bytes(texts)
        if self._special is None or not self._special.search(data):
            return self._plain_steps(texts)
        matches = [
            match.span()
            for span in pairwise(offsets)
            for match in self._special.finditer(data, *span)
        ]
        matches = np.array(matches, np.int64).reshape(-1, 2)
        boundaries = np.union1d(offsets, matches[:, 1])
        deltas = self._plain_steps(
            binary_column(data, boundaries).view(pa.large_string())
        )
        starts, ends = np.searchsorted(characters.character_starts(data), matches).T
        sums = lengths_to_offsets(deltas)
        deltas[ends - 1] += 1 - (sums[ends] - sums[starts])
        return deltas

    def _plain_steps(self, texts: pa.Array) -> np.ndarray:
        pieces, text_offsets = split_pieces(texts)
        deltas, starts = self._cache.ids(pieces, np.arange(len(pieces) + 1))
        deltas, (code_points, _) = deltas.copy(), characters.code_points(texts)

        # The last character of a whitespace run goes to the next piece, unless the prefix ends with the run.
        boundary_chars = code_points.take([starts[1:] - 1, starts[1:]], mode="clip")
        is_run = characters.is_white_space().take(boundary_chars).all(axis=0)
        is_run[text_offsets[text_offsets > 0] - 1] = False
        first_pos = starts[:-1][is_run]
        last_pos = starts[1:][is_run]
        if len(first_pos):
            data, _ = flatten_bytes(texts)
            bounds = characters.character_starts(data)[
                np.stack([first_pos, last_pos + 1], axis=1).ravel()
            ]
            runs = binary_column(data, bounds).take(np.arange(0, len(bounds), 2))
            run_deltas, ends = self._cache.ids(runs, np.arange(1, len(runs) + 1))
            _replace_steps(deltas, last_pos, run_deltas[ends - 1])

        # Without its last letter, 're, 've or 'll splits into an apostrophe and a letter.
        apostrophes = starts[:-1][
            (np.diff(starts) == 3) & (code_points.take(starts[:-1]) == ord("'"))
        ]
        _replace_steps(
            deltas,
            apostrophes[characters.is_letter()[code_points[apostrophes + 1]]] + 1,
            1,
        )
        return deltas
