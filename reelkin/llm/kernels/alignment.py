"""Align two tokenisations of the same texts using as-of joins on byte offsets.

Two tokens overlap if and only if one covers the other's start. A backward as-of join matches each token
to the token covering its start in the other tokenisation of the document, so joining in both directions
finds every overlap (a link). A link whose two tokens end at the same offset closes an alignment group.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from reelkin.llm.kernels.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

# Delimiters in serialized groups: between ids, between the two sides, and at the end of a group.
_SEPARATORS = ",|;"


class Tokens(NamedTuple):
    """Flattened tokens of a document batch: token ids, byte lengths and per-document offsets."""

    ids: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray


def _find_covering_tokens(
    starts: pd.DataFrame, other_starts: pd.DataFrame
) -> np.ndarray:
    other_indexed = other_starts.assign(token=other_starts.index)
    return pd.merge_asof(starts, other_indexed, on="start", by="document")[
        "token"
    ].to_numpy()


@cache
def _build_number_strings(n_bits: int) -> pa.Array:
    return pa.array(
        (f"{n}{sep}" for n in range(1 << n_bits) for sep in _SEPARATORS),
        pa.large_binary(),
    )


class Alignment:
    """Links between the overlapping tokens of two tokenisations of the same bytes, in document order.

    Attributes:
        link_a, link_b: The index of each link's token in the flattened tokens of `a` and `b`.
        closing: Indices of the links whose tokens end at the same offset, one per group.
        link_offsets, group_offsets: Per-document offsets into the links and the groups.
    """

    def __init__(self, a: Tokens, b: Tokens):
        self.a, self.b = a, b
        bounds_a = lengths_to_offsets(a.sizes)
        bounds_b = lengths_to_offsets(b.sizes)
        starts_a, starts_b = (
            pd.DataFrame(
                {
                    "document": offsets_to_segment_ids(side.offsets),
                    "start": bounds[:-1],
                },
                copy=False,
            )
            for side, bounds in ((a, bounds_a), (b, bounds_b))
        )
        a_to_b = _find_covering_tokens(starts_a, starts_b)
        b_to_a = _find_covering_tokens(starts_b, starts_a)

        # Tokens with the same start offset match in both joins, so deduplicate those links.
        only_b = np.flatnonzero(bounds_a.take(b_to_a) != bounds_b[:-1])
        first_links = lengths_to_offsets(
            1 + np.bincount(b_to_a.take(only_b), minlength=len(a.ids))
        )
        self.link_a = offsets_to_segment_ids(first_links)
        self.link_b = a_to_b.take(self.link_a)
        self.link_b[b_to_a.take(only_b) + np.arange(1, len(only_b) + 1)] = only_b

        self.closing = np.flatnonzero(
            bounds_a[1:].take(self.link_a) == bounds_b[1:].take(self.link_b)
        )
        self.link_offsets = first_links.take(a.offsets)
        self.group_offsets = np.searchsorted(self.closing, self.link_offsets)

    def spelled_groups(self) -> tuple[np.ndarray, np.ndarray]:
        """Serialize each group as ``a1,a2|b1;`` and return the bytes with per-document offsets."""
        last_tokens = [links.take(self.closing) for links in (self.link_a, self.link_b)]
        group_sizes = [np.diff(last, prepend=-1) for last in last_tokens]
        other_side_offsets = [last_tokens[1] + 1 - group_sizes[1], last_tokens[0] + 1]
        codes = np.empty(len(self.a.ids) + len(self.b.ids), np.int32)
        for i, side in enumerate((self.a, self.b)):
            side_codes = side.ids * len(_SEPARATORS)
            side_codes[last_tokens[i]] += i + 1
            codes[
                np.arange(len(side_codes))
                + np.repeat(other_side_offsets[i], group_sizes[i])
            ] = side_codes
        n_bits = max(16, int(codes.max(initial=0) // len(_SEPARATORS)).bit_length())
        data, offsets = flatten_bytes(_build_number_strings(n_bits).take(codes))
        return data, offsets.take(self.a.offsets + self.b.offsets)
