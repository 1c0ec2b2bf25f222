"""Projection of per-token values across a token alignment, based on byte overlap."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.llm.kernels.arrays import flatten_values, list_column

POOLINGS = {"sum": np.add, "mean": np.add, "max": np.maximum}


class _Side:
    """One side of an alignment, with the flattened token index (``places``) and byte span for each link."""

    def __init__(self, token_ends: pa.Array, links: pa.Array):
        (ends, self.offsets), (local_indices, link_offsets) = flatten_values(
            token_ends
        ), flatten_values(links)
        self.places = local_indices + np.repeat(
            self.offsets[:-1], np.diff(link_offsets)
        )
        self.starts, self.ends = (
            np.where(local_indices > 0, ends[self.places - 1], 0),
            ends[self.places],
        )


def carried(pooling: str, values: pa.Array, *positions: pa.Array) -> pa.Array:
    """Pool source token values onto the aligned target tokens, returning one list per document.

    `positions` holds the source token ends and links, followed by the target token ends and links.
    """
    source = _Side(*positions[:2])
    target = _Side(*positions[2:])
    n_tokens = np.diff(source.offsets)
    has_valid_length = values.value_lengths().fill_null(-1).to_numpy() == n_tokens
    source_values = np.zeros(source.offsets[-1])
    source_values[np.repeat(has_valid_length, n_tokens)] = flatten_values(
        values.filter(has_valid_length)
    )[0]

    link_values = source_values[source.places]
    if normalizing_side := {"sum": source, "mean": target}.get(pooling):
        overlap_bytes = np.minimum(source.ends, target.ends) - np.maximum(
            source.starts, target.starts
        )
        link_values *= overlap_bytes / (normalizing_side.ends - normalizing_side.starts)
    pooled = POOLINGS[pooling].reduceat(
        link_values, np.flatnonzero(np.diff(target.places, prepend=-1))
    )
    return pc.if_else(has_valid_length, list_column(pooled, target.offsets), None)
