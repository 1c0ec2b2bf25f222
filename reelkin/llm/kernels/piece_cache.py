"""Cache the token ids of text pieces, since a few distinct pieces make up most of a corpus."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.llm.kernels.arrays import flatten_bytes

# The cache holds about 50 MB when it is full.
CACHED_PIECES = 300_000
LONGEST_CACHED = 32

ID_TYPE = np.dtype("<i4")


class PieceCache:
    """Read-through cache for `encode`, which maps a binary column of pieces to packed `ID_TYPE` ids."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def ids(
        self, pieces: pa.Array, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of `pieces`, and `text_offsets` converted from piece to id offsets."""
        dict_encoded = pieces.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary
        cached_ids = map(
            self._known.get, distinct_pieces.to_numpy(zero_copy_only=False)
        )
        packed = pa.array(list(cached_ids), pa.large_binary())
        if packed.null_count:
            is_miss = packed.is_null()
            new_pieces = distinct_pieces.filter(is_miss)
            new_ids = self._encode(new_pieces)
            self._remember(new_pieces, new_ids)
            packed = pc.replace_with_mask(packed, is_miss, new_ids)
        data, offsets = flatten_bytes(packed.take(dict_encoded.indices))
        return data.view(ID_TYPE), offsets[text_offsets] // ID_TYPE.itemsize

    def _remember(self, pieces: pa.Array, packed: pa.Array) -> None:
        """Cache short pieces. When full, evict the newer half, since frequent pieces tend to come first."""
        if len(self._known) >= CACHED_PIECES:
            for _ in range(len(self._known) - CACHED_PIECES // 2):
                self._known.popitem()
        is_cacheable = pc.less_equal(pc.binary_length(pieces), LONGEST_CACHED)
        columns = (
            column.filter(is_cacheable).to_numpy(zero_copy_only=False)
            for column in (pieces, packed)
        )
        self._known.update(zip(*columns))
