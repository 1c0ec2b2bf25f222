"""Tokenize text with a JSON tokenizer definition from the `tokenizers` library.

A plain byte-level tokenizer never produces a token that spans two words, so each distinct word is
encoded once and cached. All other tokenizers fall back to encoding full texts.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelkin.llm.kernels.arrays import (
    binary_column,
    flatten_bytes,
    list_column,
    lengths_to_offsets,
)
from reelkin.llm.kernels.piece_cache import ID_TYPE, PieceCache
from reelkin.llm.rows import sanitize_text
from reelkin.llm.tasks import map_batches

# The definition is broadcast to every executor, so its size is capped.
MAX_DEFINITION_BYTES = 64 << 20

# Words are batched because the overhead of a library call is as high as the cost of encoding a word.
_WORDS_PER_CALL = 200


def read_definition(path: str) -> bytes:
    """Read a tokenizer definition file, raising ValueError if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is larger than {MAX_DEFINITION_BYTES} bytes.")
    return Path(path).read_bytes()


def token_sizes(definition: dict) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None if words cannot be encoded independently."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    if (
        (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(definition.get(step) for step in ("normalizer", "truncation", "padding"))
        or any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(
            tok["lstrip"] or tok["rstrip"] or set(tok["content"]) & set(" .,")
            for tok in added_tokens
        )
        or not model["vocab"].keys() >= set(ByteLevel.alphabet())
    ):
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int32)


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that no token can span.

    These precede a space adjacent to a visible character, or a period or comma that follows a letter.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    return is_boundary


class WordEncoder:
    """A tokenizer wrapper that caches token ids per word."""

    def __init__(self, definition: str, special_strings_as_text: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_strings_as_text
        self._token_sizes = token_sizes(json.loads(definition))
        self._cache = PieceCache(self._words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the per-text offsets."""
        return (
            self._whole(texts)
            if self._token_sizes is None
            else self._cache.ids(*_split_words(texts))
        )

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        lists = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in strings
        ]
        return np.fromiter(chain.from_iterable(lists), ID_TYPE), lengths_to_offsets(
            list(map(len, lists))
        )

    def _words(self, words: pa.Array) -> pa.Array:
        """Return each word's packed token ids, batching adjacent words that meet at a safe boundary."""
        data, offsets = flatten_bytes(words)
        is_batch_boundary = ~_find_safe_boundaries(data)[offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        ids, _ = self._whole(binary_column(data, offsets[is_batch_boundary]))
        return binary_column(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_sizes.take(ids)), offsets),
        )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    is_boundary = _find_safe_boundaries(data)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return binary_column(data, starts), np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str, special_strings_as_text: bool) -> WordEncoder:
    """Return this Python worker's encoder. Workers are reused, so the word cache stays warm across tasks."""
    return WordEncoder(definition, special_strings_as_text)


def tokenize(
    documents: DataFrame,
    path: str,
    eos_id: int | None = None,
    packed: bool = False,
    special_strings_as_text: bool = False,
) -> DataFrame:
    """Tokenize every ``doc_id, text`` row into ``doc_id, ids``, regardless of id or length.

    Duplicates are preserved, null text is treated as empty, and other columns are ignored. No special
    tokens are added except `eos_id`, which is appended to each text if given. The ids are an array or,
    if `packed`, a binary value of little-endian 32-bit integers, which Spark transfers several times faster.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        read_definition(path).decode()
    )
    to_column, ids_type = (
        (binary_column, "binary") if packed else (list_column, "array<int>")
    )

    def tokenize_slice(doc_ids: pa.Array, texts: pa.Array) -> list[pa.Array]:
        ids, offsets = _get_worker_encoder(
            definition.value, special_strings_as_text
        ).encode(texts)
        if eos_id is not None:
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
        return [doc_ids, to_column(ids, offsets)]

    texts_df = documents.select("doc_id", sanitize_text("text"))
    return map_batches(texts_df, tokenize_slice, f"doc_id bigint, ids {ids_type}")
