"""A common interface over `tokenizers` and `sentencepiece` for encoding text and looking up token bytes."""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain, count
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from reelkin.llm.json_tokenizer import WordEncoder, read_definition
from reelkin.llm.kernels.arrays import binary_column, flatten_bytes, lengths_to_offsets
from reelkin.llm.kernels.piece_cache import ID_TYPE, PieceCache

# Byte-level vocabularies map these bytes to themselves and the rest, in order, to code points from U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_CODEPOINT_TO_BYTE = dict(
    zip(count(0x100), sorted(set(range(0x100)) - _PRINTABLE_BYTES))
)

# The symbol SentencePiece uses for a space.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


def byte_level_tokens(definition: dict) -> list[bytes]:
    """Return the bytes of each token in a byte-level tokenizer, indexed by id. Added tokens are empty."""
    if (definition.get("decoder") or {}).get("type") != "ByteLevel":
        raise ValueError("The tokenizer is not a byte-level one.")
    vocabulary = definition["model"]["vocab"]
    tokens = [b""] * (
        1
        + max(
            *vocabulary.values(), *(added["id"] for added in definition["added_tokens"])
        )
    )
    for token, token_id in vocabulary.items():
        tokens[token_id] = token.translate(_CODEPOINT_TO_BYTE).encode(
            "latin-1", "replace"
        )
    for added in definition["added_tokens"]:
        tokens[added["id"]] = b""
    return tokens


class Vocabulary(Protocol):
    """A tokenizer that adds no special tokens and treats special token strings as plain text."""

    token_bytes: pa.Array

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Each text must be empty or start with a space."""


class ByteLevelVocabulary:
    """A vocabulary backed by a `tokenizers` JSON file."""

    def __init__(self, content: bytes):
        self.token_bytes = pa.array(
            byte_level_tokens(json.loads(content)), pa.large_binary()
        )
        self.encode = WordEncoder(content.decode(), special_strings_as_text=True).encode


class PieceVocabulary:
    """A vocabulary backed by a SentencePiece model, which prepends its own space to each text.

    If no piece spans a word boundary, each distinct word is encoded once and cached.
    """

    def __init__(self, content: bytes):
        self._model = model = SentencePieceProcessor(model_proto=content)
        pieces = enumerate(map(model.id_to_piece, range(model.get_piece_size())))
        tokens = [
            (
                bytes.fromhex(piece[3:-1])
                if model.is_byte(token_id)
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for token_id, piece in pieces
        ]
        self.token_bytes = pa.array(tokens, pa.large_binary())
        self._keeps_words_apart = not any(
            b" " in token.lstrip(b" ") for token in tokens
        )
        self._cache = PieceCache(self._packed_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._keeps_words_apart:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        return self._cache.ids(
            binary_column(data, starts), np.searchsorted(starts, offsets)
        )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Encode words as packed ids. A lone space is special-cased, as the model adds none to empty text."""
        stripped_words = (
            pc.binary_replace_slice(words, 0, 1, b"")
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        space_ids = [self._model.piece_to_id(SPACE_MARK)]
        id_lists = [
            ids or space_ids
            for ids in self._model.encode(stripped_words, num_threads=1)
        ]
        return binary_column(
            np.fromiter(chain.from_iterable(id_lists), ID_TYPE),
            lengths_to_offsets([*map(len, id_lists)]),
        )


_VOCABULARY_CLASSES = {"json": ByteLevelVocabulary, "model": PieceVocabulary}


@lru_cache(maxsize=2)
def _get_cached_vocabulary(kind: str, content: bytes) -> Vocabulary:
    """Return a vocabulary cached per Python worker, so later tasks start with a warm word cache."""
    return _VOCABULARY_CLASSES[kind](content)


class VocabularyFile:
    """A local ``.json`` or ``.model`` file, broadcast to the executors so that tasks can `open` it."""

    def __init__(self, spark: SparkSession, path: str):
        self._kind = path.rpartition(".")[2]
        if self._kind not in _VOCABULARY_CLASSES:
            raise ValueError(f"{path} is neither a .json nor a .model file.")
        self._content = spark.sparkContext.broadcast(read_definition(path))

    def open(self) -> Vocabulary:
        return _get_cached_vocabulary(self._kind, self._content.value)
