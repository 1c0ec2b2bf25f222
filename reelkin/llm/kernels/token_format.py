"""The binary token file format. All numbers are little-endian.

A file consists of the 8-byte `MAGIC`, a section with the Huffman code, and any number of sections that
each hold one frame of documents. A section header contains the payload size in bytes (u64), the number
of entries (u32) and the CRC-32 of the payload (u32). The payload layouts are:

    code:   ids i32[n], code lengths u8[n]
    frame:  document ids i64[n], "id is null" u8[n], token counts u32[n], encoded byte counts u32[n],
            a bit checkpoint u32 for each block, then the encoded documents
"""

from __future__ import annotations

import struct
import zlib
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

from reelkin.llm.kernels.arrays import lengths_to_offsets
from reelkin.llm.kernels.huffman import BlockLayout, EncodedDocuments, HuffmanCode

MAGIC = b"HUFTOK\x00\x01"

_SECTION = struct.Struct("<QII")


class Frame(NamedTuple):
    """A batch of documents read as a unit: document IDs, token offsets and Huffman-encoded data."""

    doc_ids: pa.Array
    id_offsets: np.ndarray
    coded: EncodedDocuments


def _serialize_section(n_entries: int, *arrays: np.ndarray) -> bytes:
    payload = b"".join(array.tobytes() for array in arrays)
    return _SECTION.pack(len(payload), n_entries, zlib.crc32(payload)) + payload


class _SectionReader:
    def __init__(self, file: BinaryIO):
        header = file.read(_SECTION.size)
        if len(header) < _SECTION.size:
            raise ValueError("The token file is cut short.")
        size, self.n_entries, checksum = _SECTION.unpack(header)
        self._rest = memoryview(file.read(size))
        if zlib.crc32(self._rest) != checksum:
            raise ValueError("The token file is damaged: a checksum does not match.")

    def take(self, dtype: str, count: int | None = None) -> np.ndarray:
        values = np.frombuffer(
            self._rest, dtype, self.n_entries if count is None else count
        )
        self._rest = self._rest[values.nbytes :]
        return values


def serialize_header(code: HuffmanCode) -> bytes:
    """Serialize the file header: the magic bytes followed by the Huffman code section."""
    return MAGIC + _serialize_section(
        len(code.symbols), code.symbols.astype("<i4"), code.lengths
    )


def read_header(file: BinaryIO) -> HuffmanCode:
    """Validate the magic bytes and read the Huffman code from the file header."""
    if file.read(len(MAGIC)) != MAGIC:
        raise ValueError("This is not a token file of a known version.")
    section = _SectionReader(file)
    return HuffmanCode(section.take("<i4"), section.take("u1"))


def serialize_frame(frame: Frame) -> bytes:
    """Serialize a frame as one section."""
    return _serialize_section(
        len(frame.doc_ids),
        frame.doc_ids.fill_null(0).to_numpy().astype("<i8"),
        frame.doc_ids.is_null().to_numpy(zero_copy_only=False),
        np.diff(frame.id_offsets).astype("<u4"),
        np.diff(frame.coded.byte_offsets).astype("<u4"),
        frame.coded.checkpoints,
        frame.coded.data,
    )


def read_frame(file: BinaryIO) -> Frame:
    """Read the frame at the current file position."""
    section = _SectionReader(file)
    doc_ids = pa.array(section.take("<i8").copy(), mask=section.take("?"))
    id_offsets = lengths_to_offsets(section.take("<u4"))
    byte_offsets = lengths_to_offsets(section.take("<u4"))
    checkpoints = section.take("<u4", BlockLayout.of(id_offsets).offsets[-1])
    return Frame(
        doc_ids,
        id_offsets,
        EncodedDocuments(
            section.take("u1", byte_offsets[-1]), byte_offsets, checkpoints
        ),
    )
