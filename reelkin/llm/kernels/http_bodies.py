"""Decode HTTP transfer, content and character encodings. Truncated bodies yield partial content."""

from __future__ import annotations

import codecs
import re
import zlib
from contextlib import suppress

# Default limit on decompressed size. Larger bodies are treated as decompression bombs.
MAX_BODY_BYTES = 1 << 26

# Number of leading bytes searched for a charset declaration.
_DECLARATION_BYTES = 1_024

# The zlib `wbits` values to try for each encoding. Servers send "deflate" with and without a header.
_ZLIB_WBITS = {"gzip": [31], "x-gzip": [31], "deflate": [15, -15]}

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_LE: "utf-16",
    codecs.BOM_BE: "utf-16",
}

# Browsers decode pages that declare these charsets as Windows-1252.
_WINDOWS_1252_ALIASES = ("ascii", "iso8859-1")

_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)


class BodyDecodeError(ValueError):
    """Raised when an HTTP body cannot be decoded. The message is a short reason."""


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Unchunked bodies are returned unchanged, since many crawlers dechunk the body but keep the header.
    """
    chunks, offset = [], 0
    while (header := _CHUNK_HEADER.match(body, offset)) and (
        size := int(header[1], 16)
    ):
        offset = header.end() + size
        chunks.append(body[header.end() : offset])
    return b"".join(chunks) if chunks or header else body


def _unpacked(body: bytes, encoding: str, largest: int) -> bytes:
    if encoding not in _ZLIB_WBITS:
        raise BodyDecodeError("unknown coding")
    for wbits in _ZLIB_WBITS[encoding]:
        with suppress(zlib.error):
            if (
                len(
                    decompressed := zlib.decompressobj(wbits).decompress(
                        body, largest + 1
                    )
                )
                > largest
            ):
                raise BodyDecodeError("too large")
            return decompressed
    raise BodyDecodeError("corrupt")


def decode_body(
    body: bytes | None, encodings: str, largest: int = MAX_BODY_BYTES
) -> bytes:
    """Decode `body`, given its comma-separated `encodings` in the order they were applied."""
    if body is None:
        raise BodyDecodeError("missing")
    for encoding in reversed(encodings.lower().replace(",", " ").split()):
        if body and encoding != "identity":
            body = (
                _decode_chunked(body)
                if encoding == "chunked"
                else _unpacked(body, encoding, largest)
            )
    return body


def transcode_to_utf8(body: bytes, content_type: str) -> bytes:
    """Transcode `body` to UTF-8, trying the charset from the BOM, the header, the page, then UTF-8."""
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    declared_charsets = _CHARSET.findall(
        b"%b %b" % (content_type.encode(), body[:_DECLARATION_BYTES])
    )
    for charset in [*bom_charsets, *map(bytes.decode, declared_charsets)]:
        with suppress(LookupError, ValueError):
            encoding = (
                "cp1252"
                if codecs.lookup(charset).name in _WINDOWS_1252_ALIASES
                else charset
            )
            return body.decode(encoding, "replace").encode()
    return body.decode(errors="replace").encode()
