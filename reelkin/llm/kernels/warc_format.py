"""WARC record framing (ISO 28500): header fields, a blank line, and a content block of declared length."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO

Fields = list[tuple[str, str]]

COMPRESSION_LEVEL = 3

# Record type of the placeholder emitted for a corrupt byte range.
DAMAGED = "damaged"

_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 20
_FEED_BYTES = 1 << 14
_LONGEST_HEAD = 1 << 24

_BLANK_LINE = re.compile(rb"\n\r?\n")
_RECORD_START = re.compile(rb"[^\r\n]")
_MEMBER_START = re.compile(rb"\x1f\x8b\x08")
_VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r?\n")
_FOLD = re.compile(r"\r?\n[ \t]+")


class _CorruptRecordError(ValueError):
    """Raised when the current record cannot be read."""


def serialize_fields(fields: Iterable[tuple[str, object]]) -> bytes:
    """Serialize fields as header lines, skipping those whose value is None."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields if value is not None
    ).encode()


def serialize_record(fields: Fields, block: bytes) -> bytes:
    """Serialize a record as its own gzip member so it can be read independently of earlier records."""
    header = serialize_fields([*fields, ("Content-Length", len(block))])
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header, block),
        COMPRESSION_LEVEL,
        _GZIP_WINDOW,
    )


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its header (including the start line) and body."""
    header, *body = _BLANK_LINE.split(block, 1)
    return header.decode(errors="replace").rstrip(), b"".join(body)


class _Stream:
    """A buffered reader that starts at a file offset and decompresses gzip members if needed.

    Attributes:
        held: Buffered bytes that have been read but not yet consumed.
        origin: File offset of the start of the buffer, or of the gzip member containing it.
    """

    def __init__(self, file: BinaryIO, position: int, is_gzipped: bool):
        file.seek(position)
        self.held, self.origin = bytearray(), position
        self._file = file
        self._is_packed = is_gzipped
        self._unread = memoryview(b"")
        self._member = None
        self._member_start = position
        self._position = position

    @property
    def is_unchecked(self) -> bool:
        """Whether the current gzip member's checksum has yet to be verified."""
        return self._member is not None

    def read_on(self) -> bool:
        """Read the next chunk into the buffer. Return False at EOF."""
        self._unread = self._unread or memoryview(self._file.read(_READ_BYTES))
        chunk = self._unread[:_FEED_BYTES]
        n_consumed = len(chunk)
        if not chunk and self._member:
            raise _CorruptRecordError("A gzip member is cut short.")
        if chunk and self._is_packed:
            if not self._member:
                self._member, self._member_start = (
                    zlib.decompressobj(_GZIP_WINDOW),
                    self._position,
                )
            try:
                chunk = self._member.decompress(chunk)
            except zlib.error as error:
                raise _CorruptRecordError(f"{error}.") from error
            n_consumed -= len(self._member.unused_data)
            self._member = None if self._member.eof else self._member
        self.held += chunk
        self._unread, self._position = (
            self._unread[n_consumed:],
            self._position + n_consumed,
        )
        return n_consumed > 0

    def drop(self, n_bytes: int) -> None:
        """Discard the first `n_bytes` of the buffer and any line endings that follow."""
        next_record = _RECORD_START.search(self.held, n_bytes)
        del self.held[: next_record.start() if next_record else None]
        if not self._is_packed:
            self.origin = self._position - len(self.held)
        else:
            self.origin = (
                self._member_start if self.held or self._member else self._position
            )


def _parse_header(header: bytes) -> tuple[Fields, int]:
    """Return the header fields, with lowercased names, and the content length."""
    text = header.decode(errors="replace")
    if "\n " in text or "\n\t" in text:
        text = _FOLD.sub(" ", text)
    version, *lines = text.split("\n")
    fields = [
        (name.lower(), value.strip())
        for name, _, value in (line.partition(":") for line in lines)
    ]
    length = dict(fields).get("content-length", "")
    if not version.startswith("WARC/") or not length.isdecimal():
        raise _CorruptRecordError("A record lacks its version line or its length.")
    return fields, int(length)


def _iter_records(stream: _Stream) -> Iterator[tuple[Fields, bytes]]:
    buffer = stream.held
    while True:
        while not buffer:
            if not stream.read_on():
                return
            stream.drop(0)
        while not (separator := _BLANK_LINE.search(buffer)):
            if len(buffer) > _LONGEST_HEAD or not stream.read_on():
                raise _CorruptRecordError("A record's fields do not end.")
        fields, length = _parse_header(buffer[: separator.start()])
        end = separator.end() + length
        # Verify the gzip checksum before yielding, unless another record follows in the same member.
        while (
            len(buffer) < end
            or stream.is_unchecked
            and not _VERSION_LINE.search(buffer, end, end + 32)
        ):
            if len(buffer) > end + _LONGEST_HEAD or not stream.read_on():
                raise _CorruptRecordError("A record is cut short.")
        yield fields, bytes(buffer[separator.end() : end])
        stream.drop(end)


def _is_record_start(member: bytes) -> bool:
    with suppress(zlib.error):
        return zlib.decompressobj(_GZIP_WINDOW).decompress(member, 5) == b"WARC/"
    return False


def _find_next_record(file: BinaryIO, position: int, is_gzipped: bool) -> int:
    """Return the offset of the first record at or after `position`, or the EOF offset if there is none.

    For gzipped files, this is the offset of the first gzip member that starts with a record.
    """
    while True:
        file.seek(position)
        window = file.read(_READ_BYTES + _FEED_BYTES)
        for match in (_MEMBER_START if is_gzipped else _VERSION_LINE).finditer(window):
            if not is_gzipped or _is_record_start(
                window[match.start() :][:_FEED_BYTES]
            ):
                return position + match.start()
        if len(window) <= _READ_BYTES:
            return position + len(window)
        position += _READ_BYTES


def read_records(
    file: BinaryIO, named_as_packed: bool = False
) -> Iterator[tuple[Fields, bytes]]:
    """Yield the header fields and content block of each record, buffering one record at a time.

    A corrupt byte range yields a `DAMAGED` record whose block gives the error and the skipped range.
    Reading resumes at the next intact record.
    """
    prefix = file.read(_FEED_BYTES).lstrip()
    is_gzipped = (
        bool(_MEMBER_START.match(prefix))
        or named_as_packed
        and not prefix.startswith(b"WARC/")
    )
    position = 0
    while True:
        stream = _Stream(file, position, is_gzipped)
        try:
            return (yield from _iter_records(stream))
        except _CorruptRecordError as error:
            position = _find_next_record(file, stream.origin + 1, is_gzipped)
            yield [
                ("warc-type", DAMAGED)
            ], f"{error} Bytes {stream.origin} to {position} are lost.".encode()
