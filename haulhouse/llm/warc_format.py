"""Serialize individual WARC records (ISO 28500) and parse their headers without reading the content block.

As in Wget, each record is written as a separate gzip member whose ``sl`` extra field stores the member size.
A reader can then decompress just the headers and seek to the next record. In uncompressed files it seeks by
``Content-Length``. Only gzip files without the extra field have to be fully decompressed.
"""

from __future__ import annotations

import gzip
import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# Layout: magic, method and flags; MTIME, XFL and OS; XLEN, subfield id and length; member and uncompressed sizes.
_MEMBER_HEADER = struct.Struct("<4s6s6sII")
_WITH_EXTRA_FIELD = _GZIP_MAGIC + b"\x08\x04"
_SIZES_FIELD = b"\x0c\x00sl\x08\x00"
_MEMBER_TRAILER = struct.Struct("<II")
_HEADER_CHUNK = 768
_MAX_LINE = 1 << 24


class MalformedWarcError(ValueError):
    """Raised when a file is not valid WARC or is truncated mid-record."""


@dataclass
class Record:
    """A WARC record with lowercase header names. Its block can be read once, before advancing to the next record."""

    headers: dict[str, str]
    length: int
    _stream: BinaryIO

    def read_block(self) -> bytes:
        # Also read the trailing CRLFs so that gzip verifies its checksum.
        content = self._stream.read(self.length + 4)
        if len(content) < self.length:
            raise MalformedWarcError("A record is cut short.")
        return content[: self.length]


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record. Line breaks in headers are percent-encoded to prevent header injection."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    header_text = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    return b"".join([header_text.encode(), b"\r\n\r\n", block, b"\r\n\r\n"])


def gzip_member(record: bytes, level: int) -> bytes:
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    member_size = _MEMBER_HEADER.size + len(compressed) + _MEMBER_TRAILER.size
    header = _MEMBER_HEADER.pack(
        _WITH_EXTRA_FIELD, b"\0\0\0\0\0\xff", _SIZES_FIELD, member_size, len(record)
    )
    return header + compressed + _MEMBER_TRAILER.pack(zlib.crc32(record), len(record))


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable WARC file, either uncompressed or gzipped."""
    file_size, position = file.seek(0, io.SEEK_END), 0
    while position < file_size:
        file.seek(position)
        header = file.read(_MEMBER_HEADER.size).ljust(_MEMBER_HEADER.size)
        file.seek(position)
        magic, _, extra_field, member_size, _ = _MEMBER_HEADER.unpack(header)
        if (magic, extra_field) != (
            _WITH_EXTRA_FIELD,
            _SIZES_FIELD,
        ) or member_size <= _MEMBER_HEADER.size:
            yield from _iter_stream_records(
                gzip.GzipFile(fileobj=file) if header.startswith(_GZIP_MAGIC) else file
            )
            return
        position += member_size
        if position > file_size:
            raise MalformedWarcError("A record is cut short.")
        if record := _next_record(
            io.BufferedReader(_GzipMemberReader(file), _HEADER_CHUNK)
        ):
            yield record


def _iter_stream_records(stream: BinaryIO) -> Iterator[Record]:
    while record := _next_record(stream):
        last_byte_offset = stream.tell() + record.length - 1
        yield record
        if stream.tell() <= last_byte_offset:
            stream.seek(last_byte_offset)
            if not stream.read(1):
                raise MalformedWarcError("A record is cut short.")


def _next_record(stream: BinaryIO) -> Record | None:
    """Parse the next record's headers, leaving the stream at the start of its block.

    Continuation lines are unfolded, and values of repeated headers are joined with commas.
    """
    while (line := stream.readline(_MAX_LINE)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedWarcError(f"Expected a WARC record, found {line[:40]!r}.")

    headers: dict[str, str] = {}
    name = ""
    while (
        header_line := stream.readline(_MAX_LINE)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if header_line[0] in " \t" and name:
            headers[name] += " " + header_line.strip(" \t")
        else:
            name, _, value = header_line.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise MalformedWarcError("A record has no Content-Length.")
    return Record(headers, int(headers["content-length"]), stream)


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail + self._file.read(
                len(buffer) + _HEADER_CHUNK
            )
            if not compressed:
                raise MalformedWarcError("A record is cut short.")
            decompressed = self._inflater.decompress(compressed, len(buffer))
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)
