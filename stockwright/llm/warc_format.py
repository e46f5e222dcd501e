"""Encode WARC (ISO 28500) records and parse them from plain or gzipped files, headers first."""

import struct
import zlib
from collections.abc import Iterator, Mapping
from gzip import GzipFile
from io import SEEK_CUR, BytesIO
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"

# Gzip member header with the conventional "skip length" extra field, which stores the compressed
# and uncompressed sizes. It lets a reader skip a record without decompressing it.
_MEMBER_HEADER_FORMAT = "<4s6s6sII"
_MEMBER_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER_FORMAT)
_GZIP_FEXTRA_PREFIX = _GZIP_MAGIC + b"\x08\x04"
_SKIP_LENGTH_FIELD = b"\x0c\x00sl\x08\x00"

_MAX_HEADER_LINE = 1 << 24


class MalformedArchiveError(ValueError):
    """Raised when a file is not a valid WARC archive or is truncated mid-record."""


def encode_gzip_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """One record as a gzip member of its own. ``Content-Length`` is added."""
    fields = [f"{name}: {value}" for name, value in headers.items()]
    if any("\r" in field or "\n" in field for field in fields):
        raise ValueError(f"a header holds a line break: {fields}")
    header = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}", "", ""])
    record = header.encode() + block + b"\r\n\r\n"
    deflated = zlib.compress(record, level=1, wbits=-zlib.MAX_WBITS)
    body_and_trailer = deflated + struct.pack("<II", zlib.crc32(record), len(record))
    sizes = _MEMBER_HEADER_BYTES + len(body_and_trailer), len(record)
    return (
        struct.pack(
            _MEMBER_HEADER_FORMAT, _GZIP_FEXTRA_PREFIX, b"", _SKIP_LENGTH_FIELD, *sizes
        )
        + body_and_trailer
    )


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to a blank line, lowercasing names and comma-joining repeats."""
    fields: dict[str, str] = {}
    name = ""
    while (
        line := stream.readline(_MAX_HEADER_LINE)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


class WarcRecord:
    """A WARC record with parsed ``headers`` and a lazily read content block."""

    def __init__(self, stream: BinaryIO, first_line: bytes) -> None:
        if not first_line.startswith(b"WARC/"):
            raise MalformedArchiveError(f"a record starts with {first_line[:40]!r}")
        self._stream = stream
        self.headers = _read_header_fields(stream)
        if not self.headers.get("content-length", "").isdecimal():
            raise MalformedArchiveError("a record has no Content-Length")
        self._unread = int(self.headers["content-length"])

    def read_block(self) -> bytes:
        """Read the content block. Call at most once, before advancing to the next record."""
        block = self._stream.read(self._unread)
        if len(block) < self._unread:
            raise MalformedArchiveError("the file ends inside a record")
        self._unread = 0
        return block

    def skip_block(self) -> None:
        if self._unread:
            self._stream.seek(self._unread - 1, SEEK_CUR)
            self._unread = 1
            self.read_block()


def _iter_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    while line := stream.readline(_MAX_HEADER_LINE):
        if line.strip():
            yield (record := WarcRecord(stream, line))
            record.skip_block()


def read_records(file: BinaryIO, file_size: int) -> Iterator[WarcRecord]:
    """Yield records from a seekable file that is plain, gzipped whole or gzipped per record."""
    offset = 0
    while offset < file_size:
        file.seek(offset)
        header = file.read(_MEMBER_HEADER_BYTES).ljust(_MEMBER_HEADER_BYTES)
        file.seek(offset)
        magic, _, extra_field, member_size, _ = struct.unpack(
            _MEMBER_HEADER_FORMAT, header
        )
        if (magic, extra_field) != (
            _GZIP_FEXTRA_PREFIX,
            _SKIP_LENGTH_FIELD,
        ) or not member_size:
            yield from _iter_records(
                GzipFile(fileobj=file) if magic[:2] == _GZIP_MAGIC else file
            )
            return
        offset += member_size
        if offset > file_size:
            raise MalformedArchiveError("the file ends inside a record")
        member = GzipFile(fileobj=file)
        yield WarcRecord(member, member.readline(_MAX_HEADER_LINE))


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, or return the body as is if the crawler already did."""
    stream, chunks = BytesIO(body), []
    try:
        while (size := int(stream.readline().partition(b";")[0], 16)) > 0:
            chunks.append(stream.read(size))
            stream.readline()
    except (ValueError, OverflowError):
        return body
    return b"".join(chunks)


def split_block(record: WarcRecord) -> tuple[int | None, dict[str, str] | None, bytes]:
    """Split a record's block into HTTP status, HTTP headers and payload.

    A non-HTTP block is returned whole as the payload.
    """
    block = record.read_block()
    if (
        not record.headers.get("content-type", "")
        .lower()
        .startswith("application/http")
    ):
        return None, None, block
    message = BytesIO(block)
    status = message.readline().partition(b" ")[2][:3]
    http_headers = _read_header_fields(message)
    body = message.read()
    if "chunked" in http_headers.get("transfer-encoding", "").lower():
        body = _decode_chunked_body(body)
    return int(status) if status.isdigit() else None, http_headers, body
