"""Serialize and parse WARC records (ISO 28500), either uncompressed or as gzip members.

Each member written here stores its length in the gzip header's ``sl`` extra field, as the standard suggests,
so a reader can seek past a record's block without decompressing it.
"""

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

# A gzip header with an extra field, followed by that field's name and length.
_GZIP_HEADER_PREFIX = (
    b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff" + b"\x0c\x00sl\x08\x00"
)
_MEMBER_HEADER_BYTES = len(_GZIP_HEADER_PREFIX) + 8
_PEEK_BYTES = 512
_MAX_LINE_BYTES = 16 * 1024**2
_ESCAPES = {code: quote(chr(code)) for code in [*range(32), 127]}

Headers = dict[str, str]


def serialize_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize one WARC record. Control characters in header values are percent-encoded to prevent injection."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value.translate(_ESCAPES)}" for name, value in headers.items()),
    ]
    record = (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )
    if not compress:
        return record
    compressed = zlib.compress(record, level=1, wbits=-zlib.MAX_WBITS)
    sizes = struct.pack("<II", _MEMBER_HEADER_BYTES + len(compressed) + 8, len(record))
    return (
        _GZIP_HEADER_PREFIX
        + sizes
        + compressed
        + struct.pack("<II", zlib.crc32(record), len(record))
    )


def scan_records(file: BinaryIO) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    """Yield each record's headers, keyed by lowercase name, and a function that lazily reads its block.

    The function is only valid until the iterator advances. Corrupt or truncated records raise an error and are
    never skipped.
    """
    file_size = file.seek(0, io.SEEK_END)
    start = file.seek(0)
    while member_header := file.read(_MEMBER_HEADER_BYTES):
        if (
            member_header[:4] != _GZIP_HEADER_PREFIX[:4]
            or member_header[10:16] != _GZIP_HEADER_PREFIX[10:]
        ):
            file.seek(start)
            yield from _scan_stream(
                gzip.GzipFile(fileobj=file, mode="rb")
                if member_header[:2] == b"\x1f\x8b"
                else file
            )
            return
        member_size = int.from_bytes(member_header[16:20], "little")
        if not _MEMBER_HEADER_BYTES < member_size <= file_size - start:
            raise ValueError("the archive ends inside a record")
        yield _open_member(file, member_header, start + member_size)
        start = file.seek(start + member_size)


def extract_http_body(block: bytes) -> bytes:
    """Return the entity body of an HTTP message, decoding chunked transfer encoding if present."""
    message = io.BytesIO(block)
    message.readline()
    if "chunked" not in _read_fields(message).get("transfer-encoding", "").lower():
        return message.read()
    chunks = []
    while chunk_size := int(message.readline().partition(b";")[0].strip() or b"0", 16):
        chunks.append(message.read(chunk_size))
        message.readline()
    return b"".join(chunks)


def _open_member(
    file: BinaryIO, member_header: bytes, end: int
) -> tuple[Headers, Callable[[], bytes]]:
    """Decompress just enough of a gzip member to parse the headers, and return them with a lazy block reader."""
    decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
    decompressed = decompressor.decompress(member_header)
    read_size = _PEEK_BYTES
    while b"\r\n\r\n" not in decompressed and file.tell() < end:
        decompressed += decompressor.decompress(
            file.read(min(read_size, end - file.tell()))
        )
        read_size *= 2
    record = io.BytesIO(decompressed)
    headers = _read_headers(record.readline(), record)

    def read_block() -> bytes:
        remaining = record.read() + decompressor.decompress(
            file.read(end - file.tell())
        )
        if not decompressor.eof or len(remaining) < int(headers["content-length"]):
            raise ValueError("a record is shorter than it says")
        return remaining[: int(headers["content-length"])]

    return headers, read_block


def _scan_stream(stream: BinaryIO) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.strip():
            headers = _read_headers(line, stream)
            end = stream.tell() + int(headers["content-length"])
            yield headers, lambda: stream.read(end - stream.tell())
            stream.seek(end)
            if stream.read(1) not in (b"\r", b"\n"):
                raise ValueError("a record does not end where it says")


def _read_headers(version_line: bytes, stream: BinaryIO) -> Headers:
    headers = _read_fields(stream) if version_line.startswith(b"WARC/") else {}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError(
            f"no WARC record with a length starts at {version_line[:40]!r}"
        )
    return headers


def _read_fields(stream: BinaryIO) -> Headers:
    """Parse header fields up to an empty line, unfolding continuation lines. Duplicate names keep the last value."""
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields
