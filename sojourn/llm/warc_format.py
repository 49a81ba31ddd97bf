"""Streaming reader and writer for WARC 1.1 records. Records are never fully loaded into memory."""

from __future__ import annotations

import base64
import gzip
import io
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

_VERSION = b"WARC/1.1\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
# Percent-encoding for control characters, which would otherwise break a header line.
_ESCAPES = {code: f"%{code:02X}" for code in (*range(0x20), 0x7F)}


def write_record(
    stream: BinaryIO,
    headers: Mapping[str, str],
    block: Iterable[bytes],
    compression_level: int,
) -> None:
    """Write one record as a separate gzip member. `headers` must include `Content-Length`."""
    fields = "".join(
        f"{name}: {value.translate(_ESCAPES)}\r\n" for name, value in headers.items()
    )
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WINDOW)
    stream.write(compressor.compress(_VERSION + fields.encode() + b"\r\n"))
    length = 0
    for chunk in block:
        stream.write(compressor.compress(chunk))
        length += len(chunk)
    if length != int(headers["Content-Length"]):
        raise ValueError(
            f"the chunks of {headers['WARC-Record-ID']} do not add up to its length"
        )
    stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def read_records(
    stream: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Yield each record's headers, keyed by lowercase name, and its block as one or more chunks.

    The stream may be uncompressed or gzipped. Truncated or non-WARC input raises an error.
    """
    reader = io.BufferedReader(stream)
    if reader.peek(2)[:2] == _GZIP_MAGIC:
        reader = gzip.GzipFile(fileobj=reader)
    while line := reader.readline():
        if line.strip():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"expected a WARC record, found {line[:40]!r}")
            headers = _read_headers(reader)
            chunks = _read_block(reader, int(headers["content-length"]), chunk_bytes)
            yield headers, chunks
            for _ in chunks:
                pass


def base32_digest(digest: bytes) -> str:
    """Encode a digest in base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def _read_headers(reader: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := reader.readline().decode("utf-8", "replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    if "content-length" not in headers:
        raise ValueError("a WARC record has no Content-Length")
    return headers


def _read_block(reader: BinaryIO, length: int, chunk_bytes: int) -> Iterator[bytes]:
    for offset in range(0, max(length, 1), chunk_bytes):
        expected_bytes = min(chunk_bytes, length - offset)
        chunk = reader.read(expected_bytes)
        if len(chunk) < expected_bytes:
            raise EOFError("the archive ends within a record")
        yield chunk
