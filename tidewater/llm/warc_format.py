"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

CRLF = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked[ \t]*\r?$")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
# Maximum size of a single value in a Spark column.
MAX_BLOCK_BYTES = (1 << 31) - 1


class CorruptArchiveError(ValueError):
    """Raised when the rest of an archive cannot be read."""


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as its own gzip member so readers can seek to any record. Null fields are omitted."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = "".join(["WARC/1.1\r\n", *lines, f"Content-Length: {len(block)}\r\n\r\n"])
    return zlib.compress(header.encode() + block + CRLF + CRLF, level=1, wbits=31)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield `(fields, block)` for each record in a plain or gzipped archive. Field names are lowercased."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise CorruptArchiveError("a record does not start with a version line")
            fields = _read_fields(stream)
            size = fields.get("content-length", "")
            if (
                not size.isdecimal()
                or int(size) > MAX_BLOCK_BYTES
                or len(block := stream.read(int(size))) < int(size)
            ):
                raise CorruptArchiveError("a record is cut off or has no valid length")
            yield fields, block
    except (OSError, EOFError, zlib.error) as error:
        raise CorruptArchiveError(f"bad compression: {error}") from error


def _read_fields(stream: io.IOBase) -> dict[str, str]:
    fields, name = {}, ""
    for raw_line in stream:
        line = raw_line.decode(errors="replace").rstrip("\r\n")
        if not line:
            break
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP body with any chunked framing removed, or None if the header or framing is malformed."""
    header_end = _HEADER_END.search(message)
    if not header_end:
        return None
    if not _CHUNKED.search(message, 0, header_end.start()):
        return message[header_end.end() :]
    chunks, offset = [], header_end.end()
    while size_line := _CHUNK_SIZE.match(message, offset):
        start = size_line.end()
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        if size > len(message) or not (
            chunk_end := _LINE_END.match(message, start + size)
        ):
            break
        chunks.append(message[start : start + size])
        offset = chunk_end.end()
    return None
