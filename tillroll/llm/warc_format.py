"""Read and write WARC records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

Headers = dict[str, str]

_CHUNK_SIZE_LINE = rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n"
_READ_BYTES = 1 << 20


class Malformed(ValueError):
    """Raised when the input has invalid WARC, HTTP or gzip framing."""


def record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member, so readers can seek to any record."""
    fields = {**headers, "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(
        f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 3, mtime=0
    )


def segment_record(headers: Headers, block: bytes, max_bytes: int) -> Iterator[bytes]:
    """Yield one record, or a first segment and continuations if the block exceeds `max_bytes`."""
    if len(block) <= max_bytes:
        yield record(headers, block)
        return
    origin_id = headers["WARC-Record-ID"]
    yield record({**headers, "WARC-Segment-Number": 1}, block[:max_bytes])
    for segment_number, start in enumerate(range(max_bytes, len(block), max_bytes), 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{origin_id} {segment_number}"),
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
        }
        if start + max_bytes >= len(block):
            continuation["WARC-Segment-Total-Length"] = len(block)
        yield record(continuation, block[start : start + max_bytes])


def record_id(name: str) -> str:
    """Return a deterministic ID for `name`, so records can reference each other across tasks."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def parse_records(source: BinaryIO) -> Iterator[tuple[Headers, bytes]]:
    """Stream records from a plain or gzipped archive, lowercasing header names."""
    stream = io.BufferedReader(source, _READ_BYTES)
    if stream.peek(2)[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline(_READ_BYTES):
            if line.startswith(b"WARC/"):
                headers = _read_headers(stream)
                yield headers, _read_block(stream, headers.get("content-length", ""))
            elif line.strip():
                raise Malformed("no record starts here")
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise Malformed("damaged compression") from error


def build_http_response(payload: bytes, chunk_bytes: int) -> tuple[bytes, bytes]:
    """Return the head and body of an HTML response with chunked transfer encoding."""
    head = (
        b"HTTP/1.1 200 OK\r\n"
        b"Content-Type: text/html; charset=utf-8\r\n"
        b"Transfer-Encoding: chunked\r\n\r\n"
    )
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return head, b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_http_payload(response: bytes) -> bytes:
    """Return the response body without chunked framing. Content encoding is not decoded."""
    stream = io.BytesIO(response)
    if not stream.readline().startswith(b"HTTP/"):
        raise Malformed("no HTTP status line")
    if _read_headers(stream).get("transfer-encoding", "").lower().endswith("chunked"):
        return _decode_chunked(response, stream.tell())
    return stream.read()


def _decode_chunked(data: bytes, offset: int) -> bytes:
    """Decode a chunked body starting at `offset`, skipping chunk extensions and trailer fields."""
    size_pattern = re.compile(_CHUNK_SIZE_LINE)
    chunks = []
    while size_match := size_pattern.match(data, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if not data[end : end + 2].startswith((b"\r\n", b"\n")):
            break
        chunks.append(data[size_match.end() : end])
        offset = data.index(b"\n", end) + 1
    raise Malformed("broken chunk framing")


def _read_headers(stream: BinaryIO) -> Headers:
    headers, name = {}, None
    while line := stream.readline(_READ_BYTES).rstrip(b"\r\n").decode(errors="replace"):
        if name and line[0] in " \t":
            headers[name] = f"{headers[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
    return headers


def _read_block(stream: BinaryIO, content_length: str) -> bytes:
    """Read a block incrementally, so a corrupt length cannot trigger a huge allocation."""
    if not content_length.isdecimal():
        raise Malformed("no content length")
    parts, remaining = [], int(content_length)
    while remaining and (part := stream.read(min(remaining, _READ_BYTES))):
        parts.append(part)
        remaining -= len(part)
    if remaining:
        raise Malformed("file ends inside a record")
    return b"".join(parts)
