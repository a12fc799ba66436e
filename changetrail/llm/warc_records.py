"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_HEADER_PATTERN = re.compile(
    rb"^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)

RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


class MalformedRecordError(ValueError):
    """Raised when a WARC record or its HTTP message is malformed."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header `fields` whose value is None."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header_lines.encode(),
        len(block),
        block,
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise MalformedRecordError("no record where one should begin")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip():
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                fields[name] = value.strip()
        length = parse_int64(fields.get("content-length"))
        if length is None or length >= 2**31:
            raise MalformedRecordError("no usable Content-Length")
        block = stream.read(length)
        if len(block) < length:
            raise MalformedRecordError("record cut off")
        yield fields, block


def parse_int64(value: str | None, signed: bool = False) -> int | None:
    """Parse a header value as a 64-bit integer, returning None if it is missing or invalid."""
    digits = (value or "").removeprefix("-" if signed else "")
    return (
        int(value)
        if digits.isdecimal() and len(digits) < 20 and -(2**63) <= int(value) < 2**63
        else None
    )


def format_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Serialize the payload as an HTTP response with chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return RESPONSE_HEAD + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def parse_response(block: bytes) -> bytes:
    """Extract the payload of an HTTP message, stripping any chunk framing, chunk extensions and trailers."""
    head, separator, body = block.partition(_CRLF * 2)
    if not separator:
        raise MalformedRecordError("no end of the HTTP header")
    if not _CHUNKED_HEADER_PATTERN.search(head):
        return body
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE.match(body, position):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if body[end : end + 2] != _CRLF:
            break
        chunks.append(body[size_line.end() : end])
        position = end + 2
    raise MalformedRecordError("broken chunk framing")
