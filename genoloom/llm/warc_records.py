"""Serialisation and streaming parsing of WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

from genoloom.errors import InputError

DOUBLE_CRLF = b"\r\n\r\n"

_CHUNK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 24


def payload_digest(payload: bytes) -> str:
    """Return the payload's Base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete record, omitting header fields whose value is ``None``."""
    headers = {**fields, "Content-Length": len(block)}.items()
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), DOUBLE_CRLF, block, DOUBLE_CRLF])


@dataclass
class Record:
    """A WARC record: raw header, fields keyed by lower-case name, and content block chunks."""

    head: bytes
    fields: dict[str, str]
    chunks: Iterator[bytes]


def iter_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed stream in one pass, without buffering whole records.

    Record boundaries depend only on ``Content-Length``, so a block may contain arbitrary bytes.
    """
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise InputError("a record doesn't begin with the format's name")
        header, fields = _read_header(stream, line)
        if not fields.get("content-length", "").isdecimal():
            raise InputError("a record has no valid Content-Length")
        chunks = _read_block(stream, int(fields["content-length"]))
        yield Record(header, fields, chunks)
        for _ in chunks:
            pass


def _read_header(stream: BinaryIO, first_line: bytes) -> tuple[bytes, dict[str, str]]:
    header = bytearray(first_line)
    fields = {}
    name = None
    while True:
        line = stream.readline(_MAX_HEADER_BYTES - len(header))
        if not line.endswith(b"\n"):
            raise InputError("a record's head doesn't end")
        header += line
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            return bytes(header), fields
        if name and text[0] in " \t":
            fields[name] += " " + text.strip(" \t")
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip(" \t")


def _read_block(stream: BinaryIO, remaining_bytes: int) -> Iterator[bytes]:
    while remaining_bytes:
        chunk = stream.read(min(remaining_bytes, _CHUNK_BYTES))
        if not chunk:
            raise InputError("a record is cut short")
        remaining_bytes -= len(chunk)
        yield chunk
