"""Blocked gzip (BGZF, section 4.1 of the SAM specification).

Any gzip reader accepts it, but its blocks are independent, so many tasks can write or read one file.
"""

from __future__ import annotations

import gzip
import re
import struct
import zlib
from collections.abc import Iterator

from genoloom import storage
from genoloom.functions.batches import spans

COMPRESSION_LEVEL = 1

_HEADER = bytes.fromhex("1f8b 08 04 00000000 00 ff 0600 4243 0200")
_HEADER_PATTERN = re.compile(rb"\x1f\x8b\x08\x04.{6}\x06\x00BC\x02\x00", re.DOTALL)
_PAYLOAD_BYTES = 0xFF00
_MAX_BLOCK_BYTES = 0x10000


def _compress_block(payload: bytes | memoryview) -> bytes:
    body = zlib.compress(payload, COMPRESSION_LEVEL, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(payload), len(payload))
    last_byte_offset = len(_HEADER) + 2 + len(body) + len(trailer) - 1
    return _HEADER + struct.pack("<H", last_byte_offset) + body + trailer


END_OF_FILE = _compress_block(b"")


def compress(content: bytes | memoryview) -> bytes:
    return b"".join(
        _compress_block(content[span]) for span in spans(len(content), _PAYLOAD_BYTES)
    )


def is_bgzf(path: str) -> bool:
    return _HEADER_PATTERN.match(storage.read_bytes(path, len(_HEADER))) is not None


def convert_to_bgzf(source: str, target: str) -> None:
    """Recompress a gzip file as BGZF, streaming a few blocks at a time."""
    with (
        storage.open_file(source) as raw,
        gzip.open(raw) as reader,
        storage.replacing(target) as writer,
    ):
        while content := reader.read(64 * _PAYLOAD_BYTES):
            writer.write(compress(content))
        writer.write(END_OF_FILE)


def iter_blocks(path: str, start: int) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed size and payload of each block at or after byte ``start``."""
    with storage.open_file(path) as file:
        file.seek(start)
        match = _HEADER_PATTERN.search(file.read(_MAX_BLOCK_BYTES + len(_HEADER)))
        if match is None:
            return
        offset = file.seek(start + match.start())
        while header := file.read(len(_HEADER) + 2):
            block = header + file.read(
                int.from_bytes(header[-2:], "little") + 1 - len(header)
            )
            yield offset, len(block), zlib.decompress(block, 16 + zlib.MAX_WBITS)
            offset += len(block)


def read_split_lines(path: str, start: int, end: int) -> Iterator[bytes]:
    """Yield the lines of one input split.

    A line belongs to the split if the preceding newline is in a block starting in ``[start, end)``.
    The first split also includes the file's first line.
    """
    partial_line = b"" if start == 0 else None
    for offset, _, payload in iter_blocks(path, start):
        first, *rest = payload.split(b"\n")
        if partial_line is not None:
            partial_line += first
            if rest:
                yield partial_line
        if offset >= end and (rest or partial_line is None):
            return
        if rest:
            partial_line = rest.pop()
            yield from rest
    if partial_line:
        yield partial_line
