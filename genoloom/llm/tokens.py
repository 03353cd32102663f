"""Cutting a whole Arrow column of texts into tokens and hashing them, without a loop over rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from genoloom.functions.batches import concat_bytes, to_arrow, vector

# Texts are worked on in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 19

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_SPACE, _LETTER, _MARK = range(3)
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if byte.isspace()
        else _LETTER if byte.isalnum() or not byte.isascii() else _MARK
    )
    for byte in (bytes([value]) for value in range(256))
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values with the SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches begins, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first row, and each row that differs from the one before it in some column."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def find_true_runs(
    flags: np.ndarray, borders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the runs of true values; no run reaches across one of the ``borders``."""
    joined = np.zeros(len(flags) + 1, bool)
    joined[1:-1] = flags[1:] & flags[:-1]
    joined[borders] = False
    return np.flatnonzero(flags & ~joined[:-1]), np.flatnonzero(flags & ~joined[1:]) + 1


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each place, and the end, the next eight bytes as one little-endian number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive stretches of an array as binary values."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * data.itemsize, pa.int32()
    ).buffers()[1]
    content = pa.py_buffer(np.ascontiguousarray(data).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, content])


def iter_row_slices(
    texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Consecutive slices of the rows, each with about ``size`` bytes of text."""
    starts = run_starts(
        lengths_to_offsets(vector(pc.binary_length(texts)))[:-1] // size
    )
    return (slice(*ends) for ends in pairwise([*starts.tolist(), len(texts)]))


def split_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut by the size of their column ``text``."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_row_slices(batch["text"], size)
    )


def text_udf(
    kernel: Callable[..., Any], returns: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """An Arrow UDF that hands its columns to ``kernel`` in slices cut by the first, a text."""

    def run(*columns: pa.Array) -> pa.Array:
        pieces = list(iter_row_slices(columns[0], size)) or [slice(0)]
        return pa.concat_arrays(
            [to_arrow(kernel(*(c[rows] for c in columns))) for rows in pieces]
        )

    run.__name__ = kernel.__name__.strip("<>")
    return F.arrow_udf(run, returns)


@dataclass(frozen=True)
class Texts:
    """The UTF-8 bytes of some texts end to end; text ``i`` is ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        data = np.frombuffer(concat_bytes(column), np.uint8)
        return cls(data, lengths_to_offsets(vector(pc.binary_length(column))))

    def rows_at(self, places: np.ndarray) -> np.ndarray:
        return self.offsets.searchsorted(places, "right") - 1

    def words(self) -> Tokens:
        """The runs of anything but ASCII white space."""
        return self._tokens(self._kinds() != _SPACE, self.offsets)

    def terms(self, inner: bytes = b"") -> Tokens:
        """The runs of letters and digits; one of the ``inner`` signs between two of them joins."""
        letters = self._kinds() == _LETTER
        for sign in inner:
            letters[1:-1] |= (self.data[1:-1] == sign) & letters[:-2] & letters[2:]
        return self._tokens(letters, self.offsets)

    def terms_and_marks(self) -> Tokens:
        """The runs of letters and digits, and the runs of punctuation."""
        kinds = self._kinds()
        return self._tokens(
            kinds != _SPACE, np.concatenate([self.offsets, run_starts(kinds)])
        )

    def _kinds(self) -> np.ndarray:
        kinds = np.frombuffer(bytearray(self.data).translate(_BYTE_CLASSES), np.uint8)
        lead, second = self.data[:-1], self.data[1:]
        # U+0080 to U+00BF and U+2000 to U+203F hold the typographic quotes, dashes and spaces.
        for width, found in ((2, lead == 0xC2), (3, (lead == 0xE2) & (second == 0x80))):
            kinds.put(
                np.flatnonzero(found)[:, None] + np.arange(width), _MARK, mode="clip"
            )
        return kinds

    def _tokens(self, inside: np.ndarray, borders: np.ndarray) -> Tokens:
        starts, stops = find_true_runs(inside, borders)
        return Tokens(self.data, starts, stops, starts.searchsorted(self.offsets))


@dataclass(frozen=True)
class Tokens:
    """Stretches of ``data``; those of text ``i`` are numbered ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """The text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each token."""
        source = sliding_uint64(self.data)
        lengths = self.stops - self.starts

        def hashed(starts: np.ndarray, left: np.ndarray) -> np.ndarray:
            surplus = (64 - 8 * np.minimum(left, 8)).view(np.uint64)
            return mix64(
                (source[starts] << surplus) + left.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hashed(self.starts, lengths)
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        owners = np.repeat(long, further)
        skipped = 8 * ranges(1, further)
        np.add.at(
            hashes,
            owners,
            hashed(self.starts[owners] + skipped, lengths[owners] - skipped),
        )
        return hashes

    def strings(self) -> pa.Array:
        """The tokens themselves."""
        edges = np.append(np.column_stack([self.starts, self.stops]), len(self.data))
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.data)]
        with_gaps = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, buffers)
        return with_gaps.take(np.arange(0, len(with_gaps), 2)).cast(pa.string())
