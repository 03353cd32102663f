"""Row-level functions for genotype calls and haplotype alleles.

A ``calls`` column is either ``array<tinyint>``, as in the input tables, or *packed*: binary with
two bits per call, in .bed record layout. A ``haps`` column is an array, or packed with one bit per
allele. Every function accepts both encodings. Rows are packed before they are shuffled or stored.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from genoloom.functions.batches import (
    batch_udf,
    to_binary_array,
    binary_to_byte_matrix,
    ceil_div,
    is_list,
    lists_to_matrix,
    to_list_array,
    safe_divide,
    vector,
)

MISSING = 3
CALLS_PER_BYTE = 4

# Two-bit .bed codes for the calls 0, 1, 2 and missing.
_BED_BITS = np.array([3, 2, 0, 1], np.uint8)

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_BYTE_FIELDS = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS) & 3
_BED_ENCODE_TABLE = np.bitwise_or.reduce(_BED_BITS[_BYTE_FIELDS] << _SHIFTS, axis=1)
_BED_DECODE_TABLE = (
    np.argsort(_BED_BITS).astype(np.uint8)[_BYTE_FIELDS].view("<u4").ravel()
)
_ZERO_BITS_CALL = 2


def packed_size(width: int) -> int:
    return ceil_div(width, CALLS_PER_BYTE)


def to_call_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Decode calls to a matrix of 0, 1 and 2, with ``MISSING`` for null, absent or other values."""
    if is_list(column):
        return np.minimum(
            lists_to_matrix(column, width, MISSING).view(np.uint8), MISSING
        )
    return _BED_DECODE_TABLE.take(
        binary_to_byte_matrix(column, packed_size(width))
    ).view(np.uint8)[:, :width]


def pack_calls(calls: np.ndarray) -> pa.Array:
    n_rows, width = calls.shape
    padded = np.full(
        (n_rows, packed_size(width) * CALLS_PER_BYTE), _ZERO_BITS_CALL, np.uint8
    )
    padded[:, :width] = calls
    words = padded.view("<u4")
    packed_bytes = (words | words >> 6 | words >> 12 | words >> 18).astype(np.uint8)
    return to_binary_array(_BED_ENCODE_TABLE.take(packed_bytes))


def format_calls(calls: np.ndarray) -> pa.Array:
    """Format each row as a string with one digit per call, or '.' for a missing call."""
    characters = np.where(
        calls == MISSING, np.uint8(ord(".")), calls + np.uint8(ord("0"))
    )
    return to_binary_array(characters, pa.string())


def flip_calls(calls: np.ndarray, row_mask: np.ndarray) -> np.ndarray:
    """Recode the rows selected by ``row_mask`` to count the other allele (swap 0 and 2)."""
    return calls ^ ((~calls & row_mask[:, None].view(np.uint8)) << 1)


def calls_to_dosages(calls: np.ndarray) -> np.ndarray:
    """Replace missing calls with 0."""
    return calls * (calls != MISSING)


def count_true_per_row(mask: np.ndarray) -> np.ndarray:
    """Count the true values in each row."""
    return np.bitwise_count(np.packbits(mask, axis=1)).sum(axis=1, dtype=np.int64)


def genotype_counts(
    calls: np.ndarray, sample_mask: np.ndarray | bool = True
) -> list[np.ndarray]:
    """Count genotypes 0, 1 and 2 in each row, over the samples selected by ``sample_mask``."""
    return [
        count_true_per_row((calls == genotype) & sample_mask) for genotype in range(3)
    ]


def a1_frequency(counts: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the A1 allele frequency from :func:`genotype_counts`; NaN for rows with no calls."""
    n0, n1, n2 = counts
    return safe_divide(n1 + 2 * n2, 2 * (n0 + n1 + n2))


def minor_allele_frequency(counts: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the MAF with a single division of integers, so equal fractions give equal doubles."""
    n0, n1, n2 = counts
    return safe_divide(n1 + 2 * np.minimum(n0, n2), 2 * (n0 + n1 + n2))


def is_polymorphic(frequency: np.ndarray) -> np.ndarray:
    return (frequency > 0) & (frequency < 1)


def standardise_calls(
    calls: np.ndarray, frequency: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return ``(call - 2p) / sqrt(2p(1 - p))``, or 0 for missing calls and ``p`` outside (0, 1)."""
    polymorphic = is_polymorphic(frequency)
    p = np.where(polymorphic, frequency, 0.5)
    scores = calls - (2 * p).astype(dtype)
    scores *= (polymorphic / np.sqrt(2 * p * (1 - p))).astype(dtype)
    scores *= calls != MISSING
    return scores


def to_allele_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Decode haplotypes to a 0/1 matrix, treating any value other than 1 as 0."""
    if is_list(column):
        return (lists_to_matrix(column, width, 0) == 1).view(np.uint8)
    return np.unpackbits(
        binary_to_byte_matrix(column, ceil_div(width, 8)), axis=1, count=width
    )


def pack_alleles(alleles: np.ndarray) -> pa.Array:
    return to_binary_array(np.packbits(alleles, axis=1))


def haplotypes_to_calls(alleles: np.ndarray) -> np.ndarray:
    """Sum each sample's two adjacent haplotype columns into genotype calls."""
    return alleles[:, 0::2] + alleles[:, 1::2]


def packed(width: int, sample_mask: np.ndarray | None = None) -> Column:
    """Pack the ``calls`` column, optionally keeping only the samples in ``sample_mask``."""

    def pack(calls: pa.Array) -> pa.Array:
        matrix = to_call_matrix(calls, width)
        return pack_calls(
            matrix if sample_mask is None else matrix.compress(sample_mask, axis=1)
        )

    return batch_udf(pack, "binary", width)("calls")


def recode_calls(width: int, swapped: Column | str) -> Column:
    """Pack the ``calls`` column, recoding it to count the other allele where ``swapped`` is true."""

    def recode(calls: pa.Array, row_mask: pa.Array) -> pa.Array:
        return pack_calls(flip_calls(to_call_matrix(calls, width), vector(row_mask)))

    return batch_udf(recode, "binary", width)("calls", swapped)


def missing_count(width: int) -> Column:
    def count_missing(calls: pa.Array) -> np.ndarray:
        return count_true_per_row(to_call_matrix(calls, width) == MISSING)

    return batch_udf(count_missing, "bigint", width)("calls")


def tally(width: int, sample_mask: np.ndarray | bool = True) -> Column:
    """Compute ``struct<n_called, n_het, a1_copies>`` per row, over all or the selected samples."""

    def count_calls(calls: pa.Array) -> dict[str, np.ndarray]:
        n0, n1, n2 = genotype_counts(to_call_matrix(calls, width), sample_mask)
        return {"n_called": n0 + n1 + n2, "n_het": n1, "a1_copies": n1 + 2 * n2}

    return batch_udf(
        count_calls, "n_called bigint, n_het bigint, a1_copies bigint", width
    )("calls")


def calls_as_text(width: int) -> Column:
    def to_text(calls: pa.Array) -> pa.Array:
        return format_calls(to_call_matrix(calls, width))

    return batch_udf(to_text, "string", width)("calls")


def calls_as_array(width: int) -> Column:
    """Convert the ``calls`` column to ``array<tinyint>``, with null for missing calls."""

    def unpack(calls: pa.Array) -> pa.Array:
        values = to_call_matrix(calls, width).ravel()
        return to_list_array(
            pa.array(values.view(np.int8), mask=values == MISSING), len(calls)
        )

    return batch_udf(unpack, "array<tinyint>", width)("calls")


def pack_haplotypes(width: int) -> Column:
    def pack(haps: pa.Array) -> pa.Array:
        return pack_alleles(to_allele_matrix(haps, width))

    return batch_udf(pack, "binary", width)("haps")


def haplotypes_as_text(
    haps: Column | str, width: int, space_separated: bool = False
) -> Column:
    """Format haplotype alleles as a string of digits, optionally separated by spaces."""

    def to_text(column: pa.Array) -> pa.Array:
        digits = to_allele_matrix(column, width) + np.uint8(ord("0"))
        if not space_separated:
            return to_binary_array(digits, pa.string())
        characters = np.full((len(column), max(2 * width - 1, 0)), ord(" "), np.uint8)
        characters[:, 0::2] = digits
        return to_binary_array(characters, pa.string())

    return batch_udf(to_text, "string", width)(haps)
