"""Genotype probabilities of one site, stored as a (p0, p1, p2) triple per sample.

A ``probs`` column is either ``array<double>`` or *packed*: binary with each probability encoded as
a 16-bit integer in thousandths, the precision of .gen text. The triple (0, 0, 0) means *missing*.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from genoloom.functions.batches import (
    batch_udf,
    to_binary_array,
    binary_to_byte_matrix,
    is_list,
    lists_to_matrix,
    to_list_array,
    safe_divide,
)
from genoloom.functions.calls import (
    MISSING,
    format_calls,
    count_true_per_row,
    pack_calls,
)

PROBABILITY_SCALE = 1000
_MIN_VARIANCE = 1e-9

_SUMMARY_SCHEMA = (
    "n_filled bigint, sum_p0 double, sum_p1 double, sum_p2 double, null_mass double, "
    "maf double, avg_max double, info double"
)


def to_probability_matrices(
    column: pa.Array | pa.ChunkedArray,
    n_samples: int,
    sample_indices: np.ndarray | None = None,
) -> np.ndarray:
    """Decode p0, p1 and p2 into three site-by-sample matrices, optionally for a subset of samples.

    A triple with a value that is null, absent or outside 0..1 is treated as missing.
    """
    if is_list(column):
        values = lists_to_matrix(column, 3 * n_samples, np.nan)
        scale = 1
    else:
        values = binary_to_byte_matrix(column, 6 * n_samples).view("<u2")
        scale = PROBABILITY_SCALE
    matrices = values.reshape(len(column), n_samples, 3).transpose(2, 0, 1).copy()
    if sample_indices is not None:
        matrices = matrices.take(sample_indices, axis=2)
    if not 0 <= matrices.min(initial=0) <= matrices.max(initial=0) <= scale:
        matrices[:, ~((matrices >= 0) & (matrices <= scale)).all(axis=0)] = 0
    return matrices if scale == 1 else matrices / scale


def pack_probabilities(matrices: np.ndarray) -> pa.Array:
    return to_binary_array(
        np.rint(matrices * PROBABILITY_SCALE).astype("<u2").transpose(1, 2, 0)
    )


def to_probability_lists(matrices: np.ndarray) -> pa.Array:
    return to_list_array(
        pa.array(matrices.transpose(1, 2, 0).ravel() + 0.0), matrices.shape[1]
    )


def dosage_moments(matrices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-missing flag, expected dosage and dosage variance of each triple."""
    p0, p1, p2 = matrices
    dosage = p1 + 2 * p2
    return p0 + dosage > 0, dosage, dosage + 2 * p2 - dosage * dosage


def most_likely_genotype(matrices: np.ndarray) -> np.ndarray:
    """Return the most probable genotype, breaking ties in favour of the lower one."""
    p0, p1, p2 = matrices
    return np.where((p2 > p0) & (p2 > p1), np.uint8(2), (p1 > p0).view(np.uint8))


def summarise_probabilities(matrices: np.ndarray) -> dict[str, np.ndarray]:
    """Compute expected genotype counts, certainty, MAF and imputation info score for each site.

    The info score compares the dosage variance with the variance expected from the allele frequency
    alone (Marchini and Howie 2010): 1 means certain, 0 means no better than the allele frequency.
    """
    is_filled, dosage, variance = dosage_moments(matrices)
    n_filled = count_true_per_row(is_filled)
    sum_p0, sum_p1, sum_p2 = matrices.sum(axis=2)
    total_mass = sum_p0 + sum_p1 + sum_p2
    allele_freq = safe_divide(dosage.sum(axis=1), 2 * n_filled)
    allele_variance = allele_freq * (1 - allele_freq)
    info = 1 - safe_divide(variance.sum(axis=1), 2 * allele_variance * n_filled)
    return {
        "n_filled": n_filled,
        "sum_p0": sum_p0,
        "sum_p1": sum_p1,
        "sum_p2": sum_p2,
        "null_mass": np.maximum(np.round(matrices.shape[2] - total_mass, 6), 0) + 0.0,
        "maf": safe_divide(sum_p1 + 2 * np.minimum(sum_p0, sum_p2), 2 * total_mass),
        "avg_max": safe_divide(matrices.max(axis=0).sum(axis=1), n_filled),
        "info": np.where(allele_variance < _MIN_VARIANCE, 1.0, info),
    }


def summary(n_samples: int, sample_indices: np.ndarray | None = None) -> Column:
    """Apply :func:`summarise_probabilities` to the ``probs`` column and return a struct."""

    def summarise_triples(probs: pa.Array) -> dict[str, np.ndarray]:
        return summarise_probabilities(
            to_probability_matrices(probs, n_samples, sample_indices)
        )

    return batch_udf(summarise_triples, _SUMMARY_SCHEMA, 3 * n_samples)("probs")


def best_guess_text(n_samples: int) -> Column:
    """Format the most likely genotypes as a string with one digit per sample."""

    def format_genotypes(probs: pa.Array) -> pa.Array:
        return format_calls(
            most_likely_genotype(to_probability_matrices(probs, n_samples))
        )

    return batch_udf(format_genotypes, "string", 3 * n_samples)("probs")


def to_hard_calls(n_samples: int, threshold: float) -> Column:
    """Return packed calls of the most likely genotypes, set to missing below ``threshold``."""

    def call_genotypes(probs: pa.Array) -> pa.Array:
        matrices = to_probability_matrices(probs, n_samples)
        return pack_calls(
            np.where(
                matrices.max(axis=0) >= threshold,
                most_likely_genotype(matrices),
                MISSING,
            )
        )

    return batch_udf(call_genotypes, "binary", 3 * n_samples)("probs")


def probs_as_array(n_samples: int) -> Column:
    """Convert the ``probs`` column to ``array<double>`` with exactly three values per sample."""

    def unpack(probs: pa.Array) -> pa.Array:
        return to_probability_lists(to_probability_matrices(probs, n_samples))

    return batch_udf(unpack, "array<double>", 3 * n_samples)("probs")


def probs_as_text(n_samples: int) -> Column:
    """Format the probabilities as space-separated text, each in its shortest lossless form."""

    def format_probabilities(probs: pa.Array) -> pa.Array:
        encoded = to_probability_lists(
            to_probability_matrices(probs, n_samples)
        ).values.dictionary_encode()
        formatted = encoded.dictionary.cast(pa.string()).take(encoded.indices)
        return pc.binary_join(to_list_array(formatted, len(probs)), " ")

    return batch_udf(format_probabilities, "string", 3 * n_samples)("probs")
