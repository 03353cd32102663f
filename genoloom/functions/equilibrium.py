"""The exact test of Hardy-Weinberg equilibrium (Wigginton, Cutler and Abecasis 2005)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from genoloom.functions.batches import (
    CELLS_PER_SLICE,
    batch_udf,
    max_rows_for_cells,
    spans,
    vector,
)
from genoloom.functions.distributions import MIN_P_VALUE

_TIE_TOLERANCE = 1e-9

# Outcomes further from the mean than this many standard deviations plus extra steps have a
# probability below the smallest double (Bernstein's inequality), so the sum can safely omit them.
_MAX_STD_DEVIATIONS = 40
_EXTRA_STEPS = 500


def hwe_exact_p_values(n0: np.ndarray, n1: np.ndarray, n2: np.ndarray) -> np.ndarray:
    """Return the probability of genotype counts no likelier than observed, given allele counts."""
    n_called = n0 + n1 + n2
    observed_hom = np.minimum(n0, n2)
    minor_count = n1 + 2 * observed_hom
    expected_hom = minor_count * (minor_count / (4 * np.maximum(n_called, 1)))
    half_width = _MAX_STD_DEVIATIONS * np.sqrt(expected_hom) + _EXTRA_STEPS
    min_hom = np.maximum(expected_hom - half_width, 0).astype(np.int64)
    n_outcomes = (
        np.minimum(expected_hom + half_width, minor_count // 2).astype(np.int64)
        - min_hom
        + 1
    )

    p_values = np.empty(len(n_called))
    sort_order = np.argsort(n_outcomes)
    for span in spans(
        len(n_called),
        max_rows_for_cells(CELLS_PER_SLICE // 16, n_outcomes.max(initial=1)),
    ):
        rows = sort_order[span]
        hom_counts = min_hom[rows, None] + np.arange(n_outcomes[rows].max())
        weights = _relative_probabilities(
            n_called[rows, None], minor_count[rows, None], hom_counts
        )
        observed_weight = (weights * (hom_counts == observed_hom[rows, None])).sum(
            axis=1, keepdims=True
        )
        tail_weights = weights * (weights <= observed_weight * (1 + _TIE_TOLERANCE))
        p_values[rows] = tail_weights.sum(axis=1) / weights.sum(axis=1)
    return np.where(
        p_values > 1 - _TIE_TOLERANCE, 1.0, np.maximum(p_values, MIN_P_VALUE)
    )


def _relative_probabilities(
    n_called: np.ndarray, minor_count: np.ndarray, hom_counts: np.ndarray
) -> np.ndarray:
    """Compute unnormalised probabilities of consecutive minor homozygote counts by recurrence."""
    hom_minor = hom_counts[:, :-1].astype(np.float64)
    het = np.maximum(minor_count - 2 * hom_minor, 1)
    hom_major = n_called - minor_count + hom_minor
    log_weights = np.zeros(hom_counts.shape)
    with np.errstate(divide="ignore"):
        log_ratios = np.log(het * (het - 1) / (4 * (hom_minor + 1) * (hom_major + 1)))
    np.cumsum(log_ratios, axis=1, out=log_weights[:, 1:])
    return np.exp(log_weights - log_weights.max(axis=1, keepdims=True))


def hwe_p_value_column() -> Column:
    """Compute the exact test p-value from the genotype count columns ``n0``, ``n1`` and ``n2``."""

    def compute_hwe_p_values(*counts: pa.Array) -> np.ndarray:
        return hwe_exact_p_values(*map(vector, counts))

    return batch_udf(compute_hwe_p_values, "double")("n0", "n1", "n2")
