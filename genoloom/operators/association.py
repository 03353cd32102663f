"""Additive score test that accounts for genotype uncertainty (Marchini et al. 2007).

Once the null model is fitted, each site is tested from its own row alone, so a scan shuffles only
its results.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.functions import triples
from genoloom.functions.batches import (
    batch_udf,
    to_binary_array,
    binary_to_numeric_matrix,
    safe_divide,
    slice_batches,
    to_batch,
    to_table,
    vector,
)
from genoloom.functions.calls import (
    MISSING,
    to_call_matrix,
    count_true_per_row,
    calls_to_dosages,
)
from genoloom.functions.distributions import chi_square_sf
from genoloom.functions.text import quoted
from genoloom.model import SITE_COLUMNS, Imputed, Study
from genoloom.operators.matrix import sum_packed_by_key, matrix_sum
from genoloom.operators.null_model import MIN_SAMPLES, NullModel
from genoloom.operators.ordering import sort_globally
from genoloom.operators.regression import RegressionFit

MIN_INFORMATION = 1e-6

TEST_SCHEMA = "n_called long, beta double, se double, chi2 double, add_info double, p_value double"


def _impute_missing_moments(
    has_data: np.ndarray, dosage: np.ndarray, variance: np.ndarray
) -> list[np.ndarray]:
    """Impute missing samples with the dosage and variance implied by the allele frequency."""
    mean = (dosage.sum(axis=1) / np.maximum(count_true_per_row(has_data), 1))[:, None]
    return [
        np.where(has_data, dosage, mean),
        np.where(has_data, variance, mean * (1 - mean / 2)),
    ]


def analysis_dosages(probs: pa.Array, width: int, model: NullModel) -> np.ndarray:
    """Return the dosages used by the test, as a matrix of sites by analysis samples."""
    return _impute_missing_moments(
        *triples.dosage_moments(
            triples.to_probability_matrices(probs, width, model.slots)
        )
    )[0]


def _score_statistics(
    model: NullModel, has_data: np.ndarray, *moments: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the score test statistics for each site.

    Observed information is the complete-data information minus the loss from genotype uncertainty.
    """
    dosage, variance = _impute_missing_moments(has_data, *moments)
    dosage_residuals = model.unexplained(dosage)
    complete_info = variance @ model.weights + np.einsum(
        "ij,ij->i", dosage_residuals, dosage_residuals
    )
    observed_info = complete_info - variance @ model.residuals**2 / (
        model.dispersion or 1
    )
    observed_info = np.where(
        (observed_info > MIN_INFORMATION) & (model.obstacle is None),
        observed_info,
        np.nan,
    )
    beta = dosage @ model.residuals / observed_info
    se = np.sqrt(model.dispersion / observed_info)
    return {
        "n_called": count_true_per_row(has_data),
        "beta": beta,
        "se": se,
        "chi2": (beta / se) ** 2,
        "add_info": observed_info / complete_info,
        "p_value": chi_square_sf((beta / se) ** 2),
    }


def compute_site_tests(
    probs: pa.Array, width: int, model: NullModel
) -> dict[str, np.ndarray]:
    """Compute the ``TEST_SCHEMA`` fields for a batch of sites."""
    return _score_statistics(
        model,
        *triples.dosage_moments(
            triples.to_probability_matrices(probs, width, model.slots)
        ),
    )


def score_test(width: int, model: NullModel) -> Column:
    """Return a struct column with the score test of ``probs``; statistics are null if untestable."""

    def score_probabilities(probs: pa.Array) -> dict[str, np.ndarray]:
        return compute_site_tests(probs, width, model)

    return batch_udf(score_probabilities, TEST_SCHEMA, 3 * width)("probs")


def scan(imputed: Imputed, model: NullModel, *columns: str) -> DataFrame:
    """Return each current record's test result with ``site_key``, ``columns`` and ``n_samples``."""
    results_df = imputed.per_site(
        *columns, score_test(imputed.width, model).alias("test")
    )
    return results_df.selectExpr(
        *imputed.identity, *columns, f"{len(model.slots)}L as n_samples", "test.*"
    )


def scan_models(
    imputed: Imputed,
    models: Mapping[str | int, NullModel],
    model_col: str,
    *columns: str,
) -> DataFrame:
    """Like :func:`scan`, but return one row per site and model, in one pass over the records."""
    result_structs = (
        F.struct(
            F.lit(key).alias(model_col),
            F.expr(f"{len(model.slots)}L as n_samples"),
            score_test(imputed.width, model).alias("test"),
        )
        for key, model in models.items()
    )
    results_df = imputed.per_site(*columns, F.array(*result_structs).alias("results"))
    exploded_df = results_df.selectExpr("*", "inline(results)")
    return exploded_df.select(
        *imputed.identity, *columns, model_col, "n_samples", "test.*"
    )


def scan_calls(study: Study, model: NullModel) -> DataFrame:
    """Test every variant, treating hard calls as certain and missing calls as unknown."""
    width = study.width

    def score_calls(column: pa.Array) -> dict[str, np.ndarray]:
        calls = to_call_matrix(column, width).take(model.slots, axis=1)
        return _score_statistics(
            model, calls != MISSING, calls_to_dosages(calls), np.float64(0)
        )

    test = batch_udf(score_calls, TEST_SCHEMA, 3 * width)("calls")
    results_df = study.variants.withColumn("test", test)
    return results_df.selectExpr(
        "variant_key", f"{len(model.slots)}L as n_samples", "test.*"
    )


def scan_cohort(people_df: DataFrame, n_markers: int, fit: RegressionFit) -> DataFrame:
    """Run the :func:`scan_calls` test per ``marker_no`` on data with one row per person.

    The input has ``person_id, calls``, the covariates and ``residual``. The test needs only sums
    over people. The first pass computes cohort-wide sums, with mean imputation of missing calls
    applied afterwards; a second pass computes sums within each group of the absorbed covariate.
    """

    def compute_cross_products(batch: pa.RecordBatch) -> np.ndarray:
        calls = to_call_matrix(batch["calls"], n_markers)
        residuals = vector(batch["residual"])
        terms = np.vstack(
            [np.ones(len(batch)), residuals, residuals**2, fit.basis(batch).T]
        )
        return np.stack([terms @ (calls == call) for call in (1, 2, MISSING)])

    shape = (3, 3 + fit.rotation.shape[1], n_markers)
    het_sums, hom_sums, missing_sums = matrix_sum(
        people_df, 2 * n_markers, compute_cross_products, shape
    )
    n_called = fit.size - missing_sums[0]
    a1_sums = het_sums + 2 * hom_sums
    mean = a1_sums[0] / n_called.clip(1)
    dosage = a1_sums + mean * missing_sums
    variance = mean * (1 - mean / 2) * missing_sums
    total_ss = het_sums[0] + 4 * hom_sums[0] + mean**2 * missing_sums[0]
    dispersion = people_df.agg(F.avg(F.col("residual") ** 2)).first()[0] or 0.0

    explained_ss = _between_group_sum_of_squares(people_df, fit, mean) + (
        dosage[3:] ** 2
    ).sum(axis=0)
    complete_info = variance[0] + total_ss - explained_ss
    observed_info = complete_info - variance[2] / (dispersion or 1)
    is_testable = (
        (observed_info > MIN_INFORMATION) & (fit.size >= MIN_SAMPLES) & (dispersion > 0)
    )
    observed_info = np.where(is_testable, observed_info, np.nan)
    beta = dosage[1] / observed_info
    se = np.sqrt(dispersion / observed_info)
    results = to_table(
        marker_no=np.arange(1, n_markers + 1, dtype=np.int32),
        n_people=np.full(n_markers, fit.size),
        n_called=n_called.astype(np.int64),
        a1_freq=safe_divide(a1_sums[0], 2 * n_called),
        beta=beta,
        se=se,
        p_value=chi_square_sf((beta / se) ** 2),
    )
    return people_df.sparkSession.createDataFrame(results)


def _between_group_sum_of_squares(
    people_df: DataFrame, fit: RegressionFit, mean: np.ndarray
) -> np.ndarray:
    """Return the sum of squared group mean dosages per marker, weighted by group size."""
    n_markers = len(mean)

    def sum_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, n_markers):
            calls = to_call_matrix(batch["calls"], n_markers)
            groups = fit.coding.group_of(batch)
            starts = np.flatnonzero(np.diff(groups, prepend=-1))
            sums = np.add.reduceat(np.where(calls == MISSING, mean, calls), starts)
            yield to_batch(group=groups[starts], cells=to_binary_array(sums))

    def sum_weighted_squares(batch: pa.RecordBatch) -> np.ndarray:
        return (
            1
            / fit.group_weights[vector(batch["group"])]
            @ binary_to_numeric_matrix(batch["cells"]) ** 2
        )

    calls_df = people_df.select("calls")
    if fit.coding.absorbed is not None:
        # Sorting co-locates a small group's packed calls and splits a large group across partitions.
        sort_cols = [quoted(fit.coding.absorbed), "person_id"]
        calls_df = sort_globally(people_df.select("calls", *sort_cols), sort_cols)
    totals_df = sum_packed_by_key(
        calls_df.mapInArrow(sum_by_group, "group int, cells binary"), "group"
    )
    return matrix_sum(totals_df, n_markers, sum_weighted_squares, (n_markers,))


def summary_table(
    imputed: Imputed, model: NullModel, condition: Column, *columns: str
) -> DataFrame:
    """Return summary statistics and test results for the current records matching ``condition``.

    ``comment`` gives the reason if a site is untestable. All statistics are computed over the
    model's analysis samples.
    """
    summary = triples.summary(imputed.width, model.slots).alias("summary")
    test = score_test(imputed.width, model).alias("test")
    reason_expr = (
        f"'{model.obstacle}'"
        if model.obstacle
        else "if(n_filled = 0, 'no_data', 'no_information')"
    )
    site_cols = (*SITE_COLUMNS, *columns)
    return (
        imputed.per_site(*site_cols, summary, test, where=condition)
        .selectExpr(
            "site_key",
            *site_cols,
            f"{len(model.slots)}L as n_samples",
            "summary.*",
            "test.*",
        )
        .selectExpr("*", f"if(p_value is null, {reason_expr}, null) as comment")
    )
