"""Join phenotypes to samples and regress a trait on its covariates.

The model is fitted from aggregates over a DataFrame of samples. Every task needs the result to test
its sites, and it has only a few values per sample, so it is held in memory with the sample index.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from genoloom.errors import InputError
from genoloom.functions.batches import concat_bytes, to_table, vector
from genoloom.functions.text import finite_or_null, quoted
from genoloom.model import MAX_SAMPLES, SampleIndex
from genoloom.operators.keyed import latest_per_key
from genoloom.operators.regression import RegressionFit, fit_linear, fit_logistic
from genoloom.runtime import collect_bounded
from genoloom.settings import Formula

MIN_SAMPLES = 100

_PEOPLE_PER_TASK = 50_000


def phenotype_values(phenotypes: DataFrame, columns: Iterable[str]) -> list[Column]:
    """Return the named columns, casting numeric ones to double and non-finite values to null."""
    columns = list(dict.fromkeys(columns))
    if missing := [name for name in columns if name not in phenotypes.columns]:
        raise InputError(f"the phenotypes have no column {missing[0]}")
    numeric = {
        field.name
        for field in phenotypes.schema
        if isinstance(field.dataType, NumericType)
    }
    return [
        (finite_or_null(name) if name in numeric else F.col(quoted(name))).alias(name)
        for name in columns
    ]


def join_phenotypes(
    samples_df: DataFrame, phenotypes: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Left join sample IDs to ``line_no`` and ``columns`` from their last phenotype record."""
    values = phenotype_values(phenotypes, columns)
    records = phenotypes.select(
        F.expr("id_1 as fid"), F.expr("id_2 as iid"), "line_no", *values
    )
    ids = samples_df.select(samples_df.colRegex("`slot|sample_key|fid|iid`"))
    return ids.join(
        latest_per_key(records, ["fid", "iid"], "line_no"), ["fid", "iid"], "left"
    )


def with_phenotypes(
    samples: SampleIndex, phenotypes: DataFrame, columns: Iterable[str]
) -> SampleIndex:
    return SampleIndex.of(join_phenotypes(samples.frame(), phenotypes, columns))


def _exclusion_reason(formula: Formula) -> Column:
    """Return the reason a sample is excluded from the analysis, or null if it is included."""
    conditions = {"no phenotype line": F.isnull("line_no")}
    conditions |= {f"no {name}": F.isnull(quoted(name)) for name in formula.columns}
    if formula.binary:
        conditions[f"{formula.trait} is neither 0 nor 1"] = ~F.col(
            quoted(formula.trait)
        ).isin(0, 1)
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in conditions.items())
    )


def fit_trait(
    samples_df: DataFrame, phenotypes: DataFrame, formula: Formula
) -> tuple[DataFrame, ...]:
    """Return analysed samples with ``fitted`` and ``residual``, and the rest with a ``reason``."""
    joined_df = join_phenotypes(samples_df, phenotypes, formula.columns)
    joined_df = joined_df.withColumn("reason", _exclusion_reason(formula)).checkpoint()
    analysis_df = standardise_trait(joined_df.where("reason is null"), formula)
    return _fit_regression(analysis_df, formula).applied_to(
        analysis_df
    ), joined_df.where("reason is not null")


def standardise_trait(analysis_df: DataFrame, formula: Formula) -> DataFrame:
    """Standardise a quantitative trait if the formula requests it. A constant trait becomes 0."""
    if formula.binary or not formula.standardise:
        return analysis_df
    trait = F.col(quoted(formula.trait))
    mean, stddev = analysis_df.agg(F.avg(trait), F.stddev_samp(trait)).first()
    return analysis_df.withColumn(
        formula.trait, (trait - (mean or 0.0)) / (stddev or 1.0)
    )


def _fit_regression(samples_df: DataFrame, formula: Formula) -> RegressionFit:
    fit = fit_logistic if formula.binary else fit_linear
    return fit(samples_df, formula.trait, formula.covariates)


@dataclass(frozen=True, eq=False)
class NullModel:
    """A covariate-only fit of a trait, with the quantities required by the score test.

    Attributes:
        slots: positions of the analysis samples in the sample index.
        weights: 1 for a quantitative trait; each sample's variance for a binary trait.
        groups: each sample's zero-based level of the absorbed covariate.
        basis: orthonormal basis of the design matrix after projecting out the groups and scaling
            the rows by ``sqrt(weights)``.
        dispersion: the residual variance; 1 for a binary trait.
        obstacle: the reason no site can be tested, or None if the model is usable.
    """

    slots: np.ndarray
    fitted: np.ndarray
    residuals: np.ndarray
    weights: np.ndarray
    groups: np.ndarray
    basis: np.ndarray
    dispersion: float
    obstacle: str | None

    @cached_property
    def _by_group(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample indices sorted by group, and each group's start offset and total weight."""
        order = self.groups.argsort(kind="stable")
        offsets = np.flatnonzero(np.diff(self.groups[order], prepend=-1))
        return order, offsets, np.bincount(self.groups, self.weights)

    def unexplained(self, rows: np.ndarray) -> np.ndarray:
        """Regress each row on the design; return the WLS residuals scaled by ``sqrt(weights)``."""
        order, offsets, group_weights = self._by_group
        means = (
            np.add.reduceat((rows * self.weights).take(order, axis=1), offsets, axis=1)
            / group_weights
        )
        centred = (rows - means.take(self.groups, axis=1)) * np.sqrt(self.weights)
        return centred - (centred @ self.basis) @ self.basis.T

    def design(self) -> np.ndarray:
        """Return a full-rank matrix spanning the complete design of a quantitative trait."""
        return np.hstack([self.groups[:, None] == np.unique(self.groups), self.basis])


@dataclass(frozen=True, eq=False)
class Design:
    """The analysis samples, with their ``slot`` in the sample index and the formula's columns."""

    people: DataFrame
    formula: Formula

    @classmethod
    def of(cls, samples_df: DataFrame, formula: Formula) -> Design:
        """Build from one row per sample with ``slot``, ``line_no`` and :func:`phenotype_values`."""
        analysis_df = standardise_trait(
            samples_df.where(_exclusion_reason(formula).isNull()), formula
        )
        return cls(
            analysis_df.select("slot", *map(quoted, formula.columns)).checkpoint(),
            formula,
        )

    @cached_property
    def slots(self) -> np.ndarray:
        return np.sort(
            vector(
                collect_bounded(self.people.select("slot"), MAX_SAMPLES, "samples")[0]
            )
        )

    def subset(self, mask: np.ndarray) -> Design:
        return self._joined(to_table(slot=self.slots[mask]))

    def adjusted_for(self, extra_covariates: np.ndarray) -> Design:
        """Return a design with extra covariates, given as one matrix row per sample index entry."""
        columns = {
            f"_further_{index}": values
            for index, values in enumerate(extra_covariates.T)
        }
        return self._joined(to_table(slot=np.arange(len(extra_covariates)), **columns))

    def _joined(self, slot_table: pa.Table) -> Design:
        samples_df = self.people.join(
            self.people.sparkSession.createDataFrame(slot_table), "slot"
        )
        covariates = (*self.formula.covariates, *slot_table.column_names[1:])
        return Design(
            samples_df.checkpoint(), replace(self.formula, covariates=covariates)
        )

    def fit(self) -> NullModel:
        fit = _fit_regression(self.people, self.formula)
        columns = "slot", "fitted", "residual", "weight", "group"
        fitted_df = fit.applied_to(self.people, "weight", "group", "basis").select(
            *columns, "basis"
        )
        # Safe to collect: the fit has counted these rows, and the sample index bounds their number.
        collected = fitted_df.toArrow().sort_by("slot")
        slots, fitted, residuals, weights, groups = (
            vector(collected[name]) for name in columns
        )
        basis = np.frombuffer(concat_bytes(collected["basis"])).reshape(
            fit.size, fit.rotation.shape[1]
        )
        dispersion = (
            1.0 if fit.binary else float(residuals @ residuals) / max(fit.size, 1)
        )
        failure_checks = {
            f"fewer_than_{MIN_SAMPLES}_samples": fit.size < MIN_SAMPLES,
            "no_finite_logistic_fit": not fit.is_finite,
            "covariates_explain_the_trait": dispersion == 0,
        }
        failure_reason = next(
            (reason for reason, failed in failure_checks.items() if failed), None
        )
        scaled_basis = basis * np.sqrt(weights)[:, None]
        return NullModel(
            slots,
            fitted,
            residuals,
            weights,
            groups,
            scaled_basis,
            dispersion,
            failure_reason,
        )


def build_design(
    samples: SampleIndex, phenotypes: DataFrame, formula: Formula = Formula()
) -> Design:
    samples_df = samples.frame().coalesce(len(samples) // _PEOPLE_PER_TASK + 1)
    return Design.of(join_phenotypes(samples_df, phenotypes, formula.columns), formula)
