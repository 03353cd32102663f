"""Distributed linear and logistic regression on a DataFrame with one row per sample.

Each iteration of iteratively reweighted least squares (IRLS) is one aggregation, and only the small
system of normal equations is solved on the driver. A linear fit needs just the first iteration.

The categorical covariate with the most levels, such as centre or plate, is *absorbed* as a fixed
effect: the other columns are demeaned within its levels, the *groups*. This gives the same fit as
one-hot encoding it (Lovell 1963), at a cost that is linear in the number of levels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from genoloom.errors import InputError
from genoloom.functions.batches import (
    batch_udf,
    to_binary_array,
    combine_chunks,
    vector,
)
from genoloom.functions.distributions import logistic
from genoloom.functions.text import quoted
from genoloom.operators.matrix import matrix_sum
from genoloom.runtime import collect_bounded, run_concurrently

ZERO_RESIDUAL = 1e-6

# Design size limits: levels per covariate, columns excluding the absorbed covariate, and per-group
# column means (columns times groups). Larger designs are rejected.
MAX_LEVELS = 1_000_000
MAX_COLUMNS = 2000
MAX_GROUP_MEANS = 1 << 24

_RANK_TOLERANCE = 1e-12
_VANISHED_WEIGHT = 1e-11
_STEP_TOLERANCE = 1e-9
_MAX_ITERATIONS = 30
_TERMS_SCHEMA = "fitted double, residual double, weight double, group int, basis binary"


@dataclass(frozen=True, eq=False)
class CovariateEncoding:
    """Design matrix encoding: standardised numeric covariates and one-hot categorical ones.

    The ``absorbed`` covariate has no columns. With no categorical covariates, there is one group.
    """

    scales: dict[str, tuple[float, float]]
    levels: dict[str, pa.Array]
    absorbed: str | None

    @classmethod
    def of(cls, people: DataFrame, covariates: Sequence[str]) -> CovariateEncoding:
        def compute_scale(name: str) -> tuple[float, float]:
            mean, stddev = people.agg(
                F.avg(quoted(name)), F.stddev_pop(quoted(name))
            ).first()
            return mean or 0.0, stddev or 1.0

        def collect_levels(name: str) -> pa.Array:
            table = collect_bounded(
                people.select(quoted(name)).distinct(), MAX_LEVELS, "levels"
            )
            return combine_chunks(table[name]).sort()

        numeric = {f.name for f in people.schema if isinstance(f.dataType, NumericType)}
        results = run_concurrently(
            *(
                partial(compute_scale if c in numeric else collect_levels, c)
                for c in covariates
            )
        )
        scales = {
            name: result for name, result in zip(covariates, results) if name in numeric
        }
        levels = {
            name: result
            for name, result in zip(covariates, results)
            if name not in numeric
        }
        encoding = cls(
            scales,
            levels,
            max(levels, key=lambda name: len(levels[name]), default=None),
        )
        if (
            encoding.width > MAX_COLUMNS
            or encoding.width * encoding.groups > MAX_GROUP_MEANS
        ):
            raise InputError(
                f"{encoding.width:,} columns in {encoding.groups:,} groups are too many"
            )
        return encoding

    @property
    def groups(self) -> int:
        return 1 if self.absorbed is None else len(self.levels[self.absorbed])

    @property
    def width(self) -> int:
        level_counts = (
            len(levels) for name, levels in self.levels.items() if name != self.absorbed
        )
        return len(self.scales) + sum(level_counts)

    def group_of(self, people: pa.RecordBatch) -> np.ndarray:
        if self.absorbed is None:
            return np.zeros(len(people), np.int32)
        return vector(pc.index_in(people[self.absorbed], self.levels[self.absorbed]))

    def matrix(self, people: pa.RecordBatch) -> np.ndarray:
        scaled = [
            (vector(people[name]) - mean) / stddev
            for name, (mean, stddev) in self.scales.items()
        ]
        indicators = [
            vector(pc.index_in(people[name], levels))[:, None] == np.arange(len(levels))
            for name, levels in self.levels.items()
            if name != self.absorbed
        ]
        return np.column_stack([np.empty((len(people), 0)), *scaled, *indicators])


@dataclass(frozen=True, eq=False)
class RegressionFit:
    """A fitted regression model for one trait.

    Attributes:
        effects, slopes: the per-group intercepts and the design column coefficients.
        group_weights, group_means: the total weight and weighted column means of each group.
        rotation: maps the demeaned columns to a basis that is orthonormal under the weights.
        size: the number of samples.
        is_finite: false if the covariates separate cases from controls, so that no finite maximum
            likelihood estimate exists.
    """

    trait: str
    binary: bool
    coding: CovariateEncoding
    effects: np.ndarray
    slopes: np.ndarray
    group_weights: np.ndarray | None = None
    group_means: np.ndarray | None = None
    rotation: np.ndarray | None = None
    size: int = 0
    is_finite: bool = True

    @property
    def columns(self) -> list[str]:
        return list(
            dict.fromkeys([self.trait, *self.coding.scales, *self.coding.levels])
        )

    def terms(self, people: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Return ``fitted, residual, weight, group`` for each sample."""
        trait = vector(people[self.trait])
        group = self.coding.group_of(people)
        linear = self.effects[group] + self.coding.matrix(people) @ self.slopes
        if not self.binary:
            return dict(
                fitted=linear,
                residual=trait - linear,
                weight=np.ones(len(group)),
                group=group,
            )
        p_case = logistic(linear)
        p_control = logistic(-linear)
        residual = np.where(trait == 1, p_control, -p_case)
        return dict(
            fitted=p_case, residual=residual, weight=p_case * p_control, group=group
        )

    def basis(self, people: pa.RecordBatch) -> np.ndarray:
        centred = (
            self.coding.matrix(people) - self.group_means[self.coding.group_of(people)]
        )
        return centred @ self.rotation

    def applied_to(self, people: DataFrame, *extra_terms: str) -> DataFrame:
        """Add ``fitted``, ``residual`` and any ``extra_terms``, such as the packed ``basis``.

        For a quantitative trait, residuals small enough to be rounding error are set to 0.
        """

        def compute_terms(*columns: pa.Array) -> dict:
            batch = pa.record_batch(list(columns), names=self.columns)
            terms = self.terms(batch) | {"basis": to_binary_array(self.basis(batch))}
            if not self.binary:
                terms["residual"][np.abs(terms["residual"]) < ZERO_RESIDUAL] = 0
            return terms

        terms = batch_udf(compute_terms, _TERMS_SCHEMA, self.coding.width)(
            *map(quoted, self.columns)
        )
        return people.withColumns(
            {name: terms[name] for name in ("fitted", "residual", *extra_terms)}
        )


def fit_linear(
    people: DataFrame, trait: str, covariates: Sequence[str]
) -> RegressionFit:
    """Fit a linear regression with an intercept. Collinear covariates do not affect the fit.

    Numeric columns must not contain nulls. In a categorical covariate, null is its own level.
    """
    return _newton_step(
        people, _initialise_fit(people, trait, covariates, binary=False)
    )[0]


def fit_logistic(
    people: DataFrame, trait: str, covariates: Sequence[str]
) -> RegressionFit:
    """Fit a 0/1 trait by maximum likelihood, handling covariates as in :func:`fit_linear`.

    If the covariates separate cases from controls, the weights along that direction tend to zero
    and the iterations never converge.
    """
    first_fit, _ = _newton_step(
        people, _initialise_fit(people, trait, covariates, binary=True)
    )
    fit = first_fit
    for _ in range(_MAX_ITERATIONS):
        fit, step_size = _newton_step(people, fit, first_fit)
        if not fit.is_finite or step_size < _STEP_TOLERANCE:
            return fit
    return replace(fit, is_finite=False)


def _initialise_fit(
    people: DataFrame, trait: str, covariates: Sequence[str], binary: bool
) -> RegressionFit:
    encoding = CovariateEncoding.of(people, covariates)
    return RegressionFit(
        trait, binary, encoding, np.zeros(encoding.groups), np.zeros(encoding.width)
    )


def _sufficient_statistics(
    people: DataFrame, fit: RegressionFit
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-group totals (count, weight, residual, weighted columns), and X'r above X'WX."""
    n_groups = fit.coding.groups
    width = fit.coding.width

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        design = fit.coding.matrix(batch)
        terms = fit.terms(batch)
        weighted = np.column_stack(
            [terms["residual"], design * terms["weight"][:, None]]
        )
        group_sums = (
            np.bincount(terms["group"], values, n_groups)
            for values in (None, terms["weight"], *weighted.T)
        )
        return np.concatenate([*group_sums, (weighted.T @ design).ravel()])

    offset = (width + 3) * n_groups
    input_df = people.select(*map(quoted, fit.columns))
    total = matrix_sum(
        input_df, width, aggregate_batch, (offset + (width + 1) * width,)
    )
    return total[:offset].reshape(width + 3, n_groups), total[offset:].reshape(
        width + 1, width
    )


def _newton_step(
    people: DataFrame, fit: RegressionFit, first_fit: RegressionFit | None = None
) -> tuple[RegressionFit, float]:
    """Run one Newton step and return the new fit and the approximate linear predictor change.

    The first step finds a full-rank subspace of the design, and later steps are restricted to it.
    """
    group_sums, cross_products = _sufficient_statistics(people, fit)
    (counts, weights, residuals), column_sums = group_sums[:3], group_sums[3:]
    weights = np.where(counts > 0, weights, 1)
    if first_fit and (weights < _VANISHED_WEIGHT * first_fit.group_weights).any():
        return replace(fit, is_finite=False), np.inf
    means = (column_sums / weights).T
    basis = first_fit.rotation if first_fit else np.eye(len(column_sums))
    eigenvalues, eigenvectors = np.linalg.eigh(
        basis.T @ (cross_products[1:] - column_sums @ means) @ basis
    )
    is_nonzero = eigenvalues > (
        _VANISHED_WEIGHT if first_fit else _RANK_TOLERANCE * weights.sum()
    )
    if first_fit and not is_nonzero.all():
        return replace(fit, is_finite=False), np.inf

    whitening = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    basis_step = whitening @ (
        whitening.T @ basis.T @ (cross_products[0] - residuals @ means)
    )
    slope_step = basis @ basis_step
    group_step = residuals / weights
    n_samples = round(counts.sum())
    coefficients = (
        fit.effects + group_step - means @ slope_step,
        fit.slopes + slope_step,
    )
    step_size = np.abs(group_step).max(initial=0) + np.linalg.norm(
        basis_step
    ) / np.sqrt(max(n_samples, 1))
    projection = weights, means, basis @ whitening
    return (
        RegressionFit(
            fit.trait, fit.binary, fit.coding, *coefficients, *projection, n_samples
        ),
        step_size,
    )
