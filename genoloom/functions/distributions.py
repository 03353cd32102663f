"""Distribution functions missing from Spark SQL: chi-square survival and Beta quantiles."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from genoloom.functions.batches import batch_udf, vector

MIN_P_VALUE = 1e-300
CHI_SQUARE_MEDIAN = 0.4549364

_MAX_NEWTON_STEPS = 60
_MAX_FRACTION_TERMS = 100_000

_QUADRATURE_STEP = 0.5
_SQUARED_NODES = (_QUADRATURE_STEP * (np.arange(14) + 0.5)) ** 2

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def chi_square_sf(statistic: np.ndarray) -> np.ndarray:
    """Return the upper-tail probability with one degree of freedom, floored at ``MIN_P_VALUE``.

    Evaluates erfc with the midpoint rule, plus a correction for the integrand's pole to reach
    double precision (Al Azah and Chandler-Wilde 2021).
    """
    x_squared = np.minimum(statistic / 2, -math.log(MIN_P_VALUE), dtype=float)
    with np.errstate(invalid="ignore"):
        x = np.sqrt(x_squared)
        pole_term = np.where(
            x < math.pi / _QUADRATURE_STEP,
            2 / (1 + np.exp(2 * math.pi / _QUADRATURE_STEP * x)),
            0,
        )
    total = sum(math.exp(-node) / (x_squared + node) for node in _SQUARED_NODES)
    return np.clip(
        2 * _QUADRATURE_STEP / math.pi * x * np.exp(-x_squared) * total + pole_term,
        MIN_P_VALUE,
        1,
    )


def round_p_value(p_value: Column | str) -> Column:
    """Round to six significant digits so that floating-point noise doesn't affect rankings."""
    column = F.col(p_value) if isinstance(p_value, str) else p_value
    return F.when(column.isNotNull(), F.format_string("%.5e", column).cast("double"))


def logistic(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))


def beta_interval(a: Column, b: Column, coverage: float) -> Column:
    """Return the equal-tailed interval of Beta(a, b) as ``struct<band_low, band_high>``.

    The bounds are null unless both ``a`` and ``b`` are positive.
    """
    tail_prob = (1 - coverage) / 2

    def central_interval(
        a_values: pa.Array, b_values: pa.Array
    ) -> dict[str, np.ndarray]:
        alpha, beta = vector(a_values), vector(b_values)
        valid = (alpha > 0) & (beta > 0)
        low, high = np.full((2, len(alpha)), np.nan)
        low[valid] = logistic(
            _beta_quantile_logit(alpha[valid], beta[valid], tail_prob)
        )
        high[valid] = logistic(
            -_beta_quantile_logit(beta[valid], alpha[valid], tail_prob)
        )
        return {"band_low": low, "band_high": high}

    return batch_udf(central_interval, "band_low double, band_high double")(a, b)


def _beta_quantile_logit(
    a: np.ndarray, b: np.ndarray, probability: float
) -> np.ndarray:
    """Solve for the quantile's logit by Newton's method on the log CDF, concave in the logit."""
    log_beta = _log_gamma(a) + _log_gamma(b) - _log_gamma(a + b)
    logit = np.log(a / b) - np.minimum(2 * np.sqrt(1 / a + 1 / b), 4)
    for _ in range(_MAX_NEWTON_STEPS):
        log_density = (
            -a * np.logaddexp(0, -logit) - b * np.logaddexp(0, logit) - log_beta
        )
        # The continued fraction converges quickly only in the nearer tail.
        is_lower_tail = logit < np.log((a + 1) / (b + 1))
        tail_a = np.where(is_lower_tail, a, b)
        tail_b = np.where(is_lower_tail, b, a)
        fraction = _beta_continued_fraction(
            tail_a, tail_b, logistic(np.where(is_lower_tail, logit, -logit))
        )
        log_tail = log_density - np.log(tail_a * fraction)
        log_cdf = np.where(is_lower_tail, log_tail, np.log(-np.expm1(log_tail)))
        error = log_cdf - math.log(probability)
        logit -= error * np.exp(log_cdf - log_density)
        if (np.abs(error) < 1e-12 + 1e-14 * (a + b)).all():
            break
    return logit


def _beta_continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the incomplete beta continued fraction (DLMF 8.17.22) with Lentz's method."""
    value = np.ones_like(x)
    c = np.ones_like(x)
    d = np.zeros_like(x)
    for m in range(_MAX_FRACTION_TERMS):
        prev_value = value
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        for term in (odd_term, even_term):
            c, d = 1 + term / c, 1 / (1 + term * d)
            value = value * c * d
        if (np.abs(value / prev_value - 1) < 1e-13).all():
            break
    return value
