"""Missingness, heterozygosity and genetic sex of each sample."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.functions.calls import (
    MISSING,
    a1_frequency,
    to_call_matrix,
    genotype_counts,
    is_polymorphic,
)
from genoloom.functions.genome import CHR_X, IS_AUTOSOME
from genoloom.model import FEMALE, MALE, Study
from genoloom.operators.density import density_curve, with_density, with_line_density
from genoloom.operators.matrix import sample_sums
from genoloom.runtime import run_concurrently
from genoloom.settings import Cutoffs


def missingness(study: Study) -> DataFrame:
    """Return the samples with ``n_miss``, ``n_geno`` and ``f_miss`` computed over all variants."""
    width = study.width

    def count_missing(batch: pa.RecordBatch) -> list[np.ndarray]:
        missing = to_call_matrix(batch["calls"], width) == MISSING
        return [missing.sum(axis=0), np.full(width, len(batch))]

    calls = study.variants.select("calls")
    sums = sample_sums(
        calls, study.samples, count_missing, n_miss="bigint", n_geno="bigint"
    )
    return sums.selectExpr("*", "try_divide(n_miss, n_geno) as f_miss")


def inbreeding(study: Study, small_sample: bool = False) -> DataFrame:
    """Return per-sample observed and expected homozygote counts and inbreeding coefficient ``f``.

    Only variants that are polymorphic in the founders are informative, so the rest are excluded.
    ``small_sample`` corrects the expected count for frequencies estimated from few founders.
    """
    width = study.width
    founders = study.samples.founders

    def count_homozygous(batch: pa.RecordBatch) -> list[np.ndarray]:
        calls = to_call_matrix(batch["calls"], width)
        p = a1_frequency(genotype_counts(calls, founders))
        calls = calls[is_polymorphic(p)]
        p = p[is_polymorphic(p)]
        called = calls != MISSING
        homozygous = called & (calls != 1)
        expected_het = 2 * p * (1 - p)
        if small_sample:
            n_alleles = 2 * called[:, founders].sum(axis=1)
            expected_het *= n_alleles / (n_alleles - 1)
        return [called.sum(axis=0), homozygous.sum(axis=0), (1 - expected_het) @ called]

    calls = study.variants.select("calls")
    sums = sample_sums(
        calls,
        study.samples,
        count_homozygous,
        n_called="bigint",
        o_hom="bigint",
        e_hom="double",
    )
    return sums.selectExpr("*", "try_divide(o_hom - e_hom, n_called - e_hom) as f")


def sex_check(
    study: Study, cutoffs: Cutoffs = Cutoffs(), small_sample: bool = False
) -> DataFrame:
    """Compare the recorded ``pedsex`` with ``snpsex``, inferred from X chromosome inbreeding.

    Males have a single X chromosome, so they appear fully homozygous.
    """
    f = F.col("f")
    snpsex = (
        F.when(f > cutoffs.male_f, MALE).when(f < cutoffs.female_f, FEMALE).otherwise(0)
    )
    inferred = inbreeding(study.where(f"chr = {CHR_X}"), small_sample).withColumn(
        "snpsex", snpsex
    )
    return inferred.selectExpr(
        "*",
        f"if(sex in ({MALE}, {FEMALE}), sex, 0) as pedsex",
        "if(pedsex = snpsex and pedsex != 0, 'OK', 'PROBLEM') as status",
    )


class HeterozygosityLimits(NamedTuple):
    """Heterozygosity outlier thresholds; None if there are too few rates to estimate them."""

    low: float | None
    high: float | None

    @classmethod
    def of(cls, rates: DataFrame, n_stddevs: float) -> HeterozygosityLimits:
        # Clamp the mean so that floating-point error cannot turn identical rates into outliers.
        mean_expr = "least(greatest(avg(het_rate), min(het_rate)), max(het_rate))"
        mean, stddev = rates.selectExpr(mean_expr, "stddev_samp(het_rate)").first()
        if stddev is None:
            return cls(None, None)
        return cls(mean - n_stddevs * stddev, mean + n_stddevs * stddev)

    def columns(self) -> dict[str, Column]:
        """Return ``limit_low``, ``limit_high`` and an ``outlier`` flag based on ``het_rate``."""
        low, high = (F.lit(limit).cast("double") for limit in self)
        outlier = F.coalesce(~F.col("het_rate").between(low, high), F.lit(False))
        return {"limit_low": low, "limit_high": high, "outlier": outlier}


def heterozygosity(study: Study, cutoffs: Cutoffs = Cutoffs()) -> DataFrame:
    """Compute the autosomal ``het_rate`` of each sample and flag outliers.

    A high rate suggests contamination, and a low rate suggests inbreeding.
    """
    sums = inbreeding(study.where(IS_AUTOSOME))
    rates = sums.selectExpr(
        "*", "try_divide(n_called - o_hom, n_called) as het_rate"
    ).checkpoint()
    return rates.withColumns(
        HeterozygosityLimits.of(rates, cutoffs.het_deviations).columns()
    )


def heterozygosity_vs_missingness(study: Study, rates: DataFrame) -> DataFrame:
    """Join the output of :func:`heterozygosity` with missingness and add each point's ``density``.

    Poor DNA quality lowers the call rate and shifts heterozygosity, so affected samples lie in
    low-density regions. If no calls are missing, the density is estimated on heterozygosity alone.
    """
    missing = missingness(study).selectExpr(
        "sample_key", "f_miss", "log10(f_miss) as log_f_miss"
    )
    rate_columns = (
        "sample_key",
        "fid",
        "iid",
        "het_rate",
        "limit_low",
        "limit_high",
        "outlier",
    )
    points = rates.select(*rate_columns).join(missing, "sample_key").checkpoint()
    if points.where("f_miss > 0").isEmpty():
        return with_line_density(points, "sample_key", "het_rate")
    return with_density(points, "sample_key", "log_f_miss", "het_rate")


def heterozygosity_density(study: Study, n_points: int = 100) -> DataFrame:
    """Return the ``het_rate`` density curve, with ``nothing_missing`` set if no call is missing."""
    rates, is_complete = run_concurrently(
        lambda: heterozygosity(study),
        lambda: missingness(study).where("n_miss > 0").isEmpty(),
    )
    return density_curve(rates, "het_rate", n_points).withColumn(
        "nothing_missing", F.lit(is_complete)
    )
