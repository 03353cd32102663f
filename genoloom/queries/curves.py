"""Distributions of QC statistics on the raw data, as tables ready to plot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genoloom.operators import curves
from genoloom.operators.sample_stats import missingness
from genoloom.operators.variant_stats import with_statistics
from genoloom.sources.tables import Tables


def maf_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the variants in each minor allele frequency (MAF) bin."""
    return curves.maf_bins(
        with_statistics(Tables(spark, data_dir).study, equilibrium=False)
    )


def maf_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative MAF distribution, showing the fraction each cutoff would remove."""
    return curves.maf_spectrum(
        with_statistics(Tables(spark, data_dir).study, equilibrium=False)
    )


def missingness_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative distributions of variant and sample missingness."""
    study = Tables(spark, data_dir).study
    return curves.missingness_spectrum(
        with_statistics(study, equilibrium=False), missingness(study)
    )


def hwe_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all Hardy-Weinberg p-values by rank, with their expected values under the null."""
    variants = with_statistics(Tables(spark, data_dir).study)
    return curves.equilibrium_qq(variants.select("variant_key", "p_value").checkpoint())


def qc_quantile_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the variant statistics, for profiling without a sort."""
    return curves.quantile_sketch(with_statistics(Tables(spark, data_dir).study))
