"""Variant-level QC and filters for genotyping array data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genoloom.functions.calls import missing_count, packed
from genoloom.model import Study
from genoloom.operators import (
    duplicates,
    filters,
    linkage,
    pruning,
    sample_stats,
    variant_stats,
)
from genoloom.operators.null_model import with_phenotypes
from genoloom.runtime import new_scratch_dir, run_concurrently
from genoloom.settings import Cutoffs, LdWindows
from genoloom.sources import reports
from genoloom.sources.datasets import write_study
from genoloom.sources.results import write_table
from genoloom.sources.tables import Tables


def variant_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing call rate per variant. A high rate indicates a failed probe."""
    study = Tables(spark, data_dir).study
    return study.variants.withColumn("n_miss", missing_count(study.width)).selectExpr(
        "variant_key",
        "chr",
        "rsid",
        "n_miss",
        f"{study.width}L as n_geno",
        f"try_divide(n_miss, {study.width}) as f_miss",
    )


def allele_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's minor allele and its frequency among founders."""
    variants = variant_stats.with_minor_allele(Tables(spark, data_dir).study)
    return variants.select(
        "variant_key", "minor_allele", "major_allele", "nchrobs", "a1_freq", "maf"
    )


def hwe_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exact Hardy-Weinberg test per variant. Very low p-values suggest genotyping errors."""
    variants = variant_stats.with_statistics(Tables(spark, data_dir).study)
    return variants.select("variant_key", "n0", "n1", "n2", "o_het", "e_het", "p_value")


def hwe_report_by_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the Hardy-Weinberg report for all samples, cases and controls, then read it back."""
    tables = Tables(spark, data_dir)
    affected = with_phenotypes(tables.samples, tables.phenotypes, ["affected"])[
        "affected"
    ]
    groups = {
        "ALL": tables.samples.everyone,
        "AFF": affected == 1,
        "UNAFF": affected == 0,
    }
    path = f"{out_dir or new_scratch_dir(spark, 'equilibrium')}/study.hwe"
    reports.write_equilibrium_report(
        variant_stats.hwe_by_group(tables.study, groups).checkpoint(), path
    )
    return reports.read_equilibrium_report(spark, path).select(
        "variant_key", "test", "geno", "p_value"
    )


def _with_missing_counts(study: Study) -> DataFrame:
    variants = study.variants.withColumn("n_miss", missing_count(study.width))
    return variants.selectExpr("*", f"try_divide(n_miss, {study.width}) as f_miss")


def duplicate_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the duplicate probes at each position, excluding the one with the best call rate.

    Writes their rsIDs as a list.
    """
    variants = (
        _with_missing_counts(Tables(spark, data_dir).study).drop("calls").checkpoint()
    )
    duplicate_variants = duplicates.surplus_at_positions(variants).checkpoint()
    reports.write_name_list(
        duplicate_variants,
        f"{out_dir or new_scratch_dir(spark, 'duplicates')}/duplicates.txt",
    )
    return duplicate_variants.select(
        "variant_key", "chr", "pos", "rsid", "f_miss", "kept_key"
    )


def duplicate_removal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate variants by excluding the rsIDs of duplicate probes.

    Writes the deduplicated dataset, its missingness per variant and per sample, and the input size.
    """
    out_dir = out_dir or new_scratch_dir(spark, "deduplicated")
    study = Tables(spark, data_dir).study
    variants = (
        _with_missing_counts(study)
        .withColumn("calls", packed(study.width))
        .checkpoint()
    )
    deduplicated = duplicates.remove_duplicates(study.with_variants(variants)).remaining
    missingness = deduplicated.variants.select(
        "variant_key", "chr", "pos", "rsid", "n_miss", "f_miss"
    )
    input_size = variants.selectExpr(
        "count(*) as n_variants", f"{study.width}L as n_samples"
    )
    saved_missingness, *_ = run_concurrently(
        lambda: write_table(missingness, f"{out_dir}/variant_missingness"),
        lambda: write_table(
            sample_stats.missingness(deduplicated), f"{out_dir}/sample_missingness"
        ),
        lambda: write_table(input_size, f"{out_dir}/input_size"),
        lambda: write_study(deduplicated, f"{out_dir}/genotypes"),
    )
    return saved_missingness.drop("f_miss")


def variant_order_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find duplicate rsIDs, duplicate positions and unsorted rows, which break downstream tools."""
    return duplicates.order_problems(Tables(spark, data_dir).variants, strict)


def sequential_filters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Apply the missingness, MAF and HWE filters and return the QC result per sample and variant.

    Writes the filtered dataset, the removed samples, and the removal counts with their cutoffs.
    """
    out_dir = out_dir or new_scratch_dir(spark, "filtered")
    screened = filters.screen(Tables(spark, data_dir).study, cutoffs.mind)
    qc_results = screened.variant_verdicts(cutoffs).unionByName(
        screened.sample_verdicts()
    )
    reports.write_id_list(screened.samples.keep(screened.poor), f"{out_dir}/mind.txt")
    run_concurrently(
        lambda: write_study(screened.filtered(cutoffs), f"{out_dir}/genotypes"),
        lambda: write_table(
            filters.removal_counts(qc_results, cutoffs), f"{out_dir}/removals"
        ),
    )
    return qc_results


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples and variants that pass each combination of common QC cutoffs.

    Useful for choosing cutoffs before a run.
    """
    return filters.sweep(
        Tables(spark, data_dir).study,
        mind=("0.01", "0.03", "0.1"),
        geno=("0.02", "0.05", "0.1"),
        maf=(filters.NO_CUTOFF, "0.0001", "0.01", "0.05"),
        hwe=("0.001", "0.00001", "0.0000001"),
    )


def ld_pairs(
    spark: SparkSession, data_dir: str, ld_windows: LdWindows = LdWindows()
) -> DataFrame:
    """Return pairs of nearby variants in linkage disequilibrium (LD)."""
    return linkage.linked_pairs(Tables(spark, data_dir).study, ld_windows)


def ld_prune(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ld_windows: LdWindows = LdWindows(),
) -> DataFrame:
    """Flag an approximately independent set of variants using LD pruning.

    Writes the retained rsIDs to ``prune.in`` and the pruned rsIDs to ``prune.out``.
    """
    prune_results = pruning.prune(Tables(spark, data_dir).study, ld_windows)
    reports.write_prune_lists(
        prune_results, out_dir or new_scratch_dir(spark, "pruned")
    )
    return prune_results.select("variant_key", "kept", "dropped_for")
