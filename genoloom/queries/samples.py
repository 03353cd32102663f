"""Sample-level QC for genotyping array data: call rate, sex, heterozygosity, kinship and ancestry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom.functions.calls import tally
from genoloom.functions.genome import CHR_X, IS_AUTOSOME
from genoloom.model import SampleIndex
from genoloom.operators import pca, relatedness, sample_stats
from genoloom.operators.ancestry import assign_populations
from genoloom.operators.merge import Merge, merge_with_panel
from genoloom.operators.pruning import independent_variants
from genoloom.operators.strip_pca import SAMPLES_PER_STRIP
from genoloom.plans.qc_job import write_components
from genoloom.runtime import new_scratch_dir, run_concurrently
from genoloom.settings import Cutoffs, LdWindows
from genoloom.sources.datasets import write_study
from genoloom.sources.reports import write_id_list, write_sex_problems
from genoloom.sources.results import write_table
from genoloom.sources.tables import Tables


def sample_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing call rate per sample. A high rate indicates poor DNA quality."""
    return sample_stats.missingness(Tables(spark, data_dir).study).selectExpr(
        "sample_key",
        "fid",
        "iid",
        "n_miss",
        "n_geno",
        "f_miss",
        "1 - f_miss as call_rate",
    )


def sex_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Compare recorded and genetic sex to detect sample mix-ups, and write the failing samples."""
    checks = sample_stats.sex_check(
        Tables(spark, data_dir, [CHR_X]).study, cutoffs
    ).checkpoint()
    write_sex_problems(
        SampleIndex.of(checks), f"{out_dir or new_scratch_dir(spark, 'sex')}/sex.txt"
    )
    return checks.select("sample_key", "pedsex", "snpsex", "status", "n_called", "f")


def heterozygosity_outliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Return heterozygosity per sample, flagging outliers that suggest contamination or inbreeding.

    Writes the outlier sample IDs.
    """
    het_rates = sample_stats.heterozygosity(Tables(spark, data_dir).study, cutoffs)
    outliers = SampleIndex.of(het_rates.where("outlier"))
    write_id_list(
        outliers, f"{out_dir or new_scratch_dir(spark, 'heterozygosity')}/het.txt"
    )
    return het_rates.select(
        "sample_key",
        "n_called",
        "o_hom",
        "e_hom",
        "f",
        "het_rate",
        "limit_low",
        "limit_high",
        "outlier",
    )


def missingness_vs_heterozygosity(
    spark: SparkSession, data_dir: str, cutoffs: Cutoffs = Cutoffs()
) -> DataFrame:
    """Return missingness and heterozygosity per sample for the standard QC scatter plot."""
    study = Tables(spark, data_dir).study
    return sample_stats.heterozygosity_vs_missingness(
        study, sample_stats.heterozygosity(study, cutoffs)
    )


def heterozygosity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a density estimate of sample heterozygosity for a violin plot."""
    return sample_stats.heterozygosity_density(Tables(spark, data_dir).study)


def ibd_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return identity by state (IBS) and identity by descent (IBD) for each sample pair."""
    return relatedness.identity_by_descent(Tables(spark, data_dir).study)


def related_removal(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Return the sample with the lower call rate in each related pair.

    Writes their IDs for exclusion, since association tests assume unrelated samples.
    """
    study = Tables(spark, data_dir).study
    related_pairs, samples = run_concurrently(
        lambda: relatedness.identity_by_descent(study, above=cutoffs.pi_hat),
        lambda: SampleIndex.of(sample_stats.missingness(study)),
    )
    excluded_samples = relatedness.related_losers(related_pairs, samples).checkpoint()
    path = f"{out_dir or new_scratch_dir(spark, 'related')}/related.txt"
    write_id_list(SampleIndex.of(excluded_samples, "sample_key"), path)
    return excluded_samples


def relationship_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genetic relationship matrix (GRM) over all autosomal variants as sample pairs."""
    return relatedness.relationships(Tables(spark, data_dir).study)


def panel_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Join the study to the reference panel on rsID and return the shared variants.

    Writes the merged dataset and the variants with conflicting alleles.
    """
    tables, out_dir = Tables(spark, data_dir), out_dir or new_scratch_dir(
        spark, "merged"
    )
    merge = merge_with_panel(tables.study, tables.panel, strict)
    totals = F.when(F.col("status") != "conflict", tally(len(merge.samples)))
    merge = Merge(merge.pairs.checkpoint(), merge.samples)
    run_concurrently(
        lambda: write_study(merge.merged, f"{out_dir}/genotypes"),
        lambda: write_table(merge.conflicts, f"{out_dir}/conflicts"),
    )
    pairs_with_totals = merge.pairs.withColumn("totals", totals)
    return pairs_with_totals.select(
        "variant_key", "panel_site_key", "status", "totals.n_called", "totals.a1_copies"
    )


def panel_pca(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a joint PCA of the study and reference panel to show the study's ancestry."""
    tables = Tables(spark, data_dir)
    components = pca.joint_components(tables.study, tables.panel)
    sample_scores = write_components(
        components, out_dir or new_scratch_dir(spark, "components")
    )
    return pca.long_scores(sample_scores, components.spectrum).select(
        "origin",
        "item_key",
        "component",
        "label",
        "label_size",
        "eigenvalue",
        "variance_pct",
        "score",
    )


def study_pca(
    spark: SparkSession, data_dir: str, samples_per_strip: int = SAMPLES_PER_STRIP
) -> DataFrame:
    """Run PCA on the study alone to produce covariates for association scans.

    Processes samples in blocks to support any sample count.
    """
    study = independent_variants(
        Tables(spark, data_dir).study.where(IS_AUTOSOME), LdWindows()
    )
    scores, spectrum = pca.scores_by_strips(study, side=samples_per_strip)
    sample_scores = study.samples.frame().join(scores, "slot")
    return pca.long_scores(sample_scores, spectrum).select(
        "sample_key", "component", "eigenvalue", "variance_pct", "score"
    )


def ancestry_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the best-matching reference population for each study and panel sample."""
    tables = Tables(spark, data_dir)
    predictions = assign_populations(
        merge_with_panel(tables.study, tables.panel).merged
    )
    return predictions.selectExpr(
        "origin", "item_key", "pop as known", "predicted", "confidence"
    )
