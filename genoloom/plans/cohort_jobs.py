"""Quality control and association jobs for a large cohort stored as one row per person."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoloom.functions.batches import vector
from genoloom.functions.calls import MISSING, is_polymorphic, tally
from genoloom.functions.text import join_fields, lookup_constant, quoted
from genoloom.model import Cohort
from genoloom.operators.association import scan_cohort
from genoloom.operators.cohort_qc import People, marker_verdicts, person_verdicts
from genoloom.operators.cohort_relatives import find_relatives, outranked
from genoloom.operators.null_model import phenotype_values
from genoloom.operators.ordering import sort_globally
from genoloom.operators.regression import fit_linear
from genoloom.operators.sample_stats import HeterozygosityLimits
from genoloom.operators.significance import quantile_plot
from genoloom.runtime import (
    collect_bounded,
    create_local_df,
    raise_if_any_rows,
    run_concurrently,
)
from genoloom.settings import Cutoffs
from genoloom.sources.bed import write_cohort_bed
from genoloom.sources.files import text_output, write_files
from genoloom.sources.results import write_table

PERSON_CHECKS = ("mind", "related", "het")

# Maps each QC check to the ``Cutoffs`` field that holds its threshold.
CUTOFF_BY_CHECK = {
    "mind": "mind",
    "geno": "geno",
    "maf": "maf",
    "hwe": "hwe",
    "related": "pi_hat",
    "het": "het_deviations",
}


def run_cohort_qc(
    cohort: Cohort, out_dir: str, cutoffs: Cutoffs = Cutoffs()
) -> DataFrame:
    """Remove low-call-rate samples, failing markers, then relatives and heterozygosity outliers.

    Writes ``clean.bed``, ``.bim`` and ``.fam``, ID lists in ``lists/`` and the ``counts`` table.
    Returns ``kind, item_key, verdict`` per person and marker, with ``n_miss`` in the clean dataset.
    """
    people = People.of(cohort)
    marker_qc, marker_mask = _run_marker_qc(people, cutoffs)
    person_qc = _run_person_qc(
        people, people.well_called(cutoffs.mind).only_at(marker_mask), cutoffs
    )
    passed = person_qc.where("verdict = 'kept'")
    clean = People(
        people.rows.join(passed, "person_id", "left_semi").checkpoint(), people.markers
    )

    person_n_miss = (
        int(marker_mask.sum()) - tally(people.markers, marker_mask)["n_called"]
    )
    missing_counts = clean.rows.select("person_id", person_n_miss.alias("n_miss"))
    person_results = person_qc.join(missing_counts, "person_id", "left").selectExpr(
        "'person' as kind", "person_id as item_key", "verdict", "n_miss"
    )
    marker_n_miss = lookup_constant(
        clean.counts[MISSING].astype(int), F.col("marker_no") - 1
    )
    marker_results = marker_qc.select(
        F.lit("marker"),
        "marker_no",
        "verdict",
        F.when(F.col("verdict") == "kept", marker_n_miss),
    )
    verdicts = person_results.union(marker_results).checkpoint()

    ids = join_fields("person_id", "person_id", separator="\t")
    id_lists = [
        text_output(f"{c}.txt", F.when(F.col(c), ids), "FID\tIID")
        for c in PERSON_CHECKS
    ]
    run_concurrently(
        lambda: write_cohort_bed(clean.rows, marker_mask, f"{out_dir}/clean"),
        lambda: write_files(
            sort_globally(person_qc, ["person_id"]), f"{out_dir}/lists", *id_lists
        ),
        lambda: write_table(_removal_counts(verdicts, cutoffs), f"{out_dir}/counts"),
    )
    return verdicts


def run_cohort_association(
    cohort: Cohort,
    phenotypes: DataFrame,
    trait: str,
    covariates: Sequence[str],
    out_dir: str,
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Test for association with a quantitative trait, using the markers and samples that pass QC.

    ``phenotypes`` must have one row per ``person_id``. Null is treated as a level of a categorical
    covariate; samples with a missing numeric value are excluded. Writes the ``results``,
    ``quantiles`` and ``left_out`` tables.
    """
    values = phenotypes.select(
        "person_id", *phenotype_values(phenotypes, [trait, *covariates])
    )
    duplicates = values.groupBy("person_id").count().where("count > 1")
    raise_if_any_rows(
        duplicates, "person {person_id} has more than one row of phenotypes"
    )
    people, (person_qc, _) = People.of(cohort), person_verdicts(cohort, cutoffs)

    numeric_columns = [name for name, dtype in values.dtypes[1:] if dtype == "double"]
    exclusion_reason = F.coalesce(
        F.nullif("verdict", F.lit("kept")),
        F.when(F.isnull("has_phenotypes"), "no phenotype line"),
        *(F.when(F.isnull(quoted(name)), f"no {name}") for name in numeric_columns),
    )
    phenotyped = values.withColumn("has_phenotypes", F.lit(True))
    joined = person_qc.select("person_id", "verdict").join(
        phenotyped, "person_id", "left"
    )
    joined = joined.withColumn("reason", exclusion_reason).checkpoint()
    included = joined.where("reason is null")

    fit = fit_linear(included, trait, covariates)
    rows = fit.applied_to(included).join(
        people.rows.select("person_id", "calls"), "person_id"
    )
    passed_markers = marker_verdicts(people, cutoffs).where("verdict = 'kept'")
    tests = scan_cohort(rows, people.markers, fit).join(
        passed_markers, "marker_no", "left_semi"
    )
    ordered = tests.repartition(1).sortWithinPartitions("marker_no")
    results = write_table(ordered, f"{out_dir}/results")
    plot_input = results.withColumnRenamed("marker_no", "site_key")
    excluded = joined.where("reason is not null").select("person_id", "reason")
    run_concurrently(
        lambda: write_table(quantile_plot(plot_input), f"{out_dir}/quantiles"),
        lambda: write_table(excluded, f"{out_dir}/left_out"),
    )
    return results


def _run_marker_qc(people: People, cutoffs: Cutoffs) -> tuple[DataFrame, np.ndarray]:
    """Return each marker's QC verdict and a boolean mask of the markers that pass."""
    verdicts = (
        marker_verdicts(people, cutoffs).select("marker_no", "verdict").checkpoint()
    )
    collected = collect_bounded(verdicts, people.markers, "markers").sort_by(
        "marker_no"
    )
    return verdicts, vector(collected["verdict"]) == "kept"


def _run_person_qc(people: People, filtered: People, cutoffs: Cutoffs) -> DataFrame:
    """Return per-person flags for ``PERSON_CHECKS``, with the first failed check as ``verdict``."""
    filtered = People(filtered.rows.checkpoint(), filtered.markers)
    kinship, _ = find_relatives(filtered, cutoffs.pi_hat)
    related = outranked(kinship).withColumn("related", F.lit(True))

    polymorphic_counts = tally(people.markers, is_polymorphic(filtered.frequencies))
    het_rates = (
        filtered.rows.select("person_id", polymorphic_counts.alias("tally"))
        .selectExpr("person_id", "try_divide(tally.n_het, tally.n_called) as het_rate")
        .checkpoint()
    )
    is_outlier = HeterozygosityLimits.of(het_rates, cutoffs.het_deviations).columns()[
        "outlier"
    ]
    het_flags = het_rates.select("person_id", is_outlier.alias("het"))

    low_call_rate = (F.col("n_miss") / people.markers > cutoffs.mind).alias("mind")
    flags = people.rows.select("person_id", low_call_rate).join(
        related, "person_id", "left"
    )
    verdict = F.coalesce(
        *(F.when(F.col(check), check) for check in PERSON_CHECKS), F.lit("kept")
    )
    return (
        flags.join(het_flags, "person_id", "left")
        .withColumn("verdict", verdict)
        .checkpoint()
    )


def _removal_counts(verdicts: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    rows = [
        (verdict, asdict(cutoffs)[field]) for verdict, field in CUTOFF_BY_CHECK.items()
    ]
    cutoffs_df = create_local_df(
        verdicts.sparkSession, rows, "verdict string, cutoff double"
    )
    counts = verdicts.groupBy("verdict").agg(F.expr("count(*) as n_removed"))
    return cutoffs_df.join(counts, "verdict", "left").fillna(0, "n_removed").coalesce(1)
