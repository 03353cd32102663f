"""Queries that subset the data, or export and import it in other tools' file formats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from genoloom.functions.calls import calls_as_text, tally
from genoloom.functions.genome import IS_AUTOSOME
from genoloom.operators import subsets
from genoloom.operators.ordering import number_rows
from genoloom.operators.probabilities import site_summaries
from genoloom.operators.variant_stats import recode_minor_allele_as_a1
from genoloom.plans.release_job import run_release
from genoloom.runtime import new_scratch_dir, run_concurrently
from genoloom.sources.bed import write_bed
from genoloom.sources.bgen import read_bgen, write_bgen
from genoloom.sources.datasets import write_imputed, write_study
from genoloom.sources.gen import read_gen, write_gen
from genoloom.sources.results import write_table
from genoloom.sources.tables import Tables

_PROBABILITY_SUM_COLUMNS = ("sum_p0", "sum_p1", "sum_p2")


def bed_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``study.bed``, ``.bim`` and ``.fam``; return each variant's line number and record."""
    prefix = f"{out_dir or new_scratch_dir(spark, 'bed')}/study"
    written = write_bed(Tables(spark, data_dir).study, prefix)
    return written.selectExpr("variant_key", "line_no", "hex(calls) as bed_hex")


def chromosome_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one dataset per autosome with the minor allele as ``a1``, and return the variants."""
    recoded = recode_minor_allele_as_a1(
        Tables(spark, data_dir).study.where(IS_AUTOSOME)
    ).pinned()
    write_study(
        recoded, f"{out_dir or new_scratch_dir(spark, 'chromosomes')}/genotypes"
    )
    calls = calls_as_text(recoded.width).alias("calls")
    return recoded.variants.select(
        "variant_key", "chr", "pos", "a1", "a2", "swapped", calls
    )


def list_subset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the study filtered by the 'extract', 'exclude' and 'remove' lists; count its calls."""
    tables = Tables(spark, data_dir)
    remove_mask = subsets.listed_samples(tables.samples, tables.sample_list("remove"))
    subset = subsets.extract_variants(tables.study, tables.variant_list("extract"))
    subset = subsets.exclude_variants(subset, tables.variant_list("exclude"))
    subset = subset.keep_samples(~remove_mask).pinned()
    write_study(subset, f"{out_dir or new_scratch_dir(spark, 'subset')}/genotypes")
    return subset.variants.withColumn("tally", tally(subset.width)).selectExpr(
        "variant_key",
        "rsid",
        f"{subset.width}L as n_samples",
        "tally.n_called",
        "tally.a1_copies",
    )


def range_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise each range in the 'ranges' list, write its variants and quarantine bad lines."""
    tables, out_dir = Tables(spark, data_dir), out_dir or new_scratch_dir(
        spark, "ranges"
    )
    ranges = subsets.parse_ranges(tables.variant_list("ranges"))
    extract, _ = run_concurrently(
        lambda: subsets.extract_ranges(tables.study, ranges.where("valid")),
        lambda: write_table(
            ranges.where("not valid").select("line"), f"{out_dir}/quarantine"
        ),
    )
    write_study(extract.inside, f"{out_dir}/genotypes")
    return extract.summary


def gen_text_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the imputed chunks into one .gen file per chromosome, then ingest them as a table."""
    out_dir = out_dir or new_scratch_dir(spark, "gen")
    paths = f"{out_dir}/chr{{chr}}.gen.gz", f"{out_dir}/study.sample"
    write_gen(Tables(spark, data_dir).imputed, *paths)
    loaded = read_gen(spark, *paths)
    write_imputed(loaded, f"{out_dir}/probabilities")
    site_columns = ("chr", "line_no", "rsid", "pos", "allele_a", "allele_b")
    return site_summaries(loaded, *site_columns).selectExpr(
        *site_columns, f"{loaded.width}L as n_samples", *_PROBABILITY_SUM_COLUMNS
    )


def bgen_exchange(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, layout: int = 1
) -> DataFrame:
    """Write the latest imputed records to one .bgen file, read it back and summarise each record.

    Input probability triples may not sum to 1, so the default layout is the one that stores all
    three values.
    """
    out_dir = out_dir or new_scratch_dir(spark, "bgen")
    paths = f"{out_dir}/study.bgen", f"{out_dir}/study.sample"
    write_bgen(Tables(spark, data_dir).imputed, *paths, layout)
    loaded = read_bgen(spark, *paths)
    site_columns = ("chr", "pos", "snp_id", "rsid", "allele_a", "allele_b")
    records = number_rows(
        site_summaries(loaded, *site_columns).checkpoint(), ["site_key"], "record_no"
    ).rows
    return records.selectExpr(
        "record_no",
        *site_columns,
        f"{loaded.width}L as n_samples",
        "n_filled",
        *_PROBABILITY_SUM_COLUMNS,
    )


def sharded_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish genotypes, probabilities and results per chromosome; read each record back."""
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_scratch_dir(spark, "release")
    release = run_release(
        tables.study, tables.imputed, tables.phenotypes, tables.genome, out_dir
    )
    study, imputed, summary = run_concurrently(
        release.genotypes, release.probabilities, release.summary
    )
    site_columns = "chr", "record_no", "pos", "rsid"
    tests = summary.withColumnsRenamed({"chromosome": "chr", "position": "pos"})
    dfs = (
        study.variants.selectExpr(
            "'bed' as kind", *site_columns, "hex(calls) as bed_hex"
        ),
        site_summaries(imputed, *site_columns).selectExpr(
            "'bgen' as kind", *site_columns, "sum_p1 + 2 * sum_p2 as dosage_sum"
        ),
        tests.selectExpr(
            "'summary' as kind", *site_columns, "frequentist_add_pvalue as p_value"
        ),
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
