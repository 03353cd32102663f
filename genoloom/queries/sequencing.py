"""Validate, summarize and convert the VCF files of a sequencing project."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genoloom.functions.calls import calls_as_text
from genoloom.operators import vcf, vcf_summaries
from genoloom.operators.vcf import Conversion
from genoloom.plans.conversion_job import run_conversion
from genoloom.plans.merge_job import run_merge
from genoloom.runtime import new_scratch_dir
from genoloom.sources.results import write_table
from genoloom.sources.tables import Tables


def _read_vcf_records(tables: Tables) -> DataFrame:
    return vcf.read_records(
        tables.vcf_lines, vcf.find_headers(tables.vcf_lines).checkpoint()
    )


def vcf_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header and count its samples and records."""
    lines = Tables(spark, data_dir).vcf_lines
    return vcf.check_files(lines, vcf.find_headers(lines))


def vcf_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's convertible records and its rejected records by reason."""
    return vcf_summaries.reject_counts(_read_vcf_records(Tables(spark, data_dir)))


def vcf_to_gen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    how: Conversion = Conversion(),
) -> DataFrame:
    """Convert the genotype codes to .gen text and return the written lines."""
    lines = Tables(spark, data_dir).vcf_lines
    converted = run_conversion(lines, out_dir or new_scratch_dir(spark, "gen"), how)
    return converted.select("file_id", "line_no", "gen_line")


def vcf_likelihoods_to_gen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert to .gen text, using genotype likelihoods where available to preserve uncertainty."""
    lines = Tables(spark, data_dir).vcf_lines
    options = Conversion(likelihoods=True)
    converted = run_conversion(lines, out_dir or new_scratch_dir(spark, "gen"), options)
    return converted.select("file_id", "line_no", "from_gl", "gen_line")


def vcf_subset_to_gen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert SNPs to .gen text for the samples selected by the include and exclude lists.

    Treats missing genotypes as homozygous reference, for files that omit those calls.
    """
    tables = Tables(spark, data_dir)
    converted = run_conversion(
        tables.vcf_lines,
        out_dir or new_scratch_dir(spark, "gen"),
        Conversion(variant_class="snps", absent_as_hom_ref=True),
        include=tables.sample_list("include"),
        exclude=tables.sample_list("exclude"),
        sample_format=True,
    )
    return converted.select("file_id", "line_no", "n_samples", "gen_line")


def vcf_variant_classes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each file's SNPs, indels and structural variants.

    Writes the records partitioned by variant class.
    """
    lines = Tables(spark, data_dir).vcf_lines
    headers = vcf.find_headers(lines).checkpoint()
    classified = vcf_summaries.by_variant_class(vcf.read_records(lines, headers))
    matched_records = classified.where("fate = 'kept'").select(
        "mode", "file_id", "line_no", "line"
    )
    write_table(
        matched_records,
        f"{out_dir or new_scratch_dir(spark, 'classes')}/records",
        ["mode"],
    )
    return vcf_summaries.class_counts(classified, headers)


def vcf_array_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sample discordance between sequencing and array calls to detect sample swaps."""
    tables = Tables(spark, data_dir)
    headers = vcf.find_headers(tables.vcf_lines).checkpoint()
    records = vcf.read_records(tables.vcf_lines, headers)
    return vcf_summaries.array_concordance(records, headers, tables.study)


def vcf_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sites across all files to size a merged dataset."""
    return vcf_summaries.distinct_sites(_read_vcf_records(Tables(spark, data_dir)))


def vcf_merge_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all files into one .bed fileset and return each site's calls and conflict count."""
    merged = run_merge(
        Tables(spark, data_dir).vcf_lines, out_dir or new_scratch_dir(spark, "merge")
    )
    return merged.variants.withColumn("calls", calls_as_text(merged.width)).selectExpr(
        *("chr", "pos", "a2 as ref", "a1 as alt"),
        *("n_files", "bigint(size(conflicts)) as n_conflicts", "calls"),
    )
