"""Read and write the .gen text format: five site fields, then three probabilities per sample."""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from genoloom import storage
from genoloom.functions import triples
from genoloom.functions.genome import parse_chromosome
from genoloom.functions.text import join_fields, words
from genoloom.model import SITE_COLUMNS, SITE_ORDER, Imputed
from genoloom.operators.ordering import sort_globally
from genoloom.runtime import raise_if_any_rows
from genoloom.sources.files import text_output, write_files
from genoloom.sources.lines import (
    CHROMOSOME_PLACEHOLDER,
    KEY_FROM_LINE,
    chromosome_file,
    add_line_numbers,
    read_chromosome_lines,
    read_lines,
)
from genoloom.sources.phenotypes import read_sample_file, write_sample_file

SITE_FIELDS = ("snp_id", "rsid", "pos", "allele_a", "allele_b")

_KEY_FROM_PATH = "xxhash64(path) ^ line_no"


def write_gen(imputed: Imputed, pattern: str, sample_path: str) -> None:
    """Write the current records in genome order, one file per ``{chr}`` of the pattern."""
    folder, name = posixpath.split(storage.qualify_path(pattern))
    sites_df = sort_globally(imputed.per_site(*SITE_COLUMNS, "probs"), SITE_ORDER)
    probs_text = F.nullif(triples.probs_as_text(imputed.width), F.lit(""))
    line = F.concat_ws(" ", join_fields(*SITE_FIELDS, absent="."), probs_text)
    write_files(sites_df, folder, text_output(chromosome_file(name), line))
    write_sample_file(imputed.samples, sample_path)


def read_gen(spark: SparkSession, pattern: str, sample_path: str) -> Imputed:
    """Read one file per ``{chr}`` of the pattern. The records keep their ``line_no``.

    If the pattern has no ``{chr}``, the chromosome is parsed from the first field of each line, as
    in files converted from VCF.
    """
    samples = read_sample_file(spark, sample_path)
    num_probs = 3 * len(samples)
    num_site_fields = len(SITE_FIELDS)
    if CHROMOSOME_PLACEHOLDER in pattern:
        lines_df = read_chromosome_lines(spark, pattern)
        key_expr = KEY_FROM_LINE
    else:
        chromosome = parse_chromosome("substring_index(line, ' ', 1)")
        lines_df = read_lines(spark, pattern).withColumn("chr", chromosome)
        key_expr = _KEY_FROM_PATH
    parsed_df = lines_df.withColumn("field", words("line")).selectExpr(
        "path",
        "split",
        "sequence",
        "chr",
        "size(field) as n_fields",
        "get(field, 0) as snp_id",
        "get(field, 1) as rsid",
        "try_cast(get(field, 2) as bigint) as pos",
        "get(field, 3) as allele_a",
        "get(field, 4) as allele_b",
        f"try_cast(slice(field, {num_site_fields + 1}, {num_probs}) as array<double>) as probs",
    )
    records_df = add_line_numbers(parsed_df)
    has_invalid_probs = (
        f"size(array_compact(probs)) != {num_probs} or isnan(array_max(probs))"
    )
    invalid_df = records_df.where(
        f"n_fields != {num_site_fields + num_probs} or pos is null or {has_invalid_probs}"
    )
    raise_if_any_rows(
        invalid_df.select("line_no", "path"),
        "line {line_no} of {path} isn't a site with three probabilities per sample",
    )
    keyed_df = records_df.selectExpr(
        f"{key_expr} as site_key", "line_no", *SITE_COLUMNS, "probs"
    )
    return Imputed(keyed_df, samples)
