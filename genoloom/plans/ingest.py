"""Ingest source files into tables so that downstream jobs don't have to parse them again."""

from __future__ import annotations

from pyspark.sql import SparkSession

from genoloom.model import Panel, Study
from genoloom.sources.bed import read_bed
from genoloom.sources.datasets import read_panel, read_study, write_panel, write_study
from genoloom.sources.haplotypes import PanelFiles, read_panel_files
from genoloom.sources.phenotypes import PhenotypeFile, read_phenotype_file
from genoloom.sources.results import write_table


def ingest_bed(spark: SparkSession, prefix: str, table: str) -> Study:
    write_study(read_bed(spark, prefix), table)
    return read_study(spark, table)


def ingest_panel(
    spark: SparkSession, input_dir: str, table: str, files: PanelFiles = PanelFiles()
) -> Panel:
    write_panel(read_panel_files(spark, input_dir, files), table)
    return read_panel(spark, table)


def ingest_phenotypes(spark: SparkSession, path: str, table: str) -> PhenotypeFile:
    phenotypes = read_phenotype_file(spark, path)
    return PhenotypeFile(write_table(phenotypes.rows, table), phenotypes.codes)
