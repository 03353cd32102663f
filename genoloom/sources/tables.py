"""Read a study stored as a directory of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom import storage
from genoloom.errors import InputError
from genoloom.functions.genome import parse_chromosome
from genoloom.functions.text import label
from genoloom.model import Cohort, Imputed, Panel, SampleIndex, Study
from genoloom.operators.windows import Genome
from genoloom.runtime import collect_bounded, prepare_session

MAX_CHROMOSOME_ALIASES = 100_000

SCHEMAS = {
    "study_samples": "sample_key bigint, fid string, iid string, father string, mother string, "
    "sex int, pheno double",
    "genotypes": "variant_key bigint, chrom string, rsid string, cm double, pos bigint, "
    "a1 string, a2 string, calls array<tinyint>",
    "panel_samples": "panel_key bigint, fid string, iid string, sex int, pop string",
    "panel_sites": "panel_site_key bigint, chrom string, rsid string, pos bigint, "
    "a0 string, a1 string, haps array<tinyint>",
    "genetic_map": "chrom string, pos bigint, rate double, cm double",
    "chrom_sizes": "chrom string, size_bp bigint",
    "gen_records": "site_key bigint, chunk string, chrom string, snp_id string, rsid string, "
    "pos bigint, allele_a string, allele_b string, probs array<double>, written_at timestamp",
    "vcf_lines": "file_id bigint, line_no bigint, line string",
    "variant_lists": "list_name string, line string",
    "sample_lists": "list_name string, line string",
    "cohort_scans": "person_id bigint, centre string, scanned_at timestamp, ancestry string, "
    "calls array<tinyint>",
}


def with_chromosome_number(df: DataFrame) -> DataFrame:
    """Replace the string column ``chrom`` with the numeric column ``chr``."""
    return df.withColumn("chrom", parse_chromosome("chrom")).withColumnRenamed(
        "chrom", "chr"
    )


class Tables:
    """Loads a directory's tables as genoloom datasets, optionally filtered to ``chromosomes``."""

    def __init__(
        self, spark: SparkSession, folder: str, chromosomes: Sequence[int] | None = None
    ) -> None:
        self.spark = prepare_session(spark)
        self.folder = folder
        self.chromosomes = chromosomes

    def raw(self, name: str) -> DataFrame:
        """Read a table as stored. The phenotypes schema is inferred; the rest use ``SCHEMAS``."""
        path = f"{self.folder}/{name}.parquet"
        if not storage.exists(path):
            raise InputError(f"the table {path} is absent")
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(path)

    def _placed(self, name: str) -> DataFrame:
        """Read a table with a numeric ``chr`` column, filtered to the selected chromosomes.

        A predicate on the derived ``chr`` can't be pushed down, so filter on raw ``chrom`` values.
        """
        df = self.raw(name)
        if self.chromosomes is not None:
            selected_df = df.where(
                parse_chromosome("chrom").isin(list(self.chromosomes))
            )
            aliases = collect_bounded(
                selected_df.select("chrom").distinct(),
                MAX_CHROMOSOME_ALIASES,
                "spellings",
            )
            df = df.where(F.col("chrom").isin(aliases["chrom"].to_pylist()))
        return with_chromosome_number(df)

    @cached_property
    def samples(self) -> SampleIndex:
        return SampleIndex.of(self.raw("study_samples"), "sample_key")

    @cached_property
    def variants(self) -> DataFrame:
        return self._placed("genotypes")

    @cached_property
    def study(self) -> Study:
        return Study(self.variants, self.samples)

    @cached_property
    def panel_sites(self) -> DataFrame:
        return self._placed("panel_sites")

    @cached_property
    def panel(self) -> Panel:
        samples_df = self.raw("panel_samples").withColumn("pop", label("pop"))
        return Panel(self.panel_sites, SampleIndex.of(samples_df, "panel_key"))

    @cached_property
    def genetic_map(self) -> DataFrame:
        return self._placed("genetic_map")

    @cached_property
    def genome(self) -> Genome:
        return Genome.of(with_chromosome_number(self.raw("chrom_sizes")))

    @cached_property
    def imputed(self) -> Imputed:
        return Imputed(with_chromosome_number(self.raw("gen_records")), self.samples)

    @cached_property
    def phenotypes(self) -> DataFrame:
        return self.raw("phenotypes")

    @cached_property
    def vcf_lines(self) -> DataFrame:
        return self.raw("vcf_lines")

    @cached_property
    def cohort(self) -> Cohort:
        return Cohort(self.raw("cohort_scans"))

    def variant_list(self, name: str) -> DataFrame:
        return (
            self.raw("variant_lists").where(F.col("list_name") == name).select("line")
        )

    def sample_list(self, name: str) -> DataFrame:
        return self.raw("sample_lists").where(F.col("list_name") == name).select("line")
