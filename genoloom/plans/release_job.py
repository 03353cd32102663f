"""Publish a study's data as a sharded release, and query a release by genomic region."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from genoloom.model import Imputed, Study, on_chromosomes
from genoloom.operators.association import summary_table
from genoloom.operators.loci import describe_regions
from genoloom.operators.null_model import build_design
from genoloom.operators.regions import RANGE_KEY, Regions
from genoloom.operators.subsets import parse_ranges
from genoloom.operators.windows import Genome
from genoloom.runtime import run_concurrently
from genoloom.settings import Formula
from genoloom.sources.bed import read_bed_shards, write_bed_shards
from genoloom.sources.bgen import read_bgen_shards, write_bgen_shards
from genoloom.sources.results import write_table
from genoloom.sources.summary_table import read_summary_shards, write_summary_shards

# Linkage disequilibrium rarely extends more than this many bases from a hit.
MARGIN = 250_000


@dataclass(frozen=True, eq=False)
class Release:
    """A release directory with the sharded datasets ``bed/``, ``bgen/`` and ``summary/``.

    Reading by ``regions`` writes an index next to the shards. For a read-only release, set
    ``index_dir`` to write the index there instead.
    """

    spark: SparkSession
    folder: str
    index_dir: str | None = None

    def genotypes(self, chromosomes: Sequence[int] | None = None) -> Study:
        return read_bed_shards(self.spark, f"{self.folder}/bed", chromosomes)

    def probabilities(
        self, chromosomes: Sequence[int] | None = None, regions: Regions | None = None
    ) -> Imputed:
        index_dir = self.index_dir and f"{self.index_dir}/bgen"
        return read_bgen_shards(
            self.spark, f"{self.folder}/bgen", chromosomes, regions, index_dir
        )

    def summary(
        self, chromosomes: Sequence[int] | None = None, regions: Regions | None = None
    ) -> DataFrame:
        folder = f"{self.folder}/summary"
        index_dir = self.index_dir and f"{self.index_dir}/summary"
        return read_summary_shards(self.spark, folder, chromosomes, regions, index_dir)


def run_release(
    study: Study | None,
    imputed: Imputed,
    phenotypes: DataFrame,
    genome: Genome,
    out_dir: str,
    chromosomes: Sequence[int] | None = None,
    formula: Formula = Formula(),
    max_records: int | None = None,
) -> Release:
    """Publish the probabilities, their association results and, if provided, the genotypes.

    Writes one shard per dataset for every chromosome with records, or every listed one, split into
    shards of at most ``max_records`` if set. A rerun overwrites them and leaves no stale shards.
    The .bgen layout stores all three probabilities, since the input values may not sum to 1.
    """
    chr_filter = None if chromosomes is None else on_chromosomes(chromosomes)
    if chromosomes is not None:
        study, genome = study and study.where(chr_filter), genome.only(chromosomes)

    def write_summary() -> None:
        model = build_design(imputed.samples, phenotypes, formula).fit()
        results = summary_table(imputed, model, genome.window_start().isNotNull())
        write_summary_shards(results, f"{out_dir}/summary", max_records)

    run_concurrently(
        write_summary,
        lambda: write_bgen_shards(
            imputed, f"{out_dir}/bgen", 1, max_records, chr_filter
        ),
        lambda: study and write_bed_shards(study, f"{out_dir}/bed", max_records),
    )
    return Release(imputed.samples.spark, out_dir)


def run_lookup(
    release: Release, ranges: DataFrame, out_dir: str, margin: int = MARGIN
) -> DataFrame:
    """Look up the sites within ``margin`` bases of each range, using only the release's files.

    Each line of ``ranges`` should start with chrom:start-end. Writes and returns the ``sites``
    table produced by ``describe_regions``. Ranges with no tested site in their region are written
    to ``empty``, and invalid lines to ``quarantine``.
    """
    parsed = parse_ranges(ranges)
    regions = Regions.of(parsed.where("valid"), margin)
    summary, imputed, _ = run_concurrently(
        lambda: release.summary(regions=regions),
        lambda: release.probabilities(regions=regions),
        lambda: write_table(
            parsed.where("not valid").select("line"), f"{out_dir}/quarantine"
        ),
    )
    site_columns = "index as site_key", "chromosome as chr", "position as pos"
    tests = summary.selectExpr(
        *site_columns, "rsid", "frequentist_add_pvalue as p_value"
    )
    sites = write_table(describe_regions(tests, imputed, regions), f"{out_dir}/sites")
    matched_ranges = sites.where("site_no = 1")
    write_table(
        regions.ranges.join(matched_ranges, RANGE_KEY, "left_anti"), f"{out_dir}/empty"
    )
    return sites
