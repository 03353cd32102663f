"""Command-line interface with one subcommand per job.

Each input can be supplied as files. Any other input is read from the directory of Parquet tables
given by ``--tables``.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from genoloom.errors import InputError
from genoloom.functions.genome import AUTOSOMES
from genoloom.model import Imputed, Panel, Study
from genoloom.operators.filters import NO_CUTOFF
from genoloom.operators.pca import STUDY_LABEL
from genoloom.operators.subsets import parse_ranges
from genoloom.operators.vcf import VARIANT_CLASSES, Conversion
from genoloom.operators.windows import Genome
from genoloom.plans.association_job import (
    run_association,
    run_association_by_window,
    run_mixed_model,
    run_whole_genome,
)
from genoloom.plans.conversion_job import convert_regions, run_conversion
from genoloom.plans.imputation_job import (
    WINDOWS_PER_COMMIT,
    run_imputation,
    run_imputation_of_phased,
)
from genoloom.plans.phasing_job import run_phasing
from genoloom.plans.qc_job import run_qc
from genoloom.plans.release_job import MARGIN, Release, run_lookup, run_release
from genoloom.plans.study_job import StudyInputs, run_study
from genoloom.runtime import build_session
from genoloom.settings import (
    JOINT_PHASING,
    CopyingModelConfig,
    Cutoffs,
    Formula,
    StackingConfig,
)
from genoloom.sources.bed import read_bed, read_labelled_bed
from genoloom.sources.bgen import (
    read_bgen,
    read_bgen_shards,
    write_bgen,
    write_bgen_shards,
)
from genoloom.sources.datasets import read_imputed
from genoloom.sources.gen import read_gen
from genoloom.sources.genome import read_chromosome_sizes, read_genetic_map
from genoloom.sources.haplotypes import PanelFiles, read_panel_files, read_phased
from genoloom.sources.lines import read_lines
from genoloom.sources.phenotypes import read_phenotype_file
from genoloom.sources.results import write_table
from genoloom.sources.tables import Tables
from genoloom.sources.vcf import IndexedVcf, read_vcf


class InputLoader:
    """Load the inputs specified by the command-line arguments."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.given = vars(options)

    @cached_property
    def tables(self) -> Tables:
        return Tables(self.spark, self.given["tables"])

    def _open(
        self, table_name: str, **readers: Callable[[SparkSession, Any], Any]
    ) -> Any:
        for option, reader in readers.items():
            if self.given.get(option):
                return reader(self.spark, self.given[option])
        if not self.given["tables"]:
            flags = (
                f"--{option.replace('_', '-')}"
                for option in readers
                if option in self.given
            )
            raise InputError(f"give {' or '.join(flags)} or --tables")
        return getattr(self.tables, table_name)

    def settings[T](self, config_cls: type[T], prefix: str = "") -> T:
        return config_cls(
            **{
                field.name: self.given[prefix + field.name]
                for field in fields(config_cls)
            }
        )

    def study(self) -> Study:
        return self._open("study", bed=read_bed)

    def panel(self, chromosomes: Sequence[int] | None = None) -> Panel:
        def read_files(spark: SparkSession, panel_dir: str) -> Panel:
            files = self.settings(PanelFiles, "panel_")
            return read_panel_files(spark, panel_dir, files, chromosomes)

        return self._open("panel", panel=read_files, panel_bed=read_labelled_bed)

    def genetic_map(self) -> DataFrame:
        read_map = partial(read_genetic_map, chromosomes=self.given["chromosomes"])
        return self._open("genetic_map", map=read_map)

    def genome(self) -> Genome:
        return self._open("genome", sizes=read_chromosome_sizes)

    def phenotypes(self) -> DataFrame:
        return self._open(
            "phenotypes", sample=lambda *args: read_phenotype_file(*args).rows
        )

    def imputed(self) -> Imputed:
        if (self.given["bgen"] or self.given["gen"]) and not self.given["sample"]:
            raise InputError("--bgen and --gen need --sample to name their samples")
        return self._open(
            "imputed",
            store=read_imputed,
            bgen_shards=read_bgen_shards,
            bgen=lambda *args: read_bgen(*args, self.given["sample"]),
            gen=lambda *args: read_gen(*args, self.given["sample"]),
        )

    def vcf_lines(self) -> DataFrame:
        def read_files(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
            if self.given["index"]:
                indexed_vcf = IndexedVcf.open(spark, patterns, self.given["index"])
                return indexed_vcf.lines().drop("chr", "pos")
            return read_vcf(spark, *patterns)

        return self._open("vcf_lines", vcf=read_files)

    def context(self) -> CopyingModelConfig:
        return CopyingModelConfig(
            **{
                f.name: self.given.get(f.name, f.default)
                for f in fields(CopyingModelConfig)
            }
        )

    def names(self, option: str) -> DataFrame | None:
        return (
            read_lines(self.spark, self.given[option]) if self.given[option] else None
        )


def _run_qc(inputs: InputLoader, options: argparse.Namespace) -> None:
    """Run quality control on array genotypes and write reports."""
    settings = inputs.settings(Cutoffs), options.study_label, options.shard_records
    run_qc(inputs.study(), inputs.panel(), options.out, *settings)


def _run_phasing(inputs: InputLoader, options: argparse.Namespace) -> None:
    """Phase a study using a reference panel and the study's own samples."""
    sources = inputs.study(), inputs.panel(options.chromosomes), inputs.genetic_map()
    run_phasing(*sources, options.out, options.chromosomes, inputs.context())


def _run_imputation(inputs: InputLoader, options: argparse.Namespace) -> None:
    """Impute a study from a haplotype reference panel."""
    reference_data = (
        inputs.panel(options.chromosomes),
        inputs.genetic_map(),
        inputs.genome(),
    )
    job_args = (*reference_data, options.out, options.chromosomes)
    if options.phased:
        study = read_phased(inputs.spark, options.phased, options.chromosomes)
        imputed = run_imputation_of_phased(study, *job_args, inputs.context())
    else:
        window_limits = options.max_windows, options.windows_per_commit
        imputed = run_imputation(
            inputs.study(), *job_args, *window_limits, inputs.context()
        )
    if options.shard_records:
        write_bgen_shards(
            imputed, f"{options.out}/bgen", max_records=options.shard_records
        )
    if options.write_bgen:
        write_bgen(
            imputed, f"{options.out}/imputed.bgen", f"{options.out}/imputed.sample"
        )


def _run_association(inputs: InputLoader, options: argparse.Namespace) -> None:
    """Test imputed sites for association with a trait."""
    sources = inputs.imputed(), inputs.phenotypes(), inputs.genome()
    job_args = (*sources, options.out, inputs.settings(Formula), options.chromosomes)
    if not options.resumable and options.max_windows is None:
        run_association(*job_args, options.shard_records)
    elif options.shard_records:
        raise InputError(
            "a resumable scan writes one summary file; leave --shard-records out"
        )
    else:
        run_association_by_window(*job_args, options.max_windows)


def _run_mixed_model(inputs: InputLoader, options: argparse.Namespace) -> None:
    """Test imputed sites for association with a trait, adjusting for sample relatedness."""
    sources = inputs.study(), inputs.imputed(), inputs.phenotypes()
    run_mixed_model(*sources, options.out, inputs.settings(Formula))


def _run_whole_genome_regression(
    inputs: InputLoader, options: argparse.Namespace
) -> None:
    """Test imputed sites for association with leave-one-chromosome-out trait residuals."""
    sources = inputs.study(), inputs.imputed(), inputs.phenotypes()
    stacking_config = StackingConfig(options.block_variants, options.folds)
    run_whole_genome(*sources, options.out, inputs.settings(Formula), stacking_config)


def _run_release(inputs: InputLoader, options: argparse.Namespace) -> None:
    """Publish genotypes, probabilities and association results as per-chromosome files."""
    sources = inputs.study(), inputs.imputed(), inputs.phenotypes(), inputs.genome()
    settings = options.chromosomes, inputs.settings(Formula), options.shard_records
    run_release(*sources, options.out, *settings)


def _run_lookup(inputs: InputLoader, options: argparse.Namespace) -> None:
    """Look up genomic regions in a release, with each site's LD to the region's lead variant."""
    release = Release(inputs.spark, options.release, options.index)
    run_lookup(release, inputs.names("ranges"), options.out, options.margin)


def _run_study(inputs: InputLoader, options: argparse.Namespace) -> None:
    """Run quality control, imputation and association testing in sequence."""
    sources = (
        inputs.study(),
        inputs.panel(),
        inputs.genetic_map(),
        inputs.genome(),
        inputs.phenotypes(),
    )
    settings = inputs.settings(Cutoffs), inputs.settings(Formula)
    run_study(StudyInputs(*sources), options.out, *settings, options.chromosomes)


def _run_conversion(inputs: InputLoader, options: argparse.Namespace) -> None:
    """Convert VCF files to the .gen text format."""
    settings = dict(
        how=inputs.settings(Conversion),
        include=inputs.names("include"),
        exclude=inputs.names("exclude"),
        sample_format=options.sample_format,
        strict=options.strict,
    )
    if not options.ranges:
        run_conversion(inputs.vcf_lines(), options.out, **settings)
    elif options.vcf:
        ranges_df = parse_ranges(inputs.names("ranges")).where("valid")
        convert_regions(
            inputs.spark, options.vcf, ranges_df, options.out, options.index, **settings
        )
    else:
        raise InputError("--ranges needs --vcf")


def _run_query(inputs: InputLoader, options: argparse.Namespace) -> None:
    """Run a predefined query on a directory of tables and write the ``result`` table."""
    if not options.tables:
        raise InputError("give --tables")
    writes_files = "out_dir" in inspect.signature(options.query).parameters
    query_kwargs = {"out_dir": options.out} if writes_files else {}
    write_table(
        options.query(inputs.spark, options.tables, **query_kwargs),
        f"{options.out}/result",
    )


AddArgument = Callable[..., Any]


def _add_study_options(add: AddArgument) -> None:
    add(
        "--bed",
        metavar="PREFIX",
        help="the study's .bed, .bim and .fam, or a folder of shards",
    )


def _add_shard_options(add: AddArgument) -> None:
    add(
        "--shard-records",
        type=int,
        help="write the large output as shards of at most so many",
    )


def _add_genotype_options(add: AddArgument) -> None:
    _add_study_options(add)
    add(
        "--panel",
        metavar="FOLDER",
        help="the panel's legend, haplotype and sample files",
    )
    for field in fields(PanelFiles):
        add(
            f"--panel-{field.name}",
            metavar="NAME",
            default=field.default,
            help="default: %(default)s",
        )


def _add_threshold_options(add: AddArgument) -> None:
    def parse_optional_cutoff(text: str) -> float | None:
        return None if text == NO_CUTOFF else float(text)

    for field in fields(Cutoffs):
        arg_type = parse_optional_cutoff if field.name == "maf" else float
        add(
            f"--{field.name.replace('_', '-')}",
            type=arg_type,
            default=field.default,
            help="default: %(default)s",
        )


def _add_ancestry_options(add: AddArgument) -> None:
    add("--panel-bed", metavar="PREFIX", help="a panel whose .fam ends in a population")
    add(
        "--study-label",
        default=STUDY_LABEL,
        help="what the components call the study's samples",
    )


def _add_genome_options(
    add: AddArgument, default: Sequence[int] | None = AUTOSOMES
) -> None:
    default_label = "1 to 22" if default else "all"
    add("--sizes", metavar="FILE", help="each chromosome's name and length")
    add(
        "--chromosomes",
        type=int,
        nargs="+",
        default=default,
        help=f"default: {default_label}",
    )


def _add_map_options(add: AddArgument) -> None:
    add("--map", metavar="PATTERN", help="genetic map files, with {chr} in the name")


def _add_phasing_options(
    add: AddArgument, default: int = JOINT_PHASING.phasing_rounds
) -> None:
    help_text = "rounds of phasing the samples from one another; default: %(default)s"
    add("--phasing-rounds", type=int, default=default, help=help_text)


def _add_imputation_options(add: AddArgument) -> None:
    _add_phasing_options(add, CopyingModelConfig.phasing_rounds)
    add(
        "--phased",
        metavar="FOLDER",
        help="a phased study's haplotypes, in place of --bed",
    )
    add(
        "--donors",
        type=int,
        default=CopyingModelConfig.donors,
        help="per haplotype; default: %(default)s",
    )
    help_text = (
        "weigh all haplotypes of a panel with at most so many; default: %(default)s"
    )
    add(
        "--whole-panel-up-to",
        type=int,
        default=CopyingModelConfig.whole_panel_up_to,
        help=help_text,
    )
    add(
        "--max-windows", type=int, help="stop after so many windows; run again to go on"
    )
    add(
        "--windows-per-commit",
        type=int,
        default=WINDOWS_PER_COMMIT,
        help="the most a stop loses",
    )
    add(
        "--write-bgen",
        action="store_true",
        help="also write imputed.bgen and imputed.sample",
    )


def _add_trait_options(add: AddArgument) -> None:
    add("--sample", metavar="FILE", help="the .sample file with the phenotypes")
    add("--trait", default=Formula.trait, help="default: %(default)s")
    add(
        "--covariates",
        nargs="*",
        default=Formula.covariates,
        help="default: %(default)s",
    )
    add(
        "--binary",
        action="store_true",
        help="the trait is 0 for controls and 1 for cases",
    )
    add(
        "--standardise", action="store_true", help="give effects in standard deviations"
    )


def _add_probability_options(add: AddArgument) -> None:
    add(
        "--store",
        metavar="FOLDER",
        help="the probabilities folder of an imputation run",
    )
    add("--bgen", metavar="FILE", help="its samples are those of --sample, in order")
    add(
        "--gen",
        metavar="PATTERN",
        help="one file, or one per {chr}; samples as for --bgen",
    )
    add("--bgen-shards", metavar="FOLDER", help="shards, which name their own samples")


def _add_stacking_options(add: AddArgument) -> None:
    add(
        "--block-variants",
        type=int,
        default=StackingConfig.block_variants,
        help="default: %(default)s",
    )
    add(
        "--folds",
        type=int,
        default=StackingConfig.folds,
        help="of samples; default: %(default)s",
    )


def _add_resume_options(add: AddArgument) -> None:
    add("--resumable", action="store_true", help="store results window by window")
    add(
        "--max-windows", type=int, help="stop after so many windows; run again to go on"
    )


def _add_region_options(add: AddArgument, required: bool = False) -> None:
    add(
        "--ranges",
        metavar="FILE",
        required=required,
        help="a chrom:start-end on each line",
    )
    add(
        "--index", metavar="FOLDER", help="where position indexes are kept between runs"
    )


def _add_lookup_options(add: AddArgument) -> None:
    _add_region_options(add, required=True)
    add("--release", metavar="FOLDER", required=True, help="what the job release wrote")
    add(
        "--margin",
        type=int,
        default=MARGIN,
        help="bases on both sides; default: %(default)s",
    )


def _add_conversion_options(add: AddArgument) -> None:
    _add_region_options(add)
    add("--vcf", metavar="PATTERN", nargs="+", help="plain or gzipped files")
    add("--chromosome", help="only records with this first field; default: all")
    add("--start", type=int, default=Conversion.start, help="the first position")
    add("--end", type=int, default=Conversion.end, help="the last position")
    add("--variant-class", choices=VARIANT_CLASSES)
    add(
        "--drop-monomorphic",
        action="store_true",
        help="leave out records whose ALT is '.'",
    )
    add(
        "--likelihoods",
        action="store_true",
        help="convert GL values where there are any",
    )
    add(
        "--absent-as-hom-ref",
        action="store_true",
        help="read '.' and './.' as two REF alleles",
    )
    add("--include", metavar="FILE", help="the names of the samples to keep")
    add("--exclude", metavar="FILE", help="the names of the samples to leave out")
    add(
        "--sample-format",
        action="store_true",
        help="list the samples as a .sample file",
    )
    add(
        "--strict", action="store_true", help="fail on a bad header or a damaged record"
    )


def _add_query_options(add: AddArgument) -> None:
    def query(name: str) -> Callable[..., DataFrame]:
        try:
            return pkgutil.resolve_name(f"{__package__}.queries.{name}")
        except AttributeError as error:
            raise ValueError(name) from error

    add(
        "query",
        type=query,
        help="a function in genoloom.queries, such as variants.hwe_exact",
    )


_SCAN_OPTIONS = [_add_probability_options, _add_trait_options]
_PANEL_OPTIONS = [_add_genotype_options, _add_map_options, _add_genome_options]
_COMMANDS = {
    "qc": (
        _run_qc,
        [
            _add_genotype_options,
            _add_ancestry_options,
            _add_threshold_options,
            _add_shard_options,
        ],
    ),
    "phase": (_run_phasing, [*_PANEL_OPTIONS, _add_phasing_options]),
    "impute": (
        _run_imputation,
        [*_PANEL_OPTIONS, _add_imputation_options, _add_shard_options],
    ),
    "associate": (
        _run_association,
        [*_SCAN_OPTIONS, _add_genome_options, _add_resume_options, _add_shard_options],
    ),
    "mixed-model": (_run_mixed_model, [_add_study_options, *_SCAN_OPTIONS]),
    "whole-genome": (
        _run_whole_genome_regression,
        [_add_study_options, *_SCAN_OPTIONS, _add_stacking_options],
    ),
    "release": (
        _run_release,
        [
            _add_study_options,
            *_SCAN_OPTIONS,
            partial(_add_genome_options, default=None),
            _add_shard_options,
        ],
    ),
    "lookup": (_run_lookup, [_add_lookup_options]),
    "study": (
        _run_study,
        [
            _add_genotype_options,
            _add_threshold_options,
            _add_map_options,
            _add_genome_options,
            _add_trait_options,
        ],
    ),
    "convert": (_run_conversion, [_add_conversion_options]),
    "query": (_run_query, [_add_query_options]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="genoloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, option_groups) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--out", metavar="FOLDER", required=True, help="where results go"
        )
        subparser.add_argument(
            "--tables", metavar="FOLDER", help="inputs as Parquet tables"
        )
        for add_options in option_groups:
            add_options(subparser.add_argument)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"genoloom {options.command}"
    )
    try:
        options.job(InputLoader(spark, options), options)
    except InputError as error:
        print(f"genoloom: {error}", file=sys.stderr)
        return 1
    return 0
