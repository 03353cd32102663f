"""Association scans and downstream analyses of their results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from genoloom.functions.genome import IS_AUTOSOME
from genoloom.operators import association, significance
from genoloom.operators.clumping import ClumpingParams, clump
from genoloom.operators.filters import screen
from genoloom.operators.null_model import Design, build_design, fit_trait
from genoloom.operators.pca import joint_components
from genoloom.operators.permutation import NUM_PERMUTATIONS, permutation_test
from genoloom.operators.polygenic import cross_validated_scores
from genoloom.plans.association_job import run_mixed_model, run_whole_genome
from genoloom.runtime import new_scratch_dir, run_concurrently
from genoloom.settings import Cutoffs, Formula
from genoloom.sources.results import write_table
from genoloom.sources.tables import Tables

QUANTITATIVE_TRAITS = ("tiv", "grey_vol", "thickness")
CASE_CONTROL = Formula(trait="affected", binary=True)

_EFFECT_COLUMNS = ("beta", "se", "p_value")


def _build_design(tables: Tables, formula: Formula) -> Design:
    return build_design(tables.samples, tables.phenotypes, formula)


def _results(tables: Tables, formula: Formula) -> DataFrame:
    results = association.scan(
        tables.imputed, _build_design(tables, formula).fit(), "chr", "pos"
    )
    return tables.genome.place(results)


def null_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    formula: Formula = Formula(),
) -> DataFrame:
    """Regress a quantitative trait on its covariates; return per-sample fits, write exclusions."""
    tables = Tables(spark, data_dir)
    fits, excluded = fit_trait(tables.raw("study_samples"), tables.phenotypes, formula)
    report = excluded.select("sample_key", "fid", "iid", "reason")
    write_table(report, f"{out_dir or new_scratch_dir(spark, 'null-model')}/left_out")
    return fits.select("sample_key", "line_no", formula.trait, "fitted", "residual")


def score_test(
    spark: SparkSession, data_dir: str, formula: Formula = Formula()
) -> DataFrame:
    """Run an additive score test of every imputed site against a quantitative trait."""
    tables = Tables(spark, data_dir)
    results = association.scan(tables.imputed, _build_design(tables, formula).fit())
    return results.select("site_key", "beta", "se", "chi2", "add_info", "p_value")


def multi_trait_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    traits: Sequence[str] = QUANTITATIVE_TRAITS,
    formula: Formula = Formula(),
) -> DataFrame:
    """Test every site against several traits in one pass. Writes results partitioned by trait."""
    tables = Tables(spark, data_dir)
    designs = run_concurrently(
        *(partial(_build_design, tables, replace(formula, trait=t)) for t in traits)
    )
    models = dict(zip(traits, run_concurrently(*(design.fit for design in designs))))
    scan_results = association.scan_models(tables.imputed, models, "trait")
    results = scan_results.select("site_key", "trait", "n_samples", *_EFFECT_COLUMNS)
    return write_table(
        results, f"{out_dir or new_scratch_dir(spark, 'traits')}/results", ["trait"]
    )


def case_control_scan(
    spark: SparkSession, data_dir: str, formula: Formula = CASE_CONTROL
) -> DataFrame:
    """Run an additive test of every site against a binary trait; ``beta`` is a log odds ratio."""
    tables = Tables(spark, data_dir)
    results = association.scan(tables.imputed, _build_design(tables, formula).fit())
    return results.select("site_key", "n_samples", *_EFFECT_COLUMNS)


def array_association(
    spark: SparkSession,
    data_dir: str,
    formula: Formula = Formula(),
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Test the filtered array calls directly, for preliminary results before imputation."""
    tables = Tables(spark, data_dir)
    filtered = screen(tables.study, cutoffs.mind).filtered(cutoffs).where(IS_AUTOSOME)
    model = build_design(filtered.samples, tables.phenotypes, formula).fit()
    return association.scan_calls(filtered, model).select(
        "variant_key", "n_samples", "n_called", *_EFFECT_COLUMNS
    )


def ancestry_adjusted_scan(
    spark: SparkSession,
    data_dir: str,
    formula: Formula = Formula(),
    components: int = 2,
) -> DataFrame:
    """Run the scan with the top principal components as covariates to control for ancestry."""
    tables = Tables(spark, data_dir)
    study = tables.study
    design, ancestry = run_concurrently(
        lambda: _build_design(tables, formula),
        lambda: joint_components(study, tables.panel, count=components),
    )
    results = association.scan(
        tables.imputed, design.adjusted_for(ancestry.study_scores).fit()
    )
    return results.select("site_key", "n_samples", *_EFFECT_COLUMNS)


def mixed_model_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    formula: Formula = Formula(),
) -> DataFrame:
    """Run the scan with a random effect for relatedness, so related samples can be included."""
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_scratch_dir(spark, "mixed-model")
    results = run_mixed_model(
        tables.study, tables.imputed, tables.phenotypes, out_dir, formula
    )
    return results.select("site_key", "chr", "heritability", *_EFFECT_COLUMNS)


def whole_genome_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    formula: Formula = Formula(),
) -> DataFrame:
    """Run the scan on leave-one-chromosome-out residuals, for a large study with relatives."""
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_scratch_dir(spark, "whole-genome")
    results = run_whole_genome(
        tables.study, tables.imputed, tables.phenotypes, out_dir, formula
    )
    return results.select("site_key", "chr", *_EFFECT_COLUMNS)


def permutation_threshold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    formula: Formula = Formula(),
    permutations: int = NUM_PERMUTATIONS,
) -> DataFrame:
    """Compute an empirical genome-wide threshold and p-values adjusted for multiple testing.

    Writes the maximum test statistic of each permutation.
    """
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_scratch_dir(spark, "permutations")
    model = _build_design(tables, formula).fit()
    in_window = tables.genome.window_start().isNotNull()
    result = permutation_test(tables.imputed, model, in_window, permutations)
    write_table(result.maxima.coalesce(1), f"{out_dir}/maxima")
    return result.sites


def top_hits(
    spark: SparkSession, data_dir: str, formula: Formula = Formula()
) -> DataFrame:
    """Return the top 100 associations, with quality metrics and the nearest array variant."""
    tables = Tables(spark, data_dir)
    in_window = tables.genome.window_start().isNotNull()
    results = association.summary_table(
        tables.imputed, _build_design(tables, formula).fit(), in_window
    )
    columns = ("site_key", "chr", "pos", "rsid", "p_value", "beta", "se", "info", "maf")
    hits = significance.top_hits(results.select(*columns), tables.variants)
    return hits.select(*columns, "significant", "nearest_key", "distance")


def hit_clumping(
    spark: SparkSession,
    data_dir: str,
    formula: Formula = Formula(),
    rules: ClumpingParams = ClumpingParams(),
) -> DataFrame:
    """Clump associated sites into independent signals, each identified by its lead site."""
    tables = Tables(spark, data_dir)
    return clump(tables.imputed, _build_design(tables, formula).fit(), rules)


def polygenic_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    formula: Formula = Formula(),
) -> DataFrame:
    """Return each analysis sample's out-of-fold polygenic score. Writes each fold's weights."""
    tables = Tables(spark, data_dir)
    result = cross_validated_scores(
        tables.imputed, _build_design(tables, formula), tables.genome
    )
    write_table(
        result.weights, f"{out_dir or new_scratch_dir(spark, 'scores')}/weights"
    )
    return result.scores


def manhattan_table(
    spark: SparkSession, data_dir: str, formula: Formula = Formula()
) -> DataFrame:
    """Return every tested site with its genome-wide coordinate, for a Manhattan plot."""
    results = _results(Tables(spark, data_dir), formula).select(
        "site_key", "chr", "pos", "p_value"
    )
    return significance.manhattan(results.checkpoint()).drop("p_value")


def qq_quantiles(
    spark: SparkSession, data_dir: str, formula: Formula = Formula()
) -> DataFrame:
    """Return p-value quantiles for a QQ plot, dense in the tail, with a null confidence band."""
    return significance.quantile_plot(_results(Tables(spark, data_dir), formula))


def qq_inflation(
    spark: SparkSession, data_dir: str, formula: Formula = Formula()
) -> DataFrame:
    """Measure the genomic inflation of the scan's p-values; high inflation suggests confounding."""
    return significance.inflation(_results(Tables(spark, data_dir), formula))
