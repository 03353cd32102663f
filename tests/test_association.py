"""Tests for the association score test and downstream analyses."""

import math

import numpy as np
import pandas as pd
import pytest
from genoloom.operators import clumping
from genoloom.operators.null_model import Design
from genoloom.queries import association
from genoloom.settings import Formula
from genoloom.sources.results import read_table
from tests import naive as brute
from tests.compare import to_sorted_pandas, assert_rows_equal

EFFECT_COLUMNS = ["beta", "se", "p_value"]


def results_in_windows(naive):
    return naive.scan().query("window_start > 0").dropna(subset="p_value")


def sort_by_significance(rows):
    return rows.assign(strength=brute.round_to_six_digits(rows.p_value)).sort_values(
        ["strength", "site_key"]
    )


def test_null_model(spark, data_dir, naive, tmp_path):
    samples = naive.analysed()
    residual = brute.least_squares_residuals(brute.design(samples), samples.tiv)
    expected = samples[["sample_key", "line_no", "tiv"]].assign(
        fitted=samples.tiv - residual, residual=residual
    )
    assert_rows_equal(association.null_model(spark, data_dir, str(tmp_path)), expected)
    assert read_table(spark, f"{tmp_path}/left_out").count() == len(
        naive.samples
    ) - len(samples)


def test_quantitative_trait(spark, data_dir, naive):
    expected = naive.scan()[["site_key", "beta", "se", "chi2", "add_info", "p_value"]]
    assert_rows_equal(association.score_test(spark, data_dir), expected)


def test_binary_trait(spark, data_dir, naive):
    expected = naive.scan("affected")[["site_key", "n_samples", *EFFECT_COLUMNS]]
    assert_rows_equal(association.case_control_scan(spark, data_dir), expected)


def test_multi_trait_scan(spark, data_dir, naive):
    scans = pd.concat(
        naive.scan(trait).assign(trait=trait)
        for trait in association.QUANTITATIVE_TRAITS
    )
    assert_rows_equal(
        association.multi_trait_scan(spark, data_dir),
        scans[["site_key", "trait", "n_samples", *EFFECT_COLUMNS]],
    )


def test_array_association(spark, data_dir, naive):
    sample_mask = np.isnan(naive.calls).mean(axis=0) <= 0.03
    variant_mask = (
        naive.variants.chr.between(1, 22)
        & (np.isnan(naive.calls[:, sample_mask]).mean(axis=1) <= 0.05)
        & (brute.maf(naive.calls[:, sample_mask & naive.samples.founder]) >= 0.0001)
        & (
            brute.hwe_p_values(
                naive.calls[:, sample_mask],
                naive.variants.chr,
                naive.samples[sample_mask],
            )
            >= 0.00001
        )
    )
    samples = naive.analysed()[sample_mask[naive.analysed().index]]
    calls = naive.calls[variant_mask][:, samples.index]
    results = brute.score_test(
        brute.calls_to_probabilities(calls),
        brute.design(samples),
        samples.tiv.to_numpy(),
    )
    metadata = {
        "variant_key": naive.variants.variant_key[variant_mask].to_numpy(),
        "n_samples": len(samples),
    }
    expected = pd.DataFrame(
        {
            **metadata,
            "n_called": np.isfinite(calls).sum(axis=1),
            **results[EFFECT_COLUMNS],
        }
    )
    assert_rows_equal(association.array_association(spark, data_dir), expected)


def test_principal_components_as_covariates(spark, data_dir, naive):
    samples = naive.analysed()
    x = np.hstack(
        [
            brute.design(samples),
            np.linalg.eigh(naive.joint_relationships)[1][samples.index, -2:],
        ]
    )
    results = brute.score_test(
        naive.triples[:, samples.index], x, samples.tiv.to_numpy()
    )
    expected = naive.records[["site_key"]].assign(
        n_samples=len(samples), **results[EFFECT_COLUMNS]
    )
    assert_rows_equal(association.ancestry_adjusted_scan(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("trait", "binary", "obstacle"),
    [
        (np.arange(99.0) % 7, False, "fewer_than_100_samples"),
        (np.arange(120.0) * 3 + 1, False, "covariates_explain_the_trait"),
        (np.arange(120) >= 60, True, "no_finite_logistic_fit"),
        (
            (np.arange(120) % 3 == 0) | (np.arange(120) % 40 == 0),
            True,
            "no_finite_logistic_fit",
        ),
        (np.zeros(120), True, "no_finite_logistic_fit"),
        (np.arange(120) % 3 == 0, True, None),
    ],
)
def test_null_model_reports_failure_reason(spark, trait, binary, obstacle):
    slots = np.arange(len(trait))
    covariates = np.column_stack([slots, 2 * slots, slots * 0, slots % 40 == 0]).astype(
        float
    )
    samples = pd.DataFrame(covariates, columns=list("abcd")).assign(
        slot=slots, y=trait.astype(float)
    )
    design = Design(
        spark.createDataFrame(samples).coalesce(2), Formula("y", tuple("abcd"), binary)
    )
    assert design.fit().obstacle == obstacle


def test_manhattan_plot_coordinates(spark, data_dir, naive):
    parts, offset = [], 1000
    for _, rows in results_in_windows(naive).groupby("chr"):
        x = rows.pos + offset
        plot_columns = {
            "neg_log10_p": -np.log10(rows.p_value),
            "significant": rows.p_value < 5e-8,
        }
        parts.append(
            rows[["site_key", "chr", "pos"]].assign(
                x=x, label_x=x.mean(), **plot_columns
            )
        )
        offset = x.max() + 1000
    assert_rows_equal(association.manhattan_table(spark, data_dir), pd.concat(parts))


def test_qq_quantiles_and_inflation(spark, data_dir, naive):
    results = results_in_windows(naive)
    n = len(results)
    q = np.r_[np.arange(99) / n, np.logspace(2 - math.log10(n), 0, 100)]
    observed = np.interp(n * q, np.arange(1, n + 1), np.sort(results.p_value))
    points = to_sorted_pandas(association.qq_quantiles(spark, data_dir), "point_no")
    assert_rows_equal(
        points.iloc[:, :3],
        {"point_no": range(199), "q": q, "observed": observed},
        atol=0,
    )
    assert list(points.band_low < points.band_high) == list((q > 0) & (q < 1))

    (slope, intercept), covariance = np.polyfit(q, observed, 1, cov=True)
    fit_stats = (
        slope,
        intercept,
        np.corrcoef(q, observed)[0, 1],
        math.sqrt(covariance[0, 0]),
    )
    expected = (n, *fit_stats, results.chi2.median() / 0.4549364)
    assert tuple(association.qq_inflation(spark, data_dir).first()) == pytest.approx(
        expected
    )


def test_top_hits(spark, data_dir, naive):
    quality = brute.summary(naive.triples[:, naive.analysed().index])
    hits = sort_by_significance(results_in_windows(naive).join(quality)).head(100)
    nearest = []
    for hit in hits.itertuples():
        same_chr = naive.variants[naive.variants.chr == hit.chr]
        nearest.append(
            min(
                zip((same_chr.pos - hit.pos).abs(), same_chr.variant_key),
                default=(None, None),
            )
        )
    distance, key = zip(*nearest)
    expected = hits[
        ["site_key", "chr", "pos", "rsid", "p_value", "beta", "se", "info", "maf"]
    ]
    expected = expected.assign(
        significant=hits.p_value < 5e-8, nearest_key=key, distance=distance
    )
    assert_rows_equal(association.top_hits(spark, data_dir), expected)


def expected_clumps(naive, max_p):
    rows = sort_by_significance(
        naive.scan().query("1 <= chr <= 22 and p_value < @max_p")
    )
    r2 = np.atleast_2d(
        np.corrcoef(
            brute.dosages(naive.triples[rows.index][:, naive.analysed().index])[0]
        )
        ** 2
    )
    genome_pos = (rows.chr * 10**12 + rows.pos).to_numpy()
    in_ld = (r2 > 0.2) & (np.abs(genome_pos[:, None] - genome_pos) <= 250_000)
    leads = brute.greedy_prune(range(len(rows)), lambda row: np.flatnonzero(in_ld[row]))
    keys = rows.site_key.iloc[
        [row if lead is None else lead for row, lead in leads.items()]
    ]
    clumps = {
        "lead_key": keys.to_numpy(),
        "clump_size": keys.map(keys.value_counts()).to_numpy(),
    }
    return rows[["site_key", "chr", "pos", "p_value"]].assign(**clumps)


def test_hit_clumping(spark, data_dir, naive):
    assert_rows_equal(
        association.hit_clumping(spark, data_dir), expected_clumps(naive, 0.0001)
    )


def test_multi_pass_clumping_of_dense_bins_is_exact(spark, made_up_dir, monkeypatch):
    monkeypatch.setattr(clumping, "CONTENDERS_PER_BIN", 6)
    actual = association.hit_clumping(
        spark, made_up_dir, rules=clumping.ClumpingParams(max_p=0.7)
    )
    assert_rows_equal(
        actual, expected_clumps(brute.NaiveReference.of(made_up_dir), 0.7)
    )


def test_out_of_fold_polygenic_scores(spark, data_dir, naive):
    samples, parts = naive.analysed(), []
    for fold in range(5):
        held_out = samples.iloc[fold::5]
        training = samples.drop(held_out.index)
        hits = naive.scan(people=training).query(
            "window_start > 0 and p_value < 0.0001"
        )
        leads = sort_by_significance(hits).drop_duplicates(["chr", "window_start"])
        probs = naive.triples[leads.index]
        dosage = np.where(probs.sum(axis=2) > 0, probs @ [0, 1, 2], np.nan)
        dosage = np.where(
            np.isnan(dosage),
            np.nanmean(dosage[:, training.index], axis=1)[:, None],
            dosage,
        )
        score = leads.beta.to_numpy() @ dosage[:, held_out.index]
        parts.append(
            held_out[["sample_key"]].assign(fold=fold, n_sites=len(leads), score=score)
        )
    assert_rows_equal(association.polygenic_scores(spark, data_dir), pd.concat(parts))
