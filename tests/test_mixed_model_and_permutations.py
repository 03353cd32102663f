"""Test the mixed model against direct matrix inversion, and permutations against naive loops."""

import math
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from genoloom.operators import mixed_model, permutation
from genoloom.operators.null_model import build_design
from genoloom.queries import association
from genoloom.sources.results import read_table
from genoloom.sources.tables import Tables
from tests import naive as brute
from tests.compare import to_sorted_pandas, assert_rows_equal


def generalised_fit(grm, x, y, heritability):
    """Return the REML log-likelihood, variance and projection matrix P, where R(a, b) = a'Pb."""
    covariance = heritability * grm + (1 - heritability) * np.eye(len(y))
    inverse = np.linalg.inv(covariance)
    information = x.T @ inverse @ x
    projection = inverse - inverse @ x @ np.linalg.solve(information, x.T @ inverse)
    dof = len(y) - x.shape[1]
    variance = y @ projection @ y / dof
    log_det_sum = np.linalg.slogdet(covariance)[1] + np.linalg.slogdet(information)[1]
    return -(dof * np.log(variance) + log_det_sum) / 2, variance, projection


def expected_mixed_model_results(naive, chromosome):
    samples = naive.analysed()
    founder_calls = naive.calls[:, naive.samples.founder]
    on_other_autosomes = naive.variants.chr.between(1, 22) & (
        naive.variants.chr != chromosome
    )
    grm_mask = on_other_autosomes.to_numpy() & (brute.maf(founder_calls) > 0)
    p = brute.allele_frequency(founder_calls[grm_mask])[:, None]
    z = np.nan_to_num(
        (naive.calls[grm_mask][:, samples.index] - 2 * p) / np.sqrt(2 * p * (1 - p))
    )
    x = brute.design(samples)
    y = (samples.tiv - samples.tiv.mean()).to_numpy()
    grm = z.T @ z / max(len(z), 1)
    fits = [generalised_fit(grm, x, y, h / 100) for h in range(100)]
    best = next(
        h
        for h, fit in enumerate(fits)
        if fit[0] >= max(other[0] for other in fits) - 1e-9
    )
    _, variance, projection = fits[best]

    chr_mask = (naive.records.chr == chromosome).to_numpy()
    dosages, _ = brute.dosages(naive.triples[chr_mask][:, samples.index])
    information = ((dosages @ projection) * dosages).sum(axis=1)
    information[information <= 1e-6] = np.nan
    beta = dosages @ projection @ y / information
    se = np.sqrt(variance / information)
    p_value = [math.erfc(abs(z_score) / math.sqrt(2)) for z_score in beta / se]
    return naive.records[chr_mask].assign(
        heritability=best / 100, beta=beta, se=se, p_value=p_value
    )


def test_mixed_model_matches_generalised_least_squares(
    spark, data_dir, naive, tmp_path, monkeypatch
):
    monkeypatch.setattr(mixed_model, "_CELLS_PER_BAND", 5000)
    actual = association.mixed_model_scan(spark, data_dir, str(tmp_path))
    assert actual.count() == naive.records.chr.between(1, 22).sum()
    expected = pd.concat(
        [expected_mixed_model_results(naive, chromosome) for chromosome in (1, 2)]
    )
    assert_rows_equal(
        actual.where("chr in (1, 2)"), expected[actual.columns], rtol=1e-6
    )
    assert (
        read_table(spark, f"{tmp_path}/components").where("variance > 0").count() == 22
    )


def test_permutations_match_naive_loop(spark, data_dir, naive, tmp_path, monkeypatch):
    samples, results = naive.analysed(), naive.scan()
    monkeypatch.setattr(permutation, "CELLS_PER_PASS", 400 * len(samples))
    in_window = results.chr.between(1, 22) & results.pos.between(
        1, results.chr.map(naive.sizes)
    )
    is_tested = (in_window & results.p_value.notna()).to_numpy()
    x = brute.design(samples)
    dosage_resid = brute.least_squares_residuals(
        x, brute.dosages(naive.triples[is_tested][:, samples.index])[0].T
    )
    trait_resid = brute.least_squares_residuals(x, samples.tiv.to_numpy())

    def compute_statistics(trait):
        resid = brute.least_squares_residuals(x, trait)
        return (
            len(resid)
            * (resid @ dosage_resid) ** 2
            / (resid @ resid)
            / (dosage_resid**2).sum(axis=0)
        )

    sort_keys = (
        [sha256(f"{k}:{key}".encode()).hexdigest() for key in samples.sample_key]
        for k in range(1, 1001)
    )
    has_variance = (dosage_resid**2).sum(axis=0) > 1e-6
    maxima = np.array(
        [
            compute_statistics(trait_resid[np.argsort(keys)])[has_variance].max()
            for keys in sort_keys
        ]
    )
    observed = np.where(has_variance, compute_statistics(trait_resid), 0)
    expected = results[is_tested][["site_key"]].assign(
        statistic=observed,
        adjusted_p=(1 + (maxima >= observed[:, None]).sum(axis=1)) / 1001,
        threshold=np.sort(maxima)[-50],
    )
    assert_rows_equal(
        association.permutation_threshold(spark, data_dir, str(tmp_path)), expected
    )
    np.testing.assert_allclose(
        to_sorted_pandas(
            read_table(spark, f"{tmp_path}/maxima"), "permutation"
        ).greatest,
        maxima,
    )


def test_permutation_returns_no_sites_with_too_few_samples(spark, made_up_dir):
    tables = Tables(spark, made_up_dir)
    for n_rows in (0, 50):
        model = build_design(tables.samples, tables.phenotypes.limit(n_rows)).fit()
        sites, maxima = permutation.permutation_test(
            tables.imputed, model, F.lit(True), 3
        )
        assert sites.count() == 0 and sorted(maxima.collect()) == [
            (1, 0),
            (2, 0),
            (3, 0),
        ]
