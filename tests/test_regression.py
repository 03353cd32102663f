"""Test fits from Spark aggregates with an absorbed fixed effect against dense design matrices."""

import numpy as np
import pandas as pd
import pytest

from genoloom.functions.batches import to_table
from genoloom.functions.calls import MISSING, pack_calls
from genoloom.model import SampleIndex, Study
from genoloom.operators import regression
from genoloom.operators.association import scan_calls, scan_cohort
from genoloom.operators.null_model import Design
from genoloom.settings import Formula
from tests import naive as brute
from tests.compare import to_sorted_pandas

COVARIATES = ("age", "sex", "plate", "plate_age")
EFFECT_COLUMNS = ["beta", "se", "p_value"]


def make_samples_on_plates(n_samples, n_plates):
    """Generate samples, a third of them on one plate. ``plate_age`` is collinear with ``plate``."""
    rng = np.random.default_rng(n_plates)
    slots = np.arange(n_samples)
    plate = np.where(slots < n_samples // 3, 0, slots % n_plates)
    samples = pd.DataFrame(
        {"slot": slots, "age": rng.normal(50, 9, n_samples), "plate_age": plate / 7}
    )
    samples = samples.assign(
        plate=plate.astype(str), sex=rng.choice(["f", "m", "x"], n_samples)
    )
    liability = (samples.age - 50) / 9 + (samples.sex == "f") + np.sin(plate) / 2
    return samples.assign(y=liability + rng.logistic(size=n_samples))


def dense_design_matrix(samples):
    indicators = pd.get_dummies(samples[["sex", "plate"]], drop_first=True, dtype=float)
    return np.column_stack([np.ones(len(samples)), samples.age, indicators])


def make_synthetic_calls(n_samples):
    rng = np.random.default_rng(0)
    calls = rng.choice(4, (12, n_samples), p=[0.4, 0.4, 0.15, 0.05]).astype(np.uint8)
    return calls, brute.calls_to_probabilities(
        np.where(calls == MISSING, np.nan, calls)
    )


@pytest.mark.parametrize("binary", [False, True])
def test_scan_with_absorbed_fixed_effects_matches_dummy_encoding(
    spark, monkeypatch, binary
):
    samples, (calls, probs) = make_samples_on_plates(2400, 40), make_synthetic_calls(
        2400
    )
    samples = samples.assign(y=(samples.y > 0.3) * 1.0) if binary else samples
    passes, original_sum = [], regression.matrix_sum
    monkeypatch.setattr(
        regression, "matrix_sum", lambda *args: passes.append(1) or original_sum(*args)
    )
    model = Design(
        spark.createDataFrame(samples), Formula("y", COVARIATES, binary)
    ).fit()
    assert len(passes) <= (8 if binary else 1)
    assert model.basis.shape == (2400, 3)

    variants = spark.createDataFrame(
        to_table(variant_key=np.arange(12), calls=pack_calls(calls))
    )
    study = Study(variants, SampleIndex(spark, to_table(sample_key=np.arange(2400))))
    expected = brute.score_test(
        probs, dense_design_matrix(samples), samples.y.to_numpy(), binary
    )
    np.testing.assert_allclose(
        to_sorted_pandas(scan_calls(study, model), "variant_key")[EFFECT_COLUMNS],
        expected[EFFECT_COLUMNS],
        1e-6,
    )


def test_cohort_scan_absorbs_fixed_effects(spark):
    samples, (calls, probs) = make_samples_on_plates(900, 200), make_synthetic_calls(
        900
    )
    df = spark.createDataFrame(
        samples.assign(person_id=samples.slot, calls=pack_calls(calls.T).to_pylist())
    )
    fit = regression.fit_linear(df, "y", COVARIATES)
    actual = to_sorted_pandas(scan_cohort(fit.applied_to(df), 12, fit), "marker_no")
    np.testing.assert_allclose(
        actual[EFFECT_COLUMNS],
        brute.score_test(probs, dense_design_matrix(samples), samples.y.to_numpy())[
            EFFECT_COLUMNS
        ],
    )


def test_standardising_trait_scales_effects_and_preserves_p_values(spark):
    samples, (calls, probs) = make_samples_on_plates(300, 5), make_synthetic_calls(300)
    df = spark.createDataFrame(samples.assign(line_no=samples.slot))
    model = Design.of(df, Formula("y", COVARIATES, standardise=True)).fit()
    variants = spark.createDataFrame(
        to_table(variant_key=np.arange(12), calls=pack_calls(calls))
    )
    study = Study(variants, SampleIndex(spark, to_table(sample_key=np.arange(300))))
    expected = brute.score_test(
        probs, dense_design_matrix(samples), samples.y.to_numpy()
    )[EFFECT_COLUMNS]
    actual = to_sorted_pandas(scan_calls(study, model), "variant_key")[EFFECT_COLUMNS]
    np.testing.assert_allclose(
        actual * [samples.y.std(), samples.y.std(), 1], expected, 1e-6
    )


def test_fits_high_cardinality_covariate(spark):
    samples = make_samples_on_plates(30_000, 5000)
    df = spark.createDataFrame(
        to_table(**{name: samples[name].to_numpy() for name in samples})
    )
    fit = regression.fit_linear(df, "y", COVARIATES)
    assert (fit.coding.groups, fit.rotation.shape[1]) == (5000, 3)

    # Only the least-squares fit has residuals orthogonal to every column of the design matrix.
    residuals = to_sorted_pandas(fit.applied_to(df), "slot").residual
    for name in ("plate", "sex"):
        np.testing.assert_allclose(residuals.groupby(samples[name]).sum(), 0, atol=1e-5)
    assert residuals @ samples.age == pytest.approx(0, abs=1e-3)


@pytest.mark.parametrize("binary", [False, True])
@pytest.mark.parametrize("covariates", [(), ("age",), COVARIATES])
def test_empty_input_reports_too_few_samples(spark, covariates, binary):
    empty_df = spark.createDataFrame(make_samples_on_plates(9, 2)).where("slot < 0")
    model = Design(empty_df, Formula("y", covariates, binary)).fit()
    assert model.obstacle == "fewer_than_100_samples"
    assert model.unexplained(np.empty((2, 0))).shape == (2, 0)
