"""Tests for PCA with the basis distributed across executors."""

import numpy as np
import pytest

from genoloom.functions.batches import to_table
from genoloom.functions.calls import pack_calls
from genoloom.model import SampleIndex, Study
from genoloom.queries import samples, variants
from tests import naive as brute
from tests.compare import to_sorted_pandas, assert_eigenpairs


def make_study(spark, calls):
    rows = to_table(
        variant_key=np.arange(len(calls)), calls=pack_calls(calls.astype(np.uint8))
    )
    return Study(
        spark.createDataFrame(rows),
        SampleIndex(spark, to_table(sample_key=np.arange(calls.shape[1]))),
    )


def test_study_pca_components_are_eigenvectors(spark, data_dir, naive):
    retained_keys = to_sorted_pandas(
        variants.ld_prune(spark, data_dir).where("kept"), "variant_key"
    ).variant_key
    variant_mask = naive.variants.variant_key.isin(
        retained_keys
    ) & naive.variants.chr.between(1, 22)
    z = brute.standardise_calls(naive.calls[variant_mask])
    scores = samples.study_pca(spark, data_dir, samples_per_strip=100)
    assert_eigenpairs(
        to_sorted_pandas(scores, "sample_key", "component"), z.T @ z / len(z), 1e-3
    )
