"""Tests for relatedness, PCA and population assignment of study samples."""

import re

import numpy as np
import pandas as pd
import pytest

from genoloom.errors import InputError
from genoloom.operators import matrix
from genoloom.queries import samples
from genoloom.sources.datasets import read_study
from genoloom.sources.results import read_table
from tests.compare import (
    to_sorted_pandas,
    assert_eigenpairs,
    assert_rows_equal,
    read_lines,
)
from tests.naive import NaiveReference, sharing


def all_pairs(naive):
    return naive.sharing(naive.variants, np.ones(len(naive.samples), bool))


def with_sample_keys(pairs, naive):
    keys = naive.samples.sample_key.to_numpy()
    return pairs.assign(a=keys[pairs.a], b=keys[pairs.b]).rename(
        columns={"a": "key_a", "b": "key_b"}
    )


def test_pairwise_ibd_matches_reference(spark, data_dir, naive):
    assert_rows_equal(
        samples.ibd_pairs(spark, data_dir), with_sample_keys(all_pairs(naive), naive)
    )


def test_removes_related_sample_with_higher_missingness(
    spark, data_dir, naive, tmp_path
):
    f_miss = np.isnan(naive.calls).mean(axis=0)
    related = all_pairs(naive).query("pi_hat > 0.1875")
    removal_counts = pd.Series(
        np.where(f_miss[related.a] >= f_miss[related.b], related.a, related.b)
    ).value_counts()
    removed = naive.samples.assign(f_miss=f_miss, n_lost=removal_counts).loc[
        removal_counts.index
    ]
    expected = removed[["sample_key", "fid", "iid", "f_miss", "n_lost"]]
    assert_rows_equal(samples.related_removal(spark, data_dir, str(tmp_path)), expected)
    header, *lines = read_lines(tmp_path / "related.txt")
    assert header == "FID\tIID" and len(lines) == len(removed)


def test_joint_principal_components_are_eigenvectors(spark, data_dir, naive, tmp_path):
    scores = to_sorted_pandas(
        samples.panel_pca(spark, data_dir, str(tmp_path)), "item_key", "component"
    )
    scores = pd.concat(
        [scores[scores.origin == origin] for origin in ("study", "panel")]
    )
    assert_eigenpairs(scores, naive.joint_relationships, tolerance=1e-8)

    labels = pd.Series(
        [None] * len(naive.samples) + list(naive.panel_samples.known)
    ).fillna("Sample")
    pc1 = scores.query("component == 1")
    assert list(pc1.label) == list(labels)
    assert list(pc1.label_size) == list(labels.map(labels.value_counts()))
    assert read_table(spark, f"{tmp_path}/scatter").count() == len(labels)


def test_predicts_population_of_held_out_panel_samples(spark, larger_dir):
    assigned = to_sorted_pandas(
        samples.ancestry_assignment(spark, larger_dir), "origin", "item_key"
    )
    labelled = assigned.dropna(subset="known")
    assert (labelled.predicted == labelled.known).mean() >= 0.9
    assert set(assigned.predicted) <= set(labelled.known)
    assert assigned.confidence.between(0, 1).all()


def test_panel_merge_excludes_conflicting_variants(spark, made_up_dir, tmp_path):
    conflicts = samples.panel_merge(spark, made_up_dir, str(tmp_path)).where(
        "status = 'conflict'"
    )
    merged = read_study(spark, f"{tmp_path}/genotypes")
    assert read_table(spark, f"{tmp_path}/conflicts").count() == conflicts.count() > 0
    assert merged.variants.join(conflicts, "variant_key").isEmpty()
    with pytest.raises(InputError, match="in the panel"):
        samples.panel_merge(spark, made_up_dir, strict=True)
