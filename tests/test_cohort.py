"""Tests for cohort kinship, population structure and kernel density estimation."""

import numpy as np
import pandas as pd
import pytest

from genoloom.functions.calls import calls_as_text
from genoloom.operators import graph
from genoloom.plans.cohort_jobs import run_cohort_association
from genoloom.queries import samples
from genoloom.sources.tables import Tables
from tests import naive as brute
from tests.compare import to_sorted_pandas, to_arrow_table, assert_rows_equal
from tests.made_up import make_study_rows, write_tables


def related(naive):
    polymorphic = naive.scans[brute.maf(naive.scans) > 0]
    return brute.sharing(polymorphic, brute.allele_frequency(polymorphic)).query(
        "pi_hat > 0.1875"
    )


def relatives(naive):
    pairs = related(naive)
    adjacency = np.zeros((len(naive.people),) * 2, bool)
    adjacency[pairs.a, pairs.b] = adjacency[pairs.b, pairs.a] = True
    return adjacency


def with_sample_ids(pairs, naive, *columns):
    ids = naive.people.person_id.to_numpy()
    return pairs.assign(id_a=ids[pairs.a], id_b=ids[pairs.b])[
        ["id_a", "id_b", *columns]
    ]


def duplicates(naive):
    calls = np.where(np.isnan(naive.scans).mean(axis=0) <= 0.03, naive.scans, np.nan)
    pairs = brute.sharing(calls, np.array([0.5])).eval(
        "n_compared = ibs0 + ibs1 + ibs2\nn_equal = ibs2"
    )
    return with_sample_ids(
        pairs.query("0 < 99 * n_compared <= 100 * n_equal"),
        naive,
        "n_compared",
        "n_equal",
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path_edges = (
        spark.range(900).where("id % 300 != 299").selectExpr("id as a", "id + 1 as b")
    )
    star_edges = spark.range(900, 1200).selectExpr("1000L as a", "id as b")
    labels = to_sorted_pandas(graph.components(path_edges.union(star_edges)), "node")
    assert list(labels.node) == list(range(1200))
    assert list(pd.factorize(labels.component)[0]) == list(labels.node // 300)


def test_greedy_removals_propagate_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_TASK", 40)
    edges = spark.range(99).selectExpr(
        "id as winner", "id + 1 as loser", "id as winner_rank", "id + 1 as loser_rank"
    )
    assert_rows_equal(
        graph.find_greedy_removals(edges),
        {"loser": range(1, 100, 2), "dropped_for": range(0, 99, 2)},
    )


def exact_density(points):
    precision = np.linalg.inv(np.cov(points.T) * len(points) ** (-1 / 3))
    diffs = points[:, None] - points
    kernel = np.exp(-np.einsum("ijk,kl,ijl->ij", diffs, precision, diffs) / 2)
    return kernel.mean(axis=1) * np.sqrt(np.linalg.det(precision)) / (2 * np.pi)


def test_sample_density_matches_exact_kde(spark, data_dir, naive):
    rows = to_sorted_pandas(
        samples.missingness_vs_heterozygosity(spark, data_dir), "sample_key"
    )
    autosomal = naive.calls[naive.variants.chr.between(1, 22)]
    np.testing.assert_allclose(rows.f_miss, np.isnan(naive.calls).mean(axis=0))
    np.testing.assert_allclose(
        rows.het_rate, brute.homozygosity(autosomal, naive.samples.founder).rate
    )
    points = rows.query("f_miss > 0")
    expected = exact_density(points[["log_f_miss", "het_rate"]].to_numpy())
    np.testing.assert_allclose(points.density, expected, 0.02)


def cluster_purity(rows):
    return (
        rows.groupby(["cluster_id", "known"]).size().groupby("cluster_id").max().sum()
        / rows.known.count()
    )


def test_cohort_scan_matches_reference_score_test(spark, larger_dir, tmp_path):
    naive = brute.NaiveReference.of(larger_dir)
    rng = np.random.default_rng(6)
    people = naive.people[["person_id", "ancestry"]].iloc[1:]
    people = people.assign(
        age=rng.normal(50, 9, len(people)), y=rng.normal(size=len(people))
    )
    people = people.assign(twice=2 * people.age, y=people.y.mask(people.index == 1))
    phenotypes = spark.createDataFrame(to_arrow_table(people))
    cohort = Tables(spark, larger_dir).cohort
    covariates = ["age", "twice", "ancestry"]
    actual = run_cohort_association(cohort, phenotypes, "y", covariates, str(tmp_path))

    exclusions = dict(spark.read.parquet(f"{tmp_path}/left_out").collect())
    assert {"no phenotype line", "no y", "mind"} <= set(exclusions.values())
    analysed = people[~people.person_id.isin(exclusions)]
    rows = to_sorted_pandas(actual, "marker_no")
    design = np.column_stack(
        [pd.get_dummies(analysed.ancestry, dummy_na=True), analysed.age]
    )
    calls = naive.scans[rows.marker_no - 1][:, analysed.index]
    expected = brute.score_test(
        brute.calls_to_probabilities(calls), design, analysed.y.to_numpy()
    )
    effect_columns = ["beta", "se", "p_value"]
    assert rows.p_value.notna().mean() > 0.9
    np.testing.assert_allclose(
        rows[effect_columns], expected[effect_columns], rtol=1e-6
    )
    np.testing.assert_allclose(rows.a1_freq, brute.allele_frequency(calls))


def test_density_uses_only_heterozygosity_when_no_calls_are_missing(spark, tmp_path):
    calls = np.random.default_rng(7).binomial(2, 0.4, (200, 60))
    tables_dir = write_tables(tmp_path, **make_study_rows(calls))
    rates = (calls == 1).mean(axis=0)

    def exact_kde(points):
        bandwidth = rates.std(ddof=1) * len(rates) ** -0.2
        kernel = np.exp(-(((points[:, None] - rates) / bandwidth) ** 2) / 2)
        return kernel.mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)

    scatter = to_sorted_pandas(
        samples.missingness_vs_heterozygosity(spark, tables_dir), "sample_key"
    )
    np.testing.assert_allclose(scatter.density, exact_kde(rates), 0.02)
    grid = np.linspace(rates.min(), rates.max(), 100)
    curve = pd.DataFrame(
        {"point_no": range(1, 101), "het_rate": grid, "density": exact_kde(grid)}
    )
    expected = curve.assign(n_samples=60, nothing_missing=True)
    assert_rows_equal(samples.heterozygosity_distribution(spark, tables_dir), expected)
    zero_variance_dir = write_tables(
        tmp_path / "alike", **make_study_rows(np.ones((3, 4), int))
    )
    assert samples.heterozygosity_distribution(spark, zero_variance_dir).isEmpty()
