"""Tests for the queries' side outputs, read back as a downstream consumer would read them."""

import shutil

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from genoloom.functions.calls import calls_as_text
from genoloom.queries import (
    association,
    sequencing,
    sequencing_sql,
    variants,
)
from tests.compare import to_sorted_pandas, assert_rows_equal, run_sql
from tests.naive import NaiveReference


@pytest.fixture
def run(spark, made_up_dir, tmp_path):
    return lambda query: query(spark, made_up_dir, str(tmp_path)).checkpoint()


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: spark.read.parquet(f"{tmp_path}/{name}")


def test_approx_distinct_sites_are_close_to_exact_count(spark, data_dir):
    approx = to_sorted_pandas(sequencing.vcf_distinct_sites(spark, data_dir), "chr")
    exact = (
        run_sql(sequencing_sql.EXACT_DISTINCT_SITES, data_dir)
        .sort_by("chr")
        .to_pandas()
    )
    assert_rows_equal(approx[["chr", "n_records"]], exact[["chr", "n_records"]])
    assert (
        (approx.n_sites - exact.n_sites).abs() <= (0.03 * exact.n_sites).clip(lower=1)
    ).all()


def test_writes_reject_counts_by_reason(made_up_dir, run, table):
    run(sequencing.vcf_to_gen)
    assert_rows_equal(
        table("rejects"), run_sql(sequencing_sql.VCF_REJECT_COUNTS, made_up_dir)
    )


def test_writes_records_by_variant_class(run, table):
    counts = run(sequencing.vcf_variant_classes).where("n_kept > 0")
    written_counts = table("records").groupBy("file_id", "mode").count()
    assert_rows_equal(
        written_counts, counts.selectExpr("file_id", "mode", "n_kept as count")
    )


def test_writes_removal_counts_and_input_size(made_up_dir, run, table):
    removal_counts = (
        run(variants.sequential_filters)
        .where("verdict != 'kept'")
        .groupBy("verdict")
        .count()
    )
    written_counts = (
        table("removals")
        .where("n_removed > 0")
        .selectExpr("verdict", "n_removed as count")
    )
    assert_rows_equal(written_counts, removal_counts)
    run(variants.duplicate_removal)
    assert sorted(table("input_size").first()) == sorted(
        NaiveReference.of(made_up_dir).calls.shape
    )


def test_writes_weights_and_results_partitioned_by_trait(tmp_path, run, table):
    fold_counts = (
        run(association.polygenic_scores)
        .selectExpr("fold", "n_sites as count")
        .distinct()
    )
    assert_rows_equal(
        table("weights").groupBy("fold").count(), fold_counts.where("count > 0")
    )
    results = run(association.multi_trait_scan)
    for trait in association.QUANTITATIVE_TRAITS:
        trait_results = results.where(results.trait == trait).drop("trait")
        assert_rows_equal(table(f"results/trait={trait}"), trait_results)
