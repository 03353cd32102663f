"""Tests for table overwrites, merges, and recovery from interrupted writes."""

import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from genoloom.errors import InputError
from genoloom.operators.probabilities import is_malformed
from genoloom.plans.deliveries import ProbabilityStore
from genoloom.sources.parts import PartStore
from genoloom.sources.results import read_table, write_table
from genoloom.sources.tables import Tables
from tests.compare import to_sorted_pandas, assert_rows_equal
from tests.naive import NaiveReference


def test_interrupted_write_preserves_previous_table(spark, tmp_path, stop_at_commit):
    store = PartStore(spark, str(tmp_path))
    store.write(spark.range(5), 0)
    with stop_at_commit():
        store.write(spark.range(7), 1)
    assert store.read().count() == store.read_last().count() == 5
    store.keep_only(store.complete)
    assert spark.read.parquet(str(tmp_path)).count() == 5


def test_rerun_overwrites_only_its_own_output(spark, tmp_path):
    def make_df(n_rows, id_expr="id"):
        return spark.range(n_rows).selectExpr(f"{id_expr} as id", "int(id % 3) as chr")

    output_dir = str(tmp_path)
    write_table(make_df(9), output_dir, ["chr"])
    write_table(make_df(2), output_dir, ["chr"])
    with pytest.raises(Exception, match="stopped on purpose"):
        write_table(
            make_df(1, "bigint(raise_error('stopped on purpose'))"), output_dir, ["chr"]
        )
    assert_rows_equal(spark.read.parquet(output_dir), make_df(2))
    write_table(make_df(0), output_dir, ["chr"])
    assert_rows_equal(read_table(spark, output_dir), make_df(0))

    (tmp_path / "notes.txt").write_text("someone else's file")
    write_table(make_df(1), output_dir)
    assert (tmp_path / "notes.txt").exists()
    make_df(3).write.parquet(f"{output_dir}/theirs")
    with pytest.raises(InputError, match="something else"):
        write_table(make_df(1), f"{output_dir}/theirs")
    write_table(make_df(1), output_dir)
    assert spark.read.parquet(f"{output_dir}/theirs").count() == 3


def test_merge_handles_out_of_order_deliveries_and_interrupted_commit(
    spark, made_up_dir, tmp_path, stop_at_commit
):
    tables = Tables(spark, made_up_dir)
    naive = NaiveReference.of(made_up_dir)
    store = ProbabilityStore(tables.samples, str(tmp_path))
    records = tables.imputed.records
    store.merge(records.where("day(written_at) > 29"))
    with stop_at_commit():
        store.merge(records)
    for delivery_filter in ("site_key % 2 = 0", "true", "day(written_at) <= 29"):
        store.merge(records.where(delivery_filter))

    version_counts = (
        to_sorted_pandas(records, "site_key").groupby("site_key").written_at.nunique()
    )
    expected = naive.records[["site_key", "chr", "pos", "chunk", "written_at"]].assign(
        n_versions=version_counts.to_numpy(),
        n_filled=(naive.triples.sum(axis=2) > 0).sum(axis=1),
        dosage_sum=(naive.triples @ [0, 1, 2]).sum(axis=1),
    )
    assert_rows_equal(store.inventory(), expected)
    malformed_df = records.where(is_malformed(len(tables.samples))).select(
        "site_key", "written_at", "chunk"
    )
    assert_rows_equal(store.broken_records(), malformed_df.distinct())


def test_compaction_keeps_malformed_report_and_drops_superseded_probabilities(
    spark, made_up_dir, tmp_path
):
    tables = Tables(spark, made_up_dir)
    store = ProbabilityStore(tables.samples, f"{tmp_path}/old")
    record = tables.imputed.records.limit(1)
    record = record.withColumn("probs", F.slice("probs", 1, 2)).checkpoint()
    versions = [
        record.withColumn("written_at", F.timestamp_seconds(F.lit(n))) for n in range(3)
    ]
    for version in versions:
        store.merge(version)
    compacted_store = store.condensed_into(f"{tmp_path}/new")
    assert len(PartStore(spark, f"{tmp_path}/new").complete) == 1
    compacted_store.merge(versions[0])
    assert compacted_store.broken_records().dropna().count() == 3
    assert compacted_store.imputed().records.where("probs is not null").count() == 1
    assert_rows_equal(compacted_store.inventory(), store.inventory())
