"""Tests for the physical plan properties that scalability depends on."""

import re
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from genoloom import model
from genoloom.errors import InputError
from genoloom.operators import keyed
from genoloom.operators.ordering import (
    RunningAggregate,
    number_rows,
    with_running_aggregates,
)
from genoloom.queries import (
    association,
    samples,
    variants,
)
from genoloom.sources.datasets import read_study, write_study
from genoloom.sources.tables import Tables
from tests.compare import to_sorted_pandas, assert_rows_equal

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def configured(spark, settings):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_variant_statistics_use_one_arrow_eval_and_no_shuffle(
    spark, made_up_dir, plan_of
):
    plan = plan_of(variants.hwe_exact(spark, made_up_dir).where("p_value < 0.01"))
    assert "Exchange" not in plan
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE)) == 1
    assert "struct<variant_key:bigint,chrom:string,calls:array<tinyint>>" in plan


@pytest.mark.parametrize("query", [association.score_test, samples.sample_missingness])
def test_genotype_columns_are_not_shuffled(spark, made_up_dir, plan_of, query):
    exchanges = re.findall(r"\) Exchange\nInput.*", plan_of(query(spark, made_up_dir)))
    assert exchanges and not re.search(r"probs#|calls#", "".join(exchanges))


def test_latest_per_key_deduplicates_before_shuffle(spark, plan_of):
    plan = plan_of(
        keyed.latest_per_key(
            spark.range(9).selectExpr("id % 2 as key", "id"), ["key"], "id"
        )
    )
    assert re.search(r"row_number\(\), 1, Partial\s+\(\d+\) Exchange", plan)


def test_lookup_join_splits_skewed_partition(spark, plan_of):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(0, 90_000, 1, 8).selectExpr("if(id % 9 > 0, 0, id) as key", "id")
    with configured(spark, NO_BROADCASTS | skew_conf):
        joined_df = df.join(keyed.build_lookup_table(df, ["key"], F.min("id")), "key")
        assert len(joined_df.collect()) == 90_000
        assert "skew=true" in plan_of(joined_df)


def test_ranking_distributes_tied_values_across_partitions(spark):
    df = spark.range(8000).selectExpr(
        "int(id % 2) as chr", "if(id < 6000, 0, id) as pos", "id"
    )
    ranked_df = number_rows(df, ["pos", "id"], "rank", within="chr").rows
    actual = to_sorted_pandas(
        ranked_df.withColumn("task", F.spark_partition_id()), "id"
    )
    assert list(actual["rank"]) == list(actual.id // 2 + 1)
    assert actual.task.value_counts().max() < 2000


def test_running_aggregates_span_partitions(spark):
    sparse_expr = "if(id % 700 = 0, id, null)"
    aggregates = {
        "before": RunningAggregate("sum", "id"),
        "next": RunningAggregate("min", sparse_expr, after=True),
    }
    ids = range(1000)
    expected = {
        "id": ids,
        "before": [sum(range(i)) for i in ids],
        "next": [700 if i < 700 else None for i in ids],
    }
    assert_rows_equal(
        with_running_aggregates(spark.range(1000), ["id"], **aggregates), expected
    )


def test_rejects_sample_count_above_limit(spark, made_up_dir, monkeypatch):
    monkeypatch.setattr(model, "MAX_SAMPLES", 100)
    with pytest.raises(InputError, match="more than 100 samples"):
        variants.hwe_exact(spark, made_up_dir)


def test_chromosome_filter_prunes_stored_partitions(
    spark, made_up_dir, tmp_path, plan_of
):
    write_study(Tables(spark, made_up_dir).study, str(tmp_path))
    plan = plan_of(read_study(spark, str(tmp_path)).where("chr = 22").variants)
    assert re.search(r"PartitionFilters: .*= 22", plan)


def test_chromosome_filter_is_pushed_down_to_raw_scan(spark, made_up_dir, plan_of):
    chr_x_df = Tables(spark, made_up_dir, [23]).variants
    full_df = Tables(spark, made_up_dir).variants
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(chrom", plan_of(chr_x_df))
    assert chr_x_df.count() == full_df.where("chr = 23").count() > 0
