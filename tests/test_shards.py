"""Tests for sharded releases and region lookups."""

import os
import shutil

import numpy as np
import pandas as pd
import pytest

from genoloom.errors import InputError
from genoloom.plans.release_job import Release, run_lookup, run_release
from genoloom.queries import exports, exports_sql
from genoloom.sources import files
from genoloom.sources.results import read_table
from genoloom.sources.tables import Tables
from tests import naive as brute
from tests.compare import to_sorted_pandas, assert_rows_equal, run_sql

RANGE_SCHEMA = "chr int, range_start bigint, range_end bigint"


@pytest.fixture(scope="module")
def published(spark, data_dir, tmp_path_factory):
    release_dir = tmp_path_factory.mktemp("release")
    return release_dir, to_sorted_pandas(
        exports.sharded_release(spark, data_dir, str(release_dir)), "chr", "record_no"
    )


@pytest.fixture
def release(spark, published, tmp_path):
    return Release(spark, str(shutil.copytree(published[0], tmp_path / "a copy")))


def expected_stored_records(naive):
    """Return records in genomic order with their p-values, and dosages at 16-bit precision."""
    probs = np.rint(naive.triples * 32768) / 32768
    dosages = np.where(probs.sum(axis=2) > 0, probs[..., 1] + 2 * probs[..., 2], np.nan)
    records = naive.records.assign(
        row=range(len(dosages)), p_value=naive.scan().p_value.to_numpy()
    )
    in_window = records.chr.between(1, 22) & records.pos.between(
        1, records.chr.map(naive.sizes)
    )
    return (
        records.assign(tested=in_window).sort_values(["chr", "pos", "site_key"]),
        dosages,
    )


def test_records_round_trip_through_chromosome_shards(published, data_dir, naive):
    records, _ = expected_stored_records(naive)
    actual = published[1]
    tested = records[records.tested].fillna({"rsid": "NA"})
    expected_records = run_sql(exports_sql.RELEASED_RECORDS, data_dir)
    assert_rows_equal(
        actual.query("kind != 'summary'").drop(columns="p_value"), expected_records
    )
    columns = ["chr", "record_no", "pos", "rsid", "p_value"]
    sanitised = tested.assign(rsid=tested.rsid.str.replace(" ", "_"))
    expected_summary = sanitised.assign(record_no=tested.groupby("chr").cumcount() + 1)
    assert_rows_equal(
        actual.query("kind == 'summary'")[columns], expected_summary[columns]
    )


def test_missing_shard_or_sample_mismatch_raises_only_when_read(release):
    for name in ("bed/chr2.fam", "bgen/chr2.sample"):
        with open(f"{release.folder}/{name}", "a") as sample_file:
            sample_file.write("a b 0 0 0 -9\n")
    os.remove(f"{release.folder}/summary/chr2.txt.gz")
    for read, expected_error in zip(
        (release.genotypes, release.probabilities, release.summary),
        ("differ", "differ", "absent"),
    ):
        with pytest.raises(InputError, match=expected_error):
            read()
    assert release.genotypes([1]).variants.select("chr").distinct().collect() == [(1,)]
    assert (
        release.probabilities([99]).records.count()
        == release.summary([99]).count()
        == 0
    )


def test_size_limited_shards_overwrite_existing_without_copying(
    spark, data_dir, published, release, monkeypatch
):
    monkeypatch.setattr(
        files, "_assemble", lambda *_: pytest.fail("a shard was put together")
    )
    tables = Tables(spark, data_dir)
    sources = tables.study, tables.imputed, tables.phenotypes, tables.genome
    expected = published[1].query("chr in (1, 2)")
    max_records = len(expected) // 20 + 1
    run_release(*sources, release.folder, [1, 2], max_records=max_records)
    dfs_by_kind = {
        "bed": release.genotypes().variants.selectExpr(
            "variant_key as key", "pos", "record_no"
        ),
        "bgen": release.probabilities().records.selectExpr(
            "site_key as key", "pos", "record_no"
        ),
        "summary": release.summary().selectExpr(
            "index as key", "position as pos", "record_no"
        ),
    }
    for kind, df in dfs_by_kind.items():
        actual = to_sorted_pandas(df, "key")
        assert actual.pos.tolist() == expected.pos[expected.kind == kind].tolist()
        assert actual.record_no.max() <= max_records
        names = [
            name
            for name in os.listdir(f"{release.folder}/{kind}")
            if name.startswith("chr")
        ]
        assert all(name.startswith(("chr1.0", "chr2.0")) for name in names)


def expected_region_rows(records, dosages, chromosome, start, end, margin):
    in_region = (records.chr == chromosome) & records.pos.between(
        start - margin, end + margin
    )
    sites = records[records.tested & in_region]
    tested = sites.dropna(subset="p_value")
    lead = (
        tested.row.iloc[np.argmin(brute.round_to_six_digits(tested.p_value))]
        if len(tested)
        else None
    )
    for site_no, site in enumerate(sites.itertuples(), 1):
        pairs = pd.DataFrame(
            dosages[[site.row, lead]].T if len(tested) else []
        ).dropna()
        r2 = (
            pairs.corr().iloc[0, 1] ** 2
            if len(pairs) and pairs.nunique().min() > 1
            else None
        )
        yield chromosome, start, end, site_no, site.pos, site.p_value, site.row == lead, r2


def test_region_lookup_matches_brute_force(spark, data_dir, naive, release, tmp_path):
    lines = Tables(spark, data_dir).variant_list("ranges")
    margin = 2 * 10**9 // len(naive.records)
    actual = run_lookup(release, lines, str(tmp_path), margin).drop("rsid")
    ranges = run_sql(exports_sql.RANGE_EXTRACT, data_dir).to_pandas().iloc[:, :3]
    stored = expected_stored_records(naive)
    regions = [
        list(expected_region_rows(*stored, *region, margin))
        for region in ranges.itertuples(False)
    ]
    expected = pd.DataFrame(
        [row for rows in regions for row in rows], columns=actual.columns
    )
    assert expected.r2.between(0.001, 0.999).any()
    assert_rows_equal(actual, expected)
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/empty"), ranges[[not rows for rows in regions]]
    )
    assert read_table(spark, f"{tmp_path}/quarantine").count() > 0
