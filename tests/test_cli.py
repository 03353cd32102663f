"""End-to-end tests for the CLI jobs, using only file inputs and outputs."""

import pytest

from genoloom.cli import main
from genoloom.sources.results import read_table
from tests.compare import read_lines


@pytest.fixture
def run(spark, tmp_path):
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


def test_jobs_read_shards_from_upstream_jobs(spark, made_up_dir, tmp_path, run):
    table_args = f"--tables {made_up_dir}"
    shard_args = "--shard-records 100"
    assert run(f"qc {table_args} {shard_args} --out @qc") == 0
    assert (tmp_path / "qc/clean/chr22.0001.bed").exists()
    table_args += " --chromosomes 22"
    assert (
        run(f"phase {table_args} --bed @qc/clean --phasing-rounds 2 --out @phase") == 0
    )
    assert (
        run(f"impute {table_args} --phased @phase/haplotypes {shard_args} --out @imp")
        == 0
    )
    assert (
        run(
            f"release {table_args} --bed @qc/clean --bgen-shards @imp/bgen --out @release"
        )
        == 0
    )

    (tmp_path / "ranges.txt").write_text("22:1-2000000\nnonsense\n")
    assert (
        run("lookup --release @release --ranges @ranges.txt --margin 0 --out @look")
        == 0
    )
    positions = [
        int(line.split()[3])
        for line in read_lines(tmp_path / "release/summary/chr22.txt.gz")[1:]
    ]
    sites = read_table(spark, f"{tmp_path}/look/sites")
    assert sites.count() == sum(position <= 2_000_000 for position in positions) > 0
    assert [row.r2 for row in sites.where("is_lead").collect()] == [pytest.approx(1)]


def test_convert_vcf_to_gen(tmp_path, run):
    records = [
        "#CHROM POS ID REF ALT FILTER FORMAT a b",
        "1 5 x A C . GT 0/1 .",
        "2 6 y A C . GT 1/1 0/0",
    ]
    (tmp_path / "calls.vcf").write_text("\n".join(records).replace(" ", "\t"))
    (tmp_path / "skip.txt").write_text("a\n")
    assert (
        run(
            "convert --vcf @calls.vcf --chromosome 1 --exclude @skip.txt "
            "--absent-as-hom-ref --out @gen"
        )
        == 0
    )
    assert read_lines(tmp_path / "gen/calls.gen.gz") == ["1 x 5 A C 1 0 0"]
    (tmp_path / "ranges.txt").write_text("chr2:1-9\n")
    assert (
        run("convert --vcf @calls.vcf --ranges @ranges.txt --index @index --out @gen")
        == 0
    )
    assert read_lines(tmp_path / "gen/calls.gen.gz") == ["2 y 6 A C 0 0 1 1 0 0"]
    assert run("convert --vcf @calls.vcf --index @index --out @gen") == 0
    assert len(read_lines(tmp_path / "gen/calls.gen.gz")) == 2


def test_runs_builtin_query_by_name(spark, made_up_dir, tmp_path, run):
    assert run(f"query samples.sex_check --tables {made_up_dir} --out @sex") == 0
    problems = read_table(spark, f"{tmp_path}/sex/result").where("status = 'PROBLEM'")
    assert problems.count() == len(read_lines(tmp_path / "sex/sex.txt")) - 1
    with pytest.raises(SystemExit):
        run("query samples.shoe_size --out @sex")


def test_reports_missing_input(run, capsys):
    assert run("qc --out @qc") == 1
    assert "--bed or --tables" in capsys.readouterr().err
