"""Tests for linkage disequilibrium (LD) and pruning, especially at block boundaries."""

import tracemalloc

import numpy as np
import pytest
from genoloom.queries import variants
from genoloom.settings import LdWindows
from tests import naive as brute
from tests.compare import assert_rows_equal, read_lines
from tests.made_up import make_study_rows, write_tables


def expected_pruning(naive, windows=LdWindows()):
    founder_calls = naive.calls[:, naive.samples.founder]
    pruned_by = brute.prune(naive.variants, founder_calls, windows.size, windows.step)
    keys = naive.variants.variant_key
    rows = naive.variants.query("chr > 0").index
    return {
        "variant_key": keys[rows],
        "kept": [row in pruned_by and pruned_by[row] is None for row in rows],
        "dropped_for": [keys.get(pruned_by.get(row)) for row in rows],
    }


def test_ld_pruning_matches_greedy_reference(spark, data_dir, naive, tmp_path):
    expected = expected_pruning(naive)
    assert_rows_equal(variants.ld_prune(spark, data_dir, str(tmp_path)), expected)
    assert len(read_lines(tmp_path / "prune.in")) == expected["kept"].count(True)
    assert len(read_lines(tmp_path / "prune.out")) == expected["kept"].count(False)


def test_ld_pairs_excludes_r2_equal_to_threshold(spark, tmp_path):
    calls = np.array([[1, 1, 1, 0, 0, 0], [1, 0, 0, 0, 0, 0]])
    tables_dir = write_tables(tmp_path, **make_study_rows(calls))
    assert variants.ld_pairs(spark, tables_dir).isEmpty()
    assert variants.ld_pairs(
        spark, tables_dir, LdWindows(max_r2=0.19)
    ).first().r2 == pytest.approx(0.2)
