"""Tests for jobs that take files or cohort phenotypes as input."""

import numpy as np
import pytest
from genoloom.plans.cohort_jobs import run_cohort_association
from genoloom.sources.tables import Tables
from tests.compare import to_sorted_pandas
from tests.naive import NaiveReference


@pytest.fixture
def tables(spark, made_up_dir):
    return Tables(spark, made_up_dir)


def test_cohort_scan_ranks_causal_marker_first(tables, tmp_path):
    trait_expr = (
        "if(get(calls, 6) in (0, 1, 2), calls[6], 1) + pmod(person_id, 7) / 9d as trait"
    )
    phenotypes = tables.cohort.per_person("centre", "calls").selectExpr("*", trait_expr)
    results = run_cohort_association(
        tables.cohort, phenotypes, "trait", ["centre"], str(tmp_path)
    )
    assert to_sorted_pandas(results, "p_value").marker_no[0] == 7
