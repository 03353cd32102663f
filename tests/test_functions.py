"""Tests for numerical helpers and chromosome name parsing."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from genoloom.functions.calls import MISSING, to_call_matrix, flip_calls, pack_calls
from genoloom.functions.distributions import beta_interval
from genoloom.functions.equilibrium import hwe_exact_p_values
from genoloom.functions.genome import parse_chromosome
from genoloom.operators.windows import Genome
from tests.naive import equilibrium_p

DETERMINISTIC_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@DETERMINISTIC_SETTINGS
@given(
    st.lists(st.lists(st.none() | st.integers(-3, 5), max_size=12), max_size=5),
    st.integers(0, 10),
)
def test_call_packing_round_trip(rows, width):
    padded = [(row + [None] * width)[:width] for row in rows]
    expected = [
        [call if call in (0, 1, 2) else MISSING for call in row] for row in padded
    ]
    calls = to_call_matrix(pa.array([[1], *rows], pa.list_(pa.int8()))[1:], width)
    assert calls.tolist() == expected
    assert to_call_matrix(pack_calls(calls)[1:], width).tolist() == expected[1:]
    flipped = [
        [call if call == MISSING else 2 - call for call in row] for row in expected
    ]
    assert flip_calls(calls, np.ones(len(rows), bool)).tolist() == flipped


@DETERMINISTIC_SETTINGS
@given(st.lists(st.tuples(*[st.integers(0, 300)] * 3), min_size=1, max_size=6))
def test_hwe_exact_matches_reference(counts):
    expected = [equilibrium_p(*genotype_counts) for genotype_counts in counts]
    np.testing.assert_allclose(
        hwe_exact_p_values(*np.array(counts).T), expected, rtol=1e-9
    )


@pytest.mark.parametrize(
    "counts",
    [(2500, 5000, 2500), (2900, 4200, 2900), (8000, 1990, 10), (5000, 0, 5000)],
)
def test_hwe_exact_matches_reference_for_large_samples(counts):
    assert hwe_exact_p_values(*np.array([counts]).T)[0] == pytest.approx(
        equilibrium_p(*counts), rel=1e-9, abs=0
    )


def test_hwe_exact_converges_to_chi_square():
    n, excess = 10**9, 30_000
    counts = np.array([[n // 4 + excess], [n // 2 - 2 * excess], [n // 4 + excess]])
    assert hwe_exact_p_values(*counts)[0] == pytest.approx(
        math.erfc(math.sqrt(8 * excess**2 / n)), rel=1e-3
    )


def test_beta_quantiles(spark):
    def expected_interval(a, b):
        if b == 1:
            return [q ** (1 / a) for q in (0.05, 0.95)]
        if a == 1:
            return [-math.expm1(math.log(q) / b) for q in (0.95, 0.05)]
        if a == b == 0.5:
            return [math.sin(math.pi * q / 2) ** 2 for q in (0.05, 0.95)]
        stddev = math.sqrt(a * b / (a + b) ** 3)
        return [
            a / (a + b) + z * stddev for z in (-1.6448536269514722, 1.6448536269514722)
        ]

    shapes = [
        (0.01, 1),
        (7.5, 1),
        (1, 0.01),
        (1, 10**7),
        (0.5, 0.5),
        (3 * 10**8, 10**9),
    ]
    df = spark.createDataFrame(
        [(float(a), float(b)) for a, b in [*shapes, (0, 5)]], "a double, b double"
    )
    *intervals, undefined = (
        df.select(beta_interval(F.col("a"), F.col("b"), 0.9).alias("band"))
        .select("band.*")
        .collect()
    )
    np.testing.assert_allclose(
        intervals, [expected_interval(*shape) for shape in shapes], rtol=1e-7
    )
    assert undefined == (None, None)


def test_parses_chromosome_names(spark):
    expected = {"7": 7, "07": 7, " Chr7\r": 7, "x": 23, "23": 23, "XY": 25, "chrMT": 26}
    expected |= dict.fromkeys(
        ["0", "27", "007", "M", "chr", "", "chr 7", "7.0", "٧"], 0
    )
    names_df = spark.createDataFrame([(name,) for name in expected], "chrom string")
    assert (
        dict(names_df.select("chrom", parse_chromosome("chrom")).collect()) == expected
    )


def test_windows_tile_each_chromosome(spark):
    labels = [
        row.label
        for row in Genome({20: 7, 21: 10_000_000, 22: 51_304_566})
        .frame(spark)
        .collect()
    ]
    assert labels[:3] == ["chr20-1-7", "chr21-1-5000000", "chr21-5000001-10000000"]
    assert (len(labels), labels[-1]) == (14, "chr22-50000001-51304566")
