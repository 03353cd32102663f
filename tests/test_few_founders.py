"""Test small-sample corrections against exhaustive enumeration of founder allele draws."""

from itertools import permutations

import numpy as np
import pytest
from genoloom.functions.batches import to_table
from genoloom.functions.calls import MISSING, pack_calls
from genoloom.model import SampleIndex, Study
from genoloom.operators.sample_stats import inbreeding
from tests.compare import to_sorted_pandas

# The last sample is a non-founder.
CALLS = np.array(
    [[0, 1, 2, 1, 2], [1, MISSING, 0, 0, 1], [2, 2, 1, 1, MISSING]], np.uint8
)
ALLELES = [
    [call > n for call in row[:-1] if call != MISSING for n in (0, 1)] for row in CALLS
]


@pytest.fixture
def study(spark):
    parents = np.array(["0", "0", "0", "0", "someone"])
    samples = SampleIndex(
        spark, to_table(sample_key=np.arange(5), father=parents, mother=parents)
    )
    return Study(spark.createDataFrame(to_table(calls=pack_calls(CALLS))), samples)


def test_expected_homozygosity(study):
    hom_probs = [
        np.mean([a == b for a, b in permutations(alleles, 2)]) for alleles in ALLELES
    ]
    actual = to_sorted_pandas(inbreeding(study, small_sample=True), "sample_key")
    np.testing.assert_allclose(actual.e_hom, hom_probs @ (CALLS != MISSING))
