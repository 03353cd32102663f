"""Tests for decoding packed genotype probabilities."""

import tracemalloc

import numpy as np

from genoloom.functions.batches import to_binary_array
from genoloom.functions.triples import to_probability_matrices


def test_packed_triples_are_validated_and_subset_before_upcasting():
    triples = np.random.default_rng(0).integers(1001, size=(500, 300, 3)).astype("<u2")
    triples[7, 4, 1] = 1001
    column = to_binary_array(triples)
    sample_indices = np.arange(0, 300, 2)
    tracemalloc.start()
    matrices = to_probability_matrices(column, 300, sample_indices)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    triples[7, 4] = 0
    np.testing.assert_array_equal(
        matrices, triples[:, sample_indices].transpose(2, 0, 1) / 1000
    )
    assert peak_bytes < 2 * matrices.nbytes
