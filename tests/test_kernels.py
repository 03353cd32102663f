"""Test array kernels against naive reference implementations."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from genoloom.functions.distributions import MIN_P_VALUE, chi_square_sf
from genoloom.operators.graph import local_connected_components


def test_chi_square_sf_is_accurate_over_full_range():
    statistics = np.r_[
        np.geomspace(1e-30, 1e4, 2000), np.linspace(0, 100, 2001), np.inf
    ]
    expected = [max(math.erfc(math.sqrt(chi2 / 2)), MIN_P_VALUE) for chi2 in statistics]
    np.testing.assert_allclose(chi_square_sf(statistics), expected, rtol=1e-12)
    np.testing.assert_array_equal(
        chi_square_sf(np.array([0, -1, np.nan])), [1, np.nan, np.nan]
    )


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_component_label_is_minimum_node_id(edges):
    expected = np.arange(30)
    for a, b in edges:
        low, high = sorted(expected[[a, b]])
        expected[expected == high] = low
    assert (
        local_connected_components(30, *np.array(edges, int).reshape(-1, 2).T)
        == expected
    ).all()


def test_long_shuffled_path_is_single_component():
    nodes = np.random.default_rng(0).permutation(200_000)
    assert not local_connected_components(len(nodes), nodes[:-1], nodes[1:]).any()
