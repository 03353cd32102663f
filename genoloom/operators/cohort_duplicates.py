"""Duplicate enrolment detection, using locality-sensitive hashing (LSH) to avoid a cross join."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoloom.functions.batches import batch_udf, to_list_array
from genoloom.functions.calls import MISSING, to_call_matrix
from genoloom.operators.cohort_qc import People
from genoloom.operators.graph import components
from genoloom.operators.keyed import build_lookup_table
from genoloom.operators.profiles import (
    Kinship,
    blocks_for,
    compare_in_pools,
    find_profiles,
)
from genoloom.settings import Cutoffs

MIN_CONCORDANCE = 0.99

# Upper bound on the miss rate for pairs with the maximum allowed discordance and missingness.
FALSE_NEGATIVE_RATE = 1e-4

_MAX_BAND_LENGTH = 56
_RANDOM_COLLISIONS_PER_BAND = 1e-5


def find_duplicate_pairs(
    people: People, max_missing: float = Cutoffs.mind
) -> DataFrame:
    """Return ``id_a < id_b, n_compared, n_equal`` for highly concordant, well-called people.

    Each profile is hashed on many random bands of markers. Duplicates almost always match on a
    whole band, and other pairs almost never do. Profiles connected by any band form a pool, and
    exact comparison runs only within pools, so the cost is close to linear.
    """
    people = people.well_called(max_missing)
    all_markers = np.ones(people.markers, bool)

    def is_duplicate(
        ibs0: np.ndarray, ibs1: np.ndarray, ibs2: np.ndarray
    ) -> np.ndarray:
        return (
            ibs2.astype(np.float64) / np.maximum(ibs0 + ibs1 + ibs2, 1)
            >= MIN_CONCORDANCE
        )

    members, profiles = find_profiles(people, all_markers)
    pools = components(_band_collisions(profiles, people, max_missing)).toDF(
        "profile", "pool"
    )
    block_counts = build_lookup_table(
        pools, ["pool"], blocks_for(F.count("*")).alias("blocks")
    )
    pooled = profiles.join(pools.join(block_counts, "pool"), "profile")
    pairs = Kinship(
        members, compare_in_pools(pooled, people.markers, all_markers, is_duplicate)
    ).pairs()
    return pairs.selectExpr(
        "id_a", "id_b", "ibs0 + ibs1 + ibs2 as n_compared", "ibs2 as n_equal"
    )


def _sample_lsh_bands(people: People, max_missing: float) -> np.ndarray:
    """Sample the marker indices of the LSH bands, one row per band.

    Bands are long enough that unrelated people differ, and numerous enough that duplicates match on
    at least one. Markers are weighted by how often unrelated people differ at them, so rare
    variants don't use up the band length.
    """
    genotype_freqs = people.counts[:MISSING] / np.maximum(
        people.counts[:MISSING].sum(axis=0), 1
    )
    mismatch_probs = (genotype_freqs * (1 - genotype_freqs)).sum(axis=0) + np.finfo(
        float
    ).eps
    weights = mismatch_probs / mismatch_probs.sum()
    random_match_prob = np.clip(1 - weights @ mismatch_probs, 1 / 3, 0.99)
    band_length = math.log(
        _RANDOM_COLLISIONS_PER_BAND / max(people.size, 1), random_match_prob
    )
    band_length = min(math.ceil(band_length), _MAX_BAND_LENGTH)
    band_match_prob = (MIN_CONCORDANCE * (1 - 2 * max_missing)) ** band_length
    n_bands = math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log1p(-band_match_prob))
    return np.random.default_rng(0).choice(
        people.markers, (n_bands, band_length), p=weights
    )


def _band_collisions(
    profiles: DataFrame, people: People, max_missing: float
) -> DataFrame:
    """Return edges ``a, b`` from each bucket's lowest profile to its others, not for all pairs."""
    n_markers = people.markers
    bands = _sample_lsh_bands(people, max_missing)
    coefficients = np.random.default_rng(1).integers(1 << 63, size=bands.shape)

    def hash_bands(column: pa.Array) -> pa.Array:
        calls = to_call_matrix(column, n_markers)[:, bands]
        hashes = np.einsum("pbm,bm->pb", calls + np.int64(1), coefficients)
        has_missing = (calls == MISSING).any(axis=2)
        return to_list_array(
            pa.array(hashes.ravel(), mask=has_missing.ravel()), len(column)
        )

    hashes = batch_udf(hash_bands, "array<bigint>", n_markers + bands.size)("calls")
    entries = (
        profiles.select("profile", F.explode(hashes).alias("bucket"))
        .dropna()
        .checkpoint()
    )
    buckets = build_lookup_table(
        entries, ["bucket"], F.expr("min(profile) as a"), F.expr("count(*) as n")
    )
    collisions = entries.join(buckets.where("n > 1"), "bucket").where("profile != a")
    return collisions.selectExpr("a", "profile as b").distinct()
