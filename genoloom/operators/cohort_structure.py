"""Principal components and ancestry clusters for a cohort with one row per person."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.functions.batches import batch_udf, lists_to_matrix, to_list_array, vector
from genoloom.functions.calls import to_call_matrix, is_polymorphic, standardise_calls
from genoloom.operators.cohort_qc import People
from genoloom.operators.pca import COMPONENTS, Spectrum, leading_spectrum
from genoloom.runtime import collect_bounded

NUM_CLUSTERS = 5

_INIT_ROUNDS = 3
_CANDIDATES_PER_CLUSTER = 8
_MAX_DEVIATIONS = 2
_NUM_RESTARTS = 20
_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 1e-3


def principal_components(
    people: People, n_components: int = COMPONENTS, tolerance: float = 0.02
) -> tuple[DataFrame, Spectrum]:
    """Return ``person_id, ancestry, scores`` and the eigenvalues of the relationship matrix.

    The person-by-person matrix is never materialised. Its eigenvectors are derived in one extra
    pass from the marker-space eigenvectors, whose dimension is fixed.
    """
    n_markers = people.markers
    frequencies = people.frequencies

    def standardise(calls: pa.Array) -> np.ndarray:
        return standardise_calls(to_call_matrix(calls, n_markers), frequencies)

    def project(calls: pa.Array) -> pa.Array:
        return to_list_array(
            pa.array((standardise(calls) @ loadings).ravel()), len(calls)
        )

    n_polymorphic = int(is_polymorphic(frequencies).sum())
    spectrum = leading_spectrum(
        people.rows, n_markers, standardise, n_components, tolerance
    ).scaled(n_polymorphic)
    loadings = spectrum.vectors / np.sqrt(spectrum.values * n_polymorphic)
    scores = batch_udf(project, "array<double>", n_markers)("calls")
    return (
        people.rows.select(
            "person_id", "ancestry", scores.alias("scores")
        ).checkpoint(),
        spectrum,
    )


def ancestry_clusters(people: People, n_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Assign each person a ``cluster_id`` (the cluster's lowest ``person_id``) and ``cluster_size``.

    Runs k-means|| on the leading components (Bahmani et al. 2012). One anchor person near each
    centre is pinned to it, so no cluster ends up empty.
    """
    points, n_dims = _pca_coordinates(people, 2 * n_clusters)
    ids, coords = _sample_candidate_centres(
        points, n_dims, _CANDIDATES_PER_CLUSTER * n_clusters
    )
    counts = points.groupBy(_assign_cluster(coords, ids).alias("candidate")).count()
    weights = collect_bounded(counts, len(ids), "candidates").sort_by("candidate")[
        "count"
    ]
    centres = _initialise_centres(coords, vector(weights), min(n_clusters, len(ids)))
    anchor_ids = ids[_select_anchors(coords, centres)]
    if n_dims:
        centres = _refine_centres(points, centres, anchor_ids)

    assigned = points.withColumn("cluster", _assign_cluster(centres, anchor_ids))
    labels = assigned.groupBy("cluster").agg(
        F.expr("min(person_id) as cluster_id"), F.expr("count(*) as cluster_size")
    )
    return assigned.join(F.broadcast(labels), "cluster").drop("cluster", "place")


def _pca_coordinates(people: People, n_components: int) -> tuple[DataFrame, int]:
    """Return each person's PCA coordinates as ``place``, and the number of dimensions.

    A large family gets its own component, on which its members are extreme outliers. Clipping the
    scores prevents the family from taking a cluster away from a population.
    """
    points, spectrum = principal_components(people, n_components, tolerance=0.1)
    limit = _MAX_DEVIATIONS / math.sqrt(max(people.size, 1))
    scale_expr = (
        f"(score, length) -> least(greatest(score, -{limit}d), {limit}d) * length"
    )
    coords_expr = f"zip_with(scores, {_double_array_sql(np.sqrt(spectrum.values))}, {scale_expr}) as place"
    return points.selectExpr("person_id", "ancestry", coords_expr), len(spectrum.values)


def _double_array_sql(values: np.ndarray) -> str:
    return f"cast(array({', '.join(f'{value}d' for value in values)}) as array<double>)"


def _squared_distances(coords: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squared_norms = (coords**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)
    return np.maximum(squared_norms - 2 * coords @ centres.T, 0)


def _sample_candidate_centres(
    points: DataFrame, n_dims: int, per_round: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample candidate ids and coordinates, weighted by squared distance to earlier candidates."""
    ids = np.empty(0, np.int64)
    coords = np.empty((0, n_dims))
    for round_no in range(_INIT_ROUNDS):
        uniform = (
            F.shiftrightunsigned(F.xxhash64("person_id", F.lit(round_no)), 12) + 0.5
        ) / 2**52
        remaining = points.where(~F.col("person_id").isin(ids.tolist())).select(
            "person_id", "place"
        )
        scored = remaining.withColumn(
            "speed", _min_squared_distance(coords) / -F.log(uniform)
        )
        top_scored = scored.orderBy(F.desc("speed"), "person_id").limit(per_round)
        sampled = collect_bounded(top_scored, per_round, "candidates").sort_by(
            "person_id"
        )
        ids = np.append(ids, vector(sampled["person_id"]))
        coords = np.vstack([coords, lists_to_matrix(sampled["place"], n_dims, 0)])
    return ids, coords


def _min_squared_distance(centres: np.ndarray) -> Column:
    def distance_to_nearest(coords: pa.Array) -> np.ndarray:
        return _squared_distances(
            lists_to_matrix(coords, centres.shape[1], 0), centres
        ).min(axis=1)

    return (
        batch_udf(distance_to_nearest, "double", len(centres))("place")
        if len(centres)
        else F.lit(1.0)
    )


def _initialise_centres(
    coords: np.ndarray, weights: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return the best of several weighted k-means++ runs (Arthur and Vassilvitskii 2007)."""
    if n_clusters == 0:
        return coords
    rng = np.random.default_rng(0)
    runs = [
        _run_kmeans_plus_plus(coords, weights, n_clusters, rng)
        for _ in range(_NUM_RESTARTS)
    ]
    return min(
        runs,
        key=lambda centres: _squared_distances(coords, centres).min(axis=1) @ weights,
    )


def _run_kmeans_plus_plus(
    coords: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centres = coords[[rng.choice(len(coords), p=weights / weights.sum())]]
    while len(centres) < n_clusters:
        costs = (
            _squared_distances(coords, centres).min(axis=1) * weights
            + np.finfo(float).tiny
        )
        centres = np.vstack(
            [centres, coords[rng.choice(len(coords), p=costs / costs.sum())]]
        )
    for _ in range(_MAX_ITERATIONS):
        nearest = _squared_distances(coords, centres).argmin(axis=1)
        membership = (nearest == np.arange(n_clusters)[:, None]) * weights
        sizes = membership.sum(axis=1, keepdims=True)
        previous = centres
        centres = np.where(sizes, membership @ coords / np.maximum(sizes, 1), centres)
        if np.array_equal(previous, centres):
            break
    return centres


def _select_anchors(coords: np.ndarray, centres: np.ndarray) -> list[int]:
    anchors: list[int] = []
    for distances in _squared_distances(coords, centres).T:
        distances[anchors] = np.inf
        anchors.append(int(distances.argmin()))
    return anchors


def _assign_cluster(centres: np.ndarray, anchor_ids: np.ndarray) -> Column:
    def nearest_centre(person_ids: pa.Array, coords: pa.Array) -> np.ndarray:
        distances = _squared_distances(
            lists_to_matrix(coords, centres.shape[1], 0), centres
        )
        return np.where(
            vector(person_ids)[:, None] == anchor_ids, -1, distances
        ).argmin(axis=1)

    return batch_udf(nearest_centre, "bigint", len(centres))("person_id", "place")


def _refine_centres(
    points: DataFrame, centres: np.ndarray, anchor_ids: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm on the full cohort, with one aggregation per iteration."""
    n_clusters, n_dims = centres.shape
    mean = F.array(*(F.expr(f"avg(place[{dim}])") for dim in range(n_dims))).alias(
        "centre"
    )
    for _ in range(_MAX_ITERATIONS):
        means = (
            points.withColumn("cluster", _assign_cluster(centres, anchor_ids))
            .groupBy("cluster")
            .agg(mean)
        )
        collected = collect_bounded(means, n_clusters, "clusters").sort_by("cluster")
        previous = centres
        centres = lists_to_matrix(collected["centre"], n_dims, 0)
        if np.linalg.norm(
            centres - previous
        ) <= _CONVERGENCE_TOLERANCE * np.linalg.norm(centres):
            break
    return centres
