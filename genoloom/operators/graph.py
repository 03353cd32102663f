"""Connected components and greedy independent sets on arbitrarily large edge lists."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoloom.functions.batches import ceil_div, to_batch, vector
from genoloom.operators.keyed import build_lookup_table
from genoloom.runtime import task_count

# Approximate cap on edges per task, which bounds the node state held in memory.
EDGES_PER_TASK = 2_000_000

KEPT, DROPPED, OPEN = range(3)


def components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for the edges ``a, b``, labelling components by lowest node id."""
    links = edges.select("a", "b").checkpoint()
    nodes = links.selectExpr("explode(array(a, b)) as node").distinct()
    labels = nodes.join(connected_components(links), "node", "left")
    return labels.selectExpr("node", "coalesce(root, node) as component").checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node of the edges ``a, b``.

    The root is the lowest id in a component. Each iteration relinks a node from its parent (its
    lowest neighbour) to its grandparent and moves its other edges up to the parents (Liu and Tarjan
    2019). Path lengths halve, so the number of iterations is logarithmic in the size of the largest
    component. No task has to hold a whole component.
    """
    edges = _orient_edges(links)
    while not _is_star_forest(edges):
        parents = build_lookup_table(edges, ["node"], F.min("root").alias("parent"))
        grandparents = parents.selectExpr("node as root", "parent as grandparent")
        joined = edges.join(parents, "node").join(grandparents, "root", "left")
        endpoints = (
            "if(root = parent, node, parent) as a",
            "coalesce(grandparent, root) as b",
        )
        edges = _orient_edges(joined.selectExpr(*endpoints))
    return edges


def _orient_edges(links: DataFrame) -> DataFrame:
    oriented = links.where("a != b").selectExpr(
        "greatest(a, b) as node", "least(a, b) as root"
    )
    return oriented.distinct().checkpoint()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) as (id, as_node, as_root)"
    )
    role_counts = roles.groupBy("id").agg(
        (F.sum("as_node") + F.max("as_root")).alias("roles")
    )
    return role_counts.where("roles > 1").count() == 0


def local_connected_components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest node connected to each of ``count`` nodes by the edges ``a, b``.

    Each iteration merges every tree into its lowest neighbour, then applies path compression.
    """
    roots = np.arange(count)
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        a, b = roots[a], roots[b]
    return roots


def resolve_independent_set(
    losers: np.ndarray, winners: np.ndarray, state: np.ndarray
) -> None:
    """Update ``state`` in place for a subgraph, dropping nodes with a kept higher-priority neighbour.

    Each edge pairs a lower-priority loser with a higher-priority winner, and edges must be sorted
    by the loser's rank. ``state`` has one byte per node: ``KEPT`` if all of its higher-priority
    neighbours are in this subgraph, otherwise ``OPEN``. Nodes that these edges cannot resolve stay
    or become ``OPEN``.
    """
    boundaries = np.flatnonzero(np.diff(losers, prepend=-1, append=-1)).tolist()
    for start, stop in pairwise(boundaries):
        winner_states = state[winners[start:stop]].tobytes()
        loser = losers[start]
        if KEPT in winner_states:
            state[loser] = DROPPED
        elif OPEN in winner_states and state[loser] == KEPT:
            state[loser] = OPEN


def find_greedy_removals(edges: DataFrame) -> DataFrame:
    """Return ``loser, dropped_for`` for the nodes excluded from the greedy independent set.

    Nodes are kept in rank order unless adjacent to a kept node. ``edges`` has ``winner`` and
    ``loser`` with their sortable ``winner_rank < loser_rank``, and is read several times.
    ``dropped_for`` is the top-ranked kept neighbour. Each iteration resolves every dependency chain
    within a single task's rank range, then removes the edges of the dropped nodes.
    """
    remaining = edges
    dropped = edges.select("loser").limit(0)
    while n_edges := remaining.count():
        tasks = max(ceil_div(n_edges, EDGES_PER_TASK), task_count(edges.sparkSession))
        removals = _find_definite_removals(remaining, tasks).checkpoint()
        dropped = dropped.union(removals)
        pruned = remaining.join(removals, "loser", "left_anti")
        remaining = pruned.join(
            removals.toDF("winner"), "winner", "left_anti"
        ).checkpoint()
    kept_winner_edges = edges.join(dropped.toDF("winner"), "winner", "left_anti")
    return kept_winner_edges.groupBy("loser").agg(
        F.expr("min_by(winner, winner_rank) as dropped_for")
    )


def _find_definite_removals(edges: DataFrame, tasks: int) -> DataFrame:
    loser_ids = build_lookup_table(edges.selectExpr("loser as winner"), ["winner"])
    flagged = edges.join(
        loser_ids.withColumn("contested", F.lit(True)), "winner", "left"
    )
    ordered = flagged.repartitionByRange(tasks, "loser_rank").sortWithinPartitions(
        "loser_rank"
    )
    projected = ordered.selectExpr("loser", "winner", "contested is null as unbeaten")
    return projected.mapInArrow(_find_partition_removals, "loser bigint")


def _find_partition_removals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    node_states: dict[int, int] = {}
    for batch in batches:
        losers = vector(batch["loser"])
        winners = vector(batch["winner"])
        # All edges of a loser are in one partition, so neither these losers nor the ``unbeaten``
        # winners have a higher-priority neighbour elsewhere.
        for node in np.union1d(losers, winners[vector(batch["unbeaten"])]).tolist():
            node_states.setdefault(node, KEPT)
        nodes = np.union1d(losers, winners)
        state = np.array(
            [node_states.get(node, OPEN) for node in nodes.tolist()], np.uint8
        )
        resolve_independent_set(
            nodes.searchsorted(losers), nodes.searchsorted(winners), state
        )
        node_states.update(zip(nodes.tolist(), state.tolist()))
    yield to_batch(
        loser=np.array(
            [node for node in node_states if node_states[node] == DROPPED], np.int64
        )
    )
