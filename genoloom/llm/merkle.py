"""Merkle manifests: one root digest covering a whole dataset, and an inclusion proof per row.

The rows of each shard are the leaves of a tree, and the shards' *subroots* are the leaves of a
top-level tree. Leaves are ranked from 0 across all shards, and every node is labelled with the
interval ``[lo, hi)`` of the ranks below it. Intervals nest like their nodes, so no pointers are
stored:

* the ancestors of a leaf are the nodes whose intervals contain its rank, found with a single range
  join on rank buckets whose width depends on the level;
* the siblings at a level are the children in the parent's interval, excluding the child that
  contains the leaf.

Every grouping by shard uses partial aggregation, so skew is tolerated even if one shard holds most
of the rows.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoloom import storage
from genoloom.errors import InputError
from genoloom.functions.batches import ceil_div, evaluate_once
from genoloom.functions.text import lookup_constant, quoted
from genoloom.operators.keyed import (
    broadcast_if_small,
    build_lookup_table,
    collect_sorted,
)
from genoloom.operators.ordering import number_rows
from genoloom.runtime import first_row_or_none
from genoloom.sources.results import read_table, write_table

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A node spanning more ranks than this is replicated across buckets to avoid hot join keys.
MAX_BUCKET_RANKS = 1 << 15

_NODE_COLUMNS = ("level", "lo", "hi", "digest", "children")


@dataclass(frozen=True, eq=False)
class Manifest:
    """The Merkle trees of a dataset.

    Attributes:
        leaves: ``doc_id, leaf, rank, run``; ``run`` is the first rank under the same parent.
        nodes: ``level, lo, hi, digest, children`` of every internal node, starting at level 1.
        root: the root digest, or None for an empty dataset.
        fields: the columns hashed into each leaf.
        shard_levels: the highest level within shards; higher levels belong to the top-level tree.
        bucket_widths: the number of ranks per bucket at each level, starting at level 1.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None
    fields: Sequence[str]
    shard_levels: int
    bucket_widths: Sequence[int]


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<UTF-8 length>:<text>``, or "-" if null."""
    values = (F.col(quoted(name)).cast("string") for name in fields)
    encoded = (
        F.ifnull(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values
    )
    return F.sha2(F.concat(*encoded), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    shard: str = "lang",
    fanout: int = 8,
) -> Manifest:
    """Build a manifest by hashing groups of up to ``fanout`` consecutive nodes until one remains.

    Shards are ordered by value, nulls first, and a shard's leaves by ``doc_id``, nulls first, and
    then by digest. Every row becomes a leaf, including duplicates. Texts are hashed in full, and
    null is distinct from empty. Other columns are ignored. An empty table has no root.
    """
    if fanout < 2:
        raise InputError("a node needs at least two children")
    leaves, n_leaves, n_shards, max_shard_size = _rank_leaves(docs, fields, shard)
    leaf_nodes = leaves.selectExpr(
        "first",
        "stop",
        "rank - first as place",
        "rank as lo",
        "rank + 1 as hi",
        "leaf as digest",
    )
    heights = _tree_height(max_shard_size, fanout), _tree_height(n_shards, fanout)
    shard_nodes = _build_trees(leaf_nodes, range(1, heights[0] + 1), fanout)
    subroots = number_rows(
        _select_roots(leaf_nodes, shard_nodes), ["lo"], "number"
    ).rows.selectExpr(
        "0L as first",
        f"{n_leaves}L as stop",
        "number - 1 as place",
        "lo",
        "hi",
        "digest",
    )
    top_nodes = _build_trees(subroots, range(heights[0] + 1, sum(heights) + 1), fanout)
    root_row = first_row_or_none(_select_roots(subroots, top_nodes))

    base_spans = 1, ceil_div(n_leaves, max(n_shards, 1))
    spans = (
        base * fanout**k
        for base, height in zip(base_spans, heights)
        for k in range(1, height + 1)
    )
    return Manifest(
        leaves.selectExpr(
            "doc_id", "leaf", "rank", f"rank - (rank - first) % {fanout} as run"
        ),
        shard_nodes.select(*_NODE_COLUMNS).union(top_nodes.select(*_NODE_COLUMNS)),
        root_row and root_row["digest"],
        list(fields),
        heights[0],
        [min(span, MAX_BUCKET_RANKS) for span in spans],
    )


def _rank_leaves(
    docs: DataFrame, fields: Sequence[str], shard: str
) -> tuple[DataFrame, int, int, int]:
    """Return the ranked leaves with their shard's interval ``[first, stop)``, the leaf count, the
    shard count and the size of the largest shard.
    """
    hashed = docs.select(
        "doc_id",
        F.col(quoted(shard)).alias("shard"),
        F.unhex(leaf_digest([shard])).alias("shard_key"),
        leaf_digest(fields).alias("leaf"),
        # Tiebreaker so the sort can spread identical leaves across tasks; any order gives the same tree.
        F.monotonically_increasing_id().alias("copy"),
    )
    ordered = number_rows(
        hashed.checkpoint(), ["shard", "doc_id", "leaf", "copy"], "number"
    )
    ranked = ordered.rows.selectExpr(
        "doc_id", "leaf", "shard_key", "number - 1 as rank"
    )
    bounds = F.expr("min(rank) as first"), F.expr("max(rank) + 1 as stop")
    shards = build_lookup_table(ranked, ["shard_key"], *bounds).checkpoint()
    n_shards, max_shard_size = shards.selectExpr(
        "count(*)", "coalesce(max(stop - first), 0)"
    ).first()
    leaves = ranked.join(broadcast_if_small(shards, n_shards), "shard_key").drop(
        "shard_key"
    )
    return leaves, ordered.total, n_shards, max_shard_size


def _tree_height(n_leaves: int, fanout: int) -> int:
    return 0 if n_leaves <= 1 else 1 + _tree_height(ceil_div(n_leaves, fanout), fanout)


def _build_trees(leaf_nodes: DataFrame, levels: range, fanout: int) -> DataFrame:
    """Build all nodes above ``leaf_nodes``. A node spanning its whole tree gets no parent."""
    nodes_by_level, current_nodes = [], leaf_nodes
    for level in levels or [levels.start]:
        sibling_groups = current_nodes.where("hi - lo < stop - first").groupBy(
            "first", "stop", F.expr(f"place div {fanout} as place")
        )
        current_nodes = sibling_groups.agg(
            collect_sorted("lo", "hi", "digest").alias("children")
        ).selectExpr(
            "*",
            f"{level} as level",
            "children[0].lo as lo",
            "element_at(children, -1).hi as hi",
            "sha2(array_join(children.digest, ''), 256) as digest",
        )
        current_nodes = current_nodes.checkpoint()
        nodes_by_level.append(current_nodes)
    return reduce(DataFrame.union, nodes_by_level)


def _select_roots(leaf_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    roots = (df.where("lo = first and hi = stop") for df in (leaf_nodes, nodes))
    return reduce(DataFrame.union, (df.select("lo", "hi", "digest") for df in roots))


def build_inclusion_proofs(
    manifest: Manifest, leaves: DataFrame | None = None
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to ``leaves`` (default: all the manifest's leaves).

    A proof has one step per ancestor, lowest first, with the digests of the ``left`` and ``right``
    siblings. A shard's only leaf is its own subroot, and a single-row dataset has an empty proof.
    """
    leaves = manifest.leaves if leaves is None else leaves
    with_ancestors = leaves.join(
        _find_ancestors(manifest, leaves.select("run").distinct()), "run", "left"
    )
    ancestors = F.coalesce("ancestors", F.array())
    rank = F.col("rank")

    def build_proof_step(parent: Column) -> Column:
        # The siblings of the rank's child cover [parent.lo, child.lo) and [child.hi, parent.hi).
        left = F.filter(parent["children"], lambda child: child["hi"] <= rank)
        right = F.filter(parent["children"], lambda child: child["lo"] > rank)
        return F.struct(left["digest"].alias("left"), right["digest"].alias("right"))

    shard_ancestors = F.filter(
        ancestors, lambda node: node["level"] <= manifest.shard_levels
    )
    return with_ancestors.select(
        *leaves.columns,
        F.coalesce(
            F.try_element_at(shard_ancestors, F.lit(-1))["digest"], "leaf"
        ).alias("subroot"),
        F.lit(manifest.root).cast("string").alias("root"),
        evaluate_once(F.transform(ancestors, build_proof_step)).alias("proof"),
    )


def _find_ancestors(manifest: Manifest, runs: DataFrame) -> DataFrame:
    """Return ``run, ancestors``. A run's leaves share ancestors, so only its first is looked up."""
    levels = F.lit(list(range(1, len(manifest.bucket_widths) + 1))).cast("array<int>")
    width = lookup_constant([1, *manifest.bucket_widths], "level")
    run_levels = runs.withColumn("level", F.explode(levels)).withColumn("width", width)
    bucketed_nodes = manifest.nodes.withColumn("width", width).selectExpr(
        *_NODE_COLUMNS, "explode(sequence(lo div width, (hi - 1) div width)) as bucket"
    )
    candidates = run_levels.selectExpr("run", "level", "run div width as bucket").join(
        bucketed_nodes.hint("merge"), ["level", "bucket"]
    )
    ancestors_by_run = candidates.where("lo <= run and run < hi").groupBy("run")
    return ancestors_by_run.agg(
        collect_sorted("level", "digest", "children").alias("ancestors")
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Return the SHA-256 of a proof's sibling digests, level by level and from left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
    return F.sha2(F.array_join(F.flatten(siblings), ""), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf digest and its proof; null if the digest is null."""

    def hash_parent(digest: Column, step: Column) -> Column:
        left, right = (F.array_join(step[side], "") for side in ("left", "right"))
        return F.sha2(F.concat(left, digest, right), 256)

    return F.aggregate(proof, leaf, hash_parent)


def verify_dataset(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify a copy of the dataset, returning each leaf's proof, ``folded_root`` and ``verified``.

    The root is recomputed from the copy's row with the leaf's ``doc_id``, matched null-safely. If
    several rows match, an unchanged one is preferred, then the one with the smallest digest. If none
    match, the folded root is null and the leaf isn't verified. Use :func:`find_unlisted_rows` for
    rows added in the copy.
    """
    digests = docs.select(
        F.struct("doc_id").alias("id"), leaf_digest(manifest.fields).alias("leaf")
    )
    distinct_digests = digests.distinct().checkpoint()
    min_digest_by_id = build_lookup_table(
        distinct_digests, ["id"], F.min("leaf").alias("other")
    )
    leaves_to_verify = (
        manifest.leaves.withColumn("id", F.struct("doc_id"))
        .join(
            distinct_digests.withColumn("intact", F.lit(True)), ["id", "leaf"], "left"
        )
        .join(min_digest_by_id, "id", "left")
        .selectExpr(*manifest.leaves.columns, "if(intact, leaf, other) as presented")
    )
    proofs = build_inclusion_proofs(manifest, leaves_to_verify)
    with_roots = proofs.withColumn("folded_root", folded_root("presented", "proof"))
    return with_roots.selectExpr("*", "folded_root <=> root as verified")


def find_unlisted_rows(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return the rows whose digest isn't in the manifest because they are new or changed."""
    manifest_digests = build_lookup_table(manifest.leaves, ["leaf"])
    rows = docs.select(
        F.struct("*").alias("row"), leaf_digest(manifest.fields).alias("leaf")
    )
    return rows.join(manifest_digests, "leaf", "left_anti").select("row.*")


def diff_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Return ``doc_id, n_added, n_removed, change`` for each id whose rows differ.

    No text is read. The change is "added", "removed", or "changed" if both apply. Duplicate rows
    are counted individually, and null ids are treated as one id. Raises ``InputError`` if the
    manifests cover different fields.
    """
    if list(old.fields) != list(new.fields):
        raise InputError("the manifests cover different fields")
    old_leaves, new_leaves = (
        manifest.leaves.select("doc_id", "leaf", F.lit(sign).alias("sign"))
        for manifest, sign in ((old, -1), (new, 1))
    )
    signed_leaves = old_leaves.union(new_leaves).where(F.lit(old.root != new.root))
    deltas = (
        signed_leaves.groupBy("doc_id", "leaf")
        .agg(F.sum("sign").alias("n"))
        .where("n != 0")
    )
    counts_by_id = deltas.groupBy("doc_id").agg(
        F.expr("sum(greatest(n, 0)) as n_added"),
        F.expr("sum(greatest(-n, 0)) as n_removed"),
    )
    change_expr = "if(n_removed = 0, 'added', if(n_added = 0, 'removed', 'changed'))"
    return counts_by_id.withColumn("change", F.expr(change_expr))


def write_manifest(manifest: Manifest, folder: str) -> None:
    """Write the ``leaves`` and ``nodes`` tables, and the remaining metadata as ``manifest.json``."""
    metadata = dict(vars(manifest))
    for name in ("leaves", "nodes"):
        write_table(metadata.pop(name), f"{folder}/{name}")
    storage.write_bytes(f"{folder}/manifest.json", json.dumps(metadata).encode())


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    tables = [read_table(spark, f"{folder}/{name}") for name in ("leaves", "nodes")]
    return Manifest(
        *tables, **json.loads(storage.read_bytes(f"{folder}/manifest.json"))
    )
