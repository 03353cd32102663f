"""Near-duplicate document clustering by the weighted Jaccard similarity of shingles.

Exact duplicates are merged first. The remaining documents are bucketed by LSH banding of their
BagMinHash signatures, and any two that share a bucket are clustered together if their exact
similarity meets the threshold. Buckets are never truncated or exploded into all pairs:

1. Every document is verified against the leader (minimum id) of each of its buckets. This connects
   a group of near duplicates of any size with linear work.
2. Buckets whose leaders are in the same cluster form a candidate pool. If a pool still contains
   several clusters, the documents outside its largest cluster (the probes) are verified against the
   whole pool, in tiles of bounded size. Large pools, such as those caused by shared boilerplate,
   are first pruned of texts with too many unique shingles to match any other member.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.functions.batches import (
    to_list_array,
    max_rows_for_cells,
    group_sorted_batches,
    to_batch,
    vector,
)
from genoloom.llm.bagminhash import (
    WeightedSets,
    hash_bands,
    count_shingles,
    compute_signatures,
)
from genoloom.llm.corpus import select_keyed_texts
from genoloom.llm.tokens import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    ranges,
    run_starts,
    iter_row_slices,
    text_udf,
)
from genoloom.operators.graph import connected_components, local_connected_components
from genoloom.operators.keyed import build_lookup_table
from genoloom.runtime import task_count

# Approximate size limits for a strip (a hash partition of a pool). Each tile compares two strips.
STRIP_DOCUMENTS = 256
SHINGLES_PER_STRIP = 250_000

# Above this many probe strips, counting a pool's shingles is cheaper than comparing its tiles.
CROWDED_STRIPS = 8

_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters for near-duplicate detection.

    With the default bands, the false negative rate for a pair at the threshold is 1 in 20,000.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5


def cluster_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster exact and near duplicates, returning ``doc_id, class_id, is_duplicate``.

    ``class_id`` is the minimum id in the cluster and identifies the document to keep.

    Words are split on ASCII whitespace and compared exactly. A text shorter than one shingle only
    matches texts with the same words, so all texts without words, including nulls, form one
    cluster. The result has one row per id: rows with the same id belong to the same cluster, and
    any of their texts can link it to other documents. Rows with a null id are dropped.
    """
    texts = (
        select_keyed_texts(docs).where("doc_id is not null").select("doc_id", "text")
    )
    signatures = texts.select(
        "doc_id", _minhash_signature(config).alias("signed"), _text_digest()
    )
    signatures = signatures.select("doc_id", "digest", "signed.*").checkpoint()
    canonical_ids = build_lookup_table(
        signatures, ["digest"], F.min("doc_id").alias("first")
    )
    signatures = signatures.join(canonical_ids, "digest").drop("digest").checkpoint()
    canonical_docs = signatures.where("doc_id = first")
    exact_duplicates = signatures.where("doc_id > first")
    candidates = _with_bucket_leaders(canonical_docs).join(texts, "doc_id").checkpoint()
    leader_edges = candidates.selectExpr(
        "doc_id", "weight", "explode(leaders) as leader"
    )

    leader_pools = leader_edges.selectExpr(
        "*", "leader as pool", "doc_id as label", "doc_id = leader as probe"
    )
    exact_edges = exact_duplicates.selectExpr("doc_id as a", "first as b")
    components = connected_components(
        _find_verified_edges(leader_pools, candidates, config).union(exact_edges)
    )
    unresolved_pools = _find_unresolved_pools(leader_edges, components).checkpoint()
    if unresolved_pools.count():
        extra_edges = _find_verified_edges(
            _prune_large_pools(unresolved_pools, candidates, config), candidates, config
        )
        components = connected_components(extra_edges.union(components.toDF("a", "b")))

    doc_ids = signatures.select("doc_id").distinct()
    return doc_ids.join(components.toDF("doc_id", "root"), "doc_id", "left").selectExpr(
        "doc_id",
        "coalesce(root, doc_id) as class_id",
        "root is not null as is_duplicate",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, the one with the minimum id. All rows with a null id are kept."""
    duplicate_ids = (
        cluster_duplicates(docs, config).where("is_duplicate").select("doc_id")
    )
    canonical_docs = docs.where("doc_id is not null").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return docs.where("doc_id is null").unionByName(
        canonical_docs.dropDuplicates(["doc_id"])
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _minhash_signature(config: SimilarityConfig) -> Column:
    def compute_band_hashes(texts: pa.Array) -> dict:
        shingle_counts = count_shingles(texts, config.shingle_words)
        signatures = compute_signatures(shingle_counts, config.bands * config.band_size)
        band_hashes = hash_bands(signatures, config.bands)
        return {
            "weight": shingle_counts.totals(),
            "bands": to_list_array(pa.array(band_hashes.ravel()), len(band_hashes)),
        }

    return text_udf(compute_band_hashes, "weight long, bands array<long>")("text")


def _with_bucket_leaders(signatures: DataFrame) -> DataFrame:
    """Return ``doc_id, weight, leaders``, listing the minimum id of each shared LSH bucket."""
    members = signatures.selectExpr("doc_id", "weight", "explode(bands) as band")
    id_bounds = F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    shared_buckets = build_lookup_table(members, ["band"], *id_bounds).where(
        "leader < last"
    )
    by_doc = members.join(shared_buckets, "band").groupBy("doc_id")
    return by_doc.agg(
        F.max("weight").alias("weight"), F.collect_set("leader").alias("leaders")
    )


def _find_unresolved_pools(leader_edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-cluster pools, marking those outside the largest cluster as probes."""
    with_labels = leader_edges.join(
        components.toDF("doc_id", "label"), "doc_id", "left"
    )
    with_pools = with_labels.join(components.toDF("leader", "pool"), "leader", "left")
    members = with_pools.selectExpr(
        "doc_id",
        "weight",
        "coalesce(pool, leader) as pool",
        "coalesce(label, doc_id) as label",
    ).distinct()
    pool_stats = build_lookup_table(
        members.groupBy("pool", "label").count(),
        ["pool"],
        F.max(F.struct("count", "label"))["label"].alias("largest"),
        # Skip two-document pools: the leader and the other member have already been compared.
        ((F.count("*") > 1) & (F.sum("count") > 2)).alias("open"),
    )
    return members.join(pool_stats.where("open"), "pool").selectExpr(
        *members.columns, "label != largest as probe"
    )


def _prune_large_pools(
    pools: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Remove the members of large pools that cannot match any other member."""
    probe_counts = build_lookup_table(
        pools, ["pool"], F.count_if("probe").alias("probes")
    )
    large_pools = probe_counts.where(F.col("probes") > CROWDED_STRIPS * STRIP_DOCUMENTS)
    if not large_pools.count():
        return pools
    isolated_members = _find_isolated_members(
        pools.join(large_pools, "pool").select("pool", "doc_id"), texts, config
    )
    return pools.join(isolated_members, ["pool", "doc_id"], "left_anti").checkpoint()


def _find_isolated_members(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the members that share too few shingles with their pool to reach the threshold."""

    def compute_shingle_sets(column: pa.Array) -> pa.Array:
        return _multisets_to_sets(count_shingles(column, config.shingle_words))

    member_texts = members.join(select_keyed_texts(texts), "doc_id")
    key_cols = [*members.columns, "version"]
    shingle_sets = member_texts.select(
        *key_cols, text_udf(compute_shingle_sets, "array<long>")("text").alias("tokens")
    )
    exploded = shingle_sets.selectExpr(
        *key_cols, "size(tokens) as size", "explode(tokens) as token"
    )
    doc_aggs = (F.min(name).alias(name) for name in ("doc_id", "version", "size"))
    unique_shingles = (
        exploded.groupBy("pool", "token")
        .agg(F.count("*").alias("n"), *doc_aggs)
        .where("n = 1")
    )
    shared_fraction = (F.col("size") - F.col("count")) / F.col("size")
    isolated_texts = (
        unique_shingles.groupBy(*key_cols, "size")
        .count()
        .where(shared_fraction < config.threshold)
    )
    return members.join(
        member_texts.join(isolated_texts, key_cols, "left_anti"),
        members.columns,
        "left_anti",
    )


def _find_verified_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough ``a, b`` edges between labels to connect each probe to all matches in its pool."""

    def count_strips(condition: str) -> Column:
        by_count = f"count_if({condition}) / {STRIP_DOCUMENTS}"
        by_weight = f"sum(if({condition}, weight, 0)) / {SHINGLES_PER_STRIP}"
        return F.expr(
            f"least(ceil(greatest({by_count}, {by_weight})), count_if({condition}))"
        )

    strip_counts = build_lookup_table(
        members,
        ["pool"],
        count_strips("probe").alias("probing"),
        count_strips("not probe").alias("other"),
        F.count_if("probe").alias("probes"),
    )
    strip_expr = "if(probe, pmod(xxhash64(doc_id), probing), probing + pmod(xxhash64(doc_id), other))"
    partner_expr = "explode(sequence(0, probing + if(probe, other, 0) - 1)) as partner"
    with_strip_counts = members.join(strip_counts.where("probes > 0"), "pool")
    strip_pairs = with_strip_counts.selectExpr(
        "*", f"{strip_expr} as strip", partner_expr
    )
    tile_index_expr = (
        "least(strip, partner) * (probing + other) + greatest(strip, partner)"
    )
    tile_assignments = strip_pairs.where("strip != partner or probes > 1").selectExpr(
        "doc_id",
        "label",
        f"shiftrightunsigned(xxhash64(pool), 2) + {tile_index_expr} as tile",
        "strip <= partner as is_row",
        "strip >= partner as is_column",
    )
    tiles = tile_assignments.join(texts.select("doc_id", "text"), "doc_id")
    num_partitions = task_count(tiles.sparkSession)
    partitioned = tiles.repartitionById(
        num_partitions, F.expr(f"int(tile % {num_partitions})")
    )
    sorted_tiles = partitioned.sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(
        lambda batches: _compute_tile_edges(batches, config), "a long, b long"
    )


def _compute_tile_edges(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    def tokenize_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"]):
                tokens = _multisets_to_sets(
                    count_shingles(batch["text"][row_slice], config.shingle_words)
                )
                yield batch[row_slice].drop_columns("text").append_column(
                    "tokens", tokens
                )

    for _, tile_batches in group_sorted_batches(tokenize_batches(), ["tile"]):
        tile = pa.concat_batches(list(tile_batches))
        rows, columns = _find_similar_pairs(tile, config.threshold)
        if len(rows):
            labels = vector(tile["label"])
            yield to_batch(
                a=labels,
                b=labels[local_connected_components(len(labels), rows, columns)],
            )


def _multisets_to_sets(multisets: WeightedSets) -> pa.Array:
    """Convert multisets to sets, preserving overlaps by giving each occurrence a distinct token."""
    occurrence_indices = ranges(0, multisets.weights).view(np.uint64)
    tokens = (
        np.repeat(multisets.elements, multisets.weights)
        + occurrence_indices * GOLDEN_GAMMA
    )
    offsets = lengths_to_offsets(multisets.totals()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, tokens.view(np.int64))


def _find_similar_pairs(
    tile: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile's index pairs whose exact weighted Jaccard similarity meets the threshold."""
    tokens = vector(tile["tokens"].flatten())
    sizes = vector(tile["tokens"].value_lengths())
    order = tokens.argsort()
    doc_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    doc_freqs = np.diff(run_starts(tokens[order]), append=len(tokens))
    doc_indices = doc_indices[np.repeat(doc_freqs > 1, doc_freqs)]
    token_ids = np.repeat(
        np.arange(np.count_nonzero(doc_freqs > 1)), doc_freqs[doc_freqs > 1]
    )

    # Skip texts that share too few tokens with the rest of the tile to reach the threshold.
    is_candidate = np.bincount(doc_indices, minlength=len(sizes)) / sizes >= threshold
    rows, columns = (
        np.flatnonzero(is_candidate & vector(tile[flag]))
        for flag in ("is_row", "is_column")
    )
    intersections = np.zeros((len(rows), len(columns)))
    chunk_size = max_rows_for_cells(_MAX_MATRIX_CELLS, len(sizes))
    for start in range(0, token_ids[-1] + 1 if intersections.size else 0, chunk_size):
        chunk = slice(*token_ids.searchsorted([start, start + chunk_size]))
        incidence = np.zeros((len(sizes), token_ids[chunk][-1] - start + 1), np.float32)
        incidence[doc_indices[chunk], token_ids[chunk] - start] = 1
        intersections += incidence[rows] @ incidence[columns].T
    left, right = np.nonzero(
        intersections / (sizes[rows, None] + sizes[columns] - intersections)
        >= threshold
    )
    return rows[left], columns[right]
