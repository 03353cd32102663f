"""Exact substring deduplication across documents, using sharded suffix arrays.

A *window* is a substring of ``min_length`` bytes. All of its occurrences must be co-partitioned:

1. Each window is keyed by its *minimizer*, the smallest hash among its substrings of half its
   length. Equal windows have equal minimizers, and adjacent windows usually share one.
2. Minimizers are counted per block of documents and then across the corpus. A minimizer found in
   only one text segment cannot be part of a duplicate. Every other minimizer gets a partition key
   (the ``home`` column) derived from one of the segments that contain it, so that a duplicated
   passage is routed to one partition as a single fragment.
3. Partitions are packed into shards. In a shard's suffix array, the occurrences of a window are
   adjacent and share a long common prefix. All but those in the earliest document are duplicates.
4. To bound partition size, the more segments contain a minimizer, the shorter the range of text its
   partition covers. The key is salted only when that is not enough. Each salted partition then
   emits its own first occurrences, which are compared across salts.

Hashes are used only for partitioning: anything removed has been compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genoloom.errors import InputError
from genoloom.functions.batches import combine_chunks, concat_bytes, to_table, vector
from genoloom.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from genoloom.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from genoloom.llm.tokens import (
    GOLDEN_GAMMA,
    Texts,
    to_binary_array,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    ranges,
    run_starts,
    find_true_runs,
)
from genoloom.runtime import task_count

# A partition holds this many full segments, or proportionally more copies of a partial segment.
SEGMENTS_PER_PARTITION = 512
SEGMENT_BYTES = 4096
PARTS_PER_SEGMENT = 64

# To limit skew, a minimizer found in more than this fraction of the documents is always salted.
MAX_UNSALTED_SHARE = 1 / 32

BLOCK_BYTES = 4 << 20
SHARD_BYTES = 1 << 20

_HASH_BATCH_SIZE = 1 << 15

# A minimizer is identified by its bucket and a 32-bit fingerprint (``mark``). The number of buckets
# scales with the corpus, so bucket size stays bounded.
_COUNT_DTYPE = np.dtype([("mark", "<u4"), ("home", "<u4"), ("segments", "<u2")])
_ROUTE_DTYPE = np.dtype([("mark", "<u4"), ("home", "<u4"), ("salt_bits", "u1")])

_PACKED_RECORDS_SCHEMA = "block int, bucket int, records binary"
_FRAGMENTS_SCHEMA = "block int, doc_id long, version long, start long, home long, salted boolean, text binary"
_MATCHES_SCHEMA = (
    "block int, doc_id long, version long, start long, stop long, unsettled binary"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept_bytes binary"


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 50,
    segments_per_partition: int = SEGMENTS_PER_PARTITION,
) -> DataFrame:
    """Remove substrings seen in earlier documents, returning ``doc_id, n_bytes, spans, kept_bytes``.

    A byte is removed if it lies in a substring of ``min_length`` UTF-8 bytes that also occurs in
    the input text of a document with a smaller id. ``spans`` holds the maximal removed ranges,
    zero-based with an exclusive ``stop``. A span boundary may split a multi-byte character, so the
    remaining text is returned as bytes.

    Each input row produces one output row; other columns are dropped. Null texts are treated as
    empty. Rows with the same id are not deduplicated against each other, and rows with a null id
    are excluded from matching. ``segments_per_partition`` bounds the shard size and does not
    affect the result.
    """
    if min_length < 1:
        raise InputError("min_length must be at least 1")
    texts = select_keyed_texts(docs)
    num_docs, total_bytes = texts.selectExpr(
        "count(*)", "ifnull(sum(octet_length(text) + 64), 0)"
    ).first()
    num_tasks = task_count(docs.sparkSession, total_bytes // BLOCK_BYTES)
    max_unsalted = min(
        num_docs * MAX_UNSALTED_SHARE, segments_per_partition * PARTS_PER_SEGMENT
    )
    num_buckets = num_tasks * (total_bytes // (num_tasks * BLOCK_BYTES) + 1)
    partitioner = _WindowPartitioner(
        min_length, num_buckets, segments_per_partition, max_unsalted
    )
    block_id = F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(num_buckets)).cast("int")
    blocks = (
        texts.withColumn("block", block_id)
        .repartitionById(num_tasks, "block")
        .groupBy("block")
    )

    minimizer_counts = blocks.applyInArrow(
        lambda rows: partitioner.tally(rows), _PACKED_RECORDS_SCHEMA
    )
    by_bucket = minimizer_counts.repartitionById(num_tasks, "bucket").groupBy("bucket")
    routes = by_bucket.applyInArrow(
        lambda packed: partitioner.routes(packed), _PACKED_RECORDS_SCHEMA
    )
    cogrouped = blocks.cogroup(
        routes.repartitionById(num_tasks, "block").groupBy("block")
    )
    fragments = cogrouped.applyInArrow(
        lambda rows, packed: partitioner.pieces(rows, packed), _FRAGMENTS_SCHEMA
    )

    sorted_fragments = fragments.repartition(num_tasks, "home").sortWithinPartitions(
        "home"
    )
    matches = sorted_fragments.mapInArrow(
        lambda batches: _find_repeats(batches, min_length), _MATCHES_SCHEMA
    )
    repeats = _resolve_salted_matches(matches, min_length).repartitionById(
        num_tasks, "block"
    )
    return blocks.cogroup(repeats.groupBy("block")).applyInArrow(_cut, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _WindowRuns:
    """Ranges of window start offsets that share a segment and a minimizer (``anchors``)."""

    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray
    segments: np.ndarray
    parts: np.ndarray

    def homes(self) -> np.ndarray:
        """Return each run's partition key: its segment hash, with the part index in the low bits."""
        return (
            self.segments.astype(np.uint32) // PARTS_PER_SEGMENT * PARTS_PER_SEGMENT
            + self.parts
        )


@dataclass(frozen=True)
class _WindowPartitioner:
    """Assigns each potentially duplicated window to a partition, in three stages."""

    length: int
    buckets: int
    segments_per_home: int
    max_unsalted: float

    def tally(self, rows: pa.Table) -> pa.Table:
        """Count a block's segments per distinct minimizer, packed into one row per bucket."""
        rows = rows.drop_null()
        runs = self._runs(rows, Texts.of(rows["text"]))
        order = runs.anchors.argsort()
        minimizers = runs.anchors[order]
        segments = runs.segments[order]
        distinct_idx = run_starts(minimizers, segments)
        minimizers = minimizers[distinct_idx]
        segments = segments[distinct_idx]
        group_starts = run_starts(minimizers)
        records = np.empty(len(group_starts), _COUNT_DTYPE)
        records["mark"] = minimizers[group_starts]
        records["home"] = np.minimum.reduceat(
            runs.homes()[order[distinct_idx]], group_starts
        )
        records["segments"] = np.diff(group_starts, append=len(minimizers)).clip(
            max=0xFFFF
        )
        blocks = np.repeat(vector(rows["block"])[:1], len(records))
        return _pack_records(blocks, minimizers[group_starts] >> np.uint64(32), records)

    def routes(self, packed_counts: pa.Table) -> pa.Table:
        """Assign partition keys to a bucket's shared minimizers, packed into one row per block."""
        counts, row_idx = _unpack_records(packed_counts, _COUNT_DTYPE)
        fingerprints, inverse = np.unique(counts["mark"], return_inverse=True)
        partition_keys = np.full(len(fingerprints), 0xFFFFFFFF, np.uint32)
        np.minimum.at(partition_keys, inverse, np.ascontiguousarray(counts["home"]))
        segment_counts = np.bincount(inverse, counts["segments"])[inverse]
        shared_idx = np.flatnonzero(segment_counts > 1)
        records = np.empty(len(shared_idx), _ROUTE_DTYPE)
        inverse = inverse[shared_idx]
        segment_counts = segment_counts[shared_idx]
        split_bits = (
            np.ceil(np.log2(segment_counts / self.segments_per_home))
            .clip(0)
            .astype(np.int64)
        )
        is_salted = segment_counts > self.max_unsalted
        num_parts = PARTS_PER_SEGMENT >> split_bits * ~is_salted
        records["mark"], records["home"] = (
            fingerprints[inverse],
            partition_keys[inverse] // num_parts * num_parts,
        )
        records["salt_bits"] = split_bits * is_salted
        blocks, buckets = (
            vector(packed_counts[name])[row_idx[shared_idx]]
            for name in ("block", "bucket")
        )
        return _pack_records(blocks, buckets, records)

    def pieces(self, rows: pa.Table, packed_routes: pa.Table) -> pa.Table:
        """Extract a text fragment for each run of a block's windows with the same partition key."""
        rows = rows.drop_null()
        texts = Texts.of(rows["text"])
        runs = self._runs(rows, texts)
        routes, row_idx = _unpack_records(packed_routes, _ROUTE_DTYPE)
        bucket_prefixes = vector(packed_routes["bucket"]).astype(np.uint64)[
            row_idx
        ] << np.uint64(32)
        route_idx = vector(
            pc.index_in(
                runs.anchors, pa.array(bucket_prefixes | routes["mark"])
            ).fill_null(-1)
        )
        matched_idx = np.flatnonzero(route_idx >= 0)
        routes = routes[route_idx[matched_idx]]
        segments = runs.segments[matched_idx]
        starts = runs.starts[matched_idx]
        stops = runs.stops[matched_idx]
        salt_bits = routes["salt_bits"].astype(np.uint64)
        num_salts = np.uint64(1) << salt_bits
        partition_keys = (
            num_salts + (segments >> np.uint64(32)) % num_salts
        ) << np.uint64(32) | routes["home"]

        skipped_bytes = starts - lengths_to_offsets(stops - starts)[:-1]
        group_starts = run_starts(partition_keys, segments, skipped_bytes)
        lengths = np.add.reduceat(stops - starts, group_starts) + self.length - 1
        starts = starts[group_starts]
        row_idx = texts.rows_at(starts)
        return to_table(
            **{name: rows[name].take(row_idx) for name in ("block", *DOCUMENT_KEY)},
            start=starts - texts.offsets[row_idx],
            home=partition_keys[group_starts].view(np.int64),
            salted=salt_bits[group_starts] > 0,
            text=to_binary_array(texts.data[ranges(starts, lengths)], lengths),
        )

    def _runs(self, rows: pa.Table, texts: Texts) -> _WindowRuns:
        window_counts = (np.diff(texts.offsets) - self.length + 1).clip(0)
        segment_counts = -(-window_counts // SEGMENT_BYTES)
        row_idx = np.repeat(np.arange(len(segment_counts)), segment_counts)
        segment_idx = ranges(0, segment_counts)
        segment_starts = texts.offsets[row_idx] + segment_idx * SEGMENT_BYTES
        segment_stops = np.minimum(
            segment_starts + SEGMENT_BYTES,
            (texts.offsets[:-1] + window_counts)[row_idx],
        )
        ids, versions = (vector(rows[name]).view(np.uint64) for name in DOCUMENT_KEY)
        segment_hashes = mix64(
            mix64(mix64(ids) + versions)[row_idx] + segment_idx.view(np.uint64)
        )

        min_hashes = _minimizer_hashes(texts.data, self.length)
        is_boundary = np.zeros(len(min_hashes) + 1, bool)
        is_boundary[1:-1] = min_hashes[1:] != min_hashes[:-1]
        is_boundary[segment_starts] = is_boundary[segment_stops] = True
        boundaries = np.flatnonzero(is_boundary)
        first_run_idx = boundaries.searchsorted(segment_starts)
        runs_per_segment = boundaries.searchsorted(segment_stops) - first_run_idx
        run_idx = ranges(first_run_idx, runs_per_segment)
        starts = boundaries[run_idx]
        segments = np.repeat(segment_hashes, runs_per_segment)
        minimizers = mix64(min_hashes[starts]) % np.uint64(self.buckets << 32)
        parts = (
            (starts - np.repeat(segment_starts, runs_per_segment))
            * PARTS_PER_SEGMENT
            // SEGMENT_BYTES
        )
        return _WindowRuns(
            starts,
            boundaries[run_idx + 1],
            minimizers,
            segments,
            parts.astype(np.uint32),
        )


def _minimizer_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimum hash over its substrings of about half the window length."""
    ngram_size = length // 16 * 8 or min(length, 8)
    ngrams_per_window = length - ngram_size + 1
    excess_bits = np.uint64(8 * (-ngram_size % 8))
    words = sliding_uint64(data)
    min_hashes = np.empty(max(len(data) - length + 1, 0), np.uint64)
    for start in range(0, len(min_hashes), _HASH_BATCH_SIZE):
        batch_out = min_hashes[start : start + _HASH_BATCH_SIZE]
        hashes = np.ones(len(batch_out) + ngrams_per_window - 1, np.uint64)
        batch_words = words[start : start + len(hashes) + ngram_size] << excess_bits
        for offset in range(0, ngram_size, 8):
            hashes += batch_words[offset : offset + len(hashes)]
            hashes ^= hashes >> np.uint64(29)
            hashes *= GOLDEN_GAMMA
        covered = 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        batch_out[:] = hashes
    return min_hashes


def _pack_records(
    blocks: np.ndarray, buckets: np.ndarray, records: np.ndarray
) -> pa.Table:
    group_starts = run_starts(blocks, buckets)
    return to_table(
        block=blocks[group_starts].astype(np.int32),
        bucket=buckets[group_starts].astype(np.int32),
        records=to_binary_array(records, np.diff(group_starts, append=len(records))),
    )


def _unpack_records(packed: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpacked records and the source row index of each."""
    counts = vector(pc.binary_length(packed["records"])) // dtype.itemsize
    records = np.frombuffer(concat_bytes(packed["records"]), dtype)
    return records, np.repeat(np.arange(len(counts)), counts)


def _find_repeats(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's duplicate spans, plus the text of first occurrences in salted fragments."""
    for shard in _iter_shards(batches):
        texts = Texts.of(shard["text"])
        is_window_start = _window_start_mask(texts, length)
        is_duplicate = is_window_start & _earlier_occurrence_mask(
            combine_chunks(shard["text"]), vector(shard["doc_id"]), length
        )
        is_salted = np.repeat(vector(shard["salted"]), np.diff(texts.offsets))
        is_unresolved = is_window_start & is_salted & ~is_duplicate
        for mask in (is_duplicate, is_unresolved):
            starts, stops = find_true_runs(mask, texts.offsets)
            row_idx, lengths = texts.rows_at(starts), stops - starts + length - 1
            doc_offsets = (
                vector(shard["start"])[row_idx] + starts - texts.offsets[row_idx]
            )
            unresolved_text = pa.nulls(len(starts), pa.binary())
            if mask is is_unresolved:
                unresolved_text = to_binary_array(
                    texts.data[ranges(starts, lengths)], lengths
                )
            keys = {
                name: shard[name].take(row_idx) for name in ("block", *DOCUMENT_KEY)
            }
            matches = to_table(
                **keys,
                start=doc_offsets,
                stop=doc_offsets + lengths,
                unsettled=unresolved_text,
            )
            yield from matches.to_batches()


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Pack fragments sorted by partition key into shards, never splitting a key across shards."""
    buffered, buffered_bytes, last_key = [], 0, None
    for batch in batches:
        partition_keys = vector(batch["home"])
        byte_offsets = lengths_to_offsets(vector(pc.binary_length(batch["text"])))
        boundaries = run_starts(partition_keys)[int(partition_keys[0] == last_key) :]
        start = 0
        boundary_offsets = byte_offsets[boundaries]
        while (
            index := boundary_offsets.searchsorted(
                byte_offsets[start] + SHARD_BYTES - buffered_bytes
            )
        ) < len(boundaries):
            yield pa.Table.from_batches([*buffered, batch[start : boundaries[index]]])
            buffered = []
            buffered_bytes = 0
            start = int(boundaries[index])
        buffered.append(batch[start:])
        buffered_bytes = buffered_bytes + byte_offsets[-1] - byte_offsets[start]
        last_key = partition_keys[-1]
    if buffered:
        yield pa.Table.from_batches(buffered)


def _window_start_mask(texts: Texts, length: int) -> np.ndarray:
    """Return a mask of the bytes where a full window starts. Each fragment must have at least one."""
    sizes = np.diff(texts.offsets)
    run_lengths = np.column_stack(
        [sizes - (length - 1), np.full(len(sizes), length - 1)]
    )
    return np.repeat(np.tile([True, False], len(sizes)), run_lengths.ravel())


def _earlier_occurrence_mask(
    fragments: pa.Array, ids: np.ndarray, length: int
) -> np.ndarray:
    """Return a byte mask of the windows that also occur in an earlier document.

    Values are meaningful only at bytes where a full window starts.
    """
    encoded = fragments.dictionary_encode()
    texts = Texts.of(encoded.dictionary)
    dictionary_idx = vector(encoded.indices)
    doc_ranks = np.unique(ids, return_inverse=True)[1].astype(np.int32)
    sizes = np.diff(texts.offsets)
    sentinel_rank = np.int32(len(ids))
    min_ranks = np.full(len(sizes), sentinel_rank)
    np.minimum.at(min_ranks, dictionary_idx, doc_ranks)
    min_ranks = np.where(
        _window_start_mask(texts, length), np.repeat(min_ranks, sizes), sentinel_rank
    )

    suffix_array = build_suffix_array(texts.data)
    group_starts = np.flatnonzero(
        (compute_permuted_lcp(texts.data, suffix_array) < length).take(suffix_array)
    )
    group_min_ranks = np.minimum.reduceat(min_ranks.take(suffix_array), group_starts)
    min_ranks[suffix_array] = np.repeat(
        group_min_ranks, np.diff(group_starts, append=len(suffix_array))
    )
    sizes = sizes[dictionary_idx]
    return min_ranks.take(ranges(texts.offsets[dictionary_idx], sizes)) < np.repeat(
        doc_ranks, sizes
    )


def _resolve_salted_matches(matches: DataFrame, length: int) -> DataFrame:
    """Return the duplicates found within shards, plus those found by comparing across salts."""
    offsets_sql = f"sequence(0, coalesce(length(unsettled) - {length}, 0))"
    windows = matches.select(
        "*", F.explode(F.expr(offsets_sql)).alias("step")
    ).selectExpr(
        "block",
        *DOCUMENT_KEY,
        "start + step as start",
        f"if(unsettled is null, stop, start + step + {length}) as stop",
        f"substring(unsettled, step + 1, {length}) as window",
    )
    window_spec = Window.partitionBy(
        "window", F.when(F.isnull("window"), F.xxhash64(*DOCUMENT_KEY, "start"))
    )
    ranked = windows.withColumn("rank", F.rank().over(window_spec.orderBy("doc_id")))
    return ranked.where("window is null or rank > 1").select(
        "block", *DOCUMENT_KEY, "start", "stop"
    )


def _cut(rows: pa.Table, repeats: pa.Table) -> pa.Table:
    texts = Texts.of(rows["text"])
    base_offsets = rows.select(DOCUMENT_KEY).append_column(
        "base", pa.array(texts.offsets[:-1])
    )
    joined = repeats.join(
        base_offsets, DOCUMENT_KEY, join_type="inner", use_threads=False
    )
    coverage_deltas = np.zeros(len(texts.data) + 1, np.int32)
    for endpoint, delta in (("start", 1), ("stop", -1)):
        np.add.at(
            coverage_deltas,
            vector(joined["base"]) + vector(joined[endpoint]),
            np.int32(delta),
        )
    is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
    starts, stops = find_true_runs(is_removed, texts.offsets)
    list_offsets = starts.searchsorted(texts.offsets)
    base_offsets = texts.offsets[texts.rows_at(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, stops - base_offsets], ["start", "stop"]
    )
    sizes = np.diff(texts.offsets)
    removed_sizes = np.diff(lengths_to_offsets(stops - starts)[list_offsets])
    return to_table(
        doc_id=rows["doc_id"],
        n_bytes=sizes,
        spans=pa.ListArray.from_arrays(list_offsets.astype(np.int32), spans),
        kept_bytes=to_binary_array(texts.data[~is_removed], sizes - removed_sizes),
    )
