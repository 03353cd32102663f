"""Line-level deduplication: remove blocks of lines that align with an earlier document.

A *run* is a minimal sequence of lines that is long enough to be a block, and every block is covered
by the runs within it. Each shared run selects one *partner* for the documents that contain it: the
one with the smallest id. That document contains the whole run, so comparing against the others
would remove nothing more, and the number of candidate pairs is linear in the number of lines,
however many documents share a run.

A document's partners are processed in order of their rarest run, since a rare run points to the
text it was copied from rather than an unrelated document with the same footer. Each pair is aligned
with patience diff. Runs that selected the partner but remain unmatched, because they were moved or
repeated, are realigned starting from that run. There is no frequency cutoff for common lines.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache, cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoloom.functions.batches import ceil_div, to_arrow, vector
from genoloom.llm.corpus import DOCUMENT_KEY, select_keyed_texts, join_results
from genoloom.llm.patience import patience_matches
from genoloom.llm.tokens import GOLDEN_GAMMA, mix64, lengths_to_offsets
from genoloom.operators.keyed import group_round_robin, build_lookup_table
from genoloom.runtime import task_count

# Documents are aligned in batches of about this many lines; a partner is shuffled once per batch.
LINES_PER_BATCH = 50_000

# Lines of trailing context used to realign a moved run; a longer block takes several passes.
LINES_AFTER_RUN = 32

_BLOCK_SCHEMA = "struct<start: int, stop: int, partner_id: long>"
_DELETION_SCHEMA = (
    f"doc_id long, version long, blocks array<{_BLOCK_SCHEMA}>, keep array<boolean>"
)
_BLOCK_TYPE = pa.struct(
    {"start": pa.int32(), "stop": pa.int32(), "partner_id": pa.int64()}
)
_DELETION_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(DOCUMENT_KEY, pa.int64())
    | {"blocks": pa.list_(_BLOCK_TYPE), "keep": pa.list_(pa.bool_())}
)

LinePositions = dict[int, list[int]]


def remove_aligned_lines(docs: DataFrame, min_block_bytes: int = 50) -> DataFrame:
    """Remove duplicate blocks from ``text``, and add ``n_removed_lines`` and ``removed_blocks``.

    Lines are split on line feeds and compared with surrounding whitespace trimmed. A block is a
    sequence of lines that also appear consecutively, at any position, in the input text of a
    document with a smaller id. Every block of at least ``min_block_bytes`` is removed, so short
    lines that match by chance are kept. Blank lines aren't aligned and are removed only inside a
    block. ``removed_blocks`` lists each block's line range (zero-based, ``stop`` exclusive) and its
    partner; blocks may overlap.

    Every row is kept, even if its text becomes empty; a null text stays null. Rows with the same id
    aren't deduplicated against each other, and a row with a null id is never modified or used as a
    partner.
    """
    lines = _hash_lines(docs).checkpoint()
    total_lines = lines.agg(F.sum(F.size("hashes"))).first()[0] or 0
    num_batches = ceil_div(total_lines, LINES_PER_BATCH)
    num_tasks = task_count(docs.sparkSession, num_batches)
    batch_expr = f"int(pmod(xxhash64(doc_id), {max(num_batches, num_tasks)})) as batch"
    pairs = _find_candidate_pairs(lines, min_block_bytes).checkpoint()

    rarest_first = F.sort_array(
        F.collect_list(F.struct("holders", "partner", "named_by"))
    )
    doc_lines = (
        pairs.groupBy(*DOCUMENT_KEY)
        .agg(rarest_first.alias("partners"))
        .join(lines, DOCUMENT_KEY)
    )
    partner_keys = pairs.selectExpr(batch_expr, "partner.*").distinct()
    partner_lines = partner_keys.join(lines, DOCUMENT_KEY)
    grouped = [
        group_round_robin(df, "batch", tasks=num_tasks)
        for df in (doc_lines.selectExpr("*", batch_expr), partner_lines)
    ]
    cogrouped = grouped[0].cogroup(grouped[1])
    deletions = cogrouped.applyInArrow(
        lambda left, right: _align_documents(left, right, min_block_bytes),
        _DELETION_SCHEMA,
    )
    return join_results(docs, deletions, _remove_blocks)


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return the byte ``sizes`` of each text's lines and the ``hashes`` of its non-blank lines."""
    texts = select_keyed_texts(docs).where("doc_id is not null")
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r"))
    )
    hashed = texts.select(*DOCUMENT_KEY, trimmed.alias("lines")).selectExpr(
        *DOCUMENT_KEY,
        "transform(lines, line -> octet_length(line)) as sizes",
        "transform(array_remove(lines, ''), line -> xxhash64(line)) as hashes",
    )
    return hashed.dropDuplicates(DOCUMENT_KEY)


def _hash_minimal_runs(
    sizes: pa.Array, hashes: pa.Array, min_bytes: int
) -> pa.ListArray:
    """Return the hash, ``start`` and ``stop`` of each text's runs, indexed by non-blank line.

    One run starts at each line. Another ends at each line, to cover the short lines at the end of a
    block, and a third spans each line and the next, to cover blank lines a copy has between them.
    """
    line_hashes = vector(pc.list_flatten(hashes)).view(np.uint64)
    doc_offsets = lengths_to_offsets(vector(pc.list_value_length(hashes)))
    all_sizes = vector(pc.list_flatten(sizes))
    non_blank_indices = np.flatnonzero(all_sizes)
    byte_offsets = lengths_to_offsets(all_sizes[non_blank_indices])
    min_run_bytes = max(min_bytes, 1)
    forward_stops = byte_offsets.searchsorted(byte_offsets[:-1] + min_run_bytes)
    backward_starts = (
        byte_offsets.searchsorted(byte_offsets[1:] - min_run_bytes, "right") - 1
    )
    line_indices = np.arange(len(line_hashes))
    starts = np.concatenate([line_indices, backward_starts, line_indices])
    stops = np.concatenate(
        [forward_stops, line_indices + 1, np.maximum(forward_stops, line_indices + 2)]
    )
    within_doc = doc_offsets.searchsorted(starts, "right") == doc_offsets.searchsorted(
        stops
    )
    starts, stops = np.divmod(np.unique((starts << 32 | stops)[within_doc]), 1 << 32)

    run_hashes = np.zeros(len(starts), np.uint64)
    active = np.arange(len(starts))
    for step in range((stops - starts).max(initial=0)):
        active = active[starts[active] + step < stops[active]]
        run_hashes[active] = mix64(
            run_hashes[active] * GOLDEN_GAMMA + line_hashes[starts[active] + step]
        )
    doc_starts = doc_offsets[doc_offsets.searchsorted(starts, "right") - 1]
    runs = to_arrow(
        {
            "run": run_hashes.view(np.int64),
            "start": starts - doc_starts,
            "stop": stops - doc_starts,
        }
    )
    return pa.ListArray.from_arrays(
        starts.searchsorted(doc_offsets).astype(np.int32), runs
    )


def _find_candidate_pairs(lines: DataFrame, min_bytes: int) -> DataFrame:
    """Return one row per text and ``partner``.

    ``named_by`` lists the runs that selected the partner, and ``holders`` is the document frequency
    of the rarest of them.
    """

    def hash_runs(sizes: pa.Array, hashes: pa.Array) -> pa.Array:
        runs = _hash_minimal_runs(sizes, hashes, min_bytes)
        return pa.ListArray.from_arrays(runs.offsets, runs.values.field("run"))

    run_hashes = F.arrow_udf(hash_runs, "array<long>")("sizes", "hashes")
    doc_runs = lines.select(*DOCUMENT_KEY, run_hashes.alias("runs")).selectExpr(
        *DOCUMENT_KEY, "explode(array_distinct(runs)) as run"
    )
    run_stats = build_lookup_table(
        doc_runs,
        ["run"],
        F.count("*").alias("holders"),
        F.min("doc_id").alias("first"),
        F.min_by("version", "doc_id").alias("its_version"),
    )
    partner = F.struct(
        F.col("first").alias("doc_id"), F.col("its_version").alias("version")
    )
    duplicate_runs = doc_runs.join(run_stats.where("holders > 1"), "run").where(
        "first < doc_id"
    )
    return duplicate_runs.groupBy(*DOCUMENT_KEY, partner.alias("partner")).agg(
        F.min("holders").alias("holders"), F.collect_list("run").alias("named_by")
    )


class _LineIndex:
    """A text's non-blank line hashes, with position lookups for each line and each run."""

    def __init__(self, hashes: pa.ListScalar, runs: pa.ListScalar) -> None:
        self.lines = hashes.values.to_numpy().tolist()
        self.places = _index_positions(self.lines)
        self._runs = runs

    @cached_property
    def spans(self) -> dict[int, list[tuple[int, int]]]:
        spans = defaultdict(list)
        fields = (field.to_numpy().tolist() for field in self._runs.values.flatten())
        for run, start, stop in zip(*fields):
            spans[run].append((start, stop))
        return spans


def _align_documents(
    documents: pa.Table, partners: pa.Table, min_bytes: int
) -> pa.Table:
    row_by_key = {
        key: row
        for row, key in enumerate(
            zip(*(partners[name].to_pylist() for name in DOCUMENT_KEY))
        )
    }
    doc_runs, partner_runs = (
        _hash_minimal_runs(table["sizes"], table["hashes"], min_bytes)
        for table in (documents, partners)
    )

    @cache
    def get_partner_index(doc_id: int, version: int) -> _LineIndex:
        row = row_by_key[doc_id, version]
        return _LineIndex(partners["hashes"][row], partner_runs[row])

    deletions = []
    doc_indexes = map(_LineIndex, documents["hashes"], doc_runs)
    for document, doc_index in zip(
        documents.drop_columns("hashes").to_pylist(), doc_indexes
    ):
        blocks, keep_mask = _find_duplicate_blocks(
            document, doc_index, get_partner_index, min_bytes
        )
        if blocks:
            deletions.append(document | {"blocks": sorted(blocks), "keep": keep_mask})
    return pa.Table.from_pylist(deletions, _DELETION_ARROW_SCHEMA)


def _find_duplicate_blocks(
    document: dict,
    doc_index: _LineIndex,
    partner: Callable[..., _LineIndex],
    min_bytes: int,
) -> tuple[list[tuple[int, int, int]], list[bool]]:
    """Return the blocks a document duplicates from its partners and a mask of the lines to keep."""
    sizes = document["sizes"]
    line_numbers = [line_number for line_number, size in enumerate(sizes) if size]
    keep_mask, blocks = [True] * len(sizes), []

    def has_remaining_lines(first: int, last: int) -> bool:
        return any(keep_mask[line_numbers[first] : line_numbers[last] + 1])

    def delete_block(first: int, last: int, partner_id: int) -> None:
        start = line_numbers[first]
        stop = line_numbers[last] + 1
        if sum(sizes[start:stop]) >= min_bytes and has_remaining_lines(first, last):
            keep_mask[start:stop] = [False] * (stop - start)
            blocks.append((start, stop, partner_id))

    for candidate in document["partners"]:
        runs = [
            (start, stop - 1, run)
            for run in candidate["named_by"]
            for start, stop in doc_index.spans[run]
        ]
        if not any(has_remaining_lines(first, last) for first, last, _ in runs):
            continue
        partner_index, partner_id = (
            partner(**candidate["partner"]),
            candidate["partner"]["doc_id"],
        )
        for first, last in _find_common_blocks(doc_index.places, partner_index.places):
            delete_block(first, last, partner_id)
        for first, last, run in sorted(runs):
            if has_remaining_lines(first, last):
                # Both windows start with the run, so it aligns regardless of the lines that follow.
                partner_start = partner_index.spans[run][0][0]
                length = last + 1 - first + LINES_AFTER_RUN
                windows = (
                    doc_index.lines[first : first + length],
                    partner_index.lines[partner_start : partner_start + length],
                )
                for start, end in _find_common_blocks(*map(_index_positions, windows)):
                    delete_block(first + start, first + end, partner_id)
    return blocks, keep_mask


def _index_positions(hashes: list[int]) -> LinePositions:
    positions = defaultdict(list)
    for position, line in enumerate(hashes):
        positions[line].append(position)
    return positions


def _find_common_blocks(
    positions: LinePositions, other: LinePositions
) -> Iterator[tuple[int, int]]:
    """Yield the first and last line, in ``positions``, of each block that aligns with ``other``.

    Lines present on only one side can't match and are filtered out first, so the cost scales with
    the overlap rather than with the length of the longer document.
    """
    common = positions.keys() & other.keys()
    left = sorted((position, line) for line in common for position in positions[line])
    right = sorted((position, line) for line in common for position in other[line])
    matches = patience_matches([line for _, line in left], [line for _, line in right])
    matched_positions = [
        (left[i][0], right[j][0], rank) for rank, (i, j) in enumerate(matches)
    ]
    for _, block in groupby(
        matched_positions, lambda match: (match[0] - match[2], match[1] - match[2])
    ):
        lines = [match[0] for match in block]
        yield lines[0], lines[-1]


def _remove_blocks(found: Column) -> dict[str, Column]:
    kept_lines = F.filter(
        F.split("text", "\n"), lambda _, line_number: F.get(found["keep"], line_number)
    )
    return {
        "text": F.when(found.isNull(), F.col("text")).otherwise(
            F.array_join(kept_lines, "\n")
        ),
        "n_removed_lines": F.coalesce(
            F.array_size(F.array_remove(found["keep"], True)), F.lit(0)
        ),
        "removed_blocks": F.coalesce(
            found["blocks"], F.array().cast(f"array<{_BLOCK_SCHEMA}>")
        ),
    }
