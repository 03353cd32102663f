"""Token alignment between two tokenizers, A and B, applied to the same texts.

Cross-vocabulary distillation needs to know which tokens cover the same bytes. Within a batch, an
as-of join keyed by document matches each token to the other side's token covering its first byte.
Two tokens *overlap* if and only if one covers the other's first byte, so the union of both join
directions gives all overlaps. Overlapping tokens that end at the same offset form a *link*, and
each link ends a *group*: the shortest run of tokens on both sides that decode to the same bytes.

In every link, one token is a suffix of the other. The number of distinct linked id pairs is
therefore on the order of the vocabularies' total size in bytes, regardless of corpus size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from genoloom.functions.batches import concat_bytes, to_arrow, to_batch, vector
from genoloom.llm.corpus import text_or_empty, with_derived_columns
from genoloom.llm.tokens import (
    to_binary_array,
    lengths_to_offsets,
    iter_row_slices,
    text_udf,
)
from genoloom.llm.vocabularies import EncodedTexts, TokenizerPair
from genoloom.runtime import collect_bounded

# Encode in large slices to benefit from repeated words, and merge in slices that fit in cache.
_SLICE_BYTES = 12 << 20
_MERGE_BYTES = 1 << 18

_INDEX_PAIRS_TYPE = "array<struct<a: int, b: int>>"
_ALIGNMENT_SCHEMA = f"a_ids array<int>, b_ids array<int>, overlaps {_INDEX_PAIRS_TYPE}, links {_INDEX_PAIRS_TYPE}"
_SUMMARY_SCHEMA = (
    "n_a long, n_b long, n_groups long, groups_sha256 string, linked_ids binary"
)
_SUPPORT_COLUMNS = ("n_links", "n_best", "count_sum")


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Add ``a_ids`` and ``b_ids``, plus ``overlaps`` and ``links`` as index pairs into those arrays.

    Each text is encoded in full with one leading space, and special token strings are treated as
    plain text. Null and empty texts produce no tokens, nor do texts that fail to round-trip through
    either tokenizer. Rows are aligned independently, regardless of id.
    """
    return _with_alignment(
        docs, tokenizers, lambda aligned, _: aligned, _ALIGNMENT_SCHEMA
    )


def summarise_alignments(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Align as in :func:`align_tokens`, but reduce the result to a compact summary within the task.

    Adds the counts ``n_a, n_b, n_groups``, the packed ``linked_ids``, and ``groups_sha256``: the
    digest of the groups' ids serialised as ``a1,a2|b1;a3|b2,b3``, or '' if there are no tokens.
    """
    return _with_alignment(docs, tokenizers, _summarise_batch, _SUMMARY_SCHEMA)


def count_links(summaries: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Count links per id pair, including duplicate rows, returning ``a_id, b_id, count, is_best``.

    ``is_best`` marks the pairs with the highest count for their B id, including ties. These pairs
    map B's vocabulary to A's.
    """
    id_type = tokenizers.id_type

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_keys, counts = np.unique(
                _pack_pair_keys(batch[0], id_type), return_counts=True
            )
            yield to_batch(
                a_id=pair_keys >> 32, b_id=pair_keys & 0xFFFFFFFF, count=counts
            )

    partial_counts = summaries.select("linked_ids").mapInArrow(
        count_pairs, "a_id long, b_id long, count long"
    )
    totals = partial_counts.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
    return totals.selectExpr(
        "*", "count = max(count) over (partition by b_id) as is_best"
    )


def with_link_support(
    summaries: DataFrame, link_counts: DataFrame, tokenizers: TokenizerPair
) -> DataFrame:
    """Add ``n_links``, ``n_best`` (links that are best pairs) and ``count_sum`` (total pair count).

    Pairs missing from the :func:`count_links` output count as 0. Low support indicates a text that
    the two tokenizers split in unusual ways.
    """
    # At most two ids per vocabulary decode to the same bytes: a regular token and a byte fallback.
    num_suffixes = sum(
        int(vocabulary.lengths.sum()) for vocabulary in tokenizers.vocabularies
    )
    counts_table = collect_bounded(link_counts, 2 * num_suffixes, "pairs of linked ids")
    keys = pd.Index(vector(counts_table["a_id"]) << 32 | vector(counts_table["b_id"]))
    columns = [
        np.append(vector(counts_table[name]), 0) for name in ("is_best", "count")
    ]
    broadcast_lookup = summaries.sparkSession.sparkContext.broadcast((keys, columns))
    id_type = tokenizers.id_type

    def compute_support(linked_ids: pa.Array) -> dict[str, np.ndarray]:
        lookup_keys, lookup_columns = broadcast_lookup.value
        row_idx = lookup_keys.get_indexer(_pack_pair_keys(linked_ids, id_type))
        link_offsets = lengths_to_offsets(vector(pc.binary_length(linked_ids))) // (
            2 * id_type.itemsize
        )
        prefix_sums = link_offsets, *(
            lengths_to_offsets(column[row_idx])[link_offsets]
            for column in lookup_columns
        )
        return dict(zip(_SUPPORT_COLUMNS, map(np.diff, prefix_sums)))

    schema = ", ".join(f"{name} long" for name in _SUPPORT_COLUMNS)
    return _with_struct_fields(
        summaries, text_udf(compute_support, schema)("linked_ids"), schema
    )


def _with_struct_fields(docs: DataFrame, struct_col: Column, schema: str) -> DataFrame:
    field_names = StructType.fromDDL(schema).fieldNames()
    return with_derived_columns(
        docs, struct_col, lambda struct: {name: struct[name] for name in field_names}
    )


def _with_alignment(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    postprocess: Callable[..., dict],
    schema: str,
) -> DataFrame:
    def align(texts: pa.Array) -> pa.Array:
        encodings = tokenizers.encode(texts)
        row_slices = list(iter_row_slices(texts, _MERGE_BYTES)) or [slice(0, 0)]
        aligned = (
            _align_batch(*(encoded.of_texts(rows) for encoded in encodings))
            for rows in row_slices
        )
        return pa.concat_arrays(
            [to_arrow(postprocess(batch, tokenizers)) for batch in aligned]
        )

    alignment_col = text_udf(align, schema, _SLICE_BYTES)(
        F.make_valid_utf8(text_or_empty())
    )
    return _with_struct_fields(docs, alignment_col, schema)


def _align_batch(a: EncodedTexts, b: EncodedTexts) -> dict[str, pa.Array]:
    (tokens_a, ends_a), (tokens_b, ends_b) = _token_frame(a), _token_frame(b)
    pairs_from_a = np.arange(len(a.ids)) << 32 | _covering_token_indices(
        tokens_a, tokens_b
    )
    pairs_from_b = _covering_token_indices(tokens_b, tokens_a) << 32 | np.arange(
        len(b.ids)
    )
    sorted_pairs = np.sort(np.concatenate([pairs_from_a, pairs_from_b]), kind="stable")
    distinct_pairs = sorted_pairs[np.diff(sorted_pairs, prepend=-1) > 0]
    overlaps = distinct_pairs >> 32, distinct_pairs & 0xFFFFFFFF
    link_idx = np.flatnonzero(ends_a.take(overlaps[0]) == ends_b.take(overlaps[1]))

    def group_by_text(a_idx: np.ndarray, b_idx: np.ndarray) -> pa.Array:
        list_offsets = a_idx.searchsorted(a.offsets)
        local_indices = {
            name: (
                token_idx - encoded.offsets[:-1].repeat(np.diff(list_offsets))
            ).astype(np.int32)
            for name, token_idx, encoded in (("a", a_idx, a), ("b", b_idx, b))
        }
        return _to_list_array(list_offsets, local_indices)

    return {
        "a_ids": _to_list_array(a.offsets, a.ids),
        "b_ids": _to_list_array(b.offsets, b.ids),
        "overlaps": group_by_text(*overlaps),
        "links": group_by_text(*(token_idx.take(link_idx) for token_idx in overlaps)),
    }


def _token_frame(encoded: EncodedTexts) -> tuple[pd.DataFrame, np.ndarray]:
    """Return a ``document, start, token`` frame and the tokens' end offsets.

    Offsets are cumulative across the batch, so they are sorted as the as-of join requires.
    """
    byte_offsets = lengths_to_offsets(encoded.lengths)
    doc_idx = np.arange(len(encoded.offsets) - 1).repeat(np.diff(encoded.offsets))
    columns = {
        "document": doc_idx,
        "start": byte_offsets[:-1],
        "token": np.arange(len(doc_idx)),
    }
    return pd.DataFrame(columns, copy=False), byte_offsets[1:]


def _covering_token_indices(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """For each left token, return the index of the last right token starting at or before it."""
    merged = pd.merge_asof(
        left[["document", "start"]], right, on="start", by="document"
    )
    return merged["token"].to_numpy(np.int64)


def _to_list_array(offsets: np.ndarray, values: np.ndarray | dict) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), to_arrow(values))


def _summarise_batch(aligned: dict[str, pa.Array], tokenizers: TokenizerPair) -> dict:
    links = aligned["links"]
    n_a, n_b, n_groups = (
        vector(aligned[name].value_lengths()).astype(np.int64)
        for name in ("a_ids", "b_ids", "links")
    )
    ids = [vector(aligned[name].flatten()) for name in ("a_ids", "b_ids")]
    group_ends = [
        vector(links.flatten().field(side))
        + lengths_to_offsets(counts)[:-1].repeat(n_groups)
        for side, counts in (("a", n_a), ("b", n_b))
    ]
    linked_ids = np.column_stack(
        [side_ids.take(ends) for side_ids, ends in zip(ids, group_ends)]
    )
    return {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": n_groups,
        "groups_sha256": _group_digests(ids, group_ends, n_a + n_b, tokenizers.size),
        "linked_ids": to_binary_array(
            linked_ids.astype(tokenizers.id_type).ravel(), 2 * n_groups
        ),
    }


@lru_cache(1)
def _token_id_strings(size: int) -> pa.Array:
    """Format every id with each delimiter: within a group, ending its A side, and ending the group."""
    return pa.array(
        [f"{token_id}{delimiter}" for delimiter in ",|;" for token_id in range(size)],
        pa.large_string(),
    )


def _group_digests(
    ids: list[np.ndarray],
    group_ends: list[np.ndarray],
    token_counts: np.ndarray,
    size: int,
) -> pa.Array:
    """Return the SHA-256 digest of each text's serialised groups.

    For each side, ``ids`` holds the token ids and ``group_ends`` the index of each group's last
    token. ``token_counts`` holds each text's total token count across both sides.
    """
    run_lengths = np.column_stack(
        [np.diff(ends, prepend=-1) for ends in group_ends]
    ).ravel()
    sides = np.tile(np.array([0, 1], np.uint8), len(group_ends[0])).repeat(run_lengths)
    string_idx = np.empty(len(sides), np.int32)
    for side in range(2):
        positions = np.flatnonzero(sides == side)
        string_idx[positions] = ids[side]
        string_idx[positions.take(group_ends[side])] += (side + 1) * size
    id_strings = _token_id_strings(size).take(string_idx)
    serialised = memoryview(concat_bytes(id_strings))
    text_offsets = lengths_to_offsets(vector(pc.binary_length(id_strings)))[
        lengths_to_offsets(token_counts)
    ].tolist()
    digests = [
        hashlib.sha256(serialised[lo : hi - 1]).hexdigest() * (lo < hi)
        for lo, hi in pairwise(text_offsets)
    ]
    return pa.array(digests, pa.string())


def _pack_pair_keys(linked_ids: pa.Array, id_type: np.dtype) -> np.ndarray:
    ids = np.frombuffer(concat_bytes(linked_ids), id_type)
    return ids[0::2].astype(np.int64) << 32 | ids[1::2]
