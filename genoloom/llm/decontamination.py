"""Detect benchmark passages in training documents, allowing for word substitutions.

A *spaced seed* is a hash of a few nearby words in which a fixed mask ignores some positions (Ma,
Tromp and Li 2002). The masks are chosen so that, for any allowed substitutions in a window, at
least one mask placement avoids them all. Items too short for that guarantee use a shorter mask.
Document seeds are joined with benchmark seeds, and each hit is then verified by comparing the
surrounding words.

A fixed-size Bloom filter drops nearly all document seeds before the shuffle. A larger benchmark
raises its false positive rate but never causes missed matches. For seeds shared by many items, such
as those in stock phrases, the join key includes one extra word. This avoids pairing all of those
items with every document that contains the phrase.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genoloom.errors import InputError
from genoloom.functions.batches import (
    batch_udf,
    to_binary_array,
    binary_to_numeric_matrix,
    evaluate_once,
    to_batch,
    vector,
)
from genoloom.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    text_or_empty,
    join_results,
)
from genoloom.llm.tokens import (
    GOLDEN_GAMMA,
    Texts,
    Tokens,
    mix64,
    split_text_batches,
    text_udf,
)
from genoloom.operators.keyed import build_lookup_table

BLOOM_FILTER_WORDS = 1 << 20

# A seed that occurs more often than this in the benchmark is treated as *common* (a hot join key).
MAX_SEED_FREQUENCY = 8

_OVERLAP_SCHEMA = "struct<start: long, stop: long, item_id: long, item_start: long>"
_SEED_SCHEMA = "seed long, place long, n_words long, context binary"


@dataclass(frozen=True)
class MatchConfig:
    """Match settings: an overlap is ``window`` words with at most ``substitutions`` mismatches."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window:
            raise InputError("substitutions must be from 0 to one less than the window")
        for length in range(self.window, 0, -1):
            if (
                substituted := self._missed(self.masks_for(length), length)
            ) is not None:
                raise InputError(
                    f"the masks miss {length} words of which {substituted} are replaced"
                )

    def masks_for(self, length: int) -> tuple[str, ...]:
        """Return the masks needed to detect an item of ``length`` words.

        If ``masks`` could miss the item, fall back to the substring of a configured or all-ones
        mask that keeps the most words while still guaranteeing a hit.
        """
        if length >= self.window or self._missed(self.masks, length) is None:
            return self.masks
        submasks = {
            mask[first : last + 1]
            for mask in (*self.masks, "1" * length)
            for first, last in combinations_with_replacement(_mask_positions(mask), 2)
        }
        sorted_by_weight = sorted(
            submasks, key=lambda mask: (-mask.count("1"), len(mask), mask)
        )
        return next(
            (mask,) for mask in sorted_by_weight if self._missed([mask], length) is None
        )

    def _missed(self, masks: Iterable[str], length: int) -> tuple[int, ...] | None:
        """Return allowed substitution positions that no mask placement avoids, or ``None``."""
        placements = [
            {shift + position for position in positions}
            for positions in map(_mask_positions, masks)
            for shift in range(length - positions[-1])
        ]
        for substituted in combinations(
            range(length), length * self.substitutions // self.window
        ):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                return substituted
        return None


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return maximal overlaps as ``doc_id, version, start, stop, item_id, item_start``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Positions are counted in words, which are
    case-insensitive runs of letters and digits. An item shorter than the window, even a single
    word, must match over its full length with proportionally fewer substitutions. Null items and
    items without words never match.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    masks = _get_required_masks(items, config)
    item_seeds = (
        _extract_seeds(items, config.window, masks)
        .withColumnsRenamed(
            {"place": "item_place", "n_words": "item_words", "context": "item_context"}
        )
        .checkpoint()
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )
    doc_seeds = _extract_seeds(
        select_keyed_texts(docs), config.window, masks, bloom_filter
    )
    # Verify in a separate stage to reduce skew from common seeds and use one Python worker per task.
    hits = _find_seed_hits(doc_seeds, item_seeds, config).hint("rebalance")

    def verify_hits(
        doc_context: pa.Array, item_context: pa.Array, item_words: pa.Array
    ) -> dict:
        contexts = (
            binary_to_numeric_matrix(context, np.uint32)
            for context in (doc_context, item_context)
        )
        return _verify_and_extend_hits(*contexts, vector(item_words), config)

    verify_udf = batch_udf(
        verify_hits, "before long, after long", width=8 * config.window
    )
    verified = hits.withColumn(
        "reach", evaluate_once(verify_udf("context", "item_context", "item_words"))
    )
    overlaps = verified.where("reach.after > 0").selectExpr(
        *DOCUMENT_KEY,
        "item_id",
        "place - item_place as diagonal",
        "place - reach.before as start",
        "place + reach.after as stop",
    )
    return _merge_overlaps(overlaps)


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    min_words: int = 5,
) -> DataFrame:
    """Add a ``contaminated`` flag and sorted ``overlaps`` from :func:`find_benchmark_overlaps`.

    Overlaps shorter than ``min_words``, which can only come from items that short, are listed but
    do not set the flag, because unrelated texts can share a few words by chance.

    Each row is evaluated on its own text, regardless of its id. Null or empty texts are never
    flagged, and nothing is flagged if the benchmark is empty.
    """
    overlap_struct = F.struct("start", "stop", "item_id", "item_start")
    overlaps_by_doc = find_benchmark_overlaps(docs, benchmark, config).groupBy(
        *DOCUMENT_KEY
    )
    results = overlaps_by_doc.agg(
        F.sort_array(F.collect_list(overlap_struct)).alias("overlaps")
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        overlaps = F.coalesce(
            result["overlaps"], F.array().cast(f"array<{_OVERLAP_SCHEMA}>")
        )
        min_length = min(min_words, config.window)
        is_contaminated = F.exists(
            overlaps, lambda overlap: overlap["stop"] - overlap["start"] >= min_length
        )
        return {"contaminated": is_contaminated, "overlaps": overlaps}

    return join_results(docs, results, build_output_columns)


def _find_seed_hits(
    doc_seeds: DataFrame, item_seeds: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join document and item seeds, adding a *probe* to the join key for common seeds.

    A probe is a hash of one nearby word and its offset. Documents emit all of their probes, while
    items emit only their rarest.
    """
    seed_flags = build_lookup_table(
        item_seeds, ["seed"], (F.count("*") > MAX_SEED_FREQUENCY).alias("common")
    )
    common_seeds = seed_flags.where("common").checkpoint()
    if common_seeds.isEmpty():
        return doc_seeds.join(item_seeds, "seed")
    max_offset = config.window - 1
    offsets_expr = f"explode(if(common, sequence(-{max_offset}, {max_offset}), array(0))) as offset"

    def add_probes(seeds: DataFrame, context_column: str) -> DataFrame:
        exploded = seeds.join(common_seeds, "seed", "left").selectExpr(
            "*", offsets_expr
        )
        word_expr = f"substring({context_column}, 4 * (offset + {max_offset}) + 1, 4)"
        return exploded.selectExpr(
            "*", f"if(common, xxhash64(offset, {word_expr}), 0) as probe"
        )

    item_probes = add_probes(item_seeds, "item_context")
    selected_probes = item_probes.where("common is null").unionByName(
        _select_rarest_probes(item_probes.where("common"), config)
    )
    return add_probes(doc_seeds, "context").join(
        selected_probes.drop("common", "offset"), ["seed", "probe"]
    )


def _select_rarest_probes(probes: DataFrame, config: MatchConfig) -> DataFrame:
    """Keep the ``substitutions + 1`` rarest probes in each item window covering the seed position."""
    probe_counts = build_lookup_table(
        probes, ["seed", "probe"], F.count("*").alias("holders")
    )
    start_bounds = probes.join(probe_counts, ["seed", "probe"]).selectExpr(
        "*",
        f"least(item_words, {config.window}) as length",
        "greatest(greatest(offset, 0) - length + 1, -item_place) as earliest",
        "least(offset, 0, item_words - item_place - length) as latest",
    )
    item_windows = start_bounds.where("earliest <= latest").selectExpr(
        "*", "explode(sequence(earliest, latest)) as start"
    )
    window_spec = Window.partitionBy(
        "seed", "item_id", "item_place", "item_words", "item_context", "start"
    )
    ranked = item_windows.withColumn(
        "rank", F.dense_rank().over(window_spec.orderBy("holders", "offset"))
    )
    return (
        ranked.where(F.col("rank") <= config.substitutions + 1)
        .select(probes.columns)
        .distinct()
    )


def _tokenize(texts: pa.Array) -> Tokens:
    return Texts.of(pc.utf8_lower(texts)).terms()


def _get_required_masks(items: DataFrame, config: MatchConfig) -> dict[str, list[int]]:
    """Map each required mask to the item lengths that use it, capped at the window size."""
    word_count_udf = text_udf(
        lambda texts: _tokenize(texts).counts.clip(max=config.window), "long"
    )
    lengths = (
        items.select(word_count_udf(F.make_valid_utf8("text"))).distinct().collect()
    )
    masks: dict[str, list[int]] = {}
    for length in sorted(length for (length,) in lengths if length):
        for mask in config.masks_for(length):
            masks.setdefault(mask, []).append(length)
    return masks


def _extract_seeds(
    texts: DataFrame,
    window: int,
    masks: dict[str, list[int]],
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    """Return one row per seed, with hashes of the surrounding words and the non-text input columns.

    Benchmark items (no ``bloom_filter``) use only the masks for their length. Documents use every
    mask and keep the seeds that pass ``bloom_filter``.
    """
    keys = texts.drop("text")
    context_offsets = np.arange(1 - window, window)

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = _tokenize(batch["text"])
            hashes = words.hashes()
            for mask_index, (mask, lengths) in enumerate(masks.items()):
                mask_offsets = _mask_positions(mask)
                seeds = np.full(
                    max(len(hashes) - mask_offsets[-1], 0), mask_index, np.uint64
                )
                for offset in mask_offsets:
                    seeds = seeds * GOLDEN_GAMMA + hashes[offset : offset + len(seeds)]
                seeds = mix64(seeds).view(np.int64)
                positions = (
                    _query_bloom_filter(bloom_filter.value, seeds)
                    if bloom_filter
                    else np.arange(len(seeds))
                )
                rows = words.offsets.searchsorted(positions, "right") - 1
                is_valid = positions + mask_offsets[-1] < words.offsets[rows + 1]
                if not bloom_filter:
                    is_valid &= np.isin(words.counts[rows].clip(max=window), lengths)
                positions = positions[is_valid]
                rows = rows[is_valid]
                context_indices = positions[:, None] + context_offsets
                text_starts = words.offsets[rows, None]
                in_bounds = (context_indices >= text_starts) & (
                    context_indices < text_starts + words.counts[rows, None]
                )
                context = (
                    hashes.take(context_indices, mode="clip").astype(np.uint32) | 1
                ) * in_bounds
                key_batch = batch.drop_columns("text").take(rows)
                yield to_batch(
                    **dict(zip(key_batch.column_names, key_batch.columns)),
                    seed=seeds[positions],
                    place=positions - words.offsets[rows],
                    n_words=words.counts[rows],
                    context=to_binary_array(context),
                )

    sanitised = texts.withColumn("text", F.make_valid_utf8("text"))
    return sanitised.mapInArrow(
        generate_seeds, f"{keys.schema.toNullable().toDDL()}, {_SEED_SCHEMA}"
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets two bits of one 64-bit word."""
    bits_expr = (
        "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63))"
    )
    word_index = F.expr(f"shiftright(seed, 12) & {BLOOM_FILTER_WORDS - 1} as word")
    collected = (
        seeds.groupBy(word_index).agg(F.expr(f"bit_or({bits_expr}) as bits")).toArrow()
    )
    bloom_filter = np.zeros(BLOOM_FILTER_WORDS, np.int64)
    bloom_filter[vector(collected["word"])] = vector(collected["bits"])
    return bloom_filter


def _query_bloom_filter(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    bits = 1 << (seeds & 63) | 1 << (seeds >> 6 & 63)
    return np.flatnonzero(
        bloom_filter.take(seeds >> 12 & len(bloom_filter) - 1) & bits == bits
    )


def _verify_and_extend_hits(
    doc_context: np.ndarray,
    item_context: np.ndarray,
    item_words: np.ndarray,
    config: MatchConfig,
) -> dict[str, np.ndarray]:
    """Return how far matching windows extend on each side of a hit; ``after`` is 0 if none match."""
    window = config.window
    lengths = item_words.clip(max=window)[:, None]
    mismatches = np.where(
        (doc_context == 0) | (item_context == 0), window, doc_context != item_context
    )
    prefix_sums = np.pad(mismatches.cumsum(axis=1), ((0, 0), (1, 0)))
    stops = np.arange(window) + lengths
    mismatch_counts = (
        np.take_along_axis(prefix_sums, stops, axis=1) - prefix_sums[:, :window]
    )
    is_match = (mismatch_counts <= lengths * config.substitutions // window) & (
        stops >= window
    )
    after = (lengths[:, 0] - is_match[:, ::-1].argmax(axis=1)) * is_match.any(axis=1)
    return {"before": window - 1 - is_match.argmax(axis=1), "after": after}


def _merge_overlaps(overlaps: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping intervals within each document-item alignment."""
    alignment_key = [*DOCUMENT_KEY, "item_id", "diagonal"]
    window_spec = Window.partitionBy(*alignment_key).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = overlaps.distinct().withColumn("gap", F.col("start") > prev_max_stop)
    islands = gaps.withColumn("island", F.count_if("gap").over(window_spec)).groupBy(
        *alignment_key, "island"
    )
    merged = islands.agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return merged.selectExpr(
        *DOCUMENT_KEY, "start", "stop", "item_id", "start - diagonal as item_start"
    )
