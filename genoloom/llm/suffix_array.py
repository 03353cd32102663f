"""Suffix array and permuted longest common prefix (PLCP) array construction for a single shard.

Suffixes are sorted with SA-IS (Nong, Zhang and Chan 2009). The PLCP array is computed from the
irreducible LCP values (Kärkkäinen, Manzini and Puglisi 2009).
"""

from __future__ import annotations

import numpy as np

from genoloom.llm.tokens import sliding_uint64, lengths_to_offsets, ranges

# Below this many filled slots, vectorised operations are slower than a scalar loop.
_SHORT_RUN_LENGTH = 48
_SCALAR_STEPS = 256


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.int32)
    np.add(data, 1, out=symbols[:-1], dtype=np.int32)
    return _sais(symbols)[1:]


def _sais(symbols: np.ndarray) -> np.ndarray:
    """Run SA-IS on a string terminated by a unique zero sentinel."""
    bucket_sizes = np.bincount(symbols)
    suffix_array = np.empty(len(symbols), np.int32)
    if bucket_sizes.max() == 1:
        suffix_array[lengths_to_offsets(bucket_sizes)[symbols]] = np.arange(
            len(symbols)
        )
        return suffix_array

    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    l_pass = _InducedSortPass(symbols, ~is_s_type, len(bucket_sizes))
    s_pass = _InducedSortPass(
        len(bucket_sizes) - 1 - symbols,
        np.append(is_s_type[:-1], False),
        len(bucket_sizes),
    )

    def induce(lms_positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        l_suffixes = l_pass.induce(lms_positions)
        return (
            l_suffixes,
            np.append(s_pass.induce(l_suffixes[::-1]), np.int32(len(symbols) - 1))[
                ::-1
            ],
        )

    lms_positions = np.flatnonzero(is_lms)
    lms_by_first_symbol = np.sort(
        symbols[lms_positions].astype(np.int64) << 32 | lms_positions
    ).astype(np.int32)
    _, partially_sorted = induce(lms_by_first_symbol)
    reduced_string = _rank_lms_substrings(
        symbols, lms_positions, partially_sorted.compress(is_lms.take(partially_sorted))
    )
    l_suffixes, s_suffixes = induce(lms_positions.take(_sais(reduced_string)))

    # Within each bucket, L-type suffixes sort before S-type suffixes.
    run_lengths = np.column_stack([l_pass.sizes, bucket_sizes - l_pass.sizes]).ravel()
    is_l_slot = np.repeat(np.tile([True, False], len(bucket_sizes)), run_lengths)
    suffix_array[is_l_slot], suffix_array[~is_l_slot] = l_suffixes, s_suffixes
    return suffix_array


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next suffix). The last is always S-type."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_ascending = (symbols[:-1] < symbols[1:]).take(run_ends)
    return np.append(np.repeat(is_ascending, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring, in text order."""
    lms_idx = np.empty(len(symbols), np.int32)
    lms_idx[lms_positions] = np.arange(len(lms_positions))
    lms_idx = lms_idx.take(sorted_lms)
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1).take(lms_idx)
    same_length_idx = np.flatnonzero(lengths[1:] == lengths[:-1])
    lengths = lengths.take(same_length_idx)
    positions = ranges(sorted_lms.take(same_length_idx), lengths)
    left_symbols = symbols.take(positions)
    positions += np.repeat(np.diff(sorted_lms).take(same_length_idx), lengths)
    cumulative_mismatches = np.cumsum(
        left_symbols != symbols.take(positions), dtype=np.int32
    )
    is_new_rank = np.ones(len(lms_positions), bool)
    is_new_rank[same_length_idx + 1] = (
        np.diff(cumulative_mismatches.take(np.cumsum(lengths) - 1), prepend=0) > 0
    )
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[lms_idx] = np.cumsum(is_new_rank) - 1
    return ranks


class _InducedSortPass:
    """One induced sorting pass: each scanned suffix inserts its predecessor into the right bucket.

    Filled slots never change, so the whole run up to the first empty slot can be processed in one
    vectorised step.
    """

    def __init__(
        self, buckets: np.ndarray, is_induced: np.ndarray, alphabet_size: int
    ) -> None:
        self.buckets = buckets
        self.sizes = np.bincount(buckets.compress(is_induced), minlength=alphabet_size)
        self.targets = np.full(len(buckets), -1, np.int32)
        self.targets[1:] += ((buckets + 1) * is_induced)[:-1]

    def induce(self, sorted_suffixes: np.ndarray) -> np.ndarray:
        """Induce the order of this pass's suffix type from sorted suffixes of the other type."""
        seeds = sorted_suffixes.compress(self.targets.take(sorted_suffixes) >= 0)
        seed_buckets = self.buckets.take(seeds)
        bucket_heads = lengths_to_offsets(
            self.sizes + np.bincount(seed_buckets, minlength=len(self.sizes))
        )
        slots = np.full(bucket_heads[-1], -1, np.int32)
        seed_slots = np.cumsum(self.sizes).take(seed_buckets) + np.arange(len(seeds))
        slots[seed_slots] = seeds
        cursor, chunk_size = 0, 1024
        while cursor < len(slots):
            chunk = slots[cursor : cursor + chunk_size]
            min_idx = int(chunk.argmin())
            run_length = min_idx if chunk[min_idx] < 0 else len(chunk)
            if run_length < _SHORT_RUN_LENGTH:
                run_length = _SCALAR_STEPS
                self._pass_singly(slots, bucket_heads, cursor)
            else:
                self._pass_together(slots, bucket_heads, chunk[:run_length])
            cursor = cursor + run_length
            chunk_size = min(4 * run_length, 1 << 16)
        slots[seed_slots] = -1
        return slots.compress(slots >= 0)

    def _pass_together(
        self, slots: np.ndarray, bucket_heads: np.ndarray, suffixes: np.ndarray
    ) -> None:
        targets = self.targets.take(suffixes)
        active_idx = (targets >= 0).nonzero()[0]
        if not len(active_idx):
            return
        sort_keys = targets.take(active_idx).astype(np.int64) << 32 | active_idx
        sort_keys.sort()
        targets = sort_keys >> 32
        is_boundary = np.ones(len(sort_keys) + 1, bool)
        np.not_equal(targets[1:], targets[:-1], out=is_boundary[1:-1])
        boundaries = is_boundary.nonzero()[0]
        group_starts = boundaries[:-1]
        counts = boundaries[1:] - boundaries[:-1]
        buckets = targets.take(group_starts)
        next_free = bucket_heads.take(buckets)
        positions = (next_free - group_starts).repeat(counts) + np.arange(
            len(sort_keys)
        )
        slots[positions] = suffixes.take(sort_keys & 0xFFFFFFFF) - 1
        bucket_heads[buckets] = next_free + counts

    def _pass_singly(
        self, slots: np.ndarray, bucket_heads: np.ndarray, start: int
    ) -> None:
        slots_view = memoryview(slots)
        heads_view = memoryview(bucket_heads)
        targets_view = memoryview(self.targets)
        for suffix in slots_view[start : start + _SCALAR_STEPS]:
            if (bucket := targets_view[suffix]) >= 0:
                slots_view[heads_view[bucket]] = suffix - 1
                heads_view[bucket] += 1


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in the suffix array, in text order."""
    size = len(data)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    # If both suffixes are preceded by the same byte, the LCP is the previous position's minus one.
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = data[:-1] == data.take(predecessors[1:] - 1)
    irreducible_idx = np.flatnonzero(
        ~is_reducible | (predecessors == 0) | (predecessors == size)
    )
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible_idx] = irreducible_idx + _common_prefix_lengths(
        data, irreducible_idx, predecessors.take(irreducible_idx)
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing 8-byte words in doubling strides."""
    words = sliding_uint64(data)
    max_lengths = len(data) - np.maximum(left, right)
    lengths = _count_matching_low_bytes(words[left] ^ words[right]).astype(np.int64)
    active_idx = np.flatnonzero(lengths == 8)
    stride = 1
    while len(active_idx):
        offsets = lengths[active_idx, None] + 8 * np.arange(stride)
        offsets = np.minimum(offsets, max_lengths[active_idx, None])
        match_counts = _count_matching_low_bytes(
            words[left[active_idx, None] + offsets]
            ^ words[right[active_idx, None] + offsets]
        )
        first_mismatch = (match_counts < 8).argmax(axis=1)
        tail_bytes = match_counts[np.arange(len(active_idx)), first_mismatch]
        lengths[active_idx] += np.where(
            tail_bytes < 8, 8 * first_mismatch + tail_bytes, 8 * stride
        )
        active_idx = active_idx[
            (tail_bytes == 8) & (lengths[active_idx] < max_lengths[active_idx])
        ]
        stride = 2 * stride
    return np.minimum(lengths, max_lengths)


def _count_matching_low_bytes(xor_words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(~xor_words & (xor_words - np.uint64(1))) >> 3
