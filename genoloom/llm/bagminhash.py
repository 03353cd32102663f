"""Bags of word shingles and their BagMinHash signatures (Ertl 2018).

Weights are discretised to integer levels. Each level of each element has a Poisson process of
rate 1, seeded by the element, whose points are each assigned to a random signature slot. A slot
stores the earliest point from any level up to its element's weight. The probability that two bags
match in a slot is therefore exactly their weighted Jaccard similarity.

Levels are not simulated individually. Each power-of-two range (1, 2, 3 to 4, 5 to 8 and so on)
shares one process with the combined rate, and a point's level is chosen by repeated bisection. The
cost is logarithmic in the weight, and a process stops once it can no longer change the signature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from genoloom.llm.tokens import GOLDEN_GAMMA, Texts, mix64, lengths_to_offsets, ranges

# Times are fixed-point integers, so they don't depend on the order in which waiting times are added.
_TIME_SCALE = 2.0**44

EMPTY_HASH = np.iinfo(np.int64).max

_POINTS_PER_STEP = 1 << 14


@dataclass(frozen=True)
class WeightedSets:
    """Distinct elements with integer weights; bag ``i`` spans ``offsets[i]:offsets[i+1]``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the bag index of each element."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def totals(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.weights)[self.offsets])


def count_shingles(texts: pa.Array | pa.ChunkedArray, width: int) -> WeightedSets:
    """Count the shingles of ``width`` words in each text. A shorter text is a single shingle."""
    words = Texts.of(texts).words()
    padded_offsets = lengths_to_offsets(np.maximum(words.counts, width))
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA
            + padded_hashes[shift : shift + padded_offsets[-1]]
        )
    counts = np.diff(padded_offsets) - width + 1
    shingles = rolling_hashes[ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_boundary = np.ones(len(shingles) + 1, bool)
    is_boundary[1:-1] = shingles[1:] != shingles[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return WeightedSets(
        shingles[boundaries[:-1]], np.diff(boundaries), boundaries.searchsorted(offsets)
    )


def compute_signatures(bags: WeightedSets, size: int) -> np.ndarray:
    """Return a signature of ``size`` values per bag, all :data:`EMPTY_HASH` for an empty bag."""
    total_weights = bags.totals()
    signatures = np.full((len(total_weights), size), EMPTY_HASH)
    processes = _PoissonProcesses.of(bags)
    # Most bags fill every slot within this time limit. For the rest, it doubles until they do.
    time_limits = (
        _TIME_SCALE * size * (np.log(size) + 2) / total_weights.clip(1)
    ).astype(np.int64) + 1
    active = np.flatnonzero(processes.times < time_limits[processes.bags])
    unfinished = total_weights > 0
    while unfinished.any():
        while len(active):
            processes.advance(
                active, signatures, max(1, min(64, _POINTS_PER_STEP // len(active)))
            )
            active = active[
                processes.times[active] < time_limits[processes.bags[active]]
            ]
        unfinished &= signatures.max(axis=1) >= time_limits
        time_limits = 2 * time_limits * unfinished
        active = np.flatnonzero(processes.times < time_limits[processes.bags])
    return signatures


@dataclass(frozen=True)
class _PoissonProcesses:
    """One Poisson process per power-of-two level range, with its next point's RNG state and time."""

    bags: np.ndarray
    levels: np.ndarray
    levels_reached: np.ndarray
    states: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, bags: WeightedSets) -> _PoissonProcesses:
        repeated_indices = np.flatnonzero(bags.weights > 1)
        n_extra_ranges = np.frexp(bags.weights[repeated_indices] - 1)[1].astype(
            np.int64
        )
        element_indices = np.repeat(repeated_indices, n_extra_ranges)
        lower_bounds = 1 << ranges(0, n_extra_ranges)
        base_levels = np.ones(len(bags.elements), np.int64)
        rows = bags.rows()
        levels = np.concatenate([base_levels, lower_bounds])
        levels_reached = np.concatenate(
            [base_levels, bags.weights[element_indices] - lower_bounds]
        )
        seeds = np.concatenate(
            [
                bags.elements,
                mix64(bags.elements[element_indices]) + lower_bounds.view(np.uint64),
            ]
        )
        states = mix64(seeds)
        return cls(
            np.append(rows, rows[element_indices]),
            levels,
            levels_reached,
            states,
            _exponential_waiting_times(states, levels),
        )

    def advance(
        self, active: np.ndarray, signatures: np.ndarray, n_points: int
    ) -> None:
        """Update ``signatures`` in place with the next ``n_points`` of each active process."""
        levels = self.levels[active]
        size = signatures.shape[1]
        states = (
            self.states[active]
            + GOLDEN_GAMMA * np.arange(n_points + 1, dtype=np.uint64)[:, None]
        )
        times = np.vstack(
            [self.times[active], _exponential_waiting_times(mix64(states[1:]), levels)]
        ).cumsum(axis=0)
        random_bits = mix64(~states[:-1])
        # Each low bit selects one half of the remaining level range.
        within_weight = (
            random_bits.view(np.int64) & (levels - 1)
        ) < self.levels_reached[active]
        slots = (
            (random_bits >> np.uint64(40)).view(np.int64) * size >> 24
        ) + self.bags[active] * size
        candidate_times = np.where(within_weight, times[:-1], EMPTY_HASH)
        np.minimum.at(signatures.ravel(), slots.ravel(), candidate_times.ravel())
        self.states[active], self.times[active] = states[-1], times[-1]


def _exponential_waiting_times(
    random_bits: np.ndarray, rates: np.ndarray
) -> np.ndarray:
    """Convert random bits to exponentially distributed waiting times."""
    uniform = ((random_bits >> np.uint64(11)).view(np.int64) + 1) * 2.0**-53
    return (np.log(uniform) * (-_TIME_SCALE / rates)).astype(np.int64)


def hash_bands(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into equal-sized LSH bands and hash each, salted by its band index."""
    values = signatures.view(np.uint64).reshape(len(signatures), n_bands, -1)
    band_hashes = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for slot in range(values.shape[2]):
        band_hashes = mix64(band_hashes + values[:, :, slot])
    return band_hashes.view(np.int64)
