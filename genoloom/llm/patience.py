"""Patience diff: align two sequences on the items that occur exactly once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence

Match = tuple[int, int]


def patience_matches(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[Match]:
    """Return the index pairs of matching items, increasing in both sequences.

    The common prefix and suffix are matched first. Between them, the longest increasing subsequence
    of items unique on both sides provides anchors, and the gaps around those are aligned the same way.
    """
    matches: list[Match] = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        i, left_stop, j, right_stop = gaps.pop()
        while i < left_stop and j < right_stop and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while (
            i < left_stop
            and j < right_stop
            and left[left_stop - 1] == right[right_stop - 1]
        ):
            left_stop = left_stop - 1
            right_stop = right_stop - 1
            matches.append((left_stop, right_stop))
        if i == left_stop or j == right_stop:
            continue
        right_unique = _unique_positions(right, j, right_stop)
        left_unique = _unique_positions(left, i, left_stop).items()
        anchors = _longest_increasing_subsequence(
            [
                (pos, right_unique[item])
                for item, pos in left_unique
                if item in right_unique
            ]
        )
        for anchor in anchors:
            gaps.append((i, anchor[0], j, anchor[1]))
            i, j = anchor[0] + 1, anchor[1] + 1
        if anchors:
            matches += anchors
            gaps.append((i, left_stop, j, right_stop))
    return sorted(matches)


def _unique_positions(
    items: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, int]:
    positions: dict[Hashable, int] = {}
    for pos in range(start, stop):
        positions[items[pos]] = -1 if items[pos] in positions else pos
    return {item: pos for item, pos in positions.items() if pos >= 0}


def _longest_increasing_subsequence(pairs: list[Match]) -> list[Match]:
    """Return the longest subsequence with increasing second values, using patience sorting."""
    pile_tops: list[int] = []
    piles: list[tuple] = []
    for pair in pairs:
        pile_index = bisect_left(pile_tops, pair[1])
        pile_tops[pile_index : pile_index + 1] = [pair[1]]
        piles[pile_index : pile_index + 1] = [
            (pair, piles[pile_index - 1] if pile_index else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        subsequence.append(node[0])
        node = node[1]
    return subsequence[::-1]
