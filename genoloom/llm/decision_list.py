"""Learn an ordered list of threshold rules by sequential covering (Cohen 1995)."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping) -> np.ndarray | Column:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        return (operator.gt if self.above else operator.le)(
            features[self.feature], self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.12g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping) -> np.ndarray | Column:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a ``CASE`` expression that returns the text of the first matching rule, or null."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    examples: Examples, wanted: np.ndarray, min_precision: float = 0.8
) -> list[Rule]:
    """Learn rules that cover the positive (``wanted``) examples, in evaluation order.

    Each rule is grown on two thirds of the uncovered examples and pruned on the remaining third.
    Learning stops when neither the pruned nor the unpruned rule both meets ``min_precision`` and
    reduces the total description length. There is no other limit on rule count or rule length.
    """
    rules: list[Rule] = []
    uncovered = np.ones(len(wanted), bool)
    # Bits to encode a feature, direction and threshold, halved because many choices are redundant.
    condition_bits = np.log2(2 * len(examples) * len(wanted) + 1) / 2

    def is_acceptable(rule: Rule) -> bool:
        matches = rule.holds(examples)
        matched_labels = wanted[uncovered & matches]
        unmatched_labels = wanted[uncovered & ~matches]
        bits_saved = (
            _label_description_length(wanted[uncovered])
            - _label_description_length(matched_labels)
            - _label_description_length(unmatched_labels)
        )
        is_precise = matched_labels.sum() >= max(2, min_precision * len(matched_labels))
        return is_precise and bits_saved > condition_bits * len(rule.conditions)

    while (uncovered & wanted).any():
        rank_in_class = np.where(
            wanted, np.cumsum(uncovered & wanted), np.cumsum(uncovered & ~wanted)
        )
        prune_mask = uncovered & (rank_in_class % 3 == 0)
        conditions = _grow_rule(examples, wanted, uncovered & ~prune_mask)
        candidates = (
            (
                _prune_rule(conditions, examples, wanted, prune_mask),
                Rule(tuple(conditions)),
            )
            if conditions
            else ()
        )
        if (rule := next(filter(is_acceptable, candidates), None)) is None:
            break
        rules.append(rule)
        uncovered &= ~rule.holds(examples)
    return rules


def _label_description_length(labels: np.ndarray) -> float:
    """Return the number of bits needed to encode the labels, given their class frequencies."""
    counts = np.bincount(labels)
    return float(counts @ np.log2(max(len(labels), 1) / counts.clip(1)))


def _grow_rule(
    examples: Examples, wanted: np.ndarray, grow_mask: np.ndarray
) -> list[Condition]:
    conditions: list[Condition] = []
    while not wanted[grow_mask].all():
        candidates = [
            _find_best_condition(name, values[grow_mask], wanted[grow_mask])
            for name, values in examples.items()
        ]
        (gain, _), condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        conditions.append(condition)
        grow_mask = grow_mask & condition.holds(examples)
    return conditions


def _find_best_condition(
    feature: str, values: np.ndarray, wanted: np.ndarray
) -> tuple[tuple[float, float], Condition | None]:
    """Find the split with the highest FOIL gain. The wider relative gap breaks ties across features."""
    order = values.argsort()
    values = values[order]
    cum_positives = np.cumsum(wanted[order])
    split_indices = np.flatnonzero(values[1:] > values[:-1])
    if not len(split_indices):
        return (0.0, 0.0), None
    n_positives = np.stack(
        [cum_positives[split_indices], cum_positives[-1] - cum_positives[split_indices]]
    )
    n_covered = np.stack([split_indices + 1, len(values) - split_indices - 1])
    gains = n_positives * np.log2(
        n_positives.clip(1) / n_covered * len(values) / cum_positives[-1]
    )
    above, best_split = np.unravel_index(gains.argmax(), gains.shape)
    low, high = values[
        split_indices[best_split] : split_indices[best_split] + 2
    ].tolist()
    score = float(gains[above, best_split]), (high - low) / float(
        values[-1] - values[0]
    )
    return score, Condition(feature, bool(above), _round_number_between(low, high))


def _round_number_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        value for value in candidates if abs(value - midpoint) <= (high - low) / 4
    )


def _prune_rule(
    conditions: list[Condition],
    examples: Examples,
    wanted: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule:
    """Drop trailing conditions, keeping the shortest prefix that scores best on the pruning set."""
    if not wanted[prune_mask].any():
        return Rule(tuple(conditions))
    prefix_masks = accumulate(
        (condition.holds(examples) & prune_mask for condition in conditions),
        operator.and_,
    )
    scores = [
        (2 * wanted[covered].sum() - covered.sum()) / (covered.sum() + 2)
        for covered in prefix_masks
    ]
    return Rule(tuple(conditions[: np.argmax(scores) + 1]))
