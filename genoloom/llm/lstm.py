"""A bidirectional LSTM for binary sequence labelling.

Sequences are concatenated as the rows of one matrix. They are processed as a packed batch, longest
first, so each time step is one matrix product over all active sequences and no padding is needed.
The two directions are stacked along a leading axis of length 2.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from genoloom.llm.tokens import lengths_to_offsets, ranges

UNLABELLED = -1

_SEQUENCES_PER_BATCH = 32
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-5


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class _StepSchedule(NamedTuple):
    """The input ``rows`` each direction reads in time-step order, and each step's slice of them."""

    rows: np.ndarray
    steps: list[slice]

    @classmethod
    def of(cls, lengths: np.ndarray) -> _StepSchedule:
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        sequence_ids = longest_first[ranges(0, batch_sizes)]
        time_steps = np.arange(len(batch_sizes)).repeat(batch_sizes)
        offsets = lengths_to_offsets(lengths)
        rows = np.stack(
            [
                offsets[sequence_ids] + time_steps,
                offsets[sequence_ids + 1] - 1 - time_steps,
            ]
        )
        return cls(
            rows,
            [
                slice(*bounds)
                for bounds in pairwise(lengths_to_offsets(batch_sizes).tolist())
            ],
        )

    def summed(self, values: np.ndarray) -> np.ndarray:
        """Sum the values of both directions, restoring the input row order."""
        total = np.empty_like(values[0])
        total[self.rows[0]] = values[0]
        total[self.rows[1]] += values[1]
        return total


class _ForwardCache(NamedTuple):
    embedded: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray
    logits: np.ndarray


class SequenceLabeller(NamedTuple):
    """Parameters of a dense input layer, a bidirectional LSTM and an output layer.

    The LSTM weights are ordered as input gate, forget gate, output gate and cell candidate.
    """

    embedding: np.ndarray
    input_weights: np.ndarray
    state_weights: np.ndarray
    gate_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls, num_features: int, units: int, rng: np.random.Generator
    ) -> SequenceLabeller:
        shapes = (
            (num_features, units),
            (2, units, 4 * units),
            (2, units, 4 * units),
            (2, units, 1),
        )
        *weights, output_weights = (
            rng.normal(0, shape[-2] ** -0.5, shape) for shape in shapes
        )
        # Initialize the forget gate bias to 1 so long-range context propagates from the first update.
        biases = np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], units), (2, 1, 1))
        return cls(
            *(
                param.astype(np.float32)
                for param in (*weights, biases, output_weights, np.zeros(1))
            )
        )

    def probabilities(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _sigmoid(self._run(features, _StepSchedule.of(lengths)).logits)

    def _run(self, features: np.ndarray, schedule: _StepSchedule) -> _ForwardCache:
        units = self.embedding.shape[1]
        embedded = np.tanh(features @ self.embedding)
        gates = embedded[schedule.rows] @ self.input_weights + self.gate_biases
        cells, states = np.zeros((2, 2, len(features), units), gates.dtype)
        cell = state = (
            np.zeros_like(cells[:, schedule.steps[0]]) if schedule.steps else None
        )
        for step in schedule.steps:
            step_gates = gates[:, step]
            batch_size = step.stop - step.start
            step_gates += state[:, :batch_size] @ self.state_weights
            step_gates[..., :-units] = _sigmoid(step_gates[..., :-units])
            step_gates[..., -units:] = np.tanh(step_gates[..., -units:])
            input_gate, forget_gate, output_gate, candidate = _split_gates(step_gates)
            cell = cells[:, step] = (
                forget_gate * cell[:, :batch_size] + input_gate * candidate
            )
            state = states[:, step] = output_gate * np.tanh(cell)
        logits = schedule.summed(states @ self.output_weights)[:, 0] + self.output_bias
        return _ForwardCache(embedded, gates, cells, states, logits)

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> SequenceLabeller:
        """Compute gradients of the labelled items' mean cross-entropy by backpropagation through time."""
        schedule = _StepSchedule.of(lengths)
        embedded, gates, cells, states, logits = self._run(features, schedule)
        is_labelled = labels != UNLABELLED
        grad_logits = (
            (_sigmoid(logits) - labels) * is_labelled / max(is_labelled.sum(), 1)
        ).astype(logits.dtype)
        packed_grad_logits = grad_logits[schedule.rows, None]
        grad_states = packed_grad_logits @ self.output_weights.mT
        grad_cells = np.zeros_like(cells)
        prev_cells = np.zeros_like(cells)
        prev_states = np.zeros_like(states)
        prev_slices = [slice(0, 0)]
        for prev_step, step in pairwise(schedule.steps):
            prev_slices.append(
                slice(prev_step.start, prev_step.start + step.stop - step.start)
            )
            prev_cells[:, step] = cells[:, prev_slices[-1]]
            prev_states[:, step] = states[:, prev_slices[-1]]

        input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
        tanh_cells = np.tanh(cells)
        dstate_dcell = output_gate * (1 - tanh_cells**2)
        grad_gates = np.concatenate(
            [candidate, prev_cells, tanh_cells, input_gate], axis=2
        )
        grad_gates *= np.concatenate(
            [*_split_gates(gates * (1 - gates))[:3], 1 - candidate**2], axis=2
        )
        for step, prev_slice in zip(schedule.steps[::-1], prev_slices[::-1]):
            grad_state = grad_states[:, step]
            grad_cell = grad_cells[:, step] + grad_state * dstate_dcell[:, step]
            grad_gates[:, step] *= np.concatenate(
                [grad_cell, grad_cell, grad_state, grad_cell], axis=2
            )
            if step.start:
                grad_cells[:, prev_slice] = grad_cell * forget_gate[:, step]
                grad_states[:, prev_slice] += (
                    grad_gates[:, step] @ self.state_weights.mT
                )

        grad_embedded = schedule.summed(grad_gates @ self.input_weights.mT) * (
            1 - embedded**2
        )
        return SequenceLabeller(
            features.T @ grad_embedded,
            embedded[schedule.rows].mT @ grad_gates,
            prev_states.mT @ grad_gates,
            grad_gates.sum(axis=1, keepdims=True),
            states.mT @ packed_grad_logits,
            grad_logits.sum(keepdims=True),
        )


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    units = gates.shape[-1] // 4
    return [gates[..., start : start + units] for start in range(0, 4 * units, units)]


def fit_labeller(
    examples: Sequence[np.ndarray],
    num_features: int,
    units: int = 24,
    steps: int = 400,
    seed: int = 0,
) -> SequenceLabeller:
    """Train a sequence labeller with Adam.

    Each row of an example holds ``num_features`` features followed by a label: 0, 1 or
    ``UNLABELLED``.
    """
    rng = np.random.default_rng(seed)
    labeller = SequenceLabeller.initial(num_features, units, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in labeller] for _ in range(2)
    )
    for step in range(1, steps + 1 if examples else 0):
        batch = [
            examples[i] for i in rng.integers(len(examples), size=_SEQUENCES_PER_BATCH)
        ]
        rows = np.concatenate(batch, dtype=np.float32)
        lengths = np.array(list(map(len, batch)))
        gradients = labeller.gradients(rows[:, :-1], lengths, rows[:, -1])
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            labeller, gradients, first_moments, second_moments
        ):
            gradient = gradient + _WEIGHT_DECAY * param
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return labeller
