"""A two-layer MLP for binary classification, with probabilities calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_BATCH_SIZE = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-4
_TEMPERATURES = np.geomspace(0.1, 10, 201)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class MLPClassifier:
    """Binary classifier with standardised inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_biases, 0)
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def fit_mlp(
    features: np.ndarray,
    labels: np.ndarray,
    feature_weights: np.ndarray | float = 1.0,
    hidden_units: int = 32,
    steps: int = 4000,
    seed: int = 0,
) -> MLPClassifier:
    """Train on a stratified 80% split and calibrate the temperature on the held-out 20%.

    ``feature_weights`` is the standard deviation that each feature is scaled to. Unless both classes
    are present, the model predicts the smoothed positive rate for every input.
    """
    num_features = features.shape[1]
    num_positives = int(labels.sum())
    if num_positives in (0, len(labels)):
        log_odds = np.log([(num_positives + 1) / (len(labels) - num_positives + 1)])
        empty_weights = np.zeros((num_features, 0)), np.zeros(0), np.zeros(0)
        return MLPClassifier(
            np.zeros(num_features), np.ones(num_features), *empty_weights, log_odds
        )
    rank_in_class = np.where(
        labels == 1, np.cumsum(labels == 1), np.cumsum(labels == 0)
    )
    is_holdout = rank_in_class % 5 == 0
    centre = features.mean(axis=0, dtype=float)
    scale = (features.std(axis=0, dtype=float) + 1e-6) / feature_weights
    inputs = (features[~is_holdout] - centre) / scale
    rng = np.random.default_rng(seed)
    model = MLPClassifier(
        centre, scale, *_train(inputs, labels[~is_holdout], hidden_units, steps, rng)
    )
    if not is_holdout.any():
        return model
    temperature = fit_temperature(
        model.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(model, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy (Guo et al. 2017).

    Platt's smoothed targets keep it from collapsing to zero when the classes are perfectly separated.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).mean()
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _train(
    inputs: np.ndarray,
    labels: np.ndarray,
    hidden_units: int,
    steps: int,
    rng: np.random.Generator,
) -> list[np.ndarray]:
    """Minimise cross-entropy with minibatch Adam, decaying the learning rate linearly to zero."""
    num_features = inputs.shape[1]
    parameters = [
        rng.normal(0, num_features**-0.5, (num_features, hidden_units)),
        np.zeros(hidden_units),
        rng.normal(0, hidden_units**-0.5, hidden_units),
        np.zeros(1),
    ]
    hidden_weights, hidden_biases, output_weights, output_bias = parameters
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(inputs), size=_BATCH_SIZE)
        hidden = np.maximum(inputs[batch_indices] @ hidden_weights + hidden_biases, 0)
        output_grad = (
            sigmoid(hidden @ output_weights + output_bias) - labels[batch_indices]
        ) / _BATCH_SIZE
        hidden_grad = np.outer(output_grad, output_weights) * (hidden > 0)
        gradients = (
            inputs[batch_indices].T @ hidden_grad + _WEIGHT_DECAY * hidden_weights,
            hidden_grad.sum(axis=0),
            output_grad @ hidden + _WEIGHT_DECAY * output_weights,
            output_grad.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return parameters
