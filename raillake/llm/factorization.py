"""A second-order factorization machine over sets of features (Rendle, ICDM 2010)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from raillake.llm.batches import expand_ranges

TRAINING_STEPS = 600
ROWS_PER_CLASS = 64
LEARNING_RATE = 0.1


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier with a bias, plus a linear weight and a column of latent factors per feature.

    Dot products of the factors weight the pairwise interactions. Rows are passed as a flattened ``features``
    array and the row lengths, ``sizes``. The interaction term is divided by the square root of the row length,
    since long texts contain many pairs by chance.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return self._forward(features, sizes)[0]

    def gradients(
        self, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias, weights and factors."""
        probabilities, factors, sums = self._forward(features, sizes)
        errors = (probabilities - labels) / len(labels)
        factor_grads = np.repeat(errors * _pair_scale(sizes), sizes) * (
            np.repeat(sums, sizes, axis=1) - factors
        )
        feature_grads = [
            np.bincount(features, grad, len(self.weights))
            for grad in (np.repeat(errors, sizes), *factor_grads)
        ]
        return [
            errors.sum(keepdims=True),
            feature_grads[0],
            np.array(feature_grads[1:]).reshape(self.factors.shape),
        ]

    def _forward(
        self, features: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        factors = self.factors.take(features, axis=1)
        sums = _row_sums(factors, sizes)
        interactions = (
            (sums**2).sum(axis=0)
            - _row_sums((self.factors**2).sum(axis=0)[features], sizes)
        ) / 2
        logits = (
            self.bias
            + _row_sums(self.weights[features], sizes)
            + interactions * _pair_scale(sizes)
        )
        return (1 + np.tanh(logits / 2)) / 2, factors, sums


def fit_factorization_machine(
    features: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    penalties: np.ndarray,
    rank: int,
    seed: int,
) -> FactorizationMachine:
    """Fit the model with Adam on class-balanced mini-batches. Both classes must be present.

    ``penalties`` holds each feature's regularisation strength: L1 on its weight, L2 on its factors.
    """
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(
        np.zeros(1),
        np.zeros(len(penalties)),
        rng.normal(0, 0.05, (rank, len(penalties))),
    )
    parameters = [model.bias, model.weights, model.factors]
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    starts = np.cumsum(sizes) - sizes
    rows_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
    for step in range(1, TRAINING_STEPS + 1):
        rows = np.concatenate(
            [rng.choice(class_rows, ROWS_PER_CLASS) for class_rows in rows_by_class]
        )
        gradients = model.gradients(
            features[expand_ranges(starts[rows], sizes[rows])],
            sizes[rows],
            labels[rows],
        )
        penalty_grads = [
            0,
            penalties * np.sign(model.weights),
            penalties * model.factors,
        ]
        step_size = (
            LEARNING_RATE
            * min(1, 2 * (1 - step / TRAINING_STEPS))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, (mean, mean_square) in zip(
            parameters, map(np.add, gradients, penalty_grads), moments
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient**2 - mean_square)
            parameter -= step_size * mean / (np.sqrt(mean_square) + 1e-9)
    return model


def _pair_scale(sizes: np.ndarray) -> np.ndarray:
    return 1 / np.sqrt(np.maximum(sizes, 1))


def _row_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    sums = np.zeros((*values.shape[:-1], len(sizes)))
    sums[..., sizes > 0] = np.add.reduceat(
        values, (np.cumsum(sizes) - sizes)[sizes > 0], axis=-1
    )
    return sums
