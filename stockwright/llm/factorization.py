"""A factorisation machine (Rendle, 2010) for binary classification on sparse rows.

Each feature has a linear weight and a latent vector, and two features interact through the dot
product of their vectors. The sum over all pairs in a row is half the difference between the squared
sum and the sum of squares, so the cost per row is linear rather than quadratic in its features.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from stockwright.llm.words import lengths_to_offsets, concat_ranges

RANK = 8

_BATCH_SIZE = 64
_LEARNING_RATE = 0.1
_INIT_STD = 0.01
# L2 regularisation strength, applied to a feature's parameters once per row that contains it.
_L2_PENALTY = 1e-3

# Train for this many epochs, or more if that would give too few steps.
_EPOCHS = 4
_MIN_STEPS = 200


class SparseRows(NamedTuple):
    """Rows in CSR format: ``bounds`` holds each row's offset into ``features`` and ``values``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        sizes = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entries = concat_ranges(self.bounds[row_indices], sizes)
        return SparseRows(
            lengths_to_offsets(sizes), self.features[entries], self.values[entries]
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values`` within each row. All rows must be non-empty."""
        return np.add.reduceat(entry_values, self.bounds[:-1])


@dataclass
class FactorizationMachine:
    """``parameters`` has one column per feature: its linear weight followed by its latent vector.

    The bias is the weight of a feature that is present in every row.
    """

    parameters: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds and the weighted sum of its latent vectors."""
        weights, *factors = self.parameters
        factor_sums = []
        squares = np.zeros(len(rows.values))
        for factor in factors:
            scaled = factor[rows.features] * rows.values
            factor_sums.append(rows.sums(scaled))
            squares += scaled * scaled
        linear = rows.sums(weights[rows.features] * rows.values)
        return linear + (
            sum(s * s for s in factor_sums) - rows.sums(squares)
        ) / 2, np.array(factor_sums)

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return _sigmoid(self._forward(rows)[0])

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the features present in ``rows`` and the summed log loss gradient for each."""
        log_odds, factor_sums = self._forward(rows)
        sizes = np.diff(rows.bounds)
        entry_grads = (_sigmoid(log_odds) - labels).repeat(sizes) * rows.values
        active_features, inverse = np.unique(rows.features, return_inverse=True)
        sum_term = np.array(
            [np.bincount(inverse, entry_grads * s.repeat(sizes)) for s in factor_sums]
        )
        self_term = self.parameters[1:, active_features] * np.bincount(
            inverse, entry_grads * rows.values
        )
        return active_features, np.vstack(
            [np.bincount(inverse, entry_grads), sum_term - self_term]
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_factorization_machine(
    rows: SparseRows,
    labels: np.ndarray,
    n_features: int,
    rank: int = RANK,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit a model by minimising log loss with mini-batch AdaGrad."""
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(np.zeros((rank + 1, n_features)))
    seen_features = np.unique(rows.features)
    model.parameters[1:, seen_features] = rng.normal(
        0, _INIT_STD, (rank, len(seen_features))
    )
    squared_gradients = np.ones_like(model.parameters)

    n_batches = -(-len(labels) // _BATCH_SIZE)
    for _ in range(max(_EPOCHS, _MIN_STEPS // n_batches)):
        for batch_indices in np.array_split(rng.permutation(len(labels)), n_batches):
            batch = rows.take(batch_indices)
            active_features, gradient = model.gradient(batch, labels[batch_indices])
            feature_counts = np.bincount(batch.features)[active_features]
            gradient += (
                _L2_PENALTY * feature_counts * model.parameters[:, active_features]
            )
            squared_gradients[:, active_features] += gradient * gradient
            step = (
                _LEARNING_RATE
                * gradient
                / np.sqrt(squared_gradients[:, active_features])
            )
            model.parameters[:, active_features] -= step
    return model
