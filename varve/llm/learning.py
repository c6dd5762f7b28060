"""Shared utilities for fitting classifiers on a bounded sample: a sparse matrix, logistic loss and an optimiser."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from varve.llm.batches import sizes_to_offsets, flatten_lists

_LBFGS_HISTORY_SIZE = 8
_PATIENCE = 10


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix. Row i spans `bounds[i]` to `bounds[i + 1]` in `columns` and `values`."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_shares(
        cls, rows: np.ndarray, columns: np.ndarray, row_totals: np.ndarray
    ) -> "SparseRows":
        """Build a matrix of relative frequencies: the count of each (row, column) pair divided by its row's total."""
        cell_keys, counts = np.unique(rows << 32 | columns, return_counts=True)
        rows = cell_keys >> 32
        offsets = rows.searchsorted(np.arange(len(row_totals) + 1))
        return cls(
            offsets,
            cell_keys.astype(np.int32),
            (counts / row_totals[rows]).astype(np.float32),
        )

    @classmethod
    def of_lists(cls, columns: np.ndarray, values: pa.ChunkedArray) -> "SparseRows":
        """Build a matrix with one row per list in `values`."""
        return cls(
            sizes_to_offsets(pc.list_value_length(values).to_numpy()),
            columns,
            flatten_lists(values),
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        products = np.append(vector[self.columns] * self.values, 0)
        return np.add.reduceat(products, self.bounds[:-1]) * (np.diff(self.bounds) > 0)

    def transposed_times(self, vector: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns,
            np.repeat(vector, np.diff(self.bounds)) * self.values,
            num_columns,
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def logistic_loss(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean cross-entropy against labels in [0, 1], and its gradient with respect to the log odds."""
    count = max(len(labels), 1)
    return (np.logaddexp(0, log_odds) - labels * log_odds).sum() / count, (
        sigmoid(log_odds) - labels
    ) / count


def minimise(
    objective: Callable[..., tuple[float, list[np.ndarray]]],
    initial_params: list[np.ndarray],
    tolerance: float = 1e-4,
) -> list[np.ndarray]:
    """Minimise `objective`, which returns a non-negative loss and its gradients, with L-BFGS and return the parameters.

    Stops once several steps together reduce the loss by less than `tolerance`, so no iteration limit is needed.
    """
    split_indices = np.cumsum([param.size for param in initial_params])[:-1]

    def unpack(params: np.ndarray) -> list[np.ndarray]:
        return [
            values.reshape(param.shape)
            for values, param in zip(np.split(params, split_indices), initial_params)
        ]

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradients = objective(*unpack(params))
        return loss, np.concatenate(gradients, axis=None)

    params = np.concatenate(initial_params, axis=None)
    loss, gradient = evaluate(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    recent_losses = deque([np.inf], maxlen=_PATIENCE)
    while recent_losses[0] - loss > tolerance:
        step = -_newton_direction(gradient, history)
        while (trial := evaluate(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if (curvature := step @ (trial[1] - gradient)) > 1e-18:
            history.append((step, trial[1] - gradient, curvature))
        recent_losses.append(loss)
        params, (loss, gradient) = params + step, trial
    return unpack(params)


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * gradient_delta
    if history:
        _, gradient_delta, curvature = history[-1]
        direction *= curvature / (gradient_delta @ gradient_delta)
    for (step, gradient_delta, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - gradient_delta @ direction / curvature) * step
    return direction
