"""Logistic regression over a table of weights, using vector-free L-BFGS (Chen, Wang and Zhou, 2014).

Every vector that the optimizer needs is a row of a ``basis`` matrix, whose columns are stored with
their corresponding tokens. The optimizer sees only the Gram matrix (inner products) of these
vectors, and returns the matrix that linearly combines them into the next basis.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from learnframe.kernels.base import row_by_row_product, softmax
from learnframe.kernels.batches import to_list_array, iter_key_runs
from learnframe.kernels.embeddings import Bags, added

LBFGS_HISTORY_SIZE = 8
# Basis row layout: the best point and its gradient, a (step, gradient difference) pair for each
# history entry, and finally the same pair for the current trial step.
POINT = 0
GRADIENT = 1
MOVE = 2 * LBFGS_HISTORY_SIZE + 2
CHANGE = 2 * LBFGS_HISTORY_SIZE + 3
BASIS_LINES = CHANGE + 1
# Keeps the relative tolerance positive when the objective tends to 0, e.g. all rows share a label.
_NEGLIGIBLE_THRESHOLD = 1e-3


@dataclass(frozen=True)
class WideSoftmax:
    """Softmax model with a row of per-label weights for the intercept, each numeric feature and each token."""

    numbers: int
    fields: int
    dimensions: int

    @property
    def layer_lines(self) -> int:
        return 1 + self.numbers

    def outputs(
        self, weights: np.ndarray, numeric_features: np.ndarray, bags: Sequence[Bags]
    ) -> np.ndarray:
        return softmax(self._scores(weights, numeric_features, bags))

    def gradient(
        self,
        weights: np.ndarray,
        numeric_features: np.ndarray,
        bags: Sequence[Bags],
        y: np.ndarray,
    ) -> tuple[float, np.ndarray]:
        """Return the total log loss and its gradient with respect to the weights."""
        logits = self._scores(weights, numeric_features, bags)
        one_hot = y[:, None] == np.arange(self.dimensions)
        errors = softmax(logits) - one_hot
        grad = np.zeros_like(weights)
        grad[0], grad[1 : self.layer_lines] = (
            errors.sum(axis=0),
            numeric_features.T @ errors,
        )
        for offsets, token_indices in bags:
            grad += added(
                token_indices, errors.repeat(np.diff(offsets), axis=0), len(weights)
            )
        return np.logaddexp.reduce(logits, axis=1).sum() - logits[one_hot].sum(), grad

    def _scores(
        self, weights: np.ndarray, numeric_features: np.ndarray, bags: Sequence[Bags]
    ) -> np.ndarray:
        logits = weights[0] + row_by_row_product(
            numeric_features, weights[1 : self.layer_lines]
        )
        for offsets, token_indices in bags:
            row_indices = np.arange(len(numeric_features)).repeat(np.diff(offsets))
            logits += added(row_indices, weights[token_indices], len(numeric_features))
        return logits


@dataclass
class SearchState:
    """Scalar optimizer state for one model, kept separately from its basis."""

    ridge: float
    tolerance: float
    lowest: float = math.inf
    converged: bool = False

    def next_basis(
        self, objective: float, grad_norm_sq: float, gram_matrix: np.ndarray
    ) -> np.ndarray:
        """Accept or backtrack the trial step, and return the matrix that produces the next basis."""
        coefficients = np.eye(BASIS_LINES)
        if self.converged or objective > self.lowest:
            coefficients[MOVE] *= 0.3
            return coefficients
        self.lowest = objective
        self.converged = grad_norm_sq / (4 * self.ridge) <= self.tolerance * (
            objective + _NEGLIGIBLE_THRESHOLD
        )
        updated = np.vstack(
            [
                coefficients[:2] + coefficients[MOVE:],
                coefficients[4:],
                np.zeros((2, BASIS_LINES)),
            ]
        )
        if not self.converged:
            history = updated[2:MOVE].reshape(LBFGS_HISTORY_SIZE, 2, BASIS_LINES)
            updated[MOVE] = -_lbfgs_two_loop(updated[GRADIENT], history, gram_matrix)
        return updated


def recombined(
    matrices: Mapping[str, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Multiply each row's ``basis``, which is the last column, by its group's matrix."""
    for group, rows, basis in _iter_bases(batches):
        new_basis = to_list_array((matrices[group] @ basis).reshape(len(rows), -1))
        yield rows.drop_columns("basis").append_column("basis", new_basis)


def inner_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield this task's partial ``sums`` per group: objective, squared gradient norm, Gram matrix."""
    sums = {}
    for group, rows, basis in _iter_bases(batches):
        scalar_sums = [
            rows[name].to_numpy().sum() for name in ("objective", "steepness")
        ]
        sums[group] = sums.get(group, 0) + np.append(
            scalar_sums, np.einsum("rik,rjk->ij", basis, basis)
        )
    if sums:
        yield pa.record_batch({"group": list(sums), "sums": list(sums.values())})


def _iter_bases(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch, np.ndarray]]:
    for batch in filter(len, batches):
        batch = batch.sort_by("group")
        for key, group_slice in iter_key_runs(batch, ["group"]):
            rows = batch[group_slice]
            basis = (
                rows["basis"].flatten().to_numpy().reshape(len(rows), BASIS_LINES, -1)
            )
            yield key["group"].as_py(), rows, basis


def _lbfgs_two_loop(
    gradient: np.ndarray, history: np.ndarray, gram_matrix: np.ndarray
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion on vectors expressed as coefficients of the basis."""
    curvatures = (step @ gram_matrix @ grad_diff for step, grad_diff in history)
    valid_pairs = [
        (*pair, curvature)
        for pair, curvature in zip(history, curvatures)
        if curvature > 0
    ]
    direction, alphas = gradient, []
    for step, grad_diff, curvature in reversed(valid_pairs):
        alphas.append(step @ gram_matrix @ direction / curvature)
        direction = direction - alphas[-1] * grad_diff
    if valid_pairs:
        _, grad_diff, curvature = valid_pairs[-1]
        direction = direction * curvature / (grad_diff @ gram_matrix @ grad_diff)
    for (step, grad_diff, curvature), alpha in zip(valid_pairs, reversed(alphas)):
        direction = direction + step * (
            alpha - grad_diff @ gram_matrix @ direction / curvature
        )
    return direction
