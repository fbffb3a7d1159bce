"""L2-regularized linear models, trained with one damped quasi-Newton step per pass.

Each pass computes the exact Hessian block for the few dense terms and only the diagonal for the
rest, so the summary size is linear in the number of terms. The omitted curvature is estimated from
recent steps, as in L-BFGS. When all terms are dense, this reduces to Newton's method.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from learnframe.kernels.base import (
    Features,
    Learner,
    Parameters,
    Shard,
    State,
    unstandardize_target,
    row_by_row_product,
    softmax,
    standardize_target,
)
from learnframe.kernels.terms import TermMatrix, dense_terms

LBFGS_HISTORY_SIZE = 20
# Keeps the Hessian invertible in directions that do not change the objective.
DAMPING = 1e-8


@dataclass(frozen=True)
class NewtonLearner(Learner):
    """Minimizes mean loss + ridge * sum(weight**2), with an unpenalized intercept first per output.

    Independent optimizations, such as one-vs-rest problems, share the same passes over the data.
    A non-smooth loss is smoothed, with the smoothing reduced until the duality gap is below the
    relative ``tolerance``. The fitted parameters record whether it converged within ``max_passes``.
    """

    ridge: float
    tolerance: float
    max_passes: int
    spells_out_vectors = False
    ignores_unseen_values = True

    def start(self, profile: Parameters) -> State:
        searches = []
        for num_outputs in self._outputs_per_search:
            initial_weights = np.zeros((num_outputs, self._term_count))
            progress = {
                "best": (np.inf, initial_weights),
                "to_beat": np.inf,
                "trail": [],
                "done": False,
            }
            searches.append(State(weights=initial_weights, smoothing=0.5, **progress))
        return State(**profile, searches=searches, passes=0, parameters=None)

    def for_shards(self, state: State) -> State:
        searches = [
            State(weights=search.weights, smoothing=search.smoothing)
            for search in state.searches
        ]
        return State(**vars(state) | {"searches": searches})

    def summarize(self, state: State, shard: Shard) -> np.ndarray:
        terms = self._terms(state, shard)
        targets = self._truth(state, shard)
        summaries = []
        for search, search_targets in zip(
            state.searches, np.hsplit(targets, len(state.searches))
        ):
            *loss_sums, gradients, hessians = self._loss(
                terms.scores(search.weights), search_targets, search.smoothing
            )
            hessian_block = np.block(
                [
                    [terms.dense.T * h @ terms.dense for h in hessian_row]
                    for hessian_row in hessians
                ]
            )
            parts = [
                loss_sums,
                terms.totals(gradients),
                terms.totals(np.diagonal(hessians), 2),
                hessian_block,
            ]
            summaries.append(np.concatenate(parts, axis=None))
        return np.array(summaries)

    def advance(self, state: State, total: np.ndarray) -> None:
        for search, mean_summary in zip(state.searches, total / state.rows):
            if not search.done:
                self._step(search, mean_summary)
        state.passes += 1
        converged = all(search.done for search in state.searches)
        if converged or state.passes >= self.max_passes:
            state.parameters = {
                "converged": converged,
                "passes": state.passes,
                "weights": np.vstack(
                    [search.best[1] for search in state.searches]
                ).tolist(),
                "scaling": state.scaling,
            }

    def margins(self, parameters: Parameters, x: Features) -> np.ndarray:
        """Compute the margins. If ``parameters`` lists ``named`` terms, only those have weights."""
        terms = TermMatrix.of(self.layout, x, parameters["scaling"])
        if "named" in parameters:
            terms = terms.among(pd.Index(parameters["named"]))
        return terms.scores(np.array(parameters["weights"]), row_by_row_product)

    @property
    def _term_count(self) -> int:
        return 1 + self.layout.design_width

    @property
    def _dense_terms(self) -> np.ndarray:
        return dense_terms(self.layout)

    def _terms(self, state: State, shard: Shard) -> TermMatrix:
        terms = TermMatrix.of_shard(self.layout, shard, state.scaling)
        return terms.among(state.named) if hasattr(state, "named") else terms

    def _truth(self, state: State, shard: Shard) -> np.ndarray:
        return (
            self.one_hot(shard.y)
            if self.labels
            else standardize_target(shard.y, state.scaling)
        )

    @property
    @abstractmethod
    def _outputs_per_search(self) -> list[int]:
        """The number of outputs in each independent optimization."""

    @abstractmethod
    def _loss(
        self, margins: np.ndarray, targets: np.ndarray, smoothing: float
    ) -> tuple:
        """Return the exact loss, smoothed loss, duality gap, gradients and Hessians.

        Derivatives are taken with respect to the margins. Gradients have shape (rows, outputs) and
        Hessians have shape (outputs, outputs, rows).
        """

    def _step(self, search: State, mean_summary: np.ndarray) -> None:
        weights = search.weights
        size = search.weights.size
        losses, (duality_gap,), loss_gradient, hessian_diag, hessian_block = np.split(
            mean_summary, [2, 3, 3 + size, 3 + 2 * size]
        )
        l2_penalties = np.resize(self.ridge * (np.arange(weights.shape[1]) > 0), size)
        objective, smoothed_objective = losses + l2_penalties @ weights.ravel() ** 2
        search.best = min(
            search.best, (objective, weights), key=lambda candidate: candidate[0]
        )
        if smoothed_objective > search.to_beat:
            search.weights, search.step = weights - 0.7 * search.step, 0.3 * search.step
            return
        gradient = loss_gradient + 2 * l2_penalties * weights.ravel()
        dense_idx = np.arange(size).reshape(weights.shape)[:, self._dense_terms].ravel()
        precondition = build_preconditioner(
            hessian_diag, hessian_block, dense_idx, l2_penalties
        )
        if len(dense_idx) < size:
            search.trail = [
                *search.trail[-LBFGS_HISTORY_SIZE:],
                (weights.ravel(), gradient),
            ]
        step = -lbfgs_two_loop(precondition, gradient, search.trail)
        expected_decrease = -gradient @ step / 2
        # Curvature can vanish past a kink in the loss, so only the penalty bounds the remaining decrease.
        max_decrease = (
            gradient @ gradient / (4 * self.ridge) if self.ridge else expected_decrease
        )
        search.done = max_decrease + duality_gap <= self.tolerance * objective + DAMPING
        search.step = step.reshape(weights.shape)
        search.to_beat = smoothed_objective
        search.weights = weights + search.step
        if duality_gap > max(expected_decrease, self.tolerance * objective / 2):
            search.smoothing /= 2
            search.trail = []


@dataclass(frozen=True)
class LogisticLearner(NewtonLearner):
    """Multinomial logistic regression with softmax cross-entropy loss."""

    def predict(self, parameters: Parameters, x: Features) -> np.ndarray:
        return softmax(self.margins(parameters, x))

    @property
    def _outputs_per_search(self) -> list[int]:
        return [self.labels]

    def _loss(
        self, margins: np.ndarray, targets: np.ndarray, smoothing: float
    ) -> tuple:
        probabilities = softmax(margins)
        loss = (
            np.logaddexp.reduce(margins, axis=1) - (margins * targets).sum(axis=1)
        ).sum()
        hessians = probabilities.T[:, None] * (
            np.eye(self.labels)[..., None] - probabilities.T
        )
        return loss, loss, 0.0, probabilities - targets, hessians


@dataclass(frozen=True)
class SupportVectorLearner(NewtonLearner):
    """Linear SVM with one-vs-rest hinge loss, or ``epsilon``-insensitive loss for regression."""

    epsilon: float

    def predict(self, parameters: Parameters, x: Features) -> np.ndarray:
        """Return the regression value, or the one-hot highest-margin label followed by all margins."""
        margins = self.margins(parameters, x)
        if self.labels:
            return np.hstack([self.one_hot(margins.argmax(axis=1)), margins])
        return unstandardize_target(margins, parameters["scaling"])

    @property
    def _outputs_per_search(self) -> list[int]:
        return [1] * (self.labels or 1)

    def _loss(
        self, margins: np.ndarray, targets: np.ndarray, smoothing: float
    ) -> tuple:
        if self.labels:
            signs = 1 - 2 * targets
            violations = 1 + signs * margins
        else:
            signs = np.array([1.0, -1.0])
            violations = signs * (margins - targets) - self.epsilon
        exact_loss = np.maximum(violations, 0).sum()
        sigmoid = (1 + np.tanh(violations / (2 * smoothing))) / 2
        return (
            exact_loss,
            smoothing * np.logaddexp(0, violations / smoothing).sum(),
            exact_loss - (sigmoid * violations).sum(),
            (signs * sigmoid).sum(axis=1, keepdims=True),
            (sigmoid * (1 - sigmoid) / smoothing).sum(axis=1)[None, None],
        )


@dataclass(frozen=True)
class BinaryLinearLearner(SupportVectorLearner):
    """Binary SVM with a single hyperplane, where the second label is the positive class."""

    def margins(self, parameters: Parameters, x: Features) -> np.ndarray:
        return super().margins(parameters, x) * [-1, 1]

    @property
    def _outputs_per_search(self) -> list[int]:
        return [1]

    def _truth(self, state: State, shard: Shard) -> np.ndarray:
        return shard.y[:, None]


def build_preconditioner(
    hessian_diag: np.ndarray,
    hessian_block: np.ndarray,
    dense_idx: np.ndarray,
    l2_penalties: np.ndarray,
) -> Callable:
    """Return a Hessian solver that uses the block for dense weights and the diagonal otherwise."""
    regularization = 2 * l2_penalties + DAMPING
    hessian_block = hessian_block.reshape(len(dense_idx), len(dense_idx)) + np.diag(
        regularization[dense_idx]
    )

    def solve(vector: np.ndarray) -> np.ndarray:
        solution = vector / (hessian_diag + regularization)
        solution[dense_idx] = np.linalg.solve(hessian_block, vector[dense_idx])
        return solution

    return solve


def lbfgs_two_loop(
    precondition: Callable, gradient: np.ndarray, history: Sequence[tuple]
) -> np.ndarray:
    """Apply the inverse Hessian to ``gradient`` using the preconditioned L-BFGS two-loop recursion."""
    corrections = [(new[0] - old[0], new[1] - old[1]) for old, new in pairwise(history)]
    corrections = [(s, y, s @ y) for s, y in corrections if s @ y > 0]
    alphas = []
    for s, y, curvature in reversed(corrections):
        alphas.append(s @ gradient / curvature)
        gradient = gradient - alphas[-1] * y
    direction = precondition(gradient)
    if corrections:
        _, y, curvature = corrections[-1]
        direction *= curvature / (y @ precondition(y))
    for (s, y, curvature), alpha in zip(corrections, reversed(alphas)):
        direction += s * (alpha - y @ direction / curvature)
    return direction
