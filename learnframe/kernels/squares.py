"""Sparse least squares of any width, solved by conjugate gradients with one pass per iteration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from learnframe.kernels.base import (
    Features,
    Learner,
    Parameters,
    Shard,
    State,
    unstandardize_target,
    row_by_row_product,
    standardize_target,
)
from learnframe.kernels.terms import TermMatrix

MAX_PASSES = 2000
# Stop once the estimated fraction of target variance that can still be explained falls below this.
_CONVERGENCE_TOLERANCE = 1e-23


@dataclass(frozen=True)
class LeastSquaresLearner(Learner):
    """Minimizes the sum of squared errors plus two L2 penalties, both excluding the intercept.

    ``penalty`` applies to the squared weights in the features' original units, and ``ridge`` to the
    squared weights scaled by each term's scatter. With ``baseline``, the first category of each
    categorical feature is the reference level and has no weight. Groups with fewer than
    ``min_rows`` rows predict their mean.
    """

    penalty: float = 0.0
    ridge: float = 0.0
    baseline: bool = False
    min_rows: int = 0
    spells_out_vectors = False

    def start(self, profile: Parameters) -> State:
        return State(**profile, direction=None, passes=0, parameters=None)

    def for_shards(self, state: State) -> State:
        return State(scaling=state.scaling, direction=state.direction)

    def summarize(self, state: State, shard: Shard) -> np.ndarray:
        terms = TermMatrix.of_shard(self.layout, shard, state.scaling)
        if state.direction is not None:
            return terms.totals(terms.scores(state.direction[None]))
        ones = np.ones((len(shard.y), 1))
        target = standardize_target(shard.y, state.scaling)
        return np.vstack(
            [terms.totals(target), terms.totals(ones), terms.totals(ones, 2)]
        )

    def advance(self, state: State, total: np.ndarray) -> None:
        if state.direction is None:
            self._prepare(state, *total)
        else:
            hessian_product = total[0] + state.penalties * state.direction
            step_length = state.left / (state.direction @ hessian_product)
            state.weights = state.weights + step_length * state.direction
            state.residual = state.residual - step_length * hessian_product
        preconditioned_residual = state.step_sizes * state.residual
        prev_sq_norm, state.left = state.left, state.residual @ preconditioned_residual
        state.direction = (
            preconditioned_residual + state.left / prev_sq_norm * state.direction
        )
        state.passes += 1
        converged = bool(state.left <= _CONVERGENCE_TOLERANCE * state.rows)
        if converged or state.passes >= MAX_PASSES:
            fitted_params = {
                "weights": [state.weights.tolist()],
                "scaling": state.scaling,
            }
            state.parameters = {"converged": converged} | fitted_params

    def predict(self, parameters: Parameters, x: Features) -> np.ndarray:
        terms = TermMatrix.of(self.layout, x, parameters["scaling"])
        scaled_predictions = terms.scores(
            np.array(parameters["weights"]), row_by_row_product
        )
        return unstandardize_target(scaled_predictions, parameters["scaling"])

    def _prepare(
        self, state: State, xty: np.ndarray, sums: np.ndarray, sum_squares: np.ndarray
    ) -> None:
        scales = np.ones(len(sums))
        is_trainable = (sum_squares > 0) & (state.rows >= self.min_rows)
        offsets = 1 + self.layout.design_starts
        for offset, cardinality, std in zip(
            offsets, self.layout.codes, state.scaling["sds"]
        ):
            scales[offset] = 1 if cardinality else std or 1
            is_trainable[offset] &= not (cardinality and self.baseline)
        state.penalties = self.penalty / scales**2 + self.ridge * (
            sum_squares - sums**2 / state.rows
        )
        state.penalties[0] = 0
        state.step_sizes = 1 / np.where(
            is_trainable, sum_squares + state.penalties, np.inf
        )
        state.weights = state.direction = np.zeros(len(sums))
        state.residual, state.left = xty, 1.0
