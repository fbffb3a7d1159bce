"""Recursive multi-step forecasting in a single task: each prediction is an input to the next."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from learnframe.kernels.base import Features, FeatureLayout, Learner, Parameters

# Relative models clip changes to this many standard deviations, however low the prior variance.
MAX_JUMP = 10


@dataclass(frozen=True)
class RecursiveForecaster:
    """Applies a regression kernel ``steps`` times; see ``forecasting.LagInputs`` for the options.

    The features of a forecast origin are its row number, its ``lags`` lagged values (most recent
    first), and then the overlays (exogenous variables) for each step in order.
    """

    learner: Learner
    steps: int
    lags: int
    trend: bool
    relative: bool

    @property
    def layout(self) -> FeatureLayout:
        return self.learner.layout

    @property
    def spells_out_vectors(self) -> bool:
        return self.learner.spells_out_vectors

    def sized(self, sizes: Sequence[int]) -> RecursiveForecaster:
        return replace(self, learner=self.learner.sized(sizes))

    def predict(self, parameters: Parameters, x: Features) -> np.ndarray:
        """Return a matrix of forecasts with one column per step."""
        row_number, lag_values, future_overlays = np.hsplit(
            x.scalars, [1, 1 + self.lags]
        )
        forecasts = []
        for step, overlays in enumerate(np.hsplit(future_overlays, self.steps), 1):
            mean, std, values = (
                _standardize_paths(lag_values) if self.relative else (0, 1, lag_values)
            )
            inputs = (
                [row_number + step, values, overlays]
                if self.trend
                else [values, overlays]
            )
            features = Features(np.asfortranarray(np.hstack(inputs)))
            forecasts.append(
                mean + std * self.learner.predict(parameters, features)[:, :1]
            )
            lag_values = np.hstack([forecasts[-1], lag_values[:, :-1]])
        return np.hstack(forecasts)


def _standardize_paths(
    lag_values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mean, standard deviation and clipped z-scores of each row."""
    mean = _means(lag_values)
    std = np.sqrt(_means(np.square(lag_values - mean)))
    z_scores = np.divide(
        lag_values - mean, std, out=np.zeros(lag_values.shape), where=std > 0
    )
    return mean, std, z_scores.clip(-MAX_JUMP, MAX_JUMP)


def _means(matrix: np.ndarray) -> np.ndarray:
    """Return row means, summing left to right to match the rounding of the SQL used in training."""
    return matrix.cumsum(axis=1)[:, -1:] / matrix.shape[1]
