"""Gaussian mixtures fitted by multi-pass expectation-maximization with k-means initialization."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from learnframe.kernels.base import (
    Features,
    Learner,
    Parameters,
    Shard,
    State,
    row_by_row_product,
    softmax,
    standardize_scalars,
)
from learnframe.kernels.centres import KMeansLearner, ClusterStats

# Added to the covariance diagonal so that components with few rows remain non-singular.
_COVARIANCE_FLOOR = 1e-6
# Components whose total responsibility over all rows is below this are dropped.
_MIN_RESPONSIBILITY = 1e-9
_KMEANS_INIT_OPTIONS = {"starts": 3, "max_passes": 10, "tolerance": 0.01}

# K-means statistics during initialization; then per-component moments followed by the log-likelihood.
Summary = list[ClusterStats] | np.ndarray


@dataclass(frozen=True)
class MixtureLearner(Learner):
    """Gaussian mixture. A group with fewer distinct points than ``clusters`` gets one component per point."""

    clusters: int
    max_passes: int
    tolerance: float
    seed: int

    def start(self, profile: Parameters) -> State:
        kmeans_state = self._seeder.start(profile)
        return State(
            seeding=kmeans_state,
            mixture=None,
            likelihood=-np.inf,
            passes=0,
            parameters=None,
        )

    def summarize(self, state: State, shard: Shard) -> Summary:
        if not state.mixture:
            return self._seeder.summarize(state.seeding, shard)
        points = standardize_scalars(shard.x.scalars, state.mixture["scaling"])
        scores = _log_scores(points, state.mixture)
        augmented = np.column_stack([np.ones(len(points)), points])
        moments = [
            (augmented.T * responsibility) @ augmented
            for responsibility in softmax(scores).T
        ]
        return np.append(moments, np.logaddexp.reduce(scores, axis=1).sum())

    def added(self, summaries: Iterable[Summary]) -> Summary:
        partials = list(summaries)
        return (
            self._seeder.added(partials)
            if isinstance(partials[0], list)
            else sum(partials)
        )

    def advance(self, state: State, total: Summary) -> None:
        if state.mixture:
            self._maximize(state, total)
            return
        self._seeder.advance(state.seeding, total)
        if kmeans_params := state.seeding.parameters:
            # Near-zero covariances make the first E-step a hard assignment to the nearest centroid.
            num_components = len(kmeans_params["centres"])
            initial_params = {
                "shares": [1 / num_components] * num_components,
                "covariances": [self._floor] * num_components,
            }
            state.mixture = kmeans_params | initial_params

    def predict(self, parameters: Parameters, x: Features) -> np.ndarray:
        """Return responsibilities. Missing fields are mean-imputed; all-missing rows get zeros."""
        scores = _log_scores(
            standardize_scalars(x.scalars, parameters["scaling"]), parameters
        )
        responsibilities = softmax(scores) * ~np.isnan(x.scalars).all(
            axis=1, keepdims=True
        )
        return np.pad(responsibilities, [(0, 0), (0, self.clusters - scores.shape[1])])

    @property
    def _seeder(self) -> KMeansLearner:
        return KMeansLearner(
            self.layout,
            self.labels,
            self.clusters,
            seed=self.seed,
            **_KMEANS_INIT_OPTIONS,
        )

    @property
    def _floor(self) -> np.ndarray:
        return _COVARIANCE_FLOOR * np.eye(self.layout.width)

    def _maximize(self, state: State, total: np.ndarray) -> None:
        moments = total[:-1].reshape(-1, self.layout.width + 1, self.layout.width + 1)
        moments = moments[moments[:, 0, 0] > _MIN_RESPONSIBILITY]
        weights = moments[:, 0, 0]
        mean_moments = moments / weights[:, None, None]
        means = mean_moments[:, 0, 1:]
        covariances = (
            mean_moments[:, 1:, 1:] - means[:, :, None] * means[:, None] + self._floor
        )
        estimates = {
            "shares": weights / weights.sum(),
            "centres": means,
            "covariances": covariances,
        }
        state.mixture |= {
            name: estimate.tolist() for name, estimate in estimates.items()
        }
        prev_likelihood, state.likelihood = state.likelihood, total[-1] / weights.sum()
        state.passes += 1
        converged = bool(state.likelihood - prev_likelihood < self.tolerance)
        if converged or state.passes >= self.max_passes:
            state.parameters = state.mixture | {"converged": converged}


def _log_scores(points: np.ndarray, mixture: Parameters) -> np.ndarray:
    """Return log(mixing weight * density) per point and component, up to an additive constant."""
    scores = []
    for weight, mean, covariance in zip(
        mixture["shares"], mixture["centres"], mixture["covariances"]
    ):
        whitening = np.linalg.inv(np.linalg.cholesky(covariance))
        sq_mahalanobis = (row_by_row_product(points - mean, whitening.T) ** 2).sum(
            axis=1
        )
        scores.append(
            np.log(weight) + np.log(np.diag(whitening)).sum() - sq_mahalanobis / 2
        )
    return np.column_stack(scores)
