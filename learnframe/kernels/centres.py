"""Multi-pass k-means with concurrent restarts, each seeding one centroid per pass (k-means++)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np

from learnframe.kernels.base import (
    Features,
    Learner,
    Parameters,
    Shard,
    State,
    standardize_scalars,
)

# A point within this squared distance of a centroid differs from it only by rounding error.
_SAME_POINT_TOLERANCE = 1e-20

# For one run: per-cluster counts and sums, the cost, and the (priority, point) seeding candidate.
ClusterStats = tuple[np.ndarray, float, tuple[float, list[float]]]
_EMPTY_CLUSTER_STATS = 0, 0.0, (0.0, [])


@dataclass(frozen=True)
class KMeansLearner(Learner):
    """K-means learner that never keeps empty clusters.

    A group with fewer distinct points than ``clusters`` gets one cluster per distinct point.
    """

    clusters: int
    starts: int
    max_passes: int
    tolerance: float
    seed: int

    def start(self, profile: Parameters) -> State:
        empty = np.zeros((0, self.layout.width))
        runs = [
            State(centres=empty, cost=np.inf, done=False) for _ in range(self.starts)
        ]
        return State(scaling=profile["scaling"], runs=runs, passes=0, parameters=None)

    def summarize(self, state: State, shard: Shard) -> list[ClusterStats]:
        points = standardize_scalars(shard.x.scalars, state.scaling)
        run_stats = [_EMPTY_CLUSTER_STATS] * self.starts
        for run_index, run in enumerate(state.runs):
            if len(points) and not run.done:
                rng = np.random.default_rng(
                    [self.seed, run_index, state.passes, shard.number]
                )
                nearest, sq_dists = _nearest(points, run.centres)
                membership = nearest == np.arange(len(run.centres))[:, None]
                sums = membership @ np.column_stack([np.ones(len(points)), points])
                # Weighted sampling: a point gets the top priority with probability proportional to
                # its squared distance.
                priorities = (
                    sq_dists
                    * (sq_dists > _SAME_POINT_TOLERANCE)
                    / rng.exponential(size=len(points))
                )
                candidate = priorities.max(), points[priorities.argmax()].tolist()
                run_stats[run_index] = sums, sq_dists.sum(), candidate
        return run_stats

    def added(self, summaries: Iterable[list[ClusterStats]]) -> list[ClusterStats]:
        def merge_stats(
            left: list[ClusterStats], right: list[ClusterStats]
        ) -> list[ClusterStats]:
            return [
                (a[0] + b[0], a[1] + b[1], max(a[2], b[2])) for a, b in zip(left, right)
            ]

        return reduce(merge_stats, summaries)

    def advance(self, state: State, total: list[ClusterStats]) -> None:
        state.passes += 1
        for run, stats in zip(state.runs, total):
            if not run.done:
                self._move(run, stats, state.passes - self.clusters)
        if all(run.done for run in state.runs):
            best_run = min(state.runs, key=lambda run: run.cost)
            fitted = {"centres": best_run.centres.tolist(), "scaling": state.scaling}
            state.parameters = {"converged": best_run.converged} | fitted

    def predict(self, parameters: Parameters, x: Features) -> np.ndarray:
        """One-hot encode the nearest centroid, measuring distance on non-missing features only.

        A row whose features are all missing gets all zeros.
        """
        observed = ~np.isnan(x.scalars)
        points = standardize_scalars(x.scalars, parameters["scaling"])
        nearest, _ = _nearest(points, np.array(parameters["centres"]), observed)
        return (
            (nearest[:, None] == np.arange(self.clusters))
            * observed.any(axis=1)[:, None]
            * 1.0
        )

    def _move(self, run: State, stats: ClusterStats, iterations: int) -> None:
        sums, run.cost, (priority, candidate) = stats
        non_empty = sums[:, 0] > 0
        run.centres = run.centres[non_empty]
        if len(run.centres) < self.clusters and priority > 0:
            run.centres = np.vstack([run.centres, candidate])
            return
        means = sums[non_empty, 1:] / sums[non_empty, :1]
        run.converged = bool(np.abs(means - run.centres).max() <= self.tolerance)
        run.done = run.converged or iterations >= self.max_passes
        if not run.done:
            run.centres = means


def _nearest(
    points: np.ndarray, centroids: np.ndarray, observed: np.ndarray | bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid and the squared distance to it.

    If there are no centroids, all points get the same distance.
    """
    sq_dists = [
        ((points - centroid) ** 2 * observed).sum(axis=1) for centroid in centroids
    ]
    sq_dists = np.array(sq_dists or [np.ones(len(points))])
    return sq_dists.argmin(axis=0), sq_dists.min(axis=0)
