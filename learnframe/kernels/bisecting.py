"""Bisecting k-means (Steinbach, Karypis and Kumar, 2000), trained one tree level at a time.

Each level takes one pass to compute cluster statistics, then a few passes of 2-means per cluster
with several initialisations, one along each leading principal component. Splits are stored as
hyperplanes, so scoring needs one dot product per level and assigns every training row to exactly
the leaf it was counted in.

The tree is a list of nodes, with parents before children. The root has ``number`` 1 and node n has
children 2n and 2n + 1, so the binary digits of a node ID encode its path from the root.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np

from learnframe.kernels.base import Features, Learner, Parameters, Shard, State

# Per-cluster statistics for the current level: one array aggregated by sum, the other by max.
Summary = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BisectingLearner(Learner):
    """Bisecting k-means learner.

    The state holds the node IDs of the current ``level`` and, once their statistics have been
    computed, their candidate splits in ``trials``.
    """

    max_depth: int
    starts: int
    max_passes: int
    tolerance: float

    def start(self, profile: Parameters) -> State:
        return State(
            scaling=profile["scaling"],
            nodes=[],
            level=[1],
            trials=None,
            parameters=None,
        )

    def summarize(self, state: State, shard: Shard) -> Summary:
        points = self._points(shard.x, state.scaling)
        leaf_rows = _rows_by_leaf(state.nodes, points)
        clusters = [points[leaf_rows[node_id]] for node_id in state.level]
        if state.trials is None:
            extrema = [
                np.hstack([pts, -pts]).max(axis=0, initial=-np.inf) for pts in clusters
            ]
            return np.array([pts.T @ pts for pts in clusters]), np.array(extrema)
        right_sums = [
            [_is_above_plane(pts, plane) @ pts for plane in trial.planes]
            for pts, trial in zip(clusters, state.trials)
        ]
        return np.array(right_sums), np.zeros(0)

    def added(self, summaries: Iterable[Summary]) -> Summary:
        return reduce(lambda a, b: (a[0] + b[0], np.maximum(a[1], b[1])), summaries)

    def advance(self, state: State, total: Summary) -> None:
        if state.trials is None:
            self._open_level(state, *total)
        else:
            state.passes += 1
            converged = list(map(self._move, state.trials, total[0]))
            if all(converged) or state.passes >= self.max_passes:
                for trial in state.trials:
                    state.nodes[trial.node]["plane"] = trial.best.tolist()
                state.level = [
                    2 * node_id + side for node_id in state.level for side in (0, 1)
                ]
                state.trials = None
        if not state.level:
            state.parameters = {"nodes": state.nodes, "scaling": state.scaling}

    def predict(self, parameters: Parameters, x: Features) -> np.ndarray:
        """Return each row's leaf ID and its distance to that leaf's centroid."""
        points = self._points(x, parameters["scaling"])
        nodes = parameters["nodes"]
        centroids = {node["number"]: node["centre"] for node in nodes}
        outputs = np.empty((len(x), 2))
        for leaf_id, rows in _rows_by_leaf(nodes, points).items():
            outputs[rows, 0] = leaf_id
            outputs[rows, 1] = np.linalg.norm(
                points[rows, 1:] - centroids[leaf_id], axis=1
            )
        return outputs

    def _points(self, x: Features, scaling: Parameters) -> np.ndarray:
        """Standardise the features and prepend a column of ones.

        The extra column adds a row count to every sum and an intercept to every hyperplane.
        """
        standardized = self.layout.design(self.layout.matrix(x), scaling)
        return np.column_stack([np.ones(len(x)), standardized])

    def _open_level(
        self, state: State, gram_matrices: np.ndarray, extrema: np.ndarray
    ) -> None:
        """Create a node for each cluster, keeping only those to be split in the current level."""
        cluster_stats = zip(state.level, gram_matrices, extrema)
        state.level, state.trials, state.passes = [], [], 0
        for node_id, gram, bounds in cluster_stats:
            sums, centroid = gram[0], gram[0, 1:] / gram[0, 0]
            scatter = gram[1:, 1:] - np.outer(sums[1:], centroid)
            maxima, minima = np.split(bounds, 2) * np.array([[1], [-1]])
            if node_id.bit_length() <= self.max_depth and (maxima > minima).any():
                directions = np.linalg.eigh(scatter)[1].T[::-1][: self.starts]
                # An axis-aligned fallback separates points that differ by less than rounding error.
                axis = (maxima - minima).argmax()
                fallback = np.zeros(len(sums))
                fallback[[0, axis]] = -minima[axis], 1
                planes = np.column_stack([-directions @ centroid, directions])
                state.level.append(node_id)
                state.trials.append(
                    State(
                        node=len(state.nodes), sums=sums, planes=planes, best=fallback
                    )
                )
            node = {
                "number": node_id,
                "rows": round(sums[0]),
                "centre": centroid.tolist(),
            }
            state.nodes.append(node | {"cost": max(float(scatter.trace()), 0.0)})

    def _move(self, trial: State, right_sums: np.ndarray) -> bool:
        """Move each hyperplane midway between the means of its two sides.

        Return whether the best hyperplane has converged.
        """
        best_gain, converged = -1.0, True
        for plane, right in zip(trial.planes, right_sums):
            left = trial.sums - right
            if not (left[0] and right[0]):
                continue
            mu_l = left[1:] / left[0]
            mu_r = right[1:] / right[0]
            dist = np.linalg.norm(mu_r - mu_l)
            updated = (
                np.append((mu_l - mu_r) @ (mu_l + mu_r) / 2, mu_r - mu_l) / dist
                if dist
                else plane
            )
            if (gain := left[0] * right[0] * dist**2) > best_gain:
                shift = abs(plane[0] + plane[1:] @ (mu_l + mu_r) / 2) / (dist or 1)
                rotation = np.linalg.norm(updated[1:] - plane[1:])
                best_gain, trial.best = gain, plane.copy()
                converged = shift + rotation <= self.tolerance
            plane[:] = updated
        return converged


def _is_above_plane(points: np.ndarray, plane: np.ndarray) -> np.ndarray:
    """Return a mask of the points on the positive side of the hyperplane.

    Sums column by column so that identical points get the same result regardless of row position.
    """
    return sum(column * weight for column, weight in zip(points.T, plane)) > 0


def _rows_by_leaf(nodes: list[dict], points: np.ndarray) -> dict[int, np.ndarray]:
    """Map each leaf ID to the indices of its rows."""
    leaf_rows = {1: np.arange(len(points))}
    for node in nodes:
        if "plane" in node:
            rows = leaf_rows.pop(node["number"])
            right = _is_above_plane(points[rows], node["plane"])
            leaf_rows |= {
                2 * node["number"]: rows[~right],
                2 * node["number"] + 1: rows[right],
            }
    return leaf_rows
