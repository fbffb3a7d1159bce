"""Nearest-centroid search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Each dimension has a list of the centroids sorted by that coordinate. A query scans all lists outward
from its own coordinates and computes the exact distance to each centroid on first visit. Unvisited
centroids lie at or beyond the frontier in every list, so the sum of squared differences to the
frontier is a lower bound on their distance. The scan stops when this bound strictly exceeds the best
exact distance; at equality, an unvisited centroid could still tie and win with a lower index.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Maximum number of elements in any intermediate array of a search.
MAX_MATRIX_CELLS = 1 << 19
_INT64_MAX = np.iinfo(np.int64).max


class NearestCentroids(NamedTuple):
    """The nearest centroid, squared distance and number of centroids evaluated for each vector."""

    cluster: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


class SortedCentroids:
    """Integer centroids indexed by one sorted list per dimension. Requires at least one centroid."""

    def __init__(self, centroids: np.ndarray) -> None:
        self._centroids = centroids
        self._numbers = np.argsort(centroids.T, axis=1, kind="stable")
        self._values = np.take_along_axis(centroids.T, self._numbers, axis=1)

    def nearest(self, points: np.ndarray) -> NearestCentroids:
        """Find the exact nearest centroids of one or more integer vectors; ties go to the lower index."""
        batch_size = max(1, MAX_MATRIX_CELLS // max(self._centroids.shape))
        results = (
            self._walk(points[start : start + batch_size])
            for start in range(0, len(points), batch_size)
        )
        return NearestCentroids(*map(np.concatenate, zip(*results)))

    def _walk(self, points: np.ndarray) -> NearestCentroids:
        num_centroids, num_dims = self._centroids.shape
        best = NearestCentroids(
            *(
                np.full(len(points), initial)
                for initial in (num_centroids, _INT64_MAX, 0)
            )
        )
        visited = np.zeros((len(points), num_centroids), bool)
        rows = np.arange(len(points))
        upper = np.column_stack([*map(np.searchsorted, self._values, points.T)])
        for depth in range(num_centroids):
            positions, diffs = self._frontier(points[rows], upper - depth - 1, upper)
            is_active = (diffs * diffs).sum(axis=1) <= best.distance[rows]
            newly_visited = np.zeros((len(rows), num_centroids), bool)
            np.put_along_axis(
                newly_visited,
                self._numbers[np.arange(num_dims), positions],
                is_active[:, None],
                1,
            )
            newly_visited &= ~visited[rows]
            visited[rows] |= newly_visited
            self._measure(points, rows, newly_visited, best)
            is_active &= best.measured[rows] < num_centroids
            rows = rows[is_active]
            upper = (upper + (positions == upper))[is_active]
            if not len(rows):
                break
        return best

    def _frontier(
        self, points: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the closer of the lower and upper cursors in each list, and the distance to its value."""
        num_dims, num_centroids = self._values.shape
        dims = np.arange(num_dims)
        lower_diffs = points - self._values[dims, np.maximum(lower, 0)]
        upper_diffs = self._values[dims, np.minimum(upper, num_centroids - 1)] - points
        use_upper = (lower < 0) | (
            (upper < num_centroids) & (upper_diffs < lower_diffs)
        )
        return np.where(use_upper, upper, lower), np.where(
            use_upper, upper_diffs, lower_diffs
        )

    def _measure(
        self,
        points: np.ndarray,
        rows: np.ndarray,
        newly_visited: np.ndarray,
        best: NearestCentroids,
    ) -> None:
        """Compute exact distances to the newly visited centroids and update ``best`` in place."""
        distances = np.full(newly_visited.shape, _INT64_MAX)
        pairs = np.argwhere(newly_visited)
        for batch in np.array_split(
            pairs, 1 + len(pairs) * points.shape[1] // MAX_MATRIX_CELLS
        ):
            row_indices, centroids = batch.T
            diffs = points[rows[row_indices]] - self._centroids[centroids]
            distances[row_indices, centroids] = np.einsum("ij,ij->i", diffs, diffs)
        cluster = distances.argmin(axis=1)
        distance = distances.min(axis=1)
        best_distance = best.distance[rows]
        is_better = (distance < best_distance) | (
            (distance == best_distance) & (cluster < best.cluster[rows])
        )
        best.cluster[rows[is_better]], best.distance[rows[is_better]] = (
            cluster[is_better],
            distance[is_better],
        )
        best.measured[rows] += newly_visited.sum(axis=1)
