"""Clustering with mergeable summaries, based on BIRCH (Zhang, Ramakrishnan and Livny, 1996).

A cluster is a dict of its ``size``, the ``sums`` of its standardised numeric features and, for each
nominal field, the ``counts`` of its codes in descending order of frequency. Rows outside the radius
of every cluster seed new ones. Tasks create clusters independently, and these are merged at each
step of the tree aggregation, so no summary ever exceeds the cluster limit.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from learnframe.kernels.base import (
    MAX_DENSE_CELLS,
    Features,
    Parameters,
    State,
    standardize_scalars,
)
from learnframe.kernels.blocks import BlockLearner

Cluster = dict
# The increments to each existing cluster, and the newly created clusters.
Summary = tuple[list[Cluster], list[Cluster]]
# Sentinel codes for a missing value and for the bucket that pools a cluster's rarest values.
MISSING, OTHERS = -1, -2
# Standardised values are clipped to this bound so that their squares stay finite.
_CLIP_BOUND = 1e100


@dataclass(frozen=True)
class IncrementalClusterLearner(BlockLearner):
    """Single-pass clustering learner.

    The parameters must include ``scaling``. A cluster's ID (``number``) is never reused.
    """

    max_clusters: int
    radius: float
    mismatch: float
    counted_values: int
    continues_blocks = False

    def start(self) -> Parameters:
        return {"clusters": [], "opened": 0}

    def summarize(self, parameters: Parameters, x: Features, y: np.ndarray) -> Summary:
        points = self._points(x, parameters)
        centroids = self._centres(parameters["clusters"])
        nearest, sq_dists = self._nearest(points, centroids)
        count = len(centroids)
        outliers = np.flatnonzero(sq_dists > self.radius**2)
        while len(outliers) and count < len(centroids) + self.max_clusters:
            seed_sq_dists = self._squares(points[outliers], points[outliers[:1]])[:, 0]
            closer = outliers[seed_sq_dists < sq_dists[outliers]]
            nearest[closer], sq_dists[outliers] = count, np.minimum(
                sq_dists[outliers], seed_sq_dists
            )
            count = count + 1
            outliers = outliers[seed_sq_dists > self.radius**2]
        ends = np.bincount(nearest, minlength=count).cumsum()[:-1]
        clusters = list(
            map(self._cluster, np.split(points[nearest.argsort(kind="stable")], ends))
        )
        return clusters[: len(centroids)], clusters[len(centroids) :]

    def merged(self, earlier: Summary, later: Summary) -> Summary:
        new_clusters = self._reduced(earlier[1] + later[1], self.radius)
        return list(map(self._joined, earlier[0], later[0])), new_clusters

    def absorb(self, state: State, summary: Summary, ends_block: bool) -> None:
        existing = list(map(self._joined, state.parameters["clusters"], summary[0]))
        state.parameters["clusters"] = self._reduced(existing + summary[1], 0.0)
        for cluster in state.parameters["clusters"]:
            if cluster["number"] is None:
                cluster["number"] = state.parameters["opened"]
                state.parameters["opened"] += 1

    def predict(self, parameters: Parameters, x: Features) -> np.ndarray:
        """Return each row's nearest cluster ID, or 0 (the first ID) if no clusters exist yet."""
        clusters = parameters["clusters"]
        nearest, _ = self._nearest(self._points(x, parameters), self._centres(clusters))
        return np.array([[cluster["number"]] for cluster in clusters] or [[0]], float)[
            nearest
        ]

    def _points(self, x: Features, parameters: Parameters) -> np.ndarray:
        scaled = standardize_scalars(x.scalars, parameters["scaling"]).clip(
            -_CLIP_BOUND, _CLIP_BOUND
        )
        return np.where(
            self.layout.codes, np.nan_to_num(x.scalars, nan=MISSING), scaled
        )

    def _centres(self, clusters: Sequence[Cluster]) -> np.ndarray:
        centroids = np.zeros((len(clusters), self.layout.width))
        for centroid, cluster in zip(centroids, clusters):
            centroid[:] = np.divide(cluster["sums"], cluster["size"])
            centroid[self.layout.nominal_columns] = _modes(cluster)
        return centroids

    def _squares(self, points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Return pairwise squared distances; each differing nominal field adds ``mismatch**2``."""
        sq_dists = np.zeros((len(points), len(centroids)))
        for codes, values, centroid_values in zip(
            self.layout.codes, points.T, centroids.T
        ):
            diffs = values[:, None] - centroid_values
            sq_dists += (diffs != 0) * self.mismatch**2 if codes else diffs * diffs
        return sq_dists

    def _nearest(
        self, points: np.ndarray, centroids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if not len(centroids):
            return np.zeros(len(points), int), np.full(len(points), np.inf)
        chunks = np.array_split(
            points, 1 + len(points) * len(centroids) // MAX_DENSE_CELLS
        )
        sq_dists = (self._squares(chunk, centroids) for chunk in chunks)
        nearest = ((chunk.argmin(axis=1), chunk.min(axis=1)) for chunk in sq_dists)
        return tuple(map(np.concatenate, zip(*nearest)))

    def _cluster(self, members: np.ndarray) -> Cluster:
        codes = members[:, self.layout.nominal_columns].T.astype(int).tolist()
        return {
            "number": None,
            "size": len(members),
            "sums": np.where(self.layout.codes, 0, members.sum(axis=0)).tolist(),
            "counts": [self._commonest(Counter(field_codes)) for field_codes in codes],
        }

    def _joined(self, left: Cluster, right: Cluster) -> Cluster:
        """Merge two clusters.

        The result inherits the ID of an input with the same modes, preferring the larger input.
        """
        count_pairs = zip(left["counts"], right["counts"])
        merged = {
            "size": left["size"] + right["size"],
            "sums": np.add(left["sums"], right["sums"]).tolist(),
            "counts": [
                self._commonest(Counter(dict(a)) + Counter(dict(b)))
                for a, b in count_pairs
            ],
        }
        by_size = sorted((left, right), key=lambda cluster: -cluster["size"])
        ids = (
            cluster["number"]
            for cluster in by_size
            if _modes(cluster) == _modes(merged)
        )
        return merged | {"number": next((n for n in ids if n is not None), None)}

    def _commonest(self, counts: Counter) -> list[tuple[int, int]]:
        total = counts.total()
        del counts[OTHERS]
        top_counts = counts.most_common(self.counted_values)
        other_count = total - sum(count for _, count in top_counts)
        return top_counts + [(OTHERS, other_count)] * (other_count > 0)

    def _reduced(self, clusters: list[Cluster], threshold: float) -> list[Cluster]:
        """Merge clusters within ``threshold``, then the cheapest pairs down to ``max_clusters``.

        A pair costs its squared distance times ``log1p`` of the smaller cluster's size. Outliers
        are therefore merged first, while a new but well-separated cluster outlasts two established
        ones that are close together.
        """
        centroids = self._centres(clusters)
        sizes = np.array([c["size"] for c in clusters], float)

        def compute_merge_costs(indices: np.ndarray) -> np.ndarray:
            sq_dists = self._squares(centroids[indices], centroids)
            return (
                (sq_dists > threshold**2)
                * sq_dists
                * np.log1p(np.minimum(sizes[indices, None], sizes))
            )

        active = dict(enumerate(clusters))
        costs = compute_merge_costs(np.arange(len(clusters))) + np.diag(
            np.full(len(clusters), np.inf)
        )
        while len(active) > self.max_clusters or not costs.all():
            dst, src = np.unravel_index(costs.argmin(), costs.shape)
            active[dst] = self._joined(active[dst], active.pop(src))
            centroids[dst], sizes[dst] = (
                self._centres([active[dst]])[0],
                active[dst]["size"],
            )
            costs[src] = costs[:, src] = np.inf
            mergeable = costs[dst] < np.inf
            costs[dst, mergeable] = costs[mergeable, dst] = compute_merge_costs([dst])[
                0, mergeable
            ]
        return list(active.values())


def _modes(cluster: Cluster) -> list[int]:
    return [counts[0][0] for counts in cluster["counts"] if counts]
