"""Gaussian kernel SVMs using the Nystroem approximation (Williams and Seeger, 2001).

The first pass samples landmarks from the rows. Each row's whitened kernel values against the
landmarks form features whose inner products approximate the kernel, and match it exactly among the
landmarks. A linear SVM is then trained on these features for all rows. The features are recomputed
on every pass, so the cached shards are no wider than the input fields.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np

from learnframe.kernels.base import (
    Features,
    Parameters,
    Shard,
    State,
    row_by_row_product,
    standardize_scalars,
)
from learnframe.kernels.margins import SupportVectorLearner
from learnframe.kernels.terms import TermMatrix

# Eigenvectors of the landmark kernel matrix are dropped below this fraction of the top eigenvalue.
_MIN_EIGENVALUE = 1e-10
# Clipping is safe because the kernel underflows to 0 at much smaller distances.
_CLIP_BOUND = 1e100


@dataclass(frozen=True)
class GaussianKernelLearner(SupportVectorLearner):
    """Kernel SVM whose fitted ``weights`` apply directly to the ``landmarks`` kernel values."""

    landmarks: int
    width: float
    seed: int
    spells_out_vectors = True
    ignores_unseen_values = False

    def start(self, profile: Parameters) -> State:
        state = super().start(profile)
        state.landmarks = None
        return state

    def summarize(self, state: State, shard: Shard) -> np.ndarray | list:
        if state.landmarks is not None:
            return super().summarize(state, shard)
        points = np.unique(self._points(shard.x, state.scaling), axis=0)
        sample_keys = np.random.default_rng([self.seed, shard.number]).random(
            len(points)
        )
        sample_idx = sample_keys.argsort()[: self.landmarks]
        return list(zip(sample_keys[sample_idx].tolist(), points[sample_idx].tolist()))

    def added(self, summaries: Iterable[np.ndarray | list]) -> np.ndarray | list:
        def merge(
            left: np.ndarray | list, right: np.ndarray | list
        ) -> np.ndarray | list:
            return (
                sorted(left + right)[: self.landmarks]
                if isinstance(left, list)
                else left + right
            )

        return reduce(merge, summaries)

    def advance(self, state: State, total: np.ndarray | list) -> None:
        if state.landmarks is None:
            sampled_points = [point for _, point in total] or np.zeros(
                self.layout.width
            )
            state.landmarks = np.resize(
                sampled_points, (self.landmarks, self.layout.width)
            )
            eigenvalues, eigenvectors = np.linalg.eigh(
                self._kernel(state.landmarks, state.landmarks)
            )
            is_significant = eigenvalues > _MIN_EIGENVALUE * eigenvalues[-1]
            state.whitening = eigenvectors / np.sqrt(
                np.where(is_significant, eigenvalues, np.inf)
            )
            return
        super().advance(state, total)
        if state.parameters:
            weights = np.array(state.parameters["weights"])
            weights[:, 1:] = weights[:, 1:] @ state.whitening.T
            state.parameters |= {
                "weights": weights.tolist(),
                "landmarks": state.landmarks.tolist(),
            }

    def margins(self, parameters: Parameters, x: Features) -> np.ndarray:
        points = self._points(x, parameters["scaling"])
        weights = np.array(parameters["weights"])
        kernel_values = self._kernel(
            points, np.array(parameters["landmarks"]), row_by_row_product
        )
        return weights[:, 0] + row_by_row_product(kernel_values, weights[:, 1:].T)

    @property
    def _term_count(self) -> int:
        return 1 + self.landmarks

    @property
    def _dense_terms(self) -> np.ndarray:
        return np.arange(self._term_count)

    def _terms(self, state: State, shard: Shard) -> TermMatrix:
        if not hasattr(shard, "terms"):
            kernel_values = self._kernel(
                self._points(shard.x, state.scaling), state.landmarks
            )
            shard.terms = TermMatrix.all_dense(kernel_values @ state.whitening)
        return shard.terms

    def _points(self, x: Features, scaling: Parameters) -> np.ndarray:
        """Return standardized numeric values, nominal codes (-1 if missing) and vector entries."""
        points = self.layout.matrix(x)
        standardized = standardize_scalars(x.scalars, scaling)
        codes = np.nan_to_num(x.scalars, nan=-1)
        points[:, : len(self.layout.codes)] = np.where(
            self.layout.codes, codes, standardized
        )
        return points.clip(-_CLIP_BOUND, _CLIP_BOUND)

    def _kernel(
        self, points: np.ndarray, landmarks: np.ndarray, matmul: Callable = np.matmul
    ) -> np.ndarray:
        """Compute the Gaussian kernel matrix, treating nominal fields as if one-hot encoded."""
        nominal_cols = self.layout.nominal_columns
        a, b = (
            np.ascontiguousarray(np.delete(matrix, nominal_cols, 1))
            for matrix in (points, landmarks)
        )
        sq_distances = (
            (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * matmul(a, b.T)
        )
        for field in nominal_cols:
            sq_distances += 2 * (points[:, [field]] != landmarks[:, field])
        num_fields = len(self.layout.codes) + len(self.layout.vector_sizes)
        return np.exp(-np.maximum(sq_distances, 0) / (num_fields * self.width**2))
