"""p-stable locality-sensitive hashing (Datar et al., 2004) with multi-probe queries (Lv et al., 2007)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

# Slot width as a multiple of the expected neighbour distance.
SLOT_WIDTH = 2.0
PROBE_OFFSETS = np.array([0, -1, 1])
INITIAL_BEAM_WIDTH = 16
QUERY_BATCH_SIZE = 64
CELL_BITS = 32


@dataclass(frozen=True)
class HashFamily:
    """Gaussian random projections quantized into slots. A bucket is one slot per projection of a table.

    ``directions`` is scaled to slot units and has shape (dimensions, tables, hashes). A bucket key
    is the dot product of its slots and ``multipliers``, so probing an adjacent slot takes one addition.
    """

    directions: np.ndarray
    offsets: np.ndarray
    multipliers: np.ndarray

    @classmethod
    def draw(
        cls, num_dims: int, tables: int, hashes: int, radius: float, seed: int
    ) -> HashFamily:
        rng = np.random.default_rng(seed)
        return cls(
            rng.standard_normal((num_dims, tables, hashes)) / (SLOT_WIDTH * radius),
            # The integer part of the offsets avoids key collisions between tables.
            rng.uniform(0, 1024, (tables, hashes)),
            rng.integers(1 << 62, size=(tables, hashes)) | 1,
        )

    def with_cells(self, depth: int) -> HashFamily:
        """Return the same buckets, rekeyed so the low ``CELL_BITS`` use only the first ``depth`` hashes."""
        shifts = CELL_BITS * (np.arange(self.multipliers.shape[1]) >= depth)
        return replace(self, multipliers=self.multipliers << shifts)

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket key in each table."""
        return (np.floor(self._slots(points)).astype(np.int64) * self.multipliers).sum(
            2
        )

    def probes(self, queries: np.ndarray, target_recall: float) -> list[np.ndarray]:
        """Return the bucket keys to probe for each query across all tables, most probable first.

        Each sequence ends once the probability of finding a neighbour at the expected distance
        reaches ``target_recall``.
        """
        batch_starts = range(0, len(queries), QUERY_BATCH_SIZE)
        batches = (queries[start : start + QUERY_BATCH_SIZE] for start in batch_starts)
        return [
            keys
            for batch in batches
            for keys in self._probes(batch, target_recall, INITIAL_BEAM_WIDTH)
        ]

    def _slots(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, 1) + self.offsets

    def _probes(
        self, queries: np.ndarray, target_recall: float, beam_width: int
    ) -> list[np.ndarray]:
        keys, probs = self._likeliest_buckets(queries, beam_width)
        # Buckets within a table are mutually exclusive, while misses across tables are independent.
        log_misses = np.diff(np.log1p(-np.cumsum(probs, 2)), prepend=0)
        order = np.argsort(-probs.reshape(len(queries), -1), kind="stable")
        keys, log_misses = (
            np.take_along_axis(values.reshape(order.shape), order, 1)
            for values in (keys, log_misses)
        )
        counts = 1 + (np.cumsum(log_misses, 1) > np.log1p(-target_recall)).sum(1)
        probes = [row[:count] for row, count in zip(keys, counts)]
        below_target = np.flatnonzero(counts > order.shape[1])
        if len(below_target) and probs.shape[2] == beam_width:
            for query_idx, extended_probes in zip(
                below_target,
                self._probes(queries[below_target], target_recall, 2 * beam_width),
            ):
                probes[query_idx] = extended_probes
        return probes

    def _likeliest_buckets(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search the perturbed buckets most likely to contain a neighbour, per query and table."""
        slot_fractions = self._slots(queries)[..., None] % 1
        slot_probs = _normal_cdf(SLOT_WIDTH * (PROBE_OFFSETS + 1 - slot_fractions))
        slot_probs -= _normal_cdf(SLOT_WIDTH * (PROBE_OFFSETS - slot_fractions))
        keys = self.buckets(queries)[..., None]
        probs = np.ones(keys.shape)
        for hash_idx in range(self.multipliers.shape[1]):
            key_deltas = PROBE_OFFSETS * self.multipliers[:, hash_idx, None]
            keys = (keys[:, :, None] + key_deltas[..., None]).reshape(
                *keys.shape[:2], -1
            )
            probs = (probs[:, :, None] * slot_probs[:, :, hash_idx, :, None]).reshape(
                keys.shape
            )
            top_indices = np.argsort(-probs, kind="stable")[..., :beam_width]
            keys, probs = (
                np.take_along_axis(values, top_indices, 2) for values in (keys, probs)
            )
        return keys, probs


def project_to_unit_sphere(
    vectors: np.ndarray, norms: np.ndarray | float
) -> np.ndarray:
    """Divide the vectors by ``norms`` and append a component that gives them unit norm.

    Scaling the data by its maximum norm and each query by its own norm reduces maximum inner
    product search to nearest-neighbour search.
    """
    scaled = vectors / norms
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(1)))]
    )


def _normal_cdf(values: np.ndarray) -> np.ndarray:
    """Approximate the standard normal CDF to within 0.001, which is enough for ranking buckets."""
    return (
        1 + np.tanh(np.sqrt(2 / np.pi) * values * (1 + 0.044715 * values * values))
    ) / 2
