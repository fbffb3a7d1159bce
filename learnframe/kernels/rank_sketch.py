"""A mergeable quantile sketch of scores, and ROC and PR AUC computed from a pair of sketches.

As in Greenwald and Khanna (2001), the sketch stores a subset of the scores, each with bounds on its
rank. Here the error bound is relative to the rank. The top of the ranking, which determines
precision, is therefore almost exact, and a trillion rows need only a few thousand entries. Merging
adds both the ranks and their errors, so the relative error bound holds after any number of merges.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Sketches with at most this many keys are not compressed, so small groups get exact AUC values.
EXACT_KEYS = 1024


class RankSketch(NamedTuple):
    """Ascending ``keys`` with bounds on their ranks.

    ``through`` is a lower bound on the number of rows at or below each key, and ``before`` is an
    upper bound on the number strictly below it. Keys are negated scores, so the highest score
    comes first. The first and last keys are exact.
    """

    keys: np.ndarray
    through: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, scores: np.ndarray) -> RankSketch:
        """Build an exact sketch of ``scores``."""
        keys, counts = np.unique(0.0 - scores, return_counts=True)
        return cls(keys, counts.cumsum(), counts.cumsum() - counts)

    @classmethod
    def from_bytes(cls, data: bytes) -> RankSketch:
        keys, through, before = np.split(np.frombuffer(data, "<i8"), 3)
        return cls(keys.view("<f8"), through, before)

    def to_bytes(self) -> bytes:
        arrays = (
            self.keys.astype("<f8"),
            self.through.astype("<i8"),
            self.before.astype("<i8"),
        )
        return b"".join(array.tobytes() for array in arrays)

    @property
    def rows(self) -> int:
        return int(self.through[-1]) if len(self.keys) else 0

    def fewest(self, keys: np.ndarray, side: str) -> np.ndarray:
        """Return a lower bound on the row count below ('left') or at or below ('right') a key."""
        return np.append(0, self.through)[self.keys.searchsorted(keys, side)]

    def most(self, keys: np.ndarray, side: str) -> np.ndarray:
        """Return the upper bound corresponding to :meth:`fewest`."""
        return np.append(self.before, self.rows)[self.keys.searchsorted(keys, side)]

    def merged(self, other: RankSketch) -> RankSketch:
        keys = np.union1d(self.keys, other.keys)
        through = self.fewest(keys, "right") + other.fewest(keys, "right")
        return RankSketch(
            keys, through, self.most(keys, "left") + other.most(keys, "left")
        )

    def thinned(self, rel_error: float, max_keys: int) -> RankSketch:
        """Compress the sketch within ``rel_error``, doubling it until ``max_keys`` is satisfied."""
        if len(self.keys) <= min(EXACT_KEYS, max_keys):
            return self
        farthest_idx = (
            self.before.searchsorted(self.through * (1 + rel_error), "right") - 1
        )
        next_idx = np.maximum(farthest_idx, np.arange(len(farthest_idx)) + 1).tolist()
        keep_idx = [0]
        while keep_idx[-1] < len(self.keys) - 1:
            keep_idx.append(next_idx[keep_idx[-1]])
        sketch = RankSketch(*(array[keep_idx] for array in self))
        return (
            sketch
            if len(keep_idx) <= max_keys
            else sketch.thinned(2 * rel_error, max_keys)
        )


def curve_areas(
    positives: RankSketch, negatives: RankSketch
) -> dict[str, float | None]:
    """Return ``roc_area`` and ``prc_area`` with guaranteed error bounds.

    The positives are split into rank intervals, each lying between a lower and an upper key.
    Evaluating the best and worst case of every interval bounds both areas. The maximum errors are
    returned as ``roc_error`` and ``prc_error``.
    """
    interval_ends = np.union1d(positives.through, positives.before[1:])
    weights = np.diff(interval_ends, prepend=0) / max(positives.rows, 1)
    lower_keys = positives.keys[positives.before[1:].searchsorted(interval_ends)]
    upper_keys = positives.keys[positives.through.searchsorted(interval_ends)]

    def roc_auc(count_fn, keys: np.ndarray) -> float:
        return 1 - weights @ (count_fn(keys, "left") + count_fn(keys, "right")) / (
            2 * negatives.rows
        )

    def average_precision(
        true_positives: np.ndarray, false_positives: np.ndarray
    ) -> float:
        return weights @ (true_positives / (true_positives + false_positives))

    bounds_by_curve = {"roc": None, "prc": None}
    if positives.rows:
        bounds_by_curve["prc"] = (
            average_precision(
                positives.fewest(lower_keys, "right"),
                negatives.most(upper_keys, "right"),
            ),
            average_precision(
                positives.most(upper_keys, "right"),
                negatives.fewest(lower_keys, "right"),
            ),
        )
    if positives.rows and negatives.rows:
        bounds_by_curve["roc"] = (
            roc_auc(negatives.most, upper_keys),
            roc_auc(negatives.fewest, lower_keys),
        )
    areas = {}
    for curve, bounds in bounds_by_curve.items():
        areas[f"{curve}_area"] = bounds and float(np.clip(np.mean(bounds), 0, 1))
        areas[f"{curve}_error"] = bounds and float(np.ptp(bounds) / 2)
    return areas
