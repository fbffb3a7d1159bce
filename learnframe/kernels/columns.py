"""A column-oriented feature matrix that keeps vector fields sparse."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from learnframe.kernels.base import Features, FeatureLayout
from learnframe.kernels.histograms import runs


@dataclass(frozen=True)
class FeatureColumns:
    """Dense ``scalars`` columns, followed by sparse columns in COO format sorted by ``fields``.

    ``blanks`` holds each sparse column's fill value, used for rows with no stored entry.
    """

    scalars: np.ndarray
    rows: np.ndarray
    fields: np.ndarray
    values: np.ndarray
    blanks: np.ndarray

    @classmethod
    def of(cls, layout: FeatureLayout, x: Features) -> FeatureColumns:
        empty = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        rows, fields, values = map(
            np.concatenate, zip(empty, *layout.entries(x, len(layout.codes)))
        )
        order = np.argsort(fields, kind="stable")
        return cls(
            x.scalars, rows[order], fields[order], values[order], np.zeros(layout.width)
        )

    def __len__(self) -> int:
        return len(self.scalars)

    def __getitem__(self, key: tuple[slice, int]) -> np.ndarray:
        _, field = key
        if field < self.scalars.shape[1]:
            return self.scalars[:, field]
        entries = slice(*self.fields.searchsorted([field, field + 1]))
        column = np.full(len(self), self.blanks[field])
        column[self.rows[entries]] = self.values[entries]
        return column

    def in_slots(self, cuts: Sequence[np.ndarray]) -> FeatureColumns:
        """Replace each value with its bin: 0 if missing, else 1 + the number of cuts below it."""
        dtype = np.min_scalar_type(2 + max(map(len, cuts)))
        scalars = np.empty(self.scalars.shape, dtype, "F")
        values = np.empty(len(self.values), dtype)
        for field, column in enumerate(self.scalars.T):
            scalars[:, field] = np.where(
                np.isnan(column), 0, cuts[field].searchsorted(column) + 1
            )
        offsets = self.fields.searchsorted(np.arange(len(cuts) + 1))
        for field in np.flatnonzero(np.diff(offsets)):
            entries = slice(offsets[field], offsets[field + 1])
            values[entries] = cuts[field].searchsorted(self.values[entries]) + 1
        fill_values = np.array(
            [field_cuts.searchsorted(0) + 1 for field_cuts in cuts], dtype
        )
        return FeatureColumns(scalars, self.rows, self.fields, values, fill_values)

    def quantiles(self, bins: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each column's non-missing count and the cut points that split it into ``bins``.

        Each cut is moved halfway to the next higher value to avoid landing on an observed value.
        """
        num_scalars = self.scalars.shape[1]
        width = len(self.blanks)
        sorted_scalars = np.sort(self.scalars.T, axis=1)
        is_valid = ~np.isnan(sorted_scalars)
        # Represent a sparse column's implicit values as one extra entry, weighted by their count.
        fields = np.append(self.fields, np.arange(num_scalars, width))
        values = np.append(self.values, self.blanks[num_scalars:])
        stored_counts = np.bincount(self.fields, minlength=width)[num_scalars:]
        weights = np.append(np.ones_like(self.rows), len(self) - stored_counts)
        order = np.lexsort((values, fields))
        order = order[weights[order] > 0]
        fields = np.append(is_valid.nonzero()[0], fields[order])
        values = np.append(sorted_scalars[is_valid], values[order])
        weights = np.append(np.ones(is_valid.sum(), int), weights[order])
        counts = np.bincount(fields, weights, width).astype(int)[:, None]
        if not len(values):
            return counts, np.zeros((width, bins - 1))

        starts, _ = runs(fields, values)
        fields = fields[starts]
        values = values[starts]
        freqs = np.add.reduceat(weights, starts)
        next_values = np.where(np.diff(fields, append=-1), values, np.roll(values, -1))
        ranks = counts.cumsum()[:, None] - counts + counts * np.arange(1, bins) // bins
        indices = freqs.cumsum().searchsorted(ranks, "right")
        return counts, (values / 2 + next_values / 2).take(indices, mode="clip")
