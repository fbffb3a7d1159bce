"""The design matrix of a linear model: an intercept, then the columns of ``FeatureLayout.design``.

A few numeric and low-cardinality features are stored densely. The rest stay sparse, so the cost of
a pass scales with the number of nonzero values rather than with cardinality or vocabulary size.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd

from learnframe.kernels.base import (
    Features,
    FeatureLayout,
    Parameters,
    Shard,
    standardize_scalars,
)

DENSE_TERMS = 48


@dataclass(frozen=True)
class TermMatrix:
    """A design matrix stored as ``dense`` columns with their term indices, plus COO entries."""

    width: int
    dense: np.ndarray
    dense_terms: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, layout: FeatureLayout, x: Features, scaling: Parameters) -> TermMatrix:
        standardized = standardize_scalars(x.scalars, scaling)
        offsets = 1 + layout.design_starts
        dense_fields = _select_dense_fields(layout)
        dense = [np.ones((len(x), 1))]
        sparse = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        for column, (cardinality, values) in enumerate(zip(layout.codes, x.scalars.T)):
            if column in dense_fields:
                one_hot = values[:, None] == np.arange(cardinality)
                dense.append(one_hot if cardinality else standardized[:, [column]])
                continue
            rows = np.flatnonzero(
                values < cardinality if cardinality else standardized[:, column]
            )
            indices = (
                values[rows].astype(int) if cardinality else np.zeros(len(rows), int)
            )
            nonzero_values = (
                np.ones(len(rows)) if cardinality else standardized[rows, column]
            )
            sparse.append((rows, offsets[column] + indices, nonzero_values))
        sparse += layout.entries(x, offsets[len(layout.codes)])
        entries = map(np.concatenate, zip(*sparse))
        return cls(offsets[-1], np.hstack(dense), dense_terms(layout), *entries)

    @classmethod
    def all_dense(cls, columns: np.ndarray) -> TermMatrix:
        """Build a fully dense matrix of an intercept and ``columns``, regardless of width."""
        dense = np.column_stack([np.ones(len(columns)), columns])
        empty = np.zeros(0, int)
        return cls(
            dense.shape[1], dense, np.arange(dense.shape[1]), empty, empty, np.zeros(0)
        )

    @classmethod
    def of_shard(
        cls, layout: FeatureLayout, shard: Shard, scaling: Parameters
    ) -> TermMatrix:
        """Return the shard's matrix, caching it for groups that run all passes in one task."""
        if not hasattr(shard, "terms"):
            shard.terms = cls.of(layout, shard.x, scaling)
        return shard.terms

    def among(self, named: pd.Index) -> TermMatrix:
        """Select and reindex to the terms in ``named``, which must include all dense terms."""
        sparse_idx = named.get_indexer(self.terms)
        dense_idx = named.get_indexer(self.dense_terms)
        selected = slice(None) if sparse_idx.min(initial=0) >= 0 else sparse_idx >= 0
        entries = {
            "rows": self.rows[selected],
            "terms": sparse_idx[selected],
            "values": self.values[selected],
        }
        return replace(self, width=len(named), dense_terms=dense_idx, **entries)

    def scores(self, weights: np.ndarray, matmul=np.matmul) -> np.ndarray:
        """Compute ``X @ weights.T``, giving one column of scores per weight vector."""
        scores = matmul(self.dense, weights[:, self.dense_terms].T)
        for output, coefs in enumerate(weights):
            scores[:, output] += np.bincount(
                self.rows, self.values * coefs[self.terms], len(scores)
            )
        return scores

    def totals(self, factors: np.ndarray, power: int = 1) -> np.ndarray:
        """Compute ``factors.T @ X**power``, where the power is applied element-wise."""
        values = self.values**power
        totals = np.zeros((factors.shape[1], self.width))
        for output, column in enumerate(factors.T):
            totals[output] = np.bincount(
                self.terms, values * column[self.rows], self.width
            )
        totals[:, self.dense_terms] = factors.T @ self.dense**power
        return totals


def dense_terms(layout: FeatureLayout) -> np.ndarray:
    offsets = 1 + layout.design_starts
    term_ranges = (
        np.arange(offsets[column], offsets[column + 1])
        for column in _select_dense_fields(layout)
    )
    return np.concatenate([[0], *term_ranges])


def _select_dense_fields(layout: FeatureLayout) -> list[int]:
    """Select as many scalar fields as fit in ``DENSE_TERMS``, taking the narrowest first."""
    widths = np.maximum(layout.codes, 1)
    order = np.argsort(widths, kind="stable")
    return sorted(order[np.cumsum(widths[order]) < DENSE_TERMS])
