"""Vectorized pairwise moments of many columns, computed with matrix products."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from learnframe.kernels.batches import to_matrix, iter_key_runs


def compute_moments_per_run(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``plans.moments.compute_pairwise_moments`` rows for each run of equal keys."""
    i, j = (index.astype(np.int32) for index in np.triu_indices(len(columns)))
    partial_moments = (
        (key, _compute_pairwise_moments(to_matrix(batch[rows], columns)))
        for batch in filter(len, batches)
        for key, rows in iter_key_runs(batch, keys)
    )
    for key, run in groupby(partial_moments, itemgetter(0)):
        n, mean, scatter = reduce(_merge_moments, map(itemgetter(1), run))
        pair_stats = {
            "mean_i": mean[i, j],
            "mean_j": mean[j, i],
            "scatter": scatter[i, j],
        }
        yield pa.record_batch(
            {name: pa.repeat(value, len(i)) for name, value in key.items()}
            | {"i": i, "j": j, "n": n[i, j].astype(np.int64)}
            | {
                name: pa.array(values, mask=n[i, j] == 0)
                for name, values in pair_stats.items()
            }
        )


def _compute_pairwise_moments(x: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the pairwise count, mean and scatter matrices.

    ``mean[i, j]`` is the mean of column i over the rows where both i and j are non-null.
    """
    not_null = 1.0 - np.isnan(x)
    pivot = np.nan_to_num(np.fmin.reduce(x, axis=0))
    shifted = np.nan_to_num(x - pivot)
    n = not_null.T @ not_null
    sums = shifted.T @ not_null
    offset = sums / np.maximum(n, 1)
    return n, pivot[:, None] + offset, shifted.T @ shifted - offset * sums.T


def _merge_moments(first: tuple, second: tuple) -> tuple[np.ndarray, ...]:
    n1, mean1, scatter1 = first
    n2, mean2, scatter2 = second
    weight2 = n2 / np.maximum(n1 + n2, 1)
    delta = mean2 - mean1
    return (
        n1 + n2,
        mean1 + weight2 * delta,
        scatter1 + scatter2 + n1 * weight2 * delta * delta.T,
    )
