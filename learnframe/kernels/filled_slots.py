"""Sparse histograms for high-cardinality fields, storing only the non-empty bins.

A cell ID is the node's index within the pass times the number of bins, plus the bin index.
"""

from __future__ import annotations

import numpy as np

# A sorted run: ascending cell IDs, and a matrix of sums with one column per cell.
Run = tuple[np.ndarray, np.ndarray]


def counted(cells: np.ndarray, num_cells: int, row_sums: np.ndarray) -> Run:
    """Aggregate ``row_sums`` by cell and return the non-empty cells with their sums.

    ``cells`` has one row of cell IDs per input row, each less than ``num_cells``.
    """
    flat, unique_cells = cells.ravel(), None
    if num_cells > 4 * len(flat):
        unique_cells, flat = np.unique(flat, return_inverse=True)
    sums = np.array(
        [np.bincount(flat, stat.repeat(cells.shape[1])) for stat in row_sums], float
    )
    nonzero = np.flatnonzero(sums.any(axis=0))
    return nonzero if unique_cells is None else unique_cells[nonzero], sums.take(
        nonzero, axis=1
    )


def merged(runs: list[Run]) -> Run:
    """Merge sorted runs into one, adding up each cell's sums in run order."""
    if len(runs) == 1:
        return runs[0]
    cells, sums = (np.concatenate(arrays, axis=-1) for arrays in zip(*runs))
    order = np.argsort(cells, kind="stable")
    sorted_cells = cells[order]
    is_first = np.diff(sorted_cells, prepend=-1) > 0
    inverse = np.empty_like(order)
    inverse[order] = is_first.cumsum() - 1
    return sorted_cells[is_first], np.array(
        [np.bincount(inverse, stat) for stat in sums], float
    )


def appended(runs: list[Run], new_runs: list[Run]) -> list[Run]:
    """Append runs, compacting only once the pending runs together exceed the first in size.

    This avoids rewriting the first run for every small append.
    """
    first, *pending = runs = runs + new_runs
    return (
        [merged(runs)]
        if sum(len(cells) for cells, _ in pending) > len(first[0])
        else runs
    )
