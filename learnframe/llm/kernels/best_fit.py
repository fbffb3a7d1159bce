"""Best-fit decreasing vector bin packing for one pool of items (after Panigrahy et al., 2011)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Computes each bin's cost from its remaining capacity and the item's demand, both given as
# weighted fractions of the bin capacity. The lowest cost is best.
ScoringRule = Callable[[np.ndarray, np.ndarray], np.ndarray]


def residual_norm(room: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Score bins by the squared norm of the capacity left after placing the item."""
    residual = room - demand
    return np.einsum("ij,ij->i", residual, residual)


def dot_product(room: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Score bins by the negated dot product of remaining capacity and demand.

    This favours bins with the most capacity in the resources that the item needs most.
    """
    return -np.einsum("ij,j->i", room, demand)


SCORING_RULES: dict[str, ScoringRule] = {
    "residual_norm": residual_norm,
    "dot_product": dot_product,
}


def best_fit_pack(
    demands: np.ndarray, capacity: np.ndarray, weights: np.ndarray, rule: ScoringRule
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins and return each item's bin index and offset in the first resource.

    Items are placed in the given order, and each must fit in an empty bin. An item goes to the
    lowest-cost bin that has enough capacity in every resource, with ties broken by lowest bin
    index. A new bin is opened only if no open bin fits.
    """
    scale = np.sqrt(weights) / capacity
    remaining = np.asfortranarray(np.tile(capacity, (len(demands), 1)))
    bins, offsets = np.empty((2, len(demands)), np.int64)
    num_bins, previous_size = 0, None
    for item, demand in enumerate(demands):
        # Remaining capacity only decreases, so consecutive items of equal size can reuse and
        # narrow the same candidate list.
        if demand[0] != previous_size:
            previous_size = demand[0]
            candidates = np.flatnonzero(remaining[:num_bins, 0] >= demand[0])
        candidates = candidates[remaining[candidates, 0] >= demand[0]]
        feasible = candidates[(remaining[candidates] >= demand).all(axis=1)]
        if len(feasible):
            best_bin = feasible[
                rule(remaining[feasible] * scale, demand * scale).argmin()
            ]
        else:
            best_bin, num_bins = num_bins, num_bins + 1
            candidates = np.append(candidates, best_bin)
        bins[item], offsets[item] = best_bin, capacity[0] - remaining[best_bin, 0]
        remaining[best_bin] -= demand
    return bins, offsets
