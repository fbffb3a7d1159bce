"""Bounded-size histograms that need no predefined bins and can be merged exactly.

Each value is keyed by its bit pattern, transformed to preserve numeric order. A bin holds the keys
that differ only in their lowest ``shift`` bits, and each histogram uses the smallest shift that
keeps the number of non-empty bins within the limit. The result depends only on the values, not on
their order or partitioning, and handles both narrow ranges far from zero and long tails.

Multiple histograms are stored in one integer table with a row per non-empty bin: the histogram ID,
its shift, the bin's lowest key and a count for each label.
"""

from __future__ import annotations

import numpy as np

OWNER, SHIFT, KEY = range(3)
COUNTS = slice(3, None)
_NON_SIGN_MASK = np.iinfo(np.int64).max
_POWERS_OF_TWO = np.uint64(1) << np.arange(64, dtype=np.uint64)


def to_sortable_keys(values: np.ndarray) -> np.ndarray:
    """Convert floats to order-preserving integer keys. Adding zero normalizes -0.0 to 0.0."""
    return _flip_negative_bits((values + 0.0).view(np.int64))


def between(lower_bin: np.ndarray, upper_bin: np.ndarray) -> float:
    """Return a threshold >= all values in ``lower_bin`` and < all values in ``upper_bin``."""
    boundary_keys = np.array(
        [lower_bin[KEY] | ~(-1 << lower_bin[SHIFT]), upper_bin[KEY] - 1]
    )
    # Key -1 encodes -0.0, which does not compare less than 0.
    low, high = _flip_negative_bits(
        np.where(boundary_keys == -1, -2, boundary_keys)
    ).view(np.float64)
    return float(np.clip(low / 2 + high / 2, low, high))


def compact_histogram(
    table: np.ndarray, max_bins: int, is_bounded: np.ndarray
) -> np.ndarray:
    """Sort the rows and sum the counts per bin, widening ``is_bounded`` bins to fit ``max_bins``."""
    if not len(table):
        return table
    order = np.lexsort((table[:, KEY], table[:, OWNER]))
    table = table[order]
    is_bounded = is_bounded[order]
    starts, histogram_idx = runs(table[:, OWNER])
    # The smallest shift at which each key falls into the same bin as the previous key.
    merge_shifts = _POWERS_OF_TWO.searchsorted(
        (table[:, KEY] ^ np.roll(table[:, KEY], 1)).view("u8"), "right"
    )
    merge_shifts[starts] = merge_shifts[~is_bounded] = 0
    sorted_shifts = merge_shifts[np.lexsort((-merge_shifts, histogram_idx))]
    is_first_overflow = np.arange(len(table)) - starts[histogram_idx] == max_bins - 1
    required_shifts = np.maximum(table[:, SHIFT], sorted_shifts * is_first_overflow)
    table[:, SHIFT] = shifts = np.maximum.reduceat(required_shifts, starts)[
        histogram_idx
    ]
    table[:, KEY] = table[:, KEY] >> shifts << shifts
    bin_starts, _ = runs(table[:, OWNER], table[:, KEY])
    return np.hstack(
        [
            table[bin_starts, : COUNTS.start],
            np.add.reduceat(table[:, COUNTS], bin_starts),
        ]
    )


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset of each run of equal values and the run index of each row."""
    is_run_start = np.append(
        True, np.any([column[1:] != column[:-1] for column in columns], axis=0)
    )
    return np.flatnonzero(is_run_start), np.cumsum(is_run_start) - 1


def _flip_negative_bits(bits: np.ndarray) -> np.ndarray:
    return bits ^ (bits >> 63 & _NON_SIGN_MASK)
