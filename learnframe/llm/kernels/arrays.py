"""Utilities for variable-length byte strings and lists stored as a flat array with offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def flatten_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and ``n + 1`` zero-based offsets of a binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from items of any width; the inverse of :func:`flatten_binary_column`."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``SLICE_BYTES`` of a binary column each, never splitting a value."""
    for batch in batches:
        _, offsets = flatten_binary_column(batch[column])
        for start, end in pairwise(run_offsets(offsets[:-1] // SLICE_BYTES)):
            yield batch.slice(start, end - start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened item, given the list lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values.view(np.uint64)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        values = (values ^ (values >> shift)) * multiplier
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range in ``data``. Ranges must be non-empty."""
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = ranges(0, chunk_counts) << 3
    remaining = np.repeat(lengths, chunk_counts) - chunk_offsets
    chunks = (
        sliding_uint64(data)[np.repeat(starts, chunk_counts) + chunk_offsets]
        & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    prefix_sums = np.cumsum(mixed(chunks + remaining.view(np.uint64) * GOLDEN_GAMMA))
    return np.diff(prefix_sums[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0))
