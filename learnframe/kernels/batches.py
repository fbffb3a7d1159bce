"""Conversions between Arrow record batches and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_key_runs(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[dict, slice]]:
    """Yield the key values and row slice of each run of equal keys in a non-empty batch."""
    key_changed = np.zeros(len(batch) - 1, dtype=bool)
    for key in keys:
        codes = pc.dictionary_encode(batch[key], "encode").indices.to_numpy()
        key_changed |= codes[1:] != codes[:-1]
    for start, end in pairwise([0, *np.flatnonzero(key_changed) + 1, len(batch)]):
        yield {key: batch[key][start] for key in keys}, slice(start, end)


def to_matrix(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    """Stack the named numeric columns into a float matrix, converting nulls to NaN."""
    columns = [batch[name].to_numpy(zero_copy_only=False) for name in names]
    return np.array(columns, dtype=float).reshape(len(names), len(batch)).T


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
