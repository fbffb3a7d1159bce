"""Online ridge regression: each row is predicted from the co-moments of all preceding rows.

Each row updates the scatter matrix by one outer product (Welford, 1962), so prefix sums of the
updates give the matrix before every row. Each system is solved independently. Unlike updating an
inverse incrementally, this does not accumulate rounding error over a long stream.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from learnframe.kernels.base import MAX_DENSE_CELLS, Features, State
from learnframe.kernels.batches import iter_key_runs


def estimates_in_turn(
    batches: Iterator[pa.RecordBatch], by: Sequence[str], penalty: float
) -> Iterator[pa.RecordBatch]:
    """Predict each row of sorted batches from the preceding rows with the same ``by`` key.

    ``_values`` holds the features followed by the target. The output has the ``_carried``
    passthrough columns, the prediction ``_estimate`` and the prior training row count ``_learned``.

    Each key may begin with an extra row whose ``_start`` holds (n, mean, scatter) for every pair of
    values, aggregated over all earlier rows.
    """
    current_key = moments = None
    for batch in filter(len, batches):
        values = Features.of(batch["_values"]).scalars
        initial_stats = batch["_start"]
        chunk_size = 1 + MAX_DENSE_CELLS // values.shape[1] ** 2
        results = []
        for key, rows in iter_key_runs(batch, by):
            if key != current_key:
                current_key = key
                moments = _moments_from_cells(
                    initial_stats[rows.start].as_py(), values.shape[1]
                )
            for offset in range(rows.start, rows.stop, chunk_size):
                results.append(
                    _predict_and_update(
                        moments, values[offset : rows.stop][:chunk_size], penalty
                    )
                )
        estimates, train_counts = map(np.concatenate, zip(*results))
        output_columns = {
            "_carried": batch["_carried"],
            "_estimate": pa.array(estimates, mask=train_counts == 0),
            "_learned": train_counts,
        }
        yield pa.record_batch(output_columns).filter(initial_stats.is_null())


def _moments_from_cells(cells: list[float] | None, width: int) -> State:
    i, j = np.triu_indices(width)
    n, means, products = np.reshape(cells or np.zeros(3 * len(i)), (-1, 3)).T
    scatter = np.zeros((width, width))
    scatter[i, j] = scatter[j, i] = products
    return State(n=int(n[0]), mean=means[i == j], scatter=scatter)


def _predict_and_update(
    moments: State, values: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's prediction and prior training row count, updating ``moments`` in place."""
    is_complete = ~np.isnan(values).any(axis=1)
    train_rows = values[is_complete]
    shift = train_rows[0] if len(train_rows) and not moments.n else moments.mean
    n = moments.n + np.arange(len(train_rows) + 1)
    means = shift + _prefix_sums(train_rows - shift) / np.maximum(n, 1)[:, None]
    deltas = train_rows - means[:-1]
    updates = np.einsum("r,ri,rj->rij", n[:-1] / n[1:], deltas, deltas)
    scatters = moments.scatter + _prefix_sums(updates)
    moments.n, moments.mean, moments.scatter = n[-1], means[-1], scatters[-1]

    system = scatters[:, :-1, :-1] + penalty * np.eye(values.shape[1] - 1)
    try:
        weights = np.linalg.solve(system, scatters[:, :-1, -1:])
    except np.linalg.LinAlgError:
        # With very large, identical features, the penalty rounds away and the system is singular.
        weights = np.linalg.pinv(system, hermitian=True) @ scatters[:, :-1, -1:]
    prefix_idx = np.cumsum(is_complete) - is_complete
    centered = np.nan_to_num(values[:, :-1] - means[prefix_idx, :-1])
    return (
        means[prefix_idx, -1] + (centered * weights[prefix_idx, :, 0]).sum(axis=1),
        n[prefix_idx],
    )


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of the rows, followed by the total."""
    return np.concatenate([np.zeros((1, *values.shape[1:])), values.cumsum(axis=0)])
