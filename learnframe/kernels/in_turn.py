"""Prequential Naive Bayes: score each ordered row from the running statistics of preceding rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from learnframe.kernels.base import Features, FeatureLayout, softmax
from learnframe.kernels.batches import to_list_array, to_matrix, iter_key_runs


def posteriors_in_turn(
    batches: Iterator[pa.RecordBatch],
    by: Sequence[str],
    layout: FeatureLayout,
    labels: int,
    min_sd: float,
) -> Iterator[pa.RecordBatch]:
    """Yield each sorted row's ``_carried`` passthrough columns, its ``_posterior`` and the number
    of training rows that precede it (``_learned``).

    A run of equal ``by`` keys may begin with an extra row whose ``_start`` holds the statistics of
    all earlier rows: (n, mean, scatter) per label for the class, each numeric field and each code.
    """
    current_key = stats = None
    for batch in filter(len, batches):
        x = Features.of(batch["_features"]).scalars
        initial_stats = batch["_start"]
        label_mask = to_matrix(batch, ["_class"]) == np.arange(labels)
        scores = np.empty(label_mask.shape)
        train_counts = np.empty(len(batch), dtype=np.int64)
        for key, rows in iter_key_runs(batch, by):
            if key != current_key:
                current_key = key
                stats = np.zeros((labels, 1 + layout.design_width, 3))
                stats.flat = initial_stats[rows.start].as_py() or 0
            train_counts[rows] = stats[:, 0, 0].sum() + _prefix_sums(label_mask[rows])[
                :-1
            ].sum(axis=1)
            scores[rows] = _scores(
                stats, x[rows], label_mask[rows], layout.codes, min_sd
            )
        output_columns = {
            "_carried": batch["_carried"],
            "_posterior": to_list_array(softmax(scores)),
            "_learned": train_counts,
        }
        yield pa.record_batch(output_columns).filter(initial_stats.is_null())


def _scores(
    stats: np.ndarray,
    x: np.ndarray,
    label_mask: np.ndarray,
    cardinalities: Sequence[int],
    min_sd: float,
) -> np.ndarray:
    """Return log scores per row and label, updating ``stats`` in place to include these rows."""
    label_counts = stats[:, 0, 0] + _prefix_sums(label_mask)
    scores = np.log(label_counts[:-1] + 1)
    stats[:, 0, 0] = label_counts[-1]
    offset = 1
    for values, cardinality in zip(x.T, cardinalities):
        not_null = ~np.isnan(values)
        if not_null.any() and cardinality:
            counts = stats[:, offset : offset + cardinality, 0]
            scores[not_null] += _nominal_log_likelihoods(
                counts, values[not_null].astype(int), label_mask[not_null]
            )
        elif not_null.any():
            scores[not_null] += _gaussian_log_likelihoods(
                stats[:, offset], values[not_null], label_mask[not_null], min_sd
            )
        offset += cardinality or 1
    return scores


def _nominal_log_likelihoods(
    counts: np.ndarray, codes: np.ndarray, label_mask: np.ndarray
) -> np.ndarray:
    order = np.argsort(codes, kind="stable")
    cumulative = _prefix_sums(label_mask[order])
    code_counts = counts.T[codes]
    code_counts[order] += (
        cumulative[:-1] - cumulative[np.searchsorted(codes[order], codes[order])]
    )
    totals = counts.sum(axis=1) + _prefix_sums(label_mask)[:-1]
    np.add.at(counts.T, codes, label_mask)
    return np.log((code_counts + 1) / (totals + counts.shape[1]))


def _gaussian_log_likelihoods(
    moments: np.ndarray, values: np.ndarray, label_mask: np.ndarray, min_sd: float
) -> np.ndarray:
    """Return Gaussian log-likelihoods per row and label, updating ``moments`` in place.

    Sums are centered on each label's previous mean or first value for numerical stability.
    """
    pivot = np.where(
        moments[:, 0] > 0, moments[:, 1], values[label_mask.argmax(axis=0)]
    )
    deviations = np.where(label_mask, values[:, None] - pivot, 0)
    n = moments[:, 0] + _prefix_sums(label_mask)
    sums = _prefix_sums(deviations)
    shift = sums / np.maximum(n, 1)
    mean = pivot + shift
    scatter = moments[:, 2] + _prefix_sums(deviations**2) - shift * sums
    moments[:] = np.column_stack([n[-1], mean[-1], scatter[-1]])
    variance = np.maximum(scatter / np.maximum(n - 1, 1), min_sd**2)[:-1]
    log_density = (
        -((values[:, None] - mean[:-1]) ** 2 / variance + np.log(variance)) / 2
    )
    return np.where((n[:-1] > 1).all(axis=1, keepdims=True), log_density, 0)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums over rows, followed by the grand total."""
    return np.vstack([np.zeros(values.shape[1]), values.cumsum(axis=0)])
