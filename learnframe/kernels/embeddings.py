"""A neural network that looks up nominal values and terms in an embedding table.

A field's input is the sum of its token embeddings divided by the square root of the token count.
One-hot columns are never materialised: each step gathers and updates only the embeddings that its
batch references.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from learnframe.kernels.base import row_by_row_product, softmax

# One field's tokens in CSR layout: row offsets (including the end) and embedding table indices.
Bags = tuple[np.ndarray, np.ndarray]
MIN_STEPS_PER_PASS = 100
# Adam's decay rates for the mean gradient and the mean squared gradient (Kingma and Ba, 2015).
_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.999


@dataclass(frozen=True)
class EmbeddingNet:
    """Network with ``numbers`` standardised inputs, ``fields`` embeddings and ReLU hidden layers.

    The layer weights are stored in the first ``layer_lines`` rows of the embedding table.
    """

    numbers: int
    fields: int
    labels: int
    dimensions: int
    hidden: tuple[int, ...]
    rate: float
    vector_rate: float
    batch_size: int
    seed: int

    @property
    def shapes(self) -> list[tuple[int, int]]:
        """The shape of each layer's weight matrix, whose last row is the bias."""
        sizes = [
            self.numbers + self.fields * self.dimensions,
            *self.hidden,
            self.labels or 1,
        ]
        return [(inputs + 1, units) for inputs, units in pairwise(sizes)]

    @property
    def layer_lines(self) -> int:
        return math.ceil(sum(map(math.prod, self.shapes)) / self.dimensions)

    def layers(self, table: np.ndarray) -> list[np.ndarray]:
        """Return each layer's weight matrix as a view into the table."""
        chunks = np.split(table.reshape(-1), np.cumsum([*map(math.prod, self.shapes)]))
        return [chunk.reshape(shape) for chunk, shape in zip(chunks, self.shapes)]

    def first_table(self, num_rows: int) -> np.ndarray:
        """Initialise a table with random layer weights that are identical in every task.

        Embeddings start at zero, which is equivalent to a missing value.
        """
        table = np.zeros((num_rows, self.dimensions))
        rng = np.random.default_rng(self.seed)
        for layer in self.layers(table):
            layer[:] = rng.normal(0, len(layer) ** -0.5, layer.shape)
        return table

    def outputs(
        self, table: np.ndarray, numbers: np.ndarray, bags: Sequence[Bags]
    ) -> np.ndarray:
        """Return class probabilities, or the standardised prediction for regression."""
        scores = self._signals(table, numbers, bags, row_by_row_product)[-1]
        return softmax(scores) if self.labels else scores

    def gradient(
        self,
        table: np.ndarray,
        numbers: np.ndarray,
        bags: Sequence[Bags],
        y: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the gradient of the mean log loss, or half the mean squared error for regression.

        Return the flattened layer gradients, the referenced token IDs and their gradients.
        """
        *activations, scores = self._signals(table, numbers, bags, np.matmul)
        targets = y[:, None] == np.arange(self.labels) if self.labels else y[:, None]
        error = ((softmax(scores) if self.labels else scores) - targets) / len(y)
        layer_grads = []
        for layer, activation in zip(
            reversed(self.layers(table)), reversed(activations)
        ):
            layer_grads += [error.sum(axis=0), (activation.T @ error).ravel()]
            error = (
                error @ layer[:-1].T * (activation is activations[0] or activation > 0)
            )
        field_grads = error[:, self.numbers :].reshape(
            len(y), self.fields, self.dimensions
        )
        token_grads = [np.zeros((0, self.dimensions))]
        for field, (offsets, _) in enumerate(bags):
            row_grads = field_grads[:, field] * _bag_scale_factors(offsets)
            token_grads.append(row_grads.repeat(np.diff(offsets), axis=0))
        token_ids = np.concatenate([np.zeros(0, int), *(ids for _, ids in bags)])
        unique_ids, inverse = np.unique(token_ids, return_inverse=True)
        embedding_grads = added(inverse, np.vstack(token_grads), len(unique_ids))
        return np.concatenate(layer_grads[::-1]), unique_ids, embedding_grads

    def train(
        self,
        table: np.ndarray,
        numbers: np.ndarray,
        bags: Sequence[Bags],
        y: np.ndarray,
        progress: tuple[float, float],
        seed_keys: Sequence[int],
    ) -> None:
        """Train for one pass over a shard, updating ``table`` in place.

        ``progress`` gives the start and end of this pass as fractions of the whole training run.
        Layers are updated with Adam, and embeddings with row-wise Adagrad.
        """
        steps = max(MIN_STEPS_PER_PASS, math.ceil(len(y) / self.batch_size))
        order = np.random.default_rng([self.seed, *seed_keys]).permutation(len(y))
        batches = np.resize(order, (steps, min(len(y), self.batch_size)))
        lr_schedule = (
            1 + np.cos(np.pi * np.linspace(*progress, steps, endpoint=False))
        ) / 2
        weights = table.reshape(-1)[: sum(map(math.prod, self.shapes))]
        mean = np.zeros_like(weights)
        mean_sq = np.zeros_like(weights)
        sum_sq = np.ones(len(table))
        for step, (rows, lr_scale) in enumerate(zip(batches, lr_schedule), 1):
            batch_bags = [_select_bag_rows(field_bags, rows) for field_bags in bags]
            layer_grads, ids, embedding_grads = self.gradient(
                table, numbers[rows], batch_bags, y[rows]
            )
            mean += (1 - _ADAM_BETA1) * (layer_grads - mean)
            mean_sq += (1 - _ADAM_BETA2) * (layer_grads**2 - mean_sq)
            bias_correction = math.sqrt(1 - _ADAM_BETA2**step) / (1 - _ADAM_BETA1**step)
            weights -= (
                self.rate
                * lr_scale
                * bias_correction
                * mean
                / (np.sqrt(mean_sq) + 1e-8)
            )
            embedding_grads *= len(rows)
            sum_sq[ids] += (embedding_grads**2).sum(axis=1)
            table[ids] -= (
                self.vector_rate
                * lr_scale
                * embedding_grads
                / np.sqrt(sum_sq[ids, None])
            )

    def _signals(
        self, table: np.ndarray, numbers: np.ndarray, bags: Sequence[Bags], matmul
    ) -> list[np.ndarray]:
        inputs = [numbers]
        for offsets, ids in bags:
            row_ids = np.arange(len(numbers)).repeat(np.diff(offsets))
            inputs.append(
                added(row_ids, table.take(ids, axis=0), len(numbers))
                * _bag_scale_factors(offsets)
            )
        activations = [np.hstack(inputs)]
        layers = self.layers(table)
        for layer in layers:
            linear = matmul(activations[-1], layer[:-1]) + layer[-1]
            activations.append(linear if layer is layers[-1] else np.maximum(linear, 0))
        return activations


def _bag_scale_factors(offsets: np.ndarray) -> np.ndarray:
    return np.maximum(np.diff(offsets), 1)[:, None] ** -0.5


def added(indices: np.ndarray, vectors: np.ndarray, num_rows: int) -> np.ndarray:
    """Sum the vectors by index into a matrix with ``num_rows`` rows (scatter-add)."""
    width = vectors.shape[1]
    flat_indices = indices + num_rows * np.arange(width)[:, None]
    sums = np.bincount(flat_indices.ravel(), vectors.T.ravel(), width * num_rows)
    return sums.astype(float, copy=False).reshape(width, num_rows).T


def _select_bag_rows(bags: Bags, rows: np.ndarray) -> Bags:
    offsets, ids = bags
    counts = offsets[rows + 1] - offsets[rows]
    new_offsets = np.append(0, counts.cumsum())
    return (
        new_offsets,
        ids[
            (offsets[rows] - new_offsets[:-1]).repeat(counts)
            + np.arange(new_offsets[-1])
        ],
    )
