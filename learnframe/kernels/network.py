"""Fully connected networks trained with local minibatch Adam and per-pass parameter averaging.

Each pass runs hundreds of steps but synchronizes weights only once, so about a dozen passes achieve
what full-batch methods need a hundred for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from learnframe.kernels.base import (
    MAX_DENSE_CELLS,
    Features,
    Learner,
    Parameters,
    Shard,
    State,
    unstandardize_target,
    row_by_row_product,
    softmax,
    standardize_target,
)

MIN_STEPS_PER_PASS = 100
# Adam's decay rates for the first and second moment estimates (Kingma and Ba, 2015).
_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.999


@dataclass(frozen=True)
class NetworkLearner(Learner):
    """Multilayer perceptron.

    A shard's summary is its weights and Adam moments after local training, scaled by its row count.
    """

    hidden: tuple[int, ...]
    passes: int
    rate: float
    batch_size: int
    seed: int

    def start(self, profile: Parameters) -> State:
        previous = profile.get("previous")
        initial_params = previous or {"scaling": profile["scaling"], "passes": 0}
        weights = (
            self._widened_weights(previous) if previous else self._random_weights()
        )
        return State(
            rows=profile["rows"],
            scaling=initial_params["scaling"],
            earlier_passes=initial_params["passes"],
            passes=0,
            optimizer=np.vstack([weights, np.zeros((2, len(weights)))]),
            parameters=None,
        )

    def summarize(self, state: State, shard: Shard) -> np.ndarray:
        num_rows = len(shard.y)
        optimizer = state.optimizer.copy()
        if not num_rows:
            return 0 * optimizer
        targets = (
            self.one_hot(shard.y)
            if self.labels
            else standardize_target(shard.y, state.scaling)
        )
        num_steps = max(MIN_STEPS_PER_PASS, math.ceil(num_rows / self.batch_size))
        rng = np.random.default_rng(
            [self.seed, state.earlier_passes + state.passes, shard.number]
        )
        batch_indices = np.resize(
            rng.permutation(num_rows), (num_steps, min(num_rows, self.batch_size))
        )

        weights, first_moment, second_moment = optimizer
        layers = self._layers(weights)
        for step, design in enumerate(
            self._designs(shard.x, batch_indices, state.scaling)
        ):
            gradient = self._gradient(layers, design, targets[batch_indices[step]])
            first_moment += (1 - _ADAM_BETA1) * (gradient - first_moment)
            second_moment += (1 - _ADAM_BETA2) * (gradient**2 - second_moment)
            global_step = state.passes * num_steps + step + 1
            bias_correction = math.sqrt(1 - _ADAM_BETA2**global_step) / (
                1 - _ADAM_BETA1**global_step
            )
            cosine_decay = (
                1 + math.cos(math.pi * global_step / (self.passes * num_steps))
            ) / 2
            weights -= (
                self.rate
                * cosine_decay
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
        return num_rows * optimizer

    def advance(self, state: State, total: np.ndarray) -> None:
        state.optimizer = total / state.rows
        state.passes += 1
        if state.passes == self.passes:
            state.parameters = {
                "weights": state.optimizer[0].tolist(),
                "scaling": state.scaling,
                "passes": state.earlier_passes + state.passes,
            }

    def predict(self, parameters: Parameters, x: Features) -> np.ndarray:
        layers = self._layers(np.array(parameters["weights"]))
        chunks = np.array_split(self.layout.matrix(x), self._parts_to_spell_out(len(x)))
        designs = (self.layout.design(chunk, parameters["scaling"]) for chunk in chunks)
        scores = np.vstack(
            [
                self._forward(layers, design, row_by_row_product)[-1]
                for design in designs
            ]
        )
        return (
            softmax(scores)
            if self.labels
            else unstandardize_target(scores, parameters["scaling"])
        )

    @property
    def sizes(self) -> list[int]:
        return [self.layout.design_width, *self.hidden, self.labels or 1]

    def _parts_to_spell_out(self, num_rows: int) -> int:
        return 1 + num_rows * self.layout.design_width // MAX_DENSE_CELLS

    def _designs(
        self, x: Features, batch_indices: np.ndarray, scaling: Parameters
    ) -> Iterator:
        """Yield each minibatch's dense design matrix, materialized in chunks to bound memory use."""
        matrix = self.layout.matrix(x)
        for chunk in np.array_split(
            batch_indices, self._parts_to_spell_out(batch_indices.size)
        ):
            design = self.layout.design(matrix[chunk.ravel()], scaling)
            yield from np.ascontiguousarray(design).reshape(
                *chunk.shape, design.shape[1]
            )

    def _widened_weights(self, previous: Parameters) -> np.ndarray:
        """Return the saved weights, zero-padded for the inputs of newly seen values."""
        prev_offsets = self.layout.sized(previous["sizes"]).design_starts
        added_inputs = np.diff(self.layout.design_starts) - np.diff(prev_offsets)
        num_units = self.sizes[1]
        return np.insert(
            previous["weights"],
            np.repeat(prev_offsets[1:] * num_units, added_inputs * num_units),
            0.0,
        )

    def _random_weights(self) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        return np.concatenate(
            [
                rng.normal(0, (fan_in + 1) ** -0.5, (fan_in + 1) * fan_out)
                for fan_in, fan_out in pairwise(self.sizes)
            ]
        )

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return per-layer matrix views of the flat weights, each with the bias as its last row."""
        shapes = [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(self.sizes)]
        flat_layers = np.split(
            weights, np.cumsum([math.prod(shape) for shape in shapes])[:-1]
        )
        return [
            flat_layer.reshape(shape) for flat_layer, shape in zip(flat_layers, shapes)
        ]

    def _forward(
        self, layers: list[np.ndarray], design: np.ndarray, matmul
    ) -> list[np.ndarray]:
        activations = [design]
        for layer in layers:
            pre_activation = matmul(activations[-1], layer[:-1]) + layer[-1]
            activations.append(
                pre_activation if layer is layers[-1] else np.maximum(pre_activation, 0)
            )
        return activations

    def _gradient(
        self, layers: list[np.ndarray], design: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        *activations, scores = self._forward(layers, design, np.matmul)
        delta = ((softmax(scores) if self.labels else scores) - targets) / len(design)
        gradients = []
        for layer, activation in zip(reversed(layers), reversed(activations)):
            gradients += [delta.sum(axis=0), (activation.T @ delta).ravel()]
            delta = (delta @ layer[:-1].T) * (activation > 0)
        return np.concatenate(gradients[::-1])
