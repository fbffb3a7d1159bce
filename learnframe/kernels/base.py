"""Base interface and helpers for iterative learners trained in passes over shards."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from types import SimpleNamespace
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa

# A shard holds its ``Features`` as ``x``, its target values as ``y`` and its index as ``number``.
Shard = SimpleNamespace
# The training state of one model. Training ends when its ``parameters`` are set.
State = SimpleNamespace
Parameters = dict[str, Any]
# A sparse matrix in coordinate (COO) format: row indices, column indices and values.
SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]

# Placeholder for a nominal field's cardinality until it is determined from a group's rows.
OPEN = -1
# Maximum number of cells that a task materialises in one dense matrix.
MAX_DENSE_CELLS = 2_000_000


@dataclass(frozen=True)
class Features:
    """A batch of feature rows: dense scalar fields (NaN if missing) and sparse vector fields."""

    scalars: np.ndarray
    vectors: tuple[SparseEntries, ...] = ()

    @classmethod
    def of(cls, features: pa.StructArray) -> Features:
        scalars, vectors = [], []
        for field in features.flatten():
            if pa.types.is_floating(field.type):
                scalars.append(field.to_numpy(zero_copy_only=False))
            else:
                coo_arrays = field.value_parent_indices(), *field.flatten().flatten()
                vectors.append(tuple(array.to_numpy() for array in coo_arrays))
        return cls(
            np.array(scalars).reshape(len(scalars), len(features)).T, tuple(vectors)
        )

    def __len__(self) -> int:
        return len(self.scalars)

    def where(self, mask: np.ndarray) -> Features:
        new_row_indices = np.cumsum(mask) - 1
        vectors = tuple(
            tuple(
                array[mask[rows]] for array in (new_row_indices[rows], columns, values)
            )
            for rows, columns, values in self.vectors
        )
        return Features(np.asfortranarray(self.scalars[mask]), vectors)


@dataclass(frozen=True)
class FeatureLayout:
    """Column layout of a feature matrix: scalar fields first, then the expanded vector fields.

    ``codes`` holds the cardinality of each nominal scalar field, and 0 for each numeric field.
    """

    codes: tuple[int, ...]
    vector_sizes: tuple[int, ...] = ()

    @property
    def width(self) -> int:
        return len(self.codes) + sum(self.vector_sizes)

    @property
    def design_starts(self) -> np.ndarray:
        """Each field's column offset in the :meth:`design` matrix, followed by the total width."""
        return np.cumsum(
            [0, *(cardinality or 1 for cardinality in self.codes), *self.vector_sizes]
        )

    @property
    def design_width(self) -> int:
        return int(self.design_starts[-1])

    @property
    def nominal_columns(self) -> list[int]:
        return [column for column, cardinality in enumerate(self.codes) if cardinality]

    def sized(self, sizes: Sequence[int]) -> FeatureLayout:
        """Return a group's layout, given its scalar cardinalities followed by its vector sizes."""
        return FeatureLayout(
            tuple(sizes[: len(self.codes)]), tuple(sizes[len(self.codes) :])
        )

    def entries(self, x: Features, offset: int) -> Iterator[SparseEntries]:
        """Yield each vector field's in-bounds entries, with columns numbered on from ``offset``."""
        for size, (rows, columns, values) in zip(self.vector_sizes, x.vectors):
            in_bounds = columns < size
            yield rows[in_bounds], offset + columns[in_bounds], values[in_bounds]
            offset += size

    def matrix(self, x: Features) -> np.ndarray:
        matrix = np.zeros((len(x), self.width), order="F")
        matrix[:, : len(self.codes)] = x.scalars
        for rows, columns, values in self.entries(x, len(self.codes)):
            matrix[rows, columns] = values
        return matrix

    def design(self, matrix: np.ndarray, scaling: Parameters) -> np.ndarray:
        """Standardise numeric fields and one-hot encode nominal fields; missing values become 0."""
        standardized = standardize_scalars(matrix[:, : len(self.codes)], scaling)
        blocks = [
            (
                matrix[:, [column]] == np.arange(cardinality)
                if cardinality
                else standardized[:, [column]]
            )
            for column, cardinality in enumerate(self.codes)
        ]
        return np.hstack([*blocks, matrix[:, len(self.codes) :]])


@dataclass(frozen=True)
class Learner(ABC):
    """Base class for algorithms that train on additive statistics of the rows.

    ``labels`` is the number of classes, or 0 for regression.
    """

    layout: FeatureLayout
    labels: int
    # Number of passes before :meth:`annotate` has values to cache, and its repeat interval, if any.
    annotates_after: ClassVar[int | None] = None
    annotates_every: ClassVar[int | None] = None
    spells_out_vectors: ClassVar[bool] = True
    # Whether a category unseen in training is treated as missing and has no other effect.
    ignores_unseen_values: ClassVar[bool] = False

    @abstractmethod
    def start(self, profile: Parameters) -> State:
        """Initialise the state from a group's ``rows``, ``scaling`` and ``previous`` parameters."""

    @abstractmethod
    def summarize(self, state: State, shard: Shard) -> np.ndarray:
        """Compute one shard's partial aggregate for the next step. These are summed per group."""

    @abstractmethod
    def advance(self, state: State, total: np.ndarray) -> None:
        """Run one training step, setting ``state.parameters`` if it is the last."""

    @abstractmethod
    def predict(self, parameters: Parameters, x: Features) -> np.ndarray:
        """Return each row's class probabilities or numeric prediction, plus an optional detail."""

    def added(self, summaries: Iterable[np.ndarray]) -> np.ndarray:
        """Merge the summaries of several shards."""
        return sum(summaries)

    def divided(self, summary: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Split a summary into indexed, additive parts that :meth:`concluded` can reduce separately."""
        yield 0, summary

    def concluded(self, state: State, total: np.ndarray) -> np.ndarray:
        """Reduce one part of a group's total to the values that :meth:`advance` needs."""
        return total

    def annotate(self, state: State, shard: Shard) -> None:
        """Cache values on the shard to avoid recomputing them in later passes."""

    def for_shards(self, state: State) -> State:
        """Return the state needed by :meth:`summarize`, :meth:`concluded` and :meth:`annotate`."""
        return state

    def sized(self, sizes: Sequence[int]) -> Learner:
        """Return a copy of this learner sized for one group; see ``FeatureLayout.sized``."""
        return replace(self, layout=self.layout.sized(sizes))

    def one_hot(self, y: np.ndarray) -> np.ndarray:
        return (y[:, None] == np.arange(self.labels)).astype(float)


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def row_by_row_product(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Multiply matrices so that, unlike with BLAS, identical rows give identical results."""
    return np.einsum("ij,jk->ik", np.ascontiguousarray(rows), weights)


def standardize_scalars(scalars: np.ndarray, scaling: Parameters) -> np.ndarray:
    """Convert each column to z-scores, using 0 for missing values and constant columns."""
    std_devs = np.array(scaling["sds"], dtype=float)
    standardized = (scalars - scaling["means"]) / np.where(
        std_devs > 0, std_devs, np.inf
    )
    return np.where(np.isnan(standardized), 0, standardized)


def standardize_target(y: np.ndarray, scaling: Parameters) -> np.ndarray:
    """Convert a numeric target to a column vector of z-scores."""
    return (y[:, None] - scaling["class_mean"]) / (scaling["class_sd"] or np.inf)


def unstandardize_target(standardized: np.ndarray, scaling: Parameters) -> np.ndarray:
    return scaling["class_mean"] + scaling["class_sd"] * standardized
