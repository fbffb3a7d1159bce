"""Single-pass learners that train on blocks of consecutive rows, and the tasks that run them.

The model is fixed within a block, so any number of tasks can summarise a block in parallel. Their
summaries are then merged and applied to the state, which may update the model for the next block.
"""

from __future__ import annotations

import json
import math
import pickle
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa

from learnframe.kernels.base import Features, FeatureLayout, Parameters, State
from learnframe.kernels.batches import iter_key_runs
from learnframe.kernels.records import CLASS_COL, FEATURES_COL, Records, iter_records

BLOCK_COL = "_block"
LEARNED_COL = "_learned"

PART_SCHEMA = pa.schema(
    {
        "group": pa.string(),
        "piece": pa.int64(),
        "summary": pa.binary(),
        "state": pa.binary(),
    }
)
STEP_SCHEMA = pa.schema(
    {
        "group": pa.string(),
        "learned": pa.int64(),
        "parameters": pa.string(),
        "memory": pa.binary(),
        "history": pa.list_(
            pa.struct({BLOCK_COL: pa.int32(), "parameters": pa.string()})
        ),
    }
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class BlockLearner(ABC):
    """Base class for learners that update their model one block at a time.

    The block size is the larger of ``first_rows`` and ``growth`` times the number of earlier rows.
    The state holds the ``parameters`` used for prediction and a ``memory`` used only for training.
    """

    layout: FeatureLayout
    first_rows: int
    growth: float
    # Whether a new input resumes the block in which the previous input ended.
    continues_blocks: ClassVar[bool] = True
    spells_out_vectors: ClassVar[bool] = False

    @abstractmethod
    def start(self) -> Parameters:
        """Return the initial parameters."""

    @abstractmethod
    def summarize(self, parameters: Parameters, x: Features, y: np.ndarray) -> Any:
        """Compute the training summary for a subset of one block's rows."""

    @abstractmethod
    def merged(self, earlier: Any, later: Any) -> Any:
        """Merge two summaries into one that covers the rows of both."""

    @abstractmethod
    def absorb(self, state: State, summary: Any, ends_block: bool) -> None:
        """Update the state with a block's rows from one input, which may end mid-block."""

    @abstractmethod
    def predict(self, parameters: Parameters, x: Features) -> np.ndarray:
        """Return one row of outputs per input row."""

    def completed(self, parameters_json: str | None) -> Parameters:
        """Parse stored parameters, filling in missing keys with their initial values."""
        return self.start() | {"sizes": []} | json.loads(parameters_json or "{}")

    def sized(self, sizes: Sequence[int]) -> BlockLearner:
        """Return the learner unchanged; domains can grow at any time, so sizes are ignored."""
        return self

    def block_starts(self) -> list[int]:
        """Return the starting row offset of each block."""
        starts = [0]
        while starts[-1] < 1 << 56:
            starts.append(
                starts[-1] + max(self.first_rows, math.ceil(self.growth * starts[-1]))
            )
        return starts


def summarize_piece(
    learner: BlockLearner, piece: pa.Table, metadata: pa.Table
) -> pa.Table:
    """Summarise a piece's last block as a ``PART_SCHEMA`` row, after applying any earlier blocks.

    A piece spans multiple blocks only if it holds all of its group's rows for the round.
    """
    (meta,) = metadata.to_pylist()
    parameters = learner.completed(meta["parameters"])
    state = State(parameters=parameters, memory=meta["memory"] or b"", history=[])
    (batch,) = piece.sort_by(LEARNED_COL).combine_chunks().to_batches()
    summary = None
    for block_key, rows in iter_key_runs(batch, [BLOCK_COL]):
        if summary is not None:
            learner.absorb(state, summary, True)
        state.history.append(
            (block_key[BLOCK_COL].as_py(), json.dumps(state.parameters))
        )
        x = Features.of(batch[FEATURES_COL][rows])
        y = batch[CLASS_COL][rows].to_numpy()
        summary = learner.summarize(state.parameters, x, y)
    part = {
        "summary": pickle.dumps((summary, batch[LEARNED_COL][-1].as_py() + 1)),
        "state": None if meta["piece"] else pickle.dumps(state),
    }
    return pa.Table.from_pylist([meta | part], PART_SCHEMA)


def merge_parts(learner: BlockLearner, parts: Batches) -> Batches:
    """Merge consecutive parts with the same group and ``parent`` into one ``PART_SCHEMA`` row."""
    for (_, parent), records in groupby(
        iter_records(parts), itemgetter("group", "parent")
    ):
        first, summary = _merge_parts(learner, records)
        merged = first | {"piece": parent, "summary": pickle.dumps(summary)}
        yield pa.RecordBatch.from_pylist([merged], PART_SCHEMA)


def finish_turn(learner: BlockLearner, parts: Batches) -> Batches:
    """Finish a training round, yielding one ``STEP_SCHEMA`` row per group.

    Each row holds the updated state and the parameters in effect for each block of the round.
    """
    for _, records in groupby(iter_records(parts), itemgetter("group")):
        first, (summary, rows_seen) = _merge_parts(learner, records)
        state = pickle.loads(first["state"])
        learner.absorb(state, summary, rows_seen in learner.block_starts())
        step = vars(state) | {
            "learned": rows_seen,
            "parameters": json.dumps(state.parameters),
        }
        yield pa.RecordBatch.from_pylist([first | step], STEP_SCHEMA)


def _merge_parts(learner: BlockLearner, parts: Records) -> tuple[dict, tuple[Any, int]]:
    """Merge the summaries of parts sorted by piece, reading only one part at a time."""
    first = next(parts)
    summary, end_offset = pickle.loads(first.pop("summary"))
    for part in parts:
        next_summary, end_offset = pickle.loads(part.pop("summary"))
        summary = learner.merged(summary, next_summary)
    return first, (summary, end_offset)
