"""Executor-side processing of the shard, state and summary records used in iterative training.

These records are few but large, and each is handled as a dictionary. Their binary values are
pickles that never leave the job. The pickles contain no classes from this package, because
executors cannot import it.
"""

from __future__ import annotations

import io
import json
import pickle
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa

from learnframe.kernels.base import Features, Learner, Shard, State

FEATURES_COL = "_features"
CLASS_COL = "_class"
COLUMN_TYPES = {
    "group": pa.string(),
    "bundle": pa.int64(),
    "part": pa.int64(),
    "shard": pa.binary(),
    "state": pa.binary(),
    "brief": pa.binary(),
    "summary": pa.binary(),
    "parameters": pa.string(),
    "piece": pa.int64(),
    "per_bundle": pa.int64(),
    "profile": pa.string(),
    "sliced": pa.bool_(),
    "slice": pa.int64(),
    "message": pa.binary(),
    "result": pa.binary(),
}

# Summary arrays smaller than this are not worth checking for sparsity.
MIN_SPARSE_SIZE = 4096

Records = Iterator[dict]


class _SparsePickler(pickle.Pickler):
    def persistent_id(self, value: Any) -> tuple | None:
        if (
            isinstance(value, np.ndarray)
            and value.dtype == float
            and value.size >= MIN_SPARSE_SIZE
        ):
            if 2 * np.count_nonzero(is_nonzero := value != 0) < value.size:
                indices = np.flatnonzero(is_nonzero).astype(
                    np.min_scalar_type(value.size)
                )
                return value.shape, indices, value.take(indices).tobytes()
        return None


class _SparseUnpickler(pickle.Unpickler):
    def persistent_load(self, entries: tuple) -> np.ndarray:
        shape, indices, values = entries
        array = np.zeros(shape)
        array.put(indices, np.frombuffer(values))
        return array


def dumped(summary: Any) -> bytes:
    """Serialize a summary, storing only the nonzeros of large, sparse gradients and histograms."""
    # Protocol 5 and later write and read arrays without an intermediate copy.
    _SparsePickler(buffer := io.BytesIO(), protocol=5).dump(summary)
    return buffer.getvalue()


def deserialize(data: bytes) -> Any:
    return _SparseUnpickler(io.BytesIO(data)).load()


def iter_records(batches: Iterator[pa.RecordBatch]) -> Records:
    for batch in batches:
        for i in range(len(batch)):
            yield from batch.slice(i, 1).to_pylist()


def record_to_table(record: dict, columns: Sequence[str]) -> pa.Table:
    return pa.Table.from_pylist(
        [record], pa.schema([(name, COLUMN_TYPES[name]) for name in columns])
    )


def build_initial_state(learner: Learner, profile_json: str) -> State:
    """Build a group's initial state, including layout ``sizes`` that never shrink on resume."""
    profile = json.loads(profile_json)
    previous = json.loads(profile.get("previous", "null"))
    sizes = list(map(max, profile["sizes"], (previous or profile)["sizes"]))
    state = learner.sized(sizes).start(profile | {"previous": previous})
    state.sizes = sizes
    return state


def brief(learner: Learner, state: State) -> State:
    """Return the subset of the state that is sent to the shards."""
    return State(**vars(learner.for_shards(state)) | {"sizes": state.sizes})


def stored_parameters(state: State) -> str:
    return json.dumps(
        state.parameters | {"sizes": state.sizes}, default=np.ndarray.tolist
    )


def pack_or_train(learner: Learner, table: pa.Table) -> dict:
    """Serialize the rows as a shard, or train the model directly if they are the entire group."""
    (header,) = table.filter(table["profile"].is_valid()).to_pylist()
    rows = table.filter(table["profile"].is_null()).sort_by("shuffled")
    x = Features.of(rows[FEATURES_COL].combine_chunks())
    shard = Shard(number=header["piece"], x=x, y=rows[CLASS_COL].to_numpy())
    if header["pieces"] > 1:
        return header | {"shard": _serialize_shard(shard)}
    state = build_initial_state(learner, header["profile"])
    learner = learner.sized(state.sizes)
    while not state.parameters:
        learner.advance(state, learner.summarize(state, shard))
    return header | {"parameters": stored_parameters(state)}


def start(learner: Learner, records: Records) -> Records:
    for record in records:
        yield record | _serialize_state(
            learner, build_initial_state(learner, record["profile"])
        )


def summarize(learner: Learner, states: dict[str, State], records: Records) -> Records:
    """Yield one summary per bundle, using the state joined to its records or else ``states``."""
    for bundle_key, state, shards in _bundles(states, records):
        sized_learner = learner.sized(state.sizes)
        total = learner.added(sized_learner.summarize(state, shard) for shard in shards)
        yield bundle_key | {"part": 0, "summary": dumped(total)}


def summarize_in_parts(
    learner: Learner, states: dict[str, State], records: Records
) -> Records:
    """Yield each bundle's summary, split into parts by ``Learner.divided``."""
    for bundle_key, state, shards in _bundles(states, records):
        sized_learner = learner.sized(state.sizes)
        total = learner.added(sized_learner.summarize(state, shard) for shard in shards)
        for part, summary in sized_learner.divided(total):
            yield bundle_key | {"part": part, "summary": dumped(summary)}


def conclude(learner: Learner, states: dict[str, State], records: Records) -> Records:
    """Sum each part's summaries, which must arrive in order, and apply ``Learner.concluded``."""
    for (group, part), part_records in groupby(records, itemgetter("group", "part")):
        total = learner.added(deserialize(record["summary"]) for record in part_records)
        result = learner.sized(states[group].sizes).concluded(states[group], total)
        yield {"group": group, "part": part, "bundle": 0, "summary": dumped(result)}


def annotate(learner: Learner, states: dict[str, State], records: Records) -> Records:
    for bundle_key, state, shards in _bundles(states, records):
        for shard in shards:
            learner.sized(state.sizes).annotate(state, shard)
            yield bundle_key | {"shard": _serialize_shard(shard)}


def add_up(learner: Learner, records: Records) -> Records:
    """Sum consecutive summaries with the same ``parent``, deserializing them one at a time."""
    for (group, part, parent), children in groupby(
        records, itemgetter("group", "part", "parent")
    ):
        total = learner.added(deserialize(record["summary"]) for record in children)
        yield {"group": group, "part": part, "bundle": parent, "summary": dumped(total)}


def advance(learner: Learner, records: Records) -> Records:
    """Yield each group's next ``state``, or its ``parameters`` once training has finished."""
    for record in records:
        state = pickle.loads(record["state"])
        learner.sized(state.sizes).advance(state, deserialize(record["summary"]))
        if state.parameters:
            yield {"group": record["group"], "parameters": stored_parameters(state)}
        else:
            yield {"group": record["group"]} | _serialize_state(learner, state)


def _serialize_state(learner: Learner, state: State) -> dict[str, bytes]:
    return {"state": pickle.dumps(state), "brief": pickle.dumps(brief(learner, state))}


def _serialize_shard(shard: Shard) -> bytes:
    return pickle.dumps(
        {name: vars(v) if name == "x" else v for name, v in vars(shard).items()}
    )


def unpacked(data: bytes) -> Shard:
    fields = pickle.loads(data)
    return Shard(
        **{name: Features(**v) if name == "x" else v for name, v in fields.items()}
    )


def _bundles(
    states: dict[str, State], records: Records
) -> Iterator[tuple[dict, State, Iterator]]:
    """Yield the key, state and shards of each bundle whose group is still training."""
    bundles = groupby(
        records, lambda record: (record["group"], record["bundle"], record.get("state"))
    )
    for (group, bundle, joined_state), bundle_records in bundles:
        state = pickle.loads(joined_state) if joined_state else states.get(group)
        if state:
            shards = (unpacked(record["shard"]) for record in bundle_records)
            yield {"group": group, "bundle": bundle}, state, shards
