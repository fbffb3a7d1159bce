"""Find the keys of each text, such as its shingles, that occur more than once in the corpus.

Most keys occur only once and cannot match anything, so duplicate-detection operators run this
step first. There are almost as many keys as words, and shuffling one row per key would move
several times the size of the corpus. Keys are therefore batched into messages, one per destination
task. When there are too many tasks to keep messages large, the shuffle runs in multiple stages.

A key that repeats within a batch of texts is resolved map-side and emits a single witness entry.
This limits skew: a key sends at most one entry per batch, however many documents contain it.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData

from learnframe.llm.corpus import choose_partition_count
from learnframe.llm.kernels.arrays import (
    binary_column,
    flatten_binary_column,
    mixed,
    run_offsets,
    slice_batches_by_bytes,
)
from learnframe.plans.lineage import collect_single_row

TEXT_BYTES_PER_TASK = 12 << 20
FAN_OUT = 1024
MESSAGE_SCHEMA = "task int, kind string, ids binary, keys binary, notes binary"
_PAYLOAD_COLUMNS = ("ids", "keys", "notes")
# Message kinds: ASKED and WITNESSES are partitioned by key, FOUND and TOTALS by document id.
ASKED, WITNESSES = "asked", "witnesses"
FOUND, TOTALS = "found", "totals"

# Maps the bytes and offsets of a text batch to (text index per key, keys, optional annotations).
KeyExtractor = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray | None]
]


@dataclass(frozen=True)
class _ShuffleStage:
    """A shuffle over ``tasks`` tasks that routes each entry to its target's block of ``span``."""

    tasks: int
    span: int

    def receivers(self, partition_keys: np.ndarray, sender: int) -> np.ndarray:
        target_tasks = (mixed(partition_keys) % np.uint64(self.tasks)).astype(
            np.min_scalar_type(self.tasks)
        )
        return target_tasks - target_tasks % self.span + sender % self.span


def find_duplicate_keys(texts: DataFrame, extract: KeyExtractor) -> DataFrame:
    """Return one row per text: its ``id``, key count (``total``) and duplicate keys (``found``).

    ``texts`` must have unique ids and binary text. If ``extract`` returns a 64-bit annotation per
    key, ``found`` lists the annotations instead. The order of ``found`` is unspecified.
    """
    total_bytes = collect_single_row(texts.selectExpr("sum(length(text) + 8)"))[0] or 0
    first_stage, *later_stages = _plan_shuffle_stages(
        choose_partition_count(texts, total_bytes // TEXT_BYTES_PER_TASK)
    )

    def shuffle_messages(parcels: DataFrame) -> GroupedData:
        grouped = parcels.repartitionById(first_stage.tasks, "task").groupBy("task")
        for stage in later_stages:
            parcels = grouped.applyInArrow(_make_forwarder(stage), MESSAGE_SCHEMA)
            grouped = parcels.repartitionById(first_stage.tasks, "task").groupBy("task")
        return grouped

    # Sort so that a retried task produces the same batches, and therefore the same messages.
    emitted = texts.sortWithinPartitions("id").mapInArrow(
        partial(_emit_keys, extract, first_stage), MESSAGE_SCHEMA
    )
    resolved = shuffle_messages(emitted).applyInArrow(
        lambda parcels: _resolve_duplicates(parcels, first_stage), MESSAGE_SCHEMA
    )
    return shuffle_messages(resolved).applyInArrow(
        _aggregate_per_text, "id long, total long, found array<long>"
    )


def _plan_shuffle_stages(num_tasks: int) -> list[_ShuffleStage]:
    """Plan the fewest stages that reach about ``num_tasks`` tasks within the ``FAN_OUT`` limit."""
    num_stages = next(n for n in itertools.count(1) if FAN_OUT**n >= num_tasks)
    fan_out = math.ceil(num_tasks ** (1 / num_stages))
    return [
        _ShuffleStage(fan_out**num_stages, fan_out**remaining)
        for remaining in reversed(range(num_stages))
    ]


def _emit_keys(
    extract: KeyExtractor, hop: _ShuffleStage, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches, "text"):
        ids = batch["id"].to_numpy()
        text_indices, keys, notes = extract(*flatten_binary_column(batch["text"]))
        key_doc_ids = ids[text_indices]
        is_duplicate = _duplicate_mask(keys)
        is_unique = ~is_duplicate
        unresolved = {"ids": key_doc_ids[is_unique], "keys": keys[is_unique]}
        if notes is None:
            notes = keys
        else:
            unresolved["notes"] = notes[is_unique]
        build_messages = partial(_partition_into_messages, hop, int(mixed(ids[:1])[0]))
        yield build_messages(ASKED, **unresolved)
        yield build_messages(WITNESSES, keys=pd.unique(keys[is_duplicate]))
        yield build_messages(
            FOUND, ids=key_doc_ids[is_duplicate], notes=notes[is_duplicate]
        )
        yield build_messages(
            TOTALS, ids=ids, notes=np.bincount(text_indices, minlength=len(ids))
        )


def _make_forwarder(hop: _ShuffleStage) -> Callable[[pa.Table], pa.Table]:
    def forward_messages(parcels: pa.Table) -> pa.Table:
        output_batches = []
        for kind in parcels["kind"].unique().to_pylist():
            payload = zip(_PAYLOAD_COLUMNS, _decode_messages(parcels, kind))
            entries = {name: values for name, values in payload if len(values)}
            output_batches.append(
                _partition_into_messages(
                    hop, parcels["task"][0].as_py(), kind, **entries
                )
            )
        return pa.Table.from_batches(output_batches)

    return forward_messages


def _resolve_duplicates(parcels: pa.Table, hop: _ShuffleStage) -> pa.Table:
    ids, keys, notes = _decode_messages(parcels, ASKED)
    _, known_duplicates, _ = _decode_messages(parcels, WITNESSES)
    is_duplicate = _duplicate_mask(np.concatenate([keys, known_duplicates]))[
        : len(keys)
    ]
    notes = notes if len(notes) else keys
    sender = parcels["task"][0].as_py()
    duplicates = _partition_into_messages(
        hop, sender, FOUND, ids=ids[is_duplicate], notes=notes[is_duplicate]
    )
    already_resolved = parcels.filter(
        pc.is_in(parcels["kind"], pa.array([FOUND, TOTALS]))
    )
    return pa.Table.from_batches(
        [duplicates, *already_resolved.cast(duplicates.schema).to_batches()]
    )


def _aggregate_per_text(parcels: pa.Table) -> pa.Table:
    ids, _, totals = _decode_messages(parcels, TOTALS)
    key_doc_ids, _, notes = _decode_messages(parcels, FOUND)
    id_order = np.argsort(ids)
    note_order = np.argsort(key_doc_ids, kind="stable")
    offsets = np.append(
        np.searchsorted(key_doc_ids[note_order], ids[id_order]), len(key_doc_ids)
    )
    duplicates = pa.ListArray.from_arrays(offsets.astype(np.int32), notes[note_order])
    return pa.table(
        {"id": ids[id_order], "total": totals[id_order], "found": duplicates}
    )


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    return pd.Series(keys).duplicated(keep=False).to_numpy()


def _partition_into_messages(
    hop: _ShuffleStage, sender: int, kind: str, **entries: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition entries into one message per task, by key if present and otherwise by id."""
    task_ids = hop.receivers(entries["keys" if "keys" in entries else "ids"], sender)
    order = np.argsort(task_ids, kind="stable")
    offsets = run_offsets(task_ids[order])
    num_messages = len(offsets) - 1
    payload = dict.fromkeys(
        _PAYLOAD_COLUMNS, pa.array([b""] * num_messages, pa.binary())
    )
    for name, values in entries.items():
        payload[name] = (_compress_slices if name == "ids" else binary_column)(
            values[order], offsets
        )
    receivers = task_ids[order[offsets[:-1]]].astype(np.int32)
    return pa.record_batch(
        {"task": receivers, "kind": pa.repeat(kind, num_messages), **payload}
    )


def _compress_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [compress(values[start:end]) for start, end in itertools.pairwise(offsets)],
        pa.binary(),
    )


def _decode_messages(parcels: pa.Table, kind: str) -> list[np.ndarray]:
    """Decode and concatenate the ids, keys and notes of all messages of the given kind."""
    messages = parcels.filter(pc.equal(parcels["kind"], kind))
    ids, keys, notes = (messages[name].to_pylist() for name in _PAYLOAD_COLUMNS)
    ids = map(zstandard.ZstdDecompressor().decompress, filter(None, ids))
    return [
        np.frombuffer(b"".join(buffers), np.int64) for buffers in (ids, keys, notes)
    ]
