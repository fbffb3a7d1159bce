"""Top-k rows per key of an unbounded stream, maintained in Spark's state store.

A micro-batch only touches the state of its own keys, and Spark cleans up old state versions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, transform
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from learnframe.errors import SettingsError
from learnframe.functions.sql import LOSSLESS_JSON_OPTIONS, to_lossless_json
from learnframe.kernels.histograms import runs
from learnframe.plans.shards import group_id
from learnframe.sources.files import Folder
from learnframe.sources.snapshots import SnapshotStore
from learnframe.streaming.state import State, StreamHome

# Up to this many rows per key, partial results are small enough to skip the intermediate merge.
SMALL_ROW_COUNT = 16
_STATE_COLUMNS = ("major", "minor", "row", "seen")
_STATE_SCHEMA = (
    "major array<long>, minor array<long>, row array<string>, seen array<long>"
)


def track_top_k_per_key(
    stream: DataFrame,
    keys: Sequence[str],
    order: tuple[str, str],
    count: int,
    home: StreamHome,
    publish: Callable[[DataFrame], State] | None = None,
    **notes: Any,
) -> StreamingQuery:
    """Track the first ``count`` rows and the total row count for each key.

    Rows are sorted ascending by the two integer expressions in ``order``, and each task emits only
    its local top-k. ``publish`` receives the rows of the keys updated by a micro-batch, in the
    format of :func:`read_top_k_rows`, and returns tables to upsert into ``home.state`` on ``keys``.
    ``notes`` are stored in that state as well, and restarting with different values is an error.
    """
    schema = stream.schema.toNullable()
    settings = {"rows": schema.jsonValue(), "count": count, **notes}
    if not (state := home.state(stream.sparkSession)):
        SnapshotStore(stream.sparkSession, home.state_folder).publish(settings)
    elif {name: state.get(name) for name in settings} != settings:
        raise SettingsError(
            f"{home.folder} holds a stream with other columns or settings"
        )
    entries_df = stream.select(
        group_id(keys).alias("key"),
        *(
            expr(f"bigint({sort_expr}) AS {name}")
            for name, sort_expr in zip(_STATE_COLUMNS, order)
        ),
        expr("struct(*) AS row"),
        expr("1L AS seen"),
    )
    partial_df = entries_df.mapInArrow(
        partial(_compute_partial_top_k, count), entries_df.schema
    )
    if count > SMALL_ROW_COUNT:
        partial_df = repartition_partials(partial_df, ["key"])
        partial_df = partial_df.mapInArrow(
            partial(_compute_partial_top_k, count), entries_df.schema
        )
    update_state = partial(_update_top_k_state, count, publish is not None)
    merged_df = (
        partial_df.withColumn("row", to_lossless_json("row"))
        .groupBy("key")
        .applyInPandasWithState(
            update_state,
            _STATE_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    if publish is None:
        return home.start(merged_df.writeStream.outputMode("update").format("noop"))
    updates_df = _decode_states(merged_df, schema)
    return home.fold(
        updates_df, lambda _, batch_df: settings | publish(batch_df), "update", keys
    )


def read_top_k_rows(spark: SparkSession, home: StreamHome) -> DataFrame:
    """Return the sorted ``rows`` and ``seen`` count per key from :func:`track_top_k_per_key`."""
    schema = StructType.fromJson(home.state(spark)["rows"])
    if Folder(spark, home.checkpoint_folder).names("commits"):
        state_df = spark.read.load(home.checkpoint_folder, "statestore").select(
            "value.groupState.*"
        )
    else:
        state_df = spark.createDataFrame([], _STATE_SCHEMA)
    return _decode_states(state_df, schema)


def repartition_partials(partial_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by salted key so a few tasks can merge partial results before the state update."""
    num_partitions = int(
        partial_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_df = partial_df.selectExpr(
        "*", f"spark_partition_id() % {2 * math.isqrt(num_partitions)} AS _salt"
    )
    return salted_df.repartition(num_partitions, *keys, "_salt").drop("_salt")


def _decode_states(state_df: DataFrame, schema: StructType) -> DataFrame:
    return state_df.select(
        transform(
            "row", lambda row_json: from_json(row_json, schema, LOSSLESS_JSON_OPTIONS)
        ).alias("rows"),
        expr("seen[0] AS seen"),
    )


def _compute_partial_top_k(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top-k entries per key, flushing early if there are too many to buffer."""
    buffer = []
    for batch in filter(len, batches):
        buffer = [_first(pa.concat_batches([*buffer, batch]), count)]
        if len(buffer[0]) > 8 * max(count, len(batch)):
            yield buffer.pop()
    yield from buffer


def _first(entries: pa.RecordBatch, count: int) -> pa.RecordBatch:
    """Return the top-k entries per key. Each key's first entry carries its total ``seen`` count."""
    key_codes = entries["key"].dictionary_encode().indices.to_numpy()
    order = np.lexsort(
        (entries["minor"].to_numpy(), entries["major"].to_numpy(), key_codes)
    )
    run_starts, run_ids = runs(key_codes[order])
    seen_counts = np.zeros(len(entries), np.int64)
    seen_counts[run_starts] = np.add.reduceat(
        entries["seen"].to_numpy()[order], run_starts
    )
    is_top_k = np.arange(len(entries)) - run_starts[run_ids] < count
    top_k = entries.take(order[is_top_k])
    return pa.record_batch(
        [*top_k.columns[:-1], seen_counts[is_top_k]], schema=entries.schema
    )


def _update_top_k_state(
    count: int,
    emits: bool,
    key: tuple,
    parts: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    entries = list(zip(*state.get)) if state.exists else []
    for pdf in parts:
        entries += zip(*(pdf[name].tolist() for name in _STATE_COLUMNS))
        total_seen = sum(entry[-1] for entry in entries)
        top_k = sorted(entries)[:count]
        entries = [
            (*entry[:-1], 0 if rank else total_seen) for rank, entry in enumerate(top_k)
        ]
    new_state = tuple(map(list, zip(*entries)))
    state.update(new_state)
    if emits:
        yield pd.DataFrame([new_state], columns=_STATE_COLUMNS)
