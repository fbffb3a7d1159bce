"""Per-label rates and ROC/PR AUC over an unbounded prediction stream, using bounded state.

Each task aggregates its predictions into four confusion counts and two rank sketches per group and
label. These partial aggregates are merged across several tasks and then into Spark's state store,
so hot keys do not cause task skew. Raw predictions are never stored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from learnframe.errors import SettingsError
from learnframe.functions.sql import (
    alias_expressions,
    all_not_null,
    literal,
    quote_identifiers,
)
from learnframe.kernels.rank_sketch import RankSketch, curve_areas
from learnframe.operators.evaluation import (
    logged_classification_outcomes,
    infer_logged_class_field,
)
from learnframe.operators.metrics import (
    ACTUAL_INDEX,
    DISTRIBUTION,
    PREDICTED_INDEX,
    label_rates,
)
from learnframe.plans.shards import group_id, restore_group_keys
from learnframe.streaming.keyed import repartition_partials
from learnframe.streaming.state import StreamHome

# A sketch holds at most this factor divided by its relative rank error (``doubt``) keys.
SKETCH_SIZE_FACTOR = 100
# A task flushes its buffered summaries once their sketches exceed this many keys in total.
KEYS_PER_TASK = 2_000_000
_STATE_SCHEMA = "outcomes binary, positives binary, negatives binary"
_PARTIAL_SCHEMA = f"group string, label_no long, {_STATE_SCHEMA}"
_METRICS_SCHEMA = """group string, label_no long, tn long, fp long, fn long, tp long, positives long,
    negatives long, roc_area double, roc_error double, prc_area double, prc_error double"""


class _LabelSummary(NamedTuple):
    """A label's confusion counts (tn, fp, fn, tp) for classified rows and score sketches for all rows."""

    outcomes: np.ndarray
    positives: RankSketch
    negatives: RankSketch

    @classmethod
    def unpacked(cls, outcomes: bytes, *sketches: bytes) -> _LabelSummary:
        return cls(
            np.frombuffer(outcomes, "<i8"), *map(RankSketch.from_bytes, sketches)
        )

    def packed(self) -> tuple[bytes, bytes, bytes]:
        return self.outcomes.astype("<i8").tobytes(), *(
            sketch.to_bytes() for sketch in self[1:]
        )

    def merged(self, other: _LabelSummary | None, doubt: float) -> _LabelSummary:
        sketches = (
            self[1:] if other is None else map(RankSketch.merged, self[1:], other[1:])
        )
        compressed = (
            sketch.thinned(doubt, int(SKETCH_SIZE_FACTOR / doubt))
            for sketch in sketches
        )
        return _LabelSummary(
            self.outcomes + (0 if other is None else other.outcomes), *compressed
        )


def monitor_label_metrics(
    log: DataFrame,
    class_field: str,
    by: Sequence[str],
    home: StreamHome,
    labels: Sequence[str] | None = None,
    doubt: float = 0.004,
) -> StreamingQuery:
    """Maintain the metrics for :func:`read_label_metrics`. Late and duplicate rows are counted.

    Only rows with non-null keys and a valid label are included; see ``evaluate_predictions`` for
    the expected columns. ``doubt`` is the relative rank error, and the ROC AUC error is at most
    half of it. A sketch loses further precision only if it would exceed its size limit, in which
    case the reported error bounds reflect that.
    """
    if not 1e-4 <= doubt <= 0.5:
        raise SettingsError("doubt must be from 0.0001 to 0.5")
    target = infer_logged_class_field(log, class_field, labels)
    outcomes_df = logged_classification_outcomes(log, target).where(
        all_not_null([*quote_identifiers(by), ACTUAL_INDEX])
    )
    projected_df = outcomes_df.select(
        group_id(by).alias("group"),
        ACTUAL_INDEX,
        coalesce(PREDICTED_INDEX, lit(-1)),
        DISTRIBUTION,
    )
    # The error budget doubles at each merge stage, which leaves room to compress the sketches.
    partial_df = projected_df.mapInArrow(
        lambda batches: _merge_summaries(_summaries(batches), doubt / 4),
        _PARTIAL_SCHEMA,
    )
    merged_df = repartition_partials(partial_df, ["group", "label_no"]).mapInArrow(
        lambda parts: _merge_summaries(_unpacked(parts), doubt / 2), _PARTIAL_SCHEMA
    )
    metrics_df = merged_df.groupBy("group", "label_no").applyInPandasWithState(
        partial(_update_metrics_state, doubt),
        _METRICS_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    updates_df = restore_group_keys(metrics_df, log, by).selectExpr(
        *quote_identifiers(by),
        f"{literal(target.values)}[int(label_no)] AS label",
        *("positives", "negatives"),
        *alias_expressions(label_rates("tp", "fp", "fn", "tn")),
        *("roc_area", "prc_area", "roc_error", "prc_error"),
    )
    return home.fold(
        updates_df, lambda _, batch_df: {"label_metrics": batch_df}, "update", by
    )


def read_label_metrics(spark: SparkSession, home: StreamHome) -> DataFrame:
    """Return exact counts and rates and approximate ROC/PR AUC for each group and ``label``.

    The true areas are guaranteed to be within ``roc_error`` and ``prc_error`` of the estimates.
    """
    return home.state(spark)["label_metrics"]


def _summaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, _LabelSummary]]:
    for batch in filter(len, batches):
        groups, actual, predicted, distribution = batch.columns
        actual = actual.to_numpy()
        predicted = predicted.to_numpy()
        scores = distribution.flatten().to_numpy().reshape(len(batch), -1)
        for group, row_indices in (
            pd.Series(actual).groupby(groups.to_numpy(False)).indices.items()
        ):
            for label_no, label_scores in enumerate(scores[row_indices].T):
                is_positive = actual[row_indices] == label_no
                outcomes = (2 * is_positive + (predicted[row_indices] == label_no))[
                    predicted[row_indices] >= 0
                ]
                sketches = RankSketch.of(label_scores[is_positive]), RankSketch.of(
                    label_scores[~is_positive]
                )
                yield (group, label_no), _LabelSummary(
                    np.bincount(outcomes, minlength=4), *sketches
                )


def _unpacked(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, _LabelSummary]]:
    for batch in batches:
        for group, label_no, *serialized in zip(*batch.to_pydict().values()):
            yield (group, label_no), _LabelSummary.unpacked(*serialized)


def _merge_summaries(
    summaries: Iterable[tuple[tuple, _LabelSummary]], doubt: float
) -> Iterator[pa.RecordBatch]:
    buffer: dict[tuple, _LabelSummary] = {}
    num_sketch_keys = 0

    def count_sketch_keys(summary: _LabelSummary | None) -> int:
        return (
            0
            if summary is None
            else len(summary.positives.keys) + len(summary.negatives.keys)
        )

    def flush() -> pa.RecordBatch:
        rows = [(*key, *buffer.pop(key).packed()) for key in list(buffer)]
        return pa.record_batch(
            list(zip(*rows)), ["group", "label_no", *_LabelSummary._fields]
        )

    for key, summary in summaries:
        previous, buffer[key] = buffer.get(key), summary.merged(buffer.get(key), doubt)
        num_sketch_keys += count_sketch_keys(buffer[key]) - count_sketch_keys(previous)
        if num_sketch_keys > KEYS_PER_TASK:
            num_sketch_keys = 0
            yield flush()
    if buffer:
        yield flush()


def _update_metrics_state(
    doubt: float, key: tuple, parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    summary = _LabelSummary.unpacked(*state.get) if state.exists else None
    for pdf in parts:
        for serialized in zip(*(pdf[name] for name in _LabelSummary._fields)):
            summary = _LabelSummary.unpacked(*serialized).merged(summary, doubt)
    state.update(summary.packed())
    values = (*key, *summary.outcomes, summary.positives.rows, summary.negatives.rows)
    columns = ("group", "label_no", "tn", "fp", "fn", "tp", "positives", "negatives")
    yield pd.DataFrame([dict(zip(columns, values)) | curve_areas(*summary[1:])])
