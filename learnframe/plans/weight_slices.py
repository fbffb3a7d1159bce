"""Fitting logistic regressions that have too many weights for one state or one table cell.

See ``kernels.weight_slices``. Each pass shuffles only the weights that each bundle references, and
their gradients. A model's ``parameters`` hold its head. Every other term is a row in the weights
table, with its feature ``field``, its index in that field (``place``) and its ``term`` index.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from learnframe.kernels import weight_slices
from learnframe.kernels.base import Learner
from learnframe.plans.lineage import cached, materialize, collect_single_row, release
from learnframe.plans.passes import (
    sort_within_groups,
    make_record_mapper,
    small_batches,
)

SLICE_WEIGHTS = 200_000
WEIGHT_COLUMNS = ("_field", "_place", "_term", "_weights")

_SLICE_COLUMNS = ("group", "slice", "bundle", "state", "message")
_IS_FINAL = "parameters IS NOT NULL OR result IS NOT NULL"


def fit_in_slices(
    shards: DataFrame, learner: Learner, num_tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Fit the models and return the ``parameters`` per ``group`` and the weights table.

    ``shards`` must also have ``piece``, ``per_bundle`` and the group's ``profile``.
    """
    slice_width = max(1, SLICE_WEIGHTS // weight_slices.weights_per_term(learner))
    initialize = _make_slice_mapper(weight_slices.introduce, learner, slice_width)
    compute_gradients = _make_slice_mapper(weight_slices.visit, learner, slice_width)
    update_slices = _make_slice_mapper(
        weight_slices.step, learner, also=("parameters", "result")
    )
    partitioned = shards.repartition(num_tasks, "group", "bundle").sortWithinPartitions(
        "group", "piece"
    )
    finished, current = [], None
    with small_batches(partitioned.sparkSession), cached(partitioned) as shards:
        slice_inputs = initialize(shards)
        while True:
            updated = update_slices(
                sort_within_groups(slice_inputs, ["group", "slice"], "bundle")
            )
            stale, current = current, materialize(updated)
            if stale:
                release(stale)
            num_finished, num_active = collect_single_row(
                current.selectExpr(f"count_if({_IS_FINAL})", "count(state)")
            )
            if not num_active:
                break
            if num_finished:
                finished.append(materialize(current.where(_IS_FINAL)))
            states = current.where("state IS NOT NULL").select(*_SLICE_COLUMNS)
            slice_inputs = compute_gradients(
                _attach_messages(shards, current, num_tasks)
            ).unionByName(states)
    results = reduce(DataFrame.unionByName, finished, current)
    schema = "group string, field long, place long, term long, weights array<double>"
    weights = results.where("result IS NOT NULL").mapInArrow(
        weight_slices.lines, schema
    )
    model_heads = results.where("parameters IS NOT NULL").select("group", "parameters")
    return model_heads, weights.toDF("group", *WEIGHT_COLUMNS)


def assemble_models(model_heads: DataFrame, weights: DataFrame) -> DataFrame:
    """Merge all weights of each ``group`` into its ``parameters``, to describe the model."""

    def assemble_group(head, group_weights):
        parameters = [
            weight_slices.assemble_parameters(
                json.loads(head["parameters"][0].as_py()), group_weights
            )
        ]
        return head.select(["group"]).append_column("parameters", [parameters])

    group_weights = weights.selectExpr(
        "group", "_term AS term", "_weights AS weights"
    ).groupBy("group")
    cogrouped = model_heads.groupBy("group").cogroup(group_weights)
    return cogrouped.applyInArrow(assemble_group, "group string, parameters string")


def _make_slice_mapper(func: Callable, *args, also: Sequence[str] = ()) -> Callable:
    return make_record_mapper(partial(func, *args), [*_SLICE_COLUMNS, *also])


def _attach_messages(shards: DataFrame, slices: DataFrame, num_tasks: int) -> DataFrame:
    """Join each bundle's messages to its first shard, without shuffling or re-sorting shards."""
    messages = slices.where("message IS NOT NULL").repartition(
        num_tasks, "group", "bundle"
    )
    bundle_messages = messages.groupBy("group", "bundle").agg(
        collect_list("message").alias("messages")
    )
    first_shard_messages = "if(piece % per_bundle = 0, messages, NULL) AS messages"
    joined = shards.join(bundle_messages.hint("shuffle_hash"), ["group", "bundle"])
    return joined.selectExpr(
        "group", "bundle", "profile", "shard", first_shard_messages
    )
