"""Run inference in Arrow batches with the models from ``plans.shards``."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, monotonically_increasing_id
from pyspark.sql.types import ArrayType, DoubleType, StructType

from learnframe.functions.sql import column_list_sql
from learnframe.kernels.base import (
    MAX_DENSE_CELLS,
    Features,
    FeatureLayout,
    Learner,
    Parameters,
)
from learnframe.kernels.batches import to_list_array
from learnframe.kernels.records import FEATURES_COL
from learnframe.kernels.weight_slices import with_named_weights
from learnframe.plans.joins import fits_broadcast, lookup
from learnframe.plans.lineage import materialize
from learnframe.plans.shards import group_id
from learnframe.plans.weight_slices import WEIGHT_COLUMNS

OUTPUTS = "_outputs"
PIECE_ROWS = 100_000
_OUTPUTS_TYPE = ArrayType(DoubleType())


def with_outputs(
    df: DataFrame,
    models_df: DataFrame,
    keys: Sequence[str],
    learner: Learner,
    weights_df: DataFrame | None = None,
) -> DataFrame:
    """Append ``OUTPUTS``: the prediction for each row's ``FEATURES_COL``, or null if it has no model.

    Models whose measured size fits the broadcast threshold are shipped with the UDF. Otherwise, or
    if ``weights_df`` is given, rows and models are cogrouped in a shuffle, where each chunk of rows
    receives only the weights it references.
    """
    if weights_df or not fits_broadcast(models_df):
        return _predict_by_shuffle(df, models_df, list(keys), learner, weights_df)
    parameters_by_group = dict(models_df.select(group_id(keys), "parameters").collect())

    @arrow_udf(_OUTPUTS_TYPE)
    def predict_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        parse_json = lru_cache(maxsize=None)(json.loads)
        for groups, features in batches:
            encoded_groups = groups.dictionary_encode()
            order = np.argsort(encoded_groups.indices.to_numpy(), kind="stable")
            group_ranges = pairwise(
                [0, *np.bincount(encoded_groups.indices.to_numpy()).cumsum()]
            )
            features = features.take(order)
            predictions = [
                _predicted(
                    learner,
                    parse_json(parameters_by_group.get(group, "null")),
                    features[start:end],
                )
                for group, (start, end) in zip(
                    encoded_groups.dictionary.to_pylist(), group_ranges
                )
            ]
            yield pa.concat_arrays(predictions).take(np.argsort(order))

    return df.withColumn(OUTPUTS, predict_udf(group_id(keys), FEATURES_COL))


def _predict_by_shuffle(
    df: DataFrame,
    models_df: DataFrame,
    keys: list[str],
    learner: Learner,
    weights_df: DataFrame | None,
) -> DataFrame:
    """Split each group into chunks of bounded size and cogroup each with a copy of its model."""
    indexed_df = materialize(
        df.withColumns(
            {"_group": group_id(keys), "_serial": monotonically_increasing_id()}
        )
    )
    chunk_counts_df = indexed_df.groupBy("_group").agg(
        expr(f"ceil(count(*) / {PIECE_ROWS}) AS _pieces")
    )
    chunk_counts_df = materialize(chunk_counts_df)
    chunks_df = lookup(indexed_df, chunk_counts_df, ["_group"]).selectExpr(
        f"struct({column_list_sql(df.columns)}) AS _carried",
        "_group",
        "pmod(xxhash64(_serial), _pieces) AS _piece",
    )
    replicas_df = (
        models_df.select(group_id(keys).alias("_group"), "parameters")
        .join(chunk_counts_df, "_group")
        .selectExpr(
            "_group", "explode(sequence(0L, _pieces - 1)) AS _piece", "parameters"
        )
    )
    if weights_df:
        chunk_weights_df = _select_referenced_weights(
            chunks_df, weights_df.withColumn("_group", group_id(keys)), learner.layout
        )
        replicas_df = replicas_df.unionByName(
            chunk_weights_df, allowMissingColumns=True
        )

    def predict_chunk(chunk, model_table):
        features = chunk["_carried"].combine_chunks().field(FEATURES_COL)
        parameters_json = model_table["parameters"]
        parameters = (
            json.loads(parameters_json.drop_null()[0].as_py())
            if len(model_table)
            else None
        )
        if len(model_table) > 1:
            parameters = with_named_weights(
                parameters, model_table.filter(parameters_json.is_null())
            )
        return chunk.select(["_carried"]).append_column(
            OUTPUTS, _predicted(learner, parameters, features)
        )

    cogrouped = chunks_df.groupBy("_group", "_piece").cogroup(
        replicas_df.groupBy("_group", "_piece")
    )
    schema = StructType([chunks_df.schema["_carried"]]).add(OUTPUTS, _OUTPUTS_TYPE)
    return cogrouped.applyInArrow(predict_chunk, schema).selectExpr(
        "_carried.*", OUTPUTS
    )


def _select_referenced_weights(
    chunks_df: DataFrame, weights_df: DataFrame, layout: FeatureLayout
) -> DataFrame:
    """Select ``term`` and ``weights`` for the nominal codes and vector entries in each chunk."""
    feature_prefix = f"_carried.{FEATURES_COL}.f"
    entry_template = "struct({}L AS _field, bigint({}) AS _place)"
    entry_exprs = [
        f"array({entry_template.format(k, f'{feature_prefix}{k}')})"
        for k in layout.nominal_columns
    ]
    for k, _ in enumerate(layout.vector_sizes, len(layout.codes)):
        entry_exprs.append(
            f"transform({feature_prefix}{k}, _entry -> {entry_template.format(k, '_entry.key')})"
        )
    references_df = chunks_df.selectExpr(
        "_group", "_piece", f"inline({' || '.join(entry_exprs)})"
    ).distinct()
    lookup_df = weights_df.select("_group", *WEIGHT_COLUMNS)
    matched_df = lookup(
        materialize(references_df), lookup_df, ["_group", "_field", "_place"], "inner"
    )
    return matched_df.selectExpr(
        "_group", "_piece", "_term AS term", "_weights AS weights"
    )


def _predicted(
    learner: Learner, parameters: Parameters | None, features: pa.StructArray
) -> pa.Array:
    if parameters is None or not len(features):
        return pa.nulls(len(features), pa.list_(pa.float64()))
    learner = learner.sized(parameters["sizes"])
    batch_size = (
        1 + MAX_DENSE_CELLS // learner.layout.width
        if learner.spells_out_vectors
        else len(features)
    )
    batches = (
        Features.of(features[start : start + batch_size])
        for start in range(0, len(features), batch_size)
    )
    return to_list_array(
        np.vstack([learner.predict(parameters, batch) for batch in batches])
    )
