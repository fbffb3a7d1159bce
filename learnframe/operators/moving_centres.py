"""Online cluster assignment with mini-batch centroid updates.

Each centroid is a running mean, so its updates shrink over time. Rows are therefore processed in
blocks whose size grows with the number of preceding rows, and all rows in a block are assigned
using the centroids from the start of that block. About a hundred blocks are enough for any table,
and each block scans only its own rows.
"""

from __future__ import annotations

import json
import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DoubleType

from learnframe.errors import ModelError
from learnframe.functions.sql import (
    add,
    any_not_null,
    array,
    columns,
    constant,
    literal,
    quote_identifier,
)
from learnframe.model import Model
from learnframe.operators.validation import require_columns
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import cached, collect_at_most
from learnframe.plans.ordering import with_running_sums
from learnframe.plans.projections import with_searchsorted
from learnframe.schemes.clusterers import Clusterer

# Initial weight, in rows, of a centroid that has never been updated incrementally.
STORED_CENTRE_ROWS = 100
# Block size as a fraction of the rows already included in the centroids.
BLOCK_GROWTH = 0.2
MAX_BLOCKS = 1000


def assign_and_update(
    df: DataFrame, model: Model, row_key: str
) -> tuple[DataFrame, Model]:
    """Return the rows with ``cluster_predicted`` appended, and the model updated on all of them.

    ``row_key`` is a numeric column that defines the processing order. Rows with the same key do
    not affect each other's assignment.
    """
    if (
        not isinstance(model.scheme, Clusterer)
        or model.scheme.is_mixture
        or model.header.keys
    ):
        raise ModelError(f"this {model.scheme.name} model cannot learn incrementally")
    fields = model.header.predictors
    feature_cols = [f"_value{k}" for k in range(len(fields))]
    require_columns(df, [row_key])
    packed_df = df.selectExpr(
        "*", "struct(*) AS _input", f"{quote_identifier(row_key)} AS _turn"
    )
    points_df = model.header.typed(packed_df, ["_input", "_turn"]).selectExpr(
        "_input",
        "_turn",
        *(f"{field.number} AS {name}" for field, name in zip(fields, feature_cols)),
    )
    boundaries = _block_boundaries(points_df.where(any_not_null(feature_cols)))
    points_df = with_searchsorted(
        points_df, "_block", literal(boundaries), "_turn", len(boundaries)
    )
    nearest_cluster = expr(_nearest(model, feature_cols))

    centroids = np.array(
        [centroid or [0.0] * len(feature_cols) for centroid in model.parts["centres"]]
    )
    counts = np.array(
        model.parts.get("counts") or np.full(centroids.shape, STORED_CENTRE_ROWS)
    )
    agg_exprs = {"n": array(f"count({col})" for col in feature_cols)}
    agg_exprs["sums"] = array(f"coalesce(sum({col}), 0D)" for col in feature_cols)
    centroid_history = []
    with cached(
        points_df.where(any_not_null(feature_cols)).drop("_input").orderBy("_turn")
    ) as sorted_df:
        for block in range(len(boundaries) + 1):
            centroid_history.append(centroids.ravel().tolist())
            current_centroids = constant(
                json.dumps(centroid_history[-1]), ArrayType(DoubleType())
            )
            block_df = sorted_df.where(f"_block = {block}").withColumn(
                "_centres", current_centroids
            )
            for cluster, n, sums in (
                block_df.groupBy(nearest_cluster).agg(*columns(agg_exprs)).collect()
            ):
                counts[cluster] += n
                centroids[cluster] += (sums - n * centroids[cluster]) / counts[cluster]

    block_centroids = pa.table(
        {"_block": range(len(centroid_history)), "_centres": centroid_history}
    )
    joined_df = lookup(
        points_df, df.sparkSession.createDataFrame(block_centroids), ["_block"]
    )
    scored_df = joined_df.select(
        F.col("_input").withField("cluster_predicted", nearest_cluster).alias("row")
    )
    updated_parts = {"centres": centroids.tolist(), "counts": counts.tolist()}
    return scored_df.select("row.*"), replace(model, parts=model.parts | updated_parts)


def _block_boundaries(points_df: DataFrame) -> list:
    """Return the starting ``_turn`` value of every block except the first."""
    cumulative_df = with_running_sums(
        points_df.groupBy("_turn").count(), [], ["_turn"], {"through": "count"}
    )
    block_index = f"floor(log1p((through - count) / {STORED_CENTRE_ROWS}) / {math.log1p(BLOCK_GROWTH)}D)"
    starts_df = (
        cumulative_df.groupBy(expr(f"{block_index} AS block"))
        .min("_turn")
        .where("block > 0")
    )
    return sorted(
        start for _, start in collect_at_most(starts_df, MAX_BLOCKS, "blocks")
    )


def _nearest(model: Model, feature_cols: list[str]) -> str:
    """Build an expression for the index of the nearest centroid in ``_centres``.

    Missing features are ignored and ties go to the lowest index. The result is null if all
    features are missing.
    """
    distances = []
    for cluster, (weight, scales) in enumerate(
        zip(model.parts["shares"], model.parts["spreads"])
    ):
        scaled_diffs = (
            f"({col} - _centres[{cluster * len(feature_cols) + k}]) / {literal(scale or math.inf)}"
            for k, (col, scale) in enumerate(zip(feature_cols, scales))
        )
        distances.append(
            add(f"coalesce(pow({diff}, 2), 0D)" for diff in scaled_diffs)
            if weight
            else "NULL"
        )
    candidates = (
        f"struct({d} AS gap, {k} AS cluster)"
        for k, d in enumerate(distances)
        if d != "NULL"
    )
    return f"if({any_not_null(feature_cols)}, array_min({array(candidates)}).cluster, NULL)"
