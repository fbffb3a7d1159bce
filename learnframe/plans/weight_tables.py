"""Fitting a logistic regression to convergence while keeping its weights in a distributed table.

Each pass joins every piece of rows with the weights it references and sums gradients for only
those weights. Only a few hundred inner products per model are ever collected to the driver.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, lit

from learnframe.functions.sql import add, array, columns, literal, map_lookup
from learnframe.kernels import embedding_tables, wide_softmax
from learnframe.kernels.wide_softmax import (
    CHANGE,
    GRADIENT,
    MOVE,
    POINT,
    SearchState,
    WideSoftmax,
)
from learnframe.plans.lineage import collect_at_most, materialize, release
from learnframe.plans.vector_tables import EMBEDDING_KEYS, packed_pieces

# Each model's optimizer state is held on the driver; for many small models, use shards instead.
MAX_MODELS = 256
# Use large pieces: gradient sums do not depend on partitioning, and every piece needs its own copy
# of the frequent tokens.
SHARDS_PER_PIECE = 8


def fit_weights(
    rows: DataFrame, model: WideSoftmax, ridge: float, tolerance: float, max_passes: int
) -> tuple[DataFrame, int]:
    """The table of ``plans.vector_tables``, and how many of its models have not converged."""
    sizes = dict(
        collect_at_most(rows.groupBy("group").count(), MAX_MODELS, "wide models")
    )
    optimizers = {group: SearchState(ridge, tolerance) for group in sizes}
    state = None
    with packed_pieces(rows, model, SHARDS_PER_PIECE) as pieces:
        for _ in range(max_passes):
            slopes = pieces.visit(
                state and _weights(state, model, POINT, MOVE),
                partial(embedding_tables.slopes, model),
                "loss double, slopes array<double>",
            )
            trial_state = materialize(_measured(slopes, state, sizes, model, ridge))
            if state:
                release(state)
            matrices = {
                group: optimizers[group].next_basis(
                    *sums[:2], sums[2:].reshape(CHANGE + 1, -1)
                )
                for group, sums in _get_sums_by_group(trial_state).items()
            }
            next_state = trial_state.mapInArrow(
                partial(wide_softmax.recombined, matrices), trial_state.schema
            )
            state = materialize(next_state)
            release(trial_state)
            if all(optimizer.converged for optimizer in optimizers.values()):
                break
    return _weights(state, model, POINT), sum(
        not optimizer.converged for optimizer in optimizers.values()
    )


def _entry(model: WideSoftmax, line: int, label: int) -> str:
    return f"basis[{line * model.dimensions + label}]"


def _unscaled_weight_expr(model: WideSoftmax, label: int, *basis_rows: int) -> str:
    return f"{add(_entry(model, basis_row, label) for basis_row in basis_rows)} / scale"


def _weights(state: DataFrame, model: WideSoftmax, *basis_rows: int) -> DataFrame:
    vector = array(
        _unscaled_weight_expr(model, label, *basis_rows)
        for label in range(model.dimensions)
    )
    return state.selectExpr(*EMBEDDING_KEYS, "uses", f"{vector} AS vector")


def _measured(
    slopes: DataFrame,
    state: DataFrame | None,
    sizes: dict,
    model: WideSoftmax,
    ridge: float,
) -> DataFrame:
    """Compute each token's contribution to the objective and gradient at the trial step.

    The optimizer preconditions the weights by multiplying them by ``scale``, the square root of a
    bound on their curvature, so that rare and frequent tokens converge at similar rates.
    """
    labels = range(model.dimensions)
    row_count = map_lookup("group", sizes)
    gradient_sums = {f"s{k}": f"sum(slopes[{k}])" for k in labels}
    summed = slopes.groupBy(*EMBEDDING_KEYS).agg(
        *columns(gradient_sums | {"uses": "sum(uses)", "loss": "sum(loss)"})
    )
    if state is None:
        summed = summed.withColumn(
            "basis", array_repeat(lit(0.0), CHANGE * len(labels))
        )
    else:
        summed = summed.join(state.select(*EMBEDDING_KEYS, "basis"), EMBEDDING_KEYS)
    intercept = literal(embedding_tables.layer_tokens(model)[0])
    gradient_deltas = array(
        f"g{k} / scale - {_entry(model, GRADIENT, k)}" for k in labels
    )
    return summed.selectExpr(
        "*",
        f"if(token = {intercept}, 0D, {literal(float(ridge))}) AS ridge",
        f"sqrt(if(uses = 0, 1, uses / {row_count}) / 4 + 2 * ridge) AS scale",
        *(f"{_unscaled_weight_expr(model, k, POINT, MOVE)} AS w{k}" for k in labels),
        *(f"s{k} / {row_count} + 2 * ridge * w{k} AS g{k}" for k in labels),
    ).selectExpr(
        *EMBEDDING_KEYS,
        "uses",
        "scale",
        f"loss / {row_count} + ridge * {add(f'w{k} * w{k}' for k in labels)} AS objective",
        f"{add(f'g{k} * g{k}' for k in labels)} AS steepness",
        f"slice(basis, 1, {CHANGE * len(labels)}) || {gradient_deltas} AS basis",
    )


def _get_sums_by_group(state: DataFrame) -> dict[str, np.ndarray]:
    partial_sums = state.mapInArrow(
        wide_softmax.inner_products, "group string, sums array<double>"
    )
    totals = (
        partial_sums.selectExpr("group", "posexplode(sums)")
        .groupBy("group", "pos")
        .sum("col")
    )
    sums_by_group: dict[str, list[float]] = {}
    for group, _, total in sorted(totals.collect()):
        sums_by_group.setdefault(group, []).append(total)
    return {group: np.array(values) for group, values in sums_by_group.items()}
