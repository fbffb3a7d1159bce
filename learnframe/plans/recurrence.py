"""Linear recurrences ``state = matrix @ previous_state + push`` over sequences of any length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from learnframe.functions.arrays import (
    matrix_times_vector,
    repeated_matrix_square,
    vector_sum,
)
from learnframe.functions.sql import columns, quote_identifiers

CHUNK_BITS = 7
CHUNK_SIZE = 1 << CHUNK_BITS


def solve_linear_recurrence(
    steps_df: DataFrame, by: Sequence[str], max_length: int
) -> DataFrame:
    """Compute the ``state`` after each ``step`` of each sequence, starting from a zero state.

    ``steps_df`` has the sequence keys, ``step`` (1 to at most ``max_length``), the sequence's
    transition ``matrix`` and the step's input vector ``push``. Long sequences are split into
    chunks. By linearity, the states at the chunk boundaries follow a recurrence of the same form,
    which is solved recursively; all chunks are then evaluated in parallel.
    """
    keys = quote_identifiers(by)
    agg_exprs = {
        "matrix": "first(matrix)",
        "pushes": "sort_array(collect_list(struct(step, push))).push",
    }
    chunks_df = (
        steps_df.selectExpr("*", f"(step - 1) div {CHUNK_SIZE} AS chunk")
        .groupBy(*keys, "chunk")
        .agg(*columns(agg_exprs))
    )
    initial_state = "array_repeat(0D, size(matrix))"
    if max_length > CHUNK_SIZE:
        chunk_steps_df = chunks_df.selectExpr(
            *keys,
            "chunk + 1 AS step",
            f"aggregate(pushes, {initial_state}, (_state, _push) -> {_next_state_expr('_state')}) AS push",
            f"{repeated_matrix_square('matrix', CHUNK_BITS)} AS matrix",
        ).where(f"size(pushes) = {CHUNK_SIZE}")
        initial_states_df = solve_linear_recurrence(
            chunk_steps_df, by, max_length // CHUNK_SIZE
        ).withColumnRenamed("step", "chunk")
        chunks_df = chunks_df.join(initial_states_df, [*by, "chunk"], "left")
        initial_state = f"coalesce(state, {initial_state})"
    states_expr = f"""aggregate(pushes, array({initial_state}),
        (_path, _push) -> array_append(_path, {_next_state_expr("element_at(_path, -1)")}))"""
    states_df = chunks_df.selectExpr(
        *keys,
        "chunk",
        f"posexplode(slice({states_expr}, 2, {CHUNK_SIZE})) AS (at, state)",
    )
    return states_df.selectExpr(
        *keys, f"chunk * {CHUNK_SIZE} + at + 1 AS step", "state"
    )


def _next_state_expr(state: str) -> str:
    return vector_sum(matrix_times_vector("matrix", state), "_push")
