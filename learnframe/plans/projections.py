"""Projection helpers for evaluating long or expensive expressions efficiently."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from learnframe.functions.sql import (
    alias_expressions,
    column_list_sql,
    quote_identifier,
    quote_identifiers,
)


def add_optimizer_barrier(df: DataFrame, *column_names: str) -> DataFrame:
    """Stop the optimizer from inlining expensive columns into each filter and lambda using them.

    Nothing is pushed down through a generator, and this one emits exactly one row per input row.
    """
    other_cols = [name for name in df.columns if name not in column_names]
    return df.selectExpr(
        *quote_identifiers(other_cols),
        f"inline(array(struct({column_list_sql(column_names)})))",
    )


def with_expensive_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add columns that are evaluated only once, using :func:`add_optimizer_barrier`."""
    return add_optimizer_barrier(
        df.selectExpr("*", *alias_expressions(expressions)), *expressions
    )


def with_long_expressions(
    df: DataFrame, expressions: Mapping[str, str], source_col: str
) -> DataFrame:
    """Add columns for very long expressions that read ``source_col``.

    Whole-stage code generation would put them all in one method too large for the JVM to
    JIT-compile, making them several times slower. A projection that contains a lambda is
    generated separately and split into short methods, so a trivial lambda is added.
    """
    dummy_lambda = f"exists(array({quote_identifier(source_col)} IS NULL), _is -> _is)"
    return with_expensive_columns(df, {**expressions, "_apart": dummy_lambda}).drop(
        "_apart"
    )


def with_searchsorted(
    df: DataFrame, output_col: str, sorted_array: str, value: str, max_length: int
) -> DataFrame:
    """Add the number of elements <= ``value`` in an ascending array column, using binary search."""
    step_exprs = {}
    position = "0"
    for bit in reversed(range(max(max_length, 1).bit_length())):
        candidate = f"{position} + {1 << bit}"
        step_exprs[f"_found{bit}"] = (
            f"if(get({sorted_array}, {candidate} - 1) <= {value}, {candidate}, {position})"
        )
        position = f"_found{bit}"
    steps_df = df.selectExpr("*", *alias_expressions(step_exprs))
    return steps_df.selectExpr(
        *quote_identifiers(df.columns),
        f"explode(array({position})) AS {quote_identifier(output_col)}",
    )
