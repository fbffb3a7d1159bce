"""Expressions for seeded random draws, softmax and argmax."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from learnframe.functions.sql import add, alias_expressions, array, literal


def draw(exprs: Iterable[str], seed: int, salt: str) -> str:
    """Hash ``exprs`` to a uniform 64-bit integer that is stable across retries and file layouts.

    Draws with different salts are independent, even under the same seed.
    """
    return f"xxhash64({literal(salt)}, {int(seed)}L, {', '.join(exprs)})"


def to_unit_interval(hash_expr: str) -> str:
    """Scale a 64-bit draw to [0, 1], preserving order."""
    return f"({hash_expr} / {literal(2.0**64)} + 0.5D)"


def with_softmax(df: DataFrame, scores: Sequence[str], output_col: str) -> DataFrame:
    """Append the softmax of log scores as an array column. A null score has probability 0."""
    score_cols = [f"_score{k}" for k in range(len(scores))]
    odds_cols = [f"_odds{k}" for k in range(len(scores))]
    temp_exprs = dict(zip(score_cols, scores))
    temp_exprs["_top_score"] = f"greatest({', '.join(score_cols)}, NULL)"
    for score, odds in zip(score_cols, odds_cols):
        temp_exprs[odds] = (
            f"if({score} = _top_score, 1D, coalesce(exp({score} - _top_score), 0D))"
        )
    temp_exprs["_all_odds"] = f"greatest({add(odds_cols)}, 1D)"
    probabilities = array(f"{odds} / _all_odds" for odds in odds_cols)
    return df.selectExpr(
        "*", *alias_expressions({**temp_exprs, output_col: probabilities})
    ).drop(*temp_exprs)


def argmax_with_tolerance(distribution: str, size: int, tolerance: float = 0.0) -> str:
    """Return the first index within ``tolerance`` of the maximum, or null if none is above 0."""
    max_prob = f"array_max({distribution})"
    if not tolerance:
        return f"if({max_prob} > 0, int(array_position({distribution}, {max_prob})) - 1, NULL)"
    when_clauses = " ".join(
        f"WHEN {distribution}[{k}] >= {max_prob} - {literal(tolerance)} THEN {k}"
        for k in range(size)
    )
    return f"CASE WHEN {max_prob} <= 0 THEN NULL {when_clauses} END"
