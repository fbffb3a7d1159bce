"""Search and small-matrix algebra on array columns. A matrix is an array of rows."""

from __future__ import annotations

from learnframe.functions.sql import literal

# A column is collinear with earlier ones if they leave less than this fraction of it unexplained.
COLLINEARITY_TOLERANCE = 1e-10


def index_range(count: int) -> str:
    """Return the integer array from 0 to ``count - 1``, which may be empty."""
    return f"cast({literal(range(count))} AS array<int>)"


def dot(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (_l, _r) -> _l * _r), 0D, (_s, _p) -> _s + _p)"


def vector_sum(left: str, right: str) -> str:
    return f"zip_with({left}, {right}, (_l, _r) -> _l + _r)"


def matrix_times_vector(matrix: str, vector: str) -> str:
    return f"transform({matrix}, _line -> {dot('_line', vector)})"


def repeated_matrix_square(matrix: str, num_squarings: int) -> str:
    """Raise a square matrix to the power of ``2 ** num_squarings``."""
    element = dot("_line", "transform(_m, _other -> _other[_j])")
    return (
        f"aggregate({index_range(num_squarings)}, {matrix}, "
        f"(_m, _turn) -> transform(_m, _line -> transform(_line, (_cell, _j) -> {element})))"
    )


def gauss_jordan_eliminate(scatter_matrix: str, num_pivots: int) -> str:
    """Apply Gauss-Jordan elimination to the first ``num_pivots`` columns of a scatter matrix.

    In the result, element ``[k][j]`` is the least squares coefficient of pivot ``k`` for a later
    column ``j``, and ``[j][j]`` is that column's residual sum of squares. ``[k][k]`` is 1, unless
    the pivot is constant or collinear with earlier ones, in which case its whole row is 0.
    """
    return f"""aggregate({index_range(num_pivots)}, {scatter_matrix}, (_m, _k) ->
        transform(_m, (_line, _i) -> transform(_line, (_cell, _j) -> CASE
            WHEN _m[_k][_k] <= greatest(0D, {literal(COLLINEARITY_TOLERANCE)} * {scatter_matrix}[_k][_k])
                THEN if(_i = _k, 0D, _cell)
            WHEN _i = _k THEN _cell / _m[_k][_k]
            ELSE _cell - _line[_k] * _m[_k][_j] / _m[_k][_k] END)))"""
