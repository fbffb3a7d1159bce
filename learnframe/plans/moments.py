"""Exactly mergeable moments (count, mean, scatter) and least squares fits computed from them.

Scatter is the sum of products of deviations from the means. Unlike raw sums of squares, it is
numerically stable for values far from zero.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from learnframe.functions.arrays import dot, gauss_jordan_eliminate, index_range
from learnframe.functions.sql import (
    alias_expressions,
    array,
    columns,
    let,
    literal,
    over,
    quote_identifiers,
)
from learnframe.kernels.moments import compute_moments_per_run
from learnframe.plans.projections import add_optimizer_barrier

MAX_VALUES_IN_SQL = 7
# Aggregating more column pairs at once would disable whole-stage code generation.
CELLS_PER_LINE = 5
# A column whose standard deviation is below this fraction of its mean is treated as constant,
# since the variation is only rounding error.
CONSTANT_TOLERANCE = 1e-11

_CELL_SCHEMA = "i int, j int, n bigint, mean_i double, mean_j double, scatter double"


def stable_mean(value: str) -> str:
    """Return SQL for the mean (0 if null), rounding off digits that depend on summation order."""
    return f"double(format_string('%.11e', coalesce(avg({value}), 0D)))"


def stable_sd(value: str) -> str:
    """Return SQL for the sample standard deviation, rounded like :func:`stable_mean`.

    The result is exactly 0 unless the values differ.
    """
    return f"double(format_string('%.11e', if(min({value}) < max({value}), stddev({value}), 0D)))"


def compute_pairwise_moments(
    df: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Compute moments per group and value pair ``i`` <= ``j``, over rows where both are non-null.

    Each output row has ``n``, ``mean_i``, ``mean_j`` and ``scatter``. This takes a single pass
    with map-side aggregation, using SQL for a few values and matrix products for more.
    """
    value_cols = [f"_value{j}" for j in range(len(values))]
    projected_df = df.selectExpr(
        *quote_identifiers(keys), *alias_expressions(dict(zip(value_cols, values)))
    )
    if len(values) <= MAX_VALUES_IN_SQL:
        return _aggregate_pair_moments(projected_df, keys, value_cols)
    key_aliases = [f"_key{k}" for k in range(len(keys))]
    sorted_df = (
        projected_df.toDF(*key_aliases, *value_cols).sortWithinPartitions(*key_aliases)
        if keys
        else projected_df
    )
    moments_schema = StructType.fromDDL(_CELL_SCHEMA)
    partials_df = sorted_df.mapInArrow(
        lambda batches: compute_moments_per_run(batches, key_aliases, value_cols),
        StructType([*sorted_df.schema[: len(keys)], *moments_schema]),
    )
    return merge_pairwise_moments(partials_df.toDF(*keys, *moments_schema.names), keys)


def _aggregate_pair_moments(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    pairs = list(combinations_with_replacement(range(len(value_cols)), 2))
    num_chunks = math.ceil(len(pairs) / CELLS_PER_LINE)
    chunk_size = math.ceil(len(pairs) / num_chunks)
    padded_pairs = pairs + pairs[: num_chunks * chunk_size - len(pairs)]
    operands = [
        f"{value_cols[i]} AS _a{idx % chunk_size}, {value_cols[j]} AS _b{idx % chunk_size}"
        for idx, (i, j) in enumerate(padded_pairs)
    ]
    chunks_expr = array(
        f"struct({start} AS _first, {', '.join(operands[start : start + chunk_size])})"
        for start in range(0, len(pairs), chunk_size)
    )
    moments_expr = array(
        f"""struct(regr_count(_b{idx}, _a{idx}) AS n, regr_avgx(_b{idx}, _a{idx}) AS mean_i,
            regr_avgy(_b{idx}, _a{idx}) AS mean_j, regr_sxy(_b{idx}, _a{idx}) AS scatter)"""
        for idx in range(chunk_size)
    )
    pair_expr = f"{literal(pairs)}[_first + _at]"
    return (
        df.selectExpr(*quote_identifiers(keys), f"inline({chunks_expr})")
        .groupBy(*quote_identifiers(keys), "_first")
        .agg(expr(f"{moments_expr} AS _cells"))
        .selectExpr(
            "*", f"posexplode(slice(_cells, 1, {len(pairs)} - _first)) AS (_at, _cell)"
        )
        .selectExpr(
            *quote_identifiers(keys),
            f"{pair_expr}[0] AS i",
            f"{pair_expr}[1] AS j",
            "_cell.*",
        )
    )


def merge_pairwise_moments(moments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge rows from :func:`compute_pairwise_moments` that have the same keys and value pair."""
    return pool(moments_df, [*keys, "i", "j"], ["mean_i", "mean_j"])


def pool(
    partials_df: DataFrame, by: Sequence[str], mean_cols: Sequence[str] = ("mean",)
) -> DataFrame:
    """Merge a few rows of partial moments (``n``, means, ``scatter``) per key into one row."""
    agg_exprs = merged_moment_exprs(mean_cols)
    return (
        with_reference_points(partials_df, by, mean_cols)
        .groupBy(*quote_identifiers(by))
        .agg(*columns(agg_exprs))
    )


def with_reference_points(
    partials_df: DataFrame, by: Sequence[str], mean_cols: Sequence[str]
) -> DataFrame:
    """Add the per-key minimum of each mean, which :func:`merged_moment_exprs` centres on."""
    pivot_exprs = {f"_{mean}_pivot": f"min({mean}) {over(by)}" for mean in mean_cols}
    return partials_df.selectExpr("*", *alias_expressions(pivot_exprs))


def merged_moment_exprs(mean_cols: Sequence[str], window: str = "") -> dict[str, str]:
    """Return aggregate or window expressions for the merged ``n``, means and ``scatter``."""
    count = f"sum(n) {window}"
    offsets = [f"({mean} - _{mean}_pivot)" for mean in mean_cols]
    shifts = [f"try_divide(sum(n * {offset}) {window}, {count})" for offset in offsets]
    shifted_scatter = f"sum(scatter + n * {offsets[0]} * {offsets[-1]}) {window}"
    return {
        "n": count,
        **{
            mean: f"min(_{mean}_pivot) {window} + {shift}"
            for mean, shift in zip(mean_cols, shifts)
        },
        "scatter": f"{shifted_scatter} - {count} * {shifts[0]} * {shifts[-1]}",
    }


def build_scatter_matrices(
    moments_df: DataFrame, keys: Sequence[str], num_values: int
) -> DataFrame:
    """Return ``n``, ``means`` and the ``scatter`` matrix per group, mean-imputing missing values.

    The last value must be non-null in every row.
    """
    entry_expr = "struct(i, j, n, mean_i, mean_j, scatter)"
    grouped_df = moments_df.groupBy(*quote_identifiers(keys)).agg(
        expr(f"sort_array(collect_list({entry_expr})) AS c")
    )

    def get_entry(i: str, j: str) -> str:
        return f"get(c, int({i} * ({2 * num_values - 1} - {i}) div 2 + {j}))"

    diagonal = f"transform({index_range(num_values)}, _i -> {get_entry('_i', '_i')})"
    has_variance = f"sqrt(_own.scatter) > {literal(CONSTANT_TOLERANCE)} * sqrt(_own.n) * abs(_own.mean_i)"
    stats_exprs = {
        "means": f"{diagonal}.mean_i",
        "varies": f"transform({diagonal}, _own -> {has_variance})",
    }
    stats_df = add_optimizer_barrier(
        grouped_df.selectExpr("*", *alias_expressions(stats_exprs)), "c", *stats_exprs
    )
    imputed_scatter = (
        "_c.scatter + _c.n * (_c.mean_i - means[_c.i]) * (_c.mean_j - means[_c.j])"
    )
    element_expr = let(
        "_c",
        get_entry("least(_i, _j)", "greatest(_i, _j)"),
        f"coalesce({imputed_scatter}, 0D)",
    )
    row_expr = f"transform({index_range(num_values)}, _j -> if(varies[_i] AND varies[_j], {element_expr}, 0D))"
    matrices_df = stats_df.selectExpr(
        *quote_identifiers(keys),
        "coalesce(try_element_at(c, -1).n, 0) AS n",
        "means",
        f"transform({index_range(num_values)}, _i -> {row_expr}) AS scatter",
    )
    return add_optimizer_barrier(matrices_df, "scatter")


def fit_least_squares(
    moments_df: DataFrame,
    keys: Sequence[str],
    num_features: int,
    num_targets: int = 1,
    ridge: float = 0.0,
    penalty: float = 0.0,
) -> DataFrame:
    """Regress the last ``num_targets`` values on the first ``num_features``, per group.

    Each group gets ``n``, ``means`` and, per target, ``intercepts``, ``weights`` and
    ``residuals`` (the residual sum of squares, including any penalty). ``varying`` counts the
    non-constant features and ``rank`` those that are linearly independent of the earlier ones;
    the rest get weight 0. ``ridge`` is an L2 penalty on the weights of the standardised features,
    and ``penalty`` is an L2 penalty on the weights of the unscaled features.
    """
    matrices_df = build_scatter_matrices(moments_df, keys, num_features + num_targets)
    if ridge or penalty:
        regularised_entry = f"if(_i = _j AND _i < {num_features}, _cell * {1 + ridge}D + {penalty}D, _cell)"
        regularised_scatter = f"transform(scatter, (_line, _i) -> transform(_line, (_cell, _j) -> {regularised_entry}))"
        matrices_df = add_optimizer_barrier(
            matrices_df.withColumn("scatter", expr(regularised_scatter)), "scatter"
        )
    solved_df = matrices_df.selectExpr(
        "*", f"{gauss_jordan_eliminate('scatter', num_features)} AS solved"
    )
    feature_indices = index_range(num_features)
    targets = range(num_features, num_features + num_targets)
    weights = [
        f"transform({feature_indices}, _k -> solved[_k][{target}])"
        for target in targets
    ]
    feature_means = f"transform({feature_indices}, _k -> coalesce(means[_k], 0D))"
    fit_exprs = {
        "intercepts": array(
            f"means[{t}] - {dot(w, feature_means)}" for t, w in zip(targets, weights)
        ),
        "weights": array(weights),
        "residuals": array(
            f"greatest(solved[{target}][{target}], 0D)" for target in targets
        ),
        "total_squares": array(f"scatter[{target}][{target}]" for target in targets),
        "varying": f"size(filter({feature_indices}, _k -> scatter[_k][_k] > 0))",
        "rank": f"size(filter({feature_indices}, _k -> solved[_k][_k] > 0))",
    }
    return add_optimizer_barrier(solved_df, "solved").selectExpr(
        *quote_identifiers(keys), "n", "means", *alias_expressions(fit_exprs)
    )
