"""Exact ordered computations (ranks, running sums, lags) over groups of any size.

A window function processes each group in a single task. To avoid skew, large groups are first
range-partitioned into slices of consecutive rows. Windows run within each slice, and the state of
the preceding slices is joined in as a single carry row. Groups that fit in one slice are not split
and incur no extra cost.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType

from learnframe.functions.sql import (
    alias_expressions,
    to_lossless_json,
    columns,
    constant,
    column_list_sql,
    over,
    quote_identifier,
    quote_identifiers,
)
from learnframe.plans.lineage import materialize, parallelism
from learnframe.plans.projections import with_searchsorted

SLICE = "_slice"
TASK = "_task"
FULL_WINDOW_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

ROWS_PER_TASK = 4_000_000
SLICES_PER_TASK = 4
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 16
# A group is split once it would span about this many slices, or fill one full-size slice.
LARGE_GROUP_SPLIT_POINTS = 4
# Up to this many rows per group, Spark applies a rank limit in every task before the shuffle.
TASK_SIDE_LIMIT = 1000


@dataclass(frozen=True)
class RangeSlices:
    """Rows with a ``SLICE`` ID that increases with the sort order and is null in unsplit groups."""

    rows: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]
    any_cut: bool
    tasks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        task_rows: int | None = None,
    ) -> RangeSlices:
        """Assign rows to slices. Eagerly scans the key columns twice to choose the split points.

        ``task_rows`` overrides ``ROWS_PER_TASK`` for unusually wide rows.
        """
        group_key = f"struct({column_list_sql(by)})" if by else "0"
        sort_key = f"named_struct('group', {group_key}, 'order', struct({column_list_sql(order)}))"
        sort_keys_df = df.selectExpr(f"{sort_key} AS place")
        num_rows = sort_keys_df.count()
        task_rows = task_rows or ROWS_PER_TASK
        num_tasks = max(parallelism(df), num_rows // task_rows)
        # Unsplit groups are hash-partitioned and may collide, so each must be well below the
        # capacity of a task.
        min_split_points = min(
            math.ceil(num_tasks * task_rows / max(num_rows, 1)),
            LARGE_GROUP_SPLIT_POINTS,
        )
        split_points = _cuts(
            sort_keys_df,
            num_rows,
            min(SLICES_PER_TASK * num_tasks, MAX_SLICES),
            min_split_points,
        )
        if not split_points:
            unsplit_df = df.selectExpr("*", f"cast(NULL AS int) AS {SLICE}")
            return cls(unsplit_df, tuple(by), tuple(order), False, num_tasks)
        split_points_type = ArrayType(sort_keys_df.schema["place"].dataType)
        # The range between two split points can contain the end of one large group and the start
        # of the next; these get an even and an odd slice ID, respectively.
        slice_id = f"""CASE
            WHEN get(_cuts, _passed - 1).group <=> {group_key} THEN 2 * _passed
            WHEN get(_cuts, _passed).group <=> {group_key} THEN 2 * _passed + 1 END"""
        split_points_lit = constant(f"[{','.join(split_points)}]", split_points_type)
        keyed_df = df.withColumns(
            {"_cuts": split_points_lit, "_sought": F.expr(sort_key)}
        )
        bucketed_df = with_searchsorted(
            keyed_df, "_passed", "_cuts", "_sought", len(split_points)
        )
        sliced_df = bucketed_df.selectExpr(
            *quote_identifiers(df.columns), f"{slice_id} AS {SLICE}"
        )
        return cls(sliced_df, tuple(by), tuple(order), True, num_tasks)

    @property
    def cut_rows(self) -> DataFrame:
        """The rows of the groups that were split."""
        return self.rows.where(f"{SLICE} IS NOT NULL")

    @property
    def task(self) -> str:
        """SQL for a row's partition ID. Slices go round-robin, which balances better than hashing."""
        partition_key = (
            f"coalesce({SLICE} div 2, hash({column_list_sql([SLICE, *self.by])}))"
        )
        return f"int(pmod({partition_key}, {self.tasks})) AS {TASK}"

    def shuffled(self) -> DataFrame:
        """Repartition the rows by ``TASK``, ready for windows built with :meth:`within`."""
        return self.rows.selectExpr("*", self.task).repartitionById(self.tasks, TASK)

    def within(self, frame: str = "") -> str:
        """Return a window clause over the rows of one slice or one unsplit group."""
        return over([*self.by, SLICE, TASK], quote_identifiers(self.order), frame)

    def across(self, frame: str, extra_keys: Sequence[str] = ()) -> str:
        """Return a window clause over a group's per-slice summary rows (at most ``MAX_SLICES``)."""
        return over([*self.by, *extra_keys], [SLICE], frame)

    def per_slice(self, df: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
        return df.groupBy(SLICE, *quote_identifiers(self.by)).agg(*columns(aggregates))


def with_running_sums(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str],
    totals: Mapping[str, str] | None = None,
    task_rows: int | None = None,
) -> DataFrame:
    """Add cumulative ``sums`` that include the current row, and ``totals`` over its whole group."""
    totals = totals or {}
    slices = RangeSlices.of(df, by, order, task_rows)
    local_exprs = {
        name: f"sum({expr}) {slices.within(CUMULATIVE_FRAME)}"
        for name, expr in sums.items()
    }
    local_exprs |= {
        name: f"sum({expr}) {slices.within(FULL_WINDOW_FRAME)}"
        for name, expr in totals.items()
    }
    summed_df = slices.shuffled().selectExpr("*", *alias_expressions(local_exprs))
    if not slices.any_cut:
        return summed_df.drop(SLICE, TASK)

    input_exprs = {**sums, **totals}
    slice_sums_df = slices.per_slice(
        slices.cut_rows, {n: f"sum({expr})" for n, expr in input_exprs.items()}
    )
    carry_exprs = {
        name: f"sum({quote_identifier(name)}) {slices.across(PRECEDING_ROWS_FRAME)}"
        for name in sums
    }
    carry_exprs |= {
        name: f"sum({quote_identifier(name)}) {over(by)}" for name in totals
    }
    carry_df = slice_sums_df.selectExpr(
        SLICE, f"struct({', '.join(alias_expressions(carry_exprs))}) AS _carry"
    )
    global_exprs = {
        name: f"{quote_identifier(name)} + coalesce(_carry.{quote_identifier(name)}, 0)"
        for name in sums
    }
    global_exprs |= {
        name: f"coalesce(_carry.{quote_identifier(name)}, {quote_identifier(name)})"
        for name in totals
    }
    return _join_carry(summed_df, carry_df).selectExpr(
        *quote_identifiers(df.columns), *alias_expressions(global_exprs)
    )


def with_row_numbers(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    row_number_col: str,
    size: str | None = None,
) -> DataFrame:
    """Add 1-based row numbers per group. ``size`` names an optional group row count column."""
    return with_running_sums(
        df, by, order, {row_number_col: "1"}, {size: "1"} if size else None
    )


def lag_column_name(name: str, offset: int) -> str:
    return f"_{name}_lag{offset}"


def with_lags(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    max_lag: int,
    row_number_col: str | None = None,
) -> DataFrame:
    """Add lags 1 to ``max_lag`` of each of ``value_cols``, named by :func:`lag_column_name`.

    ``row_number_col`` names an optional column for the 1-based row number within the group.
    """
    slices = RangeSlices.of(df, by, order)
    lag_specs = {
        lag_column_name(name, k): (quote_identifier(name), k)
        for k in range(1, max_lag + 1)
        for name in value_cols
    }
    local_exprs = {
        lag: f"lag({value}, {k}) {slices.within()}"
        for lag, (value, k) in lag_specs.items()
    }
    local_exprs["_place"] = f"bigint(row_number() {slices.within()})"
    lagged_df = slices.shuffled().selectExpr("*", *alias_expressions(local_exprs))
    global_exprs = {lag: quote_identifier(lag) for lag in lag_specs}
    row_number = "_place"
    if slices.any_cut:
        lagged_df = _join_carry(
            lagged_df, _get_preceding_rows(slices, value_cols, max_lag)
        )
        row_number = "_place + coalesce(_earlier_count, 0)"
        global_exprs = {
            lag: f"if(_place > {k}, {quote_identifier(lag)}, get(_earlier, int({k} - _place)).{value})"
            for lag, (value, k) in lag_specs.items()
        }
    row_number_exprs = {row_number_col: row_number} if row_number_col else {}
    return lagged_df.selectExpr(
        *quote_identifiers(df.columns),
        *alias_expressions(global_exprs | row_number_exprs),
    )


def first_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    limit: int,
    row_number_col: str = "_number",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with 1-based row numbers."""
    if limit > TASK_SIDE_LIMIT:
        ranked_df = with_row_numbers(materialize(df), by, order, row_number_col)
    else:
        ranked_df = df.selectExpr(
            "*",
            f"row_number() {over(by, quote_identifiers(order))} AS {quote_identifier(row_number_col)}",
        )
    return ranked_df.where(f"{quote_identifier(row_number_col)} <= {limit}")


def get_last_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[str], limit: int
) -> DataFrame:
    """Return the last ``limit`` rows of each group. Keep it small; see ``TASK_SIDE_LIMIT``."""
    desc_window = over(by, [f"{name} DESC" for name in quote_identifiers(order)])
    ranked_df = df.selectExpr("*", f"row_number() {desc_window} AS _from_end")
    return ranked_df.where(f"_from_end <= {limit}").drop("_from_end")


def collect_latest_first(order: Sequence[str], value: str) -> str:
    """Return an aggregate that collects values latest first. Use after :func:`get_last_rows`."""
    entry_expr = f"struct(struct({column_list_sql(order)}) AS place, {value} AS value)"
    return f"sort_array(collect_list({entry_expr}), false).value"


def _get_preceding_rows(
    slices: RangeSlices, value_cols: Sequence[str], max_lag: int
) -> DataFrame:
    """Return each slice's preceding row count and last ``max_lag`` preceding rows, latest first."""
    last_rows_df = get_last_rows(slices.cut_rows, [SLICE], slices.order, max_lag)
    tails_df = slices.per_slice(
        last_rows_df,
        {
            "_tail": collect_latest_first(
                slices.order, f"struct({column_list_sql(value_cols)})"
            )
        },
    )
    counts_df = slices.cut_rows.groupBy(SLICE).agg(F.expr("count(*) AS _count"))
    lookback_window = slices.across(f"ROWS BETWEEN {max_lag} PRECEDING AND 1 PRECEDING")
    return _join_carry(tails_df, counts_df).selectExpr(
        SLICE,
        f"slice(flatten(reverse(collect_list(_tail) {lookback_window})), 1, {max_lag}) AS _earlier",
        f"sum(_count) {slices.across(PRECEDING_ROWS_FRAME)} AS _earlier_count",
    )


def _join_carry(df: DataFrame, carry_df: DataFrame) -> DataFrame:
    """Left join the carry rows on ``SLICE``.

    Broadcasting is safe: there is one narrow row per slice, so at most ``2 * MAX_SLICES`` rows.
    """
    return df.join(broadcast(carry_df), SLICE, "left")


def _cuts(
    sort_keys_df: DataFrame, num_rows: int, num_slices: int, min_split_points: int
) -> list[str]:
    """Return evenly spaced split points as JSON strings, in ascending order.

    Groups with fewer than ``min_split_points`` are omitted. The points come from a sample of
    bounded size; they affect only load balancing, not the results.
    """
    fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / max(num_rows, 1))
    quantiles_expr = f"filter(sort_array(collect_list(place)), (p, i) -> (i + 1) % {SAMPLES_PER_SLICE} = 0)"
    quantiles_df = sort_keys_df.sample(fraction, seed=1).selectExpr(
        f"explode({quantiles_expr}) AS place"
    )
    split_points = quantiles_df.select(
        to_lossless_json("struct(place.group)"), to_lossless_json("place")
    ).collect()
    counts_by_group = Counter(group for group, _ in split_points)
    return [
        point
        for group, point in split_points
        if counts_by_group[group] >= min_split_points
    ]
