"""Exact-size sampling, with or without replacement.

Randomness comes from a seeded hash of each row's unique ``key``. The same seed therefore selects
the same rows regardless of input order or partitioning, and task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from learnframe.errors import SettingsError
from learnframe.functions.probability import draw, to_unit_interval
from learnframe.functions.sql import (
    all_not_null,
    columns,
    literal,
    over,
    quote_identifier,
    quote_identifiers,
)
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import (
    materialize_per_group,
    collect_single_row,
    parallelism,
)
from learnframe.plans.ordering import ROWS_PER_TASK, first_rows, with_row_numbers

RANDOM_KEY = "_draw"
# Maximum rows a single task may sort or generate before the work is split across tasks.
ONE_TASK_ROWS = 100_000


def reservoir_sample(
    rows: DataFrame,
    size: int,
    key: str,
    by: Sequence[str] = (),
    seed: int = 1,
    seen: str | None = None,
) -> DataFrame:
    """Uniformly sample ``size`` rows per group without replacement; size 0 returns all rows.

    ``seen`` names an output column for the group's total row count. The sample consists of the
    rows with the lowest random keys, so only the few candidates below a threshold are shuffled.
    """
    if size < 0:
        raise SettingsError("the sample size cannot be negative")
    if size == 0 and not seen:
        return rows
    output_cols = quote_identifiers([*rows.columns, *([seen] if seen else [])])
    seen = seen or "_seen"
    counts_df = rows.groupBy(*quote_identifiers(by)).agg(*columns({seen: "count(*)"}))
    with_counts_df = lookup(rows, materialize_per_group(counts_df, by), by, "inner")
    if size == 0:
        return with_counts_df
    candidates_df = with_random_key(with_counts_df, key, seed).where(
        f"{to_unit_interval(RANDOM_KEY)} * {quote_identifier(seen)} <= {literal(with_safety_margin(size))}"
    )
    return take_lowest_random_keys(candidates_df, size, key, by).selectExpr(
        *output_cols
    )


def with_safety_margin(count: float) -> float:
    """Pad a draw count so that random variation exceeds the margin with probability below 1e-21."""
    return count + 10 * math.sqrt(count) + 100


def with_random_key(rows: DataFrame, key: str, seed: int) -> DataFrame:
    return rows.selectExpr(
        "*", f"{draw([quote_identifier(key)], seed, 'sample')} AS {RANDOM_KEY}"
    )


def take_lowest_random_keys(
    rows: DataFrame, size: int, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the ``size`` rows with the lowest ``RANDOM_KEY`` per group. Also used to merge samples."""
    if not by and size <= ONE_TASK_ROWS:
        return rows.orderBy(RANDOM_KEY, quote_identifier(key)).limit(size)
    return first_rows(rows, by, [RANDOM_KEY, key], size).selectExpr(
        *quote_identifiers(rows.columns)
    )


def resample_counts(
    rows: DataFrame,
    key: str,
    percent: float = 100,
    class_field: str | None = None,
    balance: float = 0,
    replace: bool = True,
    by: Sequence[str] = (),
    seed: int = 1,
) -> DataFrame:
    """Resample the input, returning each selected row once with its number of ``copies``.

    The sample size is ``percent`` of each group's rows. With a ``class_field``, ``balance``
    interpolates between the input class distribution (0) and a uniform one (1); fractional row
    counts are rounded down. Without replacement, each class is capped at its input row count.
    """
    if percent <= 0 or not 0 <= balance <= 1:
        raise SettingsError("percent must be positive and balance between 0 and 1")
    strata_cols = [*by, *([class_field] if class_field else [])]
    rows = rows.where(all_not_null(quote_identifiers(strata_cols)))
    quotas_df = _compute_quotas(rows, strata_cols, by, percent, balance)
    keyed_df = rows.selectExpr(
        "*", f"{draw([quote_identifier(key)], seed, 'resample')} AS {RANDOM_KEY}"
    )
    numbered_df = with_row_numbers(keyed_df, strata_cols, [RANDOM_KEY, key], "_place")
    if replace:
        random_position = f"pmod({draw([*quote_identifiers(strata_cols), '_turn'], seed, 'pick')}, _size) + 1 AS _place"
        draws_df = _explode_range_in_parallel(quotas_df, "_quota", "_turn").selectExpr(
            *quote_identifiers(strata_cols), random_position
        )
        copies_df = draws_df.groupBy(*quote_identifiers(strata_cols), "_place").agg(
            expr("count(*) AS copies")
        )
        sampled_df = numbered_df.join(copies_df.hint("merge"), [*strata_cols, "_place"])
    else:
        selected_df = lookup(numbered_df, quotas_df, strata_cols).where(
            "_place <= _quota"
        )
        sampled_df = selected_df.selectExpr("*", "1L AS copies")
    return sampled_df.selectExpr(*quote_identifiers(rows.columns), "copies")


def repeat_rows(counts_df: DataFrame) -> DataFrame:
    """Explode materialized :func:`resample_counts` output to one row per 1-based ``copy_no``."""
    if (
        collect_single_row(counts_df.selectExpr("max(copies)"))[0] or 0
    ) > ONE_TASK_ROWS:
        return _explode_range_in_parallel(counts_df, "copies", "copy_no").drop("copies")
    return counts_df.selectExpr("*", "explode(sequence(1L, copies)) AS copy_no").drop(
        "copies"
    )


def _compute_quotas(
    rows: DataFrame,
    strata_cols: Sequence[str],
    by: Sequence[str],
    percent: float,
    balance: float,
) -> DataFrame:
    """Compute each stratum's row count (``_size``) and sample size (``_quota``) in exact arithmetic."""
    rate, bias = (
        Fraction(value).limit_denominator(10**6) for value in (percent / 100, balance)
    )
    num_labels = f"count(*) {over(by)}"
    group_size = f"sum(_size) {over(by)}"
    weighted_size = (
        f"{bias.denominator - bias.numerator}BD * _size * int({num_labels})"
        f" + {bias.numerator}BD * {group_size}"
    )
    divisor = f"{rate.denominator * bias.denominator}L * {num_labels}"
    sizes_df = rows.groupBy(*quote_identifiers(strata_cols)).agg(
        expr("count(*) AS _size")
    )
    quota = f"({rate.numerator} * ({weighted_size})) div ({divisor}) AS _quota"
    return materialize_per_group(sizes_df.selectExpr("*", quota), strata_cols)


def _explode_range_in_parallel(rows: DataFrame, count: str, name: str) -> DataFrame:
    """Explode each row over 1..count, in about sqrt(count) chunks distributed across partitions."""
    total_rows = collect_single_row(rows.selectExpr(f"sum({count})"))[0] or 0
    chunk_size = f"greatest(ceil(sqrt({count})), 1024)"
    chunks_df = rows.where(f"{count} > 0").selectExpr(
        "*", f"explode(sequence(1L, {count}, {chunk_size})) AS _first"
    )
    explode_expr = f"explode(sequence(_first, least(_first + {chunk_size} - 1, {count}))) AS {name}"
    num_partitions = max(parallelism(rows), total_rows // ROWS_PER_TASK)
    return (
        chunks_df.repartition(num_partitions)
        .selectExpr("*", explode_expr)
        .drop("_first")
    )
