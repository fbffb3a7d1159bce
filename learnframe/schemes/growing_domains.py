"""Naive Bayes log-likelihoods for open-domain nominal fields, computed from preceding rows only.

Such a field may have as many distinct values as there are rows, so its counts are never held in a
single task. They are computed as running sums per value and per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from learnframe.fields import ROW_KEY, Field, Header
from learnframe.functions.sql import add, array, columns, literal, quote_identifiers
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import materialize, materialize_per_group
from learnframe.plans.ordering import with_running_sums
from learnframe.schemes.domains import get_open_domain_fields

LOG_LIKELIHOODS = "_evidence"
DOMAIN_SIZES = "_domain_sizes"
# Keep tasks small because they sort full rows, each with several counts per label and field.
TASK_ROWS = 250_000


def with_running_log_likelihoods(
    rows: DataFrame, header: Header, base_statistics: DataFrame | None
) -> DataFrame:
    """Append the per-label ``LOG_LIKELIHOODS`` array and the ``DOMAIN_SIZES`` map.

    ``base_statistics`` holds the statistics of the data that precedes ``rows``.
    """
    fields = get_open_domain_fields(header)
    label_indicators = [
        f"int({header.target.column} <=> {literal(label)})" for label in header.labels
    ]
    label_indices = range(len(label_indicators))
    with_counts, increments = rows, {}
    for n, field in enumerate(fields):
        with_counts = materialize(
            _with_running_value_counts(
                with_counts, header, field, label_indicators, base_statistics, n
            )
        )
        is_not_null = f"int({field.column} IS NOT NULL)"
        increments[f"_size{n}"] = (
            f"{is_not_null} * {add(label_indicators)} * int(array_max(_matches{n}) = 0)"
        )
        increments |= {
            f"_known{n}_{k}": f"{is_not_null} * {label_indicators[k]}"
            for k in label_indices
        }

    def preceding_sum_expr(name: str, initial: str) -> str:
        return f"({name} - {increments[name]} + coalesce({initial}, 0))"

    sizes = [
        preceding_sum_expr(f"_size{n}", f"_saved{n}.size") for n in range(len(fields))
    ]

    def log_likelihood_expr(n: int, k: int) -> str:
        denominator = f"{preceding_sum_expr(f'_known{n}_{k}', f'_saved{n}.known[{k}]')} + {sizes[n]}"
        return f"if(array_max(_matches{n}) > 0, ln((_matches{n}[{k}] + 1) / ({denominator})), 0D)"

    return with_running_sums(
        with_counts, header.keys, [ROW_KEY], increments, task_rows=TASK_ROWS
    ).selectExpr(
        *quote_identifiers(rows.columns),
        f"{array(add(log_likelihood_expr(n, k) for n in range(len(fields))) for k in label_indices)} AS {LOG_LIKELIHOODS}",
        f"map_from_arrays({literal(f.name for f in fields)}, {array(sizes)}) AS {DOMAIN_SIZES}",
    )


def _with_running_value_counts(
    rows: DataFrame,
    header: Header,
    field: Field,
    label_indicators: list[str],
    base_statistics: DataFrame | None,
    number: int,
) -> DataFrame:
    """Append per-label counts of preceding rows with the same value, and ``base_statistics`` totals."""
    keys = header.keys
    value_keys = [*header.keys, field.name]
    increments = {
        f"_n{k}": f"if({field.column} IS NULL, 0, {indicator})"
        for k, indicator in enumerate(label_indicators)
    }
    with_counts = with_running_sums(
        rows, value_keys, [ROW_KEY], increments, task_rows=TASK_ROWS
    )
    if base_statistics is None:
        zeros = f"array_repeat(0L, {len(increments)})"
        with_counts = with_counts.selectExpr(
            "*", f"{zeros} _start", f"struct(0L size, {zeros} known) _all"
        )
    else:
        counts = array(
            f"sum(if(class_label = {literal(label)}, n, 0))" for label in header.labels
        )
        field_statistics = base_statistics.where(f"field_name = {literal(field.name)}")
        per_value = field_statistics.groupBy(
            *quote_identifiers(keys), "field_value"
        ).agg(*columns({"_start": counts}))
        per_value = materialize(per_value.withColumnRenamed("field_value", field.name))
        label_totals = array(f"sum(_start[{k}])" for k in range(len(increments)))
        totals = columns({"_all": f"struct(count(*) AS size, {label_totals} AS known)"})
        per_group = materialize_per_group(
            per_value.groupBy(*quote_identifiers(keys)).agg(*totals), keys
        )
        with_counts = lookup(
            lookup(with_counts, per_value, value_keys), per_group, keys
        )
    preceding_counts = (
        f"_n{k} - {increment} + coalesce(_start[{k}], 0)"
        for k, increment in enumerate(increments.values())
    )
    return with_counts.selectExpr(
        *quote_identifiers(rows.columns),
        f"{array(preceding_counts)} AS _matches{number}",
        f"_all AS _saved{number}",
    )
