"""Column profiling: non-missing counts, value domains and cardinalities."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import MapType, StructField

from learnframe.fields import Field, Header, infer_fields, normalize_missing, nominal
from learnframe.functions.sql import (
    array,
    columns,
    literal,
    null_if_empty,
    quote_identifier,
    quote_identifiers,
)
from learnframe.plans.folds import (
    TRAINING_FOLDS,
    explode_training_folds,
    with_training_folds,
    sums_per_fold,
    without_fold,
)
from learnframe.plans.lineage import collect_at_most, materialize, collect_single_row
from learnframe.plans.ordering import with_row_numbers

MAX_VALUES_IN_HEADER = 10_000
# 2 ** 13 HyperLogLog registers give a standard error of about 1.2%.
SKETCH_BITS = 13


def count_non_missing(rows: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the row count and per-column counts excluding null, NaN, infinite and empty values."""
    count_exprs = [f"count({normalize_missing(field)})" for field in rows.schema]
    total, *non_missing_counts = collect_single_row(
        rows.selectExpr("count(*)", *count_exprs)
    )
    return total, dict(zip(rows.columns, non_missing_counts))


def field_summary(rows: DataFrame) -> DataFrame:
    """Return each column's inferred type and its non-missing and missing counts.

    The last column is treated as the class.
    """
    fields = infer_fields(rows.schema)
    field_structs = []
    for position, field in enumerate(fields, 1):
        non_missing_count = f"count({normalize_missing(rows.schema[field.name])})"
        field_structs.append(
            f"""struct({literal(field.name)} AS field_name, {position} AS field_no,
                {literal(field.type)} AS model_type, {position == len(fields)} AS is_class,
                {non_missing_count} AS known, count(*) - {non_missing_count} AS missing)"""
        )
    return rows.selectExpr(f"inline({array(field_structs)})")


def value_counts(
    rows: DataFrame, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows as ``n`` per ``field_name`` and non-missing ``field_value`` of string columns."""
    non_missing_df = _unpivot_text_columns(rows, names, by).where(
        "field_value IS NOT NULL"
    )
    return non_missing_df.groupBy(
        *quote_identifiers(by), "field_name", "field_value"
    ).agg(expr("count(*) AS n"))


def value_counts_per_fold(
    rows: DataFrame, names: Sequence[str], by: Sequence[str], folds: int
) -> DataFrame:
    """Compute :func:`value_counts` over the training rows of each ``FOLD``."""
    unpivoted_df = _unpivot_text_columns(
        with_training_folds(rows, folds), names, [*by, TRAINING_FOLDS]
    )
    non_missing_df = unpivoted_df.where("field_value IS NOT NULL")
    return sums_per_fold(
        non_missing_df, [*by, "field_name", "field_value"], {"n": "1"}, folds
    )


def discover_domains(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Index each field's distinct values from 0 in code point order.

    A field may have as many distinct values as there are input rows.
    """
    indexed_df = index_values(value_counts(rows, names))
    return indexed_df.select("field_name", "field_value", "value_index", "n")


def index_values(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Append a ``value_index``, numbered per group and field, to :func:`value_counts` output."""
    numbered_df = with_row_numbers(
        materialize(counts_df), [*by, "field_name"], ["field_value"], "_place"
    )
    return numbered_df.selectExpr(
        *quote_identifiers(counts_df.columns), "_place - 1 AS value_index"
    )


def declare_domains(rows: DataFrame, header: Header, fields: Iterable[Field]) -> Header:
    """Fill in undeclared nominal domains with the sorted distinct values found in the data."""
    domains = {
        field.name: [] for field in fields if field.is_nominal and field.domain is None
    }
    if not domains:
        return header
    counts_df = value_counts(header.typed(rows), list(domains))
    for row in collect_at_most(
        counts_df, MAX_VALUES_IN_HEADER, f"values in {list(domains)}"
    ):
        domains[row.field_name].append(row.field_value)
    return header.with_changed(
        nominal(name, sorted(domain)) for name, domain in domains.items()
    )


def distinct_counts(
    rows: DataFrame, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact non-missing (``known``) and ``distinct_values`` counts per field in one pass.

    Values are shuffled in their native types, using one slot column per distinct data type.
    """
    fields = [rows.schema[name] for name in names]
    data_types = list(dict.fromkeys(field.dataType for field in fields))

    def build_value_struct(index: int, field: StructField) -> str:
        slots = (
            normalize_missing(field) if dtype == field.dataType else "NULL"
            for dtype in data_types
        )
        aliased_slots = ", ".join(f"{slot} AS slot{k}" for k, slot in enumerate(slots))
        return f"if({normalize_missing(field)} IS NULL, NULL, struct({index} AS field_no, {aliased_slots}))"

    value_structs = array(
        build_value_struct(index, field) for index, field in enumerate(fields)
    )
    unpivoted_df = rows.selectExpr(
        *quote_identifiers(by), f"inline({value_structs})"
    ).where("field_no IS NOT NULL")
    counts_df = unpivoted_df.groupBy(*quote_identifiers(unpivoted_df.columns)).count()
    field_structs = array(
        f"""struct({literal(name)} AS field_name,
            coalesce(sum(count) FILTER (WHERE field_no = {index}), 0) AS known,
            count_if(field_no = {index}) AS distinct_values)"""
        for index, name in enumerate(names)
    )
    totals_df = counts_df.groupBy(*quote_identifiers(by)).agg(
        expr(f"{field_structs} AS _fields")
    )
    return totals_df.selectExpr(*quote_identifiers(by), "inline(_fields)")


def distinct_counts_up_to_two(
    rows: DataFrame, names: Sequence[str], by: Sequence[str] = (), folds: int = 0
) -> DataFrame:
    """Compute :func:`distinct_counts` capped at 2, to find constants without shuffling values.

    With ``folds``, counts cover the training rows of each ``FOLD``, which must be a grouping key.
    """
    partial_aggs, field_structs = {}, []
    for k, field in enumerate(rows.schema[name] for name in names):
        value = normalize_missing(field)
        if isinstance(field.dataType, MapType):
            value = f"sort_array(map_entries({value}))"
        partial_aggs |= {
            f"_{func}{k}": f"{func}({value})" for func in ("count", "min", "max")
        }
        field_structs.append(
            f"""struct({literal(field.name)} AS field_name, sum(_count{k}) AS known,
                coalesce(1L + int(min(_min{k}) < max(_max{k})), 0L) AS distinct_values)"""
        )
    partial_keys = [*without_fold(by), TRAINING_FOLDS] if folds else by
    partial_df = rows.groupBy(*quote_identifiers(partial_keys)).agg(
        *columns(partial_aggs)
    )
    grouped = (
        explode_training_folds(partial_df, folds) if folds else partial_df
    ).groupBy(*quote_identifiers(by))
    totals_df = grouped.agg(expr(f"{array(field_structs)} AS _fields"))
    return totals_df.selectExpr(*quote_identifiers(by), "inline(_fields)")


def estimate_domain_sizes(
    rows: DataFrame, names: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute an exact ``known`` count and a ``distinct_estimate`` per group and string field.

    Only bounded-size HyperLogLog sketches are shuffled, never the values.
    """
    non_missing_count = "count(field_value)"
    estimate = f"hll_sketch_estimate(hll_sketch_agg(field_value, {SKETCH_BITS}))"
    agg_exprs = {
        "known": non_missing_count,
        "distinct_estimate": f"least(greatest({estimate}, 1), {non_missing_count})",
    }
    return (
        _unpivot_text_columns(rows, names, by)
        .groupBy(*quote_identifiers(by), "field_name")
        .agg(*columns(agg_exprs))
    )


def _unpivot_text_columns(
    rows: DataFrame, names: Sequence[str], by: Sequence[str]
) -> DataFrame:
    pairs = array(
        f"struct({literal(name)}, {null_if_empty(quote_identifier(name))})"
        for name in names
    )
    typed_pairs = (
        f"cast({pairs} AS array<struct<field_name: string, field_value: string>>)"
    )
    return rows.selectExpr(*quote_identifiers(by), f"inline({typed_pairs})")
