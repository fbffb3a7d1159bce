"""Load and report on setups: user-declared modelling fields stored in a table.

The table has one row per ``setup`` and ``field_no``, with ``field_name``, ``model_type``,
``nominal_values`` (comma-separated, or empty to infer them from the data) and ``field_role``
(``class``, ``stratum`` or null).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from learnframe.errors import SettingsError
from learnframe.fields import Field, FieldType, Header, nominal
from learnframe.functions.sql import (
    alias_expressions,
    columns,
    literal,
    map_lookup,
    over,
)
from learnframe.functions.text import split_comma_list
from learnframe.operators.profiling import count_non_missing, value_counts
from learnframe.operators.validation import MATCHED, NO_MATCH, TYPE_MISMATCH
from learnframe.plans.lineage import collect_at_most

MAX_FIELDS = 10_000

_IS_CLASS = f"""field_no = coalesce(
    max(if(field_role = 'class', field_no, NULL)) {over(["setup"])},
    max(field_no) {over(["setup"])})"""
_DECLARED_VALUES = (
    f"if(model_type = 'nominal', {split_comma_list('nominal_values')}, NULL)"
)


def load_header(specs_df: DataFrame, setup: str) -> Header:
    """Load the header declared by a setup. Its stratum, if any, becomes the header's key."""
    setup_df = specs_df.where(f"setup = {literal(setup)}").selectExpr(
        "*", f"{_DECLARED_VALUES} AS domain"
    )
    rows = sorted(
        collect_at_most(setup_df, MAX_FIELDS, "fields"), key=lambda row: row.field_no
    )
    if not rows:
        raise SettingsError(f"there is no setup {setup!r}")
    name_by_role = {row.field_role: row.field_name for row in rows}
    fields = [Field(row.field_name, row.model_type, row.domain) for row in rows]
    return Header.of(fields, name_by_role.get("class"), name_by_role.get("stratum"))


def header_report(specs_df: DataFrame, training: DataFrame) -> DataFrame:
    """Report each setup's header: predictors in order, then the class, each with its domain."""
    invalid_row = specs_df.where(
        ~col("model_type").isin([field_type.value for field_type in FieldType])
    ).first()
    if invalid_row:
        raise SettingsError(
            f"{invalid_row.field_name!r} has the unknown type {invalid_row.model_type!r}"
        )
    fields_df = specs_df.where("NOT field_role <=> 'stratum'").selectExpr(
        "*", f"{_DECLARED_VALUES} AS declared"
    )
    undeclared_df = fields_df.where("model_type = 'nominal' AND declared IS NULL")
    domain_aggs = {
        "size": "count(*)",
        "lowest": "min(field_value)",
        "highest": "max(field_value)",
    }
    domain_stats_df = (
        value_counts(training, _text_columns(undeclared_df, training))
        .groupBy("field_name", lit("nominal").alias("model_type"))
        .agg(*columns(domain_aggs))
    )
    report_exprs = {
        "header_index": f"row_number() {over(['setup'], ['is_class', 'field_no'])} - 1",
        "model_type": "model_type",
        "is_class": "is_class",
        "domain_size": "if(model_type = 'nominal', coalesce(array_size(declared), size, 0), NULL)",
        "first_value": "coalesce(declared[0], lowest)",
        "last_value": "coalesce(element_at(declared, -1), highest)",
    }
    return (
        fields_df.selectExpr("*", f"{_IS_CLASS} AS is_class")
        .join(domain_stats_df, ["field_name", "model_type"], "left")
        .selectExpr("setup", "field_name", *alias_expressions(report_exprs))
    )


def input_report(
    specs_df: DataFrame, inputs: Mapping[str, DataFrame], training: DataFrame
) -> DataFrame:
    """Report whether each named input is valid for training under each setup, and if not, why."""
    input_type_structs = ", ".join(
        f"struct({literal(name)}, {map_lookup('field_name', dict(df.dtypes))})"
        for name, df in inputs.items()
    )
    fields_df = specs_df.selectExpr(
        "*",
        f"{_IS_CLASS} AS is_class",
        f"{map_lookup('field_name', dict(training.dtypes))} AS trained",
    ).selectExpr("*", f"inline(array({input_type_structs})) AS (input_table, found)")

    def concat_field_names(condition: str) -> str:
        entry_expr = f"if({condition}, struct(field_no, field_name), NULL)"
        return f"array_join(sort_array(collect_list({entry_expr})).field_name, ' ')"

    report_exprs = {
        "declared": "int(count(*))",
        "present": "int(count(found))",
        "absent_fields": concat_field_names("found IS NULL"),
        "mismatched_fields": concat_field_names("found != trained"),
        "verdict": """CASE
            WHEN any(is_class AND found IS NULL) THEN 'class absent'
            WHEN count(found) < count(*) div 2 THEN 'too few fields'
            WHEN any(found != trained) THEN 'type mismatch'
            WHEN count(found) < count(*) THEN 'warning'
            ELSE 'ok' END""",
    }
    return fields_df.groupBy("setup", "input_table").agg(*columns(report_exprs))


def mapping_report(specs_df: DataFrame, inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Report the match status and missing-value count of each declared field in each input."""
    fields_df = specs_df.selectExpr(
        "setup", "field_name", "model_type", f"{_DECLARED_VALUES} AS declared"
    )
    reports = [_build_field_mapping(fields_df, name, df) for name, df in inputs.items()]
    return reduce(DataFrame.unionByName, reports)


def _build_field_mapping(
    fields_df: DataFrame, input_name: str, df: DataFrame
) -> DataFrame:
    row_count, non_missing_counts = count_non_missing(df)
    declared_df = fields_df.selectExpr(
        "*", "explode(array_distinct(declared)) AS field_value"
    )
    valid_counts_df = (
        declared_df.join(
            value_counts(df, _text_columns(declared_df, df)),
            ["field_name", "field_value"],
        )
        .groupBy("setup", "field_name")
        .agg(expr("sum(n) AS legal"))
    )
    compatible_types = {
        name: [
            field_type.value
            for field_type in FieldType
            if Field(name, field_type).suits(df.schema)
        ]
        for name in df.columns
    }
    valid_count_expr = f"if(declared IS NULL, {map_lookup('field_name', non_missing_counts)}, coalesce(legal, 0))"
    report_exprs = {
        "input_table": literal(input_name),
        "model_type": "model_type",
        "status": f"""CASE array_contains({map_lookup("field_name", compatible_types)}, model_type)
            WHEN true THEN '{MATCHED}' WHEN false THEN '{TYPE_MISMATCH}' ELSE '{NO_MATCH}' END""",
        "missing_rows": f"{row_count}L - if(status = '{MATCHED}', {valid_count_expr}, 0)",
    }
    joined_df = fields_df.join(valid_counts_df, ["setup", "field_name"], "left")
    return joined_df.selectExpr("setup", "field_name", *alias_expressions(report_exprs))


def _text_columns(fields_df: DataFrame, df: DataFrame) -> list[str]:
    """Return the text columns of ``df`` listed in ``fields_df``, so that only these are scanned."""
    text_cols = [name for name in df.columns if nominal(name).suits(df.schema)]
    referenced_df = (
        fields_df.where(col("field_name").isin(text_cols))
        .select("field_name")
        .distinct()
    )
    return sorted(row.field_name for row in referenced_df.collect())
