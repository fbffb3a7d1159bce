"""Infer domains from each group's training rows for nominal predictors that do not declare one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from learnframe.fields import Field, FieldType, Header
from learnframe.functions.sql import literal, quote_identifier, quote_identifiers
from learnframe.operators.profiling import (
    index_values,
    value_counts,
    value_counts_per_fold,
)
from learnframe.plans.joins import lookup, join_one_to_one
from learnframe.plans.lineage import collect_at_most, materialize

VALUES = "_values"


def get_open_domain_fields(header: Header) -> list[Field]:
    return [
        field for field in header.of_type(FieldType.NOMINAL) if field.domain is None
    ]


def value_index_expr(field: Field) -> str:
    """Build the SQL for a value's index in its domain, or null if it is not found.

    For an open domain, apply ``Domains.with_codes`` to the rows first.
    """
    return (
        quote_identifier(f"_code_{field.name}")
        if field.domain is None
        else field.place_in(field.values)
    )


@dataclass(frozen=True)
class Domains:
    """Lookup table of group keys, ``field_name``, ``field_value`` and ``value_index``.

    ``table`` is None if there are no open domains. It holds every value regardless of frequency or
    cardinality, so it is joined to the rows and never collected to the driver.
    """

    header: Header
    table: DataFrame | None = None

    def extended(self, rows: DataFrame) -> Domains:
        """Return the domains extended with the values in these typed rows.

        New values are indexed after the existing ones, in code point order.
        """
        field_names = [field.name for field in get_open_domain_fields(self.header)]
        if not field_names:
            return self
        keys = self.header.keys
        values = value_counts(rows, field_names, keys).drop("n")
        if self.table is None:
            return Domains(self.header, materialize(index_values(values, keys)))
        new_values = index_values(
            values.join(self.table, values.columns, "left_anti"), keys
        )
        indexed = lookup(new_values, materialize(self.sizes()), [*keys, "field_name"])
        indexed = indexed.withColumn(
            "value_index", expr("value_index + coalesce(domain_size, 0)")
        )
        return Domains(
            self.header,
            materialize(self.table.unionByName(indexed.drop("domain_size"))),
        )

    def per_fold(self, rows: DataFrame, header: Header, num_folds: int) -> Domains:
        """Return the domains of each fold's training rows, with indices shared across folds."""
        if self.table is None:
            return Domains(header)
        field_names = [field.name for field in get_open_domain_fields(header)]
        fold_values = value_counts_per_fold(
            rows, field_names, self.header.keys, num_folds
        ).drop("n")
        join_keys = [*self.header.keys, "field_name", "field_value"]
        return Domains(header, materialize(fold_values.join(self.table, join_keys)))

    def with_codes(self, rows: DataFrame) -> DataFrame:
        """Append to typed rows the index columns that :func:`value_index_expr` references."""
        keys = self.header.keys
        for field in get_open_domain_fields(self.header):
            codes = self.table.where(f"field_name = {literal(field.name)}").selectExpr(
                *quote_identifiers(keys),
                f"field_value {field.column}",
                f"int(value_index) {value_index_expr(field)}",
            )
            rows = lookup(rows, codes, [*keys, field.name])
        return rows

    def sizes(self) -> DataFrame:
        """Return the ``domain_size`` of each group and ``field_name`` that has any values."""
        per_field = self.table.groupBy(
            *quote_identifiers(self.header.keys), "field_name"
        )
        return per_field.agg(expr("count(*) AS domain_size"))

    def largest(self) -> dict[str, int]:
        """Return the maximum domain size across groups for each open-domain field."""
        sizes = {field.name: 0 for field in get_open_domain_fields(self.header)}
        if not sizes:
            return sizes
        max_sizes = self.table.groupBy("field_name").agg(expr("max(value_index) + 1"))
        return sizes | dict(collect_at_most(max_sizes, len(sizes), "open fields"))

    def with_values(self, models: DataFrame) -> DataFrame:
        """Append a ``VALUES`` map of open domains to each model row, for use in its description."""
        if self.table is None:
            return models.selectExpr(
                "*", f"cast(NULL AS map<string, array<string>>) AS {VALUES}"
            )
        keys = quote_identifiers(self.header.keys)
        sorted_values = "sort_array(collect_list(struct(value_index, field_value))).field_value AS known"
        value_lists = (
            self.table.groupBy(*keys, "field_name")
            .agg(expr(sorted_values))
            .groupBy(*keys)
        )
        domain_maps = value_lists.agg(
            expr(f"map_from_entries(collect_list((field_name, known))) {VALUES}")
        )
        return join_one_to_one(models, domain_maps, self.header.keys, "left")
