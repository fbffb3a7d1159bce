"""Helpers for identifiers, literals and null handling in Spark SQL strings."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit, to_json
from pyspark.sql.types import DataType

# By default, Spark writes JSON timestamps with only millisecond precision.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def quote_identifier(name: str) -> str:
    """Quote a column name so that it can contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def column_list_sql(names: Iterable[str]) -> str:
    """Return the quoted column names as a comma-separated list."""
    return ", ".join(quote_identifiers(names))


def literal(value: object) -> str:
    """Render a number, string, boolean, ``None`` or nested list of these as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool | int):
        return str(value)
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, str):
        # Spark applies variable substitution to an unescaped "${...}", even inside quotes.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    return array(literal(item) for item in value)


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def string_array(values: Iterable[str]) -> str:
    """Return an array of string literals that keeps its type even when empty."""
    return f"cast({literal(values)} AS array<string>)"


def add(terms: Iterable[str]) -> str:
    """Sum the terms as a balanced tree to limit the expression depth of long sums."""
    terms = list(terms)
    if len(terms) < 2:
        return f"({terms[0]})" if terms else "0D"
    mid = len(terms) // 2
    return f"({add(terms[:mid])} + {add(terms[mid:])})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body`` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def all_not_null(exprs: Iterable[str]) -> str:
    return " AND ".join(f"{expr} IS NOT NULL" for expr in exprs) or "true"


def any_not_null(exprs: Iterable[str]) -> str:
    return "(" + (" OR ".join(f"{expr} IS NOT NULL" for expr in exprs) or "false") + ")"


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"if(abs({expr}) < double('inf'), {expr}, NULL)"


def null_if_empty(expr: str) -> str:
    return f"if({expr} = '', NULL, {expr})"


def over(
    partition_by: Iterable[str], order_by: Iterable[str] = (), frame: str = ""
) -> str:
    """Build a window clause that partitions by column names and orders by expressions."""
    partition_by = column_list_sql(partition_by)
    order_by = ", ".join(order_by)
    clauses = [
        partition_by and f"PARTITION BY {partition_by}",
        order_by and f"ORDER BY {order_by}",
        frame,
    ]
    return f"OVER ({' '.join(filter(None, clauses))})"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Alias each expression with its key, for use in ``selectExpr``."""
    return [
        f"{expression} AS {quote_identifier(name)}"
        for name, expression in expressions.items()
    ]


def columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert each expression to a ``Column`` aliased with its key, for use in ``agg``."""
    return [F.expr(expression) for expression in alias_expressions(expressions)]


def to_lossless_json(value: str) -> Column:
    """Serialize a struct, array or map to JSON that round-trips through :func:`constant`."""
    return to_json(F.expr(value), LOSSLESS_JSON_OPTIONS)


def constant(json_text: str | None, data_type: DataType) -> Column:
    """Parse JSON into a nested value of any size that the optimizer folds into a single literal."""
    return from_json(lit(json_text).cast("string"), data_type, LOSSLESS_JSON_OPTIONS)


def map_lookup(key: str, mapping: Mapping[str, object]) -> str:
    """Look up a string key in a small mapping, returning null if it is absent."""
    if not mapping:
        return "NULL"
    return f"map_from_arrays({literal(mapping.keys())}, {literal(mapping.values())})[{key}]"
