"""Joins against tables with one row per key, handling any table size and key skew."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from learnframe.functions.sql import (
    add,
    all_not_null,
    to_lossless_json,
    constant,
    column_list_sql,
    quote_identifier,
    quote_identifiers,
)
from learnframe.plans.lineage import materialize, collect_single_row

MAX_HOT_KEYS = 256
MAX_IN_LIST_KEYS = 100
MAX_SALTS = 1024
HOT_KEY_SAMPLE_FRACTION = 0.02
_WORD_BYTES = 8


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Append the columns of the lookup ``table`` to ``rows``, joining on ``keys``.

    Without keys, the table has a single row, which is inlined as a literal. A table whose measured
    size fits the session's broadcast threshold is broadcast. A larger one is shuffled, with the hot
    keys of ``rows`` salted. The table is read more than once, so it should be stored or
    materialized.
    """
    keys = list(keys)
    if not keys:
        return _join_single_row(rows, table, how)
    if fits_broadcast(table):
        joined_df = rows.join(broadcast(table), keys, how)
    elif rows.isStreaming:
        joined_df = rows.join(table, keys, how)
    else:
        joined_df = _salted_join(rows, table, keys, how)
    value_cols = [name for name in table.columns if name not in keys]
    return joined_df.selectExpr(*quote_identifiers([*rows.columns, *value_cols]))


def join_one_to_one(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_keys: bool = False,
) -> DataFrame:
    """Join two tables that each have one row per key, or a single row if there are no keys.

    With ``null_keys``, the join is null-safe: null keys match each other, as in ``groupBy``.
    """
    if not keys:
        return _join_single_row(left, right, how)
    if not null_keys:
        return left.join(right, list(keys), how)
    key_expr = f"struct({column_list_sql(keys)}) AS _key"
    left, right = (side.selectExpr("*", key_expr).drop(*keys) for side in (left, right))
    return left.join(right, "_key", how).selectExpr("_key.*", "*").drop("_key")


def upsert(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all of ``updates_df`` plus the rows of ``existing_df`` whose keys have no update."""
    if not keys:
        return existing_df if updates_df.isEmpty() else updates_df
    updated_keys_df = updates_df.selectExpr(*quote_identifiers(keys)).distinct()
    return updates_df.unionByName(
        existing_df.join(updated_keys_df, list(keys), "left_anti")
    )


def make_key_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a table to the keys in ``keys_df``.

    A small set of single-column string or integer keys becomes an ``IN`` predicate, which can be
    pushed down to the scan to skip other keys. Anything else uses a semi join.
    """
    (first_field, *other_fields), keys = keys_df.schema, keys_df.columns
    if not other_fields and isinstance(first_field.dataType, StringType | IntegralType):
        values = [value for (value,) in keys_df.limit(MAX_IN_LIST_KEYS + 1).collect()]
        if len(values) <= MAX_IN_LIST_KEYS:
            return lambda table: table.where(
                col(quote_identifier(first_field.name)).isin(values)
            )
    return lambda table: table.join(keys_df, keys, "left_semi")


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table's measured size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _broadcast_threshold(table.sparkSession)
    return threshold > 0 and measure_size_bytes(table) <= threshold


def measure_size_bytes(table: DataFrame) -> int:
    """Return the table's in-memory size, computed from its rows rather than from file sizes."""
    row_size_expr = add(
        _size_bytes_expr(quote_identifier(field.name), field.dataType)
        for field in table.schema
    )
    return int(collect_single_row(table.selectExpr(f"sum({row_size_expr})"))[0] or 0)


def _join_single_row(rows: DataFrame, table: DataFrame, how: str) -> DataFrame:
    row = collect_single_row(table.select(to_lossless_json("struct(*)")))
    if row is None and how == "inner":
        rows = rows.where("false")
    joined_df = rows.withColumn("_only_row", constant(row and row[0], table.schema))
    return joined_df.selectExpr(*quote_identifiers(rows.columns), "_only_row.*")


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with hot and null keys salted by input partition ID, so their rows stay distributed.

    The sample only determines which keys to salt; every row takes part in the join.
    """
    num_salts = min(
        MAX_SALTS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    sample_df = rows.selectExpr(*quote_identifiers(keys)).sample(
        HOT_KEY_SAMPLE_FRACTION, seed=1
    )
    key_counts_df = (
        sample_df.groupBy(*quote_identifiers(keys))
        .agg(expr("count(*) AS _hot"))
        .where("_hot > 1")
    )
    hot_keys_df = broadcast(
        materialize(key_counts_df.orderBy(desc("_hot")).limit(MAX_HOT_KEYS))
    )
    is_unsalted = f"_hot IS NULL AND {all_not_null(quote_identifiers(keys))}"
    left = rows.join(hot_keys_df, keys, "left").selectExpr(
        "*", f"if({is_unsalted}, 0, spark_partition_id() % {num_salts}) AS _salt"
    )
    right = table.join(hot_keys_df, keys, "left").selectExpr(
        "*", f"explode(sequence(0, if(_hot IS NULL, 0, {num_salts - 1}))) AS _salt"
    )
    right = right.drop("_hot").hint("merge")
    return left.drop("_hot").join(right, [*keys, "_salt"], how).drop("_salt")


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _size_bytes_expr(value_expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        payload_size = f"octet_length({value_expr})"
    elif isinstance(data_type, ArrayType):
        element_size = _size_bytes_expr("_item", data_type.elementType)
        payload_size = (
            f"aggregate({value_expr}, 0D, (_bytes, _item) -> _bytes + {element_size})"
        )
    elif isinstance(data_type, MapType):
        keys_size = _size_bytes_expr(
            f"map_keys({value_expr})", ArrayType(data_type.keyType)
        )
        values_size = _size_bytes_expr(
            f"map_values({value_expr})", ArrayType(data_type.valueType)
        )
        payload_size = f"{keys_size} + {values_size}"
    elif isinstance(data_type, StructType):
        payload_size = add(
            _size_bytes_expr(f"{value_expr}.{quote_identifier(f.name)}", f.dataType)
            for f in data_type
        )
    else:
        return str(_WORD_BYTES)
    return f"({_WORD_BYTES} + coalesce({payload_size}, 0))"
