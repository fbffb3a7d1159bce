"""Shared handling of ids, text and output columns for corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from learnframe.errors import InputError
from learnframe.functions.sql import quote_identifier, quote_identifiers
from learnframe.plans.lineage import collect_single_row, parallelism, spread


def deduplicate_by_id(df: DataFrame, id_column: str, order_column: str) -> DataFrame:
    """Return one row per non-null integer id.

    Among duplicates, the row with the greatest ``order_column`` value is kept. The initial
    uniqueness check scans only the id column.
    """
    quoted_id = quote_identifier(id_column)
    if not isinstance(df.selectExpr(quoted_id).schema[0].dataType, IntegralType):
        raise InputError(f"the id column {id_column!r} must hold integers")
    non_null_df = df.where(f"{quoted_id} IS NOT NULL")
    if collect_single_row(
        non_null_df.selectExpr(f"count(*) = count(DISTINCT {quoted_id})")
    )[0]:
        return non_null_df
    keyed_df = non_null_df.selectExpr(f"{quoted_id} AS id", "struct(*) AS row")
    max_row = expr(
        f"max_by(row, struct(row.{quote_identifier(order_column)}, to_json(row))) AS row"
    )
    return keyed_df.groupBy("id").agg(max_row).select("row.*")


def texts_by_id(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return ``id`` and ``text`` after :func:`deduplicate_by_id`, partitioned to use all cores.

    Null texts become empty strings.
    """
    projected_df = docs.selectExpr(
        f"{quote_identifier(id_column)} AS id",
        f"{quote_identifier(text_column)} AS text",
    )
    deduplicated_df = deduplicate_by_id(projected_df, "id", "text")
    return spread(
        deduplicated_df.selectExpr("bigint(id) AS id", "coalesce(text, '') AS text")
    )


def bytes_by_id(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return the output of :func:`texts_by_id` with ``text`` encoded as UTF-8 bytes."""
    return texts_by_id(docs, id_column, text_column).selectExpr(
        "id", "binary(text) AS text"
    )


def passthrough_columns(df: DataFrame, added_columns: Iterable[str]) -> list[str]:
    """Return the quoted column names not replaced by ``added_columns``, ignoring case."""
    added_names = {name.lower() for name in added_columns}
    return quote_identifiers(
        name for name in df.columns if name.lower() not in added_names
    )


def choose_partition_count(df: DataFrame, min_partitions: int = 0) -> int:
    """Return the largest of ``min_partitions``, the shuffle partition count and the parallelism."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(min_partitions, shuffle_partitions, parallelism(df))
