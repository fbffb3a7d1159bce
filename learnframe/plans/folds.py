"""Share training rows across cross-validation folds without duplicating them per fold.

Each row lists the folds that train on it in ``TRAINING_FOLDS``: initially all but its own. A row is
split only when a preprocessing step treats it differently in some of those folds. Counts are
aggregated once per value, and only the aggregates are replicated per fold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from learnframe.functions.arrays import index_range
from learnframe.functions.sql import array, columns, quote_identifier, quote_identifiers

FOLD = "_fold"
TRAINING_FOLDS = "_serves"


def with_training_folds(df: DataFrame, num_folds: int) -> DataFrame:
    if TRAINING_FOLDS in df.columns:
        return df
    return df.withColumn(
        TRAINING_FOLDS, F.expr(f"array_remove({index_range(num_folds)}, {FOLD})")
    )


def explode_training_folds(
    df: DataFrame, num_folds: int, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one copy per training fold, with ``FOLD`` set to that fold.

    If the copies will be aggregated by ``group_keys``, the rows are shuffled before the explode.
    """
    keys = quote_identifiers(without_fold(group_keys))
    folds_df = with_training_folds(df.repartition(*keys) if keys else df, num_folds)
    return folds_df.withColumn(FOLD, explode(TRAINING_FOLDS)).drop(TRAINING_FOLDS)


def without_fold(keys: Sequence[str]) -> list[str]:
    return [key for key in keys if key != FOLD]


def sums_per_fold(
    df: DataFrame, by: Sequence[str], sums: Mapping[str, str], num_folds: int
) -> DataFrame:
    """Compute ``sums`` for each key and each ``FOLD`` that trains on any of the key's rows."""
    keys = quote_identifiers(by)
    partial_aggs = {name: f"sum({expr})" for name, expr in sums.items()}
    partial_sums_df = df.groupBy(*keys, TRAINING_FOLDS).agg(*columns(partial_aggs))
    final_aggs = {name: f"sum({quote_identifier(name)})" for name in sums}
    return (
        explode_training_folds(partial_sums_df, num_folds, by)
        .groupBy(*keys, FOLD)
        .agg(*columns(final_aggs))
    )


def replace_in_folds(
    df: DataFrame, col_name: str, value_expr: str, folds_expr: str
) -> DataFrame:
    """Replace a column with ``value_expr`` for the folds in the nullable array ``folds_expr``."""
    target_folds = f"coalesce({folds_expr}, array())"
    versions_expr = array(
        f"struct({expr} AS value, array_{operation}({TRAINING_FOLDS}, {target_folds}) AS serves)"
        for expr, operation in (
            (quote_identifier(col_name), "except"),
            (value_expr, "intersect"),
        )
    )
    exploded_df = df.selectExpr("*", f"explode({versions_expr}) AS _version")
    replacements = {
        col_name: col("_version.value"),
        TRAINING_FOLDS: col("_version.serves"),
    }
    return (
        exploded_df.where("size(_version.serves) > 0")
        .withColumns(replacements)
        .drop("_version")
    )
