"""Prefix scans over ordered groups, with each slice initialized from a carried-over summary."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from learnframe.functions.sql import (
    alias_expressions,
    column_list_sql,
    quote_identifiers,
)
from learnframe.plans.ordering import SLICE, TASK, RangeSlices

Kernel = Callable[[Iterator[pa.RecordBatch], Sequence[str]], Iterator[pa.RecordBatch]]


def scan_slices(
    slices: RangeSlices,
    passthrough_cols: Sequence[str],
    input_exprs: Mapping[str, str],
    initial_state_dfs: Sequence[DataFrame],
    kernel: Kernel,
    output_schema: str,
) -> DataFrame:
    """Run a kernel over ``input_exprs`` in order; return ``passthrough_cols`` and its outputs.

    The kernel receives the names of the key columns that identify a slice. If one of
    ``initial_state_dfs`` has ``_cells`` (n, mean, scatter) for a slice's group keys and ``SLICE``,
    the slice begins with an extra row that holds those values flattened into ``_start``.
    """
    key_aliases = {
        f"_key{k}": name
        for k, name in enumerate(quote_identifiers([*slices.by, SLICE]))
    }
    input_df = slices.rows.selectExpr(
        *alias_expressions(key_aliases),
        slices.task,
        *quote_identifiers(slices.order),
        f"struct({column_list_sql(passthrough_cols)}) AS _carried",
        *alias_expressions(input_exprs),
        "cast(NULL AS array<double>) AS _start",
    )
    for state_df in initial_state_dfs:
        flat_state_expr = "flatten(transform(_cells, _c -> array(_c.n, _c.mean, _c.scatter))) AS _start"
        initial_rows_df = state_df.selectExpr(
            *alias_expressions(key_aliases), slices.task, flat_state_expr
        )
        input_df = input_df.unionByName(initial_rows_df, allowMissingColumns=True)
    schema = StructType(
        [input_df.schema["_carried"], *StructType.fromDDL(output_schema)]
    ).toNullable()
    return (
        input_df.repartitionById(slices.tasks, TASK)
        .sortWithinPartitions(*key_aliases, *quote_identifiers(slices.order))
        .mapInArrow(lambda batches: kernel(batches, list(key_aliases)), schema)
        .selectExpr("_carried.*", *schema.names[1:])
    )
