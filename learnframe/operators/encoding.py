"""Numeric encoding of rows according to a fixed header."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from learnframe.errors import ModelError
from learnframe.fields import FieldType, Header
from learnframe.functions.sql import (
    alias_expressions,
    literal,
    quote_identifier,
    quote_identifiers,
)
from learnframe.functions.time import to_millis
from learnframe.operators.profiling import discover_domains
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import materialize
from learnframe.sources.snapshots import SnapshotStore


@dataclass(frozen=True)
class Encoder:
    """Encodes rows using a header, with undeclared nominal domains inferred from training data."""

    header: Header
    domains: DataFrame | None = None

    @classmethod
    def learn(cls, df: DataFrame, header: Header) -> Encoder:
        undeclared_names = [
            field.name
            for field in header.fields
            if field.is_nominal and field.domain is None
        ]
        if not undeclared_names:
            return cls(header)
        return cls(
            header, materialize(discover_domains(header.typed(df), undeclared_names))
        )

    def encode(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Encode numbers as doubles, dates as ``<name>_ms`` and nominal values as ``<name>_index``.

        Values that are missing, of the wrong type, non-finite or outside the domain become null.
        """
        df = self.header.keyed_by().typed(df, keep)
        encoded_exprs = {}
        for field in self.header.fields:
            index_col = f"{field.name}_index"
            if field.type is FieldType.DATE:
                encoded_exprs[f"{field.name}_ms"] = to_millis(field.column)
            elif not field.is_nominal:
                encoded_exprs[field.name] = field.column
            elif field.domain is not None:
                encoded_exprs[index_col] = f"bigint({field.place_in(field.domain)})"
            else:
                value_index_df = self.domains.where(
                    f"field_name = {literal(field.name)}"
                ).selectExpr(
                    *alias_expressions(
                        {field.name: "field_value", index_col: "value_index"}
                    )
                )
                df = lookup(df, value_index_df, [field.name])
                encoded_exprs[index_col] = quote_identifier(index_col)
        return df.selectExpr(
            *quote_identifiers(keep), *alias_expressions(encoded_exprs)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        SnapshotStore(spark, folder).publish(
            {"header": self.header.to_dict(), "domains": self.domains}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Encoder:
        snapshot = SnapshotStore(spark, folder).latest()
        if not snapshot or "domains" not in snapshot:
            raise ModelError(f"{folder} holds no encoder")
        return cls(Header.from_dict(snapshot["header"]), snapshot["domains"])
