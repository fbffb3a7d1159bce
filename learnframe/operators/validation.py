"""Validate input schemas against a header without reading any rows."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from learnframe.errors import InputError
from learnframe.fields import Field, Header

log = logging.getLogger(__name__)

MATCHED = "ok"
NO_MATCH = "no match"
TYPE_MISMATCH = "type mismatch"


def match_status(field: Field, schema: StructType) -> str:
    """Return the field's match status, based on exact name and compatible type, never position."""
    if field.suits(schema):
        return MATCHED
    return TYPE_MISMATCH if field.name in schema.names else NO_MATCH


def require_columns(
    df: DataFrame, names: Iterable[str], input_name: str = "the input"
) -> None:
    existing_cols = set(df.columns)
    missing_cols = [name for name in names if name not in existing_cols]
    if missing_cols:
        raise InputError(f"{input_name} lacks the fields {missing_cols}")


def require_fields(
    df: DataFrame, fields: Iterable[Field], input_name: str = "the input"
) -> None:
    """Raise ``InputError`` if any field is missing or has an incompatible type."""
    for field in fields:
        require_columns(df, [field.name], input_name)
        if not field.suits(df.schema):
            actual_type = df.schema[field.name].dataType.simpleString()
            raise InputError(
                f"{field.name!r} must be {field.type}, but is {actual_type} in {input_name}"
            )


def require_distinct_labels(target: Field) -> None:
    """Reject labels that differ only by case, as they would collide as output column names."""
    if len({label.lower() for label in target.values}) < len(target.values):
        raise InputError(
            f"some labels of {target.name!r} differ only by case: {target.values}"
        )


def warn_about_unmatched(
    df: DataFrame, header: Header, input_name: str = "the input"
) -> None:
    statuses = {
        field.name: match_status(field, df.schema) for field in header.predictors
    }
    unmatched = {name: status for name, status in statuses.items() if status != MATCHED}
    if unmatched:
        log.warning("fields read as missing from %s: %s", input_name, unmatched)


def check_training_input(
    df: DataFrame, header: Header, input_name: str = "the training input"
) -> None:
    """Require the class, the keys and at least half of the declared fields (rounded down)."""
    require_fields(df, [header.target] if header.target else [], input_name)
    require_columns(df, header.keys, input_name)
    present_count = len(set(header.names) & set(df.columns))
    if present_count < len(header.names) // 2:
        raise InputError(
            f"{input_name} has only {present_count} of the {len(header.names)} declared fields"
        )
    warn_about_unmatched(df, header, input_name)


def check_test_input(test_df: DataFrame, train_df: DataFrame, header: Header) -> None:
    """Run the training input checks and require shared fields to have the same type in both inputs."""
    check_training_input(test_df, header, "the test input")
    shared_cols = set(test_df.columns) & set(train_df.columns)
    mismatched_cols = [
        name
        for name in header.names
        if name in shared_cols
        and test_df.schema[name].dataType != train_df.schema[name].dataType
    ]
    if mismatched_cols:
        raise InputError(
            f"the fields {mismatched_cols} differ in type between training and test input"
        )
