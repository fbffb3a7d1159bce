"""What a model sees of a table: typed fields, their legal values and the class."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from enum import StrEnum
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from learnframe.errors import SettingsError
from learnframe.functions.sql import (
    aliased,
    finite,
    literal,
    non_empty,
    quote,
    quoted,
    texts,
)
from learnframe.functions.time import from_micros, to_micros, to_millis

log = logging.getLogger(__name__)

# The column that tells typed training rows apart, and orders them where order matters.
ROW = "_row"


class FieldType(StrEnum):
    """A nominal field takes one of a set of values, whereas a string field is free text."""

    NUMERIC = "numeric"
    NOMINAL = "nominal"
    DATE = "date"
    STRING = "string"
    VECTOR = "vector"


class Kind(StrEnum):
    """What a model gives: a label, a number, a cluster or association rules."""

    CLASSIFIER = "classifier"
    REGRESSOR = "regressor"
    CLUSTERER = "clusterer"
    ASSOCIATOR = "associator"


SUITABLE_COLUMNS = {
    FieldType.NUMERIC: (NumericType, BooleanType),
    FieldType.NOMINAL: (StringType,),
    FieldType.DATE: (TimestampNTZType, TimestampType, DateType),
    FieldType.STRING: (StringType,),
    FieldType.VECTOR: (MapType, ArrayType),
}
_TYPED_AS = {
    FieldType.NUMERIC: "double",
    FieldType.NOMINAL: "string",
    FieldType.DATE: "timestamp_ntz",
    FieldType.STRING: "string",
    FieldType.VECTOR: "map<int, double>",
}


@dataclass(frozen=True)
class Field:
    """A column as a model reads it.

    ``domain`` lists a nominal field's legal values in order; ``None`` leaves them to the data.
    ``size`` is the length of a vector field, which is read from an array or from a map of position
    to value. Its missing entries are 0.
    """

    name: str
    type: FieldType = FieldType.NUMERIC
    domain: tuple[str, ...] | None = None
    size: int = 0

    def __post_init__(self) -> None:
        if self.type not in tuple(FieldType):
            raise SettingsError(
                f"field {self.name!r} has the unknown model type {self.type!r}"
            )
        object.__setattr__(self, "type", FieldType(self.type))
        if self.domain is not None:
            object.__setattr__(self, "domain", tuple(self.domain))

    @property
    def column(self) -> str:
        return quote(self.name)

    @property
    def is_nominal(self) -> bool:
        return self.type is FieldType.NOMINAL

    @property
    def is_number(self) -> bool:
        """Whether learners treat the field as a quantity."""
        return self.type in (FieldType.NUMERIC, FieldType.DATE)

    @property
    def values(self) -> tuple[str, ...]:
        """The domain without repeats."""
        return tuple(dict.fromkeys(self.domain or ()))

    @property
    def number(self) -> str:
        """The typed column as a double; a date counts milliseconds since 1970."""
        return (
            f"double({to_millis(self.column)})"
            if self.type is FieldType.DATE
            else self.column
        )

    def place_in(self, values: Sequence[str]) -> str:
        """The first place of the typed value among ``values``, from 0; null if it is not there."""
        return f"nullif(int(array_position({texts(values)}, {self.column})) - 1, -1)"

    def suits(self, schema: StructType) -> bool:
        """Whether there is a column of exactly this name and of a fitting type."""
        return self.name in schema.names and isinstance(
            schema[self.name].dataType, SUITABLE_COLUMNS[self.type]
        )

    def typed(self, schema: StructType) -> str:
        """The value, or null if it is absent, wrongly typed, not finite, empty or not legal."""
        if not self.suits(schema):
            return f"cast(NULL AS {_TYPED_AS[self.type]})"
        source = schema[self.name]
        if self.type is FieldType.NUMERIC:
            return f"double({known_value(source)})"
        if self.type is FieldType.DATE:
            return from_micros(to_micros(self.column, source.dataType))
        if self.type is FieldType.VECTOR:
            return self._sparse(source.dataType)
        if self.is_nominal and self.domain is not None:
            legal = (
                ", ".join(literal(value) for value in self.values if value) or "NULL"
            )
            return f"if({self.column} IN ({legal}), {self.column}, NULL)"
        return known_value(source)

    def _sparse(self, data_type: DataType) -> str:
        entries = self.column
        if isinstance(data_type, ArrayType):
            entries = (
                f"map_from_entries(transform({entries}, (_v, _at) -> struct(_at, _v)))"
            )
        is_usable = f"_at BETWEEN 0 AND {self.size - 1} AND {finite('_v')} != 0"
        return (
            f"map_filter(cast({entries} AS map<int, double>), (_at, _v) -> {is_usable})"
        )


def numeric(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name) for name in names)


def nominal(name: str, domain: Iterable[str] | None = None) -> Field:
    return Field(name, FieldType.NOMINAL, domain)


@dataclass(frozen=True)
class Header:
    """The fields of a model: predictors in order and the class (``target``), if it has one.

    ``keys`` name the columns that choose among a family of models, such as a stratum.
    """

    predictors: tuple[Field, ...]
    target: Field | None = None
    keys: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "predictors", tuple(self.predictors))
        object.__setattr__(self, "keys", tuple(self.keys))
        if len({name.lower() for name in self.names}) < len(self.names):
            raise SettingsError(f"a field is declared twice among {self.names}")

    @property
    def fields(self) -> tuple[Field, ...]:
        return self.predictors + ((self.target,) if self.target else ())

    @property
    def names(self) -> list[str]:
        return [*self.keys, *(field.name for field in self.fields)]

    @property
    def labels(self) -> tuple[str, ...]:
        return self.target.values if self.target else ()

    @property
    def has_nominal_class(self) -> bool:
        return self.target is not None and self.target.is_nominal

    def of_type(self, *types: FieldType) -> list[Field]:
        return [field for field in self.predictors if field.type in types]

    def keyed_by(self, *keys: str) -> Header:
        """The header of one model per value of ``keys``, which are then no predictors."""
        return Header(self.without(keys).predictors, self.target, keys)

    def without(self, names: Iterable[str]) -> Header:
        dropped = set(names)
        return replace(
            self, predictors=[f for f in self.predictors if f.name not in dropped]
        )

    def with_changed(self, fields: Iterable[Field]) -> Header:
        """The header with these fields in the places of their namesakes."""
        changed = {field.name: field for field in fields}
        target = self.target and changed.get(self.target.name, self.target)
        return Header(
            [changed.get(f.name, f) for f in self.predictors], target, self.keys
        )

    def typed(self, rows: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
        """The ``keep`` columns as they are, then the keys and fields with null for missing."""
        schema = rows.schema
        values = {key: known_value(schema[key]) for key in self.keys}
        values |= {field.name: field.typed(schema) for field in self.fields}
        kept = [name for name in keep if name not in values]
        return rows.selectExpr(*quoted(kept), *aliased(values))

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_dict(cls, content: Mapping[str, Any]) -> Header:
        target = content.get("target")
        predictors = [Field(**field) for field in content["predictors"]]
        return cls(predictors, target and Field(**target), content.get("keys", ()))

    @classmethod
    def of(
        cls,
        fields: Iterable[Field],
        class_field: str | None = None,
        stratum: str | None = None,
    ) -> Header:
        """Arrange declared fields. By default the class is the last one that is no stratum."""
        fields = [field for field in fields if field.name != stratum]
        candidates = [field for field in fields if class_field in (None, field.name)]
        if not candidates:
            raise SettingsError(
                f"the class {class_field!r} is not among the declared fields"
            )
        target = candidates[-1]
        predictors = [field for field in fields if field is not target]
        return cls(predictors, target, (stratum,) if stratum else ())


def known_value(source: StructField) -> str:
    """A column in its own type, with null for NaN, infinity and the empty text."""
    column = quote(source.name)
    if isinstance(source.dataType, DoubleType | FloatType):
        return finite(column)
    return non_empty(column) if isinstance(source.dataType, StringType) else column


def infer_fields(schema: StructType) -> list[Field]:
    """A field for every column that can be modelled. The others are reported and left out.

    A text column whose MLlib metadata lists its values has those as its domain.
    """
    fields = []
    for source in schema:
        defaults = (FieldType.NUMERIC, FieldType.NOMINAL, FieldType.DATE)
        fitting = [
            kind
            for kind in defaults
            if isinstance(source.dataType, SUITABLE_COLUMNS[kind])
        ]
        if fitting:
            declared = source.metadata.get("ml_attr", {}).get("vals")
            is_text = fitting[0] is FieldType.NOMINAL
            fields.append(Field(source.name, fitting[0], declared if is_text else None))
        else:
            log.warning("column %s cannot be modelled", source.simpleString())
    return fields
