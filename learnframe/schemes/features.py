"""Encode typed fields as numeric features for learners."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import StructField, StructType

from learnframe.fields import Field, FieldType, Header
from learnframe.functions.sql import add, array, let, literal
from learnframe.kernels.base import OPEN, FeatureLayout
from learnframe.plans.lineage import collect_single_row
from learnframe.plans.moments import stable_mean, stable_sd
from learnframe.plans.projections import with_expensive_columns
from learnframe.schemes.base import SCALAR_FIELD_TYPES
from learnframe.schemes.domains import value_index_expr

MAX_DENSE_WIDTH = 64


@dataclass(frozen=True)
class DisplayMetadata:
    """Metadata for formatting a model: scalar field values, vector sizes, labels and target name."""

    values: Mapping[str, Sequence[str]]
    vectors: Mapping[str, int]
    labels: Sequence[str]
    target: str | None

    def filled(
        self, domains: Mapping[str, Sequence[str]], sizes: Sequence[int]
    ) -> DisplayMetadata:
        """Return a copy populated with one model's open domains and layout sizes."""
        vectors = dict(zip(self.vectors, sizes[len(self.values) :]))
        return DisplayMetadata(
            {**self.values, **domains}, vectors, self.labels, self.target
        )

    def columns(self, one_hot: bool) -> list[str]:
        """Return the feature column names, with one per nominal value if ``one_hot`` is set."""
        names = []
        for name, values in self.values.items():
            names += [f"{name}={value}" for value in values if one_hot] or [name]
        for name, size in self.vectors.items():
            names += [f"{name}[{index}]" for index in range(size)]
        return names


def get_display_metadata(header: Header) -> DisplayMetadata:
    return DisplayMetadata(
        {field.name: field.values for field in header.of_type(*SCALAR_FIELD_TYPES)},
        {field.name: field.size for field in header.of_type(FieldType.VECTOR)},
        header.labels,
        header.target and header.target.name,
    )


def target_value_expr(header: Header) -> str:
    """Build the SQL for the target's numeric value, or its label index if it is nominal."""
    target = header.target
    if target is None:
        return "0D"
    return (
        f"double({target.place_in(target.values)})"
        if target.is_nominal
        else target.number
    )


def indicator_expr(field: Field, code: int) -> str:
    """Build the SQL for an indicator: 1 if the nominal value has domain index ``code``, else 0."""
    if field.domain is None:
        return f"if({value_index_expr(field)} = {code}, 1D, 0D)"
    return f"if({field.column} = {literal(field.values[code])}, 1D, 0D)"


def get_feature_layout(header: Header) -> FeatureLayout:
    """Return the header's feature matrix layout, marking undeclared domains as ``OPEN``."""
    cardinalities = [
        (
            (OPEN if field.domain is None else len(field.values) or 1)
            if field.is_nominal
            else 0
        )
        for field in header.of_type(*SCALAR_FIELD_TYPES)
    ]
    return FeatureLayout(
        tuple(cardinalities),
        tuple(field.size for field in header.of_type(FieldType.VECTOR)),
    )


def feature_struct_expr(header: Header) -> str:
    """Build a predictor struct in :func:`get_feature_layout` order, index-encoding nominal values."""
    values = [
        f"double({value_index_expr(field) if field.is_nominal else field.number})"
        for field in header.of_type(*SCALAR_FIELD_TYPES)
    ]
    values += [_map_entries_expr(field) for field in header.of_type(FieldType.VECTOR)]
    return f"struct({', '.join(f'{value} AS f{k}' for k, value in enumerate(values))})"


def weighted_term_exprs(
    header: Header, weights: str, scaling: str, sizes: str
) -> list[str]:
    """Build each predictor's contribution to a linear score over ``FeatureLayout.design``.

    Predictor weights start at index 1.
    """
    terms = []
    offset_terms = ["1"]
    for k, field in enumerate(
        [*header.of_type(*SCALAR_FIELD_TYPES), *header.of_type(FieldType.VECTOR)]
    ):
        if field.is_nominal:
            terms.append(
                f"get({weights}, {add(offset_terms)} + {value_index_expr(field)})"
            )
        elif field.is_number:
            z_score = (
                f"try_divide({field.number} - {scaling}.means[{k}], {scaling}.sds[{k}])"
            )
            terms.append(f"{weights}[{add(offset_terms)}] * {z_score}")
        else:
            weight = f"if(_entry.key < {sizes}[{k}], {weights}[{add(offset_terms)} + _entry.key], 0D)"
            merge_fn = f"(_sum, _entry) -> _sum + _entry.value * {weight}"
            terms.append(f"aggregate({_map_entries_expr(field)}, 0D, {merge_fn})")
        offset_terms.append("1" if field.is_number else f"{sizes}[{k}]")
    return [f"coalesce({term}, 0D)" for term in terms]


def fit_scaling(
    rows: DataFrame, fields: Sequence[Field]
) -> tuple[int, dict[str, list[float]]]:
    """Return the row count and each field's mean and sample standard deviation (0 if undefined)."""
    mean_sd_exprs = [
        array([stable_mean(field.number), stable_sd(field.number)]) for field in fields
    ]
    count, *mean_sd_pairs = collect_single_row(
        rows.selectExpr("count(*)", *mean_sd_exprs)
    )
    return count, {field.name: pair for field, pair in zip(fields, mean_sd_pairs)}


def standardize_expr(field: Field, scaling: dict[str, list[float]]) -> str:
    """Build the SQL for a field's z-score. Nulls stay null, and a constant field becomes 0."""
    mean, sd = scaling[field.name]
    return f"(({field.number} - {literal(mean)}) / {literal(sd or float('inf'))})"


def with_feature_vector(
    rows: DataFrame,
    name: str,
    header: Header,
    scaling: dict[str, list[float]],
    open_domain_sizes: Mapping[str, int],
) -> DataFrame:
    """Append the features as an MLlib vector laid out like ``FeatureLayout.design``.

    The vector is sparse if there are vector fields or its width exceeds ``MAX_DENSE_WIDTH``.
    """
    width = 0
    dense_values = []
    sparse_entries = []
    for field in header.of_type(*SCALAR_FIELD_TYPES):
        size = open_domain_sizes.get(field.name, len(field.values))
        if field.is_nominal:
            sparse_entries.append(f"struct({width} + {value_index_expr(field)}, 1D)")
            dense_values += [
                indicator_expr(field, code)
                for code in range(min(size, MAX_DENSE_WIDTH))
            ] or ["0D"]
        else:
            value = f"coalesce({standardize_expr(field, scaling)}, 0D)"
            sparse_entries.append(f"struct({width}, {value})")
            dense_values.append(value)
        width += size or 1
    vector_fields = header.of_type(FieldType.VECTOR)
    if not vector_fields and width <= MAX_DENSE_WIDTH:
        return rows.withColumn(name, array_to_vector(expr(array(dense_values))))
    entries_expr = (
        f"cast({array(sparse_entries)} AS array<struct<key: int, value: double>>)"
    )
    with_scalars = with_expensive_columns(rows, {"_scalars": entries_expr})
    return with_scalars.withColumn(
        name, _build_sparse_vector("_scalars", width, vector_fields)
    ).drop("_scalars")


def _build_sparse_vector(
    scalars_col: str, size: int, vectors: Sequence[Field]
) -> Column:
    """Build a sparse vector (type tag 0) via JSON, the only built-in route from plain columns."""
    entry_arrays = [f"filter({scalars_col}, _entry -> _entry.key IS NOT NULL)"]
    for field in vectors:
        shifted_entry = f"struct({size} + _entry.key AS key, _entry.value AS value)"
        entry_arrays.append(
            f"transform({_map_entries_expr(field)}, _entry -> {shifted_entry})"
        )
        size += field.size
    vector_struct = (
        f"struct(0 AS type, {size} AS size, _all.key AS indices, _all.value AS values)"
    )
    sorted_entries = (
        f"array_sort(concat({', '.join(entry_arrays)}), (_a, _b) -> _a.key - _b.key)"
    )
    vector_json = expr(
        f"to_json(struct({let('_all', sorted_entries, vector_struct)} AS vector))"
    )
    return from_json(vector_json, StructType([StructField("vector", VectorUDT())]))[
        "vector"
    ]


def _map_entries_expr(field: Field) -> str:
    return f"coalesce(map_entries({field.column}), array())"
