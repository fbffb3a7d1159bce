"""Preprocessing filters that are fitted on training data and then applied to any data.

A filter operates on typed rows (see ``Header.typed``) and passes other columns through unchanged.
If the header has keys, the filter is fitted separately for each group.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    struct,
    when,
    xxhash64,
)

from learnframe.errors import SettingsError
from learnframe.fields import ROW_KEY, Field, FieldType, Header
from learnframe.functions.sql import columns, literal, quote_identifiers, string_array
from learnframe.operators.profiling import (
    distinct_counts,
    distinct_counts_up_to_two,
    value_counts,
    value_counts_per_fold,
)
from learnframe.operators.sampling import repeat_rows, resample_counts
from learnframe.operators.text import (
    as_vectors,
    choose_terms,
    count_terms,
    learn_vocabulary,
)
from learnframe.plans.folds import (
    FOLD,
    TRAINING_FOLDS,
    explode_training_folds,
    replace_in_folds,
    sums_per_fold,
    without_fold,
)
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import (
    materialize,
    materialize_per_group,
    collect_single_row,
)
from learnframe.registry import Configurable, Registry

FilterState = dict[str, Any]


@dataclass(frozen=True)
class Filter(Configurable, ABC):
    """A preprocessing step. Register a subclass with ``FILTERS`` to use it by name in settings."""

    @abstractmethod
    def fit(self, df: DataFrame, header: Header) -> FilterState:
        """Fit the filter and return its state as plain values and DataFrames."""

    @abstractmethod
    def apply(self, state: FilterState, df: DataFrame, header: Header) -> DataFrame:
        """Transform ``df``, producing one output row per input row."""

    def apply_to_training(
        self, state: FilterState, df: DataFrame, header: Header
    ) -> DataFrame:
        """Transform training data. Unlike :meth:`apply`, this may add or drop rows."""
        return self.apply(state, df, header)

    def header_after(self, state: FilterState, header: Header) -> Header:
        """Return the header of the transformed data."""
        return header

    def learn(self, df: DataFrame, header: Header) -> tuple[FilterState, DataFrame]:
        """Run :meth:`fit` and :meth:`apply_to_training` on the same data."""
        state = self.fit(df, header)
        return state, self.apply_to_training(state, df, header)

    def learn_folds(
        self, df: DataFrame, header: Header, num_folds: int
    ) -> tuple[FilterState, DataFrame]:
        """Run :meth:`learn` on rows from ``plans.folds``, by default replicating them per fold."""
        state, transformed_df = self.learn(
            explode_training_folds(df, num_folds), header
        )
        return state, transformed_df.withColumn(TRAINING_FOLDS, array(FOLD))


FILTERS: Registry[Filter] = Registry("filter")


@FILTERS.register
@dataclass(frozen=True)
class Resample(Filter):
    """Resample the training data, optionally balancing classes. Other data is unchanged."""

    name = "resample"
    percent: float = 100
    balance: float = 0
    replace: bool = True
    seed: int = 1

    def fit(self, df: DataFrame, header: Header) -> FilterState:
        if self.balance and not header.has_nominal_class:
            raise SettingsError("only a nominal class can be balanced")
        return {}

    def apply(self, state: FilterState, df: DataFrame, header: Header) -> DataFrame:
        return df

    def apply_to_training(
        self, state: FilterState, df: DataFrame, header: Header
    ) -> DataFrame:
        class_field = header.target.name if header.has_nominal_class else None
        sample_counts_df = resample_counts(
            df, ROW_KEY, class_field=class_field, by=header.keys, **self.options
        )
        sampled_df = repeat_rows(materialize(sample_counts_df))
        return sampled_df.withColumn(ROW_KEY, xxhash64(ROW_KEY, "copy_no")).drop(
            "copy_no"
        )


@FILTERS.register
@dataclass(frozen=True)
class RemoveUseless(Filter):
    """Drop constant predictors and nominal predictors whose values are nearly all distinct.

    A field that is uninformative in only some groups stays in the header and is set to null in
    those groups. The fitted ``report`` caps the distinct count of non-nominal fields at two,
    unless ``count_all`` is set.
    """

    name = "remove_useless"
    max_distinct_percent: float = 99
    count_all: bool = False

    def fit(self, df: DataFrame, header: Header) -> FilterState:
        names = [field.name for field in header.predictors]
        nominal_names = [field.name for field in header.of_type(FieldType.NOMINAL)]
        exact_count_names = names if self.count_all else nominal_names
        count_strategies = [
            (distinct_counts, exact_count_names),
            (
                distinct_counts_up_to_two,
                [name for name in names if name not in exact_count_names],
            ),
        ]
        count_dfs = [
            count_fn(df, cols, header.keys)
            for count_fn, cols in count_strategies
            if cols
        ]
        return self._judged(count_dfs, header)

    def learn_folds(
        self, df: DataFrame, header: Header, num_folds: int
    ) -> tuple[FilterState, DataFrame]:
        if self.count_all:
            return super().learn_folds(df, header, num_folds)
        keys, count_dfs = without_fold(header.keys), []
        if names := [field.name for field in header.predictors if field.is_nominal]:
            value_counts_df = value_counts_per_fold(df, names, keys, num_folds)
            agg_cols = columns({"known": "sum(n)", "distinct_values": "count(*)"})
            count_dfs.append(
                value_counts_df.groupBy(
                    *quote_identifiers(header.keys), "field_name"
                ).agg(*agg_cols)
            )
        if names := [field.name for field in header.predictors if not field.is_nominal]:
            count_dfs.append(
                distinct_counts_up_to_two(df, names, header.keys, num_folds)
            )
        state = self._judged(count_dfs, header)
        df = df.drop(*state["dropped"])
        uninformative_df = state["report"].where("verdict != 'kept' AND known > 0")
        for (name,) in sorted(
            uninformative_df.select("field_name").distinct().collect()
        ):
            if name not in state["dropped"]:
                grouped = uninformative_df.where(
                    f"field_name = {literal(name)}"
                ).groupBy(*quote_identifiers(keys))
                masked_folds_df = materialize(
                    grouped.agg(collect_list(FOLD).alias("_useless"))
                )
                df = replace_in_folds(
                    lookup(df, masked_folds_df, keys), name, "NULL", "_useless"
                )
                df = df.drop("_useless")
        return state, df

    def apply(self, state: FilterState, df: DataFrame, header: Header) -> DataFrame:
        df = df.drop(*state["dropped"])
        if not header.keys:
            return df
        retained_fields_col = F.expr(
            "collect_list(if(verdict = 'kept', field_name, NULL)) AS _useful"
        )
        retained_fields_df = materialize(
            state["report"]
            .groupBy(*quote_identifiers(header.keys))
            .agg(retained_fields_col)
        )
        masked_cols = {
            field.name: when(array_contains("_useful", field.name), col(field.column))
            for field in self.header_after(state, header).predictors
        }
        return (
            lookup(df, retained_fields_df, header.keys)
            .withColumns(masked_cols)
            .drop("_useful")
        )

    def header_after(self, state: FilterState, header: Header) -> Header:
        return header.without(state["dropped"])

    def _judged(self, count_dfs: Sequence[DataFrame], header: Header) -> FilterState:
        names = [field.name for field in header.predictors]
        nominal_names = [field.name for field in header.of_type(FieldType.NOMINAL)]
        verdict_expr = f"""CASE WHEN distinct_values < 2 THEN 'constant'
            WHEN array_contains({string_array(nominal_names)}, field_name)
                AND 100 * distinct_values > {self.max_distinct_percent}BD * known THEN 'too varied'
            ELSE 'kept' END AS verdict"""
        report_df = materialize(
            reduce(DataFrame.unionByName, count_dfs).selectExpr("*", verdict_expr)
        )
        retained_rows = (
            report_df.where("verdict = 'kept'")
            .select("field_name")
            .distinct()
            .collect()
        )
        return {
            "report": report_df,
            "dropped": sorted(set(names) - {row[0] for row in retained_rows}),
        }


@FILTERS.register
@dataclass(frozen=True)
class RemoveFields(Filter):
    """Drop the named predictors."""

    name = "remove_fields"
    fields: Sequence[str] = ()

    def fit(self, df: DataFrame, header: Header) -> FilterState:
        return {
            "dropped": [
                field.name for field in _chosen(header, self.fields, *FieldType)
            ]
        }

    def learn_folds(
        self, df: DataFrame, header: Header, num_folds: int
    ) -> tuple[FilterState, DataFrame]:
        return self.learn(df, header)

    def apply(self, state: FilterState, df: DataFrame, header: Header) -> DataFrame:
        return df.drop(*state["dropped"])

    def header_after(self, state: FilterState, header: Header) -> Header:
        return header.without(state["dropped"])


@FILTERS.register
@dataclass(frozen=True)
class MergeInfrequent(Filter):
    """Merge rare nominal values into one category. Values unseen in training become null."""

    name = "merge_infrequent"
    fields: Sequence[str] | None = None
    min_rows: int = 2
    merged_value: str = "_other_"

    def fit(self, df: DataFrame, header: Header) -> FilterState:
        names = [
            field.name for field in _chosen(header, self.fields, FieldType.NOMINAL)
        ]
        return {"counts": materialize(value_counts(df, names, header.keys))}

    def learn_folds(
        self, df: DataFrame, header: Header, num_folds: int
    ) -> tuple[FilterState, DataFrame]:
        fields = _chosen(header, self.fields, FieldType.NOMINAL)
        keys = without_fold(header.keys)
        counts_df = materialize(
            value_counts_per_fold(df, [f.name for f in fields], keys, num_folds)
        )
        for field in fields:
            rare_values_df = counts_df.where(
                f"field_name = {literal(field.name)} AND n < {self.min_rows}"
            )
            rare_folds = rare_values_df.groupBy(
                *quote_identifiers(keys), col("field_value").alias(field.name)
            )
            rare_folds = materialize(rare_folds.agg(collect_list(FOLD).alias("_rare")))
            df = lookup(df, rare_folds, [*keys, field.name])
            df = replace_in_folds(df, field.name, literal(self.merged_value), "_rare")
            df = df.drop("_rare")
        return {"counts": counts_df}, df

    def apply(self, state: FilterState, df: DataFrame, header: Header) -> DataFrame:
        for field in _chosen(header, self.fields, FieldType.NOMINAL):
            merged_expr = f"""CASE WHEN _seen >= {self.min_rows} THEN {field.column}
                WHEN _seen > 0 THEN {literal(self.merged_value)} END"""
            with_counts_df = _with_training_count(df, state["counts"], field, header)
            df = with_counts_df.withColumn(field.name, F.expr(merged_expr)).drop(
                "_seen"
            )
        return df

    def header_after(self, state: FilterState, header: Header) -> Header:
        return header.with_changed(
            replace(field, domain=(*field.domain, self.merged_value))
            for field in _chosen(header, self.fields, FieldType.NOMINAL)
            if field.domain is not None
        )


@FILTERS.register
@dataclass(frozen=True)
class ImputeMissing(Filter):
    """Impute null numbers with the training mean, and null or unseen categories with the mode."""

    name = "impute_missing"
    fields: Sequence[str] | None = None

    def fit(self, df: DataFrame, header: Header) -> FilterState:
        numeric_fields, nominal_fields = self._fields(header)
        keys = quote_identifiers(header.keys)
        state = {}
        if numeric_fields:
            means = struct(
                *columns(
                    {field.name: f"avg({field.column})" for field in numeric_fields}
                )
            )
            fill_values_df = df.groupBy(*keys).agg(means.alias("_means"))
            state["means"] = materialize_per_group(fill_values_df, header.keys)
        if nominal_fields:
            names = [field.name for field in nominal_fields]
            state["counts"] = materialize(value_counts(df, names, header.keys))
            mode_template = "min_by(field_value, struct(-n, field_value)) FILTER (WHERE field_name = {})"
            modes = struct(
                *columns({name: mode_template.format(literal(name)) for name in names})
            )
            fill_values_df = state["counts"].groupBy(*keys).agg(modes.alias("_modes"))
            state["modes"] = materialize_per_group(fill_values_df, header.keys)
        return state

    def apply(self, state: FilterState, df: DataFrame, header: Header) -> DataFrame:
        numeric_fields, nominal_fields = self._fields(header)
        for field in nominal_fields:
            with_counts_df = _with_training_count(df, state["counts"], field, header)
            null_if_unseen = F.expr(f"if(_seen > 0, {field.column}, NULL)")
            df = with_counts_df.withColumn(field.name, null_if_unseen).drop("_seen")
        for statistic, fields in (("means", numeric_fields), ("modes", nominal_fields)):
            if fields:
                imputed_cols = {
                    f.name: coalesce(f.column, f"_{statistic}.{f.column}")
                    for f in fields
                }
                df = (
                    lookup(df, state[statistic], header.keys)
                    .withColumns(imputed_cols)
                    .drop(f"_{statistic}")
                )
        return df

    def _fields(self, header: Header) -> tuple[list[Field], list[Field]]:
        fields = _chosen(header, self.fields, FieldType.NUMERIC, FieldType.NOMINAL)
        return [f for f in fields if not f.is_nominal], [
            f for f in fields if f.is_nominal
        ]


@FILTERS.register
@dataclass(frozen=True)
class VectorizeText(Filter):
    """Convert each free-text field to a term weight vector, optionally capped at ``size`` terms."""

    name = "vectorize_text"
    fields: Sequence[str] | None = None
    size: int | None = None
    min_occurrences: int = 1
    frequency: str = "count"
    idf: bool = False
    normalize: bool = False
    lower_case: bool = True

    def fit(self, df: DataFrame, header: Header) -> FilterState:
        state = {}
        for field in _chosen(header, self.fields, FieldType.STRING):
            vocabulary_df = learn_vocabulary(
                df,
                field.name,
                self.size,
                self.min_occurrences,
                self.lower_case,
                header.keys,
            )
            state[field.name] = _vocabulary_state(vocabulary_df)
        return state

    def learn(self, df: DataFrame, header: Header) -> tuple[FilterState, DataFrame]:
        return self._learned(df, header, 0)

    def learn_folds(
        self, df: DataFrame, header: Header, num_folds: int
    ) -> tuple[FilterState, DataFrame]:
        """Reuse each row's vector across folds, unless term selection or weights vary by fold."""
        if self.size is not None or self.min_occurrences > 1 or self.idf:
            return super().learn_folds(df, header, num_folds)
        return self._learned(df, header, num_folds)

    def apply(self, state: FilterState, df: DataFrame, header: Header) -> DataFrame:
        for name, field_state in state.items():
            term_counts_df = count_terms(df, name, self.lower_case)
            df = self._vectors(
                term_counts_df, name, field_state["vocabulary"], header.keys
            )
        return df

    def header_after(self, state: FilterState, header: Header) -> Header:
        return header.with_changed(
            Field(name, FieldType.VECTOR, size=field_state["size"])
            for name, field_state in state.items()
        )

    def _learned(
        self, df: DataFrame, header: Header, num_folds: int
    ) -> tuple[FilterState, DataFrame]:
        """Fit and transform, tokenizing each text only once.

        If ``num_folds`` is nonzero, each fold has its own vocabulary but term indexes are shared.
        """
        state = {}
        keys = without_fold(header.keys) if num_folds else header.keys
        sum_exprs = {"occurrences": "tf", "documents": "1"}
        for field in _chosen(header, self.fields, FieldType.STRING):
            term_counts_df = count_terms(df, field.name, self.lower_case)
            passthrough_cols = quote_identifiers(
                [*keys, TRAINING_FOLDS] if num_folds else keys
            )
            terms_df = term_counts_df.selectExpr(
                *passthrough_cols, f"inline({field.column})"
            )
            agg_cols = columns(
                {name: f"sum({expr})" for name, expr in sum_exprs.items()}
            )
            totals_df = terms_df.groupBy(*quote_identifiers(keys), "term").agg(
                *agg_cols
            )
            vocabulary_df = choose_terms(
                totals_df, term_counts_df, self.size, self.min_occurrences, keys
            )
            df = self._vectors(term_counts_df, field.name, vocabulary_df, keys)
            if num_folds:
                fold_totals_df = sums_per_fold(
                    terms_df, [*keys, "term"], sum_exprs, num_folds
                )
                term_index_df = vocabulary_df.drop(*sum_exprs).withColumn(
                    "idf", F.expr("double(NULL)")
                )
                vocabulary_df = materialize(
                    fold_totals_df.join(term_index_df, [*keys, "term"])
                )
            state[field.name] = _vocabulary_state(vocabulary_df)
        return state, df

    def _vectors(
        self,
        term_counts_df: DataFrame,
        name: str,
        vocabulary_df: DataFrame,
        keys: Sequence[str],
    ) -> DataFrame:
        return as_vectors(
            term_counts_df,
            name,
            vocabulary_df,
            self.frequency,
            self.idf,
            self.normalize,
            keys,
        )


def _vocabulary_state(vocabulary_df: DataFrame) -> FilterState:
    (size,) = collect_single_row(
        vocabulary_df.selectExpr("coalesce(max(term_index), 0) + 1")
    )
    return {"vocabulary": vocabulary_df, "size": size}


def _chosen(
    header: Header, names: Sequence[str] | None, *types: FieldType
) -> list[Field]:
    """Return the named predictors, or all predictors of the given types if ``names`` is None."""
    eligible_fields = {field.name: field for field in header.of_type(*types)}
    invalid_names = [name for name in names or () if name not in eligible_fields]
    if invalid_names:
        raise SettingsError(f"{invalid_names} are not {' or '.join(types)} predictors")
    return [
        field
        for field in eligible_fields.values()
        if names is None or field.name in names
    ]


def _with_training_count(
    df: DataFrame, counts_df: DataFrame, field: Field, header: Header
) -> DataFrame:
    field_counts_df = counts_df.where(f"field_name = {literal(field.name)}").selectExpr(
        *quote_identifiers(header.keys), f"field_value AS {field.column}", "n AS _seen"
    )
    return lookup(df, field_counts_df, [*header.keys, field.name])
