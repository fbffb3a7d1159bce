"""Multinomial naive Bayes over text terms, vector entries and numeric counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from learnframe.fields import FieldType, Header
from learnframe.functions.probability import with_softmax
from learnframe.functions.sql import array, columns, literal, quote_identifiers
from learnframe.functions.text import terms
from learnframe.operators.text import DOCUMENT, once_per_document
from learnframe.plans.folds import (
    TRAINING_FOLDS,
    explode_training_folds,
    with_training_folds,
)
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import materialize, materialize_per_group, spread
from learnframe.schemes.base import (
    CLASSIFIER,
    DETAIL,
    PREDICTION,
    ModelParts,
    Resumable,
    register_scheme,
)

_TERM_KEYS = ("_field_no", "_term")
# Each row is also counted once under this sentinel field number, to compute the class priors.
_ROW_COUNT_FIELD_NO = -1


@register_scheme
@dataclass(frozen=True)
class MultinomialBayes(Resumable):
    """Multinomial naive Bayes with the vocabulary stored as a table, so its size is unbounded.

    ``DETAIL`` holds the log score of each label.
    """

    name = "naive_bayes_multinomial"
    kinds = CLASSIFIER
    field_types = frozenset({FieldType.STRING, FieldType.VECTOR, FieldType.NUMERIC})
    tie_tolerance = 1e-9

    def fit(self, rows: DataFrame, header: Header) -> ModelParts:
        return _build_model_parts(_count_terms(rows, header), header)

    def resume(self, parts: ModelParts, rows: DataFrame, header: Header) -> ModelParts:
        return _build_model_parts(
            _added(parts["terms"].unionByName(_count_terms(rows, header)), header),
            header,
        )

    def fit_folds(self, rows: DataFrame, header: Header, folds: int) -> ModelParts:
        fold_header = header.keyed_by(*header.keys, TRAINING_FOLDS)
        counts_df = _count_terms(with_training_folds(rows, folds), fold_header)
        fold_counts_df = explode_training_folds(
            counts_df, folds, [*header.keys, *_TERM_KEYS]
        )
        return _build_model_parts(_added(fold_counts_df, header), header)

    def predict(self, parts: ModelParts, rows: DataFrame, header: Header) -> DataFrame:
        label_indices = range(len(header.labels))
        log_count_sums = {
            f"_evidence{k}": f"sum(_weight * ln(_count{k} + 1))" for k in label_indices
        }

        def sum_log_counts(documents: DataFrame) -> DataFrame:
            terms_df = _explode_terms(documents, header, [*header.keys, DOCUMENT])
            vocabulary_df = parts["terms"].where(f"_field_no != {_ROW_COUNT_FIELD_NO}")
            matched_df = lookup(
                terms_df, vocabulary_df, [*header.keys, *_TERM_KEYS], "inner"
            )
            return matched_df.groupBy(DOCUMENT).agg(
                *columns(log_count_sums | {"_length": "sum(_weight)"})
            )

        input_cols = [*header.keys, *(field.name for field in header.predictors)]
        joined_df = lookup(
            once_per_document(rows, input_cols, sum_log_counts),
            parts["totals"],
            header.keys,
        )
        scores = array(
            f"""ln((_rows{k} + 1) / (_rows + {len(label_indices)}))
                + coalesce(_evidence{k} - _length * ln(_total{k} + _vocabulary), 0D)"""
            for k in label_indices
        )
        scored_df = joined_df.selectExpr(
            *quote_identifiers(rows.columns), f"{scores} AS {DETAIL}"
        )
        return with_softmax(
            scored_df, [f"{DETAIL}[{k}]" for k in label_indices], PREDICTION
        )

    def describe(self, parts: ModelParts, header: Header) -> DataFrame:
        lines = ["concat(_vocabulary, ' terms')"] + [
            f"format_string('%s: %.0f rows, %.0f counted', {literal(label)}, _rows{k}, _total{k})"
            for k, label in enumerate(header.labels)
        ]
        text_expr = f"array_join({array(lines)}, '\\n') AS model_text"
        return parts["totals"].selectExpr(*quote_identifiers(header.keys), text_expr)


def _explode_terms(
    rows: DataFrame, header: Header, passthrough_cols: Sequence[str]
) -> DataFrame:
    def build_term_struct(field_no: int, term: str, weight: str) -> str:
        return f"struct({field_no} AS _field_no, {term} AS _term, {weight} AS _weight)"

    term_arrays = [array([build_term_struct(_ROW_COUNT_FIELD_NO, "''", "1D")])]
    for field_no, field in enumerate(header.predictors):
        if field.type is FieldType.STRING:
            term_arrays.append(
                f"transform({terms(field.column)}, _t -> {build_term_struct(field_no, '_t', '1D')})"
            )
        elif field.type is FieldType.VECTOR:
            entry_struct = build_term_struct(field_no, "string(_e.key)", "_e.value")
            term_arrays.append(
                f"transform(map_entries({field.column}), _e -> {entry_struct})"
            )
        else:
            term_arrays.append(array([build_term_struct(field_no, "''", field.column)]))
    terms_df = rows.selectExpr(
        *quote_identifiers(passthrough_cols),
        f"inline(flatten(array_compact({array(term_arrays)})))",
    )
    error_expr = "raise_error('multinomial naive Bayes cannot count negative values')"
    return terms_df.where(f"if(_weight < 0, {error_expr}, _weight > 0)")


def _count_terms(rows: DataFrame, header: Header) -> DataFrame:
    count_exprs = {
        f"_count{k}": f"sum(if({header.target.column} = {literal(label)}, _weight, 0D))"
        for k, label in enumerate(header.labels)
    }
    terms_df = _explode_terms(spread(rows), header, [*header.keys, header.target.name])
    return terms_df.groupBy(*quote_identifiers(header.keys), *_TERM_KEYS).agg(
        *columns(count_exprs)
    )


def _added(counts_df: DataFrame, header: Header) -> DataFrame:
    sum_exprs = {f"_count{k}": f"sum(_count{k})" for k in range(len(header.labels))}
    return counts_df.groupBy(*quote_identifiers(header.keys), *_TERM_KEYS).agg(
        *columns(sum_exprs)
    )


def _build_model_parts(counts_df: DataFrame, header: Header) -> ModelParts:
    counts_df = materialize(counts_df)
    label_indices = range(len(header.labels))
    is_term = f"_field_no != {_ROW_COUNT_FIELD_NO}"
    total_exprs = {"_vocabulary": f"count_if({is_term})"}
    total_exprs |= {
        f"_total{k}": f"coalesce(sum(if({is_term}, _count{k}, 0D)), 0D)"
        for k in label_indices
    }
    total_exprs |= {
        f"_rows{k}": f"coalesce(sum(if({is_term}, 0D, _count{k})), 0D)"
        for k in label_indices
    }
    total_exprs["_rows"] = " + ".join(total_exprs[f"_rows{k}"] for k in label_indices)
    totals_df = counts_df.groupBy(*quote_identifiers(header.keys)).agg(
        *columns(total_exprs)
    )
    return {"terms": counts_df, "totals": materialize_per_group(totals_df, header.keys)}
