"""Evaluation metrics for this library's models and for predictions logged by external systems."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from learnframe.errors import InputError, SettingsError
from learnframe.fields import Field, nominal
from learnframe.functions.sql import array, columns, quote_identifiers
from learnframe.operators import metrics
from learnframe.operators.curves import exact_auc
from learnframe.operators.validation import (
    require_columns,
    require_distinct_labels,
    require_fields,
)
from learnframe.plans.joins import join_one_to_one
from learnframe.plans.lineage import (
    materialize,
    materialize_per_group,
    collect_single_row,
)

log = logging.getLogger(__name__)

# Prediction column name patterns used by external systems and by this library's scorer.
PROBABILITY_COLUMN_PATTERNS = (
    "predicted_{field}_{label}",
    "{field}:{label}_predicted_prob",
    "{field}_{label}_predicted_prob",
)
ESTIMATE_COLUMN_PATTERNS = ("predicted_{field}", "{field}_predicted")


def evaluate_predictions(
    df: DataFrame,
    class_field: str,
    labels: Sequence[str] | None = None,
    by: Sequence[str] = (),
    per_label: bool = False,
    areas: bool = False,
) -> DataFrame:
    """Compute one row of metrics per group from a table of ground truth and predictions.

    A string target requires a probability column for every label. If ``labels`` is omitted, the
    labels are inferred from those column names. ``skipped`` counts the rows with any other label.
    """
    require_columns(df, [class_field])
    if labels is None and Field(class_field).suits(df.schema):
        outcomes_df = logged_regression_outcomes(df, class_field)
        return compute_metrics(
            outcomes_df, Field(class_field), by, False, per_label, areas
        )
    target = infer_logged_class_field(df, class_field, labels)
    outcomes_df = logged_classification_outcomes(
        df.where(f"{target.column} != ''"), target
    )
    metrics_df = compute_metrics(
        outcomes_df,
        target,
        by,
        False,
        per_label,
        areas,
        {"skipped": metrics.SKIPPED_COUNT},
    )
    metrics_df = materialize_per_group(metrics_df, by)
    if skipped_count := collect_single_row(metrics_df.selectExpr("sum(skipped)"))[0]:
        log.warning(
            "skipped %d rows whose %s is not in %s",
            skipped_count,
            class_field,
            target.values,
        )
    return metrics_df


def compute_metrics(
    outcomes_df: DataFrame,
    target: Field,
    by: Sequence[str] = (),
    relative: bool = False,
    per_label: bool = False,
    areas: bool = False,
    extra_metrics: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute all metrics for the target's type, plus any optional ``<label>_<metric>`` columns."""
    if not target.is_nominal:
        if per_label or areas:
            raise SettingsError(
                "per-label metrics and curve areas need a nominal class"
            )
        return metrics.aggregate_metrics(
            outcomes_df, metrics.regression_metrics(relative), by
        )

    if per_label or areas:
        require_distinct_labels(target)
    labels = target.values
    metric_exprs = metrics.classification_metrics(labels, relative) | dict(
        extra_metrics or {}
    )
    for label_index, label in enumerate(labels if per_label else ()):
        label_exprs = metrics.label_metrics(label_index)
        metric_exprs |= {
            f"{label}_{name}": label_exprs[name] for name in metrics.LABEL_RATES
        }
    metric_exprs["confusion_matrix"] = metrics.confusion_text(labels)
    if not areas:
        return metrics.aggregate_metrics(
            metrics.aggregate_class_outcomes(outcomes_df, by), metric_exprs, by
        )

    outcomes_df = materialize(
        outcomes_df.selectExpr(*quote_identifiers(by), *metrics.CLASS_OUTCOME_COLUMNS)
    )
    metrics_df = metrics.aggregate_metrics(
        metrics.aggregate_class_outcomes(outcomes_df, by), metric_exprs, by
    )
    auc_exprs = {
        f"{label}_{area}": f"areas[{label_index}].{area}"
        for label_index, label in enumerate(labels)
        for area in ("roc_area", "prc_area")
    }
    auc_df = exact_auc(outcomes_df, labels, by).select(
        *quote_identifiers(by), *columns(auc_exprs)
    )
    return join_one_to_one(metrics_df, auc_df, by, "left", null_keys=True)


def infer_logged_class_field(
    df: DataFrame, class_field: str, labels: Sequence[str] | None = None
) -> Field:
    """The nominal class of a prediction table, with the labels that its columns name."""
    require_fields(df, [nominal(class_field)])
    if labels is not None:
        return nominal(class_field, labels)
    for pattern in PROBABILITY_COLUMN_PATTERNS:
        prefix, suffix = (
            part.format(field=class_field) for part in pattern.split("{label}")
        )
        matching_cols = [
            name
            for name in df.columns
            if name.startswith(prefix) and name.endswith(suffix)
        ]
        if matching_cols:
            return nominal(
                class_field,
                [
                    name.removeprefix(prefix).removesuffix(suffix)
                    for name in matching_cols
                ],
            )
    raise InputError(f"the input has no probability columns for {class_field!r}")


def logged_classification_outcomes(df: DataFrame, target: Field) -> DataFrame:
    """Add classification outcome columns from logged probabilities.

    Null or non-finite probabilities are treated as 0. Probabilities are not renormalized.
    """
    probability_exprs = [
        _resolve_logged_column(df, PROBABILITY_COLUMN_PATTERNS, target.name, label)
        for label in target.values
    ]
    return metrics.with_classification_outcomes(
        df, target, array(f"coalesce({expr}, 0D)" for expr in probability_exprs)
    )


def logged_regression_outcomes(df: DataFrame, class_field: str) -> DataFrame:
    """Add regression outcome columns from logged predictions.

    A row counts towards the metrics only if both its actual and predicted values are finite.
    """
    require_fields(df, [Field(class_field)])
    predicted_expr = _resolve_logged_column(df, ESTIMATE_COLUMN_PATTERNS, class_field)
    actual_expr = (
        f"if({predicted_expr} IS NULL, NULL, {Field(class_field).typed(df.schema)})"
    )
    return metrics.with_regression_outcomes(df, actual_expr, predicted_expr)


def monitor_predictions(
    df: DataFrame,
    nominal_class: str,
    numeric_class: str,
    by: Sequence[str],
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Compute classification and regression metrics in one streaming-compatible aggregation.

    The counts and kappa describe the nominal target; ``measured``, the errors and the correlation
    describe the numeric target.
    """
    target = infer_logged_class_field(df, nominal_class, labels)
    outcomes_df = logged_regression_outcomes(
        logged_classification_outcomes(df, target), numeric_class
    )
    regression_exprs = metrics.regression_metrics()
    metric_exprs = metrics.classification_metrics(target.values) | {
        "measured": regression_exprs["total"]
    }
    metric_exprs |= {
        name: regression_exprs[name] for name in ("mae", "rmse", "correlation")
    }
    return metrics.aggregate_metrics(outcomes_df, metric_exprs, by)


def _resolve_logged_column(
    df: DataFrame, patterns: Sequence[str], class_field: str, label: str = ""
) -> str:
    candidate_cols = [
        pattern.format(field=class_field, label=label) for pattern in patterns
    ]
    source_field = Field(
        next((name for name in candidate_cols if name in df.columns), candidate_cols[0])
    )
    require_fields(df, [source_field])
    return source_field.typed(df.schema)
