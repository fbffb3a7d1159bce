"""Evaluation metrics for classification and regression.

``with_classification_outcomes`` and ``with_regression_outcomes`` append per-row outcome columns.
Metrics are aggregate expressions over those columns, so any combination of them needs only one
aggregation, in batch or streaming and for any number of groups. Division by zero yields null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from learnframe.fields import Field
from learnframe.functions.arrays import index_range
from learnframe.functions.probability import argmax_with_tolerance
from learnframe.functions.sql import (
    add,
    alias_expressions,
    array,
    columns,
    let,
    literal,
    quote_identifiers,
)

ACTUAL_INDEX = "_actual_no"
PREDICTED_INDEX = "_predicted_no"
DISTRIBUTION = "_distribution"
LABEL_RATES = ("tp_rate", "fp_rate", "precision", "recall", "f_measure", "mcc")
# Aggregate expression that counts the evaluated rows without a valid label.
SKIPPED_COUNT = f"coalesce(sum(if({ACTUAL_INDEX} IS NULL, _cases, 0)), 0)"

_IS_CLASSIFIED = f"{PREDICTED_INDEX} IS NOT NULL"
_IS_CORRECT = f"{PREDICTED_INDEX} = {ACTUAL_INDEX}"
_SUM_COLUMNS = ("_cases", "_absolute", "_squared", "_prior_absolute", "_prior_squared")
CLASS_OUTCOME_COLUMNS = (ACTUAL_INDEX, PREDICTED_INDEX, DISTRIBUTION, *_SUM_COLUMNS)


def aggregate_metrics(
    df: DataFrame, metrics: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the named aggregate expressions, returning one row per group."""
    return df.groupBy(*quote_identifiers(by)).agg(*columns(metrics))


def with_classification_outcomes(
    df: DataFrame,
    target: Field,
    distribution: str,
    predicted_index: str | None = None,
    prior: str = "cast(NULL AS array<double>)",
) -> DataFrame:
    """Append the outcome of predicting a nominal class. Rows without a legal label don't count.

    ``distribution`` and ``prior`` are arrays in label order. Unless ``predicted_no`` says
    otherwise the likeliest label is predicted, and none if no probability is above 0.
    """
    num_labels = len(target.values)
    actual_index = target.place_in(target.values)
    outcome_exprs = {
        ACTUAL_INDEX: actual_index,
        DISTRIBUTION: distribution,
        PREDICTED_INDEX: predicted_index
        or argmax_with_tolerance(DISTRIBUTION, num_labels),
        "_cases": "1L",
    }
    for prefix, probs in (("", DISTRIBUTION), ("_prior", prior)):
        errors = [
            f"({probs}[{k}] - int({ACTUAL_INDEX} = {k}))" for k in range(num_labels)
        ]
        outcome_exprs[f"{prefix}_absolute"] = add(f"abs({error})" for error in errors)
        outcome_exprs[f"{prefix}_squared"] = add(
            f"{error} * {error}" for error in errors
        )
    return df.selectExpr("*", *alias_expressions(outcome_exprs))


def aggregate_class_outcomes(
    outcomes_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum outcomes by actual and predicted label. All classification metrics still apply."""
    sums = {name: f"sum({name})" for name in _SUM_COLUMNS}
    return aggregate_metrics(outcomes_df, sums, [*by, ACTUAL_INDEX, PREDICTED_INDEX])


def classification_metrics(
    labels: Sequence[str], relative: bool = False
) -> dict[str, str]:
    """Build counts, Cohen's kappa and probability error metrics; ``relative`` requires a prior."""
    total = _cases("true")
    correct = _cases(_IS_CORRECT)
    incorrect = _cases(f"NOT {_IS_CORRECT}")
    classified = f"double({_cases(_IS_CLASSIFIED)})"
    chance_agreement = add(
        f"double({_actual(k)}) * {_cases(f'{PREDICTED_INDEX} = {k}')}"
        for k in range(len(labels))
    )
    error_sums = {
        name: f"sum(if({_IS_CLASSIFIED}, {name}, NULL))" for name in _SUM_COLUMNS[1:]
    }
    return {
        "total": total,
        "unclassified": _cases(f"NOT {_IS_CLASSIFIED}"),
        "correct": correct,
        "incorrect": incorrect,
        "percent_correct": f"try_divide(100D * {correct}, {total})",
        "percent_incorrect": f"try_divide(100D * {incorrect}, {total})",
        "kappa": f"""try_divide({classified} * {correct} - {chance_agreement},
            {classified} * {classified} - {chance_agreement})""",
        **_error_metrics(error_sums, f"{classified} * {len(labels)}", relative),
    }


def label_metrics(label_index: int) -> dict[str, str]:
    """Build one-vs-rest counts and rates for a label, over the classified rows."""
    tp = _cases(f"{_IS_CORRECT} AND {ACTUAL_INDEX} = {label_index}")
    fp = f"({_cases(f'{PREDICTED_INDEX} = {label_index}')} - {tp})"
    fn = f"({_actual(label_index)} - {tp})"
    tn = f"({_cases(_IS_CLASSIFIED)} - {_actual(label_index)} - {fp})"
    return {"tp": tp, "fp": fp, "fn": fn, "tn": tn} | label_rates(tp, fp, fn, tn)


def label_rates(tp: str, fp: str, fn: str, tn: str) -> dict[str, str]:
    """Build the ``LABEL_RATES`` expressions from true/false positive and negative counts."""
    precision = f"try_divide({tp}, {tp} + {fp})"
    recall = f"try_divide({tp}, {tp} + {fn})"
    return {
        "tp_rate": recall,
        "fp_rate": f"try_divide({fp}, {fp} + {tn})",
        "precision": precision,
        "recall": recall,
        "f_measure": f"try_divide(2 * {precision} * {recall}, {precision} + {recall})",
        "mcc": f"""try_divide(double({tp}) * {tn} - double({fp}) * {fn},
            sqrt(double({tp} + {fp}) * ({tp} + {fn}) * ({tn} + {fp}) * ({tn} + {fn})))""",
    }


def label_metrics_table(
    outcomes_df: DataFrame, labels: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return :func:`label_metrics` as one row per label, including labels with no rows."""
    label_structs = array(
        f"struct({literal(label)} AS label, {', '.join(alias_expressions(label_metrics(k)))})"
        for k, label in enumerate(labels)
    )
    return aggregate_metrics(outcomes_df, {"_labels": label_structs}, by).selectExpr(
        *quote_identifiers(by), "inline(_labels)"
    )


def confusion_table(
    counts_df: DataFrame, labels: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` for every pair of ``actual`` and ``predicted`` labels.

    ``counts_df`` is the output of :func:`aggregate_class_outcomes`.
    """
    return (
        aggregate_metrics(counts_df, {"_matrix": _confusion_matrix(len(labels))}, by)
        .selectExpr("*", "posexplode(flatten(_matrix)) AS (_cell, n)")
        .selectExpr(
            *quote_identifiers(by),
            f"{literal(labels)}[_cell div {len(labels)}] AS actual",
            f"{literal(labels)}[_cell % {len(labels)}] AS predicted",
            "n",
        )
    )


def confusion_text(labels: Sequence[str]) -> str:
    """Build an aggregate expression that formats the confusion matrix as an aligned text table.

    Apply it to the output of :func:`aggregate_class_outcomes`.
    """
    lines = f"""array_prepend(
        zip_with({literal(labels)}, {_confusion_matrix(len(labels))},
            (_label, _line) -> array_prepend(cast(_line AS array<string>), _label)),
        {literal(["actual", *labels])})"""
    width = "array_max(transform(flatten(_lines), _entry -> length(_entry)))"
    line = "array_join(transform(_line, _entry -> lpad(_entry, _width)), '  ')"
    text = f"array_join(transform(_lines, _line -> {line}), '\\n')"
    return let("_lines", lines, let("_width", width, text))


def with_regression_outcomes(
    df: DataFrame, actual: str, prediction: str, prior: str = "double(NULL)"
) -> DataFrame:
    """Append regression outcome columns. Metrics ignore rows where ``actual`` is null."""
    outcome_exprs = {
        "_actual": actual,
        "_estimate": f"if(_actual IS NULL, NULL, {prediction})",
        "_error": "_estimate - _actual",
        "_prior_error": f"if(_error IS NULL, NULL, {prior} - _actual)",
    }
    return df.selectExpr("*", *alias_expressions(outcome_exprs))


def regression_metrics(relative: bool = False) -> dict[str, str]:
    """Build error metrics and the Pearson correlation; ``relative`` requires a prior."""
    error_sums = {
        "_absolute": "sum(abs(_error))",
        "_squared": "sum(_error * _error)",
        "_prior_absolute": "sum(abs(_prior_error))",
        "_prior_squared": "sum(_prior_error * _prior_error)",
    }
    # Merging partial aggregates can give even a constant column a tiny nonzero variance.
    both_vary = "min(_actual) < max(_actual) AND min(_estimate) < max(_estimate)"
    denominator = (
        "sqrt(regr_sxx(_estimate, _actual)) * sqrt(regr_syy(_estimate, _actual))"
    )
    pearson = f"try_divide(regr_sxy(_estimate, _actual), {denominator})"
    return {
        "total": "count(_actual)",
        "unclassified": "count(_actual) - count(_error)",
        "correlation": f"if({both_vary}, {pearson}, NULL)",
        **_error_metrics(error_sums, "count(_error)", relative),
    }


def _error_metrics(
    sums: Mapping[str, str], count: str, relative: bool
) -> dict[str, str]:
    metrics = {
        "mae": f"try_divide({sums['_absolute']}, {count})",
        "rmse": f"sqrt(try_divide({sums['_squared']}, {count}))",
    }
    if relative:
        metrics["rae"] = (
            f"100 * try_divide({sums['_absolute']}, {sums['_prior_absolute']})"
        )
        metrics["rrse"] = (
            f"100 * sqrt(try_divide({sums['_squared']}, {sums['_prior_squared']}))"
        )
    return metrics


def _cases(condition: str) -> str:
    return (
        f"coalesce(sum(if({ACTUAL_INDEX} IS NOT NULL AND {condition}, _cases, 0)), 0)"
    )


def _actual(label_index: int) -> str:
    return _cases(f"{_IS_CLASSIFIED} AND {ACTUAL_INDEX} = {label_index}")


def _confusion_matrix(num_labels: int) -> str:
    cell_index = f"{ACTUAL_INDEX} * {num_labels} + {PREDICTED_INDEX}"
    cell_counts = f"map_from_entries(collect_list(if({cell_index} IS NULL, NULL, struct({cell_index}, _cases))))"
    matrix_row = f"transform({index_range(num_labels)}, _p -> coalesce(_found[_a * {num_labels} + _p], 0))"
    return let(
        "_found",
        cell_counts,
        f"transform({index_range(num_labels)}, _a -> {matrix_row})",
    )
