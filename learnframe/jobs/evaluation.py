"""Jobs that evaluate predictions logged by external systems against the ground truth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from learnframe.jobs.cases import AMOUNT_FIELD, GRADE_FIELD, resolve_output_dir
from learnframe.operators import metrics
from learnframe.operators.curves import approx_auc, exact_auc
from learnframe.operators.evaluation import (
    evaluate_predictions,
    logged_classification_outcomes,
    logged_regression_outcomes,
    monitor_predictions,
)
from learnframe.plans.lineage import materialize, collect_single_row
from learnframe.sources.files import Folder
from learnframe.sources.tables import read_table


def evaluate_class_predictions(
    spark: SparkSession,
    data_dir: str,
    class_field: str = GRADE_FIELD.name,
    labels: Sequence[str] | None = GRADE_FIELD.values,
) -> DataFrame:
    """Compute overall classification metrics. If ``labels`` is None, infer labels from column names."""
    metrics_df = evaluate_predictions(
        _read_prediction_log(spark, data_dir), class_field, labels
    )
    return metrics_df.drop("confusion_matrix", "skipped")


def evaluate_numeric_predictions(
    spark: SparkSession, data_dir: str, class_field: str = AMOUNT_FIELD.name
) -> DataFrame:
    """Compute overall regression metrics."""
    outcomes_df = logged_regression_outcomes(
        _read_prediction_log(spark, data_dir), class_field
    )
    metrics_df = metrics.aggregate_metrics(outcomes_df, metrics.regression_metrics())
    return metrics_df.select("total", "mae", "rmse", "correlation")


def per_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest counts, rates, F-measure and Matthews correlation for each grade."""
    return metrics.label_metrics_table(
        metrics.aggregate_class_outcomes(_judged(spark, data_dir)), GRADE_FIELD.values
    )


def roc_prc_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC and precision-recall AUC for each grade."""
    return exact_auc(_judged(spark, data_dir), GRADE_FIELD.values).selectExpr(
        "inline(areas)"
    )


def approx_roc_prc_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC and precision-recall AUC per scorer and grade from bounded-size summaries."""
    outcomes_df = _judged(spark, data_dir).where("scorer IS NOT NULL")
    return approx_auc(outcomes_df, GRADE_FIELD.values, ["scorer"]).selectExpr(
        "scorer", "inline(areas)"
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the confusion matrix of actual and predicted grades, and write it to a text file."""
    counts_df = materialize(metrics.aggregate_class_outcomes(_judged(spark, data_dir)))
    (matrix_text,) = collect_single_row(
        counts_df.selectExpr(metrics.confusion_text(GRADE_FIELD.values))
    )
    Folder(spark, resolve_output_dir(spark, output)).create(
        "confusion_matrix.txt", matrix_text.encode()
    )
    return metrics.confusion_table(counts_df, GRADE_FIELD.values)


def evaluate_per_scorer_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification and regression metrics per scorer and day to monitor drift."""
    group_cols = ["scorer", "scored_on"]
    log_df = (
        _read_prediction_log(spark, data_dir)
        .selectExpr("*", "date(scored_at) AS scored_on")
        .dropna(subset=group_cols)
    )
    return monitor_predictions(
        log_df, GRADE_FIELD.name, AMOUNT_FIELD.name, group_cols, GRADE_FIELD.values
    ).selectExpr(
        *group_cols,
        "total AS labelled",
        "unclassified",
        "correct",
        "percent_correct",
        "measured",
        "rmse",
        "correlation",
    )


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def _judged(spark: SparkSession, data_dir: str) -> DataFrame:
    return logged_classification_outcomes(
        _read_prediction_log(spark, data_dir), GRADE_FIELD
    )
