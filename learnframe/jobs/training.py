"""Jobs that train a model on the full training set under each evaluation mode."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import replace
from importlib.resources import files
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from learnframe.fields import Header, nominal
from learnframe.functions.sql import columns
from learnframe.jobs.cases import (
    AMOUNT_FIELD,
    AMOUNT_FULL_HEADER,
    AMOUNT_MEASURES_HEADER,
    AMOUNT_THREE_MEASURES_HEADER,
    CLEANING_STEPS,
    GRADE_FIELD,
    GRADE_FULL_HEADER,
    GRADE_MEASURES_HEADER,
    GRADE_RAW_HEADER,
    NOTE_FIELD,
    NUMERIC_FIELDS,
    ROW_ID,
    PROBABILITY_ALIASES,
    SKU_FIELD,
    WIDE_LOGISTIC,
    resolve_output_dir,
    train_on_cases,
    weight_columns,
    write_model_text,
)
from learnframe.jobs.group_mean import GroupMean
from learnframe.model import Model
from learnframe.operators.scoring import evaluate_model
from learnframe.operators.settings import Evaluation, TrainingSettings
from learnframe.operators.setups import load_header
from learnframe.operators.training import compare, train
from learnframe.plans.folds import FOLD
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import materialize
from learnframe.schemes import (
    DecisionTree,
    Filtered,
    LinearDescent,
    LinearRegression,
    LogisticRegression,
    NaiveBayes,
    Perceptron,
    RandomForest,
    register_scheme,
)
from learnframe.sources.model_store import load_model
from learnframe.sources.tables import read_table, write_rows

LEAST_SQUARES = LinearRegression(degenerate="mean")
NEW_CASES_CUTOFF = "TIMESTAMP_NTZ '2025-04-01 00:00:00'"

_DESCRIPTION_COLUMNS = ("scheme_name", "scheme_options", "evaluation_mode")
_ACCURACY_METRICS = ("total", "correct", "percent_correct", "kappa")
_CLASSIFICATION_METRICS = (
    "total",
    "correct",
    "incorrect",
    "percent_correct",
    "kappa",
    "mae",
    "rmse",
)
_REGRESSION_METRICS = ("total", "mae", "rmse", "correlation", "rae", "rrse")


def train_and_save_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a naive Bayes model, then reload it and return its parameters."""
    output = resolve_output_dir(spark, output)
    result = train_on_cases(
        spark, data_dir, output, GRADE_MEASURES_HEADER, NaiveBayes()
    )
    write_model_text(result, output)
    model = load_model(spark, result.settings.model_folder)
    return model.scheme.parameters(model.parts, model.header).selectExpr(
        "class_label AS grade",
        "field_name",
        "field_value",
        "n",
        "probability",
        "mean",
        "sd",
    )


def train_test_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    per_label: bool = False,
    areas: bool = False,
) -> DataFrame:
    """Train naive Bayes and evaluate it on the test set.

    The full metric row, with the confusion matrix as text, is written to ``<output>/metrics``.
    """
    output = resolve_output_dir(spark, output)
    metric_options = {"per_label": per_label, "areas": areas}
    result = train_on_cases(
        spark,
        data_dir,
        output,
        GRADE_MEASURES_HEADER,
        NaiveBayes(),
        Evaluation.SEPARATE_TEST,
        **metric_options,
    )
    report_df = write_rows(result.report(), f"{output}/metrics")
    per_label_cols = [
        name
        for name in report_df.columns
        if name.partition("_")[0] in GRADE_FIELD.values
    ]
    return report_df.select(
        *_DESCRIPTION_COLUMNS, *_CLASSIFICATION_METRICS, "rae", "rrse", *per_label_cols
    )


def train_test_regressor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a least squares regression on amount and evaluate it on the test set."""
    result = train_on_cases(
        spark,
        data_dir,
        output,
        AMOUNT_MEASURES_HEADER,
        LEAST_SQUARES,
        Evaluation.SEPARATE_TEST,
    )
    return result.report().select(*_DESCRIPTION_COLUMNS, *_REGRESSION_METRICS)


def train_split_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate naive Bayes on a random one-third holdout, then save a model fit on all rows."""
    result = train_on_cases(
        spark, data_dir, output, GRADE_MEASURES_HEADER, NaiveBayes(), Evaluation.SPLIT
    )
    return result.report().selectExpr("trained - total AS trained", *_ACCURACY_METRICS)


def cross_validate_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate naive Bayes over ten stratified folds, then save a model fit on all rows."""
    result = train_on_cases(
        spark,
        data_dir,
        output,
        GRADE_MEASURES_HEADER,
        NaiveBayes(),
        Evaluation.CROSS_VALIDATION,
    )
    return result.report().selectExpr(
        f"{result.settings.folds} AS folds", *_ACCURACY_METRICS
    )


def cross_validate_regressor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate least squares over ten folds, then save a model fit on all rows."""
    result = train_on_cases(
        spark,
        data_dir,
        output,
        AMOUNT_MEASURES_HEADER,
        LEAST_SQUARES,
        Evaluation.CROSS_VALIDATION,
    )
    return result.report().selectExpr(
        f"{result.settings.folds} AS folds", *_REGRESSION_METRICS
    )


def cross_validate_full_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate a decision tree and report per-grade rates, AUCs and the confusion matrix."""
    eval_options = {
        "evaluation": Evaluation.CROSS_VALIDATION,
        "per_label": True,
        "areas": True,
    }
    result = train_on_cases(
        spark, data_dir, output, GRADE_FULL_HEADER, DecisionTree(), **eval_options
    )
    return result.report()


def cross_validate_filter_chain(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate logistic regression on raw rows, refitting filters and vocabulary per fold.

    Returns each row's prediction with its fold's term and SKU counts, and writes
    ``<output>/metrics``.
    """
    output = resolve_output_dir(spark, output)
    pipeline = Filtered(WIDE_LOGISTIC, CLEANING_STEPS)
    evaluation = Evaluation.CROSS_VALIDATION
    result = train_on_cases(
        spark, data_dir, output, GRADE_RAW_HEADER, pipeline, evaluation
    )
    result = replace(
        result, predicted=materialize(result.predicted.drop(NOTE_FIELD.name))
    )
    write_rows(result.report(), f"{output}/metrics")
    _, merger_state, vectorizer_state = result.trial_model.parts["filters"]
    vocabularies = {
        "terms": (
            vectorizer_state[NOTE_FIELD.name]["vocabulary"]
            if vectorizer_state
            else merger_state["counts"].limit(0)
        ),
        "sku_values": merger_state["counts"].where(
            f"field_name = '{SKU_FIELD.name}' AND n > 1"
        ),
    }
    predictions_df = result.predictions().select(
        ROW_ID, "grade", "fold", "grade_predicted"
    )
    for name, vocabulary_df in vocabularies.items():
        sizes_df = materialize(vocabulary_df.groupBy(FOLD).count().toDF("fold", name))
        predictions_df = lookup(predictions_df, sizes_df, ["fold"]).fillna(0, name)
    return predictions_df


def cross_validate_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate a random forest, inferring the channel and SKU domains separately per fold.

    Returns each row's prediction with its fold's domain sizes, and writes ``<output>/metrics``.
    """
    output = resolve_output_dir(spark, output)
    header = Header([*NUMERIC_FIELDS, nominal("channel"), SKU_FIELD], GRADE_FIELD)
    forest = RandomForest(max_depth=7, min_leaf_rows=5)
    evaluation = Evaluation.CROSS_VALIDATION
    result = train_on_cases(spark, data_dir, output, header, forest, evaluation)
    result = replace(result, predicted=materialize(result.predicted))
    write_rows(result.report(), f"{output}/metrics")
    size_exprs = {
        f"{name}_values": f"count_if(field_name = '{name}')"
        for name in ("channel", "sku")
    }
    domains_df = result.trial_model.parts["domains"].withColumnRenamed(FOLD, "fold")
    sizes_df = materialize(domains_df.groupBy("fold").agg(*columns(size_exprs)))
    predictions_df = lookup(result.predictions(), sizes_df, ["fold"]).fillna(
        0, list(size_exprs)
    )
    return predictions_df.selectExpr(
        ROW_ID, "grade", "fold", *size_exprs, *PROBABILITY_ALIASES, "grade_predicted"
    )


def out_of_fold_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each row's fold and out-of-fold prediction in the evaluator's input schema."""
    result = train_on_cases(
        spark,
        data_dir,
        output,
        GRADE_MEASURES_HEADER,
        NaiveBayes(),
        Evaluation.CROSS_VALIDATION,
    )
    probability_exprs = [
        f"grade_{label}_predicted_prob AS predicted_grade_{label}"
        for label in GRADE_FIELD.values
    ]
    return result.predictions().selectExpr(
        ROW_ID, "grade", "fold", *probability_exprs, "grade_predicted"
    )


def train_on_reservoir_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sample_size: int = 5000,
) -> DataFrame:
    """Fit least squares on a uniform sample and evaluate it on the full test set."""
    evaluation = Evaluation.SEPARATE_TEST
    result = train_on_cases(
        spark,
        data_dir,
        output,
        AMOUNT_MEASURES_HEADER,
        LEAST_SQUARES,
        evaluation,
        sample_size=sample_size,
    )
    report_df = lookup(result.report(), result.rows.selectExpr("count(*) AS seen"), [])
    summary_df = lookup(report_df, result.sample.selectExpr("count(*) AS sampled"), [])
    return summary_df.select("seen", "sampled", "total", "mae", "rmse")


def prequential_evaluation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate each row with a model fit on exactly the preceding rows; save the final model."""
    result = train_on_cases(
        spark,
        data_dir,
        output,
        GRADE_MEASURES_HEADER,
        NaiveBayes(),
        Evaluation.PREQUENTIAL,
    )
    return result.report().select(*_CLASSIFICATION_METRICS)


def resume_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run five gradient descent iterations on old rows, then resume for five more on new rows."""
    scheme = LinearDescent(rate=0.3, iterations=5)
    _, model = _train_and_resume(
        spark,
        data_dir,
        output,
        AMOUNT_THREE_MEASURES_HEADER,
        scheme=scheme,
        complete_rows=True,
    )
    return (
        model.parts["fits"]
        .selectExpr("posexplode(history)")
        .selectExpr("pos + 1 AS iteration", "col.*")
        .selectExpr(
            "iteration",
            "weights[0] AS intercept",
            *weight_columns(model.header, 1),
            "rmse",
        )
    )


def resume_network_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report a network's test metrics after training on old rows and after resuming on new rows."""
    test_df = read_table(spark, data_dir, "test_rows")
    models = _train_and_resume(
        spark, data_dir, output, AMOUNT_FULL_HEADER, scheme=Perceptron(passes=5)
    )
    initial_metrics_df, resumed_metrics_df = (
        evaluate_model(test_df, model).selectExpr(
            f"{run_no} AS run_no", *_REGRESSION_METRICS
        )
        for run_no, model in enumerate(models, 1)
    )
    return initial_metrics_df.unionByName(resumed_metrics_df)


def compare_schemes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate three classifiers on the same folds, rank them and save the best."""
    ranking_df, _ = compare(
        read_table(spark, data_dir, "train_rows"),
        GRADE_FULL_HEADER,
        [NaiveBayes(), LogisticRegression(), DecisionTree()],
        row_key=ROW_ID,
        model_folder=f"{resolve_output_dir(spark, output)}/models",
    )
    return ranking_df.select(
        "scheme_name", "scheme_options", *_ACCURACY_METRICS, "rank_no"
    )


def registered_scheme_evaluation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register a custom scheme and run it by name through the standard training job."""
    register_scheme(GroupMean)
    header = Header([nominal("sku")], AMOUNT_FIELD)
    result = train_on_cases(
        spark, data_dir, output, header, "group_mean", Evaluation.SEPARATE_TEST
    )
    return result.report().select("scheme_name", *_REGRESSION_METRICS)


def run_job_from_settings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Validate the settings, run the configured training job, and write its models and metrics.

    ``settings`` accepts the keys of ``TrainingSettings.from_dict`` plus a ``setup`` name. The
    packaged defaults train a filtered tree per stratum and evaluate it on that stratum's test rows.
    """
    output = resolve_output_dir(spark, output)
    defaults_path = files(__package__).joinpath("settings", "tree_per_stratum.json")
    options = {
        "model_folder": f"{output}/models",
        **(settings or json.loads(defaults_path.read_text())),
    }
    setup_name = options.pop("setup", "main")
    job_settings = TrainingSettings.from_dict(options)
    header = load_header(
        read_table(spark, data_dir, "field_specs"), setup_name
    ).keyed_by()
    needs_test_set = job_settings.evaluation is Evaluation.SEPARATE_TEST
    test_df = read_table(spark, data_dir, "test_rows") if needs_test_set else None
    result = train(
        read_table(spark, data_dir, "train_rows"), header, job_settings, test_df
    )
    return write_rows(result.report(), f"{output}/metrics")


def _train_and_resume(
    spark: SparkSession, data_dir: str, output: str | None, header: Header, **options
) -> tuple[Model, Model]:
    """Train on rows before the cutoff, then resume from the saved model on rows at or after it.

    Returns the initial and resumed models.
    """
    train_df = read_table(spark, data_dir, "train_rows")
    model_dir = f"{resolve_output_dir(spark, output)}/models"
    settings = TrainingSettings(row_key=ROW_ID, model_folder=model_dir, **options)
    initial_result = train(
        train_df.where(f"seen_at < {NEW_CASES_CUTOFF}"), header, settings
    )
    resume_settings = replace(settings, resume_from=model_dir)
    return (
        initial_result.model,
        train(
            train_df.where(f"seen_at >= {NEW_CASES_CUTOFF}"), header, resume_settings
        ).model,
    )
