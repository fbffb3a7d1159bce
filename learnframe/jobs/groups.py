"""Jobs that train one model per stratum or per batch of consecutive cases."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from learnframe.fields import ROW_KEY, Header, nominal
from learnframe.functions.sql import all_not_null
from learnframe.jobs.cases import (
    AMOUNT_FIELD,
    AMOUNT_THREE_MEASURES_HEADER,
    FULL_PREPROCESSING_STEPS,
    GRADE_FIELD,
    GRADE_MEASURES_HEADER,
    GRADE_RAW_HEADER,
    MEASURE_FIELDS,
    ROW_ID,
    SKU_FIELD,
    STRATUM,
    WIDE_LOGISTIC,
    resolve_output_dir,
    train_on_cases,
    weight_columns,
    write_model_text,
)
from learnframe.model import Model, complete
from learnframe.operators.metrics import aggregate_metrics
from learnframe.operators.scoring import (
    MODEL_USED,
    evaluate_model,
    prediction_columns,
    score,
)
from learnframe.operators.settings import Evaluation, TrainingSettings
from learnframe.operators.training import (
    BATCH,
    TrainingResult,
    log_rows_without_model,
    train,
)
from learnframe.operators.validation import check_test_input
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import materialize, run_concurrently
from learnframe.schemes import (
    DecisionTree,
    Filtered,
    LinearRegression,
    LogisticRegression,
    NaiveBayes,
    RidgeRegression,
    Scheme,
)
from learnframe.schemes.base import DETAIL
from learnframe.schemes.domains import Domains, value_index_expr, get_open_domain_fields
from learnframe.sources.model_store import load_model, update_saved_model
from learnframe.sources.tables import read_table, write_rows

BATCH_SIZE = 750
MIN_ROWS_TO_FIT = 10
REGRESSION_WITH_MEAN_FALLBACK = LinearRegression(degenerate="mean")
REGRESSION_WITH_MIN_ROWS = LinearRegression(degenerate="mean", min_rows=MIN_ROWS_TO_FIT)


def train_per_stratum(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a linear regression per stratum, and return the weights."""
    output = resolve_output_dir(spark, output)
    result = _train_regressor(
        spark, data_dir, output, REGRESSION_WITH_MIN_ROWS, stratum=STRATUM
    )
    write_model_text(result, output)
    return _get_group_fits(result).selectExpr(
        STRATUM,
        "model_name",
        "n",
        "prior[0] AS prior_amount",
        "intercept",
        *weight_columns(AMOUNT_THREE_MEASURES_HEADER),
    )


def train_test_per_stratum(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train naive Bayes per stratum and evaluate each model on its stratum's test rows."""
    result = _train_classifier(
        spark, data_dir, output, Evaluation.SEPARATE_TEST, stratum=STRATUM
    )
    return result.report().select(
        STRATUM, "trained", "total", "correct", "percent_correct", "kappa"
    )


def logistic_per_stratum(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a logistic regression to convergence per stratum and evaluate it on the test set."""
    scheme = LogisticRegression(ridge=0.005)
    evaluation = Evaluation.SEPARATE_TEST
    result = train_on_cases(
        spark,
        data_dir,
        output,
        GRADE_MEASURES_HEADER,
        scheme,
        evaluation,
        stratum=STRATUM,
    )
    return result.report().select(
        STRATUM, "trained", "total", "correct", "kappa", "rmse", "rrse"
    )


def describe_stratum_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a shallow decision tree to predict grade per stratum, and return each tree as text."""
    tree = DecisionTree(max_depth=2, min_leaf_rows=5)
    return train_on_cases(
        spark, data_dir, output, GRADE_MEASURES_HEADER, tree, stratum=STRATUM
    ).report()


def cross_validate_per_stratum(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate a regression per stratum, and return its training and validation errors.

    Strata with fewer rows than folds are listed in ``<output>/too_small``.
    """
    output = resolve_output_dir(spark, output)
    result = _train_regressor(
        spark,
        data_dir,
        output,
        REGRESSION_WITH_MEAN_FALLBACK,
        evaluation=Evaluation.CROSS_VALIDATION,
        stratum=STRATUM,
    )
    write_rows(result.unevaluated(), f"{output}/too_small")
    metrics_df = result.report().join(result.model.parts["fits"], STRATUM)
    return metrics_df.select(STRATUM, "total", "fit_rmse", "mae", "rmse")


def train_on_stratum_samples(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sample_size: int = 200,
) -> DataFrame:
    """Fit a regression on a fixed-size sample of each stratum and evaluate it on the full stratum."""
    result = _train_regressor(
        spark,
        data_dir,
        output,
        LinearRegression(),
        stratum=STRATUM,
        sample_size=sample_size,
    )
    metrics_df = evaluate_model(
        complete(result.rows, result.model.header), result.model
    )
    return (
        metrics_df.where(f"total >= {MIN_ROWS_TO_FIT}")
        .join(result.model.parts["fits"].withColumnRenamed("n", "sampled"), STRATUM)
        .selectExpr(
            STRATUM,
            "total AS n",
            "sampled",
            "intercept",
            *weight_columns(AMOUNT_THREE_MEASURES_HEADER),
            "rmse",
        )
    )


def train_trees_per_stratum(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a regression tree per stratum and score that stratum's test rows."""
    header = Header(MEASURE_FIELDS[:5], AMOUNT_FIELD)
    tree = DecisionTree(max_depth=4, bins=32, min_leaf_rows=5)
    model = train_on_cases(spark, data_dir, output, header, tree, stratum=STRATUM).model
    scored_df = score(_get_test_cases_with_model(model, data_dir), model)
    return scored_df.select(ROW_ID, STRATUM, "trained", "amount_predicted")


def filter_chain_per_stratum(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a preprocessing and logistic regression pipeline per stratum, and score the test set."""
    pipeline = Filtered(replace(WIDE_LOGISTIC, ridge=0.02), FULL_PREPROCESSING_STEPS)
    train_df = read_table(spark, data_dir, "train_rows")
    model = _train_and_validate_per_stratum(
        train_df, data_dir, output, GRADE_RAW_HEADER, pipeline
    )
    scored_df = score(_get_test_cases_with_model(model, data_dir), model)
    return scored_df.select(ROW_ID, STRATUM, "grade", "trained", "grade_predicted")


def train_with_stratum_headers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit regressions with per-stratum channel and SKU domains, then encode and score the test set."""
    header = Header([*MEASURE_FIELDS[:3], nominal("channel"), SKU_FIELD], AMOUNT_FIELD)
    train_df = read_table(spark, data_dir, "train_rows")
    non_null_df = train_df.where(
        all_not_null(field.typed(train_df.schema) for field in MEASURE_FIELDS[:3])
    )
    model = _train_and_validate_per_stratum(
        non_null_df, data_dir, output, header, RidgeRegression(penalty=1)
    )
    domains = Domains(model.header, model.parts["domains"])
    sku_counts_df = materialize(
        domains.sizes().where(f"field_name = '{SKU_FIELD.name}'")
    )
    scored_df = lookup(
        score(_get_test_cases_with_model(model, data_dir), model),
        sku_counts_df,
        [STRATUM],
    )
    return domains.with_codes(scored_df).selectExpr(
        ROW_ID,
        STRATUM,
        "coalesce(domain_size, 0) AS sku_values",
        *(
            f"bigint({value_index_expr(field)}) AS {field.name}_index"
            for field in get_open_domain_fields(header)
        ),
        "amount_predicted",
    )


def train_per_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Fit and save a regression per batch of consecutive cases, and return the weights."""
    result = _train_regressor(
        spark, data_dir, output, REGRESSION_WITH_MIN_ROWS, batch_size=batch_size
    )
    batch_aggs = {
        "first_row_id": f"min({ROW_KEY})",
        "last_row_id": f"max({ROW_KEY})",
        "batch_rows": "count(*)",
    }
    fits_df = result.model.parts["fits"].selectExpr(
        BATCH, "n", "intercept", *weight_columns(AMOUNT_THREE_MEASURES_HEADER)
    )
    batches_df = aggregate_metrics(result.rows, batch_aggs, [BATCH]).selectExpr(
        BATCH, f"concat({BATCH}, '_{result.model.name}') AS model_name", *batch_aggs
    )
    zero_fill_cols = [name for name in fits_df.columns if name != "intercept"]
    return batches_df.join(fits_df, BATCH, "left").fillna(0, zero_fill_cols)


def split_evaluate_per_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Evaluate a regression on a random train/test split within each batch of consecutive cases."""
    result = _train_regressor(
        spark,
        data_dir,
        output,
        REGRESSION_WITH_MEAN_FALLBACK,
        evaluation=Evaluation.SPLIT,
        batch_size=batch_size,
    )
    metrics_df = result.report().join(result.model.parts["fits"], BATCH)
    return metrics_df.selectExpr(
        BATCH, "trained - total AS trained", "total", "fit_rmse", "mae", "rmse"
    )


def prequential_per_stratum(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run prequential (test-then-train) evaluation of naive Bayes per stratum on interleaved cases."""
    result = _train_classifier(
        spark, data_dir, output, Evaluation.PREQUENTIAL, stratum=STRATUM
    )
    return result.report().select(
        STRATUM, "total", "correct", "percent_correct", "kappa"
    )


def prequential_growing_domains(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each case's grade from the preceding cases in its stratum.

    The channel and SKU domains contain only the values seen so far. One row of metrics per stratum
    is written to ``<output>/metrics``.
    """
    output = resolve_output_dir(spark, output)
    header = Header(
        [*MEASURE_FIELDS, nominal("channel"), SKU_FIELD], GRADE_FIELD, [STRATUM]
    )
    result = train_on_cases(
        spark, data_dir, output, header, NaiveBayes(), Evaluation.PREQUENTIAL
    )
    result = replace(result, predicted=materialize(result.predicted))
    write_rows(result.report(), f"{output}/metrics")
    prediction_exprs = prediction_columns(result.model, probabilities=True)
    return result.predicted.selectExpr(
        f"{ROW_KEY} AS {ROW_ID}",
        STRATUM,
        f"{DETAIL}.domain_sizes['{SKU_FIELD.name}'] AS sku_values",
        *(
            f"{prediction_exprs[name]} AS {name}"
            for name in ("grade_predicted", "grade_max_prob")
        ),
    )


def prequential_per_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Run prequential evaluation of naive Bayes, resetting the model for each batch."""
    result = _train_classifier(
        spark, data_dir, output, Evaluation.PREQUENTIAL, batch_size=batch_size
    )
    return result.report().select(BATCH, "total", "correct", "percent_correct")


def update_saved_stratum_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update saved per-stratum classifiers with ``test_rows`` and report which statistics changed."""
    header = Header(MEASURE_FIELDS[:4], GRADE_FIELD)
    scheme = NaiveBayes()
    initial_result = train_on_cases(
        spark, data_dir, output, header, scheme, stratum=STRATUM
    )
    new_cases_df = read_table(spark, data_dir, "test_rows")
    updated_model = update_saved_model(
        new_cases_df, initial_result.settings.model_folder, "later cases", ROW_ID
    )
    before_df, after_df = (
        scheme.summary(model.parts, model.header).where(
            f"field_name != '{GRADE_FIELD.name}'"
        )
        for model in (initial_result.model, updated_model)
    )
    join_keys = [STRATUM, "class_label", "field_name"]
    status_expr = """CASE WHEN n_before IS NULL THEN 'inserted'
        WHEN n_before = n THEN 'unchanged' ELSE 'updated' END"""
    return after_df.join(
        before_df.selectExpr(*join_keys, "n AS n_before"), join_keys, "left"
    ).selectExpr(
        STRATUM,
        "class_label AS grade",
        "field_name",
        "n",
        "mean",
        "sd",
        f"{status_expr} AS status",
    )


def train_then_score_per_stratum(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save per-stratum regressions and a fallback model, then use them to score requests."""
    output = resolve_output_dir(spark, output)
    train_fn = partial(
        _train_regressor, spark, data_dir, scheme=REGRESSION_WITH_MEAN_FALLBACK
    )
    train_strata_fn = partial(
        train_fn, f"{output}/strata", stratum=STRATUM, min_rows=MIN_ROWS_TO_FIT
    )
    results = run_concurrently(
        spark, [train_strata_fn, partial(train_fn, f"{output}/default")]
    )
    strata_model, default_model = (
        load_model(spark, result.settings.model_folder) for result in results
    )
    scored_df = score(
        read_table(spark, data_dir, "score_rows"), strata_model, default=default_model
    )
    output_df = write_rows(scored_df, f"{output}/scored")
    return output_df.select("request_id", MODEL_USED, "amount_predicted")


def _train_regressor(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    scheme: LinearRegression,
    **options,
) -> TrainingResult:
    return train_on_cases(
        spark,
        data_dir,
        output,
        AMOUNT_THREE_MEASURES_HEADER,
        scheme,
        complete_rows=True,
        **options,
    )


def _train_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    evaluation: Evaluation,
    **options,
) -> TrainingResult:
    return train_on_cases(
        spark,
        data_dir,
        output,
        GRADE_MEASURES_HEADER,
        NaiveBayes(),
        evaluation,
        **options,
    )


def _train_and_validate_per_stratum(
    train_df: DataFrame,
    data_dir: str,
    output: str | None,
    header: Header,
    scheme: Scheme,
) -> Model:
    """Validate the test input, train a model per stratum, and log test rows that have no model."""
    test_df = read_table(train_df.sparkSession, data_dir, "test_rows")
    check_test_input(test_df, train_df, header.keyed_by(STRATUM))
    model_dir = f"{resolve_output_dir(train_df.sparkSession, output)}/models"
    settings = TrainingSettings(
        scheme, row_key=ROW_ID, stratum=STRATUM, model_folder=model_dir
    )
    model = train(train_df, header, settings).model
    log_rows_without_model(test_df, model)
    return model


def _get_test_cases_with_model(model: Model, data_dir: str) -> DataFrame:
    """Return test rows whose stratum has a model, with its training row count as ``trained``."""
    test_df = read_table(model.groups.sparkSession, data_dir, "test_rows")
    return lookup(test_df, model.groups.select(STRATUM, "trained"), [STRATUM], "inner")


def _get_group_fits(result: TrainingResult) -> DataFrame:
    return result.model.parts["fits"].join(
        result.model.groups, list(result.model.header.keys)
    )
