"""Training job: group and sample the rows, evaluate and fit a scheme, and save the models."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from learnframe.errors import ModelError, SettingsError
from learnframe.fields import ROW_KEY, Header, ModelKind
from learnframe.functions.sql import (
    alias_expressions,
    all_not_null,
    literal,
    over,
    quote_identifier,
    quote_identifiers,
)
from learnframe.model import (
    Model,
    complete,
    fit_folds,
    fit_from_statistics,
    fit_typed,
    fold_statistics,
    filter_labelled,
    resolve_header,
    prepare_training_rows,
    unused_columns,
)
from learnframe.operators.evaluation import compute_metrics
from learnframe.operators.sampling import reservoir_sample
from learnframe.operators.scoring import prediction_outcomes, prediction_columns
from learnframe.operators.settings import Evaluation, TrainingSettings
from learnframe.operators.splitting import (
    MIN_ROWS_TO_SPLIT,
    assign_batches,
    assign_folds,
    assign_split,
)
from learnframe.operators.validation import check_test_input
from learnframe.plans.folds import FOLD
from learnframe.plans.joins import join_one_to_one
from learnframe.plans.lineage import materialize, spread, run_concurrently
from learnframe.schemes.base import Scheme
from learnframe.sources.files import Folder
from learnframe.sources.model_store import load_model, save_model

log = logging.getLogger(__name__)

BATCH = "batch_no"


@dataclass(frozen=True)
class TrainingResult:
    """The final ``model`` of a training job, with its data and evaluation results.

    ``rows`` holds the typed, grouped rows before filtering, and ``sample`` the sampled subset,
    including unlabelled rows. ``predicted`` is the output of ``Model.predict`` on the test rows, or
    ``None`` without evaluation. For holdout evaluations, ``trial_model`` is the model, or the
    per-fold models, trained without the held-out rows.
    """

    settings: TrainingSettings
    model: Model
    rows: DataFrame
    sample: DataFrame
    predicted: DataFrame | None
    trial_model: Model | None

    def report(self) -> DataFrame:
        """Return one metrics row per evaluated model, or model descriptions without evaluation."""
        if self.predicted is None:
            return self.model.describe()
        metrics_df = _compute_metrics(self.predicted, self.model, self.settings)
        keys = self.model.header.keys
        train_counts_df = self.model.groups.selectExpr(
            *quote_identifiers(keys), "trained"
        )
        return join_one_to_one(metrics_df, train_counts_df, keys, "left").selectExpr(
            *quote_identifiers(metrics_df.columns), "trained"
        )

    def unevaluated(self) -> DataFrame:
        """Return the keys and ``trained`` row counts of groups too small for holdout evaluation."""
        return _find_undersized_groups(self.model, self.settings)

    def predictions(self) -> DataFrame:
        """Return each test row's key, group, class and predictions, and its ``fold`` if any."""
        if self.predicted is None:
            raise SettingsError("nothing is predicted without an evaluation")
        header = self.model.header
        source_cols = {self.settings.row_key: ROW_KEY, "fold": FOLD}
        source_cols |= {name: name for name in (*header.keys, header.target.name)}
        output_exprs = {
            name: quote_identifier(column)
            for name, column in source_cols.items()
            if name and column in self.predicted.columns
        }
        return self.predicted.selectExpr(
            *alias_expressions(output_exprs | prediction_columns(self.model, True))
        )


def train(
    rows: DataFrame,
    header: Header,
    settings: TrainingSettings,
    test: DataFrame | None = None,
) -> TrainingResult:
    """Run a training job. Neither input needs to be sorted, by stratum or otherwise."""
    saved_model = _model_to_resume(rows, settings)
    header = _validate_header(
        rows, saved_model.header if saved_model else header, settings, test
    )
    grouped_df, header = _prepare_groups(rows, header, settings)
    sample_df = _sample(grouped_df, header, settings)
    labelled_df = filter_labelled(sample_df, header)
    folds_df = fold_stats_df = None
    if settings.evaluation is Evaluation.CROSS_VALIDATION:
        folds_df = _with_folds(labelled_df, header, settings)
        fold_stats_df = fold_statistics(settings.scheme, folds_df, header)

    def fit_and_publish() -> Model:
        fitted = (
            saved_model.resumed(labelled_df, ROW_KEY)
            if saved_model
            else _fit_final_model(labelled_df, fold_stats_df, header, settings)
        )
        return _published(fitted, settings, unused_columns(rows, header))

    def run_holdout() -> tuple[Model | None, DataFrame | None]:
        if folds_df is None:
            return _predict_holdout(labelled_df, header, settings)
        fold_models = fit_folds(
            settings.scheme, folds_df, header, settings.folds, fold_stats_df
        )
        return fold_models, fold_models.predict(spread(folds_df))

    model, (trial_model, predictions_df) = run_concurrently(
        rows.sparkSession, [fit_and_publish, run_holdout]
    )
    _log_unevaluated(model, settings, test)
    if settings.evaluation is Evaluation.SEPARATE_TEST:
        key = settings.row_key if settings.row_key in test.columns else None
        predictions_df = model.predict(prepare_training_rows(test, header, key))
    elif settings.evaluation is Evaluation.PREQUENTIAL:
        initial_model = (
            replace(saved_model, groups=model.groups) if saved_model else model
        )
        predictions_df = initial_model.predict_in_turn(
            labelled_df, ROW_KEY, afresh=not saved_model, keep_predictors=False
        )
    return TrainingResult(
        settings, model, grouped_df, sample_df, predictions_df, trial_model
    )


def compare(
    rows: DataFrame, header: Header, schemes: list[Scheme], **options
) -> tuple[DataFrame, Model]:
    """Cross-validate schemes on the same folds, then train the best on all rows.

    Returns the metrics rows with their ``rank_no``, and the best scheme's model. ``options`` are
    passed to ``TrainingSettings``.
    """
    jobs = [
        TrainingSettings(scheme, Evaluation.CROSS_VALIDATION, **options)
        for scheme in schemes
    ]
    if header.keys or jobs[0].stratum or jobs[0].batch_size:
        raise SettingsError("schemes are compared on all rows together, not per group")
    headers = [_validate_header(rows, header, job, None) for job in jobs]
    header = replace(header, target=headers[0].target)
    sample_df = _sample(_prepare_groups(rows, header, jobs[0])[0], header, jobs[0])
    folds_df = _with_folds(filter_labelled(sample_df, header), header, jobs[0])

    def cross_validate(index: int) -> DataFrame:
        fold_models = fit_folds(
            jobs[index].scheme, folds_df, headers[index], jobs[index].folds
        )
        pooled_model = replace(fold_models, header=headers[index])
        metrics_df = _compute_metrics(
            fold_models.predict(spread(folds_df)), pooled_model, jobs[index]
        )
        return materialize(metrics_df.withColumn("_job", lit(index)))

    results = run_concurrently(
        rows.sparkSession, [partial(cross_validate, i) for i in range(len(jobs))]
    )
    rank_order = [
        "correct DESC" if header.has_nominal_class else "rmse",
        "scheme_name",
        "_job",
    ]
    ranked_df = reduce(DataFrame.unionByName, results).selectExpr(
        "*", f"row_number() {over(['evaluation_mode'], rank_order)} AS rank_no"
    )
    best_index = next((row._job for row in ranked_df.where("rank_no = 1").collect()), 0)
    best_result = train(
        rows, header, replace(jobs[best_index], evaluation=Evaluation.NONE)
    )
    return ranked_df.drop("_job"), best_result.model


def log_rows_without_model(test: DataFrame, model: Model) -> None:
    """Log the number of test rows with null keys and the number with keys unseen in training."""
    keys = model.header.keys
    sizes_df = (
        model.header.typed(test)
        .groupBy(*quote_identifiers(keys))
        .agg(expr("count(*) AS _rows"))
    )
    reason_col = expr(f"if({all_not_null(quote_identifiers(keys))}, 'an unseen', 'no')")
    dropped_counts_df = (
        sizes_df.join(model.groups, list(keys), "left_anti")
        .groupBy(reason_col)
        .sum("_rows")
    )
    for reason, count in dropped_counts_df.collect():
        log.warning(
            "%d test rows are dropped for having %s %s", count, reason, "/".join(keys)
        )


def _model_to_resume(rows: DataFrame, settings: TrainingSettings) -> Model | None:
    if not settings.resume_from:
        return None
    saved_model = load_model(rows.sparkSession, settings.resume_from)
    if saved_model.scheme.name != settings.scheme.name:
        raise ModelError(
            f"a {saved_model.scheme.name} model cannot go on as {settings.scheme.name}"
        )
    return replace(saved_model, scheme=settings.scheme)


def _validate_header(
    rows: DataFrame, header: Header, settings: TrainingSettings, test: DataFrame | None
) -> Header:
    header = header.keyed_by(settings.stratum) if settings.stratum else header
    kind = settings.scheme.kind_for(header)
    if settings.evaluation is not Evaluation.NONE and kind not in (
        ModelKind.CLASSIFIER,
        ModelKind.REGRESSOR,
    ):
        raise SettingsError(f"a {kind} cannot be evaluated against a class")
    if (settings.per_label or settings.areas) and kind is not ModelKind.CLASSIFIER:
        raise SettingsError("per-label metrics and curve areas need a nominal class")
    if settings.batch_size and header.keys:
        raise SettingsError("batches cannot be combined with strata")
    if (test is None) == (settings.evaluation is Evaluation.SEPARATE_TEST):
        raise SettingsError(
            "a test input goes with the evaluation 'separate_test', and only that"
        )
    if test is not None:
        check_test_input(test, rows, header)
    if settings.model_folder:
        Folder(rows.sparkSession, settings.model_folder)
    return resolve_header(settings.scheme, rows, header, settings.row_key)


def _prepare_groups(
    rows: DataFrame, header: Header, settings: TrainingSettings
) -> tuple[DataFrame, Header]:
    typed_df = prepare_training_rows(rows, header, settings.row_key)
    needs_row_key = (
        settings.batch_size
        or settings.sample_size
        or settings.evaluation not in (Evaluation.NONE, Evaluation.SEPARATE_TEST)
    )
    if needs_row_key and not settings.row_key:
        typed_df = materialize(
            typed_df.withColumn(ROW_KEY, monotonically_increasing_id())
        )
    if settings.batch_size:
        return assign_batches(
            typed_df, ROW_KEY, settings.batch_size, BATCH
        ), header.keyed_by(BATCH)
    return typed_df, header


def _sample(
    grouped_df: DataFrame, header: Header, settings: TrainingSettings
) -> DataFrame:
    df = complete(grouped_df, header) if settings.complete_rows else grouped_df
    if sample_size := settings.sample_size:
        return materialize(
            reservoir_sample(df, sample_size, ROW_KEY, header.keys, settings.seed)
        )
    return df


def _with_folds(
    labelled_df: DataFrame, header: Header, settings: TrainingSettings
) -> DataFrame:
    class_field = header.target.name if header.has_nominal_class else None
    return assign_folds(
        labelled_df,
        ROW_KEY,
        settings.folds,
        class_field,
        header.keys,
        settings.seed,
        FOLD,
    )


def _fit_final_model(
    labelled_df: DataFrame,
    fold_stats_df: DataFrame | None,
    header: Header,
    settings: TrainingSettings,
) -> Model:
    """Fit on all rows, reusing the per-fold statistics unless a group may be too small for folds."""
    scheme = settings.scheme
    name = settings.model_name
    if fold_stats_df is None or header.keys or fold_stats_df.isEmpty():
        return fit_typed(scheme, labelled_df, header, name)
    return fit_from_statistics(
        scheme, scheme.merged(fold_stats_df, header), header, name
    )


def _published(
    model: Model, settings: TrainingSettings, ignored_fields: tuple[str, ...]
) -> Model:
    eligible_groups_df = model.groups.where(f"trained >= {settings.min_rows}")
    model = replace(model, groups=eligible_groups_df, ignored_fields=ignored_fields)
    if settings.model_folder:
        save_model(model, settings.model_folder)
    return model


def _predict_holdout(
    labelled_df: DataFrame, header: Header, settings: TrainingSettings
) -> tuple[Model | None, DataFrame | None]:
    if settings.evaluation is Evaluation.SPLIT:
        split_df = assign_split(
            labelled_df,
            ROW_KEY,
            settings.train_percent,
            header.keys,
            settings.seed,
            "_part",
        )
        train_df = split_df.where("_part = 'train'").drop("_part")
        test_df = split_df.where("_part = 'test'").drop("_part")
        model = fit_typed(settings.scheme, train_df, header)
        return model, model.predict(test_df)
    return None, None


def _compute_metrics(
    predictions_df: DataFrame, model: Model, settings: TrainingSettings
) -> DataFrame:
    include_relative = settings.evaluation is not Evaluation.PREQUENTIAL
    header = model.header
    outcomes_df = prediction_outcomes(predictions_df, model)
    metrics_df = compute_metrics(
        outcomes_df,
        header.target,
        header.keys,
        include_relative,
        settings.per_label,
        settings.areas,
    )
    metadata_exprs = {
        "scheme_name": literal(settings.scheme.name),
        "scheme_options": literal(settings.scheme.options_text),
        "evaluation_mode": literal(settings.evaluation),
    }
    report_df = metrics_df.selectExpr(*alias_expressions(metadata_exprs), "*")
    return report_df.where("total > 0") if settings.holds_rows_out else report_df


def _find_undersized_groups(model: Model, settings: TrainingSettings) -> DataFrame:
    min_rows_by_mode = {
        Evaluation.SPLIT: MIN_ROWS_TO_SPLIT,
        Evaluation.CROSS_VALIDATION: settings.folds,
    }
    undersized_df = model.groups.where(
        f"trained < {min_rows_by_mode.get(settings.evaluation, 0)}"
    )
    return undersized_df.select(*quote_identifiers(model.header.keys), "trained")


def _log_unevaluated(
    model: Model, settings: TrainingSettings, test: DataFrame | None
) -> None:
    """Warn about groups too small for holdout evaluation and test rows that have no model."""
    if settings.holds_rows_out:
        if undersized_count := _find_undersized_groups(model, settings).count():
            log.warning(
                "%d models have too few rows and are not evaluated", undersized_count
            )
    elif test is not None and model.header.keys:
        log_rows_without_model(test, model)
