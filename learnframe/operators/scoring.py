"""Batch and streaming model scoring, and model evaluation on labelled data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnframe.errors import ModelError
from learnframe.fields import ModelKind, nominal
from learnframe.functions.sql import (
    alias_expressions,
    literal,
    null_if_empty,
    quote_identifier,
    quote_identifiers,
)
from learnframe.model import CHOICE, MODEL_NAME, PRIOR, Model
from learnframe.operators.evaluation import compute_metrics
from learnframe.operators.metrics import (
    with_classification_outcomes,
    with_regression_outcomes,
)
from learnframe.operators.moving_centres import assign_and_update
from learnframe.operators.validation import (
    require_distinct_labels,
    require_fields,
    warn_about_unmatched,
)
from learnframe.plans.lineage import collect_at_most, spread
from learnframe.schemes.base import DETAIL, PREDICTION, Incremental

MODEL_USED = "model_used"
UNABLE_TO_PREDICT = "Unable to predict"
MAX_MODELS_PER_ROW = 1000


def score(
    df: DataFrame,
    model: Model,
    probabilities: bool = False,
    default: Model | None = None,
    detail: str | None = None,
) -> DataFrame:
    """Append ``<class>_predicted``, or ``cluster_predicted``, to every row.

    ``probabilities`` adds ``<class>_<label>_predicted_prob`` and ``<class>_max_prob``, and
    ``detail`` names a column for scheme-specific output, such as a tree's leaf. A grouped model
    also adds ``model_used``. Rows from unseen groups fall back to the ``default`` model, or get
    nulls if there is none.
    """
    _check_can_score(df, model)
    outputs = prediction_columns(model, probabilities) | (
        {detail: DETAIL} if detail else {}
    )
    if model.header.keys or default:
        outputs = {MODEL_USED: MODEL_NAME} | outputs
    predictions_df = model.predict(df)
    if default is None:
        return _append_outputs(predictions_df, df, outputs)
    if (default.kind, default.outcomes) != (model.kind, model.outcomes):
        raise ModelError(
            "the default model must predict the same outcomes as the others"
        )
    primary_df = _append_outputs(
        predictions_df, df, {"_own": f"struct({', '.join(alias_expressions(outputs))})"}
    )
    outputs_with_fallback = {
        name: f"if(_own.{MODEL_USED} IS NULL, {expr}, _own.{quote_identifier(name)})"
        for name, expr in outputs.items()
    }
    return _append_outputs(default.predict(primary_df), df, outputs_with_fallback)


def score_by_name(
    df: DataFrame,
    models: Model | Mapping[str, Model],
    name_field: str,
    default_name: str | None = None,
    probabilities: bool = False,
) -> DataFrame:
    """Score each row with the model named in its ``name_field`` column.

    ``models`` is a grouped model, or a mapping of names to models that need only share the same
    outcomes. An empty name falls back to ``default_name``, and fails the job if that is not set.
    Rows with an unknown model name get a null ``model_used``, so they can be filtered out.
    """
    require_fields(df, [nominal(name_field)])
    error_expr = (
        f"raise_error({literal(f'{name_field} is empty and no default model is set')})"
    )
    fallback = error_expr if default_name is None else literal(default_name)
    name_expr = f"coalesce({null_if_empty(quote_identifier(name_field))}, {fallback})"
    if not isinstance(models, Model):
        return _score_per_model(df, models, name_expr, probabilities)
    _check_can_score(df, models)
    predictions_df = models.predict(df, name_expr)
    outputs = {MODEL_USED: MODEL_NAME} | prediction_columns(models, probabilities)
    return _append_outputs(predictions_df, df, outputs)


def score_with_all_models(
    df: DataFrame, models: Model, probabilities: bool = False
) -> DataFrame:
    """Score every row with every member of a small grouped model, in a single pass."""
    members = collect_at_most(
        models.groups.select("model_name"), MAX_MODELS_PER_ROW, "models"
    )
    model_names = (
        f"cast({literal([member.model_name for member in members])} AS array<string>)"
    )
    exploded_df = spread(df).withColumn(MODEL_USED, F.expr(f"explode({model_names})"))
    return score_by_name(exploded_df, models, MODEL_USED, "", probabilities)


def score_and_learn(
    df: DataFrame,
    model: Model,
    row_key: str,
    probabilities: bool = False,
    detail: str | None = None,
) -> tuple[DataFrame, Model]:
    """Score rows in key order, updating the model on each labelled row after scoring it.

    Returns the scored rows and the final model. A grouped model initializes a member for each new
    group. A clusterer is updated on every row it can assign and outputs no probabilities; for one
    with a fixed set of clusters, see ``operators.moving_centres``.
    """
    _check_can_score(df, model)
    if model.kind is ModelKind.CLUSTERER and not isinstance(model.scheme, Incremental):
        return assign_and_update(df, model, row_key)
    predictions_df, updated_model = model.learn_in_turn(df, row_key)
    outputs = prediction_columns(model, probabilities) | (
        {detail: DETAIL} if detail else {}
    )
    return _append_outputs(predictions_df, df, outputs), updated_model


def evaluate_model(
    df: DataFrame, model: Model, per_label: bool = False, areas: bool = False
) -> DataFrame:
    """Compute one metrics row per model on labelled data. Relative errors use the stored prior."""
    if model.kind not in (ModelKind.CLASSIFIER, ModelKind.REGRESSOR):
        raise ModelError(f"a {model.kind} cannot be evaluated against a class")
    require_fields(df, [model.header.target])
    warn_about_unmatched(df, model.header)
    by = () if model.member else model.header.keys
    outcomes_df = prediction_outcomes(model.predict(df), model)
    return compute_metrics(outcomes_df, model.header.target, by, True, per_label, areas)


def prediction_outcomes(predictions_df: DataFrame, model: Model) -> DataFrame:
    """Return outcomes for the ``Model.predict`` rows that have both a model and a target value."""
    target = model.header.target
    actual = target.typed(predictions_df.schema)
    labelled_df = predictions_df.where(
        f"{MODEL_NAME} IS NOT NULL AND {actual} IS NOT NULL"
    )
    if target.is_nominal:
        return with_classification_outcomes(
            labelled_df, target, PREDICTION, CHOICE, PRIOR
        )
    return with_regression_outcomes(labelled_df, actual, PREDICTION, f"{PRIOR}[0]")


def prediction_columns(model: Model, probabilities: bool) -> dict[str, str]:
    """Map output column names to SQL expressions over the result of ``Model.predict``."""
    if model.kind is ModelKind.REGRESSOR:
        return {f"{model.header.target.name}_predicted": PREDICTION}
    if model.kind is ModelKind.CLUSTERER:
        prefix = "cluster"
        prediction_expr = CHOICE
    else:
        prefix = model.header.target.name
        if probabilities:
            require_distinct_labels(model.header.target)
        fallback = f"if({MODEL_NAME} IS NULL, NULL, {literal(UNABLE_TO_PREDICT)})"
        prediction_expr = (
            f"coalesce(get({literal(model.outcomes)}, {CHOICE}), {fallback})"
        )
    outputs = {f"{prefix}_predicted": prediction_expr}
    if probabilities and model.outcomes:
        for index, outcome in enumerate(model.outcomes):
            outputs[f"{prefix}_{outcome}_predicted_prob"] = f"{PREDICTION}[{index}]"
        outputs[f"{prefix}_max_prob"] = f"array_max({PREDICTION})"
    return outputs


def _score_per_model(
    df: DataFrame, models: Mapping[str, Model], name_expr: str, probabilities: bool
) -> DataFrame:
    """Apply each model to its matching rows, using its own header, and union the results."""
    if (
        len({(*prediction_columns(m, probabilities), m.kind) for m in models.values()})
        != 1
    ):
        raise ModelError("there must be models, and all must predict the same outcomes")
    scored_dfs = []
    for name, model in models.items():
        _check_can_score(df, model)
        outputs = {MODEL_USED: f"if({MODEL_NAME} IS NULL, NULL, {literal(name)})"}
        predictions_df = model.predict(df.where(f"{name_expr} = {literal(name)}"))
        scored_dfs.append(
            _append_outputs(
                predictions_df, df, outputs | prediction_columns(model, probabilities)
            )
        )
    unmatched_df = df.where(
        f"NOT array_contains({literal(models.keys())}, {name_expr})"
    )
    output_cols = [MODEL_USED, *prediction_columns(model, probabilities)]
    scored_df = reduce(DataFrame.unionByName, scored_dfs)
    return scored_df.unionByName(
        unmatched_df.drop(*output_cols), allowMissingColumns=True
    )


def _check_can_score(df: DataFrame, model: Model) -> None:
    if model.kind is ModelKind.ASSOCIATOR:
        raise ModelError("an associator cannot score rows")
    warn_about_unmatched(df, model.header)


def _append_outputs(
    predictions_df: DataFrame, input_df: DataFrame, outputs: dict[str, str]
) -> DataFrame:
    passthrough_cols = [name for name in input_df.columns if name not in outputs]
    return predictions_df.selectExpr(
        *quote_identifiers(passthrough_cols), *alias_expressions(outputs)
    )
