"""Online model training on streams. Load the models with ``load_model(spark, home.state_folder)``."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from learnframe.errors import SettingsError
from learnframe.fields import ROW_KEY, Header
from learnframe.functions.sql import alias_expressions, quote_identifiers
from learnframe.model import (
    Model,
    fit_typed,
    filter_labelled,
    resolve_header,
    prepare_training_rows,
)
from learnframe.operators.metrics import classification_metrics, aggregate_metrics
from learnframe.operators.scoring import prediction_outcomes
from learnframe.plans.ordering import with_running_sums
from learnframe.schemes import Incremental, Resumable, Scheme
from learnframe.schemes.base import DETAIL
from learnframe.sources.model_store import model_to_content, model_from_content
from learnframe.streaming.state import State, StreamHome

_COUNT_COLUMNS = ("total", "correct")
_ERROR_SUMS = {
    "measured": "count(_error)",
    "absolute": "coalesce(sum(abs(_error)), 0D)",
    "squared": "coalesce(sum(_error * _error), 0D)",
}
# Learning curve columns. A leading underscore marks a cumulative sum through the current block.
_CLASSIFICATION_CURVE_EXPRS = {
    "total": "total",
    "correct": "correct",
    "percent_so_far": "100D * _correct / _total",
}
_REGRESSION_CURVE_EXPRS = {
    "measured": "measured",
    "mae": "try_divide(absolute, measured)",
    "rmse": "sqrt(try_divide(squared, measured))",
    "mae_so_far": "try_divide(_absolute, _measured)",
    "rmse_so_far": "sqrt(try_divide(_squared, _measured))",
}


def train_on_stream(
    stream: DataFrame, scheme: Scheme, header: Header, row_key: str, home: StreamHome
) -> StreamingQuery:
    """Update the saved models with each micro-batch, adding models for new groups as they appear.

    Only the models of groups present in the micro-batch are recomputed and written.
    """
    if not isinstance(scheme, Resumable):
        raise SettingsError(f"{scheme.name} cannot learn batch by batch")
    header = _resolve_stream_header(scheme, stream, header, row_key)

    def process_batch(state: State, batch_df: DataFrame) -> State:
        return {
            "model": model_to_content(
                _fit_or_update_model(
                    _load_model_for_batch(state, batch_df), batch_df, scheme, header
                )
            )
        }

    training_df = filter_labelled(
        prepare_training_rows(stream, header, row_key), header
    )
    return home.fold(training_df, process_batch, keys=header.keys)


def prequential_stream(
    stream: DataFrame,
    scheme: Scheme,
    header: Header,
    row_key: str,
    home: StreamHome,
    block_size: int = 500,
) -> StreamingQuery:
    """Run prequential (test-then-train) evaluation on each row and record metrics per block.

    A block ends once its model has trained on ``block_size`` more rows; see
    :func:`read_learning_curve`. Micro-batches are processed in arrival order, and the rows within
    each in ``row_key`` order.
    """
    if not isinstance(scheme, Incremental):
        raise SettingsError(f"{scheme.name} cannot learn incrementally")
    if block_size < 1:
        raise SettingsError("the block size must be at least 1")
    header = _resolve_stream_header(scheme, stream, header, row_key)
    sum_exprs = _block_sum_exprs(header)
    block_keys = [*header.keys, "block_no"]

    def process_batch(state: State, batch_df: DataFrame) -> State:
        previous_model = _load_model_for_batch(state, batch_df)
        updated_model = _fit_or_update_model(previous_model, batch_df, scheme, header)
        initial_model = (
            replace(previous_model, groups=updated_model.groups)
            if previous_model
            else updated_model
        )
        predictions_df = initial_model.predict_in_turn(
            batch_df, ROW_KEY, afresh=not previous_model, keep_predictors=False
        )
        outcomes_df = prediction_outcomes(predictions_df, updated_model).selectExpr(
            "*", f"{DETAIL}.learned div {block_size} + 1 AS block_no"
        )
        home.append_once(
            aggregate_metrics(outcomes_df, sum_exprs, block_keys),
            f"batch-{state['batch_id']}",
        )
        return {"model": model_to_content(updated_model)}

    training_df = filter_labelled(
        prepare_training_rows(stream, header, row_key), header
    )
    return home.fold(training_df, process_batch, keys=header.keys)


def read_learning_curve(spark: SparkSession, home: StreamHome) -> DataFrame:
    """Return the per-block and cumulative metrics recorded by :func:`prequential_stream`.

    Classification reports accuracy. Regression reports errors over the rows that had a
    prediction, which are counted in ``measured``.
    """
    header = _load_model_from_state(home.state(spark)).header
    sum_columns = _block_sum_exprs(header)
    keys = header.keys
    sum_exprs = {name: f"sum({name})" for name in sum_columns}
    blocks_df = aggregate_metrics(home.appended(spark), sum_exprs, [*keys, "block_no"])
    cumulative_df = with_running_sums(
        blocks_df, keys, ["block_no"], {f"_{name}": name for name in sum_columns}
    )
    curve_exprs = (
        _CLASSIFICATION_CURVE_EXPRS
        if header.has_nominal_class
        else _REGRESSION_CURVE_EXPRS
    )
    return cumulative_df.selectExpr(
        *quote_identifiers(keys), "block_no", *alias_expressions(curve_exprs)
    )


def _block_sum_exprs(header: Header) -> dict[str, str]:
    if header.has_nominal_class:
        return {
            name: classification_metrics(header.labels)[name] for name in _COUNT_COLUMNS
        }
    return _ERROR_SUMS


def _resolve_stream_header(
    scheme: Scheme, stream: DataFrame, header: Header, row_key: str
) -> Header:
    if header.has_nominal_class and not header.labels:
        raise SettingsError("a stream's class labels must be declared")
    return resolve_header(scheme, stream, header, row_key)


def _load_model_from_state(state: State) -> Model | None:
    return model_from_content(state["model"]) if "model" in state else None


def _load_model_for_batch(state: State, batch_df: DataFrame) -> Model | None:
    model = _load_model_from_state(state)
    return model and model.among(batch_df)


def _fit_or_update_model(
    model: Model | None, batch_df: DataFrame, scheme: Scheme, header: Header
) -> Model:
    return (
        model.resumed(batch_df, ROW_KEY)
        if model
        else fit_typed(scheme, batch_df, header)
    )
