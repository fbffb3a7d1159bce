"""Time series forecasting jobs that use stored or newly fitted forecasters."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from learnframe.forecasting import (
    LagForecaster,
    LagInputs,
    SeriesLayout,
    extend,
    fit_forecasters,
    forecast,
    forecast_by_calendar,
    forecast_into_overlay,
    hold_out,
    one_step_errors,
    order_violations,
    rebuild,
)
from learnframe.functions.sql import array
from learnframe.jobs.cases import (
    SERIES_ID,
    TIMESTAMPED_LAYOUT,
    resolve_output_dir,
    load_stored_forecasters,
)
from learnframe.operators.metrics import (
    with_regression_outcomes,
    aggregate_metrics,
    regression_metrics,
)
from learnframe.schemes import DecisionTree, LinearRegression, RandomForest, Scheme
from learnframe.sources.tables import read_table, write_rows

OVERLAY_LAYOUT = replace(TIMESTAMPED_LAYOUT, overlays=["x"])
TWO_TARGET_OVERLAY_LAYOUT = replace(OVERLAY_LAYOUT, targets=["y1", "y2"])

_BOUND_COLUMNS = ("y1_lower_bound", "y1_upper_bound")


def forecast_saved_models(
    spark: SparkSession, data_dir: str, output: str | None = None, steps: int = 7
) -> DataFrame:
    """Append forecasts and prediction intervals to each series using its stored forecaster."""
    extended_df = extend(
        load_stored_forecasters(spark, data_dir, TIMESTAMPED_LAYOUT),
        _points(spark, data_dir),
        steps,
    )
    output_df = write_rows(
        extended_df, f"{resolve_output_dir(spark, output)}/forecasts"
    )
    return output_df.select(
        SERIES_ID, "row_no", "ts", "y1", *_BOUND_COLUMNS, "forecasted"
    )


def forecast_rebuild(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit and save the forecaster of each series that is in time order, and forecast one step."""
    points_df = _points(spark, data_dir)
    status_df, forecasters = rebuild(
        points_df, OVERLAY_LAYOUT, f"{resolve_output_dir(spark, output)}/forecasters"
    )
    weight_exprs = [
        f"weights[0][{i}] AS {name}"
        for i, name in enumerate(["trend", "lag1", "lag2", "x_weight"])
    ]
    coefficients_df = forecasters.table.selectExpr(
        SERIES_ID, "intercepts[0] AS intercept", *weight_exprs
    )
    forecast_df = forecast(forecasters, points_df).selectExpr(
        SERIES_ID, "y1 AS next_y1"
    )
    return status_df.join(coefficients_df, SERIES_ID, "left").join(
        forecast_df, SERIES_ID, "left"
    )


def forecast_with_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the trailing rows that have a planned discount (the overlay) but no target values."""
    forecasters = load_stored_forecasters(spark, data_dir, OVERLAY_LAYOUT)
    filled_df = forecast_into_overlay(
        forecasters, _points(spark, data_dir), other_targets=["y2"]
    )
    return filled_df.select("point_id", SERIES_ID, "ts", "x", "y1", "forecasted")


def forecast_artificial_index(
    spark: SparkSession, data_dir: str, steps: int = 3
) -> DataFrame:
    """Forecast without timestamps, advancing the stored time index past rows seen since training."""
    forecasters = load_stored_forecasters(
        spark, data_dir, replace(TIMESTAMPED_LAYOUT, time=None)
    )
    forecast_df = forecast(forecasters, _points(spark, data_dir), steps)
    return forecast_df.select(SERIES_ID, "step", "time_offset", "time_index", "y1")


def forecast_two_targets(
    spark: SparkSession, data_dir: str, steps: int = 5
) -> DataFrame:
    """Jointly fit and forecast two targets, predicting each from the lag-1 values of both."""
    points_df = _points(spark, data_dir)
    forecasters = fit_forecasters(
        points_df, replace(TIMESTAMPED_LAYOUT, targets=["y1", "y2"]), lags=1
    )
    return forecast(forecasters, points_df, steps).select(SERIES_ID, "step", "y1", "y2")


def forecast_two_targets_with_overlay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save two-target forecasters with a discount overlay, and forecast the planned rows."""
    points_df = _points(spark, data_dir)
    forecasters = fit_forecasters(points_df, TWO_TARGET_OVERLAY_LAYOUT, lags=1)
    forecasters.save(f"{resolve_output_dir(spark, output)}/forecasters")
    filled_df = forecast_into_overlay(forecasters, points_df, by_clock=False)
    return filled_df.select("point_id", SERIES_ID, "ts", "x", "y1", "y2", "forecasted")


def forecast_calendar_periods(
    spark: SparkSession, data_dir: str, steps: int = 6
) -> DataFrame:
    """Infer each series' period in months and extrapolate its trend to calendar-aligned dates."""
    return forecast_by_calendar(
        read_table(spark, data_dir, "calendar_points"), TIMESTAMPED_LAYOUT, steps
    )


def forecast_confidence_bounds(
    spark: SparkSession, data_dir: str, steps: int = 5
) -> DataFrame:
    """Fit and forecast with 95% prediction intervals estimated from per-series, per-horizon errors."""
    points_df = _points(spark, data_dir)
    forecasters = fit_forecasters(points_df, TIMESTAMPED_LAYOUT, error_steps=steps)
    forecast_df = forecast(forecasters, points_df, steps)
    return forecast_df.selectExpr(
        SERIES_ID, "step", "y1", "y1_sd AS step_sd", *_BOUND_COLUMNS
    )


def forecast_learned_lags(
    spark: SparkSession, data_dir: str, output: str | None = None, steps: int = 7
) -> DataFrame:
    """Train on 12 lag features for each sufficiently long series and forecast its holdout rows."""
    train_df, holdout_df = hold_out(
        _points(spark, data_dir), TIMESTAMPED_LAYOUT, steps, min_rows=60
    )
    forecaster = LagForecaster.learn(
        train_df, TIMESTAMPED_LAYOUT, LinearRegression(ridge=0.1), error_steps=0
    )
    forecaster.save(f"{resolve_output_dir(spark, output)}/forecasters")
    joined_df = holdout_df.join(
        forecaster.forecast(train_df, steps).drop("ts"), [SERIES_ID, "step"]
    )
    return joined_df.selectExpr(SERIES_ID, "step", "ts", "y1 AS actual", "y1_predicted")


def forecast_learned_overlay_bounds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    steps: int = 7,
    scheme: Scheme = LinearRegression(ridge=0.05),
    layout: SeriesLayout = TWO_TARGET_OVERLAY_LAYOUT,
) -> DataFrame:
    """Fit multiple targets on lags and overlays, and forecast holdout rows with 95% intervals."""
    train_df, holdout_df = hold_out(
        _points(spark, data_dir), layout, steps, min_rows=60
    )
    forecaster = LagForecaster.learn(train_df, layout, scheme, lags=12)
    forecaster.save(f"{resolve_output_dir(spark, output)}/forecasters")
    forecast_df = forecaster.forecast(
        train_df, steps, future=holdout_df.drop("step", *layout.targets)
    )
    target_structs = array(
        f"""struct('{y}' AS target, ts, double({y}) AS actual, {y}_predicted AS predicted,
            {y}_lower_bound AS lower_bound, {y}_upper_bound AS upper_bound)"""
        for y in layout.targets
    )
    joined_df = forecast_df.join(holdout_df.drop("ts"), [SERIES_ID, "step"])
    return joined_df.selectExpr(SERIES_ID, "step", f"inline({target_structs})")


def forecast_backtest_bounds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    steps: int = 7,
    scheme: Scheme = RandomForest(trees=5, max_depth=9, min_leaf_rows=10),
) -> DataFrame:
    """Backtest a global tree model and derive prediction intervals from its per-horizon errors.

    The model is shared by all sufficiently long series. Returns the forecasts from every origin,
    including those for each series' holdout rows.
    """
    train_df, holdout_df = hold_out(
        _points(spark, data_dir), TIMESTAMPED_LAYOUT, steps, min_rows=60
    )
    lag_inputs = LagInputs(12, trend=False, relative=True)
    base_model = LagForecaster.learn(
        train_df,
        TIMESTAMPED_LAYOUT,
        scheme,
        lag_inputs,
        shared=True,
        z=1.96,
        error_steps=0,
    )
    backtest_df = base_model.backtest(train_df, steps)
    forecaster = base_model.bounded_by(backtest_df)
    forecaster.save(f"{resolve_output_dir(spark, output)}/forecasters")
    actuals_df = holdout_df.selectExpr(
        SERIES_ID, "step", "y1 AS actual", "true AS held_out"
    )
    forecast_df = forecaster.forecast_per_target(train_df, steps).join(
        actuals_df, [SERIES_ID, "step"]
    )
    combined_df = backtest_df.selectExpr("*", "false AS held_out").unionByName(
        forecast_df.drop("time")
    )
    base_cols = (SERIES_ID, "origin", "step", "held_out", "actual", "predicted")
    return forecaster.with_bounds(combined_df).select(
        *base_cols, "step_sd", "lower_bound", "upper_bound"
    )


def forecast_backtest_refit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    steps: int = 7,
    scheme: Scheme = DecisionTree(max_depth=9, min_leaf_rows=20),
) -> DataFrame:
    """Run an out-of-sample, walk-forward backtest of a global tree model with periodic refits.

    Returns error metrics per series and horizon over the second half of each series' history. All
    forecasts are written to ``<output>/backtest``.
    """
    lag_inputs = LagInputs(12, trend=False, relative=True)
    backtest_df = LagForecaster.backtest_with_refits(
        _points(spark, data_dir),
        TIMESTAMPED_LAYOUT,
        scheme,
        steps,
        lag_inputs,
        shared=True,
    )
    output_df = write_rows(backtest_df, f"{resolve_output_dir(spark, output)}/backtest")
    metric_exprs = {
        name: regression_metrics()[name] for name in ("total", "mae", "rmse")
    }
    metric_exprs |= {
        "bias": "avg(predicted - actual)",
        "step_sd": "stddev(predicted - actual)",
    }
    return aggregate_metrics(
        with_regression_outcomes(output_df, "actual", "predicted"),
        metric_exprs,
        [SERIES_ID, "step"],
    )


def evaluate_saved_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stored forecasters' one-step errors since training, to identify which need refitting."""
    forecasters = load_stored_forecasters(spark, data_dir, OVERLAY_LAYOUT)
    errors_df = one_step_errors(forecasters, _points(spark, data_dir))
    return errors_df.select(SERIES_ID, "total", "mae", "rmse")


def forecast_inferred_period(
    spark: SparkSession, data_dir: str, steps: int = 3
) -> DataFrame:
    """Fit a trend on the timestamps and forecast at each series' most frequent time interval."""
    points_df = _points(spark, data_dir)
    forecasters = fit_forecasters(
        points_df, TIMESTAMPED_LAYOUT, lags=0, min_rows=2, by_clock=True
    )
    return forecast(forecasters, points_df, steps).select(SERIES_ID, "step", "ts", "y1")


def series_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that violate ascending time order, which prevents refitting their series."""
    return order_violations(_points(spark, data_dir), TIMESTAMPED_LAYOUT)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_points")
