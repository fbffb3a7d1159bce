"""Fit a linear forecaster per series and estimate its forecast error."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from learnframe.errors import ModelError
from learnframe.forecasting.forecasters import (
    ROW_NUMBER_COL,
    Forecasters,
    time_index_expr,
    lag_columns,
)
from learnframe.forecasting.series import (
    ORDER,
    TIME_COL,
    SeriesLayout,
    order_violations,
)
from learnframe.functions.sql import (
    alias_expressions,
    all_not_null,
    array,
    columns,
    quote_identifiers,
)
from learnframe.plans.joins import lookup, join_one_to_one, upsert
from learnframe.plans.lineage import (
    materialize,
    materialize_per_group,
    run_concurrently,
)
from learnframe.plans.moments import fit_least_squares, compute_pairwise_moments
from learnframe.plans.ordering import lag_column_name, with_lags
from learnframe.sources.snapshots import SnapshotStore


def fit_forecasters(
    df: DataFrame,
    layout: SeriesLayout,
    lags: int = 2,
    min_rows: int = 20,
    by_clock: bool = False,
    error_steps: int = 0,
) -> Forecasters:
    """Fit least squares forecasters to series with at least ``min_rows`` rows and a full-rank fit.

    The time index is the row number in the history or, with ``by_clock``, the number of elapsed
    periods. A series' period is the most frequent gap between its distinct timestamps, with ties
    going to the shortest. Prediction intervals up to horizon ``error_steps`` use the errors
    measured at each horizon; beyond that they grow with the square root of the horizon.
    """
    keys = layout.series
    cols_to_lag = [*layout.target_columns, *layout.overlay_columns, TIME_COL]
    max_lag = max(lags + error_steps - 1, lags, 1)
    lagged_df = materialize(
        with_lags(layout.history(df), keys, ORDER, cols_to_lag, max_lag, ROW_NUMBER_COL)
    )
    timing_df = compute_series_timing(lagged_df, layout).where(
        f"trained_rows >= {min_rows}"
    )
    train_df = lagged_df.where(f"{ROW_NUMBER_COL} > {lags}")
    if by_clock:
        timing_df = materialize_per_group(timing_df, keys)
        coefficients_df = _fit_coefficients(
            lookup(train_df, timing_df, keys), layout, lags, time_index_expr(TIME_COL)
        )
    else:
        coefficients_df = _fit_coefficients(train_df, layout, lags, ROW_NUMBER_COL)
    models_df = materialize_per_group(
        join_one_to_one(coefficients_df, timing_df, keys, "inner"), keys
    )
    if error_steps:
        backtest_forecasters = Forecasters(
            layout if by_clock else replace(layout, time=None), lags, models_df
        )
        step_errors_df = _compute_step_errors(
            backtest_forecasters, train_df, error_steps
        )
        with_errors_df = join_one_to_one(
            models_df.drop("step_sds"), step_errors_df, keys, "left"
        )
        models_df = materialize_per_group(with_errors_df, keys)
    return Forecasters(layout, lags, models_df)


def rebuild(
    df: DataFrame, layout: SeriesLayout, folder: str, lags: int = 2, min_rows: int = 20
) -> tuple[DataFrame, Forecasters]:
    """Refit the series whose rows arrived in time order and upsert them into ``folder``.

    Returns each series' history length ``n`` and ``status`` ('ok', 'unordered' or 'unfit'), along
    with the refitted forecasters. All other series keep their previously saved forecaster.
    """
    spark = df.sparkSession
    keys = layout.series
    existing = SnapshotStore(spark, folder).latest() and Forecasters.load(spark, folder)
    if existing and (existing.layout, existing.lags) != (layout, lags):
        raise ModelError(f"{folder} holds forecasters of another form")
    fitted, arrival_stats_df = run_concurrently(
        spark,
        [
            lambda: fit_forecasters(df, layout, lags, min_rows),
            lambda: _compute_arrival_stats(df, layout),
        ],
    )
    status_expr = """CASE WHEN violations > 0 THEN 'unordered'
        WHEN weights IS NULL THEN 'unfit' ELSE 'ok' END AS status"""
    status_df = join_one_to_one(
        arrival_stats_df, fitted.table, keys, "left"
    ).selectExpr("*", status_expr)
    valid_df = status_df.where("status = 'ok'").selectExpr(
        *quote_identifiers(fitted.table.columns)
    )
    replace(
        fitted, table=upsert(existing.table, valid_df, keys) if existing else valid_df
    ).save(folder)
    return status_df.selectExpr(*quote_identifiers(keys), "status", "n"), replace(
        fitted, table=valid_df
    )


def _fit_coefficients(
    lagged_df: DataFrame, layout: SeriesLayout, lags: int, time_index: str
) -> DataFrame:
    features = [
        f"double({time_index})",
        *lag_columns(layout, lags),
        *layout.overlay_columns,
    ]
    moments_df = compute_pairwise_moments(
        lagged_df, layout.series, [*features, *layout.target_columns]
    )
    fits_df = fit_least_squares(
        moments_df, layout.series, len(features), len(layout.targets)
    )
    return fits_df.where(f"rank = {len(features)}").selectExpr(
        *quote_identifiers(layout.series),
        "intercepts",
        "weights",
        f"transform(residuals, _sum -> sqrt(try_divide(_sum, n - {len(features) + 1}))) AS error_sds",
        "cast(NULL AS array<array<double>>) AS step_sds",
    )


def _compute_step_errors(
    forecasters: Forecasters, lagged_df: DataFrame, steps: int
) -> DataFrame:
    """Compute each series' ``step_sds`` with a rolling-origin backtest over its history.

    Each row evaluates the forecast whose origin is ``steps`` rows earlier. The last row also
    evaluates the more recent origins, whose longer horizons extend past the end of the history.
    """
    layout = forecasters.layout
    lags = forecasters.lags
    keys = quote_identifiers(forecasters.layout.series)
    origin_offsets = (
        f"sequence(if({ROW_NUMBER_COL} = trained_rows, 1, {steps}), {steps})"
    )
    backtest_df = (
        lookup(lagged_df, forecasters.table, layout.series, "inner")
        .selectExpr("*", f"explode({origin_offsets}) AS _reach")
        .where(f"{ROW_NUMBER_COL} - _reach >= {lags}")
    )

    def value_at_step(column: str, step: int) -> str:
        lag_cols = [
            column,
            *(lag_column_name(column, offset) for offset in range(1, lags + steps)),
        ]
        return f"get({array(lag_cols)}, _reach - ({step}))"

    lag_values = [
        value_at_step(y, -lag) for lag in range(lags) for y in layout.target_columns
    ]
    errors = []
    for step in range(1, steps + 1):
        time_index = forecasters.time_index(
            value_at_step(TIME_COL, step), f"({ROW_NUMBER_COL} - _reach + {step})"
        )
        exogenous_terms = forecasters.drive(
            time_index, [value_at_step(x, step) for x in layout.overlay_columns]
        )
        forecast_cols = [f"{y}_step{step}" for y in layout.target_columns]
        forecast_exprs = dict(
            zip(
                forecast_cols,
                forecasters.step(exogenous_terms, lag_values[: forecasters.memory]),
            )
        )
        backtest_df = backtest_df.selectExpr("*", *alias_expressions(forecast_exprs))
        lag_values = forecast_cols + lag_values
        errors.append(
            [
                f"{value_at_step(y, step)} - {name}"
                for y, name in zip(layout.target_columns, forecast_cols)
            ]
        )
    stddevs = array(
        array(f"stddev({error})" for error in step_errors) for step_errors in errors
    )
    return backtest_df.groupBy(*keys).agg(*columns({"step_sds": stddevs}))


def _compute_arrival_stats(df: DataFrame, layout: SeriesLayout) -> DataFrame:
    keys = quote_identifiers(layout.series)
    is_history = all_not_null([TIME_COL, *layout.target_columns])
    flags_df = layout.with_points(df).selectExpr(
        *keys, f"int({is_history}) AS n", "0 AS violations"
    )
    if layout.time:
        flags_df = flags_df.union(
            order_violations(df, layout).selectExpr(*keys, "0", "1")
        )
    totals_df = flags_df.groupBy(*keys).agg(
        *columns({"n": "sum(n)", "violations": "sum(violations)"})
    )
    return materialize_per_group(totals_df, layout.series)


def compute_series_timing(lagged_df: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Compute ``trained_rows``, ``trained_until`` and ``period`` for each series.

    ``lagged_df`` must include the lag-1 time column.
    """
    keys = quote_identifiers(layout.series)
    gaps_df = lagged_df.selectExpr(
        *keys,
        TIME_COL,
        *alias_expressions({"_gap": f"{TIME_COL} - {lag_column_name(TIME_COL, 1)}"}),
    )
    gap_counts_df = gaps_df.groupBy(*keys, "_gap").agg(
        *columns({"_rows": "count(*)", TIME_COL: f"max({TIME_COL})"})
    )
    agg_exprs = {
        "trained_rows": "sum(_rows)",
        "trained_until": f"max({TIME_COL})",
        "period": "min_by(_gap, struct(-_rows, _gap)) FILTER (WHERE _gap > 0)",
    }
    return gap_counts_df.groupBy(*keys).agg(*columns(agg_exprs))
