"""Forecast the targets of trailing rows that hold known future overlay (exogenous) values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from learnframe.errors import SettingsError
from learnframe.fields import ROW_KEY, Field, numeric
from learnframe.forecasting.forecasters import Forecasters
from learnframe.forecasting.series import ORDER, TIME_COL, get_series_tails
from learnframe.functions.arrays import matrix_times_vector, vector_sum
from learnframe.functions.sql import (
    any_not_null,
    array,
    literal,
    quote_identifier,
    quote_identifiers,
)
from learnframe.operators.validation import require_fields
from learnframe.plans.joins import lookup, join_one_to_one
from learnframe.plans.lineage import (
    materialize,
    materialize_per_group,
    collect_single_row,
)
from learnframe.plans.ordering import with_row_numbers
from learnframe.plans.recurrence import solve_linear_recurrence

_SORT_KEY = f"struct({TIME_COL}, {ROW_KEY})"


def forecast_into_overlay(
    forecasters: Forecasters,
    df: DataFrame,
    other_targets: Sequence[str] = (),
    by_clock: bool = True,
) -> DataFrame:
    """Fill in the targets of the rows after each series' last known target, one step per row.

    A row with a value in any of ``other_targets`` also counts as history. Returns every row with a
    non-null time, with targets cast to double and a ``forecasted`` flag. A step's time index is
    derived from its time if ``by_clock``, and otherwise from its position after the history.
    """
    layout = forecasters.layout
    keys = layout.series
    if not forecasters.lags:
        raise SettingsError("overlay forecasts need a forecaster with at least one lag")
    require_fields(df, numeric(*other_targets))
    points_df = layout.with_points(df).where(f"{TIME_COL} IS NOT NULL")
    forecastable_df = _get_forecastable_series(
        forecasters, df, points_df, other_targets
    )
    with_ends_df = lookup(
        points_df, forecastable_df.selectExpr(*quote_identifiers(keys), "_end"), keys
    )
    flagged_df = with_ends_df.selectExpr(
        "*", f"coalesce({_SORT_KEY} > _end, false) AS forecasted"
    )

    future_df = materialize(
        with_row_numbers(
            materialize(flagged_df.where("forecasted")), keys, ORDER, "_step"
        )
    )
    max_horizon = collect_single_row(future_df.selectExpr("max(_step)"))[0] or 0
    steps_df = _steps(forecasters, future_df, forecastable_df, by_clock)
    states_df = solve_linear_recurrence(steps_df, keys, max_horizon).toDF(
        *keys, "_step", "_state"
    )

    forecast_cols = {
        target: col("_state")[j] for j, target in enumerate(layout.targets)
    }
    observed_cols = {
        target: col(quote_identifier(target)).cast("double")
        for target in layout.targets
    }
    output_cols = [*quote_identifiers(df.columns), "forecasted"]
    filled_df = (
        future_df.join(states_df, [*keys, "_step"])
        .withColumns(forecast_cols)
        .selectExpr(*output_cols)
    )
    return (
        flagged_df.where("NOT forecasted")
        .withColumns(observed_cols)
        .selectExpr(*output_cols)
        .union(filled_df)
    )


def _get_forecastable_series(
    forecasters: Forecasters,
    df: DataFrame,
    points_df: DataFrame,
    other_targets: Sequence[str],
) -> DataFrame:
    """Return the series that can be forecast, with their forecaster, ``tail`` and ``_end``."""
    layout = forecasters.layout
    keys = layout.series
    target_exprs = [
        *layout.target_columns,
        *(Field(name).typed(df.schema) for name in other_targets),
    ]
    observed_df = points_df.where(any_not_null(target_exprs))
    ends_df = observed_df.groupBy(*quote_identifiers(keys)).agg(
        expr(f"max({_SORT_KEY}) AS _end")
    )
    tails_df = get_series_tails(layout.history(df), layout, forecasters.lags)
    eligible_df = join_one_to_one(tails_df, ends_df, keys, "inner").where(
        f"size(tail) = {forecasters.lags}"
    )
    return materialize_per_group(
        join_one_to_one(eligible_df, forecasters.table, keys, "inner"), keys
    )


def _steps(
    forecasters: Forecasters,
    future_df: DataFrame,
    forecastable_df: DataFrame,
    by_clock: bool,
) -> DataFrame:
    """Build the linear recurrence steps, with the last ``lags`` points (latest first) as state."""
    layout = forecasters.layout
    state_size = forecasters.memory
    num_targets = len(layout.targets)
    shift_rows = [
        literal([float(i == j) for j in range(state_size)])
        for i in range(state_size - num_targets)
    ]
    transition_matrix = array(
        [
            *(f"slice(weights[{j}], 2, {state_size})" for j in range(num_targets)),
            *shift_rows,
        ]
    )
    position = "(greatest(primed_rows, trained_rows) + _step)"
    time_index = forecasters.time_index(TIME_COL, position) if by_clock else position
    forcing_term = array(
        [
            *forecasters.drive(time_index, layout.overlay_columns),
            *["0D"] * (state_size - num_targets),
        ]
    )
    first_state = vector_sum(
        forcing_term, matrix_times_vector("matrix", "flatten(tail.values)")
    )
    projected_df = future_df.select(
        *quote_identifiers(layout.series), "_step", TIME_COL, *layout.overlay_columns
    )
    return lookup(projected_df, forecastable_df, layout.series).selectExpr(
        *quote_identifiers(layout.series),
        "_step AS step",
        f"{transition_matrix} AS matrix",
        f"if(_step = 1, {first_state}, {forcing_term}) AS push",
    )
