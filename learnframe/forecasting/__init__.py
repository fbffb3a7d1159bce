"""Distributed forecasting for many time series of arbitrary length."""

from learnframe.forecasting.calendar import forecast_by_calendar
from learnframe.forecasting.fitting import fit_forecasters, rebuild
from learnframe.forecasting.forecasters import (
    Forecasters,
    extend,
    forecast,
    forecast_from,
    one_step_errors,
)
from learnframe.forecasting.learned import LagForecaster, LagInputs
from learnframe.forecasting.overlay import forecast_into_overlay
from learnframe.forecasting.series import SeriesLayout, hold_out, order_violations

__all__ = [
    "Forecasters",
    "LagForecaster",
    "LagInputs",
    "SeriesLayout",
    "extend",
    "fit_forecasters",
    "forecast",
    "forecast_by_calendar",
    "forecast_from",
    "forecast_into_overlay",
    "hold_out",
    "one_step_errors",
    "order_violations",
    "rebuild",
]
