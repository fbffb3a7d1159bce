"""Trend forecasts for monthly, quarterly and yearly series, whose periods vary in length."""

from __future__ import annotations

from pyspark.sql import DataFrame

from learnframe.errors import SettingsError
from learnframe.fields import Field, FieldType
from learnframe.forecasting.series import SeriesLayout
from learnframe.functions.sql import (
    alias_expressions,
    all_not_null,
    columns,
    let,
    quote_identifier,
    quote_identifiers,
)
from learnframe.operators.validation import require_fields


def forecast_by_calendar(
    df: DataFrame, layout: SeriesLayout, steps: int = 1
) -> DataFrame:
    """Forecast the next ``steps`` periods of each series from a least squares trend over months.

    ``period_months`` is the most frequent gap between a series' distinct months, with ties going
    to the shortest. A series that covers a single month has no period and produces no rows.

    Forecast timestamps use the latest row's time of day. They fall on the last day of the month if
    all input rows do. Otherwise they use the most frequent day of the month, with ties going to
    the latest, clamped to the length of the month.
    """
    if layout.time is None or steps < 1:
        raise SettingsError(
            "a calendar forecast needs a time field and at least one step"
        )
    require_fields(df, [Field(layout.time, FieldType.DATE)])
    keys = quote_identifiers(layout.series)
    targets = layout.target_columns
    history_df = layout.with_points(df).selectExpr(
        *keys,
        *targets,
        f"cast({quote_identifier(layout.time)} AS timestamp_ntz) AS _at",
        "12 * year(_at) + month(_at) AS _month",
    )
    # Aggregation state per series is bounded by its distinct months and days, not its row count.
    agg_exprs = {
        "_months": "sort_array(collect_set(_month))",
        "_day": "if(bool_and(date(_at) = last_day(_at)), 31, -mode(-day(_at), true))",
        "_latest": "max(_at)",
        "_ahead": "max(_month) - avg(_month)",
    }
    agg_exprs |= {
        y: f"struct(avg({y}) AS mean, regr_slope({y}, _month) AS slope)"
        for y in targets
    }
    valid_df = history_df.where(all_not_null([*keys, *targets, "_at"]))
    series_stats_df = valid_df.groupBy(*keys).agg(*columns(agg_exprs))

    gaps = "transform(slice(_months, 2, size(_months)), (_m, _i) -> _m - _months[_i])"
    gap_sort_key = (
        "_gap -> struct(size(array_remove(_gaps, _gap)) AS others, _gap AS gap)"
    )
    period = let(
        "_gaps",
        gaps,
        f"array_min(transform(array_distinct(_gaps), {gap_sort_key})).gap",
    )
    with_period_df = series_stats_df.where("size(_months) > 1").selectExpr(
        "*", f"{period} AS period_months"
    )
    month_start = "add_months(trunc(_latest, 'month'), step * period_months)"
    forecast_date = f"least(date_add({month_start}, _day - 1), last_day({month_start}))"
    time_type = df.schema[layout.time].dataType.simpleString()
    output_exprs = {
        layout.time: f"cast(_latest + ({forecast_date} - date(_latest)) AS {time_type})"
    }
    for name, y in zip(layout.targets, targets):
        output_exprs[name] = f"{y}.mean + {y}.slope * (_ahead + step * period_months)"
    return with_period_df.selectExpr(
        "*", f"explode(sequence(1, {steps})) AS step"
    ).selectExpr(*keys, "step", "period_months", *alias_expressions(output_exprs))
