"""Per-series linear forecasters, stored as a table and applied with joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DataType

from learnframe.errors import ModelError, SettingsError
from learnframe.fields import Field
from learnframe.forecasting.series import (
    ORDER,
    TIME_COL,
    SeriesLayout,
    get_series_tails,
)
from learnframe.functions.sql import (
    add,
    alias_expressions,
    array,
    literal,
    quote_identifier,
    quote_identifiers,
)
from learnframe.functions.time import MICROS_PER_SECOND, to_micros
from learnframe.operators.metrics import (
    with_regression_outcomes,
    aggregate_metrics,
    regression_metrics,
)
from learnframe.plans.joins import lookup, join_one_to_one
from learnframe.plans.ordering import lag_column_name, with_row_numbers, with_lags
from learnframe.sources.snapshots import SnapshotStore

ROW_NUMBER_COL = "_number"
# z-score for a two-sided 95% prediction interval, assuming normally distributed errors.
Z_95 = 1.96


@dataclass(frozen=True)
class Forecasters:
    """Linear autoregressive forecasters, one per series.

    Each target is an intercept plus a weighted sum of the time index, the previous ``lags`` values
    of all targets (latest first) and the overlays (exogenous variables).

    ``table`` has one row per series with these columns, where arrays have one entry per target:

    - ``intercepts`` and ``weights``, with the weights in the order above;
    - ``trained_rows`` and ``trained_until``, the time index and timestamp of the last training row;
    - ``period``, the duration of one index step. Like ``trained_until``, it is in microseconds;
    - ``error_sds``, the standard deviation of one-step errors, and ``step_sds``, that of the errors
      measured at each horizon. Both are nullable.
    """

    layout: SeriesLayout
    lags: int
    table: DataFrame

    @classmethod
    def from_coefficients(
        cls, coefficients_df: DataFrame, layout: SeriesLayout
    ) -> Forecasters:
        """Build single-target forecasters from a table with one column per coefficient.

        The columns are ``intercept``, ``trend``, ``lag1``, ``lag2``, ..., ``<overlay>_weight``,
        ``trained_rows``, ``trained_until``, ``step_seconds`` and, optionally, ``error_sd``.
        """
        lags = 0
        while f"lag{lags + 1}" in coefficients_df.columns:
            lags += 1
        weight_cols = ["trend", *(f"lag{k + 1}" for k in range(lags))]
        weight_cols += [f"{name}_weight" for name in layout.overlays]
        required_cols = [
            *layout.series,
            "intercept",
            *weight_cols,
            "trained_rows",
            "trained_until",
            "step_seconds",
        ]
        if missing_cols := [
            name for name in required_cols if name not in coefficients_df.columns
        ]:
            raise ModelError(
                f"the stored models are no forecasters: they lack {missing_cols}"
            )
        if len(layout.targets) != 1:
            raise ModelError("stored coefficients forecast exactly one target")
        exprs = {
            "intercepts": "array(double(intercept))",
            "weights": f"array({array(f'double({weight})' for weight in quote_identifiers(weight_cols))})",
            "trained_rows": "bigint(trained_rows)",
            "trained_until": to_micros(
                "trained_until", coefficients_df.schema["trained_until"].dataType
            ),
            "period": f"bigint(step_seconds * {MICROS_PER_SECOND}L)",
            "error_sds": f"array({Field('error_sd').typed(coefficients_df.schema)})",
            "step_sds": "cast(NULL AS array<array<double>>)",
        }
        return cls(
            layout,
            lags,
            coefficients_df.selectExpr(
                *quote_identifiers(layout.series), *alias_expressions(exprs)
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Forecasters:
        payload = (SnapshotStore(spark, folder).latest() or {}).get("forecasters")
        if not payload:
            raise ModelError(f"{folder} holds no forecasters")
        return cls(SeriesLayout(**payload["layout"]), payload["lags"], payload["table"])

    def save(self, folder: str) -> None:
        payload = {
            "layout": asdict(self.layout),
            "lags": self.lags,
            "table": self.table,
        }
        SnapshotStore(self.table.sparkSession, folder).publish({"forecasters": payload})

    @property
    def memory(self) -> int:
        """The number of lagged values that each forecast step uses."""
        return self.lags * len(self.layout.targets)

    def time_index(self, time_expr: str, row_number_expr: str) -> str:
        """Return SQL for a row's time index, or its row number if there is no time column."""
        return time_index_expr(time_expr) if self.layout.time else row_number_expr

    def drive(self, time_index: str, overlays: Sequence[str] = ()) -> list[str]:
        """Return SQL for each target's exogenous term: intercept, trend and overlays."""
        features = {0: time_index} | dict(enumerate(overlays, 1 + self.memory))
        return [
            add(
                [
                    f"intercepts[{j}]",
                    *(f"weights[{j}][{k}] * {value}" for k, value in features.items()),
                ]
            )
            for j in range(len(self.layout.targets))
        ]

    def step(
        self, exogenous_terms: Sequence[str], lag_values: Sequence[str]
    ) -> list[str]:
        """Return SQL for each target's one-step forecast. ``lag_values`` is latest first."""
        return [
            add(
                [
                    term,
                    *(
                        f"weights[{j}][{k}] * {value}"
                        for k, value in enumerate(lag_values, 1)
                    ),
                ]
            )
            for j, term in enumerate(exogenous_terms)
        ]

    def rolled(
        self, initial_path: str, steps_expr: str, exogenous_terms: Sequence[str]
    ) -> str:
        """Return SQL for a recursive multi-step forecast.

        One forecast is prepended to ``initial_path`` for each element of the array ``steps_expr``,
        which is bound to ``_turn``. ``initial_path`` and the result are arrays of points, latest
        first, where each point is an array of target values.
        """
        target_indices = range(len(self.layout.targets))
        lag_values = [
            f"_path[{lag}][{j}]" for lag in range(self.lags) for j in target_indices
        ]
        next_point = array(self.step(exogenous_terms, lag_values))
        return f"aggregate({steps_expr}, {initial_path}, (_path, _turn) -> array_prepend(_path, {next_point}))"


def forecast(
    forecasters: Forecasters,
    df: DataFrame,
    steps: int = 1,
    z: float = Z_95,
    time_offset: int | None = None,
) -> DataFrame:
    """Forecast each series from its history in ``df``, without refitting."""
    layout = replace(forecasters.layout, overlays=())
    tails_df = get_series_tails(layout.history(df), layout, forecasters.lags)
    time_type = layout.time and df.schema[layout.time].dataType
    return forecast_from(forecasters, tails_df, time_type, steps, z, time_offset)


def forecast_from(
    forecasters: Forecasters,
    tails_df: DataFrame,
    time_type: DataType | None,
    steps: int = 1,
    z: float = Z_95,
    time_offset: int | None = None,
) -> DataFrame:
    """Return one row per ``step`` for each series that has a forecaster and enough history.

    Each row has ``primed_rows``, ``time_offset`` (the number of periods from the end of training
    to the end of the history), ``time_index``, the time column and, for each target, the forecast,
    ``<target>_sd`` and bounds at ``z`` standard deviations. Future overlays are treated as 0.
    ``time_offset`` is required if the series have no time column and ``tails_df`` was built from
    only their latest rows.
    """
    if steps < 1:
        raise SettingsError("a forecast needs at least one step")
    layout = forecasters.layout
    origin = forecasters.time_index(
        "tail[0].time", "greatest(primed_rows, trained_rows)"
    )
    if time_offset is not None:
        origin = f"trained_rows + {time_offset}"
    forecast_path = forecasters.rolled(
        "tail.values", f"sequence(1, {steps})", forecasters.drive("(_origin + _turn)")
    )
    output_exprs = {
        "step": "_at + 1",
        "primed_rows": "primed_rows",
        "time_offset": "_origin - trained_rows",
        "time_index": "_origin + _at + 1",
    }
    if layout.time:
        output_exprs[layout.time] = layout.time_of(
            "tail[0].time + (_at + 1) * period", time_type
        )
    for j, target in enumerate(layout.targets):
        sd = f"coalesce(get(step_sds, _at)[{j}], error_sds[{j}] * sqrt(_at + 1))"
        output_exprs |= {
            target: f"_values[{j}]",
            f"{target}_sd": sd,
            f"{target}_lower_bound": f"_values[{j}] - {literal(float(z))} * {sd}",
            f"{target}_upper_bound": f"_values[{j}] + {literal(float(z))} * {sd}",
        }
    return (
        join_one_to_one(tails_df, forecasters.table, layout.series, "inner")
        .where(f"size(tail) >= {max(forecasters.lags, 1)}")
        .selectExpr("*", f"{origin} AS _origin")
        .selectExpr(
            "*",
            f"posexplode(reverse(slice({forecast_path}, 1, {steps}))) AS (_at, _values)",
        )
        .selectExpr(*quote_identifiers(layout.series), *alias_expressions(output_exprs))
    )


def extend(
    forecasters: Forecasters, df: DataFrame, steps: int = 1, z: float = Z_95
) -> DataFrame:
    """Return all input rows with each series' forecast rows appended.

    ``row_no`` numbers the input rows in arrival order and continues through the forecast rows,
    which are flagged by ``forecasted``. Targets are cast to double. The other input columns are
    null in forecast rows.
    """
    layout = forecasters.layout
    keys = quote_identifiers(forecasters.layout.series)
    forecast_df = forecast(forecasters, df, steps, z)
    history_df = with_row_numbers(
        df, layout.series, [layout.arrival], "row_no"
    ).withColumns(
        {
            target: col(quote_identifier(target)).cast("double")
            for target in layout.targets
        }
    )
    row_counts_df = df.groupBy(*keys).agg(expr("count(*) AS _rows"))
    output_cols = [layout.time] if layout.time else []
    output_cols += [
        f"{target}{suffix}"
        for target in layout.targets
        for suffix in ("", "_lower_bound", "_upper_bound")
    ]
    numbered_forecast_df = join_one_to_one(
        forecast_df, row_counts_df, layout.series, "inner"
    ).selectExpr(
        *keys,
        *quote_identifiers(output_cols),
        "_rows + step AS row_no",
        "true AS forecasted",
    )
    flagged_history_df = history_df.withColumn("forecasted", lit(False))
    return flagged_history_df.unionByName(
        numbered_forecast_df, allowMissingColumns=True
    )


def one_step_errors(forecasters: Forecasters, df: DataFrame) -> DataFrame:
    """Compute one-step forecast metrics per series and ``target`` on post-training rows."""
    layout = forecasters.layout
    lagged_df = with_lags(
        layout.history(df),
        layout.series,
        ORDER,
        layout.target_columns,
        forecasters.lags,
        ROW_NUMBER_COL,
    )
    is_new = (
        f"{TIME_COL} > trained_until"
        if layout.time
        else f"{ROW_NUMBER_COL} > trained_rows"
    )
    exogenous_terms = forecasters.drive(
        forecasters.time_index(TIME_COL, ROW_NUMBER_COL), layout.overlay_columns
    )
    predictions = forecasters.step(
        exogenous_terms, lag_columns(layout, forecasters.lags)
    )
    pairs = array(
        f"struct({literal(name)} AS target, {actual} AS _truth, {prediction} AS _forecast)"
        for name, actual, prediction in zip(
            layout.targets, layout.target_columns, predictions
        )
    )
    predictions_df = (
        lookup(lagged_df, forecasters.table, layout.series, "inner")
        .where(f"{is_new} AND {ROW_NUMBER_COL} > {forecasters.lags}")
        .selectExpr(*quote_identifiers(layout.series), f"inline({pairs})")
    )
    outcomes_df = with_regression_outcomes(predictions_df, "_truth", "_forecast")
    return aggregate_metrics(
        outcomes_df, regression_metrics(), [*layout.series, "target"]
    )


def time_index_expr(time_expr: str) -> str:
    """Return SQL for the time index of a ``TIME_COL`` value in a row joined to its forecaster."""
    return f"(trained_rows + coalesce(({time_expr} - trained_until) / period, 0D))"


def lag_columns(layout: SeriesLayout, lags: int) -> list[str]:
    return [
        lag_column_name(column, lag + 1)
        for lag in range(lags)
        for column in layout.target_columns
    ]
