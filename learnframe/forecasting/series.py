"""Time series column layout, ordering, and the recent values that initialize a forecaster."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from learnframe.errors import InputError, SettingsError
from learnframe.fields import ROW_KEY, Field, FieldType, numeric
from learnframe.functions.sql import (
    alias_expressions,
    all_not_null,
    array,
    columns,
    quote_identifier,
    quote_identifiers,
)
from learnframe.functions.time import (
    from_calendar_micros,
    from_micros,
    to_calendar_micros,
    to_micros,
)
from learnframe.operators.validation import require_columns, require_fields
from learnframe.plans.joins import lookup, join_one_to_one
from learnframe.plans.lineage import materialize, materialize_per_group
from learnframe.plans.ordering import lag_column_name, get_last_rows, with_lags

TIME_COL = "_time"
ORDER = (TIME_COL, ROW_KEY)


@dataclass(frozen=True)
class SeriesLayout:
    """The column roles of a time series table.

    ``series`` are the key columns that identify a series and ``arrival`` is a unique sequence
    number. The ``time`` column may hold timestamps, dates or numbers; without it, rows are equally
    spaced in arrival order. ``overlays`` are exogenous inputs whose future values are known in
    advance. Set ``by_calendar`` for monthly, quarterly or yearly periods, whose lengths vary.
    """

    series: Sequence[str]
    arrival: str
    targets: Sequence[str]
    time: str | None = None
    overlays: Sequence[str] = ()
    by_calendar: bool = False

    def __post_init__(self) -> None:
        for attr in ("series", "targets", "overlays"):
            object.__setattr__(self, attr, tuple(getattr(self, attr)))
        if not self.targets:
            raise SettingsError("a series needs at least one target")

    @property
    def target_columns(self) -> list[str]:
        return [f"_y{k}" for k in range(len(self.targets))]

    @property
    def overlay_columns(self) -> list[str]:
        return [f"_x{k}" for k in range(len(self.overlays))]

    def with_points(self, df: DataFrame) -> DataFrame:
        """Append ``ROW_KEY``, ``TIME_COL`` in microseconds, and the target and overlay columns.

        Missing or non-finite values become null in targets and 0 in overlays.
        """
        require_columns(
            df, [*self.series, self.arrival, *([self.time] if self.time else [])]
        )
        require_fields(df, numeric(*self.targets, *self.overlays))
        point_exprs = {
            ROW_KEY: quote_identifier(self.arrival),
            TIME_COL: self._micros(df),
        }
        for column, name in zip(self.target_columns, self.targets):
            point_exprs[column] = Field(name).typed(df.schema)
        for column, name in zip(self.overlay_columns, self.overlays):
            point_exprs[column] = f"coalesce({Field(name).typed(df.schema)}, 0D)"
        return df.selectExpr("*", *alias_expressions(point_exprs))

    def history(self, df: DataFrame) -> DataFrame:
        """Return the points whose series keys, time, row key and targets are all non-null."""
        required_cols = [*quote_identifiers(self.series), *ORDER, *self.target_columns]
        return (
            self.with_points(df)
            .where(all_not_null(required_cols))
            .select(*required_cols, *self.overlay_columns)
        )

    def time_of(self, micros: str, data_type: DataType) -> str:
        """Convert a ``TIME_COL`` expression back to the data type of the time column."""
        return (from_calendar_micros if self.by_calendar else from_micros)(
            micros, data_type
        )

    def _micros(self, df: DataFrame) -> str:
        if self.time is None:
            return "0L"
        if self.by_calendar:
            require_fields(df, [Field(self.time, FieldType.DATE)])
            return to_calendar_micros(quote_identifier(self.time))
        allowed_types = (FieldType.DATE, FieldType.NUMERIC)
        if not any(
            Field(self.time, field_type).suits(df.schema)
            for field_type in allowed_types
        ):
            raise InputError(f"the time field {self.time!r} must hold times or numbers")
        return to_micros(quote_identifier(self.time), df.schema[self.time].dataType)


def get_series_tails(
    history_df: DataFrame, layout: SeriesLayout, num_points: int
) -> DataFrame:
    """Return each series' row count as ``primed_rows`` and its last ``num_points`` as ``tail``.

    The points in ``tail`` are ordered latest first.
    """
    keys = quote_identifiers(layout.series)
    point_struct = f"struct({TIME_COL} AS time, {ROW_KEY} AS row, {array(layout.target_columns)} AS values)"
    latest_df = get_last_rows(history_df, layout.series, ORDER, max(num_points, 1))
    tail_expr = f"sort_array(collect_list({point_struct}), false)"
    tails_df = latest_df.groupBy(*keys).agg(*columns({"tail": tail_expr}))
    counts_df = history_df.groupBy(*keys).agg(*columns({"primed_rows": "count(*)"}))
    return join_one_to_one(tails_df, counts_df, layout.series, "left")


def order_violations(df: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Return out-of-order rows, whose time is earlier than the previous arrival's in the series."""
    if layout.time is None:
        raise SettingsError("series without a time field have no time order")
    cols_to_lag = [layout.arrival, layout.time]
    require_columns(df, [*layout.series, *cols_to_lag])
    output_cols = quote_identifiers([layout.arrival, *layout.series, layout.time])
    non_null_df = df.selectExpr(*output_cols).where(all_not_null(output_cols))
    previous_exprs = {
        f"previous_{name}": quote_identifier(lag_column_name(name, 1))
        for name in cols_to_lag
    }
    return (
        with_lags(non_null_df, layout.series, [layout.arrival], cols_to_lag, 1)
        .where(
            f"{quote_identifier(layout.time)} < {quote_identifier(lag_column_name(layout.time, 1))}"
        )
        .selectExpr(*output_cols, *alias_expressions(previous_exprs))
    )


def hold_out(
    df: DataFrame, layout: SeriesLayout, steps: int, min_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Hold out the last ``steps`` rows of each series that has at least ``min_rows`` history rows.

    Returns the training rows, and the holdout rows numbered by ``step``.
    """
    keys = quote_identifiers(layout.series)
    points_df = layout.with_points(df)
    tails_df = get_series_tails(layout.history(df), layout, steps)
    eligible_df = tails_df.where(f"primed_rows >= {max(min_rows, steps)}")
    holdout_keys_expr = (
        "reverse(transform(tail, _point -> struct(_point.time, _point.row))) AS _held"
    )
    holdout_keys_df = materialize_per_group(
        eligible_df.selectExpr(*keys, holdout_keys_expr), layout.series
    )
    sort_key = f"struct({TIME_COL} AS time, {ROW_KEY} AS row)"
    observed_df = points_df.where(all_not_null([TIME_COL, *layout.target_columns]))
    split_df = materialize(
        lookup(observed_df, holdout_keys_df, layout.series, "inner").selectExpr(
            *quote_identifiers(df.columns),
            f"int(array_position(_held, {sort_key})) AS step",
        )
    )
    return split_df.where("step = 0").drop("step"), split_df.where("step > 0")
