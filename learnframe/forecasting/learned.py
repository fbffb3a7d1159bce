"""Forecasters that train any regression scheme on lag features and overlays (exogenous inputs).

All computation is based on forecast origins: one row per series, target and starting point. An
origin holds its row number in ``ROW_NUMBER_COL``, the latest values in ``_path`` and the future
rows in ``_plan``. Each step predicts all origins at once, so a backtest from every row takes no
more passes than a single forecast. Linear models, and models that predict in Python, compute all
steps of an origin in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnframe.errors import ModelError, SettingsError
from learnframe.fields import ROW_KEY, Field, Header, numeric
from learnframe.forecasting.fitting import compute_series_timing
from learnframe.forecasting.forecasters import ROW_NUMBER_COL, Z_95
from learnframe.forecasting.series import (
    ORDER,
    TIME_COL,
    SeriesLayout,
    get_series_tails,
)
from learnframe.functions.sql import (
    alias_expressions,
    all_not_null,
    array,
    columns,
    column_list_sql,
    literal,
    quote_identifiers,
)
from learnframe.kernels.records import FEATURES_COL
from learnframe.kernels.recursion import MAX_JUMP, RecursiveForecaster
from learnframe.model import Model, fit
from learnframe.plans.inference import OUTPUTS, with_outputs
from learnframe.plans.joins import lookup, join_one_to_one
from learnframe.plans.lineage import materialize, materialize_per_group
from learnframe.plans.ordering import first_rows, lag_column_name, with_lags
from learnframe.plans.projections import (
    add_optimizer_barrier,
    with_expensive_columns,
    with_long_expressions,
)
from learnframe.schemes.base import PREDICTION, Scheme
from learnframe.schemes.features import get_feature_layout
from learnframe.schemes.linear import FIT, LinearModel
from learnframe.schemes.sharded import ShardedScheme
from learnframe.sources.model_store import model_to_content, model_from_content
from learnframe.sources.snapshots import SnapshotStore

# The query plan grows with every step, so its lineage is truncated after this many steps.
STEPS_PER_PLAN = 8
# A backtest shuffles runs of this many consecutive origins, which share their values and model fit.
ORIGINS_PER_RUN = 128
_TARGET_COL = "_target"
_VALUE_COL = "_value"
_TREND_COL = "_trend"


@dataclass(frozen=True)
class LagInputs:
    """Model features: ``lags`` previous values, the overlays and, if ``trend``, the row number.

    If ``relative``, values are standardized by the mean and standard deviation of those lags, so
    that one model can serve series of any level and scale.
    """

    lags: int = 12
    trend: bool = True
    relative: bool = False

    def __post_init__(self) -> None:
        if self.lags < 1 + self.relative:
            raise SettingsError(
                "a learned forecaster needs a lag, and a relative one two"
            )

    def at_step(self, layout: SeriesLayout, step: int) -> dict[str, str]:
        """Return the predictor expressions at ``step`` for the output of :meth:`with_units`."""
        predictors = {_TREND_COL: f"{ROW_NUMBER_COL} + {step}"} if self.trend else {}
        values_col = "_measured" if self.relative else "_path"
        predictors |= {f"_lag{k + 1}": f"{values_col}[{k}]" for k in range(self.lags)}
        future_row = f"get(_plan, {step - 1})"
        return predictors | {
            x: f"coalesce({future_row}.{x}, 0D)" for x in layout.overlay_columns
        }

    def with_units(self, origins_df: DataFrame) -> DataFrame:
        if not self.relative:
            return origins_df
        lag_values = f"slice(_path, 1, {self.lags})"
        mean_template = (
            f"aggregate({lag_values}, 0D, (_sum, _v) -> _sum + {{}}) / {self.lags}"
        )
        for name, expr in {
            "_level": mean_template.format("_v"),
            "_unit": f"sqrt({mean_template.format('pow(_v - _level, 2)')})",
            "_measured": f"transform({lag_values}, _v -> {self.measured('_v')})",
        }.items():
            origins_df = with_expensive_columns(origins_df, {name: expr})
        return origins_df

    def measured(self, value: str) -> str:
        if not self.relative:
            return value
        clipped = (
            f"least(greatest(({value} - _level) / _unit, {-MAX_JUMP}), {MAX_JUMP})"
        )
        return f"if(_unit > 0, {clipped}, 0D)"

    def restored(self, standardized: str) -> str:
        return f"_level + _unit * {standardized}" if self.relative else standardized


@dataclass(frozen=True)
class LagForecaster:
    """Models that predict each target from ``inputs``, along with the ``periods`` of the series.

    ``errors``, if estimated, holds the error standard deviations (``step_sds``) per series, target
    and horizon. Prediction intervals extend ``z`` standard deviations either side of a forecast.
    """

    layout: SeriesLayout
    inputs: LagInputs
    z: float
    model: Model
    periods: DataFrame
    errors: DataFrame | None = None

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        layout: SeriesLayout,
        scheme: Scheme,
        lags: int | LagInputs = 12,
        shared: bool = False,
        z: float = Z_95,
        error_steps: int = 7,
    ) -> LagForecaster:
        """Train one model per target and series or, if ``shared``, one per target for all series.

        The first ``error_steps`` steps get prediction intervals from an in-sample backtest.
        """
        inputs = LagInputs(lags) if isinstance(lags, int) else lags
        lagged_df = _build_lag_features(df, layout, inputs.lags)
        model = _fit_models(scheme, lagged_df, layout, inputs, shared)
        forecaster = cls(
            layout, inputs, z, model, materialize(_infer_periods(lagged_df, layout))
        )
        if not error_steps:
            return forecaster
        return forecaster.bounded_by(
            forecaster._backtest(lagged_df, error_steps), was_learned=True
        )

    def backtest(self, df: DataFrame, steps: int) -> DataFrame:
        """Forecast ``steps`` ahead from every row that has a full set of lags.

        Returns the series keys, ``target``, ``origin`` (the 1-based row number), ``step``, and the
        ``actual`` and ``predicted`` values. Only target values up to the origin are used, but later
        overlays are treated as known. Steps beyond the end of a series are dropped.
        """
        return materialize(
            self._backtest(_build_lag_features(df, self.layout, 1), steps)
        )

    @classmethod
    def backtest_with_refits(
        cls,
        df: DataFrame,
        layout: SeriesLayout,
        scheme: Scheme,
        steps: int,
        lags: int | LagInputs = 12,
        shared: bool = False,
        shares: Sequence[float] = (0.5, 0.75),
    ) -> DataFrame:
        """Run an out-of-sample :meth:`backtest`, refitting on expanding training windows.

        ``shares`` are increasing fractions; each defines a fit on that leading fraction of every
        series, rounded down. An origin uses the latest fit that ends at or before it, and reports
        that fit's 1-based ``fit_no`` and last training row number, ``trained_until``. Earlier
        origins are dropped, and a fit with no training examples predicts null. All fits are trained
        in the same passes. Each series is split by its own row count, so a ``shared`` model may be
        trained on later timestamps from other series.
        """
        if not shares or any(a >= b for a, b in zip([0, *shares], [*shares, 1])):
            raise SettingsError(
                "the shares of the fits must rise and lie between 0 and 1"
            )
        inputs = LagInputs(lags) if isinstance(lags, int) else lags
        lagged_df = _build_lag_features(df, layout, inputs.lags)
        series_keys = layout.series
        cutoffs = array(
            f"floor(count(*) * {literal(float(fraction))})" for fraction in shares
        )
        cutoffs_df = lagged_df.groupBy(*quote_identifiers(series_keys)).agg(
            *columns({"_ends": cutoffs})
        )
        with_cutoffs_df = lookup(
            lagged_df, materialize_per_group(cutoffs_df, series_keys), series_keys
        )
        fit_cutoff = "try_element_at(_ends, fit_no)"

        per_fit_df = with_cutoffs_df.selectExpr(
            "*", f"explode(sequence(1, {len(shares)})) AS fit_no"
        )
        train_df = per_fit_df.where(f"{ROW_NUMBER_COL} <= {fit_cutoff}")
        model = _fit_models(scheme, train_df, layout, inputs, shared, ["fit_no"])

        latest_fit = f"nullif(size(filter(_ends, _end -> _end <= {ROW_NUMBER_COL})), 0)"
        origins_df = with_cutoffs_df.selectExpr(
            "*", f"{latest_fit} AS fit_no", f"{fit_cutoff} AS trained_until"
        )
        forecaster = cls(layout, inputs, Z_95, model, _infer_periods(lagged_df, layout))
        return materialize(
            forecaster._backtest(origins_df, steps, ["fit_no", "trained_until"])
        )

    def bounded_by(
        self, backtest_df: DataFrame, was_learned: bool = False
    ) -> LagForecaster:
        """Return a copy with the errors' sample standard deviation per series, target and step.

        Set ``was_learned`` if the backtest ran on the training rows. In-sample errors are biased
        low, especially for small training sets, so Akaike's correction factor is then applied.
        """
        keys = quote_identifiers([*self.layout.series, _TARGET_COL])
        target_index = f"int(array_position({literal(self.layout.targets)}, target)) - 1 AS {_TARGET_COL}"
        stddev_df = backtest_df.selectExpr("*", target_index).groupBy(*keys, "step")
        stddev_df = stddev_df.agg(F.expr("stddev(actual - predicted) AS sd"))
        if was_learned:
            num_params = len(self.model.header.predictors) + 1
            correction = (
                f"sqrt((trained + {num_params}) / greatest(trained - {num_params}, 1))"
            )
            stddev_df = lookup(
                materialize(stddev_df), self.model.groups, self.model.header.keys
            )
            stddev_df = stddev_df.withColumn("sd", F.expr(f"sd * {correction}"))
        stddev_by_step = F.expr(
            "map_from_entries(collect_list(struct(step, sd))) AS step_sds"
        )
        return replace(
            self, errors=materialize(stddev_df.groupBy(*keys).agg(stddev_by_step))
        )

    def with_bounds(self, forecasts_df: DataFrame) -> DataFrame:
        """Append ``step_sd``, ``lower_bound`` and ``upper_bound`` to forecasts in backtest format.

        The columns are null for steps that have no error estimate.
        """
        series_keys = self.layout.series
        stddev = "double(NULL)"
        joined_df = forecasts_df
        if self.errors is not None:
            target_name = f"{literal(self.layout.targets)}[{_TARGET_COL}] AS target"
            errors_df = self.errors.selectExpr(
                *quote_identifiers(series_keys), target_name, "step_sds"
            )
            joined_df = lookup(forecasts_df, errors_df, [*series_keys, "target"])
            stddev = "step_sds[step]"
        margin = f"{literal(float(self.z))} * {stddev}"
        return joined_df.selectExpr(
            *quote_identifiers(forecasts_df.columns),
            f"{stddev} AS step_sd",
            f"predicted - {margin} AS lower_bound",
            f"predicted + {margin} AS upper_bound",
        )

    def forecast(
        self, df: DataFrame, steps: int = 1, future: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per series and ``step`` with its time, ``<target>_predicted`` and bounds.

        Forecasts are recursive: each prediction is an input to the next step. Rows of ``future``
        supply the time and overlays of each step; their targets are ignored. Steps without such a
        row are spaced by the period of the series, with overlays set to 0.
        """
        layout = self.layout
        aggregations = {layout.time: "any_value(time)"} if layout.time else {}
        for target in layout.targets:
            for name in ("predicted", "lower_bound", "upper_bound"):
                target_filter = f"FILTER (WHERE target = {literal(target)})"
                aggregations[f"{target}_{name}"] = f"max({name}) {target_filter}"
        forecasts_df = self.with_bounds(self.forecast_per_target(df, steps, future))
        return forecasts_df.groupBy(*quote_identifiers(layout.series), "step").agg(
            *columns(aggregations)
        )

    def forecast_per_target(
        self, df: DataFrame, steps: int = 1, future: DataFrame | None = None
    ) -> DataFrame:
        """Return forecasts in :meth:`backtest` format, with ``time`` in place of ``actual``."""
        layout, time_expr = self.layout, "NULL"
        if layout.time:
            last_time = "coalesce(try_element_at(_plan, -1)._time, _end)"
            extrapolated_time = (
                f"{last_time} + (step - coalesce(array_size(_plan), 0)) * period"
            )
            micros = f"coalesce(get(_plan, step - 1).{TIME_COL}, {extrapolated_time})"
            time_expr = layout.time_of(micros, df.schema[layout.time].dataType)
        return self._continued(
            self._ends(df, steps, future), steps, f"{time_expr} AS time"
        )

    def save(self, folder: str) -> None:
        config = {"layout": asdict(self.layout), "inputs": asdict(self.inputs)}
        content = vars(self) | config | {"model": model_to_content(self.model)}
        SnapshotStore(self.periods.sparkSession, folder).publish(
            {"lag_forecaster": content}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LagForecaster:
        content = (SnapshotStore(spark, folder).latest() or {}).get("lag_forecaster")
        if not content or "inputs" not in content:
            raise ModelError(f"{folder} holds no learned forecaster")
        deserialized = {
            "layout": SeriesLayout(**content["layout"]),
            "inputs": LagInputs(**content["inputs"]),
            "model": model_from_content(content["model"]),
        }
        return cls(**content | deserialized)

    def _backtest(
        self, lagged_df: DataFrame, steps: int, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Run a backtest, using only rows whose ``passthrough_cols`` are all non-null as origins."""
        lags = self.inputs.lags
        runs_df = self._with_fits(
            _build_origin_runs(lagged_df, self.layout, lags, steps, passthrough_cols)
        )
        is_run_origin = f"{ROW_NUMBER_COL} >= {lags} AND {ROW_NUMBER_COL} div {ORIGINS_PER_RUN} = _run"
        origins_df = (
            runs_df.selectExpr("*", "posexplode(_origins) AS (_at, _origin)")
            .selectExpr("*", "_origin.*")
            .where(
                f"{is_run_origin} AND {all_not_null(quote_identifiers(passthrough_cols))}"
            )
            .selectExpr(
                "* EXCEPT (_run, _origins, _origin, _at, _values, _overlays)",
                f"reverse(slice(_values, _at + 2 - {lags}, {lags})) AS _path",
                f"slice(_values, _at + 2, {steps}) AS _actual",
                f"slice(_overlays, _at + 2, {steps}) AS _plan",
            )
        )
        backtest_df = self._continued(
            origins_df, steps, *passthrough_cols, "get(_actual, step - 1) AS actual"
        )
        return backtest_df.where("actual IS NOT NULL")

    def _ends(self, df: DataFrame, steps: int, future: DataFrame | None) -> DataFrame:
        """Build the forecast origins at the end of each series."""
        layout = self.layout
        series_keys = self.layout.series
        lags = self.inputs.lags
        null_targets = dict.fromkeys(layout.targets, F.expr("double(NULL)"))
        future = df.limit(0) if future is None else future
        future_points_df = layout.with_points(future.withColumns(null_targets))
        horizon_df = first_rows(
            future_points_df.where(f"{TIME_COL} IS NOT NULL"), series_keys, ORDER, steps
        )
        future_rows_expr = f"sort_array(collect_list(struct({column_list_sql([*ORDER, *layout.overlay_columns])})))"
        future_rows_df = horizon_df.groupBy(*quote_identifiers(series_keys)).agg(
            *columns({"_plan": future_rows_expr})
        )
        tails_df = get_series_tails(layout.history(df), layout, lags).where(
            f"size(tail) = {lags}"
        )
        for lookup_df in (future_rows_df, self.periods):
            tails_df = join_one_to_one(tails_df, lookup_df, series_keys, "left")
        explode_targets = (
            f"explode(sequence(0, {len(layout.targets) - 1})) AS {_TARGET_COL}"
        )
        origins_df = tails_df.selectExpr("*", explode_targets).selectExpr(
            "* EXCEPT (tail, primed_rows)",
            f"primed_rows AS {ROW_NUMBER_COL}",
            "tail[0].time AS _end",
            f"transform(tail, _point -> _point.values[{_TARGET_COL}]) AS _path",
        )
        return materialize(origins_df)

    def _continued(
        self, origins_df: DataFrame, steps: int, *extra_exprs: str
    ) -> DataFrame:
        """Return one row per origin and step with the ``predicted`` value and ``extra_exprs``."""
        if steps < 1:
            raise SettingsError("a forecast needs at least one step")
        scheme = self.model.scheme.acting(self.model.header)
        if isinstance(scheme, ShardedScheme):
            outputs_df = self._in_one_visit(origins_df, steps, scheme)
        else:
            outputs_df = self._step_by_step(origins_df, steps)
        return outputs_df.selectExpr(
            "*", f"explode(sequence(1, {steps})) AS step"
        ).selectExpr(
            *quote_identifiers(self.layout.series),
            f"{literal(self.layout.targets)}[{_TARGET_COL}] AS target",
            f"{ROW_NUMBER_COL} AS origin",
            "step",
            *extra_exprs,
            f"{OUTPUTS}[step - 1] AS predicted",
        )

    def _in_one_visit(
        self, origins_df: DataFrame, steps: int, scheme: ShardedScheme
    ) -> DataFrame:
        """Append ``OUTPUTS`` for all steps, with one model lookup and Python pass per origin."""
        header = self.model.header
        feature_exprs = [
            ROW_NUMBER_COL,
            *(f"_path[{k}]" for k in range(self.inputs.lags)),
        ]
        for step in range(1, steps + 1):
            feature_exprs += map(
                self.inputs.at_step(self.layout, step).get, self.layout.overlay_columns
            )
        features = alias_expressions(
            {f"f{k}": f"double({expr})" for k, expr in enumerate(feature_exprs)}
        )
        features_df = origins_df.selectExpr(
            "* EXCEPT (_path)", f"struct({', '.join(features)}) {FEATURES_COL}"
        )
        kernel = RecursiveForecaster(
            scheme.learner(get_feature_layout(header), 0), steps, **asdict(self.inputs)
        )
        return with_outputs(
            features_df, scheme.models(self.model.parts), header.keys, kernel
        )

    def _step_by_step(self, origins_df: DataFrame, steps: int) -> DataFrame:
        """Append ``OUTPUTS`` for all steps, running one prediction per step."""
        inputs, paths_df = self.inputs, self._with_fits(origins_df)
        passthrough_cols = quote_identifiers(
            name for name in paths_df.columns if name != "_path"
        )
        for step in range(1, steps + 1):
            predictors = alias_expressions(inputs.at_step(self.layout, step))
            features_df = inputs.with_units(paths_df).selectExpr("*", *predictors)
            paths_df = self._predicted(features_df).selectExpr(
                *passthrough_cols,
                f"array_prepend(_path, {inputs.restored(PREDICTION)}) AS _path",
            )
            paths_df = (
                add_optimizer_barrier(paths_df, "_path")
                if step % STEPS_PER_PLAN
                else materialize(paths_df)
            )
        return paths_df.selectExpr(
            "*", f"reverse(slice(_path, 1, {steps})) AS {OUTPUTS}"
        )

    def _with_fits(self, df: DataFrame) -> DataFrame:
        """Append a linear model's ``FIT`` column if it is missing and ``df`` has all model keys."""
        header = self.model.header
        scheme = self.model.scheme.acting(header)
        has_model_keys = set(header.keys) <= set(df.columns)
        if isinstance(scheme, LinearModel) and has_model_keys and FIT not in df.columns:
            return scheme.with_fits(self.model.parts, df, header)
        return df

    def _predicted(self, features_df: DataFrame) -> DataFrame:
        if FIT not in features_df.columns:
            return self.model.predict_typed(features_df)
        header = self.model.header
        prediction = self.model.scheme.acting(header).prediction(
            self.model.parts, header
        )
        return with_long_expressions(features_df, {PREDICTION: prediction}, FIT)


def _fit_models(
    scheme: Scheme,
    lagged_df: DataFrame,
    layout: SeriesLayout,
    inputs: LagInputs,
    shared: bool,
    extra_keys: Sequence[str] = (),
) -> Model:
    """Fit one-step-ahead models on the rows that have a full set of lags."""
    complete_df = lagged_df.where(f"{ROW_NUMBER_COL} > {inputs.lags}")
    origins_df = _build_origins_per_target(complete_df, layout, inputs.lags, extra_keys)
    predictors = inputs.at_step(layout, 1)
    train_df = inputs.with_units(origins_df).selectExpr(
        *quote_identifiers([*layout.series, _TARGET_COL, *extra_keys, ROW_KEY]),
        *alias_expressions(predictors | {_VALUE_COL: inputs.measured("_actual[0]")}),
    )
    keys = [*(() if shared else layout.series), _TARGET_COL, *extra_keys]
    return fit(
        scheme, train_df, Header(numeric(*predictors), Field(_VALUE_COL), keys), ROW_KEY
    )


def _infer_periods(lagged_df: DataFrame, layout: SeriesLayout) -> DataFrame:
    return compute_series_timing(lagged_df, layout).select(
        *quote_identifiers(layout.series), "period"
    )


def _build_lag_features(df: DataFrame, layout: SeriesLayout, lags: int) -> DataFrame:
    cols_to_lag = [*layout.target_columns, TIME_COL]
    lagged_df = with_lags(
        layout.history(df), layout.series, ORDER, cols_to_lag, lags, ROW_NUMBER_COL
    )
    return materialize(
        lagged_df.drop(*(lag_column_name(TIME_COL, k) for k in range(2, lags + 1)))
    )


def _build_origin_runs(
    numbered_df: DataFrame,
    layout: SeriesLayout,
    lags: int,
    steps: int,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Collect the ``_origins``, ``_values`` and ``_overlays`` needed per ``_run`` and target."""
    series_keys = quote_identifiers(layout.series)
    first_origin = f"greatest({ROW_NUMBER_COL} - {steps}, 0)"
    last_origin = f"({ROW_NUMBER_COL} + {lags - 1})"
    explode_runs = f"explode(sequence({first_origin} div {ORIGINS_PER_RUN}, {last_origin} div {ORIGINS_PER_RUN})) AS _run"
    point_struct = f"""struct(struct({column_list_sql([ROW_NUMBER_COL, *passthrough_cols])}) AS origin, {column_list_sql(layout.target_columns)},
        struct({column_list_sql(layout.overlay_columns or [ROW_NUMBER_COL])}) AS overlays)"""
    grouped = numbered_df.selectExpr("*", explode_runs).groupBy(*series_keys, "_run")
    runs_df = grouped.agg(
        F.expr(f"sort_array(collect_list({point_struct})) AS _points")
    )
    target_structs = array(
        f"struct({index} AS {_TARGET_COL}, _points.{y} AS _values)"
        for index, y in enumerate(layout.target_columns)
    )
    common_exprs = "_points.origin AS _origins", "_points.overlays AS _overlays"
    return runs_df.selectExpr(
        *series_keys, "_run", *common_exprs, f"inline({target_structs})"
    )


def _build_origins_per_target(
    lagged_df: DataFrame,
    layout: SeriesLayout,
    lags: int,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Build an origin one row back for each row and target, with the row's value as ``_actual``."""
    target_structs = array(
        f"""struct({index} AS {_TARGET_COL},
            {array(lag_column_name(y, k + 1) for k in range(lags))} AS _path, array({y}) AS _actual)"""
        for index, y in enumerate(layout.target_columns)
    )
    return lagged_df.selectExpr(
        *quote_identifiers([*layout.series, ROW_KEY, *passthrough_cols]),
        f"{ROW_NUMBER_COL} - 1 AS {ROW_NUMBER_COL}",
        f"array(struct({', '.join(['1 AS step', *layout.overlay_columns])})) AS _plan",
        f"inline({target_structs})",
    )
