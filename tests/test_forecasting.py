"""Tests for forecasters on time series with known future values."""

import math
from dataclasses import replace
from datetime import date, timedelta
from itertools import product
from random import Random

import numpy as np
import pytest

from learnframe import InputError, ModelError, SettingsError
from learnframe.forecasting import (
    Forecasters,
    LagForecaster,
    LagInputs,
    SeriesLayout,
    extend,
    fit_forecasters,
    forecast,
    forecast_into_overlay,
    order_violations,
    rebuild,
)
from learnframe.schemes import DecisionTree, LinearRegression, linear
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows, setting

LAYOUT = SeriesLayout(["shop"], "id", ["y"], "t")


def make_linear_series(spark, slopes: dict[str, float], times=range(30)):
    points = [
        (shop, idx, t, slope * t)
        for shop, slope in slopes.items()
        for idx, t in enumerate(times)
    ]
    return spark.createDataFrame(points, "shop string, id long, t long, y double")


def test_extends_single_date_series(spark):
    weeks = [
        (n, date(2025, 3, 3) + timedelta(weeks=n), 5 + 2 * n) for n in (0, 1, 2, 4, 5)
    ]
    df = spark.createDataFrame(weeks, "id long, t date, y long")
    layout = replace(LAYOUT, series=[])
    extended_df = extend(
        fit_forecasters(df, layout, lags=0, min_rows=2, by_clock=True), df, steps=2
    )
    last = extended_df.orderBy("row_no").collect()[-1]
    assert (last.row_no, last.t, last.id, last.forecasted) == (
        7,
        date(2025, 4, 21),
        None,
        True,
    )
    assert (last.y_lower_bound, last.y, last.y_upper_bound) == pytest.approx(
        (19, 19, 19)
    )


@pytest.mark.parametrize(
    "days, following",
    [
        ("1969-11-30 1969-12-31 1970-01-31", ["1970-02-28", "1970-03-31"]),
        ("2024-01-15 2024-04-15 2024-07-15", ["2024-10-15", "2025-01-15"]),
    ],
)
def test_calendar_periods_preserve_day_of_month(spark, days, following):
    points = [
        ("s", n, date.fromisoformat(day), n) for n, day in enumerate(days.split())
    ]
    df = spark.createDataFrame(points, ["shop", "id", "t", "y"])
    forecasters = fit_forecasters(
        df, replace(LAYOUT, by_calendar=True), 0, 2, by_clock=True
    )
    forecasts = forecast(forecasters, df, steps=2).collect()
    assert {str(row.t): row.y for row in forecasts} == pytest.approx(
        dict(zip(following, [3, 4]))
    )


def test_recovers_two_targets_with_overlay_exactly(spark):
    rng = Random(1)
    a = 1.0
    b = 2.0
    points = []
    for t in range(45):
        x = rng.random()
        a, b = 1 + a / 2 - b / 3 + 4 * x, t / 9 + a / 4 + b / 5 - x
        points.append(("s", t, t, a, b, x))
    holdout = [(*point[:3], None, None, point[5]) for point in points[40:]]
    df = spark.createDataFrame(
        points[:40] + holdout,
        "shop string, id long, t long, a double, b double, x double",
    )
    forecasters = fit_forecasters(
        df, replace(LAYOUT, targets=["a", "b"], overlays=["x"]), 1, error_steps=3
    )
    forecasts = (
        forecast_into_overlay(forecasters, df)
        .where("forecasted")
        .orderBy("t")
        .collect()
    )
    assert [(row.a, row.b) for row in forecasts] == [
        pytest.approx(point[3:5]) for point in points[40:]
    ]
    assert max(map(max, forecasters.table.first().step_sds)) < 1e-9


def test_time_offset_aligns_short_history_without_time_column(spark):
    df = make_linear_series(spark, {"s": 2.0})
    forecasters = fit_forecasters(df, replace(LAYOUT, time=None), lags=0)
    forecast_row = forecast(forecasters, df.limit(1), time_offset=10).first()
    assert (forecast_row.time_index, forecast_row.y) == (41, pytest.approx(80))


def test_rebuild_keeps_previous_forecaster_for_rejected_series(spark, tmp_path):
    model_dir = str(tmp_path)
    rebuild(
        make_linear_series(spark, {"kept": 1.0, "renewed": 1.0}),
        LAYOUT,
        model_dir,
        lags=0,
    )
    new_df = make_linear_series(spark, {"renewed": 2.0}).union(
        make_linear_series(spark, {"kept": 2.0}, [1, 0, *range(2, 30)])
    )
    status_df, _ = rebuild(new_df, LAYOUT, model_dir, lags=0)
    assert sorted(status_df.collect()) == [
        ("kept", "unordered", 30),
        ("renewed", "ok", 30),
    ]
    forecast_df = forecast(Forecasters.load(spark, model_dir), new_df).select(
        "shop", "y"
    )
    assert dict(forecast_df.collect()) == pytest.approx({"kept": 30, "renewed": 60})


def test_order_violations_compare_only_adjacent_rows(spark):
    df = spark.createDataFrame(
        [("s", idx, t) for idx, t in enumerate([1, 5, None, 2, 3, 3])],
        ["shop", "id", "t"],
    )
    assert order_violations(df, LAYOUT).collect() == [(3, "s", 2, 1, 5)]


def test_shared_tree_learns_seasonality(spark, tmp_path):
    season = [float(round(10 * math.sin(k))) for k in range(4)]
    points = [
        (shop, t, t, season[(t + phase) % 4])
        for phase, shop in enumerate("ab")
        for t in range(40)
    ]
    df = spark.createDataFrame(points, ["shop", "id", "t", "y"])
    LagForecaster.learn(df, LAYOUT, DecisionTree(), lags=3, shared=True).save(
        str(tmp_path)
    )
    forecast_df = LagForecaster.load(spark, str(tmp_path)).forecast(df, steps=9)
    assert [
        row.y_predicted
        for row in forecast_df.where("shop = 'a'").orderBy("step").collect()
    ] == pytest.approx((season * 3)[:9])


def test_lag_forecaster_uses_future_rows_then_extrapolates_by_period(spark):
    rng = Random(2)
    points = [(t, 10 * t, x := rng.random(), 3 + 5 * x, t - x) for t in range(42)]
    df = spark.createDataFrame(points, ["id", "t", "x", "a", "b"])
    history_df = df.where("id < 40")
    future_df = df.where("id >= 40").drop("a", "b")
    layout = SeriesLayout([], "id", ["a", "b"], "t", ["x"])
    forecast_df = LagForecaster.learn(
        history_df, layout, LinearRegression(), 2
    ).forecast(history_df, 3, future_df)
    expected = [(t, a, b, b) for _, t, _, a, b in [*points[40:], (42, 420, 0, 3, 42)]]
    actual_df = forecast_df.orderBy("step").select(
        "t", "a_predicted", "b_predicted", "b_upper_bound"
    )
    assert [tuple(row) for row in actual_df.collect()] == [
        pytest.approx(row) for row in expected
    ]


def test_rolling_origin_backtest_matches_reference_loop(spark):
    rng = np.random.default_rng(6)
    lengths = {"hot": 900, "short": 30}
    series = {
        name: rng.normal(size=(n, 3)).cumsum(axis=0) for name, n in lengths.items()
    }
    points = [
        (name, t, *values)
        for name in series
        for t, values in enumerate(series[name].tolist())
    ]
    df = spark.createDataFrame(points, ["name", "t", "a", "b", "x"])
    layout = SeriesLayout(["name"], "t", ["a", "b"], "t", ["x"])
    forecaster = LagForecaster.learn(df, layout, LinearRegression(), 2, error_steps=0)
    expected = []
    for (name, values), (k, target) in product(series.items(), enumerate("ab")):
        y, x = values[:, k], values[:, 2]
        design_matrix = [[1, t + 1, y[t - 1], y[t - 2], x[t]] for t in range(2, len(y))]
        weights = np.linalg.lstsq(design_matrix, y[2:])[0]
        for origin in range(2, len(y)):
            trajectory = list(y[origin - 2 : origin])
            for step, t in enumerate(range(origin, len(y))[:3], 1):
                trajectory.append(
                    weights @ [1, t + 1, trajectory[-1], trajectory[-2], x[t]]
                )
                key_fields = {
                    "name": name,
                    "target": target,
                    "origin": origin,
                    "step": step,
                }
                expected.append(
                    key_fields | {"actual": y[t], "predicted": trajectory[-1]}
                )
    backtest_df = forecaster.backtest(df, 3)
    assert_same_rows(collect_rows(backtest_df), expected, 1e-5)

    for forecast_row in forecaster.bounded_by(backtest_df).forecast(df, 4).collect():
        key = (forecast_row.name, "b", forecast_row.step)
        matches = [
            row for row in expected if (row["name"], row["target"], row["step"]) == key
        ]
        if forecast_row.step == 4:
            assert (
                forecast_row.b_predicted is not None
                and forecast_row.b_upper_bound is None
            )
        else:
            sd = np.std([row["actual"] - row["predicted"] for row in matches], ddof=1)
            assert (
                forecast_row.b_upper_bound - forecast_row.b_predicted
                == pytest.approx(forecaster.z * sd)
            )


@pytest.mark.parametrize(
    "inputs", [LagInputs(3), LagInputs(3, trend=False, relative=True)]
)
def test_single_pass_forecast_matches_stepwise_forecast(spark, monkeypatch, inputs):
    random_walks = (
        np.random.default_rng(7).normal(size=(300, 3)).cumsum(axis=0).tolist()
    )
    points = [("walk", t, *values) for t, values in enumerate(random_walks)]
    points += [("flat", t, 0.1, 5.0, 1.0) for t in range(280, 300)]
    points += [("unlearned", t, 1.0 * t, 2.0, 0.0) for t in range(295, 300)]
    df = spark.createDataFrame(points, ["name", "t", "a", "b", "x"])
    history_df = df.where("t < 298")
    future_df = df.where("t >= 298")
    layout = SeriesLayout(["name"], "t", ["a", "b"], "t", ["x"])
    forecaster = LagForecaster.learn(
        history_df, layout, DecisionTree(), inputs, error_steps=0
    )

    forecast_df = forecaster.forecast_per_target(history_df, 3, future_df)
    assert get_executed_plan(forecast_df).count("ArrowEvalPython") == 1
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        shuffle_join_rows = collect_rows(
            forecaster.forecast_per_target(history_df, 3, future_df)
        )
    monkeypatch.setattr(
        LagForecaster,
        "_in_one_visit",
        lambda self, rows, steps, _: self._step_by_step(rows, steps),
    )
    expected = collect_rows(forecaster.forecast_per_target(history_df, 3, future_df))
    assert {row["name"] for row in expected if row["predicted"] is None} == {
        "unlearned"
    }
    assert_same_rows(collect_rows(forecast_df), expected, 1e-12)
    assert_same_rows(shuffle_join_rows, expected, 1e-12)


def test_backtest_with_refits_matches_reference_loop_without_lookahead(spark):
    rng = np.random.default_rng(8)
    train_fractions = (0.4, 0.6, 0.9)
    series = {
        name: rng.normal(size=n).cumsum()
        for name, n in {"hot": 700, "short": 31}.items()
    }
    points = [
        (name, t, t, y) for name in series for t, y in enumerate(series[name].tolist())
    ]
    edge_cases = [("lone", 0, 0, 1.0), ("hot", 900, None, 1.0), ("hot", 901, 5, None)]
    df = spark.createDataFrame(
        points + edge_cases, "shop string, id long, t long, y double"
    )
    expected = []
    for name, y in series.items():
        cutoffs = [math.floor(len(y) * fraction) for fraction in train_fractions]
        for fit_no, (cutoff, next_cutoff) in enumerate(
            zip(cutoffs, [*cutoffs[1:], len(y)]), 1
        ):
            design_matrix = [[1, t + 1, y[t - 1], y[t - 2]] for t in range(2, cutoff)]
            weights = np.linalg.lstsq(design_matrix, y[2:cutoff])[0]
            fit_fields = {
                "shop": name,
                "target": "y",
                "fit_no": fit_no,
                "trained_until": cutoff,
            }
            for origin in range(cutoff, next_cutoff):
                trajectory = list(y[origin - 2 : origin])
                for step, t in enumerate(range(origin, len(y))[:2], 1):
                    trajectory.append(
                        weights @ [1, t + 1, trajectory[-1], trajectory[-2]]
                    )
                    step_fields = {
                        "origin": origin,
                        "step": step,
                        "actual": y[t],
                        "predicted": trajectory[-1],
                    }
                    expected.append(fit_fields | step_fields)
    scheme = LinearRegression()
    backtest_df = LagForecaster.backtest_with_refits(
        df, LAYOUT, scheme, 2, lags=2, shares=train_fractions
    )
    assert_same_rows(collect_rows(backtest_df), expected, 1e-5)
    for invalid_fractions in ((), (0, 0.5), (0.6, 0.5), (0.5, 1)):
        with pytest.raises(SettingsError):
            LagForecaster.backtest_with_refits(
                df, LAYOUT, scheme, 2, shares=invalid_fractions
            )


def test_rejects_invalid_inputs_and_models(spark, tables, tmp_path):
    df = make_linear_series(spark, {"s": 1.0})
    for invalid_df in (
        df.drop("t"),
        df.drop("y"),
        df.withColumn("t", df.shop),
        df.withColumn("y", df.shop),
    ):
        with pytest.raises(InputError):
            fit_forecasters(invalid_df, LAYOUT)
    with pytest.raises(ModelError, match="no forecasters"):
        Forecasters.from_coefficients(tables.frame("saved_models"), LAYOUT)
    with pytest.raises(ModelError, match="no forecasters"):
        Forecasters.load(spark, str(tmp_path))


def test_linear_backtest_joins_coefficients_once_to_batched_origins(spark, monkeypatch):
    df = make_linear_series(spark, {"north": 2.0}, range(400))
    join_row_counts = []
    original_lookup = linear.lookup
    forecaster = LagForecaster.learn(df, LAYOUT, LinearRegression(), 3, error_steps=0)

    def lookup_spy(left_df, *args):
        join_row_counts.append(left_df.count())
        return original_lookup(left_df, *args)

    monkeypatch.setattr(linear, "lookup", lookup_spy)
    predictions = {
        (row.origin, row.step): row.predicted
        for row in forecaster.backtest(df, 4).collect()
    }
    assert join_row_counts == [4]
    keys = [(origin, step) for step in range(1, 5) for origin in range(3, 401 - step)]
    assert predictions == pytest.approx({key: 2.0 * (sum(key) - 1) for key in keys})
