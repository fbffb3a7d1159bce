"""Test the forecasting jobs against reference implementations that loop over each series."""

from calendar import monthrange
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from learnframe.forecasting import LagForecaster
from learnframe.jobs import forecasting
from tests.brute_force import having, is_finite, matrix, solve
from tests.helpers import assert_same_rows, group_rows, pick, collect_rows


@pytest.fixture(scope="module")
def series(tables):
    return group_rows(tables["series_points"], "series_id")


@pytest.fixture(scope="module")
def stored(tables):
    return {row["series_id"]: row for row in tables["saved_forecasters"]}


def in_time_order(points):
    return sorted(
        (p for p in points if p["ts"]), key=lambda p: (p["ts"], p["point_id"])
    )


def overlay(point) -> float:
    return point["x"] if is_finite(point["x"]) else 0.0


def predict_next_value(model, ts, values, x=0.0) -> float:
    time_index = (
        model["trained_rows"]
        + (ts - model["trained_until"]).total_seconds() / model["step_seconds"]
    )
    lag_terms = model["lag1"] * values[-1] + model["lag2"] * values[-2]
    return (
        model["intercept"]
        + model["trend"] * time_index
        + lag_terms
        + model["x_weight"] * x
    )


def test_appends_saved_model_forecast_to_history(tables, series, stored):
    expected = []
    for series_id, points in series.items():
        rows = [(point["ts"], point["y1"], None, None, False) for point in points]
        history = having(in_time_order(points), "y1")
        model = stored.get(series_id)
        values = [point["y1"] for point in history]
        for step in range(1, 8) if model and len(history) > 1 else ():
            ts = history[-1]["ts"] + timedelta(seconds=step * model["step_seconds"])
            values.append(predict_next_value(model, ts, values))
            bounds = (None, None)
            if is_finite(model["error_sd"]):
                bounds = [
                    values[-1] + z * model["error_sd"] * step**0.5
                    for z in (-1.96, 1.96)
                ]
            rows.append((ts, values[-1], *bounds, True))
        columns = ("ts", "y1", "y1_lower_bound", "y1_upper_bound", "forecasted")
        expected += [
            {"series_id": series_id, "row_no": row_no, **dict(zip(columns, row))}
            for row_no, row in enumerate(rows, 1)
        ]
    assert_same_rows(tables.run(forecasting.forecast_saved_models), expected)


def test_forecasts_overlay_rows_recursively(tables, series, stored):
    expected = []
    for series_id, points in series.items():
        points = in_time_order(points)
        model = stored.get(series_id)
        values = [point["y1"] for point in having(points, "y1")]
        observed_indices = [
            i for i, p in enumerate(points) if is_finite(p["y1"]) or p["y2"] is not None
        ]
        for i, point in enumerate(points):
            row = pick(point, "point_id", "series_id", "ts", "x", "y1") | {
                "forecasted": False
            }
            if model and len(values) > 1 and i > observed_indices[-1]:
                values.append(
                    predict_next_value(model, point["ts"], values, overlay(point))
                )
                row |= {"y1": values[-1], "forecasted": True}
            expected.append(row)
    assert_same_rows(tables.run(forecasting.forecast_with_overlay), expected)


def test_rebuilds_models_for_ordered_series(tables, series):
    expected = []
    columns = ("intercept", "trend", "lag1", "lag2", "x_weight", "next_y1")
    for series_id, points in series.items():
        timestamped = [point for point in points if point["ts"]]
        history = having(timestamped, "y1")
        n = len(history)
        y = matrix(history, ["y1"])[:, 0]
        features = [
            [t + 1, y[t - 1], y[t - 2], overlay(history[t])] for t in range(2, n)
        ]
        fit = n >= 20 and solve(np.array(features), y[2:])
        status = "unfit"
        values = [None] * 6
        if any(curr["ts"] < prev["ts"] for prev, curr in pairwise(timestamped)):
            status = "unordered"
        elif fit:
            status = "ok"
            values = [fit[0], *fit[1], fit[0] + fit[1] @ [n + 1, y[-1], y[-2], 0]]
        expected.append(
            {
                "series_id": series_id,
                "status": status,
                "n": n,
                **dict(zip(columns, values)),
            }
        )
    assert_same_rows(tables.run(forecasting.forecast_rebuild), expected)


def test_two_target_forecast_uses_lags_of_both_targets(tables, series):
    expected = []
    for series_id, points in series.items():
        y = matrix(having(in_time_order(points), "y1", "y2"), ["y1", "y2"])
        features = np.column_stack([np.arange(2, len(y) + 1), y[:-1]])
        fits = [len(y) >= 20 and solve(features, target) for target in y[1:].T]
        for step in range(1, 6) if all(fits) else ():
            y = np.vstack(
                [
                    y,
                    [
                        intercept + weights @ [len(y) + 1, *y[-1]]
                        for intercept, weights in fits
                    ],
                ]
            )
            expected.append(
                {"series_id": series_id, "step": step, "y1": y[-1, 0], "y2": y[-1, 1]}
            )
    assert_same_rows(tables.run(forecasting.forecast_two_targets), expected)


def forecast_five_steps(fit, y, origin: int) -> list[float]:
    values = list(y[origin - 2 : origin])
    for step in range(1, 6):
        values.append(fit[0] + fit[1] @ [origin + step, values[-1], values[-2]])
    return values[2:]


def test_confidence_bounds_use_per_horizon_errors(tables, series):
    expected = []
    for series_id, points in series.items():
        y = matrix(having(in_time_order(points), "y1"), ["y1"])[:, 0]
        n = len(y)
        fit = n >= 20 and solve(
            np.column_stack([np.arange(3, n + 1), y[1:-1], y[:-2]]), y[2:]
        )
        forecasts = {
            origin: forecast_five_steps(fit, y, origin)
            for origin in range(2, n + 1)
            if fit
        }
        for step, value in enumerate(forecasts.get(n, ()), 1):
            errors = [
                y[o + step - 1] - forecasts[o][step - 1] for o in range(2, n - step + 1)
            ]
            sd = np.std(errors, ddof=1)
            bounds = {
                "y1_lower_bound": value - 1.96 * sd,
                "y1_upper_bound": value + 1.96 * sd,
            }
            expected.append(
                {
                    "series_id": series_id,
                    "step": step,
                    "y1": value,
                    "step_sd": sd,
                    **bounds,
                }
            )
    assert_same_rows(tables.run(forecasting.forecast_confidence_bounds), expected)


def get_long_histories(tables) -> dict:
    series = group_rows(tables["series_points"], "series_id")
    histories = {
        key: having(in_time_order(points), "y1") for key, points in series.items()
    }
    return {key: history for key, history in histories.items() if len(history) >= 60}


def test_learned_lags_forecast_holdout_of_every_long_series(tables):
    result = having(tables.run(forecasting.forecast_learned_lags), "y1_predicted")
    expected = [
        {"series_id": series_id, "step": step, "ts": point["ts"], "actual": point["y1"]}
        for series_id, history in get_long_histories(tables).items()
        for step, point in enumerate(history[-7:], 1)
    ]
    assert_same_rows([pick(row, *expected[0]) for row in result], expected)


def test_learned_lags_outperform_naive_forecast(large_tables):
    result = large_tables.run(forecasting.forecast_learned_lags)
    histories = get_long_histories(large_tables)
    error = sum(abs(row["y1_predicted"] - row["actual"]) for row in result)
    naive_error = sum(
        abs(histories[row["series_id"]][-8]["y1"] - row["actual"]) for row in result
    )
    assert len(histories) >= 50 and error <= 0.8 * naive_error


def test_infers_calendar_period_and_day_of_month(large_tables):
    expected = []
    for series_id, points in group_rows(
        large_tables["calendar_points"], "series_id"
    ).items():
        history = having(in_time_order(points), "y1")
        timestamps = [point["ts"] for point in history]
        months = [12 * ts.year + ts.month - 1 for ts in timestamps]
        gap_counts = Counter(b - a for a, b in pairwise(sorted(set(months))))
        if not gap_counts:
            continue
        period = min(gap_counts, key=lambda gap: (-gap_counts[gap], gap))
        _, day = max(
            (n, day) for day, n in Counter(ts.day for ts in timestamps).items()
        )
        if all(ts.day == monthrange(ts.year, ts.month)[1] for ts in timestamps):
            day = 31
        trend = np.polyfit(
            np.subtract(months, months[-1]), [p["y1"] for p in history], 1
        )
        for step in range(1, 7):
            year, month = divmod(months[-1] + step * period, 12)
            ts = timestamps[-1].replace(
                year, month + 1, min(day, monthrange(year, month + 1)[1])
            )
            expected.append(
                {"series_id": series_id, "step": step, "period_months": period}
                | {"ts": ts, "y1": float(np.polyval(trend, step * period))}
            )
    assert_same_rows(large_tables.run(forecasting.forecast_calendar_periods), expected)


def test_two_target_forecast_uses_overlay_and_fills_overlay_rows(tables, series):
    expected = []
    for points in map(in_time_order, series.values()):
        history = having(points, "y1", "y2")
        values, n = matrix(history, ["y1", "y2"]), len(history)
        features = np.array(
            [[t + 1, *values[t - 1], overlay(history[t])] for t in range(1, n)]
        )
        fits = [solve(features, y) for y in values[1:].T] if n >= 20 else [None]
        observed_indices = [
            i for i, p in enumerate(points) if is_finite(p["y1"]) or is_finite(p["y2"])
        ]
        for i, point in enumerate(points):
            forecasted = all(fits) and i > observed_indices[-1]
            targets = point["y1"], None if point["y2"] is None else float(point["y2"])
            if forecasted:
                step_features = [
                    n + i - observed_indices[-1],
                    *values[-1],
                    overlay(point),
                ]
                targets = [
                    float(intercept + weights @ step_features)
                    for intercept, weights in fits
                ]
                values = [targets]
            base_row = pick(point, "point_id", "series_id", "ts", "x")
            expected.append(
                base_row
                | {"y1": targets[0], "y2": targets[1], "forecasted": forecasted}
            )
    assert any(row["forecasted"] for row in expected)
    assert_same_rows(
        tables.run(forecasting.forecast_two_targets_with_overlay), expected, 1e-6
    )


def test_learned_bounds_are_calibrated_and_use_overlay(large_tables):
    result = large_tables.run(forecasting.forecast_learned_overlay_bounds)
    rows_by_key = {
        (row["series_id"], row["step"], row["target"]): row for row in result
    }
    for target in ("y1", "y2"):
        records = []
        for series_id, points in group_rows(
            large_tables["series_points"], "series_id"
        ).items():
            history = having(in_time_order(points), "y1", "y2")
            for step, point in enumerate(history[-7:] if len(history) >= 60 else [], 1):
                row = rows_by_key.pop((series_id, step, target))
                assert (row["ts"], row["actual"]) == (point["ts"], point[target])
                forecast = [
                    row[name] for name in ("lower_bound", "predicted", "upper_bound")
                ]
                records.append(
                    [*forecast, point[target], history[-8][target], overlay(point)]
                )
        lower, predicted, upper, actual, naive, x = np.array(records).T
        assert (lower <= predicted).all() and (predicted <= upper).all()
        error = np.abs(predicted - actual).sum()
        assert (
            error <= 0.8 * np.abs(naive - actual).sum()
            and (upper - lower).sum() <= 8 * error
        )
        assert np.mean((lower <= actual) & (actual <= upper)) >= 0.8
        assert abs(np.corrcoef(predicted - actual, x)[0, 1]) <= 0.2
    assert not rows_by_key


def test_tree_bounds_are_derived_from_backtest_errors(spark, large_tables, tmp_path):
    result = large_tables.run(
        forecasting.forecast_backtest_bounds, output=str(tmp_path)
    )
    rows_by_series = group_rows(result, "series_id")
    holdout_stats = []
    for series_id, points in group_rows(
        large_tables["series_points"], "series_id"
    ).items():
        values = [point["y1"] for point in having(in_time_order(points), "y1")]
        cutoff = len(values) - 7
        for step, rows in group_rows(
            rows_by_series.pop(series_id) if cutoff >= 53 else [], "step"
        ).items():
            *backtest_rows, holdout = rows = sorted(rows, key=lambda row: row["origin"])
            assert [
                (row["origin"], row["held_out"], row["actual"]) for row in rows
            ] == [
                (origin, origin == cutoff, values[origin + step - 1])
                for origin in [*range(12, cutoff - step + 1), cutoff]
            ]
            sd = np.std(
                [row["actual"] - row["predicted"] for row in backtest_rows], ddof=1
            )
            offsets = matrix(rows, ["lower_bound", "upper_bound"]) - matrix(
                rows, ["predicted"]
            )
            assert np.allclose(offsets, [-1.96 * sd, 1.96 * sd]) and np.allclose(
                holdout["step_sd"], sd
            )
            holdout_stats.append(
                [
                    holdout["actual"] - holdout["predicted"],
                    holdout["actual"] - values[cutoff - 1],
                    sd,
                ]
            )
    errors, naive_errors, sds = np.abs(holdout_stats).T
    assert not rows_by_series
    assert (
        np.mean(errors <= 1.96 * sds) >= 0.85
        and errors.sum() <= 0.6 * naive_errors.sum()
    )
    forecaster = LagForecaster.load(spark, f"{tmp_path}/forecasters")
    assert (forecaster.inputs.lags, forecaster.errors.count()) == (
        12,
        len(holdout_stats) / 7,
    )


def test_refitted_trees_are_evaluated_out_of_sample(spark, large_tables, tmp_path):
    result = large_tables.run(forecasting.forecast_backtest_refit, output=str(tmp_path))
    rows_by_series = group_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/backtest")), "series_id"
    )
    expected, naive_error = [], 0
    for series_id, points in group_rows(
        large_tables["series_points"], "series_id"
    ).items():
        values = [point["y1"] for point in having(in_time_order(points), "y1")]
        cutoffs = [len(values) // 2, 3 * len(values) // 4]
        rows_by_step = group_rows(rows_by_series.pop(series_id, []), "step")
        for step in range(1, 8):
            origins = range(max(12, cutoffs[0]), len(values) - step + 1)
            rows = sorted(rows_by_step.get(step, []), key=lambda row: row["origin"])
            assert [
                (row["origin"], row["trained_until"], row["actual"]) for row in rows
            ] == [
                (origin, cutoffs[origin >= cutoffs[1]], values[origin + step - 1])
                for origin in origins
            ]
            naive_error += sum(
                abs(values[origin + step - 1] - values[origin - 1])
                for origin in origins
            )
            if errors := [row["predicted"] - row["actual"] for row in rows]:
                metrics = {
                    "total": len(errors),
                    "mae": np.mean(np.abs(errors)),
                    "rmse": np.sqrt(np.mean(np.square(errors))),
                    "bias": np.mean(errors),
                    "step_sd": np.std(errors, ddof=1) if errors[1:] else None,
                }
                expected.append({"series_id": series_id, "step": step} | metrics)
    assert not rows_by_series
    assert_same_rows(result, expected)
    assert sum(row["mae"] * row["total"] for row in result) <= 0.8 * naive_error
