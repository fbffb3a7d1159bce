"""Test the per-stratum and per-batch training jobs against a reference fit of each group."""

import json
import re

import numpy as np
import pytest

from learnframe import load_model
from learnframe.jobs import groups
from tests.brute_force import (
    CHANNELS,
    GRADES,
    MEASURES,
    ReferenceNaiveBayes,
    ReferenceLinearRegression,
    batches,
    classification_metrics,
    filter_valid_grades,
    having,
    softmax,
    standardize,
    group_by_stratum,
)
from tests.helpers import assert_same_rows, pick

REQUIRED_COLUMNS = ("amount", "x1", "x2", "x3")
ACCURACY_METRICS = ("total", "correct", "percent_correct", "kappa")


@pytest.fixture(scope="module")
def usable_strata(tables):
    return group_by_stratum(having(tables["train_rows"], *REQUIRED_COLUMNS))


def test_regression_per_stratum(tables, usable_strata):
    expected = []
    for stratum, rows in usable_strata.items():
        model = ReferenceLinearRegression(rows, min_rows=10)
        metadata = {
            "stratum": stratum,
            "model_name": f"{stratum}_model",
            "n": len(rows),
        }
        expected.append(metadata | {"prior_amount": model.prior} | model.columns())
    assert_same_rows(tables.run(groups.train_per_stratum), expected)


def test_each_classifier_is_evaluated_on_its_own_stratum(tables):
    train_strata, test_strata = (
        group_by_stratum(filter_valid_grades(tables[name]))
        for name in ("train_rows", "test_rows")
    )
    expected = [
        {"stratum": stratum, "trained": len(train_strata[stratum])}
        | pick(
            ReferenceNaiveBayes(train_strata[stratum]).tested_on(test_strata[stratum]),
            *ACCURACY_METRICS,
        )
        for stratum in train_strata.keys() & test_strata.keys()
    ]
    assert_same_rows(tables.run(groups.train_test_per_stratum), expected)


def test_cross_validation_per_stratum(spark, tables, usable_strata, tmp_path):
    rows = tables.run(groups.cross_validate_per_stratum, output=str(tmp_path))
    result = {row["stratum"]: row for row in rows}
    too_small = {
        stratum: len(rows) for stratum, rows in usable_strata.items() if len(rows) < 10
    }
    assert dict(spark.read.parquet(f"{tmp_path}/too_small").collect()) == too_small
    assert result.keys() == {
        stratum for stratum, rows in usable_strata.items() if len(rows) >= 10
    }
    for stratum, row in result.items():
        rows = usable_strata[stratum]
        model = ReferenceLinearRegression(rows)
        assert row["total"] == len(rows)
        assert row["fit_rmse"] == pytest.approx(model.tested_on(rows)["rmse"], abs=1e-9)
        assert row["mae"] <= row["rmse"]
        if model.is_unique:
            assert row["rmse"] >= row["fit_rmse"]
        if model.is_unique and len(rows) >= 200:
            assert row["rmse"] <= (1 + 40 / len(rows)) * row["fit_rmse"]


def test_regression_on_stratum_samples(tables, usable_strata):
    result = {
        row["stratum"]: row for row in tables.run(groups.train_on_stratum_samples)
    }
    assert result.keys() == {
        stratum for stratum, rows in usable_strata.items() if len(rows) >= 10
    }
    for stratum, row in result.items():
        rows = usable_strata[stratum]
        assert (row["n"], row["sampled"]) == (len(rows), min(len(rows), 200))
        model = ReferenceLinearRegression(rows)
        optimal_rmse = model.tested_on(rows)["rmse"]
        assert row["rmse"] <= optimal_rmse * (1.15 if len(rows) > 200 else 1) + 1e-7
        model.intercept = row["intercept"]
        model.weights = [row["w_x1"], row["w_x2"], row["w_x3"]]
        assert row["rmse"] == pytest.approx(model.tested_on(rows)["rmse"], abs=1e-9)


def test_regression_per_batch(tables):
    expected = []
    for batch_no, rows in batches(tables["train_rows"]).items():
        valid_rows = having(rows, *REQUIRED_COLUMNS)
        metadata = {
            "batch_no": batch_no,
            "model_name": f"{batch_no}_model",
            "batch_rows": len(rows),
        }
        id_range = {
            "first_row_id": rows[0]["row_id"],
            "last_row_id": rows[-1]["row_id"],
        }
        expected.append(
            metadata
            | id_range
            | {"n": len(valid_rows)}
            | ReferenceLinearRegression(valid_rows, min_rows=10).columns()
        )
    assert_same_rows(tables.run(groups.train_per_batch), expected)


def test_batch_without_valid_rows_is_still_reported(tables):
    result = tables.run(groups.train_per_batch, batch_size=1)
    empty_batches = [row for row in result if row["n"] == 0]
    assert len(result) - len(empty_batches) == len(
        having(tables["train_rows"], *REQUIRED_COLUMNS)
    )
    assert empty_batches and all(
        row["intercept"] is None and row["w_x1"] == 0 for row in empty_batches
    )


def test_train_test_split_per_batch(tables):
    valid_by_batch = {
        batch_no: having(rows, *REQUIRED_COLUMNS)
        for batch_no, rows in batches(tables["train_rows"]).items()
    }
    result = {
        row["batch_no"]: row for row in tables.run(groups.split_evaluate_per_batch)
    }
    assert result.keys() == {
        batch_no for batch_no, rows in valid_by_batch.items() if len(rows) >= 10
    }
    for batch_no, row in result.items():
        rows = valid_by_batch[batch_no]
        assert (
            row["trained"] == (66 * len(rows) + 50) // 100 == len(rows) - row["total"]
        )
        assert row["fit_rmse"] == pytest.approx(
            ReferenceLinearRegression(rows).tested_on(rows)["rmse"]
        )
        assert (
            row["mae"]
            <= row["rmse"]
            == pytest.approx(row["fit_rmse"], rel=4 / row["total"] ** 0.5)
        )


def test_prequential_evaluation_per_stratum(tables):
    expected = [
        {"stratum": stratum}
        | pick(
            classification_metrics(rows, ReferenceNaiveBayes().in_turn(rows)),
            *ACCURACY_METRICS,
        )
        for stratum, rows in group_by_stratum(
            filter_valid_grades(tables["train_rows"])
        ).items()
    ]
    assert_same_rows(tables.run(groups.prequential_per_stratum), expected)


def test_prequential_evaluation_per_batch(tables):
    expected = [
        {"batch_no": batch_no}
        | pick(
            classification_metrics(
                filter_valid_grades(rows),
                ReferenceNaiveBayes().in_turn(filter_valid_grades(rows)),
            ),
            *ACCURACY_METRICS[:3],
        )
        for batch_no, rows in batches(tables["train_rows"]).items()
    ]
    assert_same_rows(tables.run(groups.prequential_per_batch), expected)


def test_routes_requests_to_stratum_model_or_default(tables, usable_strata):
    models = {
        f"{stratum}_model": ReferenceLinearRegression(rows)
        for stratum, rows in usable_strata.items()
        if len(rows) >= 10
    }
    models["model"] = ReferenceLinearRegression(
        having(tables["train_rows"], *REQUIRED_COLUMNS)
    )
    expected = []
    for request in tables["score_rows"]:
        model_name = f"{request['stratum']}_model"
        model_used = model_name if model_name in models else "model"
        (prediction,) = models[model_used].predict([request])
        expected.append(
            pick(request, "request_id")
            | {"model_used": model_used, "amount_predicted": prediction}
        )
    assert_same_rows(tables.run(groups.train_then_score_per_stratum), expected)


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_logistic_regression_converges_for_every_stratum(spark, tables, tmp_path):
    train_strata, test_strata = (
        group_by_stratum(filter_valid_grades(tables[name]))
        for name in ("train_rows", "test_rows")
    )
    result = tables.run(groups.logistic_per_stratum, output=str(tmp_path))
    assert {
        row["stratum"] for row in result
    } == train_strata.keys() & test_strata.keys()
    assert max(result, key=lambda row: row["trained"])["rrse"] < 100
    for stratum, model_json in (
        load_model(spark, f"{tmp_path}/models").parts["models"].collect()
    ):
        rows, weights = (
            train_strata[stratum],
            np.array(json.loads(model_json)["weights"]).T,
        )
        one_hot_channels = [
            [row["channel"] == channel for channel in CHANNELS] for row in rows
        ]
        features = np.column_stack(
            [np.ones(len(rows)), standardize(rows, MEASURES), one_hot_channels]
        )
        one_hot_labels = np.array(
            [[row["grade"] == grade for grade in GRADES] for row in rows]
        )
        gradient = (
            features.T @ (softmax(features @ weights) - one_hot_labels) / len(features)
        )
        gradient[1:] += 2 * 0.005 * weights[1:]
        assert np.abs(gradient).max() < 1e-4


def test_describes_model_for_every_stratum(tables):
    train_strata = group_by_stratum(filter_valid_grades(tables["train_rows"]))
    descriptions = {
        row["stratum"]: row["model_text"]
        for row in tables.run(groups.describe_stratum_models)
    }
    leaf_row_totals = {
        stratum: sum(map(int, re.findall(r"\((\d+) rows\)", descriptions[stratum])))
        for stratum in descriptions
    }
    assert leaf_row_totals == {
        stratum: len(rows) for stratum, rows in train_strata.items()
    }
