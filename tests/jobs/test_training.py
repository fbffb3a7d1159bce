"""Tests for the single-model training jobs, checked against row-by-row reference models."""

from collections import Counter
from datetime import datetime

import numpy as np

from learnframe import load_model, score
from learnframe.jobs import training
from tests.brute_force import (
    GRADES,
    MEASURES,
    ReferenceNaiveBayes,
    ReferenceLinearRegression,
    classification_metrics,
    filter_valid_grades,
    having,
    matrix,
    standardize,
    group_by_stratum,
    argmax_grade,
)
from tests.helpers import (
    assert_row_matches,
    assert_same_rows,
    group_rows,
    pick,
    collect_rows,
)

DESCRIPTION_COLUMNS = ("scheme_name", "scheme_options", "evaluation_mode")


def drop_description_columns(row: dict) -> dict:
    assert all(row[name] for name in DESCRIPTION_COLUMNS)
    return {
        name: value for name, value in row.items() if name not in DESCRIPTION_COLUMNS
    }


def test_classifier_on_separate_test_set(spark, tables, tmp_path):
    (row,) = tables.run(training.train_test_classifier, output=str(tmp_path))
    expected = ReferenceNaiveBayes(filter_valid_grades(tables["train_rows"])).tested_on(
        filter_valid_grades(tables["test_rows"])
    )
    assert_row_matches(drop_description_columns(row), expected)
    assert load_model(spark, f"{tmp_path}/models", "model").header.labels == GRADES
    (saved_metrics,) = collect_rows(spark.read.parquet(f"{tmp_path}/metrics"))
    assert saved_metrics["confusion_matrix"].split()[:4] == ["actual", *GRADES]


def test_regressor_on_separate_test_set(tables):
    (row,) = tables.run(training.train_test_regressor)
    reference = ReferenceLinearRegression(
        having(tables["train_rows"], "amount"), MEASURES
    )
    assert_row_matches(
        drop_description_columns(row),
        reference.tested_on(having(tables["test_rows"], "amount")),
    )


def test_split_has_exact_sizes_and_plausible_accuracy(tables):
    (row,) = tables.run(training.train_split_classifier)
    input_rows = filter_valid_grades(tables["train_rows"])
    assert (
        row["trained"]
        == (66 * len(input_rows) + 50) // 100
        == len(input_rows) - row["total"]
    )
    in_sample_accuracy = ReferenceNaiveBayes(input_rows).tested_on(input_rows)[
        "percent_correct"
    ]
    assert abs(row["percent_correct"] - in_sample_accuracy) <= 250 / row["total"] ** 0.5


def test_out_of_fold_predictions_match_reference(tables):
    result = tables.run(training.out_of_fold_predictions)
    train_rows = filter_valid_grades(tables["train_rows"])
    fold_by_id = {row["row_id"]: row["fold"] for row in result}
    models = [
        ReferenceNaiveBayes(
            row for row in train_rows if fold_by_id[row["row_id"]] != fold
        )
        for fold in range(10)
    ]
    posteriors = [
        models[fold_by_id[row["row_id"]]].posterior(row) for row in train_rows
    ]
    expected = [
        pick(row, "row_id", "grade")
        | {
            "fold": fold_by_id[row["row_id"]],
            "grade_predicted": argmax_grade(probs, 1e-9),
        }
        | {f"predicted_grade_{grade}": prob for grade, prob in zip(GRADES, probs)}
        for row, probs in zip(train_rows, posteriors)
    ]
    assert_same_rows(result, expected)
    for rows in group_rows(result, "grade").values():
        assert np.ptp(list(Counter(row["fold"] for row in rows).values())) <= 1
    (pooled_metrics,) = tables.run(training.cross_validate_classifier)
    assert_row_matches(
        pooled_metrics, classification_metrics(train_rows, posteriors) | {"folds": 10}
    )


def test_cross_validated_regression_is_close_to_in_sample_metrics(tables):
    (row,) = tables.run(training.cross_validate_regressor)
    train_rows = having(tables["train_rows"], "amount")
    in_sample_metrics = ReferenceLinearRegression(train_rows, MEASURES).tested_on(
        train_rows
    )
    assert_row_matches(
        row, in_sample_metrics | {"folds": 10}, tolerance=0.001 + 50 / len(train_rows)
    )
    assert row["rmse"] > in_sample_metrics["rmse"]


def test_training_on_reservoir_sample_approximates_full_fit(tables):
    (row,) = tables.run(training.train_on_reservoir_sample)
    num_rows = len(tables["train_rows"])
    reference = ReferenceLinearRegression(
        having(tables["train_rows"], "amount"), MEASURES
    )
    expected = reference.tested_on(having(tables["test_rows"], "amount"))
    expected |= {"seen": num_rows, "sampled": min(num_rows, 5000)}
    assert_row_matches(row, expected, tolerance=0.02 if num_rows > 5000 else 1e-7)


def test_prequential_evaluation_matches_reference(tables):
    (row,) = tables.run(training.prequential_evaluation)
    train_rows = filter_valid_grades(tables["train_rows"])
    assert_row_matches(
        row,
        classification_metrics(train_rows, ReferenceNaiveBayes().in_turn(train_rows)),
    )


def test_gradient_descent_resumes_from_saved_weights(tables):
    features = MEASURES[:3]
    train_rows = [
        row
        for row in having(tables["train_rows"], "amount", *features)
        if row["seen_at"]
    ]
    old_rows = [row for row in train_rows if row["seen_at"] < datetime(2025, 4, 1)]
    new_rows = [row for row in train_rows if row["seen_at"] >= datetime(2025, 4, 1)]
    weights = np.zeros(4)
    expected = []
    for iteration, rows in enumerate([old_rows] * 5 + [new_rows] * 5, 1):
        x = np.column_stack(
            [np.ones(len(rows)), standardize(rows, features, like=old_rows)]
        )
        y = matrix(rows, ["amount"])[:, 0]
        weights = weights - 0.3 * (x @ weights - y) @ x / len(rows)
        rmse = np.sqrt(np.mean((x @ weights - y) ** 2))
        weights_by_name = dict(zip(["intercept", "w_x1", "w_x2", "w_x3"], weights))
        expected.append({"iteration": iteration, "rmse": rmse, **weights_by_name})
    assert_same_rows(tables.run(training.resume_training), expected)


def test_ranks_schemes_and_saves_best_model(spark, large_tables, tmp_path):
    result = large_tables.run(training.compare_schemes, output=str(tmp_path))
    counts = Counter(
        row["grade"] for row in filter_valid_grades(large_tables["train_rows"])
    )
    ranking = sorted(result, key=lambda row: (-row["correct"], row["scheme_name"]))
    assert [row["rank_no"] for row in ranking] == [1, 2, 3]
    assert {row["scheme_name"] for row in result} == {
        "naive_bayes",
        "logistic_regression",
        "decision_tree",
    }
    for row in result:
        assert row["total"] == counts.total()
        assert row["percent_correct"] >= 100 * max(counts.values()) / counts.total() + 8
    assert (
        load_model(spark, f"{tmp_path}/models").scheme.name == ranking[0]["scheme_name"]
    )


def test_packaged_settings_produce_metrics_per_stratum(spark, tables, tmp_path):
    train_by_stratum, test_by_stratum = (
        group_by_stratum(having(tables[name], "amount"))
        for name in ("train_rows", "test_rows")
    )
    result = tables.run(training.run_job_from_settings, output=str(tmp_path))
    assert {row["stratum"]: (row["trained"], row["total"]) for row in result} == {
        stratum: (len(train_by_stratum[stratum]), len(test_by_stratum[stratum]))
        for stratum in train_by_stratum.keys() & test_by_stratum.keys()
    }
    scored_df = score(
        tables.frame("test_rows"), load_model(spark, f"{tmp_path}/models")
    )
    predictions = dict(scored_df.select("row_id", "amount_predicted").collect())
    for row in result:
        test_rows = test_by_stratum[row["stratum"]]
        errors = np.array([predictions[r["row_id"]] - r["amount"] for r in test_rows])
        assert np.allclose(
            [row["mae"], row["rmse"] ** 2], [abs(errors).mean(), (errors**2).mean()]
        )
        if row["trained"] < 10:
            mean = matrix(train_by_stratum[row["stratum"]], ["amount"]).mean()
            assert np.allclose([predictions[r["row_id"]] for r in test_rows], mean)


def test_full_report_metrics_match_confusion_matrix(tables):
    (row,) = tables.run(training.cross_validate_full_report)
    counts = np.array(
        [line.split()[1:] for line in row["confusion_matrix"].splitlines()[1:]], int
    )
    assert (counts.sum(), counts.trace()) == (
        len(filter_valid_grades(tables["train_rows"])),
        row["correct"],
    )
    assert np.allclose(
        [row[f"{grade}_recall"] for grade in GRADES],
        counts.diagonal() / counts.sum(axis=1),
    )
    assert all(row[f"{grade}_roc_area"] > 0.6 for grade in GRADES)


def test_resumed_network_stays_accurate(large_tables):
    runs = large_tables.run(training.resume_network_training)
    assert [run["run_no"] for run in runs] == [1, 2] and runs[0]["rmse"] != runs[1][
        "rmse"
    ]
    assert all(run["rrse"] < 51 for run in runs)
