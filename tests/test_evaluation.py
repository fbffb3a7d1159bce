"""Tests for evaluation metrics on datasets small enough to verify by hand."""

import pytest

from learnframe import InputError, SettingsError, evaluate_predictions
from learnframe.operators import metrics
from tests.helpers import assert_row_matches, pick, collect_rows


@pytest.fixture(scope="module")
def logged(spark):
    rows = [
        ("yes", 0.9, 0.1),
        ("yes", 0.6, 0.4),
        ("yes", 0.3, 0.7),
        ("no", 0.2, 0.8),
        ("no", 0.7, 0.3),
        ("no", None, float("nan")),
        (None, 0.5, 0.5),
        ("maybe", 0.5, 0.5),
    ]
    return spark.createDataFrame(
        rows, "c string, predicted_c_yes double, predicted_c_no double"
    )


def test_classification_metrics(logged, caplog):
    (row,) = collect_rows(evaluate_predictions(logged, "c", per_label=True, areas=True))
    expected = {
        "total": 6,
        "unclassified": 1,
        "correct": 3,
        "incorrect": 2,
        "skipped": 1,
        "percent_correct": 50,
        "percent_incorrect": 100 / 3,
        "kappa": 1 / 6,
        "mae": 0.42,
        "rmse": 0.238**0.5,
        "yes_tp_rate": 2 / 3,
        "yes_fp_rate": 0.5,
        "yes_precision": 2 / 3,
        "yes_f_measure": 2 / 3,
        "yes_mcc": 1 / 6,
        "yes_roc_area": 7 / 9,
        "yes_prc_area": 29 / 36,
    }
    assert_row_matches(pick(row, *expected), expected)
    lines = [line.split() for line in row["confusion_matrix"].splitlines()]
    assert lines == [["actual", "yes", "no"], ["yes", "2", "1"], ["no", "1", "1"]]
    assert "skipped 1 rows" in caplog.text


def test_regression_metrics(spark):
    pairs = [(1, 1.0), (2, 3.0), (4, 3.0), (None, 9.0), (7, None), (8, float("inf"))]
    (row,) = collect_rows(
        evaluate_predictions(
            spark.createDataFrame(pairs, "c int, c_predicted double"), "c"
        )
    )
    expected = {"total": 3, "unclassified": 0, "mae": 2 / 3, "rmse": (2 / 3) ** 0.5}
    assert_row_matches(row, expected | {"correlation": (4 / 7) ** 0.5})


def test_large_counts_do_not_overflow(spark):
    cells = [(0, 0, 6 * 10**12), (0, 1, 10**12), (1, 0, 10**12), (1, 1, 6 * 10**12)]
    counts_df = spark.createDataFrame(
        cells, [metrics.ACTUAL_INDEX, metrics.PREDICTED_INDEX, "_cases"]
    )
    assert [
        row["mcc"]
        for row in collect_rows(metrics.label_metrics_table(counts_df, ["a", "b"]))
    ] == pytest.approx([5 / 7] * 2)
    assert counts_df.selectExpr(
        metrics.classification_metrics(["a", "b"])["kappa"]
    ).first()[0] == pytest.approx(5 / 7)


def test_rejects_invalid_prediction_logs(logged):
    with pytest.raises(InputError, match="lacks"):
        evaluate_predictions(logged, "C")
    with pytest.raises(InputError, match="predicted_c_maybe"):
        evaluate_predictions(logged, "c", ["yes", "maybe"])
    with pytest.raises(InputError, match="no probability columns"):
        evaluate_predictions(logged.select("c"), "c")
    with pytest.raises(InputError, match="must be nominal"):
        evaluate_predictions(logged, "predicted_c_no", ["yes"])
    with pytest.raises(InputError, match="lacks"):
        evaluate_predictions(logged, "predicted_c_no")
    with pytest.raises(SettingsError, match="nominal class"):
        evaluate_predictions(logged.toDF("c", "y", "predicted_y"), "y", areas=True)
