"""Tests for wide logistic regression, whose weights are fitted in slices and stored as a table."""

import json

import numpy as np
import pandas as pd
import pytest

from learnframe import (
    Evaluation,
    Field,
    FieldType,
    Header,
    TrainingSettings,
    fit,
    load_model,
    nominal,
    numeric,
    save_model,
    score,
    train,
)
from learnframe.operators.filters import RemoveFields
from learnframe.plans import shards, weight_slices
from learnframe.schemes import Filtered, LogisticRegression
from tests.helpers import list_checkpoints, track_summary_sizes, track_max_batch_rows

LOGISTIC = LogisticRegression(ridge=0.05, tolerance=1e-7)
WORDS_FIELD = Field("words", FieldType.VECTOR, size=900)
HEADER = Header(
    [*numeric("a"), nominal("code"), WORDS_FIELD],
    nominal("grade", ["low", "mid", "high"]),
)
PROBABILITY_COLUMNS = [f"grade_{label}_predicted_prob" for label in HEADER.labels]


@pytest.fixture(scope="module")
def rows(spark):
    """Half of the rows use one of five frequent codes; the rest use high-cardinality codes."""
    rng = np.random.default_rng(0)
    ids = np.arange(2400)
    a = rng.normal(size=2400)
    code = np.where(ids % 2, ids % 5, rng.integers(0, 900, 2400))
    grade = np.array(HEADER.labels)[
        np.digitize(a + code % 3 + rng.normal(size=2400), [0, 2])
    ]
    site = np.repeat(["large", "medium", "small"], [1400, 900, 100])
    data = {"id": ids, "site": site, "a": a, "code": code.astype(str), "grade": grade}
    words_expr = "map(int(id % 3), 0.5D, int(3 + id % 897), 1D) AS words"
    return spark.createDataFrame(pd.DataFrame(data)).selectExpr("*", words_expr)


def small_weight_slices(monkeypatch):
    for name, value in {
        "SHARD_ROWS": 500,
        "WIDE_TERMS": 100,
        "FEW_WEIGHTS": 1000,
    }.items():
        monkeypatch.setattr(shards, name, value)
    monkeypatch.setattr(shards, "parallelism", lambda df: 1)
    monkeypatch.setattr(weight_slices, "SLICE_WEIGHTS", 2000)


def probabilities(scored_df) -> np.ndarray:
    return np.array(scored_df.orderBy("id").select(*PROBABILITY_COLUMNS).collect())


def test_sliced_cross_validation_matches_unsliced_with_weights_in_table(
    rows, monkeypatch
):
    settings = TrainingSettings(LOGISTIC, Evaluation.CROSS_VALIDATION, "id", folds=3)
    expected = probabilities(train(rows, HEADER, settings).predictions())
    small_weight_slices(monkeypatch)
    result = train(rows, HEADER, settings)
    fold_params = json.loads(result.trial_model.parts["models"].first().parameters)[
        "folds"
    ]
    assert all(
        params["converged"] and len(params["named"]) < 300 for params in fold_params
    )
    assert result.trial_model.parts["weights"].count() > 1200
    assert probabilities(result.predictions()) == pytest.approx(expected, abs=3e-4)


def test_wide_model_is_saved_scored_and_described_as_table(
    spark, rows, monkeypatch, tmp_path
):
    def parse_coefficients(model) -> list[tuple[str, float]]:
        lines = [
            line.split(" * ")
            for line in model.describe().first().model_text.splitlines()
        ]
        return [(line[1], float(line[0])) for line in lines if len(line) == 2]

    baseline_model = fit(LOGISTIC, rows, HEADER, "id")
    small_weight_slices(monkeypatch)
    save_model(fit(LOGISTIC, rows, HEADER, "id"), str(tmp_path))
    wide_model = load_model(spark, str(tmp_path))
    baseline_size, wide_size = (
        len(model.parts["models"].first().parameters)
        for model in (baseline_model, wide_model)
    )
    assert wide_size < baseline_size / 5
    test_df = rows.replace({"1": "unseen", "2": None}, subset="code")
    expected = probabilities(score(test_df, baseline_model, True))
    assert probabilities(score(test_df, wide_model, True)) == pytest.approx(
        expected, abs=3e-4
    )
    expected_weights = [
        (term, pytest.approx(weight, abs=5e-4))
        for term, weight in parse_coefficients(baseline_model)
    ]
    assert parse_coefficients(wide_model) == expected_weights


def test_only_wide_strata_are_sliced_and_each_is_fitted_independently(
    rows, monkeypatch
):
    header = HEADER.keyed_by("site")
    medium_df = rows.where("site = 'medium'")
    expected = probabilities(score(rows, fit(LOGISTIC, rows, header, "id"), True))
    small_weight_slices(monkeypatch)
    all_sites_model, medium_model = (
        fit(LOGISTIC, df, header, "id") for df in (rows, medium_df)
    )
    assert {row.site for row in all_sites_model.parts["weights"].collect()} == {
        "large",
        "medium",
    }
    assert probabilities(score(rows, all_sites_model, True)) == pytest.approx(
        expected, abs=3e-4
    )
    medium_weights_df = all_sites_model.parts["weights"].where("site = 'medium'")
    assert sorted(medium_weights_df.collect()) == sorted(
        medium_model.parts["weights"].collect()
    )


def test_filter_pipeline_holds_one_checkpoint_when_fitting_scheme(
    spark, rows, monkeypatch
):
    existing_checkpoints = list_checkpoints(spark)
    new_checkpoints = []

    def record_checkpoints(*_):
        new_checkpoints.extend(list_checkpoints(spark) - existing_checkpoints)
        return {}

    monkeypatch.setattr(LogisticRegression, "fit", record_checkpoints)
    Filtered(LOGISTIC, [RemoveFields()] * 3).fit(rows, HEADER)
    assert len(new_checkpoints) == 1


def test_unsliced_wide_model_collects_one_summary_per_pass(rows, monkeypatch):
    monkeypatch.setattr(shards, "SHARD_ROWS", 500)
    monkeypatch.setattr(shards, "WIDE_TERMS", 100)
    summary_sizes = track_summary_sizes(rows, monkeypatch)
    model = fit(LOGISTIC, rows, HEADER, "id")
    assert json.loads(model.parts["models"].first().parameters)["converged"]
    assert set(map(len, summary_sizes)) == {1}


def test_sliced_fit_limits_shards_per_task(rows, monkeypatch):
    shards_per_task, bundle_by_piece = [], {}

    def record_partitioning(packed_df, *args):
        task_counts_df = (
            packed_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        shards_per_task.extend(size for _, size in task_counts_df.collect())
        bundle_by_piece.update(packed_df.select("piece", "bundle").collect())
        return weight_slices.fit_in_slices(packed_df, *args)

    small_weight_slices(monkeypatch)
    monkeypatch.setattr(shards, "SHARD_ROWS", 75)
    monkeypatch.setattr(shards, "fit_in_slices", record_partitioning)
    fit(LogisticRegression(max_passes=1), rows, HEADER, "id")
    assert shards_per_task == [8] * 4
    assert bundle_by_piece == {piece: piece // 4 for piece in range(32)}


def test_sliced_fit_receives_one_large_shard_per_batch(spark, monkeypatch):
    words_expr = "transform(sequence(0, 149), k -> (int((id + k) % 900), 1D))"
    grade_expr = "array('low', 'mid', 'high')[id % 3] AS grade"
    df = spark.range(2000).selectExpr(
        "id", f"map_from_entries({words_expr}) AS words", grade_expr
    )
    small_weight_slices(monkeypatch)
    max_batch_rows = track_max_batch_rows(df, monkeypatch, "shard")
    fit(
        LogisticRegression(max_passes=1), df, Header([WORDS_FIELD], HEADER.target), "id"
    )
    assert max_batch_rows.value == 1
