"""Tests for trees on a high-cardinality nominal field, where splits are found on the executors."""

import pytest

from learnframe import (
    Evaluation,
    Field,
    Header,
    TrainingSettings,
    fit,
    nominal,
    numeric,
    train,
)
from learnframe.kernels import trees
from learnframe.plans import shards
from learnframe.schemes import GradientBoostedTrees, RandomForest
from tests.helpers import (
    assert_same_rows,
    track_summary_sizes,
    get_executed_plan,
    collect_rows,
)

INPUTS = (*numeric("a"), nominal("code"))
BINARY_HEADER = Header(INPUTS, nominal("sign", ["minus", "plus"]))


@pytest.fixture(autouse=True)
def small_shards(monkeypatch):
    monkeypatch.setattr(shards, "SHARD_ROWS", 1000)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(8000).selectExpr(
        "id",
        "double(id % 17) AS a",
        "string(id % 2999) AS code",
        "a + id % 2999 % 7 + sin(id) AS level",
        "if(level > 11, 'plus', 'minus') AS sign",
    )


def test_cross_validated_forest_is_unchanged_by_executor_side_split_finding(
    rows, monkeypatch
):
    forest = RandomForest(trees=3, max_depth=3)
    settings = TrainingSettings(forest, Evaluation.CROSS_VALIDATION, "id", folds=3)
    wide_predictions = collect_rows(train(rows, BINARY_HEADER, settings).predictions())
    monkeypatch.setattr(trees, "WIDE_CODES", 10_000)
    monkeypatch.setattr(shards, "WIDE_TERMS", 10_000)
    assert_same_rows(
        wide_predictions,
        collect_rows(train(rows, BINARY_HEADER, settings).predictions()),
    )


def test_resumed_boosting_collects_only_splits_and_keeps_model_distributed(
    rows, monkeypatch
):
    scheme = GradientBoostedTrees(stages=1, max_depth=2)
    header = Header(INPUTS, Field("level"))
    initial_model = fit(scheme, rows.where("id < 2500"), header, "id")
    summary_sizes = track_summary_sizes(rows, monkeypatch)
    resumed_model = initial_model.resumed(rows, "id")
    assert max(map(sum, summary_sizes)) < 8 * 2999
    assert "ExistingRDD" in get_executed_plan(resumed_model.parts["models"])
    mse_expr = "avg(pow(_prediction - level, 2))"
    before, after = (
        model.predict(rows).selectExpr(mse_expr).first()
        for model in (initial_model, resumed_model)
    )
    assert after < before
