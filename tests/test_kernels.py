"""Tests for the numerical kernels that run inside tasks. These do not require Spark."""

from itertools import product

import numpy as np
import pytest

from learnframe.kernels import records, terms, trees
from learnframe.kernels.base import Features, FeatureLayout, Shard
from learnframe.kernels.margins import LogisticLearner, SupportVectorLearner
from learnframe.kernels.network import NetworkLearner
from learnframe.kernels.trees import BoostingLearner, ForestLearner, TreeLearner


def profile(x: np.ndarray, y: np.ndarray) -> dict:
    scaling = {"means": np.nanmean(x, axis=0), "sds": np.nanstd(x, axis=0)}
    scaling |= {
        "class_mean": y.mean(),
        "class_sd": y.std(),
        "class_range": [y.min(), y.max()],
    }
    return {"rows": len(y), "scaling": scaling}


def features(learner, matrix: np.ndarray) -> Features:
    """Split a matrix into the learner's scalar fields and one sparse vector of the other columns."""
    scalars, vector = np.hsplit(matrix, [len(learner.layout.codes)])
    return Features(
        scalars, ((*vector.nonzero(), vector[vector != 0]),) if vector.shape[1] else ()
    )


def trained(learner, x: np.ndarray, y: np.ndarray):
    """Train on three shards (one empty) and return the final state and each pass's aggregate."""
    slices = [slice(0, None, 2), slice(1, None, 2), slice(0)]
    shards = [
        Shard(number=k, x=features(learner, x[idx]), y=y[idx])
        for k, idx in enumerate(slices)
    ]
    state = learner.start(profile(features(learner, x).scalars, y))
    aggregates = []
    while not state.parameters:
        aggregates.append(
            learner.added(learner.summarize(state, shard) for shard in shards)
        )
        learner.advance(state, aggregates[-1])
    return state, aggregates


@pytest.mark.parametrize("seed", range(6))
def test_decision_stump_finds_optimal_split(seed):
    rng = np.random.default_rng(seed)
    codes = rng.integers(0, 5, (400, 2))
    y = rng.normal(size=(5, 2))[codes, [0, 1]].sum(axis=1) + rng.normal(size=400)
    x = np.where(codes == 4, np.nan, codes)
    split_masks = [
        (x[:, 0] <= threshold) | (np.isnan(x[:, 0]) & default_left)
        for threshold in range(4)
        for default_left in (False, True)
    ]
    split_masks += [
        np.array(category_mask)[codes[:, 1]]
        for category_mask in product([False, True], repeat=5)
    ]
    min_sse = min(
        y[left].var() * left.sum() + y[~left].var() * (~left).sum()
        for left in split_masks
        if 0 < left.sum() < len(y)
    )
    learner = TreeLearner(
        FeatureLayout((0, 4)), 0, max_depth=1, bins=32, min_leaf_weight=1
    )
    state, _ = trained(learner, x, y)
    predicted = learner.predict(state.parameters, Features(x))[:, 0]
    assert ((predicted - y) ** 2).sum() == pytest.approx(min_sse)


def test_sparse_counts_keep_histograms_small():
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.integers(0, 255, 500), rng.random((500, 300)) < 0.05])
    learner = TreeLearner(
        FeatureLayout((255,), (300,)), 0, max_depth=1, bins=64, min_leaf_weight=1
    )
    state, (_, histogram) = trained(learner, x.astype(float), x[:, 7].astype(float))
    assert state.parameters["trees"][0][0]["field"] == 7
    assert histogram.shape[1] < 256 + 300 * 6


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    learner = NetworkLearner(
        FeatureLayout((0, 0)), 0, (4, 3), passes=1, rate=0.1, batch_size=8, seed=1
    )
    x = rng.normal(size=(20, 2))
    y = rng.normal(size=(20, 1))
    weights = learner.start(profile(x, y)).optimizer[0]
    identity_scaling = {"means": [0, 0], "sds": [1, 1], "class_mean": 0, "class_sd": 1}

    def loss(params: np.ndarray) -> float:
        predicted = learner.predict(
            {"weights": params, "scaling": identity_scaling}, Features(x)
        )
        return ((predicted - y) ** 2).mean() / 2

    numerical_gradient = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    assert learner._gradient(learner._layers(weights), x, y) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_svm_converges_for_each_label_with_duplicate_rows():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 3))
    y = np.digitize(x[:, 0] + rng.normal(size=3000), [0, 1.8]).astype(float)
    x[:1000] = x[0]
    y[:1000] = y[0]
    objectives = []
    for tolerance in (5e-3, 1e-7):
        state, _ = trained(
            SupportVectorLearner(FeatureLayout((0,) * 3), 3, 0.005, tolerance, 300, 0),
            x,
            y,
        )
        objectives.append([search.best[0] for search in state.searches])
        assert tolerance < 1e-3 or state.passes < 40
    assert objectives[0] == pytest.approx(objectives[1], rel=5e-3)


def test_tree_supports_cardinality_beyond_16_bits():
    x = np.arange(70_000.0)[:, None]
    y = (x[:, 0] % 7 == 0).astype(float)
    learner = TreeLearner(
        FeatureLayout((70_000,)), 0, max_depth=1, bins=8, min_leaf_weight=1
    )
    state, _ = trained(learner, x, y)
    assert learner.predict(state.parameters, Features(x))[:, 0] == pytest.approx(y)


def test_growing_level_over_multiple_passes_gives_same_forest(monkeypatch):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, 4))
    y = x[:, 0] * x[:, 1]
    learner = ForestLearner(
        FeatureLayout((0,) * 4), 0, 4, 8, 1, trees=3, field_share=0.5, seed=1
    )
    single_pass_state, _ = trained(learner, x, y)
    monkeypatch.setattr(trees, "HISTOGRAM_CELLS", 400)
    multi_pass_state, aggregates = trained(learner, x, y)
    assert multi_pass_state.parameters["trees"] == single_pass_state.parameters["trees"]
    assert max(aggregate.size for aggregate in aggregates) <= 400


def test_sparse_logistic_matches_newton_optimum_with_linear_size_summaries(monkeypatch):
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.normal(size=3000), rng.integers(0, 300, 3000)])
    y = np.digitize(x[:, 0] + x[:, 1] % 3 + rng.normal(size=3000), [0, 2]).astype(float)
    learner = LogisticLearner(
        FeatureLayout((0, 300)), 3, ridge=1e-3, tolerance=1e-9, max_passes=100
    )
    sparse_state, aggregates = trained(learner, x, y)
    assert sparse_state.parameters["converged"] and aggregates[0].size < 7 * 300
    monkeypatch.setattr(terms, "DENSE_TERMS", 400)
    dense_state, _ = trained(learner, x, y)
    sparse_preds, dense_preds = (
        learner.predict(state.parameters, Features(x))
        for state in (sparse_state, dense_state)
    )
    assert sparse_preds == pytest.approx(dense_preds, abs=1e-3)


def make_boosting_learner(layout: FeatureLayout, stages: int = 3) -> BoostingLearner:
    return BoostingLearner(
        layout, 0, 4, 16, 5, stages, rate=0.5, penalty=1, second_order=True
    )


def test_sparse_features_with_histogram_subtraction_match_dense_trees(monkeypatch):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(900, 12)) * (rng.random((900, 12)) < 0.3)
    y = x[:, 3] * (1 + x[:, 7]) + (x[:, 9] == 0) + rng.normal(size=900) / 10
    sparse_learner = make_boosting_learner(FeatureLayout((0,), (11,)))
    dense_learner = make_boosting_learner(FeatureLayout((0,) * 12))
    sparse_state, aggregates = trained(sparse_learner, x, y)
    assert max(map(len, aggregates[1:])) == 4
    monkeypatch.setattr(trees, "HISTOGRAM_CELLS", 0)
    dense_state, _ = trained(dense_learner, x, y)
    expected = dense_learner.predict(dense_state.parameters, Features(x))
    assert sparse_learner.predict(
        sparse_state.parameters, features(sparse_learner, x)
    ) == pytest.approx(expected)


def test_trees_treat_unseen_category_as_missing():
    x = np.array([[0], [1], [2], [np.nan]] * 30)
    for y in ([0, 5, 9, 0], [0, 5, 9, 9]):
        state, _ = trained(
            make_boosting_learner(FeatureLayout((3,))), x, np.tile(y, 30).astype(float)
        )
        unseen_pred, missing_pred = make_boosting_learner(FeatureLayout((9,))).predict(
            state.parameters, Features(x[2:4] + 5)
        )
        assert unseen_pred == missing_pred


def test_wide_summary_is_serialized_sparsely():
    summary = np.zeros((3, 1_000_000))
    summary[1, ::10_000] = 0.5
    serialized = records.dumped([summary, np.ones(5000)])
    assert len(serialized) < 50_000
    assert all(
        map(np.array_equal, records.deserialize(serialized), [summary, np.ones(5000)])
    )


def test_high_cardinality_forest_takes_one_pass_per_level_and_matches_baseline(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    codes = np.where(rng.random(900) < 0.1, np.nan, rng.integers(0, 60, 900) * 500)
    x = np.column_stack([rng.normal(size=(900, 2)), codes, rng.integers(0, 3, 900)])
    y = np.digitize(x[:, 0] + np.nan_to_num(codes) % 3 + x[:, 3], [1, 3]).astype(float)
    learner = ForestLearner(
        FeatureLayout((0, 0, 30_000, 3)), 3, 5, 8, 2, trees=6, field_share=0.5, seed=1
    )
    wide_state, aggregates = trained(learner, x, y)
    assert len(aggregates) == 1 + 5
    monkeypatch.setattr(trees, "WIDE_CODES", 30_000)
    baseline_state, _ = trained(learner, x, y)
    np.testing.assert_equal(
        wide_state.parameters["trees"], baseline_state.parameters["trees"]
    )
