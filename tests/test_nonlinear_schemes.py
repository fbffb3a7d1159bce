"""Tests for kernel machines, bisecting k-means, calibrated one-vs-rest and embedding networks."""

import numpy as np
import pyarrow as pa
import pytest

from learnframe import (
    Field,
    Header,
    SettingsError,
    TrainingSettings,
    fit,
    load_model,
    nominal,
    numeric,
    save_model,
    schemes,
    score,
    train,
)
from learnframe.kernels.base import Features, FeatureLayout
from learnframe.kernels.bisecting import BisectingLearner
from learnframe.kernels.embeddings import EmbeddingNet
from learnframe.operators.filters import VectorizeText
from learnframe.plans import shards
from tests.helpers import assert_same_rows, group_rows, collect_rows
from tests.test_kernels import trained

POINT_FIELDS = numeric("a", "b")
RING_HEADER = Header(POINT_FIELDS, nominal("ring", ["off", "on"]))
SECTORS = ("east", "north", "south")
SECTOR_HEADER = Header(POINT_FIELDS, nominal("sector", SECTORS))


@pytest.fixture(autouse=True)
def small_shards(monkeypatch):
    monkeypatch.setattr(shards, "SHARD_ROWS", 800)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(8)
    a, b = rng.normal(size=(2, 2400))
    noisy_logits = 2 * np.column_stack([a, b - a / 2, -b - a / 2]) + rng.gumbel(
        size=(2400, 3)
    )
    columns = {
        "id": np.arange(2400),
        "site": np.where(np.arange(2400) % 4, "large", "small"),
        "a": a,
        "b": b,
        "ring": np.where(abs(np.hypot(a, b) - 1.2) < 0.45, "on", "off"),
        "sector": np.array(SECTORS)[noisy_logits.argmax(axis=1)],
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3).cache()


def accuracy(scored_df, label_col: str) -> float:
    return scored_df.selectExpr(
        f"avg(int({label_col} = {label_col}_predicted))"
    ).first()[0]


def test_kernel_machine_outperforms_linear_svm_on_ring_data(spark, rows, tmp_path):
    train_df = rows.where("id < 2000")
    test_df = rows.where("id >= 2000")
    linear_model = fit(
        schemes.SupportVectorMachine(tolerance=0.05), train_df, RING_HEADER, "id"
    )
    assert accuracy(score(test_df, linear_model), "ring") < 0.65
    scheme = schemes.KernelMachine(landmarks=48, width=0.8, tolerance=0.05)
    save_model(fit(scheme, train_df, RING_HEADER.keyed_by("site"), "id"), str(tmp_path))
    model = load_model(spark, str(tmp_path))
    assert accuracy(score(test_df, model), "ring") > 0.95
    assert model.describe().first().model_text.count("k(") == 2 * 48


def test_cross_validation_samples_landmarks_per_fold(rows):
    scheme = schemes.KernelMachine(landmarks=32, width=0.8, tolerance=0.1)
    report = train(
        rows, RING_HEADER, TrainingSettings(scheme, "cross_validation", "id", folds=2)
    ).report()
    assert report.first().percent_correct > 93


@pytest.mark.parametrize("landmarks, gap", [(90, 0.02), (30, 0.1)])
def test_margins_approximate_exact_dual_solution(landmarks, gap):
    x = np.random.default_rng(2).normal(size=(80, 2))
    ridge = 0.005
    signs = np.sign(1.2 - np.hypot(*x.T))
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    kernel = np.exp(-((z[:, None] - z) ** 2).sum(axis=2) / 2)
    # Sequential minimal optimisation (SMO): updating dual weights in pairs keeps their sum at 0.
    weights, (low, high) = np.zeros(80), np.sort(
        [0 * signs, signs / (160 * ridge)], axis=0
    )
    for _ in range(5000):
        gradient = signs - kernel @ weights
        i = np.where(weights < high, gradient, -np.inf).argmax()
        j = np.where(weights > low, gradient, np.inf).argmin()
        unclipped_step = (gradient[i] - gradient[j]) / (2 - 2 * kernel[i, j] + 1e-12)
        step = min(unclipped_step, high[i] - weights[i], weights[j] - low[j])
        weights[i], weights[j] = weights[i] + step, weights[j] - step
    scheme = schemes.KernelMachine(
        ridge, tolerance=1e-5, landmarks=landmarks, width=1.0
    )
    learner = scheme.learner(FeatureLayout((0, 0)), 2)
    state, _ = trained(learner, x, (signs + 1) / 2)
    margins = learner.margins(state.parameters, Features(x))[:, 1]
    assert np.abs(margins - kernel @ weights - gradient[i]).mean() < gap


def reference_bisecting_kmeans(
    points: np.ndarray, members: np.ndarray, depth: int
) -> list[tuple]:
    """Recursively split each cluster with 2-means, initialised from its principal component."""
    cluster = points[members]
    if not depth or (cluster == cluster[0]).all():
        return [tuple(members)]
    right = (cluster - cluster.mean(axis=0)) @ np.linalg.svd(
        cluster - cluster.mean(axis=0)
    )[2][0] > 0
    for _ in range(200):
        sq_dists = [
            ((cluster - cluster[side].mean(axis=0)) ** 2).sum(axis=1)
            for side in (~right, right)
        ]
        right = sq_dists[1] < sq_dists[0]
    return sum(
        (
            reference_bisecting_kmeans(points, members[side], depth - 1)
            for side in (~right, right)
        ),
        [],
    )


def test_level_wise_bisection_matches_recursive_reference():
    rng = np.random.default_rng(4)
    x = (
        rng.normal(size=(600, 3))
        + 3 * rng.normal(size=(5, 3))[rng.integers(5, size=600)]
    )
    x[::3] = 9
    learner = BisectingLearner(
        FeatureLayout((0,) * 3), 0, 3, starts=1, max_passes=200, tolerance=1e-9
    )
    state, _ = trained(learner, x, np.zeros(600))
    leaf_ids, distances = learner.predict(state.parameters, Features(x)).T
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    expected = reference_bisecting_kmeans(z, np.arange(600), 3)
    assert {tuple(np.flatnonzero(leaf_ids == leaf_id)) for leaf_id in leaf_ids} == set(
        expected
    )
    for members in map(list, expected):
        assert distances[members] == pytest.approx(
            np.linalg.norm(z[members] - z[members].mean(axis=0), axis=1)
        )


def test_bisection_separates_points_differing_at_machine_precision():
    x = np.array([[1.0]] * 50 + [[1 + 4e-16]] + [[-1.0]] * 50)
    learner = schemes.BisectingKMeans().learner(FeatureLayout((0,)), 0)
    state, _ = trained(learner, x, np.zeros(len(x)))
    leaf_sizes = [
        node["rows"] for node in state.parameters["nodes"] if "plane" not in node
    ]
    assert sorted(leaf_sizes) == [1, 50, 50]


def test_saved_cluster_tree_assignments_match_leaf_counts(spark, rows, tmp_path):
    header = Header(POINT_FIELDS, keys=["site"])
    scheme = schemes.BisectingKMeans(2, tolerance=0.1)
    save_model(fit(scheme, rows, header, "id"), str(tmp_path))
    model = load_model(spark, str(tmp_path))
    scored_df = score(rows, model, probabilities=True, detail="leaf")
    counts_df = scored_df.groupBy("site", "cluster_predicted", "leaf.path").count()
    nodes_df = scheme.nodes(model.parts, header)
    leaves_df = nodes_df.where("is_leaf").select("site", "node", "path", "rows")
    assert sorted(counts_df.collect()) == sorted(leaves_df.collect())
    parents = {node.node: node.parent for node in nodes_df.collect()}
    assert parents == {1: None, 2: 1, 3: 1, 4: 2, 5: 2, 6: 3, 7: 3}
    assert "    cluster 7" in model.describe().first().model_text


def test_calibrated_one_vs_rest_has_lower_brier_score_than_hard_votes(
    spark, rows, tmp_path
):
    train_df = rows.where("id < 1500")
    test_df = rows.where("id >= 1500")
    with pytest.raises(SettingsError, match="two labels"):
        fit(schemes.TwoLabelMachine(), train_df, SECTOR_HEADER)
    scheme = schemes.OneAgainstRest(
        {"name": "two_label_support_vector_machine", "tolerance": 0.05}
    )
    save_model(
        fit(scheme, train_df, SECTOR_HEADER.keyed_by("site"), "id"), str(tmp_path)
    )
    model = load_model(spark, str(tmp_path))
    for site_rows in group_rows(
        collect_rows(score(test_df, model, True, detail="parts")), "site"
    ).values():
        y_true = np.array(
            [[row["sector"] == sector for sector in SECTORS] for row in site_rows]
        )
        probs = np.array(
            [[row[f"sector_{s}_predicted_prob"] for s in SECTORS] for row in site_rows]
        )
        margins, calibrated = (
            np.array([r["parts"][k] for r in site_rows]) for k in site_rows[0]["parts"]
        )
        assert probs == pytest.approx(
            calibrated / calibrated.sum(axis=1, keepdims=True)
        )
        assert (
            np.diff(np.take_along_axis(calibrated, margins.argsort(0), 0), axis=0) >= 0
        ).all()
        votes = np.eye(3)[margins.argmax(axis=1)]
        assert ((probs - y_true) ** 2).sum() < 0.8 * ((votes - y_true) ** 2).sum()
    assert model.describe().first().model_text.count("log odds") == 3


def test_overfitted_base_scheme_gets_flat_calibration_curves(spark):
    noise_df = spark.range(700).selectExpr(
        "id", "hash(id) a", "string(pmod(hash(-id), 3)) label"
    )
    scheme = schemes.OneAgainstRest(schemes.DecisionTree(14, bins=255, min_leaf_rows=1))
    settings = TrainingSettings(scheme, "cross_validation", "id", folds=2)
    result = train(noise_df, Header(numeric("a"), nominal("label")), settings)
    assert (
        score(noise_df, result.model, True).selectExpr("max(label_max_prob)").first()[0]
        < 0.5
    )
    assert result.report().first().unclassified == 0


@pytest.mark.parametrize("labels", [0, 3])
def test_layer_and_embedding_gradients_match_finite_differences(labels):
    rng = np.random.default_rng(0)
    net = EmbeddingNet(
        2, 2, labels, 3, (4, 3), rate=0, vector_rate=0, batch_size=1, seed=1
    )
    offset = net.layer_lines
    weights = rng.normal(size=(offset + 6, 3))
    x_numeric = rng.normal(size=(3, 2))
    y = np.arange(3)
    bags = [
        (np.array([0, 1, 1, 2]), offset + np.array([0, 0])),
        (np.array([0, 3, 5, 5]), offset + np.array([2, 4, 2, 4, 5])),
    ]

    def loss(params: np.ndarray) -> float:
        outputs = net.outputs(params, x_numeric, bags)
        return (
            -np.log(outputs[y, y]).mean()
            if labels
            else ((outputs[:, 0] - y) ** 2).mean() / 2
        )

    perturbations = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    expected = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6
        for delta in perturbations
    ]
    layer_grads, embedding_indices, embedding_grads = net.gradient(
        weights, x_numeric, bags, y
    )
    assert list(embedding_indices - offset) == [0, 2, 4, 5]
    gradient = np.zeros_like(weights)
    gradient.flat[: len(layer_grads)], gradient[embedding_indices] = (
        layer_grads,
        embedding_grads,
    )
    assert gradient.ravel() == pytest.approx(expected, abs=1e-6)


def test_resumed_network_learns_embeddings_for_unseen_values_and_terms(spark, tmp_path):
    def make_dataset(prefix: str):
        return spark.range(1500).selectExpr(
            "id",
            "if(id % 5 = 0, 'small', 'large') AS site",
            f"'{prefix}:' || id % 12 AS code",
            f"if(id % 11 = 0, NULL, 'Some {prefix}' || id % 7 || ', some!') AS note",
            "10 * (id % 3) + if(id % 11 != 0 AND id % 7 < 3, 15, 0) AS level",
        )

    def compute_mae(df, model) -> float:
        return (
            score(df, model).selectExpr("avg(abs(level - level_predicted))").first()[0]
        )

    header = Header(
        [nominal("code"), Field("note", "string")], Field("level"), ["site"]
    )
    scheme = schemes.EmbeddingNetwork(passes=2, shrinkage=1)
    old_df = make_dataset("old")
    new_df = make_dataset("new")
    save_model(fit(scheme, old_df, header, "id"), str(tmp_path))
    saved = load_model(spark, str(tmp_path))
    refitted = fit(scheme, old_df.repartition(5), header, "id")
    assert_same_rows(
        collect_rows(refitted.parts["vectors"]), collect_rows(saved.parts["vectors"]), 0
    )
    assert compute_mae(old_df, saved) < 2 < 8 < compute_mae(new_df, saved)
    assert (
        score(new_df.dropna(), saved).select("level_predicted").distinct().count() == 2
    )

    new_df = new_df.where("site = 'large'")
    resumed = saved.resumed(new_df, "id")
    assert compute_mae(new_df, resumed) < 2
    vocab_sizes = (
        scheme.vectors(resumed.parts, header).groupBy("site", "field_name").count()
    )
    assert sorted(vocab_sizes.collect()) == [
        ("large", "code", 24),
        ("large", "note", 15),
        ("small", "code", 12),
        ("small", "note", 8),
    ]
    assert compute_mae(new_df.withColumn("site", new_df.code), resumed) is None


def test_wide_logistic_regression_matches_standard_logistic_regression(
    rows, no_broadcast
):
    rows = rows.where("id < 1200").selectExpr(
        "*",
        "if(id % 9 = 0, NULL, string(id % 40)) AS code",
        "concat(if(id % 3 = 0, upper(sector), ring), ' x', id % 300, ' ', ring) AS note",
    )
    header = Header(
        [POINT_FIELDS[0], nominal("code"), Field("note", "string")],
        SECTOR_HEADER.target,
        ["site"],
    )
    wide = schemes.WideLogisticRegression(ridge=0.1, tolerance=1e-5)
    baseline = schemes.Filtered(
        schemes.LogisticRegression(0.1), [VectorizeText(frequency="binary")]
    )
    prob_cols = [f"sector_{sector}_predicted_prob" for sector in SECTORS]
    actual, expected = (
        collect_rows(
            score(rows, fit(scheme, rows, header, "id"), True).select("id", *prob_cols)
        )
        for scheme in (wide, baseline)
    )
    assert_same_rows(actual, expected, 0.01)
