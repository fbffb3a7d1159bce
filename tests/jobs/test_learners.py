"""Tests for the learner jobs, checking held-out accuracy or convergence to the optimum."""

import math
from collections import Counter

import numpy as np
import pytest
import regex

from learnframe.jobs import groups, learners
from tests.brute_force import (
    CHANNELS,
    GRADES,
    MEASURES,
    ReferenceLinearRegression,
    filter_valid_grades,
    having,
    matrix,
    softmax,
    standardize,
    group_by_stratum,
    argmax_grade,
)
from tests.helpers import assert_same_rows, group_rows, pick


def accuracy_gain_over_majority(tables, rows) -> float:
    ((majority_grade, _),) = Counter(
        row["grade"] for row in filter_valid_grades(tables["train_rows"])
    ).most_common(1)
    gains = [
        (row["grade"] == row["grade_predicted"]) - (row["grade"] == majority_grade)
        for row in filter_valid_grades(rows)
    ]
    return 100 * np.mean(gains)


def error_relative_to_mean(tables, rows) -> float:
    mean = np.nanmean(matrix(tables["train_rows"], ["amount"]))
    actual, predicted = matrix(having(rows, "amount"), ["amount", "amount_predicted"]).T
    return np.linalg.norm(predicted - actual) / np.linalg.norm(mean - actual)


def assert_later_cases_preserved(tables, rows, label_col):
    actual, expected = (
        [pick(row, "row_id", label_col) for row in dataset]
        for dataset in (rows, tables["test_rows"])
    )
    assert_same_rows(actual, expected)


def add_intercept_column(z: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(z)), z])


@pytest.mark.parametrize(
    "job, lead",
    [
        (learners.random_forest_classifier, 20),
        (learners.boosted_trees_classifier, 21),
        (learners.second_order_boosting_classifier, 21),
        (learners.perceptron_classifier, 21),
        (learners.deep_network_classifier, 21),
    ],
)
def test_classifier_accuracy(large_tables, job, lead):
    result = large_tables.run(job)
    assert_later_cases_preserved(large_tables, result, "grade")
    probs = matrix(result, [f"prob_{grade}" for grade in GRADES])
    assert probs.min() >= 0 and np.allclose(probs.sum(axis=1), 1)
    assert [row["grade_predicted"] for row in result] == [
        argmax_grade(row_probs) for row_probs in probs
    ]
    assert accuracy_gain_over_majority(large_tables, result) >= lead


@pytest.mark.parametrize(
    "job, error",
    [
        (learners.random_forest_regressor, 0.54),
        (learners.boosted_trees_regressor, 0.53),
        (learners.second_order_boosting_regressor, 0.51),
        (learners.perceptron_regressor, 0.51),
        (learners.deep_network_regressor, 0.51),
    ],
)
def test_regressor_accuracy(large_tables, job, error):
    result = large_tables.run(job)
    assert_later_cases_preserved(
        large_tables, having(result, "amount_predicted"), "amount"
    )
    assert error_relative_to_mean(large_tables, result) <= error


def test_decision_tree_predicts_majority_grade_per_leaf(large_tables):
    result = large_tables.run(learners.decision_tree_classifier)
    by_origin = group_rows(result, "origin")
    assert len(by_origin["train"]) == len(
        filter_valid_grades(large_tables["train_rows"])
    )
    assert_later_cases_preserved(large_tables, by_origin["test"], "grade")
    counts = Counter((row["leaf"], row["grade"]) for row in by_origin["train"])
    assert len(group_rows(result, "leaf")) <= 32
    for row in result:
        leaf_counts = [counts[row["leaf"], grade] for grade in GRADES]
        assert (row["grade_predicted"], row["grade_max_prob"]) == (
            argmax_grade(leaf_counts),
            max(leaf_counts) / sum(leaf_counts),
        )
    assert accuracy_gain_over_majority(large_tables, by_origin["test"]) >= 18


def test_decision_tree_predicts_mean_amount_per_leaf(spark, large_tables, tmp_path):
    result = large_tables.run(learners.decision_tree_regressor, output=str(tmp_path))
    by_leaf = group_rows(result, "leaf")
    for rows in by_leaf.values():
        mean = np.mean([row["amount"] for row in rows if row["origin"] == "train"])
        assert np.allclose([row["amount_predicted"] for row in rows], mean, rtol=1e-9)
    assert (
        error_relative_to_mean(large_tables, group_rows(result, "origin")["test"])
        <= 0.62
    )
    model_text = spark.read.parquet(f"{tmp_path}/model_text").first().model_text
    assert model_text.count("leaf ") == len(by_leaf) <= 32


def test_trees_per_stratum(large_tables):
    result = large_tables.run(groups.train_trees_per_stratum)
    train_by_stratum = group_by_stratum(having(large_tables["train_rows"], "amount"))
    test_by_id = {
        row["row_id"]: row
        for row in large_tables["test_rows"]
        if row["stratum"] in train_by_stratum
    }
    assert sorted(row["row_id"] for row in result) == list(test_by_id)
    errors = []
    for stratum, rows in group_rows(result, "stratum").items():
        amounts = [row["amount"] for row in train_by_stratum[stratum]]
        predictions = {row["amount_predicted"] for row in rows}
        assert {row["trained"] for row in rows} == {len(amounts)} and len(
            predictions
        ) <= 16
        assert min(amounts) <= min(predictions) and max(predictions) <= max(amounts)
        if len(amounts) >= 200:
            labeled = having(
                [test_by_id[row["row_id"]] | row for row in rows], "amount"
            )
            mean = np.mean(amounts)
            errors += [
                (r["amount_predicted"] - r["amount"], mean - r["amount"])
                for r in labeled
            ]
    tree_error, baseline_error = np.linalg.norm(errors, axis=0)
    assert tree_error <= 0.75 * baseline_error


def test_filter_chain_macro_recall(large_tables):
    result = large_tables.run(learners.filter_chain_classifier)
    assert_later_cases_preserved(large_tables, result, "grade")
    assert {row["grade_predicted"] for row in result} == set(GRADES)
    by_grade = group_rows(filter_valid_grades(result), "grade")
    assert (
        np.mean(
            [np.mean([r["grade_predicted"] == g for r in by_grade[g]]) for g in GRADES]
        )
        >= 0.66
    )


def test_linear_regression_weights_match_reference(tables):
    dummy_cols = [f"channel={channel}" for channel in CHANNELS[1:]]
    train_rows = [
        row | {name: float(name == f"channel={row['channel']}") for name in dummy_cols}
        for row in having(tables["train_rows"], "amount")
    ]
    reference = ReferenceLinearRegression(
        train_rows, [*MEASURES, "visits", "flag", *dummy_cols]
    )
    weights = {
        "intercept": reference.intercept,
        **dict(zip(reference.names, reference.weights)),
    }
    expected = [
        {"term": t, "weight": weight, "trained_rows": len(train_rows)}
        for t, weight in weights.items()
    ]
    assert_same_rows(tables.run(learners.linear_regression_weights), expected)


def test_multinomial_naive_bayes_scores_match_reference(tables):
    def tokenize(row) -> list[str]:
        return regex.findall(r"[\p{L}\p{Nd}]+", (row["note"] or "").lower())

    train_rows = filter_valid_grades(tables["train_rows"])
    by_grade = group_rows(train_rows, "grade")
    counts = [
        Counter(term for row in by_grade[grade] for term in tokenize(row))
        for grade in GRADES
    ]
    vocabulary = set().union(*counts)
    totals = np.array([count.total() + len(vocabulary) for count in counts])
    log_likelihoods = {
        term: np.log(np.array([count[term] + 1 for count in counts]) / totals)
        for term in vocabulary
    }
    log_prior = np.log(
        [(len(by_grade[grade]) + 1) / (len(train_rows) + 3) for grade in GRADES]
    )
    expected = []
    for row in tables["test_rows"]:
        scores = log_prior + sum(log_likelihoods.get(term, 0) for term in tokenize(row))
        expected.append(
            {
                "row_id": row["row_id"],
                "grade_predicted": argmax_grade(softmax(scores), 1e-9),
            }
            | {"grade_max_prob": softmax(scores).max()}
            | {f"score_{grade}": score for grade, score in zip(GRADES, scores)}
        )
    assert_same_rows(tables.run(learners.multinomial_bayes_text), expected)


def test_logistic_regression_converges_to_optimum(tables):
    train_rows = filter_valid_grades(tables["train_rows"])
    features = MEASURES[:5]
    z = add_intercept_column(standardize(train_rows, features))
    y_true = np.array(
        [[row["grade"] == grade for grade in GRADES] for row in train_rows]
    )
    weights = np.zeros((6, 3))
    penalty_mask = (np.arange(6) > 0)[:, None]
    for _ in range(1500):
        weights -= (
            z.T @ (softmax(z @ weights) - y_true) / len(z)
            + 0.01 * weights * penalty_mask
        )
    expected = softmax(
        add_intercept_column(
            standardize(tables["test_rows"], features, like=train_rows)
        )
        @ weights
    )
    result = sorted(
        tables.run(learners.logistic_regression), key=lambda row: row["row_id"]
    )
    assert np.allclose(
        matrix(result, [f"prob_{grade}" for grade in GRADES]),
        expected,
        rtol=0.005,
        atol=0,
    )


def hinge_objective(
    slopes: np.ndarray, offsets: np.ndarray, num_rows: int, weights: np.ndarray
) -> float:
    return (
        np.maximum(slopes @ weights + offsets, 0).sum() / num_rows
        + 0.005 * weights[1:] @ weights[1:]
    )


def assert_near_min_objective(row, slopes, offsets, margin: float):
    """Assert that the reported objective is within a relative tolerance `margin` of the minimum.

    The minimum is found by iteratively minimizing a quadratic upper bound on the hinge loss.
    """
    num_rows = row["trained_rows"]
    optimal_weights = np.zeros(6)
    for _ in range(500):
        irls_weights = 0.5 / np.maximum(
            np.abs(slopes @ optimal_weights + offsets), 1e-7
        )
        hessian = (slopes.T * irls_weights) @ slopes + np.diag(
            [0] + [0.01 * num_rows] * 5
        )
        optimal_weights = -np.linalg.solve(
            hessian, slopes.T @ (irls_weights * offsets + 0.5)
        )
    fitted_weights = np.array(
        [row["intercept"], *(row[f"w_{name}"] for name in MEASURES[:5])]
    )
    assert row["objective"] == pytest.approx(
        hinge_objective(slopes, offsets, num_rows, fitted_weights)
    )
    assert row["objective"] <= (1 + margin) * hinge_objective(
        slopes, offsets, num_rows, optimal_weights
    )


def test_support_vector_classifier_converges_to_optimum(tables):
    train_rows = filter_valid_grades(tables["train_rows"])
    result = tables.run(learners.support_vector_classifier)
    assert {row["label"]: row["trained_rows"] for row in result} == dict.fromkeys(
        GRADES, len(train_rows)
    )
    z = add_intercept_column(standardize(train_rows, MEASURES[:5]))
    for row in result:
        signs = np.array(
            [[1 if r["grade"] == row["label"] else -1] for r in train_rows]
        )
        assert_near_min_objective(row, -signs * z, np.ones(len(z)), margin=0.01)


def test_support_vector_regressor_converges_to_optimum(tables):
    train_rows = having(tables["train_rows"], "amount")
    (row,) = tables.run(learners.support_vector_regressor)
    z = add_intercept_column(standardize(train_rows, MEASURES[:5]))
    y = standardize(train_rows, ["amount"])[:, 0]
    assert row["trained_rows"] == len(train_rows)
    assert_near_min_objective(
        row, np.vstack([z, -z]), np.concatenate([-y, y]) - 0.1, margin=0.002
    )


def test_kmeans_assigns_rows_to_nearest_centroid(large_tables):
    train_rows = having(large_tables["train_rows"], *MEASURES[:4])
    result = sorted(
        large_tables.run(learners.kmeans_clusters), key=lambda row: row["row_id"]
    )
    assert [row["row_id"] for row in result] == [row["row_id"] for row in train_rows]
    z = standardize(train_rows, MEASURES[:4])
    clusters = np.array([row["cluster_no"] for row in result])
    centroids = np.array([z[clusters == k].mean(axis=0) for k in range(4)])
    distances = np.linalg.norm(z[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(z)), clusters]
    assert np.allclose(
        [row["distance"] for row in result], assigned_distances, rtol=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.99
    assert (assigned_distances**2).sum() <= 0.55 * (z**2).sum()


def log_density(z: np.ndarray, mean, covariance) -> np.ndarray:
    covariance = np.reshape(covariance, (4, 4))
    centered = z - mean
    mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
    return -(mahalanobis_sq + math.log(np.linalg.det(2 * math.pi * covariance))) / 2


def test_gaussian_mixture_converges_and_outperforms_single_gaussian(large_tables):
    result = large_tables.run(learners.gaussian_mixture_clusters)
    z = standardize(having(large_tables["train_rows"], *MEASURES[:4]), MEASURES[:4])
    weighted_densities = np.array(
        [
            r["cluster_share"] * np.exp(log_density(z, r["mean"], r["covariance"]))
            for r in result
        ]
    )
    for row, membership in zip(
        result, weighted_densities / weighted_densities.sum(axis=0)
    ):
        assert row["trained_rows"] == len(z)
        assert row["cluster_share"] == pytest.approx(membership.mean(), abs=0.03)
        assert row["mean"] == pytest.approx(membership @ z / membership.sum(), abs=0.03)
    baseline_log_likelihood = log_density(z, 0, np.cov(z.T, ddof=0)).mean()
    assert (
        np.log(weighted_densities.sum(axis=0)).mean() >= baseline_log_likelihood + 0.5
    )


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_kmeans_per_stratum(large_tables):
    result = {
        row["row_id"]: row for row in large_tables.run(learners.kmeans_per_stratum)
    }
    is_nearest, within_ss, total_ss = [], 0, 0
    for train_rows in group_by_stratum(
        having(large_tables["train_rows"], *MEASURES[:4])
    ).values():
        rows = [result.pop(row["row_id"]) for row in train_rows]
        z = standardize(train_rows, MEASURES[:4]) * (
            np.ptp(matrix(train_rows, MEASURES[:4]), axis=0) > 0
        )
        clusters = np.array([row["cluster_no"] for row in rows])
        assert set(clusters) == set(range(min(4, len(np.unique(z, axis=0)))))
        centroids = np.array(
            [z[clusters == k].mean(axis=0) for k in np.unique(clusters)]
        )
        distances = np.linalg.norm(z[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(z)), clusters]
        assert np.allclose(
            [row["distance"] for row in rows], assigned_distances, rtol=0, atol=1e-7
        )
        is_nearest += list(distances.argmin(axis=1) == clusters)
        within_ss = within_ss + (assigned_distances**2).sum()
        total_ss = total_ss + (z**2).sum()
    assert not result and np.mean(is_nearest) >= 0.99 and within_ss <= 0.4 * total_ss


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_gaussian_mixture_converges_per_stratum(large_tables):
    result = {
        row["row_id"]: row
        for row in large_tables.run(learners.gaussian_mixture_per_stratum)
    }
    for train_rows in group_by_stratum(
        having(large_tables["train_rows"], *MEASURES[:4])
    ).values():
        rows = [result.pop(row["row_id"]) for row in train_rows]
        memberships = matrix(rows, [f"prob_{k}" for k in range(4)])
        assert np.allclose(memberships.sum(axis=1), 1)
        assert [row["cluster_no"] for row in rows] == memberships.argmax(
            axis=1
        ).tolist()
        if len(train_rows) < 200:
            continue
        z = standardize(train_rows, MEASURES[:4])
        log_joint = []
        for weights in memberships.T:
            cov = np.cov(z.T, aweights=weights, ddof=0) + 1e-6 * np.eye(4)
            log_joint.append(
                math.log(weights.mean())
                + log_density(z, weights @ z / weights.sum(), cov)
            )
        log_likelihoods = np.logaddexp.reduce(log_joint)
        assert np.abs(np.exp(log_joint - log_likelihoods) - memberships.T).mean() < 0.01
        assert (
            log_likelihoods.mean()
            >= log_density(z, 0, np.cov(z.T, ddof=0)).mean() + 0.5
        )
    assert not result


def test_kernel_classifier_predicts_grade_with_largest_margin(large_tables):
    result = large_tables.run(learners.kernel_support_vector_classifier)
    assert_later_cases_preserved(large_tables, result, "grade")
    margins = matrix(result, [f"margin_{grade}" for grade in GRADES])
    assert [row["grade_predicted"] for row in result] == [
        GRADES[k] for k in margins.argmax(axis=1)
    ]
    assert (
        np.isfinite(margins).all()
        and accuracy_gain_over_majority(large_tables, result) >= 24
    )


def test_kernel_regressor_outperforms_mean_baseline(large_tables):
    result = large_tables.run(learners.kernel_support_vector_regressor)
    assert_later_cases_preserved(large_tables, result, "amount")
    assert error_relative_to_mean(large_tables, result) <= 0.47


def test_calibration_improves_brier_score_over_hard_votes_and_priors(large_tables):
    result = large_tables.run(learners.one_against_rest_calibrated)
    assert_later_cases_preserved(large_tables, result, "grade")
    assert all(
        row["grade_predicted"] == argmax_grade(row["probabilities"]) for row in result
    )
    y_test, y_train = (
        np.array(
            [
                [row["grade"] == grade for grade in GRADES]
                for row in filter_valid_grades(rows)
            ]
        )
        for rows in (result, large_tables["train_rows"])
    )
    probs = np.array([row["probabilities"] for row in filter_valid_grades(result)])
    votes = np.eye(3)[
        [np.argmax(row["margins"]) for row in filter_valid_grades(result)]
    ]
    model_loss, vote_loss, prior_loss = (
        ((p - y_test) ** 2).sum() for p in (probs, votes, y_train.mean(0))
    )
    assert model_loss <= min(0.7 * vote_loss, 0.8 * prior_loss)


def test_embeddings_cover_all_skus_and_terms(large_tables):
    result = large_tables.run(learners.embedding_network_classifier)
    assert_later_cases_preserved(large_tables, result, "grade")
    train_rows = filter_valid_grades(large_tables["train_rows"])
    notes = " ".join(row["note"] or "" for row in train_rows).lower()
    skus = {row["sku"] for row in train_rows}
    terms = regex.findall(r"[\p{L}\p{Nd}]+", notes)
    vocab_sizes = len(skus - {None, ""}), len(set(terms))
    assert {(row["sku_values"], row["terms"]) for row in result} == {vocab_sizes}
    assert accuracy_gain_over_majority(large_tables, result) >= 25


def test_cluster_tree_routes_rows_to_nearest_child_centroid(
    spark, large_tables, tmp_path
):
    result = group_rows(
        large_tables.run(learners.cluster_tree, output=str(tmp_path)), "origin"
    )
    features, points, paths = MEASURES[:4], {}, {}
    for origin, rows in result.items():
        input_rows = having(large_tables[f"{origin}_rows"], *features)
        rows.sort(key=lambda row: row["row_id"])
        assert [row["row_id"] for row in rows] == [row["row_id"] for row in input_rows]
        points[origin] = standardize(
            input_rows, features, having(large_tables["train_rows"], *features)
        )
        paths[origin] = np.array([row["path"] for row in rows])
    centroids = {}
    for node in spark.read.parquet(f"{tmp_path}/nodes").collect():
        members = points["train"][np.char.startswith(paths["train"], node.path)]
        centroids[node.path] = members.mean(axis=0)
        assert (node.rows, node.is_leaf) == (len(members), len(node.path) == 4)
    for origin, rows in result.items():
        follows_nearest = []
        for row, point, path in zip(rows, points[origin], paths[origin]):
            distances = {
                name: np.linalg.norm(point - centroid)
                for name, centroid in centroids.items()
            }
            assert row["distance"] == pytest.approx(distances[path], abs=1e-6)
            branches = [
                (path[: k + 1], path[:k] + "10"[int(path[k])]) for k in range(4)
            ]
            follows_nearest.append(
                all(
                    distances[chosen] <= distances[sibling]
                    for chosen, sibling in branches
                )
            )
        assert np.mean(follows_nearest) >= 0.97
    assert (
        sum(row["distance"] ** 2 for row in result["train"])
        <= 0.2 * points["train"].size
    )


def test_wide_logistic_top_weighted_term_matches_grade_label(tables):
    weights = group_rows(tables.run(learners.wide_logistic_weights), "field_name")
    sku_counts = Counter(
        row["sku"] for row in filter_valid_grades(tables["train_rows"]) if row["sku"]
    )
    assert {row["field_value"]: row["uses"] for row in weights["sku"]} == sku_counts
    for grade in GRADES:
        assert (
            max(weights["note"], key=lambda row: row[f"weight_{grade}"])["field_value"]
            == grade
        )
