"""Row-by-row reference implementations of the models and metrics, used to verify Spark results."""

import math
from collections import Counter, defaultdict

import numpy as np

from tests.helpers import group_rows

GRADES = ("low", "mid", "high")
CHANNELS = ("web", "app", "phone", "store", "agent")
MEASURES = ("x1", "x2", "x3", "x4", "x5", "x6")


def is_finite(value) -> bool:
    return isinstance(value, int | float) and math.isfinite(value)


def filter_valid_grades(rows):
    return [row for row in rows if row["grade"] in GRADES]


def having(rows, *columns):
    return [row for row in rows if all(is_finite(row[name]) for name in columns)]


def group_by_stratum(rows) -> dict:
    return group_rows([row for row in rows if row["stratum"]], "stratum")


def batches(rows, size: int = 750) -> dict:
    return {
        start // size + 1: rows[start : start + size]
        for start in range(0, len(rows), size)
    }


def matrix(rows, columns) -> np.ndarray:
    values = [
        [row.get(name) if is_finite(row.get(name)) else np.nan for name in columns]
        for row in rows
    ]
    return np.array(values, dtype=float).reshape(len(rows), len(columns))


def standardize(rows, columns, like=None) -> np.ndarray:
    x_train = matrix(like or rows, columns)
    mean = np.nanmean(x_train, axis=0)
    std = np.nanstd(x_train, axis=0, ddof=1)
    return np.nan_to_num((matrix(rows, columns) - mean) / std)


def softmax(scores) -> np.ndarray:
    exp_scores = np.exp(scores - np.max(scores, axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)


def argmax_grade(probs, tolerance: float = 0.0):
    max_prob = max(probs)
    return (
        next(g for g, prob in zip(GRADES, probs) if prob >= max_prob - tolerance)
        if max_prob > 0
        else None
    )


class ReferenceNaiveBayes:
    """Incremental naive Bayes over the numeric ``MEASURES`` and the categorical channel."""

    def __init__(self, rows=()):
        self.rows = Counter()
        self.channels = Counter()
        self.moments = defaultdict(lambda: (0, 0.0, 0.0))
        for row in rows:
            self.learn(row)

    def learn(self, row):
        grade = row["grade"]
        self.rows[grade] += 1
        self.channels[grade, row["channel"]] += 1
        for name in MEASURES:
            if is_finite(row.get(name)):
                n, mean, m2 = self.moments[grade, name]
                delta = row[name] - mean
                self.moments[grade, name] = (
                    n + 1,
                    mean + delta / (n + 1),
                    m2 + delta**2 * n / (n + 1),
                )

    def posterior(self, row) -> np.ndarray:
        usable_features = [
            name
            for name in MEASURES
            if is_finite(row.get(name))
            and all(self.moments[g, name][0] > 1 for g in GRADES)
        ]
        scores = []
        for grade in GRADES:
            score = math.log(self.rows[grade] + 1)
            if row["channel"] in CHANNELS:
                channel_total = sum(
                    self.channels[grade, channel] for channel in CHANNELS
                )
                score += math.log(
                    (self.channels[grade, row["channel"]] + 1) / (channel_total + 5)
                )
            for name in usable_features:
                n, mean, m2 = self.moments[grade, name]
                std = max(math.sqrt(m2 / (n - 1)), 0.001)
                score -= ((row[name] - mean) / std) ** 2 / 2 + math.log(std)
            scores.append(score)
        return softmax(np.array(scores))

    def in_turn(self, rows) -> list[np.ndarray]:
        posteriors = []
        for row in rows:
            posteriors.append(self.posterior(row))
            self.learn(row)
        return posteriors

    def tested_on(self, rows) -> dict:
        counts = np.array([self.rows[grade] + 1 for grade in GRADES])
        return classification_metrics(
            rows, [self.posterior(row) for row in rows], counts / counts.sum()
        )


def classification_metrics(rows, distributions, prior=(1 / 3,) * 3) -> dict:
    actual = [row["grade"] for row in rows]
    predicted = [argmax_grade(probs, 1e-9) for probs in distributions]
    total = len(rows)
    correct = sum(a == p for a, p in zip(actual, predicted))
    chance_agreement = (
        sum(actual.count(grade) * predicted.count(grade) for grade in GRADES) / total**2
    )
    one_hot = np.array([[grade == label for label in GRADES] for grade in actual])
    return {
        "total": total,
        "correct": correct,
        "incorrect": total - correct,
        "percent_correct": 100 * correct / total,
        "kappa": (
            (correct / total - chance_agreement) / (1 - chance_agreement)
            if chance_agreement < 1
            else None
        ),
        **_error_metrics(np.array(distributions) - one_hot, np.array(prior) - one_hot),
    }


def regression_metrics(rows, predictions, prior: float) -> dict:
    actual = np.array([row["amount"] for row in rows])
    has_variance = np.ptp(actual) and np.ptp(predictions)
    return {
        "total": len(rows),
        "correlation": np.corrcoef(actual, predictions)[0, 1] if has_variance else None,
        **_error_metrics(predictions - actual, prior - actual),
    }


def _error_metrics(errors: np.ndarray, prior_errors: np.ndarray) -> dict:
    mae = np.abs(errors).mean()
    rmse = np.sqrt((errors**2).mean())
    if not prior_errors.any():
        return {"mae": mae, "rmse": rmse, "rae": None, "rrse": None}
    rae = mae / np.abs(prior_errors).mean()
    rrse = rmse / np.sqrt((prior_errors**2).mean())
    return {"mae": mae, "rmse": rmse, "rae": 100 * rae, "rrse": 100 * rrse}


def solve(x: np.ndarray, y: np.ndarray):
    """Return the least squares intercept and weights, or None if the solution is not unique."""
    if len(x) <= x.shape[1] or not np.ptp(x, axis=0).all():
        return None
    x_scaled = (x - x.mean(axis=0)) / x.std(axis=0)
    weights, _, rank, _ = np.linalg.lstsq(x_scaled, y - y.mean(), rcond=1e-7)
    weights = weights / x.std(axis=0)
    return (
        (y.mean() - weights @ x.mean(axis=0), weights) if rank == x.shape[1] else None
    )


class ReferenceLinearRegression:
    """Least squares regression of ``amount`` with mean imputation, falling back to the target mean."""

    def __init__(self, rows, features=MEASURES[:3], min_rows: int = 0):
        x = matrix(rows, features)
        y = matrix(rows, ["amount"])[:, 0]
        self.names = features
        self.means = np.nanmean(x, axis=0)
        self.prior = y.mean()
        solution = len(rows) >= min_rows and solve(
            np.where(np.isnan(x), self.means, x), y
        )
        self.is_unique = bool(solution)
        self.intercept, self.weights = solution or (self.prior, np.zeros(len(features)))

    def predict(self, rows) -> np.ndarray:
        x = matrix(rows, self.names)
        return self.intercept + np.where(np.isnan(x), self.means, x) @ self.weights

    def tested_on(self, rows) -> dict:
        return regression_metrics(rows, self.predict(rows), self.prior)

    def columns(self) -> dict:
        weights = {
            f"w_{name}": weight for name, weight in zip(self.names, self.weights)
        }
        return {"intercept": self.intercept, **weights}


def prequential_ridge(rows, features, target: str, penalty: float = 1.0):
    """For each row, refit ridge on all earlier complete rows and yield their count and the prediction."""
    values = matrix(rows, [*features, target])
    is_complete = ~np.isnan(values).any(axis=1)
    for i, row in enumerate(values):
        training_rows = values[:i][is_complete[:i]]
        if not len(training_rows):
            yield 0, None
            continue
        means = training_rows.mean(axis=0)
        x, y = np.hsplit(training_rows - means, [len(features)])
        weights = np.linalg.solve(
            x.T @ x + penalty * np.eye(len(features)), x.T @ y[:, 0]
        )
        yield len(training_rows), float(
            means[-1] + np.nan_to_num(row - means)[:-1] @ weights
        )


def exact_curve_areas(positives: np.ndarray, negatives: np.ndarray) -> dict:
    tp = len(positives) - np.sort(positives).searchsorted(positives)
    num_below, num_at_or_below = (
        np.sort(negatives).searchsorted(positives, side) for side in ("left", "right")
    )
    num_pairs = len(positives) * len(negatives)
    fp = len(negatives) - num_below
    return {
        "roc_area": (
            (num_below + num_at_or_below).sum() / (2 * num_pairs) if num_pairs else None
        ),
        "prc_area": (tp / (tp + fp)).mean() if len(positives) else None,
    }
