"""Tests for jobs that learn full domains and vocabularies per stratum, per fold or row by row."""

import logging
from collections import Counter

import numpy as np
import regex

from learnframe import fit, load_model, score
from learnframe.jobs import groups, training
from learnframe.jobs.cases import GRADE_RAW_HEADER
from tests.brute_force import (
    GRADES,
    ReferenceNaiveBayes,
    filter_valid_grades,
    having,
    matrix,
    softmax,
    group_by_stratum,
    argmax_grade,
)
from tests.helpers import assert_same_rows, group_rows, pick, collect_rows


class LaplaceCounts:
    """Laplace-smoothed (add-one) likelihoods of the values or terms seen so far."""

    def __init__(self):
        self.pairs = Counter()
        self.totals = Counter()
        self.domain = set()

    def learn(self, grade, value):
        if value:
            self.pairs[grade, value] += 1
            self.totals[grade] += 1
            self.domain.add(value)

    def logs(self, value) -> np.ndarray:
        if value not in self.domain:
            return np.zeros(len(GRADES))
        domain_size = len(self.domain)
        return np.log(
            [
                (self.pairs[g, value] + 1) / (self.totals[g] + domain_size)
                for g in GRADES
            ]
        )


def terms(row) -> list[str]:
    return regex.findall(r"[\p{L}\p{Nd}]+", (row["note"] or "").lower())


def verdict(prior: np.ndarray, log_likelihoods: np.ndarray) -> dict:
    posterior = prior * softmax(log_likelihoods) / (prior @ softmax(log_likelihoods))
    return {
        "grade_predicted": argmax_grade(posterior, 1e-9),
        "grade_max_prob": posterior.max(),
    }


def accuracy_gain_over_majority(tables, rows) -> float:
    ((majority_grade, _),) = Counter(
        row["grade"] for row in filter_valid_grades(tables["train_rows"])
    ).most_common(1)
    gains = [
        (r["grade"] == r["grade_predicted"]) - (r["grade"] == majority_grade)
        for r in filter_valid_grades(rows)
    ]
    return 100 * np.mean(gains)


def test_regression_uses_full_domains_per_stratum(tables):
    numeric_cols = ["x1", "x2", "x3"]
    test_by_stratum = group_by_stratum(tables["test_rows"])
    expected = []
    for stratum, train_rows in group_by_stratum(
        having(tables["train_rows"], "amount", *numeric_cols)
    ).items():
        domains = {
            f: sorted({row[f] for row in train_rows} - {None, ""})
            for f in ("channel", "sku")
        }
        rows = train_rows + test_by_stratum.get(stratum, [])
        one_hot = [
            [row[f] == value for f in domains for value in domains[f]] for row in rows
        ]
        x = np.hstack([matrix(rows, numeric_cols), one_hot])
        x_train, x_test = np.split(
            np.nan_to_num(x - x[: len(train_rows)].mean(axis=0)), [len(train_rows)]
        )
        y = matrix(train_rows, ["amount"])[:, 0]
        weights = np.linalg.solve(
            x_train.T @ x_train + np.eye(x.shape[1]), x_train.T @ (y - y.mean())
        )
        for row, prediction in zip(
            rows[len(train_rows) :], y.mean() + x_test @ weights
        ):
            indices = {
                f: dict(zip(values, range(len(values))))
                for f, values in domains.items()
            }
            expected.append(
                pick(row, "row_id", "stratum")
                | {f"{name}_index": indices[name].get(row[name]) for name in indices}
                | {"sku_values": len(domains["sku"]), "amount_predicted": prediction}
            )
    assert_same_rows(tables.run(groups.train_with_stratum_headers), expected)


def test_domains_grow_incrementally(spark, tables, tmp_path):
    train_by_stratum = group_by_stratum(filter_valid_grades(tables["train_rows"]))
    expected = []
    for train_rows in train_by_stratum.values():
        numeric_model, field_counts = ReferenceNaiveBayes(), {
            "channel": LaplaceCounts(),
            "sku": LaplaceCounts(),
        }
        for row in train_rows:
            log_likelihoods = sum(
                counts.logs(row[name]) for name, counts in field_counts.items()
            )
            expected.append(
                pick(row, "row_id", "stratum")
                | {"sku_values": len(field_counts["sku"].domain)}
                | verdict(
                    numeric_model.posterior(row | {"channel": None}), log_likelihoods
                )
            )
            numeric_model.learn(row)
            for name, counts in field_counts.items():
                counts.learn(row["grade"], row[name])
    assert_same_rows(
        tables.run(groups.prequential_growing_domains, output=str(tmp_path)), expected
    )
    assert spark.read.parquet(f"{tmp_path}/metrics").count() == len(train_by_stratum)


def test_filter_chain_per_stratum_matches_standalone_fit(spark, large_tables, tmp_path):
    result = large_tables.run(groups.filter_chain_per_stratum, output=str(tmp_path))
    train_by_stratum = group_by_stratum(filter_valid_grades(large_tables["train_rows"]))
    test_ids = [
        row["row_id"]
        for row in large_tables["test_rows"]
        if row["stratum"] in train_by_stratum
    ]
    assert sorted(row["row_id"] for row in result) == test_ids
    for row in result:
        assert row["trained"] == len(train_by_stratum[row["stratum"]])
        assert any(
            r["grade"] == row["grade_predicted"]
            for r in train_by_stratum[row["stratum"]]
        )
    by_grade = group_rows(
        [row for row in filter_valid_grades(result) if row["trained"] >= 200], "grade"
    )
    recalls = [
        np.mean([row["grade_predicted"] == g for row in by_grade[g]]) for g in GRADES
    ]
    assert np.mean(recalls) >= 0.55

    strata_by_size = sorted(
        (row["trained"], row["stratum"]) for row in result if row["trained"] > 3
    )
    selected_strata = [strata_by_size[0][1], strata_by_size[-1][1]]
    stratum_model = load_model(
        spark, f"{tmp_path}/models", f"{selected_strata[1]}_model"
    )
    train_df, test_df = (
        large_tables.frame(f"{split}_rows") for split in ("train", "test")
    )
    train_df, test_df = (
        df.where(df.stratum.isin(selected_strata)) for df in (train_df, test_df)
    )
    standalone_model = fit(
        stratum_model.scheme, train_df, GRADE_RAW_HEADER.keyed_by("stratum"), "row_id"
    )
    expected = [
        pick(r, "row_id", "grade_predicted")
        for r in result
        if r["stratum"] in selected_strata
    ]
    assert_same_rows(
        collect_rows(
            score(test_df, standalone_model).select("row_id", "grade_predicted")
        ),
        expected,
    )


def test_filter_chain_builds_vocabularies_per_fold_and_converges(
    spark, large_tables, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING):
        result = large_tables.run(
            training.cross_validate_filter_chain, output=str(tmp_path)
        )
    assert "not converged" not in caplog.text
    train_rows = filter_valid_grades(large_tables["train_rows"])
    fold_by_id = {row["row_id"]: row["fold"] for row in result}
    assert len(result) == len(fold_by_id) == len(train_rows)
    for fold, rows in group_rows(result, "fold").items():
        fold_train_rows = [
            row for row in train_rows if fold_by_id[row["row_id"]] != fold
        ]
        sku_counts = Counter(row["sku"] for row in fold_train_rows if row["sku"])
        vocab_sizes = len(set().union(*map(terms, fold_train_rows))), sum(
            n > 1 for n in sku_counts.values()
        )
        assert {(row["terms"], row["sku_values"]) for row in rows} == {vocab_sizes}
    assert accuracy_gain_over_majority(large_tables, result) >= 20
    assert spark.read.parquet(f"{tmp_path}/metrics").first().total == len(train_rows)
    assert load_model(spark, f"{tmp_path}/models").groups.first().trained == len(
        train_rows
    )


def test_forest_builds_domains_from_training_folds_only(spark, large_tables, tmp_path):
    result = large_tables.run(training.cross_validate_forest, output=str(tmp_path))
    train_rows = filter_valid_grades(large_tables["train_rows"])
    fold_by_id = {row["row_id"]: row["fold"] for row in result}
    assert len(result) == len(fold_by_id) == len(train_rows)
    for fold, rows in group_rows(result, "fold").items():
        for name in ("channel", "sku"):
            values = {
                row[name]
                for row in train_rows
                if fold_by_id[row["row_id"]] != fold and row[name]
            }
            assert {row[f"{name}_values"] for row in rows} == {len(values)}
    assert accuracy_gain_over_majority(large_tables, result) >= 18
    assert spark.read.parquet(f"{tmp_path}/metrics").first().total == len(train_rows)
    assert load_model(spark, f"{tmp_path}/models").groups.first().trained == len(
        train_rows
    )
