"""Tests for the incremental learning jobs, which update their models with new rows."""

import numpy as np
import pytest

from learnframe import load_model, score
from learnframe.jobs import incremental
from tests.brute_force import (
    GRADES,
    MEASURES,
    filter_valid_grades,
    having,
    matrix,
    prequential_ridge,
    standardize,
    group_by_stratum,
)
from tests.helpers import assert_same_rows, pick, collect_rows
from tests.jobs.test_learners import assert_later_cases_preserved


def test_incremental_tree_learning_curve_matches_splits(spark, large_tables, tmp_path):
    curve = large_tables.run(
        incremental.prequential_incremental_tree, output=str(tmp_path)
    )
    curve.sort(key=lambda row: row["leaves"])
    grades = [row["grade"] for row in filter_valid_grades(large_tables["train_rows"])]
    split_offsets = [
        row["split_after"]
        for row in collect_rows(spark.read.parquet(f"{tmp_path}/splits"))
    ]
    starts = sorted({0, *split_offsets} - {len(grades)})
    assert [(row["leaves"], row["trained_rows"], row["total"]) for row in curve] == [
        (1 + sum(offset <= start for offset in split_offsets), start, end - start)
        for start, end in zip(starts, [*starts[1:], len(grades)])
    ]
    # While the tree is a single leaf, it predicts the majority class of the rows seen so far.
    majority_grades = [max(GRADES, key=grades[:i].count) for i in range(starts[1])]
    assert curve[0]["correct"] == sum(map(str.__eq__, majority_grades, grades))
    num_correct = sum(row["correct"] for row in curve)
    assert curve[-1]["percent_so_far"] == pytest.approx(100 * num_correct / len(grades))
    assert (
        num_correct / len(grades) >= max(map(grades.count, GRADES)) / len(grades) + 0.08
    )


def test_prequential_regression_fits_on_preceding_rows_per_stratum(
    spark, tables, tmp_path
):
    all_rows = [
        row | {"origin": name}
        for name in ("train", "test")
        for row in tables[f"{name}_rows"]
    ]
    expected = [
        pick(row, "origin", "row_id", "stratum")
        | {"trained_rows": n, "amount_predicted": prediction}
        for rows in group_by_stratum(all_rows).values()
        for row, (n, prediction) in zip(
            rows, prequential_ridge(rows, MEASURES[:5], "amount")
        )
    ]
    assert_same_rows(
        tables.run(incremental.prequential_regression, output=str(tmp_path)), expected
    )
    evaluated_strata = {
        row.stratum for row in spark.read.parquet(f"{tmp_path}/metrics").collect()
    }
    assert evaluated_strata == group_by_stratum(tables["train_rows"]).keys()
    new_site_group = load_model(
        spark, f"{tmp_path}/models", "new-site_model"
    ).groups.first()
    assert new_site_group.trained == len(
        having(group_by_stratum(all_rows)["new-site"], "amount", *MEASURES[:5])
    )


def test_growing_clusterer_creates_clusters_for_unseen_channel(
    spark, large_tables, tmp_path
):
    train_rows = large_tables["train_rows"]
    requests = large_tables["score_rows"]
    result = large_tables.run(incremental.growing_clusterer, output=str(tmp_path))
    result.sort(key=lambda row: row["request_id"])
    assert [row["request_id"] for row in result] == [
        row["request_id"] for row in requests
    ]
    assert {row["trained_rows"] for row in result} == {len(train_rows) + len(requests)}
    clusters, is_new = matrix(result, ["cluster_final", "is_new"]).T
    z = standardize(requests, MEASURES[:4], train_rows)
    channels = [r["channel"] for r in requests]
    inertia = sum(
        z[clusters == k].var(axis=0).sum() * (clusters == k).sum()
        for k in set(clusters)
    )
    assert len(set(clusters)) <= 256 and inertia <= 0.35 * z.var(axis=0).sum() * len(z)
    for channel in {channel for channel in channels if channel}:
        in_channel = np.equal(np.array(channels, object), channel)
        if in_channel.mean() > 0.005:
            is_majority = np.array(
                [in_channel[clusters == k].mean() > 0.5 for k in clusters[in_channel]]
            )
            is_known = any(row["channel"] == channel for row in train_rows)
            assert (is_majority * (is_known or is_new[in_channel])).mean() >= 0.8
    rescored_df = score(
        large_tables.frame("score_rows"), load_model(spark, f"{tmp_path}/models")
    )
    assert [
        r.cluster_predicted for r in rescored_df.orderBy("request_id").collect()
    ] == list(clusters)


def test_boosting_resumes_with_unseen_categories(spark, large_tables, tmp_path):
    result = large_tables.run(incremental.resume_with_new_values, output=str(tmp_path))
    assert_later_cases_preserved(large_tables, result, "amount")
    result.sort(key=lambda row: row["row_id"])
    seen_values = set()
    for stage, table in {"before": "train_rows", "after": "test_rows"}.items():
        fields = ("channel", "sku", "stratum")
        seen_values |= {
            (f, row[f]) for row in having(large_tables[table], "amount") for f in fields
        }
        assert [row[f"unseen_{stage}"] for row in result] == [
            sum(bool(row[f]) and (f, row[f]) not in seen_values for f in fields)
            for row in large_tables["test_rows"]
        ]
    mean = np.nanmean(matrix(large_tables["train_rows"], ["amount"]))
    columns = ["amount", "predicted_before", "predicted_after"]
    actual, before, after = matrix(having(result, "amount"), columns).T
    errors = [np.linalg.norm(predicted - actual) for predicted in (after, before, mean)]
    assert errors[0] < errors[1] and errors[0] <= 0.45 * errors[2]
    assert len(
        collect_rows(load_model(spark, f"{tmp_path}/models").parts["domains"])
    ) == len({entry for entry in seen_values if entry[1]})
