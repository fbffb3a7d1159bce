"""Tests for the sampling jobs, checking sample sizes and uniformity."""

from collections import Counter
from itertools import pairwise

import numpy as np

from learnframe.jobs import sampling
from tests.brute_force import filter_valid_grades, group_by_stratum
from tests.helpers import group_rows


def ids(rows) -> list[int]:
    return [row["row_id"] for row in rows]


def tenths(rows) -> list[set[int]]:
    return [set(chunk.tolist()) for chunk in np.array_split(ids(rows), 10)]


def is_plausible_distinct_count(
    num_distinct: int, num_rows: int, num_draws: int
) -> bool:
    return (
        abs(num_distinct - num_rows * (1 - (1 - 1 / num_rows) ** num_draws))
        <= 3 * num_rows**0.5
    )


def test_reservoir_sample_per_stratum(tables):
    result = group_rows(tables.run(sampling.reservoir_sample_per_stratum), "stratum")
    train_by_stratum = group_by_stratum(tables["train_rows"])
    relative_positions = []
    assert result.keys() == train_by_stratum.keys()
    for stratum, rows in result.items():
        input_ids = ids(train_by_stratum[stratum])
        assert len(rows) == len(set(ids(rows))) == min(20, len(input_ids))
        assert {row["stratum_rows"] for row in rows} == {len(input_ids)}
        relative_positions += [
            (input_ids.index(row_id) + 0.5) / len(input_ids) for row_id in ids(rows)
        ]
    assert (
        abs(np.mean(relative_positions) - 0.5) <= 1.5 / len(relative_positions) ** 0.5
    )


def test_balanced_resample_draws_each_label_equally_often(spark, tables, tmp_path):
    result = group_rows(
        tables.run(sampling.resample_class_balance, output=str(tmp_path)), "grade"
    )
    train_rows = filter_valid_grades(tables["train_rows"])
    draws_per_class = len(train_rows) // 3
    for grade, rows in group_rows(train_rows, "grade").items():
        assert set(ids(result[grade])) <= set(ids(rows))
        assert sum(row["copies"] for row in result[grade]) == draws_per_class
        assert is_plausible_distinct_count(
            len(result[grade]), len(rows), draws_per_class
        )
    assert spark.read.parquet(f"{tmp_path}/cases").count() == 3 * draws_per_class


def test_bootstrap_numbers_duplicates_sequentially(tables):
    result = tables.run(sampling.resample_with_replacement)
    input_ids = ids(tables["train_rows"])
    copies_by_id = group_rows(result, "row_id")
    total = len(input_ids)
    assert len(result) == total and is_plausible_distinct_count(
        len(copies_by_id), total, total
    )
    for rows in copies_by_id.values():
        assert sorted(row["copy_no"] for row in rows) == list(range(1, len(rows) + 1))
    first_half_count = sum(row_id < input_ids[total // 2] for row_id in ids(result))
    assert abs(first_half_count - total / 2) <= 3 * total**0.5


def test_percentage_split_is_exact_and_uniform(tables):
    result = tables.run(sampling.percentage_split)
    input_rows = tables["train_rows"]
    train_ids = set(ids(group_rows(result, "split")["train"]))
    assert sorted(ids(result)) == ids(input_rows)
    assert len(train_ids) == (66 * len(input_rows) + 50) // 100
    for decile in tenths(input_rows):
        assert (
            abs(len(decile & train_ids) / len(decile) - 0.66)
            <= 8 / len(input_rows) ** 0.5
        )


def test_folds_are_balanced_and_random(tables):
    result = sorted(
        tables.run(sampling.assign_stratified_folds), key=lambda row: row["row_id"]
    )
    assert ids(result) == ids(filter_valid_grades(tables["train_rows"]))
    grade_groups = group_rows(result, "grade").values()
    for rows in [result, *grade_groups]:
        fold_sizes = Counter(row["fold"] for row in rows)
        assert (
            sorted(fold_sizes) == list(range(10))
            and np.ptp(list(fold_sizes.values())) <= 1
        )
    is_same_fold = [
        a["fold"] == b["fold"] for rows in grade_groups for a, b in pairwise(rows)
    ]
    assert abs(np.mean(is_same_fold) - 0.1) <= 2 / len(result) ** 0.5
