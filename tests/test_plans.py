"""Tests that the shared query plans handle edge cases and spread hot keys across tasks."""

from itertools import accumulate
from random import Random

import numpy as np
import pytest

from learnframe import SettingsError
from learnframe.functions.sql import literal
from learnframe.operators.splitting import assign_folds
from learnframe.plans import lineage, selection, shards
from learnframe.plans.joins import lookup, measure_size_bytes, join_one_to_one
from learnframe.plans.moments import (
    fit_least_squares,
    compute_pairwise_moments,
    merge_pairwise_moments,
)
from learnframe.plans.ordering import (
    SLICE,
    RangeSlices,
    first_rows,
    lag_column_name,
    with_running_sums,
    with_lags,
)
from learnframe.plans.recurrence import CHUNK_SIZE, solve_linear_recurrence
from tests.helpers import (
    assert_same_rows,
    group_rows,
    get_executed_plan,
    collect_rows,
    setting,
)


@pytest.fixture(scope="module")
def records():
    """Skewed rows with two hot keys (one null) and many small groups. A third tie on ``time``."""
    rng = Random(3)
    rows = [
        {
            "key": rng.choice(["hot", "hot", None, f"small {rng.randrange(200)}"]),
            "time": rng.choice([0.5, rng.random(), -rng.random()]),
            "id": row_id,
            "value": rng.choice([None, *range(9)]),
        }
        for row_id in range(3000)
    ]
    return sorted(rows, key=lambda row: (row["time"], row["id"]))


@pytest.fixture(scope="module")
def frame(spark, records):
    return spark.createDataFrame(
        records[::-1], "key string, time double, id long, value long"
    )


def test_range_slices_split_only_hot_groups(frame):
    rows_by_slice = group_rows(
        collect_rows(RangeSlices.of(frame, ["key"], ["time", "id"]).rows), SLICE
    )
    assert all(row["key"].startswith("small") for row in rows_by_slice.pop(None))
    assert all(
        len(group_rows(rows, "key")) == 1 and len(rows) < 300
        for rows in rows_by_slice.values()
    )


def test_medium_sized_groups_do_not_cause_partition_skew(spark):
    df = spark.range(28_000).selectExpr("id % 24 AS key", "id")
    counts_df = with_running_sums(df, ["key"], ["id"], {"n": "1"}, task_rows=2000)
    actual = collect_rows(counts_df.selectExpr("*", "spark_partition_id() AS task"))
    assert len(actual) == 28_000 and all(
        row["n"] == row["id"] // 24 + 1 for row in actual
    )
    assert max(map(len, group_rows(actual, "task").values())) < 1.5 * 2000


@pytest.mark.parametrize("by", [["key"], []])
def test_running_sums(frame, records, by):
    value_expr = "coalesce(value, 0)"
    result = with_running_sums(
        frame, by, ["time", "id"], {"so_far": value_expr}, {"total": value_expr}
    )
    expected = []
    for rows in group_rows(records, "key").values() if by else [records]:
        sums = list(accumulate(row["value"] or 0 for row in rows))
        expected += [
            row | {"so_far": running_sum, "total": sums[-1]}
            for row, running_sum in zip(rows, sums)
        ]
    assert_same_rows(collect_rows(result), expected)


def test_lags_span_multiple_slices(spark, frame, records):
    subset = [row for row in records if row["id"] < 400]
    result = with_lags(
        frame.where("id < 400"), ["key"], ["time", "id"], ["value"], 40, "number"
    )
    expected = [
        row
        | {
            lag_column_name("value", k): rows[i - k]["value"] if k <= i else None
            for k in range(1, 41)
        }
        | {"number": i + 1}
        for rows in group_rows(subset, "key").values()
        for i, row in enumerate(rows)
    ]
    assert_same_rows(collect_rows(result), expected)


@pytest.mark.parametrize("count", [3, 1200])
def test_first_rows(frame, records, count):
    result = first_rows(frame, ["key"], ["time", "id"], count).select(frame.columns)
    expected = [
        row for rows in group_rows(records, "key").values() for row in rows[:count]
    ]
    assert_same_rows(collect_rows(result), expected)


@pytest.mark.parametrize(
    "threshold, join", [("10MB", "BroadcastHashJoin"), ("100b", "SortMergeJoin")]
)
def test_lookup_broadcasts_only_below_size_threshold(
    spark, frame, records, threshold, join
):
    names = {
        key: key.upper()
        for key in ["hot", "unused", *(f"small {k}" for k in range(100))]
    }
    lookup_df = spark.createDataFrame(list(names.items()), "key string, name string")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        joined_df = lookup(frame, lookup_df, ["key"])
        assert join in get_executed_plan(joined_df)
        assert_same_rows(
            collect_rows(joined_df),
            [row | {"name": names.get(row["key"])} for row in records],
        )


def test_shuffle_lookup_spreads_hot_and_null_keys_across_partitions(
    spark, frame, no_broadcast
):
    lookup_df = spark.createDataFrame([("hot", 1)], "key string, one int")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_rows = collect_rows(
            lookup(frame, lookup_df, ["key"]).selectExpr(
                "*", "spark_partition_id() AS task"
            )
        )
    for key in ("hot", None):
        assert len(group_rows(group_rows(joined_rows, "key")[key], "task")) > 2


def test_lookup_without_join_keys_inlines_literals(spark, frame):
    lookup_df = spark.sql(
        "SELECT double('nan') AS odd, array(0.1D, NULL) AS list, '${x}' AS text"
    )
    joined_df = lookup(frame.limit(1), lookup_df, [])
    assert "Join" not in get_executed_plan(joined_df)
    assert_same_rows(
        collect_rows(joined_df.drop(*frame.columns)), collect_rows(lookup_df)
    )
    assert lookup(frame, lookup_df.limit(0), [], "inner").isEmpty()


def test_one_to_one_join_matches_null_keys(frame):
    counts_df = frame.groupBy("key").count()
    joined_df = join_one_to_one(
        counts_df, counts_df.toDF("key", "again"), ["key"], "inner", null_keys=True
    )
    assert joined_df.where("count = again").count() == counts_df.count()


def test_measured_size_includes_nested_values(spark):
    df = spark.range(10).selectExpr(
        "array(struct(repeat('é', 500), map(1, array(1, 2))))"
    )
    assert 10_000 < measure_size_bytes(df) < 12_000


@pytest.mark.parametrize("width", [4, 12])
def test_least_squares_is_numerically_stable_and_detects_collinearity(spark, width):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, width))
    y = x @ np.arange(width) + rng.normal(size=600)
    x[rng.random(x.shape) < 0.1] = np.nan
    imputed = np.where(np.isnan(x), np.nanmean(x, axis=0), x)
    expected = np.linalg.lstsq(imputed - imputed.mean(axis=0), y - y.mean())[0]
    df = spark.createDataFrame(
        [(i % 7, x[i].tolist(), float(y[i])) for i in range(600)],
        "part int, x array<double>, y double",
    )
    feature_exprs = [f"nanvl(x[{k}] + {1e8 * (k == 0)}, NULL)" for k in range(width)]
    moments_df = compute_pairwise_moments(
        df, ["part"], [*feature_exprs, "0.1D", f"3 * {feature_exprs[1]}", "y"]
    )
    (fit,) = collect_rows(
        fit_least_squares(merge_pairwise_moments(moments_df, []), [], width + 2)
    )
    assert fit["weights"][0] == pytest.approx([*expected, 0, 0], abs=1e-6)
    assert (fit["n"], fit["varying"], fit["rank"]) == (600, width + 1, width)


@pytest.mark.parametrize("bits", [3, 10])
def test_rank_selection_is_independent_of_pass_count(spark, bits, monkeypatch):
    monkeypatch.setattr(selection, "BITS_PER_PASS", bits)
    draws_df = spark.range(2000).selectExpr(
        "string(id % 2) AS pool", "xxhash64(id) AS draw"
    )
    ranks = {"0": [0, 1, 500, 999], "1": [77]}
    pool_sizes, selected = selection.select_draws_at_ranks(draws_df, lambda _: ranks)
    assert pool_sizes == {"0": 1000, "1": 1000}
    for pool, rows in group_rows(
        collect_rows(draws_df.orderBy("draw")), "pool"
    ).items():
        assert selected[pool] == [rows[rank]["draw"] for rank in ranks[pool]]


def test_rank_selection_and_sorting_assign_same_folds(frame, monkeypatch):
    df = frame.selectExpr("id", "if(id < 3, 'rare', string(value)) AS label")
    expected = collect_rows(assign_folds(df, "id", 7, "label"))
    monkeypatch.setattr(selection, "MAX_SOUGHT", 5)
    assert_same_rows(collect_rows(assign_folds(df, "id", 7, "label")), expected)


def test_task_count_scales_with_cores_for_ten_million_rows(spark):
    layout = shards.with_shard_layout(
        spark.sql("SELECT 10000000 AS _rows"), shards.SHARD_ROWS
    ).first()
    task_counts = [
        shards.compute_task_count(layout.bundles, layout.pieces, cores)
        for cores in (8, 128, 4000)
    ]
    assert task_counts == [8, 128, 200]


def test_collect_single_row_rejects_multiple_rows(spark):
    with pytest.raises(ValueError, match="more than 1 row"):
        lineage.collect_single_row(spark.range(2))


def test_solves_recurrence_longer_than_two_chunk_levels(spark):
    length = CHUNK_SIZE**2 + 300
    matrix = np.array([[1.9, -0.9001], [1.0, 0.0]])
    steps_df = spark.range(1, length + 1).selectExpr(
        "'run' AS run",
        "id AS step",
        f"{literal(matrix)} AS matrix",
        "array(id % 5 - 2D, 0D) AS push",
    )
    forcing_terms = ([step % 5 - 2, 0] for step in range(1, length + 1))
    expected = list(
        accumulate(forcing_terms, lambda state, forcing: matrix @ state + forcing)
    )
    result = collect_rows(
        solve_linear_recurrence(steps_df, ["run"], length).orderBy("step")
    )
    assert np.allclose([row["state"] for row in result], expected, atol=1e-6)


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\n", "${env:HOME}", "🙂\n", -1e-300, float("inf")]
)
def test_literals_round_trip_through_sql_parser(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        lineage.get_shared_dir(spark)
