"""Tests that state carried between passes, or merged in a single task, stays bounded in size."""

import json
import pickle
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from learnframe import fit
from learnframe.fields import ROW_KEY, Header, nominal, numeric
from learnframe.kernels import blocks, hoeffding, records
from learnframe.kernels.base import Features, FeatureLayout, State
from learnframe.kernels.squares import LeastSquaresLearner
from learnframe.kernels.trees import ForestLearner
from learnframe.plans import passes, shards, turns
from learnframe.plans.lineage import materialize, release
from learnframe.schemes import HoeffdingTree, RandomForest, growing_domains
from tests.helpers import (
    assert_same_rows,
    list_checkpoints,
    track_max_batch_rows,
    collect_rows,
)


def test_state_size_estimate_stays_bounded_across_iterations(spark):
    state = spark.range(3)
    for _ in range(9):
        state = materialize(
            state.join(state.selectExpr("id", "1 AS one"), "id").drop("one")
        )
    assert state._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**100
    assert sorted(row.id for row in state.collect()) == [0, 1, 2]
    checkpoints_before = list_checkpoints(spark)
    release(state)
    assert len(checkpoints_before - list_checkpoints(spark)) == 1


def test_table_backed_regression_sends_only_search_direction_to_shards():
    learner = LeastSquaresLearner(FeatureLayout((5000,)), 0, penalty=1)
    profile = json.dumps({"rows": 9000, "scaling": {"sds": [1]}, "sizes": [5000]})
    (initial_record,) = records.start(learner, [{"group": "{}", "profile": profile}])
    summary = records.dumped(np.ones((3, 5001)))
    (updated_record,) = records.advance(
        learner, [initial_record | {"summary": summary}]
    )
    assert len(updated_record["brief"]) < len(updated_record["state"]) / 4


def measure_peak_memory(results) -> tuple[list, int]:
    tracemalloc.start()
    try:
        return list(results), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


FORESTS = {
    "lags": ForestLearner(FeatureLayout((0,) * 12), 0, 9, 32, 10, 5, 0.5, 1),
    "numbers": ForestLearner(FeatureLayout((0,) * 8 + (5,)), 0, 8, 32, 2, 20, 0.5, 1),
    "labels": ForestLearner(FeatureLayout((0,) * 8 + (5,)), 3, 8, 32, 2, 20, 0.5, 1),
}


@pytest.mark.parametrize("forest", FORESTS.values(), ids=FORESTS)
def test_histograms_are_summed_with_bounded_memory(forest):
    histograms = np.ones((200, 33 * forest.layout.width, 1 + (forest.labels or 1)))
    key_fields = {"group": "{}", "part": 0, "parent": 0}
    inputs = (key_fields | {"summary": records.dumped(histograms)} for _ in range(32))
    (total,), peak = measure_peak_memory(records.add_up(forest, inputs))
    assert np.array_equal(records.deserialize(total["summary"]), 32 * histograms)
    assert peak < 8 * histograms.nbytes


def make_summary_batches(learner, num_parts: int):
    """Return the size in bytes of one part's summary and a generator of one batch per part."""
    x = Features(np.random.default_rng(0).normal(size=(500, learner.layout.width)))
    summary = learner.summarize(learner.start(), x, np.arange(500) % 2)
    state = pickle.dumps(State(parameters=learner.start(), memory=b"", history=[]))
    common_fields = {"group": "{}", "parent": 0, "state": state}
    parts = (
        {"piece": k, "summary": pickle.dumps((summary, 500 * k + 500))}
        for k in range(num_parts)
    )
    return summary[1].nbytes, (
        pa.RecordBatch.from_pylist([common_fields | part]) for part in parts
    )


def test_hoeffding_tree_applies_partial_summaries_with_bounded_memory():
    learner = HoeffdingTree().learner(FeatureLayout((0,) * 40), 2)
    summary_bytes, batches = make_summary_batches(learner, 32)
    (result,), peak = measure_peak_memory(blocks.finish_turn(learner, batches))
    assert json.loads(result["parameters"][0].as_py())["trees"][0][0]["counts"] == [
        8000,
        8000,
    ]
    assert peak < 20 * summary_bytes


def test_large_block_parts_are_merged_incrementally():
    learner = HoeffdingTree().learner(FeatureLayout((0,) * 40), 2)
    summary_bytes, batches = make_summary_batches(learner, 32)
    (merged,), peak = measure_peak_memory(blocks.merge_parts(learner, batches))
    (counts, _), rows_seen = pickle.loads(merged["summary"][0].as_py())
    assert counts.sum() == rows_seen == 16_000
    assert peak < 20 * summary_bytes


def test_growing_domains_are_counted_in_bounded_partitions(spark, monkeypatch):
    header = Header([nominal("code")], nominal("sign", ["0", "1"]))
    df = spark.range(4000).selectExpr(
        f"id {ROW_KEY}", "string(id % 7) code", "string(id % 2) sign"
    )
    expected = collect_rows(
        growing_domains.with_running_log_likelihoods(df, header, None)
    )
    monkeypatch.setattr(growing_domains, "TASK_ROWS", 200)
    result_df = growing_domains.with_running_log_likelihoods(df, header, None)
    partition_sizes = (
        result_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(size for _, size in partition_sizes.collect()) < 400
    assert_same_rows(collect_rows(result_df), expected)


def make_random_features(spark, num_rows: int, num_features: int):
    """Return a DataFrame of ``id``, ``sign`` and numeric features, plus the feature fields."""
    names = [f"x{k}" for k in range(num_features)]
    exprs = [f"double(hash(id, {k})) AS {name}" for k, name in enumerate(names)]
    return spark.range(num_rows).selectExpr(
        "id", "string(id % 2) AS sign", *exprs
    ), numeric(*names)


def test_hoeffding_tree_receives_one_large_summary_per_batch(spark, monkeypatch):
    df, fields = make_random_features(spark, 18_000, 6)
    monkeypatch.setattr(turns, "PIECE_ROWS", 6000)
    monkeypatch.setattr(passes, "FAN_IN", 2)
    max_batch_rows = track_max_batch_rows(df, monkeypatch, "summary")
    scheme = HoeffdingTree(first_rows=18_000, bins=8192)
    model = fit(scheme, df, Header(fields, nominal("sign", ["0", "1"])), "id")
    assert model.parts["states"].first().learned == 18_000
    assert max_batch_rows.value == 1


def test_batched_leaf_evaluation_bounds_memory_and_grows_identical_tree(monkeypatch):
    learner = HoeffdingTree(tie=9, max_leaves=512).learner(
        FeatureLayout((0, 0, 0, 5)), 3
    )

    def grow_tree() -> tuple[State, float]:
        rng = np.random.default_rng(0)
        state = State(parameters=learner.start(), memory=b"")
        for _ in range(9):
            x = np.column_stack([rng.random((30_000, 3)), rng.integers(0, 5, 30_000)])
            y = (x.sum(axis=1) + rng.random(30_000)).astype(int) % 3
            summary = learner.summarize(state.parameters, Features(x), y)
            input_bytes = len(state.memory) + summary[1].nbytes
            _, peak = measure_peak_memory(
                map(learner.absorb, [state], [summary], [True])
            )
        return state, peak / input_bytes

    state, memory_ratio = grow_tree()
    assert len(state.parameters["trees"][0]) > 300
    assert memory_ratio < 6
    monkeypatch.setattr(hoeffding, "LEAVES_AT_ONCE", 1024)
    assert grow_tree()[0] == state


def test_tree_at_max_leaves_updates_counts_without_histograms():
    learner = HoeffdingTree(max_leaves=2).learner(FeatureLayout((0,)), 2)
    state = State(parameters=learner.start(), memory=b"")
    x = Features(np.arange(1000.0)[:, None])
    y = np.arange(1000) // 512
    learner.absorb(state, learner.summarize(state.parameters, x, y), True)
    _, histogram_rows = summary = learner.summarize(state.parameters, x, y)
    learner.absorb(state, learner.merged(summary, summary), True)
    assert [leaf["counts"] for leaf in state.parameters["trees"][0][1:]] == [
        [1536, 0],
        [0, 1464],
    ]
    assert len(histogram_rows) == 0


def test_forest_receives_one_large_shard_per_batch(spark, monkeypatch):
    df, (target, *fields) = make_random_features(spark, 420_000, 3)
    monkeypatch.setattr(shards, "SHARD_ROWS", 140_000)
    monkeypatch.setattr(shards, "parallelism", lambda df: 1)
    max_batch_rows = track_max_batch_rows(df, monkeypatch, "shard")
    fit(RandomForest(trees=2, max_depth=1), df, Header(fields, target), "id")
    assert max_batch_rows.value == 1


def test_small_batches_restores_arrow_batch_size_on_exit(spark):
    df = spark.range(0, 3, 1, 1).selectExpr(
        f"repeat(string(id), {passes.BATCH_BYTES}) AS text"
    )

    def get_batch_sizes() -> list[int]:
        sizes_df = df.mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
            "n long",
        )
        return [row.n for row in sizes_df.collect()]

    with passes.small_batches(spark):
        assert get_batch_sizes() == [1, 1, 1]
    assert get_batch_sizes() == [3]


def test_label_histograms_are_summed_and_serialized_without_extra_copies():
    forest = FORESTS["labels"]
    histograms = np.ones((200, 297, 4))
    inputs = (histograms if k == 0 else histograms.copy() for k in range(8))
    (total,), sum_peak = measure_peak_memory(map(forest.added, [inputs]))
    (serialized,), serialize_peak = measure_peak_memory(map(records.dumped, [total]))
    assert np.all(histograms == 1) and np.array_equal(
        records.deserialize(serialized), 8 * histograms
    )
    assert sum_peak < 2.5 * histograms.nbytes
    assert serialize_peak < 1.5 * histograms.nbytes
