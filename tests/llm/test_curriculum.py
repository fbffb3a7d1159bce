"""Test curriculum targets against iterative allocation and positions against numeric integrals."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from learnframe import SettingsError
from learnframe.llm import jobs, plan_curriculum
from tests.helpers import assert_same_rows, group_rows, get_executed_plan, collect_rows
from tests.llm.brute_force import WORD_PATTERN, allocate_capped_budget
from tests.llm.corpora import by_id, frame, with_conflicting_columns

SCHEDULES = {"web": [6, 0], "code": [0, 0, 4, 1], "tiny": [5], None: [1, 2]}
SCHEDULES |= {"unseen": [9], "off": [0]}
ROWS = [(doc_id, "w " * (1 + doc_id % 37), "web") for doc_id in range(900)]
ROWS += [(1000 + i, "w\n" * (5 + i % 11), ("code", None)[i % 2]) for i in range(800)]
ROWS += [
    (2000, "a b c", "tiny"),
    (2001, None, "tiny"),
    (2002, " ", "web"),
    (2003, "a", "unlisted"),
]
ROWS += [(2004, "w " * 200_000, "off")]
BUDGET = 0.13


def make_corpus_df(spark, rows, partitions=3):
    return frame(
        spark, rows, partitions, doc_id=pa.int64(), text=pa.string(), source=pa.string()
    )


def make_schedules_df(spark, entries):
    return frame(spark, entries, source=pa.string(), weights=pa.list_(pa.float64()))


def cumulative_demand(weights, end_position: float) -> float:
    positions = np.linspace(0, end_position, 20_001)
    return np.trapezoid(
        np.interp(positions, np.linspace(0, 1, len(weights)), weights), positions
    )


def word_counts(rows) -> Counter:
    counts = Counter()
    for _, text, source in rows:
        counts[source] += len(WORD_PATTERN.findall((text or "").encode()))
    return counts


@pytest.fixture(scope="module")
def plan(spark):
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, [*ROWS, ROWS[0], (None, "no id", "web")])
    )
    return plan_curriculum(
        docs_df, make_schedules_df(spark, SCHEDULES.items()), BUDGET, max_epochs=2.5
    )


def test_sources_meet_capped_targets_to_nearest_word(plan):
    weights = {
        source: cumulative_demand(schedule, 1) for source, schedule in SCHEDULES.items()
    }
    targets = allocate_capped_budget(word_counts(ROWS), weights, BUDGET, 2.5)
    assert targets["tiny"] == 7.5
    docs = by_id(collect_rows(plan.documents))
    assert len(docs) == len(ROWS)
    assert {row["source"]: row["target"] for row in docs.values()} == pytest.approx(
        targets
    )
    sampled_words = Counter()
    for sample in collect_rows(plan.readings):
        assert 0 < sample["taken"] <= sample["size"]
        sampled_words[docs[sample["doc_id"]]["source"]] += sample["taken"]
    assert all(
        abs(sampled_words[source] - target) <= 0.501
        for source, target in targets.items()
    )


def test_cumulative_demand_at_position_equals_sample_midpoint(plan):
    ordered_df = plan.in_training_order()
    assert "rangepartitioning" in get_executed_plan(ordered_df)
    rows = collect_rows(ordered_df)
    assert [row["position"] for row in rows] == sorted(row["position"] for row in rows)
    for source, samples in group_rows(rows, "source").items():
        sampled_words = np.array([row["taken"] for row in samples])
        midpoints = (sampled_words.cumsum() - sampled_words / 2) / sampled_words.sum()
        demands = [
            cumulative_demand(SCHEDULES[source], row["position"])
            for row in samples[::7]
        ]
        assert demands == pytest.approx(
            midpoints[::7] * cumulative_demand(SCHEDULES[source], 1), abs=1e-6
        )


def test_whole_documents_preserves_input_schema(plan):
    whole_docs_df = plan.whole_documents()
    assert whole_docs_df.dtypes == plan.rows.dtypes
    expected_ids = [
        row["doc_id"]
        for row in collect_rows(plan.readings)
        if 2 * row["taken"] >= row["size"]
    ]
    assert Counter(row["doc_id"] for row in collect_rows(whole_docs_df)) == Counter(
        expected_ids
    )


def test_plan_is_independent_of_row_order_and_partitioning(spark, plan, no_broadcast):
    docs_df = make_corpus_df(spark, ROWS[::-1], partitions=7)
    rerun_plan = plan_curriculum(
        docs_df, make_schedules_df(spark, SCHEDULES.items()), BUDGET, max_epochs=2.5
    )
    assert_same_rows(
        collect_rows(rerun_plan.readings), collect_rows(plan.readings), tolerance=0
    )


def test_empty_input_returns_empty_plan(spark):
    assert (
        collect_rows(
            jobs.source_curriculum(make_corpus_df(spark, [])).in_training_order()
        )
        == []
    )


@pytest.mark.parametrize(
    "entries",
    [[("a", [1, -1])], [("a", [])], [("a", [1, None])], [(None, [1]), (None, [2])]],
)
def test_rejects_invalid_schedules(spark, entries):
    with pytest.raises(SettingsError):
        plan_curriculum(
            make_corpus_df(spark, ROWS[:1]), make_schedules_df(spark, entries)
        )


def test_job_meets_every_target(spark, large_tables):
    rows = [
        (doc["doc_id"], doc["text"], doc["source"]) for doc in large_tables["documents"]
    ]
    sizes = word_counts(rows)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = allocate_capped_budget(
        sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted_sources)}, 1.5, 2
    )
    result_df = jobs.curriculum_mix(spark, str(large_tables.folder))
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result_df))
    actual = by_id(collect_rows(result_df))
    sampled_words = Counter()
    for row in rows:
        actual_row, source = actual.pop(row[0]), row[2]
        assert (actual_row["size"], actual_row["source_size"]) == (
            word_counts([row])[source],
            sizes[source],
        )
        assert actual_row["target"] == pytest.approx(targets[source])
        assert 0 <= actual_row["taken"] <= 2 * actual_row["size"]
        sampled_words[source] += actual_row["taken"]
    assert not actual
    assert dict(sampled_words) == pytest.approx(targets, abs=0.501)
