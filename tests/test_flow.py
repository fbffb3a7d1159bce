"""Tests for user-defined flows."""

import pytest

from learnframe import Header, InputError, SettingsError, numeric
from learnframe.jobs.cases import GRADE_MEASURES_HEADER
from learnframe.operators.flow import Feed, Flow

STEPS = [
    {"name": "complete", "action": "keep_complete"},
    {"name": "fill", "action": {"name": "prepare", "filter": "impute_missing"}},
    {"name": "learn", "action": {"name": "learn", "scheme": "naive_bayes"}},
    {"name": "score", "action": {"name": "score", "probabilities": True}},
    {
        "name": "check",
        "source": "fill",
        "action": {"name": "evaluate", "scheme": "naive_bayes", "folds": 2},
    },
]


@pytest.fixture(scope="module")
def feed(tables):
    return Feed(
        tables.frame("train_rows"), GRADE_MEASURES_HEADER, "row_id", sample_size=300
    )


def test_sample_injected_mid_flow_produces_downstream_outputs(feed):
    flow = Flow(STEPS, {"fill": feed})
    scored_df = flow.output("score", "dataset")
    assert scored_df.where("x6 IS NOT NULL AND grade_max_prob > 0.33").count() == 300
    labelled_count = scored_df.where("grade != ''").count()
    assert flow.output("check", "table").first().total == labelled_count
    assert flow.output("learn", "model").first().trained_rows == labelled_count
    assert flow.output("learn", "input") is feed.rows


@pytest.mark.parametrize(
    "step, kind, complaint",
    [
        ("elsewhere", "dataset", "no step"),
        ("complete", "dataset", "no rows reach"),
        ("fill", "model", "gives no model"),
        ("fill", "picture", "output is one of"),
    ],
)
def test_rejects_nonexistent_outputs(feed, step, kind, complaint):
    with pytest.raises(SettingsError, match=complaint):
        Flow(STEPS, {"fill": feed}).output(step, kind)


def test_rejects_malformed_flow_or_input(feed):
    with pytest.raises(SettingsError, match="two steps"):
        Flow(STEPS + STEPS[:1], {})
    with pytest.raises(SettingsError, match="no step"):
        Flow(STEPS[::-1], {})
    with pytest.raises(InputError, match="tenure"):
        Feed(feed.rows, Header(numeric("x1", "tenure")), "row_id")
