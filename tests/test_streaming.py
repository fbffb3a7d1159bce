"""Tests that streaming jobs match batch results across micro-batch splits, restarts and replays."""

import shutil
from itertools import pairwise

import pytest

from learnframe import Header, fit, nominal, numeric, score
from learnframe.forecasting import forecast
from learnframe.jobs.cases import GRADE_FIELD
from learnframe.operators.metrics import LABEL_RATES
from learnframe.operators.sampling import reservoir_sample
from learnframe.schemes import DecisionTree, NaiveBayes
from learnframe.sources import snapshots

OPEN_DOMAIN_HEADER = Header([*numeric("x1"), nominal("channel")], GRADE_FIELD)


def split_by_hash(df, key: str):
    return [df.where(f"pmod(hash({key}), 2) = {bucket}") for bucket in (0, 1)]


def split_into_ordered_batches(tables, *end_offsets: int):
    ids = [row["row_id"] for row in tables["train_rows"]]
    df = tables.frame("train_rows")
    return [
        df.where(df.row_id.between(ids[start], ids[end - 1]))
        for start, end in pairwise([0, *end_offsets])
    ]


def test_patches_are_compacted_and_base_snapshot_is_retained(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "MOST_PATCHES", 2)
    store = snapshots.SnapshotStore(spark, str(tmp_path), keep=2)
    expected = {}
    data_dir_counts = []
    for step, key in enumerate([0, 1, 2, 0, 3, 1]):
        updates_df = spark.sql(f"SELECT {key} AS key, {step} AS step")
        store.patch({"nested": {"table": updates_df}, "step": step}, ["key"])
        expected[key] = step
        latest = store.latest()
        assert (dict(latest["nested"]["table"].collect()), latest["step"]) == (
            expected,
            step,
        )
        data_dir_counts.append(len(list((tmp_path / "data").iterdir())))
    assert data_dir_counts == [1, 2, 3, 4, 2, 3]
