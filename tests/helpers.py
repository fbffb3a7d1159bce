"""Helpers for running jobs and comparing their output rows as plain dictionaries."""

import math
from collections import defaultdict
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark import Accumulator, AccumulatorParam

from learnframe.plans.lineage import get_shared_dir


class Tables:
    """A directory of Parquet tables. ``tables["name"]`` returns a table's rows sorted by ID."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder

    @cache
    def __getitem__(self, name: str) -> list[dict]:
        table = pq.read_table(self.folder / f"{name}.parquet")
        return table.sort_by(table.column_names[0]).to_pylist()

    def frame(self, name: str):
        return self.spark.read.parquet(str(self.folder / f"{name}.parquet"))

    def run(self, job, **options) -> list[dict]:
        return collect_rows(job(self.spark, str(self.folder), **options))


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_checkpoints(spark) -> set[Path]:
    """Return only this session's checkpoints, since other sessions may use the shared directory."""
    get_shared_dir(spark)
    return set(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob("rdd-*")
    )


def track_summary_sizes(df, monkeypatch) -> list[list[int]]:
    """Return a list that records the byte sizes of the summaries each training pass collects."""
    sizes_per_pass = []
    original_collect = type(df).collect

    def patched_collect(self):
        rows = original_collect(self)
        if "summary" in self.columns:
            sizes_per_pass.append([len(row.summary) for row in rows])
        return rows

    monkeypatch.setattr(type(df), "collect", patched_collect)
    return sizes_per_pass


def track_max_batch_rows(df, monkeypatch, column: str) -> Accumulator:
    """Return an accumulator of the maximum row count of input Arrow batches with ``column``."""

    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        def addInPlace(self, value1, value2):
            return max(value1, value2)

    max_rows = df.sparkSession.sparkContext.accumulator(0, MaxAccumulatorParam())
    original_map_in_arrow = type(df).mapInArrow

    def record_sizes(batches):
        for batch in batches:
            max_rows.add(len(batch))
            yield batch

    def patched_map_in_arrow(self, func, schema):
        wrapped = (
            (lambda batches: func(record_sizes(batches)))
            if column in self.columns
            else func
        )
        return original_map_in_arrow(self, wrapped, schema)

    monkeypatch.setattr(type(df), "mapInArrow", patched_map_in_arrow)
    return max_rows


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return dict(groups)


def pick(row: dict, *columns: str) -> dict:
    return {name: row[name] for name in columns}


def assert_same_rows(actual, expected, tolerance: float = 1e-7):
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    assert len(actual) == len(expected)
    for got, want in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert got.keys() == want.keys()
        mismatched = {
            name for name in got if not _approx_equal(got[name], want[name], tolerance)
        }
        assert not mismatched, f"{mismatched} differ: {got} != {want}"


def assert_row_matches(actual: dict, expected: dict, tolerance: float = 1e-7):
    """Assert that every column in ``actual`` matches ``expected``, which may have extra columns."""
    assert_same_rows([actual], [pick(expected, *actual)], tolerance)


@contextmanager
def setting(spark, name: str, value: str):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def _approx_equal(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    if isinstance(actual, list):
        return len(actual) == len(expected) and all(
            _approx_equal(*pair, tolerance) for pair in zip(actual, expected)
        )
    return actual == expected


def _row_sort_key(row: dict):
    values = [row[name] for name in sorted(row)]
    exact_values = [
        repr(value) for value in values if not isinstance(value, float | list)
    ]
    return exact_values, [
        f"{value:.5e}" for value in values if isinstance(value, float)
    ]
