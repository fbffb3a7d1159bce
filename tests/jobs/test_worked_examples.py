"""Test jobs on small input tables with hand-computed expected results."""

import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from learnframe.jobs import forecasting, preparation
from tests.helpers import Tables, assert_same_rows


@pytest.fixture
def tiny(tables, tmp_path):
    """Return a factory that writes tables to Parquet, filling omitted columns with nulls."""

    def write_tables(**rows_by_table: list[dict]) -> Tables:
        for name, rows in rows_by_table.items():
            schema = pq.read_schema(tables.folder / f"{name}.parquet")
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        return Tables(tables.spark, tmp_path)

    return write_tables


def named(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def clusterer(
    name: str, *clusters: tuple[float, float, float]
) -> dict[str, list[dict]]:
    """Build the model tables from each cluster's (center, spread, share) on x1.

    The ignored field x2 would favour the first cluster if it were used.
    """
    center_rows = []
    for cluster_no, (center, spread, share) in enumerate(clusters):
        center_rows += [(name, cluster_no, "x1", center, spread, share)]
        center_rows += [(name, cluster_no, "x2", 1000 * cluster_no, 1, share)]
    columns = "model_name cluster_no field_name center spread cluster_share"
    return {
        "saved_models": named(
            "model_name kind ignored_fields", (name, "clusterer", " x2 , x3")
        ),
        "cluster_centers": named(columns, *center_rows),
    }


def test_header_puts_class_field_last_and_excludes_stratum(tiny):
    specs = named(
        "setup field_no field_name model_type nominal_values field_role",
        ("one", 1, "grade", "nominal", "mid , low", "class"),
        ("one", 2, "channel", "nominal", "", None),
        ("one", 3, "x1", "numeric", None, None),
        ("two", 5, "colour", "nominal", None, None),
        ("two", 7, "amount", "numeric", None, None),
        ("two", 9, "stratum", "nominal", None, "stratum"),
    )
    train_rows = named(
        "row_id channel", *enumerate(["web", "Web", "app", "web", "", None])
    )
    expected = named(
        "setup field_name header_index model_type is_class domain_size first_value last_value",
        ("one", "channel", 0, "nominal", False, 3, "Web", "web"),
        ("one", "x1", 1, "numeric", False, None, None, None),
        ("one", "grade", 2, "nominal", True, 2, "mid", "low"),
        ("two", "colour", 0, "nominal", False, 0, None, None),
        ("two", "amount", 1, "numeric", True, None, None, None),
    )
    actual = tiny(field_specs=specs, train_rows=train_rows).run(
        preparation.build_model_header
    )
    assert_same_rows(actual, expected)


def test_inferred_period_is_shortest_of_most_frequent_intervals(tiny):
    def march_timestamp(day: int) -> datetime:
        return datetime(2025, 3, day, 2, 30)

    # One-day and two-day intervals tie. DST in the session time zone skips 02:30 on March 30.
    linear_points = [
        (1, march_timestamp(day), 2 * day) for day in (28, 22, 24, 25, 27, 27)
    ]
    edge_cases = [
        (1, march_timestamp(29), math.nan),
        (1, None, 9),
        (2, march_timestamp(1), 1),
        (2, march_timestamp(1), 2),
    ]
    rows = (
        (point_id, *point) for point_id, point in enumerate(linear_points + edge_cases)
    )
    input_tables = tiny(series_points=named("point_id series_id ts y1", *rows))
    expected = (
        (1, 1, march_timestamp(29), 58.0),
        (1, 2, march_timestamp(30), 60.0),
        (1, 3, march_timestamp(31), 62.0),
    )
    actual = input_tables.run(forecasting.forecast_inferred_period)
    assert_same_rows(actual, named("series_id step ts y1", *expected))
