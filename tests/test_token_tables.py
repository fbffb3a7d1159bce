"""Tests for the number of rows shuffled in each pass over a vector table."""

import pytest

from learnframe.fields import ROW_KEY
from learnframe.kernels.wide_softmax import WideSoftmax
from learnframe.plans import shards, vector_tables, weight_tables
from tests.helpers import assert_same_rows, collect_rows

MODEL = WideSoftmax(numbers=1, fields=1, dimensions=2)


@pytest.fixture
def rows(spark, monkeypatch):
    """Return 32 shards of rows that all reference the same three tokens."""
    monkeypatch.setattr(shards, "SHARD_ROWS", 100)
    tokens_expr = "array(array('0:' || id % 3)) AS tokens"
    numbers_expr = "array(sin(id)) AS numbers"
    label_expr = "double(id % 6 = 0) AS truth"
    return spark.range(3200).selectExpr(
        "'{}' AS group", f"id AS {ROW_KEY}", numbers_expr, tokens_expr, label_expr
    )


def test_larger_pieces_emit_fewer_gradient_rows_and_same_weights(rows, monkeypatch):
    row_counts = []
    original_measured = weight_tables._measured

    def count_gradient_rows(gradients_df, *args):
        row_counts.append(gradients_df.count())
        return original_measured(gradients_df, *args)

    monkeypatch.setattr(weight_tables, "_measured", count_gradient_rows)
    weights = collect_rows(weight_tables.fit_weights(rows, MODEL, 0.01, 1e-3, 2)[0])
    monkeypatch.setattr(weight_tables, "SHARDS_PER_PIECE", 1)
    assert_same_rows(
        weights, collect_rows(weight_tables.fit_weights(rows, MODEL, 0.01, 1e-3, 2)[0])
    )
    assert row_counts == [8 * 5, 8 * 5, 32 * 5, 32 * 5]


def test_vector_row_shared_by_many_pieces_is_joined_once(rows):
    with vector_tables.packed_pieces(rows, MODEL) as pieces:
        assert [len(row.places) for row in pieces.named.collect()] == [32] * 5
