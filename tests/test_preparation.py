"""Tests for type inference, encoding, filtering and sampling on small edge-case datasets."""

from collections import Counter

import numpy as np
import pytest

from learnframe import Field, Header, SettingsError, infer_fields, nominal, numeric
from learnframe.operators import sampling
from learnframe.operators.encoding import Encoder
from learnframe.operators.filters import ImputeMissing, MergeInfrequent, RemoveUseless
from learnframe.operators.setups import header_report
from learnframe.operators.splitting import assign_batches, assign_folds, assign_split
from learnframe.operators.validation import match_status
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows


@pytest.fixture(scope="module")
def numbered(spark):
    return spark.range(3000).selectExpr(
        "id", "if(id < 2, 'rare', if(id % 3 = 0, 'b', 'a')) AS label"
    )


def test_infers_field_types_and_reports_unsupported_columns(spark, caplog):
    schema = spark.sql(
        "SELECT 1 AS a, true AS b, 1.5 AS c, 'x' AS d, current_date() AS e, array(1) AS f"
    ).schema
    assert [field.type for field in infer_fields(schema)] == ["numeric"] * 3 + [
        "nominal",
        "date",
    ]
    assert "f:array<int> cannot be modelled" in caplog.text
    statuses = [
        match_status(field, schema) for field in [*numeric("b", "d", "A"), nominal("d")]
    ]
    assert statuses == ["ok", "type mismatch", "no match", "ok"]


def test_vectors_keep_valid_nonzero_entries_and_metadata_defines_domain(spark):
    df = spark.sql(
        "SELECT array(1.5F, NULL, float('nan'), 0F, 2F, 9F) AS v, 'c' AS code"
    )
    df = df.withMetadata("code", {"ml_attr": {"type": "nominal", "vals": ["b", "a"]}})
    header = Header([Field("v", "vector", size=5), *infer_fields(df.schema)])
    assert header.typed(df).first() == ({0: 1.5, 4: 2.0}, None)


def test_rejects_unknown_types_and_duplicate_names(tables):
    with pytest.raises(SettingsError, match="unknown model type"):
        Field("a", "colour")
    with pytest.raises(SettingsError, match="twice"):
        Header(numeric("a", "b"), Field("a"))
    with pytest.raises(SettingsError, match="unknown type"):
        header_report(
            tables.frame("field_specs").replace("date", "colour"),
            tables.frame("train_rows"),
        )


def test_saved_encoder_encodes_new_rows(spark, tmp_path):
    header = Header([nominal("shade"), Field("at", "date"), Field("n")])
    train_df = spark.createDataFrame([("red",), ("blue",), ("",)], ["shade"])
    Encoder.learn(train_df, header).save(spark, str(tmp_path))
    new_df = spark.sql(
        """SELECT * FROM VALUES ('red', TIMESTAMP_NTZ '1969-12-31 23:59:59.9995', '1'),
            ('green', TIMESTAMP_NTZ '2025-03-30 02:30:00', '2') AS new(shade, at, n)"""
    )
    encoded_df = Encoder.load(spark, str(tmp_path)).encode(new_df).orderBy("at_ms")
    assert encoded_df.collect() == [(1, -1, None), (None, 1743301800000, None)]


def test_filters_are_fitted_per_group(spark):
    data = [
        ("a", 1.0, "x"),
        ("a", 3.0, "x"),
        ("a", None, "y"),
        ("b", 7.0, "y"),
        ("b", None, None),
    ]
    df = spark.createDataFrame(data, "site string, n double, code string")
    header = Header([Field("n"), nominal("code")], keys=["site"])

    def fit_transform(step, column) -> list:
        return [
            row[column]
            for row in step.apply(step.fit(df, header), df, header).collect()
        ]

    assert fit_transform(ImputeMissing(), "n") == [1, 3, 2, 7, 7]
    assert fit_transform(ImputeMissing(), "code") == ["x", "x", "y", "y", "y"]
    assert fit_transform(MergeInfrequent(), "code") == [
        "x",
        "x",
        "_other_",
        "_other_",
        None,
    ]
    assert fit_transform(RemoveUseless(), "n") == [1, 3, None, None, None]


@pytest.mark.parametrize("count_all", [False, True])
def test_remove_useless_drops_constant_columns_of_any_type(spark, count_all):
    df = spark.range(4).selectExpr(
        "if(id = 0, -0D, 0D) AS zero",
        "if(id = 0, double('nan'), 1D) AS one",
        "if(id = 0, '', 'same') AS note",
        "double(NULL) AS unknown",
        "string(id) AS text",
    )
    header = Header(
        [
            *numeric("zero", "one", "unknown"),
            Field("note", "string"),
            Field("text", "string"),
        ]
    )
    fitted = RemoveUseless(count_all=count_all).fit(df, header)
    assert fitted["dropped"] == ["note", "one", "unknown", "zero"]


@pytest.mark.parametrize(
    "operator",
    [
        lambda df, seed: sampling.reservoir_sample(df, 1100, "id", ["label"], seed),
        lambda df, seed: sampling.resample_counts(
            df, "id", 50, "label", 0.5, seed=seed
        ),
        lambda df, seed: assign_split(df, "id", seed=seed),
        lambda df, seed: assign_folds(df, "id", class_field="label", seed=seed),
    ],
    ids=["sample", "resample", "split", "folds"],
)
def test_randomness_depends_on_seed_not_partitioning(numbered, operator):
    baseline = collect_rows(operator(numbered, 1))
    assert_same_rows(collect_rows(operator(numbered.repartition(5), 1)), baseline)
    assert sorted(map(str, collect_rows(operator(numbered, 2)))) != sorted(
        map(str, baseline)
    )


@pytest.mark.parametrize(
    "options, expected",
    [
        ({"percent": 10}, {"a": 199, "b": 99}),
        ({"percent": 10, "balance": 0.5}, {"a": 149, "b": 99, "rare": 50}),
        ({"balance": 1, "replace": False}, {"a": 1000, "b": 999, "rare": 2}),
        ({"percent": 500, "balance": 1}, {"a": 5000, "b": 5000, "rare": 5000}),
    ],
)
def test_resample_sizes(numbered, options, expected, monkeypatch):
    monkeypatch.setattr(sampling, "ONE_TASK_ROWS", 1000)
    counts_df = sampling.resample_counts(
        numbered, "id", class_field="label", **options
    ).cache()
    sampled = sampling.repeat_rows(counts_df).collect()
    assert Counter(row.label for row in sampled) == expected and len(
        set(sampled)
    ) == len(sampled)


def test_train_size_rounds_half_up_and_small_groups_are_dropped(spark):
    df = spark.range(34).selectExpr("id", "id < 25 AS is_large")
    split_rows = assign_split(df, "id", by=["is_large"]).collect()
    assert Counter(row.split for row in split_rows) == {"train": 17, "test": 8}
    assert assign_folds(df, "id", by=["is_large"]).count() == 25


@pytest.mark.parametrize("label", ["label", "id % 50"])
def test_stratified_folds_are_balanced_for_rare_and_high_cardinality_labels(
    numbered, label
):
    fold_rows = assign_folds(
        numbered.selectExpr("id", f"{label} AS label"), "id", 7, "label"
    ).collect()
    counts = Counter((row.label, row.fold) for row in fold_rows)
    crosstab = np.array(
        [[counts[label, fold] for fold in range(7)] for label in dict(counts.keys())]
    )
    assert (
        crosstab.sum() == 3000
        and np.ptp(crosstab.sum(axis=0)) == np.ptp(crosstab, axis=1).max() == 1
    )


def test_ungrouped_split_and_folds_do_not_shuffle(numbered):
    for result_df in (
        assign_split(numbered, "id"),
        assign_folds(numbered, "id", 10, "label"),
    ):
        assert "Exchange" not in get_executed_plan(result_df)


def test_last_batch_may_be_partial(spark):
    batched_df = assign_batches(
        spark.range(7).selectExpr("id * id AS id"), "id", 3
    ).orderBy("id")
    assert [row.batch_no for row in batched_df.collect()] == [1, 1, 1, 2, 2, 2, 3]
