"""Tests for model and table storage: naming, versioning, interrupted writes and idempotency."""

import pytest

from learnframe import (
    Field,
    Header,
    ModelError,
    evaluate_model,
    fit,
    load_model,
    nominal,
    numeric,
    save_model,
    score,
    score_by_name,
    update_saved_model,
)
from learnframe.schemes import LinearRegression, NaiveBayes
from learnframe.sources import model_store
from learnframe.sources.files import Folder
from learnframe.sources.snapshots import SnapshotStore
from learnframe.sources.tables import read_rows, write_rows
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows

SITES = ["north", "North", "north ", "../north", "a:b", "东区"]


@pytest.fixture(scope="module")
def rows(spark):
    data = [
        (site, float(x), float(slope * x))
        for slope, site in enumerate(SITES)
        for x in range(3)
    ]
    return spark.createDataFrame(data, "site string, x double, y double")


def test_model_names_with_special_characters_do_not_collide(spark, rows, tmp_path):
    model_dir = str(tmp_path / "new" / "models")
    save_model(
        fit(LinearRegression(), rows, Header(numeric("x"), Field("y"), ["site"])),
        model_dir,
    )
    requests_df = spark.createDataFrame(
        [(f"{site}_model", 1.0) for site in SITES], "wanted string, x double"
    )
    scored_df = score_by_name(requests_df, load_model(spark, model_dir), "wanted")
    assert [row.y_predicted for row in scored_df.collect()] == pytest.approx(
        range(len(SITES))
    )
    site_model = load_model(spark, model_dir, "../north_model")
    assert [
        row.y_predicted for row in score(requests_df, site_model).collect()
    ] == pytest.approx([3] * len(SITES))
    assert evaluate_model(rows, site_model).first().total == 18
    with pytest.raises(ModelError, match="no model named"):
        load_model(spark, model_dir, "NORTH_model")
    with pytest.raises(ModelError, match="holds no model"):
        load_model(spark, str(tmp_path))


def test_interrupted_update_keeps_previous_model_and_retry_is_idempotent(
    spark, rows, tmp_path, monkeypatch
):
    model_dir = str(tmp_path)
    save_model(
        fit(NaiveBayes(), rows, Header(numeric("y"), nominal("site"))), model_dir
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish", raise_interrupted)
        update_saved_model(rows, model_dir, "second week")
    assert load_model(spark, model_dir).groups.first().trained == 18
    for _ in range(2):
        assert (
            update_saved_model(rows, model_dir, "second week").groups.first().trained
            == 36
        )


def test_writer_prunes_only_its_own_versions(spark, rows, tmp_path):
    SnapshotStore(spark, str(tmp_path)).publish({"number": 1, "table": rows})
    writer = SnapshotStore(spark, str(tmp_path), keep=1)
    for version in (2, 3):
        writer.publish({"number": version, "table": rows})
    assert [
        int(path.stem) for path in sorted((tmp_path / "versions").glob("*.json"))
    ] == [1, 3]
    assert len(list((tmp_path / "data").iterdir())) == 2
    assert (writer.latest()["number"], writer.latest()["table"].count()) == (3, 18)


def test_serialization_rejects_oversized_model(rows, monkeypatch):
    monkeypatch.setattr(model_store, "MAX_PACKED_PART_BYTES", 100)
    with pytest.raises(ModelError, match="too large"):
        model_store.serialize_model(
            fit(NaiveBayes(), rows, Header(numeric("y"), nominal("site")))
        )


@pytest.mark.parametrize("ending", ["parquet", "csv", "json", "orc"])
def test_tables_round_trip_and_are_never_overwritten(spark, rows, tmp_path, ending):
    path = str(tmp_path / f"table.{ending}")
    write_rows(rows, path)
    assert_same_rows(collect_rows(read_rows(spark, path)), collect_rows(rows))
    with pytest.raises(Exception, match="already exists"):
        write_rows(rows, path)


def test_scoring_prunes_unused_columns(tables):
    train_df = tables.frame("train_rows")
    model = fit(
        LinearRegression(),
        train_df,
        Header(numeric("x1"), Field("amount"), ["stratum"]),
    )
    plan = get_executed_plan(
        score(train_df, model).select("row_id", "amount_predicted")
    )
    assert "ReadSchema: struct<row_id:bigint,stratum:string,x1:double>" in plan
