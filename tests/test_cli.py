"""End-to-end tests for the CLI commands, from input files to output files."""

import json

import pytest

from learnframe.cli import main


@pytest.fixture
def run(spark, tables, tmp_path):
    def run_command(command: str, table: str, *args: str, **json_files):
        for option, content in json_files.items():
            (tmp_path / option).write_text(json.dumps(content))
            args += (f"--{option}", str(tmp_path / option))
        input_path = (
            tmp_path / table
            if (tmp_path / table).exists()
            else tables.folder / f"{table}.parquet"
        )
        main([command, str(input_path), *args, "--output", str(tmp_path / command)])
        return spark.read.parquet(str(tmp_path / command))

    return run_command


def test_train_then_score_then_evaluate(run, tables, tmp_path):
    model_dir = str(tmp_path / "models")
    test_path = str(tables.folder / "test_rows.parquet")
    settings = {
        "fields": [
            {"name": "x1"},
            {"name": "grade", "type": "nominal", "domain": ["low", "high"]},
        ],
        "scheme": "naive_bayes",
        "evaluation": "separate_test",
        "model_folder": model_dir,
    }
    train_report = run(
        "train", "train_rows", "--test", test_path, settings=settings
    ).first()
    assert (
        "grade_max_prob"
        in run("score", "test_rows", "--model", model_dir, "--probabilities").columns
    )
    eval_report = run("evaluate", "score", "--class-field", "grade").first()
    assert (
        eval_report.confusion_matrix == train_report.confusion_matrix
        and train_report.kappa > 0
    )


def test_rebuild_and_forecast(run, tmp_path):
    layout = {
        "series": ["series_id"],
        "arrival": "point_id",
        "targets": ["y1"],
        "time": "ts",
    }
    result_df = run(
        "forecast",
        "series_points",
        "--forecasters",
        str(tmp_path / "kept"),
        "--steps",
        "4",
        rebuild=layout,
    )
    assert {
        row["count"]
        for row in result_df.where("forecasted").groupBy("series_id").count().collect()
    } == {4}


def test_flow_with_inferred_fields(run):
    settings = {
        "row_key": "row_id",
        "sample_size": 25,
        "steps": [{"name": "look", "action": "summarize"}],
    }
    assert (
        run("flow", "test_rows", "--kind", "text", settings=settings)
        .first()
        .text.startswith("25 rows")
    )
