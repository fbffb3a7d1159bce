"""The command line: ``python -m learnframe <command>``, or the same under ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from learnframe.errors import LearnframeError, SettingsError
from learnframe.fields import Field, Header, infer_fields
from learnframe.forecasting import (
    Forecasters,
    SeriesLayout,
    extend,
    forecast_into_overlay,
    rebuild,
)
from learnframe.jobs import discover_jobs, find_job
from learnframe.operators.evaluation import evaluate_predictions
from learnframe.operators.flow import Feed, Flow
from learnframe.operators.scoring import (
    evaluate_model,
    score,
    score_and_learn,
    score_by_name,
)
from learnframe.operators.settings import TrainingSettings
from learnframe.operators.training import train
from learnframe.registry import build_from_options
from learnframe.sources.files import Folder
from learnframe.sources.model_store import load_model, save_model
from learnframe.sources.tables import read_rows, write_rows


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name}: {job.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"learnframe {args.command}").getOrCreate()
    try:
        if args.output and Folder(spark, args.output).has(""):
            raise SettingsError(f"{args.output} already exists")
        result = args.run(spark, args)
    except LearnframeError as refusal:
        parser.exit(2, f"learnframe {args.command}: {refusal}\n")
    if args.output:
        write_rows(result, args.output)
    else:
        result.show(truncate=False)


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, evaluate and save as a settings file says."""
    rows = _input(spark, args)
    options = args.settings
    header = _pop_declared_header(options, rows)
    test = args.test and read_rows(spark, args.test, args.schema)
    return train(rows, header, TrainingSettings.from_dict(options), test).report()


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append a saved model's predictions to the input."""
    rows = _input(spark, args)
    model = load_model(spark, args.model, args.name)
    if args.name_field:
        return score_by_name(
            rows, model, args.name_field, args.default_name, args.probabilities
        )
    if args.learn_in_order_of:
        scored, updated = score_and_learn(
            rows, model, args.learn_in_order_of, args.probabilities
        )
        save_model(updated, args.model)
        return scored
    return score(rows, model, args.probabilities)


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Measure a saved model on labelled rows, or the predictions that the rows already hold."""
    rows = _input(spark, args)
    if args.model:
        return evaluate_model(
            rows, load_model(spark, args.model), args.per_label, args.areas
        )
    return evaluate_predictions(
        rows, args.class_field, args.labels, args.by, args.per_label, args.areas
    )


def _forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Pass series through and append the forecasts of saved or rebuilt forecasters."""
    rows = _input(spark, args)
    if args.rebuild:
        rebuild(
            rows,
            build_from_options(SeriesLayout, args.rebuild, "a layout"),
            args.forecasters,
            args.lags,
        )
    forecasters = Forecasters.load(spark, args.forecasters)
    if args.into_overlay:
        return forecast_into_overlay(forecasters, rows)
    return extend(forecasters, rows, args.steps)


def _flow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Feed the input into a flow and return one step's output."""
    rows = _input(spark, args)
    options = args.settings
    steps = options.pop("steps")
    header = _pop_declared_header(options, rows)
    feed = build_from_options(
        Feed, {"rows": rows, "header": header, **options}, "a flow"
    )
    flow = Flow(steps, {args.into or steps[0]["name"]: feed})
    return flow.output(args.out_of or steps[-1]["name"], args.kind)


def _job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made job on a folder of tables."""
    return find_job(args.name)(spark, args.tables, **args.options)


def _input(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_rows(spark, args.input, args.schema)


def _pop_declared_header(options: dict[str, Any], rows: DataFrame) -> Header:
    """Take ``fields`` and ``class_field`` out of the settings. Undeclared fields are inferred."""
    fields = [
        build_from_options(Field, field, "a field")
        for field in options.pop("fields", [])
    ]
    fields = fields or [
        f for f in infer_fields(rows.schema) if f.name != options.get("row_key")
    ]
    return Header.of(fields, options.pop("class_field", None), options.get("stratum"))


def _json_file(path: str) -> Any:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _comma_list(text: str) -> list[str]:
    return [entry.strip() for entry in text.split(",")]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="learnframe")
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run, reads_input: bool = True):
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        sub.add_argument(
            "--output", help="a new table for the result; without it, rows are shown"
        )
        if reads_input:
            sub.add_argument(
                "input", help="Parquet, or a path ending in .csv, .json or .orc"
            )
            sub.add_argument(
                "--schema", help="the input's columns as DDL, for CSV and JSON"
            )
        return sub

    sub = command(_train)
    sub.add_argument("--settings", type=_json_file, required=True, help="a JSON file")
    sub.add_argument("--test", help="the separate test input")

    sub = command(_score)
    sub.add_argument("--model", required=True, help="the model's folder")
    sub.add_argument("--probabilities", action="store_true")
    sub.add_argument(
        "--default-name", help="the member for rows whose name field is empty"
    )
    choice = sub.add_mutually_exclusive_group()
    choice.add_argument("--name", help="score all rows with this member of a family")
    choice.add_argument("--name-field", help="the field that names each row's member")
    choice.add_argument(
        "--learn-in-order-of", metavar="KEY", help="learn each row after scoring it"
    )

    sub = command(_evaluate)
    choice = sub.add_mutually_exclusive_group(required=True)
    choice.add_argument("--model", help="the folder of the model to measure")
    choice.add_argument("--class-field", help="the truth, if the rows hold predictions")
    sub.add_argument(
        "--labels", type=_comma_list, help="by default, those that have columns"
    )
    sub.add_argument(
        "--by", type=_comma_list, default=[], help="one metric row per group"
    )
    sub.add_argument("--per-label", action="store_true")
    sub.add_argument(
        "--areas", action="store_true", help="ROC and precision-recall areas"
    )

    sub = command(_forecast)
    sub.add_argument("--forecasters", required=True, help="the forecasters' folder")
    sub.add_argument(
        "--rebuild", type=_json_file, metavar="LAYOUT", help="refit first; a JSON file"
    )
    sub.add_argument("--lags", type=int, default=2)
    sub.add_argument("--steps", type=int, default=1)
    sub.add_argument(
        "--into-overlay", action="store_true", help="fill the trailing rows instead"
    )

    sub = command(_flow)
    sub.add_argument("--settings", type=_json_file, required=True, help="a JSON file")
    sub.add_argument(
        "--into", help="the step that gets the input; by default the first"
    )
    sub.add_argument(
        "--out-of", help="the step whose output is wanted; by default the last"
    )
    sub.add_argument(
        "--kind",
        choices=["dataset", "table", "model", "text", "input"],
        default="dataset",
    )

    sub = command(_job, reads_input=False)
    sub.add_argument("name")
    sub.add_argument("tables", help="the folder of tables")
    sub.add_argument(
        "--options", type=json.loads, default={}, help="further arguments as JSON"
    )

    commands.add_parser("jobs", help="List the ready-made jobs.")
    return parser
