"""Field definitions, default settings and shared helpers for jobs on the service-case tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from importlib.resources import files

from pyspark.sql import SparkSession

from learnframe.fields import Field, FieldType, Header, nominal, numeric
from learnframe.forecasting import Forecasters, SeriesLayout
from learnframe.model import Model
from learnframe.operators.filters import (
    MergeInfrequent,
    RemoveUseless,
    Resample,
    VectorizeText,
)
from learnframe.operators.settings import Evaluation, TrainingSettings
from learnframe.operators.training import TrainingResult, train
from learnframe.plans.lineage import new_temp_path, run_concurrently
from learnframe.schemes import LogisticRegression, Scheme
from learnframe.sources.catalog import Catalog
from learnframe.sources.model_store import load_models
from learnframe.sources.tables import read_table, write_rows

ROW_ID = "row_id"
STRATUM = "stratum"
GRADE_FIELD = nominal("grade", ("low", "mid", "high"))
AMOUNT_FIELD = Field("amount")
CHANNEL_FIELD = nominal("channel", ("web", "app", "phone", "store", "agent"))
NOTE_FIELD = Field("note", FieldType.STRING)
MEASURE_FIELDS = numeric("x1", "x2", "x3", "x4", "x5", "x6")
NUMERIC_FIELDS = MEASURE_FIELDS + numeric("visits", "flag")

GRADE_MEASURES_HEADER = Header((*MEASURE_FIELDS, CHANNEL_FIELD), GRADE_FIELD)
GRADE_FULL_HEADER = Header((*NUMERIC_FIELDS, CHANNEL_FIELD), GRADE_FIELD)
SKU_FIELD = nominal("sku")
GRADE_RAW_HEADER = Header(
    (
        *NUMERIC_FIELDS,
        nominal("channel"),
        SKU_FIELD,
        nominal("ticket"),
        nominal("feed"),
        NOTE_FIELD,
    ),
    GRADE_FIELD,
)
AMOUNT_THREE_MEASURES_HEADER = Header(MEASURE_FIELDS[:3], AMOUNT_FIELD)
AMOUNT_MEASURES_HEADER = Header(MEASURE_FIELDS, AMOUNT_FIELD)
AMOUNT_FULL_HEADER = Header((*NUMERIC_FIELDS, CHANNEL_FIELD), AMOUNT_FIELD)

WIDE_LOGISTIC = LogisticRegression(ridge=0.002, tolerance=1e-6)
TF_VECTORIZER = VectorizeText(frequency="log")
CLEANING_STEPS = (RemoveUseless(), MergeInfrequent(), TF_VECTORIZER)
FULL_PREPROCESSING_STEPS = (Resample(balance=1), *CLEANING_STEPS)

SERIES_ID = "series_id"
TIMESTAMPED_LAYOUT = SeriesLayout(
    series=[SERIES_ID], arrival="point_id", targets=["y1"], time="ts"
)

DEFAULT_CLASSIFIER = "grade_default"
DEFAULT_REGRESSOR = "amount_default"

PROBABILITY_ALIASES = [
    f"grade_{label}_predicted_prob AS prob_{label}" for label in GRADE_FIELD.values
]


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    return output or new_temp_path(spark, "job")


def train_on_cases(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    header: Header,
    scheme: Scheme | str,
    evaluation: Evaluation = Evaluation.NONE,
    **options,
) -> TrainingResult:
    """Train on ``train_rows``, optionally evaluate on ``test_rows``, and save to ``<output>/models``."""
    model_dir = f"{resolve_output_dir(spark, output)}/models"
    settings = TrainingSettings(
        scheme, evaluation, ROW_ID, model_folder=model_dir, **options
    )
    use_test_set = evaluation is Evaluation.SEPARATE_TEST
    test_df = read_table(spark, data_dir, "test_rows") if use_test_set else None
    return train(read_table(spark, data_dir, "train_rows"), header, settings, test_df)


def train_and_reload_models(
    spark: SparkSession,
    data_dir: str,
    output: str,
    model_specs: Mapping[str, tuple[Header, Scheme]],
) -> dict[str, Model]:
    """Train one model per spec, save each to ``<output>/models/<name>``, and reload them all."""
    train_df = read_table(spark, data_dir, "train_rows")
    tasks = []
    for name, (header, scheme) in model_specs.items():
        settings = TrainingSettings(
            scheme, row_key=ROW_ID, model_folder=f"{output}/models/{name}"
        )
        tasks.append(partial(train, train_df, header, settings))
    run_concurrently(spark, tasks)
    return load_models(spark, f"{output}/models")


def write_model_text(result: TrainingResult, output: str) -> None:
    write_rows(result.model.describe(), f"{output}/model_text")


def open_catalog(
    spark: SparkSession, data_dir: str, clusterers: bool = False
) -> Catalog:
    """Return the catalog of stored linear models, or of clusterers if ``clusterers`` is true."""
    models_df = read_table(spark, data_dir, "saved_models")
    if clusterers:
        return Catalog(
            models_df,
            GRADE_FIELD,
            AMOUNT_FIELD,
            centers=read_table(spark, data_dir, "cluster_centers"),
        )
    return Catalog(
        models_df,
        GRADE_FIELD,
        AMOUNT_FIELD,
        weights=read_table(spark, data_dir, "model_weights"),
    )


def load_stored_forecasters(
    spark: SparkSession, data_dir: str, layout: SeriesLayout
) -> Forecasters:
    return Forecasters.from_coefficients(
        read_table(spark, data_dir, "saved_forecasters"), layout
    )


def weight_columns(header: Header, start_index: int = 0) -> list[str]:
    """Return SQL expressions aliasing ``weights`` elements as ``w_<field>``, from ``start_index`` on."""
    return [
        f"weights[{i}] AS w_{field.name}"
        for i, field in enumerate(header.predictors, start_index)
    ]


def equivalent_sql(job_name: str) -> str:
    """Return the DuckDB query equivalent to a job. Not every job has one."""
    return (
        files(__package__)
        .joinpath("sql", f"{job_name}.sql")
        .read_text(encoding="utf-8")
    )
