"""Sampling, resampling, splitting and fold assignment jobs, deterministic for a given seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnframe.jobs.cases import GRADE_FIELD, ROW_ID, STRATUM, resolve_output_dir
from learnframe.operators import sampling, splitting
from learnframe.plans.lineage import materialize
from learnframe.sources.tables import read_table, write_rows


def reservoir_sample(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = 1
) -> DataFrame:
    """Draw a fixed-size uniform sample. A size of 0 returns all rows."""
    train_df = _cases(spark, data_dir).select(ROW_ID, STRATUM, "amount", "grade")
    return sampling.reservoir_sample(train_df, size, ROW_ID, seed=seed)


def reservoir_sample_per_stratum(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 1
) -> DataFrame:
    """Draw a fixed-size uniform sample per stratum and include each stratum's total row count."""
    train_df = (
        _cases(spark, data_dir)
        .where(f"{STRATUM} != ''")
        .select(ROW_ID, STRATUM, "grade")
    )
    return sampling.reservoir_sample(
        train_df, size, ROW_ID, [STRATUM], seed, seen="stratum_rows"
    )


def resample_class_balance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    percent: float = 100,
    balance: float = 1,
    seed: int = 1,
) -> DataFrame:
    """Resample to balance the classes and return how many times each row was drawn.

    The resampled rows are written to ``<output>/cases``.
    """
    draw_counts_df = materialize(
        sampling.resample_counts(
            _read_labelled_cases(spark, data_dir),
            ROW_ID,
            percent,
            GRADE_FIELD.name,
            balance,
            seed=seed,
        )
    )
    write_rows(
        sampling.repeat_rows(draw_counts_df),
        f"{resolve_output_dir(spark, output)}/cases",
    )
    return draw_counts_df.select(ROW_ID, "grade", "copies")


def resample_with_replacement(
    spark: SparkSession, data_dir: str, percent: float = 100, seed: int = 1
) -> DataFrame:
    """Return a bootstrap sample of the training set, with one row per draw."""
    train_df = _cases(spark, data_dir).select(ROW_ID, "amount")
    draw_counts_df = materialize(
        sampling.resample_counts(train_df, ROW_ID, percent, seed=seed)
    )
    return sampling.repeat_rows(draw_counts_df).selectExpr(
        ROW_ID, "int(copy_no) AS copy_no", "amount"
    )


def percentage_split(
    spark: SparkSession, data_dir: str, train_percent: float = 66, seed: int = 1
) -> DataFrame:
    """Randomly assign rows to training and test splits of exact sizes."""
    row_ids_df = _cases(spark, data_dir).select(ROW_ID)
    return splitting.assign_split(row_ids_df, ROW_ID, train_percent, seed=seed)


def assign_stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 10, seed: int = 1
) -> DataFrame:
    """Randomly assign rows to equal-sized folds, stratified by grade."""
    labelled_df = _read_labelled_cases(spark, data_dir).select(ROW_ID, "grade")
    return splitting.assign_folds(
        labelled_df, ROW_ID, folds, GRADE_FIELD.name, seed=seed
    )


def _cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_rows")


def _read_labelled_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = _cases(spark, data_dir)
    return train_df.where(train_df.grade.isin(*GRADE_FIELD.values))
