"""Flow jobs that return preprocessed datasets, serialized models, association rules and reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from learnframe.fields import Header, nominal, numeric
from learnframe.jobs.cases import (
    CHANNEL_FIELD,
    GRADE_FIELD,
    GRADE_MEASURES_HEADER,
    MEASURE_FIELDS,
    ROW_ID,
    STRATUM,
)
from learnframe.operators.filters import ImputeMissing, MergeInfrequent
from learnframe.operators.flow import (
    Evaluate,
    Feed,
    Flow,
    DropIncomplete,
    Train,
    Prepare,
    Score,
    Step,
    Summarize,
)
from learnframe.operators.settings import Evaluation
from learnframe.operators.setups import load_header
from learnframe.schemes import (
    BasketRules,
    ClassRules,
    KMeans,
    LinearRegression,
    NaiveBayes,
    Scheme,
    TableRules,
)
from learnframe.sources.tables import read_table

IMPUTE_TRAIN_SCORE_STEPS = (
    Step("fill", Prepare(ImputeMissing())),
    Step("learn", Train(LinearRegression())),
    Step("score", Score()),
)


def flow_prepared_dataset(
    spark: SparkSession,
    data_dir: str,
    step: str = "fill gaps",
    pass_through: bool = False,
) -> DataFrame:
    """Merge infrequent SKUs, impute ``x1`` and ``x4``, and return the dataset after ``step``."""
    header = Header(
        [*numeric("x1", "x4", "visits", "flag"), CHANNEL_FIELD, nominal("sku")],
        GRADE_FIELD,
    )
    steps = [
        Step("merge rare skus", Prepare(MergeInfrequent(fields=["sku"]))),
        Step("fill gaps", Prepare(ImputeMissing(fields=["x1", "x4"]))),
    ]
    flow = Flow(steps, {"merge rare skus": _cases(spark, data_dir, header)})
    return flow.passed_through(step) if pass_through else flow.dataset(step)


def flow_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier, a clusterer and an association model, and serialize each to one row."""
    steps = [
        Step("classify", Train(NaiveBayes())),
        Step("measured cases", DropIncomplete()),
        Step("cluster", Train(KMeans(clusters=4))),
        Step("filled lines", DropIncomplete()),
        Step("associate", Train(BasketRules())),
    ]
    flow_inputs = {
        "classify": _cases(spark, data_dir, GRADE_MEASURES_HEADER),
        "measured cases": _cases(spark, data_dir, Header(MEASURE_FIELDS[:4])),
        "filled lines": _build_basket_feed(spark, data_dir),
    }
    return Flow(steps, flow_inputs).model_rows("classify", "cluster", "associate")


def flow_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules of any length from basket itemsets with at least 2% support."""
    return _rules(
        BasketRules(min_support=0.02, min_confidence=0.5),
        _build_basket_feed(spark, data_dir),
    )


def flow_class_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules that predict a grade from nominal values with a lift of at least 1.1."""
    scheme = ClassRules(min_support=0.005, min_confidence=0, min_lift=1.1)
    return _rules(scheme, _build_nominal_cases_feed(spark, data_dir))


def flow_table_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules with any nominal field, including the grade, on either side."""
    scheme = TableRules(min_support=0.01, min_confidence=0.3, min_lift=1.1)
    return _rules(scheme, _build_nominal_cases_feed(spark, data_dir, with_class=False))


def flow_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data summary, model description and evaluation report as (title, text) rows."""
    steps = [
        Step("Data summary", Summarize()),
        Step("Model", Train(NaiveBayes())),
        Step("Evaluation", Evaluate(NaiveBayes(), Evaluation.SPLIT, per_label=True)),
    ]
    flow = Flow(steps, {"Data summary": _cases(spark, data_dir, GRADE_MEASURES_HEADER)})
    return flow.text_rows(*(step.name for step in steps))


def flow_user_defined(
    spark: SparkSession,
    data_dir: str,
    steps: Sequence[Step | Mapping[str, Any]] = IMPUTE_TRAIN_SCORE_STEPS,
    setup: str = "regression",
    into: str = "fill",
    out_of: str = "score",
    kind: str = "dataset",
    sample_size: int = 0,
) -> DataFrame:
    """Run a custom flow on the training set with the ``setup`` header and return one step's output."""
    header = load_header(read_table(spark, data_dir, "field_specs"), setup).keyed_by()
    flow_input = Feed(
        read_table(spark, data_dir, "train_rows"), header, ROW_ID, sample_size
    )
    return Flow(steps, {into: flow_input}).output(out_of, kind)


def _rules(scheme: Scheme, flow_input: Feed) -> DataFrame:
    return Flow([Step("rules", Train(scheme))], {"rules": flow_input}).table("rules")


def _cases(spark: SparkSession, data_dir: str, header: Header) -> Feed:
    return Feed(read_table(spark, data_dir, "train_rows"), header, ROW_ID)


def _build_nominal_cases_feed(
    spark: SparkSession, data_dir: str, with_class: bool = True
) -> Feed:
    """Build a flow input of nominal case fields, casting ``flag`` to 'true' or 'false'."""
    fields = [nominal(name) for name in ("channel", "flag", "sku", STRATUM)]
    flow_input = _cases(
        spark,
        data_dir,
        Header(fields, GRADE_FIELD) if with_class else Header([*fields, GRADE_FIELD]),
    )
    return replace(
        flow_input, rows=flow_input.rows.withColumn("flag", col("flag").cast("string"))
    )


def _build_basket_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed(
        read_table(spark, data_dir, "basket_lines"),
        Header([nominal("item")]),
        "basket_id",
    )
