"""Flows: pipelines of named steps that filter, train, score and evaluate.

Each step reads from an upstream step. Input can be attached to any step, and the output of any
step can be requested. Only the steps between the two are run, each at most once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from learnframe.errors import SettingsError
from learnframe.fields import ROW_KEY, Header, ModelKind
from learnframe.functions.sql import array, literal, quote_identifier
from learnframe.model import Model, complete, fit, prepare_training_rows
from learnframe.operators.filters import FILTERS, Filter
from learnframe.operators.sampling import reservoir_sample
from learnframe.operators.scoring import score
from learnframe.operators.settings import Evaluation, TrainingSettings
from learnframe.operators.training import train
from learnframe.operators.validation import require_columns
from learnframe.plans.lineage import materialize, run_concurrently
from learnframe.registry import Configurable, Registry
from learnframe.schemes import SCHEMES, Scheme
from learnframe.sources.model_store import serialize_model


@dataclass(frozen=True)
class Feed:
    """Input data for a flow, uniformly sampled if ``sample_size`` is set.

    The input must contain every field declared in the header.
    """

    rows: DataFrame
    header: Header
    row_key: str
    sample_size: int = 0
    seed: int = 1

    def __post_init__(self) -> None:
        require_columns(
            self.rows, [self.row_key, *self.header.names], "the flow's input"
        )


@dataclass(frozen=True)
class StepResult:
    """A step's output: typed rows, the latest model, and the step's own table and text report."""

    feed: Feed
    rows: DataFrame
    header: Header
    model: Model | None = None
    table: DataFrame | None = None
    text: Callable[[], DataFrame] | None = None


@dataclass(frozen=True)
class Action(Configurable, ABC):
    """Base class for step actions. Register a subclass with ``ACTIONS`` to use it in settings."""

    @abstractmethod
    def run(self, upstream: StepResult) -> StepResult:
        """Run the action on the ``upstream`` result, whose table and text have been cleared."""


ACTIONS: Registry[Action] = Registry("flow action")


@ACTIONS.register
@dataclass(frozen=True)
class Prepare(Action):
    """Fit a filter on the input rows and apply it to them."""

    name = "prepare"
    filter: Filter

    def __post_init__(self) -> None:
        object.__setattr__(self, "filter", FILTERS.create(self.filter))

    def run(self, upstream: StepResult) -> StepResult:
        fitted = self.filter.fit(upstream.rows, upstream.header)
        df = self.filter.apply_to_training(fitted, upstream.rows, upstream.header)
        return replace(
            upstream, rows=df, header=self.filter.header_after(fitted, upstream.header)
        )


@ACTIONS.register
@dataclass(frozen=True)
class DropIncomplete(Action):
    """Drop rows with a missing value in any predictor."""

    name = "keep_complete"

    def run(self, upstream: StepResult) -> StepResult:
        return replace(
            upstream,
            rows=complete(upstream.rows, replace(upstream.header, target=None)),
        )


@ACTIONS.register
@dataclass(frozen=True)
class Summarize(Action):
    """Report summary statistics for the non-missing values of each field."""

    name = "summarize"

    def run(self, upstream: StepResult) -> StepResult:
        lines = ["concat(count(*), ' rows')"]
        for field in upstream.header.fields:
            column = field.column
            stats = [
                literal(f"{field.name} ({field.type}): "),
                f"count({column})",
                "' known'",
            ]
            if field.is_number:
                stats.append(f"concat(', from ', min({column}), ' to ', max({column}))")
            elif field.is_nominal:
                stats.append(
                    f"concat(', about ', approx_count_distinct({column}), ' values')"
                )
            lines.append(f"concat_ws('', {', '.join(stats)})")
        summary_df = upstream.rows.selectExpr(f"array_join({array(lines)}, '\\n')")
        return replace(upstream, text=lambda: summary_df)


@ACTIONS.register
@dataclass(frozen=True)
class Train(Action):
    """Train a model of any kind. For an associator, the output table holds its rules."""

    name = "learn"
    scheme: Scheme

    def __post_init__(self) -> None:
        object.__setattr__(self, "scheme", SCHEMES.create(self.scheme))

    def run(self, upstream: StepResult) -> StepResult:
        model = fit(self.scheme, upstream.rows, upstream.header, ROW_KEY)
        rules = model.parts["rules"] if model.kind is ModelKind.ASSOCIATOR else None
        return replace(
            upstream,
            model=model,
            table=rules,
            text=lambda: model.describe().select("model_text"),
        )


@ACTIONS.register
@dataclass(frozen=True)
class Score(Action):
    """Append the predictions of the latest model."""

    name = "score"
    probabilities: bool = False

    def run(self, upstream: StepResult) -> StepResult:
        if upstream.model is None:
            raise SettingsError("no model is learned before the scoring step")
        return replace(
            upstream, rows=score(upstream.rows, upstream.model, self.probabilities)
        )


@ACTIONS.register
@dataclass(frozen=True)
class Evaluate(Action):
    """Evaluate a scheme and train it on all rows. The output table holds the metrics."""

    name = "evaluate"
    scheme: Scheme
    evaluation: Evaluation = Evaluation.CROSS_VALIDATION
    folds: int = 10
    train_percent: float = 66
    per_label: bool = False
    areas: bool = False

    def run(self, upstream: StepResult) -> StepResult:
        settings = TrainingSettings(
            **vars(self), row_key=ROW_KEY, seed=upstream.feed.seed
        )
        result = train(upstream.rows, upstream.header, settings)
        metrics_df = result.report()
        prefixes = {name: f"{name}: " for name in metrics_df.columns} | {
            "confusion_matrix": "\n"
        }
        lines = array(
            f"concat({literal(prefixes[name])}, {quote_identifier(name)})"
            for name in metrics_df.columns
        )
        text_df = metrics_df.selectExpr(f"array_join({lines}, '\\n')")
        return replace(
            upstream, model=result.model, table=metrics_df, text=lambda: text_df
        )


@dataclass(frozen=True)
class Step:
    """A named action that reads from the ``source`` step, by default the previous one."""

    name: str
    action: Action
    source: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "action", ACTIONS.create(self.action))


class Flow:
    """An ordered sequence of steps, with external inputs keyed by step name."""

    def __init__(
        self, steps: Sequence[Step | Mapping[str, Any]], inputs: Mapping[str, Feed]
    ) -> None:
        self._steps: dict[str, Step] = {}
        for step in (
            step if isinstance(step, Step) else Step(**step) for step in steps
        ):
            if step.name in self._steps:
                raise SettingsError(f"two steps are named {step.name!r}")
            source = (
                self._named(step.source).name
                if step.source
                else next(reversed(self._steps), None)
            )
            self._steps[step.name] = replace(step, source=source)
        self._feeds = {
            self._named(name).name: flow_input for name, flow_input in inputs.items()
        }
        self._outcomes: dict[str, StepResult] = {}
        self._running = {name: Lock() for name in self._steps}

    def output(self, step: str, kind: str) -> DataFrame:
        """Return the step's output of the given ``kind``, as named in a settings file."""
        getters = {
            "dataset": self.dataset,
            "table": self.table,
            "model": self.model_rows,
            "text": self.text_rows,
            "input": self.passed_through,
        }
        if kind not in getters:
            raise SettingsError(f"a step's output is one of {list(getters)}")
        return getters[kind](step)

    def dataset(self, step: str) -> DataFrame:
        """Return a step's typed rows. Missing numbers are null; missing nominal values are ''."""
        result = self.outcome(step)
        filled_cols = {
            field.name: coalesce(field.column, lit(""))
            for field in result.header.fields
            if field.is_nominal
        }
        df = result.rows.withColumns(filled_cols)
        row_key = result.feed.row_key
        return (
            df.drop(ROW_KEY)
            if row_key in df.columns
            else df.withColumnRenamed(ROW_KEY, row_key)
        )

    def table(self, step: str) -> DataFrame:
        """Return a step's association rules or metrics."""
        return self._required(step, "table")

    def model_rows(self, *steps: str) -> DataFrame:
        """Return one row per step with its serialized ``model``; see ``deserialize_model``."""
        return self._gathered(
            steps, lambda step: _model_summary(self._required(step, "model"))
        )

    def text_rows(self, *steps: str) -> DataFrame:
        """Return the steps' reports as ``title`` and ``text`` columns."""

        def build_report(step: str) -> DataFrame:
            text_df = self._required(step, "text")().toDF("text")
            return text_df.select(lit(step).alias("title"), "text")

        return self._gathered(steps, build_report)

    def passed_through(self, step: str) -> DataFrame:
        """Run the flow up to a step, but return the flow's input rows unchanged."""
        return self.outcome(step).feed.rows

    def outcome(self, step: str) -> StepResult:
        definition = self._named(step)
        with self._running[step]:
            if step not in self._outcomes:
                self._outcomes[step] = definition.action.run(
                    self._source_of(definition)
                )
        return self._outcomes[step]

    def _gathered(
        self, steps: Sequence[str], get_output: Callable[[str], DataFrame]
    ) -> DataFrame:
        """Union the outputs of several steps, running independent branches concurrently."""
        outputs = run_concurrently(
            SparkSession.active(), [partial(get_output, step) for step in steps]
        )
        return reduce(DataFrame.unionByName, outputs)

    def _source_of(self, step: Step) -> StepResult:
        if flow_input := self._feeds.get(step.name):
            df = prepare_training_rows(
                flow_input.rows, flow_input.header, flow_input.row_key
            )
            sample_df = reservoir_sample(
                df, flow_input.sample_size, ROW_KEY, seed=flow_input.seed
            )
            return StepResult(
                flow_input,
                materialize(sample_df) if flow_input.sample_size else df,
                flow_input.header,
            )
        if step.source is None:
            raise SettingsError(f"no rows reach the step {step.name!r}")
        return replace(self.outcome(step.source), table=None, text=None)

    def _named(self, step: str) -> Step:
        if step not in self._steps:
            raise SettingsError(f"there is no step {step!r} among {list(self._steps)}")
        return self._steps[step]

    def _required(self, step: str, output_name: str) -> Any:
        value = getattr(self.outcome(step), output_name)
        if value is None:
            raise SettingsError(f"the step {step!r} gives no {output_name}")
        return value


def _model_summary(model: Model) -> DataFrame:
    return model.groups.select(
        lit(model.kind.capitalize()).alias("model_type"),
        lit(model.scheme.name).alias("model_name"),
        lit(model.scheme.options_text).alias("model_options"),
        F.sum("trained").alias("trained_rows"),
        lit(serialize_model(model)).alias("model"),
    )
