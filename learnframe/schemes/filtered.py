"""A pipeline of preprocessing filters followed by a scheme, trained and saved as one model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from learnframe.errors import SettingsError
from learnframe.fields import Field, FieldType, Header, ModelKind
from learnframe.operators.filters import FILTERS, Filter, FilterState
from learnframe.plans.folds import with_training_folds
from learnframe.plans.lineage import materialize, spread, run_with_checkpoint_cleanup
from learnframe.schemes.base import SCHEMES, ModelParts, Scheme, register_scheme

# Constant used when the filters drop every predictor, so the scheme learns from the target alone.
_PLACEHOLDER_PREDICTOR = Field("_constant")


@register_scheme
@dataclass(frozen=True)
class Filtered(Scheme):
    """Fits the filters on each model's own training rows, separately per fold and stratum."""

    name = "filtered"
    field_types = frozenset(FieldType)
    scheme: Scheme
    filters: Sequence[Filter] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "scheme", SCHEMES.create(self.scheme))
        object.__setattr__(self, "filters", tuple(map(FILTERS.create, self.filters)))
        if ModelKind.ASSOCIATOR in self.kinds:
            raise SettingsError(
                "rules score no rows; filter their input in a flow instead"
            )

    @property
    def kinds(self) -> frozenset[ModelKind]:
        return self.scheme.kinds

    @property
    def needs_class(self) -> bool:
        return self.scheme.needs_class

    @property
    def clusters(self) -> int:
        return self.scheme.clusters

    @property
    def tie_tolerance(self) -> float:
        return self.scheme.tie_tolerance

    def fit(self, rows: DataFrame, header: Header) -> ModelParts:
        filter_parts, rows, header = self._filtered(rows, header, 0)
        return filter_parts | {"model": self.scheme.acting(header).fit(rows, header)}

    def fit_folds(self, rows: DataFrame, header: Header, num_folds: int) -> ModelParts:
        """Fit all folds, replicating a row only for folds whose filters transform it differently."""
        filter_parts, rows, header = self._filtered(
            with_training_folds(rows, num_folds), header, num_folds
        )
        return filter_parts | {
            "model": self.scheme.acting(header).fit_folds(rows, header, num_folds)
        }

    def predict(self, parts: ModelParts, rows: DataFrame, header: Header) -> DataFrame:
        for step, state in zip(self.filters, parts["filters"]):
            rows = step.apply(state, rows, header)
            header = step.header_after(state, header)
        header = Header.from_dict(parts["header"])
        return self.scheme.acting(header).predict(
            parts["model"], _with_placeholder_predictor(rows, header), header
        )

    def describe(self, parts: ModelParts, header: Header) -> DataFrame | None:
        header = Header.from_dict(parts["header"])
        return self.scheme.acting(header).describe(parts["model"], header)

    def _filtered(
        self, rows: DataFrame, header: Header, num_folds: int
    ) -> tuple[ModelParts, DataFrame, Header]:
        """Fit the filters and return their state with the scheme's training rows and header."""
        states, rows, header = _through(self.filters, spread(rows), header, num_folds)
        if not header.predictors:
            header = Header([_PLACEHOLDER_PREDICTOR], header.target, header.keys)
        header = self.scheme.usable(header)
        return (
            {"filters": states, "header": header.to_dict()},
            _with_placeholder_predictor(rows, header),
            header,
        )


def _through(
    filters: Sequence[Filter], rows: DataFrame, header: Header, num_folds: int
) -> tuple[list[FilterState], DataFrame, Header]:
    """Fit and apply the filters in order.

    Once a filter's output is materialised, its input and intermediate checkpoints are deleted.
    """
    if not filters:
        return [], rows, header
    *upstream, step = filters

    def fit_transform() -> tuple[list[FilterState], DataFrame, Header]:
        states, input_rows, input_header = _through(upstream, rows, header, num_folds)
        state, output_rows = (
            step.learn_folds(input_rows, input_header, num_folds)
            if num_folds
            else step.learn(input_rows, input_header)
        )
        # Materialise the output so repeated downstream reads do not recompute this filter's joins.
        return (
            [*states, state],
            materialize(output_rows),
            step.header_after(state, input_header),
        )

    return run_with_checkpoint_cleanup(fit_transform)


def _with_placeholder_predictor(rows: DataFrame, header: Header) -> DataFrame:
    if _PLACEHOLDER_PREDICTOR not in header.predictors:
        return rows
    return rows.selectExpr("*", f"0D AS {_PLACEHOLDER_PREDICTOR.column}")
