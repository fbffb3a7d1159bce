"""The interface between learning schemes and the jobs that train, evaluate and apply them.

A scheme receives typed rows (see ``Header.typed``). Training rows also have ``ROW_KEY`` and a
non-null class. If the header has keys, the scheme trains one model per group in a single plan.
Strata, batches and cross-validation folds are all passed to a scheme as group keys.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import DataFrame

from learnframe.errors import SettingsError
from learnframe.fields import FieldType, Header, ModelKind
from learnframe.functions.sql import quote_identifiers
from learnframe.plans.folds import explode_training_folds
from learnframe.plans.lineage import materialize
from learnframe.registry import Configurable, Registry

log = logging.getLogger(__name__)

# Fitted model artifacts: DataFrames, MLlib pipeline models and plain values, arbitrarily nested.
ModelParts = dict[str, Any]

PREDICTION = "_prediction"
DETAIL = "_detail"
MARGINS = "_margins"

CLASSIFIER = frozenset({ModelKind.CLASSIFIER})
REGRESSOR = frozenset({ModelKind.REGRESSOR})
SCALAR_FIELD_TYPES = frozenset({FieldType.NUMERIC, FieldType.DATE, FieldType.NOMINAL})


@dataclass(frozen=True)
class Scheme(Configurable, ABC):
    """A learning algorithm, with the model ``kinds`` it produces and ``field_types`` it supports."""

    kinds: ClassVar[frozenset[ModelKind]] = CLASSIFIER | REGRESSOR
    field_types: ClassVar[frozenset[FieldType]] = SCALAR_FIELD_TYPES
    needs_class: ClassVar[bool] = True
    needs_row_key: ClassVar[bool] = False
    # Probabilities within this tolerance of the maximum are tied; ties resolve to the first label.
    tie_tolerance: ClassVar[float] = 0.0

    @abstractmethod
    def fit(self, rows: DataFrame, header: Header) -> ModelParts:
        """Train on the rows. DataFrames in the result should be materialized."""

    @abstractmethod
    def predict(self, parts: ModelParts, rows: DataFrame, header: Header) -> DataFrame:
        """Append ``PREDICTION`` to every row: a number, or an array of probabilities.

        A clusterer without a fixed cluster count sets ``clusters`` to 0 and predicts a cluster ID.
        A scheme may explain the prediction in an additional ``DETAIL`` column.
        """

    def margins(self, parts: ModelParts, rows: DataFrame, header: Header) -> DataFrame:
        """Append each row's per-label decision margins as ``MARGINS``. Defaults to log odds."""
        log_odds = (
            f"transform({PREDICTION}, _p -> ln((_p + 1e-12D) / (1 - _p + 1e-12D)))"
        )
        predicted = self.predict(parts, rows, header)
        return predicted.selectExpr(
            *quote_identifiers(rows.columns), f"{log_odds} AS {MARGINS}"
        )

    def learnable(self, rows: DataFrame, header: Header) -> DataFrame:
        """Filter the labelled rows to those that the scheme trains on."""
        return rows

    def describe(self, parts: ModelParts, header: Header) -> DataFrame | None:
        """Return each model's keys and ``model_text``, or None if the options describe it fully."""
        return None

    def kind_for(self, header: Header) -> ModelKind:
        """Return the model kind for this header. Raises if the class is missing or unsupported."""
        if self.needs_class and header.target is None:
            raise SettingsError(f"{self.name} needs a class")
        if not self.kinds & (CLASSIFIER | REGRESSOR):
            return min(self.kinds)
        kind_by_type = {
            FieldType.NOMINAL: ModelKind.CLASSIFIER,
            FieldType.NUMERIC: ModelKind.REGRESSOR,
        }
        if kind_by_type.get(header.target.type) not in self.kinds:
            raise SettingsError(
                f"{self.name} cannot learn a {header.target.type} class"
            )
        return kind_by_type[header.target.type]

    def usable(self, header: Header) -> Header:
        """Drop predictors of unsupported types from the header and log a warning about them."""
        unsupported = [
            field.name
            for field in header.predictors
            if field.type not in self.field_types
        ]
        if len(unsupported) == len(header.predictors):
            raise SettingsError(
                f"{self.name} can use none of the predictors {unsupported}"
            )
        if unsupported:
            log.warning(
                "%s cannot use the fields %s and ignores them", self.name, unsupported
            )
        return header.without(unsupported)

    def acting(self, header: Header) -> Scheme:
        """Return the scheme to delegate to for this header, for example when it has keys."""
        return self

    def fit_folds(self, rows: DataFrame, header: Header, num_folds: int) -> ModelParts:
        """Train one model per ``FOLD``, which is one of the keys; see ``plans.folds``."""
        return self.fit(explode_training_folds(rows, num_folds), header)


class SufficientStatsScheme(Scheme):
    """A scheme that trains only on sufficient statistics, which can be merged exactly.

    A single pass therefore yields its models, their priors and all cross-validation folds.
    """

    @abstractmethod
    def statistics(self, rows: DataFrame, header: Header) -> DataFrame:
        """Compute the sufficient statistics of each group."""

    @abstractmethod
    def merged(self, statistics: DataFrame, header: Header) -> DataFrame:
        """Merge partial statistics into the statistics of each group."""

    @abstractmethod
    def solve(self, statistics: DataFrame, header: Header) -> ModelParts:
        """Fit the models from materialized statistics."""

    @abstractmethod
    def class_totals(self, statistics: DataFrame, header: Header) -> DataFrame:
        """Return rows that sum to each group's ``trained`` row count and class ``totals``."""

    def fit(self, rows: DataFrame, header: Header) -> ModelParts:
        return self.solve(materialize(self.statistics(rows, header)), header)


class Resumable(Scheme):
    """A scheme that can resume training from a saved model using only new rows."""

    @abstractmethod
    def resume(self, parts: ModelParts, rows: DataFrame, header: Header) -> ModelParts:
        """Resume training. Groups without new rows keep their model, and new groups get one."""


class Incremental(Resumable):
    """An online scheme that trains in row order, so it can predict each row before learning it."""

    @abstractmethod
    def predict_in_turn(
        self, parts: ModelParts | None, rows: DataFrame, header: Header
    ) -> DataFrame:
        """Predict each row from ``parts`` and the rows of its group that have a lower ``ROW_KEY``.

        ``DETAIL`` holds the number of rows ``learned`` so far and, for undeclared domains, a map of
        their ``domain_sizes`` at that point. The result may omit the header's columns.
        """

    def learn_in_turn(
        self, parts: ModelParts, rows: DataFrame, labelled: DataFrame, header: Header
    ) -> tuple[DataFrame, ModelParts]:
        """Run :meth:`predict_in_turn` on all rows and :meth:`resume` on the labelled subset."""
        return self.predict_in_turn(parts, rows, header), self.resume(
            parts, labelled, header
        )


SCHEMES: Registry[Scheme] = Registry("scheme")
register_scheme = SCHEMES.register
