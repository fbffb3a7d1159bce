"""Base classes for schemes trained by a kernel in passes over data shards."""

from __future__ import annotations

import json
import logging
from abc import abstractmethod
from collections.abc import Callable
from typing import ClassVar

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf, to_json

from learnframe.fields import ROW_KEY, Field, FieldType, Header
from learnframe.functions.sql import quote_identifiers
from learnframe.kernels.base import FeatureLayout, Learner, Parameters
from learnframe.kernels.folds import CrossValidationLearner
from learnframe.kernels.records import CLASS_COL, FEATURES_COL
from learnframe.plans.folds import FOLD, TRAINING_FOLDS, without_fold
from learnframe.plans.inference import OUTPUTS, with_outputs
from learnframe.plans.joins import upsert
from learnframe.plans.lineage import materialize
from learnframe.plans.shards import group_id, train_on_shards, restore_group_keys
from learnframe.plans.weight_slices import assemble_models
from learnframe.schemes.base import (
    DETAIL,
    PREDICTION,
    SCALAR_FIELD_TYPES,
    ModelParts,
    Resumable,
    Scheme,
)
from learnframe.schemes.domains import VALUES, Domains, get_open_domain_fields
from learnframe.schemes.features import (
    DisplayMetadata,
    target_value_expr,
    feature_struct_expr,
    get_feature_layout,
    get_display_metadata,
)

log = logging.getLogger(__name__)

# A row's training folds are a bitmask stored in a double, which has 53 bits of precision.
MAX_FOLDS_PER_BITMASK = 53

ModelFormatter = Callable[[DisplayMetadata, Parameters], str]


class ShardedScheme(Scheme):
    """Scheme whose ``models`` table stores each group's keys and its ``parameters`` as JSON.

    A wide logistic regression stores its less frequent terms in a separate ``weights`` table.
    If ``converges`` is set, a warning is logged when models reach the pass limit before converging.
    """

    field_types = SCALAR_FIELD_TYPES | {FieldType.VECTOR}
    converges: ClassVar[bool] = False

    @abstractmethod
    def learner(self, layout: FeatureLayout, num_labels: int) -> Learner:
        """Return the kernel configured with this scheme's options."""

    @abstractmethod
    def printer(self) -> ModelFormatter:
        """Return a function that formats one model's parameters as text."""

    def outcome_count(self, header: Header) -> int:
        """Return the number of probabilities the kernel predicts, or 0 for regression."""
        return len(header.labels)

    def detail(self, header: Header) -> str:
        """Return the SQL for ``DETAIL``, by default the int after the prediction in ``OUTPUTS``."""
        return f"int(get({OUTPUTS}, {self.outcome_count(header) or 1}))"

    def models(self, parts: ModelParts) -> DataFrame:
        return parts["models"]

    def fit(self, rows: DataFrame, header: Header) -> ModelParts:
        return self._trained(rows, header, {})

    def fit_folds(self, rows: DataFrame, header: Header, folds: int) -> ModelParts:
        """Train a group's folds on shared shards, unless nominal values would leak across folds."""
        learner = self.learner(get_feature_layout(header), len(header.labels))
        folds_are_isolated = (
            learner.ignores_unseen_values or not get_open_domain_fields(header)
        )
        if not folds_are_isolated or (
            TRAINING_FOLDS in rows.columns and folds > MAX_FOLDS_PER_BITMASK
        ):
            return super().fit_folds(rows, header, folds)
        training_df = rows
        if TRAINING_FOLDS in rows.columns:
            bitmask_expr = f"aggregate({TRAINING_FOLDS}, 0L, (_bits, _k) -> _bits + shiftleft(1L, _k))"
            training_df = rows.withColumn(FOLD, expr(f"-{bitmask_expr}"))
        parts = self._trained(training_df, header, {"folds": folds})
        shared_domains = Domains(self._kernel(parts, header)[0], parts["domains"])
        return parts | {"domains": shared_domains.per_fold(rows, header, folds).table}

    def predict(self, parts: ModelParts, rows: DataFrame, header: Header) -> DataFrame:
        kernel_header, learner = self._kernel(parts, header)
        encoded_df = Domains(header, parts["domains"]).with_codes(rows)
        features_df = encoded_df.selectExpr(
            *quote_identifiers(rows.columns),
            f"{feature_struct_expr(kernel_header)} AS {FEATURES_COL}",
        )
        num_outcomes = self.outcome_count(header)
        prediction_expr = (
            f"slice({OUTPUTS}, 1, {num_outcomes})" if num_outcomes else f"{OUTPUTS}[0]"
        )
        models_df = self.models(parts)
        weights_df = parts.get("weights")
        scored_df = with_outputs(
            features_df, models_df, kernel_header.keys, learner, weights_df
        )
        return scored_df.selectExpr(
            *quote_identifiers(rows.columns),
            f"{prediction_expr} AS {PREDICTION}",
            f"{self.detail(header)} AS {DETAIL}",
        )

    def describe(self, parts: ModelParts, header: Header) -> DataFrame:
        formatter = self.printer()
        metadata = get_display_metadata(header)

        @pandas_udf("string")
        def format_models(models: pd.Series, domains: pd.Series) -> pd.Series:
            pairs = zip(models.map(json.loads), domains.fillna("{}").map(json.loads))
            return pd.Series(
                [
                    formatter(metadata.filled(group_domains, model["sizes"]), model)
                    for model, group_domains in pairs
                ]
            )

        models_df = self.models(parts)
        if "weights" in parts:
            group_col = group_id(header.keys).alias("group")
            weights_df = parts["weights"].select(group_col, "_term", "_weights")
            assembled_df = assemble_models(
                models_df.select(group_col, "parameters"), weights_df
            )
            models_df = restore_group_keys(assembled_df, models_df, header.keys)
        models_df = Domains(header, parts["domains"]).with_values(models_df)
        text_col = format_models("parameters", to_json(VALUES)).alias("model_text")
        return models_df.select(*quote_identifiers(header.keys), text_col)

    def _kernel(self, parts: ModelParts, header: Header) -> tuple[Header, Learner]:
        """Return the kernel's input header and the kernel."""
        learner = self.learner(get_feature_layout(header), len(header.labels))
        if "folds" not in parts:
            return header, learner
        keys = without_fold(header.keys)
        fold_header = Header([Field(FOLD), *header.predictors], header.target, keys)
        return fold_header, CrossValidationLearner.around(learner, parts["folds"])

    def _trained(
        self, rows: DataFrame, header: Header, parts: ModelParts
    ) -> ModelParts:
        kernel_header, learner = self._kernel(parts, header)
        domains = Domains(kernel_header, parts.get("domains")).extended(rows)
        training_df = domains.with_codes(rows).selectExpr(
            *quote_identifiers(kernel_header.keys),
            ROW_KEY,
            f"{feature_struct_expr(kernel_header)} AS {FEATURES_COL}",
            f"{target_value_expr(kernel_header)} AS {CLASS_COL}",
        )
        tables = train_on_shards(
            training_df, kernel_header.keys, learner, parts.get("models")
        )
        if self.converges:
            models_df = tables["models"]
            if num_unconverged := models_df.where(
                models_df.parameters.contains('"converged": false')
            ).count():
                log.warning(
                    "%d %s models have not converged", num_unconverged, self.name
                )
        return parts | {"domains": domains.table} | tables


class ResumableShardedScheme(ShardedScheme, Resumable):
    """Sharded scheme that warm-starts from each group's ``previous`` parameters, if any."""

    def resume(self, parts: ModelParts, rows: DataFrame, header: Header) -> ModelParts:
        updated_parts = self._trained(rows, header, parts)
        models_df = upsert(parts["models"], updated_parts["models"], header.keys)
        return updated_parts | {
            "models": materialize(models_df) if header.keys else models_df
        }
