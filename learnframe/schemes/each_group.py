"""Per-group training for schemes that can only fit one model at a time."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from learnframe.fields import Header
from learnframe.plans.lineage import collect_at_most, materialize, run_concurrently
from learnframe.plans.shards import group_id
from learnframe.schemes.base import ModelParts, Scheme

MAX_GROUPS = 256


@dataclass(frozen=True)
class PerGroupScheme(Scheme):
    """Runs one distributed fit per group, concurrently. Suitable for folds or a few strata.

    More than ``MAX_GROUPS`` groups raises an error. In that case, use a scheme that supports group
    keys natively, as all built-in classifiers and regressors do.
    """

    name = "each_group"
    scheme: Scheme

    def usable(self, header: Header) -> Header:
        return self.scheme.usable(header)

    def fit(self, rows: DataFrame, header: Header) -> ModelParts:
        rows = materialize(rows)
        group_col = group_id(header.keys)
        description = f"groups, which {self.scheme.name} would have to learn one by one"
        groups = sorted(
            row[0]
            for row in collect_at_most(
                rows.select(group_col).distinct(), MAX_GROUPS, description
            )
        )
        fit_tasks = [
            partial(self.scheme.fit, rows.where(group_col == group), header.keyed_by())
            for group in groups
        ]
        return {
            "groups": dict(zip(groups, run_concurrently(rows.sparkSession, fit_tasks)))
        }

    def predict(self, parts: ModelParts, rows: DataFrame, header: Header) -> DataFrame:
        rows = rows if rows.isStreaming else materialize(rows)
        group_col = group_id(header.keys)
        predictions = [
            self.scheme.predict(
                group_parts, rows.where(group_col == group), header.keyed_by()
            )
            for group, group_parts in parts["groups"].items()
        ]
        predictions.append(rows.where(~group_col.isin(list(parts["groups"]))))
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), predictions
        )
