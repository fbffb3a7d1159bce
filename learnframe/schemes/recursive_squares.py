"""Online linear regression using recursive least squares."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from learnframe.errors import SettingsError
from learnframe.fields import ROW_KEY, Header
from learnframe.functions.sql import (
    alias_expressions,
    all_not_null,
    columns,
    quote_identifiers,
)
from learnframe.kernels.running_squares import estimates_in_turn
from learnframe.plans.lineage import materialize, materialize_per_group
from learnframe.plans.moments import (
    fit_least_squares,
    compute_pairwise_moments,
    merged_moment_exprs,
    with_reference_points,
)
from learnframe.plans.ordering import PRECEDING_ROWS_FRAME, SLICE, RangeSlices
from learnframe.plans.scans import scan_slices
from learnframe.schemes.base import (
    DETAIL,
    PREDICTION,
    Incremental,
    ModelParts,
    register_scheme,
)
from learnframe.schemes.domains import get_open_domain_fields
from learnframe.schemes.linear import MomentModel, term_exprs


@register_scheme
@dataclass(frozen=True)
class RecursiveLeastSquares(MomentModel, Incremental):
    """Online ridge regression. After each row, the model minimises the cumulative squared error
    plus ``penalty`` times the squared unstandardised weights. The intercept is not penalised.

    Training skips rows with a missing numeric value. Prediction imputes such values with their
    mean over the training rows; there is no prediction before the first training row.
    """

    name = "recursive_least_squares"
    penalty: float = 1.0

    def __post_init__(self) -> None:
        if not self.penalty > 0:
            raise SettingsError(
                "the penalty must be positive, so that the first rows give a fit"
            )

    def usable(self, header: Header) -> Header:
        if undeclared := [field.name for field in get_open_domain_fields(header)]:
            raise SettingsError(f"{self.name} needs the domains of {undeclared}")
        return super().usable(header)

    def learnable(self, rows: DataFrame, header: Header) -> DataFrame:
        return rows.where(all_not_null(_values(header)))

    def solve(self, statistics: DataFrame, header: Header) -> ModelParts:
        num_terms = len(term_exprs(header))
        fits_df = fit_least_squares(
            statistics, header.keys, num_terms, penalty=self.penalty
        ).selectExpr(
            *quote_identifiers(header.keys),
            "n",
            "intercepts[0] AS intercept",
            "weights[0] AS weights",
            f"slice(means, 1, {num_terms}) AS means",
        )
        return {
            "statistics": statistics,
            "fits": materialize_per_group(fits_df, header.keys),
        }

    def resume(self, parts: ModelParts, rows: DataFrame, header: Header) -> ModelParts:
        combined_df = parts["statistics"].unionByName(self.statistics(rows, header))
        return self.solve(materialize(self.merged(combined_df, header)), header)

    def predict_in_turn(
        self, parts: ModelParts | None, rows: DataFrame, header: Header
    ) -> DataFrame:
        """Score slices in parallel, initialising each from the co-moments of all preceding rows."""
        value_exprs = _values(header)
        slices = RangeSlices.of(rows, header.keys, [ROW_KEY])
        saved_states = (
            [parts["statistics"].selectExpr("*", f"int(NULL) AS {SLICE}")]
            if parts
            else []
        )
        start_states = saved_states + (
            [_compute_slice_start_states(slices, value_exprs, saved_states)]
            if slices.any_cut
            else []
        )
        aliased_exprs = alias_expressions(
            {f"v{k}": expr for k, expr in enumerate(value_exprs)}
        )
        passthrough_cols = rows.drop(*header.names).columns
        scanned_df = scan_slices(
            slices,
            passthrough_cols,
            {"_values": f"struct({', '.join(aliased_exprs)})"},
            [_gathered(moments_df, slices) for moments_df in start_states],
            partial(estimates_in_turn, penalty=self.penalty),
            "_estimate double, _learned long",
        )
        return scanned_df.selectExpr(
            *quote_identifiers(passthrough_cols),
            f"_estimate AS {PREDICTION}",
            f"struct(_learned learned) AS {DETAIL}",
        )


def _values(header: Header) -> list[str]:
    return [*term_exprs(header), header.target.number]


def _compute_slice_start_states(
    slices: RangeSlices, value_exprs: list[str], saved_states: list[DataFrame]
) -> DataFrame:
    """Compute the cumulative co-moments at the start of each slice.

    Incomplete rows are nulled rather than dropped, so a slice of only such rows still gets a state.
    """
    masked_exprs = [
        f"if({all_not_null(value_exprs)}, {expr}, NULL)" for expr in value_exprs
    ]
    moments_df = compute_pairwise_moments(
        slices.cut_rows, [*slices.by, SLICE], masked_exprs
    )
    for saved_df in saved_states:
        moments_df = moments_df.unionByName(saved_df)
    mean_cols = ["mean_i", "mean_j"]
    cumulative_exprs = merged_moment_exprs(
        mean_cols, slices.across(PRECEDING_ROWS_FRAME, ["i", "j"])
    )
    key_cols = quote_identifiers([*slices.by, SLICE, "i", "j"])
    cumulative_df = with_reference_points(
        moments_df, [*slices.by, "i", "j"], mean_cols
    ).selectExpr(*key_cols, *alias_expressions(cumulative_exprs))
    return cumulative_df.where(f"{SLICE} IS NOT NULL")


def _gathered(moments_df: DataFrame, slices: RangeSlices) -> DataFrame:
    moment_struct = """struct(i, j, coalesce(double(n), 0D) AS n,
        coalesce(mean_i, 0D) AS mean, coalesce(scatter, 0D) AS scatter)"""
    per_slice = moments_df.groupBy(*quote_identifiers([*slices.by, SLICE]))
    return per_slice.agg(
        *columns({"_cells": f"sort_array(collect_list({moment_struct}))"})
    )
