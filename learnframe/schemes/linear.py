"""Linear regression for any number of groups.

Terms declared in the header are fitted from their moments in a single pass. Open domains can have
as many distinct values as there are rows, so their terms stay sparse and are fitted in multiple
passes over shards.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from learnframe.errors import SettingsError
from learnframe.fields import Field, Header
from learnframe.functions.sql import (
    add,
    alias_expressions,
    array,
    literal,
    quote_identifiers,
)
from learnframe.kernels.base import FeatureLayout, Learner
from learnframe.kernels.squares import LeastSquaresLearner
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import materialize_per_group
from learnframe.plans.moments import (
    fit_least_squares,
    compute_pairwise_moments,
    merge_pairwise_moments,
)
from learnframe.schemes.base import (
    PREDICTION,
    REGRESSOR,
    ModelParts,
    Scheme,
    SufficientStatsScheme,
    register_scheme,
)
from learnframe.schemes.domains import VALUES, Domains, get_open_domain_fields
from learnframe.schemes.features import indicator_expr
from learnframe.schemes.margins import LinearWeightsScheme

# The number of moments is quadratic in the number of terms, and the cost of solving is cubic.
MAX_MOMENT_TERMS = 256
FIT = "_fit"


class LinearModel(Scheme):
    """A model stored as a ``fits`` table of each group's ``intercept``, ``weights`` and term ``means``.

    Models with open domains also store the ``domains`` table and the maximum domain ``sizes``.
    """

    kinds = REGRESSOR

    def predict(self, parts: ModelParts, rows: DataFrame, header: Header) -> DataFrame:
        encoded_df = Domains(header, parts.get("domains")).with_codes(rows)
        return self.with_fits(parts, encoded_df, header).selectExpr(
            *quote_identifiers(rows.columns),
            f"{self.prediction(parts, header)} AS {PREDICTION}",
        )

    def with_fits(
        self, parts: ModelParts, rows: DataFrame, header: Header
    ) -> DataFrame:
        """Join each row to its group's fitted parameters, added as the ``FIT`` column."""
        fits_df = parts["fits"].selectExpr(
            *quote_identifiers(header.keys),
            f"struct(intercept, weights, means) AS {FIT}",
        )
        return lookup(rows, fits_df, header.keys)

    def prediction(self, parts: ModelParts, header: Header) -> str:
        """Return the prediction SQL expression. It requires ``FIT`` and the codes of any open domains."""
        products = (
            f"{FIT}.weights[{k}] * coalesce({term}, {FIT}.means[{k}], 0D)"
            for k, term in enumerate(term_exprs(header, parts.get("sizes")))
        )
        return f"{FIT}.intercept + {add(products)}"

    def describe(self, parts: ModelParts, header: Header) -> DataFrame:
        names = term_names_expr(header, parts.get("sizes"))
        lines = f"""array_prepend(
            zip_with(weights, {names}, (_w, _name) -> format_string('  %+.6g * ', _w) || _name),
            format_string('%s = %.6g', {literal(header.target.name)}, intercept))"""
        fits_df = Domains(header, parts.get("domains")).with_values(parts["fits"])
        return fits_df.selectExpr(
            *quote_identifiers(header.keys), f"array_join({lines}, '\\n') AS model_text"
        )


class MomentModel(LinearModel, SufficientStatsScheme):
    """A linear model fitted from the pairwise moments of its terms and target."""

    def statistics(self, rows: DataFrame, header: Header) -> DataFrame:
        return compute_term_moments(self.learnable(rows, header), header)

    def merged(self, statistics: DataFrame, header: Header) -> DataFrame:
        return merge_pairwise_moments(statistics, header.keys)

    def class_totals(self, statistics: DataFrame, header: Header) -> DataFrame:
        target_moments_df = statistics.where(f"i = {len(term_exprs(header))}")
        return target_moments_df.selectExpr(
            *quote_identifiers(header.keys), "n AS trained", "array(n * mean_i) totals"
        )


@register_scheme
@dataclass(frozen=True)
class LinearRegression(MomentModel):
    """Least squares with an intercept. Missing numeric values are imputed with the training mean.

    ``degenerate`` controls rank-deficient fits: 'drop' gives the redundant terms weight 0 and
    'mean' predicts the target mean. Groups with fewer than ``min_rows`` rows also predict their
    target mean.
    """

    name = "linear_regression"
    ridge: float = 0.0
    degenerate: str = "drop"
    min_rows: int = 0

    def __post_init__(self) -> None:
        self.require_at_least(0, "ridge", "min_rows")
        if self.degenerate not in ("drop", "mean"):
            raise SettingsError("degenerate must be 'drop' or 'mean'")

    def acting(self, header: Header) -> Scheme:
        if not get_open_domain_fields(header):
            return self
        if self.degenerate == "mean":
            raise SettingsError(
                "degenerate='mean' needs the domains of all nominal predictors"
            )
        return _OpenDomainLinearRegression(self.ridge, self.min_rows)

    def solve(self, statistics: DataFrame, header: Header) -> ModelParts:
        num_terms = len(term_exprs(header))
        is_usable = f"n >= {self.min_rows} AND rank >= {num_terms if self.degenerate == 'mean' else 0}"
        fit_exprs = {
            "intercept": f"if({is_usable}, intercepts[0], means[{num_terms}])",
            "weights": f"if({is_usable}, weights[0], array_repeat(0D, {num_terms}))",
            "means": f"slice(means, 1, {num_terms})",
            "collinear": "rank < varying",
            "fit_rmse": f"sqrt(try_divide(if({is_usable}, residuals[0], total_squares[0]), n))",
        }
        solutions_df = fit_least_squares(
            statistics, header.keys, num_terms, ridge=self.ridge
        )
        fits_df = solutions_df.selectExpr(
            *quote_identifiers(header.keys), "n", *alias_expressions(fit_exprs)
        )
        return {"fits": materialize_per_group(fits_df, header.keys)}


@dataclass(frozen=True)
class _OpenDomainLinearRegression(LinearWeightsScheme):
    name = LinearRegression.name
    kinds = REGRESSOR
    ridge: float
    min_rows: int

    def learner(self, layout: FeatureLayout, labels: int) -> Learner:
        return LeastSquaresLearner(layout, labels, baseline=True, **self.options)


@register_scheme
@dataclass(frozen=True)
class RidgeRegression(LinearWeightsScheme):
    """Minimises the squared errors plus ``penalty`` times the squared weights, in original units.

    Every nominal value and vector entry has a weight, regardless of cardinality. Missing numeric
    values are mean-imputed, and missing or unseen nominal values contribute nothing.
    """

    name = "ridge_regression"
    kinds = REGRESSOR
    penalty: float = 1.0

    def __post_init__(self) -> None:
        self.require_at_least(0, "penalty")

    def learner(self, layout: FeatureLayout, labels: int) -> Learner:
        return LeastSquaresLearner(layout, labels, self.penalty)


def term_exprs(
    header: Header, open_sizes: Mapping[str, int] | None = None
) -> list[str]:
    """Return SQL for each numeric field and a 0/1 indicator for every nominal value but the first."""
    terms = _terms(header, open_sizes or {})
    return [
        indicator_expr(field, code) if code else field.number for field, code in terms
    ]


def term_names_expr(header: Header, open_sizes: Mapping[str, int] | None = None) -> str:
    """Return a SQL array of names for :func:`term_exprs`, with null for values absent from a group."""
    names = []
    for field, code in _terms(header, open_sizes or {}):
        name = literal(field.name)
        value = (
            literal(field.values[code])
            if field.values
            else f"get({VALUES}[{name}], {code})"
        )
        names.append(f"{name} || '=' || {value}" if code else name)
    return f"cast({array(names)} AS array<string>)"


def compute_term_moments(
    rows: DataFrame, header: Header, open_sizes: Mapping[str, int] | None = None
) -> DataFrame:
    return compute_pairwise_moments(
        rows, header.keys, [*term_exprs(header, open_sizes), header.target.number]
    )


def _terms(
    header: Header, open_sizes: Mapping[str, int]
) -> Iterator[tuple[Field, int]]:
    """Return a ``(field, code)`` pair for each term. The code is 0 for numeric fields."""
    codes_per_field = [
        (
            range(1, open_sizes.get(field.name, len(field.values)))
            if field.is_nominal
            else [0]
        )
        for field in header.predictors
    ]
    if sum(map(len, codes_per_field)) > MAX_MOMENT_TERMS:
        raise SettingsError(
            f"over {MAX_MOMENT_TERMS} terms need the scheme ridge_regression"
        )
    return (
        (field, code)
        for field, codes in zip(header.predictors, codes_per_field)
        for code in codes
    )
