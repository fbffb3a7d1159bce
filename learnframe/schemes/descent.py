"""Linear regression by full-batch gradient descent, with support for resuming on new data.

The gradient depends on the data only through the second-moment matrix of (1, standardised terms,
target), called ``moments`` here. All iterations of a run therefore share one pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from learnframe.errors import ModelError
from learnframe.fields import Header
from learnframe.functions.arrays import dot, index_range, matrix_times_vector
from learnframe.functions.sql import alias_expressions, let, literal, quote_identifiers
from learnframe.plans.joins import join_one_to_one
from learnframe.plans.lineage import materialize_per_group
from learnframe.plans.moments import build_scatter_matrices
from learnframe.plans.projections import with_expensive_columns
from learnframe.schemes.base import ModelParts, Resumable, register_scheme
from learnframe.schemes.domains import Domains
from learnframe.schemes.linear import LinearModel, compute_term_moments, term_exprs


@register_scheme
@dataclass(frozen=True)
class LinearDescent(LinearModel, Resumable):
    """Gradient descent regressor. Weights start at 0, and later runs reuse the first run's scaling.

    The ``history`` column records the standardised ``weights`` (intercept first) after every
    iteration so far, with their ``rmse`` on that iteration's training rows.
    """

    name = "linear_descent"
    rate: float = 0.3
    iterations: int = 100

    def __post_init__(self) -> None:
        self.require_at_least(1, "iterations")

    def fit(self, rows: DataFrame, header: Header) -> ModelParts:
        return self.resume({}, rows, header)

    def resume(self, parts: ModelParts, rows: DataFrame, header: Header) -> ModelParts:
        keys, saved_fits = header.keys, parts.get("fits")
        domains = Domains(header, parts.get("domains")).extended(rows)
        sizes = domains.largest()
        if sizes != parts.get("sizes", sizes):
            raise ModelError(
                f"{self.name} cannot add terms for new values; declare the domains"
            )
        num_terms = len(term_exprs(header, sizes))
        moments = compute_term_moments(domains.with_codes(rows), header, sizes)
        matrices = build_scatter_matrices(moments, keys, num_terms + 1)
        groups = _with_scaled_moments(
            _with_initial_state(matrices, saved_fits, keys, num_terms), num_terms
        )

        previous_weights = f"coalesce(try_element_at(_so_far, -1).weights, array_repeat(0D, {num_terms + 1}))"
        iteration = let("_last", previous_weights, self._iteration("_last"))
        history = f"""aggregate({index_range(self.iterations)}, earlier,
            (_so_far, _turn) -> array_append(_so_far, {iteration}))"""
        final_weights = "element_at(history, -1).weights"
        unstandardized = {
            "weights": f"transform(factors, (_factor, _k) -> _factor * {final_weights}[_k + 1])",
            "intercept": f"{final_weights}[0] - {dot('weights', 'centres')}",
            "means": "centres",
        }
        fits = with_expensive_columns(groups, {"history": history}).selectExpr(
            *quote_identifiers(keys),
            "factors",
            "history",
            *alias_expressions(unstandardized),
        )
        return {
            "domains": domains.table,
            "sizes": sizes,
            "fits": materialize_per_group(fits, keys),
        }

    def _iteration(self, weights: str) -> str:
        """Build the SQL for one gradient step, yielding the updated weights and their RMSE.

        With the target appended as a final term of weight -1, ``moments @ weights`` contains the
        gradient and ``weights @ moments @ weights`` is the mean squared error.
        """
        gradient = matrix_times_vector("moments", f"array_append({weights}, -1D)")
        step = f"{literal(self.rate)} * coalesce(_gradient[_k], 0D)"
        updated_weights = let(
            "_gradient", gradient, f"transform({weights}, (_w, _k) -> _w - {step})"
        )
        augmented_weights = "array_append(_next, -1D)"
        mse = dot(augmented_weights, matrix_times_vector("moments", augmented_weights))
        rmse = f"if(n > 0, sqrt(abs({mse})), NULL)"
        return let(
            "_next", updated_weights, f"struct(_next AS weights, {rmse} AS rmse)"
        )


def _with_initial_state(
    matrices: DataFrame,
    saved_fits: DataFrame | None,
    keys: Sequence[str],
    num_terms: int,
) -> DataFrame:
    """Append each group's scaling and ``earlier`` history, restored if saved or else initialised."""
    precision = "try_divide(n - 1, scatter[_k][_k])"
    state = {
        "centres": f"transform({index_range(num_terms)}, _k -> coalesce(means[_k], 0D))",
        "factors": f"transform({index_range(num_terms)}, _k -> coalesce(sqrt({precision}), 0D))",
        "earlier": "cast(array() AS array<struct<weights: array<double>, rmse: double>>)",
    }
    if saved_fits is not None:
        saved_state = "struct(means AS centres, factors, history AS earlier) AS _saved"
        matrices = join_one_to_one(
            matrices,
            saved_fits.selectExpr(*quote_identifiers(keys), saved_state),
            keys,
            "full",
        )
        state = {
            name: f"coalesce(_saved.{name}, {default})"
            for name, default in state.items()
        }
    return with_expensive_columns(matrices, state)


def _with_scaled_moments(groups: DataFrame, num_terms: int) -> DataFrame:
    """Append ``moments``, where each entry is a scaled covariance plus a product of scaled means."""
    scaled_mean = "coalesce(means[_k] - centres[_k], 0D) * factors[_k]"
    term_means = f"transform({index_range(num_terms)}, _k -> {scaled_mean})"
    scaling = {
        "_scale": "concat(array(0D), factors, array(1D))",
        "_mean": f"concat(array(1D), {term_means}, array(means[{num_terms}]))",
    }
    scatter = (
        "coalesce(get(get(scatter, _i - 1), _j - 1), 0D) * _scale[_i] * _scale[_j]"
    )
    matrix_row = f"transform(_mean, (_b, _j) -> try_divide({scatter}, n) + _a * _b)"
    moments = {"moments": f"transform(_mean, (_a, _i) -> {matrix_row})"}
    return with_expensive_columns(with_expensive_columns(groups, scaling), moments)
