"""Logistic regression and support vector machines on standardised predictors.

All minimise the mean loss plus ``ridge`` times the sum of the squared weights. Intercepts are not
regularised.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from learnframe.errors import SettingsError
from learnframe.fields import Header
from learnframe.functions.arrays import dot
from learnframe.functions.sql import add, array, columns, quote_identifiers
from learnframe.kernels.base import FeatureLayout, Learner, Parameters
from learnframe.kernels.gaussian import GaussianKernelLearner
from learnframe.kernels.margins import (
    LogisticLearner,
    SupportVectorLearner,
    BinaryLinearLearner,
)
from learnframe.plans.inference import OUTPUTS
from learnframe.plans.joins import lookup, join_one_to_one
from learnframe.schemes.base import (
    CLASSIFIER,
    DETAIL,
    MARGINS,
    PREDICTION,
    ModelParts,
    register_scheme,
)
from learnframe.schemes.domains import Domains
from learnframe.schemes.features import (
    DisplayMetadata,
    target_value_expr,
    weighted_term_exprs,
)
from learnframe.schemes.sharded import ModelFormatter, ShardedScheme

# Each summary stores a Hessian entry for every pair of landmarks, so its size is quadratic.
MAX_LANDMARKS = 1024
WEIGHTS_SCHEMA = """weights array<array<double>>, sizes array<int>, scaling struct<
    means: array<double>, sds: array<double>, class_mean: double, class_sd: double>"""


class LinearWeightsScheme(ShardedScheme):
    """A linear model with a weight for every numeric field, nominal value and vector entry."""

    converges = True

    def printer(self) -> ModelFormatter:
        return _format_weights


@register_scheme
@dataclass(frozen=True)
class LogisticRegression(LinearWeightsScheme):
    """Multinomial logistic regression: a softmax over one linear score per label.

    Training converges when the objective is within relative ``tolerance`` of its minimum.
    """

    name = "logistic_regression"
    kinds = CLASSIFIER
    ridge: float = 1e-4
    tolerance: float = 1e-8
    max_passes: int = 1000

    def learner(self, layout: FeatureLayout, labels: int) -> Learner:
        return LogisticLearner(layout, labels, **self.options)


@dataclass(frozen=True)
class SupportVectorScheme(LinearWeightsScheme):
    """Base class for one-vs-rest SVMs with hinge loss. Predicts the label with the highest margin.

    ``DETAIL`` holds the margins. Numeric targets use epsilon-insensitive loss, with ``epsilon``
    measured in standard deviations.
    """

    ridge: float = 0.005
    epsilon: float = 0.1
    tolerance: float = 1e-3
    max_passes: int = 1000

    def detail(self, header: Header) -> str:
        num_labels = len(header.labels)
        return f"slice({OUTPUTS}, {num_labels + 1}, {num_labels})"

    def margins(self, parts: ModelParts, rows: DataFrame, header: Header) -> DataFrame:
        return (
            self.predict(parts, rows, header)
            .drop(PREDICTION)
            .withColumnRenamed(DETAIL, MARGINS)
        )


@register_scheme
@dataclass(frozen=True)
class KernelMachine(SupportVectorScheme):
    """A support vector machine with a Gaussian (RBF) kernel, for targets that no linear model fits.

    The kernel decays to 1/e when all fields differ by ``width`` standard deviations. It is
    approximated using ``landmarks`` rows, and is exact for groups with at most that many distinct
    rows.
    """

    name = "kernel_support_vector_machine"
    ridge: float = 2e-5
    tolerance: float = 0.01
    landmarks: int = 128
    width: float = 1.5
    seed: int = 1

    def __post_init__(self) -> None:
        if not (1 <= self.landmarks <= MAX_LANDMARKS and self.width > 0):
            raise SettingsError(
                f"landmarks must be from 1 to {MAX_LANDMARKS}, and width positive"
            )

    def learner(self, layout: FeatureLayout, labels: int) -> Learner:
        return GaussianKernelLearner(layout, labels, **self.options)

    def printer(self) -> ModelFormatter:
        return _format_landmarks


@register_scheme
@dataclass(frozen=True)
class TwoLabelMachine(SupportVectorScheme):
    """A binary linear SVM with a single hyperplane. Use ``OneAgainstRest`` for multiclass targets."""

    name = "two_label_support_vector_machine"
    kinds = CLASSIFIER

    def learner(self, layout: FeatureLayout, labels: int) -> Learner:
        if labels != 2:
            raise SettingsError(f"{self.name} needs exactly two labels")
        return BinaryLinearLearner(layout, labels, **self.options)


@register_scheme
@dataclass(frozen=True)
class SupportVectorMachine(SupportVectorScheme):
    """A linear SVM with a weight for every term."""

    name = "support_vector_machine"

    def learner(self, layout: FeatureLayout, labels: int) -> Learner:
        return SupportVectorLearner(layout, labels, **self.options)

    def objectives(
        self, parts: ModelParts, rows: DataFrame, header: Header
    ) -> DataFrame:
        """Return each ``output`` with its ``weights`` (intercept first) and ``objective`` on typed rows."""
        keys = header.keys
        models_df = parts["models"].selectExpr(
            *quote_identifiers(keys),
            f"from_json(parameters, '{WEIGHTS_SCHEMA}') AS _fit",
        )
        target = target_value_expr(header)
        losses = []
        for output in range(len(header.labels) or 1):
            weights = f"_fit.weights[{output}]"
            terms = weighted_term_exprs(header, weights, "_fit.scaling", "_fit.sizes")
            margin = add([f"{weights}[0]", *terms])
            if header.has_nominal_class:
                violation = f"1 - if({target} = {output}, 1, -1) * {margin}"
            else:
                scaled_target = f"try_divide({target} - _fit.scaling.class_mean, _fit.scaling.class_sd)"
                violation = (
                    f"abs(coalesce({scaled_target}, 0D) - {margin}) - {self.epsilon}D"
                )
            losses.append(f"avg(greatest({violation}, 0D))")
        encoded_df = Domains(header, parts["domains"]).with_codes(rows)
        labelled_df = lookup(
            encoded_df.where(f"{header.target.column} IS NOT NULL"), models_df, keys
        )
        mean_losses_df = labelled_df.groupBy(*quote_identifiers(keys)).agg(
            *columns({"n": "count(*)", "_losses": array(losses)})
        )
        coefficients = "slice(weights, 2, size(weights))"
        return (
            join_one_to_one(mean_losses_df, models_df, keys, "inner")
            .selectExpr("*", "posexplode(_fit.weights) AS (output, weights)")
            .selectExpr(
                *quote_identifiers(keys),
                "output",
                "n",
                "weights",
                f"_losses[output] + {self.ridge}D * {dot(coefficients, coefficients)} AS objective",
            )
        )


def _format_weights(wording: DisplayMetadata, parameters: Parameters) -> str:
    lines = ["weights in standardised units"]
    outputs = wording.labels or [wording.target]
    terms = wording.columns(True)
    for output, (intercept, *weights) in zip(outputs, parameters["weights"]):
        lines.append(f"{output}: {intercept:.6g}")
        lines += [
            f"  {weight:+.6g} * {term}"
            for weight, term in zip(weights, terms)
            if weight
        ]
    return "\n".join(lines)


def _format_landmarks(wording: DisplayMetadata, parameters: Parameters) -> str:
    lines = [
        f"kernel values at standardised landmarks of {', '.join(wording.columns(False))}"
    ]
    landmark_coords = [
        ", ".join(f"{x:.3g}" for x in point) for point in parameters["landmarks"]
    ]
    outputs = wording.labels or [wording.target]
    for output, (intercept, *weights) in zip(outputs, parameters["weights"]):
        lines.append(f"{output}: {intercept:.6g}")
        lines += [
            f"  {weight:+.6g} * k({coords})"
            for weight, coords in zip(weights, landmark_coords)
        ]
    return "\n".join(lines)
