"""One-vs-rest multiclass classification with Platt-scaled probabilities."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from learnframe.errors import SettingsError
from learnframe.fields import ROW_KEY, Field, Header, ModelKind, nominal
from learnframe.functions.arrays import index_range
from learnframe.functions.probability import draw
from learnframe.functions.sql import (
    add,
    alias_expressions,
    array,
    columns,
    literal,
    quote_identifiers,
)
from learnframe.plans.folds import FOLD
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import (
    materialize,
    materialize_per_group,
    spread,
    run_concurrently,
)
from learnframe.schemes.base import (
    CLASSIFIER,
    DETAIL,
    MARGINS,
    PREDICTION,
    SCHEMES,
    ModelParts,
    Scheme,
    register_scheme,
)
from learnframe.schemes.features import target_value_expr
from learnframe.schemes.margins import WEIGHTS_SCHEMA, LogisticRegression

# Probability floor, which also applies to labels absent from the training data.
MIN_PROBABILITY = 1e-12
_LABEL = "_label_no"
_MARGIN = "_margin"
# Alias for an outer cross-validation's fold column, to avoid a clash with the calibration folds.
_OUTER_FOLD = "_outer_fold"
_BINARY_TARGET = nominal("_side", ("rest", "label"))


@register_scheme
@dataclass(frozen=True)
class OneAgainstRest(Scheme):
    """Train a binary ``scheme`` per label against all others, sharing passes over the data.

    Each label also gets a non-decreasing sigmoid that maps margins to probabilities (Platt, 1999).
    It is fitted on the out-of-fold margins of all rows, using ``folds`` cross-validation folds.
    The probabilities are normalised to sum to 1. ``DETAIL`` holds the ``margins`` of the models
    trained on all rows, and their ``calibrated`` values.
    """

    name = "one_against_rest"
    kinds = CLASSIFIER
    scheme: Scheme
    folds: int = 3
    seed: int = 1

    def __post_init__(self) -> None:
        object.__setattr__(self, "scheme", SCHEMES.create(self.scheme))
        self.require_at_least(2, "folds")
        if ModelKind.CLASSIFIER not in self.scheme.kinds:
            raise SettingsError(f"{self.scheme.name} cannot tell two labels apart")

    def usable(self, header: Header) -> Header:
        return self.scheme.usable(header)

    def fit(self, rows: DataFrame, header: Header) -> ModelParts:
        binary_header = _build_binary_header(header)
        scheme = self.scheme.acting(binary_header)
        target_expr = f"{literal(_BINARY_TARGET.values)}[int({target_value_expr(header)} = {_LABEL})] AS {_BINARY_TARGET.column}"
        binary_df = (
            rows.withColumnRenamed(FOLD, _OUTER_FOLD)
            .selectExpr("*", f"explode({index_range(len(header.labels))}) AS {_LABEL}")
            .selectExpr(
                ROW_KEY, *quote_identifiers(binary_header.names[:-1]), target_expr
            )
        )

        def fit_calibration() -> DataFrame:
            fold_expr = f"int(pmod({draw([ROW_KEY], self.seed, 'calibration')}, {self.folds})) AS {FOLD}"
            folds_df = binary_df.selectExpr("*", fold_expr)
            fold_header = binary_header.keyed_by(*binary_header.keys, FOLD)
            fold_scheme = scheme.acting(fold_header)
            out_of_fold_df = fold_scheme.margins(
                fold_scheme.fit_folds(folds_df, fold_header, self.folds),
                spread(folds_df),
                fold_header,
            )
            select_exprs = [
                *quote_identifiers(binary_header.keys),
                ROW_KEY,
                _BINARY_TARGET.column,
                f"{MARGINS}[1] AS {_MARGIN}",
            ]
            return _fit_calibration_curves(
                materialize(out_of_fold_df.selectExpr(*select_exprs)), binary_header
            )

        binary_models, curves_df = run_concurrently(
            rows.sparkSession,
            [lambda: scheme.fit(binary_df, binary_header), fit_calibration],
        )
        return {
            "machines": binary_models,
            "curves": curves_df.withColumnRenamed(_OUTER_FOLD, FOLD),
        }

    def predict(self, parts: ModelParts, rows: DataFrame, header: Header) -> DataFrame:
        binary_header = _build_binary_header(header)
        label_indices = range(len(header.labels))
        scheme = self.scheme.acting(binary_header)
        scored_df = rows.withColumnRenamed(FOLD, _OUTER_FOLD)
        for k in label_indices:
            margins_df = scheme.margins(
                parts["machines"], scored_df.withColumn(_LABEL, lit(k)), binary_header
            )
            scored_df = margins_df.selectExpr(
                *quote_identifiers(scored_df.columns), f"{MARGINS}[1] AS {_MARGIN}{k}"
            )
        calibrated = {
            f"_calibrated{k}": f"""{literal(MIN_PROBABILITY)} + {literal(1 - MIN_PROBABILITY)}
                / (1 + exp(-_curves[{k}].slope * {_MARGIN}{k} - _curves[{k}].intercept))"""
            for k in label_indices
        }
        margins_expr = array(f"{_MARGIN}{k}" for k in label_indices)
        return (
            lookup(
                scored_df.withColumnRenamed(_OUTER_FOLD, FOLD),
                parts["curves"],
                header.keys,
            )
            .selectExpr("*", *alias_expressions(calibrated))
            .selectExpr(
                *quote_identifiers(rows.columns),
                f"{array(f'{name} / {add(calibrated)}' for name in calibrated)} AS {PREDICTION}",
                f"struct({margins_expr} AS margins, {array(calibrated)} AS calibrated) AS {DETAIL}",
            )
        )

    def describe(self, parts: ModelParts, header: Header) -> DataFrame:
        line_expr = "format_string('%s: log odds = %.6g * margin %+.6g', _name, _c.slope, _c.intercept)"
        lines_expr = (
            f"zip_with({literal(header.labels)}, _curves, (_name, _c) -> {line_expr})"
        )
        text_expr = f"array_join({lines_expr}, '\\n') AS model_text"
        return parts["curves"].selectExpr(*quote_identifiers(header.keys), text_expr)


def _build_binary_header(header: Header) -> Header:
    keys = [_OUTER_FOLD if key == FOLD else key for key in header.keys]
    return Header(header.predictors, _BINARY_TARGET, [*keys, _LABEL])


def _fit_calibration_curves(margins_df: DataFrame, binary_header: Header) -> DataFrame:
    """Fit each group's ``_curves``, clamping the slope to 0 where margins do worse than chance."""
    model_parts = LogisticRegression(ridge=1e-5).fit(
        margins_df, Header([Field(_MARGIN)], _BINARY_TARGET, binary_header.keys)
    )
    intercept, weight = (f"_fit.weights[1][{k}] - _fit.weights[0][{k}]" for k in (0, 1))
    slope = f"greatest(try_divide({weight}, _fit.scaling.sds[0]), 0D)"
    curve_fields = (
        f"{slope} AS slope, {intercept} - {slope} * _fit.scaling.means[0] AS intercept"
    )
    agg_exprs = {
        "_curves": f"sort_array(collect_list(struct({_LABEL}, {curve_fields})))"
    }
    keys = binary_header.keys[:-1]
    curves_df = (
        model_parts["models"]
        .selectExpr("*", f"from_json(parameters, {literal(WEIGHTS_SCHEMA)}) AS _fit")
        .groupBy(*quote_identifiers(keys))
        .agg(*columns(agg_exprs))
    )
    return materialize_per_group(curves_df.where("size(_curves) > 0"), keys)
