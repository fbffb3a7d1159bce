"""Schemes that learn an embedding table with one vector per nominal value and text term."""

from __future__ import annotations

import logging
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from learnframe.errors import SettingsError
from learnframe.fields import ROW_KEY, Field, FieldType, Header
from learnframe.functions.sql import (
    array,
    columns,
    column_list_sql,
    quote_identifiers,
    string_array,
)
from learnframe.functions.text import terms
from learnframe.kernels.embedding_tables import TableModel
from learnframe.kernels.embeddings import EmbeddingNet
from learnframe.kernels.wide_softmax import WideSoftmax
from learnframe.plans.inference import OUTPUTS
from learnframe.plans.joins import lookup, upsert
from learnframe.plans.lineage import materialize, materialize_per_group
from learnframe.plans.moments import stable_mean, stable_sd
from learnframe.plans.shards import group_id, restore_group_keys
from learnframe.plans.vector_tables import train_embeddings, with_network_outputs
from learnframe.plans.weight_tables import fit_weights
from learnframe.schemes.base import (
    CLASSIFIER,
    PREDICTION,
    SCALAR_FIELD_TYPES,
    ModelParts,
    Resumable,
    Scheme,
    register_scheme,
)
from learnframe.schemes.features import target_value_expr

log = logging.getLogger(__name__)


class EmbeddingScheme(Scheme):
    """Learn a vector for every nominal value and lower-cased text term, with no frequency cutoff.

    The ``vectors`` table is never collected to the driver, so the vocabulary can grow with the row
    count. Missing values and unseen values or terms contribute nothing. Numeric features are
    standardised using the ``scaling`` table.
    """

    field_types = SCALAR_FIELD_TYPES | {FieldType.STRING}

    def fit(self, rows: DataFrame, header: Header) -> ModelParts:
        return self._trained({}, rows, header)

    def predict(self, parts: ModelParts, rows: DataFrame, header: Header) -> DataFrame:
        passthrough_expr = (
            f"struct({column_list_sql(rows.columns)}, _means, _sds) AS _own"
        )
        inputs_df = self._with_inputs(
            rows, parts["scaling"], header, [passthrough_expr]
        )
        scored_df = with_network_outputs(
            inputs_df, self._model(header), _table(parts, header)
        )
        unscaled_expr = f"element_at(_means, -1) + element_at(_sds, -1) * {OUTPUTS}[0]"
        prediction_expr = OUTPUTS if header.has_nominal_class else unscaled_expr
        flattened_df = scored_df.select("_own.*", OUTPUTS)
        return flattened_df.selectExpr(
            *quote_identifiers(rows.columns), f"{prediction_expr} AS {PREDICTION}"
        )

    def vectors(self, parts: ModelParts, header: Header) -> DataFrame:
        """Return ``vector`` and ``uses`` per ``field_name`` and ``field_value`` (value or term)."""
        field_names = string_array(field.name for field in _get_embedded_fields(header))
        parsed_df = (
            parts["vectors"]
            .where("uses > 0")
            .selectExpr("*", "split(token, ':', 2) AS _name")
        )
        return parsed_df.selectExpr(
            *quote_identifiers(header.keys),
            f"get({field_names}, try_cast(_name[0] AS int)) AS field_name",
            "_name[1] AS field_value",
            "uses",
            "vector",
        )

    def describe(self, parts: ModelParts, header: Header) -> DataFrame:
        dimensions = self._model(header).dimensions
        agg_exprs = {
            "model_text": f"concat(count_if(uses > 0), ' vectors of {dimensions} numbers')"
        }
        return (
            parts["vectors"]
            .groupBy(*quote_identifiers(header.keys))
            .agg(*columns(agg_exprs))
        )

    @abstractmethod
    def _model(self, header: Header) -> TableModel:
        """Return the kernel configured with this scheme's options."""

    @abstractmethod
    def _learned(
        self, inputs_df: DataFrame, header: Header, previous_df: DataFrame | None
    ) -> DataFrame:
        """Train and return the embedding table, in the format used by ``plans.vector_tables``."""

    def _terms(self, text_col: str) -> str:
        return terms(text_col)

    def _trained(
        self, parts: ModelParts, rows: DataFrame, header: Header
    ) -> ModelParts:
        keys = header.keys
        scaling_df = _scaling(rows, header)
        target_expr = target_value_expr(header)
        if parts:
            scaling_df = upsert(scaling_df, parts["scaling"], keys)
        if not header.has_nominal_class:
            target_expr = _standardize_expr(target_expr, len(_numbers(header)))
        scaling_df = materialize_per_group(scaling_df, keys)
        inputs_df = self._with_inputs(
            rows, scaling_df, header, [ROW_KEY, f"{target_expr} AS truth"]
        )
        vectors_df = self._learned(
            inputs_df, header, _table(parts, header) if parts else None
        )
        return {
            "scaling": scaling_df,
            "vectors": materialize(restore_group_keys(vectors_df, rows, keys)),
        }

    def _with_inputs(
        self,
        rows: DataFrame,
        scaling_df: DataFrame,
        header: Header,
        extra_exprs: Sequence[str],
    ) -> DataFrame:
        numbers_expr = array(
            _standardize_expr(expr, k) for k, expr in enumerate(_numbers(header))
        )
        token_exprs = []
        for k, field in enumerate(_get_embedded_fields(header)):
            column = field.column
            values_expr = (
                f"array_compact(array({column}))"
                if field.is_nominal
                else self._terms(column)
            )
            token_exprs.append(
                f"transform(coalesce({values_expr}, array()), _value -> '{k}:' || _value)"
            )
        joined_df = lookup(rows, scaling_df, header.keys).withColumn(
            "_group", group_id(header.keys)
        )
        return joined_df.selectExpr(
            "_group AS group",
            f"cast({numbers_expr} AS array<double>) AS numbers",
            f"cast({array(token_exprs)} AS array<array<string>>) AS tokens",
            *extra_exprs,
        )


@register_scheme
@dataclass(frozen=True)
class EmbeddingNetwork(EmbeddingScheme, Resumable):
    """Neural network over numeric features and one embedding per nominal or text field.

    Embeddings of size ``dimensions`` are trained jointly with the ``hidden`` layers, and
    ``shrinkage`` keeps those of rare tokens from overfitting. Resuming trains for ``passes``
    additional epochs and adds embeddings for new tokens; numeric features keep their original
    scaling.
    """

    name = "embedding_network"
    dimensions: int = 8
    hidden: Sequence[int] = (48,)
    passes: int = 8
    rate: float = 0.02
    vector_rate: float = 0.1
    shrinkage: float = 10.0
    batch_size: int = 128
    seed: int = 1

    def __post_init__(self) -> None:
        object.__setattr__(self, "hidden", tuple(self.hidden))
        self.require_at_least(1, "dimensions", "passes", "batch_size")
        self.require_at_least(0, "shrinkage")

    def resume(self, parts: ModelParts, rows: DataFrame, header: Header) -> ModelParts:
        return self._trained(parts, rows, header)

    def _model(self, header: Header) -> EmbeddingNet:
        sizes = (
            len(_numbers(header)),
            len(_get_embedded_fields(header)),
            len(header.labels),
        )
        training_args = self.rate, self.vector_rate, self.batch_size, self.seed
        return EmbeddingNet(*sizes, self.dimensions, self.hidden, *training_args)

    def _learned(
        self, inputs_df: DataFrame, header: Header, previous_df: DataFrame | None
    ) -> DataFrame:
        return train_embeddings(
            inputs_df, self._model(header), self.passes, self.shrinkage, previous_df
        )


@register_scheme
@dataclass(frozen=True)
class WideLogisticRegression(EmbeddingScheme):
    """``LogisticRegression`` for vocabularies whose weights do not fit on a single machine.

    Each vector holds one weight per label, and terms are deduplicated within each text. Every pass
    needs a join and a shuffle, so ``LogisticRegression`` is several times faster when its weights
    fit in memory.
    """

    name = "wide_logistic_regression"
    kinds = CLASSIFIER
    ridge: float = 1e-3
    tolerance: float = 1e-3
    max_passes: int = 200

    def __post_init__(self) -> None:
        self.require_at_least(1, "max_passes")
        if not self.ridge > 0:
            raise SettingsError(f"ridge of {self.name} must be positive")

    def _model(self, header: Header) -> WideSoftmax:
        return WideSoftmax(
            len(_numbers(header)), len(_get_embedded_fields(header)), len(header.labels)
        )

    def _learned(
        self, inputs_df: DataFrame, header: Header, previous_df: DataFrame | None
    ) -> DataFrame:
        weights_df, num_unconverged = fit_weights(
            inputs_df, self._model(header), **self.options
        )
        if num_unconverged:
            log.warning("%d %s models have not converged", num_unconverged, self.name)
        return weights_df

    def _terms(self, text_col: str) -> str:
        return f"array_distinct({terms(text_col)})"


def _numbers(header: Header) -> list[str]:
    return [field.number for field in header.predictors if field.is_number]


def _get_embedded_fields(header: Header) -> list[Field]:
    return header.of_type(FieldType.NOMINAL, FieldType.STRING)


def _table(parts: ModelParts, header: Header) -> DataFrame:
    return parts["vectors"].select(
        group_id(header.keys).alias("group"), "token", "uses", "vector"
    )


def _scaling(rows: DataFrame, header: Header) -> DataFrame:
    """Compute per-group ``_means`` and ``_sds`` of the numeric features, with the target last."""
    value_exprs = [*_numbers(header), target_value_expr(header)]
    agg_exprs = {
        "_means": array(map(stable_mean, value_exprs)),
        "_sds": array(map(stable_sd, value_exprs)),
    }
    stats_df = rows.groupBy(*quote_identifiers(header.keys)).agg(
        *columns(agg_exprs | {"_rows": "count(*)"})
    )
    return stats_df.where("_rows > 0").drop("_rows")


def _standardize_expr(value_expr: str, index: int) -> str:
    return f"coalesce(try_divide({value_expr} - _means[{index}], _sds[{index}]), 0D)"
