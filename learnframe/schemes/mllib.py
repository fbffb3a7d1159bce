"""Adapter that exposes any MLlib estimator as a scheme."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from learnframe.errors import InputError
from learnframe.fields import ROW_KEY, FieldType, Header
from learnframe.functions.sql import array, quote_identifiers
from learnframe.plans.lineage import cached, spread
from learnframe.schemes.base import PREDICTION, SCALAR_FIELD_TYPES, ModelParts, Scheme
from learnframe.schemes.domains import Domains
from learnframe.schemes.each_group import PerGroupScheme
from learnframe.schemes.features import (
    target_value_expr,
    fit_scaling,
    with_feature_vector,
)

VECTOR = "_vector"
LABEL = "_label"
ROWS_PER_TASK = 100_000
MIN_TASKS = 8
_COLUMN_PARAMS = {
    "featuresCol": VECTOR,
    "labelCol": LABEL,
    "predictionCol": "_choice",
    "rawPredictionCol": "_raw",
    "probabilityCol": "_shares",
}


class MLlibScheme(Scheme):
    """Base class for schemes backed by an MLlib estimator.

    Numeric fields are standardised, nominal fields are one-hot encoded, and missing values become 0.
    A classifier without probability output assigns probability 1 to its predicted label.
    """

    field_types = SCALAR_FIELD_TYPES | {FieldType.VECTOR}

    @abstractmethod
    def estimator(self, header: Header) -> Estimator:
        """Create an estimator with this scheme's options. :meth:`fit` sets its column params."""

    def fit(self, rows: DataFrame, header: Header) -> ModelParts:
        domains = Domains(header).extended(rows)
        sizes = domains.largest()
        estimator = self.estimator(header)
        for param_name, column in _COLUMN_PARAMS.items():
            if estimator.hasParam(param_name):
                estimator.set(estimator.getParam(param_name), column)
        with training_vectors(domains.with_codes(rows), header, sizes) as (
            vectors_df,
            scaling,
        ):
            pipeline = PipelineModel([estimator.fit(vectors_df)])
        return {
            "domains": domains.table,
            "sizes": sizes,
            "scaling": scaling,
            "pipeline": pipeline,
        }

    def predict(self, parts: ModelParts, rows: DataFrame, header: Header) -> DataFrame:
        encoded_df = Domains(header, parts["domains"]).with_codes(spread(rows))
        features_df = with_feature_vector(
            encoded_df, VECTOR, header, parts["scaling"], parts["sizes"]
        )
        scored_df = parts["pipeline"].transform(features_df)
        if not header.has_nominal_class:
            prediction = col("_choice")
        elif "_shares" in scored_df.columns:
            prediction = vector_to_array("_shares")
        else:
            prediction = expr(
                array(f"double(_choice = {k})" for k in range(len(header.labels)))
            )
        return scored_df.select(
            *quote_identifiers(rows.columns), prediction.alias(PREDICTION)
        )

    def acting(self, header: Header) -> Scheme:
        return PerGroupScheme(self) if header.keys else self


@contextmanager
def training_vectors(
    rows: DataFrame, header: Header, open_sizes: Mapping[str, int] | None = None
) -> Iterator[tuple[DataFrame, dict]]:
    """Yield a cached DataFrame of ``VECTOR`` and ``LABEL``, and the scaling used to build it.

    MLlib seeds its random sampling per partition, so rows are partitioned and sorted by row key.
    This makes results independent of file layout, cluster configuration and task retries.
    """
    row_count, scaling = fit_scaling(
        rows, [field for field in header.predictors if field.is_number]
    )
    if not row_count:
        raise InputError("there are no rows to learn from")
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(header.labels)}}
    num_partitions = max(MIN_TASKS, row_count // ROWS_PER_TASK)
    partitioned_df = rows.repartition(num_partitions, ROW_KEY).sortWithinPartitions(
        ROW_KEY
    )
    label = expr(target_value_expr(header)).alias(
        LABEL, metadata=label_metadata if header.labels else {}
    )
    vectors_df = with_feature_vector(
        partitioned_df, VECTOR, header, scaling, open_sizes or {}
    )
    with cached(vectors_df.select(VECTOR, label)) as cached_df:
        yield cached_df, scaling
