"""Clustering schemes. An ungrouped model is stored as plain numbers and scored in SQL."""

from __future__ import annotations

import json
import math
from abc import abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import clustering
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from learnframe.errors import InputError, ModelError
from learnframe.fields import FieldType, Header, ModelKind
from learnframe.functions.probability import with_softmax
from learnframe.functions.sql import (
    add,
    any_not_null,
    array,
    columns,
    literal,
    quote_identifiers,
)
from learnframe.kernels.base import FeatureLayout, Learner, Parameters
from learnframe.kernels.centres import KMeansLearner
from learnframe.kernels.mixtures import MixtureLearner
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import (
    materialize_per_group,
    collect_single_row,
    run_concurrently,
)
from learnframe.plans.moments import stable_sd
from learnframe.schemes.base import PREDICTION, ModelParts, Scheme, register_scheme
from learnframe.schemes.features import DisplayMetadata, standardize_expr
from learnframe.schemes.mllib import VECTOR, training_vectors
from learnframe.schemes.sharded import ModelFormatter, ShardedScheme


@dataclass(frozen=True)
class Clusterer(Scheme):
    """Base class for clusterers. A row whose predictors are all null is not assigned a cluster."""

    kinds = frozenset({ModelKind.CLUSTERER})
    field_types = frozenset({FieldType.NUMERIC, FieldType.DATE})
    needs_class = False
    clusters: int = 2

    @property
    @abstractmethod
    def is_mixture(self) -> bool:
        """Whether cluster assignments are soft (probabilistic) rather than hard."""

    def predict(self, parts: ModelParts, rows: DataFrame, header: Header) -> DataFrame:
        has_any_value = any_not_null(field.column for field in header.predictors)
        scores = [
            f"if({has_any_value}, {score}, NULL)"
            for score in self._log_scores(parts, header)
        ]
        if self.is_mixture:
            return with_softmax(rows, scores, PREDICTION)
        one_hot = array(
            f"double(_best <=> {index + 1})" for index in range(len(scores))
        )
        return rows.selectExpr(
            "*",
            f"{array(scores)} AS _scores",
            "array_position(_scores, array_max(_scores)) AS _best",
            f"{one_hot} AS {PREDICTION}",
        ).drop("_scores", "_best")

    def describe(self, parts: ModelParts, header: Header) -> DataFrame:
        text = _format_centres(
            [field.name for field in header.predictors], parts["centres"]
        )
        return SparkSession.active().range(1).select(lit(text).alias("model_text"))

    def _log_scores(self, parts: ModelParts, header: Header) -> list[str]:
        """Build each cluster's log score from its centre and standard deviations, skipping nulls."""
        scores = []
        for weight, centre, sds in zip(
            parts["shares"], parts["centres"], parts["spreads"]
        ):
            terms = [f"ln({literal(weight)})"] if self.is_mixture else []
            for field, mean, sd in zip(header.predictors, centre, sds):
                z = standardize_expr(field, {field.name: [mean, sd]})
                log_sd_term = f" - ln({literal(sd)})" if self.is_mixture else ""
                terms.append(f"coalesce(-0.5D * {z} * {z}{log_sd_term}, 0D)")
            scores.append(add(terms) if weight else "double(NULL)")
        return scores + ["double(NULL)"] * (self.clusters - len(scores))


@register_scheme
@dataclass(frozen=True)
class StoredClusters(Clusterer):
    """Inference-only clusterer that uses pretrained centres and standard deviations."""

    name = "stored_clusters"
    mixture: bool = False

    @property
    def is_mixture(self) -> bool:
        return self.mixture

    def fit(self, rows: DataFrame, header: Header) -> ModelParts:
        raise ModelError("stored clusters can only be applied")


@register_scheme
@dataclass(frozen=True)
class KMeans(Clusterer):
    """k-means on standardised fields; the best of ``starts`` seeded runs is kept."""

    name = "kmeans"
    is_mixture = False
    starts: int = 3
    max_passes: int = 100
    tolerance: float = 1e-3
    seed: int = 1

    def __post_init__(self) -> None:
        self.require_at_least(1, "clusters", "starts", "max_passes")

    def acting(self, header: Header) -> Scheme:
        return _GroupedClusterer(self, KMeansLearner) if header.keys else self

    def fit(self, rows: DataFrame, header: Header) -> ModelParts:
        options = {
            "k": self.clusters,
            "maxIter": self.max_passes,
            "tol": self.tolerance,
        }
        estimators = [
            clustering.KMeans(featuresCol=VECTOR, seed=self.seed + run_index, **options)
            for run_index in range(self.starts)
        ]
        with training_vectors(rows, header) as (vectors, scaling):
            models = run_concurrently(
                rows.sparkSession, [partial(e.fit, vectors) for e in estimators]
            )
        # Runs that converge to the same clusters differ only by rounding error, so take the first.
        min_cost = min(model.summary.trainingCost for model in models)
        best_model = next(
            model
            for model in models
            if model.summary.trainingCost <= min_cost * (1 + 1e-9)
        )
        centres = best_model.clusterCenters()
        return _unstandardize_centres(centres, scaling) | {
            "shares": [1 / len(centres)] * len(centres)
        }


@dataclass(frozen=True)
class _GroupedClusterer(ShardedScheme):
    """Trains one model per group. All groups share the same passes over the data."""

    converges = True
    clusterer: Clusterer
    kernel: type[Learner]

    @property
    def name(self) -> str:
        return self.clusterer.name

    def learner(self, layout: FeatureLayout, num_labels: int) -> Learner:
        return self.kernel(layout, num_labels, **self.clusterer.options)

    def outcome_count(self, header: Header) -> int:
        return self.clusterer.clusters

    def printer(self) -> ModelFormatter:
        return _format_standardized_centres


@register_scheme
@dataclass(frozen=True)
class GaussianMixture(Clusterer):
    """Full-covariance Gaussian mixture on standardised fields, with mean imputation for nulls.

    Training stops when a pass improves the mean log-likelihood by less than ``tolerance``.
    """

    name = "gaussian_mixture"
    is_mixture = True
    max_passes: int = 200
    tolerance: float = 1e-4
    seed: int = 1

    def __post_init__(self) -> None:
        self.require_at_least(1, "clusters", "max_passes")

    def acting(self, header: Header) -> Scheme:
        return _GroupedClusterer(self, MixtureLearner) if header.keys else self

    def fit(self, rows: DataFrame, header: Header) -> ModelParts:
        # Avoid MLlib's GaussianMixture: it can hang when tasks race to make the first LAPACK call.
        model_row = collect_single_row(
            _GroupedClusterer(self, MixtureLearner).fit(rows, header)["models"]
        )
        if model_row is None:
            raise InputError("there are no rows to learn from")
        mixture = json.loads(model_row.parameters)
        mean_sd_pairs = map(
            list, zip(mixture["scaling"]["means"], mixture["scaling"]["sds"])
        )
        scaling = {
            field.name: pair for field, pair in zip(header.predictors, mean_sd_pairs)
        }
        return _unstandardize_centres(mixture["centres"], scaling) | {
            "shares": mixture["shares"],
            "means": mixture["centres"],
            "covariances": mixture["covariances"],
        }

    def _log_scores(self, parts: ModelParts, header: Header) -> list[str]:
        values = [
            f"coalesce({standardize_expr(f, parts['scaling'])}, 0D)"
            for f in header.predictors
        ]
        scores = []
        for weight, mean, covariance in zip(
            parts["shares"], parts["means"], parts["covariances"]
        ):
            whitening_matrix = np.linalg.inv(np.linalg.cholesky(covariance))
            diffs = [
                f"({value} - {literal(centre)})" for value, centre in zip(values, mean)
            ]
            whitened = (
                add(
                    f"{literal(coef)} * {diff}"
                    for coef, diff in zip(matrix_row[: k + 1], diffs)
                )
                for k, matrix_row in enumerate(whitening_matrix)
            )
            log_constant = math.log(weight) + np.log(np.diag(whitening_matrix)).sum()
            scores.append(
                f"{literal(log_constant)} - 0.5D * {add(f'{z} * {z}' for z in whitened)}"
            )
        return scores + ["double(NULL)"] * (self.clusters - len(scores))


def with_distance_to_mean(
    rows: DataFrame, cluster_col: str, header: Header
) -> DataFrame:
    """Append each complete row's Euclidean ``distance`` to the mean of its cluster.

    Each field is scaled by its sample standard deviation within the row's group.
    """
    keys = header.keys
    values = [field.number for field in header.predictors]
    joined = rows
    sds = {"_sd": array(map(stable_sd, values))}
    means = {"_mean": array(f"avg({value})" for value in values)}
    for group_keys, aggregates in [(keys, sds), ([*keys, cluster_col], means)]:
        statistics = rows.groupBy(*quote_identifiers(group_keys)).agg(
            *columns(aggregates)
        )
        joined = lookup(
            joined, materialize_per_group(statistics, group_keys), group_keys
        )
    scaled_diffs = (
        f"try_divide({value} - _mean[{k}], _sd[{k}])" for k, value in enumerate(values)
    )
    squared_distance = add(f"coalesce(pow({diff}, 2), 0D)" for diff in scaled_diffs)
    return joined.selectExpr(
        *quote_identifiers(rows.columns), f"sqrt({squared_distance}) AS distance"
    )


def _format_centres(names: Iterable[str], centres: Iterable) -> str:
    return "\n".join(
        f"cluster {index}: "
        + ", ".join(f"{name}={value:.6g}" for name, value in zip(names, centre))
        for index, centre in enumerate(centres)
    )


def _format_standardized_centres(
    wording: DisplayMetadata, parameters: Parameters
) -> str:
    means, sds = (parameters["scaling"][name] for name in ("means", "sds"))
    return _format_centres(
        wording.values, np.array(parameters["centres"]) * sds + means
    )


def _unstandardize_centres(
    standardized_centres: list, scaling: dict[str, list[float]]
) -> ModelParts:
    means, sds = np.array(list(scaling.values())).T
    return {
        "scaling": scaling,
        "centres": (means + sds * np.array(standardized_centres)).tolist(),
        "spreads": [sds.tolist()] * len(standardized_centres),
    }
