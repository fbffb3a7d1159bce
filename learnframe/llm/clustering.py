"""Exact k-means over embeddings, using the threshold algorithm for nearest-centroid search.

Vector components are quantized to integers by scaling and flooring. This makes sums and distances
exact, so the result does not depend on partitioning or task retries. Each iteration scans the
vectors once and shuffles only the per-partition sums for each centroid.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from learnframe.errors import InputError, ModelError, SettingsError
from learnframe.functions.sql import columns, literal, quote_identifier
from learnframe.kernels.batches import to_list_array
from learnframe.llm.corpus import deduplicate_by_id
from learnframe.llm.kernels.threshold_search import SortedCentroids
from learnframe.llm.workspace import Materializer, stored, workspace
from learnframe.plans.lineage import collect_at_most, collect_single_row, spread
from learnframe.sources.snapshots import SnapshotStore

# Centroids are serialized with every task, so cap their total number of components.
MAX_CENTROID_VALUES = 1 << 21
_WIDE_INTEGER = "decimal(28, 0)"


@dataclass(frozen=True)
class Grid:
    """Quantizer for ``width``-dimensional vectors, mapping component x to floor(scale * x)."""

    width: int
    scale: int = 1024
    id_column: str = "vec_id"
    vector_column: str = "embedding"

    def __post_init__(self) -> None:
        if min(self.width, self.scale) < 1:
            raise SettingsError("width and scale must be positive")

    def points(self, vectors: DataFrame, materialize: Materializer) -> DataFrame:
        """Return the ``id`` and quantized ``point`` of each valid vector."""
        projected_df = vectors.selectExpr(
            f"{quote_identifier(self.id_column)} AS id",
            f"cast({quote_identifier(self.vector_column)} AS array<double>) AS vector",
        )
        valid_df = spread(deduplicate_by_id(projected_df, "id", "vector")).where(
            f"size(vector) = {self.width} AND forall(vector, x -> abs(x) < double('inf'))"
        )
        quantized_df = valid_df.selectExpr(
            "bigint(id) AS id",
            f"transform(vector, x -> floor({self.scale} * x)) AS point",
            f"{self.scale} * greatest(array_max(vector), -array_min(vector)) AS reach",
        )
        points = materialize(quantized_df)
        max_magnitude = math.isqrt((1 << 63) // self.width) // 2 - 2
        if (
            collect_single_row(points.selectExpr("max(reach)"))[0] or 0
        ) > max_magnitude:
            raise InputError(
                "squared distances would not fit 64 bits; choose a smaller scale"
            )
        return points.select("id", "point")


@dataclass(frozen=True)
class Centroids:
    """Cluster centroids quantized by ``grid``, with one row of ``points`` per cluster."""

    grid: Grid
    points: np.ndarray

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Return the id, nearest ``cluster`` and squared ``distance`` of each valid vector.

        Invalid and duplicate rows are handled as in :func:`cluster_vectors`. The result is empty
        if there are no centroids.
        """
        with workspace(vectors.sparkSession) as materialize:
            return self._assigned(self.grid.points(vectors, materialize))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of each ``cluster`` and its ``centroid``."""
        cluster_ids = np.arange(len(self.points), dtype=np.int32)
        arrow_table = pa.table(
            {"cluster": cluster_ids, "centroid": to_list_array(self.points)}
        )
        return spark.createDataFrame(arrow_table)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Publish these centroids as the latest snapshot in ``folder``."""
        snapshot = {"grid": asdict(self.grid), "centroids": self.points.tolist()}
        SnapshotStore(spark, folder).publish(snapshot)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Centroids:
        snapshot = SnapshotStore(spark, folder).latest() or {}
        if "centroids" not in snapshot:
            raise ModelError(f"there are no centroids in {folder}")
        grid = Grid(**snapshot["grid"])
        return cls(
            grid, np.array(snapshot["centroids"], np.int64).reshape(-1, grid.width)
        )

    def _assigned(self, points: DataFrame) -> DataFrame:
        assignable_df = points if len(self.points) else points.limit(0)
        assignments = assignable_df.mapInArrow(
            partial(_assign_clusters, self.points),
            "id long, cluster int, distance long",
        )
        return stored(assignments.withColumnRenamed("id", self.grid.id_column))

    def _moved(self, points: DataFrame) -> Centroids:
        """Return the centroids after one iteration. Global sums use decimals to avoid overflow."""
        partial_sums = points.mapInArrow(
            partial(_compute_cluster_sums, self.points),
            "cluster long, members long, sums array<long>",
        )
        agg_exprs = {
            "members": "sum(members)",
            "total": f"sum(cast(part AS {_WIDE_INTEGER}))",
        }
        means = (
            partial_sums.selectExpr(
                "cluster", "members", "posexplode(sums) AS (dimension, part)"
            )
            .groupBy("cluster", "dimension")
            .agg(*columns(agg_exprs))
            .selectExpr(
                "cluster", "dimension", "total div members - int(total % members < 0)"
            )
        )
        cluster, dimension, mean = (
            column.to_numpy() for column in means.toArrow().columns
        )
        updated_points = self.points.copy()
        updated_points[cluster, dimension] = mean
        return replace(self, points=updated_points)


@dataclass(frozen=True)
class Clustering:
    """The final ``centroids`` and the output of :meth:`Centroids.assign` for the input rows."""

    centroids: Centroids
    assignments: DataFrame

    def clusters(self) -> DataFrame:
        """Return each ``cluster``, even if empty, with ``centroid``, ``size`` and exact ``inertia``."""
        agg_exprs = {
            "size": "count(*)",
            "inertia": f"sum(cast(distance AS {_WIDE_INTEGER}))",
        }
        stats_df = self.assignments.groupBy("cluster").agg(*columns(agg_exprs))
        centroids_df = self.centroids.table(stats_df.sparkSession)
        return centroids_df.join(stats_df, "cluster", "left").fillna(0)


def cluster_vectors(
    vectors: DataFrame, grid: Grid, clusters: int, rounds: int = 10, seed: int = 1
) -> Clustering:
    """Fit ``clusters`` centroids with Lloyd's algorithm, then compute the final assignments.

    Centroids are initialized to the vectors with the smallest SHA-256 of '<seed>:<id>', in that
    order. Each iteration assigns every vector to its nearest centroid, breaking ties by the lowest
    cluster id, and updates each centroid to the floor of its vectors' mean. A centroid with no
    vectors is unchanged, so duplicate vectors can leave clusters empty. Stops early on convergence.

    Vectors that are null, have the wrong width, or contain a null or non-finite component are
    skipped. Rows with a null id are dropped, rows are deduplicated by id, and other columns are
    ignored. With fewer vectors than clusters there is one centroid per vector, and an empty input
    yields none. Components large enough to overflow a squared distance raise ``InputError``.
    """
    if rounds < 0 or not 1 <= clusters <= MAX_CENTROID_VALUES // grid.width:
        raise SettingsError(
            f"rounds must not be negative, and clusters × width from 1 to {MAX_CENTROID_VALUES}"
        )
    with workspace(vectors.sparkSession) as materialize:
        points = grid.points(vectors, materialize)
        sample_df = points.orderBy(
            expr(f"sha2({literal(f'{seed}:')} || id, 256)")
        ).limit(clusters)
        initial_points = [
            row.point for row in collect_at_most(sample_df, clusters, "centroids")
        ]
        centroids = Centroids(
            grid, np.array(initial_points, np.int64).reshape(-1, grid.width)
        )
        for _ in range(rounds if initial_points else 0):
            previous, centroids = centroids, centroids._moved(points)
            if np.array_equal(previous.points, centroids.points):
                break
        return Clustering(centroids, centroids._assigned(points))


def _to_point_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["point"].flatten().to_numpy().reshape(len(batch), -1)


def _assign_clusters(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    centroid_index = SortedCentroids(centroids)
    for batch in filter(len, batches):
        cluster, distance, _ = centroid_index.nearest(_to_point_matrix(batch))
        assignments = {
            "id": batch["id"],
            "cluster": cluster.astype(np.int32),
            "distance": distance,
        }
        yield pa.record_batch(assignments)


def _compute_cluster_sums(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the point count and component sums of each non-empty cluster in this partition."""
    centroid_index = SortedCentroids(centroids)
    counts = np.zeros(len(centroids), np.int64)
    sums = np.zeros_like(centroids)
    for points in map(_to_point_matrix, filter(len, batches)):
        cluster = centroid_index.nearest(points).cluster
        np.add.at(counts, cluster, 1)
        np.add.at(sums, cluster, points)
    nonempty = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "cluster": nonempty,
            "members": counts[nonempty],
            "sums": to_list_array(sums[nonempty]),
        }
    )
