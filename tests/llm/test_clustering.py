"""Test exact k-means against a reference that computes the distance to every centroid."""

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from learnframe import InputError, ModelError, SettingsError
from learnframe.llm import Centroids, Grid, cluster_vectors, jobs
from learnframe.llm.kernels.threshold_search import SortedCentroids
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import frame, run_reference_sql, with_conflicting_columns


def embeddings(spark, rows):
    return frame(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def nearest(point, centroids) -> tuple[int, int]:
    squared_distances = [
        sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in centroids
    ]
    return squared_distances.index(min(squared_distances)), min(squared_distances)


def reference_kmeans(
    vectors: dict, num_clusters: int, num_iterations: int
) -> tuple[list, list[dict]]:
    points = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    shuffled_ids = sorted(
        points, key=lambda vec_id: hashlib.sha256(f"1:{vec_id}".encode()).hexdigest()
    )
    centroids = [points[vec_id] for vec_id in shuffled_ids[:num_clusters]]
    for _ in range(num_iterations):
        clusters = [[] for _ in centroids]
        for point in points.values():
            clusters[nearest(point, centroids)[0]].append(point)
        means = [
            [sum(values) // len(members) for values in zip(*members)]
            for members in clusters
        ]
        centroids = [mean or centroid for mean, centroid in zip(means, centroids)]
    columns = ("vec_id", "cluster", "distance")
    return centroids, [
        dict(zip(columns, (k, *nearest(p, centroids)))) for k, p in points.items()
    ]


@given(
    st.integers(0, 2**32),
    st.integers(1, 40),
    st.integers(1, 5),
    st.sampled_from([1, 3, 1000]),
)
def test_search_finds_nearest_centroid_with_lowest_index(
    seed, num_centroids, dimensions, bound
):
    rng = np.random.default_rng(seed)
    centroids = rng.integers(-bound, bound + 1, (num_centroids, dimensions))
    points = rng.integers(-2 * bound, 2 * bound + 1, (30, dimensions))
    result = SortedCentroids(centroids).nearest(points)
    assert list(zip(result.cluster, result.distance)) == [
        nearest(p, centroids) for p in points
    ]


def test_search_continues_while_unvisited_centroid_can_tie():
    result = SortedCentroids(np.array([[1], [-1], [9]])).nearest(np.array([[0]]))
    assert (result.cluster[0], result.distance[0], result.measured[0]) == (0, 1, 2)


def test_search_prunes_most_centroids():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-(10**6), 10**6, (2000, 8))
    result = SortedCentroids(centroids).nearest(
        centroids + rng.integers(-999, 999, (2000, 8))
    )
    assert (result.cluster == np.arange(2000)).all()
    assert result.measured.mean() < 20


def test_kmeans_matches_reference_with_skew_and_invalid_rows(spark):
    points = np.random.default_rng(2).normal(size=(300, 3))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), -150))
    invalid_vectors = [
        None,
        [],
        [1, 2],
        [1, 2, 3, 4],
        [1, None, 3],
        [math.nan, 1, 1],
        [-math.inf, 1, 1],
    ]
    rows = [
        *vectors.items(),
        *enumerate(invalid_vectors, 1000),
        (1, vectors[1]),
        (None, [5, 5, 5]),
    ]
    result = cluster_vectors(
        with_conflicting_columns(embeddings(spark, rows)), Grid(3), clusters=9, rounds=3
    )
    expected_centroids, expected_assignments = reference_kmeans(vectors, 9, 3)
    assert result.centroids.points.tolist() == expected_centroids
    assert_same_rows(collect_rows(result.assignments), expected_assignments)
    for summary in collect_rows(result.clusters()):
        distances = [
            row["distance"]
            for row in expected_assignments
            if row["cluster"] == summary["cluster"]
        ]
        assert (summary["size"], summary["inertia"]) == (len(distances), sum(distances))


def test_duplicate_vectors_leave_clusters_empty_and_centroids_round_trip(
    spark, tmp_path
):
    df = embeddings(spark, [(1, [0.5, -0.5]), (2, [0.5, -0.5])])
    result = cluster_vectors(df, Grid(2), clusters=8)
    assert sorted(result.clusters().select("cluster", "size").collect()) == [
        (0, 2),
        (1, 0),
    ]
    with pytest.raises(ModelError):
        Centroids.load(spark, str(tmp_path))
    result.centroids.save(spark, str(tmp_path))
    assignments_df = Centroids.load(spark, str(tmp_path)).assign(
        embeddings(spark, [(7, [0.5, 0.5])])
    )
    assert assignments_df.collect() == [(7, 0, 1024**2)]


def test_empty_input_returns_no_clusters(spark):
    result = cluster_vectors(embeddings(spark, []), Grid(2), clusters=3)
    assert result.assignments.isEmpty() and result.clusters().isEmpty()
    assert result.centroids.assign(embeddings(spark, [(1, [1, 1])])).isEmpty()


def test_rejects_out_of_range_values_and_zero_clusters(spark):
    df = embeddings(spark, [(1, [1e300, 0.0])])
    with pytest.raises(InputError):
        cluster_vectors(df, Grid(2), clusters=1)
    with pytest.raises(SettingsError):
        cluster_vectors(df, Grid(2), clusters=0)


def test_job_matches_reference_sql(large_tables):
    actual = large_tables.run(jobs.embedding_clusters)
    assert_same_rows(actual, run_reference_sql(large_tables, jobs.embedding_clusters))
    assert len({row["cluster"] for row in actual}) == 8
