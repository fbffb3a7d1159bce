"""Nearest neighbours against the inner products of all pairs."""

import math

import numpy as np
import pyarrow as pa
import pytest

from learnframe import ModelError, SettingsError
from learnframe.llm import NeighbourIndex, jobs, neighbours
from learnframe.llm.kernels.stable_hashing import HashFamily
from tests.helpers import assert_same_rows, group_rows, collect_rows
from tests.llm.corpora import frame, with_conflicting_columns


def embeddings(spark, rows):
    return frame(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def brute_force_neighbours(vectors: dict, queries, count: int) -> list[dict]:
    rows = []
    for query in queries:
        products = {
            k: math.fsum(np.multiply(v, vectors[query])) for k, v in vectors.items()
        }
        best = sorted((-score, key) for key, score in products.items() if key != query)[
            :count
        ]
        for rank, (loss, key) in enumerate(best, 1):
            rows.append(
                {"query_id": query, "rank": rank, "vec_id": key, "score": -loss}
            )
    return rows


def recall(found: list[dict], expected: list[dict]) -> float:
    got, wanted = (
        {(row["query_id"], row["vec_id"]) for row in rows} for rows in (found, expected)
    )
    return len(got & wanted) / len(wanted)


def test_unequal_lengths_and_a_hot_vector_across_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "NUMBERS_PER_TASK", 400)
    monkeypatch.setattr(neighbours, "ANSWERS_PER_MERGE", 300)
    random = np.random.default_rng(1)
    points = random.normal(size=(20, 16))[random.integers(20, size=900)]
    points = (points + 0.4 * random.normal(size=points.shape)) * random.uniform(
        0.3, 2, (900, 1)
    )
    points[::3] = points[np.linalg.norm(points, axis=1).argmax()]
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    table = embeddings(spark, vectors.items())
    index = NeighbourIndex.build(table, 10)
    queries = table.where("vec_id % 10 = 0")
    expected = brute_force_neighbours(vectors, range(0, 900, 10), 10)
    assert_same_rows(collect_rows(index.search_exactly(queries)), expected, 1e-12)
    found = collect_rows(index.search(queries))
    assert index.recall(queries) == pytest.approx(recall(found, expected))
    assert recall(found, expected) >= 0.9
    copies = sorted(group_rows(found, "query_id")[0], key=lambda row: row["rank"])
    assert [row["vec_id"] for row in copies] == list(range(3, 33, 3))


def test_odd_vectors_take_no_part_and_few_candidates_are_all_returned(spark):
    vectors = {
        1: [1.0, 0.0],
        2: [-3.0, 0.0],
        3: [2.0**100, 2.0**100],
        4: [2.0**-100, 0.0],
    }
    wider = {5: [1.0, 2.0, 3.0, 4.0], 6: [0.0, -1.0, 0.0, 0.0]}
    odd = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1], [1, 2, 3]]
    rows = [
        *vectors.items(),
        *wider.items(),
        *enumerate(odd, 10),
        (1, vectors[1]),
        (None, [5, 5]),
    ]
    table = with_conflicting_columns(embeddings(spark, rows))
    found = NeighbourIndex.build(table, 20).search(table)
    expected = brute_force_neighbours(vectors, vectors, 20) + brute_force_neighbours(
        wider, wider, 20
    )
    assert_same_rows(collect_rows(found), expected)


def test_a_query_meets_few_of_many_clustered_vectors(spark):
    random = np.random.default_rng(4)
    points = random.normal(size=(150, 32)).repeat(40, axis=0) + 0.1 * random.normal(
        size=(6000, 32)
    )
    points /= np.linalg.norm(points, axis=1)[:, None]
    table = embeddings(spark, enumerate(points.tolist()))
    index = NeighbourIndex.build(table, 10)
    queries = table.where("vec_id % 20 = 0")
    assert index.recall(queries) >= 0.9
    assert index.effort(queries).selectExpr("avg(scored)").first()[0] < 0.03 * len(
        points
    )


def test_a_saved_index_gives_the_same_answers(spark, tmp_path):
    table = embeddings(
        spark, enumerate(np.random.default_rng(3).normal(size=(300, 8)).tolist())
    )
    index = NeighbourIndex.build(table, 5)
    queries = table.where("vec_id < 30")
    with pytest.raises(ModelError):
        NeighbourIndex.load(spark, str(tmp_path))
    index.save(str(tmp_path))
    loaded = NeighbourIndex.load(spark, str(tmp_path))
    assert (loaded.hashing, loaded.spaces.collect()) == (
        index.hashing,
        index.spaces.collect(),
    )
    assert_same_rows(
        collect_rows(loaded.search(queries)), collect_rows(index.search(queries)), 0
    )


def test_an_empty_table_gives_no_rows(spark):
    empty = embeddings(spark, [])
    index = NeighbourIndex.build(empty, 5)
    assert collect_rows(index.search(empty)) == []
    with pytest.raises(SettingsError):
        index.search(empty, success=1)


def test_probes_reach_their_estimated_success_and_miss_far_points():
    random = np.random.default_rng(2)
    family = HashFamily.draw(64, tables=8, hashes=8, radius=0.5, seed=1)
    queries, steps = random.normal(size=(2, 1000, 64))
    steps /= np.linalg.norm(steps, axis=1)[:, None]
    few = family.probes(queries, 0.5)
    many = family.probes(queries, 0.9)

    def found(probes, distance: float) -> float:
        buckets = family.buckets(queries + distance * steps)
        return np.mean(
            [np.isin(own, visited).any() for own, visited in zip(buckets, probes)]
        )

    assert found(few, 0.5) == pytest.approx(0.5, abs=0.07)
    assert found(many, 0.5) == pytest.approx(0.9, abs=0.05)
    assert found(many, 2.0) < 0.02
    assert all(probes[0] in home for probes, home in zip(many, family.buckets(queries)))


def test_job_finds_nine_in_ten_with_exact_scores(large_tables):
    vectors = {row["vec_id"]: row["embedding"] for row in large_tables["embeddings"]}
    vectors = {key: vector for key, vector in vectors.items() if vector}
    queries = [key for key in vectors if key % 20 == 0]
    found = large_tables.run(jobs.nearest_embeddings)
    assert recall(found, brute_force_neighbours(vectors, queries, 20)) >= 0.9
    for query, rows in group_rows(found, "query_id").items():
        among = {key: vectors[key] for key in [query, *(row["vec_id"] for row in rows)]}
        assert len(rows) == 20
        assert_same_rows(rows, brute_force_neighbours(among, [query], 20), 1e-12)
