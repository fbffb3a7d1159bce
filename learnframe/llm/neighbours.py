"""Maximum inner product search using multiprobe p-stable LSH with exact reranking.

Each vector is indexed in one bucket per hash table. Buckets that share a hash prefix form a cell,
which is the unit of partitioning: a query is shuffled once to each cell that contains a bucket it
probes. It is scored against the vectors in those buckets, and the per-cell results are merged.
Skewed cells with many vectors or queries, such as the cell of a heavily duplicated vector, are
split across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size
from pyspark.sql.types import ArrayType, LongType

from learnframe.errors import ModelError, SettingsError
from learnframe.functions.sql import columns, over, quote_identifier
from learnframe.kernels.batches import iter_key_runs
from learnframe.llm.corpus import deduplicate_by_id, choose_partition_count
from learnframe.llm.kernels.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    ranges,
    run_offsets,
    run_start_mask,
)
from learnframe.llm.kernels.stable_hashing import (
    CELL_BITS,
    HashFamily,
    project_to_unit_sphere,
)
from learnframe.llm.workspace import Materializer, stored, workspace
from learnframe.operators.sampling import reservoir_sample
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import collect_single_row, spread
from learnframe.sources.snapshots import SnapshotStore

# Target number of vector components per task, applied separately to indexed vectors and queries.
NUMBERS_PER_TASK = 1 << 18
ROW_BATCH_SIZE = 2048
# Maximum number of vectors sampled per dimensionality to fit the hash parameters.
SAMPLE_ROWS = 4096
SAMPLE_QUERIES = 256
MIN_RADIUS = 1e-3
# A task merges its buffered tile results each time they grow by this many rows.
ANSWERS_PER_MERGE = 1 << 19
_CELL_MASK = (1 << CELL_BITS) - 1
_TILE_KEYS = ("cell", "shard", "block")

# Parallel arrays of query ids, neighbour ids and scores.
SearchResults = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Hashing:
    """LSH settings: ``tables`` tables of ``hashes`` hashes each. Each table copies the vectors."""

    tables: int = 4
    hashes: int = 7
    seed: int = 1

    def __post_init__(self) -> None:
        if min(self.tables, self.hashes) < 1:
            raise SettingsError("tables and hashes must be positive")

    def family(self, width: int, radius: float, depth: int) -> HashFamily:
        """Build the hash family for ``width``; :func:`project_to_unit_sphere` adds a dimension."""
        base_family = HashFamily.draw(
            width + 1, self.tables, self.hashes, radius, self.seed
        )
        return base_family.with_cells(depth)


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of valid vectors and their bucket keys for top-k search, with k = ``neighbours``.

    ``spaces`` has one row per dimensionality (``width``) with the maximum vector norm
    (``longest``), the expected neighbour ``radius`` and the cell prefix length (``depth``).
    """

    entries: DataFrame
    spaces: DataFrame
    hashing: Hashing
    neighbours: int
    id_column: str
    vector_column: str

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        neighbours: int,
        hashing: Hashing = Hashing(),
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> NeighbourIndex:
        """Index all vectors, fitting only bucket width and cell depth on ``SAMPLE_ROWS`` of them.

        Indexing and search both skip vectors that are null, empty or zero, or that contain a null
        or non-finite component. Vectors are only compared with others of the same dimensionality.
        Rows with a null id are dropped, ids are deduplicated, and other columns are ignored.
        """
        if neighbours < 1:
            raise SettingsError("neighbours must be positive")
        with workspace(vectors.sparkSession) as materialize:
            valid_vectors = materialize(
                _filter_valid_vectors(vectors, id_column, vector_column)
            )
            sample = reservoir_sample(
                valid_vectors, SAMPLE_ROWS, "id", ["width"], seen="size"
            )
            index_params = sample.groupBy("width").applyInArrow(
                lambda group: _fit_index_params(group, hashing, neighbours),
                "width int, radius double, depth long",
            )
            max_norms = valid_vectors.groupBy("width").agg(
                F.max("length").alias("longest")
            )
            spaces = stored(index_params.join(max_norms, "width"))
            entries = stored(
                _with_bucket_keys(valid_vectors, spaces, hashing, _index_buckets)
            )
        return cls(entries, spaces, hashing, neighbours, id_column, vector_column)

    def search(self, queries: DataFrame, success: float = 0.95) -> DataFrame:
        """Return approximate top-k neighbours: ``query_id``, 1-based ``rank``, id and ``score``.

        The score is the exact inner product, with ties broken by smaller id. The row with the
        query's own id is excluded. Buckets are probed until the estimated probability of finding a
        neighbour reaches ``success``. Queries with too few candidates fall back to brute-force
        search, so each gets ``neighbours`` rows, or all candidates if fewer exist. The result is
        empty if there are no queries or the index is empty.
        """
        with workspace(queries.sparkSession) as materialize:
            probes = materialize(self._probing(queries, success))
            results = materialize(
                self._best(
                    _explode_cells(self.entries), _explode_cells(probes), materialize
                )
            )
            complete_ids = results.where(f"rank = {self.neighbours}").selectExpr(
                "query_id AS id"
            )
            fallback_queries = materialize(probes.join(complete_ids, "id", "left_anti"))
            if not fallback_queries.isEmpty():
                results = results.join(
                    complete_ids.toDF("query_id"), "query_id", "left_semi"
                )
                results = results.unionByName(
                    self._best_of_all(fallback_queries, materialize)
                )
            return stored(self._named(results))

    def search_exactly(self, queries: DataFrame) -> DataFrame:
        """Return the exact result of :meth:`search` using brute-force comparison."""
        with workspace(queries.sparkSession) as materialize:
            valid_queries = materialize(
                _filter_valid_vectors(queries, self.id_column, self.vector_column)
            )
            return stored(self._named(self._best_of_all(valid_queries, materialize)))

    def recall(self, queries: DataFrame, success: float = 0.95) -> float:
        """Return the fraction of true neighbours found by :meth:`search`, or 1 if none exist."""
        join_keys = ["query_id", self.id_column]
        approximate = (
            self.search(queries, success)
            .withColumnRenamed("rank", "found_at")
            .drop("score")
        )
        joined = self.search_exactly(queries).join(approximate, join_keys, "left")
        return collect_single_row(
            joined.selectExpr("coalesce(avg(int(found_at IS NOT NULL)), 1)")
        )[0]

    def effort(self, queries: DataFrame, success: float = 0.95) -> DataFrame:
        """Count ``cells`` hit and postings ``scored`` for each ``query_id`` with any candidate."""
        bucket_sizes = (
            self.entries.selectExpr("explode(flatten(keys)) AS key")
            .groupBy("key")
            .count()
        )
        probes = self._probing(queries, success).selectExpr(
            "id", "explode(flatten(keys)) AS key"
        )
        aggregations = {
            "cells": f"count(DISTINCT key & {_CELL_MASK})",
            "scored": "sum(count)",
        }
        matched = lookup(probes, stored(bucket_sizes), ["key"], "inner")
        return matched.groupBy(col("id").alias("query_id")).agg(*columns(aggregations))

    def save(self, folder: str) -> None:
        """Save this index as the latest snapshot in ``folder``."""
        snapshot = vars(self) | {"hashing": asdict(self.hashing)}
        SnapshotStore(self.entries.sparkSession, folder).publish(snapshot)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NeighbourIndex:
        """Load the latest index from ``folder`` without rehashing any vectors."""
        snapshot = SnapshotStore(spark, folder).latest() or {}
        if "hashing" not in snapshot:
            raise ModelError(f"there is no neighbour index in {folder}")
        return cls(**snapshot | {"hashing": Hashing(**snapshot["hashing"])})

    def _probing(self, queries: DataFrame, success: float) -> DataFrame:
        if not 0 < success < 1:
            raise SettingsError("success must lie between 0 and 1")
        valid_queries = _filter_valid_vectors(
            queries, self.id_column, self.vector_column
        )
        return _with_bucket_keys(
            valid_queries, self.spaces, self.hashing, partial(_probe_buckets, success)
        )

    def _best_of_all(self, queries: DataFrame, keep: Materializer) -> DataFrame:
        """Run a brute-force search using one bucket per width, split like any skewed cell."""
        projection = (
            "id",
            "vector",
            "bigint(width) AS cell",
            "array(bigint(width)) AS keys",
        )
        return self._best(
            self.entries.selectExpr(*projection), queries.selectExpr(*projection), keep
        )

    def _best(
        self, postings: DataFrame, visits: DataFrame, keep: Materializer
    ) -> DataFrame:
        """Co-partition queries and postings by cell, then merge the per-cell top-k results."""

        def compute_cell_load(df: DataFrame, alias: str) -> DataFrame:
            load_in_tasks = F.sum(size("vector")) / NUMBERS_PER_TASK
            return df.groupBy("cell").agg(load_in_tasks.alias(alias))

        cell_loads = keep(
            compute_cell_load(postings, "shard_load").join(
                compute_cell_load(visits, "block_load"), "cell"
            )
        )
        load_expr = "sum(shard_load * ceil(block_load) + block_load * ceil(shard_load))"
        num_partitions = choose_partition_count(
            cell_loads,
            math.ceil(
                (collect_single_row(cell_loads.selectExpr(load_expr))[0] or 0) / 16
            ),
        )

        def assign_tiles(
            df: DataFrame, salt_column: str, replica_column: str
        ) -> DataFrame:
            return lookup(df, cell_loads, ["cell"], "inner").selectExpr(
                *df.columns,
                f"{df is visits} AS is_visit",
                f"pmod(xxhash64(id), ceil({salt_column}_load)) AS {salt_column}",
                f"explode(sequence(0L, ceil({replica_column}_load) - 1)) AS {replica_column}",
            )

        k = self.neighbours
        candidates = (
            assign_tiles(postings, "shard", "block")
            .unionByName(assign_tiles(visits, "block", "shard"))
            .repartition(num_partitions, *_TILE_KEYS)
            .sortWithinPartitions(*_TILE_KEYS)
            .mapInArrow(
                partial(_search_tiles, k), "query_id long, id long, score double"
            )
        )
        # Several hash tables can return the same vector; dense_rank gives the duplicates one rank.
        rank_expr = f"dense_rank() {over(['query_id'], ['score DESC', 'id'])} AS rank"
        return candidates.selectExpr("*", rank_expr).where(f"rank <= {k}").distinct()

    def _named(self, found: DataFrame) -> DataFrame:
        id_expr = f"id AS {quote_identifier(self.id_column)}"
        return found.selectExpr("query_id", "int(rank) AS rank", id_expr, "score")


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Keep vectors with a finite, non-zero norm. Floats are not widened, to halve shuffle size."""
    source_type = (
        vectors.selectExpr(quote_identifier(vector_column))
        .schema[0]
        .dataType.simpleString()
    )
    target_type = source_type if source_type == "array<float>" else "array<double>"
    projected = vectors.selectExpr(
        f"{quote_identifier(id_column)} AS id",
        f"cast({quote_identifier(vector_column)} AS {target_type}) AS vector",
    )
    with_norms = deduplicate_by_id(projected, "id", "vector").selectExpr(
        "bigint(id) AS id",
        "vector",
        "size(vector) AS width",
        "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) AS length",
    )
    return with_norms.where("length > 0 AND length < double('inf')")


def _fit_index_params(sample: pa.Table, hashing: Hashing, rank: int) -> pa.Table:
    """Estimate the radius covering 90% of queries and the minimum depth where a cell fits a task."""
    vectors = _matrix(sample.sort_by("id")["vector"])
    population_size = sample["size"][0].as_py()
    (sample_size, width), norms = vectors.shape, np.linalg.norm(vectors, axis=1)
    query_indices = np.linspace(
        0, sample_size - 1, min(sample_size, SAMPLE_QUERIES)
    ).astype(int)
    cosines = (vectors[query_indices] / norms[query_indices, None]) @ (
        vectors / norms.max()
    ).T
    cosines[np.arange(len(query_indices)), query_indices] = -1
    kth_cosines = np.sort(cosines)[
        :, -min(math.ceil(rank * sample_size / population_size), sample_size - 1)
    ]
    radius = max(MIN_RADIUS, math.sqrt(max(0, 2 - 2 * np.quantile(kth_cosines, 0.1))))
    for depth in range(1, hashing.hashes + 1):
        keys = hashing.family(width, radius, depth).buckets(
            project_to_unit_sphere(vectors, norms.max())
        )
        cell_fractions = (
            np.unique(keys & _CELL_MASK, return_counts=True)[1] / sample_size
        )
        if (
            cell_fractions @ cell_fractions / hashing.tables * population_size * width
            <= NUMBERS_PER_TASK
        ):
            break
    return pa.table(
        {"width": sample["width"][:1], "radius": [radius], "depth": [depth]}
    )


def _index_buckets(
    family: HashFamily, vectors: np.ndarray, longest: float
) -> np.ndarray:
    return family.buckets(project_to_unit_sphere(vectors, longest))


def _probe_buckets(
    success: float, family: HashFamily, vectors: np.ndarray, longest: float
) -> list[np.ndarray]:
    return family.probes(
        project_to_unit_sphere(vectors, np.linalg.norm(vectors, axis=1)[:, None]),
        success,
    )


def _with_bucket_keys(
    valid_vectors: DataFrame, spaces: DataFrame, hashing: Hashing, key_fn: Callable
) -> DataFrame:
    """Return ``id``, ``vector``, ``width`` and bucket ``keys``, grouped into one array per cell."""

    def append_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            batch = batch.sort_by("width")
            for _, width_slice in iter_key_runs(batch, ["width"]):
                params = batch[width_slice][:1].to_pylist()[0]
                family = hashing.family(
                    params["width"], params["radius"], params["depth"]
                )
                for start in range(width_slice.start, width_slice.stop, ROW_BATCH_SIZE):
                    rows = batch[start : width_slice.stop][:ROW_BATCH_SIZE].select(
                        base_columns
                    )
                    keys = key_fn(family, _matrix(rows["vector"]), params["longest"])
                    yield rows.append_column("keys", _group_keys_by_cell(keys))

    base_columns = ["id", "vector", "width"]
    schema = valid_vectors.select(base_columns).schema.add(
        "keys", ArrayType(ArrayType(LongType()))
    )
    with_params = lookup(spread(valid_vectors), spaces, ["width"], "inner")
    return with_params.mapInArrow(append_keys, schema.toNullable())


def _group_keys_by_cell(keys: list[np.ndarray]) -> pa.ListArray:
    flat_keys = np.concatenate(keys)
    row_indices = counts_to_parent_indices([len(row_keys) for row_keys in keys])
    group_keys = row_indices << CELL_BITS | flat_keys & _CELL_MASK
    order = np.argsort(group_keys, kind="stable")
    cell_offsets = run_offsets(group_keys[order])
    cells = pa.ListArray.from_arrays(cell_offsets.astype(np.int32), flat_keys[order])
    row_offsets = counts_to_offsets(np.bincount(row_indices[cell_offsets[:-1]]))
    return pa.ListArray.from_arrays(row_offsets.astype(np.int32), cells)


def _explode_cells(df: DataFrame) -> DataFrame:
    exploded = df.selectExpr("id", "vector", "width", "explode(keys) AS keys")
    cell_expr = f"xxhash64(width, keys[0] & {_CELL_MASK}) AS cell"
    return exploded.selectExpr("id", "vector", cell_expr, "keys")


def _matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return combined.flatten().to_numpy().reshape(len(combined), -1).astype(np.float64)


def _search_tiles(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k candidates, merged across all tiles it probes in this partition."""
    tile_slices = (
        (tile_key, batch[row_slice])
        for batch in filter(len, batches)
        for tile_key, row_slice in iter_key_runs(batch, _TILE_KEYS)
    )
    buffer = []
    column_names = ["query_id", "id", "score"]
    for _, group in groupby(tile_slices, itemgetter(0)):
        tile = pa.concat_batches([rows for _, rows in group])
        is_query = tile["is_visit"].to_numpy(zero_copy_only=False)
        if is_query.any() and not is_query.all():
            buffer += _search_tile(tile.filter(~is_query), tile.filter(is_query), count)
        if len(buffer) * count > ANSWERS_PER_MERGE:
            buffer = [_merge_top_k(buffer, count)]
            if len(buffer[0][0]) > ANSWERS_PER_MERGE:
                yield pa.record_batch(list(buffer.pop()), column_names)
    if buffer:
        yield pa.record_batch(list(_merge_top_k(buffer, count)), column_names)


def _search_tile(
    postings: pa.RecordBatch, visits: pa.RecordBatch, count: int
) -> Iterator[SearchResults]:
    """Yield each query's top-k postings from the buckets it probes in this tile."""
    keys = postings["keys"].flatten().to_numpy()
    postings = postings.take(np.argsort(keys))
    keys = np.sort(keys)
    ids = postings["id"].to_numpy()
    vectors = _matrix(postings["vector"])
    probe_lists = visits["keys"].to_numpy(zero_copy_only=False)
    for query_id, query, probes in zip(
        visits["id"].to_numpy(), _matrix(visits["vector"]), probe_lists
    ):
        starts = keys.searchsorted(probes)
        candidates = ranges(starts, keys.searchsorted(probes, "right") - starts)
        candidates = candidates[ids[candidates] != query_id]
        # Unlike matmul, einsum rounds identical vectors the same way regardless of row position.
        scores = np.einsum("ij,j->i", vectors.take(candidates, 0), query)
        threshold = (
            np.partition(scores, -count)[-count] if len(candidates) > count else -np.inf
        )
        shortlist = np.flatnonzero(scores >= threshold)
        top_k = shortlist[
            np.lexsort((ids[candidates[shortlist]], -scores[shortlist]))[:count]
        ]
        yield np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k]


def _merge_top_k(results: list[SearchResults], count: int) -> SearchResults:
    query_ids, ids, scores = map(np.concatenate, zip(*results))
    order = np.lexsort((ids, -scores, query_ids))
    order = order[run_start_mask(query_ids[order]) | run_start_mask(ids[order])]
    top_k = order[ranges(0, np.diff(run_offsets(query_ids[order]))) < count]
    return query_ids[top_k], ids[top_k], scores[top_k]
