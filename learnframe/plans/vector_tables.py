"""Training and inference for models whose weights are too large to fit on a single machine.

The embedding table has one ``vector`` per ``group`` and ``token``. Rows are split into size-bounded
pieces, and each piece is joined with only the embeddings it references. Nothing is collected to the
driver, and the packed pieces stay in their cached partitions during training.

Input rows have a ``group``, standardised ``numbers`` and ``tokens`` (one array per field).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import ArrayType, DoubleType, StructType

from learnframe.fields import ROW_KEY
from learnframe.functions.sql import array, columns, column_list_sql, literal
from learnframe.kernels import embedding_tables
from learnframe.kernels.embedding_tables import TableModel
from learnframe.kernels.embeddings import EmbeddingNet
from learnframe.plans import shards
from learnframe.plans.inference import OUTPUTS
from learnframe.plans.joins import lookup, upsert
from learnframe.plans.lineage import (
    cached,
    materialize,
    collect_single_row,
    parallelism,
    release,
)

EMBEDDING_KEYS = ["group", "token"]
# Tokens referenced by more pieces than this get several index rows, to limit row size and key skew.
SHARDS_PER_LIST = 1024
_SHARD_KEYS = ("task", "group", "piece")


@dataclass(frozen=True)
class TrainingShards:
    """Cached training ``shards`` and ``named``, an inverted index from token to its ``places``."""

    shards: DataFrame
    named: DataFrame
    tasks: int

    def visit(
        self, embeddings: DataFrame | None, func: Callable, output_schema: str
    ) -> DataFrame:
        """Apply ``func`` to each shard and its embeddings, giving ``uses`` and extra columns."""
        if embeddings is None:
            vectors = self.named.withColumn("vector", lit(None).cast("array<double>"))
        else:
            vectors = self.named.join(
                embeddings.select(*EMBEDDING_KEYS, "vector").hint("merge"),
                EMBEDDING_KEYS,
                "left",
            )
        vectors = vectors.selectExpr(*EMBEDDING_KEYS, "inline(places)", "vector")
        vectors_by_shard = _repartition_by_task(
            _realias_columns(vectors), self.tasks
        ).groupBy(*_SHARD_KEYS)
        cogrouped = self.shards.groupBy(*_SHARD_KEYS).cogroup(vectors_by_shard)
        schema = f"group string, token string, uses long, {output_schema}"
        return cogrouped.applyInArrow(
            lambda shard, shard_vectors: func(shard, shard_vectors), schema
        )


@contextmanager
def packed_pieces(
    rows: DataFrame, net: TableModel, most_shards: int = 1
) -> Iterator[TrainingShards]:
    """Hash-partition rows by ``ROW_KEY`` into cached pieces. Rows must also have ``truth``.

    Piece size grows with group size, up to ``most_shards`` times the standard shard size.
    """
    shard_count = f"count(*) / {shards.SHARD_ROWS}"
    pieces_col = expr(
        f"ceil({shard_count} / least(ceil(sqrt({shard_count} / 2)), {most_shards})) AS pieces"
    )
    piece_counts = materialize(rows.groupBy("group").agg(pieces_col))
    num_pieces = collect_single_row(piece_counts.selectExpr("sum(pieces)"))[0] or 0
    num_tasks = shards.compute_task_count(num_pieces, num_pieces, parallelism(rows))
    assigned = lookup(rows, piece_counts, ["group"]).selectExpr(
        "*", f"xxhash64({ROW_KEY}) AS shuffled", "pmod(shuffled, pieces) AS piece"
    )
    packed = materialize(
        _repartition_by_task(assigned, num_tasks)
        .groupBy(*_SHARD_KEYS)
        .applyInArrow(
            lambda piece: embedding_tables.pack_shard(net, piece),
            "task int, group string, piece long, tokens array<string>, shard binary",
        )
    )
    token_index = packed.selectExpr(
        "group", "piece", "posexplode(tokens) AS (place, token)"
    )
    per_token = token_index.groupBy(
        *EMBEDDING_KEYS, expr(f"piece div {SHARDS_PER_LIST} AS list")
    )
    token_index = materialize(
        per_token.agg(expr("collect_list(struct(piece, place)) AS places"))
    )
    with cached(
        _repartition_by_task(packed.drop("tokens"), num_tasks)
    ) as cached_shards:
        yield TrainingShards(cached_shards, token_index, num_tasks)


def train_embeddings(
    rows: DataFrame,
    net: EmbeddingNet,
    num_passes: int,
    shrinkage: float,
    previous: DataFrame | None,
) -> DataFrame:
    """Train the embedding table. In each pass, pieces train local copies that are then averaged.

    Training starts from the ``previous`` table and adds a row for each new token. After each pass,
    vectors are shrunk towards 0, with ``shrinkage`` as a pseudo-count added to the token's ``uses``.
    """
    embeddings = previous
    with packed_pieces(rows, net) as pieces:
        for pass_index in range(num_passes):
            train_step = partial(embedding_tables.train, net, pass_index, num_passes)
            trained = pieces.visit(embeddings, train_step, "units array<long>")
            stale, embeddings = embeddings, materialize(
                _average_embeddings(trained, previous, net, shrinkage)
            )
            if stale is not previous:
                release(stale)
    return (
        embeddings if previous is None else upsert(previous, embeddings, EMBEDDING_KEYS)
    )


def with_network_outputs(
    rows: DataFrame, net: TableModel, embeddings: DataFrame
) -> DataFrame:
    """Replace the model input columns with ``OUTPUTS``, null for groups without embeddings."""
    passthrough = f"struct({column_list_sql(rows.drop('group', 'numbers', 'tokens').columns)}) AS _carried"
    piece_expr = f"monotonically_increasing_id() div {shards.SHARD_ROWS} AS piece"
    pieces = materialize(
        rows.selectExpr(passthrough, "group", "numbers", "tokens", piece_expr)
    )
    layer_tokens = f"explode({literal(embedding_tables.layer_tokens(net))}) AS token"
    required_tokens = pieces.selectExpr(
        "group", "piece", "explode(flatten(tokens)) AS token"
    ).distinct()
    required_tokens = required_tokens.union(
        pieces.select("group", "piece").distinct().selectExpr("*", layer_tokens)
    )
    vectors = _realias_columns(
        lookup(
            required_tokens,
            embeddings.select(*EMBEDDING_KEYS, "vector"),
            EMBEDDING_KEYS,
            "inner",
        )
    )

    def predict_piece(piece, piece_vectors):
        outputs = embedding_tables.apply(net, piece, piece_vectors)
        return piece.select(["_carried"]).append_column(OUTPUTS, outputs)

    schema = StructType([pieces.schema["_carried"]]).add(
        OUTPUTS, ArrayType(DoubleType())
    )
    cogrouped = pieces.groupBy("group", "piece").cogroup(
        vectors.groupBy("group", "piece")
    )
    return cogrouped.applyInArrow(predict_piece, schema).selectExpr(
        "_carried.*", OUTPUTS
    )


def _realias_columns(df: DataFrame) -> DataFrame:
    """Re-alias all columns to avoid ambiguous references in a cogroup with the source DataFrame."""
    return df.toDF(*df.columns)


def _repartition_by_task(rows: DataFrame, num_tasks: int) -> DataFrame:
    task = expr(f"int((pmod(xxhash64(group), {num_tasks}) + piece) % {num_tasks})")
    return rows.withColumn("task", task).repartitionById(num_tasks, "task")


def _average_embeddings(
    trained: DataFrame, previous: DataFrame, net: EmbeddingNet, shrinkage: float
) -> DataFrame:
    unit = literal(embedding_tables.VECTOR_UNIT)
    mean = array(f"sum(units[{k}]) / count(*) * {unit}" for k in range(net.dimensions))
    averaged = trained.groupBy(*EMBEDDING_KEYS).agg(
        *columns({"uses": "sum(uses)", "mean": mean})
    )
    if previous is not None:
        averaged = averaged.join(
            previous.selectExpr(*EMBEDDING_KEYS, "uses AS before"),
            EMBEDDING_KEYS,
            "left",
        )
        averaged = averaged.withColumn("uses", expr("uses + coalesce(before, 0)"))
    # Rows that hold layer weights have zero uses and are exempt from shrinkage.
    shrink_factor = f"if(uses = 0, 1D, uses / (uses + {literal(float(shrinkage))}))"
    shrunk = array(f"mean[{k}] * {shrink_factor}" for k in range(net.dimensions))
    return averaged.selectExpr(*EMBEDDING_KEYS, "uses", f"{shrunk} AS vector")
