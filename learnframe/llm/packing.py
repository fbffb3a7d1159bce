"""Pack tokenized documents into training sequences with minimal padding and splitting.

Only documents that do not fit in one sequence are split. The resulting chunks are packed with
best-fit vector bin packing over three resources: tokens, document count and attention cost (the
chunk length squared). Chunks are hash-partitioned into pools of bounded size, so every pool gets
the same length distribution regardless of sources and duplicates, and each pool is packed by one
task. The packing step shuffles only ids and lengths, never the tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from learnframe.errors import InputError, SettingsError
from learnframe.functions.sql import all_not_null, columns, quote_identifier
from learnframe.llm.corpus import passthrough_columns, texts_by_id
from learnframe.llm.kernels.arrays import (
    binary_column,
    counts_to_offsets,
    counts_to_parent_indices,
    ranges,
    slice_batches_by_bytes,
)
from learnframe.llm.kernels.best_fit import SCORING_RULES, best_fit_pack
from learnframe.llm.tokens import Tokenizer
from learnframe.llm.workspace import stored, workspace
from learnframe.plans.lineage import collect_single_row

# Each pool produces thousands of sequences, of which only about one is underfilled.
PIECES_PER_POOL = 32_768
TOKEN_DTYPE = np.dtype("<u4")
_CHUNK_SCHEMA = "id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "id long, piece int, sequence_id long, offset long"


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence limits on ``tokens``, ``documents`` and ``attention`` cost.

    Unset limits are derived from ``tokens``. ``rule`` selects among the sequences where a chunk
    fits under all three limits: 'residual_norm' picks the one with the least capacity left over,
    and 'dot_product' picks the one whose remaining capacity best matches the chunk. ``weights``
    sets the weight of each of the three resources in that score.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "residual_norm"

    def __post_init__(self) -> None:
        if not 1 <= self.tokens < 1 << 28 or self.capacity.min() < 1:
            raise SettingsError("limits must be positive, and tokens below 2^28")
        if (
            self.rule not in SCORING_RULES
            or len(self.weights) != 3
            or min(self.weights) < 0
        ):
            raise SettingsError(
                f"give one of the rules {list(SCORING_RULES)} and three weights from 0 up"
            )

    @property
    def capacity(self) -> np.ndarray:
        configured = (self.tokens, self.documents, self.attention)
        defaults = (self.tokens, self.tokens, self.tokens**2)
        return np.array(
            [
                default if limit is None else limit
                for limit, default in zip(configured, defaults)
            ]
        )

    @property
    def longest_piece(self) -> int:
        """The maximum chunk length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.capacity[2]))


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per training sequence: ``sequence_id``, ``length``, ``ids`` and ``pieces``.

    ``ids`` holds unpadded token ids as little-endian uint32. ``pieces`` lists each chunk's position
    and source, for building attention masks. See :func:`cut_into_pieces` for edge cases.
    """
    chunks = cut_into_pieces(
        docs, tokenizer, end_id, limits.longest_piece, id_column, text_column
    )
    chunk_struct = f"struct(struct(offset, length, {quote_identifier(id_column)}, piece, start) AS origin, ids)"
    aggregations = {
        "length": "sum(length)",
        "parts": f"sort_array(collect_list({chunk_struct}))",
    }
    sequences = place_pieces(chunks, limits, id_column).groupBy("sequence_id")
    return sequences.agg(*columns(aggregations)).selectExpr(
        "sequence_id",
        "length",
        "aggregate(parts.ids, X'', (so_far, ids) -> so_far || ids) AS ids",
        "parts.origin AS pieces",
    )


def cut_into_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    longest: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of up to ``longest`` tokens.

    Returns the id, ``piece`` (0-based chunk index), ``start``, ``length`` and ``ids`` as bytes.
    Only a document's first chunk can be shorter than ``longest``.

    Texts are neither truncated nor deduplicated. A null or empty text yields one chunk containing
    only ``end_id``. Rows with a null id are dropped, ids are deduplicated, and other columns are
    ignored. Empty input produces no chunks.
    """
    if longest < 1 or not 0 <= end_id < 1 << 32:
        raise SettingsError(
            "pieces need a positive length, and end_id must fit 32 bits"
        )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(vars(tokenizer))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in slice_batches_by_bytes(batches, "text"):
            encode = encode or Tokenizer(**tokenizer_broadcast.value).batch_encoder()
            yield _split_into_chunks(
                batch["id"], *encode(batch["text"]), end_id, longest
            )

    texts = texts_by_id(docs, id_column, text_column)
    texts = texts.selectExpr("id", "binary(make_valid_utf8(text)) AS text")
    return texts.mapInArrow(tokenize_and_split, _CHUNK_SCHEMA).withColumnRenamed(
        "id", id_column
    )


def place_pieces(
    chunks: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    id_column: str = "doc_id",
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Chunks are keyed by id and ``piece`` and must have a ``length``. They are packed by descending
    length, then ascending id, so results are deterministic. Existing ``sequence_id`` and ``offset``
    columns are replaced and all others are preserved. Empty input gives an empty result. Raises
    ``InputError`` if a chunk has a null id, ``piece`` or ``length``, or cannot fit in any sequence.
    """
    wrapped = chunks.selectExpr(
        f"bigint({quote_identifier(id_column)}) AS id",
        "int(piece)",
        "bigint(length)",
        "struct(*) AS row",
    )
    with workspace(chunks.sparkSession) as materialize:
        wrapped = materialize(wrapped)
        is_valid = f"{all_not_null(['id', 'piece'])} AND length BETWEEN 1 AND {limits.longest_piece}"
        total_count, valid_count = collect_single_row(
            wrapped.selectExpr("count(*)", f"count_if({is_valid})")
        )
        if valid_count < total_count:
            raise InputError(
                f"{total_count - valid_count} pieces have no name or no length that fits"
            )
        num_pools = max(1, math.ceil(total_count / PIECES_PER_POOL))
        pool_id = expr(f"int(pmod(xxhash64(id, piece), {num_pools})) AS pool")
        partitioned = wrapped.select("id", "piece", "length", pool_id).repartitionById(
            num_pools, "pool"
        )
        placements = partitioned.groupBy("pool").applyInArrow(
            lambda pool: _pack_chunks(pool, limits), _PLACEMENT_SCHEMA
        )
        passthrough = (
            f"row.{name}"
            for name in passthrough_columns(chunks, ["sequence_id", "offset"])
        )
        joined = wrapped.join(placements.hint("merge"), ["id", "piece"])
        return stored(joined.selectExpr(*passthrough, "sequence_id", "offset"))


def _split_into_chunks(
    doc_ids: pa.Array,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    end_id: int,
    longest: int,
) -> pa.RecordBatch:
    terminated_ids = np.insert(
        ids.astype(TOKEN_DTYPE, copy=False), doc_offsets[1:], end_id
    )
    doc_lengths = np.diff(doc_offsets) + 1
    chunk_counts = -(-doc_lengths // longest)
    doc_indices = counts_to_parent_indices(chunk_counts)
    chunk_indices = ranges(0, chunk_counts)
    ends = (
        doc_lengths[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * longest
    )
    lengths = np.minimum(ends, longest)
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": binary_column(terminated_ids, counts_to_offsets(lengths)),
        }
    )


def _pack_chunks(pool: pa.Table, limits: SequenceLimits) -> pa.Table:
    pool = pool.sort_by(
        [("length", "descending"), ("id", "ascending"), ("piece", "ascending")]
    )
    lengths = pool["length"].to_numpy()
    demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    bins, offsets = best_fit_pack(
        demands, limits.capacity, np.array(limits.weights), SCORING_RULES[limits.rule]
    )
    sequence_ids = pool["pool"][0].as_py() << 32 | bins
    return pa.table(
        {
            "id": pool["id"],
            "piece": pool["piece"],
            "sequence_id": sequence_ids,
            "offset": offsets,
        }
    )
