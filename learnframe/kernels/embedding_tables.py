"""Task functions that process a chunk of data with the embedding table rows it references.

Data rows have ``numbers`` (numeric features) and ``tokens`` (one list per field). Embedding table
rows, passed as ``lines``, have a ``token`` and a ``vector``.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from learnframe.kernels.batches import to_list_array
from learnframe.kernels.embeddings import Bags, EmbeddingNet
from learnframe.kernels.wide_softmax import WideSoftmax

# Tasks quantise vectors to integer multiples of this unit so that sums are order-independent.
VECTOR_UNIT = 2.0**-24

TableModel = EmbeddingNet | WideSoftmax


def layer_tokens(net: TableModel) -> list[str]:
    """Return the tokens of the table rows that store the layer weights.

    These cannot collide with field tokens, which start with the field index.
    """
    return [f"layers:{index}" for index in range(net.layer_lines)]


def pack_shard(net: TableModel, rows: pa.Table) -> pa.Table:
    """Pack a chunk into one row: its vocabulary (``tokens``) and a ``shard`` that indexes it."""
    rows = rows.sort_by("shuffled")
    field_tokens = pc.list_flatten(rows["tokens"], recursive=True).unique()
    tokens = pa.concat_arrays(
        [pa.array(layer_tokens(net), field_tokens.type), field_tokens]
    )
    shard = (
        _numbers(net, rows),
        _build_bags(net, rows, tokens),
        rows["truth"].to_numpy(),
    )
    packed = rows.select(["task", "group", "piece"])[:1]
    packed = packed.append_column(
        "tokens", pa.ListArray.from_arrays([0, len(tokens)], tokens)
    )
    return packed.append_column("shard", pa.array([pickle.dumps(shard)]))


def train(
    net: EmbeddingNet, number: int, passes: int, packed: pa.Table, lines: pa.Table
) -> pa.Table:
    """Run pass ``number`` over a shard and return the updated table rows as quantised ``units``."""
    table = net.first_table(len(lines))
    numbers, bags, targets, usage = _unpacked(net, packed, lines, table)
    progress = number / passes, (number + 1) / passes
    net.train(
        table, numbers, bags, targets, progress, [number, packed["piece"][0].as_py()]
    )
    return usage.append_column(
        "units", to_list_array(np.rint(table / VECTOR_UNIT).astype(np.int64))
    )


def slopes(model: WideSoftmax, packed: pa.Table, lines: pa.Table) -> pa.Table:
    """Return a shard's gradient (``slopes``) per table row, with its ``loss`` on the first row."""
    table = np.zeros((len(lines), model.dimensions))
    *shard, usage = _unpacked(model, packed, lines, table)
    loss, gradients = model.gradient(table, *shard)
    with_loss = usage.append_column("loss", [loss * (np.arange(len(table)) == 0)])
    return with_loss.append_column("slopes", to_list_array(gradients))


def apply(net: TableModel, rows: pa.Table, lines: pa.Table) -> pa.Array:
    """Score the rows, ignoring unknown tokens. Return nulls if their group has no table rows."""
    if not len(lines):
        return pa.nulls(len(rows), pa.list_(pa.float64()))
    layer_indices = pc.index_in(lines["token"], pa.array(layer_tokens(net)))
    lines = lines.take(pc.sort_indices(layer_indices))
    bags = _build_bags(net, rows, lines["token"].combine_chunks())
    return to_list_array(net.outputs(_vectors(net, lines), _numbers(net, rows), bags))


def _unpacked(
    net: TableModel, packed: pa.Table, lines: pa.Table, table: np.ndarray
) -> tuple:
    """Deserialise a shard and copy the non-null vectors into ``table`` in place.

    Return the numeric features, bags, targets and a table of usage counts (``uses``) per token.
    """
    numbers, bags, targets = pickle.loads(packed["shard"][0].as_py())
    lines = lines.sort_by("place")
    table[lines["vector"].is_valid().to_numpy()] = _vectors(net, lines)
    counts = np.zeros(len(table), np.int64)
    for _, token_ids in bags:
        counts += np.bincount(token_ids, minlength=len(table))
    return (
        numbers,
        bags,
        targets,
        lines.select(["group", "token"]).append_column("uses", [counts]),
    )


def _vectors(net: TableModel, lines: pa.Table) -> np.ndarray:
    return pc.list_flatten(lines["vector"]).to_numpy().reshape(-1, net.dimensions)


def _numbers(net: TableModel, rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["numbers"]).to_numpy().reshape(len(rows), net.numbers)


def _build_bags(net: TableModel, rows: pa.Table, vocabulary: pa.Array) -> list[Bags]:
    bags = []
    for field in range(net.fields):
        token_lists = pc.list_element(rows["tokens"], field).combine_chunks()
        token_ids = pc.index_in(token_lists.flatten(), vocabulary)
        row_ids = (
            token_lists.value_parent_indices().filter(token_ids.is_valid()).to_numpy()
        )
        bags.append(
            (
                row_ids.searchsorted(np.arange(len(rows) + 1)),
                token_ids.drop_null().to_numpy(),
            )
        )
    return bags
