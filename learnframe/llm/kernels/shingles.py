"""Word shingling and Jaccard similarity joins between blocks of shingle sets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from learnframe.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    hash_strings,
    mixed,
    counts_to_parent_indices,
    ranges,
)

SHINGLES_PER_MATMUL = 2048


def shingle_sets(
    width: int, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, None]:
    """Return the text index and hash of every distinct ``width``-word shingle in each text."""
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    word_offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(word_offsets)
    # Zero-pad each text's words so that a text shorter than the shingle width still yields one shingle.
    padded_offsets = word_offsets + width * np.arange(len(offsets))
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[ranges(padded_offsets[:-1], word_counts)] = hash_strings(
        data, starts, ends - starts
    )
    rolling_hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA
            + word_hashes[shift : shift + len(rolling_hashes)]
        )

    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    text_indices = counts_to_parent_indices(sizes)
    shingles = mixed(rolling_hashes[ranges(padded_offsets[:-1], sizes)])
    is_distinct = (
        ~pd.Series(shingles + text_indices.view(np.uint64)).duplicated().to_numpy()
    )
    return text_indices[is_distinct], shingles[is_distinct], None


@dataclass(frozen=True)
class ShingleBlock:
    """A block of sets with their shared shingles, ordered rarest first.

    ``owners``, ``shingles`` and ``in_prefix`` have one entry per shingle; the rest have one per set.
    """

    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    matches: np.ndarray
    owners: np.ndarray
    shingles: np.ndarray
    in_prefix: np.ndarray

    @classmethod
    def of(cls, sets: pa.StructArray) -> ShingleBlock:
        field_names = ("id", "size", "copies", "matches", "prefix")
        *fields, prefix_lengths = (sets.field(name).to_numpy() for name in field_names)
        shingle_lists = sets.field("shingles")
        counts = np.diff(shingle_lists.offsets.to_numpy())
        set_indices = counts_to_parent_indices(counts)
        in_prefix = ranges(0, counts) < prefix_lengths[set_indices]
        return cls(*fields, set_indices, shingle_lists.flatten().to_numpy(), in_prefix)


def find_similarity_links(
    left: ShingleBlock, right: ShingleBlock, threshold_pct: int
) -> tuple[np.ndarray, ...]:
    """Return each linked set's id, the smallest id in its local connected component, and its link count.

    A pair is verified only if it passes the size filter and its prefix overlap reaches the lower
    of the two sets' required match counts. Pass the same block twice for a self-join.
    """
    prefix_overlap = _intersection_sizes(left, left.in_prefix, right, right.in_prefix)
    size_sums = np.add.outer(left.sizes, right.sizes)
    min_overlap = -(-threshold_pct * size_sums // (100 + threshold_pct))
    candidates = prefix_overlap >= np.minimum.outer(left.matches, right.matches)
    candidates &= np.minimum.outer(left.sizes, right.sizes) >= min_overlap
    if left is right:
        candidates = np.triu(candidates, 1)
    left_mask = candidates.any(1)[left.owners]
    right_mask = candidates.any(0)[right.owners]
    overlap = _intersection_sizes(left, left_mask, right, right_mask)
    rows, columns = np.nonzero(candidates & (overlap >= min_overlap))

    ids = np.union1d(left.ids, right.ids)
    src = np.searchsorted(ids, left.ids)[rows]
    dst = np.searchsorted(ids, right.ids)[columns]
    link_counts = np.bincount(src, right.copies[columns], len(ids))
    link_counts += np.bincount(dst, left.copies[rows], len(ids))
    is_linked = link_counts > 0
    return (
        ids[is_linked],
        ids[_connected_components(len(ids), src, dst)][is_linked],
        link_counts[is_linked].astype(np.int64),
    )


def _intersection_sizes(
    left: ShingleBlock,
    left_mask: np.ndarray,
    right: ShingleBlock,
    right_mask: np.ndarray,
) -> np.ndarray:
    """Count the shingles each left set shares with each right set, among those the masks select."""
    common = pd.Index(
        np.intersect1d(left.shingles[left_mask], right.shingles[right_mask])
    )
    sides = [
        (len(block.ids), block.owners[mask], common.get_indexer(block.shingles[mask]))
        for block, mask in ((left, left_mask), (right, right_mask))
    ]
    counts = np.zeros((len(left.ids), len(right.ids)))
    for start in range(0, len(common), SHINGLES_PER_MATMUL):
        end = min(start + SHINGLES_PER_MATMUL, len(common))
        indicators = [
            np.zeros((num_sets, end - start), np.float32) for num_sets, _, _ in sides
        ]
        for matrix, (_, rows, columns) in zip(indicators, sides):
            in_batch = (columns >= start) & (columns < end)
            matrix[rows[in_batch], columns[in_batch] - start] = 1
        counts += indicators[0] @ indicators[1].T
    return counts


def _connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        edge_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
