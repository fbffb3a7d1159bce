"""Hoeffding tree (Domingos and Hulten, KDD 2000) that evaluates leaf splits after each block.

Nodes use the ``kernels.trees`` format. Each node also stores the label ``counts`` of all rows known
to reach it, and the portion of those counts ``inherited`` from its parent's histogram. The state's
``memory`` holds one histogram per leaf and field, covering the rows seen since the leaf was created.
All statistics are counts, so the tree does not depend on how rows are partitioned across tasks and
inputs. Split nodes record the statistics behind the split in ``evidence``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from learnframe.kernels.base import Features, Parameters, State
from learnframe.kernels.blocks import BlockLearner
from learnframe.kernels.histograms import (
    COUNTS,
    KEY,
    OWNER,
    between,
    compact_histogram,
    to_sortable_keys,
    runs,
)
from learnframe.kernels.trees import Tree, leaves

# Per-node label counts and the histogram table.
Summary = tuple[np.ndarray, np.ndarray]
# Information gains below this many bits are treated as rounding error.
_EPSILON = 1e-12
# Leaves per batch. Merging and evaluating histograms needs many times their size in memory.
LEAVES_AT_ONCE = 16


class _SplitCandidates(NamedTuple):
    """One candidate split after each bin in ``table``, with its ``left`` label counts and gain."""

    table: np.ndarray
    left: np.ndarray
    missing_left: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class HoeffdingLearner(BlockLearner):
    labels: int
    error: float
    tie: float
    bins: int
    max_leaves: int
    min_branch_share: float

    def start(self) -> Parameters:
        return {"trees": [[_leaf(np.zeros(self.labels, np.int64))]]}

    def summarize(self, parameters: Parameters, x: Features, y: np.ndarray) -> Summary:
        (tree,) = parameters["trees"]
        leaf_ids = leaves(tree, x.scalars)
        one_hot = (y[:, None] == np.arange(self.labels)).astype(int)
        counts = np.zeros((len(tree), self.labels), np.int64)
        np.add.at(counts, leaf_ids, one_hot)
        if not self._has_room(tree):
            # Histograms are only needed for splitting, so a full tree just updates its leaf counts.
            return counts, np.zeros((0, COUNTS.start + self.labels), np.int64)
        tables = []
        for field, values in enumerate(x.scalars.T):
            not_null = ~np.isnan(values)
            keys = (
                values[not_null].astype(int)
                if self.layout.codes[field]
                else to_sortable_keys(values[not_null])
            )
            histogram_ids = leaf_ids[not_null] * self.layout.width + field
            tables.append(
                self._compacted(
                    np.column_stack([histogram_ids, 0 * keys, keys, one_hot[not_null]])
                )
            )
        return counts, np.vstack(tables)

    def merged(self, earlier: Summary, later: Summary) -> Summary:
        return earlier[0] + later[0], self._added(earlier[1], later[1])

    def absorb(self, state: State, summary: Summary, ends_block: bool) -> None:
        (tree,), (counts, new_table) = state.parameters["trees"], summary
        for node_id in np.flatnonzero(counts.any(axis=1)):
            tree[node_id] |= _build_node_stats(
                tree[node_id]["counts"] + counts[node_id]
            )
        stored_table = np.frombuffer(state.memory, "<i8").reshape(
            -1, new_table.shape[1]
        )
        table = self._added(stored_table, new_table)
        if ends_block and len(table):
            self._split_leaves(tree, table)
        can_split = [self._has_room(tree) and "field" not in node for node in tree]
        keep_mask = np.array(can_split)[table[:, OWNER] // self.layout.width]
        state.memory = table[keep_mask].astype("<i8").tobytes()

    def predict(self, parameters: Parameters, x: Features) -> np.ndarray:
        """Return each row's label probabilities, followed by its leaf ID and leaf label counts."""
        (tree,) = parameters["trees"]
        node_outputs = [
            [*node["output"], node_id, *node["counts"]]
            for node_id, node in enumerate(tree)
        ]
        return np.array(node_outputs)[leaves(tree, x.scalars)]

    def bound(self, rows: np.ndarray) -> np.ndarray:
        """Return the Hoeffding bound on the gain for ``rows`` samples at confidence 1 - ``error``."""
        return math.log2(self.labels) * np.sqrt(
            -math.log(self.error) / (2 * np.maximum(rows, 1))
        )

    def _has_room(self, tree: Tree) -> bool:
        return len(tree) // 2 + 1 < self.max_leaves

    def _is_nominal(self, table: np.ndarray) -> np.ndarray:
        return np.array(self.layout.codes, bool)[table[:, OWNER] % self.layout.width]

    def _compacted(self, table: np.ndarray) -> np.ndarray:
        return compact_histogram(table, self.bins, ~self._is_nominal(table))

    def _added(self, earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        batches = self._by_leaves(np.vstack([earlier, later]))
        return np.vstack([self._compacted(batch) for batch in batches])

    def _by_leaves(self, table: np.ndarray) -> Iterator[np.ndarray]:
        """Yield histogram rows in batches of up to ``LEAVES_AT_ONCE`` leaves, lowest IDs first."""
        batch_ids = table[:, OWNER] // (LEAVES_AT_ONCE * self.layout.width)
        order = np.argsort(batch_ids, kind="stable")
        for row_indices in np.split(order, runs(batch_ids[order])[0][1:]):
            yield table[row_indices]

    def _split_leaves(self, tree: Tree, table: np.ndarray) -> None:
        """Split each leaf whose best field beats the runner-up by the Hoeffding bound, or ties."""
        seen = np.array(
            [np.subtract(node["counts"], node["inherited"]) for node in tree]
        )
        batch_candidates = (self._cuts(batch, seen) for batch in self._by_leaves(table))
        cuts = _SplitCandidates(*map(np.concatenate, zip(*batch_candidates)))
        starts, histogram_idx = runs(cuts.table[:, OWNER])
        best_bins = np.lexsort((-cuts.gains, histogram_idx))[starts]
        leaf_field_idx = np.divmod(cuts.table[starts, OWNER], self.layout.width)
        # The extra last column represents not splitting, which has zero gain.
        gains = np.zeros((len(tree), self.layout.width + 1))
        split_bins = np.zeros(gains.shape, int)
        gains[leaf_field_idx], split_bins[leaf_field_idx] = (
            cuts.gains[best_bins],
            best_bins,
        )
        second_gain, best_gain = np.sort(gains)[:, -2:].T
        bounds = self.bound(seen.sum(axis=1))
        splittable = np.flatnonzero(
            (best_gain > 0) & ((best_gain - second_gain > bounds) | (bounds < self.tie))
        )
        for node_id in sorted(
            splittable, key=lambda leaf_id: -best_gain[leaf_id] * seen[leaf_id].sum()
        ):
            if self._has_room(tree):
                self._split(
                    tree,
                    node_id,
                    seen[node_id],
                    cuts,
                    split_bins[node_id, gains[node_id].argmax()],
                )
                tree[node_id]["evidence"] = {
                    "split_after": int(seen.sum()),
                    "leaf_rows": int(seen[node_id].sum()),
                    "gain": float(best_gain[node_id]),
                    "next_gain": float(second_gain[node_id]),
                    "bound": float(bounds[node_id]),
                }

    def _cuts(self, table: np.ndarray, seen: np.ndarray) -> _SplitCandidates:
        """Score candidate splits, ordering nominal values by the rate of the leaf's majority label."""
        leaf_counts = seen[table[:, OWNER] // self.layout.width]
        is_nominal = self._is_nominal(table)
        counts = table[:, COUNTS]
        majority_rates = counts[
            np.arange(len(table)), leaf_counts.argmax(axis=1)
        ] / counts.sum(axis=1)
        ranks = np.where(is_nominal, majority_rates, np.arange(len(table)))
        order = np.lexsort((ranks, table[:, OWNER]))
        table = table[order]
        counts = counts[order]
        ranks = ranks[order]
        starts, histogram_idx = runs(table[:, OWNER])
        cumulative = counts.cumsum(axis=0)
        counts_below = cumulative - (cumulative - counts)[starts][histogram_idx]
        missing = leaf_counts - np.add.reduceat(counts, starts)[histogram_idx]

        left = np.stack([counts_below, counts_below + missing])
        num_rows = leaf_counts.sum(axis=1)
        num_left = left.sum(axis=2)
        gains = (
            _bits(leaf_counts) - _bits(left) - _bits(leaf_counts - left)
        ) / num_rows
        is_rank_boundary = (np.diff(ranks, append=-1) != 0) | (
            np.diff(histogram_idx, append=-1) != 0
        )
        is_balanced = (
            np.minimum(num_left, num_rows - num_left) > self.min_branch_share * num_rows
        )
        gains = np.round(gains / _EPSILON) * _EPSILON * (is_balanced & is_rank_boundary)
        # If no missing values were observed, route future ones to the larger branch.
        missing_left = np.where(
            missing.any(axis=1), gains[1] > gains[0], 2 * num_left[0] >= num_rows
        )
        left_counts = counts_below + missing * missing_left[:, None]
        return _SplitCandidates(table, left_counts, missing_left, gains.max(axis=0))

    def _split(
        self,
        tree: Tree,
        node_id: int,
        seen: np.ndarray,
        cuts: _SplitCandidates,
        line: int,
    ) -> None:
        histogram_id = cuts.table[line, OWNER]
        start, end = cuts.table[:, OWNER].searchsorted([histogram_id, histogram_id + 1])
        lower_bins = cuts.table[start : line + 1]
        upper_bins = cuts.table[line + 1 : end]
        child_counts = [cuts.left[line], seen - cuts.left[line]]
        missing_left = cuts.missing_left[line]
        field = int(histogram_id % self.layout.width)
        if not self.layout.codes[field]:
            threshold = (
                between(lower_bins[-1], upper_bins[0])
                if len(upper_bins)
                else float(np.finfo(float).max)
            )
            condition = {"threshold": threshold, "missing_left": bool(missing_left)}
        else:
            # List the codes of the branch without missing values, so unseen codes follow missing ones.
            left_bins, child_counts = (
                (upper_bins, child_counts[::-1])
                if missing_left
                else (lower_bins, child_counts)
            )
            condition = {
                "codes": sorted(left_bins[:, KEY].tolist()),
                "missing_left": False,
            }
        tree[node_id] |= {"field": field, **condition, "left": len(tree)}
        tree += map(_leaf, child_counts)


def _leaf(inherited: np.ndarray) -> dict:
    return {"inherited": inherited.tolist()} | _build_node_stats(inherited)


def _build_node_stats(counts: np.ndarray) -> dict:
    probabilities = (counts + 1) / (counts + 1).sum()
    return {
        "counts": counts.tolist(),
        "weight": int(counts.sum()),
        "output": probabilities.tolist(),
    }


def _bits(counts: np.ndarray) -> np.ndarray:
    """Return the label entropy in bits, multiplied by the row count."""
    num_rows = counts.sum(axis=-1, keepdims=True)
    return (counts * np.log2(np.maximum(num_rows, 1) / np.maximum(counts, 1))).sum(
        axis=-1
    )
