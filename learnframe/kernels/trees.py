"""Histogram-based decision trees, grown one level per pass over the data.

Every row has a weight H and one or more statistics G. The gain of a split is the increase in
sum(G^2)/(H + penalty), and a leaf outputs G/(H + penalty). This is variance reduction for a numeric
target, Gini gain for one-hot labels, and the second-order rule of Chen and Guestrin (KDD 2016) for
gradients.

A tree is a list of nodes, with parents before children. A split node stores its ``field``, a
``threshold`` or the category ``codes`` that go left, whether missing values go left, and the index
of its ``left`` child; the right child is at the next index. Codes unseen at a node are routed like
missing values. Training bins each value once into a slot of its field and then evaluates splits on
the slots, using the node's ``last_slot`` as the threshold.

With a high-cardinality categorical field, a summary is a dict rather than an array of dense
histograms. It maps each partition of the pass's nodes to their sparse histograms (see
``kernels.filled_slots``) or, after ``concluded``, to their ``Splits``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from copy import copy
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np

from learnframe.kernels import filled_slots
from learnframe.kernels.base import Features, Learner, Parameters, Shard, State, softmax
from learnframe.kernels.columns import FeatureColumns

Tree = list[dict]
# Maps the index of a growing tree to its statistics H, G1, G2, ..., with one column per data row.
RowSums = Callable[[int], np.ndarray]
# Gains below this fraction of a node's score are treated as floating-point noise.
_EPSILON = 1e-10
# A level whose histograms would exceed this many cells is grown over several passes.
HISTOGRAM_CELLS = 2_000_000
WIDE_CODES = 1024
PARTS_PER_PASS = 8

# The best split condition and its left child's sums, or None if no split has a positive gain.
Split = tuple[dict, np.ndarray] | None
# Maps each non-empty node's position in the pass to its sums and best split.
Splits = dict[int, tuple[np.ndarray, Split]]


def by_value(node: dict, values: np.ndarray) -> np.ndarray:
    """Return a mask of the raw feature values that go to the left child."""
    left = (
        _among(values, node["codes"])
        if "codes" in node
        else values <= node["threshold"]
    )
    return left | np.isnan(values) if node["missing_left"] else left


def by_slot(node: dict, slots: np.ndarray) -> np.ndarray:
    """Return a mask of the binned feature values that go to the left child."""
    left = (
        _among(slots - 1.0, node["codes"])
        if "codes" in node
        else slots <= node["last_slot"]
    )
    return left | (slots == 0) if node["missing_left"] else left & (slots > 0)


def leaves(
    tree: Tree, matrix: FeatureColumns | np.ndarray, goes_left: Callable = by_value
) -> np.ndarray:
    """Return the leaf index for each row."""
    leaf_indices = np.empty(len(matrix), dtype=np.intp)
    rows_by_node = {0: np.arange(len(matrix))}
    for node_idx, node in enumerate(tree):
        rows = rows_by_node.pop(node_idx)
        if "field" in node:
            left = goes_left(node, matrix[:, node["field"]].take(rows))
            rows_by_node |= {
                node["left"]: rows.compress(left),
                node["left"] + 1: rows.compress(~left),
            }
        else:
            leaf_indices[rows] = node_idx
    return leaf_indices


def outputs(
    tree: Tree, matrix: FeatureColumns, goes_left: Callable = by_value
) -> np.ndarray:
    return np.array([node["output"] for node in tree])[leaves(tree, matrix, goes_left)]


@dataclass(frozen=True)
class TreeLearner(Learner):
    """A single decision tree. The first pass computes bin edges; each later pass grows a level.

    ``state.waiting`` queues the nodes to split as (tree index, node index, depth) tuples.
    """

    max_depth: int
    bins: int
    min_leaf_weight: float
    annotates_after = 1
    spells_out_vectors = False
    ignores_unseen_values = True

    def start(self, profile: Parameters) -> State:
        return State(scaling=profile["scaling"], cuts=None, grown=[], parameters=None)

    def summarize(self, state: State, shard: Shard) -> np.ndarray | dict:
        if state.cuts is None:
            # Shards are random samples of their group, so averaged quantiles make good bin edges.
            non_missing, cuts = FeatureColumns.of(self.layout, shard.x).quantiles(
                self.bins
            )
            return np.hstack([non_missing, non_missing * cuts])
        self.annotate(state, shard)
        slots = FeatureColumns(**shard.slots)
        row_sums = self._row_sums(state, shard)
        trees, nodes, _ = np.transpose(state.waiting[: self._nodes_per_pass(state)])
        if self._is_wide:
            return _sparse_histograms_per_part(
                state, slots.scalars, trees, nodes, row_sums
            )
        histograms = np.zeros((len(nodes), state.starts[-1], self._sums_per_row))
        for tree_idx in np.unique(trees):
            tree = state.growing[tree_idx]
            selected = np.flatnonzero(trees == tree_idx)
            position_by_node = np.full(len(tree), -1)
            position_by_node[nodes[selected]] = np.arange(len(selected))
            positions = position_by_node[leaves(tree, slots, by_slot)]
            tree_histograms = _build_histograms(
                slots, state.starts, positions, len(selected), row_sums(tree_idx)
            )
            histograms[selected] = tree_histograms.transpose(1, 2, 0)
        return histograms

    def added(self, summaries: Iterable[np.ndarray | dict]) -> np.ndarray | dict:
        """Accumulate histograms into a copy of the first, releasing each before reading the next."""
        summaries = iter(summaries)
        total = copy(next(summaries))
        for other in summaries:
            if isinstance(total, dict):
                common_keys = total.keys() & other.keys()
                total |= other | {
                    k: filled_slots.appended(total[k], other[k]) for k in common_keys
                }
            else:
                total += other
            del other
        return total

    def divided(
        self, summary: np.ndarray | dict
    ) -> Iterator[tuple[int, np.ndarray | dict]]:
        if not isinstance(summary, dict):
            return super().divided(summary)
        return (
            (part, {part: [filled_slots.merged(runs)]})
            for part, runs in summary.items()
        )

    def concluded(self, state: State, total: np.ndarray | dict) -> np.ndarray | dict:
        if not isinstance(total, dict):
            return total
        return {
            part: (
                value
                if isinstance(value, dict)
                else self._splits(state, *filled_slots.merged(value))
            )
            for part, value in total.items()
        }

    def annotate(self, state: State, shard: Shard) -> None:
        """Replace the shard's raw feature values with their slot indices."""
        if not hasattr(shard, "slots"):
            shard.slots = vars(
                FeatureColumns.of(self.layout, shard.x).in_slots(state.cuts)
            )
            del shard.x

    def advance(self, state: State, total: np.ndarray | dict) -> None:
        self._grow(state, total)
        if self._is_wide:
            pass_nodes = state.waiting[: self._nodes_per_pass(state)]
            state.tried = np.array(
                [np.flatnonzero(self._eligible_fields(state)) for _ in pass_nodes]
            )

    def _grow(self, state: State, total: np.ndarray | dict) -> None:
        if state.cuts is None:
            self._place_cuts(state, total[:, 1:] / np.maximum(total[:, :1], 1))
        else:
            self._split_nodes(state, total)
            if state.waiting:
                return
            state.grown += state.growing
        num_trees = self._trees_to_plant(state)
        state.growing = [[{}] for _ in range(num_trees)]
        state.waiting = [(tree_idx, 0, 0) for tree_idx in range(num_trees)]
        if not num_trees:
            state.parameters = {"trees": state.grown, "scaling": state.scaling}

    def predict(self, parameters: Parameters, x: Features) -> np.ndarray:
        """Return each row's leaf outputs, followed by the leaf index."""
        (tree,) = parameters["trees"]
        node_outputs = np.array(
            [[*node["output"], node_idx] for node_idx, node in enumerate(tree)]
        )
        return node_outputs[leaves(tree, FeatureColumns.of(self.layout, x))]

    @property
    def _sums_per_row(self) -> int:
        return 1 + (self.labels or 1)

    @property
    def _is_wide(self) -> bool:
        """Whether to use sparse histograms, built only for the fields presampled in ``state.tried``."""
        return not self.layout.vector_sizes and max(self.layout.codes) > WIDE_CODES

    def _nodes_per_pass(self, state: State) -> int:
        """Return how many nodes fit in one pass.

        A high-cardinality field's non-empty slots scale with the row count, not the node count.
        """
        slot_counts = np.diff(state.starts)
        if self._is_wide:
            slot_counts = np.where(
                np.greater(self.layout.codes, WIDE_CODES), self.bins, slot_counts
            )
        return max(1, HISTOGRAM_CELLS // (slot_counts.sum() * self._sums_per_row))

    def _trees_to_plant(self, state: State) -> int:
        return 0 if state.grown else 1

    def _row_sums(self, state: State, shard: Shard) -> RowSums:
        targets = (
            self.one_hot(shard.y).T
            if self.labels
            else shard.y - state.scaling["class_mean"]
        )
        stats = np.vstack([np.ones(len(shard.y)), targets])
        return lambda _: stats

    def _leaf(self, state: State, sums: np.ndarray) -> dict:
        output = sums[1:] / (sums[0] or 1)
        if not self.labels:
            output = np.clip(
                output + state.scaling["class_mean"], *state.scaling["class_range"]
            )
        return {"weight": float(sums[0]), "output": output.tolist()}

    def _score(self, sums: np.ndarray) -> np.ndarray:
        return (sums[..., 1:] ** 2).sum(axis=-1) / np.maximum(sums[..., 0], 1e-300)

    def _eligible_fields(self, state: State) -> np.ndarray:
        return np.ones(self.layout.width, dtype=bool)

    def _place_cuts(self, state: State, quantiles: np.ndarray) -> None:
        """Set the bin edges and ``starts``, the offset of each field's slots in a flat histogram."""
        state.cuts = [np.unique(field_quantiles) for field_quantiles in quantiles]
        for field in self.layout.nominal_columns:
            state.cuts[field] = np.arange(self.layout.codes[field] - 1)
        state.starts = np.cumsum([0, *(len(cuts) + 2 for cuts in state.cuts)])

    def _split_nodes(self, state: State, total: np.ndarray | dict) -> None:
        num_nodes = self._nodes_per_pass(state)
        pass_nodes, state.waiting = state.waiting[:num_nodes], state.waiting[num_nodes:]
        if not self._is_wide:
            for node_key, histogram in zip(pass_nodes, total):
                self._split_node(state, *node_key, histogram)
            return
        splits = reduce(dict.__or__, self.concluded(state, total).values())
        empty_split = np.zeros(self._sums_per_row), None
        for position, node_key in enumerate(pass_nodes):
            state.waiting += self._children(
                state, *node_key, *splits.get(position, empty_split)
            )

    def _split_node(
        self,
        state: State,
        number: int,
        node_idx: int,
        depth: int,
        histogram: np.ndarray,
    ) -> None:
        node_sums = histogram[: state.starts[1]].sum(axis=0)
        slot_ids = np.flatnonzero(
            self._eligible_fields(state).repeat(np.diff(state.starts))
        )
        split = self._best_split(state, slot_ids, histogram[slot_ids], node_sums)
        if children := self._children(state, number, node_idx, depth, node_sums, split):
            self._await(state, children, histogram)

    def _splits(self, state: State, cells: np.ndarray, sums: np.ndarray) -> Splits:
        positions, slots = np.divmod(cells, state.starts[-1])
        splits = {}
        for position in np.unique(positions).tolist():
            node_slice = slice(*positions.searchsorted([position, position + 1]))
            slot_ids = slots[node_slice]
            histogram = np.ascontiguousarray(sums[:, node_slice].T)
            node_sums = histogram[
                slot_ids < state.starts[state.tried[position, 0] + 1]
            ].sum(axis=0)
            splits[position] = node_sums, self._best_split(
                state, slot_ids, histogram, node_sums
            )
        return splits

    def _children(
        self,
        state: State,
        number: int,
        node_idx: int,
        depth: int,
        node_sums: np.ndarray,
        found: Split,
    ) -> list[tuple]:
        """Record a node's output and split, and return its children if they can be split further."""
        tree = state.growing[number]
        tree[node_idx].update(self._leaf(state, node_sums))
        if not found:
            return []
        condition, left_sums = found
        tree[node_idx].update(condition, left=len(tree))
        children = [(number, len(tree) + side, depth + 1) for side in (0, 1)]
        tree += [self._leaf(state, left_sums), self._leaf(state, node_sums - left_sums)]
        return children if depth + 1 < self.max_depth else []

    def _await(
        self, state: State, children: list[tuple], histogram: np.ndarray
    ) -> None:
        state.waiting += children

    def _best_split(
        self,
        state: State,
        named: np.ndarray,
        histogram: np.ndarray,
        node_sums: np.ndarray,
    ) -> Split:
        """Find the best split over the slot IDs in ``named``, trying missing values on both sides."""
        indices, fields = self._filled_lines(
            state, named, histogram, 1 + np.abs(node_sums[1:]).argmax()
        )
        slots, sums = named[indices], histogram[indices]
        missing_idx = named.searchsorted(state.starts[fields])
        missing = np.where(
            (named[missing_idx] == state.starts[fields])[:, None],
            histogram[missing_idx],
            0,
        )
        cumulative = sums.cumsum(axis=0)
        field_starts = fields.searchsorted(fields)
        prefix_sums = cumulative - (cumulative - sums)[field_starts]
        left = np.stack([prefix_sums, prefix_sums + missing])
        right = node_sums - left
        is_valid = np.minimum(left[..., 0], right[..., 0]) >= self.min_leaf_weight
        scores = np.where(is_valid, self._score(left) + self._score(right), 0)
        if scores.max(initial=0) <= self._score(node_sums) * (1 + _EPSILON):
            return None

        best = missing_left, split_idx = np.unravel_index(scores.argmax(), scores.shape)
        field = int(fields[split_idx])
        if not missing[split_idx, 0]:
            missing_left = left[best][0] >= right[best][0]
        bins = slots - state.starts[field] - 1
        if field not in self.layout.nominal_columns:
            threshold = float(
                np.append(state.cuts[field], np.finfo(float).max)[bins[split_idx]]
            )
            condition = {"threshold": threshold, "last_slot": int(bins[split_idx]) + 1}
            return {
                "field": field,
                "missing_left": bool(missing_left),
                **condition,
            }, left[best]
        left_codes = bins[
            (fields == field) & ((np.arange(len(bins)) > split_idx) == missing_left)
        ]
        codes = (
            np.sort(left_codes).astype(np.int32)
            if self._is_wide
            else sorted(left_codes.tolist())
        )
        condition = {"field": field, "missing_left": False, "codes": codes}
        return condition, (right if missing_left else left)[best]

    def _filled_lines(
        self, state: State, named: np.ndarray, histogram: np.ndarray, output: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and fields of the non-empty histogram slots, excluding missing values.

        Numeric bins keep their order. A categorical field's codes are sorted by mean output.
        """
        indices = np.flatnonzero(histogram[:, 0] > 0)
        fields = state.starts.searchsorted(named[indices], "right") - 1
        non_missing = named[indices] != state.starts[fields]
        indices = indices[non_missing]
        fields = fields[non_missing]
        for field in self.layout.nominal_columns:
            field_indices = indices[slice(*fields.searchsorted([field, field + 1]))]
            means = histogram[field_indices, output] / histogram[field_indices, 0]
            field_indices[:] = field_indices[np.argsort(means, kind="stable")]
        return indices, fields


@dataclass(frozen=True)
class ForestLearner(TreeLearner):
    """A random forest grown in parallel, with Poisson bootstrapping and per-node feature sampling."""

    trees: int
    field_share: float
    seed: int

    def start(self, profile: Parameters) -> State:
        state = super().start(profile)
        state.chance = np.random.default_rng(self.seed)
        return state

    def _trees_to_plant(self, state: State) -> int:
        return 0 if state.grown else self.trees

    def _row_sums(self, state: State, shard: Shard) -> RowSums:
        sums = super()._row_sums(state, shard)(0)

        def bootstrap_sums(number: int) -> np.ndarray:
            rng = np.random.default_rng([self.seed, shard.number, number])
            return sums * rng.poisson(size=len(shard.y))

        return bootstrap_sums

    def _eligible_fields(self, state: State) -> np.ndarray:
        return (
            state.chance.permutation(self.layout.width)
            < self.field_share * self.layout.width
        )

    def predict(self, parameters: Parameters, x: Features) -> np.ndarray:
        """Average the trees, skipping those with an empty bootstrap sample (possible in tiny groups)."""
        voting_trees = [
            tree for tree in parameters["trees"] if tree[0]["weight"]
        ] or parameters["trees"]
        matrix = FeatureColumns.of(self.layout, x)
        return sum(outputs(tree, matrix) for tree in voting_trees) / len(voting_trees)


@dataclass(frozen=True)
class BoostingLearner(TreeLearner):
    """Gradient boosting on log loss (one tree per label, grown in parallel) or half squared error.

    Uses histogram subtraction: only the smaller child's histogram is built, and its sibling's is
    derived from the parent's. Parent histograms are cached in ``state.parents`` as long as they fit
    within ``HISTOGRAM_CELLS``.
    """

    stages: int
    rate: float
    penalty: float
    second_order: bool

    def start(self, profile: Parameters) -> State:
        state = super().start(profile)
        if previous := profile.get("previous"):
            state.grown = previous["trees"]
            state.scaling = previous["scaling"]
            for node in chain.from_iterable(state.grown):
                if "codes" in node and self._is_wide:
                    node["codes"] = np.array(node["codes"], np.int32)
        state.wanted = len(state.grown) + self.stages * self._per_stage
        state.parents = {}
        return state

    @property
    def annotates_every(self) -> int:
        return self.max_depth

    def for_shards(self, state: State) -> State:
        return State(**vars(state) | {"parents": None})

    def annotate(self, state: State, shard: Shard) -> None:
        """Bin the features and cache each row's margins, so each finished tree is applied only once."""
        if hasattr(shard, "margins"):
            slots = FeatureColumns(**shard.slots)
            self._add_trees(shard.margins, state.grown[shard.applied :], slots, by_slot)
        else:
            shard.margins = self._margins(state.grown, state.scaling, shard.x)
        shard.applied = len(state.grown)
        super().annotate(state, shard)

    def predict(self, parameters: Parameters, x: Features) -> np.ndarray:
        margins = self._margins(parameters["trees"], parameters["scaling"], x)
        return softmax(margins) if self.labels else margins

    @property
    def _per_stage(self) -> int:
        return self.labels or 1

    @property
    def _sums_per_row(self) -> int:
        return 2

    def _await(
        self, state: State, children: list[tuple], histogram: np.ndarray
    ) -> None:
        if (len(state.parents) + 1) * histogram.size <= HISTOGRAM_CELLS:
            children.sort(key=lambda child: state.growing[child[0]][child[1]]["weight"])
            state.parents[children[0]] = children.pop(), histogram
        state.waiting += children

    def _split_node(
        self,
        state: State,
        number: int,
        node_idx: int,
        depth: int,
        histogram: np.ndarray,
    ) -> None:
        sibling, parent_hist = state.parents.pop(
            (number, node_idx, depth), (None, None)
        )
        super()._split_node(state, number, node_idx, depth, histogram)
        if sibling:
            sibling_hist = parent_hist - histogram
            super()._split_node(
                state,
                *sibling,
                sibling_hist * (sibling_hist[:, :1] > _EPSILON * parent_hist[:, :1]),
            )

    def _margins(
        self, trees: list[Tree], scaling: Parameters, x: Features
    ) -> np.ndarray:
        base_margin = 0.0 if self.labels else scaling["class_mean"]
        margins = np.full((len(x), self._per_stage), base_margin, order="F")
        self._add_trees(margins, trees, FeatureColumns.of(self.layout, x), by_value)
        return margins

    def _add_trees(
        self,
        margins: np.ndarray,
        trees: list[Tree],
        matrix: FeatureColumns,
        goes_left: Callable,
    ) -> None:
        for tree_idx, tree in enumerate(trees):
            margins[:, tree_idx % self._per_stage] += outputs(tree, matrix, goes_left)[
                :, 0
            ]

    def _trees_to_plant(self, state: State) -> int:
        return self._per_stage if len(state.grown) < state.wanted else 0

    def _row_sums(self, state: State, shard: Shard) -> RowSums:
        if not self.labels:
            return lambda _: np.vstack(
                [np.ones(len(shard.y)), shard.y - shard.margins[:, 0]]
            )
        probs = softmax(shard.margins)
        # In first-order mode, the Hessian's upper bound of 1/4 sets the step size.
        hessians = (
            probs * (1 - probs) if self.second_order else np.full_like(probs, 0.25)
        )
        return lambda k: np.vstack([hessians[:, k], (shard.y == k) - probs[:, k]])

    def _leaf(self, state: State, sums: np.ndarray) -> dict:
        step = self.rate * sums[1] / ((sums[0] + self.penalty) or 1)
        return {"weight": float(sums[0]), "output": [float(step)]}

    def _score(self, sums: np.ndarray) -> np.ndarray:
        return sums[..., 1] ** 2 / np.maximum(sums[..., 0] + self.penalty, 1e-300)


def _among(values: np.ndarray, codes: list[int] | np.ndarray) -> np.ndarray:
    """Return a mask of the values that are in ``codes``.

    An array of codes must be sorted. It is binary-searched, so small batches avoid a full scan.
    """
    if isinstance(codes, list) or not len(codes):
        return np.isin(values, codes)
    keys = np.fmax(values, -1).astype(codes.dtype)
    return codes.take(codes.searchsorted(keys), mode="clip") == keys


def _sparse_histograms_per_part(
    state: State,
    slots: np.ndarray,
    trees: np.ndarray,
    nodes: np.ndarray,
    row_sums: RowSums,
) -> dict[int, list[filled_slots.Run]]:
    """Build sparse histograms for each partition of the pass's nodes.

    Slots are aggregated under shard-local IDs, whose count is bounded by the number of values.
    """
    slot_ids, local_ids = np.unique(
        (slots + state.starts[:-1]).ravel(), return_inverse=True
    )
    nodes_per_part = -(-len(nodes) // PARTS_PER_PASS)
    parts = {}
    for tree_idx in np.unique(trees):
        tree = state.growing[tree_idx]
        selected = np.flatnonzero(trees == tree_idx)
        sums = row_sums(tree_idx)
        rows = np.flatnonzero(sums.any(axis=0))
        position_by_node = np.full(len(tree), -1)
        position_by_node[nodes[selected]] = np.arange(len(selected))
        positions = position_by_node[
            leaves(tree, slots.T.take(rows, axis=1).T, by_slot)
        ]
        rows = rows[positions >= 0]
        positions = positions[positions >= 0]
        fields = state.tried[selected].take(positions, axis=0)
        cells = local_ids.take(fields + rows[:, None] * slots.shape[1]) + positions[
            :, None
        ] * len(slot_ids)
        cells, sums = filled_slots.counted(
            cells, len(selected) * len(slot_ids), sums.take(rows, axis=1)
        )
        positions = selected[cells // len(slot_ids)]
        cells = positions * state.starts[-1] + slot_ids[cells % len(slot_ids)]
        for part in np.unique(selected // nodes_per_part).tolist():
            part_slice = slice(
                *positions.searchsorted(
                    [part * nodes_per_part, (part + 1) * nodes_per_part]
                )
            )
            parts.setdefault(part, []).append((cells[part_slice], sums[:, part_slice]))
    return parts


def _build_histograms(
    slots: FeatureColumns,
    starts: np.ndarray,
    positions: np.ndarray,
    nodes: int,
    row_sums: np.ndarray,
) -> np.ndarray:
    """Return sums indexed by (statistic, node, slot), skipping rows with a negative node position.

    For vector fields, only stored entries are read; a node's remaining rows go in the blank slots.
    """
    histograms = np.zeros((len(row_sums), nodes, starts[-1]))
    rows = np.flatnonzero(positions >= 0)
    active_positions = positions[rows]
    active_sums = row_sums[:, rows]
    for column, start, end in zip(slots.scalars.T, starts, starts[1:]):
        cells = active_positions * (end - start) + column[rows]
        for hist, sums in zip(histograms, active_sums):
            hist[:, start:end] = np.bincount(
                cells, sums, nodes * (end - start)
            ).reshape(nodes, -1)
    if len(vector_starts := starts[slots.scalars.shape[1] : -1]):
        entries = np.flatnonzero(positions[slots.rows] >= 0)
        rows = slots.rows[entries]
        cells = (
            positions[rows] * starts[-1]
            + starts[slots.fields[entries]]
            + slots.values[entries]
        )
        for hist, sums, active in zip(histograms, row_sums, active_sums):
            hist += np.bincount(cells, sums[rows], hist.size).reshape(hist.shape)
            remainder = np.bincount(active_positions, active, nodes)[
                :, None
            ] - np.add.reduceat(hist, vector_starts, 1)
            hist[:, vector_starts + slots.blanks[-len(vector_starts) :]] += remainder
    return histograms
