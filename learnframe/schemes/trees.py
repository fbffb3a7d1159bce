"""Decision trees, random forests and boosted trees for classification and regression."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from learnframe.errors import SettingsError
from learnframe.kernels.base import FeatureLayout, Learner, Parameters
from learnframe.kernels.trees import BoostingLearner, ForestLearner, Tree, TreeLearner
from learnframe.schemes.base import register_scheme
from learnframe.schemes.features import DisplayMetadata
from learnframe.schemes.sharded import (
    ModelFormatter,
    ResumableShardedScheme,
    ShardedScheme,
)


@register_scheme
@dataclass(frozen=True)
class DecisionTree(ShardedScheme):
    """Binary decision tree that learns a default direction for missing values at each split.

    ``DETAIL`` holds the leaf index.
    """

    name = "decision_tree"
    max_depth: int = 5
    bins: int = 64
    min_leaf_rows: int = 2

    def __post_init__(self) -> None:
        self.require_at_least(1, "max_depth", "bins", "min_leaf_rows")

    def learner(self, layout: FeatureLayout, num_labels: int) -> Learner:
        return TreeLearner(
            layout, num_labels, self.max_depth, self.bins, self.min_leaf_rows
        )

    def printer(self) -> ModelFormatter:
        return tree_text


@register_scheme
@dataclass(frozen=True)
class RandomForest(ShardedScheme):
    """Bagged trees that consider a ``field_share`` fraction of the features at each split."""

    name = "random_forest"
    trees: int = 20
    max_depth: int = 8
    bins: int = 32
    min_leaf_rows: int = 2
    field_share: float = 0.5
    seed: int = 1

    def __post_init__(self) -> None:
        self.require_at_least(1, "trees", "max_depth", "bins", "min_leaf_rows")
        if not 0 < self.field_share <= 1:
            raise SettingsError("field_share must be above 0 and at most 1")

    def learner(self, layout: FeatureLayout, num_labels: int) -> Learner:
        tree_args = (self.max_depth, self.bins, self.min_leaf_rows)
        return ForestLearner(
            layout, num_labels, *tree_args, self.trees, self.field_share, self.seed
        )

    def printer(self) -> ModelFormatter:
        return _format_ensemble


@register_scheme
@dataclass(frozen=True)
class GradientBoostedTrees(ResumableShardedScheme):
    """Gradient boosting, where each stage fits trees to the pseudo-residuals of earlier stages.

    Supports any number of labels. Resuming trains ``stages`` additional stages.
    """

    name = "gradient_boosted_trees"
    stages: int = 20
    rate: float = 0.3
    max_depth: int = 4
    bins: int = 64
    min_leaf_weight: float = 1.0

    def __post_init__(self) -> None:
        self.require_at_least(1, "stages", "max_depth", "bins")

    def learner(self, layout: FeatureLayout, num_labels: int) -> Learner:
        return BoostingLearner(
            layout, num_labels, **self.options, penalty=0.0, second_order=False
        )

    def printer(self) -> ModelFormatter:
        return _format_ensemble


@register_scheme
@dataclass(frozen=True)
class SecondOrderBoosting(GradientBoostedTrees):
    """XGBoost-style boosting with leaf values of -rate * sum(gradient) / (sum(hessian) + penalty)."""

    name = "second_order_boosting"
    penalty: float = 1.0

    def learner(self, layout: FeatureLayout, num_labels: int) -> Learner:
        return BoostingLearner(layout, num_labels, **self.options, second_order=True)


def tree_text(wording: DisplayMetadata, parameters: Parameters) -> str:
    feature_names = wording.columns(False)
    domains = list(wording.values.values())
    return "\n".join(
        _format_tree_lines(
            feature_names, domains, wording.labels, parameters["trees"][0]
        )
    )


def _format_tree_lines(
    feature_names: Sequence[str],
    domains: Sequence[Sequence[str]],
    labels: Sequence[str],
    tree: Tree,
    node_index: int = 0,
    indent: str = "",
) -> Iterator[str]:
    node = tree[node_index]
    if "field" not in node:
        max_output = max(node["output"])
        prediction = (
            f"{labels[node['output'].index(max_output)]} {max_output:.3f}"
            if labels
            else f"{max_output:.6g}"
        )
        yield f"{indent}leaf {node_index}: {prediction} ({node['weight']:.0f} rows)"
        return
    if "codes" in node:
        condition = f"in {[domains[node['field']][code] for code in node['codes']]}"
    else:
        condition = f"<= {node['threshold']:.6g}"
    yield f"{indent}if {feature_names[node['field']]} {condition}{' or missing' * node['missing_left']}"
    yield from _format_tree_lines(
        feature_names, domains, labels, tree, node["left"], indent + "  "
    )
    yield f"{indent}else"
    yield from _format_tree_lines(
        feature_names, domains, labels, tree, node["left"] + 1, indent + "  "
    )


def _format_ensemble(wording: DisplayMetadata, parameters: Parameters) -> str:
    feature_names = wording.columns(False)
    trees = parameters["trees"]
    split_counts = Counter(
        feature_names[node["field"]]
        for tree in trees
        for node in tree
        if "field" in node
    )
    split_lines = [
        f"{count} splits on {name}" for name, count in split_counts.most_common()
    ]
    return "\n".join([f"{len(trees)} trees", *split_lines])
