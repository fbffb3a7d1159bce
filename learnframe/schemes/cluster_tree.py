"""Hierarchical clustering with bisecting k-means."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from learnframe.errors import SettingsError
from learnframe.fields import FieldType, Header, ModelKind
from learnframe.functions.sql import literal, quote_identifiers
from learnframe.kernels.base import FeatureLayout, Learner, Parameters
from learnframe.kernels.bisecting import BisectingLearner
from learnframe.plans.inference import OUTPUTS
from learnframe.schemes.base import ModelParts, register_scheme
from learnframe.schemes.features import DisplayMetadata
from learnframe.schemes.sharded import ModelFormatter, ShardedScheme

# Cap the depth because the tree is sent with every task and doubles in size with each level.
MAX_TREE_DEPTH = 12
_NODES_SCHEMA = """nodes array<struct<
    number: bigint, rows: bigint, cost: double, centre: array<double>, plane: array<double>>>"""


@register_scheme
@dataclass(frozen=True)
class BisectingKMeans(ShardedScheme):
    """Recursively bisects every cluster that contains distinct points, down to ``max_depth``.

    Fields are standardised and missing values are imputed with the mean. Each split is the best of
    up to ``starts`` runs of 2-means. A run converges when the decision boundary moves by less than
    ``tolerance`` times the distance between the two centres. A row's cluster ID is its leaf's node
    number. ``DETAIL`` holds the ``path`` to that leaf (a '0' or '1' per split) and the ``distance``
    to its centre.
    """

    name = "bisecting_kmeans"
    kinds = frozenset({ModelKind.CLUSTERER})
    field_types = frozenset({FieldType.NUMERIC, FieldType.DATE, FieldType.VECTOR})
    needs_class = False
    clusters = 0
    max_depth: int = 4
    starts: int = 3
    max_passes: int = 50
    tolerance: float = 0.01

    def __post_init__(self) -> None:
        self.require_at_least(1, "max_depth", "starts", "max_passes")
        if self.max_depth > MAX_TREE_DEPTH:
            raise SettingsError(f"max_depth must be at most {MAX_TREE_DEPTH}")

    def learner(self, layout: FeatureLayout, num_labels: int) -> Learner:
        return BisectingLearner(layout, num_labels, **self.options)

    def printer(self) -> ModelFormatter:
        return _format_hierarchy

    def detail(self, header: Header) -> str:
        return f"struct({_path(f'bigint({OUTPUTS}[0])')} AS path, {OUTPUTS}[1] AS distance)"

    def nodes(self, parts: ModelParts, header: Header) -> DataFrame:
        """Return one row per ``node`` with its ``parent``, ``path``, training row count (``rows``),
        standardised ``centre``, ``cost`` (within-cluster sum of squares) and ``is_leaf`` flag.
        """
        nodes_expr = f"inline(from_json(parameters, {literal(_NODES_SCHEMA)}).nodes)"
        nodes = parts["models"].selectExpr(*quote_identifiers(header.keys), nodes_expr)
        return nodes.selectExpr(
            *quote_identifiers(header.keys),
            "number AS node",
            "nullif(number div 2, 0) AS parent",
            f"{_path('number')} AS path",
            "rows",
            "centre",
            "cost",
            "plane IS NULL AS is_leaf",
        )


def _path(node_id: str) -> str:
    return f"substr(bin({node_id}), 2)"


def _format_hierarchy(wording: DisplayMetadata, parameters: Parameters) -> str:
    lines = ["centres in standardised units"]
    for node in sorted(parameters["nodes"], key=lambda node: bin(node["number"])):
        centre = (
            f"{name}={x:.3g}" for name, x in zip(wording.columns(True), node["centre"])
        )
        indent = "  " * (node["number"].bit_length() - 1)
        lines.append(
            f"{indent}cluster {node['number']}: {node['rows']} rows, {' '.join(centre)}"
        )
    return "\n".join(lines)
