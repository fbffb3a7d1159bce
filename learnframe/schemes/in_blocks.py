"""Single-pass online schemes whose structure grows during training: a tree and a clusterer."""

from __future__ import annotations

import json
from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from learnframe.errors import SettingsError
from learnframe.fields import ROW_KEY, FieldType, Header, ModelKind
from learnframe.functions.sql import (
    add,
    array,
    columns,
    literal,
    quote_identifiers,
    string_array,
)
from learnframe.kernels.base import FeatureLayout, Parameters
from learnframe.kernels.blocks import BLOCK_COL, LEARNED_COL, BlockLearner
from learnframe.kernels.cluster_summaries import OTHERS, IncrementalClusterLearner
from learnframe.kernels.hoeffding import HoeffdingLearner
from learnframe.kernels.records import CLASS_COL, FEATURES_COL
from learnframe.plans.inference import OUTPUTS, with_outputs
from learnframe.plans.joins import lookup, upsert
from learnframe.plans.lineage import materialize
from learnframe.plans.moments import stable_mean, stable_sd
from learnframe.plans.ordering import with_running_sums
from learnframe.plans.turns import (
    train_in_rounds,
    create_empty_states,
    with_blocks,
    add_next_blocks,
)
from learnframe.schemes.base import (
    CLASSIFIER,
    DETAIL,
    PREDICTION,
    SCALAR_FIELD_TYPES,
    Incremental,
    ModelParts,
    Scheme,
    register_scheme,
)
from learnframe.schemes.domains import Domains
from learnframe.schemes.features import (
    DisplayMetadata,
    target_value_expr,
    feature_struct_expr,
)
from learnframe.schemes.sharded import ModelFormatter, ShardedScheme
from learnframe.schemes.trees import tree_text

_TREE_SCHEMA = """trees array<array<struct<field: int, threshold: double, left: int,
    evidence: struct<split_after: bigint, leaf_rows: bigint,
        gain: double, next_gain: double, bound: double>>>>"""
_CLUSTERS_SCHEMA = """opened bigint, scaling struct<means: array<double>, sds: array<double>>,
    clusters array<struct<
        number: bigint, size: bigint, sums: array<double>, counts: array<array<array<bigint>>>>>"""


@dataclass(frozen=True)
class BlockScheme(ShardedScheme, Incremental):
    """Base class for schemes that train incrementally on blocks of rows.

    The ``states`` table follows the schema in ``plans.turns``. See ``BlockLearner`` for the
    ``first_rows`` and ``growth`` options.
    """

    field_types = SCALAR_FIELD_TYPES
    needs_row_key = True
    first_rows: int = 200
    growth: float = 0.2

    fit_folds = Scheme.fit_folds

    def __post_init__(self) -> None:
        self.require_at_least(1, "first_rows")
        self.require_at_least(0.01, "growth")

    @abstractmethod
    def learner(self, layout: FeatureLayout, labels: int) -> BlockLearner:
        """Create a learner configured with this scheme's options."""

    def fit(self, rows: DataFrame, header: Header) -> ModelParts:
        return self.resume({}, rows, header)

    def resume(self, parts: ModelParts, rows: DataFrame, header: Header) -> ModelParts:
        return self._learned(parts, rows, header)[0]

    def predict_in_turn(
        self, parts: ModelParts | None, rows: DataFrame, header: Header
    ) -> DataFrame:
        labelled_df = rows.where(f"{target_value_expr(header)} IS NOT NULL")
        return self.learn_in_turn(parts or {}, rows, labelled_df, header)[0]

    def learn_in_turn(
        self, parts: ModelParts, rows: DataFrame, labelled: DataFrame, header: Header
    ) -> tuple[DataFrame, ModelParts]:
        updated_parts, history = self._learned(parts, labelled, header)
        learner = self._kernel(parts, header)[1]
        keys = header.keys
        states = parts.get("states") or create_empty_states(rows, keys)
        blocks_df = with_blocks(
            _prepare_inputs(rows, header, updated_parts["domains"]),
            keys,
            learner,
            states,
        )
        history = materialize(
            add_next_blocks(history, keys, learner, updated_parts["states"])
        )
        scored_df = with_outputs(blocks_df, history, [*keys, BLOCK_COL], learner)
        predictions_df = self._in_turn(scored_df, header).selectExpr(
            *quote_identifiers(rows.columns),
            PREDICTION,
            f"struct({LEARNED_COL} AS learned) AS {DETAIL}",
        )
        return predictions_df, updated_parts

    def models(self, parts: ModelParts) -> DataFrame:
        return parts["states"].drop("learned", "memory")

    def _in_turn(self, scored_df: DataFrame, header: Header) -> DataFrame:
        """Add ``PREDICTION`` from the ``OUTPUTS`` of the model as of the start of each row's block."""
        return scored_df.withColumn(PREDICTION, expr(f"{OUTPUTS}[0]"))

    def _started(
        self, features_df: DataFrame, states: DataFrame, header: Header
    ) -> DataFrame:
        """Return the states. Override to initialise new groups if the learner's default is insufficient."""
        return states

    def _learned(
        self, parts: ModelParts, rows: DataFrame, header: Header
    ) -> tuple[ModelParts, DataFrame]:
        keys = header.keys
        domains = Domains(header, parts.get("domains")).extended(rows).table
        features_df = _prepare_inputs(rows, header, domains).selectExpr(
            *quote_identifiers(keys), ROW_KEY, FEATURES_COL, CLASS_COL
        )
        states = parts.get("states") or create_empty_states(rows, keys)
        learner = self._kernel(parts, header)[1]
        initial_states = self._started(features_df, states, header)
        updated_states, history = train_in_rounds(
            features_df, keys, learner, initial_states
        )
        return {
            "domains": domains,
            "states": materialize(upsert(initial_states, updated_states, keys)),
        }, history


@register_scheme
@dataclass(frozen=True)
class HoeffdingTree(BlockScheme):
    """A streaming decision tree. The result does not depend on how rows are batched across calls.

    After each block, a leaf splits if the information gain of its best field exceeds that of the
    second best by the Hoeffding bound for error probability ``error``, or if that bound has fallen
    below ``tie`` bits. Each branch must receive more than ``min_branch_share`` of the leaf's rows.
    A leaf stores at most ``bins`` bins per numeric field. At ``max_leaves`` the tree stops growing,
    but leaf counts are still updated. Missing and unseen values follow the branch that best fits
    the missing values. ``DETAIL`` identifies the leaf.
    """

    name = "hoeffding_tree"
    kinds = CLASSIFIER
    error: float = 1e-3
    tie: float = 0.1
    bins: int = 128
    max_leaves: int = 512
    min_branch_share: float = 0.01

    def __post_init__(self) -> None:
        super().__post_init__()
        self.require_at_least(2, "bins", "max_leaves")
        self.require_at_least(0, "tie", "min_branch_share")
        if not 0 < self.error < 1:
            raise SettingsError("error must lie between 0 and 1")

    def learner(self, layout: FeatureLayout, labels: int) -> BlockLearner:
        return HoeffdingLearner(layout, labels=labels, **self.options)

    def printer(self) -> ModelFormatter:
        return tree_text

    def fit(self, rows: DataFrame, header: Header) -> ModelParts:
        """Fit one tree per group. An ungrouped tree has a root node even if the input is empty."""
        if header.keys:
            return super().fit(rows, header)
        root_json = json.dumps(self._kernel({}, header)[1].completed(None))
        initial_state_sql = (
            f"0L AS learned, {literal(root_json)} AS parameters, binary(NULL) AS memory"
        )
        return self.resume(
            {"states": rows.sparkSession.sql(f"SELECT {initial_state_sql}")},
            rows,
            header,
        )

    def splits(self, parts: ModelParts, header: Header) -> DataFrame:
        """Return each split ``node`` with its ``field_name``, ``threshold`` and split statistics.

        At the time of the split, the tree had been trained on ``split_after`` rows, of which
        ``leaf_rows`` reached the node. ``gain``, ``next_gain`` (the best gain of any other field)
        and the Hoeffding ``bound`` are in bits. The children are ``left_node`` and
        ``left_node + 1``. Nominal fields have no threshold.
        """
        nodes_expr = f"posexplode(from_json(parameters, {literal(_TREE_SCHEMA)}).trees[0]) AS (node, _n)"
        nodes_df = parts["states"].selectExpr(
            *quote_identifiers(header.keys), nodes_expr
        )
        return nodes_df.where("_n.field IS NOT NULL").selectExpr(
            *quote_identifiers(header.keys),
            "node",
            "_n.left AS left_node",
            f"{string_array(field.name for field in header.predictors)}[_n.field] AS field_name",
            "_n.threshold",
            "_n.evidence.*",
        )

    def _in_turn(self, scored_df: DataFrame, header: Header) -> DataFrame:
        """Add ``PREDICTION`` from the leaf's class counts, including earlier rows in the same block."""
        num_labels = len(header.labels)
        indicators = {
            f"_count{k}": f"int({CLASS_COL} <=> {k})" for k in range(num_labels)
        }
        leaves_df = materialize(
            scored_df.drop(FEATURES_COL).selectExpr(
                "*", f"{OUTPUTS}[{num_labels}] AS _leaf"
            )
        )
        running_counts_df = with_running_sums(
            leaves_df, [*header.keys, BLOCK_COL, "_leaf"], [ROW_KEY], indicators
        )
        counts = [
            f"({OUTPUTS}[{num_labels + 1 + k}] + {name} - {indicator} + 1)"
            for k, (name, indicator) in enumerate(indicators.items())
        ]
        return running_counts_df.withColumn(
            PREDICTION, expr(array(f"{n} / {add(counts)}" for n in counts))
        )


@register_scheme
@dataclass(frozen=True)
class GrowingClusters(BlockScheme):
    """An online clusterer that adds clusters as needed and merges them to stay within ``max_clusters``.

    Numeric fields are standardised with the statistics of the first batch, and missing numbers are
    mean-imputed. A nominal value that differs from a cluster's mode is ``mismatch`` standard
    deviations away from it; missing counts as a separate category. Rows farther than ``radius``
    from every cluster create new clusters at the end of their block. The block size resets for each
    batch, so new patterns are detected quickly. Each cluster keeps individual counts for at most
    ``counted_values`` values per field.
    """

    name = "growing_clusters"
    kinds = frozenset({ModelKind.CLUSTERER})
    needs_class = False
    clusters = 0
    growth: float = 0.5
    max_clusters: int = 256
    radius: float = 1.5
    mismatch: float = 4.0
    counted_values: int = 32

    def __post_init__(self) -> None:
        super().__post_init__()
        self.require_at_least(1, "max_clusters", "counted_values")
        self.require_at_least(0, "radius", "mismatch")

    def learner(self, layout: FeatureLayout, labels: int) -> BlockLearner:
        return IncrementalClusterLearner(layout, **self.options)

    def printer(self) -> ModelFormatter:
        return _format_clusters

    def summaries(self, parts: ModelParts, header: Header) -> DataFrame:
        """Return each ``cluster_no`` with its ``size`` and a map of its ``means`` in original units."""
        means = {
            literal(
                field.name
            ): f"scaling.means[{k}] + scaling.sds[{k}] * sums[{k}] / size"
            for k, field in enumerate(header.predictors)
            if field.is_number
        }
        entries = ", ".join(f"{name}, {mean}" for name, mean in means.items())
        return self._clusters(parts, header).selectExpr(
            *quote_identifiers(header.keys),
            "number AS cluster_no",
            "size",
            f"cast(map({entries}) AS map<string, double>) AS means",
        )

    def value_counts(self, parts: ModelParts, header: Header) -> DataFrame:
        """Return the count ``n`` per ``cluster_no``, ``field_name`` and ``field_value``.

        ``field_value`` is null for missing values. Values too rare to be counted individually are
        excluded.
        """
        keys = header.keys
        nominal_fields = header.of_type(FieldType.NOMINAL)
        declared_values = array(
            [
                *(string_array(field.values) for field in nominal_fields),
                string_array(()),
            ]
        )
        counts_df = (
            self._clusters(parts, header)
            .selectExpr("*", "posexplode(counts) AS (_field, _counts)")
            .selectExpr("*", "explode(_counts) AS _entry")
            .where(f"_entry[0] != {OTHERS}")
            .selectExpr(
                *quote_identifiers(keys),
                "number AS cluster_no",
                f"{string_array(field.name for field in nominal_fields)}[_field] AS field_name",
                f"get({declared_values}[_field], int(_entry[0])) AS _declared",
                "_entry[0] AS value_index",
                "_entry[1] AS n",
            )
        )
        value_expr = "_declared"
        if parts["domains"] is not None:
            counts_df = lookup(
                counts_df, parts["domains"], [*keys, "field_name", "value_index"]
            )
            value_expr = "coalesce(field_value, _declared)"
        return counts_df.selectExpr(
            *quote_identifiers(keys),
            "cluster_no",
            "field_name",
            f"{value_expr} AS field_value",
            "n",
        )

    def _clusters(self, parts: ModelParts, header: Header) -> DataFrame:
        model_expr = f"from_json(parameters, {literal(_CLUSTERS_SCHEMA)}) AS _model"
        models_df = parts["states"].selectExpr(
            *quote_identifiers(header.keys), model_expr
        )
        return models_df.selectExpr(
            *quote_identifiers(header.keys), "_model.scaling", "inline(_model.clusters)"
        )

    def _started(
        self, features_df: DataFrame, states: DataFrame, header: Header
    ) -> DataFrame:
        keys = header.keys
        if not keys and not states.isEmpty():
            return states
        feature_cols = [f"{FEATURES_COL}.f{k}" for k in range(len(header.predictors))]
        means = array(map(stable_mean, feature_cols))
        sds = array(map(stable_sd, feature_cols))
        scaling_expr = (
            f"to_json(struct(struct({means} AS means, {sds} AS sds) AS scaling))"
        )
        state_exprs = {
            "learned": "0L",
            "parameters": scaling_expr,
            "memory": "binary(NULL)",
            "_n": "count(*)",
        }
        initial_states = (
            features_df.groupBy(*quote_identifiers(keys))
            .agg(*columns(state_exprs))
            .where("_n > 0")
            .drop("_n")
        )
        return materialize(upsert(initial_states, states, keys))


def _prepare_inputs(
    rows: DataFrame, header: Header, domains: DataFrame | None
) -> DataFrame:
    encoded_df = Domains(header, domains).with_codes(rows)
    input_exprs = (
        f"{feature_struct_expr(header)} AS {FEATURES_COL}",
        f"{target_value_expr(header)} AS {CLASS_COL}",
    )
    return encoded_df.selectExpr(*quote_identifiers(rows.columns), *input_exprs)


def _format_clusters(wording: DisplayMetadata, parameters: Parameters) -> str:
    clusters = sorted(parameters["clusters"], key=lambda cluster: cluster["number"])
    lines = (
        f"cluster {cluster['number']}: {cluster['size']} rows" for cluster in clusters
    )
    return "\n".join(
        [f"{len(clusters)} clusters left of {parameters['opened']} opened", *lines]
    )
