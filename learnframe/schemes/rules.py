"""Association rule mining from frequent item sets.

The ``rules`` table has the columns ``premise``, ``consequence``, ``support`` (a count),
``confidence``, ``lift``, ``leverage`` and ``conviction``. Thresholds are compared using exact
arithmetic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from learnframe.errors import ModelError, SettingsError
from learnframe.fields import ROW_KEY, FieldType, Header, ModelKind, nominal
from learnframe.functions.sql import (
    alias_expressions,
    array,
    literal,
    quote_identifiers,
)
from learnframe.operators.profiling import value_counts
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import (
    cached,
    collect_at_most,
    materialize,
    collect_single_row,
    parallelism,
)
from learnframe.schemes.base import ModelParts, Scheme, register_scheme

# Wider tables have too many subsets per row to count exhaustively, so they use FP-growth.
MAX_FIELDS_TO_COUNT = 6
# Table items are prefixed with their zero-padded field index so that they sort in field order.
_ORDER_DIGITS = 5


@dataclass(frozen=True)
class _Associator(Scheme):
    kinds = frozenset({ModelKind.ASSOCIATOR})
    field_types = frozenset({FieldType.NOMINAL})
    needs_class = False
    min_support: float = 0.02
    min_confidence: float = 0.5
    min_lift: float = 0.0

    def __post_init__(self) -> None:
        if not 0 < self.min_support <= 1:
            raise SettingsError("min_support must be above 0 and at most 1")

    def predict(self, parts: ModelParts, rows: DataFrame, header: Header) -> DataFrame:
        raise ModelError("association rules cannot score rows")

    def acting(self, header: Header) -> Scheme:
        if header.keys:
            raise SettingsError("association rules are learned from all rows together")
        return self

    def describe(self, parts: ModelParts, header: Header) -> DataFrame:
        """Return one row per rule, since the full rule set may not fit in a single string."""
        line_expr = """format_string('%s ==> %s (support %d, confidence %.3f, lift %.3f)',
            premise, consequence, support, confidence, lift)"""
        return parts["rules"].selectExpr(f"{line_expr} AS model_text")

    def _min_count(self, num_baskets: int) -> int:
        return max(math.ceil(Fraction(str(self.min_support)) * num_baskets), 1)

    def _grown_item_sets(self, baskets_df: DataFrame) -> tuple[DataFrame, int]:
        """Run FP-growth and return the item sets (sorted ``items``, ``freq``) and basket count."""
        with cached(baskets_df) as cached_df:
            total = cached_df.count()
            support_threshold = (self._min_count(total) - 0.5) / max(total, 1)
            fp_model = FPGrowth(
                minSupport=support_threshold, numPartitions=parallelism(baskets_df)
            ).fit(cached_df)
            item_sets = fp_model.freqItemsets.selectExpr(
                "sort_array(items) AS items", "freq"
            )
            return materialize(item_sets), total

    def _rules(
        self,
        candidates_df: DataFrame,
        item_sets: DataFrame,
        total: int,
        item_name_expr: str,
    ) -> ModelParts:
        """Filter candidate rules by confidence and lift, and compute their metrics."""
        for side in ("premise", "consequence"):
            candidates_df = lookup(
                candidates_df, item_sets.toDF(side, f"{side}_count"), [side], "inner"
            )
        strong_rules_df = candidates_df.where(
            f"""freq >= {self.min_confidence}BD * premise_count AND {total}BD * freq
                >= {self.min_lift}BD * premise_count * consequence_count"""
        )
        output_exprs = {
            side: f"array_join(transform({side}, _item -> {item_name_expr}), ',')"
            for side in ("premise", "consequence")
        } | {
            "support": "freq",
            "confidence": "freq / premise_count",
            "lift": f"confidence / (consequence_count / {total})",
            "leverage": f"(freq - premise_count * (consequence_count / {total})) / {total}",
            "conviction": f"try_divide(1 - consequence_count / {total}, 1 - confidence)",
        }
        return {
            "rules": materialize(
                strong_rules_df.selectExpr(*alias_expressions(output_exprs))
            )
        }


@register_scheme
@dataclass(frozen=True)
class BasketRules(_Associator):
    """Mine market basket rules of any length.

    The single predictor is the item, and rows with the same row key form a basket.
    """

    name = "basket_rules"
    needs_row_key = True

    def fit(self, rows: DataFrame, header: Header) -> ModelParts:
        if len(header.predictors) != 1:
            raise SettingsError(
                "basket rules need exactly one nominal predictor, the item"
            )
        item_col = header.predictors[0].column
        items_df = rows.selectExpr(ROW_KEY, f"{item_col} AS item").dropna()
        # Collect only potentially frequent items, which bounds the size of every basket. Half the
        # approximate count is safely below the true basket count, so no frequent item is lost.
        min_baskets = collect_single_row(
            items_df.selectExpr(f"approx_count_distinct({ROW_KEY}) div 2")
        )[0]
        candidate_items_df = (
            items_df.groupBy("item")
            .count()
            .where(f"count >= {self._min_count(min_baskets)}")
        )
        joined_df = lookup(items_df, materialize(candidate_items_df), ["item"])
        basket_agg = expr("collect_set(if(count > 0, item, NULL)) AS items")
        item_sets, total = self._grown_item_sets(
            joined_df.groupBy(ROW_KEY).agg(basket_agg).drop(ROW_KEY)
        )
        return self._rules(_enumerate_splits(item_sets), item_sets, total, "_item")


@register_scheme
@dataclass(frozen=True)
class TableRules(_Associator):
    """Mine rules of any length, treating each row as a basket of 'field=value' items."""

    name = "table_rules"

    def fit(self, rows: DataFrame, header: Header) -> ModelParts:
        prefixes = [
            f"{k:0{_ORDER_DIGITS}}{field.name}="
            for k, field in enumerate(header.fields)
        ]
        items_expr = array(
            f"concat({literal(p)}, {f.column})" for p, f in zip(prefixes, header.fields)
        )
        basket_expr = f"array_compact({items_expr}) AS items"
        if len(header.fields) <= MAX_FIELDS_TO_COUNT:
            item_sets, total = self._counted_item_sets(rows, header, basket_expr)
        else:
            item_sets, total = self._grown_item_sets(rows.selectExpr(basket_expr))
        item_name_expr = f"substring(_item, {_ORDER_DIGITS + 1})"
        return self._rules(
            self._splits(item_sets, header), item_sets, total, item_name_expr
        )

    def _splits(self, item_sets: DataFrame, header: Header) -> DataFrame:
        return _enumerate_splits(item_sets)

    def _counted_item_sets(
        self, rows: DataFrame, header: Header, basket_expr: str
    ) -> tuple[DataFrame, int]:
        """Prune infrequent values, then count all subsets of the few distinct rows that remain."""
        total = rows.count()
        field_names = [field.name for field in header.fields]
        frequent_df = value_counts(rows, field_names).where(
            f"n >= {self._min_count(total)}"
        )
        frequent_values = collect_at_most(
            frequent_df,
            math.ceil(len(field_names) / self.min_support),
            "frequent values",
        )
        pruned_header = header.with_changed(
            nominal(
                name,
                [row.field_value for row in frequent_values if row.field_name == name],
            )
            for name in field_names
        )
        row_counts_df = (
            pruned_header.typed(rows)
            .groupBy(*quote_identifiers(field_names))
            .agg(expr("count(*) AS _rows"))
        )
        subsets_df = _enumerate_subsets(
            row_counts_df.selectExpr("_rows", basket_expr), whole_too=True
        )
        subset_counts_df = subsets_df.groupBy(expr(_chosen(1)).alias("items")).agg(
            expr("sum(_rows) AS freq")
        )
        return (
            materialize(subset_counts_df.where(f"freq >= {self._min_count(total)}")),
            total,
        )


@register_scheme
@dataclass(frozen=True)
class ClassRules(TableRules):
    """Mine table rules whose consequence is a class label."""

    name = "class_rules"
    needs_class = True

    def kind_for(self, header: Header) -> ModelKind:
        if not header.has_nominal_class:
            raise SettingsError("class rules need a nominal class")
        return ModelKind.ASSOCIATOR

    def _splits(self, item_sets: DataFrame, header: Header) -> DataFrame:
        class_prefix = literal(f"{len(header.predictors):0{_ORDER_DIGITS}}")
        ends_in_class = (
            f"size(items) > 1 AND startswith(element_at(items, -1), {class_prefix})"
        )
        return item_sets.where(ends_in_class).selectExpr(
            "freq",
            "slice(items, 1, size(items) - 1) AS premise",
            "slice(items, -1, 1) AS consequence",
        )


def _enumerate_splits(item_sets: DataFrame) -> DataFrame:
    """Return every split of each item set into a non-empty premise and consequence."""
    return _enumerate_subsets(item_sets, whole_too=False).selectExpr(
        "freq", f"{_chosen(1)} AS premise", f"{_chosen(0)} AS consequence"
    )


def _enumerate_subsets(item_sets: DataFrame, whole_too: bool) -> DataFrame:
    """Return one row per non-empty subset of ``items``, encoded as the bitmask ``choice``."""
    max_bitmask = f"shiftleft(1L, size(items)) - {1 if whole_too else 2}"
    return item_sets.where(f"{max_bitmask} > 0").selectExpr(
        "*", f"explode(sequence(1L, {max_bitmask})) AS choice"
    )


def _chosen(bit: int) -> str:
    return f"filter(items, (_item, _place) -> bit_get(choice, _place) = {bit})"
