"""Naive Bayes over a mix of numeric (Gaussian) and nominal (Laplace-smoothed) fields.

The model is a single table of sufficient statistics that merge exactly. This allows incremental
updates without the earlier rows, single-pass fitting of all cross-validation folds, and parallel
test-then-train evaluation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from learnframe.fields import ROW_KEY, Header, nominal
from learnframe.functions.probability import with_softmax
from learnframe.functions.sql import (
    add,
    array,
    columns,
    literal,
    over,
    quote_identifiers,
    string_array,
)
from learnframe.kernels.in_turn import posteriors_in_turn
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import materialize
from learnframe.plans.moments import pool
from learnframe.plans.ordering import SLICE, RangeSlices
from learnframe.plans.projections import with_long_expressions
from learnframe.plans.scans import scan_slices
from learnframe.schemes.base import (
    CLASSIFIER,
    DETAIL,
    PREDICTION,
    Incremental,
    ModelParts,
    SufficientStatsScheme,
    register_scheme,
)
from learnframe.schemes.bayes_statistics import (
    ENTRY_KEYS,
    StatisticsArray,
    compute_statistics,
    join_open_domain_counts,
)
from learnframe.schemes.domains import get_open_domain_fields
from learnframe.schemes.features import (
    target_value_expr,
    feature_struct_expr,
    get_feature_layout,
)
from learnframe.schemes.growing_domains import (
    DOMAIN_SIZES,
    LOG_LIKELIHOODS,
    TASK_ROWS,
    with_running_log_likelihoods,
)


@register_scheme
@dataclass(frozen=True)
class NaiveBayes(SufficientStatsScheme, Incremental):
    """Naive Bayes classifier that omits missing values from the likelihood.

    A numeric field is also omitted if any label has fewer than two observations of it.
    """

    name = "naive_bayes"
    kinds = CLASSIFIER
    tie_tolerance = 1e-9
    min_sd: float = 0.001

    def statistics(self, rows: DataFrame, header: Header) -> DataFrame:
        return compute_statistics(rows, header, header.keys)

    def merged(self, statistics: DataFrame, header: Header) -> DataFrame:
        return pool(statistics, [*header.keys, *ENTRY_KEYS])

    def solve(self, statistics: DataFrame, header: Header) -> ModelParts:
        return {"statistics": statistics}

    def class_totals(self, statistics: DataFrame, header: Header) -> DataFrame:
        totals = array(
            f"if(class_label = {literal(label)}, n, 0D)" for label in header.labels
        )
        label_counts_df = statistics.where(
            f"field_name = {literal(header.target.name)}"
        )
        return label_counts_df.selectExpr(
            *quote_identifiers(header.keys), "n AS trained", f"{totals} AS totals"
        )

    def resume(self, parts: ModelParts, rows: DataFrame, header: Header) -> ModelParts:
        combined_df = parts["statistics"].unionByName(self.statistics(rows, header))
        return {"statistics": materialize(self.merged(combined_df, header))}

    def predict(self, parts: ModelParts, rows: DataFrame, header: Header) -> DataFrame:
        stats_array = StatisticsArray(header, self._sd)
        keys = header.keys
        joined_df = lookup(rows, stats_array.gather(parts["statistics"], keys), keys)
        log_factors = [stats_array.log_priors()]
        for field_no, field in enumerate(header.predictors):
            if field.is_number:
                log_factors.append(stats_array.log_densities(field))
            elif field.domain is not None:
                log_factors.append(stats_array.log_shares(field))
            else:
                joined_df, log_probs = join_open_domain_counts(
                    joined_df, parts["statistics"], header, field_no
                )
                log_factors.append(log_probs)
        scores = {
            f"_total{k}": add(f"coalesce({factor}, 0D)" for factor in label_factors)
            for k, label_factors in enumerate(zip(*log_factors))
        }
        log_scores_df = with_long_expressions(joined_df, scores, "_cells")
        scored_df = with_softmax(log_scores_df, list(scores), PREDICTION)
        return scored_df.selectExpr(*quote_identifiers(rows.columns), PREDICTION)

    def predict_in_turn(
        self, parts: ModelParts | None, rows: DataFrame, header: Header
    ) -> DataFrame:
        """Predict test-then-train. An open domain holds only the values of the group's earlier rows."""
        open_fields = get_open_domain_fields(header)
        if not open_fields:
            return self._in_turn(parts, rows, header)
        likelihoods_df = with_running_log_likelihoods(
            rows, header, parts and parts["statistics"]
        )
        masked_df = likelihoods_df.withColumns(
            {field.name: expr("string(NULL)") for field in open_fields}
        )
        masked_header = header.with_changed(
            nominal(field.name, ()) for field in open_fields
        )
        scores = [
            f"ln(_others[{k}]) + {LOG_LIKELIHOODS}[{k}]"
            for k in range(len(header.labels))
        ]
        partial_scores_df = self._in_turn(
            parts, materialize(masked_df), masked_header, TASK_ROWS
        )
        scored_df = with_softmax(
            partial_scores_df.withColumnRenamed(PREDICTION, "_others"),
            scores,
            PREDICTION,
        )
        detail = col(DETAIL).withField("domain_sizes", col(DOMAIN_SIZES))
        return scored_df.withColumn(DETAIL, detail).drop(
            "_others", LOG_LIKELIHOODS, DOMAIN_SIZES
        )

    def _in_turn(
        self,
        parts: ModelParts | None,
        rows: DataFrame,
        header: Header,
        rows_per_task: int | None = None,
    ) -> DataFrame:
        """Score all slices in parallel, initialising each with the statistics of the preceding rows."""
        stats_array = StatisticsArray(header, self._sd)
        slices = RangeSlices.of(rows, header.keys, [ROW_KEY], rows_per_task)
        base_stats_df = parts and stats_array.gather(parts["statistics"], header.keys)
        initial_states = (
            [base_stats_df.selectExpr("*", f"int(NULL) AS {SLICE}")]
            if base_stats_df
            else []
        )
        initial_states += (
            [stats_array.before_each_slice(slices, base_stats_df)]
            if slices.any_cut
            else []
        )
        options = {
            "layout": get_feature_layout(header),
            "labels": len(header.labels),
            "min_sd": self.min_sd,
        }
        passthrough_cols = rows.drop(*header.names).columns
        scanned_df = scan_slices(
            slices,
            passthrough_cols,
            {
                "_features": feature_struct_expr(header),
                "_class": target_value_expr(header),
            },
            initial_states,
            partial(posteriors_in_turn, **options),
            "_posterior array<double>, _learned long",
        )
        return scanned_df.selectExpr(
            *quote_identifiers(passthrough_cols),
            f"_posterior AS {PREDICTION}",
            f"struct(_learned learned) AS {DETAIL}",
        )

    def summary(self, parts: ModelParts, header: Header) -> DataFrame:
        """Return the observed statistics: ``n`` and, for numeric fields, ``mean`` and ``sd``."""
        numeric_names = string_array(
            field.name for field in header.predictors if field.is_number
        )
        is_numeric = f"array_contains({numeric_names}, field_name)"
        return parts["statistics"].selectExpr(
            *quote_identifiers([*header.keys, *ENTRY_KEYS]),
            "n",
            f"if({is_numeric} AND n > 0, mean, NULL) AS mean",
            f"if({is_numeric}, {self._sd}, NULL) AS sd",
        )

    def parameters(self, parts: ModelParts, header: Header) -> DataFrame:
        """Return :meth:`summary` for all declared entries, seen or not, with smoothed probabilities."""
        stats_array = StatisticsArray(header, self._sd)
        keys = header.keys
        entries_df = (
            stats_array.gather(parts["statistics"], keys)
            .selectExpr(
                *quote_identifiers(keys), "posexplode(_cells) AS (_slot, _cell)"
            )
            .selectExpr(
                *quote_identifiers(keys),
                f"inline(slice({stats_array.entries}, _slot + 1, 1))",
                "_cell.*",
            )
        )
        declared_names = [f.name for f in header.fields if f.is_number or f.values]
        entries_df = entries_df.where(col("field_name").isin(declared_names))
        is_target = f"field_name = {literal(header.target.name)}"
        nominal_names = literal(
            [field.name for field in header.fields if field.is_nominal]
        )
        window = over([*keys, "field_name", "_among"])
        return (
            self.summary({"statistics": entries_df}, header)
            .selectExpr("*", f"if({is_target}, NULL, class_label) AS _among")
            .selectExpr(
                "* EXCEPT (_among)",
                f"if(array_contains({nominal_names}, field_name), (n + 1) / sum(n + 1) {window}, NULL)"
                " AS probability",
            )
        )

    def describe(self, parts: ModelParts, header: Header) -> DataFrame:
        line = """concat(class_label, ': ', field_name, if(field_value = '', '', '='), field_value,
            ' n=', n, if(probability IS NULL, format_string(' mean=%.6g sd=%.6g', mean, sd),
                format_string(' p=%.4f', probability)))"""
        agg_exprs = {
            "model_text": f"array_join(sort_array(collect_list({line})), '\\n')"
        }
        return (
            self.parameters(parts, header)
            .groupBy(*quote_identifiers(header.keys))
            .agg(*columns(agg_exprs))
        )

    @property
    def _sd(self) -> str:
        sample_sd = "sqrt(greatest(scatter, 0D) / (n - 1))"
        return f"if(n > 1, greatest({sample_sd}, {literal(self.min_sd)}), NULL)"


@register_scheme
@dataclass(frozen=True)
class IncrementalNaiveBayes(NaiveBayes):
    """Alias of :class:`NaiveBayes`, registered under the name streaming and test-then-train jobs use."""

    name = "naive_bayes_incremental"
