"""One-vs-rest areas under the ROC and precision-recall curves for each label.

The ROC area is the fraction of correctly ranked positive-negative pairs, with ties counting half.
The precision-recall area is the average precision at the positives' scores. Both are computed
from counts per score, without enumerating pairs. The input is the output of
``with_classification_outcomes``. Each group gets an ``areas`` array of structs with ``label``,
``positives``, ``negatives``, ``roc_area`` and ``prc_area``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from learnframe.functions.sql import (
    alias_expressions,
    array,
    literal,
    over,
    quote_identifiers,
)
from learnframe.operators.metrics import ACTUAL_INDEX, DISTRIBUTION, aggregate_metrics
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import materialize
from learnframe.plans.ordering import CUMULATIVE_FRAME, with_running_sums
from learnframe.plans.projections import with_searchsorted

_COUNTS = {"_hits": "count_if(_is_hit)", "_misses": "count_if(NOT _is_hit)"}
_CUMULATIVE_COUNTS = {"_hits_so_far": "_hits", "_misses_so_far": "_misses"}


def exact_auc(
    outcomes_df: DataFrame, labels: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact areas using a distributed running sum over the distinct scores."""
    curve_keys = [*by, "_label_no"]
    counts_df = materialize(
        aggregate_metrics(_scores(outcomes_df, by), _COUNTS, [*curve_keys, "_rank"])
    )
    return _integrate_curves(
        with_running_sums(counts_df, curve_keys, ["_rank"], _CUMULATIVE_COUNTS),
        labels,
        by,
        "true",
    )


def approx_auc(
    outcomes_df: DataFrame,
    labels: Sequence[str],
    by: Sequence[str] = (),
    bins: int = 255,
) -> DataFrame:
    """Approximate the areas in two passes that shuffle only bounded-size summaries.

    The first pass computes ``bins`` quantiles of the positives' scores. The second counts exactly
    the rows at and between those bin edges. For any score distribution, at most about 1/bins of
    the positives fall in a bucket whose internal order is unknown, which bounds the error.
    """
    curve_keys = [*by, "_label_no"]
    scores_df = _scores(outcomes_df, by)
    quantile_levels = literal([k / (bins - 1) for k in range(bins)])
    quantile_exprs = {
        "_edges": f"array_distinct(percentile_approx(_rank, {quantile_levels}, {8 * bins}))"
    }
    edges_df = materialize(
        aggregate_metrics(scores_df.where("_is_hit"), quantile_exprs, curve_keys)
    )
    indexed_df = with_searchsorted(
        lookup(scores_df, edges_df, curve_keys), "_passed", "_edges", "_rank", bins
    )
    bucketed_df = indexed_df.selectExpr(
        "*", "2 * _passed - int(get(_edges, _passed - 1) <=> _rank) AS _stretch"
    )
    window = over(curve_keys, ["_stretch"], CUMULATIVE_FRAME)
    counts_df = aggregate_metrics(
        bucketed_df, _COUNTS, [*curve_keys, "_stretch"]
    ).selectExpr(
        "*",
        *alias_expressions(
            {name: f"sum({expr}) {window}" for name, expr in _CUMULATIVE_COUNTS.items()}
        ),
    )
    return _integrate_curves(counts_df, labels, by, "_stretch % 2 = 1")


def _scores(outcomes_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode labelled rows to one row per label, with a ``_rank`` that sorts high scores first."""
    return (
        outcomes_df.where(f"{ACTUAL_INDEX} IS NOT NULL")
        .selectExpr(
            *quote_identifiers(by),
            ACTUAL_INDEX,
            f"posexplode({DISTRIBUTION}) AS (_label_no, _score)",
        )
        .selectExpr(
            *quote_identifiers(by),
            "_label_no",
            "0D - _score AS _rank",
            f"{ACTUAL_INDEX} = _label_no AS _is_hit",
        )
    )


def _integrate_curves(
    counts_df: DataFrame, labels: Sequence[str], by: Sequence[str], is_tie_expr: str
) -> DataFrame:
    """Compute the areas from cumulative counts per score bucket.

    Unless a bucket's scores are tied, its positives and negatives are assumed to be evenly mixed.
    """
    true_positives = f"(_hits_so_far - if({is_tie_expr}, 0, (_hits - 1) / 2))"
    false_positives = f"(_misses_so_far - if({is_tie_expr}, 0, _misses / 2))"
    bucket_exprs = {
        "positives": "_hits",
        "negatives": "_misses",
        "outranked": "_hits * (_misses_so_far - _misses / 2)",
        "precisions": f"_hits * try_divide({true_positives}, {true_positives} + {false_positives})",
    }
    area_structs = []
    for label_index, label in enumerate(labels):
        positives, negatives, discordant_pairs, precision_sum = (
            f"coalesce(sum({expr}) FILTER (WHERE _label_no = {label_index}), 0)"
            for expr in bucket_exprs.values()
        )
        area_structs.append(f"""struct({literal(label)} AS label,
                {positives} AS positives, {negatives} AS negatives,
                1 - try_divide({discordant_pairs}, double({positives}) * {negatives}) AS roc_area,
                try_divide({precision_sum}, {positives}) AS prc_area)""")
    return aggregate_metrics(counts_df, {"areas": array(area_structs)}, by)
