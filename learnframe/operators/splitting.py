"""Assign rows to train/test splits, folds or consecutive batches of exact sizes.

``key`` is a unique column. Random splits order the rows by a random draw that depends only on the
key and the seed, then split at exact ranks. For an ungrouped table, the draws at those few ranks
are computed as boundaries, so rows can be assigned without shuffling them. For grouped data, the
rows are ranked instead and the result is materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from learnframe.errors import SettingsError
from learnframe.functions.probability import draw
from learnframe.functions.sql import (
    literal,
    map_lookup,
    over,
    quote_identifier,
    quote_identifiers,
)
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import materialize
from learnframe.plans.ordering import with_row_numbers
from learnframe.plans.projections import with_searchsorted
from learnframe.plans.selection import select_draws_at_ranks

MIN_ROWS_TO_SPLIT = 10


def assign_split(
    df: DataFrame,
    key: str,
    train_percent: float = 66,
    by: Sequence[str] = (),
    seed: int = 1,
    output_col: str = "split",
) -> DataFrame:
    """Mark ``train_percent`` of each group as 'train' (rounded half up) and the rest as 'test'.

    Groups with fewer than ``MIN_ROWS_TO_SPLIT`` rows are dropped.
    """
    if not 0 < train_percent < 100:
        raise SettingsError("train_percent must lie between 0 and 100")
    draw_expr = draw([quote_identifier(key)], seed, "split")

    def with_split_column(source_df: DataFrame, train_condition: str) -> DataFrame:
        split_expr = (
            f"if({train_condition}, 'train', 'test') AS {quote_identifier(output_col)}"
        )
        return source_df.selectExpr(*quote_identifiers(df.columns), split_expr)

    if by:
        ranked_df = _rank_randomly(df, by, draw_expr, key).where(
            f"_size >= {MIN_ROWS_TO_SPLIT}"
        )
        return materialize(
            with_split_column(
                ranked_df, f"_place <= (_size * {train_percent}BD + 50) div 100"
            )
        )

    def get_last_training_rank(sizes: dict) -> dict:
        train_count = (sum(sizes.values()) * Fraction(str(train_percent)) + 50) // 100
        return {"": [train_count - 1] if train_count else []}

    sizes, boundaries = select_draws_at_ranks(
        df.selectExpr("'' AS pool", f"{draw_expr} AS draw"), get_last_training_rank
    )
    eligible_df = df.where(literal(sum(sizes.values()) >= MIN_ROWS_TO_SPLIT))
    return with_split_column(
        eligible_df, f"{draw_expr} <= {literal(next(iter(boundaries['']), None))}"
    )


def assign_folds(
    df: DataFrame,
    key: str,
    num_folds: int = 10,
    class_field: str | None = None,
    by: Sequence[str] = (),
    seed: int = 1,
    output_col: str = "fold",
) -> DataFrame:
    """Assign each group's rows to folds numbered 0 to ``num_folds - 1``.

    Fold sizes differ by at most one, overall and within each label. Groups with fewer rows than
    folds are dropped.
    """
    if num_folds < 2:
        raise SettingsError("there must be at least 2 folds")
    draw_expr = draw([quote_identifier(key)], seed, "fold")
    label_expr = (
        f"coalesce(string({quote_identifier(class_field)}), '')"
        if class_field
        else "''"
    )
    output_exprs = [
        *quote_identifiers(df.columns),
        f"int(_turn % {num_folds}) AS {quote_identifier(output_col)}",
    ]
    if not by and (
        assigned_df := _assign_folds_by_boundaries(df, label_expr, draw_expr, num_folds)
    ):
        return assigned_df.selectExpr(*output_exprs)
    return materialize(
        _assign_folds_by_rank(df, by, label_expr, draw_expr, key, num_folds).selectExpr(
            *output_exprs
        )
    )


def assign_batches(
    df: DataFrame, key: str, batch_size: int, output_col: str = "batch_no"
) -> DataFrame:
    """Assign 1-based batch numbers in key order. The last batch may be partial."""
    if batch_size < 1:
        raise SettingsError("the batch size must be at least 1")
    batch_expr = f"(_place - 1) div {batch_size} + 1 AS {quote_identifier(output_col)}"
    return materialize(
        with_row_numbers(df, [], [key], "_place").selectExpr(
            *quote_identifiers(df.columns), batch_expr
        )
    )


def _rank_randomly(
    df: DataFrame, by: Sequence[str], draw_expr: str, key: str
) -> DataFrame:
    draws_df = df.selectExpr("*", f"{draw_expr} AS _draw")
    return with_row_numbers(draws_df, by, ["_draw", key], "_place", size="_size")


def _assign_folds_by_rank(
    df: DataFrame,
    by: Sequence[str],
    label_expr: str,
    draw_expr: str,
    key: str,
    num_folds: int,
) -> DataFrame:
    """Assign the same blocks as :func:`_assign_folds_by_boundaries`, for any number of groups and labels."""
    strata_cols = [*by, "_label"]
    labelled_df = df.selectExpr("*", f"{label_expr} AS _label")
    sizes_df = labelled_df.groupBy(*quote_identifiers(strata_cols)).agg(
        expr("count(*) AS _rows")
    )
    offsets_df = sizes_df.selectExpr(
        *quote_identifiers(strata_cols),
        f"sum(_rows) {over(by, ['_label'])} - _rows AS _offset",
        f"sum(_rows) {over(by)} AS _total",
    )
    eligible_df = materialize(offsets_df.where(f"_total >= {num_folds}"))
    base_size = f"(_size div {num_folds})"
    remainder = f"(_size % {num_folds})"
    block_expr = f"""greatest((_place - 1) div ({base_size} + 1),
        (_place - 1 - {remainder}) div greatest({base_size}, 1))"""
    ranked_df = _rank_randomly(
        lookup(labelled_df, eligible_df, strata_cols, "inner"),
        strata_cols,
        draw_expr,
        key,
    )
    return ranked_df.selectExpr("*", f"_offset + {block_expr} AS _turn")


def _assign_folds_by_boundaries(
    df: DataFrame, label_expr: str, draw_expr: str, num_folds: int
) -> DataFrame | None:
    """Split each label into blocks, larger ones first, assigned to folds round-robin by ``_turn``.

    Each label starts at the fold after the previous label's last large block, which balances the
    fold sizes.
    """

    def get_block_starts(sizes: dict) -> dict:
        return {
            label: [
                k * (size // num_folds) + min(k, size % num_folds)
                for k in range(1, min(num_folds, size))
            ]
            for label, size in sizes.items()
        }

    selection = select_draws_at_ranks(
        df.selectExpr(f"{label_expr} AS pool", f"{draw_expr} AS draw"), get_block_starts
    )
    if selection is None or sum(selection[0].values()) < num_folds:
        return None
    sizes = dict(sorted(selection[0].items()))
    boundaries = selection[1]
    offsets = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
    draws_df = df.selectExpr(
        "*",
        f"cast({map_lookup(label_expr, boundaries)} AS array<bigint>) AS _cuts",
        f"{draw_expr} AS _draw",
    )
    blocks_df = with_searchsorted(draws_df, "_block", "_cuts", "_draw", num_folds - 1)
    return blocks_df.selectExpr(
        "*", f"bigint({map_lookup(label_expr, offsets)}) + _block AS _turn"
    )
