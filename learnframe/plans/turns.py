"""Single-pass online learning in arrival order, for any number of groups of any size.

Each group's rows are numbered and bucketed by row number into the blocks of a ``BlockLearner``.
Block size grows with the number of preceding rows, so about 100 blocks cover any table. Training
runs in rounds (the ``turn`` column), with all groups in parallel. In each round a group trains on
either several small blocks, in one size-bounded piece, or one large block, whose pieces are
summarised in parallel and merged by tree aggregation. A round reads only its own rows.

Input rows have the keys, ``ROW_KEY``, ``FEATURES_COL`` and ``CLASS_COL``. A state table has the
keys, the number of rows ``learned``, the ``parameters`` and the ``memory``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by, struct
from pyspark.sql.pandas.types import from_arrow_schema

from learnframe.fields import ROW_KEY
from learnframe.functions.sql import literal, quote_identifiers
from learnframe.kernels import blocks
from learnframe.kernels.blocks import BLOCK_COL, LEARNED_COL, BlockLearner
from learnframe.kernels.records import CLASS_COL, FEATURES_COL
from learnframe.plans import passes
from learnframe.plans.joins import lookup, upsert
from learnframe.plans.lineage import collect_at_most, materialize, temporary_folder
from learnframe.plans.ordering import with_running_sums
from learnframe.plans.projections import with_searchsorted
from learnframe.plans.shards import group_id, restore_group_keys

PIECE_ROWS = 50_000
STATE_COLUMNS = ("learned", "parameters", "memory")


def create_empty_states(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Create an empty state table with the same key columns as ``rows``."""
    state_exprs = (
        "0L AS learned",
        "string(NULL) AS parameters",
        "binary(NULL) AS memory",
    )
    return rows.limit(0).selectExpr(*quote_identifiers(keys), *state_exprs)


def with_blocks(
    rows: DataFrame, keys: Sequence[str], learner: BlockLearner, states: DataFrame
) -> DataFrame:
    """Add each row's count of preceding labelled rows (``LEARNED_COL``) and its ``BLOCK_COL``."""
    is_labelled = f"int({CLASS_COL} IS NOT NULL)"
    counted = with_running_sums(rows, keys, [ROW_KEY], {"_through": is_labelled})
    offset = "learned" if learner.continues_blocks else "0L"
    numbered = lookup(
        counted,
        states.selectExpr(*quote_identifiers(keys), f"{offset} AS _earlier"),
        keys,
    )
    numbered = numbered.fillna({"_earlier": 0}).withColumn(
        LEARNED_COL, expr(f"_earlier + _through - {is_labelled}")
    )
    return _with_bucket_index(numbered, BLOCK_COL, learner.block_starts(), LEARNED_COL)


def train_in_rounds(
    rows: DataFrame, keys: Sequence[str], learner: BlockLearner, states: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the updated states of groups with rows, and each block's starting ``parameters``."""
    spark = rows.sparkSession
    starts = _get_round_starts(learner.block_starts())
    assigned = _placed(with_blocks(rows, keys, learner, states), keys, starts)
    round_results = [spark.createDataFrame(blocks.STEP_SCHEMA.empty_table())]
    current_states = states.select(group_id(keys).alias("group"), *STATE_COLUMNS)
    with passes.small_batches(spark), temporary_folder(spark, "turns") as temp_dir:
        assigned.write.partitionBy("turn").parquet(temp_dir)
        assigned = spark.read.schema(assigned.schema).parquet(temp_dir)
        pieces = materialize(assigned.select("turn", "group", "piece").distinct())
        rounds = collect_at_most(
            pieces.groupBy("turn").max("piece"), len(starts), "turns"
        )
        for round_index, max_piece in sorted(rounds):
            round_inputs = (
                df.where(f"turn = {round_index}") for df in (assigned, pieces)
            )
            current_states = materialize(
                _train_round(*round_inputs, current_states, learner, max_piece)
            )
            round_results.append(current_states)
    all_rounds = reduce(DataFrame.union, round_results)
    latest_state = max_by(struct(*STATE_COLUMNS), "learned").alias("last")
    final_states = (
        all_rounds.groupBy("group").agg(latest_state).select("group", "last.*")
    )
    history = all_rounds.selectExpr("group", "inline(history)")
    return restore_group_keys(final_states, rows, keys), restore_group_keys(
        history, rows, keys
    )


def add_next_blocks(
    history: DataFrame, keys: Sequence[str], learner: BlockLearner, states: DataFrame
) -> DataFrame:
    """Add each group's current block to the history, in case it has only unlabelled rows so far."""
    current_blocks = _with_bucket_index(
        states, BLOCK_COL, learner.block_starts(), "learned"
    )
    return upsert(
        current_blocks.selectExpr(*quote_identifiers(history.columns)),
        history,
        [*keys, BLOCK_COL],
    )


def _get_round_starts(block_starts: Sequence[int]) -> list[int]:
    """Return round start offsets. Each round has all whole blocks that fit a piece, at least one."""
    starts = [0]
    for start, end in zip(block_starts[1:], block_starts[2:]):
        if end - starts[-1] > PIECE_ROWS:
            starts.append(start)
    return starts


def _with_bucket_index(
    rows: DataFrame, name: str, starts: Sequence[int], number: str
) -> DataFrame:
    boundaries = f"cast({literal(starts[1:])} AS array<bigint>)"
    return with_searchsorted(rows, name, boundaries, number, len(starts))


def _placed(
    numbered: DataFrame, keys: Sequence[str], starts: Sequence[int]
) -> DataFrame:
    """Assign each row a round, relative to its group's first in this input, and a 0-based piece."""
    bucketed = _with_bucket_index(numbered, "_own", starts, LEARNED_COL)
    bucketed = _with_bucket_index(bucketed, "_first", starts, "_earlier")
    round_start = f"greatest({literal(starts)}[_own], _earlier)"
    return bucketed.select(
        group_id(keys).alias("group"),
        expr(f"({LEARNED_COL} - {round_start}) div {PIECE_ROWS} AS piece"),
        *(LEARNED_COL, BLOCK_COL, FEATURES_COL, CLASS_COL),
        expr("_own - _first AS turn"),
    )


def _train_round(
    rows: DataFrame,
    pieces: DataFrame,
    states: DataFrame,
    learner: BlockLearner,
    max_piece: int,
) -> DataFrame:
    """Train one round. All pieces get the group's ``parameters``; only the first gets ``memory``."""
    piece_states = pieces.join(states.hint("merge"), "group", "left").selectExpr(
        "group", "piece", "parameters", "if(piece = 0, memory, NULL) AS memory"
    )
    part_schema = from_arrow_schema(blocks.PART_SCHEMA)
    step_schema = from_arrow_schema(blocks.STEP_SCHEMA)
    cogrouped = rows.groupBy("group", "piece").cogroup(
        piece_states.groupBy("group", "piece")
    )
    summaries = cogrouped.applyInArrow(
        lambda piece, state: blocks.summarize_piece(learner, piece, state), part_schema
    )
    while max_piece >= passes.FAN_IN:
        with_parent = summaries.withColumn("parent", expr(f"piece div {passes.FAN_IN}"))
        per_parent = passes.sort_within_groups(
            with_parent, ["group", "parent"], "piece"
        )
        summaries = per_parent.mapInArrow(
            partial(blocks.merge_parts, learner), part_schema
        )
        max_piece //= passes.FAN_IN
    per_group = passes.sort_within_groups(summaries, ["group"], "piece")
    return per_group.mapInArrow(partial(blocks.finish_turn, learner), step_schema)
