"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only DataFrame functions."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, struct
from pyspark.sql.types import IntegralType

from learnframe.errors import SettingsError
from learnframe.functions.sql import quote_identifier
from learnframe.llm.corpus import passthrough_columns
from learnframe.plans.ordering import with_running_sums

# Multiplier of the algorithm's 64-bit linear congruential generator (LCG).
LCG_MULTIPLIER = 2862933555777941757
# A key jumps about ln(shards) times. The probability that any 64-bit key exceeds this is < 1e-30.
MAX_JUMPS = 128
DOCUMENTS_PER_TASK = 20_000


def jump_hash(key: str, num_shards: int) -> str:
    """Build a SQL expression that maps a 64-bit key to its 0-based shard.

    When a shard is added, each key either stays in place or moves to the new shard. The LCG state
    is split into two 32-bit halves because SQL arithmetic must not overflow.
    """
    if not 1 <= num_shards < 1 << 31:
        raise SettingsError("the number of shards must be from 1 to 2^31 - 1")
    mask_32 = f"{(1 << 32) - 1}L"
    multiplier_high = (LCG_MULTIPLIER >> 32) + 1
    multiplier_low = LCG_MULTIPLIER - (multiplier_high << 32)
    next_low = f"(s.low * {multiplier_low}L + 1)"
    next_high = f"((shiftright({next_low}, 32) + s.low * {multiplier_high}L + s.high * {multiplier_low}L) & {mask_32})"
    next_target = (
        f"floor((s.target + 1) * ({1 << 31}D / (shiftright({next_high}, 1) + 1)))"
    )
    state_template = "named_struct('high', {}, 'low', {}, 'shard', {}, 'target', {})"
    initial_state = state_template.format(
        f"shiftrightunsigned({key}, 32)", f"{key} & {mask_32}", "-1L", "0L"
    )
    next_state = state_template.format(
        next_high, f"{next_low} & {mask_32}", "s.target", next_target
    )
    return f"""aggregate(
        sequence(1, {min(num_shards, MAX_JUMPS)}),
        {initial_state},
        (s, jump) -> if(s.target < {num_shards}, {next_state}, s),
        s -> if(s.target < {num_shards}, raise_error('too many jumps'), int(s.shard)))"""


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add a shard column that depends only on ``key`` and the number of shards.

    No shuffle is required. Rows with equal keys share a shard, as do all rows with a null key, and
    integer keys map to the same shard regardless of type width. Other columns, including null,
    empty or long texts, have no effect. An existing ``name`` column is replaced, and empty input
    gives an empty result.
    """
    key_expr = quote_identifier(key)
    if isinstance(df.selectExpr(key_expr).schema[0].dataType, IntegralType):
        key_expr = f"bigint({key_expr})"
    shard_expr = jump_hash(f"xxhash64({key_expr})", num_shards)
    return df.selectExpr(
        *passthrough_columns(df, [name]), f"{shard_expr} AS {quote_identifier(name)}"
    )


def assign_slots(
    df: DataFrame, num_shards: int, key: str = "doc_id", order: Column | None = None
) -> DataFrame:
    """Apply :func:`assign_shards` and add ``slot``, a contiguous 0-based row number per shard.

    Rows are sorted by ``order``, or by the key if omitted, with nulls first. Tied rows, including
    duplicates, are all preserved and get consecutive slots in arbitrary order. Large shards are
    numbered across multiple tasks.
    """
    passthrough = passthrough_columns(df, ["shard", "slot"])
    sort_key = col(quote_identifier(key)) if order is None else order
    wrapped = df.select(struct("*"), quote_identifier(key), sort_key).toDF(
        "row", "key", "place"
    )
    sharded = assign_shards(wrapped, num_shards, "key")
    numbered = with_running_sums(
        sharded, ["shard"], ["place"], {"n": "1"}, task_rows=DOCUMENTS_PER_TASK
    )
    return numbered.selectExpr(
        *(f"row.{name}" for name in passthrough), "shard", "n - 1 AS slot"
    )


def parquet_row_order(df: DataFrame) -> Column | None:
    """Return a sort key for the physical Parquet row order, or None if not read from Parquet."""
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return None
    return struct(
        length(metadata.file_name).alias("digits"),
        metadata.file_name,
        metadata.row_index,
    )


def shard_moves(
    df: DataFrame, old_num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding, with ``from_shard`` and ``to_shard`` columns.

    Rows with equal or null keys, including duplicates, move together or not at all, regardless of
    their text. Existing columns with those names are replaced. Empty input gives an empty result.
    """
    sharded = assign_shards(
        assign_shards(df, old_num_shards, key, "from_shard"),
        new_num_shards,
        key,
        "to_shard",
    )
    return sharded.where("from_shard != to_shard")
