"""Radix selection by rank over uniform 64-bit draws, without shuffling or sorting the rows."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from learnframe.functions.sql import map_lookup

BITS_PER_PASS = 10
MAX_SOUGHT = 256

Ranks = Mapping[str, Sequence[int]]


class _RankBucket(NamedTuple):
    """A pool's draws that share a bit ``prefix``, with their count and the target rank among them."""

    pool: str
    prefix: int
    rows: int
    rank: int


def select_draws_at_ranks(
    draws_df: DataFrame, choose_ranks: Callable[[dict[str, int]], Ranks]
) -> tuple[dict[str, int], Ranks] | None:
    """Return each ``pool``'s row count and its ``draw`` at the 0-based ranks from ``choose_ranks``.

    Each pass builds a histogram of the next bits of the draws, restricted to the buckets that
    contain a target rank. A trillion rows take four passes, and only counts are shuffled. Returns
    ``None`` if there are more than ``MAX_SOUGHT`` pools or ranks.
    """
    shift = 64 - BITS_PER_PASS
    counts = defaultdict(dict)
    for row in (
        _count_by_prefix(draws_df, shift)
        .limit((MAX_SOUGHT << BITS_PER_PASS) + 1)
        .collect()
    ):
        counts[row.pool][row.prefix] = row.n
    pool_sizes = {pool: sum(histogram.values()) for pool, histogram in counts.items()}
    ranks = choose_ranks(pool_sizes)
    if max(len(pool_sizes), sum(map(len, ranks.values()))) > MAX_SOUGHT:
        return None

    buckets = [
        _find_rank_bucket(pool, rank, counts[pool])
        for pool in ranks
        for rank in ranks[pool]
    ]
    while buckets and shift:
        target_prefixes = map_lookup("pool", _get_prefixes_by_pool(buckets, ranks))
        candidates_df = draws_df.where(
            f"array_contains({target_prefixes}, shiftright(draw, {shift}))"
        )
        all_buckets_small = all(bucket.rows <= 1 << BITS_PER_PASS for bucket in buckets)
        num_bits = shift if all_buckets_small else min(shift, BITS_PER_PASS)
        shift -= num_bits
        counts = defaultdict(dict)
        for row in _count_by_prefix(candidates_df, shift).collect():
            counts[row.pool, row.prefix >> num_bits][row.prefix] = row.n
        buckets = [
            _find_rank_bucket(b.pool, b.rank, counts[b.pool, b.prefix]) for b in buckets
        ]
    return pool_sizes, _get_prefixes_by_pool(buckets, ranks)


def _count_by_prefix(draws_df: DataFrame, shift: int) -> DataFrame:
    prefixes_df = draws_df.selectExpr("pool", f"shiftright(draw, {shift}) AS prefix")
    return prefixes_df.groupBy("pool", "prefix").agg(expr("count(*) AS n"))


def _find_rank_bucket(pool: str, rank: int, counts: Mapping[int, int]) -> _RankBucket:
    prefixes = sorted(counts)
    offsets = list(accumulate((counts[prefix] for prefix in prefixes), initial=0))
    idx = bisect_right(offsets, rank) - 1
    return _RankBucket(pool, prefixes[idx], counts[prefixes[idx]], rank - offsets[idx])


def _get_prefixes_by_pool(
    buckets: Sequence[_RankBucket], pools: Iterable[str]
) -> Ranks:
    return {
        pool: [bucket.prefix for bucket in buckets if bucket.pool == pool]
        for pool in pools
    }
