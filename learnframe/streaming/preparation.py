"""Encoding and sampling of streams."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from learnframe.errors import SettingsError
from learnframe.fields import Header
from learnframe.operators.encoding import Encoder
from learnframe.operators.profiling import declare_domains
from learnframe.operators.sampling import (
    RANDOM_KEY,
    take_lowest_random_keys,
    with_safety_margin,
    with_random_key,
)
from learnframe.operators.validation import require_columns
from learnframe.plans.joins import lookup
from learnframe.plans.ordering import first_rows
from learnframe.streaming.keyed import track_top_k_per_key, read_top_k_rows
from learnframe.streaming.state import State, StreamHome

SAMPLE_ROWS_PER_KEY = 2000


def encode_stream(
    stream: DataFrame,
    header: Header,
    row_key: str,
    home: StreamHome,
    cache_size: int = 100,
) -> StreamingQuery:
    """Encode rows and append them to the output, using a header frozen at the start of the stream.

    If the header has undeclared domains, rows are buffered until ``cache_size`` have arrived, and
    the domains are inferred from the first ``cache_size`` rows. Once the header is frozen, the
    state is never written again.
    """
    require_columns(stream, [row_key, *header.names], "the stream")
    has_all_domains = all(
        field.domain is not None for field in header.fields if field.is_nominal
    )
    if cache_size < 1 and not has_all_domains:
        raise SettingsError(
            "the cache size must be at least 1 while a domain is unknown"
        )

    def process_batch(state: State, batch_df: DataFrame) -> State | None:
        frozen_header = (
            Header.from_dict(state["frozen"]) if "frozen" in state else header
        )
        if not has_all_domains and "frozen" not in state:
            batch_df = (
                batch_df.unionByName(state["held"]) if "held" in state else batch_df
            )
            if batch_df.limit(cache_size).count() < cache_size:
                return {
                    "held": batch_df,
                    "header": header.to_dict(),
                    "row_key": row_key,
                }
            first_rows_df = first_rows(batch_df, [], [row_key], cache_size)
            frozen_header = declare_domains(first_rows_df, header, header.fields)
        home.append_once(
            Encoder(frozen_header).encode(batch_df, [row_key]),
            f"batch-{state['batch_id']}",
        )
        return None if "frozen" in state else {"frozen": frozen_header.to_dict()}

    return home.fold(header.typed(stream, [row_key]), process_batch)


def read_encoded_rows(spark: SparkSession, home: StreamHome) -> DataFrame:
    """Return all rows so far, encoded. Rows that are still buffered use an encoder fitted on them."""
    state = home.state(spark)
    if "held" not in state:
        return home.appended(spark)
    encoder = Encoder.learn(state["held"], Header.from_dict(state["header"]))
    return encoder.encode(state["held"], [state["row_key"]])


def sample_stream(
    stream: DataFrame, size: int, key: str, home: StreamHome, seed: int = 1
) -> StreamingQuery:
    """Maintain the sample that ``reservoir_sample`` would draw from all rows received so far."""
    if size < 1:
        raise SettingsError("the sample size must be at least 1")
    require_columns(stream, [key], "the stream")
    # Shard a large sample across several state keys, each keeping its share plus a safety margin.
    num_shards = math.ceil(size / SAMPLE_ROWS_PER_KEY)
    sharded_df = with_random_key(stream, key, seed).selectExpr(
        "*", f"pmod({RANDOM_KEY}, {num_shards}) AS _part"
    )
    rows_per_shard = min(size, math.ceil(with_safety_margin(size / num_shards)))
    settings = {"size": size, "key": key, "seed": seed}
    return track_top_k_per_key(
        sharded_df, ["_part"], (RANDOM_KEY, "0"), rows_per_shard, home, **settings
    )


def read_current_sample(spark: SparkSession, home: StreamHome) -> DataFrame:
    """Return the current sample from :func:`sample_stream`, with a ``rows_seen`` count column."""
    settings = home.state(spark)
    shards_df = read_top_k_rows(spark, home)
    sample_df = take_lowest_random_keys(
        shards_df.selectExpr("inline(rows)"), settings["size"], settings["key"]
    )
    return lookup(
        sample_df.drop(RANDOM_KEY, "_part"),
        shards_df.selectExpr("sum(seen) AS rows_seen"),
        [],
    )
