"""Utilities for checkpointing intermediate results so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from learnframe.errors import InputError, SettingsError
from learnframe.functions.sql import to_lossless_json, constant
from learnframe.sources.files import Folder, get_file_size

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
# Typical row group size. Files are splittable at row group boundaries.
ROW_GROUP_BYTES = 128 << 20
# Size estimates above this come from compounded guesses and are treated as unknown.
MAX_SIZE_ESTIMATE = 1 << 256

T = TypeVar("T")

_scoped_checkpoints: ContextVar[list[DataFrame] | None] = ContextVar(
    "short_lived", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    if not shared_dir:
        if context.master.partition("[")[0] != "local":
            raise SettingsError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="learnframe-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/learnframe/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from :func:`new_temp_path` and delete it on exit."""
    parent, _, name = new_temp_path(spark, purpose).rpartition("/")
    try:
        yield f"{parent}/{name}"
    finally:
        Folder(spark, parent).discard(name)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_dir(rows.sparkSession)
    checkpoint_df = _cap_size_estimate(rows.checkpoint())
    if (checkpoints := _scoped_checkpoints.get()) is not None:
        checkpoints.append(checkpoint_df)
    return checkpoint_df


def release(checkpoint_df: DataFrame) -> None:
    """Delete the files written by :func:`materialize`. Call only once nothing reads them."""
    checkpoint_path = (
        checkpoint_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    parent, _, name = checkpoint_path.rpartition("/")
    Folder(checkpoint_df.sparkSession, parent).discard(name)


@contextmanager
def short_lived_results() -> Iterator[None]:
    """Track the checkpoints that :func:`materialize` creates in the block; delete them on exit."""
    checkpoints: list[DataFrame] = []
    token = _scoped_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for checkpoint_df in checkpoints:
            release(checkpoint_df)


def run_with_checkpoint_cleanup(func: Callable[[], T]) -> T:
    """Call ``func`` and delete the checkpoints it created, except those its result depends on."""
    checkpoints: list[DataFrame] = []
    context = copy_context()
    context.run(_scoped_checkpoints.set, checkpoints)
    referenced_ids: set[int] = set()
    try:
        result = context.run(func)
        referenced_ids = set(_upstream_checkpoint_ids(result) if checkpoints else ())
        return result
    finally:
        for checkpoint_df in checkpoints:
            if referenced_ids.isdisjoint(_upstream_checkpoint_ids(checkpoint_df)):
                release(checkpoint_df)
            elif (outer_checkpoints := _scoped_checkpoints.get()) is not None:
                outer_checkpoints.append(checkpoint_df)


def materialize_per_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize a DataFrame with one row per key, or inline it as a literal if it has no keys."""
    if keys:
        return materialize(df)
    row = collect_single_row(df.select(to_lossless_json("struct(*)")))
    dummy_df = df.sparkSession.sql("VALUES (1)").limit(1 if row else 0)
    return dummy_df.select(constant(row and row[0], df.schema).alias("row")).select(
        "row.*"
    )


def collect_single_row(df: DataFrame) -> Row | None:
    """Return the only row, or ``None`` if empty. Raise ``InputError`` if there are several."""
    return next(iter(collect_at_most(df, 1, "row where one is expected")), None)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``InputError`` rather than truncating if they exceed ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise InputError(f"there are more than {limit} {description}")
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def spread(rows: DataFrame) -> DataFrame:
    """Repartition for expensive per-row work if the input files have fewer splits than cores."""
    num_cores = parallelism(rows)
    files = [] if rows.isStreaming else rows.inputFiles()
    if not 0 < len(files) < num_cores:
        return rows
    splits = sum(
        1 + get_file_size(rows.sparkSession, file) // ROW_GROUP_BYTES for file in files
    )
    return rows.repartition(num_cores) if splits < num_cores else rows


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _cap_size_estimate(checkpoint_df: DataFrame) -> DataFrame:
    """Reset a checkpoint's size estimate to unknown if it exceeds ``MAX_SIZE_ESTIMATE``.

    A checkpoint inherits its plan's size estimate, and a join multiplies the estimates of its
    inputs. In a loop that joins a DataFrame with one derived from it, the number of digits in the
    estimate would double on every iteration until the driver runs out of memory.
    """
    plan = checkpoint_df._jdf.queryExecution().logical()
    spark = checkpoint_df.sparkSession
    if plan.stats().sizeInBytes() <= MAX_SIZE_ESTIMATE:
        return checkpoint_df
    no_stats_jdf = spark._jsparkSession.internalCreateDataFrame(
        plan.rdd(), plan.schema(), False
    )
    return DataFrame(no_stats_jdf, spark)


def _upstream_checkpoint_ids(value: object) -> Iterator[int]:
    """Yield the RDD IDs of the checkpoints read by the DataFrames in a possibly nested value."""
    if isinstance(value, DataFrame):
        leaves = value._jdf.queryExecution().analyzed().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRDD":
                yield leaf.rdd().id()
    elif isinstance(value, Mapping | list | tuple):
        for item in value.values() if isinstance(value, Mapping) else value:
            yield from _upstream_checkpoint_ids(item)
