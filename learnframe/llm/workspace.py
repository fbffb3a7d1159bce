"""Intermediate tables materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from learnframe.plans.lineage import new_temp_path
from learnframe.sources.files import Folder
from learnframe.sources.tables import write_rows

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write the rows as a new table, by default under ``spark.checkpoint.dir``, and read it back.

    The shuffle files behind the table are no longer needed, so Spark drops them at once instead
    of at some later garbage collection. A job's steps thus never add up on the executors' disks.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_rows(df, path or new_temp_path(spark, "table"))
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of :func:`stored` that writes to a temporary folder, deleted on exit."""
    parent, _, name = new_temp_path(spark, "work").rpartition("/")
    table_ids = itertools.count()
    try:
        yield lambda df: stored(df, f"{parent}/{name}/{next(table_ids)}")
    finally:
        Folder(spark, parent).discard(name)
