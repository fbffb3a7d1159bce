"""Training passes over the cached shards of groups that are too large for one task.

In each pass, every bundle of adjacent shards produces a summary, the summaries are combined by tree
aggregation, and all unfinished groups advance one step. Summaries are always combined in the same
order, so results are reproducible.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import count, groupby
from operator import attrgetter
from pickle import loads
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from learnframe.kernels import records
from learnframe.kernels.base import Learner
from learnframe.plans.lineage import materialize, collect_single_row

# Maximum number of summaries merged at one node of the aggregation tree.
FAN_IN = 32
FEW_GROUPS = 16
# Annotated shards can be recomputed from their lineage, so they are checkpointed only this often.
ANNOTATIONS_PER_CHECKPOINT = 4
# Soft limit: an Arrow batch of shards, states or summaries ends with the record that reaches it.
BATCH_BYTES = 1 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

SHARD_COLUMNS = ("group", "bundle", "shard")
_STATE_COLUMNS = ("group", "state", "brief")
_SUMMARY_COLUMNS = ("group", "part", "bundle", "summary")


class PassRunner(ABC):
    """Base class for the training loop. Subclasses decide where per-group state is stored."""

    def __init__(self, learner: Learner, max_bundles: int) -> None:
        self.learner = learner
        self.most_bundles = max_bundles
        self._tasks: dict[Callable, Callable] = {}

    def run(self, shards_df: DataFrame) -> DataFrame:
        """Train to completion and return each ``group`` with its final ``parameters``."""
        cached_dfs = [self._placed(shards_df).persist()]
        try:
            with small_batches(shards_df.sparkSession):
                for taken in count(1):
                    if (trained_df := self._take_pass(cached_dfs[-1])) is not None:
                        return trained_df
                    if len(cached_dfs) > 1:
                        cached_dfs.pop(0).unpersist()
                    if (
                        annotated_df := self._annotated(cached_dfs[-1], taken)
                    ) is not None:
                        cached_dfs.append(self._placed(annotated_df).persist())
        finally:
            for df in cached_dfs:
                df.unpersist()

    def _annotated(self, shards_df: DataFrame, taken: int) -> DataFrame | None:
        """Return the learner-annotated shards if due after ``taken`` passes, else ``None``."""
        first_pass = self.learner.annotates_after
        interval = self.learner.annotates_every or math.inf
        if not first_pass or taken < first_pass or (taken - first_pass) % interval:
            return None
        annotated_df = self._map(shards_df, records.annotate, SHARD_COLUMNS)
        num_annotations = 1 + (taken - first_pass) // interval
        return (
            annotated_df
            if num_annotations % ANNOTATIONS_PER_CHECKPOINT
            else materialize(annotated_df)
        )

    @abstractmethod
    def _map(
        self, shards_df: DataFrame, func: Callable, output_cols: Sequence[str]
    ) -> DataFrame:
        """Apply ``func`` to the shards and states of the unfinished groups."""

    @abstractmethod
    def _take_pass(self, shards_df: DataFrame) -> DataFrame | None:
        """Run one training pass. Return the results if all groups have finished, else ``None``."""

    def _placed(self, shards_df: DataFrame) -> DataFrame:
        return shards_df

    def _records(
        self, rows: DataFrame, func: Callable, output_cols: Sequence[str], *args: Any
    ) -> DataFrame:
        if func not in self._tasks:
            self._tasks[func] = make_record_mapper(
                partial(func, self.learner), output_cols
            )
        return self._tasks[func](rows, *args)

    def _summaries(
        self,
        shards_df: DataFrame,
        max_per_group: int,
        func: Callable = records.summarize,
    ) -> DataFrame:
        """Compute this pass's summaries, tree-aggregated to at most ``max_per_group`` per group."""
        summaries_df = self._map(shards_df, func, _SUMMARY_COLUMNS)
        num_remaining = self.most_bundles
        while num_remaining > max_per_group:
            keyed_df = summaries_df.withColumn("parent", expr(f"bundle div {FAN_IN}"))
            sorted_df = sort_within_groups(
                keyed_df, ["group", "part", "parent"], "bundle"
            )
            summaries_df = self._records(sorted_df, records.add_up, _SUMMARY_COLUMNS)
            num_remaining = math.ceil(num_remaining / FAN_IN)
        return summaries_df


class DriverStateRunner(PassRunner):
    """Keeps at most ``FEW_GROUPS`` states on the driver and ships them in the task closures.

    If ``is_wide`` is set, executors finalize each part of the aggregated summaries separately, and
    only the results are collected to the driver.
    """

    def __init__(
        self,
        learner: Learner,
        max_bundles: int,
        groups: DataFrame,
        is_wide: bool = False,
    ) -> None:
        super().__init__(learner, max_bundles)
        self.is_wide = is_wide
        self.states = {
            row.group: records.build_initial_state(learner, row.profile)
            for row in groups.collect()
        }

    def _map(
        self, shards_df: DataFrame, func: Callable, output_cols: Sequence[str]
    ) -> DataFrame:
        active_states = {
            group: records.brief(self.learner, state)
            for group, state in self.states.items()
            if not state.parameters
        }
        return self._records(shards_df, func, output_cols, active_states)

    def _take_pass(self, shards_df: DataFrame) -> DataFrame | None:
        if self.is_wide:
            partials_df = self._summaries(
                shards_df, FAN_IN**2, records.summarize_in_parts
            )
            sorted_df = sort_within_groups(partials_df, ["group", "part"], "bundle")
            summaries_df = self._map(sorted_df, records.conclude, _SUMMARY_COLUMNS)
        else:
            summaries_df = self._summaries(shards_df, FAN_IN // len(self.states))
        for group, group_rows in groupby(
            sorted(summaries_df.collect()), attrgetter("group")
        ):
            state = self.states[group]
            total = self.learner.added(
                records.deserialize(row.summary) for row in group_rows
            )
            self.learner.sized(state.sizes).advance(state, total)
        if not all(state.parameters for state in self.states.values()):
            return None
        parameters = list(map(records.stored_parameters, self.states.values()))
        table = pa.table({"group": list(self.states), "parameters": parameters})
        return shards_df.sparkSession.createDataFrame(table)


class DistributedStateRunner(PassRunner):
    """Keeps any number of states in a DataFrame and joins them to the pre-partitioned shards."""

    def __init__(
        self, learner: Learner, max_bundles: int, groups: DataFrame, num_tasks: int
    ) -> None:
        super().__init__(learner, max_bundles)
        self.tasks = num_tasks
        self.places = groups.selectExpr(
            "group", "explode(sequence(0L, bundles - 1)) AS bundle"
        )
        initial_states_df = self._records(groups, records.start, _STATE_COLUMNS)
        self.states = materialize(initial_states_df)
        self.finished: list[DataFrame] = []

    def _placed(self, shards_df: DataFrame) -> DataFrame:
        partitioned_df = shards_df.repartition(self.tasks, "group", "bundle")
        return partitioned_df.sortWithinPartitions(*SHARD_COLUMNS)

    def _map(
        self, shards_df: DataFrame, func: Callable, output_cols: Sequence[str]
    ) -> DataFrame:
        group_states_df = self.states.selectExpr("group", "brief AS state")
        bundle_states_df = self.places.join(group_states_df, "group").hint(
            "shuffle_hash"
        )
        joined_df = shards_df.join(bundle_states_df, ["group", "bundle"])
        return self._records(joined_df, func, output_cols, {})

    def _take_pass(self, shards_df: DataFrame) -> DataFrame | None:
        totals_df = self._summaries(shards_df, 1).join(
            self.states.drop("brief"), "group"
        )
        output_cols = [*_STATE_COLUMNS, "parameters"]
        updated_df = materialize(self._records(totals_df, records.advance, output_cols))
        num_finished, num_active = collect_single_row(
            updated_df.selectExpr("count(parameters)", "count(state)")
        )
        if num_finished:
            self.finished.append(
                updated_df.where("state IS NULL").select("group", "parameters")
            )
        self.states = updated_df.where("state IS NOT NULL").select(*_STATE_COLUMNS)
        return None if num_active else reduce(DataFrame.unionByName, self.finished)


def record_schema(column_names: Sequence[str]) -> StructType:
    return from_arrow_schema(records.record_to_table({}, column_names).schema)


def make_record_mapper(
    func: Callable, output_cols: Sequence[str]
) -> Callable[..., DataFrame]:
    """Return a mapper that calls ``func(*args, records)`` on each partition of a DataFrame.

    The function is pickled by value and is the same in every pass, so it is serialized only once.
    """

    def process_batches(batches, *args):
        for result in func(*args, records.iter_records(batches)):
            yield from records.record_to_table(result, output_cols).to_batches()

    pickled_func = cloudpickle.dumps(process_batches)
    schema = record_schema(output_cols)

    def map_records(rows: DataFrame, *args: Any) -> DataFrame:
        return rows.mapInArrow(
            lambda batches: loads(pickled_func)(batches, *args), schema
        )

    return map_records


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batch size within the block, so tasks receive large records one at a time.

    This affects only the calling thread's jobs, and a size set on the session takes precedence.
    """
    context = spark.sparkContext
    previous_value = context.getLocalProperty(_BATCH_BYTES_CONFIG_KEY)
    context.setLocalProperty(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    try:
        yield
    finally:
        context.setLocalProperty(_BATCH_BYTES_CONFIG_KEY, previous_value)


def sort_within_groups(table: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Repartition and sort by key, so tasks can stream each key's rows without buffering them."""
    return table.repartition(*by).sortWithinPartitions(*by, order)
