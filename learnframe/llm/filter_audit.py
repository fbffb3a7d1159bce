"""Audit which documents each filter of a cleaning pipeline removes, for any filter order.

The texts are scanned once, and each filter writes a table of the ids that fail it. All metrics are
derived by joining with these tables. A prefix is the set of filters applied so far, encoded as a
bitmask. A document survives a prefix if it fails none of those filters (left-anti join). The next
filter's failures count as removed if they survive the prefix, and as redundant if the prefix has
already removed them (left-semi join). Label losses are the removed ids that have a given label.

The order within a prefix does not affect these counts, so five filters need only 32 prefixes to
cover their 120 orders. Ids are repartitioned before being exploded per prefix, and the exploded
rows are aggregated within each partition.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from learnframe.errors import SettingsError
from learnframe.functions.sql import (
    alias_expressions,
    columns,
    literal,
    over,
    quote_identifier,
    quote_identifiers,
)
from learnframe.llm.corpus import deduplicate_by_id, choose_partition_count
from learnframe.llm.workspace import stored, workspace
from learnframe.plans.lineage import new_temp_path, spread
from learnframe.plans.projections import with_expensive_columns

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The cost doubles with each filter, and eight filters already have 40,320 permutations.
MAX_FILTERS = 8
IDS_PER_TASK = 4_000_000
_COUNT_COLUMNS = ("kept", "removed", "redundant")


@dataclass(frozen=True)
class TextRule:
    """Filter that rejects documents matching a SQL predicate on ``text`` and the ``words`` array."""

    fails_if: str


@dataclass(frozen=True)
class ExactCopies:
    """Filter that rejects exact duplicates of a document with a smaller id.

    A duplicate is rejected even if another filter removes the original.
    """


Filter = TextRule | ExactCopies


@dataclass(frozen=True)
class FilterAudit:
    """The ``id`` and ``part`` of all ``documents`` and of those ``failing`` each filter.

    ``failures`` is the union of the ``failing`` tables, with each filter's bit flag in ``filter``.
    """

    documents: DataFrame
    failing: Mapping[str, DataFrame]
    failures: DataFrame

    @classmethod
    def run(
        cls,
        docs: DataFrame,
        filters: Mapping[str, Filter],
        output_dir: str | None = None,
        id_column: str = "doc_id",
        text_column: str = "text",
        part_column: str = "source",
    ) -> FilterAudit:
        """Apply the named filters to all documents and write the id tables to a new ``output_dir``.

        Texts are never truncated and are compared by SHA-256. Null texts and parts are treated as
        empty strings. A document passes a rule whose predicate evaluates to null. Rows with a null
        id are dropped, the rest are deduplicated by id, and other columns are ignored.
        """
        if not 1 <= len(filters) <= MAX_FILTERS:
            raise SettingsError(f"an audit takes from 1 to {MAX_FILTERS} filters")
        output_dir = output_dir or new_temp_path(docs.sparkSession, "filter-audit")
        normalized = docs.selectExpr(
            f"{quote_identifier(id_column)} AS id",
            f"coalesce(string({quote_identifier(part_column)}), '') AS part",
            f"coalesce({quote_identifier(text_column)}, '') AS text",
        )
        with workspace(docs.sparkSession) as materialize:
            evaluated = materialize(
                _judged(spread(deduplicate_by_id(normalized, "id", "text")), filters)
            )
            documents = stored(
                evaluated.select("id", "part"), f"{output_dir}/documents"
            )
            failing = {
                name: stored(
                    _find_rejected_docs(evaluated, rule, k),
                    f"{output_dir}/failing/filter={1 << k}",
                )
                for k, (name, rule) in enumerate(filters.items())
            }
        reader = docs.sparkSession.read.schema("id long, part string, filter int")
        return cls(documents, failing, reader.parquet(f"{output_dir}/failing"))

    def survivors(self, prefix: Sequence[str]) -> DataFrame:
        """Return the ``id`` and ``part`` of documents that pass every filter in ``prefix``."""
        self._check_order(prefix)
        tables = (self.failing[name] for name in prefix)
        return reduce(
            lambda acc, ids: acc.join(ids, "id", "left_anti"), tables, self.documents
        )

    def removals(self, prefix: Sequence[str], name: str) -> DataFrame:
        """Return the ``id`` and ``part`` of documents that filter ``name`` removes after ``prefix``."""
        self._check_order([*prefix, name])
        return self.survivors(prefix).join(self.failing[name], "id", "left_semi")

    def report(
        self,
        ids_by_label: Mapping[str, DataFrame] | None = None,
        orders: Sequence[Sequence[str]] | None = None,
        separator: str = "",
    ) -> DataFrame:
        """Return one row of counts, including zeros, per ``part``, ``filter_order`` and ``step``.

        ``orders`` defaults to all permutations of the filters. Each row counts the documents that
        are ``kept`` after the step, ``removed`` by it, or ``redundant`` (they fail ``filter_name``
        but were removed earlier). ``unique_fails`` counts documents that fail only that filter.
        ``shapley`` is the filter's removals summed over all permutations of all filters, which
        equals its Shapley value times the number of permutations.

        Each table in ``ids_by_label`` adds a ``<name>_lost`` column that counts the removals among
        its ids; duplicate, null and unknown ids are ignored. The result is empty if there are no
        documents.
        """
        orders = list(permutations(self.failing) if orders is None else orders)
        for order in orders:
            self._check_order(order)
        label_tables = {
            f"{name}_lost": ids.toDF("id") for name, ids in (ids_by_label or {}).items()
        }
        num_filters = len(self.failing)
        shapley_weights = [
            math.factorial(k) * math.factorial(num_filters - 1 - k)
            for k in range(num_filters)
        ]
        filter_window = over(["part", "filter"])
        filter_metrics = {
            "unique_fails": f"max_by(removed, prefix) {filter_window}",
            "shapley": f"sum(removed * {literal(shapley_weights)}[bit_count(prefix)]) {filter_window}",
        }
        steps = stored(self._step_counts(label_tables)).selectExpr(
            "*", *alias_expressions(filter_metrics)
        )
        return steps.join(
            self._steps_of(orders, separator), ["prefix", "filter"]
        ).select(
            "part",
            "filter_order",
            "step",
            *quote_identifiers(
                [
                    *_COUNT_COLUMNS,
                    "unique_fails",
                    *label_tables,
                    "shapley",
                    "filter_name",
                ]
            ),
        )

    @property
    def _bits(self) -> dict[str, int]:
        return {name: 1 << index for index, name in enumerate(self.failing)}

    def _check_order(self, order: Sequence[str]) -> None:
        if len(set(order) & set(self.failing)) < len(order):
            raise SettingsError(
                f"an order takes each of {list(self.failing)} at most once"
            )

    def _step_counts(self, label_tables: Mapping[str, DataFrame]) -> DataFrame:
        """Aggregate the counts by ``part``, ``prefix`` and each possible next ``filter``."""
        bits = literal(self._bits.values())
        num_partitions = choose_partition_count(
            self.documents, self.documents.count() // IDS_PER_TASK
        )
        failures = self.failures.repartition(num_partitions, "id")
        prior_failures = failures.selectExpr(
            "id AS failed_id", "filter AS failed"
        ).hint("merge")

        def count_by_prefix(ids: DataFrame, how: str) -> DataFrame:
            prefixes = f"explode({literal(range(1 << len(self.failing)))}) AS prefix"
            exploded = ids.sortWithinPartitions("id").selectExpr("*", prefixes)
            joined = exploded.where("prefix & filter = 0").join(
                prior_failures, expr("id = failed_id AND prefix & failed != 0"), how
            )
            return joined.groupBy("part", "prefix", "filter").count()

        all_docs = self.documents.selectExpr("*", "0 AS filter").repartition(
            num_partitions, "id"
        )
        last_filters = f"explode(filter({bits}, bit -> prefix & bit != 0)) AS last"
        counts_by_metric = {
            "kept": count_by_prefix(all_docs, "left_anti")
            .selectExpr("*", last_filters)
            .selectExpr("part", "prefix ^ last AS prefix", "last AS filter", "count"),
            "removed": count_by_prefix(failures, "left_anti"),
            "redundant": count_by_prefix(failures, "left_semi"),
        }
        for name, ids in label_tables.items():
            labelled_failures = failures.join(ids.hint("merge"), "id", "left_semi")
            counts_by_metric[name] = count_by_prefix(labelled_failures, "left_anti")
        all_steps = (
            self.documents.select("part")
            .distinct()
            .selectExpr(
                "*", f"explode(sequence(0, {sum(self._bits.values())})) AS prefix"
            )
            .selectExpr(
                "*", f"explode(filter({bits}, bit -> prefix & bit = 0)) AS filter"
            )
        )
        for name, counts in counts_by_metric.items():
            all_steps = all_steps.unionByName(
                counts.withColumnRenamed("count", name), True
            )
        sums = {
            name: f"coalesce(sum({quote_identifier(name)}), 0)"
            for name in counts_by_metric
        }
        return all_steps.groupBy("part", "prefix", "filter").agg(*columns(sums))

    def _steps_of(self, orders: Sequence[Sequence[str]], separator: str) -> DataFrame:
        bits = self._bits
        fields = dict.fromkeys(["filter_order", "filter_name"], pa.string())
        fields |= dict.fromkeys(["step", "prefix", "filter"], pa.int32())
        steps = (
            (
                separator.join(order),
                name,
                index + 1,
                sum(map(bits.get, order[:index])),
                bits[name],
            )
            for order in orders
            for index, name in enumerate(order)
        )
        table = pa.Table.from_pylist(
            [dict(zip(fields, step)) for step in steps], pa.schema(fields)
        )
        return self.documents.sparkSession.createDataFrame(table)


def _judged(texts: DataFrame, filters: Mapping[str, Filter]) -> DataFrame:
    """Compute each text's SHA-256 digest and a failure flag for each text rule."""
    failure_flags = {
        f"fails{index}": rule.fails_if
        for index, rule in enumerate(filters.values())
        if isinstance(rule, TextRule)
    }
    tokenized = with_expensive_columns(
        texts, {"words": f"regexp_extract_all(text, {literal(WORD_PATTERN)}, 0)"}
    )
    return tokenized.selectExpr(
        "bigint(id) AS id",
        "part",
        "unhex(sha2(text, 256)) AS digest",
        *alias_expressions(failure_flags),
    )


def _find_rejected_docs(
    evaluated: DataFrame, rule: Filter, rule_index: int
) -> DataFrame:
    if isinstance(rule, TextRule):
        return evaluated.where(f"fails{rule_index}").select("id", "part")
    # The minimum id is aggregated map-side, so heavily duplicated texts do not skew the shuffle.
    first_ids = evaluated.groupBy("digest").agg(F.min("id").alias("id"))
    return evaluated.select("id", "part").join(
        first_ids.hint("merge"), "id", "left_anti"
    )
