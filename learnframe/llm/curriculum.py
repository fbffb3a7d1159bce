"""Mix data sources with weights that change during training, using only DataFrame functions.

A source's schedule lists its weight at evenly spaced knots from the start of training (0) to the
end (1), with linear interpolation between them. The schedule's integral determines the source's
share of the word budget, and its cumulative integral determines how many words are due at each
point in training. A document's position is the point at which that cumulative demand reaches the
document's middle word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnframe.errors import SettingsError
from learnframe.functions.sql import literal, quote_identifier
from learnframe.llm.corpus import deduplicate_by_id, passthrough_columns
from learnframe.llm.workspace import stored, workspace
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import collect_single_row, spread
from learnframe.plans.ordering import with_running_sums

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Wrapping the join key in a struct makes joins on source null-safe.
SOURCE_KEY = "struct(source) AS source_key"


@dataclass(frozen=True)
class Curriculum:
    """A sampling plan specifying how much of each document to read, and when.

    ``documents`` has one row per document: its id, ``source``, ``size``, and its source's
    ``source_size`` and ``target``, with all sizes in words. ``readings`` has one row per read of a
    document: its id, ``size``, zero-based ``epoch``, ``position`` (0 to 1) and the number of words
    ``taken``. Each reading covers the whole document, except that the one with which a source
    reaches its target may be partial.
    """

    documents: DataFrame
    readings: DataFrame
    rows: DataFrame
    id_column: str

    def in_training_order(self) -> DataFrame:
        """Return the input row for each reading, with ``epoch``, ``position`` and ``taken``.

        Rows are range-partitioned and sorted by position, so output files are in training order.
        """
        return self._sorted_rows(self.readings, ["epoch", "position", "taken"])

    def whole_documents(self) -> DataFrame:
        """Return whole documents ordered as in :meth:`in_training_order`, with only input columns.

        Partial readings that cover at least half of a document are rounded up to the whole
        document; the rest are dropped.
        """
        return self._sorted_rows(self.readings.where("2 * taken >= size"), [])

    def _sorted_rows(self, readings: DataFrame, added_columns: list[str]) -> DataFrame:
        quoted_id = quote_identifier(self.id_column)
        keyed_df = self.rows.selectExpr(
            f"bigint({quoted_id}) AS id", "struct(*) AS row"
        )
        joined_df = keyed_df.join(
            readings.withColumnRenamed(self.id_column, "id"), "id"
        )
        input_columns = (
            f"row.{name}" for name in passthrough_columns(self.rows, added_columns)
        )
        return joined_df.orderBy("position", "id", "epoch").selectExpr(
            *input_columns, *added_columns
        )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Curriculum:
    """Allocate ``budget`` times the corpus word count across sources and schedule each reading.

    ``schedules`` has one row per ``source`` with its ``weights``, a non-empty numeric array. Each
    source is capped at ``max_epochs`` passes, and any shortfall is redistributed to the others by
    weight. Documents within a source are ordered by a seeded hash of their id, and ties in position
    are broken by the smaller id, so the plan is deterministic.

    A null source is treated like any other, and a source without a schedule gets no budget. Null
    and empty texts have no words and are never read; long texts are counted in full. Rows with a
    null id are dropped, rows are deduplicated by id, and an empty input yields an empty plan. Added
    columns replace existing columns of the same name.
    """
    if not (0 <= budget < math.inf and 0 < max_epochs < math.inf):
        raise SettingsError(
            "budget must not be negative, and max_epochs must be positive"
        )
    docs = deduplicate_by_id(docs, id_column, text_column)
    doc_sizes = spread(docs).selectExpr(
        f"bigint({quote_identifier(id_column)}) AS id",
        f"{quote_identifier(source_column)} AS source",
        f"bigint(regexp_count(coalesce({quote_identifier(text_column)}, ''), {literal(WORD_PATTERN)})) AS size",
    )
    with workspace(docs.sparkSession) as materialize:
        curves = materialize(_integrate_schedules(schedules))
        _validate_schedules(curves)
        doc_sizes = materialize(doc_sizes).selectExpr(
            "*", SOURCE_KEY, f"xxhash64({seed}L, id) AS draw"
        )
        source_sizes = doc_sizes.groupBy("source_key").agg(
            F.sum("size").alias("source_size")
        )
        sources = materialize(source_sizes.join(curves, "source_key", "left"))
        sources = materialize(_allocate_word_budget(sources, budget, max_epochs))
        cumulative_df = with_running_sums(
            doc_sizes, ["source"], ["draw", "id"], {"through": "size"}
        )
        plan = lookup(cumulative_df, sources, ["source_key"]).selectExpr(
            f"id AS {quote_identifier(id_column)}",
            "source",
            "size",
            "source_size",
            "target",
            f"{_readings_expr(max_epochs)} AS readings",
        )
        plan = stored(plan)
    readings = plan.selectExpr(quote_identifier(id_column), "size", "inline(readings)")
    return Curriculum(plan.drop("readings"), readings, docs, id_column)


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each schedule with its cumulative integral ``areas`` per knot and mean ``weight``."""
    keyed_df = schedules.selectExpr(
        SOURCE_KEY, "cast(weights AS array<double>) AS given"
    )
    curves = keyed_df.selectExpr(
        "source_key", "if(size(given) = 1, given || given, given) AS weights"
    )
    next_area = "element_at(areas, -1) + (get(weights, k - 1) + get(weights, k)) / 2"
    knot_indices = "sequence(1, size(weights) - 1)"
    areas = f"aggregate({knot_indices}, array(0D), (areas, k) -> areas || array({next_area}))"
    curves = curves.selectExpr("*", f"{areas} AS areas")
    return curves.selectExpr(
        "*", "element_at(areas, -1) / (size(weights) - 1) AS weight"
    )


def _validate_schedules(curves: DataFrame) -> None:
    is_valid = (
        "size(weights) > 0 AND forall(weights, w -> w >= 0) AND weight < double('inf')"
    )
    all_valid_and_unique = (
        f"count_if({is_valid}) = count(*) AND count(DISTINCT source_key) = count(*)"
    )
    if not collect_single_row(curves.selectExpr(all_valid_and_unique))[0]:
        raise SettingsError(
            "a source takes one schedule of finite weights, none of them negative"
        )


def _allocate_word_budget(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate words in proportion to weight, capped at each source's capacity (water-filling).

    Sources are exhausted in order of capacity / weight. Assuming that a prefix of them is exhausted
    and the rest share the remaining budget never overestimates the words per unit of weight, so
    the maximum over all prefixes is the true rate.
    """
    capacity = f"source_size * {literal(float(max_epochs))}"
    word_budget = budget * (
        collect_single_row(sources.selectExpr("sum(source_size)"))[0] or 0
    )
    active_sources = sources.where("weight > 0").selectExpr(
        "source_key.source",
        "weight",
        f"{capacity} AS supply",
        f"{capacity} / weight AS dry_at",
    )
    running_sums = {"supplied": "supply", "weighed": "weight"}
    totals = {"all_weights": "weight"}
    cumulative_df = with_running_sums(
        active_sources, [], ["dry_at", "source"], running_sums, totals
    )
    remaining = f"{literal(float(word_budget))} - supplied + supply"
    words_per_weight = collect_single_row(
        cumulative_df.selectExpr(
            f"max(({remaining}) / (all_weights - weighed + weight))"
        )
    )[0]
    allocation = f"coalesce(weight, 0) * {literal(words_per_weight or 0.0)}"
    return sources.selectExpr("*", f"least({allocation}, {capacity}) AS target")


def _readings_expr(max_epochs: float) -> str:
    """Build the SQL for a document's readings from ``through``, its source's running word count."""
    word_offset = "epoch * source_size + through - size"
    words_taken = f"least(size, bigint(round(target)) - ({word_offset}))"
    target_area = (
        f"({word_offset} + {words_taken} / 2) / round(target) * element_at(areas, -1)"
    )
    epochs = (
        f"filter(sequence(0, {math.ceil(max_epochs) - 1}), epoch -> {words_taken} > 0)"
    )
    segment = f"size(filter(areas, area -> area < {target_area})) - 1"
    to_demand = f"epoch -> struct(epoch AS epoch, {words_taken} AS taken, {target_area} AS due, {segment} AS k)"
    # Cumulative demand is quadratic within a segment; this form of the root also handles zero slope.
    residual = "(d.due - areas[d.k])"
    intercept = "weights[d.k]"
    slope = "(weights[d.k + 1] - weights[d.k])"
    sqrt_discriminant = (
        f"sqrt(greatest({intercept} * {intercept} + 2 * {slope} * {residual}, 0D))"
    )
    position = f"(d.k + 2 * {residual} / ({intercept} + {sqrt_discriminant})) / (size(weights) - 1)"
    reading = f"struct(d.epoch AS epoch, {position} AS position, d.taken AS taken)"
    return f"transform(transform({epochs}, {to_demand}), d -> {reading})"
