"""Sufficient statistics for naive Bayes, and the log-probability expressions derived from them.

The statistics table has one row per group, ``class_label``, ``field_name`` and ``field_value``,
with ``n``, ``mean`` and ``scatter``. New groups and values can be added incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from learnframe.fields import Field, Header
from learnframe.functions.arrays import index_range
from learnframe.functions.sql import (
    add,
    array,
    columns,
    let,
    literal,
    quote_identifiers,
    string_array,
)
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import materialize, materialize_per_group
from learnframe.plans.moments import merged_moment_exprs, with_reference_points
from learnframe.plans.ordering import PRECEDING_ROWS_FRAME, SLICE, RangeSlices

ENTRY_KEYS = ("class_label", "field_name", "field_value")


def compute_statistics(
    rows: DataFrame, header: Header, keys: Sequence[str]
) -> DataFrame:
    """Aggregate labelled rows into the statistics table.

    Class counts are stored as a field whose only value is ''. Count-only entries have mean 0.
    """
    entries = ["struct(0 AS _field_no, '' AS field_value, 0D AS _value)"]
    for field_index, field in enumerate(header.predictors, 1):
        nominal_value, numeric_value = (
            (field.column, "0D") if field.is_nominal else ("''", field.number)
        )
        entries.append(
            f"struct({field_index} AS _field_no, {nominal_value} AS field_value, {numeric_value} AS _value)"
        )
    moments = {
        "n": "count(*)",
        "mean": "avg(_value)",
        "scatter": "regr_sxx(_value, _value)",
    }
    field_names = [header.target.name, *(field.name for field in header.predictors)]
    return (
        rows.where(f"{header.target.column} IS NOT NULL")
        .selectExpr("*", f"{header.target.place_in(header.labels)} AS _label_no")
        .selectExpr(*quote_identifiers(keys), "_label_no", f"inline({array(entries)})")
        .where("field_value IS NOT NULL AND _value IS NOT NULL")
        .groupBy(*quote_identifiers(keys), "_label_no", "_field_no", "field_value")
        .agg(*columns(moments))
        .selectExpr(
            *quote_identifiers(keys),
            f"{string_array(header.labels)}[_label_no] AS class_label",
            f"{literal(field_names)}[_field_no] AS field_name",
            "field_value",
            *moments,
        )
    )


class StatisticsArray:
    """Packs each group's statistics for the header's declared entries into a ``_cells`` array."""

    def __init__(self, header: Header, sd_expr: str) -> None:
        self.header = header
        self._sd = sd_expr
        label_entries = [(header.target.name, "")]
        for field in header.predictors:
            label_entries += [(field.name, value) for value in field.values or [""]]
        slots = [(label, *entry) for label in header.labels for entry in label_entries]
        self.slots = {slot: index for index, slot in enumerate(slots)}
        entry_type = ", ".join(f"{name}: string" for name in ENTRY_KEYS)
        entries_expr = array(
            f"struct({', '.join(map(literal, slot))})" for slot in slots
        )
        self.entries = f"cast({entries_expr} AS array<struct<{entry_type}>>)"

    def gather(self, statistics: DataFrame, keys: Sequence[str]) -> DataFrame:
        return materialize_per_group(
            self._gathered(self._numbered(statistics), keys), keys
        )

    def before_each_slice(
        self, slices: RangeSlices, base_cells: DataFrame | None
    ) -> DataFrame:
        """For each slice, merge the cells of the base model and all preceding slices in its group."""
        keys = [*slices.by, SLICE]
        slice_statistics = compute_statistics(slices.cut_rows, self.header, keys)
        cells = self._gathered(self._numbered(slice_statistics), keys)
        if base_cells:
            cells = cells.unionByName(base_cells.selectExpr("*", f"-1 AS {SLICE}"))
        moments = [
            "_cell.n",
            "if(_cell.n > 0, _cell.mean, NULL) AS mean",
            "_cell.scatter",
        ]
        exploded = cells.selectExpr(
            *quote_identifiers(keys), "posexplode(_cells) AS (_slot, _cell)"
        )
        slot_moments = exploded.selectExpr(*quote_identifiers(keys), "_slot", *moments)
        preceding_moments = merged_moment_exprs(
            ["mean"], slices.across(PRECEDING_ROWS_FRAME, ["_slot"])
        )
        cumulative = with_reference_points(
            slot_moments, [*slices.by, "_slot"], ["mean"]
        ).select(*quote_identifiers(keys), "_slot", *columns(preceding_moments))
        return self._gathered(cumulative.where(f"{SLICE} >= 0"), keys)

    def log_priors(self) -> list[str]:
        return [f"ln({cell}.n + 1)" for cell in self._per_label(self.header.target)]

    def log_densities(self, field: Field) -> list[str]:
        cells = self._per_label(field)
        has_enough_rows = " AND ".join(f"{cell}.n > 1" for cell in cells)
        z_scores = [f"(({field.number} - {cell}.mean) / {cell}.sd)" for cell in cells]
        return [
            f"if({has_enough_rows}, -0.5D * {z} * {z} - {cell}.log_sd, NULL)"
            for z, cell in zip(z_scores, cells)
        ]

    def log_shares(self, field: Field) -> list[str]:
        log_probs = []
        for label in self.header.labels:
            slots = [
                self.slots[label, field.name, value] for value in field.values or [""]
            ]
            smoothed_count = (
                f"get(_cells, {slots[0]} + {field.place_in(field.values)}).n + 1"
            )
            log_probs.append(
                f"ln(({smoothed_count}) / {add(f'_cells[{slot}].n + 1' for slot in slots)})"
            )
        return log_probs

    def _per_label(self, field: Field) -> list[str]:
        return [
            f"_cells[{self.slots[label, field.name, '']}]"
            for label in self.header.labels
        ]

    def _numbered(self, statistics: DataFrame) -> DataFrame:
        slot = f"int(array_position({self.entries}, struct({', '.join(ENTRY_KEYS)}))) - 1 AS _slot"
        return statistics.selectExpr("*", slot).where("_slot >= 0")

    def _gathered(
        self, indexed_statistics: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        moments = (
            f"struct(n, mean, scatter, {self._sd} AS sd, ln({self._sd}) AS log_sd)"
        )
        cell = f"if(n > 0, struct(_slot, {moments}), NULL)"
        empty_cell = (
            "struct(0L AS n, 0D AS mean, 0D AS scatter, NULL AS sd, NULL AS log_sd)"
        )
        dense_cells = f"transform({index_range(len(self.slots))}, _at -> coalesce(_found[_at], {empty_cell}))"
        cells = let("_found", f"map_from_entries(collect_list({cell}))", dense_cells)
        return indexed_statistics.groupBy(*quote_identifiers(keys)).agg(
            expr(f"{cells} AS _cells")
        )


def join_open_domain_counts(
    rows: DataFrame, statistics: DataFrame, header: Header, field_index: int
) -> tuple[DataFrame, list[str]]:
    """Join the counts of an open-domain predictor, which may have as many values as there are rows.

    Return the joined rows and one log-likelihood expression per label.
    """
    field = header.predictors[field_index]
    keys = header.keys
    label_indices = range(len(header.labels))
    counts_col = f"_matches{field_index}"
    totals_col = f"_totals{field_index}"
    smoothed_counts = array(
        f"sum(if(class_label = {literal(label)}, n, 0)) + 1" for label in header.labels
    )
    per_value = materialize(
        statistics.where(f"field_name = {literal(field.name)}")
        .groupBy(*quote_identifiers(keys), col("field_value").alias(field.name))
        .agg(*columns({counts_col: smoothed_counts}))
    )
    sums = {totals_col: array(f"sum({counts_col}[{k}])" for k in label_indices)}
    per_group = materialize_per_group(
        per_value.groupBy(*quote_identifiers(keys)).agg(*columns(sums)), keys
    )
    joined = lookup(lookup(rows, per_group, keys), per_value, [*keys, field.name])
    return joined, [f"ln({counts_col}[{k}] / {totals_col}[{k}])" for k in label_indices]
