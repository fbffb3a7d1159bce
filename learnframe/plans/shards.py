"""Iterative training of one model per group, for any number of groups of any size.

Rows are shuffled once into size-bounded partitions called pieces. A single-piece group is trained
directly. The pieces of larger groups become the shards that ``plans.passes`` iterates over.
A group's partitioning depends only on its own rows, so its model is independent of the other
groups and of the number of tasks that the pieces are distributed across.

Input rows have the keys, ``ROW_KEY``, ``FEATURES_COL`` (a struct in the learner's layout) and
``CLASS_COL``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, lit, xxhash64

from learnframe.fields import ROW_KEY
from learnframe.functions.sql import (
    LOSSLESS_JSON_OPTIONS,
    add,
    array,
    to_lossless_json,
    columns,
    column_list_sql,
    quote_identifiers,
)
from learnframe.kernels import records
from learnframe.kernels.base import MAX_DENSE_CELLS, OPEN, Learner
from learnframe.kernels.records import CLASS_COL, FEATURES_COL
from learnframe.kernels.weight_slices import weights_per_term
from learnframe.plans import passes
from learnframe.plans.joins import lookup, join_one_to_one
from learnframe.plans.lineage import (
    materialize,
    materialize_per_group,
    collect_single_row,
    parallelism,
)
from learnframe.plans.moments import stable_mean, stable_sd
from learnframe.plans.weight_slices import fit_in_slices

SHARD_ROWS = 12_500
# Groups with more shards than this combine adjacent shards into bundles of up to SHARDS_PER_TASK.
BUNDLES_PER_GROUP = 256
SHARDS_PER_TASK = 128
# A task buffers up to 100 checkpoint rows on the heap while reading or writing, and each shard of
# a sliced group takes several megabytes.
SLICED_SHARDS_PER_TASK = 8
# Above this total term count, training state stays distributed even if there are few groups.
SMALL_MODEL_MAX_TERMS = 500_000
# Above this term count, a group's summaries are about as large as its shards, so use fewer bundles.
WIDE_TERMS = 2048
# Maximum weights, across all labels and folds, in a single state of a wide model without keys.
FEW_WEIGHTS = 250_000


def group_id(keys: Sequence[str]) -> Column:
    """Serialize group keys of any type into a single JSON string column."""
    return to_lossless_json(f"struct({column_list_sql(keys)})") if keys else lit("{}")


def restore_group_keys(
    table: DataFrame, like: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Parse the :func:`group_id` in ``group`` back into key columns, typed as in ``like``."""
    if not keys:
        return table.drop("group")
    key_struct = from_json(
        "group", like.selectExpr(*quote_identifiers(keys)).schema, LOSSLESS_JSON_OPTIONS
    )
    return table.withColumn("group", key_struct).select(
        "group.*", *table.drop("group").columns
    )


def train_on_shards(
    rows: DataFrame,
    keys: Sequence[str],
    learner: Learner,
    previous: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Train one model per group and return the resulting tables by name.

    ``models`` has each group's keys and its model ``parameters`` as JSON. If any models are fitted
    by ``plans.weight_slices``, their weight rows are returned as ``weights``.
    ``previous`` holds existing models to resume training from.
    """
    groups = _compute_group_profiles(rows, keys, learner, previous)
    totals = groups.selectExpr(
        *("sum(bundles)", "ceil(sum(shards))", "sum(terms)"),
        *(
            "max(bundles) FILTER (WHERE NOT sliced)",
            "sum(pieces) FILTER (WHERE sliced)",
        ),
    )
    num_bundles, num_shards, num_terms, max_bundles, num_sliced = (
        n or 0 for n in collect_single_row(totals)
    )
    num_tasks = compute_task_count(num_bundles, num_shards, parallelism(rows))
    packed = _pack_shards(
        rows,
        groups,
        keys,
        learner,
        max(num_tasks, num_sliced // SLICED_SHARDS_PER_TASK),
    )
    if max_bundles > 1 or num_sliced:
        packed = materialize(packed)
    results, tables = [], {}
    if max_bundles > 1:
        unsliced_shards = packed.where("shard IS NOT NULL AND NOT sliced").select(
            *passes.SHARD_COLUMNS
        )
        results.append(
            _create_pass_runner(groups, keys, learner, num_tasks, max_bundles).run(
                unsliced_shards
            )
        )
    if num_sliced:
        # Bundles are hash-partitioned, so use several times as many tasks to make collisions rare.
        model_heads, weights = fit_in_slices(
            packed.where("sliced"), learner, 4 * num_tasks
        )
        results.append(model_heads)
        tables["weights"] = materialize(restore_group_keys(weights, groups, keys))
    if keys or not results:
        results.append(packed.where("shard IS NULL").select("group", "parameters"))
    models = restore_group_keys(reduce(DataFrame.unionByName, results), groups, keys)
    if num_terms > WIDE_TERMS:
        return tables | {"models": materialize(models)}
    return {"models": materialize_per_group(models, keys)}


def compute_task_count(num_bundles: int, num_shards: int, num_cores: int) -> int:
    """Return one task per core, or more to limit task size, capped at the number of bundles."""
    return max(1, min(num_bundles, max(num_cores, num_shards // SHARDS_PER_TASK)))


def with_shard_layout(
    groups: DataFrame, shard_rows: str, is_wide: str = "false"
) -> DataFrame:
    """Add each group's ``shards``, ``pieces``, ``per_bundle`` and ``bundles``, given ``_rows``."""
    bundle_size = f"if({is_wide}, sqrt(pieces / 2), pieces / {BUNDLES_PER_GROUP})"
    return groups.selectExpr(
        "*",
        f"_rows / {shard_rows} AS shards",
        "ceil(shards) AS pieces",
        f"least(ceil({bundle_size}), {SHARDS_PER_TASK}) AS per_bundle",
        "ceil(pieces / per_bundle) AS bundles",
    )


def _compute_group_profiles(
    rows: DataFrame, keys: Sequence[str], learner: Learner, previous: DataFrame | None
) -> DataFrame:
    """Compute each group's shard layout and the ``profile`` that initializes its learner."""
    codes = learner.layout.codes
    fields = [
        f"{FEATURES_COL}.{field.name}" for field in rows.schema[FEATURES_COL].dataType
    ]
    scalars = fields[: len(codes)]
    max_indices = [
        f"max({value})" if n == OPEN else str(n - 1) for value, n in zip(scalars, codes)
    ]
    max_indices += [f"max(array_max({vector}.key))" for vector in fields[len(codes) :]]
    scaling = f"""struct(
        {array(map(stable_mean, scalars))} AS means, {array(map(stable_sd, scalars))} AS sds,
        {stable_mean(CLASS_COL)} AS class_mean, {stable_sd(CLASS_COL)} AS class_sd,
        array(min({CLASS_COL}), max({CLASS_COL})) AS class_range)"""
    sizes = array(f"int(coalesce({max_index}, 0)) + 1" for max_index in max_indices)
    aggregations = {"_rows": "count(*)", "_scaling": scaling, "_sizes": sizes}
    groups = rows.groupBy(*quote_identifiers(keys)).agg(*columns(aggregations))
    profile = "_rows AS rows, _scaling AS scaling, _sizes AS sizes"
    if previous is not None:
        groups = join_one_to_one(groups, previous, keys, "left")
        profile += ", parameters AS previous"
    densified_indices = (
        range(len(codes), len(fields)) if learner.spells_out_vectors else ()
    )
    width = add([str(len(fields)), *(f"_sizes[{k}]" for k in densified_indices)])
    shard_rows = f"least({SHARD_ROWS}, ceil({MAX_DENSE_CELLS} / {width}))"
    terms = "aggregate(_sizes, 0L, (_sum, _size) -> _sum + _size + 1)"
    is_wide = f"{terms} > {WIDE_TERMS}"
    per_term = weights_per_term(learner)
    # With keys there can be any number of wide groups, and each must be independent of the others.
    exceeds_weight_limit = f"{terms} * {per_term} > {0 if keys else FEW_WEIGHTS}"
    profiles = with_shard_layout(groups.where("_rows > 0"), shard_rows, is_wide).select(
        *quote_identifiers(keys),
        *("shards", "pieces", "per_bundle", "bundles"),
        expr(f"{terms} AS terms"),
        expr(f"pieces > 1 AND {is_wide} AND {exceeds_weight_limit} AS sliced"),
        to_lossless_json(f"struct({profile})").alias("profile"),
    )
    return materialize_per_group(profiles, keys)


def _pack_shards(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    learner: Learner,
    num_tasks: int,
) -> DataFrame:
    """Pack each piece of a large group into a ``shard``; train small groups to ``parameters``.

    The profile is sent as one metadata row per piece instead of being repeated on every row.
    It can contain an entire previous model, so pieces that become unsliced shards get an empty one.
    A bundle's pieces are co-located in one task, except in sliced groups, which repartition later.
    """
    colocated_pieces = "if(sliced, 1, per_bundle)"
    large_groups = groups.where("pieces > 1").selectExpr(
        *quote_identifiers(keys),
        "pieces AS _pieces",
        f"{colocated_pieces} AS _in_a_row",
    )
    group_col = group_id(keys).alias("group")
    data_rows = lookup(rows, large_groups, keys).select(
        group_col,
        xxhash64(ROW_KEY).alias("shuffled"),
        expr(f"pmod(xxhash64({ROW_KEY}), coalesce(_pieces, 1)) AS piece"),
        expr("coalesce(_in_a_row, 1) AS in_a_row"),
        FEATURES_COL,
        CLASS_COL,
    )
    piece_col = expr("explode(sequence(0L, pieces - 1)) AS piece")
    profile_col = expr("if(pieces = 1 OR sliced, profile, '') AS profile")
    metadata_rows = groups.select(
        group_col, piece_col, "pieces", "per_bundle", profile_col, "sliced"
    )
    metadata_rows = metadata_rows.withColumn("in_a_row", expr(colocated_pieces))
    assigned = data_rows.unionByName(
        metadata_rows, allowMissingColumns=True
    ).selectExpr(
        "*",
        "piece div per_bundle AS bundle",
        f"int((pmod(xxhash64(group), {num_tasks}) + piece div in_a_row) % {num_tasks}) AS task",
    )
    output_cols = [
        *passes.SHARD_COLUMNS,
        "piece",
        "per_bundle",
        "profile",
        "sliced",
        "parameters",
    ]
    pieces = assigned.repartitionById(num_tasks, "task").groupBy(
        "task", "group", "piece"
    )
    return pieces.applyInArrow(
        lambda piece: records.record_to_table(
            records.pack_or_train(learner, piece), output_cols
        ),
        passes.record_schema(output_cols),
    )


def _create_pass_runner(
    groups: DataFrame,
    keys: Sequence[str],
    learner: Learner,
    num_tasks: int,
    max_bundles: int,
) -> passes.PassRunner:
    sharded_groups = groups.where("pieces > 1 AND NOT sliced")
    profiles = sharded_groups.select(
        group_id(keys).alias("group"), "profile", "bundles"
    )
    fits_on_driver = (
        f"count(*) <= {passes.FEW_GROUPS} AND sum(terms) <= {SMALL_MODEL_MAX_TERMS}"
    )
    fits_on_driver, is_wide = collect_single_row(
        sharded_groups.selectExpr(fits_on_driver, f"max(terms) > {WIDE_TERMS}")
    )
    if fits_on_driver:
        return passes.DriverStateRunner(learner, max_bundles, profiles, is_wide)
    return passes.DistributedStateRunner(learner, max_bundles, profiles, num_tasks)
