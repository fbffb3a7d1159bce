"""Trained models, either global or one per group, and the functions that fit them."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from learnframe.errors import InputError, ModelError, SettingsError
from learnframe.fields import ROW_KEY, Header, ModelKind
from learnframe.functions.probability import argmax_with_tolerance
from learnframe.functions.sql import (
    all_not_null,
    array,
    columns,
    column_list_sql,
    literal,
    quote_identifier,
    quote_identifiers,
)
from learnframe.operators.profiling import declare_domains
from learnframe.operators.validation import (
    check_training_input,
    require_columns,
    require_fields,
)
from learnframe.plans.folds import FOLD, explode_training_folds
from learnframe.plans.joins import make_key_filter, lookup, join_one_to_one
from learnframe.plans.lineage import (
    materialize,
    materialize_per_group,
    collect_single_row,
    run_concurrently,
    run_with_checkpoint_cleanup,
)
from learnframe.plans.projections import add_optimizer_barrier
from learnframe.plans.shards import group_id
from learnframe.schemes.base import (
    DETAIL,
    PREDICTION,
    Incremental,
    ModelParts,
    Resumable,
    Scheme,
    SufficientStatsScheme,
)

DEFAULT_MODEL_NAME = "model"
# Columns that ``Model.predict`` appends in addition to ``PREDICTION``.
MODEL_NAME = "_model_name"
PRIOR = "_prior"
CHOICE = "_chosen"
_INPUT = "_input"


@dataclass(frozen=True)
class Model:
    """The fitted state of a scheme for a given header, with one model per group.

    ``groups`` has one row per model: its group keys, ``model_name``, the ``trained`` row count
    and its ``prior`` (the smoothed label frequencies, or the target mean). Each model name
    combines the key values with ``name``, as in ``north_model``. If ``member`` is set, all rows
    are routed to that model. ``ignored_fields`` lists the unused columns of the training input,
    and ``updates`` lists the named updates that have already been applied.
    """

    scheme: Scheme
    header: Header
    parts: ModelParts
    groups: DataFrame
    name: str = DEFAULT_MODEL_NAME
    ignored_fields: tuple[str, ...] = ()
    updates: tuple[str, ...] = ()
    member: str | None = None

    @staticmethod
    def untrained(scheme: Scheme, df: DataFrame, header: Header, row_key: str) -> Model:
        """Return an empty model to train with :meth:`learn_in_turn` on data like ``df``."""
        if not isinstance(scheme, Incremental):
            raise ModelError(f"{scheme.name} cannot learn incrementally")
        return fit(
            scheme, df.limit(0), resolve_header(scheme, df, header, row_key), row_key
        )

    @property
    def kind(self) -> ModelKind:
        return self.scheme.kind_for(self.header)

    @property
    def outcomes(self) -> tuple:
        """The class labels or cluster IDs that the predicted probabilities correspond to."""
        is_clusterer = self.kind is ModelKind.CLUSTERER
        return (
            tuple(range(self.scheme.clusters)) if is_clusterer else self.header.labels
        )

    def only(self, model_name: str) -> Model:
        """Select one model by name, to be applied to all rows regardless of their group keys."""
        groups_df = self.groups.where(f"model_name = {literal(model_name)}")
        group_id_col = group_id(self.header.keys)
        group_row = collect_single_row(groups_df.select(group_id_col))
        if group_row is None:
            raise ModelError(f"there is no model named {model_name!r}")
        if not self.header.keys:
            return self
        parts = {
            name: (
                part.where(group_id_col == group_row[0])
                if self._is_per_group(part)
                else part
            )
            for name, part in self.parts.items()
        }
        return replace(self, parts=parts, groups=groups_df, member=model_name)

    def among(self, typed_df: DataFrame) -> Model:
        """Return only the models whose group keys appear in ``typed_df``."""
        keys = list(self.header.keys)
        if not keys:
            return self
        keys_df = materialize(typed_df.selectExpr(*quote_identifiers(keys)).distinct())
        filter_by_keys = make_key_filter(keys_df)
        parts = {
            name: filter_by_keys(part) if self._is_per_group(part) else part
            for name, part in self.parts.items()
        }
        return replace(self, parts=parts, groups=filter_by_keys(self.groups))

    def predict(self, df: DataFrame, model_name_expr: str | None = None) -> DataFrame:
        """Append ``PREDICTION``, ``MODEL_NAME``, ``PRIOR`` and, except for regressors, ``CHOICE``.

        Rows are routed to models by group key, or by the SQL expression ``model_name_expr`` if
        given. Unmatched rows get nulls. The scheme receives only the typed predictors, never the
        target.
        """
        routed_df = self._routed(df, replace(self.header, target=None), model_name_expr)
        return self._unpacked(self.predict_typed(routed_df))

    def predict_typed(self, typed_df: DataFrame) -> DataFrame:
        """Append only the scheme's ``PREDICTION`` to rows that are already typed."""
        return self.scheme.acting(self.header).predict(
            self.parts, typed_df, self.header
        )

    def predict_in_turn(
        self,
        df: DataFrame,
        row_key: str,
        afresh: bool = False,
        keep_predictors: bool = True,
    ) -> DataFrame:
        """Like :meth:`predict`, but each prediction also uses the preceding labelled rows.

        With ``afresh``, the fitted state is ignored and only those rows are used. This requires a
        shuffle, so disable ``keep_predictors`` if the predictors are not needed downstream.
        """
        self._check_learns_in_turn(df, row_key)
        routed_df = self._in_order(df, row_key)
        if not keep_predictors:
            predictors = [field.column for field in self.header.predictors]
            routed_df = routed_df.withColumn(
                _INPUT, col(_INPUT).dropFields(*predictors)
            )
        parts = None if afresh else self.parts
        return self._unpacked(
            self.scheme.predict_in_turn(parts, routed_df, self.header)
        )

    def learn_in_turn(self, df: DataFrame, row_key: str) -> tuple[DataFrame, Model]:
        """Combine :meth:`predict_in_turn` and :meth:`resumed`. New groups start untrained."""
        self._check_learns_in_turn(df, row_key)
        typed_df = self._further_rows(df, row_key)
        updated_model = replace(self, groups=self._groups_after(typed_df))
        routed_df = updated_model._in_order(df, row_key)
        predictions_df, parts = self.scheme.learn_in_turn(
            self.parts, routed_df, typed_df, self.header
        )
        return self._unpacked(predictions_df), replace(updated_model, parts=parts)

    def resumed(self, df: DataFrame, row_key: str | None = None) -> Model:
        """Return the model updated with ``df``, without rereading earlier training data."""
        typed_df = self._further_rows(df, row_key)
        parts, groups_df = run_concurrently(
            df.sparkSession,
            [
                lambda: run_with_checkpoint_cleanup(
                    lambda: self.scheme.resume(self.parts, typed_df, self.header)
                ),
                lambda: self._groups_after(typed_df),
            ],
        )
        return replace(self, parts=parts, groups=groups_df)

    def describe(self) -> DataFrame:
        """Return the keys, ``model_name`` and readable ``model_text`` of each model and rule."""
        keys = self.header.keys
        title = f"{self.scheme.name} {self.scheme.options_text}"
        heading_expr = (
            f"concat({literal(title)}, coalesce(concat(', ', trained, ' rows'), ''))"
        )
        details_df = self.scheme.acting(self.header).describe(self.parts, self.header)
        headings_df = self.groups.selectExpr(
            *quote_identifiers(keys), "model_name", f"{heading_expr} AS _heading"
        )
        if details_df is None:
            return headings_df.withColumnRenamed("_heading", "model_text")
        if self.kind is ModelKind.ASSOCIATOR:
            rules_df = lookup(details_df, headings_df, keys).drop("_heading")
            return headings_df.withColumnRenamed("_heading", "model_text").unionByName(
                rules_df
            )
        return join_one_to_one(headings_df, details_df, keys, "left").selectExpr(
            *quote_identifiers(keys),
            "model_name",
            "concat_ws('\\n', _heading, model_text) AS model_text",
        )

    def _check_learns_in_turn(self, df: DataFrame, row_key: str) -> None:
        if not isinstance(self.scheme, Incremental):
            raise ModelError(f"{self.scheme.name} cannot learn incrementally")
        require_fields(df, [self.header.target] if self.header.target else [])
        require_columns(df, [row_key])

    def _in_order(self, df: DataFrame, row_key: str) -> DataFrame:
        return self._routed(df, self.header).withColumn(ROW_KEY, col(_INPUT)[row_key])

    def _further_rows(self, df: DataFrame, row_key: str | None) -> DataFrame:
        if not isinstance(self.scheme, Resumable) or self.member:
            raise ModelError(
                f"this {self.scheme.name} model cannot continue its training"
            )
        check_training_input(df, self.header)
        typed_df = filter_labelled(
            prepare_training_rows(df, self.header, row_key), self.header
        )
        return self.scheme.learnable(typed_df, self.header)

    def _groups_after(self, typed_df: DataFrame) -> DataFrame:
        previous_totals_df = self.groups.drop("model_name", "prior")
        totals_df = _class_totals(typed_df, self.header).unionByName(previous_totals_df)
        return _build_model_groups(totals_df, self.header, self.name)

    def _is_per_group(self, part: object) -> bool:
        return isinstance(part, DataFrame) and set(self.header.keys) <= set(
            part.columns
        )

    def _routed(
        self, df: DataFrame, input_header: Header, model_name_expr: str | None = None
    ) -> DataFrame:
        model_name_expr = literal(self.member) if self.member else model_name_expr
        keys = self.header.keys
        models_df = self.groups.selectExpr(
            *quote_identifiers(keys), f"model_name AS {MODEL_NAME}", f"prior AS {PRIOR}"
        )
        packed_df = df.selectExpr(
            "*", f"struct(*) AS {_INPUT}", f"{model_name_expr or 'NULL'} AS _wanted"
        )
        if model_name_expr is None:
            require_columns(df, keys)
            return lookup(input_header.typed(packed_df, [_INPUT]), models_df, keys)
        typed_df = replace(input_header, keys=()).typed(packed_df, [_INPUT, "_wanted"])
        return lookup(
            typed_df, models_df.withColumn("_wanted", col(MODEL_NAME)), ["_wanted"]
        )

    def _unpacked(self, predictions_df: DataFrame) -> DataFrame:
        output_cols = [
            name for name in (PREDICTION, DETAIL) if name in predictions_df.columns
        ]
        masked_exprs = [
            f"if({MODEL_NAME} IS NULL, NULL, {name}) AS {name}" for name in output_cols
        ]
        df = add_optimizer_barrier(
            predictions_df.selectExpr(f"{_INPUT}.*", MODEL_NAME, PRIOR, *masked_exprs),
            *output_cols,
        )
        if self.kind is ModelKind.REGRESSOR:
            return df
        if not self.outcomes:
            return df.selectExpr("*", f"bigint({PREDICTION}) AS {CHOICE}")
        argmax_expr = argmax_with_tolerance(
            PREDICTION, len(self.outcomes), self.scheme.tie_tolerance
        )
        return df.selectExpr("*", f"{argmax_expr} AS {CHOICE}")


def fit(
    scheme: Scheme,
    df: DataFrame,
    header: Header,
    row_key: str | None = None,
    name: str = DEFAULT_MODEL_NAME,
) -> Model:
    """Fit one model on all labelled rows, or one model per group if the header has keys.

    With a ``row_key``, randomized schemes are reproducible regardless of file layout.
    """
    resolved_header = resolve_header(scheme, df, header, row_key)
    typed_df = filter_labelled(
        prepare_training_rows(df, resolved_header, row_key), resolved_header
    )
    model = fit_typed(scheme, typed_df, resolved_header, name)
    return replace(model, ignored_fields=unused_columns(df, resolved_header))


def unused_columns(df: DataFrame, header: Header) -> tuple[str, ...]:
    return tuple(
        column for column in df.columns if column not in (*header.names, ROW_KEY)
    )


def resolve_header(
    scheme: Scheme, df: DataFrame, header: Header, row_key: str | None
) -> Header:
    """Validate the scheme and input against the header, and infer the labels if undeclared."""
    scheme.kind_for(header)
    if scheme.needs_row_key and not row_key:
        raise SettingsError(f"{scheme.name} needs a row key")
    header = header if scheme.needs_class else replace(header, target=None)
    check_training_input(df, header)
    header = declare_domains(
        df, scheme.usable(header), [header.target] if header.target else []
    )
    if header.has_nominal_class and not header.labels:
        raise InputError(f"the class {header.target.name!r} has no labels")
    return header


def prepare_training_rows(
    df: DataFrame, header: Header, row_key: str | None
) -> DataFrame:
    """Cast rows to the header's types, add ``ROW_KEY`` and drop rows with a null group key.

    Without a ``row_key``, ``ROW_KEY`` is a hash of the row's values and partition ID, which is
    used to distribute rows.
    """
    require_columns(df, [row_key] if row_key else [])
    present_cols_sql = column_list_sql(
        name for name in header.names if name in df.columns
    )
    row_key_expr = (
        quote_identifier(row_key)
        if row_key
        else f"xxhash64(to_json(struct({present_cols_sql})), spark_partition_id())"
    )
    typed_df = header.typed(df.withColumn(ROW_KEY, expr(row_key_expr)), [ROW_KEY])
    return typed_df.where(all_not_null(quote_identifiers(header.keys)))


def filter_labelled(typed_df: DataFrame, header: Header) -> DataFrame:
    """Drop rows with a null target, if the header has a target."""
    return (
        typed_df.where(f"{header.target.column} IS NOT NULL")
        if header.target
        else typed_df
    )


def complete(typed_df: DataFrame, header: Header) -> DataFrame:
    """Drop rows with a null in any header field."""
    return typed_df.where(all_not_null(field.column for field in header.fields))


def fit_typed(
    scheme: Scheme, typed_df: DataFrame, header: Header, name: str = DEFAULT_MODEL_NAME
) -> Model:
    """Like :func:`fit`, for a resolved header and rows that are already typed and labelled."""
    if isinstance(scheme.acting(header), SufficientStatsScheme):
        return fit_from_statistics(
            scheme, scheme.statistics(typed_df, header), header, name
        )
    parts, groups_df = run_concurrently(
        typed_df.sparkSession,
        [
            lambda: run_with_checkpoint_cleanup(
                lambda: scheme.acting(header).fit(typed_df, header)
            ),
            lambda: _build_model_groups(_class_totals(typed_df, header), header, name),
        ],
    )
    return Model(scheme, header, parts, groups_df, name)


def fit_from_statistics(
    scheme: SufficientStatsScheme,
    stats_df: DataFrame,
    header: Header,
    name: str = DEFAULT_MODEL_NAME,
) -> Model:
    """Fit a model and its priors from each group's sufficient statistics."""
    materialized_df = materialize(stats_df)
    parts, groups_df = run_concurrently(
        materialized_df.sparkSession,
        [
            lambda: scheme.solve(materialized_df, header),
            lambda: _build_model_groups(
                scheme.class_totals(materialized_df, header), header, name
            ),
        ],
    )
    return Model(scheme, header, parts, groups_df, name)


def fold_statistics(
    scheme: Scheme, folds_df: DataFrame, header: Header
) -> DataFrame | None:
    """Return sufficient statistics per group and ``FOLD``, or None if the scheme has none."""
    if not isinstance(scheme.acting(header), SufficientStatsScheme):
        return None
    return materialize(scheme.statistics(folds_df, header.keyed_by(*header.keys, FOLD)))


def fit_folds(
    scheme: Scheme,
    folds_df: DataFrame,
    header: Header,
    num_folds: int,
    stats_df: DataFrame | None = None,
) -> Model:
    """Fit one model per group and ``FOLD``, each trained only on the other folds."""
    stats_df = stats_df or fold_statistics(scheme, folds_df, header)
    header = header.keyed_by(*header.keys, FOLD)
    if stats_df:
        training_stats_df = explode_training_folds(stats_df, num_folds)
        return fit_from_statistics(
            scheme, scheme.merged(training_stats_df, header), header, "fold"
        )
    parts, groups_df = run_concurrently(
        folds_df.sparkSession,
        [
            lambda: run_with_checkpoint_cleanup(
                lambda: scheme.acting(header).fit_folds(folds_df, header, num_folds)
            ),
            lambda: _build_model_groups(
                explode_training_folds(_class_totals(folds_df, header), num_folds),
                header,
                "fold",
            ),
        ],
    )
    return Model(scheme, header, parts, groups_df)


def _class_totals(typed_df: DataFrame, header: Header) -> DataFrame:
    """Compute each group's ``trained`` row count and ``totals`` (label counts or target sum)."""
    if header.has_nominal_class:
        total_exprs = [
            f"count_if({header.target.column} = {literal(label)})"
            for label in header.labels
        ]
    else:
        total_exprs = [f"sum({header.target.column})"] if header.target else []
    agg_exprs = {
        "trained": "count(*)",
        "totals": f"cast({array(total_exprs)} AS array<double>)",
    }
    return typed_df.groupBy(*quote_identifiers(header.keys)).agg(*columns(agg_exprs))


def _build_model_groups(totals_df: DataFrame, header: Header, name: str) -> DataFrame:
    """Build ``Model.groups`` from one or more :func:`_class_totals` rows per group."""
    num_totals = len(header.labels) or int(header.target is not None)
    row_count_expr = "coalesce(sum(trained), 0)"
    sum_exprs = [f"coalesce(sum(totals[{k}]), 0D)" for k in range(num_totals)]
    smoothing = int(header.has_nominal_class)
    prior_exprs = (
        f"try_divide({total} + {smoothing}, {row_count_expr} + {smoothing * num_totals})"
        for total in sum_exprs
    )
    name_parts = [
        *(f"string({key})" for key in quote_identifiers(header.keys)),
        literal(name),
    ]
    agg_exprs = {
        "model_name": f"concat_ws('_', {', '.join(name_parts)})",
        "trained": row_count_expr,
        "totals": f"cast({array(sum_exprs)} AS array<double>)",
        "prior": f"cast({array(prior_exprs)} AS array<double>)",
    }
    groups_df = totals_df.groupBy(*quote_identifiers(header.keys)).agg(
        *columns(agg_exprs)
    )
    return materialize_per_group(groups_df, header.keys)
