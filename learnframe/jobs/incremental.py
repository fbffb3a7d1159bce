"""Incremental learning jobs that update saved models without the original training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from learnframe.fields import Header, nominal, numeric
from learnframe.functions.sql import add, literal
from learnframe.jobs.cases import (
    AMOUNT_FIELD,
    GRADE_FULL_HEADER,
    MEASURE_FIELDS,
    ROW_ID,
    SKU_FIELD,
    STRATUM,
    resolve_output_dir,
    train_on_cases,
)
from learnframe.model import Model
from learnframe.operators.evaluation import evaluate_predictions
from learnframe.operators.metrics import aggregate_metrics
from learnframe.operators.scoring import score, score_and_learn
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import collect_at_most, collect_single_row
from learnframe.plans.projections import with_searchsorted
from learnframe.schemes import (
    GradientBoostedTrees,
    GrowingClusters,
    HoeffdingTree,
    RecursiveLeastSquares,
    Scheme,
)
from learnframe.schemes.domains import Domains, value_index_expr, get_open_domain_fields
from learnframe.sources.model_store import load_model, save_model, update_saved_model
from learnframe.sources.tables import read_table, write_rows


def prequential_regression(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scheme: Scheme = RecursiveLeastSquares(penalty=1.0),
) -> DataFrame:
    """Predict each case's amount from the preceding cases in its stratum, then train on that case.

    The models are saved after the training set and reloaded for the test set. Prequential
    (test-then-train) metrics for the training set are written to ``<output>/metrics``.
    """
    output = resolve_output_dir(spark, output)
    header = Header(MEASURE_FIELDS[:5], AMOUNT_FIELD, [STRATUM])
    model, scored_dfs = None, []
    for split in ("train", "test"):
        cases_df = read_table(spark, data_dir, f"{split}_rows").where(
            f"{STRATUM} != ''"
        )
        cases_df = cases_df.select(
            *(name for name in cases_df.columns if name in (ROW_ID, *header.names))
        )
        model = model or Model.untrained(scheme, cases_df, header, ROW_ID)
        scored_df, updated_model = score_and_learn(
            cases_df, model, ROW_ID, detail="so_far"
        )
        output_cols = (ROW_ID, STRATUM, "amount", "amount_predicted")
        scored_df = scored_df.selectExpr(
            *output_cols, "coalesce(so_far.learned, 0) AS trained_rows"
        )
        scored_dfs.append(
            write_rows(scored_df.withColumn("origin", lit(split)), f"{output}/{split}")
        )
        save_model(updated_model, f"{output}/models")
        model = load_model(spark, f"{output}/models")
    write_rows(
        evaluate_predictions(scored_dfs[0], AMOUNT_FIELD.name, by=[STRATUM]),
        f"{output}/metrics",
    )
    combined_df = DataFrame.union(*scored_dfs)
    return combined_df.select(
        "origin", ROW_ID, STRATUM, "trained_rows", "amount_predicted"
    )


def prequential_incremental_tree(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scheme: HoeffdingTree = HoeffdingTree(),
) -> DataFrame:
    """Run prequential evaluation of a Hoeffding tree and report accuracy as the tree grows.

    Returns the accuracy for each leaf count (``leaves``) reached during training. The tree is
    saved, and ``<output>/splits`` records when each leaf split and the supporting statistics.
    """
    output = resolve_output_dir(spark, output)
    header = GRADE_FULL_HEADER
    train_df = read_table(spark, data_dir, "train_rows").select(ROW_ID, *header.names)
    train_df = train_df.where(train_df.grade.isin(*header.labels))
    untrained_model = Model.untrained(scheme, train_df, header, ROW_ID)
    scored_df, tree = score_and_learn(
        train_df, untrained_model, ROW_ID, detail="so_far"
    )
    save_model(tree, f"{output}/models")
    splits_df = write_rows(scheme.splits(tree.parts, header), f"{output}/splits")

    split_rows = collect_at_most(
        splits_df.select("split_after"), scheme.max_leaves, "splits"
    )
    boundaries = [0, *sorted(split_after for (split_after,) in split_rows)]
    boundaries_expr = f"cast({literal(boundaries)} AS array<bigint>)"
    with_leaves_df = with_searchsorted(
        scored_df, "leaves", boundaries_expr, "so_far.learned", len(boundaries)
    )
    metric_exprs = {
        "trained_rows": "min(so_far.learned)",
        "total": "count(*)",
        "correct": "count_if(grade_predicted = grade)",
    }
    # The unpartitioned window is safe: it has one row per leaf count, so at most ``max_leaves`` rows.
    cumulative_window = "OVER (ORDER BY leaves)"
    return aggregate_metrics(with_leaves_df, metric_exprs, ["leaves"]).selectExpr(
        "*",
        "100D * correct / total AS percent_correct",
        f"100D * sum(correct) {cumulative_window} / sum(total) {cumulative_window} AS percent_so_far",
    )


def growing_clusterer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster incoming requests with a saved online clusterer, creating new clusters as needed.

    Writes the cluster assignments, the final clusters, their channel counts and the updated model
    to ``output``.
    """
    output = resolve_output_dir(spark, output)
    scheme = GrowingClusters(max_clusters=256)
    header = Header([*MEASURE_FIELDS[:4], nominal("channel")])
    train_on_cases(spark, data_dir, output, header, scheme)
    initial_model = load_model(spark, f"{output}/models")
    requests_df = read_table(spark, data_dir, "score_rows")
    assigned_df, updated_model = score_and_learn(
        requests_df, initial_model, "request_id"
    )
    save_model(updated_model, f"{output}/models")
    clusters_df = write_rows(
        scheme.summaries(updated_model.parts, header), f"{output}/clusters"
    )
    write_rows(
        scheme.value_counts(updated_model.parts, header), f"{output}/cluster_values"
    )

    initial_clusters_df = scheme.summaries(initial_model.parts, header)
    max_initial_cluster_no = collect_single_row(
        initial_clusters_df.selectExpr("coalesce(max(cluster_no), -1)")
    )[0]
    assigned_df = assigned_df.withColumnRenamed("cluster_predicted", "on_arrival")
    rescored_df = score(assigned_df, updated_model).selectExpr(
        "* EXCEPT (on_arrival, cluster_predicted)",
        "on_arrival AS cluster_predicted",
        "cluster_predicted AS cluster_final",
        f"cluster_predicted > {max_initial_cluster_no} AS is_new",
    )
    output_df = lookup(
        rescored_df, clusters_df.selectExpr("sum(size) AS trained_rows"), []
    )
    return write_rows(output_df, f"{output}/assigned").select(
        "request_id", "cluster_predicted", "cluster_final", "is_new", "trained_rows"
    )


def resume_with_new_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume boosting a saved model on new cases with unseen channels, SKUs and strata.

    Returns each new case's predicted amount and unseen category count, before and after the update.
    """
    output = resolve_output_dir(spark, output)
    nominal_fields = (nominal("channel"), SKU_FIELD, nominal(STRATUM))
    header = Header(
        [*MEASURE_FIELDS[:5], *numeric("visits", "flag"), *nominal_fields], AMOUNT_FIELD
    )
    train_on_cases(spark, data_dir, output, header, GradientBoostedTrees(stages=10))
    new_cases_df = read_table(spark, data_dir, "test_rows")
    initial_model = load_model(spark, f"{output}/models")
    updated_model = update_saved_model(
        new_cases_df, f"{output}/models", "later cases", ROW_ID
    )
    cases_df = header.typed(
        new_cases_df.selectExpr("*", "amount AS given"), [ROW_ID, "given"]
    )
    for suffix, model in {"before": initial_model, "after": updated_model}.items():
        unseen_count_expr = add(
            f"int({field.column} IS NOT NULL AND {value_index_expr(field)} IS NULL)"
            for field in get_open_domain_fields(header)
        )
        encoded_df = Domains(header, model.parts["domains"]).with_codes(
            score(cases_df, model)
        )
        output_cols = (
            f"{unseen_count_expr} AS unseen_{suffix}",
            f"amount_predicted AS predicted_{suffix}",
        )
        cases_df = encoded_df.selectExpr(*cases_df.columns, *output_cols)
    output_cols = (
        "unseen_before",
        "unseen_after",
        "predicted_before",
        "predicted_after",
    )
    return cases_df.selectExpr(ROW_ID, "given AS amount", *output_cols)
