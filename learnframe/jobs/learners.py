"""Jobs that train and save each learning scheme, then return its predictions or weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from learnframe.fields import ROW_KEY, Header
from learnframe.functions.sql import array, literal
from learnframe.jobs.cases import (
    AMOUNT_FIELD,
    AMOUNT_FULL_HEADER,
    FULL_PREPROCESSING_STEPS,
    GRADE_FIELD,
    GRADE_FULL_HEADER,
    GRADE_RAW_HEADER,
    MEASURE_FIELDS,
    NOTE_FIELD,
    ROW_ID,
    PROBABILITY_ALIASES,
    SKU_FIELD,
    STRATUM,
    WIDE_LOGISTIC,
    resolve_output_dir,
    train_on_cases,
    weight_columns,
    write_model_text,
)
from learnframe.model import Model, complete
from learnframe.operators.scoring import score
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import materialize
from learnframe.schemes import (
    BisectingKMeans,
    DecisionTree,
    DeepNetwork,
    EmbeddingNetwork,
    Filtered,
    GaussianMixture,
    GradientBoostedTrees,
    KernelMachine,
    KMeans,
    LinearRegression,
    LogisticRegression,
    MultinomialBayes,
    OneAgainstRest,
    Perceptron,
    RandomForest,
    Scheme,
    SecondOrderBoosting,
    SupportVectorMachine,
    TwoLabelMachine,
    WideLogisticRegression,
)
from learnframe.schemes.clusterers import with_distance_to_mean
from learnframe.schemes.linear import term_names_expr
from learnframe.sources.model_store import load_model
from learnframe.sources.tables import read_table, write_rows

BOOSTING_STAGES = 10
GRADE_TOKENS_HEADER = Header(
    [*GRADE_FULL_HEADER.predictors, SKU_FIELD, NOTE_FIELD], GRADE_FIELD
)
CLUSTERING_HEADER = Header(MEASURE_FIELDS[:4])


def decision_tree_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the decision tree leaf and predicted grade for the training and test rows."""
    leaves_df = _predict_tree_leaves(spark, data_dir, output, GRADE_FULL_HEADER)
    return leaves_df.select(
        "origin", ROW_ID, "grade", "leaf", "grade_predicted", "grade_max_prob"
    )


def decision_tree_regressor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the decision tree leaf and predicted amount for the training and test rows."""
    leaves_df = _predict_tree_leaves(spark, data_dir, output, AMOUNT_FULL_HEADER)
    return leaves_df.select("origin", ROW_ID, "amount", "leaf", "amount_predicted")


def random_forest_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict test set grade probabilities with a random forest."""
    return _predict_grades(spark, data_dir, output, RandomForest())


def random_forest_regressor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict test set amounts with a random forest."""
    return _predict_amounts(spark, data_dir, output, RandomForest())


def boosted_trees_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict test set grade probabilities with gradient boosted trees."""
    return _predict_grades(
        spark, data_dir, output, GradientBoostedTrees(BOOSTING_STAGES)
    )


def boosted_trees_regressor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict test set amounts with gradient boosted trees."""
    return _predict_amounts(
        spark, data_dir, output, GradientBoostedTrees(BOOSTING_STAGES)
    )


def second_order_boosting_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict test set grade probabilities with regularised second-order boosting."""
    return _predict_grades(
        spark, data_dir, output, SecondOrderBoosting(BOOSTING_STAGES)
    )


def second_order_boosting_regressor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict test set amounts with regularised second-order boosting."""
    return _predict_amounts(
        spark, data_dir, output, SecondOrderBoosting(BOOSTING_STAGES)
    )


def perceptron_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict test set grade probabilities with a single-hidden-layer neural network."""
    return _predict_grades(spark, data_dir, output, Perceptron())


def perceptron_regressor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict test set amounts with a single-hidden-layer neural network."""
    return _predict_amounts(spark, data_dir, output, Perceptron())


def deep_network_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    resume_from: str | None = None,
) -> DataFrame:
    """Predict grade probabilities with a deep network, optionally resuming from a saved model."""
    return _predict_grades(
        spark, data_dir, output, DeepNetwork(), resume_from=resume_from
    )


def deep_network_regressor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    resume_from: str | None = None,
) -> DataFrame:
    """Predict amounts with a deep network, optionally resuming from a saved model."""
    return _predict_amounts(
        spark, data_dir, output, DeepNetwork(), resume_from=resume_from
    )


def embedding_network_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    resume_from: str | None = None,
) -> DataFrame:
    """Predict grade probabilities with a network that learns SKU and note term embeddings."""
    scheme = EmbeddingNetwork()
    model = _saved(
        spark, data_dir, output, GRADE_TOKENS_HEADER, scheme, resume_from=resume_from
    )
    counts_df = model.scheme.vectors(model.parts, model.header).selectExpr(
        "count_if(field_name = 'sku') AS sku_values",
        "count_if(field_name = 'note') AS terms",
    )
    scored_df = score(
        read_table(spark, data_dir, "test_rows"), model, probabilities=True
    )
    return lookup(scored_df, counts_df, []).selectExpr(
        ROW_ID, "grade", *counts_df.columns, *PROBABILITY_ALIASES, "grade_predicted"
    )


def logistic_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict test set grade probabilities with ridge-penalised multinomial logistic regression."""
    scored_df = _train_and_score(
        spark,
        data_dir,
        output,
        Header(MEASURE_FIELDS[:5], GRADE_FIELD),
        LogisticRegression(ridge=0.005),
    )
    return scored_df.selectExpr(ROW_ID, *PROBABILITY_ALIASES, "grade_predicted")


def wide_logistic_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the per-grade log-odds coefficients of each channel, SKU and note term."""
    model = _saved(
        spark, data_dir, output, GRADE_TOKENS_HEADER, WideLogisticRegression()
    )
    weight_exprs = [
        f"vector[{k}] AS weight_{label}" for k, label in enumerate(GRADE_FIELD.values)
    ]
    return model.scheme.vectors(model.parts, model.header).selectExpr(
        "* EXCEPT (vector)", *weight_exprs
    )


def multinomial_bayes_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify test rows by their note text and return the log score of each grade."""
    scored_df = _train_and_score(
        spark,
        data_dir,
        output,
        Header([NOTE_FIELD], GRADE_FIELD),
        MultinomialBayes(),
        "scores",
    )
    score_exprs = [
        f"scores[{k}] AS score_{label}" for k, label in enumerate(GRADE_FIELD.values)
    ]
    return scored_df.selectExpr(
        ROW_ID, *score_exprs, "grade_predicted", "grade_max_prob"
    )


def filter_chain_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify raw test rows with a model that includes its preprocessing pipeline.

    The pipeline balances classes, drops uninformative fields, merges rare values and
    vectorises text.
    """
    scored_df = _train_and_score(
        spark,
        data_dir,
        output,
        GRADE_RAW_HEADER,
        Filtered(WIDE_LOGISTIC, FULL_PREPROCESSING_STEPS),
    )
    return scored_df.select(ROW_ID, "grade", "grade_predicted")


def linear_regression_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the least squares coefficients of the numeric fields and channels.

    The coefficients are null if the solution is not unique.
    """
    output = resolve_output_dir(spark, output)
    result = train_on_cases(
        spark, data_dir, output, AMOUNT_FULL_HEADER, LinearRegression()
    )
    write_model_text(result, output)
    terms_expr = f"array_prepend({term_names_expr(AMOUNT_FULL_HEADER)}, 'intercept')"
    return (
        result.model.parts["fits"]
        .selectExpr("*", "posexplode(array_prepend(weights, intercept))")
        .selectExpr(
            f"{terms_expr}[pos] AS term",
            "if(collinear OR n = 0, NULL, col) AS weight",
            "n AS trained_rows",
        )
    )


def support_vector_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the weights and objective value of a one-vs-rest linear SVM for each grade."""
    summary_df = _train_and_summarize_svm(
        spark, data_dir, output, Header(MEASURE_FIELDS[:5], GRADE_FIELD), tolerance=5e-3
    )
    return summary_df.selectExpr(
        f"{literal(GRADE_FIELD.values)}[output] AS label", "* EXCEPT (output)"
    )


def support_vector_regressor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the weights and objective value of an epsilon-insensitive linear SVR on amount."""
    return _train_and_summarize_svm(
        spark,
        data_dir,
        output,
        Header(MEASURE_FIELDS[:5], AMOUNT_FIELD),
        tolerance=1e-3,
    ).drop("output")


def kernel_support_vector_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return per-grade margins for the test set from a saved Gaussian kernel SVM."""
    model = _saved(
        spark,
        data_dir,
        output,
        Header(MEASURE_FIELDS[:5], GRADE_FIELD),
        KernelMachine(),
    )
    scored_df = score(read_table(spark, data_dir, "test_rows"), model, detail="margins")
    margin_exprs = [
        f"margins[{k}] AS margin_{label}" for k, label in enumerate(GRADE_FIELD.values)
    ]
    return scored_df.selectExpr(ROW_ID, "grade", *margin_exprs, "grade_predicted")


def kernel_support_vector_regressor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict test set amounts with a saved epsilon-insensitive Gaussian kernel SVR."""
    model = _saved(
        spark,
        data_dir,
        output,
        Header(MEASURE_FIELDS[:5], AMOUNT_FIELD),
        KernelMachine(),
    )
    scored_df = score(read_table(spark, data_dir, "test_rows"), model)
    return scored_df.select(ROW_ID, "amount", "amount_predicted")


def one_against_rest_calibrated(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scheme: Scheme | str = TwoLabelMachine(tolerance=0.01),
) -> DataFrame:
    """Classify test rows one-vs-rest, calibrating the binary margins into probabilities."""
    model = _saved(
        spark,
        data_dir,
        output,
        Header(MEASURE_FIELDS[:5], GRADE_FIELD),
        OneAgainstRest(scheme),
    )
    scored_df = score(
        read_table(spark, data_dir, "test_rows"), model, True, detail="per_label"
    )
    probabilities_expr = array(
        f"grade_{label}_predicted_prob" for label in GRADE_FIELD.values
    )
    return scored_df.selectExpr(
        ROW_ID,
        "grade",
        "per_label.*",
        f"{probabilities_expr} AS probabilities",
        "grade_predicted",
    )


def cluster_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run bisecting k-means to depth four on the complete rows and return each row's tree path.

    The nodes of the tree are written to ``<output>/nodes``.
    """
    output = resolve_output_dir(spark, output)
    header = CLUSTERING_HEADER
    scheme = BisectingKMeans(max_depth=4)
    model = _saved(spark, data_dir, output, header, scheme, complete_rows=True)
    write_rows(scheme.nodes(model.parts, header), f"{output}/nodes")
    input_dfs = (
        header.typed(
            read_table(spark, data_dir, f"{origin}_rows"), [ROW_ID]
        ).withColumn("origin", lit(origin))
        for origin in ("train", "test")
    )
    assigned_df = score(
        complete(DataFrame.union(*input_dfs), header), model, detail="leaf"
    )
    return assigned_df.where("cluster_predicted IS NOT NULL").select(
        "origin", ROW_ID, "leaf.*"
    )


def kmeans_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign the complete rows to four clusters and return each row's distance to its centroid."""
    return _clusters(spark, data_dir, output, CLUSTERING_HEADER, KMeans(4))


def kmeans_per_stratum(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save up to four k-means clusters per stratum and return the cluster assignments."""
    header = CLUSTERING_HEADER.keyed_by(STRATUM)
    return _clusters(spark, data_dir, output, header, KMeans(4, starts=5))


def gaussian_mixture_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a four-component Gaussian mixture and return its components in standardised units."""
    scheme = GaussianMixture(4)
    model = train_on_cases(
        spark, data_dir, output, CLUSTERING_HEADER, scheme, complete_rows=True
    ).model
    mixture_weights, means, covariances = (
        literal(model.parts[name]) for name in ("shares", "means", "covariances")
    )
    return model.groups.selectExpr(
        "trained", f"posexplode({mixture_weights})"
    ).selectExpr(
        "pos AS cluster_no",
        "trained AS trained_rows",
        "col AS cluster_share",
        f"{means}[pos] AS mean",
        f"flatten({covariances}[pos]) AS covariance",
    )


def gaussian_mixture_per_stratum(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save up to four Gaussians per stratum and return the membership probabilities."""
    header = CLUSTERING_HEADER.keyed_by(STRATUM)
    scheme = GaussianMixture(4)
    result = train_on_cases(spark, data_dir, output, header, scheme, complete_rows=True)
    scored_df = score(complete(result.rows, header), result.model, probabilities=True)
    membership_exprs = (
        f"cluster_{k}_predicted_prob AS prob_{k}" for k in range(scheme.clusters)
    )
    return scored_df.selectExpr(
        f"{ROW_KEY} AS {ROW_ID}",
        STRATUM,
        "cluster_predicted AS cluster_no",
        *membership_exprs,
    )


def _saved(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    header: Header,
    scheme: Scheme,
    **options,
) -> Model:
    """Train and save a model on the full training set, then reload it from storage."""
    output = resolve_output_dir(spark, output)
    train_on_cases(spark, data_dir, output, header, scheme, **options)
    return load_model(spark, f"{output}/models")


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    header: Header,
    scheme: Scheme,
    detail: str | None = None,
    **options,
) -> DataFrame:
    model = train_on_cases(spark, data_dir, output, header, scheme, **options).model
    return score(
        read_table(spark, data_dir, "test_rows"),
        model,
        probabilities=True,
        detail=detail,
    )


def _predict_grades(
    spark: SparkSession, data_dir: str, output: str | None, scheme: Scheme, **options
) -> DataFrame:
    scored_df = _train_and_score(
        spark, data_dir, output, GRADE_FULL_HEADER, scheme, **options
    )
    return scored_df.selectExpr(
        ROW_ID, "grade", "grade_predicted", *PROBABILITY_ALIASES
    )


def _predict_amounts(
    spark: SparkSession, data_dir: str, output: str | None, scheme: Scheme, **options
) -> DataFrame:
    scored_df = _train_and_score(
        spark, data_dir, output, AMOUNT_FULL_HEADER, scheme, **options
    )
    return scored_df.select(ROW_ID, "amount", "amount_predicted")


def _predict_tree_leaves(
    spark: SparkSession, data_dir: str, output: str | None, header: Header
) -> DataFrame:
    output = resolve_output_dir(spark, output)
    result = train_on_cases(spark, data_dir, output, header, DecisionTree(max_depth=5))
    write_model_text(result, output)
    train_df, test_df = (
        read_table(spark, data_dir, f"{origin}_rows").withColumn("origin", lit(origin))
        for origin in ("train", "test")
    )
    labelled_df = train_df.where(f"{header.target.typed(train_df.schema)} IS NOT NULL")
    combined_df = labelled_df.unionByName(test_df, allowMissingColumns=True)
    return score(combined_df, result.model, probabilities=True, detail="leaf")


def _clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    header: Header,
    scheme: KMeans,
) -> DataFrame:
    result = train_on_cases(spark, data_dir, output, header, scheme, complete_rows=True)
    assigned_df = materialize(score(complete(result.rows, header), result.model))
    return with_distance_to_mean(assigned_df, "cluster_predicted", header).selectExpr(
        f"{ROW_KEY} AS {ROW_ID}",
        *header.keys,
        "cluster_predicted AS cluster_no",
        "distance",
    )


def _train_and_summarize_svm(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    header: Header,
    tolerance: float,
) -> DataFrame:
    scheme = SupportVectorMachine(ridge=0.005, epsilon=0.1, tolerance=tolerance)
    result = train_on_cases(spark, data_dir, output, header, scheme)
    return scheme.objectives(result.model.parts, result.rows, header).selectExpr(
        "output",
        "n AS trained_rows",
        "weights[0] AS intercept",
        *weight_columns(header, 1),
        "objective",
    )
