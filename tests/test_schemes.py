"""Tests for every scheme: global and per-group fits, persistence, serialization and edge cases."""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LinearSVC, LogisticRegression

from learnframe import (
    Field,
    Header,
    InputError,
    ModelError,
    SettingsError,
    fit,
    load_model,
    nominal,
    numeric,
    register_scheme,
    save_model,
    schemes,
    score,
)
from learnframe.operators.filters import (
    RemoveFields,
    RemoveUseless,
    Resample,
    VectorizeText,
)
from learnframe.plans import passes, shards
from learnframe.sources.model_store import serialize_model, deserialize_model
from tests.helpers import assert_same_rows, group_rows, collect_rows

INPUT_FIELDS = (*numeric("a", "b.b"), nominal("shade"))
SIGN_HEADER = Header(INPUT_FIELDS, nominal("sign", ["minus", "plus", "never seen"]))
# Naive Bayes ignores all numeric features while any of its labels has no training rows.
BINARY_HEADER = Header(INPUT_FIELDS, nominal("sign", ["minus", "plus"]))
REGRESSION_HEADER = Header(INPUT_FIELDS, Field("level"))


@pytest.fixture(autouse=True)
def small_shards(monkeypatch):
    """Shrink shards so the large site trains in passes over three and the others train locally."""
    monkeypatch.setattr(shards, "SHARD_ROWS", 1024)


@pytest.fixture(scope="module")
def rows(spark):
    """The target correlates with ``a`` positively at the large site, negatively at the small one."""
    rng = np.random.default_rng(5)
    site = np.array(["large"] * 2600 + ["small"] * 399 + ["single"])
    a, b = rng.normal(size=(2, 3000))
    level = np.where(site == "small", -a, a) * 10 + rng.normal(size=3000)
    sign = np.where(level > 0, "plus", "minus")
    data = {
        "id": np.arange(3000),
        "site": site,
        "a": a,
        "b.b": np.where(b > 1, np.nan, b),
        "shade": rng.choice(["red", "Red", "", None], 3000),
        "note": [f"some {word.upper()} text" for word in sign],
        "level": level,
        "sign": sign,
    }
    return spark.createDataFrame(pa.table(data)).repartition(3, "id").cache()


def assert_models_learned(scored_rows, header):
    for site, site_rows in group_rows(scored_rows, "site").items():
        if site == "single":
            assert site_rows[0][f"{header.target.name}_predicted"] is not None
        elif header.has_nominal_class:
            assert (
                np.mean([row["sign"] == row["sign_predicted"] for row in site_rows])
                > 0.88
            )
        else:
            assert (
                np.std([row["level"] - row["level_predicted"] for row in site_rows]) < 4
            )


@pytest.mark.parametrize(
    "scheme, header",
    [
        (schemes.NaiveBayes(), BINARY_HEADER),
        (schemes.LinearRegression(), REGRESSION_HEADER),
        (
            schemes.LinearRegression(),
            Header(INPUT_FIELDS[:2], REGRESSION_HEADER.target),
        ),
        (schemes.RidgeRegression(), REGRESSION_HEADER),
        (schemes.LinearDescent(iterations=20), REGRESSION_HEADER),
        (schemes.LogisticRegression(), SIGN_HEADER),
        (schemes.SupportVectorMachine(tolerance=0.05), SIGN_HEADER),
        (schemes.SupportVectorMachine(tolerance=0.05), REGRESSION_HEADER),
        (schemes.DecisionTree(max_depth=2), SIGN_HEADER),
        (schemes.RandomForest(trees=8, max_depth=5), REGRESSION_HEADER),
        (schemes.GradientBoostedTrees(stages=2, max_depth=2), SIGN_HEADER),
        (schemes.SecondOrderBoosting(stages=6, max_depth=3), REGRESSION_HEADER),
        (schemes.DeepNetwork(passes=2), SIGN_HEADER),
    ],
    ids=lambda value: getattr(value, "name", None) or value.target.name,
)
def test_fits_one_model_per_group(spark, rows, scheme, header, tmp_path):
    save_model(fit(scheme, rows, header.keyed_by("site"), "id"), str(tmp_path))
    model = load_model(spark, str(tmp_path))
    assert_models_learned(collect_rows(score(rows, model)), header)
    descriptions = {
        row["model_name"]: row["model_text"] for row in collect_rows(model.describe())
    }
    assert descriptions.keys() == {"large_model", "small_model", "single_model"}
    assert all(
        text.startswith(scheme.name) and "\n" in text for text in descriptions.values()
    )


@pytest.mark.parametrize(
    "scheme",
    [schemes.RandomForest(trees=3, max_depth=3), schemes.Perceptron(passes=2)],
    ids=str,
)
def test_predictions_are_unchanged_by_repartitioning_and_serialization(
    spark, rows, scheme
):
    baseline, repartitioned = (
        fit(scheme, df, SIGN_HEADER, "id") for df in (rows, rows.repartition(7))
    )
    restored = deserialize_model(spark, serialize_model(repartitioned))
    assert_same_rows(
        collect_rows(score(rows, baseline, True)),
        collect_rows(score(rows, restored, True)),
    )


def test_predictions_are_unchanged_by_distributed_state_and_shuffle_joins(
    request, rows, monkeypatch
):
    scheme = schemes.SecondOrderBoosting(stages=2, max_depth=1)
    header = REGRESSION_HEADER.keyed_by("site")
    train_df = rows.where("site != 'single'")
    expected = collect_rows(score(rows, fit(scheme, train_df, header, "id")))
    for name, value in {
        "FEW_GROUPS": 0,
        "FAN_IN": 2,
        "ANNOTATIONS_PER_CHECKPOINT": 2,
    }.items():
        monkeypatch.setattr(passes, name, value)
    request.getfixturevalue("no_broadcast")
    assert_same_rows(
        collect_rows(score(rows, fit(scheme, train_df, header, "id"))), expected
    )
    assert group_rows(expected, "site")["single"][0]["level_predicted"] is None


@pytest.mark.parametrize("dense_up_to", [0, 64], ids=["sparse", "dense"])
def test_newton_logistic_regression_matches_mllib(rows, dense_up_to, monkeypatch):
    class Softmax(schemes.MLlibScheme):
        def estimator(self, header):
            options = {"family": "multinomial", "standardization": False, "tol": 1e-8}
            return LogisticRegression(regParam=2 * 0.05, **options)

    newton_model = fit(
        schemes.LogisticRegression(ridge=0.05), rows, BINARY_HEADER, "id"
    )
    monkeypatch.setattr(schemes.features, "MAX_DENSE_WIDTH", dense_up_to)
    mllib_model = fit(Softmax(), rows, BINARY_HEADER, "id")
    actual, expected = (
        collect_rows(score(rows, model, True)) for model in (newton_model, mllib_model)
    )
    assert_same_rows(actual, expected, tolerance=1e-3)
    assert "* shade=red" in newton_model.describe().first().model_text


def test_logs_non_convergence_at_max_passes(rows, caplog):
    fit(schemes.LogisticRegression(max_passes=2), rows, BINARY_HEADER)
    assert "1 logistic_regression models have not converged" in caplog.text


@pytest.mark.parametrize("values", [40, 400])
def test_linear_regression_is_exact_at_any_cardinality(spark, values):
    df = spark.range(1200).selectExpr(
        f"string(id % {values}) code", f"10D * (id % {values}) y"
    )
    model = fit(schemes.LinearRegression(), df, Header([nominal("code")], Field("y")))
    assert score(df, model).selectExpr("max(abs(y - y_predicted))").first()[0] < 1e-6


@pytest.mark.parametrize(
    "scheme",
    [
        schemes.LogisticRegression(ridge=1e-6, tolerance=0.1),
        schemes.DecisionTree(max_depth=1),
    ],
    ids=str,
)
def test_learns_rarest_category_of_high_cardinality_field(spark, scheme):
    df = spark.range(902).selectExpr(
        "string(if(id < 2, 999, id % 300)) code", "string(id < 2) y"
    )
    model = fit(scheme, df, Header([nominal("code")], nominal("y")))
    assert score(df, model).where("y != y_predicted").isEmpty()


@pytest.mark.parametrize(
    "scheme", [schemes.DecisionTree(max_depth=3), schemes.Perceptron(passes=2)], ids=str
)
def test_model_is_independent_of_other_groups_and_parallelism(
    rows, scheme, monkeypatch
):
    def fit_large_site_params(train_df) -> str:
        models_df = fit(
            scheme, train_df, REGRESSION_HEADER.keyed_by("site"), "id"
        ).parts["models"]
        return models_df.where("site = 'large'").first().parameters

    huge_site_df = rows.selectExpr(
        "id + 5000 id", "'huge' site", "a", "`b.b`", "'blue' shade", "level"
    )
    expected = fit_large_site_params(
        rows.unionByName(huge_site_df, allowMissingColumns=True)
    )
    monkeypatch.setattr(shards, "parallelism", lambda df: 1)
    assert fit_large_site_params(rows.where("site = 'large'")) == expected


@pytest.mark.parametrize(
    "scheme",
    [schemes.GradientBoostedTrees(3, rate=1), schemes.Perceptron(passes=3)],
    ids=str,
)
def test_resumed_model_learns_new_categories(spark, scheme):
    df = spark.range(300).selectExpr(
        "id", "string(2 - id % 3) code", "id % 2 x", "id % 3 * 1D y"
    )
    header = Header([nominal("code"), Field("x")], Field("y"))
    model = fit(scheme, df.where("code != '0'"), header, "id").resumed(df, "id")
    assert score(df, model).selectExpr("max(abs(y - y_predicted))").first()[0] < 0.1


def test_kmeans_handles_many_groups_without_empty_clusters(spark):
    df = spark.range(3900).selectExpr(
        "id",
        "string(if(id < 900, id div 3, -1)) AS site",
        "if(id < 900, id % 2, id % 4) * 1D AS x",
    )
    model = fit(
        schemes.KMeans(4, starts=1), df, Header(numeric("x"), keys=["site"]), "id"
    )
    points_by_site = group_rows(
        collect_rows(score(df, model).drop("id").distinct()), "site"
    )
    assert len(points_by_site) == 301
    for site, points in points_by_site.items():
        cluster_ids = sorted(row["cluster_predicted"] for row in points)
        assert cluster_ids == list(range(4 if site == "-1" else 2))
    assert "x=3" in model.only("-1_model").describe().first().model_text


def test_second_order_boosting_leaf_values_match_closed_form(rows):
    scored_rows = collect_rows(
        score(
            rows,
            fit(
                schemes.SecondOrderBoosting(stages=1, max_depth=2),
                rows,
                REGRESSION_HEADER,
            ),
        )
    )
    base_score = np.mean([row["level"] for row in scored_rows])
    leaves = group_rows(scored_rows, "level_predicted")
    assert len(leaves) == 4
    for prediction, leaf_rows in leaves.items():
        gradient = sum(base_score - row["level"] for row in leaf_rows)
        assert prediction - base_score == pytest.approx(
            -0.3 * gradient / (len(leaf_rows) + 1)
        )


@pytest.mark.parametrize(
    "scheme",
    [
        schemes.GradientBoostedTrees(stages=1, max_depth=2),
        schemes.Perceptron(passes=1, rate=0.002),
    ],
    ids=str,
)
def test_resuming_improves_only_groups_with_new_rows(rows, scheme):
    def compute_sse_by_site(model) -> dict:
        rows_by_site = group_rows(collect_rows(score(rows, model)), "site")
        return {
            site: sum((row["level"] - row["level_predicted"]) ** 2 for row in site_rows)
            for site, site_rows in rows_by_site.items()
        }

    initial_model = fit(scheme, rows, REGRESSION_HEADER.keyed_by("site"), "id")
    before = compute_sse_by_site(initial_model)
    after = compute_sse_by_site(
        initial_model.resumed(rows.where("site = 'small'"), "id")
    )
    assert after["small"] < 0.9 * before["small"] and after["large"] == before["large"]


def test_tree_learns_missing_value_and_categorical_splits(spark):
    data = [
        (x, code, 10.0 * (x is None) + (code in "ac"))
        for x in (1.0, 2.0, None)
        for code in "abcd"
    ]
    df = spark.createDataFrame(data * 2, "x double, code string, y double")
    model = fit(
        schemes.DecisionTree(), df, Header([Field("x"), nominal("code")], Field("y"))
    )
    assert all(
        row["y_predicted"] == pytest.approx(row["y"])
        for row in collect_rows(score(df, model))
    )
    (tree,) = json.loads(model.parts["models"].first().parameters)["trees"]
    assert len(tree) == 7


def test_open_and_declared_domains_give_same_posterior(rows):
    declared_header = BINARY_HEADER.with_changed([nominal("shade", ["red", "Red"])])
    open_model, declared_model = (
        fit(schemes.NaiveBayes(), rows, header)
        for header in (BINARY_HEADER, declared_header)
    )
    test_df = rows.replace("Red", "unseen", "shade")
    assert_same_rows(
        collect_rows(score(test_df, open_model, True)),
        collect_rows(score(test_df, declared_model, True)),
    )


@pytest.mark.parametrize(
    "scheme, predictors",
    [
        (schemes.NaiveBayes(), INPUT_FIELDS),
        (schemes.MultinomialBayes(), [Field("note", "string")]),
    ],
    ids=["mixed", "multinomial"],
)
def test_incremental_fit_matches_batch_fit(rows, scheme, predictors):
    header = Header(predictors, BINARY_HEADER.target, ["site"])
    incremental_model = fit(scheme, rows.where("id < 2700"), header).resumed(
        rows.where("id >= 2700")
    )
    batch_model = fit(scheme, rows, header)
    assert_same_rows(
        collect_rows(score(rows, incremental_model, True)),
        collect_rows(score(rows, batch_model, True)),
    )
    assert_same_rows(
        collect_rows(incremental_model.groups), collect_rows(batch_model.groups)
    )


@pytest.mark.parametrize(
    "inner", [schemes.DecisionTree(max_depth=1), schemes.MultinomialBayes()], ids=str
)
def test_filters_and_scheme_are_saved_as_one_model_per_group(
    spark, rows, inner, tmp_path
):
    header = Header(
        [nominal("shade"), Field("note", "string")], SIGN_HEADER.target, ["site"]
    )
    pipeline = schemes.Filtered(
        inner, [Resample(balance=1), RemoveUseless(), VectorizeText(size=5)]
    )
    save_model(fit(pipeline, rows, header, "id"), str(tmp_path))
    model = load_model(spark, str(tmp_path))
    assert model.scheme == pipeline
    assert_models_learned(collect_rows(score(rows, model)), header)


def test_any_mllib_estimator_can_be_registered(spark, rows, tmp_path):
    @register_scheme
    @dataclass(frozen=True)
    class Hinge(schemes.MLlibScheme):
        name = "hinge"

        def estimator(self, header):
            return LinearSVC(maxIter=3)

    header = Header(INPUT_FIELDS, nominal("sign"), ["site"])
    save_model(fit(Hinge(), rows.where("site != 'single'"), header), str(tmp_path))
    rows_by_model = group_rows(
        collect_rows(score(rows, load_model(spark, str(tmp_path)))), "model_used"
    )
    assert rows_by_model.pop(None)[0]["sign_predicted"] is None
    assert_models_learned(
        rows_by_model["large_model"] + rows_by_model["small_model"], header
    )


@pytest.mark.parametrize(
    "scheme", [schemes.KMeans(2), schemes.GaussianMixture(2)], ids=str
)
def test_saved_clusterers_score_raw_rows(spark, rows, scheme, tmp_path):
    separable_df = rows.selectExpr(
        "id", "site", "a + 30 * (id % 2) AS a", "level + 300 * (id % 2) AS b"
    )
    save_model(
        fit(scheme, separable_df, Header(numeric("a", "b")), "id"), str(tmp_path)
    )
    model = load_model(spark, str(tmp_path))
    missing_df = spark.createDataFrame(
        [(-1, "x", None, float("nan"))], separable_df.schema
    )
    clusters = group_rows(
        collect_rows(score(separable_df.union(missing_df), model, True)),
        "cluster_predicted",
    )
    assert [row["cluster_max_prob"] for row in clusters.pop(None)] == [0]
    assert sorted(
        sorted({row["id"] % 2 for row in members}) for members in clusters.values()
    ) == [[0], [1]]
    assert model.ignored_fields == ("id", "site")


def test_filtered_clusterer_fits_per_group(rows):
    pipeline = schemes.Filtered(schemes.KMeans(2, starts=1), [RemoveFields(["level"])])
    train_df = rows.where("site != 'single'")
    scored_df = score(
        train_df,
        fit(pipeline, train_df, Header(numeric("a", "level"), keys=["site"]), "id"),
    )
    unambiguous_df = (
        scored_df.where("abs(a) > 0.5")
        .selectExpr("site", "a > 0", "cluster_predicted")
        .distinct()
    )
    assert (
        unambiguous_df.count()
        == unambiguous_df.select("site", "cluster_predicted").distinct().count()
        == 4
    )


def test_gaussian_mixture_handles_skewed_group_sizes(spark, tmp_path):
    rng = np.random.default_rng(1)
    hot_values = np.append(rng.normal(0, 1, 1800), rng.normal(30, 4, 600))
    sites = ["hot"] * len(hot_values) + [f"tiny{k // 2}" for k in range(601)]
    values = np.append(hot_values, rng.normal(size=601))
    train_df = spark.createDataFrame(
        pa.table({"id": range(len(sites)), "site": sites, "a": values})
    )
    header = Header(numeric("a"), keys=["site"])
    save_model(fit(schemes.GaussianMixture(2), train_df, header, "id"), str(tmp_path))
    model = load_model(spark, str(tmp_path))
    params_by_site = {
        row["site"]: json.loads(row["parameters"])
        for row in collect_rows(model.parts["models"])
    }
    assert len(params_by_site) == 302 and params_by_site["tiny300"]["shares"] == [1]
    assert sorted(params_by_site["hot"]["shares"]) == pytest.approx(
        [0.25, 0.75], abs=1e-3
    )
    stddevs = np.sqrt(np.ravel(params_by_site["hot"]["covariances"])) * hot_values.std(
        ddof=1
    )
    assert sorted(stddevs) == pytest.approx(
        [hot_values[:1800].std(), hot_values[1800:].std()], rel=1e-3
    )
    test_df = spark.createDataFrame(
        pa.table({"site": ["hot", "tiny300"], "a": [None, 9.0]})
    )
    assignments_df = score(test_df, model).select("site", "cluster_predicted")
    assert dict(assignments_df.collect()) == {"hot": None, "tiny300": 0}


@pytest.mark.parametrize("counted_up_to", [0, 6], ids=["grown", "counted"])
def test_table_rules_find_associations_across_fields(rows, counted_up_to, monkeypatch):
    monkeypatch.setattr(schemes.rules, "MAX_FIELDS_TO_COUNT", counted_up_to)
    header = Header([nominal("note"), nominal("sign")])
    model = fit(schemes.TableRules(min_support=0.3), rows, header)
    rules_df = model.parts["rules"]
    assert ("sign=plus", "note=some PLUS text", 1.0) in rules_df.select(
        "premise", "consequence", "confidence"
    ).collect()
    assert (
        rules_df.count()
        == model.describe().where("model_text LIKE '%==>%'").count()
        == 4
    )


def test_rejects_invalid_settings_and_inputs(rows):
    with pytest.raises(SettingsError, match="unknown scheme"):
        schemes.SCHEMES.create("no such scheme")
    with pytest.raises(SettingsError, match="has no options"):
        schemes.SCHEMES.create({"name": "decision_tree", "depth": 3})
    with pytest.raises(SettingsError, match="cannot learn a numeric class"):
        fit(schemes.NaiveBayes(), rows, REGRESSION_HEADER)
    with pytest.raises(SettingsError, match="needs a row key"):
        fit(schemes.BasketRules(), rows, Header([nominal("shade")]))
    with pytest.raises(InputError, match="only by case"):
        score(
            rows,
            fit(schemes.NaiveBayes(), rows, Header.of(INPUT_FIELDS)),
            probabilities=True,
        )
    with pytest.raises(ModelError, match="cannot continue"):
        fit(schemes.LinearRegression(), rows, REGRESSION_HEADER).resumed(rows)
    with pytest.raises(SettingsError, match="ridge_regression"):
        fit(
            schemes.LinearDescent(),
            rows.withColumn("shade", rows.id.cast("string")),
            REGRESSION_HEADER,
        )
    with pytest.raises(Exception, match="negative values"):
        fit(schemes.MultinomialBayes(), rows, SIGN_HEADER)
