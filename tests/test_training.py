"""Tests for the training job: validation, reports, and row handling and evaluation modes."""

import logging

import numpy as np
import pytest

from learnframe import (
    Field,
    Header,
    InputError,
    ModelError,
    SettingsError,
    TrainingSettings,
    compare,
    fit,
    load_model,
    nominal,
    numeric,
    score,
    train,
)
from learnframe.jobs.cases import (
    AMOUNT_MEASURES_HEADER,
    GRADE_FIELD,
    GRADE_MEASURES_HEADER,
    NOTE_FIELD,
)
from learnframe.schemes import Filtered
from tests.brute_force import (
    MEASURES,
    ReferenceNaiveBayes,
    ReferenceLinearRegression,
    filter_valid_grades,
    having,
    matrix,
    group_by_stratum,
)
from tests.helpers import assert_same_rows, list_checkpoints, group_rows, collect_rows

PROBABILITY_COLUMNS = [f"grade_{label}_predicted_prob" for label in GRADE_FIELD.values]


@pytest.fixture(scope="module")
def cases(tables):
    return tables.frame("train_rows")


def make_naive_bayes_settings(**options) -> TrainingSettings:
    return TrainingSettings("naive_bayes", **{"row_key": "row_id", **options})


def join_predictions_with_inputs(result, input_df):
    features_df = input_df.select("row_id", "channel", "note", *MEASURES)
    return result.predictions().join(features_df, "row_id").orderBy("row_id")


@pytest.mark.parametrize(
    "options, complaint",
    [
        ({"batch_size": 0}, "batch size"),
        ({"sample_size": 0}, "sample size"),
        ({"batch_size": 5, "sample_size": 5}, "cannot be sampled"),
        ({"batch_size": 5, "stratum": "site"}, "combined with strata"),
        ({"batch_size": 5, "evaluation": "separate_test"}, "separate test"),
        ({"evaluation": "guesswork"}, "must be one of"),
        ({"folds": 1}, "2 folds"),
        ({"train_percent": 100}, "between 0 and 100"),
        (
            {"scheme": "decision_tree", "evaluation": "prequential"},
            "cannot learn incrementally",
        ),
        ({"resume_from": "x", "evaluation": "cross_validation"}, "resumed"),
        ({"filters": ["polish"]}, "unknown filter"),
        ({"colour": "red"}, "no options"),
    ],
)
def test_rejects_invalid_settings(options, complaint):
    with pytest.raises(SettingsError, match=complaint):
        TrainingSettings.from_dict({"scheme": "naive_bayes", **options})


def test_rejects_invalid_inputs(cases, tmp_path):
    header = GRADE_MEASURES_HEADER
    settings = make_naive_bayes_settings(evaluation="separate_test", stratum="stratum")
    for train_df, test_df, expected_error in [
        (cases.drop("grade"), cases, "training input lacks"),
        (cases.withColumnRenamed("grade", "Grade"), cases, "training input lacks"),
        (cases.drop("stratum"), cases, "training input lacks"),
        (cases.drop(*MEASURES), cases, "only 3 of the 9"),
        (cases, cases.drop("grade"), "test input lacks"),
        (cases, cases.withColumn("x1", cases.x1.cast("float")), "differ in type"),
        (cases, cases.withColumn("stratum", cases.visits), "differ in type"),
    ]:
        with pytest.raises(InputError, match=expected_error):
            train(train_df, header, settings, test_df)
    with pytest.raises(SettingsError, match="test input"):
        train(cases, header, settings)
    with pytest.raises(SettingsError, match="nominal class"):
        train(
            cases,
            AMOUNT_MEASURES_HEADER,
            TrainingSettings("linear_regression", per_label=True),
        )
    (tmp_path / "file").write_text("kept")
    with pytest.raises(SettingsError, match="is a file"):
        train(
            cases,
            header,
            make_naive_bayes_settings(model_folder=str(tmp_path / "file")),
        )


def test_warns_about_unmatched_fields_and_skipped_rows(tables, cases, caplog):
    with caplog.at_level(logging.WARNING):
        settings = make_naive_bayes_settings(
            evaluation="separate_test", stratum="stratum"
        )
        train(cases, GRADE_MEASURES_HEADER, settings, tables.frame("test_rows"))
    assert "'x6': 'no match'" in caplog.text
    assert (
        "having an unseen stratum" in caplog.text and "having no stratum" in caplog.text
    )


@pytest.mark.parametrize("evaluation", ["percentage_split", "cross_validation"])
def test_too_few_rows_trains_model_but_skips_evaluation(cases, evaluation, caplog):
    small_df = cases.where("grade = 'low'").orderBy("row_id").limit(9)
    result = train(
        small_df,
        GRADE_MEASURES_HEADER,
        make_naive_bayes_settings(evaluation=evaluation),
    )
    assert result.report().isEmpty() and result.model.groups.first().trained == 9
    assert "not evaluated" in caplog.text


def test_empty_train_set_gives_uniform_priors_and_empty_test_set_gives_null_metrics(
    cases,
):
    settings = make_naive_bayes_settings(evaluation="separate_test")
    empty_df = cases.where("row_id < 0")
    result = train(empty_df, GRADE_MEASURES_HEADER, settings, cases)
    assert np.allclose(
        matrix(collect_rows(result.predictions()), PROBABILITY_COLUMNS), 1 / 3
    )
    (row,) = collect_rows(
        train(cases, GRADE_MEASURES_HEADER, settings, empty_df).report()
    )
    assert (row["total"], row["correct"], row["kappa"], row["rmse"]) == (
        0,
        0,
        None,
        None,
    )


def test_held_out_fold_is_imputed_with_training_fold_means(tables, cases):
    settings = TrainingSettings(
        "linear_regression", "cross_validation", "row_id", folds=3
    )
    folds = group_rows(
        collect_rows(
            join_predictions_with_inputs(
                train(cases, AMOUNT_MEASURES_HEADER, settings), cases
            )
        ),
        "fold",
    )
    assert sum(map(len, folds.values())) == len(having(tables["train_rows"], "amount"))
    for fold, test_rows in folds.items():
        train_rows = [
            row
            for other_fold in folds
            if other_fold != fold
            for row in folds[other_fold]
        ]
        expected = ReferenceLinearRegression(train_rows, MEASURES).predict(test_rows)
        assert np.allclose(
            [row["amount_predicted"] for row in test_rows], expected, rtol=1e-8
        )


@pytest.mark.parametrize(
    "scheme, header",
    [
        ("logistic_regression", GRADE_MEASURES_HEADER),
        ({"name": "random_forest", "trees": 3, "max_depth": 3}, GRADE_MEASURES_HEADER),
        ("naive_bayes_multinomial", Header([NOTE_FIELD], GRADE_FIELD)),
    ],
    ids=["shards", "forest", "counts"],
)
def test_jointly_trained_folds_match_separate_fits(cases, scheme, header):
    settings = TrainingSettings(scheme, "cross_validation", "row_id", folds=2)
    predictions_df = join_predictions_with_inputs(train(cases, header, settings), cases)
    test_df = predictions_df.select("row_id", "fold", *header.names)
    train_df = test_df.withColumn("fold", 1 - test_df.fold)
    per_fold_model = fit(settings.scheme, train_df, header.keyed_by("fold"), "row_id")
    expected = collect_rows(
        score(test_df, per_fold_model, probabilities=True).orderBy("row_id")
    )
    assert np.allclose(
        matrix(collect_rows(predictions_df), PROBABILITY_COLUMNS),
        matrix(expected, PROBABILITY_COLUMNS),
        atol=1e-7,
    )


def test_prequential_evaluation_resumes_from_saved_stratum_models(
    tables, cases, tmp_path
):
    initial_df = cases.where("row_id % 2 = 0 AND stratum != 'Hot'")
    new_df = cases.where("row_id % 2 = 1")
    train(
        initial_df,
        GRADE_MEASURES_HEADER,
        make_naive_bayes_settings(stratum="stratum", model_folder=str(tmp_path)),
    )
    result = train(
        new_df,
        GRADE_MEASURES_HEADER,
        make_naive_bayes_settings(evaluation="prequential", resume_from=str(tmp_path)),
    )
    initial_by_stratum = group_by_stratum(filter_valid_grades(collect_rows(initial_df)))
    for stratum, rows in group_by_stratum(
        collect_rows(join_predictions_with_inputs(result, cases))
    ).items():
        expected = ReferenceNaiveBayes(initial_by_stratum.get(stratum, ())).in_turn(
            rows
        )
        assert np.allclose(matrix(rows, PROBABILITY_COLUMNS), expected, atol=1e-7)


def test_undeclared_domains_grow_incrementally_per_stratum(spark, tmp_path):
    df = spark.range(1200).selectExpr(
        "id AS row_id",
        "if(id < 600, 'early', 'late') AS site",
        "site || id % 600 div 10 AS sku",
        "string(id div 10 % 2) AS kind",
    )
    header = Header([nominal("sku")], nominal("kind"), ["site"])
    full_result = train(df, header, make_naive_bayes_settings(evaluation="prequential"))
    assert dict(full_result.report().select("site", "correct").collect()) == {
        "early": 570,
        "late": 570,
    }

    train(
        df.where("row_id < 305"),
        header,
        make_naive_bayes_settings(model_folder=str(tmp_path)),
    )
    resume_settings = make_naive_bayes_settings(
        evaluation="prequential", resume_from=str(tmp_path)
    )
    resumed_df = train(df.where("row_id >= 305"), header, resume_settings).predictions()
    assert_same_rows(
        collect_rows(resumed_df),
        collect_rows(full_result.predictions().where("row_id >= 305")),
    )


def test_held_out_categories_do_not_leak_into_fold_model(spark):
    df = spark.range(60).selectExpr(
        "id AS row_id", "string(id) AS code", "id * 1D AS y"
    )
    settings = TrainingSettings("decision_tree", "cross_validation", "row_id", folds=3)
    result = train(df, Header([nominal("code")], Field("y")), settings)
    fold_by_id = dict(result.predictions().select("row_id", "fold").collect())
    domain_rows = (
        result.trial_model.parts["domains"].select("_fold", "field_value").collect()
    )
    assert set(domain_rows) == {
        (k, str(row_id))
        for row_id in fold_by_id
        for k in range(3)
        if k != fold_by_id[row_id]
    }


def test_filters_are_cross_validated_per_batch_in_file_order(spark, cases, tmp_path):
    settings = TrainingSettings.from_dict(
        {
            "scheme": {"name": "decision_tree", "max_depth": 2},
            "filters": ["impute_missing", {"name": "remove_fields", "fields": ["x6"]}],
            "evaluation": "cross_validation",
            "folds": 2,
            "batch_size": cases.count() // 2 + 1,
            "per_label": True,
            "areas": True,
            "model_folder": str(tmp_path),
        }
    )
    header = Header(
        [*GRADE_MEASURES_HEADER.predictors, Field("seen_at", "date")], GRADE_FIELD
    )
    report = collect_rows(train(cases, header, settings).report())
    assert sorted(row["batch_no"] for row in report) == [1, 2]
    assert all(
        row["total"] == row["trained"] and row["low_roc_area"] > 0.7 for row in report
    )
    assert load_model(spark, str(tmp_path), "2_model").member == "2_model"


def test_rejects_resuming_with_different_scheme(cases, tmp_path):
    report = train(
        cases,
        GRADE_MEASURES_HEADER,
        make_naive_bayes_settings(model_folder=str(tmp_path)),
    ).report()
    assert report.first().model_text.startswith("naive_bayes")
    with pytest.raises(ModelError, match="cannot go on as"):
        train(
            cases,
            GRADE_MEASURES_HEADER,
            TrainingSettings("perceptron", resume_from=str(tmp_path)),
        )


def test_regressors_are_ranked_by_error(cases):
    candidates = [{"name": "linear_descent", "iterations": 1}, "linear_regression"]
    header = Header(numeric("x1", "x2"), Field("amount"))
    ranking_df, best_model = compare(
        cases, header, candidates, row_key="row_id", folds=2
    )
    assert (
        ranking_df.orderBy("rank_no").first().scheme_name
        == best_model.scheme.name
        == "linear_regression"
    )


ZERO_TOLERANCE_LOGISTIC_OPTIONS = {
    "name": "logistic_regression",
    "ridge": 0.05,
    "tolerance": 0,
}


@pytest.mark.parametrize(
    "scheme, filters",
    [
        (
            ZERO_TOLERANCE_LOGISTIC_OPTIONS,
            ["remove_useless", "merge_infrequent", "vectorize_text"],
        ),
        (
            ZERO_TOLERANCE_LOGISTIC_OPTIONS,
            [{"name": "vectorize_text", "size": 9, "idf": True}, "merge_infrequent"],
        ),
        ("naive_bayes_multinomial", ["merge_infrequent"]),
    ],
)
def test_jointly_trained_folds_fit_filters_per_fold(spark, scheme, filters):
    df = spark.range(240).selectExpr(
        "id",
        "if(id = 7, 1D, 0D) AS varies_once",
        "string(if(id < 90, id div 2, id % 4)) AS code",
        "concat('w', id % 5, ' w', id % 5, ' rare', id div 2) AS note",
        "string(if(id < 90, id div 2, id % 4 + id % 5) % 2) AS label",
    )
    predictors = [Field("varies_once"), nominal("code"), Field("note", "string")]
    header = Header(predictors, nominal("label"))
    options = {"scheme": scheme, "filters": filters, "row_key": "id", "folds": 3}
    settings = TrainingSettings.from_dict(options | {"evaluation": "cross_validation"})
    compared_cols = ("id", "label_1_predicted_prob")
    predictions_df = train(df, header, settings).predictions().cache()
    test_df = df.join(predictions_df.select("id", "fold"), "id")
    train_df = test_df.selectExpr(
        *df.columns, "explode(array_remove(array(0, 1, 2), fold)) AS fold"
    )
    expected_df = score(
        test_df, fit(settings.scheme, train_df, header.keyed_by("fold"), "id"), True
    )
    assert_same_rows(
        collect_rows(predictions_df.select(*compared_cols)),
        collect_rows(expected_df.select(*compared_cols)),
        1e-3,
    )


def test_training_retains_only_checkpoints_used_by_model(spark, cases):
    existing_checkpoints = list_checkpoints(spark)
    pipeline = Filtered("logistic_regression", ["resample", "vectorize_text"])
    model = fit(
        pipeline, cases, Header([Field("note", "string")], nominal("grade")), "row_id"
    )
    (vocabulary_checkpoint,) = list_checkpoints(spark) - existing_checkpoints
    assert (
        score(cases, model).where("grade_predicted IS NULL").isEmpty()
        and vocabulary_checkpoint.exists()
    )
