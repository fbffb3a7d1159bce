"""Tests for the field, setup and prediction log reports, checked against brute-force counts."""

from datetime import datetime

import numpy as np
import pyarrow.parquet as pq

from learnframe.jobs import evaluation, preparation
from tests.brute_force import GRADES, filter_valid_grades, is_finite, group_by_stratum
from tests.helpers import assert_same_rows, group_rows, pick

MODEL_TYPES = {str: ("nominal", "string"), datetime: ("date",)}


def known(rows, column) -> list:
    values = (row[column] for row in rows)
    return [
        v
        for v in values
        if (is_finite(v) if isinstance(v, float) else v not in (None, ""))
    ]


def expected_model_types(rows, column) -> tuple[str, ...]:
    return MODEL_TYPES.get(type(known(rows, column)[0]), ("numeric",))


def test_infers_model_fields(tables):
    train_rows = tables["train_rows"]
    columns = list(train_rows[0])[1:]
    expected = [
        {
            "field_name": name,
            "field_no": position,
            "model_type": expected_model_types(train_rows, name)[0],
        }
        | {"is_class": name == columns[-1], "known": len(known(train_rows, name))}
        | {"missing": len(train_rows) - len(known(train_rows, name))}
        for position, name in enumerate(columns, 1)
    ]
    assert_same_rows(tables.run(preparation.infer_model_fields), expected)


def test_drops_constant_and_high_cardinality_fields(spark, tables, tmp_path):
    train_rows = tables["train_rows"]
    expected = []
    for name in set(train_rows[0]) - {"row_id", "amount", "grade"}:
        values = known(train_rows, name)
        num_distinct = len(set(values))
        is_nominal = isinstance(values[0], str) and name != "note"
        status = (
            "too varied"
            if is_nominal and 100 * num_distinct > 99 * len(values)
            else "kept"
        )
        counts = {
            "field_name": name,
            "known": len(values),
            "distinct_values": num_distinct,
        }
        expected.append(
            counts | {"verdict": "constant" if num_distinct < 2 else status}
        )
    assert_same_rows(
        tables.run(preparation.remove_useless_fields, output=str(tmp_path)), expected
    )
    dropped_cols = set(train_rows[0]) - set(
        spark.read.parquet(f"{tmp_path}/cases").columns
    )
    assert dropped_cols == {
        row["field_name"] for row in expected if row["verdict"] != "kept"
    }


def test_approx_domain_sizes_are_within_tolerance(tables):
    result = tables.run(preparation.approx_domain_sizes)
    train_by_stratum = group_by_stratum(tables["train_rows"])
    assert len(result) == 4 * len(train_by_stratum)
    for row in result:
        values = known(train_by_stratum[row["stratum"]], row["field_name"])
        assert bool(values) <= row["distinct_estimate"] <= row["known"] == len(values)
        assert abs(row["distinct_estimate"] - len(set(values))) <= max(
            2, 0.05 * len(set(values))
        )


def test_validates_setups_against_each_input_schema(tables):
    schemas = {
        name: {
            field.name: field.type
            for field in pq.read_schema(tables.folder / f"{name}.parquet")
        }
        for name in ("train_rows", "test_rows", "score_rows")
    }
    expected = []
    for setup, fields in group_rows(tables["field_specs"], "setup").items():
        names = [
            field["field_name"] for field in sorted(fields, key=lambda f: f["field_no"])
        ]
        label_col = next(
            (f["field_name"] for f in fields if f["field_role"] == "class"), names[-1]
        )
        for table, schema in schemas.items():
            missing = [name for name in names if name not in schema]
            mismatched = [
                n
                for n in names
                if n in schema and schema[n] != schemas["train_rows"].get(n, schema[n])
            ]
            checks = {
                "class absent": label_col in missing,
                "too few fields": len(names) - len(missing) < len(names) // 2,
                "type mismatch": mismatched,
                "warning": missing,
                "ok": True,
            }
            expected.append(
                {"setup": setup, "input_table": table, "declared": len(names)}
                | {
                    "present": len(names) - len(missing),
                    "verdict": next(filter(checks.get, checks)),
                }
                | {
                    "absent_fields": " ".join(missing),
                    "mismatched_fields": " ".join(mismatched),
                }
            )
    assert_same_rows(tables.run(preparation.validate_training_inputs), expected)


def test_mapping_report_counts_missing_and_invalid_values(tables):
    expected = []
    for table in ("test_rows", "score_rows"):
        rows = tables[table]
        for field in tables["field_specs"]:
            name = field["field_name"]
            status = "no match"
            valid_values = []
            if name in rows[0]:
                status = (
                    "ok"
                    if field["model_type"] in expected_model_types(rows, name)
                    else "type mismatch"
                )
            if status == "ok":
                valid_values = known(rows, name)
            if field["model_type"] == "nominal" and field["nominal_values"]:
                allowed_values = {
                    entry.strip(" ") for entry in field["nominal_values"].split(",")
                }
                valid_values = [
                    value for value in valid_values if value in allowed_values
                ]
            summary = {
                "input_table": table,
                "status": status,
                "missing_rows": len(rows) - len(valid_values),
            }
            expected.append(pick(field, "setup", "field_name", "model_type") | summary)
    assert_same_rows(tables.run(preparation.field_mapping_report), expected)


def test_approx_auc_is_within_tolerance_per_scorer(tables):
    result = tables.run(evaluation.approx_roc_prc_areas)
    by_scorer = group_rows(filter_valid_grades(tables["prediction_log"]), "scorer")
    assert sorted((row["scorer"], row["label"]) for row in result) == sorted(
        (scorer, grade)
        for scorer in by_scorer
        if scorer is not None
        for grade in GRADES
    )
    for row in result:
        column = f"predicted_grade_{row['label']}"
        log_rows = by_scorer[row["scorer"]]
        scores = np.array(
            [entry[column] if is_finite(entry[column]) else 0 for entry in log_rows]
        )
        is_positive = np.array([entry["grade"] == row["label"] for entry in log_rows])
        positives = scores[is_positive]
        negatives = scores[~is_positive]
        assert (row["positives"], row["negatives"]) == (len(positives), len(negatives))
        assert (row["prc_area"] is None) == (not len(positives))
        assert (row["roc_area"] is None) == (not len(positives) * len(negatives))
        if row["roc_area"] is not None:
            roc_auc = np.mean(
                [((p > negatives) + (p == negatives) / 2).mean() for p in positives]
            )
            pr_auc = np.mean([is_positive[scores >= p].mean() for p in positives])
            assert (
                abs(row["roc_area"] - roc_auc) <= 0.005
                and abs(row["prc_area"] - pr_auc) <= 0.02
            )
