"""Test the filter audit against applying the filters sequentially in every order."""

import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest

from learnframe import SettingsError
from learnframe.llm import ExactCopies, FilterAudit, TextRule, jobs
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import frame, prose, run_reference_sql, with_conflicting_columns


def make_documents_df(spark, rows):
    return frame(spark, rows, doc_id=pa.int64(), source=pa.string(), text=pa.string())


def ids(spark, values):
    return frame(spark, [(value,) for value in values], doc_id=pa.int64())


def failing_ids_by_filter(docs: list[tuple]) -> dict[str, set]:
    failing_ids = {name: set() for name in "ABCDE"}
    seen_texts = set()
    for doc_id, _, text in sorted(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failure_flags = (
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search("[#$%&*|]", text),
            text in seen_texts,
        )
        seen_texts.add(text)
        for name, failed in zip(failing_ids, failure_flags):
            failing_ids[name] |= {doc_id} if failed else set()
    return failing_ids


def brute_force_audit(docs: list[tuple], good_ids: set) -> list[dict]:
    failing_ids = failing_ids_by_filter(docs)
    rows = []
    for group in {source or "" for _, source, _ in docs}:
        group_ids = {doc_id for doc_id, source, _ in docs if (source or "") == group}
        for order in permutations(failing_ids):
            remaining = group_ids
            for step, name in enumerate(order, 1):
                failures = group_ids & failing_ids[name]
                removed = remaining & failures
                remaining = remaining - failures
                unique_failures = failures.difference(
                    *(failing_ids[other] for other in failing_ids if other != name)
                )
                rows.append(
                    {"part": group, "filter_order": "".join(order), "step": step}
                    | {
                        "filter_name": name,
                        "kept": len(remaining),
                        "removed": len(removed),
                    }
                    | {
                        "redundant": len(failures - removed),
                        "unique_fails": len(unique_failures),
                    }
                    | {"good_lost": len(removed & good_ids)}
                )
    shapley = Counter()
    for row in rows:
        shapley[row["part"], row["filter_name"]] += row["removed"]
    return [row | {"shapley": shapley[row["part"], row["filter_name"]]} for row in rows]


def test_all_orders_match_brute_force_with_edge_cases_and_duplicates(spark):
    texts = [None, "", " \t\n", "a b " * 60, "A" + "🙂" * 19, "A" + "🙂" * 18, "#" * 9]
    texts += [prose(1, 49), prose(2, 50), prose(3, 60).upper(), prose(4, 80) + " 5%"]
    texts += [
        prose(5, 100_000),
        " ".join(map(str, [*range(65), *range(35)])),
        "x\vy\fz " * 17,
    ]
    texts += [" ".join(map(str, [*range(64), *range(36)])), prose(6, 70)] + [
        prose(7, 70)
    ] * 9
    sources = ["web", None, "", "Web"]
    docs = [(9 - k, sources[k % 4], text) for k, text in enumerate(texts + texts[:11])]
    docs.append((50, "clean", prose(8, 90)))
    good_ids = {doc_id for doc_id, _, _ in docs[::2]}
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*docs, docs[8], (None, "web", "no id")])
    )
    audit = FilterAudit.run(docs_df, jobs.CLEANING_FILTERS)
    report_df = audit.report({"good": ids(spark, [*good_ids, *good_ids, None, 999])})
    assert_same_rows(collect_rows(report_df), brute_force_audit(docs, good_ids))

    failing_ids = failing_ids_by_filter(docs)
    assert {row.id for row in audit.removals("AB", "E").collect()} == (
        failing_ids["E"] - failing_ids["A"] - failing_ids["B"]
    )


def test_reports_explicit_orders_of_custom_filters(spark, tmp_path):
    filters = {"big": TextRule("try_cast(text AS int) > 5"), "copies": ExactCopies()}
    docs_df = make_documents_df(
        spark, [(1, "s", "7"), (2, "s", "7"), (3, "s", "x"), (4, "s", "x")]
    )
    audit = FilterAudit.run(docs_df, filters, str(tmp_path / "audit"))
    assert len(list((tmp_path / "audit" / "failing").iterdir())) == 2
    report_df = audit.report(orders=[["copies", "big"]], separator=">")
    assert sorted(report_df.collect()) == [
        ("s", "copies>big", 1, 2, 2, 0, 1, 3, "copies"),
        ("s", "copies>big", 2, 1, 1, 1, 1, 3, "big"),
    ]
    for order in (["big", "big"], ["small"]):
        with pytest.raises(SettingsError):
            audit.report(orders=[order])


def test_empty_input_returns_no_rows(spark):
    assert (
        FilterAudit.run(make_documents_df(spark, []), jobs.CLEANING_FILTERS)
        .report()
        .isEmpty()
    )
    with pytest.raises(SettingsError):
        FilterAudit.run(make_documents_df(spark, []), {})


def test_job_matches_reference_sql(large_tables):
    actual = large_tables.run(jobs.filter_interactions)
    assert_same_rows(actual, run_reference_sql(large_tables, jobs.filter_interactions))
    assert any(row["good_lost"] for row in actual)
