"""Tests for the flow jobs and the learning curve of the replayed stream."""

import gzip
from collections import Counter
from itertools import combinations

import numpy as np

from learnframe import score
from learnframe.jobs import flows
from learnframe.sources.model_store import deserialize_model
from tests.brute_force import (
    MEASURES,
    ReferenceNaiveBayes,
    filter_valid_grades,
    having,
    argmax_grade,
)
from tests.helpers import assert_same_rows, collect_rows


def mine_reference_rules(basket_lines) -> list[dict]:
    """Mine association rules with a level-wise search over each item's set of basket IDs."""
    baskets_by_item = {}
    for line in basket_lines:
        if line["item"]:
            baskets_by_item.setdefault(line["item"], set()).add(line["basket_id"])
    total = len(set().union(*baskets_by_item.values()))
    frequent = {
        item: baskets
        for item, baskets in baskets_by_item.items()
        if 50 * len(baskets) >= total
    }
    level = {(item,): baskets for item, baskets in frequent.items()}
    counts = {}
    while level:
        counts |= {itemset: len(baskets) for itemset, baskets in level.items()}
        level = {
            (*itemset, item): baskets & frequent[item]
            for itemset, baskets in level.items()
            for item in frequent
            if item > itemset[-1] and 50 * len(baskets & frequent[item]) >= total
        }
    rules = []
    for itemset, support in counts.items():
        for premise in (
            subset
            for size in range(1, len(itemset))
            for subset in combinations(itemset, size)
        ):
            consequence = tuple(item for item in itemset if item not in premise)
            confidence = support / counts[premise]
            base_rate = counts[consequence] / total
            if confidence >= 0.5:
                rules.append(
                    {
                        "premise": ",".join(premise),
                        "consequence": ",".join(consequence),
                        "support": support,
                        "confidence": confidence,
                        "lift": confidence / base_rate,
                        "leverage": (support - counts[premise] * base_rate) / total,
                        "conviction": (
                            (1 - base_rate) / (1 - confidence)
                            if confidence < 1
                            else None
                        ),
                    }
                )
    return rules


def test_mines_association_rules_of_any_length(tables):
    expected = mine_reference_rules(tables["basket_lines"])
    assert any("," in rule["consequence"] for rule in expected)
    assert_same_rows(tables.run(flows.flow_association_rules), expected)


def test_table_rules_are_complete_with_correct_support_and_confidence(tables):
    transactions = [
        {f"{name}={row[name]}" for name in ("channel", "sku", "stratum") if row[name]}
        | {
            f"grade={grade}"
            for grade in ("low", "mid", "high")
            if row["grade"] == grade
        }
        | {f"flag={flag}".lower() for flag in (False, True) if row["flag"] is flag}
        for row in tables["train_rows"]
    ]
    rules = tables.run(flows.flow_table_association_rules)
    counts = Counter(
        frozenset(subset)
        for items in transactions
        for n in range(1, 6)
        for subset in combinations(items, n)
    )
    frequent_itemsets = [
        items for items, n in counts.items() if 100 * n >= len(transactions)
    ]
    assert len(rules) == sum(
        10 * counts[itemset] >= 3 * counts[premise]
        and 10 * counts[itemset] * len(transactions)
        >= 11 * counts[premise] * counts[itemset - premise]
        for itemset in frequent_itemsets
        for premise in frequent_itemsets
        if premise < itemset
    )
    assert any("grade=" in rule["premise"] for rule in rules)
    for rule in rules:
        matching = [
            items
            for items in transactions
            if items.issuperset(rule["premise"].split(","))
        ]
        support = sum(
            items.issuperset(rule["consequence"].split(",")) for items in matching
        )
        assert (rule["support"], rule["confidence"]) == (
            support,
            support / len(matching),
        )


def test_models_round_trip_through_serialization(spark, tables):
    result = {row["model_type"]: row for row in tables.run(flows.flow_model_rows)}
    train_rows = tables["train_rows"]
    basket_lines = tables["basket_lines"]
    assert {model_type: row["trained_rows"] for model_type, row in result.items()} == {
        "Classifier": len(filter_valid_grades(train_rows)),
        "Clusterer": len(having(train_rows, *MEASURES[:4])),
        "Associator": sum(bool(line["item"]) for line in basket_lines),
    }
    assert all(b"header" in gzip.decompress(row["model"]) for row in result.values())
    models = {
        model_type: deserialize_model(spark, row["model"])
        for model_type, row in result.items()
    }

    reference = ReferenceNaiveBayes(filter_valid_grades(train_rows))
    test_df = tables.frame("test_rows")
    for row in collect_rows(score(test_df, models["Classifier"])):
        assert row["grade_predicted"] == argmax_grade(reference.posterior(row), 1e-9)
    assert {
        row["cluster_predicted"]
        for row in collect_rows(score(test_df, models["Clusterer"]))
    } >= {0, 1, 2, 3}
    assert_same_rows(
        collect_rows(models["Associator"].parts["rules"]),
        mine_reference_rules(basket_lines),
    )


def test_text_report_has_one_row_per_step(tables):
    report = {row["title"]: row["text"] for row in tables.run(flows.flow_text_report)}
    assert report["Data summary"].startswith(
        f"{len(tables['train_rows'])} rows\nx1 (numeric)"
    )
    assert "high: channel=app n=" in report["Model"]
    assert "kappa: " in report["Evaluation"] and "mid_recall: " in report["Evaluation"]


def test_default_user_flow_scores_every_row(tables):
    result = tables.run(flows.flow_user_defined)
    assert len(having(result, "x1", "amount_predicted")) == len(tables["train_rows"])
    pairs = [
        (row["amount"], row["amount_predicted"]) for row in having(result, "amount")
    ]
    assert np.corrcoef(np.array(pairs).T)[0, 1] > 0.5
