"""The Jaccard join against a comparison of all pairs."""

import random

import pyarrow as pa
import pytest

from learnframe import InputError, SettingsError
from learnframe.llm import drop_near_duplicates, jaccard, jaccard_components, jobs
from learnframe.llm.components import find_connected_components
from learnframe.llm.workspace import workspace
from tests.helpers import assert_same_rows, pick, pick, collect_rows
from tests.llm.brute_force import jaccard_rows
from tests.llm.corpora import (
    by_id,
    documents,
    apply_random_edits,
    frame,
    prose,
    with_conflicting_columns,
    make_rows_with_bad_ids,
)


def make_mixed_corpus() -> dict:
    words = prose("edge", 200).split(" ")
    hot = prose("hot", 120)
    long = prose("long", 60_000)
    footer = prose("footer", 30)
    texts = [
        None,
        "",
        " \t\n",
        "",
        "One two",
        "one\x0bTWO",
        "one two three",
        "É",
        "é",
        "a\0",
        "a",
    ]
    # Sets of 12 and 9 shingles are linked exactly at the threshold, and those of 12 and 8 are not.
    texts += [" ".join(words[:16]), " ".join(words[:13]), " ".join(words[50:66])]
    texts += [
        " ".join(words[50:62]),
        long,
        apply_random_edits(long, 0, 40),
        "la " * 5000,
        "la " * 5,
    ]
    texts += [hot] * 30 + [apply_random_edits(hot, k, k % 6) for k in range(150)]
    texts += [" ".join(words[80 + 4 * k : 120 + 4 * k]) for k in range(20)]
    texts += [f"{prose(k, k % 12)} {footer}" for k in range(60)]
    texts += [f"{prose('twin', 19)} {prose(f'end{k}', 4)}" for k in range(3)]
    ids = random.Random(1).sample(range(-(2**40), 2**40), len(texts))
    return dict(zip(ids, texts))


def test_links_and_components_equal_all_pairs_when_groups_span_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 8)
    texts = make_mixed_corpus()
    docs = with_conflicting_columns(documents(spark, make_rows_with_bad_ids(texts)))
    assert_same_rows(collect_rows(jaccard_components(docs)), jaccard_rows(texts))


def expected_components(texts: dict) -> list[dict]:
    return [
        pick(row, "doc_id", "n_shingles", "component_id") for row in jaccard_rows(texts)
    ]


def test_components_are_the_same_without_counting_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 3)
    monkeypatch.setattr(jaccard, "CROWD_BLOCKS", 2)
    texts = make_mixed_corpus()
    found = jaccard_components(documents(spark, texts.items()), count_links=False)
    assert_same_rows(collect_rows(found), expected_components(texts))


def test_a_crowd_of_near_copies_is_connected_by_few_visits(spark, monkeypatch):
    visited, meetings = [], jaccard._meetings

    def counting(blocks, visits):
        visited.append(visits.count())
        return meetings(blocks, visits)

    monkeypatch.setattr(jaccard, "_meetings", counting)
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 8)
    texts = {k: f"a{k % 20} {prose('crowd', 100)} z{k // 20}" for k in range(400)}
    kept = drop_near_duplicates(documents(spark, texts.items()))
    assert list(by_id(collect_rows(kept))) == [0]
    assert 0 < sum(visited) <= 2 * len(texts) / jaccard.BLOCK_SETS


def test_other_settings_on_a_tiny_vocabulary_without_broadcasts(spark, no_broadcast):
    chance = random.Random(2)
    texts = {
        k: " ".join(chance.choices("abcdef", k=chance.randrange(14)))
        for k in range(400)
    }
    found = jaccard_components(
        documents(spark, texts.items()), percent=55, shingle_words=2
    )
    assert_same_rows(collect_rows(found), jaccard_rows(texts, 55, 2))


def test_one_document_of_each_group_stays_with_its_columns(spark):
    text = prose(1, 100)
    texts = {
        7: text,
        3: apply_random_edits(text, 1, 1),
        9: prose(2, 50),
        4: None,
        5: None,
    }
    docs = with_conflicting_columns(documents(spark, make_rows_with_bad_ids(texts)))
    kept = drop_near_duplicates(docs)
    assert kept.dtypes == docs.dtypes
    assert {key: row["text"] for key, row in by_id(collect_rows(kept)).items()} == {
        key: texts[key] for key in (3, 4, 5, 9)
    }


def test_an_empty_table_gives_no_rows(spark):
    assert collect_rows(jaccard_components(documents(spark, []))) == []


def test_unusable_ids_and_settings_are_refused(spark):
    docs = documents(spark, [(1, "a")])
    with pytest.raises(InputError):
        jaccard_components(docs, id_column="text")
    with pytest.raises(SettingsError):
        jaccard_components(docs, percent=0)


def test_a_prefix_grows_only_while_its_next_shingles_are_rare(spark):
    holders = [[1] * 40, [1] * 13 + [5000] * 27, [1] * 11 + [5000] * 29]
    sets = frame(spark, enumerate(holders), id=pa.int64(), counts=pa.list_(pa.int64()))
    ranked = "transform(counts, n -> struct(n AS others)) AS ranked"
    sets = sets.selectExpr("id", ranked, "40 AS size", "30 AS needed", "10 AS spare")
    assert dict(sets.selectExpr("id", jaccard._optimal_matches_expr()).collect()) == {
        0: 16,
        1: 3,
        2: 1,
    }


def test_components_of_a_shuffled_chain_and_a_star(spark):
    chain = random.Random(3).sample(range(100, 140), 40)
    edges = [*zip(chain, chain[1:]), *((50, leaf) for leaf in range(20)), (70, 70)]
    with workspace(spark) as keep:
        found = find_connected_components(
            frame(spark, edges, a=pa.int64(), b=pa.int64()), keep
        ).collect()
    star = dict.fromkeys([*range(1, 20), 50], 0)
    assert dict(found) == dict.fromkeys(range(101, 140), 100) | star


def test_job_equals_all_pairs(large_tables):
    texts = {row["doc_id"]: row["text"] for row in large_tables["documents"]}
    expected = jaccard_rows(texts)
    assert_same_rows(
        collect_rows(jaccard_components(large_tables.frame("documents"))), expected
    )
    grouped = [pick(row, "doc_id", "n_shingles", "component_id") for row in expected]
    assert_same_rows(large_tables.run(jobs.near_duplicate_components), grouped)
