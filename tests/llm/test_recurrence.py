"""Recurring keys against a count of all keys, over one hop and over several."""

from collections import Counter
from functools import partial

import pytest

from learnframe.llm import recurrence
from learnframe.llm.corpus import bytes_by_id
from learnframe.llm.kernels.shingles import shingle_sets
from tests.helpers import collect_rows
from tests.llm.brute_force import shingle_set
from tests.llm.corpora import documents, prose


@pytest.mark.parametrize("fan_out", [2, 1024])
def test_every_text_learns_which_of_its_keys_recur(spark, monkeypatch, fan_out):
    monkeypatch.setattr(recurrence, "FAN_OUT", fan_out)
    texts = {
        key: prose(key, key % 40) + " in a third" * (key % 3 == 0) for key in range(300)
    }
    sets = {key: shingle_set(text, 1) for key, text in texts.items()}
    holders = Counter(word for words in sets.values() for word in words)
    table = bytes_by_id(documents(spark, texts.items()), "doc_id", "text")
    found = collect_rows(
        recurrence.find_duplicate_keys(table, partial(shingle_sets, 1))
    )
    assert sorted((row["id"], row["total"], len(row["found"])) for row in found) == [
        (key, len(words), sum(holders[word] > 1 for word in words))
        for key, words in sets.items()
    ]


def test_no_sender_has_more_receivers_than_the_fan_out():
    assert [(hop.tasks, hop.span) for hop in recurrence._plan_shuffle_stages(70)] == [
        (70, 1)
    ]
    assert [hop.span for hop in recurrence._plan_shuffle_stages(10_000_000)] == [
        216**2,
        216,
        1,
    ]
