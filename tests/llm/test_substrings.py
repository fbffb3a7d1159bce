"""The removal of repeated substrings against a set of all windows."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from learnframe import SettingsError
from learnframe.llm import jobs, remove_repeated_substrings, substrings
from learnframe.llm.kernels.arrays import counts_to_offsets
from learnframe.llm.kernels.suffixes import (
    anchored_pieces,
    first_occurrence_mask,
    unpack_metadata,
)
from tests.helpers import collect_rows
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpora import (
    by_id,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
    make_rows_with_bad_ids,
)

STRINGS = st.lists(st.text("ab\0", max_size=60).map(str.encode), max_size=6)
HYPOTHESIS_SETTINGS = settings(deadline=None, max_examples=200, database=None)


def assert_equals_brute_force(result, texts: dict, length: int):
    found = {
        key: ([(span["start"], span["end"]) for span in row["spans"]], row["kept"])
        for key, row in by_id(collect_rows(result)).items()
    }
    assert found == remove_repeated_spans(texts, length)


def flat(strings: list[bytes]):
    return np.frombuffer(b"".join(strings), np.uint8), counts_to_offsets(
        [len(one) for one in strings]
    )


def test_odd_and_long_texts(spark):
    passage = prose("passage", 60)
    long = prose("long", 40_000)
    digits = "".join(random.Random(0).choices("0123456789", k=400))
    texts = [
        passage,
        passage,
        None,
        "",
        "short",
        long,
        apply_random_edits(long, 1, 900),
        "a" * 3000,
        "é" * 90,
    ]
    texts += [digits, digits[:100], digits[100:199], digits[200:260], digits[260:320]]
    texts += [digits[300:] + digits[:100], f"{prose(1, 30)} " * 3]
    texts = dict(
        zip(random.Random(1).sample(range(-(2**50), 2**50), len(texts)), texts)
    )
    docs = with_conflicting_columns(documents(spark, make_rows_with_bad_ids(texts)))
    assert_equals_brute_force(remove_repeated_substrings(docs), texts, 100)


def test_buckets_of_a_common_line_and_of_copies_are_split(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 100)
    chance = random.Random(2)

    def noise() -> str:
        return "".join(chance.choices("abc", k=chance.randrange(12)))

    texts = {key: f"{noise()}<the line>{noise()}" for key in range(200)}
    texts |= dict.fromkeys(range(200, 300), "the same text in a third of all rows")
    result = remove_repeated_substrings(documents(spark, texts.items()), 12)
    assert_equals_brute_force(result, texts, 12)


def test_a_character_that_is_cut_through_is_marked(spark):
    docs = documents(spark, [(1, "abcé"), (2, "abcè!")])
    assert by_id(collect_rows(remove_repeated_substrings(docs, 4)))[2]["text"] == "�!"


def test_an_empty_table_gives_no_rows_and_a_length_must_be_positive(spark):
    assert collect_rows(remove_repeated_substrings(documents(spark, []))) == []
    with pytest.raises(SettingsError):
        remove_repeated_substrings(documents(spark, []), 0)


@HYPOTHESIS_SETTINGS
@given(STRINGS, st.integers(1, 30))
def test_refinement_finds_the_first_of_equal_windows(strings, length):
    windows = [one[at : at + length] for one in strings for at in range(len(one))]
    expected = [
        len(w) == length and w not in windows[:at] for at, w in enumerate(windows)
    ]
    assert first_occurrence_mask(*flat(strings), length).tolist() == expected


@HYPOTHESIS_SETTINGS
@given(STRINGS, st.integers(1, 30))
def test_pieces_hold_every_window_once_and_equal_ones_under_one_anchor(strings, length):
    owners, hashes, notes = anchored_pieces(length, *flat(strings))
    places, anchors = [], {}
    for owner, anchor, start, count, lead in zip(
        owners, hashes, *unpack_metadata(notes)
    ):
        for shift in range(count):
            places.append((owner, start + shift))
            window = strings[owner][start + shift : start + shift + length]
            assert anchors.setdefault(window, (anchor, lead - shift)) == (
                anchor,
                lead - shift,
            )
    assert places == [
        (k, at) for k, s in enumerate(strings) for at in range(len(s) - length + 1)
    ]


def test_job_equals_brute_force(large_tables):
    texts = {row["doc_id"]: row["text"] for row in large_tables["documents"]}
    found = by_id(large_tables.run(jobs.repeated_substrings))
    assert found == {
        key: {
            "doc_id": key,
            "n_bytes": len((texts[key] or "").encode()),
            "n_removed": sum(end - start for start, end in spans),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(kept).hexdigest(),
        }
        for key, (spans, kept) in remove_repeated_spans(texts, 100).items()
    }
