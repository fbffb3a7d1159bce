"""Test decontamination against a brute-force SimHash comparison of every sliding window."""

import math
import re
from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from learnframe import SettingsError
from learnframe.llm import (
    MatchRule,
    decontamination,
    drop_contaminated,
    find_contamination,
    jobs,
)
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.corpora import (
    by_id,
    documents,
    apply_random_edits,
    frame,
    prose,
    with_conflicting_columns,
    make_rows_with_bad_ids,
)

INSTRUCTION = prose("instruction", 20)
BENCHMARK_ITEMS = {
    item_id: prose(f"item{item_id}", size)
    for item_id, size in enumerate([14, 14, 30, 45, 60, 150])
}
BENCHMARK_ITEMS |= {
    10 + i: f"{INSTRUCTION} {prose(f'question{i}', 5)}" for i in range(12)
}
BENCHMARK_ITEMS |= {
    30: None,
    31: "?!",
    32: "two words",
    33: BENCHMARK_ITEMS[0].upper(),
    34: "die straße ist sehr groß",
}


def benchmark(spark, items=BENCHMARK_ITEMS):
    return frame(spark, items.items(), item_id=pa.int64(), text=pa.string())


def make_corpus() -> dict:
    snippets = [
        BENCHMARK_ITEMS[0],
        BENCHMARK_ITEMS[1].upper().replace(" ", "!!\n"),
        BENCHMARK_ITEMS[5],
        BENCHMARK_ITEMS[12],
        INSTRUCTION,
    ]
    snippets += [
        apply_random_edits(BENCHMARK_ITEMS[2 + k % 3], k, 1 + k % 4) for k in range(24)
    ]
    snippets += [
        f"{BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[3]} {BENCHMARK_ITEMS[2]}",
        "two words",
        "DIE STRASSE IST SEHR GROSS",
    ]
    snippets += [
        " ".join(reversed(BENCHMARK_ITEMS[3].split())),
        BENCHMARK_ITEMS[4][: len(BENCHMARK_ITEMS[4]) // 2],
    ]
    texts = [
        f"{prose(k, 17 * k % 140)} {snippet} {prose(-k, k % 9)}"
        for k, snippet in enumerate(snippets)
    ]
    return dict(
        enumerate(
            [
                *texts,
                None,
                "",
                "...",
                "Two, words.",
                BENCHMARK_ITEMS[0],
                prose("clean", 300),
            ]
        )
    )


def tokenize_words(text: str | None) -> tuple:
    return tuple(re.findall(r"[^\W_]+", (text or "").upper()))


def make_shingles(words: tuple) -> list:
    return [words[start : start + 5] for start in range(max(len(words) - 4, 1))]


def brute_force_matches(spark, texts: dict, rule: MatchRule) -> list[dict]:
    vocabulary = {
        (word,)
        for text in [*texts.values(), *BENCHMARK_ITEMS.values()]
        for word in tokenize_words(text)
    }
    hashes = dict(
        frame(spark, vocabulary, w=pa.string()).selectExpr("w", "xxhash64(w)").collect()
    )

    def compute_simhashes(words: tuple, window_size: int) -> np.ndarray:
        bits = np.array([0, *map(hashes.get, words)])[:, None] >> np.arange(64) & 1
        return (
            2 * (bits.cumsum(0)[window_size:] - bits.cumsum(0)[:-window_size])
            > window_size
        )

    items = {}
    for key, words in sorted(
        (key, tokenize_words(text)) for key, text in BENCHMARK_ITEMS.items()
    ):
        items.setdefault(words, key)
    del items[()]
    item_frequencies = Counter(
        shingle for item in items for shingle in set(make_shingles(item))
    )
    idf_weights = {
        s: math.ceil(16 * math.log(1 + len(items) / n))
        for s, n in item_frequencies.items()
    }

    def compute_containment(query: tuple, words: tuple, start: int) -> float:
        query_shingles = set(make_shingles(query))
        shared_shingles = query_shingles & set(
            make_shingles(words[start : start + len(query)])
        )
        return sum(map(idf_weights.get, shared_shingles)) / sum(
            map(idf_weights.get, query_shingles)
        )

    matches = []
    for (doc_id, text), (item, item_id) in product(texts.items(), items.items()):
        words, size, num_chunks = (
            tokenize_words(text),
            len(item),
            math.ceil(len(item) / rule.longest),
        )
        for offset, end in pairwise(
            k * size // num_chunks for k in range(num_chunks + 1)
        ):
            chunk = item[offset:end]
            distances = (
                compute_simhashes(words, len(chunk))
                != compute_simhashes(chunk, len(chunk))
            ).sum(1)
            for window_start in np.flatnonzero(distances <= rule.radius).tolist():
                start = min(max(window_start - offset, 0), len(words) - size)
                similarity = compute_containment(item, words, start)
                if (
                    start >= 0
                    and min(similarity, compute_containment(chunk, words, window_start))
                    >= rule.percent / 100
                ):
                    matches.append(
                        (
                            doc_id,
                            item_id,
                            -similarity,
                            int(distances[window_start]),
                            start,
                            size,
                        )
                    )
    best_matches = {match[:2]: match for match in sorted(matches, reverse=True)}
    columns = ("doc_id", "item_id", "similarity", "distance", "first_word", "n_words")
    return [
        dict(zip(columns, match)) | {"similarity": -match[2]}
        for match in best_matches.values()
    ]


@pytest.mark.parametrize(
    ("rule", "broadcast_rows"),
    [(MatchRule(), 10**6), (MatchRule(radius=7, percent=50, longest=64, blocks=4), 0)],
)
def test_find_contamination_matches_brute_force(
    spark, monkeypatch, rule, broadcast_rows
):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    texts = make_corpus()
    docs_df = with_conflicting_columns(documents(spark, make_rows_with_bad_ids(texts)))
    expected = brute_force_matches(spark, texts, rule)
    assert sum(row["distance"] > 3 for row in expected) > 3
    matches_df = find_contamination(
        docs_df, with_conflicting_columns(benchmark(spark)), rule
    )
    assert_same_rows(collect_rows(matches_df), expected)


def test_drops_only_documents_containing_a_full_item(spark):
    long_text = prose("long", 100_000)
    texts = {
        1: long_text,
        2: f"{long_text} {BENCHMARK_ITEMS[2]}",
        3: None,
        4: f"{INSTRUCTION} {prose(4, 20)}",
    }
    texts |= {
        5: f"so {BENCHMARK_ITEMS[11].title()}.",
        6: "just two more words",
        7: "just two words more",
    }
    docs_df = with_conflicting_columns(documents(spark, make_rows_with_bad_ids(texts)))
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.dtypes == docs_df.dtypes
    assert sorted(by_id(collect_rows(clean_df))) == [1, 3, 4, 6]
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(clean_df))


def test_same_threshold_applies_to_all_item_lengths(spark):
    items = {size: prose(f"sized{size}", size).split() for size in (4, 512, 513, 1500)}
    texts = {}
    for (size, words), percent in product(items.items(), (50, 70, 85, 100)):
        excerpt = " ".join(words[: size * percent // 100])
        texts[1000 * size + percent] = (
            f"{prose(size, 40)} {excerpt} {prose(-percent, size)}"
        )
    benchmark_df = benchmark(
        spark, {size: " ".join(words) for size, words in items.items()}
    )
    matches = by_id(
        collect_rows(find_contamination(documents(spark, texts.items()), benchmark_df))
    )
    assert matches.keys() == {doc_id for doc_id in texts if doc_id % 1000 >= 85} - {
        4085
    }
    for doc_id, match in matches.items():
        assert match["n_words"] == match["item_id"] == doc_id // 1000
        assert match["similarity"] == pytest.approx(doc_id % 1000 / 100, abs=0.01)


@pytest.mark.parametrize(
    "edits", [range(92, 120), [20, 40, 60, 80, 100]], ids=["end", "spread"]
)
def test_recall_is_at_least_90_percent_near_threshold(spark, edits):
    items = {item_id: prose(f"recall{item_id}", 120).split() for item_id in range(50)}
    texts = {}
    for doc_id in range(500):
        words, rng = items[doc_id % 50].copy(), Random(doc_id)
        for index in edits:
            words[index] = f"x{rng.randrange(10**9)}"
        item_shingles = set(make_shingles(tuple(items[doc_id % 50])))
        assert (
            0.75
            <= len(item_shingles & set(make_shingles(tuple(words))))
            / len(item_shingles)
            < 0.79
        )
        texts[doc_id] = f"{prose(doc_id, 10)} {' '.join(words)} {prose(-doc_id, 10)}"
    benchmark_df = benchmark(
        spark, {item_id: " ".join(words) for item_id, words in items.items()}
    )
    assert find_contamination(
        documents(spark, texts.items()), benchmark_df
    ).count() >= 0.9 * len(texts)


def test_finds_skewed_item_without_broadcast_joins(spark, no_broadcast):
    texts = {
        k: f"{prose(k, 20)} {'' if k % 3 else BENCHMARK_ITEMS[2]}" for k in range(1500)
    }
    matches = by_id(
        collect_rows(
            find_contamination(documents(spark, texts.items()), benchmark(spark))
        )
    )
    locations = {
        doc_id: (row["item_id"], row["first_word"]) for doc_id, row in matches.items()
    }
    assert locations == dict.fromkeys(range(0, 1500, 3), (2, 20))


def test_empty_inputs_return_no_matches(spark):
    assert (
        collect_rows(find_contamination(documents(spark, []), benchmark(spark))) == []
    )
    assert (
        collect_rows(
            find_contamination(documents(spark, [(1, "a")]), benchmark(spark, {}))
        )
        == []
    )


@pytest.mark.parametrize("options", [{"radius": 20}, {"percent": 0}, {"longest": 3}])
def test_rejects_invalid_match_rules(options):
    with pytest.raises(SettingsError):
        MatchRule(**options)


def test_job_flags_documents_containing_benchmark_items(large_tables):
    items = [
        words
        for row in large_tables["benchmark"]
        if (words := tokenize_words(row["text"]))
    ]
    benchmark_shingles = {shingle for item in items for shingle in make_shingles(item)}
    actual = by_id(large_tables.run(jobs.benchmark_contamination))
    assert any(row["contaminated"] for row in actual.values())
    for doc in large_tables["documents"]:
        words = tokenize_words(doc["text"])
        text = f" {' '.join(words)} "
        if any(f" {' '.join(item)} " in text for item in items):
            assert actual[doc["doc_id"]]["similarity"] == 1
        elif len(benchmark_shingles.intersection(make_shingles(words))) < 5:
            assert not actual[doc["doc_id"]]["contaminated"]
