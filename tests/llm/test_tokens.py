"""Token counts against known encodings, and the ledger against counting everything again."""

import json
import random
from collections import Counter

import pyarrow as pa
import pytest

from learnframe import SettingsError
from learnframe.llm import Tokenizer, TokenLedger, count_tokens
from learnframe.llm.tokens import _id_range_predicate
from learnframe.sources.files import Folder
from tests.helpers import collect_rows
from tests.llm.corpora import documents, frame, prose, with_conflicting_columns

RANKS = "byte_bpe_50k.tiktoken"
SAME_AS_JSON = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def counts(spark, rows):
    text = pa.string()
    return frame(
        spark,
        rows,
        doc_id=pa.int64(),
        tokenizer=text,
        source=text,
        lang=text,
        tokens=pa.int64(),
    )


def make_deletions_df(spark, ids):
    return frame(spark, [(key,) for key in ids], doc_id=pa.int64())


def collect_totals(ledger: TokenLedger) -> dict:
    return {
        (row["tokenizer"], row["source"], row["lang"]): (
            row["documents"],
            row["tokens"],
        )
        for row in collect_rows(ledger.totals())
    }


def test_two_libraries_count_one_vocabulary_alike(spark):
    texts = [
        "Hello world",
        None,
        "",
        "<|endoftext|>",
        prose(1, 20_000),
        "a" * 50_000,
        " \n\n é😀",
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (0, texts[0]), (None, "a")])
    )
    tokenizers = [Tokenizer.load(name) for name in (RANKS, SAME_AS_JSON, PIECES)]
    rows = collect_rows(
        count_tokens(docs.selectExpr("*", "'own' AS tokens"), tokenizers)
    )
    assert len(rows) == 3 * (len(texts) + 2)
    found = {(row["doc_id"], row["tokenizer"]): row["tokens"] for row in rows}
    assert [found[key, RANKS] for key in range(4)] == [2, 0, 0, 7]
    assert [found[key, PIECES] for key in range(3)] == [2, 0, 0]
    assert all(
        found[key, RANKS] == found[key, SAME_AS_JSON] for key in range(len(texts))
    )
    assert collect_rows(count_tokens(documents(spark, []), tokenizers)) == []


def test_very_long_runs_of_white_space_are_counted():
    encode = Tokenizer.load(RANKS).encoder()
    assert len(encode("a" + " " * 3_000_000 + "b")) == 3_000_001
    assert len(encode("a" + "\n" * 3_000_001 + "b" + "\n" * 3_000_000)) == 3_000_003


def test_unusable_tokenizers_are_refused(spark):
    with pytest.raises(SettingsError):
        Tokenizer.load("absent.json")
    with pytest.raises(SettingsError):
        count_tokens(documents(spark, []), [Tokenizer.load(RANKS)] * 2)


def test_totals_follow_inserts_revisions_and_deletions(spark, tmp_path):
    chance, current = random.Random(1), {}
    for number in range(4):
        ledger = TokenLedger(spark, str(tmp_path))
        deleted = chance.sample(range(60), 12)
        changed = {
            (chance.randrange(50), chance.choice(["v1", "v2", None])): (
                chance.choice(["web", "web", "books", None]),
                chance.choice(["en", None]),
                chance.randrange(3) * 2**32,
            )
            for _ in range(60)
        }
        batch = with_conflicting_columns(
            counts(spark, [(*key, *value) for key, value in changed.items()])
        )
        assert ledger.commit(
            f"day/{number}",
            batch,
            make_deletions_df(spark, [*deleted, deleted[0], None]),
        )
        assert not ledger.commit("day/0", batch, make_deletions_df(spark, range(60)))
        if number == 1:
            ledger.compact()

        current = {
            key: value for key, value in current.items() if key[0] not in deleted
        } | changed
        held, tokens = Counter(), Counter()
        for (_, version), (source, lang, n) in current.items():
            held[version, source, lang] += 1
            tokens[version, source, lang] += n
        assert collect_totals(ledger) == {
            group: (held[group], tokens[group]) for group in held
        }
    assert current == {
        (row["doc_id"], row["tokenizer"]): (row["source"], row["lang"], row["tokens"])
        for row in collect_rows(ledger.counts())
    }


def test_odd_rows_and_empty_batches(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.commit("empty") and collect_totals(ledger) == {}
    rows = [(1, "v", "a", "en", 5)] * 2 + [
        (1, "v", "b", "en", 5),
        (1, "v", "c", "en", 4),
    ]
    rows += [(2, "v", "a", "en", None), (None, "v", "a", "en", 9)]
    ledger.commit("odd", counts(spark, rows))
    assert collect_totals(ledger) == {
        ("v", "b", "en"): (1, 5),
        ("v", "a", "en"): (1, 0),
    }


def test_a_batch_that_is_cut_short_leaves_no_trace(spark, tmp_path, monkeypatch):
    def fail(*arguments):
        raise OSError("made up for the test")

    ledger = TokenLedger(spark, str(tmp_path))
    batch = counts(spark, [(1, "v", "a", "en", 5)])
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Folder, "create", fail)
        ledger.commit("first", batch)
    assert collect_totals(ledger) == {}
    assert ledger.commit("first", batch)
    assert collect_totals(ledger) == {("v", "a", "en"): (1, 5)}


def test_a_small_batch_reads_few_of_the_earlier_entries(spark, tmp_path):
    def rows_scanned(ids) -> int:
        near = spark.read.parquet(str(tmp_path / table)).where(
            _id_range_predicate(make_deletions_df(spark, ids))
        )
        near.collect()
        scan = near._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    ledger = TokenLedger(spark, str(tmp_path))
    size = 600_000
    crawl = spark.range(size).selectExpr(
        f"id * 7919 % {size} doc_id",
        "'v' tokenizer",
        "'web' source",
        "'en' lang",
        "2 tokens",
    )
    ledger.commit("crawl", crawl)
    (table,) = json.loads(max(tmp_path.glob("commits/*.json")).read_text())["entries"]
    scattered = [5, 300_000, size - 1]
    assert 0 < rows_scanned(scattered) <= size / 8
    assert rows_scanned(range(size, size + 1000)) == 0
    ledger.commit("takedown", deleted=make_deletions_df(spark, scattered))
    assert collect_totals(ledger) == {("v", "web", "en"): (size - 3, 2 * (size - 3))}


def test_extreme_ids_are_revised_and_a_commit_names_only_its_own_batch(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    ids = [-(2**63), 2**63 - 1, *range(2**62, 2**62 + 200), *range(-100, 100)]
    for tokens in (1, 2, 3):
        batch = counts(spark, [(key, "v", "a", "en", tokens) for key in ids])
        assert ledger.commit(f"../{tokens}", batch)
    assert not any(ledger.commit(f"../{tokens}", deleted=batch) for tokens in (1, 2, 3))
    assert collect_totals(ledger) == {("v", "a", "en"): (len(ids), 3 * len(ids))}
    assert json.loads(max(tmp_path.glob("commits/*.json")).read_text())["batches"] == [
        "../3"
    ]
