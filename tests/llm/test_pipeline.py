"""The corpus pipeline on made-up documents with planted faults."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from learnframe.llm.workspace import stored
from tests.helpers import group_rows, collect_rows
from tests.llm.corpora import apply_random_edits, frame, prose, with_conflicting_columns

BENCHMARK_ITEM = prose("item", 25)
CLEAN_DOCS = {key: prose(key, 80 + key) for key in range(120)} | {
    120: prose("long", 30_000)
}
# Deliberately corrupted for the test.
JUNK_DOCS = {
    200 + key: prose(-key, 100).upper().replace(" ", "$$$ ") for key in range(40)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[5], 301: apply_random_edits(CLEAN_DOCS[100], 1, 2)}
CONTAMINATED_DOCS = {
    400: f"{prose('before', 150)} {BENCHMARK_ITEM} {prose('after', 90)}"
}
EMPTY_DOCS = {500: None, 501: ""}


def make_documents_df(spark, texts):
    rows = [
        (key, text, None, ("web", "books", None)[(key or 0) % 3]) for key, text in texts
    ]
    text = pa.string()
    return with_conflicting_columns(
        frame(spark, rows, doc_id=pa.int64(), text=text, lang=text, source=text)
    )


@pytest.fixture
def folder(spark, tmp_path):
    labels = [
        (key, int(key in CLEAN_DOCS)) for key in [*CLEAN_DOCS, *JUNK_DOCS] if key % 4
    ]
    labels = frame(spark, labels, doc_id=pa.int64(), quality=pa.int32())
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark = frame(
        spark, [(0, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect(spark, folder):
    texts = CLEAN_DOCS | JUNK_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | EMPTY_DOCS
    docs = make_documents_df(
        spark, [*texts.items(), (7, CLEAN_DOCS[7]), (None, prose("no id", 99))]
    )
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(stored(stage(spark, outputs[-1], folder)))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    _, good, distinct, clean, mixed, sharded = (
        Counter(row["doc_id"] for row in collect_rows(output) if row["text"])
        for output in outputs
    )
    assert good == Counter([*CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS, 7, None])
    assert distinct == Counter([*CLEAN_DOCS, *CONTAMINATED_DOCS])
    assert clean == Counter([*CLEAN_DOCS])
    assert mixed.keys() <= clean.keys() and set(mixed.values()) == {1, 2}
    assert sharded == mixed
    for rows in group_rows(collect_rows(outputs[-1]), "shard").values():
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))


def test_texts_without_words_are_no_copies_or_leaks_and_are_never_read(spark, folder):
    docs = make_documents_df(spark, (CLEAN_DOCS | JUNK_DOCS | EMPTY_DOCS).items())
    kept = {
        name: {row["doc_id"] for row in collect_rows(stage(spark, docs, folder))}
        & EMPTY_DOCS.keys()
        for name, stage in corpus_pipeline.STAGES
    }
    assert kept.pop("quality_classifier") in (set(), EMPTY_DOCS.keys())
    assert kept.pop("source_mixing") == set()
    assert all(ids == EMPTY_DOCS.keys() for ids in kept.values())


def test_slots_follow_the_mix_even_if_it_was_not_stored(spark, folder):
    mixed = corpus_pipeline.mix_sources(
        spark, make_documents_df(spark, CLEAN_DOCS.items()), folder
    )
    in_order = [row.doc_id for row in mixed.collect()]
    sharded = collect_rows(corpus_pipeline.shard(spark, mixed, folder).orderBy("slot"))
    for rows in group_rows(sharded, "shard").values():
        ids = [row["doc_id"] for row in rows]
        assert ids == [key for key in in_order if key in ids]


def test_an_empty_table_passes_through_all_stages(spark, folder):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns[-2:] == ["shard", "slot"]
    assert collect_rows(result) == []
