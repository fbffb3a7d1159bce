"""The compression classifier on held-out documents."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from learnframe import ModelError
from learnframe.llm import CompressionClassifier, jobs
from tests.helpers import collect_rows
from tests.llm.corpora import by_id, documents, frame, prose, with_conflicting_columns


def junk(seed, words: int) -> str:
    """Text that is deliberately corrupted for the test."""
    return prose(seed, words).upper().replace(" ", "### ")


def make_labels_df(spark, rows):
    return frame(spark, rows, doc_id=pa.int64(), quality=pa.int32())


TEXTS = [(key, (junk if key % 4 == 0 else prose)(key, 40 + key)) for key in range(200)]
LABELS = [(key, int(key % 4 != 0)) for key in range(200)]


@pytest.fixture(scope="module")
def classifier(spark):
    return CompressionClassifier.fit(
        documents(spark, TEXTS), make_labels_df(spark, LABELS)
    )


def test_odd_rows_and_their_order_do_not_change_the_fit(spark, classifier):
    docs = documents(
        spark, [(None, "x"), (900, "unlabelled"), (901, None), TEXTS[1], *TEXTS[::-1]]
    )
    labels = make_labels_df(
        spark, [(None, 1), (900, None), (901, 7), (902, 0), LABELS[1], *LABELS]
    )
    assert (
        CompressionClassifier.fit(
            with_conflicting_columns(docs), with_conflicting_columns(labels)
        )
        == classifier
    )


def test_every_row_is_scored_on_its_whole_text(spark, classifier):
    good = prose("good", 50_000)
    spoiled = f"{prose('start', 2000)} {junk('rest', 50_000)}"
    rows = [(1, good), (2, spoiled), (3, None), (4, ""), (5, junk(5, 60)), (None, good)]
    docs = with_conflicting_columns(documents(spark, rows))
    scores = {
        key: row["score"]
        for key, row in by_id(collect_rows(classifier.score(docs))).items()
    }
    assert scores[1] == scores[None] > 0.9
    assert max(scores[2], scores[5]) < 0.3
    assert 0 <= scores[3] == scores[4] <= 1
    kept = classifier.keep_good(docs.union(docs), scores[1])
    assert kept.dtypes == docs.dtypes
    assert [row["text"] for row in collect_rows(kept)] == [good] * 4
    assert collect_rows(classifier.score(documents(spark, []))) == []


def test_a_score_follows_from_the_compressed_sizes(spark, classifier):
    text = f"{prose('mixed', 900)} {junk('mixed', 500)}".encode()
    bad, good = (
        sum(
            len(compressor.compress(text[at : at + 2048]))
            for at in range(0, len(text), 2048)
        )
        for dictionary in map(zstandard.ZstdCompressionDict, classifier.dictionaries)
        for compressor in [zstandard.ZstdCompressor(3, dictionary, write_dict_id=False)]
    )
    savings = np.array([bad - good, len(text) - min(bad, good)]) / (len(text) + 256)
    odds = np.exp(np.dot(classifier.weights, [1, *savings]))
    (scored,) = collect_rows(classifier.score(documents(spark, [(1, text.decode())])))
    assert scored["score"] == pytest.approx(odds / (1 + odds))


def test_all_sampled_text_reaches_the_dictionaries(spark, monkeypatch):
    sizes, train = [], zstandard.train_dictionary

    def noting(size, chunks, **options):
        sizes.append(sum(map(len, chunks)))
        return train(size, chunks, **options)

    monkeypatch.setattr(zstandard, "train_dictionary", noting)
    long = prose("long", 20_000) * 40
    CompressionClassifier.fit(
        documents(spark, [(0, "bad"), (1, long)]), make_labels_df(spark, LABELS)
    )
    assert max(sizes) == len(long.encode())


def test_held_out_labels_change_nothing(spark, tmp_path):
    flipped = [
        (k, label if crc32(str(k).encode()) % 5 else 1 - label) for k, label in LABELS
    ]
    fits = []
    for name, labels in {"true": LABELS, "flipped": flipped}.items():
        make_labels_df(spark, labels).write.parquet(f"{tmp_path}/{name}/labels.parquet")
        fits.append(
            jobs.quality_classifier(documents(spark, TEXTS), f"{tmp_path}/{name}")
        )
    assert flipped != LABELS and fits[0] == fits[1]


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_without_both_labels_all_score_alike(spark, labels, expected):
    docs = documents(spark, TEXTS[:5])
    scored = CompressionClassifier.fit(docs, make_labels_df(spark, labels)).score(docs)
    assert [row["score"] for row in collect_rows(scored)] == pytest.approx(
        [expected] * 5
    )


def test_a_saved_classifier_comes_back(spark, classifier, tmp_path):
    with pytest.raises(ModelError):
        CompressionClassifier.load(spark, str(tmp_path))
    classifier.save(spark, str(tmp_path))
    assert CompressionClassifier.load(spark, str(tmp_path)) == classifier


def test_job_is_accurate_and_calibrated_on_held_out_documents(large_tables):
    found = by_id(large_tables.run(jobs.quality_scores))
    assert len(found) == len(large_tables["documents"])
    for key, row in found.items():
        assert row["held_out"] == (crc32(str(key).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.3)
    pairs = [
        (row["quality"], found[row["doc_id"]]["score"])
        for row in large_tables["labels"]
        if row["quality"] is not None and found[row["doc_id"]]["held_out"]
    ]
    truth, scores = np.array(pairs).T
    assert (scores[truth == 1] >= 0.3).mean() > 0.97
    assert (scores[truth == 0] < 0.3).mean() > 0.8
    assert ((scores - truth) ** 2).mean() < 0.03
