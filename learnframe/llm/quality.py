"""Compression-based text quality classification.

One zstandard dictionary is trained on good text and another on bad text. A text compresses better
with the dictionary of the class it resembles. Logistic regression maps the per-byte difference in
compressed size to a probability. Highly repetitive text compresses well without either dictionary,
so the model uses overall compressibility as a second feature.

Texts are compressed in full, chunk by chunk; otherwise a long text would act as its own dictionary.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, expr, pandas_udf, xxhash64

from learnframe.errors import ModelError, SettingsError
from learnframe.functions.sql import quote_identifier
from learnframe.llm.corpus import deduplicate_by_id, passthrough_columns, texts_by_id
from learnframe.llm.workspace import workspace
from learnframe.plans.lineage import collect_at_most, spread
from learnframe.sources.snapshots import SnapshotStore

CHUNK_BYTES = 2048
DICTIONARY_BYTES = 96 << 10
# Approximate minimum number of chunks required by the dictionary trainer.
MIN_CHUNKS = 8
COMPRESSION_LEVEL = 3
# Added to the text length when normalizing sizes, so very short texts are never strong evidence.
SMOOTHING_BYTES = 256
FOLDS = (0, 1)
MAX_SAMPLE_ROWS = 1_000_000
RIDGE_PENALTY = 1e-2

# Compression dictionaries in (bad, good) order.
DictionaryPair = tuple[bytes, bytes]


@dataclass(frozen=True)
class CompressionClassifier:
    """A quality classifier made of two compression dictionaries and logistic regression weights."""

    dictionaries: DictionaryPair
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        sample_rows: int = 8000,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> CompressionClassifier:
        """Train on a uniform sample of up to ``sample_rows`` documents labelled 1 (good) or 0 (bad).

        The dictionaries are trained on the driver from the full sampled texts, which must fit in
        driver memory. The regression is fitted on out-of-fold features, computed with dictionaries
        trained only on the other fold, so that it generalizes to unseen text.

        Rows with any other label, a null id or no matching document are ignored, and ids are
        deduplicated. If either class has no examples, every text gets the same score: the smoothed
        fraction of good labels, or 0.5 for empty input.
        """
        if not 1 <= sample_rows <= MAX_SAMPLE_ROWS:
            raise SettingsError(f"sample_rows must be from 1 to {MAX_SAMPLE_ROWS}")
        texts = texts_by_id(docs, id_column, text_column)
        labels_df = labels.selectExpr(
            f"{quote_identifier(id_column)} AS id",
            f"{quote_identifier(label_column)} AS label",
        )
        labels_df = deduplicate_by_id(
            labels_df.where("double(label) IN (0, 1)"), "id", "label"
        )
        sampled_labels = (
            labels_df.join(texts, "id", "left_semi")
            .orderBy(xxhash64("id"))
            .limit(sample_rows)
        )
        # Assign folds by text hash so that duplicate texts cannot leak across folds.
        sample = texts.join(broadcast(sampled_labels), "id").selectExpr(
            "id",
            "binary(text) AS text",
            "int(label) AS label",
            "int(xxhash64(text) & 1) AS fold",
        )
        with workspace(docs.sparkSession) as materialize:
            sample = materialize(sample)
            examples = sorted(collect_at_most(sample, sample_rows, "sampled rows"))
            fold_dfs = []
            for fold in FOLDS:
                dictionaries = _train_dictionary_pair(
                    [example for example in examples if example.fold != fold]
                )
                fold_dfs.append(
                    sample.where(f"fold = {fold}").select(
                        "id", "label", _features(dictionaries)
                    )
                )
            rows = sorted(
                collect_at_most(DataFrame.union(*fold_dfs), sample_rows, "sampled rows")
            )
        features = np.array([row[2] for row in rows]).reshape(-1, 2)
        weights = _calibrate(features, np.array([row.label for row in rows]))
        return cls(_train_dictionary_pair(examples), weights)

    def score(
        self, docs: DataFrame, text_column: str = "text", name: str = "score"
    ) -> DataFrame:
        """Add a column with the probability that each row's full, untruncated text is good.

        All rows are preserved, including duplicates, and identical texts get identical scores. Null
        is scored as empty text, which favours neither class. An existing ``name`` column is replaced.
        """
        score = self._probability(text_column).alias(name)
        return spread(docs).select(*passthrough_columns(docs, [name]), score)

    def keep_good(
        self, docs: DataFrame, threshold: float, text_column: str = "text"
    ) -> DataFrame:
        """Filter to rows whose :meth:`score` is at least ``threshold``, without adding columns."""
        return docs.where(self._probability(text_column) >= threshold)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save this classifier as the latest snapshot in ``folder``."""
        encoded = [
            base64.b64encode(dictionary).decode() for dictionary in self.dictionaries
        ]
        SnapshotStore(spark, folder).publish(
            {"dictionaries": encoded, "weights": self.weights}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CompressionClassifier:
        snapshot = SnapshotStore(spark, folder).latest() or {}
        if "dictionaries" not in snapshot:
            raise ModelError(f"there is no compression classifier in {folder}")
        return cls(
            tuple(map(base64.b64decode, snapshot["dictionaries"])),
            tuple(snapshot["weights"]),
        )

    def _probability(self, text_column: str) -> Column:
        dictionaries, (bias, *coefficients) = self.dictionaries, self.weights

        @pandas_udf("double")
        def predict_probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            compressors = _build_compressors(dictionaries)
            for texts in batches:
                yield pd.Series(
                    _sigmoid(
                        bias + (_measure(compressors, texts) * coefficients).sum(1)
                    )
                )

        return predict_probability(
            expr(f"binary(coalesce({quote_identifier(text_column)}, ''))")
        )


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    ]


def _train_dictionary_pair(examples: list[Row]) -> DictionaryPair:
    """Train both dictionaries to one size, based on half the smaller class, to avoid size bias."""
    bad_texts, good_texts = (
        [bytes(row.text) for row in examples if row.label == label] for label in (0, 1)
    )
    min_class_bytes = min(sum(map(len, texts)) for texts in (bad_texts, good_texts))
    size = min(max(min_class_bytes // 2, 2 * CHUNK_BYTES), DICTIONARY_BYTES)
    return _train_dictionary(bad_texts, size), _train_dictionary(good_texts, size)


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    """Train a dictionary of frequent substrings, or use the raw text if there is too little."""
    # Shuffle the chunks because the trainer stops early after a long run with no new content.
    chunks = sorted(
        (chunk for text in texts for chunk in _split_into_chunks(text)), key=zlib.crc32
    )
    if len(chunks) < MIN_CHUNKS or sum(map(len, chunks)) <= size:
        return b"".join(chunks)
    # Train on all chunks; by default the trainer holds out 25% for parameter tuning.
    dictionary = zstandard.train_dictionary(
        size, chunks, k=256, d=8, level=COMPRESSION_LEVEL, split_point=1.0
    )
    return dictionary.as_bytes()


def _features(dictionaries: DictionaryPair) -> Column:
    @pandas_udf("array<double>")
    def extract_features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_measure(_build_compressors(dictionaries), texts)))

    return extract_features("text")


def _build_compressors(dictionaries: DictionaryPair) -> list[zstandard.ZstdCompressor]:
    zstd_dicts = map(zstandard.ZstdCompressionDict, dictionaries)
    return [
        zstandard.ZstdCompressor(COMPRESSION_LEVEL, zstd_dict, write_dict_id=False)
        for zstd_dict in zstd_dicts
    ]


def _measure(
    compressors: list[zstandard.ZstdCompressor], texts: Iterable[bytes]
) -> np.ndarray:
    """Compute each text's per-byte savings: good vs. bad dictionary, and best vs. uncompressed."""
    sizes = []
    for text in texts:
        chunks = _split_into_chunks(text)
        sizes.append(
            [len(text), *(sum(map(len, map(c.compress, chunks))) for c in compressors)]
        )
    raw_size, bad_size, good_size = np.array(sizes, float).reshape(-1, 3).T
    savings = np.column_stack(
        [
            bad_size - good_size,
            np.maximum(raw_size - np.minimum(bad_size, good_size), 0),
        ]
    )
    return savings / (raw_size[:, None] + SMOOTHING_BYTES)


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit the logistic bias and coefficients using Newton's method on Platt-smoothed labels."""
    num_good = labels.sum()
    num_bad = len(labels) - labels.sum()
    if not num_good or not num_bad:
        return (float(np.log((num_good + 1) / (num_bad + 1))), 0.0, 0.0)
    targets = np.where(labels == 1, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    scales = np.append(1, np.maximum(features.std(0), 1e-3))
    inputs = np.column_stack([np.ones(len(labels)), features]) / scales

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + RIDGE_PENALTY / 2 * weights @ weights

    weights, step = np.zeros(len(scales)), np.ones(len(scales))
    while np.abs(step).max() > 1e-7:
        probabilities = _sigmoid(inputs @ weights)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + RIDGE_PENALTY * np.eye(len(scales))
        step = np.linalg.solve(
            hessian, inputs.T @ (probabilities - targets) + RIDGE_PENALTY * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return tuple((weights / scales).tolist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
