"""Training data pipeline: filter, deduplicate, decontaminate, mix and shard raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory that also contains
the ``labels`` and ``benchmark`` tables. Every stage but the last preserves its input columns,
whatever their names, and empty input produces empty output. Long texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnframe.llm import assign_slots, drop_contaminated, drop_near_duplicates, jobs
from learnframe.llm.sharding import parquet_row_order
from learnframe.llm.workspace import stored, workspace
from learnframe.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression-based quality classifier.

    Null text is treated as empty, and identical texts get the same result. If there are no
    labels, all rows are kept.
    """
    return jobs.quality_classifier(docs, sf_dir).keep_good(docs, jobs.QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Texts with no words never count as duplicates. Rows with a null id are dropped, and the rest
    are deduplicated by id.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Texts with no words never count as contaminated. Rows with a null id are dropped, and the rest
    are deduplicated by id.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one full row per occurrence of a document in the curriculum, in training order.

    Texts with no words are excluded, and a null source is treated as a source of its own. Rows
    with a null id are dropped, and rows with the same id count as one document.
    """
    return jobs.source_curriculum(docs).whole_documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    All rows are kept, and slots preserve the training order of the input. Input that is not
    backed by a Parquet table is written to one first. All occurrences of a document go to the
    same shard, as do all rows with a null id.
    """
    if parquet_row_order(docs) is None:
        docs = stored(docs)
    return assign_slots(docs, jobs.NUM_SHARDS, order=parquet_row_order(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
