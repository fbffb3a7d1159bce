"""Predefined corpus jobs, each a function of ``(spark, data_dir)`` that returns a report.

The input tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` are read
from ``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from learnframe.functions.sql import columns, literal
from learnframe.llm.clustering import Grid, cluster_vectors
from learnframe.llm.corpus import deduplicate_by_id
from learnframe.llm.curriculum import Curriculum, plan_curriculum
from learnframe.llm.decontamination import find_contamination
from learnframe.llm.extraction import extract_main_text
from learnframe.llm.filter_audit import ExactCopies, FilterAudit, TextRule
from learnframe.llm.jaccard import jaccard_components
from learnframe.llm.neighbours import NeighbourIndex
from learnframe.llm.packing import SequenceLimits, cut_into_pieces, place_pieces
from learnframe.llm.quality import CompressionClassifier
from learnframe.llm.sharding import assign_shards, assign_slots
from learnframe.llm.substrings import remove_repeated_substrings
from learnframe.llm.tokens import Tokenizer
from learnframe.llm.warc import WebArchive
from learnframe.llm.workspace import stored
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import new_temp_path
from learnframe.plans.ordering import with_row_numbers
from learnframe.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"
NUM_SHARDS = 24
NUM_NEIGHBOURS = 20
QUERY_PREDICATE = "vec_id % 20 = 0"
MIX_BUDGET = 1.5
MIX_EPOCHS = 2
# Weight schedules, assigned to sources round-robin: decreasing, increasing and peaking midway,
# with mean weights 3, 1 and 2.
SCHEDULES = ((4.5, 3.0, 1.5), (0.5, 1.0, 1.5), (1.0, 3.0, 1.0))
# Reject documents that are too short, repetitive, uppercase-heavy, marked up, or exact duplicates.
CLEANING_FILTERS = {
    "A": TextRule("size(words) < 50"),
    "B": TextRule("100L * size(array_distinct(words)) < 65L * size(words)"),
    "C": TextRule("100L * regexp_count(text, '[A-Z]') > 5L * length(text)"),
    "D": TextRule("text RLIKE '[#$%&*|]'"),
    "E": ExactCopies(),
}
PACKING_VOCABULARY_FILE = "byte_bpe_50k.json"
EOD_TOKEN_ID = 0
SEQUENCE_LIMITS = SequenceLimits(tokens=2048)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), count_links=False
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a compression classifier trained without the 20% holdout."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality_classifier(docs, data_dir).score(docs.select("doc_id", "text"))
    prediction_expr = f"int(score >= {literal(QUALITY_THRESHOLD)}) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "score", prediction_expr
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling out by one shard."""
    text_bytes = "binary(coalesce(text, ''))"
    doc_sizes = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"length({text_bytes}) + 8L AS size",
        f"crc32({text_bytes}) AS text_crc32",
        "'key' law",
    )
    return assign_shards(
        assign_slots(doc_sizes, NUM_SHARDS), NUM_SHARDS + 1, name="grown_shard"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def archived_page_digests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages to ``output``, read them back, and report payload sizes and digests."""
    pages = read_table(spark, data_dir, "pages")
    records = WebArchive.write(
        pages, output or new_temp_path(spark, "archive")
    ).records()
    payload_info = "struct(page_id, bigint(length(payload)) AS bytes, sha1(payload) AS digest) AS own"
    summaries = stored(
        records.selectExpr(
            "page_id", "record_id", "record_type", "refers_to", payload_info
        )
    )
    referenced_ids = (
        summaries.where("refers_to IS NOT NULL")
        .selectExpr("refers_to AS record_id")
        .distinct()
    )
    originals = summaries.join(referenced_ids, "record_id").selectExpr(
        "record_id AS refers_to", "own original"
    )
    return lookup(summaries, stored(originals), ["refers_to"]).selectExpr(
        "page_id",
        "coalesce(original, own).bytes AS payload_bytes",
        "coalesce(original, own).digest AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(vectors, NUM_NEIGHBOURS).search(
        vectors.where(QUERY_PREDICATE)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark item count and best match."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    match_struct = "struct(similarity, item_id, first_word, n_words)"
    aggregations = {
        "n_items": "count(*)",
        "best": f"min_by({match_struct}, struct(-similarity, item_id))",
    }
    contaminated_docs = matches.groupBy("doc_id").agg(*columns(aggregations))
    ids = deduplicate_by_id(docs.select("doc_id"), "doc_id", "doc_id")
    return ids.join(contaminated_docs, "doc_id", "left").selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.*",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occurred earlier and report the removals per document."""
    cleaned = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), length=100
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document, ordered by its first position in the mix."""
    plan = source_curriculum(read_table(spark, data_dir, "documents"))
    aggregations = {"taken": "sum(taken)", "first_position": "min(position)"}
    doc_totals = plan.readings.groupBy("doc_id").agg(*columns(aggregations))
    mix = plan.documents.join(doc_totals, "doc_id", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "first_position",
    )
    return mix.orderBy(asc_nulls_last("first_position"), "doc_id")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign embeddings to eight clusters and report distances, inertia and centroid hashes."""
    vectors = read_table(spark, data_dir, "embeddings")
    clustering = cluster_vectors(
        vectors, Grid(width=64, scale=1024), clusters=8, rounds=10, seed=3
    )
    clusters = stored(clustering.clusters())
    cluster_stats = clusters.selectExpr(
        "cluster",
        "try_cast(inertia AS bigint) AS cluster_inertia",
        "sha2(array_join(cast(centroid AS array<string>), ','), 256) AS centroid_sha256",
    )
    total_inertia = clusters.selectExpr("try_cast(sum(inertia) AS bigint) AS inertia")
    return lookup(
        lookup(clustering.assignments, cluster_stats, ["cluster"]), total_inertia, []
    ).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def filter_interactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report removals by source and label for all 120 orders of the five cleaning filters."""
    audit = FilterAudit.run(
        read_table(spark, data_dir, "documents"), CLEANING_FILTERS, output
    )
    labels = read_table(spark, data_dir, "labels")
    predicates = {"good": "quality = 1", "toxic": "toxic = 1"}
    return audit.report(
        {
            name: labels.where(predicate).select("doc_id")
            for name, predicate in predicates.items()
        }
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, vocabularies: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = Tokenizer.load(PACKING_VOCABULARY_FILE, vocabularies)
    chunks = cut_into_pieces(
        docs, tokenizer, EOD_TOKEN_ID, SEQUENCE_LIMITS.longest_piece
    )
    with_checksums = chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    return place_pieces(with_checksums, SEQUENCE_LIMITS)


def quality_classifier(docs: DataFrame, data_dir: str) -> CompressionClassifier:
    """Fit the quality classifier on ``docs``, excluding the holdout labels."""
    labels = read_table(docs.sparkSession, data_dir, "labels").where(
        f"NOT ({HOLDOUT_PREDICATE})"
    )
    return CompressionClassifier.fit(docs, labels)


def source_curriculum(docs: DataFrame) -> Curriculum:
    """Plan a curriculum that assigns ``SCHEDULES`` to sources round-robin.

    Sources are sorted by code point, with nulls last.
    """
    sources = deduplicate_by_id(docs, "doc_id", "text").select("source").distinct()
    sources = stored(sources.selectExpr("source", "source IS NULL AS unknown"))
    ranked = with_row_numbers(sources, [], ["unknown", "source"], "number")
    weights = f"{literal(SCHEDULES)}[(number - 1) % {len(SCHEDULES)}] AS weights"
    return plan_curriculum(
        docs, ranked.selectExpr("source", weights), MIX_BUDGET, MIX_EPOCHS
    )


def equivalent_sql(job: str) -> str:
    """Return the DuckDB SQL equivalent of a job. Not every job has one."""
    return files(__package__).joinpath("sql", f"{job}.sql").read_text(encoding="utf-8")
