"""Exact substring deduplication using a partitioned suffix array.

Texts are split into segments so that identical windows fall in segments with identical anchors; see
:mod:`learnframe.llm.kernels.suffixes`. Anchors therefore serve as the shuffle key, and segments
with a unique anchor are never shuffled. Each task sorts the suffixes of its segments by
bucket-pointer refinement. Hashes are used only for partitioning: equality is checked on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr

from learnframe.errors import SettingsError
from learnframe.functions.sql import quote_identifier
from learnframe.llm.corpus import bytes_by_id
from learnframe.llm.kernels.arrays import (
    binary_column,
    flatten_binary_column,
    counts_to_offsets,
    counts_to_parent_indices,
    ranges,
    run_offsets,
    slice_batches_by_bytes,
    run_start_mask,
)
from learnframe.llm.kernels.suffixes import (
    num_anchor_positions,
    anchored_pieces,
    first_occurrence_mask,
    note,
    unpack_metadata,
)
from learnframe.llm.recurrence import find_duplicate_keys
from learnframe.llm.workspace import Materializer, stored, workspace
from learnframe.plans.joins import lookup

# Whole buckets are sorted together up to SORT_BUCKET_BYTES. The two limits must sum to under 2 MiB.
BUCKET_BYTES = 1 << 20
SORT_BUCKET_BYTES = 1 << 17
SPLIT_BATCH_BYTES = 3 << 20
MAX_WINDOW_LENGTH = 1 << 16
SEGMENT_SCHEMA = "id long, start long, lead long, bytes binary"
CLEANED_SCHEMA = (
    "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Substrings may overlap, never cross documents, and are matched against the original input.

    Returns one row per document: its id, ``n_bytes``, the removed ``spans`` as maximal UTF-8 byte
    ranges from ``start`` up to ``end``, the ``kept`` bytes, and those bytes decoded as ``text``,
    with U+FFFD replacing any partially removed character.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Long texts are
    never truncated. Rows with a null id are dropped and the rest are deduplicated by id, so there
    are no ties. Other columns are ignored, and empty input produces an empty result.
    """
    if not 1 <= length <= MAX_WINDOW_LENGTH:
        raise SettingsError(f"length must be from 1 to {MAX_WINDOW_LENGTH}")
    texts = bytes_by_id(docs, id_column, text_column)
    with workspace(docs.sparkSession) as materialize:
        candidates = find_duplicate_keys(texts, partial(anchored_pieces, length))
        candidates = materialize(
            candidates.where("size(found) > 0").selectExpr("id", "found AS suspects")
        )
        segments = texts.join(candidates, "id").mapInArrow(
            partial(_extract_candidate_segments, length), SEGMENT_SCHEMA
        )
        segments = materialize(
            _with_bucket_key(segments, length, num_anchor_positions(length))
        )
        partitioned = _split_oversized_buckets(
            segments, length, materialize
        ).repartition("bucket")
        ordered = partitioned.drop("lead").sortWithinPartitions("bucket", "id", "start")
        first_runs = ordered.mapInArrow(
            partial(_first_occurrence_runs, length), "id long, run long"
        )
        first_runs = (
            first_runs.repartition("id")
            .groupBy("id")
            .agg(collect_list("run").alias("firsts"))
        )
        annotations = stored(candidates.join(first_runs, "id", "left"))
    annotated = texts.join(annotations, "id", "left").selectExpr(
        "id",
        "text",
        "coalesce(suspects, array()) suspects",
        "coalesce(firsts, array()) firsts",
    )
    return annotated.mapInArrow(
        partial(_remove_duplicate_spans, length), CLEANED_SCHEMA
    ).selectExpr(
        f"id AS {quote_identifier(id_column)}",
        "n_bytes",
        "spans",
        "kept",
        "make_valid_utf8(string(kept)) AS text",
    )


def _with_bucket_key(pieces: DataFrame, length: int, band_width: int) -> DataFrame:
    """Add a ``bucket`` key that hashes the bytes shared by all windows in a segment's band.

    A band is ``band_width`` consecutive anchor positions within a window. If one band spans all
    positions, the shared bytes are the anchor; with one position per band, they are the whole window.
    """
    shared_bytes = (
        f"substring(bytes, int(lead % {band_width}) + 1, {length - band_width + 1})"
    )
    return pieces.selectExpr(
        "*", f"xxhash64(lead div {band_width}, {shared_bytes}) AS bucket"
    )


def _split_oversized_buckets(
    pieces: DataFrame, length: int, keep: Materializer
) -> DataFrame:
    """Halve the band width of oversized buckets until their keys differ or duplicates collapse."""
    within_limit = []
    num_positions = num_anchor_positions(length)
    for depth in range(1, num_positions.bit_length() + 1):
        bucket_sizes = pieces.groupBy("bucket").agg(
            expr(f"count(*) * {length + num_positions} AS excess")
        )
        oversized = keep(bucket_sizes.where(f"excess > {BUCKET_BYTES}"))
        if oversized.isEmpty():
            break
        flagged = lookup(pieces, oversized, ["bucket"])
        within_limit.append(flagged.where("excess IS NULL").drop("excess"))
        pieces = keep(
            _resplit_segments(
                flagged.where("excess > 0"), length, max(1, num_positions >> depth)
            )
        )
    return reduce(DataFrame.unionByName, within_limit, pieces)


def _resplit_segments(pieces: DataFrame, length: int, band_width: int) -> DataFrame:
    """Split segments at narrower band boundaries and deduplicate them, keeping the earliest."""
    pieces = pieces.selectExpr("*", f"lead + {length} - length(bytes) AS last_lead")
    bands = (
        f"explode(sequence(last_lead div {band_width}, lead div {band_width})) AS band"
    )
    subsegments = pieces.selectExpr("*", bands).selectExpr(
        "*",
        f"least(lead, (band + 1) * {band_width} - 1) AS high",
        f"greatest(last_lead, band * {band_width}) AS low",
    )
    subsegments = subsegments.selectExpr(
        "struct(id, start + lead - high AS start) AS origin",
        f"substring(bytes, int(lead - high) + 1, int(high - low) + {length}) AS bytes",
        "high AS lead",
    )
    earliest = subsegments.groupBy("bytes", "lead").agg(F.min("origin").alias("origin"))
    return _with_bucket_key(
        earliest.select("origin.*", "lead", "bytes"), length, band_width
    )


def _extract_candidate_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate segments, deduplicated within each chunk by keeping the earliest."""
    chunk_size = max(1, SPLIT_BATCH_BYTES // length)
    for batch in slice_batches_by_bytes(batches, "text"):
        data, offsets = flatten_binary_column(batch["text"])
        ids, metadata = batch["id"].to_numpy(), _flatten_metadata(batch["suspects"])
        order = np.lexsort([metadata[1], ids[metadata[0]]])
        for chunk_start in range(0, len(order), chunk_size):
            chunk_indices = order[chunk_start : chunk_start + chunk_size]
            row_indices, starts, window_counts, leads = (
                values[chunk_indices] for values in metadata
            )
            sizes = window_counts + length - 1
            segment_bytes = binary_column(
                data[ranges(offsets[row_indices] + starts, sizes)],
                counts_to_offsets(sizes),
            )
            segments = {
                "id": ids[row_indices],
                "start": starts,
                "lead": leads,
                "bytes": segment_bytes,
            }
            yield _deduplicate_segments(pa.record_batch(segments))


def _deduplicate_segments(pieces: pa.RecordBatch) -> pa.RecordBatch:
    return pieces.take(
        np.unique(pieces["bytes"].dictionary_encode().indices, return_index=True)[1]
    )


def _first_occurrence_runs(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of first-occurrence windows. Each bucket's segments must be in corpus order."""
    for segments in map(_deduplicate_segments, _rebatch_by_bucket(batches)):
        data, offsets = flatten_binary_column(segments["bytes"])
        is_first = first_occurrence_mask(data, offsets, length)
        continues_run = np.zeros(len(data) + 1, bool)
        continues_run[1:-1] = is_first[1:] & is_first[:-1]
        continues_run[offsets] = False
        starts = np.flatnonzero(is_first & ~continues_run[:-1])
        window_counts = np.flatnonzero(is_first & ~continues_run[1:]) + 1 - starts
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        runs = note(
            segments["start"].to_numpy()[row_indices] + starts - offsets[row_indices],
            window_counts,
        )
        yield pa.record_batch({"id": segments["id"].take(row_indices), "run": runs})


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by bucket so that no bucket spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        _, offsets = flatten_binary_column(batch["bytes"])
        bucket_starts = run_offsets(batch["bucket"].to_numpy())[:-1]
        split_points = bucket_starts[
            run_start_mask(offsets[bucket_starts] // SORT_BUCKET_BYTES)
        ]
        yield from (
            batch.slice(start, end - start) for start, end in pairwise(split_points)
        )
        pending = [batch.slice(split_points[-1])]
    yield from pending


def _remove_duplicate_spans(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches, "text"):
        data, offsets = flatten_binary_column(batch["text"])
        row_indices, starts, ends = _find_duplicate_spans(batch, offsets, length)
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        retained_bytes = data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        span_offsets = np.searchsorted(row_indices, np.arange(len(offsets))).astype(
            np.int32
        )
        bounds = [starts - offsets[row_indices], ends - offsets[row_indices]]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": binary_column(
                    retained_bytes,
                    offsets - counts_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )


def _find_duplicate_spans(
    batch: pa.RecordBatch, offsets: np.ndarray, length: int
) -> list[np.ndarray]:
    """Return the row index, start and end of each span to remove.

    Spans are the merged byte ranges of candidate windows that are not first occurrences.
    """
    positions, deltas = [], []
    for column, sign in (("suspects", 1), ("firsts", -1)):
        row_indices, starts, window_counts, _ = _flatten_metadata(batch[column])
        positions += [
            offsets[row_indices] + starts,
            offsets[row_indices] + starts + window_counts,
        ]
        deltas += [np.full(len(row_indices), sign), np.full(len(row_indices), -sign)]
    order = np.argsort(np.concatenate(positions))
    positions = np.concatenate(positions)[order]
    coverage = np.cumsum(np.concatenate(deltas)[order])
    duplicate_indices = np.flatnonzero((coverage[:-1] > 0) & (np.diff(positions) > 0))
    starts = positions[duplicate_indices]
    ends = positions[duplicate_indices + 1] + length - 1
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    is_span_start = run_start_mask(row_indices) | (starts > np.roll(ends, 1))
    return [
        row_indices[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    ]


def _flatten_metadata(metadata_lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten lists of packed metadata into parent row indices followed by the unpacked fields."""
    row_indices = counts_to_parent_indices(np.diff(metadata_lists.offsets.to_numpy()))
    return [row_indices, *unpack_metadata(metadata_lists.flatten().to_numpy())]
