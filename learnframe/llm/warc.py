"""WARC archives stored as seekable Zstandard bundles, with an index from record ids to frame offsets.

An archive is a folder containing ``bundles/*.warc.zst`` and the Parquet table ``index``. Tasks write
bundles through pyarrow, so the folder must be on a file system accessible to both pyarrow and Spark.
Bundles are content-addressed and become part of the archive only once the index references them,
so failed or duplicate task attempts are safe.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote as percent_encode

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from learnframe.functions.sql import quote_identifier
from learnframe.llm.corpus import deduplicate_by_id, choose_partition_count
from learnframe.llm.kernels.arrays import SLICE_BYTES, slice_batches_by_bytes
from learnframe.llm.kernels.bundles import (
    BLANK_LINE,
    BundleReader,
    BundleWriter,
    format_record,
    parse_record,
)
from learnframe.llm.workspace import Materializer, stored, workspace
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import spread
from learnframe.sources.files import Folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"
URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)

_ID_FIELDS = {
    "page_id": pa.int64(),
    "record_id": pa.string(),
    "record_type": pa.string(),
}
INDEX_SCHEMA = pa.schema(
    _ID_FIELDS | {"bundle": pa.string(), "frame": pa.int32(), "offset": pa.int64()}
)
RECORD_SCHEMA = pa.schema(
    _ID_FIELDS | {"url": pa.string(), "refers_to": pa.string(), "payload": pa.binary()}
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive write options. Sizes are uncompressed bytes; ``date`` is every record's capture time."""

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 128 << 20
    level: int = 3
    revisit_bytes: int = 1000
    date: str = "1970-01-01T00:00:00Z"


@dataclass(frozen=True)
class WebArchive:
    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        layout: ArchiveLayout = ArchiveLayout(),
        id_column: str = "page_id",
        url_column: str = "url",
        html_column: str = "html",
    ) -> WebArchive:
        """Write a new archive with one record per page. Fails if ``folder`` already contains one.

        Identical payloads of at least ``layout.revisit_bytes`` are deduplicated: the page with the
        largest id becomes the response record, and the rest become revisit records with no payload.

        Null HTML becomes an empty payload and a null URL becomes ``about:blank``; invalid URL
        characters are percent-encoded. A page larger than a frame is not split. Rows with a null id
        are dropped and the rest are deduplicated by id. Other columns are ignored, and empty input
        produces an archive with no records.
        """
        normalized = pages.selectExpr(
            f"{quote_identifier(id_column)} AS page_id",
            f"binary(coalesce({quote_identifier(url_column)}, '')) AS url",
            f"binary(coalesce({quote_identifier(html_column)}, '')) AS payload",
        )
        normalized = spread(deduplicate_by_id(normalized, "page_id", "payload"))
        archive = cls(pages.sparkSession, str(folder).rstrip("/"))
        write_partition = partial(_write_bundles, archive._bundles, layout)
        with workspace(archive.spark) as materialize:
            annotated = lookup(
                normalized,
                materialize(_find_revisits(normalized, layout, materialize)),
                ["page_id"],
            )
            stored(
                annotated.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA)),
                f"{archive.folder}/index",
            )
        return archive

    @property
    def index(self) -> DataFrame:
        """Each record's ``page_id``, ``record_id``, ``record_type`` and location in its bundle."""
        return self.spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def records(self, entries: DataFrame | None = None) -> DataFrame:
        """Read all records, or only those for the given index rows, reading just their frames.

        Returns ``page_id``, ``record_id``, ``record_type``, ``url`` and either the ``payload`` or,
        for a revisit, the original record's id in ``refers_to``.
        """
        locations = (self.index if entries is None else entries).select(
            "bundle", "frame", "offset"
        )
        partitioned = locations.repartition(
            choose_partition_count(locations), "bundle", expr("frame div 32")
        )
        ordered = partitioned.sortWithinPartitions(*locations.columns)
        return ordered.mapInArrow(
            partial(_read_records, self._bundles), from_arrow_schema(RECORD_SCHEMA)
        )

    def pages(self) -> DataFrame:
        """Return ``page_id``, ``url`` and ``html`` for all records, resolving revisits to responses."""
        is_revisit = col("record_type") == "revisit"
        revisits = stored(self.records(self.index.where(is_revisit)).drop("payload"))
        referenced_ids = revisits.selectExpr("refers_to AS record_id").distinct()
        originals = self.records(self.index.join(referenced_ids, "record_id"))
        originals = stored(originals.selectExpr("record_id AS refers_to", "payload"))
        responses = self.records(self.index.where(~is_revisit))
        all_records = responses.unionByName(lookup(revisits, originals, ["refers_to"]))
        return all_records.selectExpr("page_id", "url", "string(payload) AS html")

    @property
    def _bundles(self) -> str:
        return Folder(self.spark, f"{self.folder}/bundles").uri


def record_id(page_id: int) -> str:
    """Return the deterministic WARC record id for a page."""
    return uuid.uuid5(uuid.NAMESPACE_OID, str(page_id)).urn


def _find_revisits(
    pages: DataFrame, layout: ArchiveLayout, materialize: Materializer
) -> DataFrame:
    """Map the ``page_id`` of each revisit to the id of its ``original`` page."""
    large_pages = pages.where(f"length(payload) >= {layout.revisit_bytes}")
    digests = materialize(
        large_pages.selectExpr("page_id", "unhex(sha2(payload, 256)) AS digest")
    )
    groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("original"), expr("count(*) n")
    )
    duplicates = lookup(
        digests, materialize(groups.where("n > 1").drop("n")), ["digest"], "inner"
    )
    return duplicates.where("page_id != original").drop("digest")


def _write_bundles(
    folder: str, layout: ArchiveLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches_by_bytes(batches, "payload")
    )
    for first_page in pages:
        writer, entries = BundleWriter(layout.frame_bytes, layout.level), []
        for page in chain([first_page], pages):
            headers, block = _build_record(page, layout)
            frame, offset = writer.add(format_record(headers, block))
            entries.append(
                _parse_id_fields(headers) | {"frame": frame, "offset": offset}
            )
            if writer.record_bytes >= layout.bundle_bytes:
                break
        bundle_name = _publish(folder, writer.finish())
        yield pa.RecordBatch.from_pylist(
            [entry | {"bundle": bundle_name} for entry in entries], INDEX_SCHEMA
        )


def _build_record(page: dict, layout: ArchiveLayout) -> tuple[dict[str, str], bytes]:
    payload = page["payload"]
    is_revisit = page["original"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id(page['page_id'])}>",
        "WARC-Date": layout.date,
        "WARC-Target-URI": percent_encode(page["url"], URL_SAFE_CHARS)
        or PLACEHOLDER_URL,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Page-ID": str(page["page_id"]),
        "Content-Type": "application/http; msgtype=response",
    }
    block = HTTP_HEADER_TEMPLATE % len(payload) + BLANK_LINE
    if not is_revisit:
        return headers, block + payload
    original_id = f"<{record_id(page['original'])}>"
    return (
        headers | {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": original_id},
        block,
    )


def _parse_id_fields(headers: dict[str, str]) -> dict:
    return {
        "page_id": int(headers["Page-ID"]),
        "record_id": headers["WARC-Record-ID"].strip("<>"),
        "record_type": headers["WARC-Type"],
    }


def _publish(folder: str, bundle: bytes) -> str:
    """Write the bundle to a temporary file and rename it once complete. Return its final name."""
    fs, path = FileSystem.from_uri(folder)
    bundle_name = f"{hashlib.sha256(bundle).hexdigest()[:32]}.warc.zst"
    temp_name = f"_{uuid.uuid4().hex}"
    fs.create_dir(path)
    with fs.open_output_stream(f"{path}/{temp_name}", compression=None) as stream:
        stream.write(bundle)
    fs.move(f"{path}/{temp_name}", f"{path}/{bundle_name}")
    return bundle_name


def _read_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for headers, block in _iter_parsed_records(
        folder, chain.from_iterable(b.to_pylist() for b in batches)
    ):
        original_id = headers.get("WARC-Refers-To", "").strip("<>") or None
        payload = None if original_id else block.partition(BLANK_LINE)[2]
        content = {
            "url": headers["WARC-Target-URI"],
            "refers_to": original_id,
            "payload": payload,
        }
        rows.append(_parse_id_fields(headers) | content)
        buffered_bytes += len(block)
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _iter_parsed_records(
    folder: str, locations: Iterator[dict]
) -> Iterator[tuple[dict[str, str], bytes]]:
    fs, path = FileSystem.from_uri(folder)
    for bundle_name, bundle_locations in groupby(locations, itemgetter("bundle")):
        with fs.open_input_file(f"{path}/{bundle_name}") as file:
            reader = BundleReader(file)
            for frame_index, frame_locations in groupby(
                bundle_locations, itemgetter("frame")
            ):
                frame = reader.frame(frame_index)
                yield from (
                    parse_record(frame, location["offset"])
                    for location in frame_locations
                )
