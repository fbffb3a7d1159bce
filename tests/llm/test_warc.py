"""Web archives: exact round trips, and files that other readers can open."""

import hashlib
import re
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException

from learnframe.llm import ArchiveLayout, WebArchive, jobs
from learnframe.llm.kernels.bundles import BundleReader, BundleWriter, parse_record
from learnframe.llm.warc import record_id
from tests.helpers import collect_rows
from tests.llm.corpora import by_id, frame, prose, with_conflicting_columns

# The payload of page 3 and the address of page 4 are made up to look like parts of a record.
PAGES = [
    (1, None, None),
    (2, "http://example.com/é", ""),
    (3, "u", "\r\n\r\nWARC/1.1\r\n\r\n"),
]
PAGES += [(4, "u\r\nWARC-Type: revisit", prose(4, 200_000))]
PAGES += [
    (-5, "u", "é" * 500),
    (6, "u", "é" * 500),
    (7, "u", "x" * 999),
    (8, "u", "x" * 999),
]
PAGES += [
    (100 + key, f"http://example.com/{key}", prose(min(key, 99), 300))
    for key in range(160)
]


def make_pages_df(spark, rows):
    return frame(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    pages = with_conflicting_columns(
        make_pages_df(spark, [*PAGES, PAGES[4], (None, "u", "no id")])
    )
    layout = ArchiveLayout(frame_bytes=8000, bundle_bytes=40_000)
    return WebArchive.write(
        pages, str(tmp_path_factory.mktemp("warc") / "my crawl"), layout
    )


def test_pages_come_back_unchanged(archive):
    found = by_id(collect_rows(archive.pages()), "page_id")
    assert {key: row["html"] for key, row in found.items()} == {
        p[0]: p[2] or "" for p in PAGES
    }
    assert [found[key]["url"] for key in (1, 2, 4, 200)] == [
        "about:blank",
        "http://example.com/%C3%A9",
        "u%0D%0AWARC-Type:%20revisit",
        "http://example.com/100",
    ]


def test_one_record_is_found_by_its_id(archive):
    (record,) = collect_rows(
        archive.records(archive.index.where(f"record_id = '{record_id(-5)}'"))
    )
    assert (record["record_type"], record["refers_to"]) == ("revisit", record_id(6))
    assert record["payload"] is None


def test_any_zstandard_reader_unpacks_a_bundle_to_plain_records(archive):
    entries = collect_rows(archive.index.orderBy("frame", "offset"))
    assert (
        max(row["frame"] for row in entries) > 1
        and max(row["offset"] for row in entries) > 0
    )
    bundles = list(Path(archive.folder, "bundles").iterdir())
    assert {path.name for path in bundles} == {row["bundle"] for row in entries}
    for path in bundles:
        unpack = zstandard.ZstdDecompressor().stream_reader
        rest = unpack(path.read_bytes(), read_across_frames=True).read()
        ids = []
        while rest:
            head, _, rest = rest.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\n")
            ids.append(re.search("WARC-Record-ID: <(.*)>", head.decode())[1])
            rest = rest[int(re.search(rb"Content-Length: (\d+)", head)[1]) + 4 :]
        assert ids == [
            row["record_id"] for row in entries if row["bundle"] == path.name
        ]


def test_damage_stays_within_its_frame():
    writer = BundleWriter(frame_bytes=1, level=3)
    for text in (b"first" * 50, b"second" * 50):
        writer.add(text)
    bundle = bytearray(writer.finish())
    bundle[12] ^= 0xFF  # Deliberately corrupted for the test.
    reader = BundleReader(pa.BufferReader(bundle))
    assert reader.frame(1) == b"second" * 50
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        BundleReader(pa.BufferReader(bundle[:-1]))
    with pytest.raises(ValueError, match="no WARC record"):
        parse_record(reader.frame(1), 0)


def test_an_archive_is_never_overwritten_and_may_be_empty(spark, archive, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        WebArchive.write(make_pages_df(spark, PAGES[:1]), archive.folder)
    assert (
        collect_rows(
            WebArchive.write(make_pages_df(spark, []), str(tmp_path)).records()
        )
        == []
    )


def test_job_reports_responses_and_revisits(spark, tmp_path, no_broadcast):
    make_pages_df(spark, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    found = by_id(
        collect_rows(jobs.archived_page_digests(spark, str(tmp_path))), "page_id"
    )
    for key, _, html in PAGES:
        payload = (html or "").encode()
        last = max(other for other, _, same in PAGES if same == html)
        is_revisit = len(payload) >= 1000 and last != key
        assert found.pop(key) == {
            "page_id": key,
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha1(payload).hexdigest(),
            "record_type": "revisit" if is_revisit else "response",
            "refers_to": last if is_revisit else None,
        }
    assert not found
