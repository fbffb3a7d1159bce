"""Read and write WARC records (ISO 28500) in the Zstandard seekable format.

A bundle is a sequence of independent frames followed by a skippable frame containing the seek
table. Any Zstandard reader can decompress it to a plain WARC file, and readers that support the
seek table get random access to frames.
"""

from __future__ import annotations

import struct
from collections.abc import Mapping
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers of the seek table's frame and footer, and the struct formats of its sections.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
SEEK_TABLE_HEADER_FORMAT = "<II"
SEEK_TABLE_ENTRY_FORMAT = "<II"
SEEK_TABLE_FOOTER_FORMAT = "<IBI"
BLANK_LINE = b"\r\n\r\n"


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def parse_record(frame: bytes, offset: int) -> tuple[dict[str, str], bytes]:
    """Parse the WARC record at ``offset`` and return its headers and content block."""
    if not frame.startswith(b"WARC/", offset):
        raise ValueError(f"no WARC record starts at offset {offset}")
    header_end = frame.index(BLANK_LINE, offset)
    _, *lines = frame[offset:header_end].decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    block_start = header_end + len(BLANK_LINE)
    return headers, frame[block_start : block_start + int(headers["Content-Length"])]


class BundleWriter:
    """Buffers whole records into frames of about ``frame_bytes`` uncompressed bytes."""

    def __init__(self, frame_bytes: int, level: int) -> None:
        self.record_bytes = 0
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._open_frame = bytearray()
        self._frames: list[bytes] = []
        self._table = bytearray()

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the uncompressed frame."""
        location = len(self._frames), len(self._open_frame)
        self._open_frame += record
        self.record_bytes += len(record)
        if len(self._open_frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> bytes:
        if self._open_frame:
            self._end_frame()
        seek_table = self._table + struct.pack(
            SEEK_TABLE_FOOTER_FORMAT, len(self._frames), 0, SEEKABLE_MAGIC
        )
        header = struct.pack(SEEK_TABLE_HEADER_FORMAT, SKIPPABLE_MAGIC, len(seek_table))
        return b"".join([*self._frames, header, seek_table])

    def _end_frame(self) -> None:
        self._frames.append(self._compressor.compress(self._open_frame))
        self._table += struct.pack(
            SEEK_TABLE_ENTRY_FORMAT, len(self._frames[-1]), len(self._open_frame)
        )
        self._open_frame = bytearray()


class BundleReader:
    """Loads the seek table of an open bundle and reads individual frames on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(SEEK_TABLE_FOOTER_FORMAT)
        table_end = file.size() - footer_size
        num_frames, flags, magic = struct.unpack(
            SEEK_TABLE_FOOTER_FORMAT, file.read_at(footer_size, table_end)
        )
        if magic != SEEKABLE_MAGIC or flags:
            raise ValueError("the file does not end in the seek table of a bundle")
        table_size = num_frames * struct.calcsize(SEEK_TABLE_ENTRY_FORMAT)
        entries = struct.iter_unpack(
            SEEK_TABLE_ENTRY_FORMAT, file.read_at(table_size, table_end - table_size)
        )
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _ in entries),
        ]

    def frame(self, number: int) -> bytes:
        start, end = self._starts[number : number + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
