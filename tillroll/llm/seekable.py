"""The Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

A skippable frame between the data and the seek table stores caller-supplied metadata. Any `zstd`
tool can decompress the file to exactly the bytes that were written.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from tillroll.llm.batches import sizes_to_offsets

# Magic numbers, flag and record layouts of the format.
METADATA_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SKIPPABLE_HEADER = "<II"
FOOTER = "<IBI"
SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


class CorruptFile(ValueError):
    """Raised when a file is truncated or fails an integrity check."""


class SeekableWriter:
    """Compresses a byte stream into frames of `frame_bytes` uncompressed bytes each."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int = 1):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._pending = b""
        self._entries: list[tuple[int, int, int]] = []

    def write(self, data: bytes) -> None:
        data = self._pending + data
        aligned_size = len(data) - len(data) % self._frame_bytes
        for start in range(0, aligned_size, self._frame_bytes):
            uncompressed = data[start : start + self._frame_bytes]
            self._add_frame(self._compressor.compress(uncompressed), uncompressed)
        self._pending = data[aligned_size:]

    def finish(self, metadata: bytes) -> None:
        if self._pending:
            self._add_frame(self._compressor.compress(self._pending), self._pending)
        compressed_metadata = zstandard.ZstdCompressor(write_checksum=True).compress(
            metadata
        )
        self._add_frame(_pack_skippable_frame(METADATA_MAGIC, compressed_metadata), b"")
        footer = struct.pack(FOOTER, len(self._entries), HAS_CHECKSUMS, FOOTER_MAGIC)
        seek_table = np.array(self._entries, SEEK_ENTRY_DTYPE).tobytes()
        self._sink.write(_pack_skippable_frame(SEEK_TABLE_MAGIC, seek_table + footer))

    def _add_frame(self, compressed: bytes, uncompressed: bytes) -> None:
        self._sink.write(compressed)
        self._entries.append(
            (len(compressed), len(uncompressed), _checksum(uncompressed))
        )


class SeekableReader:
    """Reads uncompressed byte ranges, fetching and validating only the frames they overlap."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        self._entries = self._read_table()
        self._stored_at = sizes_to_offsets(self._entries["stored"])
        self._plain_at = sizes_to_offsets(self._entries["plain"])
        self._latest = (-1, b"")

    def note(self) -> bytes:
        frame = self._stored(len(self._entries) - 1)
        return self._decompress(frame[struct.calcsize(SKIPPABLE_HEADER) :])

    def read(self, start: int, end: int) -> bytes:
        first_frame, last_frame = (
            self._plain_at.searchsorted([start, end - 1], "right") - 1
        )
        chunks = []
        for frame_index in range(first_frame, last_frame + 1):
            frame_start = self._plain_at[frame_index]
            chunks.append(
                self._frame(frame_index)[
                    max(start - frame_start, 0) : end - frame_start
                ]
            )
        return b"".join(chunks)

    def _frame(self, frame_index: int) -> bytes:
        if self._latest[0] != frame_index:
            uncompressed = self._decompress(self._stored(frame_index))
            _, size, checksum = self._entries[frame_index]
            if (len(uncompressed), _checksum(uncompressed)) != (size, checksum):
                raise CorruptFile(f"Frame {frame_index} fails its checksum")
            self._latest = (frame_index, uncompressed)
        return self._latest[1]

    def _read_table(self) -> np.ndarray:
        footer_size = struct.calcsize(FOOTER)
        footer_offset = self._source.seek(0, 2) - footer_size
        n_frames, flags, magic = struct.unpack(
            FOOTER, self._fetch(footer_offset, footer_size)
        )
        if (flags, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC):
            raise CorruptFile("The file does not end in a seek table")
        table_size = n_frames * SEEK_ENTRY_DTYPE.itemsize
        return np.frombuffer(
            self._fetch(footer_offset - table_size, table_size), SEEK_ENTRY_DTYPE
        )

    def _stored(self, frame_index: int) -> bytes:
        return self._fetch(
            int(self._stored_at[frame_index]), int(self._entries["stored"][frame_index])
        )

    def _fetch(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFile("The file is too short for its seek table")
        self._source.seek(offset)
        return self._source.read(size)

    def _decompress(self, compressed: bytes) -> bytes:
        try:
            return self._decompressor.decompress(compressed)
        except zstandard.ZstdError as error:
            raise CorruptFile(f"A frame cannot be decompressed: {error}") from error


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(SKIPPABLE_HEADER, magic, len(content)) + content


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
