"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table in a skippable frame."""

import struct
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts for the seek table: its frame header, one entry per frame, and the footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HEADER, ENTRY, FOOTER = "<II", "<II", "<IBI"
ENTRY_BYTES = struct.calcsize(ENTRY)
FOOTER_BYTES = struct.calcsize(FOOTER)


class FrameWriter:
    """Buffers records and flushes a frame once the buffer reaches ``frame_bytes``. No record spans two frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._open_frame, self._entries = bytearray(), []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        if self._open_frame:
            self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            FOOTER, len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._sink.write(
            struct.pack(HEADER, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._open_frame)
        self._sink.write(frame)
        self._entries.append(struct.pack(ENTRY, len(frame), len(self._open_frame)))
        self._open_frame.clear()


class FrameReader:
    """Provides random access to frames, with a single range read per frame."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = source.size() - FOOTER_BYTES
        num_frames, flags, magic = struct.unpack(
            FOOTER, source.read_at(FOOTER_BYTES, table_end)
        )
        if (flags, magic) != (0, SEEKABLE_MAGIC):
            raise ValueError("The file does not end in a seek table")
        seek_table = source.read_at(
            num_frames * ENTRY_BYTES, table_end - num_frames * ENTRY_BYTES
        )
        self._starts = [
            0,
            *accumulate(
                compressed_size
                for compressed_size, _ in struct.iter_unpack(ENTRY, seek_table)
            ),
        ]

    def frame(self, index: int) -> bytes:
        start = self._starts[index]
        end = self._starts[index + 1]
        return self._decompressor.decompress(self._source.read_at(end - start, start))
