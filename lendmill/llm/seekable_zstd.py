"""The Zstandard seekable format: independent frames, followed by a skippable frame that lists their sizes.

Any Zstandard decoder can read the file sequentially. The seek table also allows random access to individual frames.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Seek table layout and magic numbers, as defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"


class BundleWriter:
    """Writes records to a stream in frames of about `frame_bytes`. No record is split between frames."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int) -> None:
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._open_frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        if len(self._open_frame) + len(record) > self._frame_bytes:
            self._close_frame()
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._close_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _close_frame(self) -> None:
        if self._open_frame:
            frame = self._compressor.compress(self._open_frame)
            self._stream.write(frame)
            self._entries.append(
                struct.pack(_ENTRY_FORMAT, len(frame), len(self._open_frame))
            )
            self._open_frame.clear()


class BundleReader:
    """Reads records written by `BundleWriter`. The last decompressed frame is cached for consecutive reads."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = file.read_at(struct.calcsize(_FOOTER_FORMAT), max(0, footer_offset))
        n_frames, *descriptor_and_magic = (
            struct.unpack(_FOOTER_FORMAT, footer) if footer_offset > 0 else [0]
        )
        if descriptor_and_magic != [0, _SEEKABLE_MAGIC]:
            raise ValueError(
                "The bundle does not end in a seek table; it may be cut short."
            )
        table_bytes = n_frames * struct.calcsize(_ENTRY_FORMAT)
        entries = struct.iter_unpack(
            _ENTRY_FORMAT, file.read_at(table_bytes, footer_offset - table_bytes)
        )
        self._starts = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )
        self._decompressor = zstandard.ZstdDecompressor()
        self._frame, self._content = -1, b""

    def read(self, frame: int, offset: int, length: int) -> bytes:
        if frame != self._frame:
            start, end = self._starts[frame : frame + 2]
            self._frame, self._content = frame, self._decompressor.decompress(
                self._file.read_at(end - start, start)
            )
        return self._content[offset : offset + length]
