"""The Zstandard seekable format: independent frames followed by a seek table of their sizes in a skippable frame.

Any Zstandard tool can read the file as a single stream. The seek table allows random access to individual frames.
"""

from __future__ import annotations

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(self, stream: BinaryIO, frame_bytes: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the uncompressed frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        offset = len(self._pending)
        self._pending += record
        return len(self._entries), offset

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._stream.write(frame)
            self._entries.append(_ENTRY.pack(len(frame), len(self._pending)))
            self._pending.clear()


class SeekableReader:
    """Loads the seek table from the end of a file and reads frames on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = stream.seek(0, os.SEEK_END) - _FOOTER.size
        num_frames, flags, magic = (
            _FOOTER.unpack(self._read(footer_offset, _FOOTER.size))
            if footer_offset >= 0
            else (0, 0, 0)
        )
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("The file does not end with a plain Zstandard seek table")
        seek_table = self._read(
            footer_offset - num_frames * _ENTRY.size, num_frames * _ENTRY.size
        )
        self._starts = [
            0,
            *accumulate(
                compressed_size for compressed_size, _ in _ENTRY.iter_unpack(seek_table)
            ),
        ]

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Decompress one frame and verify its checksum."""
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._read(start, end - start))

    def _read(self, start: int, size: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(size)
