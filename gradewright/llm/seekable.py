"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

The seek table is stored in a skippable frame, so any zstd tool can still decompress the file sequentially.
"""

import os
import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from gradewright.llm.arrays import counts_to_offsets

# Format constants and struct layouts, all little-endian.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_WITH_CHECKSUMS = 0x80
_HEADER = "<II"  # magic number, payload size
_ENTRY = "<III"  # compressed size, decompressed size, checksum
_FOOTER = "<IBI"  # number of frames, descriptor, magic number


class CorruptFileError(OSError):
    """Raised when a file is not in the seekable format or a frame does not match its seek table entry."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Appends frames to an open file. Call ``finish`` to write the seek table and complete the file."""

    def __init__(self, file: BinaryIO, level: int = 3):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self.size = 0

    def add(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )
        self.size += len(frame) + struct.calcsize(_ENTRY)

    def __len__(self) -> int:
        return len(self._entries) // struct.calcsize(_ENTRY)

    def finish(self) -> None:
        seek_table = self._entries + struct.pack(
            _FOOTER, len(self), _WITH_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._file.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    """Reads individual frames from an open file. Frame ``i`` starts at decompressed byte ``content_offsets[i]``."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_size = struct.calcsize(_FOOTER)
        n_frames, descriptor, magic = struct.unpack(_FOOTER, self._tail(footer_size))
        if (descriptor, magic) != (_WITH_CHECKSUMS, _SEEKABLE_MAGIC):
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        entries = self._tail(n_frames * struct.calcsize(_ENTRY) + footer_size)[
            :-footer_size
        ]
        frame_sizes, content_sizes, self._checksums = (
            np.frombuffer(entries, "<u4").reshape(-1, 3).T
        )
        self._frame_offsets = counts_to_offsets(frame_sizes)
        self.content_offsets = counts_to_offsets(content_sizes)
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, frame_idx: int) -> bytes:
        start, end = self._frame_offsets[frame_idx : frame_idx + 2].tolist()
        self._file.seek(start)
        try:
            content = self._decompressor.decompress(self._file.read(end - start))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_idx} cannot be decompressed"
            ) from error
        if _checksum(content) != self._checksums[frame_idx]:
            raise CorruptFileError(f"frame {frame_idx} does not match its checksum")
        return content

    def _tail(self, size: int) -> bytes:
        start = self._file.seek(0, os.SEEK_END) - size
        if start < 0:
            raise CorruptFileError("the file is shorter than its seek table")
        self._file.seek(start)
        return self._file.read(size)
