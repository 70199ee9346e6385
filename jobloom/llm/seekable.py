"""The seekable Zstandard format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard tool can decompress the whole file.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers for the skippable frame that holds the seek table, and for the table's footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_FOOTER_FORMAT = "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int, level: int = 3):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._frame, self._entries = bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        location = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._close_frame()
        return location

    def finish(self) -> None:
        if self._frame:
            self._close_frame()
        footer = struct.pack(_FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._file.write(
            struct.pack("<II", _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _close_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._file.write(compressed)
        self._entries.append(struct.pack("<II", len(compressed), len(self._frame)))
        self._frame.clear()


class SeekableReader:
    """Provides random access to a file's frames by index, with one read per frame."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = max(file.size() - _FOOTER_BYTES, 0)
        footer = file.read_at(_FOOTER_BYTES, footer_offset).ljust(_FOOTER_BYTES)
        n_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, footer)
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("The file does not end in a seek table.")
        entry_format = "<I8x" if flags & _HAS_CHECKSUMS else "<I4x"
        table_bytes = n_frames * struct.calcsize(entry_format)
        sizes = struct.iter_unpack(
            entry_format, file.read_at(table_bytes, footer_offset - table_bytes)
        )
        self._offsets = list(accumulate((size for (size,) in sizes), initial=0))
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def frame(self, index: int) -> bytes:
        start, end = self._offsets[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
