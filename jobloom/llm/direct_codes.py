"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Level 0 stores the low-order bits of every value, plus a continuation bitmap marking the values
that extend into level 1, and so on. A value's index in the next level is its rank in the bitmap
(the number of set bits before it), computed from one rank directory counter and a short bitmap
scan (Brisaboa, Ladra and Navarro, "DACs: bringing direct access to variable-length codes", 2013).

Binary layout (little-endian): the level count (4 bytes); each level's bit width and chunk count
(4 bytes each); then each level's packed chunks, bitmap and rank directory. The last level has no
bitmap or directory.
"""

import struct
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_WIDTH = 16
# Number of bitmap bits covered by each 4-byte counter in the rank directory.
BITS_PER_COUNTER = 512

_BITS_PER_CONTINUATION = 1 + 32 / BITS_PER_COUNTER


class _Level(NamedTuple):
    width: int
    size: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


def optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk bit widths that minimise the encoded size, lowest level first."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best = {max_bits: (0.0, [])}
    for shift in reversed(range(max_bits)):
        n_values = np.count_nonzero(values >= 1 << shift) if shift else len(values)
        candidates = []
        for width in range(1, min(MAX_WIDTH, max_bits - shift) + 1):
            remaining_cost, remaining_widths = best[shift + width]
            cost_per_value = width + (_BITS_PER_CONTINUATION if remaining_widths else 0)
            candidates.append(
                (remaining_cost + n_values * cost_per_value, [width, *remaining_widths])
            )
        best[shift] = min(candidates)
    return best[0][1]


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit integers as a DAC. Requires fewer than 2 ** 32 values."""
    widths = optimal_widths(values)
    header = [struct.pack("<I", len(widths))]
    body = []
    for level, width in enumerate(widths, 1):
        header.append(struct.pack("<II", width, len(values)))
        body.append(_pack_bits(values & ((1 << width) - 1), width))
        if level < len(widths):
            has_more = values >= 1 << width
            bitmap = np.packbits(
                _pad_to_multiple(has_more, BITS_PER_COUNTER), bitorder="little"
            )
            popcounts = (
                np.bitwise_count(bitmap).reshape(-1, BITS_PER_COUNTER // 8).sum(axis=1)
            )
            body += [
                bitmap.tobytes(),
                (np.cumsum(popcounts) - popcounts).astype("<u4").tobytes(),
            ]
            values = np.compress(has_more, values) >> width
    return b"".join(header + body)


class DirectCode:
    """Random-access reader for a DAC stored at ``offset``, read via ``read(size, offset)``."""

    def __init__(self, read: Callable[[int, int], bytes], offset: int = 0):
        self._read = read
        (n_levels,) = struct.unpack("<I", read(4, offset))
        header = read(8 * n_levels, offset + 4)
        self._levels = []
        offset += 4 + len(header)
        for width, size in struct.iter_unpack("<II", header):
            n_counters = -(-size // BITS_PER_COUNTER)
            bitmap_offset = offset + -(-size // 8) * width
            directory_offset = bitmap_offset + n_counters * BITS_PER_COUNTER // 8
            self._levels.append(
                _Level(width, size, offset, bitmap_offset, directory_offset)
            )
            offset = directory_offset + 4 * n_counters

    def __len__(self) -> int:
        return self._levels[0].size

    def values(self, start: int, stop: int, depth: int = 0) -> np.ndarray:
        """Decode only the values in the index range ``[start, stop)``."""
        level = self._levels[depth]
        values = self._chunks(level, start, stop)
        if depth + 1 < len(self._levels) and start < stop:
            counter_index, bit_offset = divmod(start, BITS_PER_COUNTER)
            n_bits = bit_offset + stop - start
            bitmap = self._read(
                -(-n_bits // 8), level.bitmap_at + (start - bit_offset) // 8
            )
            bits = np.unpackbits(
                np.frombuffer(bitmap, np.uint8), count=n_bits, bitorder="little"
            )
            if len(continued := np.flatnonzero(bits[bit_offset:].view(bool))):
                (rank,) = struct.unpack(
                    "<I", self._read(4, level.directory_at + 4 * counter_index)
                )
                rank += int(np.count_nonzero(bits[:bit_offset]))
                values[continued] |= (
                    self.values(rank, rank + len(continued), depth + 1) << level.width
                )
        return values

    def _chunks(self, level: _Level, start: int, stop: int) -> np.ndarray:
        width = level.width
        first_byte, bit_offset = divmod(start * width, 8)
        data = self._read(
            -(-stop * width // 8) - first_byte, level.chunks_at + first_byte
        )
        data += bytes(4)
        chunks = np.empty(stop - start, np.uint32)
        # Every eighth chunk has the same bit alignment, at a stride of ``width`` bytes.
        for phase in range(min(8, len(chunks))):
            byte, bit = divmod(bit_offset + phase * width, 8)
            words = np.ndarray(len(chunks[phase::8]), "<u4", data, byte, (width,))
            chunks[phase::8] = words >> bit
        return chunks & ((1 << width) - 1)


def _pack_bits(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack chunks, least significant bit first, using ``width`` bytes per eight chunks."""
    phases = _pad_to_multiple(chunks, 8).reshape(-1, 8).T
    packed = np.zeros((width, phases.shape[1]), np.uint8)
    for phase, phase_chunks in enumerate(phases):
        byte, bit = divmod(phase * width, 8)
        shifted = phase_chunks << bit
        for i in range(-(-(bit + width) // 8)):
            packed[byte + i] |= (shifted >> 8 * i).astype(np.uint8)
    return packed.T.tobytes()


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))
