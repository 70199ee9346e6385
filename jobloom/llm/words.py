"""Vectorized word tokenization and 64-bit hashing for a block of texts."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from jobloom.llm.blocks import to_numpy_buffers

_SPACE = ord(" ")
# Words up to this length are hashed in vectorized 8-byte chunks; rare longer ones individually.
_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    separators = set(separators)
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


# Tables for ``bytes.translate`` that lowercase A to Z and replace word separators with spaces.
WHITESPACE_SPLIT_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


class WordSpans(NamedTuple):
    """Word positions in a shared byte buffer.

    Word i spans ``lengths[i]`` bytes of ``data`` from ``starts[i]``. Text t contains ``counts[t]``
    words.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        u64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(self.lengths.astype(np.uint64))
        pending = np.arange(len(hashes))
        for pos in range(0, _LONG_WORD_BYTES, 8):
            remaining = self.lengths[pending] - pos
            chunk = (
                u64_view[self.starts[pending] + pos]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] :][: self.lengths[word_index]]
            )
        return hashes


def find_words(texts: pa.Array, translation_table: bytes) -> WordSpans:
    """Split all texts into words using one of the translation tables above."""
    data, offsets = to_numpy_buffers(texts)
    delimited = np.insert(data, offsets[:-1], _SPACE).tobytes()
    normalized = np.frombuffer(
        delimited.translate(translation_table) + b" " * 8, np.uint8
    )
    in_word = normalized != _SPACE
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return WordSpans(normalized, starts, ends - starts, counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function for 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
