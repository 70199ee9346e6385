"""Per-task tokenization cache that avoids re-tokenizing repeated words.

Text is split into chunks at boundaries that no supported tokenizer merges across: at the start of
a whitespace run, and between an ASCII letter and sentence punctuation. Concatenating the chunk
results is therefore equivalent to tokenizing the whole text.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from jobloom.llm.blocks import to_binary_array, to_numpy_buffers

# A task clears its cache when the estimated size exceeds this limit.
MEMORY_BYTES = 96 << 20

_BYTES_PER_ENTRY = 140
_OTHER, _SPACE, _LETTER, _MARK = range(4)
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if byte.isspace()
        else _LETTER if byte.isalpha() else _MARK if byte in b".,;:!?" else 0
    )
    for byte in (bytes([value]) for value in range(256))
)
# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_IS_MULTIBYTE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


class ChunkCache:
    """Applies ``compute`` to the chunks of each text, caching and concatenating the results.

    ``compute`` takes a list of chunks and returns (chunk, bytes) pairs.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[tuple[str, bytes]]]):
        self._compute = compute
        self._known: dict[str, bytes] = {}
        self._size = 0

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_numpy_buffers(texts)
        boundaries = chunk_offsets(data, offsets)
        chunks = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        results = self._results(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        output, out_offsets = to_numpy_buffers(
            pa.array(results, pa.binary()).take(chunks.indices)
        )
        return to_binary_array(
            output, out_offsets[np.searchsorted(boundaries, offsets)]
        )

    def _results(self, distinct: list[str]) -> list[bytes]:
        cache = self._known
        if self._size > MEMORY_BYTES:
            cache.clear()
            self._size = 0
        misses = [chunk for chunk in distinct if chunk not in cache]
        cache.update(self._compute(misses))
        self._size += len(misses) * _BYTES_PER_ENTRY + 3 * sum(map(len, misses))
        return [cache[chunk] for chunk in distinct]


def chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all chunk boundaries, including the text boundaries."""
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    prev, curr = byte_classes[:-1], byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (curr == _SPACE) & (prev != _SPACE) | (curr == _MARK) & (
        prev == _LETTER
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte] = ~_IS_MULTIBYTE_SPACE_BYTE[data[after_multibyte - 2]]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
