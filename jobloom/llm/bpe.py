"""Linear-time byte-pair encoding (BPE) and offset-table decoding.

A token sequence is the correct BPE encoding if and only if every adjacent pair is compatible,
meaning that re-encoding the pair on its own yields the same two tokens. Instead of applying
merges, the encoder takes the longest matching token, checks it against the previous token, and
backtracks to shorter tokens on failure (van Antwerpen and Neubeck, "So many tokens, so little
time", 2024).
"""

import math
import re
import struct
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, substring
from tokenizers import pre_tokenizers

from jobloom.llm.blocks import (
    BlockFunction,
    to_binary_array,
    to_numpy_buffers,
    whole_text,
    with_computed_columns,
)
from jobloom.llm.byte_vocabulary import ID_TYPE, bytes_by_id, bytes_of, read_tokenizer
from jobloom.llm.chunks import ChunkCache

MAX_CACHED_PAIRS = 1 << 19

_NUM_BYTE_TOKENS = 256
# A word of Latin letters is a single piece, so most chunks can skip the slow pre-tokenizer.
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


def encode(
    docs: DataFrame, tokenizer_path: str | Path, round_trip: bool = False
) -> DataFrame:
    """Tokenize the ``text`` column, adding ``ids`` and ``n_tokens``.

    The ids match the tokenizers library with ``add_special_tokens=False`` and are packed as
    little-endian unsigned 32-bit integers. Special tokens in the text are encoded as their ids.
    ``round_trip`` also decodes the ids into a ``decoded`` column. Null or empty text produces no
    ids. There is no limit on text or word length. Does not shuffle.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    sc = docs.sparkSession.sparkContext
    tables_bc = sc.broadcast(vars(MergeTables(tokenizer)))
    token_bytes_bc = sc.broadcast(bytes_by_id(tokenizer))

    def init_encoder() -> BlockFunction:
        encoder = ChunkCache(BacktrackingEncoder(**tables_bc.value).encode_chunks)
        decoder = OffsetDecoder(token_bytes_bc.value)

        def encode_block(texts: pa.Array) -> list:
            ids = encoder(texts)
            results = [ids, np.diff(to_numpy_buffers(ids)[1]) // 4]
            return [*results, decoder(ids)] if round_trip else results

        return encode_block

    schema = "ids binary, n_tokens bigint" + (", decoded string" if round_trip else "")
    return with_computed_columns(docs, whole_text("text"), schema, init_encoder)


def decode(df: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Decode the packed ``ids`` into a ``decoded`` column, keeping special tokens.

    Null ids decode to an empty string. Unknown ids and a truncated trailing id are skipped.
    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    token_bytes_bc = df.sparkSession.sparkContext.broadcast(bytes_by_id(tokenizer))

    def init_decoder() -> BlockFunction:
        decoder = OffsetDecoder(token_bytes_bc.value)
        return lambda ids: [decoder(ids)]

    ids = coalesce("ids", lit(b""))
    complete_ids = substring(ids, lit(1), F.length(ids) - F.length(ids) % 4)
    return with_computed_columns(df, complete_ids, "decoded string", init_decoder)


class OffsetDecoder:
    """Decodes ids by gathering token bytes from a contiguous buffer indexed by offsets."""

    def __init__(self, token_bytes: list[bytes]):
        self._unknown = len(token_bytes)
        self._table = pa.array([*token_bytes, b""], pa.binary())

    def __call__(self, packed_ids: pa.Array) -> list[str]:
        id_bytes, row_offsets = to_numpy_buffers(packed_ids)
        ids = np.minimum(id_bytes.view(ID_TYPE), self._unknown)
        data, offsets = to_numpy_buffers(self._table.take(ids))
        texts = to_binary_array(data, offsets[row_offsets // 4]).to_pylist()
        return [text.decode(errors="replace") for text in texts]


class MergeTables:
    """Encoder lookup tables. Tokens are indexed by rank: bytes first, then merges in order."""

    def __init__(self, tokenizer: dict):
        model = tokenizer["model"]
        ranks = {bytes([byte]): byte for byte in range(_NUM_BYTE_TOKENS)}
        self.halves: list[tuple[int, int] | None] = [None] * _NUM_BYTE_TOKENS
        self.merges: dict[tuple[int, int], int] = {}
        seen_tokens = set(ranks)
        for merge in model["merges"]:
            left, right = map(
                bytes_of, merge.split(" ") if isinstance(merge, str) else merge
            )
            if left not in seen_tokens or right not in seen_tokens:
                raise ValueError(
                    f"The merge {merge} comes before one that it builds on."
                )
            seen_tokens.add(left + right)
            pair = ranks.get(left), ranks.get(right)
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if None not in pair and _is_compatible_pair(
                *pair, self.halves, self.merges
            ):
                ranks[left + right] = self.merges[pair] = len(self.halves)
                self.halves.append(pair)

        token_to_id = {
            bytes_of(token): token_id for token, token_id in model["vocab"].items()
        }
        self.ids = [struct.pack("<I", token_to_id[token]) for token in ranks]
        self.special_ids = {
            added["content"]: struct.pack("<I", added["id"])
            for added in tokenizer["added_tokens"]
        }
        self.lengths = [len(token) for token in ranks]
        self.shorter = [_longest_prefix(token, ranks) for token in ranks]
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()


class BacktrackingEncoder:
    """BPE encoder built from the fields of ``MergeTables``. Caches pair compatibility lazily."""

    def __init__(self, halves, merges, ids, special_ids, lengths, shorter, automaton):
        self._ids, self._special_ids = ids, special_ids
        self._lengths = lengths
        self._shorter = shorter
        self._automaton = automaton
        self._pairs = _PairCompatibilityCache(halves, merges)
        special_tokens = sorted(special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)

    def encode_chunks(self, chunks: list[str]) -> Iterator[tuple[str, bytes]]:
        for chunk in chunks:
            if _LATIN_WORD.fullmatch(chunk) and not self._special.search(chunk):
                yield chunk, self._encode_piece(chunk.encode())
            else:
                yield chunk, b"".join(self._encode_parts(chunk))

    def _encode_parts(self, text: str) -> Iterator[bytes]:
        for part in self._special.split(text):
            if part in self._special_ids:
                yield self._special_ids[part]
            else:
                for piece, _ in self._splitter.pre_tokenize_str(part):
                    yield self._encode_piece(bytes_of(piece))

    def _encode_piece(self, piece: bytes) -> bytes:
        lengths = self._lengths
        prefix_tokens = self._shorter
        compatible = self._pairs
        size = len(piece)
        # Longest token starting at each position. Set to None once backtracking rules it out.
        longest = [0] * (size + 1)
        for last_index, token in self._automaton.iter(piece.decode("latin-1")):
            longest[last_index + 1 - lengths[token]] = token

        tokens, position, token = [], 0, longest[0]
        while position < size:
            end = position + lengths[token]
            if longest[end] is not None and (
                not tokens or compatible[tokens[-1] << 32 | token]
            ):
                tokens.append(token)
                position, token = end, longest[end]
            elif token >= _NUM_BYTE_TOKENS:
                token = prefix_tokens[token]
            else:
                longest[position] = None
                token = tokens.pop()
                position -= lengths[token]
        return b"".join([self._ids[token] for token in tokens])


class _PairCompatibilityCache(dict):
    """Memoizes token pair compatibility, keyed by ``left << 32 | right``."""

    def __init__(self, halves: list, merges: dict):
        self._halves, self._merges = halves, merges

    def __missing__(self, key: int) -> bool:
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        self[key] = result = _is_compatible_pair(
            *divmod(key, 1 << 32), self._halves, self._merges
        )
        return result


def _is_compatible_pair(left: int, right: int, halves: list, merges: dict) -> bool:
    """Check that no merge across the token boundary takes priority over the tokens' own merges.

    Works by undoing the merges of both tokens in descending rank order.
    """
    rank_limit = math.inf
    while merges.get((left, right), math.inf) >= rank_limit:
        if left < _NUM_BYTE_TOKENS and right < _NUM_BYTE_TOKENS:
            return True
        if left > right:
            rank_limit, left = left, halves[left][1]
        else:
            # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
            rank_limit, right = right + 1, halves[right][0]
    return False


def _longest_prefix(token: bytes, ranks: dict[bytes, int]) -> int | None:
    prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
    return next((ranks[prefix] for prefix in prefixes if prefix in ranks), None)
