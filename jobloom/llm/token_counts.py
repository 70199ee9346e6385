"""Count greedy WordPiece tokens in a single pass over each word, without materializing them.

The vocabulary is stored as a trie. When the next character has no matching edge, a failure link
points to the node for the suffix that remains after popping the longest matching pieces. The
number of popped pieces is precomputed
(Song, Salcianu, Song, Dopson and Zhou, "Fast WordPiece tokenization", 2021).
"""

import json
import struct
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from jobloom.llm.blocks import (
    BlockFunction,
    to_numpy_buffers,
    lengths_to_offsets,
    whole_text,
    with_computed_columns,
)
from jobloom.llm.chunks import ChunkCache

CONTINUATION_PREFIX = "##"

_WORD_START, _INSIDE_WORD = 0, 1
# Unicode punctuation, plus every visible non-alphanumeric ASCII character.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD = rf"[^\p{{White_Space}}{_PUNCTUATION}]+|[{_PUNCTUATION}]"
_COUNTS_SCHEMA = "n_words bigint, n_tokens bigint, n_unknown bigint"


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns to ``docs``, computed from ``text``.

    Text is split on whitespace, and each punctuation mark counts as a word. Words are tokenized
    left to right by longest match, with a "##" prefix on all pieces after the first. A word that
    cannot be tokenized counts as one unknown token. Matching is case-sensitive, with no word length
    limit. Null or empty text yields zero counts. No shuffle is required.
    """
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        tuple(PieceAutomaton.of(vocabulary))
    )

    def build_counter() -> BlockFunction:
        count_pieces = PieceAutomaton(*broadcast_tables.value).count_pieces
        split_words = regex.compile(_WORD).findall

        def count_chunks(chunks: list[str]) -> Iterator[tuple[str, bytes]]:
            for chunk in chunks:
                piece_counts = [count_pieces(word) for word in split_words(chunk)]
                n_unknown = piece_counts.count(0)
                yield chunk, struct.pack(
                    "<3i", len(piece_counts), sum(piece_counts) + n_unknown, n_unknown
                )

        cached_counter = ChunkCache(count_chunks)

        def sum_counts(texts: pa.Array) -> list[np.ndarray]:
            packed, offsets = to_numpy_buffers(cached_counter(texts))
            columns = packed.view("<i4").reshape(-1, 3).T
            return [
                np.diff(lengths_to_offsets(column)[offsets // 12]) for column in columns
            ]

        return sum_counts

    return with_computed_columns(
        docs, whole_text("text"), _COUNTS_SCHEMA, build_counter
    )


def read_word_pieces(path: str | Path) -> list[str]:
    """Load a vocabulary from a WordPiece ``.json``, a SentencePiece ``.model`` or a text file.

    Text files list one piece per line. SentencePiece marks word-initial pieces rather than
    continuations and lets any character start a word, so its pieces are converted to WordPiece form.
    """
    path = Path(path)
    if path.suffix == ".json":
        return list(json.loads(path.read_text(encoding="utf-8"))["model"]["vocab"])
    if path.suffix != ".model":
        return path.read_text(encoding="utf-8").split()
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
    regular_ids = (
        i for i in range(len(model)) if not any(check(i) for check in reserved_checks)
    )
    pieces = [model.id_to_piece(i) for i in regular_ids]
    initial_pieces = {
        piece.removeprefix("▁")
        for piece in pieces
        if piece[0] == "▁" or len(piece) == 1
    }
    continuation_pieces = {
        CONTINUATION_PREFIX + piece for piece in pieces if piece[0] != "▁"
    }
    return sorted(
        {p for p in initial_pieces if p and not p.startswith(CONTINUATION_PREFIX)}
        | continuation_pieces
    )


class PieceAutomaton(NamedTuple):
    """WordPiece trie storing each node's children, failure link and failure pop count."""

    children: list[dict[str, int]]
    failure: list[int | None]
    pops: list[int]

    @classmethod
    def of(cls, vocabulary: Iterable[str]) -> Self:
        children, terminal_nodes = [{}, {}], set()
        for piece in vocabulary:
            is_continuation = (
                piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
            )
            node = _INSIDE_WORD if is_continuation else _WORD_START
            for character in (
                piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
            ):
                if character not in children[node]:
                    children[node][character] = len(children)
                    children.append({})
                node = children[node][character]
            terminal_nodes.add(node)

        failure = [None] * len(children)
        pops = [0] * len(children)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    failure[node], pops[node] = _INSIDE_WORD, 1
                    continue
                fallback, n_popped = failure[parent], pops[parent]
                while fallback is not None and character not in children[fallback]:
                    fallback, n_popped = failure[fallback], n_popped + pops[fallback]
                if fallback is not None:
                    failure[node], pops[node] = children[fallback][character], n_popped
        return cls(children, failure, pops)

    def count_pieces(self, word: str) -> int:
        """Return the number of pieces in ``word``, or 0 if it cannot be tokenized."""
        children, failure, pops = self
        node, n_pieces = _WORD_START, 0
        for character in word:
            while character not in children[node]:
                n_pieces += pops[node]
                if (node := failure[node]) is None:
                    return 0
            node = children[node][character]
        while node != _INSIDE_WORD:
            n_pieces += pops[node]
            if (node := failure[node]) is None:
                return 0
        return n_pieces
