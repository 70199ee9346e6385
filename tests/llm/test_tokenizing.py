"""Tests that token ids, decoded text and token counts match the tokenizers library."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from jobloom.llm import bpe, chunks
from jobloom.llm.byte_vocabulary import read_tokenizer
from jobloom.llm.jobs import bpe_round_trip, word_piece_counts
from jobloom.llm.tables import WORD_PIECE_FILE, tokenizer_file
from jobloom.llm.token_counts import PieceAutomaton, count_tokens, read_word_pieces
from tests.llm.support import (
    documents,
    frame,
    sort_rows,
    get_physical_plan,
    read_table_rows,
    collect_tuples,
)

FRAGMENTS = [*" \n\t'.,!0aAeistß=-  \u0085日😀", "  ", "'ll", "the", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)


def encode_to_bytes(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def make_word_piece_tokenizer(vocabulary: list[str]) -> Tokenizer:
    ids = {piece: token_id for token_id, piece in enumerate(["[UNK]", *vocabulary])}
    tokenizer = Tokenizer(models.WordPiece(ids, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


def reference_token_counts(
    tokenizer: Tokenizer, text: str | None
) -> tuple[int, int, int]:
    encoding = tokenizer.encode(text or "")
    return len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0)


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return bpe.BacktrackingEncoder(
        **vars(bpe.MergeTables(read_tokenizer(tokenizer_path)))
    )


@pytest.fixture(scope="module")
def word_pieces() -> list[str]:
    return read_word_pieces(tokenizer_file(WORD_PIECE_FILE))


@HYPOTHESIS_SETTINGS
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_token_ids_match_library_for_arbitrary_text(encoder, library_tokenizer, texts):
    ids = chunks.ChunkCache(encoder.encode_chunks)(pa.array(texts))
    assert ids.to_pylist() == [
        encode_to_bytes(library_tokenizer, text) for text in texts
    ]


def test_encoding_concatenated_tokens_matches_library(
    encoder, library_tokenizer, monkeypatch
):
    monkeypatch.setattr(chunks, "MEMORY_BYTES", 10_000)
    rng = random.Random(1)
    encode_cached = chunks.ChunkCache(encoder.encode_chunks)
    for _ in range(20):
        text = library_tokenizer.decode(rng.sample(range(50_256), 2000)).replace(
            " ", ""
        )
        assert encode_cached(pa.array([text]))[0].as_py() == encode_to_bytes(
            library_tokenizer, text
        )


def test_edge_case_documents_round_trip(
    odd_docs, odd_rows, tokenizer_path, library_tokenizer
):
    result = bpe.decode(bpe.encode(odd_docs, tokenizer_path), tokenizer_path)
    assert set(result.columns) == {*odd_docs.columns, "decoded"}
    expected = [
        (i, encode_to_bytes(library_tokenizer, text), text or "")
        for i, text in odd_rows
    ]
    assert collect_tuples(result, "doc_id", "n_tokens", "ids", "decoded") == sort_rows(
        (i, len(ids) // 4, ids, text) for i, ids, text in expected
    )


def test_decoding_edge_case_ids_matches_library(
    spark, tokenizer_path, library_tokenizer
):
    id_lists = [
        [],
        [50_256, 64],
        [172, 253],
        [64, 60_000, 2**32 - 1, 65],
        list(range(256)),
    ]
    rows = [
        (n, np.array(ids, "<u4").tobytes() + b"\0" * (n % 4))
        for n, ids in enumerate(id_lists)
    ]
    decoded = bpe.decode(
        frame(spark, [*rows, (9, None)], "n int, ids binary"), tokenizer_path
    )
    expected = [
        library_tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert collect_tuples(decoded, "n", "decoded") == [*enumerate(expected), (9, "")]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_tokenizer(tokenizer_file("word_bpe_49k.json"))


def test_round_trip_job_matches_library(spark, sample_dir, library_tokenizer):
    def make_expected_row(doc_id: int, text: str | None) -> tuple:
        ids = encode_to_bytes(library_tokenizer, text)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, (text or "").encode())
        )
        return doc_id, len(ids) // 4, *digests

    result = bpe_round_trip(spark, sample_dir)
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)
    texts = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_tuples(result) == sort_rows(
        make_expected_row(*document) for document in texts
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.from_regex("(##)?[abc]{1,4}", fullmatch=True), max_size=25, unique=True
    ),
    st.lists(st.text("abc", min_size=1, max_size=9), max_size=20),
)
def test_automaton_counts_match_greedy_word_piece_for_any_vocabulary(vocabulary, words):
    automaton = PieceAutomaton.of(vocabulary)
    tokenizer = make_word_piece_tokenizer(vocabulary)
    for word in words:
        _, n_tokens, n_unknown = reference_token_counts(tokenizer, word)
        assert automaton.count_pieces(word) == n_tokens - n_unknown


def test_edge_case_token_counts_match_library(spark, odd_rows, word_pieces):
    # The library takes cubic time on very long words, so those are tested separately.
    rows = [row for row in odd_rows if not (row[1] or "").startswith(("zz", "abab"))]
    counts_df = count_tokens(documents(spark, rows), word_pieces)
    tokenizer = make_word_piece_tokenizer(word_pieces)
    assert collect_tuples(
        counts_df, "doc_id", "n_words", "n_tokens", "n_unknown"
    ) == sort_rows(
        (doc_id, *reference_token_counts(tokenizer, text)) for doc_id, text in rows
    )


def test_counts_very_long_words_without_truncation(spark):
    rows = [(1, "a" * 300_003), (2, "a" * 300_000 + "b")]
    counts_df = count_tokens(documents(spark, rows), ["a", "##a", "##aaa", "##aaaaac"])
    assert collect_tuples(counts_df, "doc_id", "n_tokens", "n_unknown") == [
        (1, 100_003, 0),
        (2, 1, 1),
    ]


def test_count_job_matches_library(spark, sample_dir, word_pieces):
    tokenizer = make_word_piece_tokenizer(word_pieces)
    texts = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_tuples(
        word_piece_counts(spark, sample_dir).drop("lang", "source")
    ) == sort_rows(
        (doc_id, *reference_token_counts(tokenizer, text)) for doc_id, text in texts
    )


def test_empty_input(spark, tokenizer_path):
    empty_df = documents(spark, [])
    assert (
        bpe.decode(bpe.encode(empty_df, tokenizer_path), tokenizer_path).collect() == []
    )
    assert count_tokens(empty_df, ["a"]).collect() == []
