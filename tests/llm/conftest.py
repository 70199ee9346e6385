"""Shared tokenizer and edge-case document fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from jobloom.llm.tables import BYTE_BPE_FILE, tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="session")
def tokenizer_path():
    return tokenizer_file(BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def library_tokenizer(tokenizer_path) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_path))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Return edge-case (id, text) rows, followed by a duplicate row and a row with a null id."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    return [*rows, rows[4], (None, "a row without an id")]


@pytest.fixture
def odd_docs(spark, odd_rows):
    return documents(spark, odd_rows)
