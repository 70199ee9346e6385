"""Corpus table definitions and tokenizer file locations."""

import os
from pathlib import Path

from jobloom.sources.schemas import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    ("doc_id",),
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int", ("doc_id",))
BENCHMARK = Table("benchmark", "item_id bigint, text string", ("item_id",))
PAGES = Table("pages", "page_id bigint, url string, html string", ("page_id",))
CONVERSATIONS = Table(
    "conversations",
    "conv_id bigint, turn bigint, role string, text string",
    ("conv_id", "turn"),
)

BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)
