"""Read byte-level BPE tokenizer files in the Hugging Face tokenizers JSON format."""

import json
import re
from pathlib import Path

# Ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

# Printable bytes map to their Latin-1 character. The rest map to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_TO_LATIN_1 = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE), 0x100)
)


def read_tokenizer(path: str | Path) -> dict:
    """Load a tokenizer config with truncation and padding disabled.

    Raises ``ValueError`` if it is not a plain byte-level BPE tokenizer.
    """
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported))
        and not tokenizer["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(map(_is_chunk_local, tokenizer["added_tokens"]))
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return tokenizer | {"truncation": None, "padding": None}


def bytes_of(token: str) -> bytes:
    """Convert a vocabulary token to its raw bytes."""
    return token.translate(_TO_LATIN_1).encode("latin-1")


def bytes_by_id(tokenizer: dict) -> list[bytes]:
    """Return the bytes of every token, indexed by id. Unused ids map to empty bytes."""
    vocab = {
        token_id: bytes_of(token)
        for token, token_id in tokenizer["model"]["vocab"].items()
    }
    vocab |= {
        added["id"]: added["content"].encode() for added in tokenizer["added_tokens"]
    }
    return [vocab.get(token_id, b"") for token_id in range(max(vocab) + 1)]


def _is_chunk_local(added: dict) -> bool:
    """Check that a special token cannot span chunks and matches regardless of surrounding text."""
    is_context_sensitive = added["lstrip"] or added["rstrip"] or added["single_word"]
    return not is_context_sensitive and not re.search(r"[\s.,;:!?]", added["content"])
