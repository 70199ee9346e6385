"""Unicode-aware alternatives to Spark's ASCII-based string functions."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    initcap,
    left,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    sha2,
    split,
    substr,
    transform,
    trim,
    unhex,
    when,
)

from jobloom.functions.basic import is_true

# All Unicode whitespace recognised by ``str.strip``, up to the ideographic space (U+3000).
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
# Regex equivalents: SPACES goes inside a character class, and SPACE is a complete class.
# Avoid ranges: Java uses a lookup table for single characters but tests ranges one by one.
SPACES = r" \t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"
SPACE = f"[{SPACES}]"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. ``F.trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def null_if_in(text: Column, *null_values: str) -> Column:
    """Return null if the text is in ``null_values``, otherwise the text."""
    return when(~text.isin(*null_values), text)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space and trim the result."""
    # The pattern skips single ASCII spaces, by far the most common case, to save replacements.
    return trim(regexp_replace(text, f"{SPACE}(?:{SPACE}++|(?<! ))", " "))


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest, a grouping key that avoids shuffling the full text."""
    return unhex(sha2(text, 256))


def title_case(text: Column) -> Column:
    """Capitalise each run of letters. ``F.initcap`` alone misses letters after a hyphen."""
    segments = split(text, r"(?<=\P{L})(?=\p{L})")
    capitalised = transform(
        segments,
        lambda seg: concat(initcap(left(seg, lit(1))), lower(substr(seg, lit(2)))),
    )
    return array_join(capitalised, "")


def alternation_pattern(literals: Iterable[str]) -> str:
    """Build a regex that tries each literal in order. It never matches if there are none."""
    return f"(?:{'|'.join(map(re.escape, literals)) or '(?!)'})"


def contains_term(lower_text: Column, term: Column) -> Column:
    """Check if lowercase text contains ``term`` (any case) with no adjacent letter or digit."""
    # A lowercased term cannot contain \E, so it cannot break out of the \Q...\E quoting.
    term = lower(term)
    pattern = concat(lit(r"(?<![\p{L}\p{N}])\Q"), term, lit(r"\E(?![\p{L}\p{N}])"))
    return is_true(lower_text.contains(term) & regexp_like(lower_text, pattern))
