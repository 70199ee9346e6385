"""Regex-based extraction of links and plain text from HTML, without tracking element nesting.

The patterns behave the same in Java and Python. Possessive quantifiers prevent backtracking,
which avoids quadratic runtime and stack overflows on malformed pages.
"""

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    exists,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from jobloom.functions.text import null_to_empty

_WHITESPACE = r"[ \t\n\r\f]"
_TAG_NAME_BOUNDARY = r"(?=[ \t\n\r\f/>])"
_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^ \t\n\r\f>]*+)"""
_END_OF_TEXT = r"(?!.)"

TAG_NAME = r"[a-z][^ \t\n\r\f/>]*+"
# Matches everything between a tag's name and its closing '>'. Quoted values may contain '>'.
_ATTRIBUTES = rf"(?:[^>=]++|={_WHITESPACE}*+{_ATTRIBUTE_VALUE})*+"
# Matches a comment, script or style after its opening '<', up to the end of input if unclosed.
_HIDDEN = rf"!--.*?(?:-->|{_END_OF_TEXT})|" + "|".join(
    rf"{tag}{_TAG_NAME_BOUNDARY}{_ATTRIBUTES}>.*?(?:</{tag}{_TAG_NAME_BOUNDARY}[^>]*+>|{_END_OF_TEXT})"
    for tag in ("script", "style")
)
# Matches any markup after its opening '<'. A '<' only starts markup if a '>' appears later.
MARKUP = (
    rf"(?=[a-z/!?][^>]*+>)(?:{_HIDDEN}|[^>=]*+>|/?{TAG_NAME}{_ATTRIBUTES}>|[^>]*+>)"
)


def attribute_pattern(name: str) -> str:
    """Build a regex matching a tag's attributes up to ``name``; group 1 is its raw value."""
    target_prefix = rf"{name}{_WHITESPACE}*+={_WHITESPACE}*+"
    skip_pattern = rf"[ \t\n\r\f/]++|(?!{target_prefix})[^ \t\n\r\f/=]++|={_WHITESPACE}*+{_ATTRIBUTE_VALUE}"
    return rf"(?is)\A(?:{skip_pattern})*+{target_prefix}({_ATTRIBUTE_VALUE})"


def extract_hrefs(page: Column) -> Column:
    """Extract undecoded anchor hrefs in document order, ignoring comments, scripts and styles."""
    # Match other markup without capturing it, so its contents are never mistaken for links.
    anchor_pattern = rf"a{_TAG_NAME_BOUNDARY}({_ATTRIBUTES})>"
    markup_pattern = (
        rf"(?is)<(?:{_HIDDEN}|{anchor_pattern}|/?{TAG_NAME}{_ATTRIBUTES}|[/!?][^>]*+)"
    )
    anchors = array_remove(
        regexp_extract_all(null_to_empty(page), lit(markup_pattern), 1), ""
    )

    def extract_href(attributes: Column) -> Column:
        raw_value = regexp_extract(attributes, attribute_pattern("href"), 1)
        return regexp_replace(raw_value, r"""(?s)\A(["'])(.*)\1\z""", "$2")

    return transform(anchors, extract_href)


def strip_markup(text: Column) -> Column:
    """Replace each tag, comment, script and style with a space. An unmatched '<' is preserved."""
    plain_text_pattern = r"(?:[^<]++|<(?![a-z/!?]))*+"
    # \G anchors each match to the previous one, so the search stops at the first unclosed '<'.
    replaced = regexp_replace(text, rf"(?is)\G({plain_text_pattern})<{MARKUP}", "$1 ")
    return when(text.contains(">"), replaced).otherwise(text)


def decode_entities(text: Column) -> Column:
    """Decode HTML entities once. Only strings that may contain one are sent to the Python UDF."""

    @arrow_udf("string")
    def unescape_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [item and unescape(item) for item in texts.to_pylist()], texts.type
        )

    encoded = when(_may_contain_entity(text), make_valid_utf8(text))
    return coalesce(unescape_texts(encoded), text)


def decode_entities_in_list(texts: Column) -> Column:
    """Decode HTML entities in each element of an array, like ``decode_entities``."""

    @arrow_udf("array<string>")
    def unescape_lists(lists: pa.Array) -> pa.Array:
        decoded = [items and list(map(unescape, items)) for items in lists.to_pylist()]
        return pa.array(decoded, lists.type)

    return coalesce(
        unescape_lists(when(exists(texts, _may_contain_entity), texts)), texts
    )


def unescape(text: str) -> str:
    """Apply ``html.unescape`` without failing on numeric entities with thousands of digits."""
    try:
        return html.unescape(text)
    except ValueError:
        return html.unescape(re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _may_contain_entity(text: Column) -> Column:
    return text.contains("&") & text.rlike("&(?:#|[A-Za-z]{2})")
