"""Match a page's start and end tags, the only HTML parsing step that requires a stack.

The outline only records element boundaries. The expressions in ``page_fields`` determine which
elements contain the title, company and location.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from jobloom.functions.markup import MARKUP, TAG_NAME, attribute_pattern, unescape

# HTML elements that have no content and no end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Scripts and styles are matched as a single token, including their content and end tag.
_CHILDLESS_ELEMENTS = VOID_ELEMENTS | {"script", "style"}

# Bytes of HTML to parse at a time. As Python objects, outlines use far more memory than the HTML.
BYTES_PER_SLICE = 256 << 10

_MARKUP = re.compile(f"(?ais)<({MARKUP})")
_TAG = re.compile(f"(?ais)(/?)({TAG_NAME})(.*)>")
_CLASS = re.compile(attribute_pattern("class"), re.ASCII)

_TEXTS = pa.list_(pa.string())
_POSITIONS = pa.list_(pa.int32())
_OUTLINE_TYPE = pa.struct(
    {
        "text": pa.string(),
        "pieces": _TEXTS,
        "holders": _POSITIONS,
        "tags": _TEXTS,
        "classes": _TEXTS,
        "starts": _POSITIONS,
        "stops": _POSITIONS,
        "next_siblings": _POSITIONS,
    }
)


def parse_outline(page: Column, until: str | None = None) -> Column:
    """Parse a page into an outline struct, or null for a null page. All indices are zero-based.

    - ``text``: all decoded text nodes, concatenated without trimming
    - ``pieces``: the trimmed, non-empty text nodes
    - ``holders``: the index of each text node's parent element
    - ``tags``, ``classes``, ``next_siblings``: one entry per element, in document order
    - ``starts``, ``stops``: the range of ``pieces`` contained in each element

    If only the first element with a given tag is needed, pass the tag as ``until`` to skip
    decoding and tag matching after that element. In that case ``text`` is null.
    """

    @arrow_udf(from_arrow_type(_OUTLINE_TYPE))
    def outline_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in _slice_batches(batches):
            # Cache per slice, since its pages share most of their tags and boilerplate.
            read_tag, decode = cache(_parse_tag), cache(unescape)
            htmls = pages.to_pylist()
            outlines = [
                None if h is None else _outline(h, until, read_tag, decode)
                for h in htmls
            ]
            yield pa.array(outlines, _OUTLINE_TYPE)

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each filter on its result.
    return outline_pages.asNondeterministic()(make_valid_utf8(page))


def _slice_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Split batches in order, ending each slice with the page that reaches ``BYTES_PER_SLICE``."""
    for pages in batches:
        start, slice_bytes = 0, 0
        for stop, size in enumerate(
            pc.binary_length(pages).fill_null(0).to_pylist(), start=1
        ):
            slice_bytes += size
            if slice_bytes >= BYTES_PER_SLICE or stop == len(pages):
                yield pages[start:stop]
                start, slice_bytes = stop, 0


def _parse_tag(markup: str) -> tuple[str | None, bool, str | None]:
    """Parse a tag into ``(name, is_end_tag, css_class)``. The name is None for non-tag markup."""
    tag_match = _TAG.match(markup)
    if not tag_match:
        return None, False, None
    class_match = _CLASS.match(tag_match[3])
    return (
        tag_match[2].lower(),
        bool(tag_match[1]),
        class_match and unescape(class_match[1]),
    )


def _outline(
    html: str, until: str | None, read_tag: Callable, decode: Callable
) -> tuple:
    head, bracket, tail = html.rpartition(">")
    parts = _MARKUP.split(head + bracket + tail.replace("<", "&lt;")) + [""]
    texts = (decode(text) if "&" in text else text for text in parts[::2])
    full_text = None if until else "".join(texts := list(texts))

    text_nodes = []
    parents = []
    tags = []
    classes = []
    starts = []
    stops = []
    next_siblings = []
    stack = [None]
    open_counts = defaultdict(int)
    last_closed = None
    for text_node, (tag, is_end, css_class) in zip(
        map(str.strip, texts), map(read_tag, parts[1::2])
    ):
        if text_node:
            text_nodes.append(text_node)
            parents.append(stack[-1])
        if is_end:
            # An end tag closes the innermost open element with that name and all its descendants.
            initial_open_count = open_counts.get(tag, 0)
            while 0 < initial_open_count == open_counts[tag]:
                last_closed = stack.pop()
                stops[last_closed] = len(text_nodes)
                open_counts[tags[last_closed]] -= 1
            if open_counts.get(until) == 0:
                break
        elif tag:
            if last_closed is not None:
                next_siblings[last_closed] = len(tags)
            last_closed = len(tags) if tag in _CHILDLESS_ELEMENTS else None
            if last_closed is None:
                stack.append(len(tags))
                open_counts[tag] += 1
            tags.append(tag)
            classes.append(css_class)
            starts.append(len(text_nodes))
            stops.append(len(text_nodes))
            next_siblings.append(None)
    for position in stack[1:]:
        stops[position] = len(text_nodes)
    return full_text, text_nodes, parents, tags, classes, starts, stops, next_siblings
