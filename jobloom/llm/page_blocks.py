"""Split an HTML page into the leaf blocks of its DOM tree and extract features for each block."""

import re
from bisect import bisect
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from jobloom.functions.markup import unescape

# HTML tags, grouped by their effect on block boundaries. Any other tag is a container.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_BREAK_TAGS = frozenset("body br head hr html".split())
_PARAGRAPH_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
_SKIPPED_TAGS_PATTERN = "iframe|noscript|script|style|svg|template|textarea|title"
# Maps a start tag to the open elements that it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "option": {"option"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Categories of common words in class, id and role attributes. Their weights are learned.
_HINTS = {
    "content": r"article\w*|body|content\w*|entry|main\w*|post|prose|story|text",
    "menu": r"\w*menu\w*|\w*nav\w*|\w*crumbs?|links|pager|pagination|tabs|tags|toolbar",
    "frame": r"bottom|contentinfo|copyright|foot|footer|ftr?|hdr?|head|header|legal|masthead|top",
    "side": r"aside|complementary|more|popular|rail|recommend\w*|related|side\w*|trending|widgets?",
    "notice": r"alert|consent|cookies?|dialog|gdpr|modal|notice|notification|overlay|popup",
    "advert": r"ads?|adv|advert\w*|adsense|adslot|banner|promo\w*|sponsor\w*",
    "form": r"form|login|newsletter|search|share|sharing|signup|social|subscribe",
    "comment": r"cmts?|comment(?!ary)\w*|discussion|disqus|replies|reply|respon(d|ses?)|thread",
}
_HINT = re.compile(
    "|".join(
        f"(?P<{category}>{pattern})" for category, pattern in reversed(_HINTS.items())
    )
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|({_SKIPPED_TAGS_PATTERN})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    rf"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_HINT_ATTRIBUTE = re.compile(
    r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*|'[^']*|\S*)""", re.I
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none", re.I)
_CONTENT_FEATURES = frozenset(["in=article", "in=main", "hint=content"])
_WORD_COUNT_BINS = (2, 4, 8, 16, 32)
_RATIO_BINS = (0.05, 0.2, 0.5, 0.8)

# Edge types between consecutive blocks: same container, parent/child/sibling container, or other.
NUM_EDGE_TYPES = 3


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    features: frozenset[str]
    # Slice bounds of all descendant blocks. ``end`` is None if the element is never closed.
    first: int = 0
    end: int | None = None
    plain_chars: int = 0
    has_heading: bool = False


class _Leaf(NamedTuple):
    """A block's text, its enclosing element, and the number of characters inside links."""

    text: str
    element: _Element
    linked: int


@dataclass
class Block:
    """A text segment without block-level markup, with entities decoded and whitespace collapsed."""

    text: str
    features: list[str]
    edge: int


def extract_blocks(page: str) -> list[Block]:
    """Return the page's blocks in order, handling unclosed and stray tags much as browsers do."""
    leaves = _parse_leaves(page)
    # A paragraph belongs to its parent. Text placed directly in a container may do so too.
    containers = [element.parent or element for _, element, _ in leaves]
    for (text, element, link_chars), container in zip(leaves, containers, strict=True):
        container.plain_chars += max(len(text) - link_chars, 0)
        container.has_heading |= element.tag == "h1"
    total_plain_chars = sum(container.plain_chars for container in set(containers)) or 1
    largest_container = max(
        containers, key=lambda container: container.plain_chars, default=None
    )
    has_content_markup = any(
        element.features & _CONTENT_FEATURES for _, element, _ in leaves
    )

    blocks = []
    prev_container = None
    region_features = _region_features(leaves)
    h1_position = (
        "before_h1"
        if any(container.has_heading for container in containers)
        else "no_h1"
    )
    for (text, element, link_chars), container, region in zip(
        leaves, containers, region_features, strict=True
    ):
        h1_position = "from_h1" if element.tag == "h1" else h1_position
        outer_container = container.parent or container
        features = [
            "bias",
            h1_position,
            f"tag={element.tag}",
            f"parent={container.tag}",
            f"words={bisect(_WORD_COUNT_BINS, text.count(' ') + 1)}",
            f"linked={bisect(_RATIO_BINS, link_chars / len(text))}",
            f"share={bisect(_RATIO_BINS, container.plain_chars / total_plain_chars)}",
            f"fullest={container is largest_container or outer_container is largest_container and 'outer'}",
            f"beside_h1={container.has_heading or outer_container.has_heading and 'outer'}",
            f"sentence={text[-1] in '.!?'}",
            f"copyright={'©' in text}",
            f"content={has_content_markup and ('in' if element.features & _CONTENT_FEATURES else 'out')}",
            *region,
            *element.features,
        ]
        is_near = prev_container and {container, outer_container} & {
            prev_container,
            prev_container.parent,
        }
        blocks.append(
            Block(
                text,
                features,
                0 if container is prev_container else 1 if is_near else 2,
            )
        )
        prev_container = container
    return blocks


def _region_features(leaves: list[_Leaf]) -> list[list[str]]:
    """Compute features of each block's region, its nearest ancestor with multiple blocks.

    These structural features distinguish articles from comments and teasers when tag and attribute
    names are uninformative. The page title is assumed to be the last ``h1`` with non-link text.
    """
    char_offsets = [0, *accumulate(len(leaf.text) for leaf in leaves)]
    plain_offsets = [
        0,
        *accumulate(max(len(leaf.text) - leaf.linked, 0) for leaf in leaves),
    ]

    def find_region(element: _Element) -> tuple[range, int]:
        """Return the region's block range and the block's nesting depth within the region."""
        depth = 0
        while (
            len(span := range(len(leaves))[element.first : element.end]) < 2
            and element.parent
        ):
            element, depth = element.parent, depth + 1
        return span, depth

    regions = [find_region(leaf.element) for leaf in leaves]
    plain_chars_by_region, title_span = Counter(), None
    for index, (span, _) in enumerate(regions):
        plain_chars = plain_offsets[index + 1] - plain_offsets[index]
        plain_chars_by_region[span] += plain_chars
        if plain_chars and leaves[index].element.tag == "h1":
            title_span = range(index, span.stop)

    def build_features(index: int, span: range, depth: int) -> list[str]:
        first, last = leaves[span[0]], leaves[span[-1]]
        first_tag = "page" if len(span) == len(leaves) else first.element.tag
        title_position = title_span and (
            "before" if index < title_span.start else index in title_span
        )
        nesting = f"{min(depth, 3)},{leaves[index].element.tag in _PARAGRAPH_TAGS}"
        plain_ratio = (plain_offsets[span.stop] - plain_offsets[span.start]) / (
            char_offsets[span.stop] - char_offsets[span.start]
        )
        return [
            f"opener={first_tag}",
            f"closer={last.element.tag},{2 * last.linked > len(last.text)}",
            f"titled={title_position}",
            f"wrapped={nesting}",
            f"titled,opener={title_position},{first_tag}",
            f"titled,wrapped={title_position},{nesting}",
            f"opener,wrapped={first_tag},{nesting}",
            f"region_blocks={bisect(_WORD_COUNT_BINS, len(span) - 1)}",
            f"region_linked={bisect(_RATIO_BINS, 1 - plain_ratio)}",
            f"region_share={bisect(_RATIO_BINS, plain_chars_by_region[span] / (plain_offsets[-1] or 1))}",
        ]

    return [build_features(index, *region) for index, region in enumerate(regions)]


def _parse_leaves(page: str) -> list[_Leaf]:
    current = _Element("body", None, frozenset())
    open_tags = Counter()
    leading_text, *parts = _MARKUP.split(page)
    leaves = []
    fragments = [unescape(leading_text)]
    link_chars = 0
    in_link = False
    tokens = [*zip(parts[1::5], parts[2::5], parts[3::5], parts[4::5], strict=True)]
    for closing, tag, attributes, text in [*tokens, ("/", "body", "", "")]:
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif tag and tag not in _INLINE_TAGS and tag not in _VOID_TAGS:
            if words := "".join(fragments).split():
                leaves.append(_Leaf(" ".join(words), current, link_chars))
            fragments, link_chars = [], 0
            if closing and open_tags[tag]:
                closed_tag = None
                while closed_tag != tag:
                    current.end = len(leaves)
                    closed_tag, current = current.tag, current.parent
                    open_tags[closed_tag] -= 1
            elif not closing and tag not in _BREAK_TAGS:
                while (
                    current.tag in _PARAGRAPH_TAGS
                    or current.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
                ):
                    open_tags[current.tag] -= 1
                    current.end = len(leaves)
                    current = current.parent
                features = _inherited_features(current.features, tag, attributes)
                current = _Element(tag, current, features, len(leaves))
                open_tags[tag] += 1
        if text:
            fragments.append(unescape(text))
            link_chars += len(fragments[-1].strip()) if in_link else 0
    return leaves


def _inherited_features(
    parent_features: frozenset[str], tag: str, attributes: str
) -> frozenset[str]:
    """Return the features an element's children inherit: its parent's features plus its own.

    Only hints from the nearest element that has any are marked ``near``. This distinguishes an
    article wrapper whose name mentions the sidebar from the sidebar itself.
    """
    own_features = [f"in={tag}" if tag.isalnum() else "in=custom"]
    if "in=article" in parent_features or "in=main" in parent_features:
        own_features.append(f"content_{own_features[0]}")
    attribute_values = (
        " ".join(_HINT_ATTRIBUTE.findall(attributes)) if attributes else ""
    )
    words = _NAME_WORD.findall(
        f"{attribute_values} {tag}" if tag not in _PARAGRAPH_TAGS else attribute_values
    )
    if categories := {
        hint.lastgroup for word in words if (hint := _HINT.fullmatch(word.lower()))
    }:
        parent_features = frozenset(
            name for name in parent_features if not name.startswith("near=")
        )
        own_features += [f"hint={category}" for category in categories]
        own_features += [
            f"near={category}" for category in categories - {"content"} or categories
        ]
    if attributes and _HIDDEN.search(attributes):
        own_features.append("hidden")
    return parent_features.union(own_features)
