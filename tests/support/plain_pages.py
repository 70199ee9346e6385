"""Reference page parser that builds a DOM tree per page with the standard library's HTML parser."""

import re
import string
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby, takewhile

from jobloom.functions import page_fields
from jobloom.functions.outline import VOID_ELEMENTS
from jobloom.vocabulary import ADVERT_PATHS, BAD_TITLE_WORDS, SITE
from tests.support.tables import md5


@dataclass(eq=False)
class Node:
    tag: str | None
    attributes: dict = field(default_factory=dict)
    parent: "Node | None" = None
    children: list = field(default_factory=list)

    def walk(self):
        """Yield each descendant text node and element with its parent, in document order."""
        for child in self.children:
            yield child, self
            if isinstance(child, Node):
                yield from child.walk()

    def find(self, *tags: str) -> list["Node"]:
        return [
            item
            for item, _ in self.walk()
            if isinstance(item, Node) and item.tag in tags
        ]

    def pieces(self) -> list[str]:
        return [item for item, _ in self.walk() if isinstance(item, str)]

    def text(self, separator: str = "") -> str:
        return separator.join(filter(None, map(str.strip, self.pieces())))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node(None)
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(attrs), self.current)
        self.current.children.append(node)
        self.current, self.in_text = (
            self.current if tag in VOID_ELEMENTS else node
        ), False

    def handle_endtag(self, tag):
        node = self.current
        while node and node.tag != tag:
            node = node.parent
        self.current, self.in_text = node.parent if node else self.current, False

    def handle_data(self, data):
        self.current.children.append(
            self.current.children.pop() + data if self.in_text else data
        )
        self.in_text = True

    def handle_comment(self, data):
        self.in_text = False

    handle_startendtag = handle_starttag
    handle_decl = handle_pi = handle_comment


def parse(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    for hidden_node in builder.root.find("script", "style"):
        hidden_node.children.clear()
    return builder.root


def extract_advert_links(html: str | None) -> list[str]:
    hrefs = (anchor.attributes.get("href") or "" for anchor in parse(html).find("a"))
    return [SITE + href for href in hrefs if href.startswith(ADVERT_PATHS)]


def clean(text: str | None) -> str:
    markup, bracket, trailing_text = (text or "").rpartition(">")
    return " ".join(
        parse(markup + bracket + trailing_text.replace("<", "&lt;")).text(" ").split()
    )


def parse_page(html: str | None, scan_order: list[str]) -> dict:
    """Extract all page fields except the city, which the ``normalize_places`` SQL resolves."""
    root = parse(html)
    blocks = [block.text() for block in root.find("p", "div", "span")]
    title = next((h1.text() for h1 in root.find("h1")), "Unknown")
    class_by_div = {div: div.attributes.get("class") or "" for div in root.find("div")}
    content_divs = [
        div for div, css_class in class_by_div.items() if "content" in css_class.lower()
    ]
    container = [*root.find("main"), *root.find("article"), *content_divs, root][0]
    trade_name = _find_labelled_value(root, "toiminimi", "h2", "h3", "h4", "label")
    place_text = (_find_labelled_value(root, "sijainti", "h2", "h3", "h4") or "")[
        :200
    ] or None
    scanned_place = next(
        (place for text in blocks for place in scan_order if place in text), None
    )
    company_candidates = _find_company_name_candidates(
        "".join(root.pieces()), trade_name, blocks, scan_order
    )
    return {
        "title": title,
        "valid": len(title) >= 3
        and not any(word in title.lower() for word in BAD_TITLE_WORDS),
        "container": container.tag or "page",
        "body_text": container.text(" "),
        "content_hash": md5(container.text(" ")),
        "trade_name": trade_name,
        "place_text": place_text,
        "raw_place": place_text or scanned_place,
        "source": "label" if place_text else "scan" if scanned_place else "none",
        "company": next(filter(None, company_candidates), "Unknown").strip(),
        "registry_id": next(_find_business_ids(root), ""),
    }


def _find_labelled_value(root: Node, label: str, *heading_tags: str) -> str | None:
    label_seen = False
    for node in root.find("div", "p", "span", *heading_tags):
        if node.tag in heading_tags:
            label_seen |= label in node.text().lower()
        elif label_seen and node.text() not in ("", "Unknown"):
            return node.text()
        else:
            label_seen = False
    return None


def _is_company_name_char(char: str) -> bool:
    return char.isspace() or char in string.ascii_letters + string.digits + "ÄÖÅäöå-&."


def _find_company_name_candidates(
    text: str, trade_name: str | None, blocks: list[str], places: list[str]
):
    """Yield company name candidates in rule priority order, scanning character by character."""
    line_starts = [0] + [index + 1 for index, char in enumerate(text) if char == "\n"]
    bylines = (
        text[start : start + length].strip()
        for start in line_starts
        for length, char in enumerate(
            takewhile(lambda c: _is_company_name_char(c) or c in ",()", text[start:])
        )
        if length
        and char == "-"
        and text[start + length + 1 :].lstrip().startswith(tuple(places))
    )
    byline = next(bylines, "")
    yield byline if 3 <= len(byline) <= 199 else None
    yield trade_name
    name_spans = [
        "".join(chars)
        for is_name, chars in groupby(text, _is_company_name_char)
        if is_name
    ]
    for form in page_fields.LEGAL_FORMS_IN_TEXT:
        yield from (s[: s.rindex(form)] + form for s in name_spans if form in s[1:])
    for block in blocks:
        if any(form in block for form in page_fields.LEGAL_FORMS_IN_BLOCK):
            for form in page_fields.LEGAL_FORMS_AFTER_INITIAL:
                if (
                    _is_company_name_char(block[0])
                    and block[1].isspace()
                    and block[2:].startswith(form)
                ):
                    yield block[:2] + form


def _find_business_ids(root: Node):
    for item, element in root.walk():
        if isinstance(item, str) and "y-tunnus" in item.lower() and element.parent:
            siblings = [
                child for child in element.parent.children if isinstance(child, Node)
            ]
            for next_sibling in siblings[siblings.index(element) + 1 :][:1]:
                if re.match(r"\d+-\d", next_sibling.text()):
                    yield next_sibling.text()
