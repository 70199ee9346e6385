"""Column expressions that extract job posting fields from the output of ``parse_outline``."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_position,
    array_repeat,
    coalesce,
    get,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_substr,
    transform,
    when,
    zip_with,
)

from jobloom.functions.basic import (
    string_array_literal,
    first_non_null_result,
    let,
    named_struct,
)
from jobloom.functions.text import SPACE, SPACES, alternation_pattern, strip, null_if_in
from jobloom.vocabulary import UNKNOWN

# Block elements can contain a field's value; headings can contain its label.
BLOCK_TAGS = ("div", "p", "span")
HEADING_TAGS = ("h2", "h3", "h4")

# The job board's labels for the trade name, location and business ID.
TRADE_NAME_LABEL = "toiminimi"
LOCATION_LABEL = "sijainti"
BUSINESS_ID_LABEL = "y-tunnus"

# Company legal forms, used respectively to match name suffixes in free text (in priority order),
# to identify blocks that may start with a name, and to match one-letter names in those blocks.
LEGAL_FORMS_IN_TEXT = (" Oy ", " Oyj", " Ab ", " Ry ", " Plc", " Ltd", " GmbH", " AG")
LEGAL_FORMS_IN_BLOCK = (" Oy", "Oyj", " Ab", " Ry", " Plc")
LEGAL_FORMS_AFTER_INITIAL = ("Oy", "Ab", "Ry", "Plc", "Ltd", "GmbH")

MAX_LOCATION_CHARS = 200
BYLINE_LENGTH_RANGE = (3, 199)

# Characters allowed in a company name, for use inside a regex character class.
_COMPANY_NAME_CHARS = rf"{string.ascii_letters}{string.digits}ÄÖÅäöå{SPACES}\-\&."


def title(page: Column) -> Column:
    """Return the text of the first h1, or 'Unknown' if there is no h1."""
    return coalesce(_element_text(page, _first_position(page.tags, "h1")), lit(UNKNOWN))


def extract_main_content(page: Column) -> Column:
    """Return a struct of the posting's ``container`` tag and its ``body_text``.

    Uses the first main, then falls back to article, a div with a content class, or the whole page.
    """
    is_content = zip_with(
        page.tags,
        page.classes,
        lambda tag, css: (tag == "div") & lower(css).contains("content"),
    )
    candidates = (
        _first_position(page.tags, "main"),
        _first_position(page.tags, "article"),
        _first_position(is_content, True),
    )
    return let(
        coalesce(*candidates),
        lambda position: named_struct(
            container=coalesce(page.tags[position], lit("page")),
            body_text=coalesce(
                _element_text(page, position, " "), array_join(page.pieces, " ")
            ),
        ),
    )


def extract_labelled_value(
    page: Column, label: str, heading_tags: Sequence[str] = HEADING_TAGS
) -> Column:
    """Return the first non-placeholder value in a block right after a heading with ``label``."""

    # The accumulator is null while searching, '' after a matching heading, then the block's value.
    def scan_element(acc: Column, position: Column) -> Column:
        text = _element_text(page, position)
        is_heading = page.tags[position].isin(*heading_tags)
        is_label = acc.isNull() & is_heading & lower(text).contains(label.lower())
        is_value = (acc == "") & ~is_heading
        return (
            when(is_label, "")
            .when(is_value, null_if_in(text, "", UNKNOWN))
            .otherwise(acc)
        )

    candidates = _element_positions(page, *heading_tags, *BLOCK_TAGS)
    initial = lit(None).cast("string")
    return aggregate(candidates, initial, scan_element, lambda acc: null_if_in(acc, ""))


def trade_name(page: Column) -> Column:
    return extract_labelled_value(page, TRADE_NAME_LABEL, (*HEADING_TAGS, "label"))


def place_text(page: Column) -> Column:
    return left(extract_labelled_value(page, LOCATION_LABEL), lit(MAX_LOCATION_CHARS))


def find_location_in_blocks(page: Column, locations: Sequence[str]) -> Column:
    """Return a location from the first block that mentions any, breaking ties by list order."""

    def match_location(text: Column) -> Column:
        return get(
            F.filter(
                string_array_literal(locations),
                lambda location: text.contains(location),
            ),
            0,
        )

    def scan_block(acc: Column, block: Column) -> Column:
        # Skip blocks nested in one that had no match, since they cannot match either.
        should_skip = acc.place.isNotNull() | (page.stops[block] <= acc.read_to)
        result = named_struct(
            place=let(_element_text(page, block), match_location),
            read_to=page.stops[block],
        )
        return when(should_skip, acc).otherwise(result)

    initial = named_struct(place=lit(None).cast("string"), read_to=0)
    return aggregate(_element_positions(page, *BLOCK_TAGS), initial, scan_block).place


def company(page: Column, locations: Sequence[str]) -> Column:
    """Extract the company name using the first of four rules that matches, or 'Unknown'."""
    return strip(
        coalesce(
            _company_from_byline(page.text, locations),
            trade_name(page),
            *(
                _company_with_legal_form(page.text, form)
                for form in LEGAL_FORMS_IN_TEXT
            ),
            _single_letter_company(page),
            lit(UNKNOWN),
        )
    )


def registry_id(page: Column) -> Column:
    """Return the element text after the business ID label if it starts like 1234567-8, else ''."""
    label_positions = zip_with(
        page.pieces,
        page.holders,
        lambda text_node, parent: when(
            text_node.rlike(f"(?i){BUSINESS_ID_LABEL}"), parent
        ),
    )

    def extract_id_after(position: Column) -> Column:
        return regexp_substr(
            _element_text(page, page.next_siblings[position]), lit(r"(?Us)\A\d+-\d.*")
        )

    return coalesce(
        first_non_null_result(array_compact(label_positions), extract_id_after), lit("")
    )


def _company_from_byline(text: Column, locations: Sequence[str]) -> Column:
    """Extract the company name from the first line of the form 'Name - Location'."""
    name_chars = f"{_COMPANY_NAME_CHARS},()"
    # Names may span lines, so if the first line start in a run of name characters doesn't match,
    # later ones won't either. Trying only the first keeps the search linear.
    line_start = rf"(?:\A|[^{name_chars}](?>[{name_chars}]*?\n))"
    location_pattern = f"-{SPACE}*+{alternation_pattern(locations)}"
    raw_name = regexp_extract(
        text, f"{line_start}([{name_chars}]+?){location_pattern}", 1
    )
    name = when(text.rlike(location_pattern), strip(raw_name))
    return let(
        name, lambda name: when(length(name).between(*BYLINE_LENGTH_RANGE), name)
    )


def _company_with_legal_form(text: Column, legal_form: str) -> Column:
    """Extract the first run of name characters with ``legal_form``, through its last occurrence."""
    pattern = (
        f"(?<![{_COMPANY_NAME_CHARS}])[{_COMPANY_NAME_CHARS}]+{re.escape(legal_form)}"
    )
    return when(text.contains(legal_form), regexp_substr(text, lit(pattern)))


def _single_letter_company(page: Column) -> Column:
    """Extract a one-letter company name such as 'X Oy' from the start of a block."""
    letter_pattern = rf"\A[{_COMPANY_NAME_CHARS}]{SPACE}"
    legal_form_lookahead = rf"(?s)\A(?=.*?{alternation_pattern(LEGAL_FORMS_IN_BLOCK)})"
    name_pattern = lit(
        legal_form_lookahead
        + letter_pattern
        + alternation_pattern(LEGAL_FORMS_AFTER_INITIAL)
    )
    # Prefilter on the first text node to rule out most blocks before concatenating their text.
    prefilter_pattern = letter_pattern + alternation_pattern(
        form[0] for form in LEGAL_FORMS_AFTER_INITIAL
    )
    return first_non_null_result(
        _element_positions(page, *BLOCK_TAGS),
        lambda block: when(
            get(page.pieces, page.starts[block]).rlike(prefilter_pattern),
            regexp_substr(_element_text(page, block), name_pattern),
        ),
    )


def _first_position(values: Column, value: str | bool) -> Column:
    """Return the zero-based position of the first occurrence of ``value``, or null if absent."""
    position = array_position(values, value).cast("int")
    return when(position > 0, position - 1)


def _element_positions(page: Column, *tags: str) -> Column:
    """Return the positions of all elements whose tag is in ``tags``."""
    return array_compact(transform(page.tags, lambda tag, i: when(tag.isin(*tags), i)))


def _element_text(page: Column, position: Column, separator: str = "") -> Column:
    """Join an element's text nodes. ``F.slice`` would copy all the page's text nodes each time."""
    start = page.starts[position]
    stop = page.stops[position]
    text_nodes = transform(
        array_repeat(start, stop - start), lambda offset, i: page.pieces[offset + i]
    )
    return array_join(text_nodes, separator)
