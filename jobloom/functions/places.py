"""Normalize free-text locations to a single city name."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    transform,
    try_element_at,
    when,
)

from jobloom.functions.basic import first_non_null_result, let, look_up
from jobloom.functions.text import SPACE, strip, title_case, null_if_in
from jobloom.sources.lookups import Gazetteer
from jobloom.vocabulary import PLACEHOLDERS, UNKNOWN

# Matches a postal code, or a house number followed by a street name.
_ADDRESS = rf"(?iU)\d{{5}}|\d{SPACE}+\w+{SPACE}+(?:str|katu|tie)"
_NORDIC_LETTERS = "ÄÖÅäöå"


def canonical_city(location: Column, gazetteer: Gazetteer) -> Column:
    """Resolve a location to a canonical city name, or 'Unknown'.

    For a street address, use the last known name. For a list, use the first entry, falling back
    to the next known city unless the first entry is foreign. An unlisted name with Nordic letters
    is assumed to be a small town and kept.
    """

    def look_up_city(name: Column) -> Column:
        return look_up(gazetteer.cities, lower(name))

    def look_up_alias_or_city(name: Column) -> Column:
        return coalesce(look_up(gazetteer.aliases, name), look_up_city(name))

    def strip_street_address(text: Column) -> Column:
        names = regexp_extract_all(text, lit(f"[A-Za-z{_NORDIC_LETTERS}]+"), 0)
        known_names = F.filter(
            names, lambda name: look_up_alias_or_city(name).isNotNull()
        )
        return coalesce(
            when(text.rlike(_ADDRESS), try_element_at(known_names, lit(-1))), text
        )

    def resolve_city(entries: Column) -> Column:
        first = entries[0]
        return coalesce(
            look_up_alias_or_city(first),
            when(lower(first).isin(list(gazetteer.foreign)), UNKNOWN),
            first_non_null_result(entries, look_up_city),
            when(first.rlike(f"[{_NORDIC_LETTERS}]"), title_case(first)),
            lit(UNKNOWN),
        )

    text = strip(location)
    for suffix in gazetteer.endings:
        suffix_pattern = f"{SPACE}*".join(
            re.escape(word).replace(".", ".?") for word in suffix.split()
        )
        text = regexp_replace(text, rf"(?iu),?{SPACE}*{suffix_pattern}{SPACE}*\z", "")
    return let(
        transform(split(let(text, strip_street_address), ","), strip), resolve_city
    )


def normalize_location(location: Column) -> Column:
    """Return the first comma-separated entry in title case, or null if it is missing or empty."""
    first = strip(substring_index(null_if_in(location, *PLACEHOLDERS), ",", 1))
    return title_case(null_if_in(first, ""))
