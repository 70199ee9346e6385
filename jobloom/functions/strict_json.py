"""Strict JSON parsing and validation.

By default, ``from_json`` ignores trailing content, accepts single quotes and coerces numbers
to strings, so it would accept malformed model responses and backups.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    isnotnull,
    lit,
    lower,
    md5,
    regexp_extract,
    schema_of_variant,
    to_json,
    when,
)

from jobloom.functions.basic import is_true, let

_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "jobloom_end_of_text"

_WHITESPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_ITEM = rf"{_WHITESPACE}(?:{_STRING}|null){_WHITESPACE}"
_LIST_OF_STRINGS = (
    rf"\A{_WHITESPACE}\[(?:{_ITEM}(?:,{_ITEM})*+|{_WHITESPACE})\]{_WHITESPACE}\z"
)

# Strings accepted as booleans (case-insensitive).
TRUE_STRINGS = ("1", "t", "y", "true", "yes", "on")
FALSE_STRINGS = ("0", "f", "n", "false", "no", "off")


def extract_object_span(text: Column) -> Column:
    """Extract the substring from the first '{' to the last '}', or '' if there is no such pair."""
    return regexp_extract(text, r"(?s)\A[^{]*+(\{.*\})", 1)


def is_single_json_object(span: Column) -> Column:
    """Check whether a span starting with '{' is exactly one well-formed JSON object.

    Wraps the span in an array with a trailing sentinel, which is the second element only if the
    span has no extra content. The sentinel is the span's own hash, so the span cannot contain it.
    """
    wrapped = concat(
        lit("["), span, lit(f',{{"{_END_SENTINEL}":"'), md5(span), lit('"}]')
    )
    sentinels = from_json(wrapped, f"array<struct<{_END_SENTINEL}:string>>", _OPTIONS)[
        _END_SENTINEL
    ]
    return is_true(F.slice(sentinels, 2, 2) == array(md5(span)))


def members(span: Column, keys: Sequence[str]) -> Column:
    """Parse an object's ``keys`` into a struct of variants. Duplicate keys use the last value."""
    return from_json(span, ", ".join(f"{key} variant" for key in keys), _OPTIONS)


def as_string(value: Column) -> Column:
    """Return a variant's value if it is a string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_strings(value: Column) -> Column:
    """Return a variant's value if it is an array of non-null strings, otherwise null."""
    is_string_array = schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    items = when(is_string_array, value.try_cast("array<string>"))
    return let(items, lambda strings: when(forall(strings, isnotnull), strings))


def as_flag(value: Column) -> Column:
    """Convert a variant holding a boolean, 0, 1 or a boolean-like string to boolean, else null."""
    true_literals = ["true", "1", "1.0", *(f'"{word}"' for word in TRUE_STRINGS)]
    false_literals = [
        "false",
        "0",
        "0.0",
        "-0.0",
        *(f'"{word}"' for word in FALSE_STRINGS),
    ]
    return let(
        lower(to_json(value)),
        lambda literal: when(literal.isin(true_literals), True).when(
            literal.isin(false_literals), False
        ),
    )


def parse_string_list(text: Column) -> Column:
    """Parse a JSON array of strings and nulls, returning null for any other input."""
    return when(text.rlike(_LIST_OF_STRINGS), from_json(text, "array<string>"))
