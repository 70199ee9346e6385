"""Strict parsing, canonical serialisation (RFC 8785) and schema validation of JSON values."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from decimal import Decimal
from typing import Any

MAX_DEPTH = 100

# Supported JSON Schema keywords: validation keywords and annotation-only keywords.
_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_COMBINATOR_KEYWORDS = {
    "allOf": all,
    "anyOf": any,
    "oneOf": lambda matches: sum(matches) == 1,
}
_OTHER_KEYWORDS = (
    "type enum const pattern uniqueItems items required properties additionalProperties"
)
_ANNOTATION_KEYWORDS = (
    "$comment $schema default deprecated description examples format title"
)


def parse(text: str) -> Any:
    """Parse JSON text, raising ValueError if it has no canonical form.

    Rejects malformed text, duplicate keys, non-finite numbers, unpaired surrogates and nesting
    deeper than ``MAX_DEPTH``. A number with no fractional part is parsed as an integer.
    """
    try:
        value = json.loads(
            text,
            object_pairs_hook=_parse_object,
            parse_float=_parse_number,
            parse_constant=_parse_number,
        )
    except RecursionError as error:
        raise ValueError("The value is nested too deeply.") from error
    canonical(value).encode()
    return value


def canonical(value: Any, depth: int = 0) -> str:
    """Serialise to canonical JSON: no whitespace, sorted keys, shortest numbers, minimal escaping.

    Integers keep full precision, even if a double cannot represent them.
    """
    if depth > MAX_DEPTH:
        raise ValueError("The value is nested too deeply.")
    if isinstance(value, dict):
        keys = sorted(value, key=lambda key: key.encode("utf-16-be"))
        members = (
            f"{canonical(key)}:{canonical(value[key], depth + 1)}" for key in keys
        )
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(canonical(item, depth + 1) for item in value) + "]"
    if isinstance(value, float):
        normalized = Decimal(repr(value + 0.0)).normalize()
        return (
            f"{normalized:f}" if -7 < normalized.adjusted() < 21 else f"{normalized:e}"
        )
    return (
        json.encoder.encode_basestring(value)
        if isinstance(value, str)
        else json.dumps(value)
    )


def check_schema(schema: Mapping | bool) -> None:
    """Raise ValueError if the schema uses a keyword that ``iter_violations`` does not support."""
    if isinstance(schema, bool):
        return
    if unsupported := set(schema) - {
        *_LIMIT_KEYWORDS,
        *_COMBINATOR_KEYWORDS,
        *_OTHER_KEYWORDS.split(),
        *_ANNOTATION_KEYWORDS.split(),
    }:
        raise ValueError(
            f"Unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    subschemas = [
        schema[keyword]
        for keyword in ("items", "additionalProperties")
        if keyword in schema
    ]
    subschemas += [
        subschema
        for keyword in _COMBINATOR_KEYWORDS
        for subschema in schema.get(keyword, ())
    ]
    for subschema in [*subschemas, *schema.get("properties", {}).values()]:
        check_schema(subschema)


def iter_violations(
    value: Any, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the JSON path and failing keyword of each schema violation."""
    if isinstance(schema, bool):
        yield from () if schema else [f"{path} not allowed"]
        return
    yield from (
        f"{path} {keyword}"
        for keyword, constraint in schema.items()
        if not _satisfies_keyword(value, keyword, constraint)
    )
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        missing_keys = (key for key in schema.get("required", ()) if key not in value)
        yield from (f"{path}.{key} required" for key in missing_keys)
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for key in sorted(value):
            yield from iter_violations(
                value[key], properties.get(key, additional_schema), f"{path}.{key}"
            )


def _satisfies_keyword(value: Any, keyword: str, constraint: Any) -> bool:
    if keyword == "type":
        return any(
            type(value) in _TYPES[name]
            for name in ([constraint] if isinstance(constraint, str) else constraint)
        )
    if keyword in ("enum", "const"):
        return canonical(value) in map(
            canonical, constraint if keyword == "enum" else [constraint]
        )
    if keyword in _COMBINATOR_KEYWORDS:
        return _COMBINATOR_KEYWORDS[keyword](
            not any(iter_violations(value, subschema)) for subschema in constraint
        )
    if keyword in _LIMIT_KEYWORDS:
        json_type, compare = _LIMIT_KEYWORDS[keyword]
        applies = type(value) in _TYPES[json_type]
        return not applies or compare(
            value if json_type == "number" else len(value), constraint
        )
    if keyword == "pattern" and isinstance(value, str):
        return bool(re.search(constraint, value))
    if keyword == "uniqueItems" and constraint and isinstance(value, list):
        return len(set(map(canonical, value))) == len(value)
    return True


def _parse_object(members: list[tuple[str, Any]]) -> dict:
    value = dict(members)
    if len(value) < len(members):
        raise ValueError("A key is repeated.")
    return value


def _parse_number(text: str) -> float | int:
    value = float(text)
    if not math.isfinite(value):
        raise ValueError(f"{text} is not a finite number.")
    return int(value) if value.is_integer() and abs(value) <= 2**53 else value
