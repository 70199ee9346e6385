"""Parse free-text model replies into typed answers, or report why they were rejected."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    json_object_keys,
    least,
    struct,
    when,
)

from jobloom.functions import strict_json
from jobloom.functions.basic import first_matching_condition, let
from jobloom.functions.records import normalize_record, infer_seniority_from_title
from jobloom.functions.text import null_to_empty, strip
from jobloom.operators.shaping import get_latest_per_key, with_computed
from jobloom.sources.lookups import Roles
from jobloom.sources.schemas import RECORD_FIELDS
from jobloom.vocabulary import BoardConfig

# Aliases that models use for the frameworks_tools key, in order of preference.
TOOLS_ALIASES = ("tools_frameworks", "tools", "framework_tools", "frameworks")

_BOOLEAN_WORDS = strict_json.TRUE_STRINGS + strict_json.FALSE_STRINGS
_FIELD_PARSERS = {
    "skills": strict_json.as_strings,
    "frameworks_tools": strict_json.as_strings,
    "is_english": strict_json.as_flag,
    "finnish_language_required": strict_json.as_flag,
}


def validate_replies(replies: DataFrame) -> DataFrame:
    """Parse and validate the ``raw_output`` of each reply. Supports streaming DataFrames.

    Valid replies get an ``answer`` struct with the eight typed fields. Invalid ones get a ``cause``:
    'no_reply', 'no_json', 'bad_json' or 'bad_schema'. Text around the JSON object is ignored.
    """
    text, json_span, parsed, typed = (
        col(c) for c in ("raw_output", "_span", "_given", "_typed")
    )
    members = strict_json.members(json_span, (*RECORD_FIELDS, *TOOLS_ALIASES))
    values = {name: parsed[name] for name in RECORD_FIELDS} | {
        "frameworks_tools": col("_tools")
    }
    fields = (
        _FIELD_PARSERS.get(n, strict_json.as_string)(v).alias(n)
        for n, v in values.items()
    )
    is_complete = least(*(typed[name].isNotNull() for name in RECORD_FIELDS))
    cause = first_matching_condition(
        {
            "no_reply": strip(null_to_empty(text)) == "",
            "no_json": json_span == "",
            "bad_json": parsed.isNull(),
            "bad_schema": ~is_complete,
        }
    )
    return (
        replies.withColumn("_span", strict_json.extract_object_span(text))
        .withColumn(
            "_given",
            when(
                (json_span != "") & strict_json.is_single_json_object(json_span),
                members,
            ),
        )
        .withColumn("_tools", _get_tools_value(json_span, parsed))
        .transform(with_computed, _typed=when(parsed.isNotNull(), struct(*fields)))
        .transform(with_computed, cause=cause, answer=when(is_complete, typed))
        .select(*replies.columns, "cause", "answer")
    )


def is_likely_valid(reply: str | None) -> bool:
    """Approximate ``validate_replies`` inside a task to stop retrying early. Not authoritative."""
    try:
        parsed = (
            json.loads(reply[reply.index("{") : reply.rindex("}") + 1]) if reply else {}
        )
    except (ValueError, RecursionError):
        return False
    tools = [
        parsed[key] for key in ("frameworks_tools", *TOOLS_ALIASES) if key in parsed
    ]
    parsed["frameworks_tools"] = tools[0] if tools else None

    def has_valid_type(name: str) -> bool:
        value = parsed.get(name)
        parser = _FIELD_PARSERS.get(name)
        if parser is strict_json.as_strings:
            return isinstance(value, list) and all(
                isinstance(item, str) for item in value
            )
        if parser is strict_json.as_flag:
            return value in (0, 1) or str(value).lower() in _BOOLEAN_WORDS
        return isinstance(value, str)

    return all(map(has_valid_type, RECORD_FIELDS))


def classify_replies(replies: DataFrame) -> DataFrame:
    """Add the rejection ``cause``. Only rejected replies keep their text, to reduce shuffle size."""
    rejected_text = when(col("cause").isNotNull(), col("raw_output"))
    return (
        validate_replies(replies).drop("answer").withColumn("raw_output", rejected_text)
    )


def get_latest_replies(replies: DataFrame) -> DataFrame:
    """Return the latest reply for each posting."""
    return get_latest_per_key(replies, "id", ["replied_at", "reply_id"])


def normalize_records(replies: DataFrame, roles: Roles) -> DataFrame:
    """Return the valid replies, replacing their raw text with the eight normalized record fields."""
    valid_replies = validate_replies(replies).filter(col("cause").isNull())
    passthrough_cols = [column for column in replies.columns if column != "raw_output"]
    record = normalize_record(col("answer"), roles)
    return valid_replies.withColumn("record", record).select(
        *passthrough_cols, "record.*"
    )


def override_seniority(
    postings: DataFrame, records: DataFrame, board: BoardConfig = BoardConfig()
) -> DataFrame:
    """Return each record's seniority before and after the override from its posting's title."""
    old = col("old_seniority")
    new = col("seniority")
    inferred_seniority = infer_seniority_from_title(
        old, col("title"), board.title_keywords
    )
    return (
        records.select("id", new.alias("old_seniority"))
        .join(postings.select("id", "title"), "id")
        .select("id", old, inferred_seniority.alias("seniority"))
        .withColumn("changed", ~new.eqNullSafe(old))
    )


def _get_tools_value(json_span: Column, parsed: Column) -> Column:
    """Return the value of the first tools key present, even if that value is invalid."""

    def get_first_present(keys: Column) -> Column:
        value = when(array_contains(keys, "frameworks_tools"), parsed.frameworks_tools)
        for alias in TOOLS_ALIASES:
            value = value.when(array_contains(keys, alias), parsed[alias])
        return value

    return coalesce(
        parsed.frameworks_tools, let(json_object_keys(json_span), get_first_present)
    )
