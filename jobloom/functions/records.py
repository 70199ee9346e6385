"""Normalize model-extracted posting fields to the values allowed in the records table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_remove,
    coalesce,
    concat,
    get,
    lit,
    lower,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from jobloom.functions.basic import let, look_up, named_struct
from jobloom.functions.text import alternation_pattern, strip
from jobloom.sources.lookups import Roles
from jobloom.vocabulary import (
    EXPERIENCE_BRACKETS,
    NOT_SPECIFIED,
    OTHER_ROLE,
    SENIORITY_KEYWORDS,
    SENIORITY_TIERS,
    UNKNOWN,
    WORK_ARRANGEMENTS,
)


def normalize_role(role: Column, roles: Roles) -> Column:
    """Map a role or its alias to the standard role name, defaulting to 'Other'."""
    resolved_alias = coalesce(
        look_up(roles.aliases, strip(lower(role))), lit(OTHER_ROLE)
    )
    return when(role.isin(roles.names), role).otherwise(resolved_alias)


def allowed_or_default(value: Column, allowed: Sequence[str], default: str) -> Column:
    """Return ``value`` if it exactly matches an allowed value, otherwise ``default``."""
    return when(value.isin(*allowed), value).otherwise(default)


def clean_terms(terms: Column) -> Column:
    """Trim terms and drop empty ones, preserving order, case and duplicates."""
    return array_remove(transform(terms, strip), "")


def normalize_record(answer: Column, roles: Roles) -> Column:
    """Normalize the eight fields of a valid model response and return them as a struct."""
    return named_struct(
        standardized_role=normalize_role(answer.standardized_role, roles),
        seniority=allowed_or_default(answer.seniority, SENIORITY_TIERS, UNKNOWN),
        skills=clean_terms(answer.skills),
        frameworks_tools=clean_terms(answer.frameworks_tools),
        is_english=answer.is_english,
        finnish_language_required=answer.finnish_language_required,
        years_experience_required=allowed_or_default(
            answer.years_experience_required, EXPERIENCE_BRACKETS, NOT_SPECIFIED
        ),
        remote_work_available=allowed_or_default(
            answer.remote_work_available, WORK_ARRANGEMENTS, NOT_SPECIFIED
        ),
    )


def infer_seniority_from_title(
    seniority: Column,
    title: Column,
    keywords: Mapping[str, Sequence[str]] = SENIORITY_KEYWORDS,
) -> Column:
    """Infer seniority from title keywords when the model returned 'Mid' or no valid tier."""
    title_matches = (
        when(lower(title).rlike(alternation_pattern(words)), tier)
        for tier, words in keywords.items()
    )
    explicit_tier = when(
        seniority.isin(*SENIORITY_TIERS) & (seniority != "Mid"), seniority
    )
    return coalesce(explicit_tier, *title_matches, seniority)


def term_set(*columns: str) -> Column:
    """Return the sorted, deduplicated union of array columns, ignoring null arrays and elements."""
    arrays = (coalesce(column, array().cast("array<string>")) for column in columns)
    return sort_array(array_except(concat(*arrays), array(lit(None).cast("string"))))


def count_term_mentions(terms: Column) -> Column:
    """Return each distinct non-null ``term`` in an array with its occurrence count ``n``."""

    def run_length_encode(sorted_terms: Column) -> Column:
        run_ends = transform(
            sorted_terms,
            lambda term, i: when(~term.eqNullSafe(get(sorted_terms, i + 1)), i + 1),
        )
        return let(
            array_compact(run_ends),
            lambda run_ends: transform(
                run_ends,
                lambda end, i: named_struct(
                    term=sorted_terms[end - 1],
                    n=end.cast("bigint") - zeroifnull(get(run_ends, i - 1)),
                ),
            ),
        )

    return let(sort_array(array_compact(terms)), run_length_encode)
