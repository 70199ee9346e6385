"""Clean posting text and build language model prompts."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, left, lit

from jobloom.functions.markup import decode_entities, strip_markup
from jobloom.functions.text import null_to_empty, collapse_whitespace
from jobloom.operators.shaping import with_computed
from jobloom.sources.lookups import Roles
from jobloom.sources.schemas import RECORD_FIELDS
from jobloom.vocabulary import (
    EXPERIENCE_BRACKETS,
    NOT_SPECIFIED,
    SENIORITY_TIERS,
    UNKNOWN,
    WORK_ARRANGEMENTS,
)

# Excerpt length that fits the context window of the small models these prompts target.
EXCERPT_CHARS = 2000

ADVERT_START = "<advert>\n"
ADVERT_END = "\n</advert>\n"


def with_clean_text(postings: DataFrame) -> DataFrame:
    """Add ``clean_text`` by stripping markup, decoding entities and collapsing whitespace."""
    stripped = with_computed(
        postings, _bare=strip_markup(null_to_empty(col("body_text")))
    )
    return with_computed(
        stripped, clean_text=collapse_whitespace(decode_entities(col("_bare")))
    ).drop("_bare")


def with_excerpts(
    postings: DataFrame, max_chars: int | None = EXCERPT_CHARS
) -> DataFrame:
    """Add the ``excerpt`` sent to the model and a ``truncated`` flag.

    If ``max_chars`` is None, the excerpt is the full cleaned text.
    """
    text = col("clean_text")
    excerpt = text if max_chars is None else left(text, lit(max_chars))
    excerpt_columns = {"excerpt": excerpt, "truncated": excerpt != text}
    return with_clean_text(postings).withColumns(excerpt_columns).drop("clean_text")


def build_prompts(
    postings: DataFrame, roles: Roles, max_chars: int = EXCERPT_CHARS
) -> DataFrame:
    """Return the system prompt, user prompt and source excerpt for each posting."""
    return with_excerpts(postings, max_chars).select(
        "id",
        "excerpt",
        "truncated",
        lit(system_prompt(roles)).alias("system_prompt"),
        user_prompt(col("excerpt")).alias("user_prompt"),
    )


def system_prompt(roles: Roles) -> str:
    """Build the per-field extraction rules. Sample answers are omitted: small models copy them."""
    lines = [
        "You fill in a form about one job advert. Go only by what the advert itself says.",
        "standardized_role: the closest of these roles, spelt exactly as here.",
        *(
            f"- {role}: {hint}" if hint else f"- {role}"
            for role, hint in roles.hints.items()
        ),
        f"seniority: {_format_choices(SENIORITY_TIERS, UNKNOWN)}",
        "skills: a list of the programming languages, platforms and methods that are asked for."
        " Spoken languages do not belong here.",
        "frameworks_tools: a list of the frameworks, libraries and tools that are asked for.",
        "is_english: true if the advert is written in English, otherwise false.",
        "finnish_language_required: true if Finnish is a stated condition, otherwise false.",
        f"years_experience_required: {_format_choices(EXPERIENCE_BRACKETS, NOT_SPECIFIED)}",
        f"remote_work_available: {_format_choices(WORK_ARRANGEMENTS, NOT_SPECIFIED)}",
    ]
    return "\n".join(lines)


def user_prompt(excerpt: Column) -> Column:
    instruction = f"Answer with one JSON object of exactly these keys: {', '.join(RECORD_FIELDS)}."
    return concat(lit(ADVERT_START), excerpt, lit(ADVERT_END + instruction))


def _format_choices(values: Iterable[str], fallback: str) -> str:
    options = ", ".join(f'"{value}"' for value in values)
    return f'one of {options}, or "{fallback}" if the advert does not say.'
