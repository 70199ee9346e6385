"""Posting and record fields counted by reports, defined here so they can share one aggregation."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, coalesce, col, when

from jobloom.functions.postings import is_hydrated, title_key
from jobloom.operators.places import has_reportable_location
from jobloom.operators.ranking import single_label_array, tally
from jobloom.vocabulary import SENIORITY_TIERS

TIER_FIELDS = {f"skills_{tier.lower()}": tier for tier in SENIORITY_TIERS}

_POSTING_FIELD_EXPRS: dict[str, Callable[[], Column]] = {
    "status": lambda: single_label_array("extraction_status"),
    "hydrated": lambda: array(is_hydrated().cast("string")),
    "company": lambda: single_label_array("company", is_hydrated()),
    "location": lambda: single_label_array("location", is_hydrated()),
    "title": lambda: single_label_array(title_key(), is_hydrated()),
    "market_location": lambda: single_label_array(
        "location", has_reportable_location("market")
    ),
}
_RECORD_FIELD_EXPRS: dict[str, Callable[[], Column]] = {
    "skills": lambda: col("skills"),
    "tools": lambda: col("frameworks_tools"),
    "distinct_skills": lambda: array_distinct("skills"),
    "distinct_tools": lambda: array_distinct("frameworks_tools"),
    "skills_of_any": lambda: coalesce("skills", array()),
    "role": lambda: array("standardized_role"),
    "seniority": lambda: array("seniority"),
    "experience": lambda: single_label_array("years_experience_required"),
    "remote": lambda: single_label_array("remote_work_available"),
    "english": lambda: array(col("is_english").cast("string")),
    "finnish": lambda: array(col("finnish_language_required").cast("string")),
} | {
    field: lambda tier=tier: when(col("seniority") == tier, col("skills"))
    for field, tier in TIER_FIELDS.items()
}


def count_fields(
    fields: Iterable[str],
    postings: DataFrame | None = None,
    records: DataFrame | None = None,
) -> DataFrame:
    """Count the values of ``fields`` with ``tally``. Tables with no requested field are not read."""
    requested = set(fields)
    sources = (
        (
            df,
            {
                name: build_expr()
                for name, build_expr in field_exprs.items()
                if name in requested
            },
        )
        for df, field_exprs in (
            (postings, _POSTING_FIELD_EXPRS),
            (records, _RECORD_FIELD_EXPRS),
        )
    )
    return tally(*(source for source in sources if source[1]))
