"""Constants and configuration for the job board and the records extracted from it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

# Extraction statuses of a posting.
PENDING = "pending"
DONE = "done"
FAILED = "failed"
STATUSES = (PENDING, DONE, FAILED)

# Fallback values for fields that could not be determined.
UNKNOWN = "Unknown"
NOT_SPECIFIED = "Not specified"
OTHER_ROLE = "Other"

# Non-null placeholders for a company or location that is not populated yet, or is missing.
UNFILLED_VALUES = ("", "Pending")
PLACEHOLDERS = (*UNFILLED_VALUES, UNKNOWN)

# Record categories, in report order.
SENIORITY_TIERS = ("Lead", "Senior", "Mid", "Junior")
EXPERIENCE_BRACKETS = ("0-2", "2-5", "5-10", "10+")
WORK_ARRANGEMENTS = ("Remote", "Hybrid", "On-site")

# Spoken languages, which models return as skills despite being prompted not to.
SPOKEN_LANGUAGES = (
    "Finnish",
    "English",
    "Swedish",
    "Norwegian",
    "Danish",
    "German",
    "French",
    "Spanish",
    "Russian",
)

# Substrings of a lowercased job title that indicate its seniority. The first matching tier is used.
SENIORITY_KEYWORDS = {
    "Lead": (
        " lead",
        "lead ",
        "principal",
        "head of",
        "engineering manager",
        "johtava",
        "päällikkö",
    ),
    "Senior": (
        "senior",
        " sr ",
        "sr.",
        "experienced",
        "expert",
        "vanhempi",
        "pääsuunnittelija",
    ),
    "Junior": (
        "junior",
        "jr.",
        " jr ",
        "entry-level",
        "entry level",
        "trainee",
        "harjoittelija",
        "graduate",
        "intern",
        "kesätyö",
    ),
}

# Substrings of a lowercased page title that indicate an error page or a placeholder.
BAD_TITLE_WORDS = (
    "pending",
    "sign in",
    "login",
    "404",
    "error",
    "not found",
    "unknown",
    "none",
    "n/a",
    "unavailable",
)

# The board's base URL, the paths of its postings, and the suffix of its add-to-favourites links.
SITE = "https://jobs.example"
ADVERT_PATHS = ("/tyopaikat/tyo/", "/tyopaikat/v/")
FAVOURITE_SUFFIX = "/lisaa_suosikkeihin"

# Suffixes stripped from a location, in this order: the country, then a second office. Their
# spaces and periods are optional when matching.
PLACE_ENDINGS = ("Finland", "ja Kajaani.")


@dataclass(frozen=True)
class BoardConfig:
    """Settings specific to a job board or country, passed to jobs as ``board``."""

    site: str = SITE
    advert_paths: Sequence[str] = ADVERT_PATHS
    bad_title_words: Sequence[str] = BAD_TITLE_WORDS
    place_endings: Sequence[str] = PLACE_ENDINGS
    title_keywords: Mapping[str, Sequence[str]] = field(
        default_factory=SENIORITY_KEYWORDS.copy
    )
