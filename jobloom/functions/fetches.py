"""Column expressions that classify attempts to fetch a job posting's page."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, length, lower, struct

from jobloom.functions.basic import first_matching_condition
from jobloom.functions.text import alternation_pattern, null_to_empty, strip
from jobloom.vocabulary import BAD_TITLE_WORDS

MIN_PAGE_CHARS = 100
MIN_TITLE_CHARS = 3
MAX_ATTEMPTS = 3

# HTTP statuses the job board uses to reject a crawler temporarily or permanently.
RETRYABLE_STATUSES = (429, 503)
DENIED_STATUS = 403

# Outcomes that count as failures in a crawl.
FAILURE_OUTCOMES = ("blocked", "bad_title", "denied", "error", "exhausted")


def has_page_response() -> Column:
    """Check for an HTTP 200 response. The page may still be a stub or a login wall."""
    return col("http_status") == 200


def was_throttled() -> Column:
    return col("http_status").isin(DENIED_STATUS, *RETRYABLE_STATUSES)


def fetch_sort_key() -> Column:
    """Return a unique sort key that orders fetches chronologically across all crawls."""
    return struct("ts", "crawl_id", "seq")


def blocked_reason(html: Column) -> Column:
    """Classify a soft block as 'too_short', 'no_markup' or 'login_wall'; null if not blocked."""

    def contains_any(*substrings: str) -> Column:
        return html.rlike(f"(?i){alternation_pattern(substrings)}")

    return first_matching_condition(
        {
            "too_short": length(strip(null_to_empty(html))) < MIN_PAGE_CHARS,
            "no_markup": ~contains_any("<h1", "<body"),
            "login_wall": contains_any("<form")
            & contains_any("login", "password")
            & contains_any("sign in", "login button"),
        }
    )


def is_valid_title(title: Column, bad_words: Sequence[str] = BAD_TITLE_WORDS) -> Column:
    """Check whether a trimmed title is a job title rather than an error or a placeholder."""
    return (length(title) >= MIN_TITLE_CHARS) & ~lower(title).rlike(
        alternation_pattern(bad_words)
    )


def fetch_outcome(reason: Column, has_valid_title: Column) -> Column:
    """Classify a fetch attempt by its HTTP status, ``blocked_reason`` and title validity."""
    status = col("http_status")
    is_retryable = status.isNull() | status.isin(*RETRYABLE_STATUSES)
    return first_matching_condition(
        {
            "blocked": has_page_response() & reason.isNotNull(),
            "bad_title": has_page_response() & ~has_valid_title,
            "ok": has_page_response(),
            "denied": status == DENIED_STATUS,
            "exhausted": is_retryable & (col("attempt") >= MAX_ATTEMPTS),
            "retryable": is_retryable,
            "error": status >= 400,
        }
    ).otherwise("other")
