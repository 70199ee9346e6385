"""Predicates, keys and hashes for rows of the postings table."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, left, length, lower, md5, struct, when

from jobloom.functions.text import digest, null_to_empty, strip, null_if_in
from jobloom.vocabulary import FAVOURITE_SUFFIX, PLACEHOLDERS, UNKNOWN


def is_hydrated() -> Column:
    """Check whether the posting has non-empty body text. Whitespace counts as text."""
    return col("body_text").isNotNull() & (col("body_text") != "")


def is_shell() -> Column:
    """Check whether the posting is a stub with a URL but no body text yet."""
    return ~is_hydrated()


def has_status(status: str) -> Column:
    return col("extraction_status") == status


def is_known(column: str) -> Column:
    """Check whether a company, location or title is neither null nor a placeholder."""
    return col(column).isNotNull() & ~col(column).isin(*PLACEHOLDERS)


def discovery_sort_key() -> Column:
    """Return a sort key that orders postings by discovery time, breaking ties by id."""
    return struct("scraped_at", "id")


def stored_content_hash() -> Column:
    """Return the stored content hash, or null if it is missing or empty."""
    return null_if_in(col("content_hash"), "")


def expected_content_hash() -> Column:
    """Compute the content hash from the current body text."""
    return md5(null_to_empty(col("body_text")))


def fingerprint() -> Column:
    """Return the cache key for record reuse: the stored hash, falling back to the body's hash."""
    return coalesce(stored_content_hash(), expected_content_hash())


def text_digest() -> Column:
    return digest(col("body_text"))


def normalized_title() -> Column:
    return strip(lower("title"))


def title_key() -> Column:
    """Return the key for matching postings by title, or null if the title is missing."""
    return when(~col("title").isin("", UNKNOWN), normalized_title())


def canonical_url(url: Column, suffix: str = FAVOURITE_SUFFIX) -> Column:
    """Return the URL to fetch, removing one add-to-favourites suffix if present."""
    return when(url.endswith(suffix), left(url, length(url) - len(suffix))).otherwise(
        url
    )
