"""Extracts advert URLs from listing pages and builds stub postings for the new ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    md5,
    posexplode,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from jobloom.functions.fetches import has_page_response
from jobloom.functions.markup import decode_entities_in_list, extract_hrefs
from jobloom.functions.postings import canonical_url
from jobloom.functions.text import alternation_pattern
from jobloom.operators.ordering import with_running_totals
from jobloom.operators.shaping import with_computed
from jobloom.sources.scratch import materialize
from jobloom.vocabulary import PENDING, BoardConfig


def extract_page_links(
    listing_pages: DataFrame, board: BoardConfig = BoardConfig()
) -> DataFrame:
    """Return each fetched page with the absolute ``urls`` of its advert links, in page order."""
    decoded = (
        listing_pages.filter(has_page_response())
        .transform(with_computed, written=extract_hrefs(col("html")))
        .transform(with_computed, hrefs=decode_entities_in_list(col("written")))
    )
    adverts = F.filter(
        "hrefs",
        lambda href: href.rlike(rf"\A{alternation_pattern(board.advert_paths)}"),
    )
    urls = transform(adverts, lambda href: concat(lit(board.site), href)).alias("urls")
    return decoded.select("page_id", "crawl_id", "page_no", "fetched_at", urls)


def extract_links(pages: DataFrame) -> DataFrame:
    """Explode ``extract_page_links`` output into one row per link, numbered from 1 per page."""
    pages = pages.dropDuplicates(["page_id"])
    links = pages.select("page_id", posexplode("urls").alias("position", "url"))
    return links.select("page_id", (col("position") + 1).alias("link_no"), "url")


def get_first_seen_urls(pages: DataFrame, canonicalize: bool = False) -> DataFrame:
    """Return each ``url`` with the ``fetched_at`` and ``page_id`` of the first page linking to it.

    With ``canonicalize``, an add-to-favourites link counts as a link to the advert itself.
    """
    links = pages.select("fetched_at", "page_id", explode("urls").alias("url"))
    if canonicalize:
        links = links.withColumn("url", canonical_url(col("url")))
    first_seen = F.min(struct("fetched_at", "page_id")).alias("first")
    return links.groupBy("url").agg(first_seen).select("url", "first.*")


def filter_new_urls(discovered_urls: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the discovered URLs that are not already in ``postings``."""
    return discovered_urls.join(postings.select("url"), "url", "left_anti")


def build_stub_postings(discovered_urls: DataFrame, postings: DataFrame) -> DataFrame:
    """Build an empty pending posting for each discovered URL, skipping existing URLs and IDs."""
    stubs = filter_new_urls(discovered_urls, postings).select(
        md5("url").alias("id"),
        "url",
        lit("").alias("body_text"),
        col("fetched_at").alias("scraped_at"),
        lit(PENDING).alias("extraction_status"),
    )
    return stubs.join(postings.select("id"), "id", "left_anti")


def compute_discovery_progress(pages: DataFrame, postings: DataFrame) -> DataFrame:
    """Count new and known links per page, with a running total of new links per crawl.

    ``pages`` is the output of ``extract_page_links``.
    """
    pages = materialize(pages.dropDuplicates(["page_id"]))
    new_per_page = (
        filter_new_urls(get_first_seen_urls(pages), postings).groupBy("page_id").count()
    )
    link_counts = (
        pages.withColumn("links", size("urls").cast("bigint"))
        .drop("urls")
        .join(new_per_page, "page_id", "left")
        .withColumn("new_links", zeroifnull("count"))
    )
    return with_running_totals(
        link_counts,
        {"running_new": col("new_links")},
        ["fetched_at", "page_id"],
        ["crawl_id"],
    ).select(
        "page_id",
        "crawl_id",
        "page_no",
        "links",
        "new_links",
        (col("links") - col("new_links")).alias("known_links"),
        "running_new",
    )


def canonicalize_urls(postings: DataFrame) -> DataFrame:
    """Strip the favourites suffix from each posting's URL and look up any duplicate at that URL."""
    canonical = canonical_url(col("url"))
    urls = postings.select(
        "id",
        canonical.alias("canonical_url"),
        (canonical != col("url")).alias("had_suffix"),
    )
    stored = postings.select(
        col("url").alias("canonical_url"), col("id").alias("stored_id")
    )
    duplicate_id = when(col("had_suffix"), col("stored_id")).alias("twin_id")
    return urls.join(stored, "canonical_url", "left").select(
        *urls.columns, duplicate_id
    )
