"""Hydrate shell postings from their fetched pages and queue those that are still unhydrated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, min_by, struct, when

from jobloom.functions.basic import is_true
from jobloom.functions.fetches import fetch_sort_key
from jobloom.functions.postings import canonical_url, is_shell
from jobloom.operators.ordering import with_running_totals
from jobloom.operators.pages import parse_pages
from jobloom.sources.lookups import Gazetteer
from jobloom.sources.schemas import PAGE_FIELDS
from jobloom.sources.scratch import materialize
from jobloom.sources.selection import select_by_keys
from jobloom.vocabulary import FAILED, BoardConfig

FETCHES_PER_CYCLE = 500


def hydrate_shells(
    postings: DataFrame,
    fetches: DataFrame,
    gazetteer: Gazetteer,
    board: BoardConfig = BoardConfig(),
) -> DataFrame:
    """Apply fetch results to every shell posting and add ``filled`` and ``gave_up`` flags.

    A shell is hydrated from its first valid page, and marked failed if retries were exhausted
    before any valid page. Fetches for other URLs are not parsed, and no HTML is shuffled.
    """
    shells = postings.filter(is_shell()).withColumn(
        "fetch_url", canonical_url(col("url"))
    )
    shell_fetches = select_by_keys(
        fetches, shells.select(col("fetch_url").alias("url"))
    ).chosen()

    outcome = col("outcome")
    first_outcome = min_by(outcome, fetch_sort_key())
    results = (
        parse_pages(shell_fetches, gazetteer, board)
        .filter(outcome.isin("ok", "exhausted"))
        .groupBy(col("url").alias("fetch_url"))
        .agg(first_valid_page().alias("page"), first_outcome.alias("first_outcome"))
    )
    has_page = col("page").isNotNull()
    retries_exhausted = is_true(col("first_outcome") == "exhausted")
    status = when(retries_exhausted, FAILED).otherwise(col("extraction_status"))
    return (
        shells.join(results, "fetch_url", "left")
        .withColumns({**merge_page_fields(has_page), "extraction_status": status})
        .select(
            *postings.columns,
            has_page.alias("filled"),
            retries_exhausted.alias("gave_up")
        )
    )


def first_valid_page() -> Column:
    """Aggregate ``parse_pages`` rows to the ``fetch`` sort key and fields of the first 'ok' page."""
    page = struct(fetch_sort_key().alias("fetch"), *PAGE_FIELDS)
    return F.min(when(col("outcome") == "ok", page))


def merge_page_fields(condition: Column) -> dict[str, Column]:
    """Return columns that overwrite page fields from the ``page`` struct if ``condition`` holds."""
    return {
        name: when(condition, col("page")[name]).otherwise(col(name))
        for name in PAGE_FIELDS
    }


def hydration_backlog(
    postings: DataFrame, cycle_size: int = FETCHES_PER_CYCLE
) -> DataFrame:
    """Assign each shell posting a queue position and a fetch cycle, oldest first."""
    fetch_url = canonical_url(col("url")).alias("fetch_url")
    shells = materialize(
        postings.filter(is_shell()).select("id", "scraped_at", fetch_url)
    )
    queue = with_running_totals(shells, {"queue_no": lit(1)}, ["scraped_at", "id"])
    return queue.select(
        "id",
        "fetch_url",
        "queue_no",
        ceil(col("queue_no") / cycle_size).alias("cycle_no"),
        col("queue_no_total").alias("backlog"),
        ceil(col("queue_no_total") / cycle_size).alias("cycles"),
    )
