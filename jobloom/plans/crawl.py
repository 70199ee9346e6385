"""Jobs that process crawler output without modifying the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobloom.functions.fetches import has_page_response
from jobloom.operators import crawl_health, discovery, pages
from jobloom.plans.inputs import load_fetches, load_gazetteer, load_page_links
from jobloom.sources.schemas import FETCH_LOG, POSTINGS
from jobloom.sources.scratch import materialize
from jobloom.sources.store import Store
from jobloom.vocabulary import BoardConfig


def extract_links(
    spark: SparkSession, data_dir: str, *, board: BoardConfig = BoardConfig()
) -> DataFrame:
    """Extract advert links from the listing pages, in document order.

    Links are resolved to absolute URLs. Duplicates within a page are kept.
    """
    return discovery.extract_links(load_page_links(Store(spark, data_dir), board))


def discovery_progress(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    board: BoardConfig = BoardConfig(),
) -> DataFrame:
    """Count the new URLs on each listing page, to show when a crawl reaches diminishing returns.

    A URL is new only at its first occurrence across all crawls, and only if not already stored.
    """
    store = Store(spark, data_dir, store_dir)
    return discovery.compute_discovery_progress(
        load_page_links(store, board), store.read(POSTINGS)
    )


def flag_blocked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag soft blocks, where the job board returns HTTP 200 without the advert content.

    ``reason`` is 'too_short', 'no_markup' or 'login_wall'.
    """
    return pages.flag_blocked_pages(load_fetches(Store(spark, data_dir)))


def extract_titles(
    spark: SparkSession, data_dir: str, *, board: BoardConfig = BoardConfig()
) -> DataFrame:
    """Extract the first heading of each fetched page as its job title.

    ``valid`` is false if the title is very short or looks like an error message or a placeholder.
    """
    return pages.extract_titles(load_fetches(Store(spark, data_dir)), board)


def classify_fetches(
    spark: SparkSession, data_dir: str, *, board: BoardConfig = BoardConfig()
) -> DataFrame:
    """Classify each fetch log entry by outcome, for use in hydration and the crawl reports.

    A fetched page is 'ok', 'blocked' or 'bad_title'. Any other attempt is 'denied', 'retryable',
    'exhausted', 'error' or 'other'.
    """
    outcomes = pages.classify_fetches(load_fetches(Store(spark, data_dir)), board)
    return outcomes.select(*FETCH_LOG.key, "url", "outcome")


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and hash the advert text of each fetched page, excluding menus and footers.

    ``container`` is the source element: 'main', 'article', 'div', or the whole 'page' as a fallback.
    """
    return pages.extract_main_text(load_fetches(Store(spark, data_dir)))


def extract_labelled_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the trade name and workplace from pages that list them under a heading.

    Both are null on pages without such a heading.
    """
    return pages.extract_labelled_fields(load_fetches(Store(spark, data_dir)))


def extract_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hiring company from each fetched page, defaulting to 'Unknown'.

    Tries a line like 'Name - City', then the trade name, then names with a legal form such as
    Oy.
    """
    store = Store(spark, data_dir)
    return pages.extract_company(load_fetches(store), load_gazetteer(store))


def extract_location(
    spark: SparkSession, data_dir: str, *, board: BoardConfig = BoardConfig()
) -> DataFrame:
    """Extract the job's city from each fetched page.

    ``source`` indicates whether it came from a labelled field ('label'), a mention in the text
    ('scan'), or neither.
    """
    store = Store(spark, data_dir)
    return pages.extract_location(load_fetches(store), load_gazetteer(store, board))


def extract_registry_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the business id (Y-tunnus) from each fetched page, or '' if it has none.

    Unlike a name, it uniquely identifies the employer.
    """
    return pages.extract_registry_id(load_fetches(Store(spark, data_dir)))


def hydrate_pages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    board: BoardConfig = BoardConfig(),
) -> DataFrame:
    """Parse each valid page into posting fields.

    Writes the ``parsed_pages`` report, in which valid pages have the ``outcome`` 'ok', and then
    ``rejected_pages`` with rejection reasons for the rest. Returns the valid pages.
    """
    store = Store(spark, data_dir, store_dir)
    parse_results = pages.parse_pages(
        load_fetches(store).filter(has_page_response()),
        load_gazetteer(store, board),
        board,
    )
    store.commit(reports={"parsed_pages": parse_results.drop("ts").distinct()})
    parsed = store.report("parsed_pages")
    is_valid = col("outcome") == "ok"
    rejected = parsed.filter(~is_valid).select(*FETCH_LOG.key, "url", "reason", "title")
    store.commit(reports={"rejected_pages": rejected})
    return parsed.filter(is_valid).drop("outcome", "reason")


def failure_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = crawl_health.BLOCK_THRESHOLD,
    board: BoardConfig = BoardConfig(),
) -> DataFrame:
    """Find streaks of consecutive failed fetches, to show when crawls were blocked.

    A streak of at least ``threshold`` failures is flagged as a ``suspected_block``.
    """
    outcomes = pages.classify_fetches(load_fetches(Store(spark, data_dir)), board)
    events = materialize(crawl_health.streak_events(outcomes))
    return crawl_health.find_failure_streaks(events, threshold)


def crawl_success_rates(
    spark: SparkSession, data_dir: str, *, board: BoardConfig = BoardConfig()
) -> DataFrame:
    """Compute each crawl's share of URLs that returned a valid page, to assess its request rate.

    ``throttled`` counts the attempts that the job board rejected.
    """
    outcomes = pages.classify_fetches(load_fetches(Store(spark, data_dir)), board)
    return crawl_health.crawl_success_rates(outcomes)
