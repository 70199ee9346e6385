"""Jobs that populate the postings table: URL discovery, then hydration with page content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobloom.operators import discovery, hydration, overview
from jobloom.operators.shaping import with_membership
from jobloom.plans.inputs import load_fetches, load_gazetteer, load_page_links
from jobloom.sources.schemas import PAGE_FIELDS, POSTINGS, RECORDS
from jobloom.sources.scratch import materialize
from jobloom.sources.store import Store
from jobloom.sources.tables import scan
from jobloom.vocabulary import BoardConfig


def discover_postings(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    canonicalize: bool = False,
    board: BoardConfig = BoardConfig(),
) -> DataFrame:
    """Insert a pending stub for each posting URL not yet stored, and return the new stubs.

    With ``canonicalize``, add-to-favourites links do not create duplicate postings.
    """
    return _discover(Store(spark, data_dir, store_dir), board, canonicalize)


def hydrate_postings(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    board: BoardConfig = BoardConfig(),
) -> DataFrame:
    """Hydrate stubs from their fetched pages, and mark those with exhausted retries as failed.

    Returns the current state of every posting that was a stub; ``filled`` flags the hydrated ones.
    """
    store = Store(spark, data_dir, store_dir)
    stubs = materialize(_hydrate_stubs(store, board))
    _upsert_stubs(store, stubs)
    return stubs.select("id", "filled", *PAGE_FIELDS, "scraped_at", "extraction_status")


def scrape_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    board: BoardConfig = BoardConfig(),
) -> DataFrame:
    """Run discovery and hydration, then write the ``crawl_summary`` report.

    Returns the full postings table; ``is_new`` flags the postings discovered in this run.
    """
    store = Store(spark, data_dir, store_dir)
    discovered = run_scrape_phase(store, board)
    postings = with_membership(store.read(POSTINGS), is_new=discovered)
    return postings.select(
        "id", "url", "is_new", *PAGE_FIELDS, "scraped_at", "extraction_status"
    )


def hydration_backlog(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the crawler's queue: the URL to fetch for each stub, oldest first.

    ``cycle_no`` splits the queue into batches of 500.
    """
    return hydration.hydration_backlog(Store(spark, data_dir, store_dir).read(POSTINGS))


def canonicalize_urls(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find postings that were created from add-to-favourites links.

    ``twin_id`` is the ID of the posting with the canonical URL, if one is stored.
    """
    return discovery.canonicalize_urls(Store(spark, data_dir, store_dir).read(POSTINGS))


def run_scrape_phase(store: Store, board: BoardConfig = BoardConfig()) -> DataFrame:
    """Run discovery, hydration and the crawl summary as separate commits. Returns the new stubs."""
    discovered = _discover(store, board)
    _upsert_stubs(store, _hydrate_stubs(store, board))
    summary = overview.crawl_summary(store.read(POSTINGS), store.read(RECORDS))
    store.commit(reports={"crawl_summary": summary})
    return discovered


def _discover(
    store: Store, board: BoardConfig, canonicalize: bool = False
) -> DataFrame:
    first_seen_urls = discovery.get_first_seen_urls(
        load_page_links(store, board), canonicalize
    )
    stubs = discovery.build_stub_postings(first_seen_urls, store.read(POSTINGS))
    output_dir = store.commit(append={POSTINGS: stubs})[POSTINGS]
    return scan(store.spark, POSTINGS.schema, [output_dir]).select(stubs.columns)


def _hydrate_stubs(store: Store, board: BoardConfig) -> DataFrame:
    gazetteer = load_gazetteer(store, board)
    return hydration.hydrate_shells(
        store.read(POSTINGS), load_fetches(store), gazetteer, board
    )


def _upsert_stubs(store: Store, stubs: DataFrame) -> None:
    store.commit(upsert={POSTINGS: stubs.filter(col("filled") | col("gave_up"))})
