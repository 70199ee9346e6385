"""Streaming jobs that incrementally update the stored tables as pages and postings arrive."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, md5, when

from jobloom.functions.basic import is_true
from jobloom.functions.fetches import fetch_sort_key
from jobloom.functions.postings import discovery_sort_key, is_shell
from jobloom.operators import discovery, extraction
from jobloom.operators.extraction import get_pending_extractions
from jobloom.operators.hydration import first_valid_page
from jobloom.operators.inference import Model
from jobloom.operators.pages import parse_pages
from jobloom.operators.shaping import union_by_name
from jobloom.plans import DEFAULT_RUN_TIME, inputs
from jobloom.plans.extraction import build_extraction_changes
from jobloom.sources.schemas import (
    FETCH_LOG,
    LISTING_PAGES,
    PAGE_FIELDS,
    POSTINGS,
    RECORDS,
    Table,
)
from jobloom.sources.scratch import COMPRESSION, materialize, materialize_as_parquet
from jobloom.sources.selection import bloom_prefilter, select_by_keys, select_rows
from jobloom.sources.store import ADDED, CHANGED, WHOLE, Store
from jobloom.streaming.runner import TRIGGER_ONCE, Pace, Stream, repartition_small_batch
from jobloom.vocabulary import PENDING, BoardConfig

# Postings inserted by ``stream_discover``. A late-arriving page may still backdate them.
DISCOVERED = Table(
    "discovered_postings", "url string, scraped_at timestamp_ntz", key=("url",)
)
# URLs processed by ``stream_ingest``, with the fetch that supplied their text, if any.
INGESTED = Table(
    "ingested_urls",
    "url string, is_new boolean, ts timestamp_ntz, crawl_id bigint, seq bigint",
    key=("url",),
)
# The latest outcome of each posting processed by ``stream_extract``.
OUTCOMES = Table(
    "extraction_outcomes",
    "id string, outcome string, cause string, extraction_status string",
)


def stream_discover(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pace: Pace = TRIGGER_ONCE,
    board: BoardConfig = BoardConfig(),
) -> DataFrame:
    """Run the streaming equivalent of ``discover_postings`` while a crawl is in progress.

    A stub posting gets the timestamp of the earliest page that links to it, even if that page
    arrives last. Returns all stub postings that the stream has inserted.
    """
    store = Store(spark, data_dir, store_dir)
    stream = Stream(store, "discover", pace)

    def process_batch(pages: DataFrame, commit: Callable) -> None:
        links = discovery.extract_page_links(repartition_small_batch(pages), board)
        first_seen_urls = materialize_as_parquet(
            discovery.get_first_seen_urls(links), "sightings", COMPRESSION
        )
        upserts = discovery.build_stub_postings(first_seen_urls, store.read(POSTINGS))
        if store.has(DISCOVERED):
            upserts = union_by_name(
                [upserts, _backdate_postings(store, first_seen_urls)]
            )
        upserts = materialize(upserts)
        commit(upsert={POSTINGS: upserts, DISCOVERED: upserts})

    stream.apply_batches(stream.read(LISTING_PAGES), process_batch)
    discovered = store.read(POSTINGS).join(store.read(DISCOVERED), "url", "left_semi")
    return discovered.select("id", "url", "scraped_at", "extraction_status")


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pace: Pace = TRIGGER_ONCE,
    board: BoardConfig = BoardConfig(),
) -> DataFrame:
    """Upsert postings from incoming fetches, inserting a posting for each new URL.

    A posting's text comes from its earliest valid fetch, even if that fetch arrives last. Postings
    that had text before the stream first processed them are not updated, and no status is changed.
    A URL whose id conflicts with another posting is skipped. Returns the postings for all fetched
    URLs.
    """
    store = Store(spark, data_dir, store_dir)
    stream = Stream(store, "ingest", pace)
    gazetteer = inputs.load_gazetteer(store, board)

    def process_batch(fetches: DataFrame, commit: Callable) -> None:
        pages = parse_pages(repartition_small_batch(fetches), gazetteer, board).groupBy(
            "url"
        )
        pages = pages.agg(
            F.min("ts").alias("first_ts"), first_valid_page().alias("page")
        )
        merged = materialize_as_parquet(
            _merge_fetches(store, pages), "arrivals", COMPRESSION
        )
        merged = _drop_id_conflicts(store, merged)
        batch_urls = merged.select("url", "is_new", "source.*")
        commit(
            upsert={
                POSTINGS: _build_posting_upserts(store, merged),
                INGESTED: batch_urls,
            }
        )

    stream.apply_batches(stream.read(FETCH_LOG), process_batch)
    ingested = store.read(INGESTED)
    return (
        select_rows(store.read(POSTINGS), lambda df: df.join(ingested, "url"), "is_new")
        .chosen()
        .select("url", "id", "is_new", *PAGE_FIELDS, "scraped_at", "extraction_status")
    )


def stream_extract(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pace: Pace = TRIGGER_ONCE,
    model: Model | None = None,
    now: datetime = DEFAULT_RUN_TIME,
    board: BoardConfig = BoardConfig(),
) -> DataFrame:
    """Extract records from incoming postings, reusing earlier batches' records for duplicate text.

    Consumes both the data directory and other jobs' writes to the store. For an existing posting,
    the stored version is used and only its status is updated; new postings are inserted. Each batch
    also includes all older pending postings, so duplicates are processed in order regardless of
    batch boundaries. Returns the outcome of every posting processed so far.
    """
    store = Store(spark, data_dir, store_dir)
    stream = Stream(store, "extract", pace)
    model, roles = model or inputs.load_recorded_model(store), inputs.roles(
        store, board
    )

    def process_batch(stored: DataFrame, landed: DataFrame, commit: Callable) -> None:
        postings = store.read(POSTINGS)
        records = store.read(RECORDS)
        new_postings = landed.join(postings, "id", "left_anti").dropDuplicates(["id"])
        new_postings = materialize_as_parquet(
            new_postings, "landed-postings", COMPRESSION
        )
        no_new_postings = new_postings.isEmpty()
        postings = postings if no_new_postings else postings.unionByName(new_postings)
        max_key = get_pending_extractions(union_by_name([stored, landed])).agg(
            F.max(discovery_sort_key())
        )
        pending = get_pending_extractions(postings).filter(
            discovery_sort_key() <= materialize(max_key).scalar()
        )
        # The stream also reads its own writes, which must not trigger further writes.
        if no_new_postings and pending.isEmpty():
            return
        skipped = store.read(OUTCOMES).filter(col("outcome") == "skipped")
        skipped = skipped.join(records, "id", "left_semi")
        queue = select_rows(
            pending,
            lambda df: df.join(skipped, "id", "left_anti").dropDuplicates(["id"]),
        ).chosen()
        if no_new_postings and queue.isEmpty():
            return
        outcomes = extraction.extract(queue, postings, records, model, roles)
        outcomes = materialize_as_parquet(outcomes, "outcomes", COMPRESSION)
        changes = build_extraction_changes(queue, outcomes, now)
        if not no_new_postings:
            unchanged = select_by_keys(
                new_postings, changes["delete"][POSTINGS].select("id")
            ).others()
            changes["append"][POSTINGS] = union_by_name(
                [changes["append"][POSTINGS], unchanged]
            )
        commit(**changes, upsert={OUTCOMES: outcomes})

    stream.follow(POSTINGS, (WHOLE, ADDED, CHANGED), process_batch)
    records = store.read(RECORDS).withColumnRenamed("id", "made_for")
    join_cond = (col("id") == col("made_for")) & col("outcome").isin(
        "copied", "inferred"
    )
    return (
        store.read(OUTCOMES)
        .join(records, join_cond, "left")
        .select(*extraction.OUTCOME_COLUMNS)
    )


def _backdate_postings(store: Store, first_seen_urls: DataFrame) -> DataFrame:
    """Return the discovered postings whose ``scraped_at`` is backdated by a late-arriving page."""
    backdated = (
        store.read(DISCOVERED)
        .join(first_seen_urls, "url")
        .filter(col("fetched_at") < col("scraped_at"))
        .select("url", col("fetched_at").alias("scraped_at"))
    )
    backdated = materialize_as_parquet(backdated, "redated")
    return (
        store.look_up(POSTINGS, backdated.select("url"))
        .drop("scraped_at")
        .join(backdated, "url")
    )


def _merge_fetches(store: Store, pages: DataFrame) -> DataFrame:
    """Return the merged posting for each URL in the batch, with the ``source`` fetch of its text.

    Page fields are populated only where ``is_filled`` is true. Stored text is never shuffled, and
    every join uses ``url`` as its key, so incoming text is not reshuffled.
    """
    source = when(col("ts").isNotNull(), fetch_sort_key()).alias("source")
    history = store.read(INGESTED).select("url", "is_new", source)
    stored = store.read(POSTINGS).withColumn("was_shell", is_shell()).drop(*PAGE_FIELDS)
    joined = pages.join(stored, "url", "left").join(history, "url", "left")

    is_new = is_true(col("is_new")) | col("id").isNull()
    page = col("page")
    can_fill = coalesce(page.fetch < col("source"), "was_shell") | col("id").isNull()
    should_fill = page.isNotNull() & can_fill
    first_seen = when(is_new, least("first_ts", "scraped_at")).otherwise(
        col("scraped_at")
    )
    return joined.withColumns(
        {
            **{name: when(should_fill, page[name]) for name in PAGE_FIELDS},
            "id": coalesce("id", md5("url")),
            "scraped_at": first_seen,
            "extraction_status": coalesce("extraction_status", lit(PENDING)),
            "source": when(should_fill, page.fetch).otherwise(col("source")),
            "was_stored": col("was_shell").isNotNull(),
            "is_new": is_new,
            "is_filled": should_fill,
            "is_touched": should_fill | ~first_seen.eqNullSafe(col("scraped_at")),
        }
    ).drop("page", "first_ts", "was_shell")


def _drop_id_conflicts(store: Store, merged: DataFrame) -> DataFrame:
    """Drop new URLs from ``merged`` whose id already belongs to another posting."""
    is_insert = ~col("was_stored")
    existing_ids = bloom_prefilter(
        store.read(POSTINGS).select("id"), merged.filter(is_insert).select("id")
    )
    return select_rows(
        merged, lambda df: df.filter(is_insert).join(existing_ids, "id", "semi")
    ).others()


def _build_posting_upserts(store: Store, merged: DataFrame) -> DataFrame:
    """Build the full rows to upsert. Postings that are only backdated keep their page fields."""
    upserts = merged.filter("is_touched")
    keeps_fields = col("was_stored") & ~col("is_filled")
    backdated = upserts.filter(keeps_fields).drop(*PAGE_FIELDS)
    if not backdated.isEmpty():
        stored = store.look_up(POSTINGS, backdated.select("url"))
        fields = stored.select(
            coalesce("id", md5("url")).alias("id"), "url", *PAGE_FIELDS
        )
        backdated = backdated.distinct().join(fields, ["id", "url"])
        upserts = union_by_name([upserts.filter(~keeps_fields), backdated])
    return upserts.fillna("", ["body_text"])
