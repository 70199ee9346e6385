"""Classify the attempts in the fetch log and extract fields from their pages.

Pages are parsed in the scan stage. Log rows are deduplicated only after the HTML column is
dropped, so the HTML is never shuffled. Results have one row per ``crawl_id`` and ``seq``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, md5, when

from jobloom.functions import page_fields
from jobloom.functions.basic import first_matching_condition
from jobloom.functions.fetches import (
    blocked_reason,
    fetch_outcome,
    is_valid_title,
    has_page_response,
)
from jobloom.functions.outline import parse_outline
from jobloom.functions.places import canonical_city
from jobloom.functions.text import null_to_empty
from jobloom.operators.shaping import with_computed
from jobloom.sources.lookups import Gazetteer
from jobloom.sources.schemas import FETCH_LOG
from jobloom.vocabulary import BoardConfig


def flag_blocked_pages(fetches: DataFrame) -> DataFrame:
    """Flag fetched pages that are stubs or login walls, and give the reason."""
    flagged = fetches.filter(has_page_response()).withColumn(
        "reason", blocked_reason(col("html"))
    )
    return _deduplicate_fetches(
        flagged, col("reason").isNotNull().alias("blocked"), "reason"
    )


def extract_titles(fetches: DataFrame, board: BoardConfig = BoardConfig()) -> DataFrame:
    """Extract the title of each fetched page and flag whether it is a valid job title."""
    pages = _with_page_outline(fetches, until="h1").withColumn(
        "title", page_fields.title(col("page"))
    )
    has_valid_title = is_valid_title(col("title"), board.bad_title_words)
    return _deduplicate_fetches(pages, "title", has_valid_title.alias("valid"))


def classify_fetches(
    fetches: DataFrame, board: BoardConfig = BoardConfig()
) -> DataFrame:
    """Return every fetch attempt with its ``ts``, ``url``, ``http_status`` and ``outcome``."""
    return _deduplicate_fetches(
        _parse_and_classify(fetches, board, until="h1"),
        "ts",
        "url",
        "http_status",
        "outcome",
    )


def extract_main_text(fetches: DataFrame) -> DataFrame:
    """Extract the main container of each fetched page, with its text and content hash."""
    extracted = with_computed(
        _with_page_outline(fetches), main=page_fields.extract_main_content(col("page"))
    )
    return _deduplicate_fetches(
        extracted, "main.*", md5("main.body_text").alias("content_hash")
    )


def extract_labelled_fields(fetches: DataFrame) -> DataFrame:
    """Extract the trade name and location listed under headings on each fetched page."""
    page = col("page")
    return _deduplicate_fetches(
        _with_page_outline(fetches),
        page_fields.trade_name(page).alias("trade_name"),
        page_fields.place_text(page).alias("place_text"),
    )


def extract_company(fetches: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Extract the employer from each fetched page."""
    company = page_fields.company(col("page"), gazetteer.scan_order)
    return _deduplicate_fetches(_with_page_outline(fetches), company.alias("company"))


def extract_location(fetches: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Extract the job location from each fetched page: its source, raw text and canonical city."""
    pages = _with_location(_with_page_outline(fetches), gazetteer)
    return _deduplicate_fetches(pages, "source", "raw_place", "location")


def extract_registry_id(fetches: DataFrame) -> DataFrame:
    """Extract the employer's business registry number from each fetched page."""
    registry_id = page_fields.registry_id(col("page"))
    return _deduplicate_fetches(
        _with_page_outline(fetches), registry_id.alias("registry_id")
    )


def parse_pages(
    fetches: DataFrame, gazetteer: Gazetteer, board: BoardConfig = BoardConfig()
) -> DataFrame:
    """Return every fetch attempt with its ``outcome`` and, if that is 'ok', all page fields.

    ``reason`` explains why a fetched page was rejected. Each page is parsed once.
    Duplicate rows are kept, as they do not affect which valid page comes first for a URL.
    """
    page = col("page")
    classified = _parse_and_classify(fetches, board).withColumn(
        "page", when(col("outcome") == "ok", page)
    )
    extracted = with_computed(
        _with_location(classified, gazetteer),
        main=page_fields.extract_main_content(page),
    )
    bad_title_reason = when(col("outcome") == "bad_title", col("outcome"))
    return extracted.select(
        *FETCH_LOG.key,
        "ts",
        "url",
        "outcome",
        coalesce("reason", bad_title_reason).alias("reason"),
        "title",
        page_fields.company(page, gazetteer.scan_order).alias("company"),
        "location",
        page_fields.registry_id(page).alias("registry_id"),
        "main.body_text",
        md5("main.body_text").alias("content_hash"),
    )


def _with_page_outline(fetches: DataFrame, until: str | None = None) -> DataFrame:
    return fetches.filter(has_page_response()).withColumn(
        "page", parse_outline(null_to_empty(col("html")), until)
    )


def _parse_and_classify(
    fetches: DataFrame, board: BoardConfig, until: str | None = None
) -> DataFrame:
    """Add the outcome to every attempt. Only pages that were fetched and not blocked are parsed."""
    html, reason = col("html"), col("reason")
    has_valid_title = is_valid_title(col("title"), board.bad_title_words)
    return (
        with_computed(fetches, reason=when(has_page_response(), blocked_reason(html)))
        .withColumn(
            "page",
            parse_outline(when(has_page_response() & reason.isNull(), html), until),
        )
        .withColumn("title", page_fields.title(col("page")))
        .transform(with_computed, outcome=fetch_outcome(reason, has_valid_title))
    )


def _with_location(pages: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    page = col("page")
    labelled_place = col("place_text")
    raw_place = col("raw_place")
    scanned_place = page_fields.find_location_in_blocks(page, gazetteer.scan_order)
    source = first_matching_condition(
        {"label": labelled_place.isNotNull(), "scan": raw_place.isNotNull()}
    )
    return (
        pages.withColumn("place_text", page_fields.place_text(page))
        .withColumn("raw_place", coalesce(labelled_place, scanned_place))
        .withColumns(
            {
                "source": source.otherwise("none"),
                "location": canonical_city(raw_place, gazetteer),
            }
        )
    )


def _deduplicate_fetches(df: DataFrame, *columns: str | Column) -> DataFrame:
    return df.select(*FETCH_LOG.key, *columns).dropDuplicates(list(FETCH_LOG.key))
