"""Row-by-row Python reference implementations of jobs that cannot be expressed in SQL."""

import json
from collections import defaultdict
from functools import cache
from operator import itemgetter

from jobloom.sources.schemas import (
    FETCH_LOG,
    LISTING_PAGES,
    MODEL_REPLIES,
    PAGE_FIELDS,
    PLACE_NAMES,
    RECORD_FIELDS,
)
from jobloom.vocabulary import FAVOURITE_SUFFIX, SENIORITY_KEYWORDS
from tests.support import plain_pages
from tests.support.duck import run_statement
from tests.support.tables import load, load_deduplicated, md5

_OUTCOME_BY_STATUS = {
    403: "denied",
    429: "retryable",
    503: "retryable",
    None: "retryable",
}


@cache
def fetches(folder: str) -> list[dict]:
    """Return deduplicated fetches in time order, with their outcomes and parsed page fields."""
    ranked_places = [
        place for place in load(folder, PLACE_NAMES) if place["scan_rank"] is not None
    ]
    scan_order = [
        place["place_name"]
        for place in sorted(ranked_places, key=itemgetter("scan_rank"))
    ]
    fetch_key = itemgetter("crawl_id", "seq")
    blocked_keys = {
        fetch_key(row)
        for row in run_statement("flag_blocked_pages", folder)
        if row["blocked"]
    }
    rows = sorted(
        load_deduplicated(folder, FETCH_LOG), key=itemgetter("ts", "crawl_id", "seq")
    )
    for row in rows:
        status = row["http_status"]
        if status == 200:
            row |= plain_pages.parse_page(row["html"], scan_order)
            outcome = (
                "blocked"
                if fetch_key(row) in blocked_keys
                else "ok" if row["valid"] else "bad_title"
            )
        else:
            outcome = _OUTCOME_BY_STATUS.get(status) or (
                "error" if status >= 400 else "other"
            )
        row["outcome"] = (
            "exhausted" if outcome == "retryable" and row["attempt"] >= 3 else outcome
        )

    raw_locations = [{"location": row.get("raw_place")} for row in rows]
    normalized_places = run_statement(
        "normalize_places", folder, raw_postings=raw_locations
    )
    city_by_location = {row["location"]: row["city"] for row in normalized_places}
    return [
        {**row, "location": city_by_location.get(row.get("raw_place"), "Unknown")}
        for row in rows
    ]


@cache
def listings(folder: str) -> list[dict]:
    """Return deduplicated HTTP 200 listing pages in time order, with their extracted ``urls``."""
    pages = [
        page
        for page in load_deduplicated(folder, LISTING_PAGES)
        if page["http_status"] == 200
    ]
    pages.sort(key=itemgetter("fetched_at", "page_id"))
    return [
        {**page, "urls": plain_pages.extract_advert_links(page["html"])}
        for page in pages
    ]


def discover(folder: str, postings: list[dict]) -> list[dict]:
    seen_keys = {row[key] for row in postings for key in ("id", "url")}
    placeholders = []
    for page in listings(folder):
        for url in page["urls"]:
            if seen_keys.isdisjoint((url, md5(url))):
                seen_keys.add(url)
                placeholder = {
                    "id": md5(url),
                    "url": url,
                    "body_text": "",
                    "page_id": page["page_id"],
                }
                placeholder |= {
                    "scraped_at": page["fetched_at"],
                    "extraction_status": "pending",
                }
                placeholders.append(placeholder)
    return placeholders


def hydrate(folder: str, postings: list[dict]) -> list[dict]:
    """Return all postings after hydration, with a ``filled`` flag on those that had no body text."""
    postings = [dict(row) for row in postings]
    placeholders_by_url = defaultdict(list)
    for row in postings:
        if not row["body_text"]:
            row["filled"] = False
            placeholders_by_url[row["url"].removesuffix(FAVOURITE_SUFFIX)].append(row)
    for fetch in fetches(folder):
        if fetch["outcome"] == "ok":
            for row in placeholders_by_url.pop(fetch["url"], []):
                row |= {"filled": True, **{name: fetch[name] for name in PAGE_FIELDS}}
        elif fetch["outcome"] == "exhausted":
            for row in placeholders_by_url[fetch["url"]]:
                row["extraction_status"] = "failed"
    return postings


def scrape(folder: str, postings: list[dict]) -> list[dict]:
    new_postings = [{**row, "is_new": True} for row in discover(folder, postings)]
    return hydrate(
        folder, [{**row, "is_new": False} for row in postings] + new_postings
    )


def ingest(folder: str, postings: list[dict]) -> list[dict]:
    existing_by_url = {row["url"]: {**row, "is_new": False} for row in postings}
    ingested_by_url = {}
    for fetch in fetches(folder):
        url = fetch["url"]
        placeholder = {"id": md5(url), "url": url, "is_new": True, "body_text": ""}
        placeholder |= {"scraped_at": fetch["ts"], "extraction_status": "pending"}
        row = ingested_by_url.setdefault(url, existing_by_url.get(url, placeholder))
        if fetch["outcome"] == "ok" and not row["body_text"] and "filled" not in row:
            row |= {"filled": True, **{name: fetch[name] for name in PAGE_FIELDS}}
    return list(ingested_by_url.values())


def find_streaks(folder: str) -> list[list[dict]]:
    streaks, active_streaks = [], {}
    for fetch in sorted(fetches(folder), key=itemgetter("seq")):
        if fetch["outcome"] in ("ok", "bad_title"):
            active_streaks.pop(fetch["crawl_id"], None)
        if fetch["outcome"] not in ("ok", "retryable", "other"):
            if fetch["crawl_id"] not in active_streaks:
                streaks.append(active_streaks.setdefault(fetch["crawl_id"], []))
            active_streaks[fetch["crawl_id"]].append(fetch)
    return streaks


def get_rejection_cause(text: str | None) -> str | None:
    """Validate a reply with Python's JSON parser and return the rejection cause, if any."""
    if not (text or "").strip():
        return "no_reply"
    if not 0 <= text.find("{") < text.rfind("}"):
        return "no_json"
    try:
        payload = json.loads(
            text[text.find("{") : text.rfind("}") + 1], parse_constant=int
        )
    except ValueError:
        return "bad_json"
    aliases = (
        "frameworks_tools",
        "tools_frameworks",
        "tools",
        "framework_tools",
        "frameworks",
    )
    payload["frameworks_tools"] = next(
        (payload[name] for name in aliases if name in payload), None
    )
    return (
        None
        if all(_is_valid_field(name, payload.get(name)) for name in RECORD_FIELDS)
        else "bad_schema"
    )


def _is_valid_field(name: str, value) -> bool:
    if name in ("skills", "frameworks_tools"):
        return isinstance(value, list) and all(isinstance(item, str) for item in value)
    if name in ("is_english", "finnish_language_required"):
        boolean_strings = "0 1 f t n y false true no yes off on".split()
        return (
            value.lower() in boolean_strings
            if isinstance(value, str)
            else value in (0, 1)
        )
    return isinstance(value, str)


def extract(folder: str, postings: list[dict], records: list[dict]) -> list[dict]:
    """Return each pending posting's outcome. Later postings can reuse records from the same run."""
    replies = sorted(
        load(folder, MODEL_REPLIES), key=itemgetter("replied_at", "reply_id")
    )
    latest_replies = {reply["id"]: reply for reply in replies}
    normalized = {
        row["reply_id"]: row for row in run_statement("normalize_records", folder)
    }
    records_by_id = {row["id"]: row for row in records}
    ids_by_hash = defaultdict(list)
    for row in postings:
        ids_by_hash[row.get("content_hash")].append(row["id"])

    outcomes = []
    pending = (row for row in postings if row["extraction_status"] == "pending")
    for row in sorted(pending, key=itemgetter("scraped_at", "id")):
        duplicate_ids = ids_by_hash[
            row.get("content_hash") or md5(row["body_text"] or "")
        ]
        reply, result = latest_replies.get(row["id"], {}), {
            "id": row["id"],
            "extraction_status": "done",
        }
        if row["id"] in records_by_id:
            result |= {"outcome": "skipped", "extraction_status": "pending"}
        elif source_ids := [
            posting_id for posting_id in duplicate_ids if posting_id in records_by_id
        ]:
            result = records_by_id[row["id"]] = {
                **records_by_id[min(source_ids)],
                **result,
                "outcome": "copied",
            }
        elif cause := get_rejection_cause(reply.get("raw_output")):
            result |= {
                "outcome": "failed",
                "extraction_status": "failed",
                "cause": cause,
            }
            result["raw_output"] = (reply.get("raw_output") or "").strip()
        else:
            result = {**normalized[reply["reply_id"]], **result, "outcome": "inferred"}
            result["seniority"] = _infer_seniority_from_title(
                result["seniority"], (row.get("title") or "").lower()
            )
            records_by_id[row["id"]] = result
        outcomes.append(result)
    return outcomes


def _infer_seniority_from_title(seniority: str, title: str) -> str:
    matched_levels = [
        level
        for level, keywords in SENIORITY_KEYWORDS.items()
        if any(kw in title for kw in keywords)
    ]
    return (
        matched_levels[0]
        if matched_levels and seniority in ("Mid", "Unknown")
        else seniority
    )


def apply_outcomes(outcomes, postings, records, dead_letters, now) -> list[list[dict]]:
    """Return the updated postings, records and dead letters after an extraction run."""
    status_updates = {
        row["id"]: {"extraction_status": row["extraction_status"]} for row in outcomes
    }
    new_records = [
        {**row, "extracted_at": now}
        for row in outcomes
        if row["extraction_status"] == "done"
    ]
    failed = [row for row in outcomes if row["outcome"] == "failed"]
    new_dead_letters = [
        {**row, "error_message": row["cause"], "failed_at": now} for row in failed
    ]
    return [
        [{**row, **status_updates.get(row["id"], {})} for row in postings],
        records + new_records,
        list({row["id"]: row for row in dead_letters + new_dead_letters}.values()),
    ]
