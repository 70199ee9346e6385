"""Tests for discovery, hydration and crawl health against pure-Python reference implementations."""

from collections import Counter, defaultdict

import pytest

from jobloom.operators import hydration
from jobloom.plans import crawl, scrape
from jobloom.sources.schemas import FETCH_LOG, LISTING_PAGES, POSTINGS
from jobloom.sources.store import Store
from jobloom.vocabulary import FAVOURITE_SUFFIX, SITE
from tests.support import plain_jobs
from tests.support.duck import run_statement
from tests.support.tables import (
    assert_rows_equal,
    at,
    column,
    collect_as_dicts,
    fetch,
    frame,
    load,
    md5,
    page,
    make_posting,
    write_tables,
)


def test_discovery_appends_shell_postings_once(spark, data_dir, store_dir):
    stored = load(data_dir, POSTINGS)
    shells = plain_jobs.discover(data_dir, stored)
    assert_rows_equal(scrape.discover_postings(spark, data_dir, store_dir), shells)
    assert_rows_equal(scrape.discover_postings(spark, data_dir, store_dir), [])
    assert_rows_equal(Store(spark, data_dir, store_dir).read(POSTINGS), stored + shells)


def test_discovery_skips_existing_ids_and_can_canonicalize_favourite_links(
    spark, tmp_path
):
    links = ["/tyopaikat/v/1", "/tyopaikat/v/2", f"/tyopaikat/v/2{FAVOURITE_SUFFIX}"]
    html = "".join(f'<a href="{link}">' for link in links)
    tables = {
        LISTING_PAGES: [
            {"page_id": 1, "fetched_at": at(0), "http_status": 200, "html": html}
        ],
        POSTINGS: [make_posting(md5(SITE + links[0]))],
    }
    data_dir = write_tables(tmp_path, tables)
    for canonicalize, expected in {False: links[1:], True: links[1:2]}.items():
        shells_df = scrape.discover_postings(spark, data_dir, canonicalize=canonicalize)
        assert_rows_equal(
            shells_df.select("url"), [{"url": SITE + link} for link in expected]
        )


def test_hydration_populates_shell_postings_and_is_idempotent(
    spark, data_dir, store_dir
):
    expected = plain_jobs.hydrate(data_dir, load(data_dir, POSTINGS))
    shells = [row for row in expected if "filled" in row]
    assert_rows_equal(scrape.hydrate_postings(spark, data_dir, store_dir), shells)
    scrape.hydrate_postings(spark, data_dir, store_dir)
    assert_rows_equal(Store(spark, data_dir, store_dir).read(POSTINGS), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hydration_when_shell_postings_exceed_broadcast_threshold(spark, awkward_dir):
    expected = plain_jobs.hydrate(awkward_dir, load(awkward_dir, POSTINGS))
    assert_rows_equal(
        scrape.hydrate_postings(spark, awkward_dir),
        [r for r in expected if "filled" in r],
    )


def test_posting_fails_only_if_retries_are_exhausted_before_successful_fetch(
    spark, tmp_path
):
    early = make_posting("early")
    late = make_posting("late")
    log = [
        fetch(1, None, 503, attempt=3, url=early["url"]),
        fetch(2, page("First"), url=early["url"]),
        fetch(3, page("Second"), url=early["url"]),
        fetch(4, page("Only"), url=late["url"]),
        fetch(5, None, None, attempt=3, url=late["url"]),
    ]
    data_dir = write_tables(tmp_path, {POSTINGS: [early, late], FETCH_LOG: log})
    result_df = scrape.hydrate_postings(spark, data_dir).select(
        "title", "extraction_status"
    )
    assert sorted(result_df.collect()) == [("First", "failed"), ("Only", "pending")]


def test_scrape_resumes_after_partial_failure(
    spark, awkward_dir, store_dir, monkeypatch
):
    expected = plain_jobs.scrape(awkward_dir, load(awkward_dir, POSTINGS))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(hydration, "hydrate_shells", lambda *_: 1 / 0)
        scrape.scrape_run(spark, awkward_dir, store_dir)
    assert Store(spark, awkward_dir, store_dir).read(POSTINGS).count() == len(expected)

    assert_rows_equal(
        scrape.scrape_run(spark, awkward_dir, store_dir).drop("is_new"), expected
    )
    summary_df = Store(spark, awkward_dir, store_dir).report("crawl_summary")
    assert_rows_equal(
        summary_df, run_statement("crawl_summary", awkward_dir, raw_postings=expected)
    )


def test_scrape_returns_full_postings_table(spark, sample_dir):
    expected = plain_jobs.scrape(sample_dir, load(sample_dir, POSTINGS))
    assert_rows_equal(scrape.scrape_run(spark, sample_dir), expected)


def test_backlog_is_split_into_cycles(spark):
    shells_df = frame(
        spark, POSTINGS, [make_posting(str(n), minute=-n) for n in range(5)]
    )
    backlog_df = hydration.hydration_backlog(shells_df, cycle_size=2)
    assert column(backlog_df, "cycle_no") == {"4": 1, "3": 1, "2": 2, "1": 2, "0": 3}
    assert {
        (row["backlog"], row["cycles"]) for row in collect_as_dicts(backlog_df)
    } == {(5, 3)}


@pytest.mark.usefixtures("as_on_a_cluster")
def test_discovery_progress(spark, data_dir):
    new_by_page = Counter(
        row["page_id"]
        for row in plain_jobs.discover(data_dir, load(data_dir, POSTINGS))
    )
    expected, running_totals = [], Counter()
    for listing in plain_jobs.listings(data_dir):
        links = len(listing["urls"])
        new_links = new_by_page[listing["page_id"]]
        running_totals[listing["crawl_id"]] += new_links
        counts = {
            "links": links,
            "new_links": new_links,
            "known_links": links - new_links,
        }
        expected.append(
            {**listing, **counts, "running_new": running_totals[listing["crawl_id"]]}
        )
    assert_rows_equal(crawl.discovery_progress(spark, data_dir), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_failure_streaks(spark, data_dir):
    expected = [
        {
            "crawl_id": streak[0]["crawl_id"],
            "first_seq": streak[0]["seq"],
            "last_seq": streak[-1]["seq"],
            "started_at": streak[0]["ts"],
            "ended_at": streak[-1]["ts"],
            "failures": len(streak),
            "suspected_block": len(streak) >= 30,
        }
        for streak in plain_jobs.find_streaks(data_dir)
    ]
    assert any(row["suspected_block"] for row in expected)
    assert_rows_equal(crawl.failure_streaks(spark, data_dir), expected)


def test_crawl_success_rates(spark, data_dir):
    fetches_by_crawl = defaultdict(list)
    for row in plain_jobs.fetches(data_dir):
        fetches_by_crawl[row["crawl_id"]].append(row)
    expected = []
    for crawl_id, log in fetches_by_crawl.items():
        urls = {r["url"] for r in log}
        ok_urls = {r["url"] for r in log if r["outcome"] == "ok"}
        expected.append(
            {
                "crawl_id": crawl_id,
                "attempts": len(log),
                "throttled": sum(row["http_status"] in (403, 429, 503) for row in log),
                "urls": len(urls),
                "urls_ok": len(ok_urls),
                "success_pct": 100 * len(ok_urls) / len(urls),
                "started_at": log[0]["ts"],
                "ended_at": log[-1]["ts"],
            }
        )
    assert_rows_equal(crawl.crawl_success_rates(spark, data_dir), expected)
