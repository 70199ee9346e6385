"""Test that jobs respect custom report limits and job board configuration."""

from collections import Counter

import pytest

from jobloom.operators.market import ReportLimits
from jobloom.plans import analytics, market
from jobloom.plans.full import full_run
from jobloom.sources.schemas import (
    FETCH_LOG,
    LISTING_PAGES,
    MODEL_REPLIES,
    PLACE_NAMES,
    POSTINGS,
    RECORDS,
)
from jobloom.sources.store import Store
from jobloom.streaming.full import stream_full_run
from jobloom.vocabulary import BoardConfig
from tests.support.awkward_board import PLACES
from tests.support.tables import (
    answer,
    at,
    column,
    collect_as_dicts,
    fetch,
    md5,
    page,
    write_tables,
)


def test_individual_reports_respect_limits(spark, sample_dir):
    for job in (market.top_skills, market.top_tools, market.geographic_distribution):
        assert job(spark, sample_dir, limit=23).count() == 23
    assert market.top_skills_by_seniority(spark, sample_dir, limit=2).count() == 8
    pairs_df = market.skill_cooccurrence(spark, sample_dir, limit=30)
    counts = sorted(row.n for row in pairs_df.collect())
    frequent_pairs_df = market.skill_cooccurrence(
        spark, sample_dir, min_count=counts[-3]
    )
    assert len(counts) == 30 and frequent_pairs_df.count() == sum(
        n >= counts[-3] for n in counts
    )


def test_analytics_run_respects_all_limits(spark, sample_dir):
    limits = ReportLimits(
        skills=1, tools=2, locations=3, skills_per_tier=4, min_pair_count=10**6
    )
    reports_df = analytics.analytics_run(spark, sample_dir, limits=limits)
    row_counts = Counter(row.report for row in reports_df.collect())
    expected = {"pairs": 0, "skills": 1, "tools": 2, "locations": 3, "skills_mid": 4}
    assert {name: row_counts[name] for name in expected} == expected


@pytest.mark.parametrize("job", [full_run, stream_full_run])
def test_full_run_uses_custom_board_config(spark, tmp_path, store_dir, job):
    board = BoardConfig(
        site="https://work.example",
        advert_paths=["/job/"],
        bad_title_words=["expired"],
        place_endings=["(Suomi)"],
        title_keywords={"Senior": ["hunter"]},
    )
    valid_url, expired_url = (f"https://work.example/job/{n}" for n in (1, 2))
    listing_html = (
        '<a href="/job/1"></a><a href="/job/2"></a><a href="/tyopaikat/v/3"></a>'
    )
    tables = {
        LISTING_PAGES: [
            {
                "page_id": 1,
                "fetched_at": at(0),
                "http_status": 200,
                "html": listing_html,
            }
        ],
        FETCH_LOG: [
            fetch(
                1,
                page("Junior Error Hunter", "<h2>Sijainti</h2><p>Oulu (Suomi)</p>"),
                url=valid_url,
            ),
            fetch(2, page("Expired"), url=expired_url),
        ],
        MODEL_REPLIES: [
            {
                "reply_id": 1,
                "id": md5(valid_url),
                "replied_at": at(0),
                "raw_output": answer(),
            }
        ],
        PLACE_NAMES: PLACES,
    }
    input_dir = write_tables(tmp_path / "data", tables)
    job(spark, input_dir, store_dir, board=board)
    store = Store(spark, input_dir, store_dir)
    assert column(store.read(POSTINGS), "location", key="url") == {
        valid_url: "Oulu",
        expired_url: None,
    }
    assert [row["seniority"] for row in collect_as_dicts(store.read(RECORDS))] == [
        "Senior"
    ]
