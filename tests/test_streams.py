"""Streams match batch results regardless of row order, batching, duplicates or restarts."""

import random
from operator import itemgetter
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from jobloom.plans import DEFAULT_RUN_TIME
from jobloom.sources.schemas import (
    FETCH_LOG,
    LISTING_PAGES,
    MODEL_REPLIES,
    POSTINGS,
    RECORDS,
    STATUS_CHANGES,
    STORED_TABLES,
    Table,
)
from jobloom.sources.store import Store
from jobloom.sources.tables import table_path
from jobloom.streaming import ingest, monitors, routing
from jobloom.streaming.full import stream_full_run
from jobloom.streaming.runner import Pace
from tests.support import plain_jobs
from tests.support.awkward_board import generate_edge_case_tables
from tests.support.duck import run_statement
from tests.support.tables import (
    assert_rows_equal,
    column,
    fetch,
    load,
    load_deduplicated,
    md5,
    page,
    make_posting,
    to_arrow,
    write_tables,
)


def write_stream_batch(folder: str, table: Table, rows: list[dict]) -> None:
    source_dir = Path(table_path(folder, table))
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow(table, rows), source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
    )


def write_tables_with_holdout(table: Table, folder: Path) -> tuple[str, list[dict]]:
    tables = generate_edge_case_tables()
    holdout_rows = tables.pop(table)
    return write_tables(folder, tables), holdout_rows


def alerts(folder: str) -> list[dict]:
    return [
        {
            "crawl_id": streak[0]["crawl_id"],
            "first_seq": streak[0]["seq"],
            "alert_seq": streak[29]["seq"],
            "alert_at": streak[29]["ts"],
            "failures": len(streak),
        }
        for streak in plain_jobs.find_streaks(folder)
        if len(streak) >= 30
    ]


def routed(folder: str) -> list[dict]:
    stats_by_id = {}
    replies = load_deduplicated(folder, MODEL_REPLIES)
    for reply in sorted(replies, key=itemgetter("replied_at", "reply_id")):
        cause = plain_jobs.get_rejection_cause(reply["raw_output"])
        stats = stats_by_id.setdefault(
            reply["id"], {"id": reply["id"], "accepted": 0, "rejected": 0}
        )
        stats["rejected" if cause else "accepted"] += 1
        stats |= {"last_reply_id": reply["reply_id"], "last_cause": cause}
    return list(stats_by_id.values())


STREAM_CASES = [
    (
        ingest.stream_discover,
        LISTING_PAGES,
        lambda d: plain_jobs.discover(d, load(d, POSTINGS)),
    ),
    (
        ingest.stream_ingest,
        FETCH_LOG,
        lambda d: plain_jobs.ingest(d, load(d, POSTINGS)),
    ),
    (monitors.stream_block_alerts, FETCH_LOG, alerts),
    (
        monitors.stream_fetch_health,
        FETCH_LOG,
        lambda d: run_statement("stream_fetch_health", d),
    ),
    (
        monitors.stream_progress,
        STATUS_CHANGES,
        lambda d: run_statement("stream_progress", d),
    ),
    (
        monitors.stream_skill_demand,
        RECORDS,
        lambda d: run_statement("stream_skill_demand", d),
    ),
    (routing.stream_reply_routing, MODEL_REPLIES, routed),
]
parametrize_streams = pytest.mark.parametrize(
    ("job", "feed", "expected"),
    STREAM_CASES,
    ids=[job.__name__ for job, *_ in STREAM_CASES],
)


@parametrize_streams
@pytest.mark.usefixtures("as_on_a_cluster")
def test_stream_matches_batch_result(spark, sample_dir, job, feed, expected):
    assert_rows_equal(job(spark, sample_dir), expected(sample_dir))


@parametrize_streams
def test_stream_handles_out_of_order_rows_and_batch_replay(
    spark, awkward_dir, tmp_path, store_dir, job, feed, expected
):
    folder, rows = write_tables_with_holdout(feed, tmp_path / "data")
    random.Random(5).shuffle(rows)
    job(spark, folder, store_dir)
    write_stream_batch(folder, feed, rows[0::3])
    job(spark, folder, store_dir)

    # Delete the checkpoint commit file so Spark treats the batch as incomplete and replays it.
    (commit_file,) = Path(store_dir).glob("streams/*/commits/0")
    commit_file.unlink()
    commit_file.with_name(".0.crc").unlink()
    write_stream_batch(folder, feed, rows[1::3])
    write_stream_batch(folder, feed, rows[2::3])
    assert_rows_equal(
        job(spark, folder, store_dir, pace=Pace(files_per_batch=1)),
        expected(awkward_dir),
    )


def test_late_rows_extend_and_retract_alerts(spark, tmp_path, store_dir):
    folder = write_tables(tmp_path / "data", {})

    def get_alerts_after_batch(*rows: dict) -> list[tuple]:
        write_stream_batch(folder, FETCH_LOG, list(rows))
        alerts_df = monitors.stream_block_alerts(spark, folder, store_dir, threshold=3)
        return sorted(alerts_df.select("first_seq", "alert_seq", "failures").collect())

    blocked_fetches = [fetch(seq, None, 403) for seq in (1, 2, 3, 20, 40, 60)]
    assert get_alerts_after_batch(*blocked_fetches, fetch(4, page())) == [
        (1, 3, 3),
        (20, 60, 3),
    ]
    assert get_alerts_after_batch(fetch(10, page("404")), blocked_fetches[-1]) == [
        (1, 3, 3),
        (10, 40, 4),
    ]
    assert get_alerts_after_batch(fetch(30, page())) == [(1, 3, 3)]


def test_block_alerts_scan_only_affected_and_adjacent_partitions(
    spark, tmp_path, store_dir, monkeypatch
):
    monkeypatch.setattr(monitors, "SPAN_BITS", 3)
    monkeypatch.setattr(monitors, "scan", Mock(wraps=monitors.scan))
    folder = write_tables(tmp_path / "data", {})
    fetch_log = [
        fetch(n, None, 403) if n % 20 else fetch(n, page())
        for n in range(100)
        if n != 50
    ]
    write_stream_batch(
        folder, FETCH_LOG, fetch_log + [{**row, "crawl_id": 2} for row in fetch_log]
    )
    monitors.stream_block_alerts(spark, folder, store_dir, threshold=9)
    write_stream_batch(folder, FETCH_LOG, [fetch(50, page())])
    alerts_df = monitors.stream_block_alerts(spark, folder, store_dir, threshold=9)

    scanned_paths = monitors.scan.call_args.args[2]
    assert sorted(Path(path).name for path in scanned_paths) == [
        "part=1_5",
        "part=1_6",
        "part=1_7",
    ]
    failures = [
        column(alerts_df.filter(f"crawl_id = {n}"), "failures", "first_seq")
        for n in (1, 2)
    ]
    unchanged_streaks = {1: 19, 21: 19, 61: 19, 81: 19}
    assert failures == [
        unchanged_streaks | {41: 9, 51: 9},
        unchanged_streaks | {41: 18},
    ]


def test_crash_before_commit_causes_no_data_loss(
    spark, awkward_dir, store_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("jobloom.sources.files.Location.create_text", lambda *_: 1 / 0)
        monitors.stream_skill_demand(spark, awkward_dir, store_dir)
    demand_df = monitors.stream_skill_demand(spark, awkward_dir, store_dir)
    assert_rows_equal(demand_df, run_statement("stream_skill_demand", awkward_dir))


def test_stream_extract_matches_batch_result(spark, sample_dir):
    expected = plain_jobs.extract(
        sample_dir, load(sample_dir, POSTINGS), load(sample_dir, RECORDS)
    )
    assert_rows_equal(ingest.stream_extract(spark, sample_dir), expected)


def test_stream_extract_deduplicates_within_and_across_batches(
    spark, awkward_dir, tmp_path, store_dir
):
    initial_tables = [load(awkward_dir, table) for table in STORED_TABLES]
    Store(spark, awkward_dir, store_dir).commit()
    folder, rows = write_tables_with_holdout(POSTINGS, tmp_path / "data")
    rows.sort(key=itemgetter("scraped_at", "id"))
    for batch in (rows[:70], rows[:150] + rows[100:150], rows[150:]):
        write_stream_batch(folder, POSTINGS, batch)
        result_df = ingest.stream_extract(spark, folder, store_dir)

    outcomes = plain_jobs.extract(awkward_dir, *initial_tables[:2])
    assert_rows_equal(result_df, outcomes)
    expected_tables = plain_jobs.apply_outcomes(
        outcomes, *initial_tables, DEFAULT_RUN_TIME
    )
    for table, expected in zip(STORED_TABLES, expected_tables, strict=True):
        assert_rows_equal(Store(spark, folder, store_dir).read(table), expected)


def test_preexisting_duplicate_postings_produce_one_record_each(
    spark, awkward_dir, tmp_path, store_dir
):
    initial_tables = [load(awkward_dir, table) for table in STORED_TABLES]
    folder, rows = write_tables_with_holdout(POSTINGS, tmp_path / "data")
    rows.sort(key=itemgetter("scraped_at", "id"))
    for batch in (rows[:100], rows[:100], rows[100:]):
        write_stream_batch(folder, POSTINGS, batch)
    result_df = ingest.stream_extract(
        spark, folder, store_dir, pace=Pace(files_per_batch=1)
    )

    outcomes = plain_jobs.extract(awkward_dir, *initial_tables[:2])
    assert_rows_equal(result_df, outcomes)
    expected_records = plain_jobs.apply_outcomes(
        outcomes, *initial_tables, DEFAULT_RUN_TIME
    )[1]
    assert_rows_equal(Store(spark, folder, store_dir).read(RECORDS), expected_records)


def test_url_id_collision_does_not_overwrite_existing_posting(
    spark, tmp_path, store_dir
):
    existing_posting = make_posting(md5(fetch(1)["url"]), "its own text")
    tables = {POSTINGS: [existing_posting], FETCH_LOG: [fetch(1, page())]}
    folder = write_tables(tmp_path / "data", tables)
    assert_rows_equal(ingest.stream_ingest(spark, folder, store_dir), [])
    assert_rows_equal(
        Store(spark, folder, store_dir).read(POSTINGS), [existing_posting]
    )


def compute_expected_stream_results(
    folder: str, tables: list[list[dict]]
) -> tuple[list[dict], list[list[dict]]]:
    """Apply the feeds in ``folder`` to ``tables``; return the outcomes and three updated tables."""
    postings = tables[0] + plain_jobs.discover(folder, tables[0])
    postings_by_id = {row["id"]: row for row in postings}
    for row in plain_jobs.ingest(folder, postings):
        if not (row["is_new"] and row["id"] in postings_by_id):
            postings_by_id[row["id"]] = row
    postings = list(postings_by_id.values())
    outcomes = plain_jobs.extract(folder, postings, tables[1])
    return outcomes, plain_jobs.apply_outcomes(
        outcomes, postings, *tables[1:], DEFAULT_RUN_TIME
    )


def assert_store_matches(store: Store, expected_tables: list[list[dict]]) -> None:
    for table, expected in zip(STORED_TABLES, expected_tables, strict=True):
        assert_rows_equal(store.read(table), expected)
    expected_demand = run_statement(
        "stream_skill_demand", store.root, structured_insights=expected_tables[1]
    )
    assert_rows_equal(store.read(monitors.TERM_DEMAND), expected_demand)


def test_full_run_chains_streams_and_preserves_posting_text(
    spark, sample_dir, store_dir
):
    outcomes, expected_tables = compute_expected_stream_results(
        sample_dir, [load(sample_dir, t) for t in STORED_TABLES]
    )
    records_by_id = {row["id"]: row for row in expected_tables[1]}
    outcomes_by_id = {
        r["id"]: {"outcome": r["outcome"], "cause": r.get("cause")} for r in outcomes
    }
    expected = [
        records_by_id.get(row["id"], {}) | row | outcomes_by_id.get(row["id"], {})
        for row in expected_tables[0]
    ]
    assert_rows_equal(stream_full_run(spark, sample_dir, store_dir), expected)
    assert_store_matches(Store(spark, sample_dir, store_dir), expected_tables)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_full_run_resumes_after_crash_and_ingests_new_pages(
    spark, awkward_dir, tmp_path, store_dir, monkeypatch
):
    source_tables = generate_edge_case_tables()
    feeds = {feed: source_tables.pop(feed) for feed in (LISTING_PAGES, FETCH_LOG)}
    folder = write_tables(tmp_path / "data", source_tables)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("jobloom.sources.files.Location.create_text", lambda *_: 1 / 0)
        stream_full_run(spark, folder, store_dir)
    assert list(Path(store_dir).glob(f"{RECORDS.name}/*-added/*.parquet"))

    stream_full_run(spark, folder, store_dir)
    empty_feeds_dir = write_tables(
        tmp_path / "before", source_tables | dict.fromkeys(feeds, [])
    )
    expected_tables = compute_expected_stream_results(
        empty_feeds_dir, [load(awkward_dir, t) for t in STORED_TABLES]
    )[1]
    assert_store_matches(Store(spark, folder, store_dir), expected_tables)

    for feed, rows in feeds.items():
        write_stream_batch(folder, feed, rows[1::2])
        write_stream_batch(folder, feed, rows[0::2])
    stream_full_run(spark, folder, store_dir)
    assert_store_matches(
        Store(spark, folder, store_dir),
        compute_expected_stream_results(awkward_dir, expected_tables)[1],
    )
    version = Store(spark, folder, store_dir).version
    stream_full_run(spark, folder, store_dir)
    assert Store(spark, folder, store_dir).version == version
