"""Tests for purging duplicates and for comparing and restoring snapshots."""

from collections import defaultdict

import pytest

from jobloom.operators.market import ReportLimits
from jobloom.plans import maintenance
from jobloom.sources.schemas import DEAD_LETTERS, POSTINGS, RECORDS, STORED_TABLES
from jobloom.sources.snapshots import list_snapshots, save_snapshot
from jobloom.sources.store import Store
from tests.support.duck import run_statement
from tests.support.tables import (
    assert_rows_equal,
    at,
    frame,
    load,
    make_posting,
    record,
    write_tables,
)


def map_duplicates_to_survivors(
    data_dir: str, dedup_key: str, policy: str
) -> dict[str, str]:
    finnish_ids = {
        row["id"] for row in load(data_dir, RECORDS) if row["finnish_language_required"]
    }
    groups = defaultdict(list)
    for row in (row for row in load(data_dir, POSTINGS) if row["body_text"]):
        sort_key = (
            policy == "first_seen" or row["id"] not in finnish_ids,
            row["scraped_at"],
            row["id"],
        )
        if dedup_key == "content" and row["content_hash"]:
            groups[row["content_hash"]].append(sort_key)
        elif dedup_key == "title" and row["title"] not in (None, "", "Unknown"):
            groups[row["title"].lower().strip()].append(sort_key)
    return {
        sort_key[2]: min(group)[2]
        for group in groups.values()
        for sort_key in sorted(group)[1:]
    }


@pytest.mark.parametrize(
    ("dedup_key", "policy"), [("title", "prefer_finnish"), ("content", "first_seen")]
)
def test_purge_deletes_duplicates_and_can_be_rolled_back(
    spark, data_dir, store_dir, dedup_key, policy
):
    survivor_by_id = map_duplicates_to_survivors(data_dir, dedup_key, policy)
    original = [
        {**row, "table_name": t.name}
        for t in STORED_TABLES
        for row in load(data_dir, t)
    ]
    options = {"dedup_key": dedup_key, "policy": policy}
    deleted = [
        {**r, "survivor_id": survivor_by_id[r["id"]]}
        for r in original
        if r["id"] in survivor_by_id
    ]
    assert_rows_equal(
        maintenance.purge_duplicates(spark, data_dir, store_dir, **options), deleted
    )

    store = Store(spark, data_dir, store_dir)
    remaining = {}
    for table in STORED_TABLES:
        remaining[table.name] = [
            row for row in load(data_dir, table) if row["id"] not in survivor_by_id
        ]
        assert_rows_equal(store.read(table), remaining[table.name])
    assert_rows_equal(
        store.report("market"), run_statement("analytics_run", data_dir, **remaining)
    )
    assert_rows_equal(store.report("deduplication"), [options])

    (backup_id,) = list_snapshots(store)
    assert_rows_equal(
        maintenance.restore_snapshot(spark, data_dir, store_dir, run_id=backup_id),
        original,
    )


def test_purge_is_idempotent(spark, awkward_dir, store_dir):
    assert not maintenance.purge_duplicates(spark, awkward_dir, store_dir).isEmpty()
    assert maintenance.purge_duplicates(
        spark, awkward_dir, store_dir, limits=ReportLimits(1)
    ).isEmpty()
    market_df = Store(spark, awkward_dir, store_dir).report("market")
    assert market_df.filter("report = 'skills'").count() == 1
    with pytest.raises(ValueError, match="Choose a key"):
        maintenance.purge_duplicates(spark, awkward_dir, store_dir, dedup_key="url")


def test_compare_snapshots_reports_exact_differences(spark, tmp_path, store_dir):
    before = {
        POSTINGS: [
            make_posting("same", "x"),
            make_posting("gone"),
            make_posting("text", None),
            make_posting("time"),
        ],
        RECORDS: [
            record("order"),
            record("list", skills=None),
            record("case", seniority="mid"),
        ],
    }
    after = {
        POSTINGS: [
            make_posting("same", "x"),
            make_posting("text", "", title=" "),
            make_posting("time", minute=2e-8),
        ],
        RECORDS: [
            record("order", skills=["Scala", "SQL"]),
            record("list", skills=[]),
            record("case"),
        ],
        DEAD_LETTERS: [{"id": "new", "failed_at": at(0)}],
    }
    store = Store(spark, write_tables(tmp_path / "data", before), store_dir)
    save_snapshot(store, "one")
    save_snapshot(
        store,
        "two",
        {table: frame(spark, table, rows) for table, rows in after.items()},
    )

    def diff_snapshots(from_run_id: str, to_run_id: str) -> dict:
        run_ids = {"run_id": from_run_id, "to_run_id": to_run_id}
        rows = maintenance.compare_snapshots(
            spark, store.data_dir, store_dir, **run_ids
        ).collect()
        return {
            row.id: (row.table_name, row.change, *row.changed_columns) for row in rows
        }

    changed = {
        "text": (POSTINGS.name, "changed", "body_text", "title"),
        "time": (POSTINGS.name, "changed", "scraped_at"),
        "order": (RECORDS.name, "changed", "skills"),
        "list": (RECORDS.name, "changed", "skills"),
        "case": (RECORDS.name, "changed", "seniority"),
    }
    forward_diff = {
        "gone": (POSTINGS.name, "removed"),
        "new": (DEAD_LETTERS.name, "added"),
    }
    reverse_diff = {
        "gone": (POSTINGS.name, "added"),
        "new": (DEAD_LETTERS.name, "removed"),
    }
    assert diff_snapshots("one", "two") == changed | forward_diff
    assert diff_snapshots("two", "one") == changed | reverse_diff
    assert diff_snapshots("two", "two") == {}
    with pytest.raises(FileNotFoundError):
        diff_snapshots("one", "three")
    with pytest.raises(FileNotFoundError):
        maintenance.restore_snapshot(spark, store.data_dir, store_dir, run_id="three")
    assert Store(spark, store.data_dir, store_dir).version == 0
