"""Tests for the store, its snapshots and the maintenance jobs that write to it."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from jobloom.plans import analytics, maintenance, places
from jobloom.sources.schemas import (
    DEAD_LETTERS,
    LEGACY_POSTINGS,
    POSTINGS,
    RECORDS,
    STATUS_CHANGES,
    STORED_TABLES,
)
from jobloom.sources.scratch import shared_dir
from jobloom.sources.snapshots import (
    back_up,
    list_snapshots,
    open_snapshot,
    save_snapshot,
)
from jobloom.sources.store import Store
from jobloom.sources.tables import read_table, scan, table_path
from jobloom.vocabulary import STATUSES
from tests.support.duck import run_statement
from tests.support.tables import (
    assert_rows_equal,
    at,
    column,
    collect_as_dicts,
    frame,
    load,
    load_deduplicated,
    make_posting,
    record,
    write_tables,
)


def inject_task_failure(df):
    return df.withColumn("id", raise_error("The task was lost.").cast("string"))


def test_missing_table_is_empty_but_missing_directory_raises(
    spark, empty_dir, awkward_dir
):
    empty_df = read_table(spark, empty_dir, RECORDS)
    assert (
        empty_df.isEmpty()
        and empty_df.dtypes == read_table(spark, awkward_dir, RECORDS).dtypes
    )
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{empty_dir}/misspelt", RECORDS)


def test_columns_missing_from_legacy_files_are_null(spark, awkward_dir):
    legacy_df = scan(spark, POSTINGS.schema, [table_path(awkward_dir, LEGACY_POSTINGS)])
    assert_rows_equal(legacy_df, load(awkward_dir, LEGACY_POSTINGS))


def test_scratch_store_uses_checkpoint_dir(spark, empty_dir):
    assert Store(spark, empty_dir).root.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_partial_commit_is_not_visible_to_readers(spark, awkward_dir, store_dir):
    store = Store(spark, awkward_dir, store_dir)
    changes = {
        RECORDS: store.read(RECORDS).limit(0),
        POSTINGS: inject_task_failure(store.read(POSTINGS)),
    }
    with pytest.raises(PySparkException):
        store.commit(replace=changes)
    assert list(Path(store_dir).glob(f"{RECORDS.name}/*/_SUCCESS"))
    for reader in (store, Store(spark, awkward_dir, store_dir)):
        assert reader.version == 0
        assert_rows_equal(reader.read(RECORDS), load(awkward_dir, RECORDS))


def test_stale_writer_cannot_commit_until_refreshed(spark, empty_dir, store_dir):
    first = Store(spark, empty_dir, store_dir)
    second = Store(spark, empty_dir, store_dir)
    first.commit(append={POSTINGS: frame(spark, POSTINGS, [make_posting("first")])})
    with pytest.raises(FileExistsError):
        second.commit(
            append={POSTINGS: frame(spark, POSTINGS, [make_posting("second")])}
        )
    assert_rows_equal(
        Store(spark, empty_dir, store_dir).read(POSTINGS), [make_posting("first")]
    )
    second.refresh()
    second.commit()
    first.refresh()
    assert first.version == 2


def test_latest_upsert_wins_and_unaffected_files_are_not_rewritten(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "my data",
        {POSTINGS: [make_posting("a", "0"), make_posting("z", "0")]},
    )
    store, text_by_id = Store(spark, data_dir, tmp_path / "my store"), {
        "a": "0",
        "y": "0",
        "z": "0",
    }
    store.commit(append={POSTINGS: frame(spark, POSTINGS, [make_posting("y", "0")])})
    for text, ids in {"1": "ab", "2": "bc", "3": "c", "4": "ad", "5": ""}.items():
        store.commit(
            upsert={
                POSTINGS: frame(
                    spark, POSTINGS, [make_posting(id_, text) for id_ in ids]
                )
            }
        )
        text_by_id |= dict.fromkeys(ids, text)
        assert_rows_equal(
            store.read(POSTINGS), [make_posting(*item) for item in text_by_id.items()]
        )

    store.commit(
        delete={
            POSTINGS: frame(
                spark, POSTINGS, [make_posting("b"), make_posting("unknown")]
            )
        }
    )
    assert set(column(store.read(POSTINGS), "body_text")) == set("acdyz")
    matched_df = store.look_up(
        POSTINGS, frame(spark, POSTINGS, [make_posting("y")]).select("url")
    )
    assert_rows_equal(matched_df, [make_posting("y", "0")])
    assert [Path(file).parent.name[:8] for file in matched_df.inputFiles()] == [
        "00000001"
    ]


@pytest.mark.parametrize("partitioned_by", [[], ["extraction_status"]])
def test_late_arriving_files_do_not_affect_store_or_backup(
    spark, tmp_path, store_dir, partitioned_by
):
    def append_posting(posting_id: str) -> None:
        writer = frame(spark, POSTINGS, [make_posting(posting_id)]).write.partitionBy(
            partitioned_by
        )
        writer.mode("append").parquet(table_path(str(tmp_path), POSTINGS))

    append_posting("a")
    store = Store(spark, tmp_path, store_dir)
    run_id = back_up(store, at(0))
    store.commit()
    append_posting("b")
    for reader in (store, open_snapshot(store, run_id)):
        assert_rows_equal(reader.read(POSTINGS), [make_posting("a")])


def test_snapshot_is_atomic_immutable_and_restorable(spark, awkward_dir, store_dir):
    store = Store(spark, awkward_dir, store_dir)
    with pytest.raises(PySparkException):
        save_snapshot(
            store, "monday", {RECORDS: inject_task_failure(store.read(RECORDS))}
        )
    assert list_snapshots(store) == []
    with pytest.raises(FileNotFoundError):
        open_snapshot(store, "monday")

    maintenance.back_up_store(spark, awkward_dir, store_dir, run_id="monday")
    with pytest.raises(FileExistsError):
        save_snapshot(store, "monday")
    with pytest.raises(ValueError):
        save_snapshot(store, "../elsewhere")

    maintenance.reset_extraction(spark, awkward_dir, store_dir)
    maintenance.restore_snapshot(spark, awkward_dir, store_dir, run_id="monday")
    for table in STORED_TABLES:
        assert_rows_equal(
            Store(spark, awkward_dir, store_dir).read(table), load(awkward_dir, table)
        )


def test_reset_updates_only_status_of_postings_and_is_idempotent(
    spark, awkward_dir, store_dir
):
    maintenance.reset_extraction(spark, awkward_dir, store_dir)
    rerun_df = maintenance.reset_extraction(spark, awkward_dir, store_dir)
    assert {row["rows_changed"] for row in collect_as_dicts(rerun_df)} == {0}
    store = Store(spark, awkward_dir, store_dir)
    pending = [
        {**row, "extraction_status": "pending"} for row in load(awkward_dir, POSTINGS)
    ]
    assert_rows_equal(store.read(POSTINGS), pending)
    for table in (RECORDS, DEAD_LETTERS):
        written_df = spark.read.parquet(*store.read(table).inputFiles())
        assert written_df.isEmpty() and written_df.columns == table.columns


@pytest.mark.parametrize(
    ("job", "changed"),
    [
        (maintenance.set_status, "extraction_status"),
        (maintenance.backfill_content_hashes, "content_hash"),
        (places.remap_places, "location"),
        (places.remap_places_scoped, "location"),
    ],
)
def test_update_modifies_only_target_column(
    spark, awkward_dir, store_dir, job, changed
):
    new_values = column(job(spark, awkward_dir, store_dir), changed)
    stored = load(awkward_dir, POSTINGS)
    expected = [
        {**row, changed: new_values.get(row["id"], row[changed])} for row in stored
    ]
    assert expected != stored
    assert_rows_equal(Store(spark, awkward_dir, store_dir).read(POSTINGS), expected)


def test_invalid_status_changes_are_reported(spark, awkward_dir, store_dir):
    maintenance.set_status(spark, awkward_dir, store_dir)
    changes = load_deduplicated(awkward_dir, STATUS_CHANGES)
    rejected_df = Store(spark, awkward_dir, store_dir).report("refused_status_changes")
    assert_rows_equal(
        rejected_df, [row for row in changes if row["new_status"] not in STATUSES]
    )


def test_remap_places_reports_changes_and_city_counts(spark, awkward_dir, store_dir):
    places.remap_places(spark, awkward_dir, store_dir)
    store = Store(spark, awkward_dir, store_dir)
    mapping = run_statement("normalize_places", awkward_dir)
    changes = [row for row in mapping if row["city"] != row["location"]]
    assert_rows_equal(store.report("changed_places").drop("postings"), changes)
    city_counts_df = store.report("postings_per_city").drop("is_unknown")
    assert_rows_equal(city_counts_df, run_statement("normalization_audit", awkward_dir))


@pytest.mark.parametrize(
    ("job", "quarantine", "reasons"),
    [
        (
            maintenance.migrate_postings,
            "quarantined_postings",
            "null_id null_url bad_status already_stored conflict",
        ),
        (
            maintenance.migrate_insights,
            "quarantined_insights",
            "null_id null_time bad_skills bad_frameworks_tools already_stored superseded tied",
        ),
    ],
)
def test_migration_reports_rejection_reasons_and_is_idempotent(
    spark, awkward_dir, store_dir, job, quarantine, reasons
):
    merged_df = job(spark, awkward_dir, store_dir)
    rejected_df = Store(spark, awkward_dir, store_dir).report(quarantine)
    assert {row["reason"] for row in collect_as_dicts(rejected_df)} == set(
        reasons.split()
    )
    assert_rows_equal(
        job(spark, awkward_dir, store_dir),
        merged_df.withColumn("origin", lit("current")),
    )


def test_exported_arrays_round_trip(spark, data_dir):
    exported_df = maintenance.export_insights(spark, data_dir)
    assert_rows_equal(
        exported_df.select("id", "skills", "frameworks_tools"), load(data_dir, RECORDS)
    )
    for row in collect_as_dicts(exported_df):
        assert json.loads(row["skills_json"] or "null") == row["skills"]
        assert json.loads(row["tools_json"] or "null") == row["frameworks_tools"]


def test_export_preserves_very_large_arrays(spark, tmp_path):
    records = [record("long", skills=['"\\' * 20_000, None, *map(str, range(20_000))])]
    exported_df = maintenance.export_insights(
        spark, write_tables(tmp_path, {RECORDS: records})
    )
    assert_rows_equal(exported_df.select("id", "skills"), records)


def test_export_does_not_overwrite_existing_directory(spark, awkward_dir, tmp_path):
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        maintenance.export_insights(spark, awkward_dir, export_dir=str(tmp_path))


def test_new_report_version_replaces_previous(spark, awkward_dir, store_dir):
    analytics.dashboard_dataset(spark, awkward_dir, store_dir)
    maintenance.reset_extraction(spark, awkward_dir, store_dir)
    analytics.dashboard_dataset(spark, awkward_dir, store_dir)
    dashboard_df = Store(spark, awkward_dir, store_dir).report("dashboard")
    assert {row["panel"] for row in collect_as_dicts(dashboard_df)} == {
        "kpi",
        "locations",
    }
