"""Table maintenance jobs: backups, resets, migrations, exports and integrity checks."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from jobloom.functions.postings import (
    stored_content_hash,
    has_status,
    is_hydrated,
    expected_content_hash,
)
from jobloom.operators import integrity, migration, updates
from jobloom.operators.duplicates import find_duplicate_postings
from jobloom.operators.market import ReportLimits
from jobloom.operators.shaping import combine_summaries, union_by_name
from jobloom.plans import DEFAULT_RUN_TIME
from jobloom.plans.analytics import run_analytics_phase
from jobloom.sources.schemas import (
    DEAD_LETTERS,
    FLAT_RECORDS,
    LEGACY_POSTINGS,
    LEGACY_RECORDS,
    POSTINGS,
    RECORDS,
    STATUS_CHANGES,
    STORED_TABLES,
    Table,
)
from jobloom.sources.scratch import materialize, scratch_dir, materialize_as_parquet
from jobloom.sources.snapshots import (
    back_up,
    open_snapshot,
    format_run_id,
    save_snapshot,
)
from jobloom.sources.store import Changes, Store
from jobloom.sources.tables import conform_to_schema, scan
from jobloom.vocabulary import PENDING

_LONG_TEXT_COLUMNS = ("body_text", "raw_output")


def reset_extraction(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reset extraction state, e.g. after a model or prompt change. Scraped text is kept.

    Sets all postings to pending and truncates the records and dead letters. Returns each table's
    row counts before and after, and the number of rows changed or removed.
    """
    store = Store(spark, data_dir, store_dir)
    before = {table: store.read(table) for table in STORED_TABLES}
    store.commit(replace=_build_reset_changes(store))

    def count_rows(table: Table) -> DataFrame:
        is_changed = ~has_status(PENDING) if table is POSTINGS else lit(True)
        counts_before = before[table].agg(
            count("*").alias("rows_before"), count_if(is_changed).alias("rows_changed")
        )
        counts_after = store.read(table).agg(count("*").alias("rows_after"))
        return combine_summaries(counts_before, counts_after).select(
            _table_name(table), "rows_before", "rows_after", "rows_changed"
        )

    return union_by_name(map(count_rows, STORED_TABLES))


def write_snapshot(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Save two snapshots: the current tables, and their post-reset state dated one day later.

    The live tables are not modified. Reads both snapshots back and returns a summary of each.
    """
    store = Store(spark, data_dir, store_dir)
    snapshots = {
        format_run_id(now): None,
        format_run_id(now + timedelta(days=1)): _build_reset_changes(store),
    }
    for run_id, tables in snapshots.items():
        save_snapshot(store, run_id, tables)
    return union_by_name(describe_snapshot(store, run_id) for run_id in snapshots)


def back_up_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, run_id: str
) -> DataFrame:
    """Copy the three tables to a new snapshot, then read it back and return a summary."""
    store = Store(spark, data_dir, store_dir)
    save_snapshot(store, run_id)
    return describe_snapshot(store, run_id)


def restore_snapshot(
    spark: SparkSession, data_dir: str, store_dir: str, *, run_id: str
) -> DataFrame:
    """Roll back the three tables to a snapshot, discarding all later changes.

    Fails if the snapshot is unknown or incomplete. Snapshots are not modified and no data is
    copied. Returns all rows of the restored tables, each with its ``table_name``.
    """
    store = Store(spark, data_dir, store_dir)
    store.commit(tables_of=open_snapshot(store, run_id))
    return union_by_name(
        store.read(table).select(_table_name(table), "*") for table in STORED_TABLES
    )


def compare_snapshots(
    spark: SparkSession, data_dir: str, store_dir: str, *, run_id: str, to_run_id: str
) -> DataFrame:
    """Diff the postings, records and dead letters between two snapshots.

    Each differing row is marked 'added', 'removed' or 'changed', and changed rows list their
    ``changed_columns``. Fails if either snapshot is unknown or incomplete.
    """
    store = Store(spark, data_dir, store_dir)
    before = open_snapshot(store, run_id)
    after = open_snapshot(store, to_run_id)

    def diff_table(table: Table) -> DataFrame:
        diff = updates.diff_rows(
            before.read(table), after.read(table), _LONG_TEXT_COLUMNS
        )
        return diff.select(_table_name(table), "*")

    return union_by_name(map(diff_table, STORED_TABLES))


def purge_duplicates(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    dedup_key: str = "title",
    policy: str = "prefer_finnish",
    limits: ReportLimits = ReportLimits(),
    now: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Back up, delete duplicate postings with their records and dead letters, and rebuild reports.

    Keeps the same postings as ``dedupe_postings`` for ``dedup_key`` and ``policy``. Writes the
    ``analytics_run`` reports, plus a ``deduplication`` report with the key and policy used.
    Returns each deleted row's ``table_name`` and ``id``, with the ``survivor_id`` of its group.
    """
    store = Store(spark, data_dir, store_dir)
    before = {table: store.read(table) for table in STORED_TABLES}
    duplicates = find_duplicate_postings(
        before[POSTINGS], before[RECORDS], dedup_key, policy
    )
    duplicates = materialize_as_parquet(duplicates, "redundant")
    back_up(store, now)
    store.commit(delete=dict.fromkeys(STORED_TABLES, duplicates))
    dedup_report = spark.sql(
        "select :k as dedup_key, :p as policy", {"k": dedup_key, "p": policy}
    )
    run_analytics_phase(store, limits, {"deduplication": dedup_report})
    original_ids = union_by_name(
        df.select(_table_name(table), "id") for table, df in before.items()
    )
    return original_ids.join(duplicates, "id").select("table_name", "id", "survivor_id")


def backfill_content_hashes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill and return missing content hashes of hydrated postings, e.g. after a migration.

    A posting's record can only be reused for its duplicates if the posting has a stored hash.
    """
    store = Store(spark, data_dir, store_dir)
    unhashed = store.read(POSTINGS).filter(
        is_hydrated() & stored_content_hash().isNull()
    )
    hashed = unhashed.withColumn("content_hash", expected_content_hash())
    store.commit(upsert={POSTINGS: hashed})
    return hashed.select("id", "content_hash")


def set_status(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply each posting's latest valid status change from the feed.

    Changes to an invalid status are written to the ``refused_status_changes`` report.
    """
    store = Store(spark, data_dir, store_dir)
    postings = store.read(POSTINGS)
    changes = store.feed(STATUS_CHANGES)
    latest_statuses = materialize_as_parquet(
        updates.get_latest_statuses(changes), "statuses"
    )
    store.commit(
        upsert={POSTINGS: updates.get_status_updates(postings, latest_statuses)},
        reports={
            "refused_status_changes": changes.filter(
                ~updates.is_valid_change()
            ).distinct()
        },
    )
    stored_statuses = postings.select(
        "id", col("extraction_status").alias("stored_status")
    )
    status = coalesce("extraction_status", "stored_status")
    return stored_statuses.join(latest_statuses, "id", "left").withColumn(
        "extraction_status", status
    )


def migrate_postings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append legacy postings that satisfy the key constraints. Existing postings take precedence.

    Rejected rows are written to the ``quarantined_postings`` report. Returns the merged table.
    """
    store = Store(spark, data_dir, store_dir)
    validated = migration.validate_legacy_postings(
        store.feed(LEGACY_POSTINGS), store.read(POSTINGS)
    )
    accepted, rejected = _split_accepted_rejected(validated)
    return _append_accepted(
        store, POSTINGS, accepted, {"quarantined_postings": rejected}
    )


def migrate_insights(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append legacy records, parsing their JSON lists. Existing records take precedence.

    Rejected rows are written to the ``quarantined_insights`` report. Returns the merged table.
    """
    store = Store(spark, data_dir, store_dir)
    validated = migration.validate_legacy_records(
        store.feed(LEGACY_RECORDS), store.read(RECORDS)
    )
    accepted, rejected = _split_accepted_rejected(validated)
    accepted = migration.with_native_lists(accepted)
    return _append_accepted(
        store, RECORDS, accepted, {"quarantined_insights": rejected}
    )


def export_insights(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    export_dir: str | None = None,
) -> DataFrame:
    """Export the records to a new directory with arrays serialized as JSON, and read them back."""
    records = Store(spark, data_dir, store_dir).read(RECORDS)
    export_dir = export_dir or scratch_dir(spark, "export")
    migration.with_json_lists(records).write.parquet(export_dir)
    exported = scan(spark, FLAT_RECORDS.schema, [export_dir]).withColumns(
        {"skills_json": col("skills"), "tools_json": col("frameworks_tools")}
    )
    parsed = migration.with_native_lists(exported)
    return parsed.select(
        "id", "skills_json", "tools_json", "skills", "frameworks_tools"
    )


def check_constraints(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check constraints on the union of the legacy backups and stored tables before a migration.

    Lists null and duplicate keys, invalid statuses, and orphaned records or dead letters.
    """
    store = Store(spark, data_dir, store_dir)
    return integrity.check_constraints(
        union_by_name([store.read(POSTINGS), store.feed(LEGACY_POSTINGS)]),
        union_by_name(
            [store.read(RECORDS).select("id"), store.feed(LEGACY_RECORDS).select("id")]
        ),
        store.read(DEAD_LETTERS),
    )


def audit_store_state(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find inconsistencies in the three tables caused by interrupted runs or manual edits.

    Each row is a posting and a ``problem``, such as 'done_without_record' or 'stale_hash'.
    """
    store = Store(spark, data_dir, store_dir)
    return integrity.audit_store_state(*map(store.read, STORED_TABLES))


def describe_snapshot(store: Store, run_id: str) -> DataFrame:
    """Return the row count, pending count (postings only) and max id of each table in a snapshot."""
    return _describe_tables(open_snapshot(store, run_id)).select(
        lit(run_id).alias("run_id"), "*"
    )


def _describe_tables(store: Store) -> DataFrame:
    def summarize_table(table: Table) -> DataFrame:
        pending_count = (
            count_if(has_status(PENDING)) if table is POSTINGS else lit(None)
        )
        return store.read(table).agg(
            _table_name(table),
            count("*").alias("row_count"),
            pending_count.cast("bigint").alias("pending_count"),
            F.max("id").alias("max_id"),
        )

    return union_by_name(map(summarize_table, STORED_TABLES))


def _table_name(table: Table) -> Column:
    return lit(table.name).alias("table_name")


def _build_reset_changes(store: Store) -> Changes:
    return {
        POSTINGS: updates.with_status(store.read(POSTINGS), PENDING),
        RECORDS: store.read(RECORDS).limit(0),
        DEAD_LETTERS: store.read(DEAD_LETTERS).limit(0),
    }


def _split_accepted_rejected(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    validated = materialize(validated)
    is_accepted = col("reason").isNull()
    return validated.filter(is_accepted), validated.filter(~is_accepted)


def _append_accepted(
    store: Store,
    table: Table,
    accepted: DataFrame,
    quarantine_reports: dict[str, DataFrame],
) -> DataFrame:
    """Append the accepted rows, and return the merged table with the ``origin`` of each row."""
    dfs_by_origin = {
        "current": store.read(table),
        "legacy": conform_to_schema(accepted, table),
    }
    store.commit(append={table: dfs_by_origin["legacy"]}, reports=quarantine_reports)
    return union_by_name(
        df.withColumn("origin", lit(origin)) for origin, df in dfs_by_origin.items()
    )
