"""Build the rows to upsert into stored tables from incoming statuses, records and failures."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, when

from jobloom.functions.basic import (
    first_matching_condition,
    named_struct,
    timestamp_ntz_literal,
)
from jobloom.functions.text import digest
from jobloom.operators.extraction import build_dead_letters
from jobloom.operators.replies import (
    get_latest_replies,
    normalize_records,
    classify_replies,
)
from jobloom.operators.shaping import get_latest_per_key, with_membership
from jobloom.sources.lookups import Roles
from jobloom.sources.schemas import RECORD_FIELDS
from jobloom.sources.selection import select_rows
from jobloom.vocabulary import STATUSES


def with_status(rows: DataFrame, status: str) -> DataFrame:
    return rows.withColumn("extraction_status", lit(status))


def get_status_updates(postings: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the postings whose ``extraction_status`` changes, with the new status applied.

    ``statuses`` must have one row per ``id``. Unknown ids are ignored. No text is shuffled.
    """
    new_statuses = statuses.select("id", col("extraction_status").alias("new_status"))

    def filter_changed(rows: DataFrame) -> DataFrame:
        return rows.join(new_statuses, "id").filter(
            col("new_status") != col("extraction_status")
        )

    changed = select_rows(postings, filter_changed, "new_status").chosen()
    return changed.withColumn("extraction_status", col("new_status")).drop("new_status")


def is_valid_change() -> Column:
    return col("new_status").isin(*STATUSES)


def get_latest_statuses(changes: DataFrame) -> DataFrame:
    """Return the ``extraction_status`` and ``changed_at`` of the latest valid change per ``id``."""
    valid_changes = changes.filter(is_valid_change()).select(
        "id", "ts", "change_id", "new_status"
    )
    return get_latest_per_key(valid_changes, "id", ["ts", "change_id"]).select(
        "id",
        col("new_status").alias("extraction_status"),
        col("ts").alias("changed_at"),
    )


def build_records_from_replies(
    postings: DataFrame, replies: DataFrame, roles: Roles, now: datetime
) -> DataFrame:
    """Build a record from each posting's latest valid reply, if it has one."""
    latest = get_latest_replies(normalize_records(replies, roles)).join(
        postings, "id", "left_semi"
    )
    return latest.select(
        "id", *RECORD_FIELDS, timestamp_ntz_literal(now).alias("extracted_at")
    )


def build_dead_letters_from_replies(
    postings: DataFrame, replies: DataFrame, now: datetime
) -> DataFrame:
    """Build a dead letter for each posting whose latest reply was rejected."""
    latest = get_latest_replies(classify_replies(replies))
    return build_dead_letters(latest, now).join(postings, "id", "left_semi")


def build_merge_report(
    merged: DataFrame, existing: DataFrame, incoming: DataFrame, postings: DataFrame
) -> DataFrame:
    """Annotate each merged row with its merge ``action`` and its posting's extraction status."""
    flagged = with_membership(merged, was_stored=existing, was_delivered=incoming)
    action = first_matching_condition(
        {"kept": ~col("was_delivered"), "replaced": col("was_stored")}
    )
    return flagged.join(
        postings.select("id", "extraction_status"), "id", "left"
    ).select(
        "id",
        action.otherwise("inserted").alias("action"),
        *merged.columns[1:],
        "extraction_status"
    )


def diff_rows(
    before: DataFrame, after: DataFrame, hashed_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each 'added', 'removed' or 'changed' ``id``, listing ``changed_columns`` for the last.

    Comparisons are null-safe. Columns in ``hashed_cols`` are hashed to reduce shuffle size.
    """
    value_cols = sorted(set(before.columns) - {"id"})
    values = named_struct(
        **{c: digest(col(c)) if c in hashed_cols else col(c) for c in value_cols}
    )
    old, new = col("old"), col("new")
    diff_cols = array_compact(
        array(*(when(~old[c].eqNullSafe(new[c]), c) for c in value_cols))
    )
    change_type = first_matching_condition(
        {"added": old.isNull(), "removed": new.isNull()}
    ).otherwise("changed")
    changed_columns = when(change_type == "changed", diff_cols).otherwise(array())
    return (
        before.select("id", values.alias("old"))
        .join(after.select("id", values.alias("new")), "id", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "id", change_type.alias("change"), changed_columns.alias("changed_columns")
        )
    )
