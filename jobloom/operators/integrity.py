"""Integrity checks that Parquet does not enforce: keys, status values, cross-table consistency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    when,
)

from jobloom.functions.basic import named_struct
from jobloom.functions.postings import (
    stored_content_hash,
    has_status,
    is_shell,
    expected_content_hash,
)
from jobloom.functions.text import null_to_empty
from jobloom.operators.shaping import union_by_name, with_membership
from jobloom.vocabulary import DONE, FAILED, STATUSES


def check_constraints(
    postings: DataFrame, records: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Count violating rows per ``table_name``, constraint and offending ``value``."""
    tables = {"postings": postings, "records": records, "dead_letters": dead_letters}
    value = col("value")

    # Count ids across all tables at once to find duplicates and orphans in a single shuffle.
    id_counts = (
        union_by_name(
            df.select("id", lit(table).alias("table")) for table, df in tables.items()
        )
        .groupBy(col("id").alias("value"))
        .agg(*(count_if(col("table") == table).alias(table) for table in tables))
    )
    id_rules = [rule for table in tables for rule in _build_key_checks(table, "id")]
    is_orphan = value.isNotNull() & (col("postings") == 0)
    id_rules += [
        _build_check(table, "orphan", is_orphan)
        for table in ("records", "dead_letters")
    ]

    def count_postings_by(column: str) -> DataFrame:
        return postings.groupBy(col(column).alias("value")).agg(
            count("*").alias("postings")
        )

    checks = [
        (id_counts, id_rules),
        (count_postings_by("url"), _build_key_checks("postings", "url")),
        (
            count_postings_by("extraction_status"),
            [_build_check("postings", "bad_status", ~value.isin(*STATUSES))],
        ),
    ]
    results = union_by_name(
        counts.select(inline(array(*rules))) for counts, rules in checks
    )
    return results.filter(col("n") > 0)


def audit_store_state(
    postings: DataFrame, records: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Return one row per inconsistency between a posting's status, record, dead letter and hash."""
    posting_state = postings.select(
        "id",
        "extraction_status",
        is_shell().alias("is_shell"),
        stored_content_hash().isNull().alias("lacks_hash"),
        (stored_content_hash() != expected_content_hash()).alias("hash_differs"),
    )
    has_record = col("has_record")
    has_dead_letter = col("has_dead_letter")
    is_shell_posting = col("is_shell")
    checks = {
        "done_without_record": has_status(DONE) & ~has_record,
        "record_not_done": has_record & ~has_status(DONE),
        "failed_without_dead_letter": has_status(FAILED) & ~has_dead_letter,
        "stale_dead_letter": has_dead_letter & ~has_status(FAILED),
        "record_of_shell": is_shell_posting & has_record,
        "missing_hash": ~is_shell_posting & col("lacks_hash"),
        "stale_hash": col("hash_differs"),
    }
    problem = explode(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return (
        with_membership(posting_state, has_record=records, has_dead_letter=dead_letters)
        .select("id", problem.alias("problem"), "extraction_status")
        .filter(col("problem").isNotNull())
    )


def _build_key_checks(table: str, key: str) -> list[Column]:
    value = col("value")
    return [
        _build_check(table, f"null_{key}", value.isNull()),
        _build_check(table, f"repeated_{key}", value.isNotNull() & (col(table) > 1)),
    ]


def _build_check(table: str, reason: str, is_violated: Column) -> Column:
    """Build the result struct for a ``value``. Its row count is in the column named ``table``."""
    row_count = when(is_violated, col(table))
    return named_struct(
        table_name=table, reason=reason, value=null_to_empty(col("value")), n=row_count
    )
