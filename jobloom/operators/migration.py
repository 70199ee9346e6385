"""Migrate rows between the current schema and flat or legacy schemas.

The validation operators deduplicate the legacy rows and add a rejection ``reason``, which is null
for accepted rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from jobloom.functions.basic import first_matching_condition, named_struct
from jobloom.functions.strict_json import parse_string_list
from jobloom.operators.shaping import with_membership
from jobloom.operators.skew import salted_join
from jobloom.sources.scratch import materialize
from jobloom.vocabulary import PENDING, STATUSES

_ARRAY_COLUMNS = ("skills", "frameworks_tools")
_KEY_COLUMNS = ["id", "url"]


def with_json_lists(records: DataFrame) -> DataFrame:
    """Serialize the two array columns of ``records`` to JSON strings."""
    return records.withColumns({name: to_json(name) for name in _ARRAY_COLUMNS})


def with_native_lists(records: DataFrame) -> DataFrame:
    """Parse the two array columns of ``records`` from JSON. Malformed values become null."""
    return records.withColumns(
        {name: parse_string_list(col(name)) for name in _ARRAY_COLUMNS}
    )


def validate_legacy_postings(legacy: DataFrame, postings: DataFrame) -> DataFrame:
    """Accept well-formed legacy postings whose id and URL are unique and not already stored."""
    validation_error = first_matching_condition(
        {
            "null_id": col("id").isNull(),
            "null_url": col("url").isNull(),
            "bad_status": ~col("extraction_status").isin(*STATUSES),
        }
    )
    deduplicated = legacy.fillna({"extraction_status": PENDING}).distinct()
    checked = materialize(
        deduplicated.withColumns(
            {"flaw": validation_error, "row": xxhash64(*legacy.columns)}
        )
    )

    # Check conflicts on the key columns alone to avoid shuffling the text for each rule.
    key_counts = checked.filter(col("flaw").isNull()).groupBy(_KEY_COLUMNS).count()
    existing_keys = salted_join(
        _explode_keys(key_counts),
        _explode_keys(postings),
        ["key"],
        "left_semi",
        identity=_KEY_COLUMNS,
    )
    new_keys = materialize(key_counts.join(existing_keys, _KEY_COLUMNS, "left_anti"))
    key_uniqueness = (
        _explode_keys(new_keys)
        .groupBy("key")
        .agg(F.sum("count").alias("rows"), F.min(struct(*_KEY_COLUMNS)).alias("claim"))
        .filter(col("rows") == 1)
        .groupBy("claim.id", "claim.url")
        .agg((count("*") == len(_KEY_COLUMNS)).alias("accepted"))
    )
    key_status = (
        new_keys.select(_KEY_COLUMNS)
        .join(key_uniqueness, _KEY_COLUMNS, "left")
        .fillna(False, ["accepted"])
    )

    accepted = col("accepted")
    rejection_reason = first_matching_condition(
        {"already_stored": accepted.isNull(), "conflict": ~accepted}
    )
    joined = salted_join(checked, key_status, _KEY_COLUMNS, identity=["row"])
    return joined.select(
        *legacy.columns, coalesce("flaw", rejection_reason).alias("reason")
    )


def validate_legacy_records(legacy: DataFrame, records: DataFrame) -> DataFrame:
    """Accept the latest well-formed legacy record for each id not yet stored. Reject ties."""
    validation_error = first_matching_condition(
        {
            "null_id": col("id").isNull(),
            "null_time": col("extracted_at").isNull(),
            **{
                f"bad_{name}": col(name).isNotNull()
                & parse_string_list(col(name)).isNull()
                for name in _ARRAY_COLUMNS
            },
        }
    )
    deduplicated = legacy.distinct()
    checked = materialize(
        deduplicated.withColumns(
            {"flaw": validation_error, "row": xxhash64(*legacy.columns)}
        )
    )
    latest = (
        checked.filter(col("flaw").isNull())
        .groupBy("id", "extracted_at")
        .count()
        .groupBy("id")
        .agg(
            F.max("extracted_at").alias("latest"),
            max_by("count", "extracted_at").alias("ties"),
        )
    )
    rejection_reason = first_matching_condition(
        {
            "already_stored": col("is_stored"),
            "superseded": col("extracted_at") < col("latest"),
            "tied": col("ties") > 1,
        }
    )
    joined = salted_join(
        checked, with_membership(latest, is_stored=records), ["id"], identity=["row"]
    )
    return joined.select(
        *legacy.columns, coalesce("flaw", rejection_reason).alias("reason")
    )


def _explode_keys(df: DataFrame) -> DataFrame:
    """Explode each row into two: one with its id as ``key`` and one with its URL."""
    keys = array(*(named_struct(kind=name, value=col(name)) for name in _KEY_COLUMNS))
    return df.withColumn("key", explode(keys))
