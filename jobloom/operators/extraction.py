"""Determine the extraction outcome of each pending posting: skipped, copied, inferred or failed.

Outcomes match processing the postings sequentially in discovery order. Order only matters among
postings that share a fingerprint, where it determines which posting first produces a reusable
record. Each group can therefore be resolved with a single aggregation.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from jobloom.functions.basic import (
    first_matching_condition,
    is_true,
    timestamp_ntz_literal,
)
from jobloom.functions.postings import (
    stored_content_hash,
    discovery_sort_key,
    fingerprint,
    has_status,
    is_hydrated,
)
from jobloom.functions.records import normalize_record, infer_seniority_from_title
from jobloom.functions.text import null_to_empty, strip
from jobloom.operators.inference import Model
from jobloom.operators.ordering import with_running_totals
from jobloom.operators.replies import validate_replies
from jobloom.operators.shaping import union_by_name, with_membership
from jobloom.operators.skew import salted_join, with_group_facts
from jobloom.sources.lookups import Roles
from jobloom.sources.schemas import RECORD_FIELDS
from jobloom.sources.scratch import COMPRESSION, materialize, materialize_as_parquet
from jobloom.sources.selection import Selection, bloom_prefilter, select_rows
from jobloom.vocabulary import DONE, FAILED, PENDING

OUTCOME_COLUMNS = ("id", "outcome", "cause", "extraction_status", *RECORD_FIELDS)


def get_pending_extractions(
    postings: DataFrame, require_body: bool = False
) -> DataFrame:
    """Return pending postings, including unhydrated shells unless ``require_body`` is set."""
    pending = postings.filter(has_status(PENDING))
    return pending.filter(is_hydrated()) if require_body else pending


def assign_batch_numbers(
    queue: DataFrame, records: DataFrame, batch_size: int
) -> DataFrame:
    """Assign a ``batch_no`` to each queued ``id``, starting at 1 for the oldest postings.

    Skipped postings stay pending indefinitely, so they do not count towards the batch size.
    """
    flagged = with_membership(queue.select("id", "scraped_at"), has_record=records)
    increments = {"position": (~col("has_record")).cast("int")}
    batch_no = greatest(ceil(col("position") / batch_size), lit(1)).alias("batch_no")
    return with_running_totals(flagged, increments, ["scraped_at", "id"]).select(
        "id", batch_no
    )


def get_oldest_half(queue: DataFrame) -> DataFrame:
    """Return the first half of the queue in discovery order, rounded up."""
    sort_columns = ["scraped_at", "id"]
    numbered = with_running_totals(
        queue.select(sort_columns), {"position": lit(1)}, sort_columns
    )
    first_half = numbered.filter(2 * col("position") <= col("position_total") + 1)
    cutoff = materialize(first_half.agg(F.max(discovery_sort_key())))
    return queue.filter(discovery_sort_key() <= cutoff.scalar())


def find_reusable_record_ids(
    candidates: DataFrame, postings: DataFrame, records: DataFrame
) -> DataFrame:
    """Map each candidate ``fingerprint`` to the smallest id with that stored hash and a record.

    Unmatched fingerprints are omitted. Only ids and hashes are read, so callers can then fetch
    just the records for the returned ``donor_id`` values.
    """
    fingerprints = candidates.select("fingerprint")
    record_ids = records.select("id")
    stored_hashes = postings.select("id", stored_content_hash().alias("fingerprint"))
    return (
        bloom_prefilter(bloom_prefilter(stored_hashes, fingerprints), record_ids)
        .join(fingerprints, "fingerprint", "left_semi")
        .join(record_ids, "id", "left_semi")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("donor_id"))
    )


def plan_extraction(
    queue: DataFrame, postings: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the planned action for each queued posting, assuming every model reply is valid."""
    first_pending = F.min(when(col("donates"), discovery_sort_key())).alias(
        "first_pending"
    )
    entries = materialize(_entries(queue, records))
    sources = (
        entries.groupBy("fingerprint")
        .agg(first_pending)
        .join(
            find_reusable_record_ids(entries, postings, records), "fingerprint", "left"
        )
    )
    action = first_matching_condition(
        {
            "skip": col("has_record"),
            "copy": col("donor_id").isNotNull(),
            "wait": col("first_pending") < discovery_sort_key(),
        }
    ).otherwise("infer")
    source_id = when(
        action.isin("copy", "wait"), coalesce("donor_id", "first_pending.id")
    )
    return salted_join(entries, sources, ["fingerprint"]).select(
        "id", "fingerprint", action.alias("action"), source_id.alias("donor_id")
    )


def extract(
    queue: DataFrame,
    postings: DataFrame,
    records: DataFrame,
    model: Model,
    roles: Roles,
) -> DataFrame:
    """Return the ``OUTCOME_COLUMNS`` for each queued posting, plus ``raw_output`` for failures.

    Postings that already have a record or can reuse a stored one are resolved before inference.
    """
    # Writing both to Parquet gives Spark size statistics. A small queue then avoids shuffling the
    # stored records, and for a large one adaptive execution splits the skewed fingerprints.
    entries = materialize_as_parquet(_entries(queue, records), "queue", COMPRESSION)
    pending = entries.filter(~col("has_record")).drop("has_record")
    reusable_ids = materialize_as_parquet(
        find_reusable_record_ids(pending, postings, records), "donors"
    )
    prefiltered = bloom_prefilter(
        records, reusable_ids.select(col("donor_id").alias("id"))
    )
    reusable_records = prefiltered.join(
        reusable_ids, col("id") == col("donor_id")
    ).select(
        "fingerprint",
        lit("copied").alias("outcome"),
        struct(*RECORD_FIELDS).alias("record"),
    )
    skipped = entries.filter("has_record").select("id", lit("skipped").alias("outcome"))
    matches = _select_group_members(pending, reusable_ids.select("fingerprint"))
    copied = (
        matches.chosen()
        .join(reusable_records, "fingerprint")
        .select("id", "outcome", "record")
    )
    candidates = matches.others()
    with_replies = candidates.join(model.replies(candidates, queue), "id", "left")

    outcome = col("outcome")
    status = first_matching_condition(
        {PENDING: outcome == "skipped", FAILED: outcome == "failed"}
    )
    return union_by_name(
        [skipped, copied, _resolve_duplicate_candidates(with_replies, roles)]
    ).select(
        "id",
        "outcome",
        "cause",
        status.otherwise(DONE).alias("extraction_status"),
        "record.*",
        "raw_output",
    )


def build_records(outcomes: DataFrame, now: datetime) -> DataFrame:
    """Build new rows for the records table from the successful outcomes."""
    extracted_at = timestamp_ntz_literal(now).alias("extracted_at")
    return outcomes.filter(has_status(DONE)).select("id", *RECORD_FIELDS, extracted_at)


def build_dead_letters(validated: DataFrame, now: datetime) -> DataFrame:
    """Build a dead letter for each outcome or validated reply that has a failure ``cause``."""
    return validated.filter(col("cause").isNotNull()).select(
        "id",
        strip(null_to_empty(col("raw_output"))).alias("raw_output"),
        col("cause").alias("error_message"),
        timestamp_ntz_literal(now).alias("failed_at"),
    )


def summarize_run(outcomes: DataFrame, **tables: DataFrame) -> DataFrame:
    """Return one row with counts of outcomes, model calls and the rows in each named table."""
    outcomes_by_metric = {
        "processed": "inferred,copied,failed,skipped",
        "successful": "inferred,copied",
        "deduped": "copied",
        "failed": "failed",
        "skipped": "skipped",
        "model_calls": "inferred,failed",
    } | {name: name for name in tables}
    counts = (
        f"count_if(find_in_set(outcome, '{values}') > 0) as {metric}"
        for metric, values in outcomes_by_metric.items()
    )
    tagged_tables = (
        df.selectExpr(f"'{name}' as outcome") for name, df in tables.items()
    )
    return union_by_name([outcomes.select("outcome"), *tagged_tables]).selectExpr(
        *counts
    )


def replay_dead_letters(
    postings: DataFrame, records: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Revalidate dead letters against the current rules and assign each a recovery ``verdict``."""
    validated = validate_replies(dead_letters).select("id", "cause")
    verdict = first_matching_condition(
        {
            "orphan": ~col("has_posting"),
            "resolved": col("has_record"),
            "recoverable": col("cause").isNull(),
        }
    ).otherwise("needs_model")
    flagged = with_membership(validated, has_posting=postings, has_record=records)
    return flagged.select("id", "cause", verdict.alias("verdict"))


def build_recovered_records(
    postings: DataFrame, records: DataFrame, dead_letters: DataFrame, roles: Roles
) -> DataFrame:
    """Return the ``id`` and record fields of each dead letter whose verdict is 'recoverable'."""
    return (
        validate_replies(dead_letters.join(records, "id", "left_anti"))
        .filter(col("cause").isNull())
        .join(postings.select("id", "title"), "id")
        .select("id", _answer_to_record(roles).alias("record"))
        .select("id", "record.*")
    )


def _answer_to_record(roles: Roles) -> Column:
    record = normalize_record(col("answer"), roles)
    seniority = infer_seniority_from_title(
        record.seniority, col("title"), roles.title_keywords
    )
    return record.withField("seniority", seniority)


def _entries(queue: DataFrame, records: DataFrame) -> DataFrame:
    """Return the queue without body text.

    ``donates`` flags postings with a stored hash, the only ones whose records can be reused.
    """
    projected = queue.select(
        "id",
        "scraped_at",
        "title",
        fingerprint().alias("fingerprint"),
        stored_content_hash().isNotNull().alias("donates"),
    )
    return with_membership(projected, has_record=records)


def _select_group_members(df: DataFrame, groups: DataFrame) -> Selection:
    """Select rows matching a key in ``groups``. Keys must be distinct; groups can be any size."""
    return select_rows(
        df,
        lambda rows: salted_join(
            bloom_prefilter(rows, groups), groups, groups.columns, "semi"
        ),
    )


def _resolve_duplicate_candidates(candidates: DataFrame, roles: Roles) -> DataFrame:
    """Copy each group's first valid, reusable record to later candidates; others use their reply."""
    is_valid = col("cause").isNull()
    record = _answer_to_record(roles)
    result_columns = {
        "record": when(is_valid, record),
        "raw_output": when(~is_valid, col("raw_output")),
    }
    attempts = (
        validate_replies(candidates).withColumns(result_columns).drop("answer", "title")
    )
    attempts = materialize_as_parquet(attempts, "tries", COMPRESSION)

    # Shuffle only duplicate groups with a reusable record. A hash collision just adds extra rows.
    is_reusable = is_valid & col("donates")
    attempts = attempts.withColumn("group", xxhash64("fingerprint"))
    groups = attempts.groupBy("group").agg(
        (bool_or(is_reusable) & (count("*") > 1)).alias("shares")
    )
    duplicates = _select_group_members(
        attempts, materialize(groups.filter("shares").select("group"))
    )

    source_sort_key = when(is_reusable, discovery_sort_key())
    with_source = with_group_facts(
        duplicates.chosen(),
        ["fingerprint"],
        F.min(source_sort_key).alias("donor_turn"),
        min_by("record", source_sort_key).alias("donor_record"),
    )
    should_copy = is_true(col("donor_turn") < discovery_sort_key())
    outcome = first_matching_condition(
        {"copied": should_copy, "inferred": is_valid}
    ).otherwise("failed")
    return union_by_name([with_source, duplicates.others()]).select(
        "id",
        outcome.alias("outcome"),
        when(should_copy, col("donor_record")).otherwise(col("record")).alias("record"),
        when(~should_copy, col("cause")).alias("cause"),
        when(~should_copy, col("raw_output")).alias("raw_output"),
    )
