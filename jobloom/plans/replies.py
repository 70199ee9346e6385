"""Jobs for the individual LLM extraction steps: preparing inputs and processing replies."""

import hashlib
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, when

from jobloom.operators import prompts, replies, updates
from jobloom.operators.extraction import get_pending_extractions
from jobloom.operators.inference import ModelFactory, infer
from jobloom.plans import DEFAULT_RUN_TIME, inputs
from jobloom.sources.language_models import LengthProbe
from jobloom.sources.schemas import DEAD_LETTERS, POSTINGS, RECORDS, Table
from jobloom.sources.scratch import materialize, materialize_as_parquet
from jobloom.sources.store import Store
from jobloom.sources.tables import repartition_if_small
from jobloom.vocabulary import DONE, FAILED, BoardConfig

INFERRED_REPLIES = Table(
    "inferred_replies",
    "id string, model string, prompt_digest string, reply string",
    key=("id", "model"),
)


def clean_text(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Convert each posting's body to plain text for the model.

    Strips HTML tags, comments and scripts, decodes entities, and collapses whitespace.
    """
    postings = repartition_if_small(Store(spark, data_dir, store_dir).read(POSTINGS))
    cleaned = prompts.with_clean_text(postings)
    return cleaned.select("id", "clean_text", length("clean_text").alias("n_chars"))


def build_prompts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the exact prompt a live model would receive for each pending posting.

    ``truncated`` flags postings that exceed the excerpt length.
    """
    store = Store(spark, data_dir, store_dir)
    return prompts.build_prompts(_load_pending_extractions(store), inputs.roles(store))


def infer_batch(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    make_model: ModelFactory = LengthProbe,
    model_name: str | None = None,
) -> DataFrame:
    """Run batch inference on excerpts of pending postings. A failed call affects only its own row.

    Replies are cached in the ``inferred_replies`` table and reused only for the same posting,
    excerpt and ``model_name``. By default, the name is derived from ``make_model`` if it is a
    class or a ``partial`` of one; any other factory gets a new ID on each run. The default model
    is a probe that checks whether an excerpt is valid model input.
    """
    store = Store(spark, data_dir, store_dir)
    cache_key = ["id", "model", "prompt_digest"]
    model_id = lit(model_name or _get_model_id(make_model))
    excerpts = prompts.with_excerpts(_load_pending_extractions(store))
    excerpts = excerpts.withColumns(
        {"model": model_id, "prompt_digest": sha2("excerpt", 256)}
    )
    model_inputs = materialize_as_parquet(
        excerpts.select(*cache_key, "excerpt"), "excerpts"
    )
    cache_misses = model_inputs.join(
        store.read(INFERRED_REPLIES).dropna(), cache_key, "left_anti"
    )
    store.commit(upsert={INFERRED_REPLIES: infer(cache_misses, "excerpt", make_model)})
    results = store.read(INFERRED_REPLIES).join(model_inputs, cache_key, "left_semi")
    return results.select("id", "reply", col("reply").isNull().alias("failed"))


def validate_replies(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check that each reply parses into a record, and return the cause of any failure.

    ``cause`` is 'no_reply', 'no_json', 'bad_json' or 'bad_schema'. Rejected replies are written
    with their raw text to the ``rejected_replies`` report.
    """
    store = Store(spark, data_dir, store_dir)
    classified = replies.classify_replies(inputs.replies(store)).dropDuplicates(
        ["reply_id"]
    )
    classified = materialize(classified)
    is_valid = col("cause").isNull()
    store.commit(reports={"rejected_replies": classified.filter(~is_valid)})
    return classified.select("reply_id", "id", is_valid.alias("valid"), "cause")


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized record for each valid reply.

    Model output is inconsistent, so roles are standardized, unknown categories fall back to
    their defaults, and lists are trimmed.
    """
    store = Store(spark, data_dir)
    records = replies.normalize_records(inputs.replies(store), inputs.roles(store))
    return records.drop("replied_at").dropDuplicates(["reply_id"])


def override_seniority(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    board: BoardConfig = BoardConfig(),
) -> DataFrame:
    """Override ambiguous seniority values using job titles, without modifying any table.

    Titles often say 'trainee' or 'päällikkö' where the model answers 'Mid' or 'Unknown'.
    """
    store = Store(spark, data_dir, store_dir)
    return replies.override_seniority(store.read(POSTINGS), store.read(RECORDS), board)


def upsert_insights(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert each posting's latest valid reply into the records table and mark the posting done.

    Returns the records table with the merge action for each row.
    """
    store = Store(spark, data_dir, store_dir)
    records = updates.build_records_from_replies(
        store.read(POSTINGS), inputs.replies(store), inputs.roles(store), now
    )
    return _merge_and_publish(store, RECORDS, records, DONE)


def upsert_failures(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert a dead letter for each posting whose latest reply was rejected, and mark it failed.

    Returns the dead-letter table with each row's merge action and, for upserted rows, the cause.
    """
    store = Store(spark, data_dir, store_dir)
    failures = updates.build_dead_letters_from_replies(
        store.read(POSTINGS), inputs.replies(store), now
    )
    cause = when(col("action") != "kept", col("error_message")).alias("cause")
    merged = _merge_and_publish(store, DEAD_LETTERS, failures, FAILED)
    return merged.select(
        "id", "action", "raw_output", cause, "failed_at", "extraction_status"
    )


def _get_model_id(make_model: ModelFactory) -> str:
    """Return a hash of the factory's repr, or a random ID if the repr is not a stable identifier."""
    factory_repr = repr(make_model)
    is_anonymous = " at 0x" in factory_repr or "<locals>" in factory_repr
    return (
        uuid.uuid4().hex
        if is_anonymous
        else hashlib.sha256(factory_repr.encode()).hexdigest()
    )


def _load_pending_extractions(store: Store) -> DataFrame:
    return get_pending_extractions(repartition_if_small(store.read(POSTINGS)))


def _merge_and_publish(
    store: Store, table: Table, source: DataFrame, status: str
) -> DataFrame:
    """Merge ``source`` into ``table`` and update the posting statuses in a single commit."""
    target, source = store.read(table), materialize_as_parquet(source, "delivery")
    statuses = updates.with_status(source, status)
    status_updates = updates.get_status_updates(store.read(POSTINGS), statuses)
    matched, unmatched = (
        source.join(target, "id", how) for how in ("left_semi", "left_anti")
    )
    store.commit(
        upsert={table: matched, POSTINGS: status_updates}, append={table: unmatched}
    )
    return updates.build_merge_report(
        store.read(table), target, source, store.read(POSTINGS)
    )
