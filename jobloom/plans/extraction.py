"""Extraction jobs that produce a record or a dead letter for each pending posting.

Unless a ``model`` is passed, jobs use the recorded replies in the data directory.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jobloom.functions.postings import has_status
from jobloom.operators import extraction
from jobloom.operators.extraction import OUTCOME_COLUMNS, get_pending_extractions
from jobloom.operators.inference import LiveModel, Model
from jobloom.operators.prompts import system_prompt
from jobloom.operators.shaping import with_membership
from jobloom.operators.updates import get_status_updates, with_status
from jobloom.plans import DEFAULT_RUN_TIME, inputs
from jobloom.sources.files import Location
from jobloom.sources.language_models import ChatCompletionsClient
from jobloom.sources.lookups import Roles
from jobloom.sources.schemas import (
    DEAD_LETTERS,
    PAGE_FIELDS,
    POSTINGS,
    RECORDS,
    STORED_TABLES,
    Table,
)
from jobloom.sources.scratch import COMPRESSION, scratch_dir, materialize_as_parquet
from jobloom.sources.snapshots import back_up
from jobloom.sources.store import Store
from jobloom.sources.tables import empty, scan
from jobloom.vocabulary import DONE, FAILED, PENDING, BoardConfig

MODEL_URL_SETTING = "spark.jobloom.model.url"
MODEL_NAME_SETTING = "spark.jobloom.model.name"
MODEL_CALLS_SETTING = "spark.jobloom.model.callsPerTask"

RUN_LOG = Table(
    "extraction_runs",
    "run_no int, job string, processed bigint, successful bigint, deduped bigint, failed bigint, "
    "skipped bigint, model_calls bigint, pending_after bigint, records_after bigint, "
    "dead_letters_after bigint",
    key=("run_no",),
)

_RETRY_SCHEMA = (
    "id string, requeued boolean, outcome string, cause string, extraction_status string, "
    "standardized_role string, seniority string"
)


def extraction_queue(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    require_body: bool = False,
) -> DataFrame:
    """Return the postings pending extraction, with their parsed page fields.

    ``require_body`` excludes postings without body text, which give the model nothing to extract.
    """
    queue = get_pending_extractions(
        Store(spark, data_dir, store_dir).read(POSTINGS), require_body
    )
    return queue.select("id", "url", *PAGE_FIELDS)


def plan_extraction(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the planned ``action`` for each pending posting, to estimate extraction cost.

    Only 'infer' needs a model call. Other postings already have a record ('skip'), can reuse a
    stored one ('copy'), or will reuse the record of an earlier duplicate in the queue ('wait').
    """
    store = Store(spark, data_dir, store_dir)
    postings = store.read(POSTINGS)
    return extraction.plan_extraction(
        get_pending_extractions(postings), postings, store.read(RECORDS)
    )


def extract_insights(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    model: Model | None = None,
    now: datetime = DEFAULT_RUN_TIME,
    batch_size: int | None = None,
    max_batches: int | None = None,
    require_body: bool = False,
    board: BoardConfig = BoardConfig(),
) -> DataFrame:
    """Write a record or a dead letter for each pending posting, reusing records for identical text.

    Returns each posting's outcome and record. With ``require_body``, postings without body text
    stay pending. See ``run_extract_phase`` for batching.
    """
    store = Store(spark, data_dir, store_dir)
    queue = get_pending_extractions(store.read(POSTINGS), require_body)
    job_name = "extract_insights"
    return run_extract_phase(
        store, job_name, model, now, board, batch_size, max_batches, queue
    )


def extract_with_live_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    model: LiveModel | None = None,
    now: datetime = DEFAULT_RUN_TIME,
    batch_size: int | None = None,
    board: BoardConfig = BoardConfig(),
) -> DataFrame:
    """Run extraction by cleaning each new text, building its prompt and calling a live model once.

    Uses ``model`` if given, otherwise the model configured in ``spark.jobloom.model.url`` and
    ``spark.jobloom.model.name``. Raises ``ValueError`` if neither is available.
    """
    store = Store(spark, data_dir, store_dir)
    model = model or get_live_model(store)
    return run_extract_phase(
        store, "extract_with_live_model", model, now, board, batch_size
    )


def resume_extraction(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    model: Model | None = None,
    now: datetime = DEFAULT_RUN_TIME,
    batch_size: int | None = None,
    board: BoardConfig = BoardConfig(),
) -> DataFrame:
    """Extract one batch (the oldest half by default), then resume from the stored tables alone.

    Returns the final state of every posting, which matches that of an uninterrupted run.
    """
    store = Store(spark, data_dir, store_dir)
    queue = (
        None
        if batch_size
        else extraction.get_oldest_half(get_pending_extractions(store.read(POSTINGS)))
    )
    run_extract_phase(
        store, "resume_extraction", model, now, board, batch_size, 1, queue
    )

    reopened_store = Store(spark, data_dir, store.root)
    run_extract_phase(
        reopened_store, "resume_extraction", model, now, board, batch_size
    )
    records = reopened_store.read(RECORDS).withColumn("has_record", lit(True))
    state = (
        reopened_store.read(POSTINGS)
        .join(records, "id", "left")
        .fillna(False, ["has_record"])
    )
    return with_membership(
        state, has_dead_letter=reopened_store.read(DEAD_LETTERS)
    ).select(
        "id",
        "extraction_status",
        "has_record",
        "has_dead_letter",
        "standardized_role",
        "seniority",
    )


def retry_failed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    model: Model | None = None,
    now: datetime = DEFAULT_RUN_TIME,
    backup: bool = True,
    board: BoardConfig = BoardConfig(),
) -> DataFrame:
    """Back up, requeue all failed postings, clear the dead letters and extract the whole queue.

    If there are no dead letters, nothing is retried and only the run log changes.
    """
    store = Store(spark, data_dir, store_dir)
    if backup:
        back_up(store, now)
    dead_letters = store.read(DEAD_LETTERS)
    if dead_letters.isEmpty():
        empty_df = empty(spark, _RETRY_SCHEMA)
        store.commit(
            append={
                RUN_LOG: _build_run_log_entry(store, "retry_failed", empty_df, empty_df)
            }
        )
        return empty_df
    failed = store.read(POSTINGS).filter(has_status(FAILED))
    store.commit(
        upsert={POSTINGS: with_status(failed, PENDING)},
        replace={DEAD_LETTERS: dead_letters.limit(0)},
    )
    outcomes = run_extract_phase(store, "retry_failed", model, now, board)
    return with_membership(outcomes, requeued=failed).select(
        empty(spark, _RETRY_SCHEMA).columns
    )


def extraction_run_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the outcomes and model calls of a dry run against the recorded replies."""
    store = Store(spark, data_dir, store_dir)
    postings = store.read(POSTINGS)
    model = inputs.load_recorded_model(store)
    queue = get_pending_extractions(postings)
    outcomes = extraction.extract(queue, postings, store.read(RECORDS), model, Roles())
    return extraction.summarize_run(outcomes)


def extraction_run_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the log of completed extraction runs without starting a new one.

    Each row has the run number, job name and outcome counts for that run, plus the number of
    pending postings, records and dead letters after it finished.
    """
    return Store(spark, data_dir, store_dir).read(RUN_LOG)


def replay_dead_letters(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Triage the dead letters by revalidating their stored replies.

    Each is classified as 'orphan', 'resolved', 'recoverable' (by ``recover_dead_letters``) or
    'needs_model'. No tables are modified.
    """
    store = Store(spark, data_dir, store_dir)
    return extraction.replay_dead_letters(*map(store.read, STORED_TABLES))


def recover_dead_letters(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = DEFAULT_RUN_TIME,
    board: BoardConfig = BoardConfig(),
) -> DataFrame:
    """Convert dead letters that now pass validation into records, without calling the model.

    Marks their postings as done and deletes the recovered dead letters. Returns the new records.
    """
    store = Store(spark, data_dir, store_dir)
    postings, records, dead_letters = map(store.read, STORED_TABLES)
    roles = inputs.roles(store, board)
    recovered = extraction.build_recovered_records(
        postings, records, dead_letters, roles
    )
    recovered = materialize_as_parquet(with_status(recovered, DONE), "recovered")
    new_records = extraction.build_records(recovered, now)
    store.commit(
        upsert={POSTINGS: get_status_updates(postings, recovered)},
        append={RECORDS: new_records},
        delete={DEAD_LETTERS: recovered},
    )
    return new_records


def get_live_model(store: Store) -> LiveModel:
    """Build a ``LiveModel`` from the server URL and model name in the Spark session config."""
    conf = store.spark.conf
    url = conf.get(MODEL_URL_SETTING, None)
    name = conf.get(MODEL_NAME_SETTING, None)
    if not url or not name:
        raise ValueError(
            f"Name the model server in {MODEL_URL_SETTING} and {MODEL_NAME_SETTING}."
        )
    client_factory = partial(
        ChatCompletionsClient, url, name, system_prompt(inputs.roles(store))
    )
    return LiveModel(
        client_factory, calls_per_task=int(conf.get(MODEL_CALLS_SETTING, "1"))
    )


def run_extract_phase(
    store: Store,
    job_name: str,
    model: Model | None = None,
    now: datetime = DEFAULT_RUN_TIME,
    board: BoardConfig = BoardConfig(),
    batch_size: int | None = None,
    max_batches: int | None = None,
    queue: DataFrame | None = None,
) -> DataFrame:
    """Process ``queue`` (all pending postings by default), log the run and return the outcomes.

    With ``batch_size``, postings are processed oldest first and each batch is committed separately,
    so an interruption loses at most one batch of model calls. Postings beyond ``max_batches`` stay
    pending for a later run.
    """
    if any(limit is not None and limit < 1 for limit in (batch_size, max_batches)):
        raise ValueError("batch_size and max_batches must be at least 1.")
    model = model or inputs.load_recorded_model(store)
    roles = inputs.roles(store, board)
    queue = get_pending_extractions(store.read(POSTINGS)) if queue is None else queue
    batches = (
        [queue]
        if batch_size is None
        else _split_into_batches(store, queue, batch_size, max_batches)
    )

    outcomes_dir = scratch_dir(store.spark, "outcomes")
    for batch_no, batch in enumerate(batches, start=1):
        extracted = extraction.extract(
            batch, store.read(POSTINGS), store.read(RECORDS), model, roles
        )
        extracted.write.parquet(
            f"{outcomes_dir}/batch={batch_no}", compression=COMPRESSION
        )
        reader = store.spark.read.schema(extracted.schema)
        outcomes = reader.parquet(f"{outcomes_dir}/batch={batch_no}")
        changes = build_extraction_changes(batch, outcomes, now)
        if batch_no == len(batches):
            changes["append"][RUN_LOG] = _build_run_log_entry(
                store, job_name, reader.parquet(outcomes_dir), outcomes
            )
        store.commit(**changes)
    return reader.parquet(outcomes_dir).select(*OUTCOME_COLUMNS)


def build_extraction_changes(
    queue: DataFrame, outcomes: DataFrame, now: datetime
) -> dict[str, dict]:
    """Build the ``delete`` and ``append`` arguments to ``Store.commit`` from extraction outcomes."""
    dead_letters = extraction.build_dead_letters(outcomes, now)
    return {
        "delete": {
            POSTINGS: outcomes.filter(~has_status(PENDING)),
            DEAD_LETTERS: dead_letters,
        },
        "append": {
            POSTINGS: get_status_updates(queue, outcomes),
            RECORDS: extraction.build_records(outcomes, now),
            DEAD_LETTERS: dead_letters,
        },
    }


def _build_run_log_entry(
    store: Store, job_name: str, outcomes: DataFrame, last_batch: DataFrame
) -> DataFrame:
    """Build the run log row, to be committed together with the outcomes of the last batch."""
    failed = last_batch.filter(has_status(FAILED))
    counts = extraction.summarize_run(
        outcomes,
        runs=store.read(RUN_LOG),
        pending=get_pending_extractions(store.read(POSTINGS)),
        records=store.read(RECORDS),
        other_letters=store.read(DEAD_LETTERS).join(failed, "id", "left_anti"),
        last_done=last_batch.filter(has_status(DONE)),
        last_failed=failed,
    )
    return counts.withColumn("job", lit(job_name)).selectExpr(
        "*",
        "int(runs + 1) as run_no",
        "pending - last_done - last_failed as pending_after",
        "records + last_done as records_after",
        "other_letters + last_failed as dead_letters_after",
    )


def _split_into_batches(
    store: Store, queue: DataFrame, batch_size: int, max_batches: int | None
) -> list[DataFrame]:
    """Split the queue into at most ``max_batches`` batches.

    The postings are written once, partitioned by batch number, then upserted in that order so
    that each batch reads and rewrites only its own files.
    """
    spark = store.spark
    batch_numbers = extraction.assign_batch_numbers(
        queue, store.read(RECORDS), batch_size
    )
    batched = queue.join(
        (
            batch_numbers.filter(col("batch_no") <= max_batches)
            if max_batches
            else batch_numbers
        ),
        "id",
    )
    queue_dir = scratch_dir(spark, "queue")
    batched.hint("rebalance", "batch_no").write.partitionBy("batch_no").parquet(
        queue_dir
    )
    num_batches = sum(
        name.startswith("batch_no=") for name in Location(spark, queue_dir).children()
    )
    if num_batches > 1:
        range_partitioned = scan(
            spark, POSTINGS.schema, [queue_dir]
        ).repartitionByRange("scraped_at", "id")
        store.commit(upsert={POSTINGS: range_partitioned})
    batch_paths = [[f"{queue_dir}/batch_no={i + 1}"] for i in range(num_batches)] or [
        []
    ]
    return [scan(spark, POSTINGS.schema, paths) for paths in batch_paths]
