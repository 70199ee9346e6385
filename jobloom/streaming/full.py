"""End-to-end pipeline that chains four streams on one store, from raw pages to skill demand."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobloom.operators.inference import Model
from jobloom.plans import DEFAULT_RUN_TIME
from jobloom.sources.schemas import PAGE_FIELDS, POSTINGS, RECORDS
from jobloom.sources.store import Store
from jobloom.streaming import ingest, monitors
from jobloom.streaming.runner import TRIGGER_ONCE, Pace
from jobloom.vocabulary import BoardConfig


def stream_full_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    pace: Pace = TRIGGER_ONCE,
    model: Model | None = None,
    now: datetime = DEFAULT_RUN_TIME,
    board: BoardConfig = BoardConfig(),
) -> DataFrame:
    """Run discovery, ingestion, extraction and skill demand on all available pages.

    The streams run sequentially, each with its own checkpoint and reading the previous one's
    output. Rerunning the job therefore both resumes an interrupted run and picks up new pages.
    Returns every stored posting with its record and, if extracted by this pipeline, its outcome.
    """
    if pace.interval:
        raise ValueError(
            "The four streams take turns, so none of them can run on at an interval."
        )
    root = Store(spark, data_dir, store_dir).root
    ingest.stream_discover(spark, data_dir, root, pace=pace, board=board)
    ingest.stream_ingest(spark, data_dir, root, pace=pace, board=board)
    ingest.stream_extract(
        spark, data_dir, root, pace=pace, model=model, now=now, board=board
    )
    monitors.stream_skill_demand(spark, data_dir, root, pace=pace)

    store = Store(spark, data_dir, root)
    record_cols = ("standardized_role", "seniority", "skills", "frameworks_tools")
    return (
        store.read(POSTINGS)
        .select("id", "url", *PAGE_FIELDS, "scraped_at", "extraction_status")
        .join(
            store.read(ingest.OUTCOMES).select("id", "outcome", "cause"), "id", "left"
        )
        .join(store.read(RECORDS).select("id", *record_cols), "id", "left")
    )
