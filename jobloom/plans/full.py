"""End-to-end pipeline from fetched pages to dashboard metrics."""

import logging
import time
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobloom.operators import overview
from jobloom.operators.inference import Model
from jobloom.operators.market import ReportLimits
from jobloom.plans import DEFAULT_RUN_TIME
from jobloom.plans.analytics import run_analytics_phase
from jobloom.plans.extraction import run_extract_phase
from jobloom.plans.scrape import run_scrape_phase
from jobloom.sources.schemas import POSTINGS, RECORDS, STORED_TABLES
from jobloom.sources.snapshots import back_up
from jobloom.sources.store import Store
from jobloom.vocabulary import BoardConfig

PHASES = ("scrape", "extract", "analytics")

log = logging.getLogger(__name__)


class PhaseFailed(RuntimeError):
    """Raised when a pipeline phase fails. Committed work is kept, and a rerun resumes from it."""

    def __init__(self, phase: str, store_dir: str):
        super().__init__(
            f"The {phase} phase failed. Finished work is kept in {store_dir}."
        )
        self.phase = phase


def full_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    phases: Sequence[str] = PHASES,
    model: Model | None = None,
    now: datetime = DEFAULT_RUN_TIME,
    batch_size: int | None = None,
    backup: bool = True,
    board: BoardConfig = BoardConfig(),
    limits: ReportLimits = ReportLimits(),
) -> DataFrame:
    """Back up the store, then run scrape, extract and analytics, or the subset in ``phases``.

    Returns the dashboard metrics for the final tables. Each phase processes only the outstanding
    work in the stored tables, so rerunning an interrupted job resumes it.
    """
    if unknown_phases := set(phases) - set(PHASES):
        raise ValueError(f"No such phase: {', '.join(sorted(unknown_phases))}")
    store = Store(spark, data_dir, store_dir)
    if backup:
        log.info("Backed up the tables as %s.", back_up(store, now))
    if missing_tables := {
        table: store.read(table) for table in STORED_TABLES if not store.has(table)
    }:
        store.commit(replace=missing_tables)

    steps = {
        "scrape": lambda: run_scrape_phase(store, board),
        "extract": lambda: run_extract_phase(
            store, "full_run", model, now, board, batch_size
        ),
        "analytics": lambda: run_analytics_phase(store, limits),
    }
    for phase in sorted(set(phases), key=PHASES.index):
        start_time = time.monotonic()
        try:
            steps[phase]()
        except Exception as error:
            raise PhaseFailed(phase, store.root) from error
        log.info("The %s phase took %.1f s.", phase, time.monotonic() - start_time)

    if "analytics" in phases:
        return store.report("dashboard")
    return overview.dashboard_dataset(store.read(POSTINGS), store.read(RECORDS))
