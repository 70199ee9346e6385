"""Jobs that publish reports. Each run overwrites the previous version."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobloom.operators import market, overview, skills
from jobloom.operators.fields import count_fields
from jobloom.operators.market import ReportLimits
from jobloom.sources.schemas import POSTINGS, RECORDS
from jobloom.sources.scratch import materialize
from jobloom.sources.store import Store, run_together


def analytics_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    limits: ReportLimits = ReportLimits()
) -> DataFrame:
    """Publish the data quality, dashboard and market reports, and return the market reports.

    ``limits`` sets the row limits of the market reports and the minimum count for a skill pair.
    """
    store = Store(spark, data_dir, store_dir)
    run_analytics_phase(store, limits)
    return store.report("market")


def data_quality_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the ``data_quality`` report. Review it before relying on any market metric.

    It shows how many postings have text and a record, how often company and location are unknown,
    how many titles are duplicated, and how often Finnish is required.
    """
    store = Store(spark, data_dir, store_dir)
    report = overview.data_quality_report(store.read(POSTINGS), store.read(RECORDS))
    store.commit(reports={"data_quality": report})
    return store.report("data_quality")


def dashboard_dataset(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the ``dashboard`` report, with the data for each chart and the headline metrics.

    A charting tool only needs to filter on ``panel`` and sort by ``rank``.
    """
    store = Store(spark, data_dir, store_dir)
    report = overview.dashboard_dataset(store.read(POSTINGS), store.read(RECORDS))
    store.commit(reports={"dashboard": report})
    return store.report("dashboard")


def run_analytics_phase(
    store: Store,
    limits: ReportLimits = ReportLimits(),
    extra_reports: Mapping[str, DataFrame] | None = None,
) -> None:
    """Publish the three reports in one commit. All metrics but skill pairs share one aggregation."""
    postings = store.read(POSTINGS)
    records = store.read(RECORDS)
    fields = {
        *market.MARKET_FIELDS,
        *overview.QUALITY_FIELDS,
        *overview.DASHBOARD_FIELDS,
    }
    counts, pairs = run_together(
        store.spark,
        [
            lambda: materialize(count_fields(fields, postings, records)),
            partial(
                skills.skill_cooccurrence, records, limits.min_pair_count, limits.pairs
            ),
        ],
    )
    store.commit(
        reports={
            "market": partial(market.market_reports, counts, pairs, limits),
            "data_quality": partial(overview.quality_figures, counts),
            "dashboard": partial(overview.dashboard_figures, counts),
            **(extra_reports or {}),
        }
    )
