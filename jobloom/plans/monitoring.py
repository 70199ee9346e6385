"""Read-only reports on pipeline progress and data quality."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.operators import estimates, model_checks, overview
from jobloom.sources.schemas import POSTINGS, RECORDS, REVIEW_LABELS
from jobloom.sources.store import Store
from jobloom.sources.tables import repartition_if_small


def progress_snapshot(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return one row with posting counts by status and record coverage of done postings.

    If ``coverage_pct`` is not 100, run ``audit_store_state`` to investigate.
    """
    store = Store(spark, data_dir, store_dir)
    return overview.progress_snapshot(store.read(POSTINGS), store.read(RECORDS))


def crawl_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Summarize a scrape with posting counts by state and the top ten roles and skills.

    Failed postings are also counted as hydrated or as shells (no body text), so the three counts
    do not sum to the total.
    """
    store = Store(spark, data_dir, store_dir)
    return overview.crawl_summary(store.read(POSTINGS), store.read(RECORDS))


def approx_market_cardinalities(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate distinct counts of employers, locations, titles and texts to detect broken parsing.

    Counts are accurate to about 1%, and are reported per discovery month and overall ('all').
    """
    return estimates.estimate_market_cardinalities(
        Store(spark, data_dir, store_dir).read(POSTINGS)
    )


def approx_extraction_delay(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Measure extraction latency, in seconds from posting discovery to record creation.

    Returns the approximate median, 90th and 99th percentiles and the exact maximum for each
    discovery month.
    """
    store = Store(spark, data_dir, store_dir)
    return estimates.estimate_extraction_delays(
        store.read(POSTINGS), store.read(RECORDS)
    )


def skill_grounding_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Detect hallucinated skills by searching each posting's text for its extracted skills.

    A high ``ungrounded_pct`` indicates that demand for the skill is overstated.
    """
    store = Store(spark, data_dir, store_dir)
    postings = repartition_if_small(store.read(POSTINGS))
    return model_checks.skill_grounding_audit(postings, store.read(RECORDS))


def review_sample(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Sample 50 unreviewed postings per combination of the two language flags for human review.

    ``weight`` scales a verdict up to its stratum. The same seed and data give the same sample.
    """
    store = Store(spark, data_dir, store_dir)
    return model_checks.sample_for_review(
        store.read(POSTINGS), store.read(RECORDS), store.feed(REVIEW_LABELS), seed=seed
    )


def language_flag_calibration(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Evaluate the Finnish-required flag against human review labels.

    Returns the confusion matrix, precision and recall for each posting language.
    """
    store = Store(spark, data_dir, store_dir)
    return model_checks.language_flag_calibration(
        store.read(RECORDS), store.feed(REVIEW_LABELS)
    )
