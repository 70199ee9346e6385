"""Read-only reports on duplicate postings and how they distort the metrics."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.operators import duplicates, reposts
from jobloom.sources.schemas import POSTINGS, RECORDS
from jobloom.sources.store import Store


def title_duplicates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find duplicates by title, mapping each to the earliest posting with the same title.

    Matching ignores case, surrounding whitespace and the company, so this is an upper bound.
    """
    return duplicates.title_duplicates(Store(spark, data_dir, store_dir).read(POSTINGS))


def dedupe_postings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Select the canonical posting for each duplicate group under four deduplication strategies.

    Groups are keyed by text or title. The policy keeps the earliest posting, or the earliest that
    requires Finnish if there is one. Filter on ``dedup_key`` and ``policy`` to choose a strategy.
    """
    store = Store(spark, data_dir, store_dir)
    return duplicates.dedupe_postings(store.read(POSTINGS), store.read(RECORDS))


def dedup_sensitivity(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Measure how deduplication affects the share of jobs that require Finnish.

    Returns that share for each ``dedupe_postings`` strategy, and without deduplication.
    """
    store = Store(spark, data_dir, store_dir)
    return duplicates.dedup_sensitivity(store.read(POSTINGS), store.read(RECORDS))


def unique_skill_demand(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Correct ``top_skills`` for duplicate records by counting each advert text once.

    Returns both the raw and the deduplicated counts, to show how much duplicates inflate them.
    """
    store = Store(spark, data_dir, store_dir)
    return duplicates.unique_skill_demand(store.read(POSTINGS), store.read(RECORDS))


def duplicate_method_agreement(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate text duplicates against title duplicates to explain why their rates differ.

    Extraction reuses records by text, while the quality report counts duplicates by title.
    """
    return duplicates.duplicate_method_agreement(
        Store(spark, data_dir, store_dir).read(POSTINGS)
    )


def bilingual_posting_groups(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Match the English and Finnish versions of a job by company and title.

    A ``conflict`` means that the versions disagree on whether Finnish is required, so the
    statistics depend on which one is kept.
    """
    store = Store(spark, data_dir, store_dir)
    return duplicates.bilingual_posting_groups(
        store.read(POSTINGS), store.read(RECORDS)
    )


def duplicate_clusters(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign the same ``cluster_id`` to all directly or transitively linked postings of a job.

    Postings are linked by identical text, by the add-to-favourites URL, or by company and title.
    """
    return duplicates.find_duplicate_clusters(
        Store(spark, data_dir, store_dir).read(POSTINGS)
    )


def find_edited_reposts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find near-duplicate reposts that content hashes miss because a few words were changed.

    A repost has a Jaccard similarity of at least 0.8, over three-word shingles, with an earlier
    advert from the same company.
    """
    return reposts.find_edited_reposts(Store(spark, data_dir, store_dir).read(POSTINGS))
