"""Read-only reports on job market demand.

For jobs that take a ``limit``, the default comes from ``ReportLimits``.
"""

from pyspark.sql import DataFrame, SparkSession

from jobloom.operators import market, skills
from jobloom.operators.market import ReportLimits
from jobloom.plans.inputs import load_gazetteer
from jobloom.sources.schemas import POSTINGS, RECORDS
from jobloom.sources.store import Store
from jobloom.vocabulary import BoardConfig


def top_skills(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    limit: int = ReportLimits.skills,
) -> DataFrame:
    """Return the most frequently mentioned skills (10 by default).

    Spoken languages are excluded because they have their own fields. Every mention is counted,
    and ``pct`` is relative to the records that have a skills list.
    """
    return market.top_skills(Store(spark, data_dir, store_dir).read(RECORDS), limit)


def top_tools(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    limit: int = ReportLimits.tools,
) -> DataFrame:
    """Return the most frequently mentioned frameworks and tools (10 by default).

    Every mention is counted, and ``pct`` is relative to the records that have a tools list.
    """
    return market.top_tools(Store(spark, data_dir, store_dir).read(RECORDS), limit)


def top_skills_by_seniority(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    limit: int = ReportLimits.skills_per_tier,
) -> DataFrame:
    """Return the top skills for the junior, mid, senior and lead tiers (5 each by default).

    Records with any other seniority are excluded. Spoken languages are included.
    """
    return market.top_skills_by_seniority(
        Store(spark, data_dir, store_dir).read(RECORDS), limit
    )


def skill_cooccurrence(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    limit: int = ReportLimits.pairs,
    min_count: int = ReportLimits.min_pair_count,
) -> DataFrame:
    """Return the skill pairs that co-occur most often in a record (20 by default).

    Pairs with a count below ``min_count`` are excluded, and ``pct`` is relative to all records.
    """
    records = Store(spark, data_dir, store_dir).read(RECORDS)
    return skills.skill_cooccurrence(records, min_count, limit)


def approx_frequent_skill_pairs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return every skill pair that appears in at least 1% of records.

    Cost is reduced by pruning rare pairs up front rather than by sampling, so each ``estimate``
    is an exact record count.
    """
    return skills.frequent_skill_pairs(Store(spark, data_dir, store_dir).read(RECORDS))


def skill_bundles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find common tech stacks as frequent itemsets of two to four skills and tools.

    An itemset must appear in at least five records and 1% of all records. Its terms are sorted
    into ``term_1`` to ``term_4``, padded with ''.
    """
    return skills.skill_bundles(Store(spark, data_dir, store_dir).read(RECORDS))


def skill_learning_order(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Greedily select ten skills to learn, each covering the most additional jobs.

    A job is covered once all its skills, excluding spoken languages, are selected. Each step
    reports the newly covered jobs and the cumulative share covered.
    """
    return skills.compute_skill_learning_order(
        Store(spark, data_dir, store_dir).read(RECORDS)
    )


def category_distributions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the distributions of seniority, experience, remote work and extraction status.

    Seniority tiers and experience brackets are in their natural order; the other two are sorted
    by count.
    """
    store = Store(spark, data_dir, store_dir)
    return market.category_distributions(store.read(POSTINGS), store.read(RECORDS))


def geographic_distribution(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    limit: int = ReportLimits.locations,
) -> DataFrame:
    """Return the most common posting locations (15 by default).

    Locations are grouped by their stored spelling, so run ``remap_places`` first to merge
    variants. ``pct`` is relative to all postings with a known location.
    """
    return market.geographic_distribution(
        Store(spark, data_dir, store_dir).read(POSTINGS), limit
    )


def monthly_skill_trends(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return month-over-month trends in each skill's share of records.

    Records are assigned to the month in which their posting was discovered. ``previous_pct`` is
    null if the previous month has no records.
    """
    store = Store(spark, data_dir, store_dir)
    return market.monthly_skill_trends(store.read(POSTINGS), store.read(RECORDS))


def employer_concentration(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank employers with their cumulative share to measure hiring concentration.

    Employers are ranked by distinct posting texts, so reposts do not inflate their rank.
    """
    return market.employer_concentration(
        Store(spark, data_dir, store_dir).read(POSTINGS)
    )


def role_city_breakdown(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    board: BoardConfig = BoardConfig(),
) -> DataFrame:
    """Count remote, junior and Finnish-speaking jobs by role and city.

    ``grain`` distinguishes detail rows from subtotals, where '*' means all roles or all cities.
    """
    store = Store(spark, data_dir, store_dir)
    gazetteer = load_gazetteer(store, board)
    return market.role_city_breakdown(
        store.read(POSTINGS), store.read(RECORDS), gazetteer
    )
