"""Job market reports on skills, tools, locations, seniority, employers and monthly trends."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_append,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    grouping_id,
    lag,
    lit,
    when,
)

from jobloom.functions.basic import look_up, truncate_to_month, percent
from jobloom.functions.places import canonical_city
from jobloom.functions.postings import is_hydrated, is_known, text_digest
from jobloom.functions.records import term_set
from jobloom.operators.fields import TIER_FIELDS, count_fields
from jobloom.operators.ordering import with_running_totals
from jobloom.operators.places import has_reportable_location
from jobloom.operators.ranking import Ranking, rank_labels
from jobloom.operators.shaping import union_by_name, with_computed
from jobloom.sources.lookups import Gazetteer
from jobloom.sources.scratch import materialize
from jobloom.vocabulary import (
    EXPERIENCE_BRACKETS,
    NOT_SPECIFIED,
    SENIORITY_TIERS,
    SPOKEN_LANGUAGES,
    UNKNOWN,
)

MARKET_FIELDS = (
    *(
        "skills",
        "tools",
        "market_location",
        "seniority",
        "experience",
        "remote",
        "status",
    ),
    *TIER_FIELDS,
)

_CATEGORY_RANKINGS = (
    Ranking(
        "seniority", "seniority", order=SENIORITY_TIERS, count_null=True, decimals=2
    ),
    Ranking(
        "experience",
        "experience",
        order=(*EXPERIENCE_BRACKETS, NOT_SPECIFIED),
        decimals=1,
    ),
    Ranking("remote", "remote", decimals=1),
    Ranking("status", "status", decimals=2),
)


@dataclass(frozen=True)
class ReportLimits:
    """Row limits for the market reports, and the minimum count for reporting a skill pair."""

    skills: int = 10
    tools: int = 10
    locations: int = 15
    skills_per_tier: int = 5
    pairs: int = 20
    min_pair_count: int = 5


def top_skills(
    records: DataFrame,
    limit: int = ReportLimits.skills,
    ignore: Sequence[str] = SPOKEN_LANGUAGES,
    distinct_terms: bool = False,
) -> DataFrame:
    """Return the most mentioned skills, as a percentage of records with a non-null skills array."""
    return _build_report(
        "skill", _build_skill_ranking(limit, ignore, distinct_terms), records=records
    )


def top_tools(
    records: DataFrame, limit: int = ReportLimits.tools, distinct_terms: bool = False
) -> DataFrame:
    """Return the top frameworks and tools, as a percentage of records with a non-null array."""
    return _build_report("tool", _tools(limit, distinct_terms), records=records)


def geographic_distribution(
    postings: DataFrame, limit: int = ReportLimits.locations
) -> DataFrame:
    """Return the top locations as stored, as a percentage of postings with a known location."""
    return _build_report(
        "location",
        _build_location_ranking(limit),
        postings=postings.filter(has_reportable_location("market")),
    )


def top_skills_by_seniority(
    records: DataFrame, limit: int = ReportLimits.skills_per_tier
) -> DataFrame:
    """Return the most mentioned skills for each seniority tier."""
    ranked = rank_labels(
        count_fields(TIER_FIELDS, records=records), *_build_tier_rankings(limit)
    )
    tier = look_up(TIER_FIELDS, col("report")).alias("seniority")
    return ranked.select(tier, "rank", col("label").alias("skill"), "n")


def category_distributions(postings: DataFrame, records: DataFrame) -> DataFrame:
    """Count records by seniority, experience and work arrangement, and postings by status."""
    counts = count_fields(
        (ranking.field for ranking in _CATEGORY_RANKINGS), postings, records
    )
    return rank_labels(counts, *_CATEGORY_RANKINGS).withColumnRenamed(
        "report", "dimension"
    )


def market_reports(
    counts: DataFrame, pairs: DataFrame, limits: ReportLimits = ReportLimits()
) -> DataFrame:
    """Union the reports above with the top skill ``pairs``, keyed by ``report`` and ``rank``.

    ``counts`` must contain label counts for at least the ``MARKET_FIELDS``.
    """
    top_n_rankings = (
        _build_skill_ranking(limits.skills),
        _tools(limits.tools),
        _build_location_ranking(limits.locations),
    )
    ranked = rank_labels(
        counts,
        *top_n_rankings,
        *_build_tier_rankings(limits.skills_per_tier),
        *_CATEGORY_RANKINGS,
    )
    pairs = pairs.withColumnsRenamed({"skill_a": "label", "skill_b": "detail"})
    reports = union_by_name([ranked, pairs.withColumn("report", lit("pairs"))])
    return reports.select("report", "rank", "label", "detail", "n", "pct")


def monthly_skill_trends(postings: DataFrame, records: DataFrame) -> DataFrame:
    """Return each skill's percentage of records per scrape month and for the previous month."""
    month, skill = col("month"), col("skill")
    # Append a null skill to every record so the same aggregation yields the monthly total.
    skills_and_total = array_append(term_set("skills"), lit(None).cast("string"))
    counts = materialize(
        records.filter(col("skills").isNotNull())
        .join(
            postings.select("id", truncate_to_month(col("scraped_at")).alias("month")),
            "id",
        )
        .select(month, explode(skills_and_total).alias("skill"))
        .groupBy(month, skill)
        .agg(count("*").alias("n"))
    )
    # Safe to broadcast: there is only one row per month.
    totals = broadcast(
        counts.filter(skill.isNull()).select(month, col("n").alias("records"))
    )
    previous_pct_defaults = totals.select(
        add_months(month, 1).alias("month"), lit(0.0).alias("absent_pct")
    )

    skill_window = Window.partitionBy(skill).orderBy(month)
    in_previous_month = lag(month).over(skill_window) == add_months(month, -1)
    previous_pct = when(in_previous_month, lag("pct").over(skill_window)).otherwise(
        col("absent_pct")
    )
    return (
        counts.filter(skill.isNotNull())
        .join(totals, "month")
        .join(previous_pct_defaults, "month", "left")
        .withColumn("pct", percent(col("n"), col("records")))
        .select(month, skill, "n", "pct", previous_pct.alias("previous_pct"))
    )


def employer_concentration(postings: DataFrame) -> DataFrame:
    """Rank all employers by distinct advert texts, with individual and cumulative percentages."""
    employers = (
        postings.filter(is_hydrated() & is_known("company"))
        .groupBy("company", text_digest())
        .count()
        .groupBy("company")
        .agg(F.sum("count").alias("postings"), count("*").alias("adverts"))
    )
    measures = {"rank": lit(1), "so_far": col("adverts")}
    return with_running_totals(
        employers, measures, [desc("adverts"), "company"]
    ).select(
        *employers.columns,
        "rank",
        percent(col("adverts"), col("so_far_total")).alias("pct"),
        percent(col("so_far"), col("so_far_total")).alias("cumulative_pct"),
    )


def role_city_breakdown(
    postings: DataFrame, records: DataFrame, gazetteer: Gazetteer
) -> DataFrame:
    """Count records by role and canonical city, marking subtotals and the grand total with '*'."""
    measures = {
        "n": lit(True),
        "remote": col("remote_work_available") == "Remote",
        "junior": col("seniority") == "Junior",
        "finnish": col("finnish_language_required"),
    }
    # Pre-aggregate by raw location so there are fewer rows to normalise and expand in the cube.
    raw_location_counts = (
        records.join(postings.select("id", "location"), "id")
        .groupBy(coalesce("standardized_role", lit(UNKNOWN)).alias("role"), "location")
        .agg(*(count_if(condition).alias(name) for name, condition in measures.items()))
    )
    cube = (
        with_computed(
            raw_location_counts, city=canonical_city(col("location"), gazetteer)
        )
        .cube("role", "city")
        .agg(
            grouping_id().alias("level"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
    grain = get(lit(["role_city", "role", "city", "all"]), col("level").cast("int"))
    return cube.fillna("*").select(grain.alias("grain"), "role", "city", *measures)


def _build_report(
    label_column: str, ranking: Ranking, **tables: DataFrame
) -> DataFrame:
    ranked = rank_labels(count_fields([ranking.field], **tables), ranking)
    return ranked.selectExpr("rank", f"label as {label_column}", "n", "pct")


def _build_skill_ranking(
    limit: int, ignore: Sequence[str] = SPOKEN_LANGUAGES, distinct: bool = False
) -> Ranking:
    field = "distinct_skills" if distinct else "skills"
    return Ranking("skills", field, limit, ignore=ignore, decimals=2)


def _tools(limit: int, distinct: bool = False) -> Ranking:
    return Ranking(
        "tools", "distinct_tools" if distinct else "tools", limit, decimals=2
    )


def _build_location_ranking(limit: int) -> Ranking:
    return Ranking("locations", "market_location", limit, decimals=2)


def _build_tier_rankings(limit: int) -> list[Ranking]:
    return [Ranking(field, field, limit, shares=False) for field in TIER_FIELDS]
