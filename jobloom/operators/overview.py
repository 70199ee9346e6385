"""Store-wide summaries: progress, data quality and dashboard metrics."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from jobloom.operators.fields import count_fields
from jobloom.operators.ranking import Ranking, rank_labels
from jobloom.vocabulary import (
    DONE,
    EXPERIENCE_BRACKETS,
    FAILED,
    PLACEHOLDERS,
    STATUSES,
    UNKNOWN,
)

_CHARTS = (
    Ranking("skills", "skills", limit=15),
    Ranking("tools", "tools", limit=15),
    Ranking("locations", "location", limit=10, ignore=PLACEHOLDERS),
    Ranking("seniority", "seniority", count_null=True),
    Ranking("remote", "remote"),
    Ranking("experience", "experience", order=EXPERIENCE_BRACKETS),
)

QUALITY_FIELDS = ("hydrated", "company", "location", "title", "finnish")
DASHBOARD_FIELDS = (
    "hydrated",
    "status",
    "english",
    *(chart.field for chart in _CHARTS),
)


def progress_snapshot(postings: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row with posting counts by status and records as a percentage of done postings."""
    extracted = _row_count_sql("english")
    done = _label_count_sql("status", DONE)
    return count_fields(["status", "english"], postings, records).selectExpr(
        *(f"{_label_count_sql('status', status)} as {status}" for status in STATUSES),
        f"{_row_count_sql('status')} as total",
        f"{extracted} as records",
        f"{extracted} * 100D / greatest({done}, 1) as coverage_pct",
    )


def data_quality_report(postings: DataFrame, records: DataFrame) -> DataFrame:
    """Report coverage, unknown companies and locations, duplicate titles and the Finnish flag."""
    return quality_figures(count_fields(QUALITY_FIELDS, postings, records))


def quality_figures(counts: DataFrame) -> DataFrame:
    """Build ``data_quality_report`` from label counts covering at least the ``QUALITY_FIELDS``."""
    total = _row_count_sql("hydrated")
    hydrated = _label_count_sql("hydrated", "true")
    extracted = _row_count_sql("finnish")
    required = _label_count_sql("finnish", "true")
    not_required = _label_count_sql("finnish", "false")
    sections = {
        "funnel": {
            "total": total,
            "hydrated": hydrated,
            "extracted": extracted,
            "hydrated_pct": _percent_sql(hydrated, total),
            "extracted_pct": _percent_sql(extracted, total),
        },
        **{
            field: {
                "unknown": _label_count_sql(field, UNKNOWN),
                "unknown_pct": _percent_sql(_label_count_sql(field, UNKNOWN), hydrated),
                "distinct": _distinct_count_sql(field),
            }
            for field in ("company", "location")
        },
        "duplicates": {
            "distinct_titles": _distinct_count_sql("title"),
            "duplicates": f"{_label_count_sql('title')} - {_distinct_count_sql('title')}",
        },
        "finnish": {
            "total": extracted,
            "required": required,
            "not_required": not_required,
            "unknown": f"{extracted} - {required} - {not_required}",
            "required_pct": _percent_sql(required, extracted),
        },
    }
    struct_exprs = (
        f"struct('{section}' as section, '{metric}' as metric, double({value}) as value)"
        for section, metrics in sections.items()
        for metric, value in metrics.items()
    )
    return _aggregate_to_rows(counts, struct_exprs)


def dashboard_dataset(postings: DataFrame, records: DataFrame) -> DataFrame:
    """Return all market dashboard metrics, keyed by ``panel`` and ``rank``."""
    return dashboard_figures(count_fields(DASHBOARD_FIELDS, postings, records))


def dashboard_figures(counts: DataFrame) -> DataFrame:
    """Build ``dashboard_dataset`` from label counts covering at least the ``DASHBOARD_FIELDS``."""
    total = _row_count_sql("hydrated")
    done = _label_count_sql("status", DONE)
    english = _label_count_sql("english", "true")
    kpis = {
        "total": total,
        "done": done,
        "failed": _label_count_sql("status", FAILED),
        "done_pct": _percent_sql(done, total),
        "english": english,
        "not_english": _label_count_sql("english", "false"),
        "english_pct": _percent_sql(english, _label_count_sql("english")),
    }
    struct_exprs = (
        f"struct('kpi' as panel, {rank} as rank, '{label}' as label, double({value}) as value)"
        for rank, (label, value) in enumerate(kpis.items(), start=1)
    )
    charts = rank_labels(counts, *_CHARTS)
    charts = charts.selectExpr("report as panel", "rank", "label", "double(n) as value")
    return charts.union(_aggregate_to_rows(counts, struct_exprs))


def crawl_summary(
    postings: DataFrame, records: DataFrame, limit: int = 10
) -> DataFrame:
    """Count hydrated, failed and unhydrated postings, and list the top roles and skills."""
    counts = count_fields(
        ["hydrated", "status", "role", "skills_of_any"], postings, records
    )
    state_counts = {
        "total": _row_count_sql("hydrated"),
        "hydrated": _label_count_sql("hydrated", "true"),
        "failed": _label_count_sql("status", FAILED),
        "shells": _label_count_sql("hydrated", "false"),
    }
    struct_exprs = (
        f"struct('postings' as section, {rank} as rank, '{label}' as label, {n} as n, "
        f"{_percent_sql(n, state_counts['total'])} as pct)"
        for rank, (label, n) in enumerate(state_counts.items(), start=1)
    )
    role_ranking = Ranking("roles", "role", limit, ignore=[UNKNOWN])
    top_labels = rank_labels(
        counts, role_ranking, Ranking("skills", "skills_of_any", limit)
    )
    return _aggregate_to_rows(counts, struct_exprs).union(top_labels)


def _aggregate_to_rows(counts: DataFrame, struct_exprs: Iterable[str]) -> DataFrame:
    """Aggregate ``counts`` into one row per struct. The helpers below build the SQL aggregates."""
    return counts.selectExpr(f"array({', '.join(struct_exprs)}) as rows").selectExpr(
        "inline(rows)"
    )


def _row_count_sql(field: str) -> str:
    return f"zeroifnull(sum(n) filter (where field = '{field}' and is_base))"


def _label_count_sql(field: str, label: str | None = None) -> str:
    """Return SQL that counts rows with ``label``, or with any non-null label if it is omitted."""
    predicate = "is not null" if label is None else f"= '{label}'"
    return f"zeroifnull(sum(n) filter (where field = '{field}' and not is_base and label {predicate}))"


def _distinct_count_sql(field: str) -> str:
    return f"count(label) filter (where field = '{field}' and not is_base)"


def _percent_sql(numerator: str, denominator: str) -> str:
    return f"if({denominator} > 0, {numerator} * 100D / {denominator}, 0D)"
