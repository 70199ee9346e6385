"""Crawl health metrics and block detection, based on the outcomes from ``classify_fetches``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, max_by, min_by

from jobloom.functions.basic import first_matching_condition, truncate_to_hour, percent
from jobloom.functions.fetches import (
    FAILURE_OUTCOMES,
    blocked_reason,
    has_page_response,
    was_throttled,
)
from jobloom.operators.ordering import with_running_totals
from jobloom.sources.schemas import FETCH_LOG

# Number of consecutive failures that suggests the crawler is blocked.
BLOCK_THRESHOLD = 30

_STREAK_KEY = ("crawl_id", "streak_no")


def crawl_success_rates(outcomes: DataFrame) -> DataFrame:
    """Compute each crawl's total attempts, throttled attempts and URL success rate."""
    url_stats = outcomes.groupBy("crawl_id", "url").agg(
        count("*").alias("attempts"),
        count_if(was_throttled()).alias("throttled"),
        bool_or(col("outcome") == "ok").alias("ok"),
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
    )
    return url_stats.groupBy("crawl_id").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("throttled").alias("throttled"),
        count("*").alias("urls"),
        count_if("ok").alias("urls_ok"),
        percent(count_if("ok"), count("*")).alias("success_pct"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )


def aggregate_hourly_health(fetches: DataFrame) -> DataFrame:
    """Count fetch attempts per clock hour by response type. Supports batch and streaming input."""
    conditions = {
        "served": has_page_response() & blocked_reason(col("html")).isNull(),
        "blocked": has_page_response(),
        "throttled": was_throttled(),
        "no_response": col("http_status").isNull(),
    }
    kind = first_matching_condition(conditions).otherwise("other")
    return (
        fetches.select(
            *FETCH_LOG.key,
            truncate_to_hour(col("ts")).alias("hour_start"),
            kind.alias("kind"),
        )
        .dropDuplicates(list(FETCH_LOG.key))
        .groupBy("hour_start")
        .agg(
            count("*").alias("attempts"),
            *(
                count_if(col("kind") == name).alias(name)
                for name in (*conditions, "other")
            ),
        )
    )


def streak_events(outcomes: DataFrame) -> DataFrame:
    """Select the attempts that extend or end a failure streak."""
    events = outcomes.filter(col("outcome").isin("ok", *FAILURE_OUTCOMES))
    return events.select(*FETCH_LOG.key, "ts", "outcome")


def is_streak_end() -> Column:
    """Return whether the job board served the request. A bad title also starts the next streak."""
    return col("outcome").isin("ok", "bad_title")


def find_failure_streaks(
    events: DataFrame, threshold: int = BLOCK_THRESHOLD
) -> DataFrame:
    """Summarize each failure streak in ``streak_events``, flagging those reaching ``threshold``."""
    return (
        _assign_streak_numbers(events)
        .groupBy(*_STREAK_KEY)
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            min_by("ts", "seq").alias("started_at"),
            max_by("ts", "seq").alias("ended_at"),
            count("*").alias("failures"),
            (count("*") >= threshold).alias("suspected_block"),
        )
        .drop("streak_no")
    )


def block_alerts(events: DataFrame, threshold: int = BLOCK_THRESHOLD) -> DataFrame:
    """Return streaks in ``streak_events`` that reach ``threshold``, with the triggering attempt."""
    failures = _assign_streak_numbers(events)
    streaks = failures.groupBy(*_STREAK_KEY).agg(
        F.min("seq").alias("first_seq"), count("*").alias("failures")
    )
    # Each task shuffles only its first ``threshold`` failures per streak, however long the streak.
    row_number = F.row_number().over(Window.partitionBy(*_STREAK_KEY).orderBy("seq"))
    triggers = failures.withColumn("nth", row_number).filter(col("nth") == threshold)
    return triggers.join(
        streaks.filter(col("failures") >= threshold), list(_STREAK_KEY)
    ).select(
        "crawl_id",
        "first_seq",
        col("seq").alias("alert_seq"),
        col("ts").alias("alert_at"),
        "failures",
    )


def _assign_streak_numbers(events: DataFrame) -> DataFrame:
    """Return the failures with ``streak_no``, the running count of streak ends in their crawl."""
    ends = {"streak_no": is_streak_end().cast("int")}
    return with_running_totals(events, ends, ["seq"], ["crawl_id"]).filter(
        col("outcome") != "ok"
    )
