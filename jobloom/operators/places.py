"""Normalize posting locations and report on their data quality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from jobloom.functions.basic import percent
from jobloom.functions.places import canonical_city, normalize_location
from jobloom.functions.postings import has_status, is_hydrated, is_known
from jobloom.operators.ordering import with_running_totals
from jobloom.operators.ranking import Ranking, rank_labels, single_label_array, tally
from jobloom.operators.shaping import unpivot_summary, union_by_name, with_computed
from jobloom.sources.lookups import Gazetteer
from jobloom.vocabulary import DONE, UNFILLED_VALUES, UNKNOWN


def has_reportable_location(scope: str) -> Column:
    """Return a predicate for postings whose location is included in the reports for ``scope``.

    'market' and 'dashboard' require a known location, plus non-null text or a hydrated posting
    respectively. 'extracted' requires a done posting with a populated location, even 'Unknown'.
    """
    match scope:
        case "market":
            return col("body_text").isNotNull() & is_known("location")
        case "dashboard":
            return is_hydrated() & is_known("location")
        case "extracted":
            return has_status(DONE) & ~col("location").isin(*UNFILLED_VALUES)
    raise ValueError(f"No such location scope: {scope!r}")


def place_map(postings: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return each distinct ``location`` with its ``postings`` count and canonical ``city``."""
    return with_computed(
        _count_by_location(postings), city=canonical_city(col("location"), gazetteer)
    )


def build_normalized_place_map(postings: DataFrame) -> DataFrame:
    """Build a ``place_map`` for done postings in which ``city`` only normalizes the spelling."""
    city = coalesce(normalize_location(col("location")), col("location"))
    return with_computed(
        _count_by_location(postings.filter(has_reportable_location("extracted"))),
        city=city,
    )


def changed_places(mapping: DataFrame) -> DataFrame:
    """Return the place map entries whose city differs from the original location."""
    return mapping.filter(col("city") != col("location"))


def apply_place_map(postings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map each posting's location to its city, adding ``old_location`` and a ``changed`` flag.

    Spark broadcasts a small map. With a large one, adaptive execution splits skewed partitions.
    """
    changes = changed_places(mapping).select("location", "city")
    city = col("city")
    return (
        postings.join(changes, "location", "left")
        .withColumnRenamed("location", "old_location")
        .withColumns(
            {"location": coalesce(city, "old_location"), "changed": city.isNotNull()}
        )
        .select(*postings.columns, "old_location", "changed")
    )


def postings_per_city(mapping: DataFrame) -> DataFrame:
    """Sum a place map's posting counts by city and flag the 'Unknown' row."""
    totals = mapping.groupBy("city").agg(F.sum("postings").alias("postings"))
    return totals.withColumn("is_unknown", col("city") == UNKNOWN)


def normalization_audit(mapping: DataFrame) -> DataFrame:
    """Summarize the spelling variants and postings mapped to each city in a place map."""
    is_changed = col("city") != col("location")
    frequency_sort_key = struct(-col("postings"), "location")
    return mapping.groupBy("city").agg(
        F.sum("postings").alias("postings"),
        count("*").alias("variants"),
        F.sum(when(is_changed, col("postings")).otherwise(0)).alias("changed_postings"),
        count_if(is_changed).alias("changed_variants"),
        F.min(when(is_changed, frequency_sort_key)).location.alias("top_changed"),
    )


def location_totals(postings: DataFrame) -> DataFrame:
    """Count postings per location in the 'extracted' scope, numbered by name, plus a total row."""
    reportable = postings.filter(has_reportable_location("extracted"))
    numbered = with_running_totals(
        _count_by_location(reportable), {"sort_no": lit(1)}, ["location"]
    )
    location_counts = numbered.select(
        "location", lit(False).alias("is_total"), col("postings").alias("n"), "sort_no"
    )
    total = reportable.agg(
        lit("").alias("location"), lit(True).alias("is_total"), count("*").alias("n")
    )
    return union_by_name([location_counts, total])


def location_check(postings: DataFrame, limit: int = 15) -> DataFrame:
    """Report location completeness for done postings, and the most frequent valid locations."""
    location = col("location")
    total = col("total")
    valid = col("valid")
    done_postings = postings.filter(has_status(DONE))
    counts = done_postings.agg(
        count("*").alias("total"),
        count_if(location.isNull()).alias("null"),
        count_if(location == "").alias("empty"),
        count_if(location == "Pending").alias("pending"),
        count_if(has_reportable_location("extracted")).alias("valid"),
    )
    metrics = {name: col(name) for name in ("total", "null", "empty", "pending")}
    completeness = unpivot_summary(
        counts, {**metrics, "invalid": total - valid, "valid": valid}, "total"
    )
    completeness = completeness.select(
        lit("completeness").alias("report"),
        "rank",
        "label",
        col("value").alias("n"),
        percent(col("value"), total).alias("pct"),
    )
    location_counts = tally(
        (
            done_postings,
            {
                "location": single_label_array(
                    "location", has_reportable_location("extracted")
                )
            },
        )
    )
    sections = union_by_name(
        [completeness, rank_labels(location_counts, Ranking("top", "location", limit))]
    )
    return sections.withColumnRenamed("report", "section")


def _count_by_location(postings: DataFrame) -> DataFrame:
    postings_with_location = postings.filter(col("location").isNotNull())
    return postings_with_location.groupBy("location").agg(count("*").alias("postings"))
