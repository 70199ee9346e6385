"""Evaluate model-extracted records against the advert text and human reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    least,
    lit,
    lower,
    row_number,
    transform,
    try_divide,
    xxhash64,
)

from jobloom.functions.basic import first_matching_condition, let, percent, named_struct
from jobloom.functions.postings import is_hydrated
from jobloom.functions.records import term_set
from jobloom.functions.text import contains_term
from jobloom.operators.shaping import get_latest_per_key
from jobloom.sources.scratch import materialize


def skill_grounding_audit(postings: DataFrame, records: DataFrame) -> DataFrame:
    """Count the records that list each skill, and how many of their adverts mention it."""
    extracted_skills = records.select(
        "id", array_remove(term_set("skills"), "").alias("skills")
    )
    skill_matches = let(
        lower("body_text"),
        lambda text: transform(
            "skills",
            lambda skill: named_struct(skill=skill, found=contains_term(text, skill)),
        ),
    )
    record_count = count("*")
    grounded_count = count_if("found")
    return (
        postings.select("id", "body_text")
        .join(extracted_skills, "id")
        .select(inline(skill_matches))
        .groupBy("skill")
        .agg(
            record_count.alias("records"),
            grounded_count.alias("grounded"),
            percent(record_count - grounded_count, record_count).alias(
                "ungrounded_pct"
            ),
        )
    )


def get_latest_review_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null review ``verdict`` for each ``id``."""
    verdicts = reviews.filter(col("finnish_required").isNotNull())
    verdicts = verdicts.select("id", "reviewed_at", "review_id", "finnish_required")
    latest = get_latest_per_key(verdicts, "id", ["reviewed_at", "review_id"])
    return latest.select("id", col("finnish_required").alias("verdict"))


def language_flag_calibration(records: DataFrame, reviews: DataFrame) -> DataFrame:
    """Evaluate the Finnish-required flag against human verdicts, grouped by advert language."""
    predicted = col("finnish_language_required")
    actual = col("verdict")
    is_english = col("is_english")
    language = first_matching_condition(
        {"english": is_english, "other": ~is_english}
    ).otherwise("unknown")
    true_positives = count_if(predicted & actual)
    return (
        records.filter(predicted.isNotNull())
        .join(get_latest_review_verdicts(reviews), "id")
        .groupBy(language.alias("posting_language"))
        .agg(
            true_positives.alias("true_pos"),
            count_if(predicted & ~actual).alias("false_pos"),
            count_if(~predicted & actual).alias("false_neg"),
            count_if(~predicted & ~actual).alias("true_neg"),
            try_divide(true_positives, count_if(predicted)).alias("flag_precision"),
            try_divide(true_positives, count_if(actual)).alias("flag_recall"),
        )
    )


def sample_for_review(
    postings: DataFrame,
    records: DataFrame,
    reviews: DataFrame,
    sample_size: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``sample_size`` unreviewed postings per combination of the two language flags.

    Sampling selects the ids with the smallest seeded hashes, so it does not depend on row order.
    """
    flags = ("is_english", "finnish_language_required")
    stratum = concat_ws(
        "/", *(coalesce(col(f).cast("string"), lit("null")) for f in flags)
    )
    eligible = materialize(
        records.select("id", stratum.alias("stratum"))
        .join(postings.filter(is_hydrated()), "id", "left_semi")
        .join(reviews.select("id").distinct(), "id", "left_anti")
    )
    # Each task shuffles only its top ``sample_size`` rows per stratum.
    sample_window = Window.partitionBy("stratum").orderBy(
        xxhash64(lit(seed), "id"), "id"
    )
    ranked = eligible.withColumn("draw_no", row_number().over(sample_window))
    # Safe to broadcast: two nullable boolean flags give at most nine strata.
    stratum_sizes = broadcast(
        eligible.groupBy("stratum").agg(count("*").alias("stratum_size"))
    )
    weight = col("stratum_size") / least("stratum_size", lit(sample_size))
    return (
        ranked.filter(col("draw_no") <= sample_size)
        .join(stratum_sizes, "stratum")
        .select("stratum", "draw_no", "id", "stratum_size", weight.alias("weight"))
    )
