"""Approximate monitoring metrics, computed from sketches whose size does not grow with the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from jobloom.functions.basic import truncate_to_month, named_struct
from jobloom.functions.postings import is_hydrated, title_key
from jobloom.operators.shaping import union_by_name

# HyperLogLog with 2**14 registers has a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def estimate_market_cardinalities(postings: DataFrame) -> DataFrame:
    """Estimate distinct counts for hydrated postings, per month and overall (period 'all').

    A single scan builds the monthly sketches, which are merged for the overall estimate.
    """
    measures = {
        "companies": col("company"),
        "locations": col("location"),
        "titles": title_key(),
        "texts": col("body_text"),
    }
    values = postings.filter(is_hydrated()).select(
        truncate_to_month(col("scraped_at")).alias("month"),
        *(expr.alias(name) for name, expr in measures.items()),
    )
    # Hash the values first, because the sketch ignores empty strings.
    hashes = {name: when(col(name).isNotNull(), xxhash64(name)) for name in measures}
    monthly_sketches = values.groupBy("month").agg(
        count("*").alias("postings"),
        *(
            hll_sketch_agg(hashed, HLL_BITS).alias(name)
            for name, hashed in hashes.items()
        ),
    )
    # A placeholder row keeps the 'all' period in the result when there are no postings.
    placeholder = postings.sparkSession.range(1, numPartitions=1).toDF("postings")
    periods = explode(array_compact(array(date_format("month", "yyyy-MM"), lit("all"))))
    estimates = (
        named_struct(measure=name, estimate=hll_sketch_estimate(hll_union_agg(name)))
        for name in measures
    )
    return (
        union_by_name([monthly_sketches, placeholder])
        .withColumn("period", periods)
        .groupBy("period")
        .agg(F.sum("postings").alias("postings"), array(*estimates).alias("estimates"))
        .select("period", "postings", inline("estimates"))
        .select("period", "measure", "postings", "estimate")
    )


def estimate_extraction_delays(postings: DataFrame, records: DataFrame) -> DataFrame:
    """Return approximate quantiles and the maximum of extraction latency per discovery month."""
    scraped_at = col("scraped_at")
    extracted_at = col("extracted_at")
    delay_seconds = (extracted_at - scraped_at).cast("bigint")
    quantiles = percentile_approx(
        delay_seconds, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        records.join(postings, "id")
        .filter(extracted_at >= scraped_at)
        .groupBy(truncate_to_month(scraped_at).alias("month"))
        .agg(
            count("*").alias("n"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max(delay_seconds).alias("max_seconds"),
        )
    )
