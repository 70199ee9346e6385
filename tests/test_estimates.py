"""Test sketch error bounds and stratified sampling for manual review."""

from collections import Counter, defaultdict
from datetime import timedelta

from jobloom.operators import model_checks
from jobloom.plans import monitoring
from jobloom.sources.schemas import POSTINGS, RECORDS, REVIEW_LABELS
from tests.support.tables import (
    assert_rows_equal,
    collect_as_dicts,
    frame,
    load,
    make_posting,
    record,
)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    values_by_group = defaultdict(list)
    for row in load(data_dir, POSTINGS):
        title = (
            None
            if row["title"] in (None, "", "Unknown")
            else row["title"].lower().strip()
        )
        fields = {
            "companies": row["company"],
            "locations": row["location"],
            "titles": title,
        }
        for period in (f"{row['scraped_at']:%Y-%m}", "all") if row["body_text"] else ():
            for measure, value in {**fields, "texts": row["body_text"]}.items():
                values_by_group[period, measure].append(value)

    estimates = collect_as_dicts(
        monitoring.approx_market_cardinalities(spark, data_dir)
    )
    assert len(estimates) == len(values_by_group)
    for row in estimates:
        values = values_by_group[row["period"], row["measure"]]
        exact_count = len(set(values) - {None})
        assert row["postings"] == len(values)
        assert abs(row["estimate"] - exact_count) <= 0.05 * exact_count


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    scraped_at_by_id = {
        row["id"]: row["scraped_at"] for row in load(data_dir, POSTINGS)
    }
    delays_by_month = defaultdict(list)
    for row in load(data_dir, RECORDS):
        if (scraped_at := scraped_at_by_id.get(row["id"])) and scraped_at <= row[
            "extracted_at"
        ]:
            seconds = (row["extracted_at"] - scraped_at) // timedelta(seconds=1)
            delays_by_month[scraped_at.date().replace(day=1)].append(seconds)

    estimates = collect_as_dicts(monitoring.approx_extraction_delay(spark, data_dir))
    assert len(estimates) == len(delays_by_month)
    for row in estimates:
        delays = delays_by_month[row["month"]]
        assert (row["n"], row["max_seconds"]) == (len(delays), max(delays))
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_seconds"]
            assert estimate in delays
            assert 100 * sum(delay <= estimate for delay in delays) >= (
                percentile - 0.5
            ) * len(delays)
            assert 100 * sum(delay < estimate for delay in delays) <= (
                percentile + 0.5
            ) * len(delays)


def test_samples_up_to_fifty_unreviewed_postings_per_stratum(spark, data_dir):
    eligible_ids = {row["id"] for row in load(data_dir, POSTINGS) if row["body_text"]}
    eligible_ids -= {row["id"] for row in load(data_dir, REVIEW_LABELS)}
    flag_labels = {True: "true", False: "false", None: "null"}
    stratum_by_id = {
        row[
            "id"
        ]: f"{flag_labels[row['is_english']]}/{flag_labels[row['finnish_language_required']]}"
        for row in load(data_dir, RECORDS)
        if row["id"] in eligible_ids
    }
    expected = [
        {
            "stratum": stratum,
            "draw_no": n + 1,
            "stratum_size": size,
            "weight": size / min(size, 50),
        }
        for stratum, size in Counter(stratum_by_id.values()).items()
        for n in range(min(size, 50))
    ]
    sample_df = monitoring.review_sample(spark, data_dir)
    assert_rows_equal(sample_df.drop("id"), expected)
    assert all(
        stratum_by_id.pop(row["id"]) == row["stratum"]
        for row in collect_as_dicts(sample_df)
    )


def test_sample_depends_on_seed_but_not_row_order(spark):
    posting_ids = [f"{n:04d}" for n in range(2000)]

    def sample_ids(ordered_ids: list[str], seed: int) -> set[str]:
        postings_df = frame(
            spark,
            POSTINGS,
            [make_posting(posting_id, "text") for posting_id in ordered_ids],
        )
        records_df = frame(
            spark, RECORDS, [record(posting_id) for posting_id in ordered_ids]
        )
        reviews_df = frame(spark, REVIEW_LABELS, [])
        sample_df = model_checks.sample_for_review(
            postings_df, records_df, reviews_df, 400, seed
        )
        return {row["id"] for row in collect_as_dicts(sample_df)}

    baseline_ids = sample_ids(posting_ids, seed=1)
    assert baseline_ids == sample_ids(posting_ids[::-1], seed=1)
    assert 160 < sum(posting_id < "1000" for posting_id in baseline_ids) < 240
    assert 50 < len(baseline_ids & sample_ids(posting_ids, seed=2)) < 110
