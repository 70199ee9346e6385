"""Tests that hot keys are spread across partitions and plans avoid needless scans and shuffles."""

import contextlib
import io
import re
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr, lit, spark_partition_id, when

from jobloom.catalog import jobs
from jobloom.functions import outline
from jobloom.operators import skew
from jobloom.operators.extraction import (
    find_reusable_record_ids,
    get_pending_extractions,
)
from jobloom.operators.hydration import hydrate_shells
from jobloom.operators.ordering import with_running_totals
from jobloom.sources.lookups import Gazetteer
from jobloom.sources.schemas import FETCH_LOG, POSTINGS, RECORDS
from jobloom.sources.store import Store
from tests.support.duck import STATEMENTS, run_statement
from tests.support.tables import (
    assert_rows_equal,
    column,
    fetch,
    frame,
    page,
    make_posting,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

JOBS = jobs()
# These jobs require a snapshot or a language model in addition to the data directory.
JOBS_REQUIRING_EXTRA_ARGS = {
    "back_up_store",
    "restore_snapshot",
    "compare_snapshots",
    "extract_with_live_model",
}


@pytest.fixture
def lopsided(spark) -> DataFrame:
    """Return a skewed DataFrame: 90% of keys are 0, 1% are null and the rest are unique."""
    key = when(col("id") % 10 > 0, 0).when(col("id") % 100 > 0, col("id"))
    return spark.range(20_000).withColumn("key", key)


def get_max_partition_fraction(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffled_columns(df: DataFrame) -> set[str]:
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(df))
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def test_group_aggregates_spread_hot_key_across_partitions(lopsided):
    counted_df = skew.with_group_facts(lopsided, ["key"], count("*").alias("count"))
    baseline_df = lopsided.join(lopsided.groupBy("key").count(), "key", "left")
    assert_rows_equal(counted_df, baseline_df)
    assert (
        get_max_partition_fraction(counted_df) < 0.35
        and get_max_partition_fraction(baseline_df) > 0.9
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_spreads_hot_key_across_partitions(spark, lopsided, how):
    lookup_df = spark.range(0, 20_000, 20).select(
        col("id").alias("key"), lit("x").alias("value")
    )
    joined_df = skew.salted_join(lopsided, lookup_df, ["key"], how)
    assert "Broadcast" not in get_query_plan(joined_df)
    assert_rows_equal(joined_df, lopsided.join(lookup_df, "key", how))
    assert get_max_partition_fraction(joined_df) < 0.35


def test_hydration_parses_only_pages_of_shell_postings(spark, monkeypatch):
    def guarded_parse(html: str, *args, parse=outline._outline):
        assert "Foreign" not in html
        return parse(html, *args)

    monkeypatch.setattr(outline, "_outline", guarded_parse)
    postings_df = frame(
        spark, POSTINGS, [make_posting("1"), make_posting("2", "has text")]
    )
    log_df = frame(
        spark,
        FETCH_LOG,
        [fetch(1, page()), *(fetch(n, page("Foreign")) for n in (2, 3))],
    )
    assert column(hydrate_shells(postings_df, log_df, Gazetteer()), "title") == {
        "1": "Data Engineer"
    }


def test_table_read_needs_no_shuffle_or_join_after_scrape_and_extract(
    spark, awkward_dir, store_dir
):
    JOBS["full_run"](spark, awkward_dir, store_dir, phases=["scrape", "extract"])
    plan = get_query_plan(
        get_pending_extractions(Store(spark, awkward_dir, store_dir).read(POSTINGS))
    )
    assert "Exchange" not in plan and "Join" not in plan
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan)
    assert "EqualTo(extraction_status,pending)" in pushed_filters


def test_reusable_record_lookup_reads_only_ids_and_hashes(spark, sample_dir):
    postings_df, records_df = map(Store(spark, sample_dir).read, (POSTINGS, RECORDS))
    hashes_df = postings_df.select(col("content_hash").alias("fingerprint"))
    read_schemas = re.findall(
        r"ReadSchema: (.*)",
        get_query_plan(find_reusable_record_ids(hashes_df, postings_df, records_df)),
    )
    assert set(re.findall(r"(\w+):", " ".join(read_schemas))) == {"id", "content_hash"}


def test_running_totals_carry_across_partitions_of_skewed_group(lopsided):
    df = lopsided.withColumn("hot", col("id") % 10 > 0)
    totals_df = with_running_totals(df, {"sum": col("id")}, [desc("id")], ["hot"])
    expected = []
    for is_hot in (True, False):
        ids = [n for n in reversed(range(20_000)) if (n % 10 > 0) == is_hot]
        sums, total = zip(ids, accumulate(ids), strict=True), sum(ids)
        expected += [
            {"id": n, "sum": running_sum, "sum_total": total} for n, running_sum in sums
        ]
    assert_rows_equal(totals_df.select("id", "sum", "sum_total"), expected)
    assert get_max_partition_fraction(totals_df) < 0.35


@pytest.mark.parametrize(
    "name",
    [
        "employer_concentration",
        "hydration_backlog",
        "migrate_insights",
        "migrate_postings",
        "plan_extraction",
        "remap_places_scoped",
        "skill_bundles",
        "title_duplicates",
    ],
)
def test_results_match_reference_sql_without_auto_broadcast(spark, awkward_dir, name):
    assert_rows_equal(JOBS[name](spark, awkward_dir), run_statement(name, awkward_dir))


def test_ranking_scans_one_column_once_and_pushes_down_limit(spark, sample_dir):
    plan = get_query_plan(JOBS["top_skills"](spark, sample_dir))
    assert re.findall(r"ReadSchema: (.*)", plan) == ["struct<skills:array<string>>"]
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan)


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    assert "EqualTo(http_status,200)" in get_query_plan(
        JOBS["extract_company"](spark, sample_dir)
    )
    assert "EqualTo(extraction_status,pending)" in get_query_plan(
        JOBS["build_prompts"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_market_cardinalities",
        "audit_store_state",
        "bilingual_posting_groups",
        "crawl_success_rates",
        "dedupe_postings",
        "extract_links",
        "extract_location",
        "normalize_records",
    ],
)
def test_large_text_columns_are_parsed_once_and_never_shuffled(
    spark, sample_dir, monkeypatch, name
):
    monkeypatch.setattr("jobloom.sources.tables._SMALLEST_SPLIT_BYTES", 0)
    result_df = JOBS[name](spark, sample_dir)
    shuffled_columns = get_shuffled_columns(result_df)
    assert shuffled_columns and shuffled_columns.isdisjoint(
        {"html", "body_text", "raw_output"}
    )
    assert get_query_plan(result_df).count(") ArrowEvalPython") <= 1


@pytest.mark.parametrize(
    "name",
    sorted(set(JOBS) - set(STATEMENTS) - JOBS_REQUIRING_EXTRA_ARGS - {"full_run"}),
)
def test_jobs_without_reference_sql_handle_missing_tables(spark, empty_dir, name):
    expected_counts = {"approx_market_cardinalities": 4, "extraction_run_summary": 1}
    assert len(JOBS[name](spark, empty_dir).collect()) == expected_counts.get(name, 0)


def test_parser_keeps_few_large_pages_in_memory(spark, monkeypatch):
    class TrackedList(list):
        alive = 0

        def __del__(self):
            TrackedList.alive -= 1

    def tracked_parse(*args, parse=outline._outline):
        _, pieces, *rest = parse(*args)
        TrackedList.alive += 1
        return str(TrackedList.alive), TrackedList(pieces), *rest

    monkeypatch.setattr(outline, "_outline", tracked_parse)
    html = expr(
        "if(id % 7 = 0, null, concat('<h1>', id, '</h1>', repeat('word ', 20000)))"
    )
    pages_df = spark.range(0, 100, numPartitions=1).withColumn(
        "page", outline.parse_outline(html)
    )
    rows = pages_df.selectExpr(
        "id", "page.pieces[0] as title", "int(page.text) as held"
    ).collect()
    assert [row.title for row in rows] == [
        str(n) if n % 7 else None for n in range(100)
    ]
    assert max(row.held or 0 for row in rows) < 10
