"""Tests that position-based row selection returns the same rows as a regular join."""

import pytest
from pyspark.sql.functions import col, floor, when

from jobloom.sources import selection
from jobloom.sources.selection import bloom_prefilter, select_by_keys, select_rows
from tests.support.tables import assert_rows_equal

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def scanned(spark, tmp_path):
    """Read two files, each with several bitmaps and row groups, and duplicate and null keys."""
    key = when(col("id") % 1000 > 0, floor(col("id") / 2))
    df = spark.range(0, 80_000, numPartitions=2).withColumn("key", key)
    df.write.option("parquet.block.size", 50_000).parquet(str(tmp_path / "rows"))
    return spark.read.parquet(str(tmp_path / "rows"))


@pytest.mark.parametrize("most_bitmaps", [selection.MAX_BROADCAST_BITMAPS, 1])
def test_select_by_keys_matches_semi_and_anti_joins(
    spark, scanned, monkeypatch, most_bitmaps
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_BITMAPS", most_bitmaps)
    df = scanned.filter("id > 20000")
    keys_df = scanned.filter("id % 14 < 2").select("key")
    result = select_by_keys(df, keys_df)
    assert_rows_equal(result.chosen(), df.join(keys_df, "key", "left_semi"))
    assert_rows_equal(result.others(), df.join(keys_df, "key", "left_anti"))
    assert result.chosen().columns == result.others().columns == df.columns


def test_files_are_classified_by_selected_row_count(scanned):
    first, second = (
        select_rows(scanned, lambda df: df.filter(f"id < {n}")) for n in (5, 40_005)
    )
    assert [len(files) for files in first.files()] == [1, 1, 0]
    assert second.files() == ([], first.files().none, first.files().some)


def test_select_rows_keeps_label_columns_for_non_file_sources(spark):
    def filter_and_label(df):
        return df.filter("id % 5 > 0").withColumn("third", col("id") % 3)

    assert_rows_equal(
        select_rows(spark.range(50), filter_and_label, "third").chosen(),
        filter_and_label(spark.range(50)),
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark, scanned):
    keys_df = spark.range(0, 40_000, 20).select(col("id").cast("int").alias("key"))
    filtered_df = bloom_prefilter(scanned, keys_df)
    exact_df = scanned.join(keys_df, "key", "left_semi")
    assert_rows_equal(filtered_df.join(keys_df, "key", "left_semi"), exact_df)
    assert filtered_df.count() < exact_df.count() + 0.05 * scanned.count()
