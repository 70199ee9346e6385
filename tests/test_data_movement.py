"""Check that jobs with intermediate writes avoid unnecessary shuffles of text columns."""

import re
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from jobloom.operators import extraction, reposts
from jobloom.plans.extraction import extract_insights
from jobloom.plans.scrape import scrape_run
from jobloom.sources.schemas import FETCH_LOG, MODEL_REPLIES, POSTINGS
from jobloom.sources.store import Store
from jobloom.streaming import ingest
from tests.support.tables import (
    answer,
    at,
    column,
    fetch,
    frame,
    page,
    make_posting,
    write_tables,
)
from tests.test_scale import get_query_plan

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def shuffled(spark, monkeypatch) -> set[str]:
    """Collect the names of columns shuffled by any Parquet write or checkpoint."""
    shuffled_columns = set()
    dataframe_cls = type(spark.range(0))

    def track_shuffles(action):
        def wrapper(target, *args, **kwargs):
            plan = get_query_plan(
                target if isinstance(target, dataframe_cls) else target._df
            )
            exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
            shuffled_columns.update(re.findall(r"(\w+)#", " ".join(exchange_inputs)))
            return action(target, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        DataFrameWriter, "parquet", track_shuffles(DataFrameWriter.parquet)
    )
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", track_shuffles(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(
        "jobloom.sources.store.run_together", lambda _, jobs: [j() for j in jobs]
    )
    monkeypatch.setattr("jobloom.sources.tables._SMALLEST_SPLIT_BYTES", 0)
    return shuffled_columns


def reply(posting_id: str, **overrides) -> dict:
    return {
        "reply_id": ord(posting_id),
        "id": posting_id,
        "replied_at": at(0),
        "raw_output": answer(**overrides),
    }


def test_status_updates_do_not_shuffle_body_text(spark, tmp_path, store_dir, shuffled):
    postings = [
        make_posting("a", "1"),
        make_posting("b", "2"),
        make_posting("c", "3", extraction_status="done"),
    ]
    data_dir = write_tables(
        tmp_path / "data", {POSTINGS: postings, MODEL_REPLIES: [reply("a")]}
    )
    ingest.stream_extract(spark, data_dir, store_dir)
    stored_df = Store(spark, data_dir, store_dir).read(POSTINGS)
    assert column(stored_df, "extraction_status") == {
        "a": "done",
        "b": "failed",
        "c": "done",
    }
    assert column(stored_df, "body_text") == {"a": "1", "b": "2", "c": "3"}
    assert "id" in shuffled and "body_text" not in shuffled
    footers = [pq.read_metadata(file) for file in stored_df.inputFiles()]
    assert {f.row_group(0).column(0).compression for f in footers if f.num_rows} == {
        "ZSTD"
    }


def test_only_duplicates_are_grouped_for_record_reuse(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        extraction, "with_group_facts", Mock(wraps=extraction.with_group_facts)
    )
    postings = [
        make_posting("a", "same"),
        make_posting("b", "same", 1),
        make_posting("c", "its own"),
    ]
    replies = [reply("a", seniority="Senior"), reply("b"), reply("c")]
    data_dir = write_tables(
        tmp_path / "data", {POSTINGS: postings, MODEL_REPLIES: replies}
    )
    outcomes_df = extract_insights(spark, data_dir)
    assert column(outcomes_df, "outcome") == {
        "a": "inferred",
        "b": "copied",
        "c": "inferred",
    }
    assert column(outcomes_df, "seniority") == {
        "a": "Senior",
        "b": "Senior",
        "c": "Mid",
    }
    assert set(column(extraction.with_group_facts.call_args.args[0], "id")) == {
        "a",
        "b",
    }


def test_hydration_does_not_shuffle_html(spark, tmp_path, shuffled):
    postings = [make_posting("1"), make_posting("2", "text")]
    fetch_log = [fetch(n, page()) for n in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path / "data", {POSTINGS: postings, FETCH_LOG: fetch_log}
    )
    assert column(scrape_run(spark, data_dir), "title") == {
        "1": "Data Engineer",
        "2": None,
    }
    assert "url" in shuffled and "html" not in shuffled


def test_postings_without_shared_buckets_are_not_ranked(spark, monkeypatch):
    monkeypatch.setattr(reposts, "_bucket_fronts", Mock(wraps=reposts._bucket_fronts))
    texts = [" ".join(f"w{n}x{word}" for word in range(60)) for n in range(200)]
    texts.append(f"{texts[0]} again")
    postings = [
        make_posting(str(n), text, n, company="Acme") for n, text in enumerate(texts)
    ]
    reposts_df = reposts.find_edited_reposts(frame(spark, POSTINGS, postings))
    assert column(reposts_df, "repost_of") == {"200": "0"}
    assert reposts._bucket_fronts.call_args.args[0].count() < 2 * len(texts)


def test_ingestion_shuffles_text_only_to_select_first_fetch(spark, tmp_path, shuffled):
    postings = [make_posting("1"), make_posting("2", "text")]
    fetch_log = [fetch(n, page()) for n in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path / "data", {POSTINGS: postings, FETCH_LOG: fetch_log}
    )
    title_by_url = column(ingest.stream_ingest(spark, data_dir), "title", "url")
    assert [title_by_url[row["url"]] for row in fetch_log] == [
        "Data Engineer",
        None,
        "Data Engineer",
    ]
    assert "url" in shuffled and shuffled.isdisjoint({"body_text", "page"})
