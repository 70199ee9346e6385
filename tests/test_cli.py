"""Tests for running jobs through the CLI, reusing the existing SparkSession."""

from datetime import datetime
from functools import partial

import pytest

from jobloom import cli
from jobloom.catalog import jobs
from jobloom.plans.extraction import MODEL_NAME_SETTING, MODEL_URL_SETTING
from jobloom.sources.schemas import DEAD_LETTERS, POSTINGS
from jobloom.sources.store import Store
from tests.support.duck import run_statement
from tests.support.tables import (
    assert_rows_equal,
    collect_as_dicts,
    make_posting,
    write_tables,
)


@pytest.fixture(autouse=True)
def same_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}: " in help_text for name in jobs())


def test_prints_result_or_writes_parquet(spark, awkward_dir, tmp_path, capsys):
    cli.main(["top_tools", "--data-dir", awkward_dir])
    assert "C++" in capsys.readouterr().out
    output_path = str(tmp_path / "tools")
    cli.main(["top_tools", "--data-dir", awkward_dir, "--output", output_path])
    assert_rows_equal(
        spark.read.parquet(output_path), run_statement("top_tools", awkward_dir)
    )


def test_job_writes_current_timestamp_to_store_dir(spark, awkward_dir, store_dir):
    started_at = datetime.now()
    cli.main(["upsert_failures", "--data-dir", awkward_dir, "--store-dir", store_dir])
    dead_letters = collect_as_dicts(
        Store(spark, awkward_dir, store_dir).read(DEAD_LETTERS)
    )
    assert max(row["failed_at"] for row in dead_letters) >= started_at


def test_rejects_unsupported_job_option(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["top_tools", "--data-dir", awkward_dir, "--batch-size", "5"])
    assert "batch_size" in capsys.readouterr().err


def test_infer_batch_uses_configured_model(spark, tmp_path, request, capsys):
    # urllib also opens file:// URLs, so a file with a canned chat completion can stub the server.
    (tmp_path / "chat").mkdir()
    (tmp_path / "chat" / "completions").write_text(
        '{"choices": [{"message": {"content": "Moi"}}]}'
    )
    for key, value in {
        MODEL_URL_SETTING: tmp_path.as_uri(),
        MODEL_NAME_SETTING: "m",
    }.items():
        spark.conf.set(key, value)
        request.addfinalizer(partial(spark.conf.unset, key))
    data_dir = write_tables(tmp_path / "data", {POSTINGS: [make_posting("a", "text")]})
    cli.main(["infer_batch", "--data-dir", data_dir])
    assert "Moi" in capsys.readouterr().out


def test_passes_json_options_to_job(awkward_dir, capsys):
    cli.main(
        [
            "extract_links",
            "--data-dir",
            awkward_dir,
            "--board",
            '{"site": "https://b.test"}',
        ]
    )
    assert "https://b.test/" in capsys.readouterr().out
