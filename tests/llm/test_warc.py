"""Tests that pages round-trip through WARC bundles via full scans and lookups by record id."""

import hashlib
import struct
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from jobloom.llm import warc
from jobloom.llm.jobs import archive_pages
from jobloom.llm.seekable import SeekableReader
from jobloom.llm.statements import ARCHIVED_PAGES_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    sort_rows,
    fail_first_task_attempts,
    run_sql,
    collect_tuples,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages. One payload mimics a WARC record boundary.
ROWS = [
    *((n, f"https://odd.example/{n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    (20, None, "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"),
    (21, "https://odd.example/ä b\r\nWARC-Type: revisit", "y"),
    *((n, "https://small.example/", "s" * 999) for n in (30, 31)),
    *((n, f"https://hot.example/{n}", "é" * 500) for n in [None, *range(100, 400)]),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc")
    warc_date = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)
    pages = frame(spark, [*ROWS, ROWS[3], ROWS[-1], ROWS[-2]], PAGES_SCHEMA)
    warc.write_bundles(
        pages, output_dir, warc_date, frame_bytes=4000, bundle_bytes=5000
    )
    return output_dir


def test_payloads_round_trip_and_are_deduplicated(spark, folder):
    def make_expected_row(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 399)
            if html == "é" * 500 and page_id != 399
            else ("response", None)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref

    records = warc.read_bundles(spark, folder)
    assert collect_tuples(warc.describe_records(records)) == sort_rows(
        make_expected_row(i, h) for i, _, h in ROWS
    )
    stored = {row.page_id: row for row in records.collect()}
    for page_id, url, html in ROWS:
        assert stored[page_id].payload in ((html or "").encode(), None)
        assert stored[page_id].url == (
            url and url.replace(" ", "%20").replace("\r\n", "%0D%0A")
        )


def test_fetches_records_by_id(spark, folder):
    expected = warc.read_bundles(spark, folder).filter("page_id % 10 = 0")
    ids = [*collect_tuples(expected, "record_id") * 2, ("urn:uuid:unknown",), (None,)]
    assert collect_tuples(
        warc.fetch_records(frame(spark, ids, "record_id string"), folder)
    ) == collect_tuples(expected)


def test_bundles_are_valid_zstandard_with_seek_table(spark, folder):
    index = warc.read_index(spark, folder).collect()
    assert (
        len({row.bundle for row in index}) > 3 and max(row.frame for row in index) > 1
    )
    for name in {row.bundle for row in index}:
        data = (folder / name).read_bytes()
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        n_frames, flags, magic = struct.unpack("<IBI", data[-9:])
        sizes = [
            size for _, size in struct.iter_unpack("<II", data[-9 - 8 * n_frames : -9])
        ]
        assert (flags, magic, sum(sizes)) == (0, 0x8F92EAB1, len(decompressed))
        for row in (row for row in index if row.bundle == name):
            record = decompressed[sum(sizes[: row.frame]) + row.offset :][: row.length]
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            assert (
                f"<{row.record_id}>\r\nWARC-Date: 2025-01-02T03:04:05Z".encode()
                in record
            )


def test_rejects_truncated_bundle(folder):
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(next(folder.glob("*.zst")).read_bytes()[:-1]))


def test_ignores_bundles_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    fail_first_task_attempts(monkeypatch, warc)
    rows = [(n, "https://lost.example/", f"page {n}") for n in range(20)]
    warc.write_bundles(
        frame(spark, rows, PAGES_SCHEMA), tmp_path, frame_bytes=1, bundle_bytes=1
    )
    assert len(list(tmp_path.glob("*.zst"))) > len(rows)
    stored = collect_tuples(
        warc.read_bundles(spark, tmp_path), "page_id", "url", "payload"
    )
    assert stored == sort_rows(
        (page_id, url, html.encode()) for page_id, url, html in rows
    )


def test_writes_empty_input_and_rejects_existing_output(spark, tmp_path):
    warc.write_bundles(frame(spark, [], PAGES_SCHEMA), tmp_path)
    assert warc.describe_records(warc.read_bundles(spark, tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        warc.write_bundles(frame(spark, [], PAGES_SCHEMA), tmp_path)


def test_job_matches_reference_sql(spark, sample_dir):
    assert collect_tuples(archive_pages(spark, sample_dir)) == run_sql(
        ARCHIVED_PAGES_SQL, sample_dir
    )
