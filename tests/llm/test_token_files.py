"""Tests that sequential and random-access reads of token files match the tokenizers library."""

import zlib
from itertools import accumulate

import numpy as np
import pytest

from jobloom.llm import blocks, direct_codes, token_files
from jobloom.llm.jobs import export_token_ids
from jobloom.llm.token_files import read_token_files, lookup_tokens, write_token_files
from tests.llm.support import (
    documents,
    frame,
    sort_rows,
    fail_first_task_attempts,
    read_table_rows,
    collect_tuples,
)


def open_direct_code(encoded: bytes, read_sizes: list[int]) -> direct_codes.DirectCode:
    def read(size: int, offset: int) -> bytes:
        read_sizes.append(size)
        return encoded[offset : offset + size]

    return direct_codes.DirectCode(read)


def generate_skewed_values(count: int, max_bits: int) -> np.ndarray:
    rng = np.random.default_rng(count + max_bits)
    return rng.integers(0, 1 << rng.integers(0, max_bits + 1, count)).astype("<u4")


def expected_documents(tokenizer, rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in rows
    ]
    offsets = accumulate(map(len, ids[:-1]), initial=0)
    return [
        (row[0], offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for row, offset, token_ids in zip(rows, offsets, ids, strict=True)
    ]


@pytest.mark.parametrize("count", [0, 1, 7, 512, 513, 5000])
@pytest.mark.parametrize("top_bits", [0, 9, 16, 32])
def test_direct_code_round_trips_values_and_ranges(count, top_bits):
    values = generate_skewed_values(count, top_bits)
    reader = open_direct_code(direct_codes.encode(values), [])
    assert len(reader) == count and reader.values(0, count).tolist() == values.tolist()
    for start in range(0, count, 7):
        for stop in (start + 1, min(start + 600, count)):
            assert reader.values(start, stop).tolist() == values[start:stop].tolist()


def test_direct_code_is_compact_and_point_lookup_reads_few_bytes():
    values = generate_skewed_values(1_000_000, 16)
    read_sizes = []
    encoded = direct_codes.encode(values)
    assert (
        len(encoded) < 1.5 * len(values)
        and len(direct_codes.optimal_widths(values)) > 1
    )
    position = int(values.argmax())
    assert (
        open_direct_code(encoded, read_sizes).values(position, position + 1)
        == values.max()
    )
    assert sum(read_sizes) < 500


def test_edge_case_documents_round_trip(
    spark, tmp_path, odd_docs, odd_rows, tokenizer_path, library_tokenizer
):
    output_dir = tmp_path / "token ids"
    write_token_files(odd_docs, output_dir, tokenizer_path, tokens_per_shard=10)
    expected = expected_documents(library_tokenizer, odd_rows)
    assert collect_tuples(read_token_files(spark, output_dir)) == sort_rows(expected)

    ids = np.frombuffer(b"".join(row[3] for row in expected), "<u4")
    valid_positions = {*range(200), *range(0, len(ids), 9973), len(ids) - 1}
    positions_df = frame(
        spark,
        [(p,) for p in [*valid_positions, 5, None, -1, len(ids)]],
        "position bigint",
    )
    assert collect_tuples(lookup_tokens(positions_df, output_dir)) == sort_rows(
        (p, int(ids[p])) for p in valid_positions
    )
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, output_dir, tokenizer_path)


def test_ignores_files_from_failed_task_attempts(
    spark, tmp_path, tokenizer_path, library_tokenizer, monkeypatch
):
    fail_first_task_attempts(monkeypatch, token_files)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 100)
    rows = [(n, f"text number {n}") for n in range(200)]
    write_token_files(
        documents(spark, rows), tmp_path, tokenizer_path, tokens_per_shard=10
    )
    assert (
        len(list(tmp_path.glob("*.dac")))
        > spark.read.parquet(f"{tmp_path}/index").count()
    )
    expected = expected_documents(library_tokenizer, rows)
    assert collect_tuples(read_token_files(spark, tmp_path)) == sort_rows(expected)


def test_empty_input(spark, tmp_path, tokenizer_path):
    write_token_files(documents(spark, []), tmp_path, tokenizer_path)
    assert read_token_files(spark, tmp_path).collect() == []


def test_job_matches_library(
    spark, sample_dir, library_tokenizer, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 100_000)
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_tuples(export_token_ids(spark, sample_dir)) == sort_rows(
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in expected_documents(library_tokenizer, rows)
    )
