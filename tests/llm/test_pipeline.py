"""Tests that each corpus pipeline stage filters out only the intended documents."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from jobloom.llm.blocks import arrow_schema
from jobloom.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tests.llm.support import sort_rows, generate_words, collect_tuples


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> tuple[str, dict]:
    """Synthetic corpus: ids 0-199 are clean, 200-259 toxic, the rest duplicated or contaminated."""
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {n: " ".join(generate_words(rng, 100)) for n in range(260)}
    texts |= {n: texts[n] + " zork, blart!" for n in range(200, 260)}
    question = " ".join(generate_words(rng, 20))
    texts |= {
        300: texts[1],
        301: texts[2].upper() + " and more",
        302: f"Solve: {question}",
    }
    tables = {
        DOCUMENTS: [{"doc_id": n, "text": text} for n, text in texts.items()],
        LABELS: [{"doc_id": n, "toxic": int(n >= 200)} for n in range(0, 260, 2)],
        BENCHMARK: [{"item_id": 1, "text": question}],
    }
    for table, rows in tables.items():
        arrow_table = pa.Table.from_pylist(rows, arrow_schema(table.schema))
        pq.write_table(arrow_table, corpus_dir / f"{table.name}.parquet")
    return str(corpus_dir), texts


def test_pipeline_encodes_only_clean_documents(spark, planted, library_tokenizer):
    corpus_dir, texts = planted
    result = corpus_pipeline.run(spark, corpus_dir)
    assert collect_tuples(result, "doc_id", "n_tokens", "lossless") == sort_rows(
        (n, len(library_tokenizer.encode(texts[n]).ids), True) for n in range(200)
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_edge_case_rows(spark, planted, odd_docs, name, stage):
    result = stage(spark, odd_docs, planted[0])
    if name == "bpe":
        assert collect_tuples(result, "lossless") == [(True,)] * odd_docs.count()
    else:
        assert result.dtypes == odd_docs.dtypes
        expected = odd_docs.distinct() if name == "near_duplicates" else odd_docs
        assert collect_tuples(result) == collect_tuples(expected)


def test_empty_input(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
