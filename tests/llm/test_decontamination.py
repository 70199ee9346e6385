"""Test automaton-based contamination detection against a brute-force n-gram search."""

import random
import re

import pytest

from jobloom.llm.decontamination import drop_contaminated, find_contamination
from jobloom.llm.jobs import benchmark_overlap
from jobloom.llm.statements import BENCHMARK_OVERLAP_SQL
from tests.llm.support import (
    documents,
    frame,
    sort_rows,
    generate_words,
    get_physical_plan,
    run_sql,
    collect_tuples,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def make_benchmark_df(spark, items: list[tuple]):
    return frame(spark, items, "item_id bigint, text string")


def reference_search(rows: list[tuple], items: list[tuple], window: int) -> list[tuple]:
    def tokenize(text: str | None) -> tuple:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    results = []
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for item_id, item in (
            (i, tokenize(t)) for i, t in items if i is not None and tokenize(t)
        ):
            length = min(window, len(item))
            ngrams = {item[i : i + length] for i in range(len(item) - length + 1)}
            for start in (
                i for i in range(len(words)) if words[i : i + length] in ngrams
            ):
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (doc_id, len(words), len(hit_positions), sorted(matched_ids), contaminated)
        )
    return sort_rows(results)


def test_single_and_sharded_automata_match_reference(spark):
    rng = random.Random(1)
    items = [(n, " ".join(generate_words(rng, rng.randint(2, 9), 5))) for n in range(9)]
    rows = [
        (n, ", ".join(generate_words(rng, rng.randrange(90), 5))) for n in range(200)
    ]
    docs = documents(spark, rows)
    benchmark = make_benchmark_df(spark, items)
    unsharded = find_contamination(docs, benchmark, window=4)
    sharded = find_contamination(docs, benchmark, window=4, bytes_per_automaton=60)
    assert collect_tuples(unsharded, *RESULT_COLUMNS) == reference_search(
        rows, items, 4
    )
    assert collect_tuples(sharded) == collect_tuples(unsharded)


@pytest.mark.parametrize("window", [1, 2, 6, 13])
def test_matches_full_window_excerpts_but_not_shorter_ones(spark, window):
    words = [f"w{n}" for n in range(33)]
    items = [
        (1, " ".join(words)),
        (2, " ".join(words[7:14])),
        (3, " ".join(words[9:23])),
    ]
    spans = [
        (start, end)
        for start in range(33)
        for end in range(start + 1, min(start + 16, 34))
    ]
    texts = [
        pad + " ".join(words[start:end]) + pad
        for start, end in spans
        for pad in ("", " x ")
    ]
    rows = list(enumerate(texts))
    result = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), window=window
    )
    assert collect_tuples(result, *RESULT_COLUMNS) == reference_search(
        rows, items, window
    )


def test_handles_edge_case_documents_and_items(spark, odd_docs, odd_rows):
    items = [(1, "X"), (1, "X"), (2, None), (3, "?!"), (None, "b")]
    items += [(4, "über straße"), (5, "word7")]
    result = find_contamination(odd_docs, make_benchmark_df(spark, items))
    assert collect_tuples(result, *RESULT_COLUMNS) == reference_search(
        odd_rows, items, 13
    )


def test_passage_offsets_index_original_text(spark):
    text = "😀 Quiz:  WHAT is -- the  largest\nmoon? I say: Ganymède!  (Not Ganymèdes.)"
    item = ("q1", "What is the largest moon?", "Ganymède")
    benchmark = frame(spark, [item], "item_id string, question string, answer string")
    docs = documents(spark, [(1, text)])
    row = find_contamination(docs, benchmark, ["question", "answer"]).first()
    passages = [text[passage.start : passage.end] for passage in row.passages]
    assert passages == ["WHAT is -- the  largest\nmoon", "Ganymède"]
    assert (row.n_hit, row.item_ids) == (6, ["q1"])


def test_drops_documents_at_exactly_five_percent_overlap(spark):
    docs = documents(
        spark, [(1, "leak" + " w" * 19), (2, "leak" + " w" * 20), (3, None)]
    )
    clean_docs = drop_contaminated(docs, make_benchmark_df(spark, [(1, "leak")]))
    assert collect_tuples(clean_docs) == collect_tuples(docs.filter("doc_id > 1"))


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_handles_empty_input(spark, rows, items):
    result = find_contamination(documents(spark, rows), make_benchmark_df(spark, items))
    assert collect_tuples(result, *RESULT_COLUMNS) == reference_search(rows, items, 13)


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    result = benchmark_overlap(spark, sample_dir)
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)
    rows = collect_tuples(result.drop("passages"))
    assert rows == run_sql(BENCHMARK_OVERLAP_SQL, sample_dir) and any(
        row[-1] for row in rows
    )
